"""Shared derived tables used by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.pricing import checked_priced_rides, priced_rides_from_checked
from farebox.sources.tables import Tables, new_output_dir


def checked_rides(t: Tables) -> DataFrame:
    """Distinct rides with tariff check, discount and, for accepted rides, price.

    All jobs over one bundle of tables share the plan, or the stored table after :func:`price_once`.
    """
    if "checked_rides" not in t.derived:
        t.derived["checked_rides"] = checked_priced_rides(
            t.ride, t.booking, t.vehicle, t.tariff, t.discount, t.order_service, t.service_type
        )
    return t.derived["checked_rides"]


def price_once(t: Tables) -> Tables:
    """Store the checked and priced rides, so that reports over ``t`` read them instead of working them out again."""
    t.derived["checked_rides"] = materialize(t.spark, checked_rides(t), "checked_rides")
    return t


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Cuts lineage for jobs that reuse an expensive intermediate several times,
    and survives the loss of executors, unlike cached or locally checkpointed
    data.
    """
    path = new_output_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def accepted_rides(t: Tables) -> DataFrame:
    """Accepted, priced rides with their ride, order and discount context."""
    return checked_rides(t).where(F.col("status") == "accepted")


def priced_rides(t: Tables) -> DataFrame:
    return priced_rides_from_checked(checked_rides(t))
