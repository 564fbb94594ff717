"""Building the service's whole database anew and publishing its tables together.

The tables depend on each other: prices on discounts, ratings on the rides that
passed the tariff check.  A reader who saw new rides beside old ratings would
draw wrong conclusions.  So every rebuild writes into a folder of its own, and
one small record, added last, makes that folder the current one.  Readers ask
for the current folder once and then read a set that never changes; a rebuild
that fails half-way has published nothing.  Earlier sets stay where they are,
for readers that still use them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import guards, ratings
from farebox.operators.dedupe import distinct_bookings, distinct_feedback, distinct_rides
from farebox.operators.pricing import check_and_price, order_price_inputs, services_total
from farebox.plans.common import materialize
from farebox.sources.tables import Tables, new_output_dir, table_path

SERVICE_TABLES = (
    "tariff", "discount", "service_type", "vehicle_model", "client", "driver", "vehicle",
    "booking", "order_service", "ride", "feedback",
)
QUARANTINE = "ride_quarantine"
REPORT = "rebuild_report"
_RECORD = "published_at timestamp, folder string"


def publish(spark: SparkSession, root: str, folder: str) -> None:
    """Make ``folder`` the current set of tables under ``root``.

    The record is a single file, which appears as a whole or not at all.
    """
    record = spark.createDataFrame([(dt.datetime.now(dt.timezone.utc), folder)], _RECORD)
    record.coalesce(1).write.mode("append").json(f"{root}/published")


def current_tables(spark: SparkSession, root: str) -> str:
    """Folder of the set of tables published last under ``root``; its tables can be read like raw ones."""
    return spark.read.schema(_RECORD).json(f"{root}/published").agg(F.max_by("folder", "published_at")).first()[0]


def _exact_sum(value: Column) -> Column:
    """Sum that does not depend on the order of the rows, so that a rerun gives the same figure; 0 without values."""
    return F.coalesce(F.sum(value.cast("decimal(38,12)")).cast("double"), F.lit(0.0))


def _report(read: dict[str, DataFrame], written: dict[str, DataFrame], rejected: DataFrame) -> DataFrame:
    """Per table: rows read, repeats dropped, rows refused, rows written and a control total."""
    totals = {
        "booking": F.count("discount_id").cast("double"),
        "ride": _exact_sum(F.col("total_price")),
        "driver": _exact_sum(F.col("rating")),
    }
    n = F.count(F.lit(1))
    parts = [rejected.agg(n.alias("n_rejected")).withColumn("table_name", F.lit("ride"))]
    for name in SERVICE_TABLES:
        total = totals.get(name, F.max(F.lit(None).cast("double")))
        parts.append(read[name].agg(n.alias("n_read")).withColumn("table_name", F.lit(name)))
        parts.append(written[name].agg(n.alias("n_written"), total.alias("control_total")).withColumn("table_name", F.lit(name)))
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("table_name").agg(
        F.sum("n_read").alias("n_read"),
        F.coalesce(F.sum("n_rejected"), F.lit(0)).alias("n_rejected"),
        F.sum("n_written").alias("n_written"),
        F.sum("control_total").alias("control_total"),
    )
    repeated = F.col("n_read") - F.col("n_rejected") - F.col("n_written")
    return merged.select("table_name", "n_read", repeated.alias("n_repeated"), "n_rejected", "n_written", "control_total")


def rebuild_service_tables(
    spark: SparkSession, data_dir: str, root: str | None = None, on_error: str = "quarantine"
) -> DataFrame:
    """Write all eleven tables anew from the raw ones and publish them together under ``root``.

    Repeats are kept once, except in order_service, where each row is a
    charge.  booking gains its discount, ride its distance and price, driver
    its rating over the rides that were written.  Rides that fail the tariff
    check go to a quarantine table with their reason; in raise mode a single
    one fails the job before anything is written.  Returns one row per table.
    """
    t = Tables(spark, data_dir)
    if on_error == "raise":
        guards.check_tariff_match(distinct_rides(t.ride), distinct_bookings(t.booking), t.vehicle, on_error)
    root = (root or new_output_dir(spark, "service_tables")).rstrip("/")
    folder = new_output_dir(spark, "tables", root)

    def write(name: str, df: DataFrame) -> DataFrame:
        path = table_path(folder, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    raw = {name: getattr(t, name) for name in SERVICE_TABLES}
    plain = ("tariff", "discount", "service_type", "vehicle_model", "client", "vehicle")
    written = {name: write(name, raw[name].distinct()) for name in plain}
    written["order_service"] = write("order_service", t.order_service)
    written["feedback"] = write("feedback", distinct_feedback(t.feedback))

    # Discounts and distances are worked out once, for the orders and for the prices of their rides.
    bookings = distinct_bookings(t.booking)
    orders = materialize(spark, order_price_inputs(bookings, written["discount"]), "order_prices")
    earned = orders.where(F.col("discount_id").isNotNull()).select("order_id", "discount_id")
    written["booking"] = write("booking", bookings.join(earned, "order_id", "left").select(*t.booking.columns, "discount_id"))

    services = services_total(written["order_service"], written["service_type"])
    checked = check_and_price(distinct_rides(t.ride), orders, written["vehicle"], written["tariff"], services)
    checked = materialize(spark, checked, "checked_rides")
    priced = checked.where(F.col("status") == "accepted").select(*t.ride.columns, "distance_km", "total_price")
    written["ride"] = write("ride", priced)
    rejected = write(QUARANTINE, checked.where(F.col("status") == "rejected").select(*t.ride.columns, "reason"))

    drivers = t.driver.distinct()
    rated = ratings.driver_rating(drivers, written["ride"], written["feedback"]).select("driver_id", "rating")
    written["driver"] = write("driver", drivers.join(rated, "driver_id", "left").select(*t.driver.columns, "rating"))

    report = write(REPORT, _report(raw, written, rejected))
    publish(spark, root, folder)
    return report
