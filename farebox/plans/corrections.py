"""Money owed or due because an order's discount was judged before late bookings were in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.dedupe import distinct_bookings
from farebox.operators.discounts import assign_discount
from farebox.operators.pricing import total_price
from farebox.plans.common import accepted_rides, materialize
from farebox.sources.tables import Tables
from farebox.streaming.jobs import judge_arrivals


def wrong_discounts(bookings: DataFrame, discount: DataFrame) -> DataFrame:
    """Distinct orders whose discount on arrival is not the one that their client's full history gives.

    Returns ``order_id, client_id, given_discount_id, due_discount_id``; NULL means no discount.
    """
    given = judge_arrivals(bookings.sparkSession, bookings, None, discount).select("order_id", F.col("discount_id").alias("given_discount_id"))
    due = assign_discount(bookings, discount).select("order_id", "client_id", F.col("discount_id").alias("due_discount_id"))
    wrong = due.join(given, "order_id").where(~F.col("given_discount_id").eqNullSafe(F.col("due_discount_id")))
    return wrong.select("order_id", "client_id", "given_discount_id", "due_discount_id")


def _concerned(t: Tables, bookings: DataFrame, wrong: DataFrame) -> Tables:
    """``t`` with only the rows that bear on the price of the ``wrong`` orders: their rides and services, and all ``bookings`` of their clients."""
    client = wrong.select(F.col("client_id").alias("concerned"))
    bookings = bookings.join(client, F.col("client_id").eqNullSafe(F.col("concerned")), "left_semi")
    return t.replace(
        booking=materialize(t.spark, bookings, "concerned_bookings"),  # read several times
        ride=t.ride.join(wrong, "order_id", "left_semi"),
        order_service=t.order_service.join(wrong, "order_id", "left_semi"),
    )


def late_discount_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with a wrong discount and what their rides were charged, should have been and differ by; written as a table.

    A negative correction is a refund.  Orders without a priced ride are listed with amounts of 0.
    """
    t = Tables(spark, data_dir)
    bookings = materialize(spark, distinct_bookings(t.booking), "bookings")
    wrong = materialize(spark, wrong_discounts(bookings, t.discount), "wrong_discounts")
    rates = t.discount.select(F.col("discount_id").alias("given_discount_id"), F.col("rate").alias("given_rate"))
    rides = accepted_rides(_concerned(t, bookings, wrong)).where(F.col("total_price").isNotNull())
    paid = rides.join(wrong.join(rates, "given_discount_id", "left").select("order_id", "given_rate"), "order_id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_rides"),
        F.sum(total_price(F.col("distance_km"), F.col("price_per_km"), F.col("services_total"), F.col("given_rate"))).alias("charged"),
        F.sum("total_price").alias("due"),
    )
    listed = wrong.join(paid, "order_id", "left").fillna({"n_rides": 0, "charged": 0.0, "due": 0.0})
    return materialize(spark, listed.withColumn("correction", F.col("due") - F.col("charged")), "discount_corrections")
