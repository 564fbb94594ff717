"""Erasing the personal data of clients who left, while rides, prices and ratings stay for the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.dedupe import distinct_bookings, distinct_feedback, distinct_rides
from farebox.operators.pricing import check_and_price, order_price_inputs, services_total
from farebox.plans.common import materialize
from farebox.plans.skew import salted_join
from farebox.sources.tables import Tables, new_output_dir, table_path

#: What a booking tells about the person who placed it.
PERSONAL = ("client_id", "start_lon", "start_lat", "end_lon", "end_lat", "pickup_note")


def gone_clients(client: DataFrame, booking: DataFrame, registered_before: str, ordered_since: str) -> DataFrame:
    """``client_id`` of clients registered before an instant who placed no order from a local time on."""
    active = booking.where(F.col("ordered_at") >= F.lit(ordered_since).cast("timestamp_ntz")).select("client_id").distinct()
    old = client.where(F.col("registered_at") < F.lit(registered_before).cast("timestamp"))
    return old.select("client_id").join(active, "client_id", "left_anti")


def without_clients(gone: DataFrame, client: DataFrame, booking: DataFrame, ride: DataFrame, feedback: DataFrame) -> dict[str, DataFrame]:
    """The tables client, booking and feedback without what they tell about ``gone`` clients.

    Their rows leave client; their bookings lose :data:`PERSONAL`, and reviews of those bookings' rides their comment.  All
    other rows and columns stay, also those that other jobs have added.  Nothing is stored on the way, so no erased value
    remains in an intermediate table.
    """
    marked = salted_join(booking, gone.withColumn("_gone", F.lit(True)), "client_id", spread_by="order_id", how="left")
    kept = {c: F.when(F.col("_gone").isNull(), F.col(c)) for c in PERSONAL}
    rides = ride.join(marked.where("_gone").select("order_id"), "order_id", "left_semi").select("ride_id", F.lit(True).alias("_gone"))
    reviews = feedback.join(rides, "ride_id", "left")
    return {
        "client": client.join(gone, "client_id", "left_anti").select(*client.columns),
        "booking": marked.withColumns(kept).select(*booking.columns),
        "feedback": reviews.withColumn("comment", F.when(F.col("_gone").isNull(), F.col("comment"))).select(*feedback.columns),
    }


def erase_clients(
    spark: SparkSession, data_dir: str, out: str | None = None,
    registered_before: str = "2024-01-01 00:00:00Z", ordered_since: str = "2024-01-01 00:00:00",
) -> DataFrame:
    """Write client, booking, feedback and ride anew under ``out`` without the data of clients who left; returns the bookings.

    Discounts, distances and prices depend on the erased values, so they are worked out first and stored with the bookings and
    rides.  The raw tables are only read: whoever keeps them has to delete them.
    """
    t = Tables(spark, data_dir)
    out = out or new_output_dir(spark, "without_clients")
    bookings = distinct_bookings(t.booking)

    # Prices need no client, and this table outlives the erasure.
    orders = order_price_inputs(bookings, t.discount).withColumn("client_id", F.lit(None).cast("bigint"))
    orders = materialize(spark, orders, "order_prices")
    services = services_total(t.order_service, t.service_type)
    priced = check_and_price(distinct_rides(t.ride), orders, t.vehicle, t.tariff, services)
    priced.select(*t.ride.columns, "distance_km", "total_price").write.parquet(table_path(out, "ride"))
    rides = spark.read.parquet(table_path(out, "ride"))

    discounted = bookings.join(orders.select("order_id", "discount_id"), "order_id", "left")
    gone = gone_clients(t.client, bookings, registered_before, ordered_since)
    for name, table in without_clients(gone, t.client, discounted, rides, distinct_feedback(t.feedback)).items():
        table.write.parquet(table_path(out, name))

    paid = rides.groupBy("order_id").agg(F.sum("total_price").alias("total_price"))
    written = spark.read.parquet(table_path(out, "booking")).join(paid, "order_id", "left")
    return written.select("order_id", *PERSONAL, "discount_id", "total_price")
