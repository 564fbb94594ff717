"""What discounts would cost under other rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.dedupe import distinct_bookings
from farebox.operators.discounts import TENTH_EVERY, is_new_year, order_sequence
from farebox.plans.common import accepted_rides, materialize
from farebox.sources.tables import Tables

MIN_ORDERS = (5, 10, 15, 20, 30)
MONTHS = (1, 3, 6, 12)


def _order_classes(orders: DataFrame, months: int, thresholds: tuple[int, ...]) -> DataFrame:
    """Orders and full fares per class of orders that every threshold treats alike: a handful of rows."""
    reached = F.greatest(F.lit(0), *[F.when(F.col("n_recent") >= t, t).otherwise(0) for t in thresholds])
    return (
        order_sequence(orders, months, carry=("full_fare",))
        .groupBy(
            is_new_year(F.col("ordered_at")).alias("new_year"),
            reached.alias("reached"),
            F.coalesce(F.col("order_no") % TENTH_EVERY == 0, F.lit(False)).alias("tenth"),
        )
        .agg(F.count(F.lit(1)).alias("n_orders"), F.coalesce(F.sum("full_fare"), F.lit(0.0)).alias("full_fare"))
        .withColumn("months", F.lit(months))
    )


def discount_policy_costs(
    spark: SparkSession, data_dir: str, thresholds: tuple[int, ...] = MIN_ORDERS, periods: tuple[int, ...] = MONTHS
) -> DataFrame:
    """Per rule for regular clients (orders needed, months looked back): orders with a discount, its cost and the revenue.

    The New Year and tenth-order rules stay as they are, and so does their
    priority.  Each period counts the orders once, for all thresholds.
    """
    t = Tables(spark, data_dir)
    full = F.col("distance_km") * F.col("price_per_km").cast("double") + F.col("services_total").cast("double")
    fares = accepted_rides(t).where(F.col("total_price").isNotNull()).groupBy("order_id").agg(F.sum(full).alias("full_fare"))
    orders = distinct_bookings(t.booking).select("order_id", "client_id", "ordered_at").join(fares, "order_id", "left")
    orders = materialize(spark, orders, "order_fares")
    classes = reduce(DataFrame.unionByName, [_order_classes(orders, m, thresholds) for m in periods])

    kind = (
        F.when(F.col("new_year"), "new_year")
        .when(F.col("reached") >= F.col("min_orders"), "regular_client")
        .when(F.col("tenth"), "tenth_order")
    )
    each_threshold = F.explode(F.array(*[F.lit(n) for n in thresholds])).alias("min_orders")
    judged = classes.select("*", each_threshold).withColumn("name", kind).join(t.discount.select("name", "rate"), "name", "left")
    saved = F.col("full_fare") * F.coalesce(F.col("rate").cast("double"), F.lit(0.0))

    def orders_with(name: str):
        return F.coalesce(F.sum(F.when(F.col("name") == name, F.col("n_orders"))), F.lit(0)).alias

    costs = judged.groupBy("min_orders", "months").agg(
        orders_with("regular_client")("n_regular"),
        orders_with("tenth_order")("n_tenth"),
        F.sum(saved).alias("discount_total"),
        F.sum(F.col("full_fare") - saved).alias("revenue"),
    )
    policies = spark.range(1).select(each_threshold, F.array(*[F.lit(m) for m in periods]).alias("periods"))
    policies = policies.select("min_orders", F.explode("periods").alias("months"))
    return policies.join(costs, ["min_orders", "months"], "left").fillna(0)
