"""Reports on how values are distributed, with exact values at a rank.

Equal values are counted before they are ranked, so a group costs as many rows
as it has different values (seconds waited, discount rates), not members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.timeutil import local_micros
from farebox.operators.dedupe import distinct_bookings, distinct_feedback, distinct_rides
from farebox.operators.ratings import SCORE_MAX, SCORE_MIN
from farebox.plans.common import accepted_rides
from farebox.sources.tables import Tables


def with_ranks(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key and different non-NULL value: ``n`` rows, ``upto`` rows with this value or a smaller one, ``total`` rows of the key."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*keys)
    return counts.withColumn("upto", F.sum("n").over(group.orderBy(value))).withColumn("total", F.sum("n").over(group))


def value_at(value: str, share: int, of: int) -> F.Column:
    """Aggregate over :func:`with_ranks`: the value at rank ceil(``share`` * total / ``of``), smallest first."""
    return F.min(F.when(F.col("upto") * of >= F.col("total") * share, F.col(value)))


def pickup_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tariff and hour of ordering: how long clients waited for their ride, and the scores they gave.

    An order with several rides counts once, from its first one.
    """
    t = Tables(spark, data_dir)
    rides = distinct_rides(t.ride)
    scores = distinct_feedback(t.feedback).where(F.col("score").between(SCORE_MIN, SCORE_MAX))
    scores = scores.groupBy("ride_id").agg(F.count(F.lit(1)).alias("n_scores"), F.sum("score").alias("score_sum"))
    served = rides.join(scores, "ride_id", "left").groupBy("order_id").agg(
        F.min("started_at").alias("started_at"), F.sum("n_scores").alias("n_scores"), F.sum("score_sum").alias("score_sum")
    )
    # A tariff that is not given is a group of its own; joins need a value for it.
    orders = distinct_bookings(t.booking).join(served, "order_id").select(
        F.struct("tariff_id").alias("tariff"), F.hour("ordered_at").alias("hour"),
        (local_micros(F.col("started_at")) - local_micros(F.col("ordered_at"))).alias("wait"), "n_scores", "score_sum",
    )
    keys = ["tariff", "hour"]
    per_wait = with_ranks(orders, keys, "wait").groupBy(*keys).agg(
        F.sum("n").alias("n_orders"),
        (F.sum(F.col("n") * F.col("wait")) / F.sum("n") / 6e7).alias("mean_wait"),
        (value_at("wait", 1, 2) / 6e7).alias("p50_wait"),
        (value_at("wait", 9, 10) / 6e7).alias("p90_wait"),
    )
    given = orders.groupBy(*keys).agg(
        F.coalesce(F.sum("n_scores"), F.lit(0)).alias("n_scores"), (F.sum("score_sum") / F.sum("n_scores")).alias("mean_score")
    )
    return per_wait.join(given, keys).select(
        "tariff.tariff_id", "hour", "n_orders", "mean_wait", "p50_wait", "p90_wait", "n_scores", "mean_score"
    )


def audit_fares(rides: DataFrame, discount: DataFrame) -> DataFrame:
    """Per discount, and for rides without one: how far prices lie below the full fare, against the configured rate.

    ``rides`` holds discount_id, full_fare and total_price.  A ride without
    any fare has no reduction.
    """
    reduction = F.when(F.col("full_fare") != 0, F.round((F.col("full_fare") - F.col("total_price")) / F.col("full_fare"), 6))
    rides = rides.select(F.coalesce("discount_id", F.lit(-1)).alias("kind"), "full_fare", "total_price", reduction.alias("reduction"))
    kinds = discount.select(F.col("discount_id").alias("kind"), "discount_id", F.col("name").alias("discount_name"), F.col("rate").alias("configured_rate"))
    none = discount.sparkSession.range(1).selectExpr(
        "-1 as kind", "cast(null as int) as discount_id", "cast(null as string) as discount_name", "cast(0 as decimal(5,4)) as configured_rate"
    )
    kinds = kinds.unionByName(none)
    sums = rides.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n_rides"), F.sum("full_fare").alias("total_full_fare"), F.sum("total_price").alias("total_price")
    )
    off = F.col("reduction").cast("decimal(12,6)") != F.col("configured_rate")
    spread = with_ranks(rides, ["kind"], "reduction").join(kinds.select("kind", "configured_rate"), "kind").groupBy("kind").agg(
        F.min("reduction").alias("min_reduction"),
        value_at("reduction", 1, 2).alias("median_reduction"),
        F.max("reduction").alias("max_reduction"),
        F.sum(F.when(off, F.col("n")).otherwise(0)).alias("n_off_rate"),
    )
    joined = kinds.join(sums, "kind", "left").join(spread, "kind", "left")
    return joined.fillna(0, ["n_rides", "total_full_fare", "total_price", "n_off_rate"]).drop("kind")


def ride_fare_audit_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether discounts are applied at their configured rates, over all accepted rides with a price."""
    t = Tables(spark, data_dir)
    full = F.col("distance_km") * F.col("price_per_km").cast("double") + F.col("services_total").cast("double")
    rides = accepted_rides(t).where(F.col("total_price").isNotNull())
    return audit_fares(rides.select("discount_id", full.alias("full_fare"), "total_price"), t.discount)
