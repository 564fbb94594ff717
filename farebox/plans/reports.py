"""Reports for management: driver efficiency, client satisfaction, order trends, revenue.

Every report reads the raw tables of one data folder and derives discounts,
distances and prices itself, so its work grows with the data.  Given a bundle of tables
instead of a folder, reports share what one of them has worked out.  Reports on
revenue use only rides that pass the tariff check.  Aggregations run before
joins to dimension tables, so a client or driver with many rides never
multiplies a join, and grouping by a hot key relies on map-side partial
aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.geo import grid_cell, valid_point, with_geodesic_km
from farebox.functions.text import clean_comment, normalize_channel
from farebox.functions.timeutil import local_micros, month_start, utc_wall_clock
from farebox.operators import ratings
from farebox.operators.dedupe import distinct_bookings, distinct_feedback, distinct_rides
from farebox.operators.guards import tariff_check
from farebox.plans.common import checked_rides, price_once
from farebox.plans.ranking import dense_rank_desc
from farebox.plans.skew import salted_join
from farebox.sources.tables import Tables, new_output_dir

def _zero_dec():
    return F.lit(0).cast("decimal(18,2)")


def _safe_div(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _accepted(t: Tables) -> DataFrame:
    return checked_rides(t).where(F.col("status") == "accepted")


def _write(spark: SparkSession, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    path = new_output_dir(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def _fare(distance, price_per_km):
    return distance * price_per_km.cast("double")


def _discount_given(distance, price_per_km, services, rate):
    return (_fare(distance, price_per_km) + services.cast("double")) * rate.cast("double")


# ---------------------------------------------------------------- rides


def ride_speed_outliers(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Rides that are unfinished, have non-positive duration or imply more than 150 km/h."""
    t = Tables.of(spark, data_dir)
    rides = distinct_rides(t.ride)
    points = distinct_bookings(t.booking).select("order_id", "start_lon", "start_lat", "end_lon", "end_lat")
    joined = rides.select("ride_id", "order_id", "started_at", "finished_at").join(points, "order_id", "left")
    measured = with_geodesic_km(joined, "distance_km", "start_lon", "start_lat", "end_lon", "end_lat")
    duration = F.timestamp_diff("SECOND", F.col("started_at"), F.col("finished_at"))
    speed = F.when(duration != 0, F.col("distance_km") / (duration.cast("double") / 3600.0))
    reason = (
        F.when(F.col("finished_at").isNull(), F.lit("not_finished"))
        .when(duration <= 0, F.lit("non_positive_duration"))
        .when(F.col("distance_km").isNotNull() & (speed > 150.0), F.lit("too_fast"))
    )
    return measured.select(
        "ride_id", duration.cast("bigint").alias("duration_s"), "distance_km", speed.alias("speed_kmh"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def tariff_mismatch_by_driver(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Per driver: rides, rides rejected by the tariff check and rides with a mismatched tariff."""
    t = Tables.of(spark, data_dir)
    checked = tariff_check(distinct_rides(t.ride), distinct_bookings(t.booking), t.vehicle)
    per_driver = checked.where(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("n_rides"),
        F.count_if(F.col("status") == "rejected").alias("n_rejected"),
        F.count_if(F.col("reason") == "tariff_mismatch").alias("n_mismatch"),
    )
    out = t.driver.select("driver_id").join(per_driver, "driver_id", "left").select(
        "driver_id",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rides", "n_rejected", "n_mismatch")),
    )
    return out.withColumn("mismatch_share", _safe_div(F.col("n_mismatch"), F.col("n_rides")))


def vehicle_tariff_drift(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Vehicles whose rides keep landing on orders of another tariff, one row per month with such rides.

    Only vehicles with mismatched rides in at least two months are listed, as candidates for another tariff
    class.  ``months_in_row`` counts the months without a break up to this one; ``main_order_tariff_id`` is
    the most frequent tariff of the mismatched orders, the smaller id on ties.
    """
    t = Tables.of(spark, data_dir)
    checked = tariff_check(distinct_rides(t.ride), distinct_bookings(t.booking), t.vehicle)
    known = checked.where("order_tariff_id is not null and vehicle_tariff_id is not null")
    per_tariff = known.groupBy("transport_id", month_start(F.col("started_at")).alias("month"), "vehicle_tariff_id", "order_tariff_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    mismatch = F.col("order_tariff_id") != F.col("vehicle_tariff_id")
    per_month = per_tariff.groupBy("transport_id", "month", "vehicle_tariff_id").agg(
        F.sum("n").alias("n_rides"),
        F.sum(F.when(mismatch, F.col("n"))).alias("n_mismatch"),
        F.max_by("order_tariff_id", F.when(mismatch, F.struct("n", -F.col("order_tariff_id")))).alias("main_order_tariff_id"),
    ).where("n_mismatch > 0")
    # Consecutive months share the difference between their number and their place in the vehicle's list.
    vehicle = Window.partitionBy("transport_id")
    place = F.row_number().over(vehicle.orderBy("month"))
    listed = per_month.withColumn("_run", F.year("month") * 12 + F.month("month") - place).withColumn("_months", F.count(F.lit(1)).over(vehicle))
    in_row = F.row_number().over(Window.partitionBy("transport_id", "_run").orderBy("month"))
    return listed.where("_months >= 2").select(
        "transport_id",
        "month",
        "vehicle_tariff_id",
        "n_rides",
        "n_mismatch",
        _safe_div(F.col("n_mismatch"), F.col("n_rides")).alias("mismatch_share"),
        "main_order_tariff_id",
        in_row.alias("months_in_row"),
    )


def driver_rating_distribution(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Drivers per rating band (unrated, below 3, 3 to 4, above 4), all four bands always present."""
    t = Tables.of(spark, data_dir)
    rated = ratings.driver_rating(t.driver, distinct_rides(t.ride), distinct_feedback(t.feedback))
    band = ratings.rating_band(F.col("rating"))
    counts = rated.agg(
        F.count(F.lit(1)).alias("total"),
        *(F.count_if(band == b).alias(b) for b in ratings.RATING_BANDS),
    )
    stack = ", ".join(f"'{b}', `{b}`" for b in ratings.RATING_BANDS)
    rows = counts.select("total", F.expr(f"stack({len(ratings.RATING_BANDS)}, {stack}) as (band, n_drivers)"))
    return rows.select(
        "band", F.col("n_drivers").cast("bigint").alias("n_drivers"), _safe_div(F.col("n_drivers"), F.col("total")).alias("share")
    )


def low_rated_rides(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Reviews scoring 1 or 2 on known rides, with driver, vehicle, tariff and cleaned review text."""
    t = Tables.of(spark, data_dir)
    low = distinct_feedback(t.feedback).where(F.col("score").isin(1, 2))
    rides = distinct_rides(t.ride).select("ride_id", "order_id", "driver_id", "transport_id")
    orders = distinct_bookings(t.booking).select("order_id", "tariff_id")
    joined = low.join(rides, "ride_id").join(orders, "order_id", "left")
    return joined.select(
        "feedback_id", "ride_id", "score", "driver_id", "transport_id", "tariff_id",
        clean_comment(F.col("comment")).alias("comment"), "created_at",
    )


def _ride_score_totals(t: Tables) -> DataFrame:
    """Per reviewed ride: counted scores, their sum and the count of each score."""
    fb = distinct_feedback(t.feedback).where(F.col("score").between(1, 5))
    return fb.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("n_scores"),
        F.sum("score").cast("bigint").alias("score_sum"),
        *(F.count_if(F.col("score") == k).alias(f"n_score_{k}") for k in range(1, 6)),
    )


def detail_rows(t: Tables) -> DataFrame:
    scores = _ride_score_totals(t).select("ride_id", "n_scores", "score_sum")
    rides = _accepted(t).join(scores, "ride_id", "left")
    return rides.select(
        "ride_id", "order_id", "client_id", "ordered_at", "driver_id", "transport_id", "model_id",
        F.col("order_tariff_id").alias("tariff_id"), "discount_id", "distance_km", "services_total",
        "total_price", F.coalesce("score_sum", F.lit(0)).cast("bigint").alias("score_sum"),
        F.coalesce("n_scores", F.lit(0)).cast("bigint").alias("n_scores"), "started_at", "price_per_km", "rate",
        "discount_name",
    )


def ride_details(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """One wide row per accepted ride: order, client, driver, vehicle, model, tariff, discount, price, reviews."""
    return detail_rows(Tables.of(spark, data_dir)).drop("started_at", "price_per_km", "rate", "discount_name")


def driver_efficiency(
    spark: SparkSession, data_dir: str | Tables, start: str = "2024-01-01 00:00:00", end: str = "2025-01-01 00:00:00"
) -> DataFrame:
    """Per driver over [start, end) of ride start: rides, km, revenue, revenue per km, rating, revenue rank."""
    t = Tables.of(spark, data_dir)
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    rides = detail_rows(t).where((F.col("started_at") >= lo) & (F.col("started_at") < hi))
    per_driver = rides.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("n_rides"),
        F.sum("distance_km").alias("total_km"),
        F.sum("total_price").alias("revenue"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("n_scores").alias("n_scores"),
    )
    out = t.driver.select("driver_id").join(per_driver, "driver_id", "left").select(
        "driver_id",
        F.coalesce("n_rides", F.lit(0)).cast("bigint").alias("n_rides"),
        F.coalesce("total_km", F.lit(0.0)).alias("total_km"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        "score_sum",
        "n_scores",
    )
    out = out.select(
        "driver_id", "n_rides", "total_km", "revenue",
        _safe_div(F.col("revenue"), F.col("total_km")).alias("revenue_per_km"),
        F.when(F.col("n_scores") > 0, F.col("score_sum") / F.col("n_scores")).alias("rating"),
    )
    return dense_rank_desc(spark, out, "revenue", "revenue_rank")


def driver_top_revenue(spark: SparkSession, data_dir: str | Tables, top_n: int = 10) -> DataFrame:
    """The ``top_n`` drivers by revenue over all accepted rides; ties go to the smaller driver_id."""
    t = Tables.of(spark, data_dir)
    per_driver = _accepted(t).where(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.coalesce(F.sum("total_price"), F.lit(0.0)).alias("revenue"), F.count(F.lit(1)).alias("n_rides")
    )
    # orderBy + limit plans a per-partition top-k followed by a small merge.
    top = per_driver.orderBy(F.col("revenue").desc(), F.col("driver_id")).limit(top_n)
    pos = Window.orderBy(F.col("revenue").desc(), F.col("driver_id"))
    return top.select(F.row_number().over(pos).cast("int").alias("position"), "driver_id", "revenue", "n_rides")


# ---------------------------------------------------------------- satisfaction


def _satisfaction(rides: DataFrame, key: str) -> DataFrame:
    agg = rides.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rides"),
        F.count_if(F.col("n_scores") > 0).alias("n_reviewed"),
        F.sum("n_scores").alias("n_scores"),
        F.sum("score_sum").alias("score_sum"),
        *(F.sum(f"n_score_{k}").alias(f"n_score_{k}") for k in range(1, 6)),
    )
    return agg


def _satisfaction_columns(df: DataFrame, key: str) -> DataFrame:
    counts = ["n_rides", "n_reviewed", "n_scores"] + [f"n_score_{k}" for k in range(1, 6)]
    df = df.select(key, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts), "score_sum")
    return df.select(
        key, "n_rides", "n_reviewed", "n_scores",
        _safe_div(F.col("score_sum"), F.col("n_scores")).alias("mean_score"),
        *(f"n_score_{k}" for k in range(1, 6)),
        _safe_div(F.col("n_score_4") + F.col("n_score_5"), F.col("n_scores")).alias("share_high"),
        _safe_div(F.col("n_reviewed"), F.col("n_rides")).alias("share_reviewed"),
    )


def _rides_with_scores(t: Tables) -> DataFrame:
    checked = tariff_check(distinct_rides(t.ride), distinct_bookings(t.booking), t.vehicle)
    accepted = checked.where(F.col("status") == "accepted").select("ride_id", "order_id", "order_tariff_id")
    scores = _ride_score_totals(t)
    zero = {c: 0 for c in scores.columns if c != "ride_id"}
    return accepted.join(scores, "ride_id", "left").fillna(zero)


def client_satisfaction_by_client(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Per client: reviews of their accepted rides, mean score, score counts and shares."""
    t = Tables.of(spark, data_dir)
    clients = distinct_bookings(t.booking).select("order_id", "client_id")
    rides = _rides_with_scores(t).join(clients, "order_id").where(F.col("client_id").isNotNull())
    return _satisfaction_columns(_satisfaction(rides, "client_id"), "client_id")


def client_satisfaction_by_tariff(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Per tariff: reviews of accepted rides, mean score, score counts and shares."""
    t = Tables.of(spark, data_dir)
    rides = _rides_with_scores(t).withColumnRenamed("order_tariff_id", "tariff_id")
    return _satisfaction_columns(_satisfaction(rides, "tariff_id"), "tariff_id")


def client_satisfaction_by_service_type(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Per extra service: reviews of accepted rides whose order had it; every service listed."""
    t = Tables.of(spark, data_dir)
    kinds = t.order_service.where(F.col("service_type_id").isNotNull()).select(
        "order_id", "service_type_id"
    ).distinct()
    rides = _rides_with_scores(t).join(kinds, "order_id")
    agg = _satisfaction(rides, "service_type_id")
    return _satisfaction_columns(t.service_type.select("service_type_id").join(agg, "service_type_id", "left"), "service_type_id")


# ---------------------------------------------------------------- order trends


def _order_trends(t: Tables, period, name: str, step: str) -> DataFrame:
    orders = distinct_bookings(t.booking).select("order_id", "client_id", period.alias(name))
    with_ride = distinct_rides(t.ride).select("order_id").distinct().withColumn("_ride", F.lit(1))
    per = orders.join(with_ride, "order_id", "left").groupBy(name).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("client_id").alias("n_clients"),
        F.count("_ride").alias("n_with_ride"),
    )
    # The calendar spans first to last period; its size is bounded by the time span.
    calendar = orders.agg(F.min(name).alias("lo"), F.max(name).alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr(f"interval 1 {step}"))).alias(name)
    )
    filled = calendar.join(per, name, "left").select(
        name, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_orders", "n_clients", "n_with_ride"))
    )
    order = Window.orderBy(name)
    return filled.select(
        name, "n_orders", "n_clients", "n_with_ride",
        _safe_div(F.col("n_with_ride"), F.col("n_orders")).alias("ride_share"),
        (F.col("n_orders") - F.lag("n_orders").over(order)).alias("orders_change"),
    )


def order_trends_daily(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Per local day: orders, clients, share that became rides and change from the previous day."""
    return _order_trends(Tables.of(spark, data_dir), F.to_date("ordered_at"), "day", "day")


def order_trends_weekly(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Per week (Monday start): orders, clients, share that became rides and change from the previous week."""
    return _order_trends(Tables.of(spark, data_dir), F.date_trunc("week", F.col("ordered_at")).cast("date"), "week_start", "week")


def order_trends_monthly(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Per month: orders, clients, share that became rides and change from the previous month."""
    return _order_trends(Tables.of(spark, data_dir), month_start(F.col("ordered_at")), "month", "month")


# ---------------------------------------------------------------- revenue


def _revenue_rides(t: Tables) -> DataFrame:
    """Accepted rides with a price, with month, fare, services, discount and net."""
    rides = _accepted(t).where(F.col("total_price").isNotNull())
    return rides.select(
        "ride_id", "order_id", "client_id", "driver_id", "transport_id", "model_id", "started_at",
        F.col("order_tariff_id").alias("tariff_id"), month_start(F.col("ordered_at")).alias("month"),
        "discount_name", "distance_km", "total_price",
        _fare(F.col("distance_km"), F.col("price_per_km")).alias("fare"),
        F.col("services_total").cast("double").alias("services"),
        _discount_given(F.col("distance_km"), F.col("price_per_km"), F.col("services_total"), F.col("rate")).alias("discount"),
    )


def summary_rows(t: Tables) -> DataFrame:
    rides = _revenue_rides(t)
    rolled = rides.rollup("month", "tariff_id").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("n_rides"),
        F.sum("fare").alias("fare"),
        F.sum("services").alias("services"),
        F.sum("discount").alias("discount"),
        F.sum("total_price").alias("net"),
    )
    level = F.when(F.col("_g") == 0, F.lit("month_tariff")).when(F.col("_g") == 1, F.lit("month")).otherwise(F.lit("total"))
    return rolled.select(level.alias("level"), "month", "tariff_id", "n_rides", "fare", "services", "discount", "net")


def management_summary(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Per month and tariff, month subtotals and a grand total of rides, fare, services, discount and net."""
    t = Tables.of(spark, data_dir)
    return _write(spark, summary_rows(t), "management_summary")


def discount_usage_monthly(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Per month and discount: orders that earned it, their priced rides and the money given away."""
    from farebox.operators.discounts import assign_discount

    t = Tables.of(spark, data_dir)
    orders = assign_discount(distinct_bookings(t.booking), t.discount).where(F.col("discount_name").isNotNull())
    per_orders = orders.groupBy(month_start(F.col("ordered_at")).alias("month"), "discount_name").agg(
        F.count(F.lit(1)).alias("n_orders")
    )
    per_rides = _revenue_rides(t).where(F.col("discount_name").isNotNull()).groupBy("month", "discount_name").agg(
        F.count(F.lit(1)).alias("n_priced_rides"), F.sum("discount").alias("discount_amount")
    )
    return per_orders.join(per_rides, ["month", "discount_name"], "left").select(
        "month", "discount_name", "n_orders",
        F.coalesce("n_priced_rides", F.lit(0)).cast("bigint").alias("n_priced_rides"),
        F.coalesce("discount_amount", F.lit(0.0)).alias("discount_amount"),
    )


def service_popularity(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Per service type: charges, orders charged and gross earnings; share of all priced charges."""
    t = Tables.of(spark, data_dir)
    charges = t.order_service.join(t.service_type.select("service_type_id", "price"), "service_type_id")
    per = charges.groupBy("service_type_id").agg(
        F.count(F.lit(1)).alias("n_charges"),
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("price").cast("decimal(18,2)").alias("gross"),
    )
    out = t.service_type.select("service_type_id", "name").join(per, "service_type_id", "left").select(
        "service_type_id", "name",
        F.coalesce("n_charges", F.lit(0)).cast("bigint").alias("n_charges"),
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce("gross", _zero_dec()).alias("gross"),
    )
    total = F.sum("n_charges").over(Window.partitionBy())
    return out.withColumn("share_of_charges", _safe_div(F.col("n_charges"), total))


def model_usage(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Per vehicle model: fleet size, accepted rides, km and revenue."""
    t = Tables.of(spark, data_dir)
    fleet = t.vehicle.where(F.col("model_id").isNotNull()).groupBy("model_id").agg(F.count(F.lit(1)).alias("n_vehicles"))
    rides = _accepted(t).where(F.col("model_id").isNotNull()).groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_rides"), F.sum("distance_km").alias("total_km"), F.sum("total_price").alias("revenue")
    )
    return t.vehicle_model.select("model_id", "name").join(fleet, "model_id", "left").join(rides, "model_id", "left").select(
        "model_id", "name",
        F.coalesce("n_vehicles", F.lit(0)).cast("bigint").alias("n_vehicles"),
        F.coalesce("n_rides", F.lit(0)).cast("bigint").alias("n_rides"),
        F.coalesce("total_km", F.lit(0.0)).alias("total_km"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def tariff_revenue_per_km(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Per tariff: priced rides, km, revenue, revenue per km and mean price."""
    t = Tables.of(spark, data_dir)
    per = _revenue_rides(t).groupBy("tariff_id").agg(
        F.count(F.lit(1)).alias("n_rides"), F.sum("distance_km").alias("total_km"), F.sum("total_price").alias("revenue")
    )
    out = t.tariff.select("tariff_id", "name").join(per, "tariff_id", "left").select(
        "tariff_id", "name",
        F.coalesce("n_rides", F.lit(0)).cast("bigint").alias("n_rides"),
        F.coalesce("total_km", F.lit(0.0)).alias("total_km"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )
    return out.select(
        "*",
        _safe_div(F.col("revenue"), F.col("total_km")).alias("revenue_per_km"),
        _safe_div(F.col("revenue"), F.col("n_rides")).alias("mean_price"),
    )


def statement_rows(t: Tables) -> DataFrame:
    rides = _revenue_rides(t).where(F.col("client_id").isNotNull())
    return rides.groupBy("client_id", "month").agg(
        F.count(F.lit(1)).alias("n_rides"),
        F.sum("distance_km").alias("total_km"),
        F.sum("services").alias("services"),
        F.sum("discount").alias("discount"),
        F.sum("total_price").alias("amount_due"),
    )


def client_monthly_statement(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Per client and month: accepted rides, km, services, discounts and amount due; written by month."""
    t = Tables.of(spark, data_dir)
    statement = statement_rows(t)
    # Range partitioning splits a busy month over several files, each a narrow band of clients.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = statement.repartitionByRange(parts, "month", "client_id").sortWithinPartitions("month", "client_id")
    written = _write(spark, laid_out, "client_statements", partition_by="month")
    return written.select("client_id", F.col("month").cast("date").alias("month"), "n_rides", "total_km", "services", "discount", "amount_due")


def revenue_reconciliation(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Per month: priced revenue against the management summary and the client statements."""
    t = price_once(Tables.of(spark, data_dir))  # the rides are read four times
    rides = _revenue_rides(t)
    priced = rides.groupBy("month").agg(F.sum("total_price").alias("priced_total"))
    summary = summary_rows(t).where(F.col("level") == "month").select("month", F.col("net").alias("summary_total"))
    statements = statement_rows(t).groupBy("month").agg(F.sum("amount_due").alias("_billed"))
    anonymous = rides.where(F.col("client_id").isNull()).groupBy("month").agg(F.sum("total_price").alias("_anon"))
    joined = (
        priced.join(summary, "month", "left").join(statements, "month", "left").join(anonymous, "month", "left")
    )
    client_total = F.coalesce("_billed", F.lit(0.0)) + F.coalesce("_anon", F.lit(0.0))
    out = joined.select("month", "priced_total", "summary_total", client_total.alias("client_total"))
    diff = F.greatest(
        F.abs(F.col("priced_total") - F.col("summary_total")), F.abs(F.col("priced_total") - F.col("client_total"))
    )
    return out.withColumn("difference", diff).withColumn(
        "ok", F.col("difference") <= F.lit(1e-6) * F.col("priced_total")
    )


def client_lifetime_value(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Per client: orders, accepted rides, money spent, mean price, first and last ride."""
    t = Tables.of(spark, data_dir)
    orders = distinct_bookings(t.booking).where(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_orders")
    )
    rides = _accepted(t).where(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_rides"),
        F.sum("total_price").alias("total_spent"),
        F.count("total_price").alias("_n_priced"),
        F.min("started_at").alias("first_ride_at"),
        F.max("started_at").alias("last_ride_at"),
    )
    out = t.client.select("client_id").join(orders, "client_id", "left").join(rides, "client_id", "left")
    return out.select(
        "client_id",
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce("n_rides", F.lit(0)).cast("bigint").alias("n_rides"),
        F.coalesce("total_spent", F.lit(0.0)).alias("total_spent"),
        _safe_div(F.col("total_spent"), F.col("_n_priced")).alias("mean_price"),
        "first_ride_at", "last_ride_at",
    )


def vehicle_utilization(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Per vehicle: rides, distinct drivers, km, revenue and rides rejected for a wrong or missing tariff."""
    t = Tables.of(spark, data_dir)
    checked = checked_rides(t)
    per = checked.groupBy("transport_id").agg(
        F.count(F.lit(1)).alias("n_rides"),
        F.count_distinct("driver_id").alias("n_drivers"),
        F.count_if(F.col("reason").isin("tariff_mismatch", "missing_tariff")).alias("n_mismatch"),
        F.sum("distance_km").alias("total_km"),
        F.sum("total_price").alias("revenue"),
    )
    return t.vehicle.select("transport_id").join(per, "transport_id", "left").select(
        "transport_id",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rides", "n_drivers", "n_mismatch")),
        F.coalesce("total_km", F.lit(0.0)).alias("total_km"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


# ---------------------------------------------------------------- clients and demand


def client_cohort_retention(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Share of each first-order cohort that orders again in each later month."""
    t = Tables.of(spark, data_dir)
    active = (
        distinct_bookings(t.booking).where(F.col("client_id").isNotNull())
        .select("client_id", month_start(F.col("ordered_at")).alias("month")).distinct()
    )
    cohorts = active.groupBy("client_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = active.join(cohorts, "client_id").groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset")
    ).agg(F.count(F.lit(1)).alias("n_active"))
    # The last month with any order is one scalar; reading it back costs one tiny aggregate.
    last_month = active.agg(F.max("month")).collect()[0][0]
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(F.lit(last_month), "cohort_month").cast("int"))).alias("month_offset"),
    )
    out = grid.join(activity, ["cohort_month", "month_offset"], "left").select(
        "cohort_month", "month_offset", F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.coalesce("n_active", F.lit(0)).cast("bigint").alias("n_active"),
    )
    return out.withColumn("retention", _safe_div(F.col("n_active"), F.col("cohort_size")))


def inactive_clients(spark: SparkSession, data_dir: str | Tables, as_of: str = "2025-01-01 00:00:00", days: int = 90) -> DataFrame:
    """Clients who never ordered or whose last order is more than ``days`` days before ``as_of``."""
    t = Tables.of(spark, data_dir)
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    last = distinct_bookings(t.booking).where(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.max("ordered_at").alias("last_ordered_at")
    )
    out = t.client.select("client_id").join(last, "client_id", "left").select(
        "client_id", F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"), "last_ordered_at"
    )
    stale = F.col("last_ordered_at") < F.timestamp_add("DAY", F.lit(-days), cutoff)
    return out.where((F.col("n_orders") == 0) | stale).select(
        "client_id", "n_orders", "last_ordered_at",
        F.datediff(F.to_date(cutoff), F.to_date("last_ordered_at")).cast("int").alias("days_inactive"),
    )


def hourly_demand_profile(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Orders per weekday (1 = Monday) and hour with their share; all 168 slots listed."""
    t = Tables.of(spark, data_dir)
    with_ride = distinct_rides(t.ride).select("order_id").distinct().withColumn("_ride", F.lit(1))
    orders = distinct_bookings(t.booking).select(
        "order_id", (F.weekday("ordered_at") + 1).alias("weekday"), F.hour("ordered_at").alias("hour")
    ).join(with_ride, "order_id", "left")
    per = orders.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("n"), F.count("_ride").alias("r"))
    slots = spark.range(7 * 24).select(
        (F.col("id") / 24 + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    out = slots.join(per, ["weekday", "hour"], "left").select(
        "weekday", "hour", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce("r", F.lit(0)).cast("bigint").alias("n_with_ride"),
    )
    total = F.sum("n_orders").over(Window.partitionBy())
    return out.select("weekday", "hour", "n_orders", _safe_div(F.col("n_orders"), total).alias("share"), "n_with_ride")


def _valid_trips(t: Tables, need_end: bool) -> DataFrame:
    b = distinct_bookings(t.booking)
    ok = valid_point(F.col("start_lon"), F.col("start_lat"))
    if need_end:
        ok = ok & valid_point(F.col("end_lon"), F.col("end_lat"))
    b = b.where(ok)
    return with_geodesic_km(b, "distance_km", "start_lon", "start_lat", "end_lon", "end_lat")


def start_zone_demand(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Orders per 0.01-degree pickup cell, distinct clients and mean trip length."""
    trips = _valid_trips(Tables.of(spark, data_dir), need_end=False)
    return trips.groupBy(grid_cell(F.col("start_lon")).alias("zone_x"), grid_cell(F.col("start_lat")).alias("zone_y")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("client_id").alias("n_clients"),
        F.avg("distance_km").alias("mean_distance_km"),
    )


def origin_destination_matrix(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Orders between pairs of 0.01-degree cells with mean trip length."""
    trips = _valid_trips(Tables.of(spark, data_dir), need_end=True)
    return trips.groupBy(
        grid_cell(F.col("start_lon")).alias("from_x"), grid_cell(F.col("start_lat")).alias("from_y"),
        grid_cell(F.col("end_lon")).alias("to_x"), grid_cell(F.col("end_lat")).alias("to_y"),
    ).agg(F.count(F.lit(1)).alias("n_orders"), F.avg("distance_km").alias("mean_distance_km"))


def home_distances(t: Tables, join: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> DataFrame:
    """``client_id, home_km`` of each distinct order with a valid start whose client has a valid home."""
    homes = t.client.where(valid_point(F.col("home_lon"), F.col("home_lat"))).select("client_id", "home_lon", "home_lat")
    starts = distinct_bookings(t.booking).where(
        F.col("client_id").isNotNull() & valid_point(F.col("start_lon"), F.col("start_lat"))
    ).select("order_id", "client_id", "start_lon", "start_lat")
    joined = join(starts, homes) if join else starts.join(homes, "client_id")
    return with_geodesic_km(joined, "home_km", "start_lon", "start_lat", "home_lon", "home_lat").select("client_id", "home_km")


def trips_from_home(spark: SparkSession, data_dir: str | Tables, radius_km: float = 0.5) -> DataFrame:
    """Per client with a valid home: orders starting within ``radius_km`` of home and mean home distance."""
    # One account may place a large share of all bookings: salt its rows.
    measured = home_distances(Tables.of(spark, data_dir), lambda a, b: salted_join(a, b, "client_id", spread_by="order_id"))
    per = measured.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("home_km") <= radius_km).alias("n_from_home"),
        F.avg("home_km").alias("mean_home_distance_km"),
    )
    return per.select(
        "client_id", "n_orders", "n_from_home", _safe_div(F.col("n_from_home"), F.col("n_orders")).alias("home_share"),
        "mean_home_distance_km",
    )


def _busy_minutes(started, finished):
    minutes = (local_micros(finished) - local_micros(started)).cast("double") / 60_000_000.0
    return F.when(finished > started, minutes)


def driver_shift_rows(rides: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Tag each ride of a driver with its shift: a new shift starts after a gap of ``gap_minutes`` or more."""
    w = Window.partitionBy("driver_id").orderBy("started_at", "ride_id")
    prev = F.lag("started_at").over(w)
    gap = F.timestamp_diff("MICROSECOND", prev, F.col("started_at"))
    new_shift = F.when(prev.isNull() | (gap >= gap_minutes * 60_000_000), 1).otherwise(0)
    tagged = rides.withColumn("_new", new_shift)
    return tagged.withColumn("shift_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def driver_shifts(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Shifts per driver: first and last ride start, rides, last finish and minutes on trips."""
    t = Tables.of(spark, data_dir)
    rides = distinct_rides(t.ride).where(F.col("driver_id").isNotNull())
    tagged = driver_shift_rows(rides)
    return tagged.groupBy("driver_id", "shift_no").agg(
        F.min("started_at").alias("shift_start"),
        F.max("started_at").alias("last_start"),
        F.count(F.lit(1)).alias("n_rides"),
        F.max("finished_at").alias("shift_end"),
        F.coalesce(F.sum(_busy_minutes(F.col("started_at"), F.col("finished_at"))), F.lit(0.0)).alias("busy_minutes"),
    ).drop("shift_no")


def driver_daily_utilization(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Per driver and start day: rides, minutes on trips, accepted rides and their revenue."""
    t = Tables.of(spark, data_dir)
    rides = checked_rides(t).where(F.col("driver_id").isNotNull())
    return rides.groupBy("driver_id", F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rides"),
        F.coalesce(F.sum(_busy_minutes(F.col("started_at"), F.col("finished_at"))), F.lit(0.0)).alias("busy_minutes"),
        F.count_if(F.col("status") == "accepted").alias("n_accepted"),
        F.coalesce(F.sum("total_price"), F.lit(0.0)).alias("revenue"),
    )


def unfulfilled_bookings(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Orders that never became a ride, per month, tariff and channel."""
    t = Tables.of(spark, data_dir)
    served = t.ride.select("order_id").distinct().withColumn("_ride", F.lit(1))
    orders = distinct_bookings(t.booking).join(served, "order_id", "left")
    per = orders.groupBy(
        month_start(F.col("ordered_at")).alias("month"), "tariff_id", normalize_channel(F.col("channel")).alias("channel")
    ).agg(F.count(F.lit(1)).alias("n_orders"), F.count_if(F.col("_ride").isNull()).alias("n_unfulfilled"))
    return per.withColumn("unfulfilled_share", _safe_div(F.col("n_unfulfilled"), F.col("n_orders")))


def channel_mix_monthly(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Orders per month and normalised channel with each channel's share of the month."""
    t = Tables.of(spark, data_dir)
    per = distinct_bookings(t.booking).groupBy(
        month_start(F.col("ordered_at")).alias("month"), normalize_channel(F.col("channel")).alias("channel")
    ).agg(F.count(F.lit(1)).alias("n_orders"))
    month_total = F.sum("n_orders").over(Window.partitionBy("month"))
    return per.withColumn("share", _safe_div(F.col("n_orders"), month_total))


def late_booking_arrivals(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Bookings received more than an hour after they were placed, per month and channel."""
    from farebox.functions.timeutil import local_to_utc_micros

    t = Tables.of(spark, data_dir)
    b = distinct_bookings(t.booking)
    delay_h = (F.unix_micros("received_at") - local_to_utc_micros(F.col("ordered_at"))).cast("double") / 3.6e9
    rows = b.select(
        month_start(F.col("ordered_at")).alias("month"), normalize_channel(F.col("channel")).alias("channel"),
        delay_h.alias("delay_h"),
    )
    per = rows.groupBy("month", "channel").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("delay_h") > 1.0).alias("n_late"),
        F.max("delay_h").alias("max_delay_hours"),
    )
    return per.select("month", "channel", "n_orders", "n_late", _safe_div(F.col("n_late"), F.col("n_orders")).alias("late_share"), "max_delay_hours")


def driver_rating_monthly(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """Per driver and UTC month of review: scores that month and the running rating."""
    t = Tables.of(spark, data_dir)
    scores = ratings.counted_scores(distinct_feedback(t.feedback), distinct_rides(t.ride))
    per = scores.groupBy("driver_id", month_start(utc_wall_clock(F.col("created_at"))).alias("month")).agg(
        F.count(F.lit(1)).alias("n_scores"), F.sum("score").alias("_sum")
    )
    # One row per driver and month: a driver's group is bounded by the time span.
    running = Window.partitionBy("driver_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per.select(
        "driver_id", "month", "n_scores", (F.col("_sum") / F.col("n_scores")).alias("mean_score"),
        F.sum("n_scores").over(running).alias("cumulative_n"),
        (F.sum("_sum").over(running) / F.sum("n_scores").over(running)).alias("cumulative_rating"),
    )
