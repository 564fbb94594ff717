"""Approximate summaries, repeatable samples, demand hotspots and predictive models.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles)
merge map-side, so they cost one pass however large a group is.  Models are
trained with Spark ML on features aggregated by Spark; only model
coefficients and cluster centres (a fixed, small number of values) ever reach
the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.geo import CLUSTER_LON_SCALE, grid_cell, valid_point
from farebox.functions.timeutil import local_micros
from farebox.operators.dedupe import distinct_bookings, distinct_feedback, distinct_rides
from farebox.plans.common import checked_rides, materialize
from farebox.sources.tables import Tables

QUANTILES = (0.5, 0.9, 0.99)
# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_clients_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per local day: exact orders and a HyperLogLog estimate of distinct ordering clients."""
    b = distinct_bookings(Tables(spark, data_dir).booking)
    return b.groupBy(F.to_date("ordered_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.approx_count_distinct("client_id", rsd).cast("bigint").alias("approx_clients"),
    )


def _accepted(t: Tables) -> DataFrame:
    return checked_rides(t).where(F.col("status") == "accepted")


def _quantiles_by_tariff(t: Tables, value: str, prefix: str, unit: str) -> DataFrame:
    rides = _accepted(t).where(F.col(value).isNotNull())
    q = F.percentile_approx(value, list(QUANTILES), QUANTILE_ACCURACY)
    agg = rides.groupBy(F.col("order_tariff_id").alias("tariff_id")).agg(
        F.count(F.lit(1)).alias("n_rides"), q.alias("_q")
    )
    names = [f"{prefix}{int(round(p * 100))}_{unit}" for p in QUANTILES]
    return agg.select("tariff_id", "n_rides", *(F.col("_q")[i].alias(n) for i, n in enumerate(names)))


def approx_distance_quantiles_by_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile trip distance per tariff over accepted rides."""
    return _quantiles_by_tariff(Tables(spark, data_dir), "distance_km", "p", "km")


def approx_fare_quantiles_by_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile final price per tariff over accepted rides."""
    return _quantiles_by_tariff(Tables(spark, data_dir), "total_price", "p", "price")


def approx_top_start_zones(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """The busiest 0.01-degree pickup cells with their order counts, in one pass over bookings.

    Counts per cell are combined map-side, so the shuffle carries one row per
    cell and partition; the top-k is taken per partition and then merged.
    """
    b = distinct_bookings(Tables(spark, data_dir).booking).where(valid_point(F.col("start_lon"), F.col("start_lat")))
    cells = b.groupBy(grid_cell(F.col("start_lon")).alias("zone_x"), grid_cell(F.col("start_lat")).alias("zone_y")).agg(
        F.count(F.lit(1)).alias("est_orders")
    )
    return cells.orderBy(F.col("est_orders").desc(), "zone_x", "zone_y").limit(top_n)


def bernoulli_pick(key, fraction: float, seed: int):
    """True for a repeatable pseudo-random ``fraction`` of keys; depends only on key and seed."""
    u = F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    return u < fraction


def sample_rides_for_audit(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A repeatable Bernoulli sample of accepted rides, independent of partitioning."""
    rides = _accepted(Tables(spark, data_dir))
    return rides.where(bernoulli_pick(F.col("ride_id"), fraction, seed)).select(
        "ride_id", F.col("order_tariff_id").alias("tariff_id"), "driver_id", "distance_km", "total_price"
    )


# ---------------------------------------------------------------- hotspots


def _nearest(centres: list[tuple[float, float]]):
    """Column expression: index of the nearest centre, ties to the lower index."""
    dists = F.array(*[(F.col("x") - cx) ** 2 + (F.col("y") - cy) ** 2 for cx, cy in centres])
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


class _Descent:
    """Chooses the centres to try next from the means found so far, by BFGS on the summed squared distance."""

    def __init__(self):
        self._turn = self._refused = 0
        self._best = None  # centres with the smallest sum so far, their means, slope and sum
        self._plain = True

    def next(self, centres: list, means: list, sizes: list[int], total: float) -> list[tuple[float, float]]:
        at, mean, weight = np.ravel(centres), np.ravel(means), 2.0 * np.repeat(sizes, 2)
        slope = weight * (at - mean)
        if self._best is None:
            self._inverse = np.diag(1 / weight)  # with it a step leads to the means
        else:
            step, bend = at - self._best[0], slope - self._best[2]
            if step @ bend > 0:
                turned = np.eye(len(at)) - np.outer(step, bend) / (step @ bend)
                self._inverse = turned @ self._inverse @ turned.T + np.outer(step, step) / (step @ bend)
        # A move to the means cannot raise the sum, but for rounding.
        if self._plain or total <= self._best[3]:
            self._best, self._refused = (at, mean, slope, total), 0
        else:
            self._refused += 1
        if self._refused == 3:
            self._inverse, self._refused = np.diag(1 / weight), 0
            self._plain = True
        else:
            self._turn += 1
            self._plain = self._turn % 4 == 0  # only such moves end exactly at the means
        chosen = self._best[1] if self._plain else self._best[0] - self._inverse @ self._best[2]
        return [(float(x), float(y)) for x, y in chosen.reshape(-1, 2)]


def kmeans_fixed_point(
    spark: SparkSession, points: DataFrame, k: int, seed: int = 7, max_rounds: int = 200, tol: float = 1e-9
) -> tuple[list[tuple[float, float]], DataFrame]:
    """Move centres until each is the mean of its nearest points.

    Starts from Spark ML's k-means|| result; each round is one distributed
    pass that returns k means and the summed squared distance.  Moving every
    centre to its mean (Lloyd's step) never raises that sum but takes more and
    more rounds the more points there are.  So most rounds take a longer,
    quasi-Newton (BFGS) step instead, kept only if the sum does not rise.
    Rounds stop when no centre is farther than ``tol`` from its mean (sums
    arrive in varying order, so the last bits may wobble).  A centre without
    points moves to the point farthest from its own centre.
    Returns the centres and the assigned points; raises ``RuntimeError`` when
    ``max_rounds`` do not reach a fixed point.
    """
    points = points.cache()
    features = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_rounds, tol=0.0, featuresCol="features").fit(features)
    centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    path = _Descent()
    for _ in range(max_rounds):
        gap = F.array_min(F.array(*[(F.col("x") - cx) ** 2 + (F.col("y") - cy) ** 2 for cx, cy in centres]))
        means = (
            points.select("x", "y", gap.alias("gap"), _nearest(centres).alias("cluster_id"))
            .groupBy("cluster_id")
            .agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.count(F.lit(1)).alias("n"), F.sum("gap").alias("gap"))
            .collect()
        )
        found = {r["cluster_id"]: (r["x"], r["y"]) for r in means}
        new = [found.get(i, centres[i]) for i in range(k)]
        empty = [i for i in range(k) if i not in found]
        if empty:
            far = points.agg(F.max(F.struct(gap.alias("gap"), "x", "y")).alias("p")).collect()[0]["p"]
            if far is not None and far["gap"] > 0:  # else there are fewer different points than centres
                new[empty[0]] = (far["x"], far["y"])
        shift = max(max(abs(a[0] - b[0]), abs(a[1] - b[1])) for a, b in zip(new, centres))
        if shift <= tol:
            centres = new
            break
        if empty:
            centres, path = new, _Descent()
        else:
            sizes = {r["cluster_id"]: r["n"] for r in means}
            centres = path.next(centres, new, [sizes[i] for i in range(k)], sum(r["gap"] for r in means))
    else:
        raise RuntimeError(f"k-means did not settle within {max_rounds} rounds")
    return centres, points.withColumn("cluster_id", _nearest(centres))


def pickup_hotspot_clusters(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Twelve pickup hotspots: a k-means fixed point over valid start points of distinct bookings."""
    b = distinct_bookings(Tables(spark, data_dir).booking).where(valid_point(F.col("start_lon"), F.col("start_lat")))
    points = materialize(
        spark, b.select((F.col("start_lon") * CLUSTER_LON_SCALE).alias("x"), F.col("start_lat").alias("y")), "pickup_points"
    )
    centres, assigned = kmeans_fixed_point(spark, points, k)
    counts = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_orders"))
    centre_rows = spark.createDataFrame(
        [(i, cx / CLUSTER_LON_SCALE, cy) for i, (cx, cy) in enumerate(centres)],
        "cluster_id int, center_lon double, center_lat double",
    )
    return centre_rows.join(counts, "cluster_id", "left").select(
        "cluster_id", "center_lon", "center_lat", F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders")
    )


# ---------------------------------------------------------------- models


def _fit_and_score(train: DataFrame, score: DataFrame, numeric: list[str], categorical: list[str], label: str, out: str):
    indexed = [f"{c}_ix" for c in categorical]
    encoded = [f"{c}_oh" for c in categorical]
    stages = [
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep") if categorical else None,
        VectorAssembler(inputCols=numeric, outputCol="_num", handleInvalid="keep"),
        StandardScaler(inputCol="_num", outputCol="_num_s"),
        VectorAssembler(inputCols=["_num_s", *encoded], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label, regParam=0.01, maxIter=100),
    ]
    model = Pipeline(stages=[s for s in stages if s is not None]).fit(train)
    return model.transform(score).withColumn(out, vector_to_array("probability")[1])


def feedback_score_model(spark: SparkSession, data_dir: str, cutoff: str = "2024-10-01 00:00:00") -> DataFrame:
    """Risk that a ride gets a low review (1 or 2), learned from reviews of orders placed before the cutoff."""
    t = Tables(spark, data_dir)
    lo = F.lit(cutoff).cast("timestamp_ntz")
    fb = distinct_feedback(t.feedback).where(F.col("score").between(1, 5))
    rides = distinct_rides(t.ride)
    orders = distinct_bookings(t.booking)
    services = t.order_service.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_services"))
    checked = checked_rides(t).select("ride_id", "status", "distance_km", "order_tariff_id")
    rows = (
        fb.select("feedback_id", "ride_id", (F.col("score") <= 2).cast("double").alias("label"))
        .join(rides.select("ride_id", "order_id", "driver_id", "transport_id", "started_at", "finished_at"), "ride_id")
        .join(orders.select("order_id", "ordered_at", "tariff_id", "channel", "start_lon", "start_lat", "end_lon", "end_lat"), "order_id")
        .join(services, "order_id", "left")
        .join(checked, "ride_id", "left")
        .join(t.vehicle.select("transport_id", F.col("year").alias("vehicle_year")), "transport_id", "left")
    )
    wait_min = (local_micros(F.col("started_at")) - local_micros(F.col("ordered_at"))).cast("double") / 6e7
    trip_min = (local_micros(F.col("finished_at")) - local_micros(F.col("started_at"))).cast("double") / 6e7
    rows = rows.select(
        "feedback_id", "label", "driver_id", "ordered_at",
        F.coalesce(wait_min, F.lit(0.0)).alias("wait_min"),
        F.coalesce(trip_min, F.lit(0.0)).alias("trip_min"),
        F.coalesce("distance_km", F.lit(0.0)).alias("distance"),
        F.coalesce("n_services", F.lit(0)).cast("double").alias("n_services"),
        (F.col("status") == "rejected").cast("double").alias("rejected"),
        F.coalesce("vehicle_year", F.lit(2015)).cast("double").alias("vehicle_year"),
        F.hour("ordered_at").cast("double").alias("hour"),
        F.coalesce("tariff_id", F.lit(0)).alias("tariff_id_ix"),
    )
    # Iterative fitting rereads its input many times: write the features once.
    rows = materialize(spark, rows, "review_features")
    train = rows.where(F.col("ordered_at") < lo)
    held = rows.where(~(F.col("ordered_at") < lo))
    # Driver history from the training period only, shrunk toward the overall low-score rate.
    prior = train.agg(F.avg("label").alias("p")).collect()[0]["p"] or 0.0
    drv = train.groupBy("driver_id").agg(F.sum("label").alias("_low"), F.count(F.lit(1)).alias("_n"))
    drv = drv.select("driver_id", ((F.col("_low") + 20 * prior) / (F.col("_n") + 20)).alias("driver_low_rate"))

    def with_driver(df):
        return df.join(drv, "driver_id", "left").fillna({"driver_low_rate": prior})

    numeric = ["wait_min", "trip_min", "distance", "n_services", "rejected", "vehicle_year", "hour", "driver_low_rate"]
    scored = _fit_and_score(with_driver(train), with_driver(held), numeric, ["tariff_id"], "label", "p_low")
    return scored.select("feedback_id", "p_low")


def client_churn_model(spark: SparkSession, data_dir: str, cutoff: str = "2024-10-01 00:00:00") -> DataFrame:
    """Probability that a client active before the cutoff places no order after it (odd ids scored)."""
    t = Tables(spark, data_dir)
    lo = F.lit(cutoff).cast("timestamp_ntz")
    orders = distinct_bookings(t.booking).where(F.col("client_id").isNotNull())
    before = orders.where(F.col("ordered_at") < lo)
    after = orders.where(F.col("ordered_at") >= lo).select("client_id").distinct().withColumn("_back", F.lit(1))
    days_before = F.datediff(F.to_date(lo), F.to_date("ordered_at"))
    hist = before.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.min(days_before).alias("recency_days"),
        F.max(days_before).alias("tenure_days"),
        F.count_if(days_before <= 30).alias("n_30"),
        F.count_if(days_before <= 90).alias("n_90"),
        F.count_distinct(F.trunc(F.to_date("ordered_at"), "month")).alias("n_months"),
    )
    rides = distinct_rides(t.ride).where(F.col("started_at") < lo).join(before.select("order_id", "client_id"), "order_id")
    ride_stats = rides.groupBy("client_id").agg(F.count(F.lit(1)).alias("n_rides"))
    fb = distinct_feedback(t.feedback).where(
        F.col("score").between(1, 5) & (F.col("created_at") < F.lit(cutoff + "Z").cast("timestamp") - F.expr("interval 3 hours"))
    )
    scores = fb.join(rides.select("ride_id", "client_id"), "ride_id").groupBy("client_id").agg(
        F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("n_reviews")
    )
    feats = (
        hist.join(t.client.select("client_id"), "client_id", "left_semi")
        .join(ride_stats, "client_id", "left")
        .join(scores, "client_id", "left")
        .join(after, "client_id", "left")
        .select(
            "client_id",
            F.when(F.col("_back").isNull(), 1.0).otherwise(0.0).alias("label"),
            F.log1p(F.col("n_orders").cast("double")).alias("log_orders"),
            F.log1p(F.col("recency_days").cast("double")).alias("log_recency"),
            F.col("tenure_days").cast("double").alias("tenure_days"),
            F.col("n_30").cast("double").alias("n_30"),
            F.col("n_90").cast("double").alias("n_90"),
            F.col("n_months").cast("double").alias("n_months"),
            F.coalesce("n_rides", F.lit(0)).cast("double").alias("n_rides"),
            F.coalesce("mean_score", F.lit(4.0)).alias("mean_score"),
            F.coalesce("n_reviews", F.lit(0)).cast("double").alias("n_reviews"),
        )
    )
    numeric = ["log_orders", "log_recency", "tenure_days", "n_30", "n_90", "n_months", "n_rides", "mean_score", "n_reviews"]
    feats = materialize(spark, feats, "client_features")
    train = feats.where(F.col("client_id") % 2 == 0)
    held = feats.where(F.col("client_id") % 2 != 0)
    scored = _fit_and_score(train, held, numeric, [], "label", "p_churn")
    return scored.select("client_id", "p_churn")


def demand_forecast_by_tariff(
    spark: SparkSession, data_dir: str, start: str = "2024-12-01", days: int = 31, tariffs: tuple[int, ...] = (1, 2, 3, 4, 5), weeks: int = 4
) -> DataFrame:
    """Daily orders per tariff for the ``days`` days from ``start``, from orders before ``start`` only.

    The level is the mean of the same weekday over the last ``weeks`` weeks.
    Days that were exceptionally busy a year earlier (relative to their
    weekday level then) keep that year-ago uplift.
    """
    t = Tables(spark, data_dir)
    start_d = F.lit(start).cast("date")
    daily = (
        distinct_bookings(t.booking)
        .where(F.to_date("ordered_at") < start_d)
        .groupBy(F.to_date("ordered_at").alias("day"), "tariff_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    target = spark.range(days).select(
        F.date_add(start_d, F.col("id").cast("int")).alias("day"),
        F.explode(F.array(*[F.lit(x).cast("int") for x in tariffs])).alias("tariff_id"),
    )
    recent = daily.where(F.col("day") >= F.date_sub(start_d, 7 * weeks))
    level = recent.groupBy(F.dayofweek("day").alias("dow"), "tariff_id").agg((F.sum("n") / weeks).alias("level"))
    # Year-ago uplift of each calendar day, from all tariffs together.
    total = daily.groupBy("day").agg(F.sum("n").alias("n"))
    year_ago_start = F.add_months(start_d, -12)
    base_then = total.where((F.col("day") < year_ago_start) & (F.col("day") >= F.date_sub(year_ago_start, 7 * weeks)))
    base_then = base_then.groupBy(F.dayofweek("day").alias("dow")).agg((F.sum("n") / weeks).alias("base"))
    then = total.where((F.col("day") >= year_ago_start) & (F.col("day") < F.add_months(start_d, -11))).select(
        F.add_months("day", 12).alias("day"), F.col("n").alias("n_then")
    )
    uplift = then.withColumn("dow", F.dayofweek(F.add_months("day", -12))).join(base_then, "dow").select(
        "day", (F.col("n_then") / F.col("base")).alias("ratio")
    )
    out = (
        target.withColumn("dow", F.dayofweek("day"))
        .join(level, ["dow", "tariff_id"], "left")
        .join(uplift, "day", "left")
    )
    factor = F.when(F.col("ratio") > 1.5, F.col("ratio")).otherwise(F.lit(1.0))
    return out.select(
        "day", "tariff_id", F.greatest(F.coalesce("level", F.lit(0.0)) * factor, F.lit(0.0)).cast("double").alias("forecast_orders")
    )


__all__ = [
    "approx_distance_quantiles_by_tariff", "approx_distinct_clients_daily", "approx_fare_quantiles_by_tariff",
    "approx_top_start_zones", "bernoulli_pick", "client_churn_model", "demand_forecast_by_tariff",
    "feedback_score_model", "kmeans_fixed_point", "pickup_hotspot_clusters", "sample_rides_for_audit",
]
