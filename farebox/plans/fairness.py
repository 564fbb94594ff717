"""Driver ratings corrected for how strict or generous their clients are.

Every review's score is taken as the mean of all scores plus an effect of the
driver plus an effect of the client; squared effects are penalised, so that
few reviews move a driver little.  The clients' effects follow from the
drivers', which leaves one linear system over drivers.  Conjugate gradients
solve it: each step sends one number per driver to their clients and back,
as two joins and two grouped sums.  No matrix is built and no list of drivers
or clients reaches Spark's driver process, only a few totals a step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.dedupe import distinct_bookings, distinct_feedback, distinct_rides
from farebox.operators.ratings import counted_scores
from farebox.plans.common import materialize
from farebox.sources.tables import Tables

PENALTY = 5.0
TOLERANCE = 1e-5  # largest error of a rating, in points
MOST_STEPS = 200


def _through_clients(pairs: DataFrame, drivers: DataFrame, value: str) -> DataFrame:
    """Per driver: what ``value`` of all drivers adds up to by way of shared clients."""
    sent = pairs.join(drivers.select("driver_id", value), "driver_id")
    clients = sent.groupBy("client_id").agg((F.sum(F.col("n") * F.col(value)) / (F.sum("n") + PENALTY)).alias("effect"))
    return pairs.join(clients, "client_id").groupBy("driver_id").agg(F.sum(F.col("n") * F.col("effect")).alias("back"))


def fair_ratings(scores: DataFrame) -> DataFrame:
    """Per driver: number of scores, their mean, and the rating corrected for the clients who gave them.

    ``scores`` holds driver_id, client_id and score, one row per review.
    """
    spark = scores.sparkSession
    pairs = scores.groupBy("driver_id", "client_id").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"))
    pairs = materialize(spark, pairs, "driver_client_scores")
    mean = pairs.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    pairs = pairs.withColumn("excess", F.col("total") - F.col("n") * F.lit(mean))

    # Start: no driver has an effect, and the residual is what the clients' own effects leave unexplained.
    clients = pairs.groupBy("client_id").agg((F.sum("excess") / (F.sum("n") + PENALTY)).alias("effect"))
    state = pairs.join(clients, "client_id").groupBy("driver_id").agg(
        F.sum("n").alias("n_scores"),
        F.sum("total").alias("total"),
        F.lit(0.0).alias("effect"),
        F.sum(F.col("excess") - F.col("n") * F.col("effect")).alias("residual"),
    )
    weight = F.col("n_scores") + F.lit(PENALTY)
    state = state.withColumn("direction", F.col("residual") / weight)
    for _ in range(MOST_STEPS):
        state = materialize(spark, state, "driver_effects")
        # Each row of the system outweighs its other entries by at least the penalty, which bounds the error.
        size, worst = state.agg(F.sum(F.col("residual") ** 2 / weight), F.max(F.abs("residual"))).first()
        if not worst or worst / PENALTY <= TOLERANCE:
            break
        image = weight * F.col("direction") - F.col("back")
        moved = state.join(_through_clients(pairs, state, "direction"), "driver_id").withColumn("image", image).drop("back")
        moved = materialize(spark, moved, "driver_steps")
        step = size / moved.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        moved = moved.withColumn("effect", F.col("effect") + F.lit(step) * F.col("direction"))
        moved = moved.withColumn("residual", F.col("residual") - F.lit(step) * F.col("image")).drop("image")
        turn = moved.agg(F.sum(F.col("residual") ** 2 / weight)).first()[0] / size
        state = moved.withColumn("direction", F.col("residual") / weight + F.lit(turn) * F.col("direction"))
    else:
        raise ArithmeticError(f"ratings are still off by up to {worst / PENALTY} after {MOST_STEPS} steps")
    return state.select(
        "driver_id", "n_scores", (F.col("total") / F.col("n_scores")).alias("rating"), (F.lit(mean) + F.col("effect")).alias("fair_rating")
    )


def fair_driver_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reviewed driver's mean score and their rating corrected for strict and generous clients."""
    t = Tables(spark, data_dir)
    scores = counted_scores(distinct_feedback(t.feedback), distinct_rides(t.ride))
    clients = distinct_rides(t.ride).select("ride_id", "order_id").join(
        distinct_bookings(t.booking).where(F.col("client_id").isNotNull()).select("order_id", "client_id"), "order_id"
    )
    return fair_ratings(scores.join(clients, "ride_id").select("driver_id", "client_id", "score"))
