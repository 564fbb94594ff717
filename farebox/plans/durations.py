"""Predicting how long a trip will take, from what is known when it starts."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.geo import with_geodesic_km
from farebox.functions.timeutil import local_micros
from farebox.operators.dedupe import distinct_bookings, distinct_rides
from farebox.plans.common import materialize
from farebox.sources.tables import Tables

_POINTS = ("start_lon", "start_lat", "end_lon", "end_lat")
FEATURES = ("km", "hour", "weekday", "tariff", "vehicle_year", "driver_years", "n_services", "driver_pace")
UNKNOWN = -1.0  # trees tell it from every real value of a feature
PRIOR_TRIPS = 20  # a driver's pace counts as much as the usual one after so many trips
USUAL_MINUTES = 20.0  # predicted while there are no past trips to learn from


def trips_with_duration(t: Tables) -> DataFrame:
    """Distinct finished trips of known orders, with their duration in minutes and distance in kilometres."""
    orders = distinct_bookings(t.booking).select("order_id", "ordered_at", "tariff_id", *_POINTS)
    minutes = (local_micros(F.col("finished_at")) - local_micros(F.col("started_at"))) / F.lit(6e7)
    trips = distinct_rides(t.ride).withColumn("minutes", minutes).where(F.col("minutes") > 0).join(orders, "order_id")
    return with_geodesic_km(trips, "km", *_POINTS).drop(*_POINTS)


def driver_pace(trips: DataFrame) -> DataFrame:
    """Per driver and day on which they start a trip: their pace on earlier days against that of all drivers.

    ``trips`` holds driver_id, started_at, finished_at, km, minutes and
    ``past``, which is true for trips whose duration may be learned from.
    Only trips finished before the day count.  Totals are kept per driver
    and day, so that a driver's window is never longer than the calendar.
    """
    usable = F.col("past") & (F.col("km") > 0)
    done = trips.where(usable).groupBy("driver_id", F.to_date("finished_at").alias("day")).agg(
        F.sum(F.log(F.col("minutes") / F.col("km"))).alias("log_pace"), F.count(F.lit(1)).alias("n")
    )
    usual = done.agg(F.sum("log_pace") / F.sum("n")).first()[0] or 0.0
    begun = trips.select("driver_id", F.to_date("started_at").alias("day")).distinct()
    days = begun.join(done, ["driver_id", "day"], "full")
    before = Window.partitionBy("driver_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    excess = F.sum(F.col("log_pace") - F.col("n") * F.lit(usual)).over(before)
    pace = excess / (F.sum("n").over(before) + F.lit(PRIOR_TRIPS))
    return days.where(F.col("driver_id").isNotNull()).select("driver_id", "day", F.coalesce(pace, F.lit(0.0)).alias("driver_pace"))


def trip_features(t: Tables, cutoff: str) -> DataFrame:
    """Per trip: ride_id, past (ordered before ``cutoff``), minutes (NULL for later trips) and :data:`FEATURES`."""
    past = F.col("ordered_at") < F.lit(cutoff).cast("timestamp_ntz")
    trips = materialize(t.spark, trips_with_duration(t).withColumn("past", past), "trips")
    charges = t.order_service.join(trips.select("order_id", "ride_id", "started_at"), "order_id")
    services = charges.where(F.col("added_at") <= F.col("started_at")).groupBy("ride_id").agg(F.count(F.lit(1)).alias("n_services"))
    vehicles = t.vehicle.select("transport_id", F.col("year").alias("vehicle_year"))
    rows = (
        trips.withColumn("day", F.to_date("started_at"))
        .join(driver_pace(trips), ["driver_id", "day"], "left")
        .join(t.driver.select("driver_id", "hired_on"), "driver_id", "left")
        .join(vehicles, "transport_id", "left")
        .join(services, "ride_id", "left")
        .select(
            "ride_id", "past", F.when(F.col("past"), F.col("minutes")).alias("minutes"), "km",
            F.hour("started_at").alias("hour"), F.dayofweek("started_at").alias("weekday"),
            F.col("tariff_id").alias("tariff"), "vehicle_year",
            (F.datediff("day", "hired_on") / 365.25).alias("driver_years"),
            F.coalesce("n_services", F.lit(0)).alias("n_services"), F.coalesce("driver_pace", F.lit(0.0)).alias("driver_pace"),
        )
    )
    return rows.select("ride_id", "past", "minutes", *[F.coalesce(F.col(c).cast("double"), F.lit(UNKNOWN)).alias(c) for c in FEATURES])


def trip_duration_model(spark: SparkSession, data_dir: str, cutoff: str = "2024-10-01 00:00:00") -> DataFrame:
    """Predicted minutes of every trip ordered from ``cutoff`` on, learned from the trips ordered before it.

    Boosted trees learn the logarithm of the duration: that keeps predictions
    positive and near the median, and few very long trips weigh little.
    Distances that come from wrong coordinates get branches of their own.
    """
    # Fitting reads its input many times: write the features once.
    rows = materialize(spark, trip_features(Tables(spark, data_dir), cutoff), "trip_features")
    train, later = rows.where("past").withColumn("log_minutes", F.log("minutes")), rows.where(~F.col("past"))
    if train.isEmpty():
        return later.select("ride_id", F.lit(USUAL_MINUTES).alias("predicted_minutes"))
    trees = GBTRegressor(labelCol="log_minutes", maxDepth=5, maxIter=15, stepSize=0.3, maxBins=64, seed=1)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), trees]).fit(train)
    return model.transform(later).select("ride_id", F.exp("prediction").alias("predicted_minutes"))
