"""Core jobs over one data folder: pricing, discounts, guards and ratings.

Each job takes ``(spark, data_dir)``, reads the tables it needs with their
declared schemas and returns a DataFrame.  Jobs that have a table to write
write it to a fresh folder under the session's shared storage and return what
they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.geo import valid_point
from farebox.operators import discounts as disc
from farebox.operators import guards, pricing, ratings
from farebox.operators.dedupe import dedupe_bookings as _dedupe_bookings
from farebox.operators.dedupe import distinct_bookings, distinct_feedback, distinct_rides
from farebox.plans.common import checked_rides, materialize
from farebox.sources.tables import Tables, new_output_dir


def _write_table(spark: SparkSession, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    path = new_output_dir(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- pricing


def priced_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and final price of every distinct ride that passes the tariff check; written as a table."""
    t = Tables(spark, data_dir)
    rides = pricing.priced_rides_from_checked(checked_rides(t))
    return _write_table(spark, rides, "priced_rides")


def ride_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geodesic km of every distinct ride between its order's start and end points."""
    t = Tables(spark, data_dir)
    return pricing.ride_distance(distinct_rides(t.ride), distinct_bookings(t.booking))


def services_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order in order_service: priced charges, unpriced charges and the exact sum."""
    t = Tables(spark, data_dir)
    return pricing.services_total(t.order_service, t.service_type)


def ride_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct ride priced before any tariff check."""
    t = Tables(spark, data_dir)
    return pricing.ride_price(t.ride, t.booking, t.tariff, t.discount, t.order_service, t.service_type)


# ---------------------------------------------------------------- discounts


def new_year_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bookings flagged when placed on 31 December."""
    return disc.new_year_discount(distinct_bookings(Tables(spark, data_dir).booking))


def regular_client_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing three-month order count per order and the regular-client flag."""
    return disc.regular_client_discount(distinct_bookings(Tables(spark, data_dir).booking))


def tenth_order_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime order number per client and the tenth-order flag."""
    return disc.tenth_order_discount(distinct_bookings(Tables(spark, data_dir).booking))


def assign_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most one discount per order, first match in priority order; written as a table."""
    t = Tables(spark, data_dir)
    judged = disc.assign_discount(distinct_bookings(t.booking), t.discount).select(
        "order_id", "client_id", "discount_id", "discount_name", "rate"
    )
    return _write_table(spark, judged, "assigned_discounts")


# ---------------------------------------------------------------- guards


def check_tariff_match(spark: SparkSession, data_dir: str, on_error: str = "quarantine") -> DataFrame:
    """Accepted and rejected rides with the compared tariffs and the reason.

    In raise mode a single rejected ride fails the job.
    """
    t = Tables(spark, data_dir)
    checked = guards.tariff_check(distinct_rides(t.ride), distinct_bookings(t.booking), t.vehicle)
    if on_error == "raise":
        guards.raise_if_rejected(checked.where(F.col("status") == "rejected"), "tariff check", "ride_id")
    return checked.select("ride_id", "order_tariff_id", "vehicle_tariff_id", "status", "reason")


def validate_passwords(
    spark: SparkSession, data_dir: str, on_error: str = "quarantine", quarantine: str | None = None
) -> DataFrame:
    """Password length and verdict per client; rejected clients go to the table at ``quarantine``.

    In raise mode a single rejected password fails the job before anything is written.
    """
    t = Tables(spark, data_dir)
    checked = guards.password_check(t.client)
    if on_error == "raise":
        guards.raise_if_rejected(checked.where(F.col("status") == "rejected"), "password check", "client_id")
    checked = materialize(spark, checked, "password_check")
    quarantine = quarantine or new_output_dir(spark, "password_quarantine")
    checked.where(F.col("status") == "rejected").write.parquet(quarantine)
    return checked


def validate_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate findings for bookings and client homes; written to a quarantine table."""
    t = Tables(spark, data_dir)
    return _write_table(
        spark, guards.coordinate_findings(distinct_bookings(t.booking), t.client), "coordinate_quarantine"
    )


def validate_feedback_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with a missing or out-of-range score or an unknown ride; written to a quarantine table."""
    t = Tables(spark, data_dir)
    return _write_table(
        spark, guards.feedback_findings(distinct_feedback(t.feedback), t.ride), "feedback_quarantine"
    )


def geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated start and end points of bookings and home points of clients."""
    t = Tables(spark, data_dir)
    b = distinct_bookings(t.booking)

    def pts(df, kind, owner, lon, lat):
        ok = valid_point(F.col(lon), F.col(lat))
        return df.select(
            F.lit(kind).alias("kind"),
            F.col(owner).alias("owner_id"),
            F.when(ok, F.col(lon)).alias("lon"),
            F.when(ok, F.col(lat)).alias("lat"),
            ok.alias("valid"),
        )

    return (
        pts(b, "start", "order_id", "start_lon", "start_lat")
        .unionByName(pts(b, "end", "order_id", "end_lon", "end_lat"))
        .unionByName(pts(t.client, "home", "client_id", "home_lon", "home_lat"))
    )


def dedupe_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order with channel text normalised; written as a table."""
    return _write_table(spark, _dedupe_bookings(Tables(spark, data_dir).booking), "clean_bookings")


# ---------------------------------------------------------------- ratings


def driver_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every driver's rating as the mean of counted review scores on their rides."""
    t = Tables(spark, data_dir)
    return ratings.driver_rating(t.driver, distinct_rides(t.ride), distinct_feedback(t.feedback))


def _stored_ratings(spark: SparkSession, t: Tables, feedback: DataFrame, name: str) -> DataFrame:
    rides = distinct_rides(t.ride)
    return materialize(spark, ratings.driver_rating(t.driver, rides, feedback), name)


def rating_after_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of drivers touched by reviews created from 2024-10-01 UTC, updated by delta."""
    t = Tables(spark, data_dir)
    fb = distinct_feedback(t.feedback)
    cutoff = F.lit("2024-10-01 00:00:00Z").cast("timestamp")
    existing, new = fb.where(F.col("created_at") < cutoff), fb.where(F.col("created_at") >= cutoff)
    stored = _stored_ratings(spark, t, existing, "ratings_before_insert")
    updated = ratings.rating_after_change(stored, new, distinct_rides(t.ride), 1, t.driver)
    return _write_table(spark, updated.select("driver_id", "n_scores", "score_sum", "rating"), "ratings_inserted")


def rating_after_delete(spark: SparkSession, data_dir: str, remaining_path: str | None = None) -> DataFrame:
    """Ratings of drivers whose reviews scoring 1 or 2 are deleted, updated by delta.

    The remaining reviews are written to ``remaining_path``.
    """
    t = Tables(spark, data_dir)
    fb = distinct_feedback(t.feedback)
    stored = _stored_ratings(spark, t, fb, "ratings_before_delete")
    deleted = fb.where(F.col("score").isin(1, 2))
    remaining = fb.join(deleted.select("feedback_id"), "feedback_id", "left_anti")
    remaining.write.parquet(remaining_path or new_output_dir(spark, "feedback_after_delete"))
    updated = ratings.rating_after_change(stored, deleted, distinct_rides(t.ride), -1, t.driver)
    return updated.select("driver_id", "n_scores", "score_sum", "rating")


def delete_drivers(
    spark: SparkSession, data_dir: str, on_error: str = "quarantine", snapshot: str | None = None
) -> DataFrame:
    """Delete inactive drivers unless rated above 4; writes the remaining drivers to ``snapshot``.

    In raise mode a single refused request fails the job before anything is written.
    """
    t = Tables(spark, data_dir)
    rated = ratings.driver_rating(t.driver, distinct_rides(t.ride), distinct_feedback(t.feedback))
    requested = t.driver.where(F.col("status") == "inactive")
    decisions = guards.driver_deletion(t.driver, rated, requested)
    if on_error == "raise":
        guards.raise_if_rejected(decisions.where(F.col("decision") == "refused"), "driver deletion", "driver_id")
    decisions = materialize(spark, decisions, "driver_deletions")
    gone = decisions.where(F.col("decision") == "deleted").select("driver_id")
    remaining = t.driver.join(gone, "driver_id", "left_anti")
    remaining.write.parquet(snapshot or new_output_dir(spark, "driver_snapshot"))
    return decisions
