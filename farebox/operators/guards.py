"""Write-time rules that accept or reject rows.

Each guard yields accepted and rejected rows with a reason.  In ``raise``
mode the caller runs :func:`raise_if_rejected` before writing anything, so a
single bad row fails the batch the way a database trigger would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.geo import valid_point

MIN_PASSWORD_LENGTH = 6
PROTECTED_RATING = 4.0


class RejectedRowsError(ValueError):
    """A guard in raise mode found rows it does not accept."""


def raise_if_rejected(rejected: DataFrame, what: str, key: str) -> None:
    """Fail when ``rejected`` has rows; runs one small action that reads a few keys."""
    sample = [r[0] for r in rejected.select(key).limit(5).collect()]
    if sample:
        raise RejectedRowsError(f"{what}: rejected rows, e.g. {key} in {sample}; nothing written")


def tariff_check(rides: DataFrame, bookings: DataFrame, vehicle: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Distinct rides with the tariffs compared and a status and reason.

    A ride is accepted when its order and vehicle exist and both tariff_ids
    are non-NULL and equal; otherwise the first failing reason of
    unknown_order, unknown_vehicle, missing_tariff, tariff_mismatch.
    ``bookings`` has one row per order_id; its ``carry`` columns are passed
    through (NULL for unknown orders).
    """
    orders = bookings.select(
        "order_id", F.col("tariff_id").alias("order_tariff_id"), *carry, F.lit(True).alias("_order")
    )
    vehicles = vehicle.select(
        "transport_id", "model_id", F.col("tariff_id").alias("vehicle_tariff_id"), F.lit(True).alias("_vehicle")
    )
    joined = rides.join(orders, "order_id", "left").join(vehicles, "transport_id", "left")
    reason = (
        F.when(F.col("_order").isNull(), F.lit("unknown_order"))
        .when(F.col("_vehicle").isNull(), F.lit("unknown_vehicle"))
        .when(F.col("order_tariff_id").isNull() | F.col("vehicle_tariff_id").isNull(), F.lit("missing_tariff"))
        .when(F.col("order_tariff_id") != F.col("vehicle_tariff_id"), F.lit("tariff_mismatch"))
    )
    return joined.select(
        *rides.columns,
        *carry,
        "model_id",
        "order_tariff_id",
        "vehicle_tariff_id",
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
    )


def check_tariff_match(rides: DataFrame, bookings: DataFrame, vehicle: DataFrame, on_error: str = "quarantine"):
    """Return ``(accepted, rejected)`` rides; in raise mode fail when any ride is rejected."""
    checked = tariff_check(rides, bookings, vehicle)
    accepted = checked.where(F.col("status") == "accepted")
    rejected = checked.where(F.col("status") == "rejected")
    if on_error == "raise":
        raise_if_rejected(rejected, "tariff check", "ride_id")
    return accepted, rejected


def password_reason(password: F.Column, min_length: int = MIN_PASSWORD_LENGTH) -> F.Column:
    """Why a password is refused, or NULL; its length is counted in characters, spaces included."""
    return F.when(password.isNull(), F.lit("missing")).when(F.char_length(password) < min_length, F.lit("too_short"))


def password_check(client: DataFrame, min_length: int = MIN_PASSWORD_LENGTH) -> DataFrame:
    """Per client: password length in characters, status and reason; the password is dropped."""
    length = F.char_length("password")
    reason = password_reason(F.col("password"), min_length)
    return client.select(
        "client_id",
        length.cast("int").alias("password_length"),
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
    )


def coordinate_findings(bookings: DataFrame, client: DataFrame) -> DataFrame:
    """Problems with booking start/end points and client homes, one row per finding."""

    def point_reason(prefix: str, lon, lat):
        return F.when(lon.isNull() | lat.isNull(), F.lit(f"{prefix}_missing")).when(
            ~valid_point(lon, lat), F.lit(f"{prefix}_out_of_range")
        )

    s_lon, s_lat, e_lon, e_lat = (F.col(c) for c in ("start_lon", "start_lat", "end_lon", "end_lat"))
    start_reason = point_reason("start", s_lon, s_lat)
    end_reason = point_reason("end", e_lon, e_lat)
    same = F.when(
        start_reason.isNull() & end_reason.isNull() & (s_lon == e_lon) & (s_lat == e_lat), F.lit("same_point")
    )
    booking_findings = bookings.select(
        F.lit("booking").alias("source"),
        F.col("order_id").alias("owner_id"),
        F.explode(F.array(start_reason, end_reason, same)).alias("reason"),
    )
    h_lon, h_lat = F.col("home_lon"), F.col("home_lat")
    home = client.where(h_lon.isNotNull() | h_lat.isNotNull()).select(
        F.lit("client").alias("source"),
        F.col("client_id").alias("owner_id"),
        point_reason("home", h_lon, h_lat).alias("reason"),
    )
    return booking_findings.unionByName(home).where(F.col("reason").isNotNull())


def feedback_findings(feedback: DataFrame, rides: DataFrame) -> DataFrame:
    """Distinct reviews with a missing or out-of-range score or an unknown ride, with the first reason."""
    known = rides.select("ride_id").distinct().withColumn("_ride", F.lit(True))
    joined = feedback.select("feedback_id", "ride_id", "score").join(known, "ride_id", "left")
    reason = (
        F.when(F.col("score").isNull(), F.lit("missing_score"))
        .when(~F.col("score").between(1, 5), F.lit("score_out_of_range"))
        .when(F.col("_ride").isNull(), F.lit("unknown_ride"))
    )
    return joined.select("feedback_id", "ride_id", "score", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def driver_deletion(
    driver: DataFrame, ratings: DataFrame, requested: DataFrame, max_rating: float = PROTECTED_RATING
) -> DataFrame:
    """Decide each requested driver: 'refused' when rated above ``max_rating``, else 'deleted'."""
    req = requested.select("driver_id").distinct()
    rated = req.join(ratings.select("driver_id", "rating"), "driver_id", "left")
    return rated.select(
        "driver_id",
        "rating",
        F.when(F.coalesce(F.col("rating") > max_rating, F.lit(False)), F.lit("refused"))
        .otherwise(F.lit("deleted"))
        .alias("decision"),
    )
