"""One row per key for fact tables whose repeats are identical copies.

Dropping duplicates on the key alone shuffles only the key's hash and leaves
the result hash-partitioned by that key, which later joins on it can reuse.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.text import normalize_channel


def distinct_bookings(booking: DataFrame) -> DataFrame:
    return booking.dropDuplicates(["order_id"])


def distinct_rides(ride: DataFrame) -> DataFrame:
    return ride.dropDuplicates(["ride_id"])


def distinct_feedback(feedback: DataFrame) -> DataFrame:
    return feedback.dropDuplicates(["feedback_id"])


def distinct_changes(changes: DataFrame) -> DataFrame:
    return changes.dropDuplicates(["change_id"])


def dedupe_bookings(booking: DataFrame) -> DataFrame:
    """Distinct bookings with the channel text normalised."""
    return distinct_bookings(booking).withColumn("channel", normalize_channel(F.col("channel")))
