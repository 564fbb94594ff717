"""Local wall-clock time of the service and conversions to instants.

Local time is UTC+3 from April to October and UTC+2 otherwise, decided by the
month of the local timestamp.  All arithmetic is done on epoch microseconds,
so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def local_micros(ts_ntz: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock (NTZ) timestamp, read as written.

    Built from the parts of the reading: differences of timestamps go through the session time zone and
    move times that its clocks skip.
    """
    minutes = F.unix_date(F.to_date(ts_ntz)).cast("bigint") * 1440 + F.hour(ts_ntz) * 60 + F.minute(ts_ntz)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), ts_ntz) * 1_000_000).cast("bigint")


def utc_offset_hours(ts_ntz: Column) -> Column:
    m = F.month(ts_ntz)
    return F.when((m >= 4) & (m <= 10), F.lit(3)).otherwise(F.lit(2))


def local_to_utc_micros(ts_ntz: Column) -> Column:
    """Epoch microseconds of the instant a local timestamp denotes."""
    return local_micros(ts_ntz) - utc_offset_hours(ts_ntz).cast("bigint") * F.lit(MICROS_PER_HOUR)


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def month_start(ts_or_date: Column) -> Column:
    """First day of the calendar month, as DATE."""
    return F.trunc(F.to_date(ts_or_date), "month")
