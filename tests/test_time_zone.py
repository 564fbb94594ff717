"""Results do not depend on the session time zone: local times are wall-clock, instants are epoch-based."""

from __future__ import annotations

from farebox.plans import reports


def test_session_time_zone_does_not_change_results(spark, sf0001):
    before = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results[tz] = (
                sorted(str(tuple(r)) for r in reports.late_booking_arrivals(spark, sf0001).collect()),
                sorted(str(tuple(r)) for r in reports.driver_rating_monthly(spark, sf0001).collect()),
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results["UTC"] == results["America/Los_Angeles"] == results["Asia/Tokyo"]
