"""Trip durations: error on later trips, features from the past only, odd rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import numpy as np
import pytest

from farebox.plans import durations
from farebox.sources.tables import Tables
from tests.frames import booking, frame

CUTOFF = dt.datetime(2024, 10, 1)


def make_tables(n: int, seed: int, later_minutes: float | None = None) -> tuple[dict, dict]:
    """Made-up trips of about three minutes a kilometre; driver 3 takes twice as long as the others."""
    rnd = random.Random(seed)
    orders, rides, truth = [], [], {}
    for i in range(n):
        at = dt.datetime(2024, 7, 1) + dt.timedelta(minutes=rnd.randrange(150 * 1440))
        km = rnd.uniform(0.5, 15)
        end = (30.5, 50.4 + km / 111.2) if i % 40 else (None, 50.4)
        driver = rnd.choice([1, 2, 3, None])
        minutes = 3 * km * (2 if driver == 3 else 1) * rnd.uniform(0.9, 1.1)
        if at >= CUTOFF:
            truth[i] = minutes
            minutes = later_minutes or minutes
        orders.append(booking(i, 1, at, start=(30.5, 50.4), end=end))
        rides.append(dict(ride_id=i, order_id=i, driver_id=driver, transport_id=1, started_at=at, finished_at=at + dt.timedelta(minutes=minutes)))
    rides += [
        dict(ride_id=n, order_id=0, driver_id=1, transport_id=1, started_at=CUTOFF, finished_at=None),
        dict(ride_id=n + 1, order_id=-5, driver_id=1, transport_id=1, started_at=CUTOFF, finished_at=CUTOFF + dt.timedelta(minutes=9)),
        dict(ride_id=n + 2, order_id=0, driver_id=1, transport_id=1, started_at=CUTOFF, finished_at=CUTOFF),
    ]
    return dict(booking=orders + orders[:9], ride=rides + rides[:9], vehicle=[], order_service=[], driver=[]), truth


def write(spark, tables: dict, folder: str) -> str:
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")
    return folder


def predict(spark, tables: dict, folder) -> dict:
    rows = durations.trip_duration_model(spark, write(spark, tables, str(folder))).collect()
    found = {r.ride_id: r.predicted_minutes for r in rows}
    assert len(found) == len(rows)
    return found


def test_error_is_small_and_later_durations_are_not_read(spark, tmp_path):
    tables, truth = make_tables(3000, 3)
    found = predict(spark, tables, tmp_path / "true")
    assert set(found) == set(truth) and all(m > 0 for m in found.values())
    usual = statistics.median(
        (r["finished_at"] - r["started_at"]).total_seconds() / 60 for r in tables["ride"][:3000] if r["started_at"] < CUTOFF
    )
    error = statistics.mean(abs(found[i] - m) for i, m in truth.items())
    assert error < 0.4 * statistics.mean(abs(usual - m) for m in truth.values())
    # The same trips, with other durations after the cutoff, are predicted alike.
    other, _ = make_tables(3000, 3, later_minutes=500.0)
    assert predict(spark, other, tmp_path / "other") == pytest.approx(found)


def test_driver_pace_counts_earlier_days_only(spark, tmp_path):
    tables, _ = make_tables(400, 4)
    t = Tables(spark, write(spark, tables, str(tmp_path / "t")))
    trips = durations.trips_with_duration(t).selectExpr("*", "ordered_at < timestamp_ntz'2024-10-01' as past")
    rows = trips.toPandas()
    used = rows[rows.past & (rows.km > 0)].assign(pace=lambda d: np.log(d.minutes / d.km))
    usual = used.pace.mean()
    got = durations.driver_pace(trips).collect()
    assert {(r.driver_id, r.day) for r in got} >= {(d, s.date()) for d, s in zip(rows.driver_id, rows.started_at) if d == d}
    for r in got:
        known = used[(used.driver_id == r.driver_id) & (used.finished_at.dt.date < r.day)].pace
        assert r.driver_pace == pytest.approx((known - usual).sum() / (len(known) + durations.PRIOR_TRIPS), abs=1e-9)


def test_without_past_trips_every_trip_gets_the_usual_duration(spark, tmp_path):
    tables, truth = make_tables(60, 5)
    tables["booking"] = [b for b in tables["booking"] if b["ordered_at"] >= CUTOFF]
    assert predict(spark, tables, tmp_path / "t") == dict.fromkeys(truth, durations.USUAL_MINUTES)


def test_error_on_stored_tables(spark, sf001):
    found = {r.ride_id: r.predicted_minutes for r in durations.trip_duration_model(spark, sf001).collect()}
    rows = durations.trips_with_duration(Tables(spark, sf001)).select("ride_id", "ordered_at", "minutes").collect()
    later = {r.ride_id: r.minutes for r in rows if r.ordered_at >= CUTOFF}
    usual = statistics.median(r.minutes for r in rows if r.ordered_at < CUTOFF)
    assert set(found) == set(later)
    error = statistics.mean(abs(found[i] - m) for i, m in later.items())
    assert error <= 0.6 * statistics.mean(abs(usual - m) for m in later.values())
