"""Waiting times and the audit of discount rates against plain counts."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from farebox.plans.distributions import audit_fares, pickup_wait_times
from tests.compare import assert_same_rows
from tests.frames import DISCOUNTS, booking, frame, utc


def test_waits_equal_a_plain_count(spark, tmp_path):
    rnd = random.Random(12)
    orders = [
        booking(i, 1, dt.datetime(2024, 5, 1) + dt.timedelta(minutes=rnd.randrange(300)), tariff_id=rnd.choice([1, 1, 2, None])) for i in range(300)
    ]
    rides = [
        dict(ride_id=i, order_id=o, started_at=orders[o % 300]["ordered_at"] + dt.timedelta(seconds=rnd.randrange(-60, 900)))
        for i, o in enumerate(rnd.choices(range(320), k=330))
    ]
    reviews = [dict(feedback_id=i, ride_id=rnd.randrange(340), score=rnd.choice([1, 3, 5, None, 6]), created_at=utc("2024-06-01T00:00:00")) for i in range(200)]
    for name, rows in (("booking", orders), ("ride", rides), ("feedback", reviews)):
        frame(spark, name, rows + rows[:9]).write.parquet(f"{tmp_path}/{name}.parquet")
    groups = defaultdict(lambda: ([], []))
    for b in orders:
        own = [r for r in rides if r["order_id"] == b["order_id"]]
        if own:
            waits, scores = groups[b["tariff_id"], b["ordered_at"].hour]
            waits.append((min(r["started_at"] for r in own) - b["ordered_at"]).total_seconds() / 60)
            ids = {r["ride_id"] for r in own}
            scores += [f["score"] for f in reviews if f["ride_id"] in ids and f["score"] in (1, 2, 3, 4, 5)]
    want = spark.createDataFrame(
        [
            (tariff, hour, len(w), sum(w) / len(w), sorted(w)[math.ceil(len(w) / 2) - 1], sorted(w)[-(-9 * len(w) // 10) - 1], len(s), sum(s) / len(s) if s else None)
            for (tariff, hour), (w, s) in groups.items()
        ],
        "tariff_id int, hour int, n_orders bigint, mean_wait double, p50_wait double, p90_wait double, n_scores bigint, mean_score double",
    )
    assert_same_rows(pickup_wait_times(spark, str(tmp_path)), want, ["tariff_id", "hour"])


def test_audit_finds_rides_off_their_rate(spark):
    rides = [(1, 100.0, 80.0), (1, 50.0, 40.0), (1, 10.0, 9.0), (1, 0.0, 0.0), (None, 30.0, 30.0), (None, 30.0, 29.0), (2, 0.0, 0.0)]
    rides = spark.createDataFrame(rides, "discount_id int, full_fare double, total_price double")
    got = {r.discount_id: r for r in audit_fares(rides, frame(spark, "discount", DISCOUNTS)).collect()}
    assert set(got) == {None, 1, 2, 3}
    assert tuple(got[1]) == (1, "new_year", Decimal("0.2000"), 4, 160.0, 129.0, 0.1, 0.2, 0.2, 1)
    assert tuple(got[None]) == (None, None, Decimal("0.0000"), 2, 60.0, 59.0, 0.0, 0.0, pytest.approx(0.033333), 1)
    assert tuple(got[2])[3:] == (1, 0.0, 0.0, None, None, None, 0)
    assert tuple(got[3])[3:] == (0, 0.0, 0.0, None, None, None, 0)
