"""Discounts judged on arrival against brute force, and the money that late bookings move."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from farebox.plans import corrections, dominance, jobs
from farebox.plans.common import accepted_rides
from farebox.plans.corrections import late_discount_corrections, wrong_discounts
from farebox.plans.dominance import orders_known_on_arrival, smaller_before
from tests.compare import assert_same_rows
from tests.frames import DISCOUNTS, TARIFFS, booking, frame, utc


def _brute_force(orders: pd.DataFrame) -> pd.DataFrame:
    client, placed, received, start, order = (orders[c].to_numpy() for c in ("client_id", "order_us", "recv_us", "start_us", "order_id"))
    before = order[None, :] <= order[:, None]
    known = client[None, :] == client[:, None]
    for at in (placed, received):
        known &= (at[None, :] < at[:, None]) | ((at[None, :] == at[:, None]) & before)
    recent = known & (placed[None, :] >= start[:, None])
    return pd.DataFrame({"order_id": order, "known": known.sum(axis=1), "known_recent": recent.sum(axis=1)})


@pytest.mark.parametrize("n", [1, 40, 3000])
def test_orders_known_on_arrival_match_brute_force(spark, n):
    random = np.random.default_rng(n)
    # Client 0 places two thirds of the orders, some at the same instant; arrival has little to do with the time placed.
    orders = pd.DataFrame({"order_id": random.permutation(n), "client_id": random.integers(0, 40, n) * (random.random(n) < 0.34)})
    orders["order_us"] = random.integers(-50, 400, n)
    orders["recv_us"] = np.where(random.random(n) < 0.5, orders["order_us"], random.integers(0, 400, n))
    orders["start_us"] = orders["order_us"] - random.integers(0, 90, n)
    found = orders_known_on_arrival(spark.createDataFrame(orders))
    assert_same_rows(found, _brute_force(orders), ["order_id"])


def test_blocks_do_not_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(dominance, "BLOCK_ROWS", 500)
    sizes = []
    for n in (1000, 4000):
        rows = spark.range(n).selectExpr("id", "'all' kind", "id % 3 grp", "id * 7919 % 20011 x", "id x2", "id y", "id y2", "1L weight", "0L n")
        blocks = dominance._in_blocks(rows, dominance.number_of_blocks(rows), ("y", "y2"), "block", lambda c: c["n"])
        sizes.append(blocks.groupBy("block").count().agg(F.max("count")).first()[0])
    assert max(sizes) < 1000
    orders = pd.DataFrame({"order_id": np.arange(2000), "client_id": np.arange(2000) % 7 // 5, "order_us": np.arange(2000) * 7919 % 2003})
    orders = orders.assign(recv_us=orders["order_id"], start_us=orders["order_us"] - 300)
    assert_same_rows(orders_known_on_arrival(spark.createDataFrame(orders)), _brute_force(orders), ["order_id"])


def test_a_busy_client_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(dominance, "BLOCK_ROWS", 5000)
    orders = spark.range(20_000).selectExpr("id order_id", "0L client_id", "id * 7919 % 20011 order_us", "id recv_us", "-1L start_us")
    rows = orders.repartitionByRange("client_id", "recv_us", "order_id").groupBy(F.spark_partition_id()).count()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert rows.count() == 8 and rows.agg(F.max("count")).first()[0] < 4000
        known = orders_known_on_arrival(orders)
        assert known.count() == 20_000 and known.agg(F.max("known")).first()[0] > 19_000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_smaller_before_counts_weights_within_groups():
    random = np.random.default_rng(5)
    group, value, weight = np.sort(random.integers(0, 4, 200)), random.integers(0, 30, 200), random.integers(0, 3, 200)
    wanted = [sum(weight[j] for j in range(i) if group[j] == group[i] and value[j] < value[i]) for i in range(200)]
    assert smaller_before(group, value, weight).tolist() == wanted
    assert len(smaller_before(group[:0], value[:0], weight[:0])) == 0


def test_only_late_bookings_need_corrections(spark):
    first = dt.datetime(2024, 3, 1, 12)
    rows = [booking(i, 7, first + dt.timedelta(hours=i), received_at=utc("2024-04-01T00:00:00") + dt.timedelta(hours=i)) for i in range(1, 13)]
    discount = frame(spark, "discount", DISCOUNTS)
    assert wrong_discounts(frame(spark, "booking", rows), discount).count() == 0
    # The third order comes in last: the tenth was taken for the ninth, the eleventh for the tenth.
    rows[2]["received_at"] = utc("2024-05-01T00:00:00")
    found = wrong_discounts(frame(spark, "booking", rows), discount).collect()
    assert sorted((r["order_id"], r["given_discount_id"], r["due_discount_id"]) for r in found) == [(10, None, 3), (11, 3, None)]


def test_only_rides_of_wrong_orders_are_priced_again(spark, tmp_path, monkeypatch):
    """Made-up orders of two clients and of nobody; the third of client 7 comes in last, and one ride is delivered twice."""
    first = dt.datetime(2024, 3, 1, 12)
    orders = [
        booking(100 * client + i, client or None, first + dt.timedelta(hours=i), received_at=utc("2024-04-01T00:00:00") + dt.timedelta(hours=i))
        for client in (0, 7, 8) for i in range(1, 13)
    ]
    orders[14]["received_at"] = utc("2024-05-01T00:00:00")
    rides = [dict(ride_id=o["order_id"], order_id=o["order_id"], transport_id=1, started_at=o["ordered_at"]) for o in orders if o["order_id"] != 711]
    services = [dict(order_id=o["order_id"], service_type_id=1, added_at=o["ordered_at"]) for o in orders]
    tables = dict(
        tariff=TARIFFS, discount=DISCOUNTS, service_type=[dict(service_type_id=1, name="child seat", price=Decimal("20.00"))], order_service=services,
        booking=orders + orders[:15], ride=rides + [r for r in rides if r["ride_id"] == 710], vehicle=[dict(transport_id=1, tariff_id=1, plate="1", year=2020)],
    )
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    priced = []

    def recorded(t):
        priced.append([sorted(r[0] for r in table.select("order_id").collect()) for table in (t.booking, t.ride.distinct(), t.order_service)])
        return accepted_rides(t)

    monkeypatch.setattr(corrections, "accepted_rides", recorded)
    found = {r.order_id: r for r in late_discount_corrections(spark, str(tmp_path)).collect()}
    assert priced == [[list(range(701, 713)), [710], [710, 711]]]
    price = {r.order_id: r.total_price for r in jobs.priced_rides(spark, str(tmp_path)).collect()}
    assert {k: r.n_rides for k, r in found.items()} == {710: 1, 711: 0}
    assert found[710].due == price[710] and np.isclose(found[710].charged * 0.9, price[710])
    assert found[711].due == found[711].charged == 0
