"""Erasing clients who left: what goes, what stays, and that nothing of theirs remains in any written file."""

from __future__ import annotations

import os

import pytest

from farebox.plans import erasure, jobs
from farebox.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.frames import DISCOUNTS, TARIFFS, booking, frame, ts, utc

BEFORE, SINCE = "2024-01-01 00:00:00Z", "2024-01-01 00:00:00"


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    """Made-up clients: 1 left, 2 still orders, 3 registered late, 4 never ordered, 5 ordered last in the final minute of 2023."""
    registered = {1: "2023-05-01", 2: "2023-05-01", 3: "2024-01-01", 4: "2023-12-31", 5: "2023-06-01"}
    clients = [dict(client_id=c, name=f"name {c}", password="made-up", registered_at=utc(f"{d}T00:00:00")) for c, d in registered.items()]
    orders = [booking(i, 1, f"2023-08-{i:02d} 10:00") for i in range(1, 13)]
    orders += [booking(20, 2, "2023-08-01 10:00"), booking(21, 2, "2024-01-01 00:00"), booking(22, 5, "2023-12-31 23:59"),
               booking(23, None, "2023-08-01 10:00"), booking(24, 77, "2023-08-01 10:00")]
    for o in orders:
        o["pickup_note"] = f"note-{o['client_id']}-made-up"
    rides = [dict(ride_id=100 + o["order_id"], order_id=o["order_id"], driver_id=1, transport_id=1, started_at=o["ordered_at"]) for o in orders]
    rides += [dict(ride_id=300, order_id=10, driver_id=2, transport_id=1, started_at=ts("2023-08-10 11:00")),
              dict(ride_id=301, order_id=9, driver_id=2, transport_id=2, started_at=ts("2023-08-09 11:00"))]
    reviews = [
        dict(feedback_id=r["ride_id"], ride_id=r["ride_id"], score=1 + r["ride_id"] % 5, comment=f"comment-{r['order_id']}-made-up", created_at=utc("2024-02-01T00:00:00"))
        for r in rides
    ]
    tables = dict(
        tariff=TARIFFS, discount=DISCOUNTS, service_type=[], order_service=[], client=clients, booking=orders + orders[:3],
        driver=[dict(driver_id=i, name=str(i), hired_on=ts("2020-01-01").date(), status="active") for i in (1, 2)],
        vehicle=[dict(transport_id=i, tariff_id=i, plate=str(i), year=2020) for i in (1, 2)], ride=rides, feedback=reviews + reviews[:2],
    )
    folder = str(tmp_path_factory.mktemp("raw"))
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def erased(spark, raw, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("out"))
    return out, {r.order_id: r for r in erasure.erase_clients(spark, raw, out).collect()}


def test_only_clients_who_left_lose_their_data(spark, erased):
    out, rows = erased
    assert len(rows) == 17
    for order, r in rows.items():
        personal = [r[c] for c in erasure.PERSONAL]
        if order <= 12 or order == 22:
            assert personal == [None] * 6
        else:
            assert personal[1:5] == [30.5, 50.4, 30.6, 50.5] and r.pickup_note == f"note-{r.client_id}-made-up"
    assert {r.client_id for r in spark.read.parquet(f"{out}/client.parquet").collect()} == {2, 3}
    comments = {r.ride_id: r.comment for r in spark.read.parquet(f"{out}/feedback.parquet").collect()}
    assert {k for k, v in comments.items() if v is None} == {*range(101, 113), 122, 300, 301}


def test_discounts_prices_and_ratings_stay(spark, raw, erased):
    out, rows = erased
    assert rows[10].discount_id == 3 and rows[9].discount_id is None and rows[22].discount_id == 1
    prices: dict[int, float] = {}
    for r in jobs.priced_rides(spark, raw).collect():
        prices[r.order_id] = prices.get(r.order_id, 0) + r.total_price
    assert {k: r.total_price for k, r in rows.items()} == {k: pytest.approx(prices[k]) for k in rows}
    t = Tables(spark, raw)
    after = t.replace(feedback=spark.read.parquet(f"{out}/feedback.parquet"), ride=spark.read.parquet(f"{out}/ride.parquet"))
    ratings = [jobs.ratings.driver_rating(x.driver, x.ride.dropDuplicates(["ride_id"]), x.feedback.dropDuplicates(["feedback_id"])) for x in (t, after)]
    assert_same_rows(ratings[1], ratings[0], ["driver_id"])


def test_erasing_again_changes_nothing(spark, erased):
    tables = {n: spark.read.parquet(f"{erased[0]}/{n}.parquet") for n in ("client", "booking", "ride", "feedback")}
    gone = erasure.gone_clients(tables["client"], tables["booking"], BEFORE, SINCE)
    assert gone.count() == 0
    for name, again in erasure.without_clients(gone, **tables).items():
        assert again.columns == tables[name].columns
        assert again.exceptAll(tables[name]).count() == tables[name].exceptAll(again).count() == 0


def test_no_written_table_keeps_an_erased_value(spark, raw, tmp_path):
    context = spark.sparkContext
    before = context.getCheckpointDir()
    context.setCheckpointDir(str(tmp_path))
    try:
        erasure.erase_clients(spark, raw).collect()
    finally:
        context.setCheckpointDir(before)
    folders = [folder for folder, _, files in os.walk(tmp_path) if "_SUCCESS" in files]
    assert len(folders) == 5
    for folder in folders:
        table = spark.read.parquet(folder)
        text = " ".join(str(r) for r in table.collect())
        assert "note-1-" not in text and "comment-1-" not in text and "name 1" not in text
        if "client_id" in table.columns:
            assert table.where("client_id in (1, 4, 5)").count() == 0
