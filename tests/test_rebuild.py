"""Rebuilding all tables: whole contents, publishing together, and failures that change nothing."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from farebox.operators.guards import RejectedRowsError
from farebox.plans import jobs, rebuild
from farebox.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.frames import DISCOUNTS, TARIFFS, booking, frame, ts, utc


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    """A made-up service with repeated rows, a ride of the wrong tariff and one of an unknown order."""
    orders = [booking(i, 1, f"2024-05-{i:02d} 10:00", tariff_id=1 + i % 2) for i in range(1, 21)]
    rides = [
        dict(ride_id=i, order_id=i, driver_id=1 + i % 3, transport_id=1 + i % 2,
             started_at=ts(f"2024-05-{i:02d} 10:05"), finished_at=ts(f"2024-05-{i:02d} 10:25"))
        for i in range(1, 19)
    ]
    rides[4]["transport_id"] = 3 - rides[4]["transport_id"]
    rides[7]["order_id"] = 99
    reviews = [dict(feedback_id=i, ride_id=i, score=[5, 4, 1, None, 9][i % 5], created_at=utc("2024-06-01T00:00:00")) for i in range(1, 16)]
    charge = dict(order_id=2, service_type_id=1, added_at=ts("2024-05-02 10:00"))
    tables = dict(
        tariff=TARIFFS, discount=DISCOUNTS, service_type=[dict(service_type_id=1, name="child seat", price=Decimal("30.00"))], vehicle_model=[],
        client=[dict(client_id=1, name="Olha", registered_at=utc("2023-01-01T00:00:00"))],
        driver=[dict(driver_id=i, name=str(i), hired_on=ts("2020-01-01").date(), status="active") for i in range(1, 5)],
        vehicle=[dict(transport_id=i, tariff_id=i, plate=str(i), year=2020) for i in (1, 2)],
        booking=orders + orders[:3], order_service=[charge, charge], ride=rides + rides[:2], feedback=reviews + reviews[-1:],
    )
    folder = str(tmp_path_factory.mktemp("raw"))
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def published(spark, raw, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("service"))
    return root, rebuild.rebuild_service_tables(spark, raw, root).collect()


def test_report_accounts_for_every_row(published):
    report = {r.table_name: r for r in published[1]}
    assert set(report) == set(rebuild.SERVICE_TABLES)
    counts = {name: (r.n_read, r.n_repeated, r.n_rejected, r.n_written) for name, r in report.items()}
    assert counts["booking"] == (23, 3, 0, 20)
    assert counts["ride"] == (20, 2, 2, 16)
    assert counts["feedback"] == (16, 1, 0, 15)
    assert counts["order_service"] == (2, 0, 0, 2)
    assert counts["vehicle_model"] == (0, 0, 0, 0)
    # One client's 10th, 15th and later orders earn a discount.
    assert report["booking"].control_total == 7
    assert report["client"].control_total is None


def test_written_tables_hold_the_derived_columns(spark, raw, published):
    t, folder = Tables(spark, raw), rebuild.current_tables(spark, published[0])
    ride = spark.read.parquet(f"{folder}/ride.parquet")
    assert ride.columns == [*t.ride.columns, "distance_km", "total_price"]
    assert_same_rows(ride.select("ride_id", "distance_km", "total_price"),
                     jobs.priced_rides(spark, raw).select("ride_id", "distance_km", "total_price"), ["ride_id"])
    orders = spark.read.parquet(f"{folder}/booking.parquet")
    assert orders.columns == [*t.booking.columns, "discount_id"]
    assert_same_rows(orders.select("order_id", "discount_id"), jobs.assign_discount(spark, raw).select("order_id", "discount_id"), ["order_id"])
    refused = spark.read.parquet(f"{folder}/{rebuild.QUARANTINE}.parquet").collect()
    assert {(r.ride_id, r.reason) for r in refused} == {(5, "tariff_mismatch"), (8, "unknown_order")}
    # Scores by hand: the refused rides 5 and 8 no longer count for their drivers.
    scores: dict[int, list[int]] = {}
    for r in range(1, 16):
        score = [5, 4, 1, None, 9][r % 5]
        if r not in (5, 8) and score in (1, 4, 5):
            scores.setdefault(1 + r % 3, []).append(score)
    ratings = {r.driver_id: r.rating for r in spark.read.parquet(f"{folder}/driver.parquet").collect()}
    assert ratings == {d: pytest.approx(sum(scores[d]) / len(scores[d])) if d in scores else None for d in range(1, 5)}


def test_rerun_replaces_the_tables_and_old_readers_keep_theirs(spark, raw, published):
    root, first = published
    before = rebuild.current_tables(spark, root)
    again = rebuild.rebuild_service_tables(spark, raw, root).collect()
    assert sorted(again) == sorted(first)
    assert rebuild.current_tables(spark, root) != before
    assert spark.read.parquet(f"{before}/ride.parquet").count() == 16


def test_failure_half_way_publishes_nothing(spark, raw, published, monkeypatch):
    root = published[0]
    before = rebuild.current_tables(spark, root)

    def fail(*_):
        raise RuntimeError("lost")

    monkeypatch.setattr(rebuild.ratings, "driver_rating", fail)
    with pytest.raises(RuntimeError, match="lost"):
        rebuild.rebuild_service_tables(spark, raw, root)
    assert rebuild.current_tables(spark, root) == before


def test_raise_mode_writes_nothing(spark, raw, tmp_path):
    with pytest.raises(RejectedRowsError):
        rebuild.rebuild_service_tables(spark, raw, str(tmp_path), on_error="raise")
    assert os.listdir(tmp_path) == []
