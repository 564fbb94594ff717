"""Boundary cases of the business rules on small hand-built rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.functions.geo import geodesic_km_numpy, with_geodesic_km
from farebox.operators import discounts, guards, pricing
from farebox.operators.dedupe import distinct_bookings
from tests.frames import DISCOUNTS, booking, frame, ts, utc


def _by(df, key, col):
    return {r[key]: r[col] for r in df.collect()}


# ---------------------------------------------------------------- discounts


def test_new_year_covers_the_whole_local_day(spark):
    rows = [
        booking(1, 7, "2023-12-30 23:59:59"),
        booking(2, 7, "2023-12-31 00:00:00"),
        booking(3, 7, "2023-12-31 23:59:59.999999"),
        booking(4, 7, "2024-01-01 00:00:00"),
    ]
    got = _by(discounts.new_year_discount(frame(spark, "booking", rows)), "order_id", "is_new_year")
    assert got == {1: False, 2: True, 3: True, 4: False}


def test_same_instant_orders_rank_by_order_id(spark):
    rows = [booking(100 + i, 5, "2024-03-10 12:00:00") for i in range(16)]
    seq = discounts.regular_client_discount(frame(spark, "booking", rows))
    regular = sorted(r["order_id"] for r in seq.where("is_regular").collect())
    assert regular == [114, 115]


def test_three_month_window_clamps_month_end(spark):
    rows = [
        booking(1, 9, "2024-02-29 12:00:00"),
        booking(2, 9, "2024-05-29 23:00:00"),
        booking(3, 9, "2024-05-30 01:00:00"),
        booking(4, 9, "2024-05-31 10:00:00"),
    ]
    got = _by(discounts.order_sequence(frame(spark, "booking", rows)), "order_id", "n_recent")
    # 31 May looks back to 29 February (clamped), so the leap-day order still counts.
    assert got == {1: 1, 2: 2, 3: 3, 4: 4}


def test_window_starts_at_midnight_three_months_back(spark):
    rows = [booking(1, 3, "2024-01-14 09:00:00"), booking(2, 3, "2024-01-15 00:00:00"), booking(3, 3, "2024-04-15 08:00:00")]
    got = _by(discounts.order_sequence(frame(spark, "booking", rows)), "order_id", "n_recent")
    assert got == {1: 1, 2: 2, 3: 2}


def test_earlier_orders_count_without_being_listed(spark):
    days = ["2023-05-01", "2024-01-14", "2024-01-15", "2024-03-02", "2024-04-15", "2024-04-15", "2024-04-16"]
    orders = frame(spark, "booking", [booking(i, 3, f"{day} 08:00:00") for i, day in enumerate(days)])
    earlier = orders.where("order_id < 4").groupBy("client_id", F.to_date("ordered_at").alias("day")).agg(F.count("*").alias("n"))
    got = discounts.order_sequence(orders.where("order_id >= 4"), earlier=earlier)
    full = discounts.order_sequence(orders).where("order_id >= 4")
    assert sorted(got.collect()) == sorted(full.collect())
    assert _by(got, "order_id", "n_recent") == {4: 3, 5: 4, 6: 4}


def test_every_tenth_lifetime_order_and_null_clients(spark):
    rows = [booking(i, 4, f"2022-{(i - 1) % 12 + 1:02d}-0{1 + (i - 1) // 12} 10:00:00") for i in range(1, 22)]
    rows.append(booking(99, None, "2022-05-05 10:00:00"))
    seq = discounts.tenth_order_discount(frame(spark, "booking", rows))
    tenth = sorted(r["order_no"] for r in seq.where("is_tenth").collect())
    assert tenth == [10, 20]
    anon = seq.where("order_id = 99").collect()[0]
    assert anon["order_no"] is None and anon["is_tenth"] is False


def test_first_matching_discount_wins(spark):
    week = [booking(i, 1, f"2023-12-{25 + i // 4:02d} {8 + i % 4:02d}:00:00") for i in range(20)]
    week[-1] = booking(19, 1, "2023-12-31 20:00:00")
    other = [booking(100 + i, 2, f"2023-12-{24 + i // 4:02d} {8 + i % 4:02d}:00:00") for i in range(20)]
    other[-1] = booking(119, 2, "2023-12-30 20:00:00")
    df = frame(spark, "booking", week + other)
    got = _by(discounts.assign_discount(df, frame(spark, "discount", DISCOUNTS)), "order_id", "discount_name")
    assert got[19] == "new_year"
    assert got[119] == "regular_client"


# ---------------------------------------------------------------- geography and price


@pytest.mark.parametrize(
    "a,b,km",
    [
        ((30.5, 50.4), (30.5, 50.5), 11.1238),
        ((179.95, 10.0), (-179.95, 10.0), 10.9639),
        ((0.0, 0.0), (1.0, 0.0), 111.3195),
    ],
)
def test_geodesic_known_distances(spark, a, b, km):
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1])], "lon1 double, lat1 double, lon2 double, lat2 double")
    got = with_geodesic_km(df, "d", "lon1", "lat1", "lon2", "lat2").collect()[0]["d"]
    assert got == pytest.approx(km, abs=5e-4)
    assert float(geodesic_km_numpy([a[0]], [a[1]], [b[0]], [b[1]])[0]) == pytest.approx(got, rel=1e-12)


def test_geodesic_nulls_ranges_symmetry(spark):
    rows = [
        (1, 30.52, 50.45, 30.52, 50.45),
        (2, None, 50.45, 30.6, 50.5),
        (3, 30.5, 91.25, 30.6, 50.5),
        (4, 181.5, 50.4, 30.6, 50.5),
        (5, 30.5234, 50.4501, 30.8947, 50.345),
        (6, 30.8947, 50.345, 30.5234, 50.4501),
    ]
    df = spark.createDataFrame(rows, "id int, lon1 double, lat1 double, lon2 double, lat2 double")
    got = _by(with_geodesic_km(df, "d", "lon1", "lat1", "lon2", "lat2"), "id", "d")
    assert got[1] == 0.0
    assert got[2] is None and got[3] is None and got[4] is None
    assert got[5] == got[6]
    assert got[5] == pytest.approx(28.87, abs=0.05)


def test_services_total_counts_repeats_and_unpriced(spark):
    types = spark.createDataFrame(
        [(1, "seat", Decimal("20.00")), (2, "pet", Decimal("7.50")), (3, "free", Decimal("0.00"))],
        "service_type_id int, name string, price decimal(8,2)",
    )
    rows = [dict(order_id=1, service_type_id=s, added_at=ts("2024-01-01 10:00:00")) for s in (1, 2, 2, None, 99, 3)]
    rows.append(dict(order_id=2, service_type_id=None, added_at=ts("2024-01-01 10:00:00")))
    got = {r["order_id"]: r for r in pricing.services_total(frame(spark, "order_service", rows), types).collect()}
    assert got[1]["services_total"] == Decimal("35.00")
    assert (got[1]["n_services"], got[1]["n_unpriced"]) == (4, 2)
    assert got[2]["services_total"] == Decimal("0.00")


def test_price_formula(spark):
    df = spark.createDataFrame(
        [(12.345, Decimal("10.00"), Decimal("35.00"), Decimal("0.1000")), (10.0, Decimal("8.50"), Decimal("0.00"), None)],
        "d double, p decimal(8,2), s decimal(18,2), r decimal(5,4)",
    )
    got = [r[0] for r in df.select(pricing.total_price(F.col("d"), F.col("p"), F.col("s"), F.col("r"))).collect()]
    assert got[0] == pytest.approx(142.605, rel=1e-12)
    assert got[1] == pytest.approx(85.0, rel=1e-12)


# ---------------------------------------------------------------- guards


def test_tariff_check_reasons(spark):
    rides = frame(spark, "ride", [
        dict(ride_id=1, order_id=1, driver_id=1, transport_id=10, started_at=ts("2024-01-01 10:00:00")),
        dict(ride_id=2, order_id=2, driver_id=1, transport_id=10, started_at=ts("2024-01-01 10:00:00")),
        dict(ride_id=3, order_id=1, driver_id=1, transport_id=77, started_at=ts("2024-01-01 10:00:00")),
        dict(ride_id=4, order_id=55, driver_id=1, transport_id=10, started_at=ts("2024-01-01 10:00:00")),
        dict(ride_id=5, order_id=3, driver_id=1, transport_id=10, started_at=ts("2024-01-01 10:00:00")),
    ])
    orders = frame(spark, "booking", [booking(1, 1, "2024-01-01 09:00:00", 1), booking(2, 1, "2024-01-01 09:00:00", 2),
                                      booking(3, 1, "2024-01-01 09:00:00", None)])
    vehicles = frame(spark, "vehicle", [dict(transport_id=10, model_id=1, tariff_id=1, plate="AA", year=2020)])
    got = _by(guards.tariff_check(rides, orders, vehicles), "ride_id", "reason")
    assert got == {1: None, 2: "tariff_mismatch", 3: "unknown_vehicle", 4: "unknown_order", 5: "missing_tariff"}
    with pytest.raises(guards.RejectedRowsError):
        guards.check_tariff_match(rides, orders, vehicles, on_error="raise")


def test_password_lengths_count_characters(spark):
    # Made-up passwords for the test.
    clients = frame(spark, "client", [
        dict(client_id=1, name="a", password="abcde"),
        dict(client_id=2, name="b", password="abcdef"),
        dict(client_id=3, name="c", password="таксі"),
        dict(client_id=4, name="d", password=None),
        dict(client_id=5, name="e", password=""),
        dict(client_id=6, name="f", password="  ab  "),
    ])
    out = guards.password_check(clients)
    assert "password" not in out.columns
    got = {r["client_id"]: (r["password_length"], r["status"], r["reason"]) for r in out.collect()}
    assert got[1] == (5, "rejected", "too_short")
    assert got[2] == (6, "accepted", None)
    assert got[3] == (5, "rejected", "too_short")
    assert got[4] == (None, "rejected", "missing")
    assert got[5] == (0, "rejected", "too_short")
    assert got[6] == (6, "accepted", None)


def test_driver_deletion_guard(spark):
    rated = spark.createDataFrame([(1, 4.0), (2, 4.01), (3, None)], "driver_id bigint, rating double")
    drivers = frame(spark, "driver", [dict(driver_id=i, name="x", status="inactive") for i in (1, 2, 3)])
    got = _by(guards.driver_deletion(drivers, rated, drivers), "driver_id", "decision")
    assert got == {1: "deleted", 2: "refused", 3: "deleted"}


def test_coordinate_findings(spark):
    rows = [
        booking(1, 1, "2024-01-01 10:00:00", start=(30.5, 50.4), end=(30.5, 50.4)),
        booking(2, 1, "2024-01-01 10:00:00", start=(None, 50.4), end=(30.5, 91.25)),
        booking(3, 1, "2024-01-01 10:00:00"),
    ]
    clients = frame(spark, "client", [
        dict(client_id=1, name="a", home_lon=None, home_lat=None),
        dict(client_id=2, name="b", home_lon=30.5, home_lat=None),
        dict(client_id=3, name="c", home_lon=181.5, home_lat=50.0),
    ])
    got = sorted((r["source"], r["owner_id"], r["reason"]) for r in guards.coordinate_findings(frame(spark, "booking", rows), clients).collect())
    assert got == [
        ("booking", 1, "same_point"), ("booking", 2, "end_out_of_range"), ("booking", 2, "start_missing"),
        ("client", 2, "home_missing"), ("client", 3, "home_out_of_range"),
    ]


# ---------------------------------------------------------------- ratings


def _reviews(spark, rows):
    return frame(spark, "feedback", [dict(feedback_id=i, ride_id=r, score=s, created_at=utc("2024-01-01T00:00:00")) for i, r, s in rows])


# ---------------------------------------------------------------- text and dedupe


def test_repeated_deliveries_collapse(spark):
    row = booking(1, 1, "2024-01-01 10:00:00")
    df = frame(spark, "booking", [row, row, booking(2, None, "2024-01-02 10:00:00")])
    assert distinct_bookings(df).count() == 2
