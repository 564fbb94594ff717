"""Monthly loading: quarantined rides are released, late bookings correct prices, and repeated batches change nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from farebox.operators.discounts import assign_discount, order_sequence
from farebox.operators.pricing import services_total
from farebox.plans import arrivals, jobs
from farebox.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.frames import DISCOUNTS, TARIFFS, booking, frame, ts, utc

JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    """Three made-up months of one client's orders, two of which are received late."""
    orders = []
    for i in range(1, 25):
        day = dt.datetime(2024, 1, 10, 12) + dt.timedelta(days=2 * i)
        orders.append(booking(i, 1, day, received_at=day.replace(tzinfo=dt.timezone.utc)))
    orders[2]["received_at"] = utc("2024-02-20T00:00:00")  # placed on 16 January: the tenth order of January's count becomes the eleventh
    orders.append(booking(50, None, "2024-01-31 23:50", received_at=utc("2024-02-02T00:00:00")))
    orders.append(booking(51, 2, "2024-02-01 00:30", received_at=utc("2024-01-31T22:30:00")))
    rides = [
        dict(ride_id=o["order_id"] + 1000, order_id=o["order_id"], driver_id=1, transport_id=1,
             started_at=o["ordered_at"] + dt.timedelta(minutes=5))
        for o in orders
    ]
    rides += [
        dict(ride_id=1, order_id=1, transport_id=2, started_at=ts("2024-01-12 12:10")),
        dict(ride_id=2, order_id=999, transport_id=1, started_at=ts("2024-02-12 12:10")),
        dict(ride_id=3, order_id=50, transport_id=2, started_at=ts("2024-01-31 23:58")),
    ]
    tables = dict(
        tariff=TARIFFS, discount=DISCOUNTS, service_type=[], order_service=[], booking=orders + orders[:5], ride=rides + rides[:5],
        vehicle=[dict(transport_id=i, tariff_id=i, plate=str(i), year=2020) for i in (1, 2)],
    )
    folder = str(tmp_path_factory.mktemp("raw"))
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def loaded(spark, raw, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    return root, {r.ride_id: r for r in arrivals.load_arrivals(spark, raw, root).collect()}


def test_accepted_rides_end_with_the_prices_of_a_full_run(spark, raw, loaded):
    accepted = [r.asDict() for r in loaded[1].values() if r.reason is None]
    priced = jobs.priced_rides(spark, raw).select("ride_id", "distance_km", "total_price")
    got = spark.createDataFrame([(r["ride_id"], r["distance_km"], r["total_price"]) for r in accepted], priced.schema)
    assert_same_rows(got, priced, ["ride_id"])


def test_each_ride_tells_when_it_came_and_was_accepted(loaded):
    history = {k: (r.arrived_month, r.first_reason, r.accepted_month, r.reason) for k, r in loaded[1].items()}
    assert len(history) == 29
    assert history[1001] == (JAN, None, JAN, None)
    assert history[1003] == (JAN, "unknown_order", FEB, None)
    assert history[1050] == (JAN, "unknown_order", FEB, None)
    assert history[1051] == (FEB, None, FEB, None)
    assert history[1] == (JAN, "tariff_mismatch", None, "tariff_mismatch")
    assert history[2] == (FEB, "unknown_order", None, "unknown_order")
    assert history[3] == (JAN, "unknown_order", None, "tariff_mismatch")
    assert loaded[1][1].total_price is None and loaded[1][1].distance_km is None


def test_late_booking_corrects_a_stored_price(spark, raw, tmp_path):
    t = Tables(spark, raw)
    services = services_total(t.order_service, t.service_type)
    store = arrivals.ArrivalStore(spark, str(tmp_path))
    orders = arrivals.measured_orders(t.booking)
    late = orders.where("order_id = 3")
    others = orders.where("client_id = 1 and order_id between 1 and 11 and order_id <> 3")
    store.load(JAN, others, t.ride.where("order_id between 1 and 11 and ride_id > 1000"), t, services)
    before = {r.order_id: float(r.rate) for r in store.rides().collect()}
    assert before[11] == 0.1 and before[10] == 0
    store.load(FEB, late, t.ride.where("false"), t, services)
    after = {r.order_id: float(r.rate) for r in store.rides().collect()}
    assert after == {**before, 3: 0, 10: 0.1, 11: 0}
    assert {r.accepted_month for r in store.rides().where("order_id in (10, 11)").collect()} == {JAN}


def test_loaded_months_are_left_alone_and_a_failed_one_can_be_repeated(spark, raw, loaded, monkeypatch):
    root, first = loaded
    store, t = arrivals.ArrivalStore(spark, root), Tables(spark, raw)
    services = services_total(t.order_service, t.service_type)
    orders = arrivals.measured_orders(t.booking)
    assert not store.load(FEB, orders, t.ride, t, services)
    assert {r.ride_id: r for r in arrivals.load_arrivals(spark, raw, root).collect()} == first
    with pytest.raises(ValueError, match="2023-12-01"):
        store.load(dt.date(2023, 12, 1), orders, t.ride, t, services)

    def fail(*_):
        raise RuntimeError("lost")

    april, new = dt.date(2024, 4, 1), arrivals.measured_orders(frame(spark, "booking", [booking(999, 1, "2024-02-12 12:00")]))
    with monkeypatch.context() as m:
        m.setattr(arrivals, "check_and_price", fail)
        with pytest.raises(RuntimeError, match="lost"):
            store.load(april, new, t.ride, t, services)
    assert april not in arrivals.ArrivalStore(spark, root).folders
    assert store.load(april, new, t.ride, t, services)
    released = store.rides().where("ride_id = 2").first()
    assert (released.first_reason, released.accepted_month, released.reason) == ("unknown_order", april, None)
    assert store.quarantine().count() == 2


def test_a_month_judges_only_new_orders_and_those_placed_after_them(spark, raw, tmp_path, monkeypatch):
    judged = []

    def recorded(bookings, **options):
        judged.append({r.order_id for r in bookings.select("order_id").collect()})
        return order_sequence(bookings, **options)

    monkeypatch.setattr(arrivals, "order_sequence", recorded)
    t = Tables(spark, raw)
    services = services_total(t.order_service, t.service_type)
    store = arrivals.ArrivalStore(spark, str(tmp_path))
    orders = arrivals.measured_orders(t.booking)
    store.load(JAN, orders.where("order_id between 1 and 8"), t.ride.where("order_id between 1 and 8 and ride_id > 1000"), t, services)
    # Order 7 comes again, and order 9 is the ninth; order 10 is the client's tenth, order 15 the fifteenth in three months.
    store.load(FEB, orders.where("order_id = 7 or order_id between 9 and 15"), t.ride.where("order_id between 9 and 15"), t, services)
    assert judged == [set(range(1, 9)), set(range(7, 16))]
    rates = {r.order_id: float(r.rate) for r in store.rides().collect()}
    full = {r.order_id: float(r.rate or 0) for r in assign_discount(orders.where("order_id between 1 and 15"), t.discount).collect()}
    assert rates == full and full[10] > 0 and full[15] > 0


def test_a_month_reads_what_arrives_once(spark, raw, tmp_path):
    t = Tables(spark, raw)
    store = arrivals.ArrivalStore(spark, str(tmp_path))
    n_bookings, n_rides = (spark.sparkContext.accumulator(0) for _ in range(2))

    def counted(rows, n):
        def run(batches):
            for batch in batches:
                n.add(batch.num_rows)
                yield batch

        return rows.mapInArrow(run, rows.schema)

    orders = arrivals.measured_orders(t.booking).where("order_id between 1 and 8")
    rides = t.ride.where("order_id between 1 and 8")
    store.load(JAN, counted(orders, n_bookings), counted(rides, n_rides), t, services_total(t.order_service, t.service_type))
    assert (n_bookings.value, n_rides.value) == (orders.count(), rides.count())
