"""Ride distance, extra services and the ride price.

price = (distance_km * price_per_km + services_total) * (1 - rate)

Extra services and discounts are aggregated per order before they meet the
rides, so a ride with several services or reviews is never multiplied.
Lookups (tariff, service type, discount) are tiny fixed tables that Spark
broadcasts on its own size estimate; facts and dimensions are joined by
shuffling on the join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.geo import with_geodesic_km
from farebox.operators.dedupe import distinct_bookings, distinct_rides
from farebox.operators.discounts import judge_orders, order_sequence
from farebox.operators.guards import tariff_check


def services_total(order_service: DataFrame, service_type: DataFrame) -> DataFrame:
    """Per order in order_service: priced and unpriced charges and the exact sum of prices.

    Every row is a separate charge; rows with a NULL or unknown service type
    add nothing and are counted as unpriced.
    """
    prices = service_type.select("service_type_id", "price")
    charged = order_service.select("order_id", "service_type_id").join(prices, "service_type_id", "left")
    return charged.groupBy("order_id").agg(
        F.count("price").alias("n_services"),
        F.count_if(F.col("price").isNull()).alias("n_unpriced"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(18,2)").alias("services_total"),
    )


def ride_distance(rides: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per distinct ride: geodesic km between its order's start and end points."""
    points = bookings.select("order_id", "start_lon", "start_lat", "end_lon", "end_lat")
    joined = rides.select("ride_id", "order_id").join(points, "order_id", "left")
    return with_geodesic_km(joined, "distance_km", "start_lon", "start_lat", "end_lon", "end_lat").select(
        "ride_id", "order_id", "distance_km"
    )


def order_price_inputs(bookings: DataFrame, discount: DataFrame) -> DataFrame:
    """Per distinct order: client, date, tariff, discount and trip distance.

    Columns: order_id, client_id, ordered_at, tariff_id, n_recent, order_no,
    discount_name, discount_id, rate and distance_km.  Tariff and coordinates
    ride along through the discount counting, so the booking table is
    de-duplicated and shuffled by order once, and the distance is measured
    once per order at the end.
    """
    points = ("start_lon", "start_lat", "end_lon", "end_lat")
    orders = bookings.select("order_id", "client_id", "ordered_at", "tariff_id", *points)
    judged = judge_orders(order_sequence(orders, carry=("tariff_id", *points)), discount)
    return with_geodesic_km(judged, "distance_km", *points).drop(*points)


def _with_services(rides: DataFrame, services: DataFrame) -> DataFrame:
    svc = services.select("order_id", "services_total")
    return rides.join(svc, "order_id", "left").withColumn(
        "services_total", F.coalesce("services_total", F.lit(0).cast("decimal(18,2)"))
    )


def total_price(distance_km, price_per_km, services, rate) -> F.Column:
    """(distance * rate per km + services) * (1 - discount rate), unrounded double."""
    gross = distance_km * price_per_km.cast("double") + services.cast("double")
    return gross * (F.lit(1.0) - F.coalesce(rate, F.lit(0)).cast("double"))


def price_rides(rides: DataFrame, orders: DataFrame, services: DataFrame, tariff: DataFrame) -> DataFrame:
    """Price distinct rides against per-order inputs from :func:`order_price_inputs`.

    Every ride is kept; the price is NULL when the order or its tariff is
    unknown or the distance is undefined.
    """
    fares = tariff.select("tariff_id", "price_per_km")
    joined = _with_services(rides.join(orders.drop("client_id"), "order_id", "left"), services)
    joined = joined.join(fares, "tariff_id", "left")
    return joined.select(
        *[c for c in rides.columns],
        "tariff_id",
        "ordered_at",
        "distance_km",
        "price_per_km",
        F.col("services_total"),
        F.coalesce("rate", F.lit(0).cast("decimal(5,4)")).cast("decimal(5,4)").alias("rate"),
        "discount_id",
        "discount_name",
        total_price(F.col("distance_km"), F.col("price_per_km"), F.col("services_total"), F.col("rate")).alias(
            "total_price"
        ),
    )


def ride_price(ride, booking, tariff, discount, order_service, service_type) -> DataFrame:
    """Every distinct ride priced, before any tariff check."""
    bookings = distinct_bookings(booking)
    orders = order_price_inputs(bookings, discount)
    services = services_total(order_service, service_type)
    priced = price_rides(distinct_rides(ride).select("ride_id", "order_id"), orders, services, tariff)
    return priced.select(
        "ride_id", "order_id", "distance_km", "price_per_km", "services_total", "rate", "total_price"
    )


def checked_priced_rides(ride, booking, vehicle, tariff, discount, order_service, service_type) -> DataFrame:
    """Distinct rides with the tariff check and, for accepted rides, distance and price.

    Columns: every ride column, order_tariff_id, vehicle_tariff_id, status,
    reason, client_id, ordered_at, model_id, discount_id, discount_name,
    price_per_km, services_total, rate, distance_km, total_price.  Rejected
    rides carry NULL distance and price.
    """
    orders = order_price_inputs(distinct_bookings(booking), discount)
    return check_and_price(distinct_rides(ride), orders, vehicle, tariff, services_total(order_service, service_type))


def check_and_price(rides: DataFrame, orders: DataFrame, vehicle: DataFrame, tariff: DataFrame, services: DataFrame) -> DataFrame:
    """:func:`checked_priced_rides` for distinct rides, given :func:`order_price_inputs` and :func:`services_total`."""
    carried = ("client_id", "ordered_at", "discount_id", "discount_name", "rate", "distance_km")
    checked = tariff_check(rides, orders, vehicle, carry=carried)
    fares = tariff.select(F.col("tariff_id").alias("order_tariff_id"), "price_per_km")
    joined = _with_services(checked, services).join(fares, "order_tariff_id", "left")
    accepted = F.col("status") == "accepted"
    return joined.select(
        *[c for c in checked.columns if c not in carried],
        "client_id",
        "ordered_at",
        "discount_id",
        "discount_name",
        "price_per_km",
        "services_total",
        F.coalesce("rate", F.lit(0).cast("decimal(5,4)")).cast("decimal(5,4)").alias("rate"),
        F.when(accepted, F.col("distance_km")).alias("distance_km"),
        F.when(
            accepted,
            total_price(F.col("distance_km"), F.col("price_per_km"), F.col("services_total"), F.col("rate")),
        ).alias("total_price"),
    )


def priced_rides_from_checked(checked: DataFrame) -> DataFrame:
    """The accepted rides of :func:`checked_priced_rides` with priced_rides' columns."""
    return checked.where(F.col("status") == "accepted").select(
        "ride_id", "order_id", "distance_km", "services_total", "rate", "total_price"
    )
