"""Loading bookings and rides month by month, as they arrive.

A ride may arrive before its booking, and a late booking may change the
discount of orders whose rides are priced already.  So each month's batch
checks the rides in quarantine again and corrects stored prices.

A batch writes into a folder of its own and counts as loaded once a small
record names that folder.  A batch that fails half-way has changed nothing and
can be run again; one that is loaded already is left alone.  Corrected orders
and rides are written again, and readers take the newest row of each.

A month's work follows from what arrives in it: stored tables are scanned for
the rows that it touches, and only those are joined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.geo import with_geodesic_km
from farebox.functions.keyfilter import key_filter
from farebox.functions.timeutil import month_start, utc_wall_clock
from farebox.operators.dedupe import distinct_bookings, distinct_rides
from farebox.operators.discounts import REGULAR_WINDOW_MONTHS, judge_orders, order_sequence
from farebox.operators.pricing import check_and_price, services_total
from farebox.plans.common import materialize
from farebox.sources.tables import Tables, new_output_dir
from farebox.workers import ship_package

_POINTS = ("start_lon", "start_lat", "end_lon", "end_lat")
_RECORD = "month date, folder string"
_ORDERS = (
    "order_id bigint, client_id bigint, ordered_at timestamp_ntz, tariff_id int, distance_km double, rate decimal(5,4), "
    "restated boolean, written_month date"
)
_RIDES = (
    "ride_id bigint, order_id bigint, transport_id bigint, arrived_month date, first_reason string, accepted_month date, "
    "reason string, rate decimal(5,4), distance_km double, total_price double, written_month date"
)
#: What is known of a ride before a batch checks it.
_KNOWN = ("ride_id", "order_id", "transport_id", "arrived_month", "first_reason", "accepted_month")


class ArrivalStore:
    """The tables under ``root`` that monthly batches add to: judged orders, priced rides and rides in quarantine."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        ship_package(spark)
        spark.createDataFrame([], _RECORD).write.mode("append").json(f"{self.root}/loaded")
        self._refresh()

    def _refresh(self) -> None:
        records = self.spark.read.schema(_RECORD).json(f"{self.root}/loaded").collect()  # one small row per month
        self.folders = {r.month: r.folder for r in sorted(records)}

    def _read(self, name: str, schema: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{folder}/{name}" for folder in folders])

    def all_orders(self) -> DataFrame:
        """Orders with every discount rate they have had; all but an order's first row are ``restated``."""
        return self._read("orders", _ORDERS, list(self.folders.values()))

    def all_rides(self) -> DataFrame:
        """Accepted rides with every price they have had."""
        return self._read("rides", _RIDES, list(self.folders.values())).where(F.col("reason").isNull())

    def rides(self) -> DataFrame:
        """Accepted rides with their present price."""
        return newest(self.all_rides(), "ride_id")

    def quarantine(self) -> DataFrame:
        """Rides that the last batch refused, each with its reason."""
        return self._read("rides", _RIDES, list(self.folders.values())[-1:]).where(F.col("reason").isNotNull())

    def load(self, month: dt.date, bookings: DataFrame, rides: DataFrame, t: Tables, services: DataFrame) -> bool:
        """Load a month's bookings and rides; False, without any change, if that month is loaded already.

        Months must come in order.  ``bookings`` come from :func:`measured_orders`; ``services`` holds :func:`services_total`; vehicles, tariffs and discounts come from ``t``.
        """
        self._refresh()
        if month in self.folders:
            return False
        if self.folders and month < max(self.folders):
            raise ValueError(f"{month} comes before {max(self.folders)}, which is loaded")
        folder = new_output_dir(self.spark, f"month-{month}", self.root)
        this_month = F.lit(month)
        # What arrives is compared with the stored tables in many ways; finding it among all months is done once.
        bookings = materialize(self.spark, bookings.select("order_id", "client_id", "ordered_at", "tariff_id", "distance_km"), "month_bookings")
        rides = materialize(self.spark, rides.select("ride_id", "order_id", "transport_id"), "month_rides")

        earlier, later = self._client_orders(bookings)
        later = materialize(self.spark, later, "later_orders")
        order_keys = [df.select(_key("order_id")) for df in (bookings, rides, self.quarantine(), later)]
        touched = _membership(reduce(DataFrame.union, order_keys, rides.select(_key("ride_id"))))
        stored_orders = materialize(self.spark, self.all_orders().where(touched(_key("order_id"))), "touched_orders")
        stored_rides = materialize(self.spark, self.all_rides().where(touched(_key("order_id")) | touched(_key("ride_id"))), "touched_rides")

        fresh = bookings.join(stored_orders.select("order_id"), "order_id", "left_anti").withColumns({"restated": F.lit(False), "old_rate": F.lit(None).cast("decimal(5,4)")})
        later = later.withColumns({"restated": F.lit(True), "old_rate": F.col("rate")})
        columns = ["order_id", "client_id", "ordered_at", "tariff_id", "distance_km", "restated", "old_rate"]
        numbered = order_sequence(fresh.select(columns).unionByName(later.select(columns)), carry=tuple(columns[3:]), earlier=earlier)
        judged = judge_orders(numbered, t.discount).where(~F.col("restated") | ~F.col("rate").eqNullSafe(F.col("old_rate")))
        judged.withColumn("written_month", this_month).select(*_names(_ORDERS)).write.parquet(f"{folder}/orders")
        judged = self._read("orders", _ORDERS, [folder])

        known = stored_rides.select("ride_id").unionByName(self.quarantine().select("ride_id"))
        arrived = distinct_rides(rides).join(known, "ride_id", "left_anti").select("ride_id", "order_id", "transport_id", this_month.alias("arrived_month"))
        waiting = self.quarantine().select(*_KNOWN).unionByName(arrived, allowMissingColumns=True)
        due = judged.where("restated").select("order_id", F.coalesce("rate", F.lit(0)).cast("decimal(5,4)").alias("due_rate"))
        affected = newest(stored_rides.join(due, "order_id"), "ride_id").where(F.col("rate") != F.col("due_rate"))

        # A price needs the rate of the discount, not its name.
        orders = newest(stored_orders.unionByName(judged), "order_id").withColumns({"discount_id": F.lit(None), "discount_name": F.lit(None)})
        charged = services.where(touched(_key("order_id")))
        checked = check_and_price(waiting.unionByName(affected.select(*_KNOWN)), orders, t.vehicle, t.tariff, charged)
        checked = checked.withColumns({
            "first_reason": F.when(F.col("arrived_month") == this_month, F.col("reason")).otherwise(F.col("first_reason")),
            "accepted_month": F.coalesce("accepted_month", F.when(F.col("reason").isNull(), this_month)),
            "written_month": this_month,
        })
        checked.select(*_names(_RIDES)).write.parquet(f"{folder}/rides")

        self.spark.createDataFrame([(month, folder)], _RECORD).coalesce(1).write.mode("append").json(f"{self.root}/loaded")
        self._refresh()
        return True

    def _client_orders(self, bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Stored orders of the clients who placed ``bookings``, parted at the day of each client's first among these.

        Earlier orders keep their discount and are only counted, as client_id, day and n; those from long ago count
        as one day.  Later ones, whose discount may change, come whole.
        """
        since = bookings.where(F.col("client_id").isNotNull()).groupBy("client_id").agg(F.min(F.to_date("ordered_at")).alias("since"))
        first = bookings.agg(F.min(F.to_date("ordered_at"))).first()[0] or dt.date.max
        stored, day = self.all_orders(), F.to_date("ordered_at")
        long_ago = F.date_sub(F.add_months(F.lit(first), -REGULAR_WINDOW_MONTHS), 1)
        days = stored.where(~F.col("restated")).groupBy("client_id", F.greatest(day, long_ago).alias("day")).agg(F.count(F.lit(1)).alias("n"))
        earlier = days.join(since, "client_id").where(F.col("day") < F.col("since")).select("client_id", "day", "n")
        # A plain bound on the column lets the scan skip older orders.
        recent = stored.where(F.col("ordered_at") >= F.lit(f"{first} 00:00:00").cast("timestamp_ntz"))
        later = newest(recent.join(since, "client_id").where(day >= F.col("since")).drop("since"), "order_id")
        return earlier, later


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _key(column: str) -> F.Column:
    """An id as a random-looking number that depends on the column too, since an order and a ride may have equal ids."""
    return F.xxhash64(F.lit(column), column)


def _membership(keys: DataFrame) -> Callable[[F.Column], F.Column]:
    """A test that holds for all of the ``keys`` and for few others, so that stored tables need no shuffle to find a month's rows."""
    members = keys.sparkSession.sparkContext.broadcast(key_filter(keys.toDF("key"), "key"))

    @F.pandas_udf("boolean")
    def may_hold(key: pd.Series) -> pd.Series:
        return pd.Series(members.value(key.to_numpy().view(np.uint64)))

    return may_hold


def measured_orders(bookings: DataFrame) -> DataFrame:
    """Distinct bookings with the distance between their end points instead of the points."""
    orders = distinct_bookings(bookings).select("order_id", "client_id", "ordered_at", "received_at", "tariff_id", *_POINTS)
    return with_geodesic_km(orders, "distance_km", *_POINTS).drop(*_POINTS)


def newest(rows: DataFrame, key: str) -> DataFrame:
    """The row of each ride or order that was written last."""
    row = F.max_by(F.struct(*rows.columns), "written_month").alias("row")
    return rows.groupBy(key).agg(row).select("row.*")


def load_arrivals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load all bookings and rides month by month; returns each ride's first and last check and its present price.

    A booking arrives in the month (UTC) in which it was received, a ride in the month in which it started.
    """
    t = Tables(spark, data_dir)
    store = ArrivalStore(spark, root or new_output_dir(spark, "arrivals"))
    services = materialize(spark, services_total(t.order_service, t.service_type), "services")
    orders = materialize(spark, measured_orders(t.booking), "measured_orders")
    received = month_start(utc_wall_clock(F.col("received_at")))
    months = orders.select(received.alias("m")).union(t.ride.select(month_start(F.col("started_at")))).distinct()
    for month in sorted(r.m for r in months.collect()):  # as many as the calendar has
        end = (month + dt.timedelta(days=31)).replace(day=1)
        # Plain bounds on the columns let the scan skip other months.
        first, after = (F.lit(f"{d} 00:00:00Z").cast("timestamp") for d in (month, end))
        bookings = orders.where((F.col("received_at") >= first) & (F.col("received_at") < after))
        first, after = (F.lit(f"{d} 00:00:00").cast("timestamp_ntz") for d in (month, end))
        store.load(month, bookings, t.ride.where((F.col("started_at") >= first) & (F.col("started_at") < after)), t, services)
    return store.rides().unionByName(store.quarantine()).select(
        "ride_id", "arrived_month", "first_reason", "accepted_month", "reason", "distance_km", "total_price"
    )
