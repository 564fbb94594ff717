"""The SQL surface: registered views and functions agree with the DataFrame jobs."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from farebox.plans import reports, sqlapi
from farebox.plans.common import price_once
from farebox.sources.tables import Tables, storage_root
from tests.compare import assert_same_rows


def test_sql_distance_is_symmetric_and_matches_dataframe_form(spark, sf0001):
    sqlapi.register_sql(spark, Tables(spark, sf0001))
    pairs = spark.sql(
        """SELECT order_id,
                  geodesic_km(start_lon, start_lat, end_lon, end_lat) AS there,
                  geodesic_km(end_lon, end_lat, start_lon, start_lat) AS back
           FROM (SELECT DISTINCT order_id, start_lon, start_lat, end_lon, end_lat FROM booking)"""
    ).toPandas()
    same = (pairs["there"] == pairs["back"]) | (pairs["there"].isna() & pairs["back"].isna())
    assert same.all()
    from farebox.functions.geo import with_geodesic_km
    from farebox.operators.dedupe import distinct_bookings

    frame = with_geodesic_km(
        distinct_bookings(Tables(spark, sf0001).booking), "there", "start_lon", "start_lat", "end_lon", "end_lat"
    ).select("order_id", "there")
    assert_same_rows(frame, pairs[["order_id", "there"]], ["order_id"], rel=1e-12)


def test_sql_fares_and_table_functions(spark, sf0001):
    fares = sqlapi.register_sql_job(spark, sf0001)
    assert fares.count() == fares.select("order_id").distinct().count()
    assert fares.where("distance_km IS NULL AND base_fare IS NOT NULL").count() == 0
    per_driver = spark.sql(
        "SELECT * FROM driver_revenue(TIMESTAMP_NTZ'2023-01-01 00:00:00', TIMESTAMP_NTZ'2026-01-01 00:00:00')"
    )
    total = spark.sql("SELECT sum(total_price) FROM accepted_rides WHERE driver_id IS NOT NULL").collect()[0][0]
    assert abs(per_driver.agg({"revenue": "sum"}).collect()[0][0] - total) <= 1e-6 * total


def _sorted_rows(rows: pd.DataFrame) -> list[tuple]:
    plain = rows.map(lambda v: round(float(v), 4) + 0.0 if isinstance(v, (float, Decimal)) else v)
    return sorted(map(str, plain.itertuples(index=False, name=None)))


@pytest.fixture(scope="module")
def registered(spark, sf0001):
    t = price_once(Tables(spark, sf0001))
    written = os.listdir(storage_root(spark).removeprefix("file:"))
    sqlapi.register_sql(spark, t)
    names = sqlapi.register_reports(spark, t)
    new = set(os.listdir(storage_root(spark).removeprefix("file:"))) - set(written)
    assert all(n.startswith("python-package") for n in new)  # registering writes no table
    return names


def test_every_report_called_from_sql_returns_the_rows_of_its_job(spark, sf0001, registered):
    t = price_once(Tables(spark, sf0001))
    for report in sqlapi.REPORTS:
        wanted = report(spark, t).toPandas()
        got = spark.sql(f"SELECT * FROM {report.__name__}()")
        assert sorted(got.columns) == sorted(wanted.columns), report.__name__
        assert _sorted_rows(got.toPandas()[wanted.columns]) == _sorted_rows(wanted), report.__name__


def test_reports_take_parameters_in_sql(spark, sf0001, registered):
    t = Tables(spark, sf0001)
    calls = {
        "driver_top_revenue(top_n => 3)": (reports.driver_top_revenue(spark, t, top_n=3), "driver_id"),
        "inactive_clients(TIMESTAMP_NTZ'2024-06-01 00:00:00', 30)": (reports.inactive_clients(spark, t, "2024-06-01 00:00:00", 30), "client_id"),
        "trips_from_home(radius_km => 2)": (reports.trips_from_home(spark, t, 2.0), "client_id"),
        "driver_efficiency(period_end => TIMESTAMP_NTZ'2024-03-01 00:00:00')": (reports.driver_efficiency(spark, t, end="2024-03-01 00:00:00"), "driver_id"),
    }
    for call, (wanted, key) in calls.items():
        assert_same_rows(spark.sql(f"SELECT * FROM {call}"), wanted.toPandas(), [key])


def test_scorecard_adds_up(spark, sf0001):
    got = sqlapi.monthly_scorecard(spark, sf0001).toPandas().sort_values("month")
    assert list(got.columns) == ["month", "n_orders", "ride_share", "net_revenue", "n_drivers", "mean_score", "revenue_per_driver", "revenue_change"]
    t = price_once(Tables(spark, sf0001))
    assert got["n_orders"].sum() == t.booking.select("order_id").distinct().count()
    total = reports.summary_rows(t).where("level = 'total'").first()["net"]
    assert math.isclose(got["net_revenue"].sum(), total) and math.isclose(got["revenue_change"].sum(), got["net_revenue"].iloc[-1] - got["net_revenue"].iloc[0])
    rides = reports.ride_details(spark, t).toPandas()
    months = rides.assign(month=rides["ordered_at"].dt.to_period("M")).groupby("month")
    assert months["driver_id"].nunique().tolist() == got["n_drivers"].tolist()
    assert np.allclose(months["score_sum"].sum() / months["n_scores"].sum(), got["mean_score"])
