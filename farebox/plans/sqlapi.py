"""SQL access for analysts: tables and reports as views, distance and fare as functions.

``geodesic_km`` is an Arrow-batched pandas UDF (SQL has no iteration to
express Vincenty's method); library jobs use the code-generated DataFrame form
in :mod:`farebox.functions.geo`.  ``base_fare`` and the parameterised reports
are SQL functions, planned by Catalyst like any query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from farebox.functions.geo import geodesic_km_numpy
from farebox.plans import reports
from farebox.plans.common import checked_rides, price_once
from farebox.sources.schemas import TABLE_NAMES
from farebox.sources.tables import Tables
from farebox.workers import ship_package


def _geodesic_km_batch(lon1: pd.Series, lat1: pd.Series, lon2: pd.Series, lat2: pd.Series) -> pd.Series:
    km = geodesic_km_numpy(lon1.to_numpy(), lat1.to_numpy(), lon2.to_numpy(), lat2.to_numpy())
    return pd.Series(km, dtype="Float64").mask(np.isnan(km))


def geodesic_km_udf():
    """The distance function as an Arrow-batched pandas UDF (built on demand; needs a session)."""
    return pandas_udf(_geodesic_km_batch, "double")


FUNCTION_SQL = (
    """CREATE OR REPLACE TEMPORARY FUNCTION base_fare(distance_km DOUBLE, price_per_km DECIMAL(8,2))
       RETURNS DOUBLE RETURN distance_km * CAST(price_per_km AS DOUBLE)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION driver_revenue(period_start TIMESTAMP_NTZ, period_end TIMESTAMP_NTZ)
       RETURNS TABLE (driver_id BIGINT, n_rides BIGINT, total_km DOUBLE, revenue DOUBLE)
       RETURN SELECT driver_id, count(*), coalesce(sum(distance_km), 0D), coalesce(sum(total_price), 0D)
              FROM accepted_rides
              WHERE started_at >= period_start AND started_at < period_end AND driver_id IS NOT NULL
              GROUP BY driver_id""",
    """CREATE OR REPLACE TEMPORARY FUNCTION monthly_revenue(first_month DATE, last_month DATE)
       RETURNS TABLE (month DATE, tariff_id INT, n_rides BIGINT, net DOUBLE)
       RETURN SELECT trunc(to_date(ordered_at), 'MM') AS month, order_tariff_id, count(*), sum(total_price)
              FROM accepted_rides
              WHERE total_price IS NOT NULL
                AND trunc(to_date(ordered_at), 'MM') BETWEEN first_month AND last_month
              GROUP BY 1, 2""",
)

#: Reports with parameters, whose defaults are those of the jobs of the same names.
REPORT_SQL = {
    # One row per driver is ranked, in one task.
    "driver_efficiency": """
CREATE OR REPLACE TEMPORARY FUNCTION driver_efficiency(
  period_start TIMESTAMP_NTZ DEFAULT TIMESTAMP_NTZ'2024-01-01 00:00:00',
  period_end TIMESTAMP_NTZ DEFAULT TIMESTAMP_NTZ'2025-01-01 00:00:00')
RETURNS TABLE RETURN
SELECT driver_id, n_rides, total_km, revenue, try_divide(revenue, total_km) AS revenue_per_km, rating,
       dense_rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM (
  SELECT d.driver_id, count(r.ride_id) AS n_rides, coalesce(sum(r.distance_km), 0D) AS total_km,
         coalesce(sum(r.total_price), 0D) AS revenue, try_divide(sum(r.score_sum), sum(r.n_scores)) AS rating
  FROM driver d LEFT JOIN rated_rides r
    ON r.driver_id = d.driver_id AND r.started_at >= period_start AND r.started_at < period_end
  GROUP BY d.driver_id)""",
    "driver_top_revenue": """
CREATE OR REPLACE TEMPORARY FUNCTION driver_top_revenue(top_n INT DEFAULT 10)
RETURNS TABLE RETURN
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY revenue DESC, driver_id) AS position, driver_id, revenue, n_rides
  FROM (SELECT driver_id, coalesce(sum(total_price), 0D) AS revenue, count(*) AS n_rides
        FROM accepted_rides WHERE driver_id IS NOT NULL GROUP BY driver_id))
WHERE position <= top_n""",
    "inactive_clients": """
CREATE OR REPLACE TEMPORARY FUNCTION inactive_clients(
  as_of TIMESTAMP_NTZ DEFAULT TIMESTAMP_NTZ'2025-01-01 00:00:00', days INT DEFAULT 90)
RETURNS TABLE RETURN
SELECT client_id, n_orders, last_ordered_at, datediff(to_date(as_of), to_date(last_ordered_at)) AS days_inactive
FROM (SELECT c.client_id, count(DISTINCT b.order_id) AS n_orders, max(b.ordered_at) AS last_ordered_at
      FROM client c LEFT JOIN booking b ON b.client_id = c.client_id GROUP BY c.client_id)
WHERE n_orders = 0 OR last_ordered_at < timestampadd(DAY, -days, as_of)""",
    "trips_from_home": """
CREATE OR REPLACE TEMPORARY FUNCTION trips_from_home(radius_km DOUBLE DEFAULT 0.5D)
RETURNS TABLE RETURN
SELECT client_id, count(*) AS n_orders, count_if(near) AS n_from_home, count_if(near) / count(*) AS home_share,
       avg(home_km) AS mean_home_distance_km
FROM (SELECT client_id, home_km, home_km <= radius_km AS near FROM home_distances)
GROUP BY client_id""",
}

# Distance and fare of every distinct booking, written only in SQL.
BOOKING_FARES_SQL = """
WITH trips AS (
  SELECT DISTINCT order_id, tariff_id, start_lon, start_lat, end_lon, end_lat FROM booking
), measured AS (
  SELECT order_id, tariff_id, geodesic_km(start_lon, start_lat, end_lon, end_lat) AS distance_km FROM trips
)
SELECT m.order_id, m.distance_km, base_fare(m.distance_km, t.price_per_km) AS base_fare
FROM measured m LEFT JOIN tariff t ON m.tariff_id = t.tariff_id
"""


#: Orders, revenue, drivers and client scores per month, written on top of the registered reports.
SCORECARD_SQL = """
WITH revenue AS (
  SELECT month, net FROM management_summary() WHERE level = 'month'
), rides AS (
  SELECT trunc(to_date(ordered_at), 'MM') AS month, count(DISTINCT driver_id) AS n_drivers,
         try_divide(sum(score_sum), sum(n_scores)) AS mean_score
  FROM ride_details() GROUP BY 1
), monthly AS (
  SELECT month, n_orders, ride_share, coalesce(net, 0D) AS net_revenue, coalesce(n_drivers, 0L) AS n_drivers, mean_score
  FROM order_trends_monthly() LEFT JOIN revenue USING (month) LEFT JOIN rides USING (month)
)
SELECT *, try_divide(net_revenue, n_drivers) AS revenue_per_driver,
       net_revenue - lag(net_revenue) OVER (ORDER BY month) AS revenue_change
FROM monthly
"""


def register_sql(spark: SparkSession, t: Tables) -> list[str]:
    """Register the twelve tables and the checked rides as views, and the distance, fare and revenue functions.

    Returns the names of the registered views.
    """
    for name in TABLE_NAMES:
        getattr(t, name).createOrReplaceTempView(name)
    checked = checked_rides(t)
    checked.createOrReplaceTempView("checked_rides")
    checked.where("status = 'accepted'").createOrReplaceTempView("accepted_rides")
    ship_package(spark)
    spark.udf.register("geodesic_km", geodesic_km_udf())
    for statement in FUNCTION_SQL:
        spark.sql(statement)
    return [*TABLE_NAMES, "checked_rides", "accepted_rides"]


REPORTS = (
    reports.ride_speed_outliers, reports.tariff_mismatch_by_driver, reports.vehicle_tariff_drift, reports.driver_rating_distribution, reports.low_rated_rides,
    reports.ride_details, reports.driver_efficiency, reports.driver_top_revenue, reports.client_satisfaction_by_client,
    reports.client_satisfaction_by_tariff, reports.client_satisfaction_by_service_type, reports.order_trends_daily,
    reports.order_trends_weekly, reports.order_trends_monthly, reports.management_summary, reports.discount_usage_monthly,
    reports.service_popularity, reports.model_usage, reports.tariff_revenue_per_km, reports.client_monthly_statement,
    reports.client_lifetime_value, reports.vehicle_utilization, reports.client_cohort_retention,
    reports.inactive_clients, reports.hourly_demand_profile, reports.start_zone_demand, reports.origin_destination_matrix,
    reports.trips_from_home, reports.driver_shifts, reports.driver_daily_utilization, reports.unfulfilled_bookings,
    reports.channel_mix_monthly, reports.late_booking_arrivals, reports.driver_rating_monthly,
)


#: Reports that the jobs of these names write as tables.
ROWS = {"management_summary": reports.summary_rows, "client_monthly_statement": reports.statement_rows}


def register_reports(spark: SparkSession, t: Tables) -> list[str]:
    """Make every report a SQL table function of its name, after :func:`register_sql`; returns the names.

    ``SELECT * FROM driver_top_revenue(top_n => 5)`` or ``SELECT * FROM order_trends_daily()``: parameters have defaults.  Reports without
    parameters are views of their name as well.  Nothing is computed or written until a query reads a report, and its
    filters and column lists reach into it.
    """
    reports.detail_rows(t).createOrReplaceTempView("rated_rides")
    reports.home_distances(t).createOrReplaceTempView("home_distances")
    for report in REPORTS:
        name = report.__name__
        if name in REPORT_SQL:
            spark.sql(REPORT_SQL[name])
            continue
        rows = ROWS[name](t) if name in ROWS else report(spark, t)
        rows.createOrReplaceTempView(name)
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}() RETURNS TABLE RETURN SELECT * FROM {name}")
    return [report.__name__ for report in REPORTS]


def register_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register everything, then compute each distinct booking's distance and base fare in SQL."""
    t = Tables(spark, data_dir)
    register_sql(spark, t)
    register_reports(spark, t)
    return spark.sql(BOOKING_FARES_SQL)


def monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Management's scorecard per month, from SQL text that calls the registered reports over rides priced once."""
    t = price_once(Tables(spark, data_dir))
    register_sql(spark, t)
    register_reports(spark, t)
    return spark.sql(SCORECARD_SQL)
