"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement runs over views named like the twelve tables and is used by
the tests to check the Spark jobs.  Where possible it is phrased differently
from the Spark code: discount counts are correlated self-counts instead of
windows, and the geodesic is a chain of common table expressions.
"""

from __future__ import annotations

from farebox.functions.geo import VINCENTY_STEPS, WGS84_A, WGS84_B, WGS84_F


def vincenty_ctes(
    src: str, tag: str, lon1: str, lat1: str, lon2: str, lat2: str, out: str = "distance_km", materialized: bool = False
) -> str:
    """CTEs ending in ``tag``: every column of ``src`` plus ``out``, the WGS84 geodesic in km."""
    f = repr(WGS84_F)
    ok = (
        f"({lon1} IS NOT NULL AND {lat1} IS NOT NULL AND {lon2} IS NOT NULL AND {lat2} IS NOT NULL "
        f"AND abs({lon1}) <= 180 AND abs({lat1}) <= 90 AND abs({lon2}) <= 180 AND abs({lat2}) <= 90)"
    )
    swap = f"({lon1} > {lon2} OR ({lon1} = {lon2} AND {lat1} > {lat2}))"
    parts = [
        f"""{tag}_0 AS (SELECT *, {ok} AS _ok,
              radians(CASE WHEN {swap} THEN {lon1} - {lon2} ELSE {lon2} - {lon1} END) AS _L,
              atan((1 - {f}) * tan(radians(CASE WHEN {swap} THEN {lat2} ELSE {lat1} END))) AS _u1,
              atan((1 - {f}) * tan(radians(CASE WHEN {swap} THEN {lat1} ELSE {lat2} END))) AS _u2
            FROM {src})""",
        f"""{tag}_1 AS (SELECT *, sin(_u1) AS _su1, cos(_u1) AS _cu1, sin(_u2) AS _su2, cos(_u2) AS _cu2, _L AS _lam0
            FROM {tag}_0)""",
    ]

    def terms(lam: str) -> str:
        return f"""sqrt(pow(_cu2 * sin({lam}), 2) + pow(_cu1 * _su2 - _su1 * _cu2 * cos({lam}), 2)) AS _ss,
              _su1 * _su2 + _cu1 * _cu2 * cos({lam}) AS _cs"""

    prev = f"{tag}_1"
    for k in range(VINCENTY_STEPS + 1):
        lam = f"_lam{k}"
        a, b = f"{tag}_a{k}", f"{tag}_b{k}"
        parts.append(f"""{a} AS (SELECT * EXCLUDE ({'_ss, _cs, _sig, _sa, _c2a, _c2sm' if k else '_L'}) , {'_L,' if not k else ''} {terms(lam)} FROM {prev})""")
        parts.append(
            f"""{b} AS (SELECT *, atan2(_ss, _cs) AS _sig,
              CASE WHEN _ss = 0 THEN 0.0 ELSE _cu1 * _cu2 * sin({lam}) / _ss END AS _sa FROM {a})"""
        )
        c = f"{tag}_c{k}"
        parts.append(
            f"""{c} AS (SELECT *, 1 - _sa * _sa AS _c2a,
              CASE WHEN 1 - _sa * _sa = 0 THEN 0.0 ELSE _cs - 2 * _su1 * _su2 / (1 - _sa * _sa) END AS _c2sm FROM {b})"""
        )
        prev = c
        if k < VINCENTY_STEPS:
            cc = f"({f} / 16 * _c2a * (4 + {f} * (4 - 3 * _c2a)))"
            parts.append(
                f"""{tag}_l{k + 1} AS (SELECT *, _L + (1 - {cc}) * {f} * _sa * (_sig + {cc} * _ss * (_c2sm + {cc} * _cs * (-1 + 2 * _c2sm * _c2sm))) AS _lam{k + 1}
                FROM {prev})"""
            )
            prev = f"{tag}_l{k + 1}"
    usq = f"(_c2a * ({WGS84_A!r} * {WGS84_A!r} - {WGS84_B!r} * {WGS84_B!r}) / ({WGS84_B!r} * {WGS84_B!r}))"
    big_a = f"(1 + {usq} / 16384 * (4096 + {usq} * (-768 + {usq} * (320 - 175 * {usq}))))"
    big_b = f"({usq} / 1024 * (256 + {usq} * (-128 + {usq} * (74 - 47 * {usq}))))"
    dsig = (
        f"({big_b} * _ss * (_c2sm + {big_b} / 4 * (_cs * (-1 + 2 * _c2sm * _c2sm) "
        f"- {big_b} / 6 * _c2sm * (-3 + 4 * _ss * _ss) * (-3 + 4 * _c2sm * _c2sm))))"
    )
    parts.append(
        f"""{tag} AS {'MATERIALIZED ' if materialized else ''}(SELECT * EXCLUDE (_ok, _L, _u1, _u2, _su1, _cu1, _su2, _cu2, _ss, _cs, _sig, _sa, _c2a, _c2sm,
                {', '.join(f'_lam{k}' for k in range(VINCENTY_STEPS + 1))}),
              CASE WHEN _ok THEN {WGS84_B!r} * {big_a} * (_sig - {dsig}) / 1000.0 END AS {out}
            FROM {prev})"""
    )
    return ",\n".join(parts)


BASE = """
b AS (SELECT DISTINCT * FROM booking),
r AS (SELECT DISTINCT * FROM ride),
fb AS (SELECT DISTINCT * FROM feedback),
seq AS (
  SELECT o.order_id, o.client_id, o.ordered_at,
    CASE WHEN o.client_id IS NOT NULL THEN (
      SELECT count(*) FROM b p WHERE p.client_id = o.client_id
        AND (p.ordered_at < o.ordered_at OR (p.ordered_at = o.ordered_at AND p.order_id <= o.order_id))) END AS order_no,
    CASE WHEN o.client_id IS NOT NULL THEN (
      SELECT count(*) FROM b p WHERE p.client_id = o.client_id
        AND (p.ordered_at < o.ordered_at OR (p.ordered_at = o.ordered_at AND p.order_id <= o.order_id))
        AND p.ordered_at >= CAST(CAST(o.ordered_at AS DATE) - INTERVAL 3 MONTH AS TIMESTAMP)) END AS n_recent
  FROM b o),
disc AS (
  SELECT s.*, d.discount_id, d.rate, k.discount_name FROM seq s
  CROSS JOIN LATERAL (SELECT CASE WHEN month(s.ordered_at) = 12 AND day(s.ordered_at) = 31 THEN 'new_year'
                                  WHEN s.n_recent >= 15 THEN 'regular_client'
                                  WHEN s.order_no % 10 = 0 THEN 'tenth_order' END AS discount_name) k
  LEFT JOIN discount d ON d.name = k.discount_name),
svc AS (
  SELECT os.order_id, count(st.price) AS n_services, count(*) - count(st.price) AS n_unpriced,
         CAST(coalesce(sum(st.price), 0) AS DECIMAL(18,2)) AS services_total
  FROM order_service os LEFT JOIN service_type st ON os.service_type_id = st.service_type_id
  GROUP BY os.order_id),
bpts AS (SELECT order_id, start_lon, start_lat, end_lon, end_lat FROM b),
""" + vincenty_ctes("bpts", "bd", "start_lon", "start_lat", "end_lon", "end_lat") + """,
chk AS (
  SELECT r.*, b.tariff_id AS order_tariff_id, v.tariff_id AS vehicle_tariff_id, v.model_id, b.client_id, b.ordered_at,
    CASE WHEN b.order_id IS NULL THEN 'unknown_order' WHEN v.transport_id IS NULL THEN 'unknown_vehicle'
         WHEN b.tariff_id IS NULL OR v.tariff_id IS NULL THEN 'missing_tariff'
         WHEN b.tariff_id <> v.tariff_id THEN 'tariff_mismatch' END AS reason
  FROM r LEFT JOIN b ON r.order_id = b.order_id LEFT JOIN vehicle v ON r.transport_id = v.transport_id),
pr AS (
  SELECT chk.ride_id, chk.order_id, chk.client_id, chk.ordered_at, chk.driver_id, chk.transport_id, chk.model_id,
    chk.started_at, chk.order_tariff_id AS tariff_id, disc.discount_id, disc.discount_name, bd.distance_km, t.price_per_km,
    coalesce(svc.services_total, 0) AS services_total, coalesce(disc.rate, 0) AS rate,
    (bd.distance_km * CAST(t.price_per_km AS DOUBLE) + CAST(coalesce(svc.services_total, 0) AS DOUBLE))
      * (1 - CAST(coalesce(disc.rate, 0) AS DOUBLE)) AS total_price
  FROM chk JOIN bd ON chk.order_id = bd.order_id
  LEFT JOIN disc ON chk.order_id = disc.order_id
  LEFT JOIN svc ON chk.order_id = svc.order_id
  LEFT JOIN tariff t ON chk.order_tariff_id = t.tariff_id
  WHERE chk.reason IS NULL),
scores AS (
  SELECT fb.feedback_id, fb.ride_id, fb.score, fb.created_at, r.driver_id FROM fb JOIN r ON fb.ride_id = r.ride_id
  WHERE fb.score BETWEEN 1 AND 5 AND r.driver_id IS NOT NULL),
ratings AS (
  SELECT d.driver_id, count(s.score) AS n_scores, coalesce(sum(s.score), 0) AS score_sum,
         CASE WHEN count(s.score) > 0 THEN sum(s.score) / count(s.score) END AS rating
  FROM driver d LEFT JOIN scores s ON d.driver_id = s.driver_id GROUP BY d.driver_id)
"""


def _q(body: str) -> str:
    return "WITH " + BASE + ",\nq AS (" + body + ")\nSELECT * FROM q"


PRICED_RIDES_SQL = _q("SELECT ride_id, order_id, distance_km, services_total, rate, total_price FROM pr")

SERVICES_TOTAL_SQL = _q("SELECT order_id, n_services, n_unpriced, services_total FROM svc")

RIDE_DISTANCE_SQL = _q("SELECT r.ride_id, r.order_id, bd.distance_km FROM r LEFT JOIN bd ON r.order_id = bd.order_id")

NEW_YEAR_DISCOUNT_SQL = _q(
        "SELECT order_id, ordered_at, (month(ordered_at) = 12 AND day(ordered_at) = 31) AS is_new_year FROM b"
    )

REGULAR_CLIENT_DISCOUNT_SQL = _q(
        "SELECT order_id, client_id, n_recent, coalesce(n_recent >= 15, false) AS is_regular FROM seq"
    )

TENTH_ORDER_DISCOUNT_SQL = _q(
        "SELECT order_id, client_id, order_no, coalesce(order_no % 10 = 0, false) AS is_tenth FROM seq"
    )

ASSIGN_DISCOUNT_SQL = _q("SELECT order_id, client_id, discount_id, discount_name, rate FROM disc")

CHECK_TARIFF_MATCH_SQL = _q(
        "SELECT ride_id, order_tariff_id, vehicle_tariff_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM chk"
    )

DRIVER_RATING_SQL = _q("SELECT * FROM ratings")

VALIDATE_PASSWORDS_SQL = _q(
        """SELECT client_id, CAST(length(password) AS INT) AS password_length,
             CASE WHEN length(password) >= 6 THEN 'accepted' ELSE 'rejected' END AS status,
             CASE WHEN password IS NULL THEN 'missing' WHEN length(password) < 6 THEN 'too_short' END AS reason
           FROM client"""
    )

VALIDATE_FEEDBACK_SCORES_SQL = _q(
        """SELECT feedback_id, ride_id, score, reason FROM (
             SELECT fb.feedback_id, fb.ride_id, fb.score,
               CASE WHEN fb.score IS NULL THEN 'missing_score' WHEN fb.score NOT BETWEEN 1 AND 5 THEN 'score_out_of_range'
                    WHEN NOT EXISTS (SELECT 1 FROM ride x WHERE x.ride_id = fb.ride_id) THEN 'unknown_ride' END AS reason
             FROM fb) WHERE reason IS NOT NULL"""
    )

TARIFF_MISMATCH_BY_DRIVER_SQL = _q(
        """SELECT d.driver_id, count(c.ride_id) AS n_rides, count(c.reason) AS n_rejected,
             count(*) FILTER (WHERE c.reason = 'tariff_mismatch') AS n_mismatch,
             CASE WHEN count(c.ride_id) > 0 THEN (count(*) FILTER (WHERE c.reason = 'tariff_mismatch')) / count(c.ride_id) END AS mismatch_share
           FROM driver d LEFT JOIN chk c ON c.driver_id = d.driver_id GROUP BY d.driver_id"""
    )

VEHICLE_TARIFF_DRIFT_SQL = """
WITH r AS (
  SELECT v.transport_id, CAST(date_trunc('month', r.started_at) AS DATE) AS month, v.tariff_id AS own, b.tariff_id AS ordered
  FROM (SELECT DISTINCT * FROM ride) r JOIN (SELECT DISTINCT * FROM booking) b USING (order_id) JOIN vehicle v USING (transport_id)
  WHERE v.tariff_id IS NOT NULL AND b.tariff_id IS NOT NULL),
m AS (
  SELECT transport_id, month, own, count(*) AS n_rides, count(*) FILTER (WHERE own <> ordered) AS n_mismatch
  FROM r GROUP BY ALL HAVING n_mismatch > 0)
SELECT transport_id, month, own AS vehicle_tariff_id, n_rides, n_mismatch, n_mismatch / n_rides AS mismatch_share,
  (SELECT ordered FROM r WHERE r.transport_id = m.transport_id AND r.month = m.month AND own <> ordered
   GROUP BY ordered ORDER BY count(*) DESC, ordered LIMIT 1) AS main_order_tariff_id,
  (SELECT count(*) FROM m a WHERE a.transport_id = m.transport_id AND a.month <= m.month
     AND (SELECT count(*) FROM m b WHERE b.transport_id = m.transport_id AND b.month BETWEEN a.month AND m.month)
         = date_diff('month', a.month, m.month) + 1) AS months_in_row
FROM m WHERE (SELECT count(*) FROM m a WHERE a.transport_id = m.transport_id) > 1
"""

DRIVER_RATING_DISTRIBUTION_SQL = _q(
        """SELECT band, count(x.driver_id) AS n_drivers, count(x.driver_id) / (SELECT count(*) FROM driver) AS share
           FROM (VALUES ('unrated'), ('below_3'), ('3_to_4'), ('above_4')) bands(band)
           LEFT JOIN (SELECT driver_id, CASE WHEN rating IS NULL THEN 'unrated' WHEN rating < 3 THEN 'below_3'
                        WHEN rating <= 4 THEN '3_to_4' ELSE 'above_4' END AS b FROM ratings) x ON x.b = bands.band
           GROUP BY band"""
    )

RIDE_DETAILS_SQL = _q(
        """SELECT pr.ride_id, pr.order_id, pr.client_id, pr.ordered_at, pr.driver_id, pr.transport_id, pr.model_id,
             pr.tariff_id, pr.discount_id, pr.distance_km, pr.services_total, pr.total_price,
             coalesce((SELECT sum(score) FROM fb WHERE fb.ride_id = pr.ride_id AND score BETWEEN 1 AND 5), 0) AS score_sum,
             (SELECT count(*) FROM fb WHERE fb.ride_id = pr.ride_id AND score BETWEEN 1 AND 5) AS n_scores
           FROM pr"""
    )

DRIVER_TOP_REVENUE_SQL = _q(
        """SELECT CAST(row_number() OVER (ORDER BY revenue DESC, driver_id) AS INT) AS position, driver_id, revenue, n_rides
           FROM (SELECT driver_id, coalesce(sum(total_price), 0) AS revenue, count(*) AS n_rides FROM pr
                 WHERE driver_id IS NOT NULL GROUP BY driver_id) ORDER BY revenue DESC, driver_id LIMIT 10"""
    )

CLIENT_SATISFACTION_BY_TARIFF_SQL = _q(
        """SELECT tariff_id, count(*) AS n_rides, count(*) FILTER (WHERE n > 0) AS n_reviewed, sum(n) AS n_scores,
             CASE WHEN sum(n) > 0 THEN sum(s) / sum(n) END AS mean_score,
             sum(c1) AS n_score_1, sum(c2) AS n_score_2, sum(c3) AS n_score_3, sum(c4) AS n_score_4, sum(c5) AS n_score_5,
             CASE WHEN sum(n) > 0 THEN (sum(c4) + sum(c5)) / sum(n) END AS share_high,
             (count(*) FILTER (WHERE n > 0)) / count(*) AS share_reviewed
           FROM (SELECT c.ride_id, c.order_tariff_id AS tariff_id,
                   count(f.score) AS n, coalesce(sum(f.score), 0) AS s,
                   count(*) FILTER (WHERE f.score = 1) AS c1, count(*) FILTER (WHERE f.score = 2) AS c2,
                   count(*) FILTER (WHERE f.score = 3) AS c3, count(*) FILTER (WHERE f.score = 4) AS c4,
                   count(*) FILTER (WHERE f.score = 5) AS c5
                 FROM chk c LEFT JOIN fb f ON f.ride_id = c.ride_id AND f.score BETWEEN 1 AND 5
                 WHERE c.reason IS NULL GROUP BY c.ride_id, c.order_tariff_id)
           GROUP BY tariff_id"""
    )

ORDER_TRENDS_MONTHLY_SQL = _q(
        """SELECT m.month, coalesce(n_orders, 0) AS n_orders, coalesce(n_clients, 0) AS n_clients,
             coalesce(n_with_ride, 0) AS n_with_ride,
             CASE WHEN coalesce(n_orders, 0) > 0 THEN n_with_ride / n_orders END AS ride_share,
             coalesce(n_orders, 0) - lag(coalesce(n_orders, 0)) OVER (ORDER BY m.month) AS orders_change
           FROM (SELECT CAST(unnest(generate_series(min(date_trunc('month', ordered_at)), max(date_trunc('month', ordered_at)), INTERVAL 1 MONTH)) AS DATE) AS month FROM b) m
           LEFT JOIN (SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, count(*) AS n_orders,
                        count(DISTINCT client_id) AS n_clients,
                        count(*) FILTER (WHERE order_id IN (SELECT order_id FROM ride)) AS n_with_ride
                      FROM b GROUP BY 1) x ON x.month = m.month"""
    )

MANAGEMENT_SUMMARY_SQL = _q(
        """SELECT CASE GROUPING(month, tariff_id) WHEN 0 THEN 'month_tariff' WHEN 1 THEN 'month' ELSE 'total' END AS level,
             month, tariff_id, count(*) AS n_rides, sum(fare) AS fare, sum(services) AS services,
             sum(discount) AS discount, sum(total_price) AS net
           FROM (SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, tariff_id, total_price,
                   distance_km * CAST(price_per_km AS DOUBLE) AS fare, CAST(services_total AS DOUBLE) AS services,
                   (distance_km * CAST(price_per_km AS DOUBLE) + CAST(services_total AS DOUBLE)) * CAST(rate AS DOUBLE) AS discount
                 FROM pr WHERE total_price IS NOT NULL)
           GROUP BY ROLLUP (month, tariff_id)"""
    )

SERVICE_POPULARITY_SQL = _q(
        """SELECT st.service_type_id, st.name, count(os.order_id) AS n_charges, count(DISTINCT os.order_id) AS n_orders,
             CAST(coalesce(sum(CASE WHEN os.order_id IS NOT NULL THEN st.price END), 0) AS DECIMAL(18,2)) AS gross,
             count(os.order_id) / (SELECT count(*) FROM order_service o JOIN service_type s USING (service_type_id)) AS share_of_charges
           FROM service_type st LEFT JOIN order_service os ON os.service_type_id = st.service_type_id
           GROUP BY st.service_type_id, st.name"""
    )

TARIFF_REVENUE_PER_KM_SQL = _q(
        """SELECT t.tariff_id, t.name, count(pr.ride_id) AS n_rides, coalesce(sum(pr.distance_km), 0) AS total_km,
             coalesce(sum(pr.total_price), 0) AS revenue,
             CASE WHEN coalesce(sum(pr.distance_km), 0) <> 0 THEN sum(pr.total_price) / sum(pr.distance_km) END AS revenue_per_km,
             CASE WHEN count(pr.ride_id) > 0 THEN sum(pr.total_price) / count(pr.ride_id) END AS mean_price
           FROM tariff t LEFT JOIN pr ON pr.tariff_id = t.tariff_id AND pr.total_price IS NOT NULL
           GROUP BY t.tariff_id, t.name"""
    )

CLIENT_MONTHLY_STATEMENT_SQL = _q(
        """SELECT client_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month, count(*) AS n_rides,
             sum(distance_km) AS total_km, sum(CAST(services_total AS DOUBLE)) AS services,
             sum((distance_km * CAST(price_per_km AS DOUBLE) + CAST(services_total AS DOUBLE)) * CAST(rate AS DOUBLE)) AS discount,
             sum(total_price) AS amount_due
           FROM pr WHERE total_price IS NOT NULL AND client_id IS NOT NULL GROUP BY 1, 2"""
    )

UNFULFILLED_BOOKINGS_SQL = _q(
        """SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, tariff_id,
             lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g')) AS channel, count(*) AS n_orders,
             count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM ride)) AS n_unfulfilled,
             (count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM ride))) / count(*) AS unfulfilled_share
           FROM b GROUP BY 1, 2, 3"""
    )

HOURLY_DEMAND_PROFILE_SQL = _q(
        """SELECT CAST(w AS INT) AS weekday, CAST(h AS INT) AS hour, count(b.order_id) AS n_orders,
             count(b.order_id) / (SELECT count(*) FROM b) AS share,
             count(b.order_id) FILTER (WHERE b.order_id IN (SELECT order_id FROM ride)) AS n_with_ride
           FROM range(1, 8) wd(w) CROSS JOIN range(0, 24) hr(h)
           LEFT JOIN b ON isodow(b.ordered_at) = w AND hour(b.ordered_at) = h
           GROUP BY w, h"""
    )

INACTIVE_CLIENTS_SQL = _q(
        """SELECT c.client_id, count(b.order_id) AS n_orders, max(b.ordered_at) AS last_ordered_at,
             CAST(date_diff('day', CAST(max(b.ordered_at) AS DATE), DATE '2025-01-01') AS INT) AS days_inactive
           FROM client c LEFT JOIN b ON b.client_id = c.client_id GROUP BY c.client_id
           HAVING count(b.order_id) = 0 OR max(b.ordered_at) < TIMESTAMP '2025-01-01' - INTERVAL 90 DAY"""
    )

DRIVER_SHIFTS_SQL = _q(
        """SELECT driver_id, min(started_at) AS shift_start, max(started_at) AS last_start, count(*) AS n_rides,
             max(finished_at) AS shift_end,
             coalesce(sum(CASE WHEN finished_at > started_at THEN epoch_us(finished_at - started_at) / 60000000.0 END), 0) AS busy_minutes
           FROM (SELECT *, sum(new_shift) OVER (PARTITION BY driver_id ORDER BY started_at, ride_id) AS shift_no
                 FROM (SELECT *, CASE WHEN lag(started_at) OVER w IS NULL
                                        OR started_at - lag(started_at) OVER w >= INTERVAL 60 MINUTE THEN 1 ELSE 0 END AS new_shift
                       FROM r WHERE driver_id IS NOT NULL WINDOW w AS (PARTITION BY driver_id ORDER BY started_at, ride_id)))
           GROUP BY driver_id, shift_no"""
    )

CHANNEL_MIX_MONTHLY_SQL = _q(
        """SELECT month, channel, n_orders, n_orders / sum(n_orders) OVER (PARTITION BY month) AS share
           FROM (SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month,
                   lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g')) AS channel, count(*) AS n_orders FROM b GROUP BY 1, 2)"""
    )

INTEGRITY_AUDIT_SQL = _q(
        """SELECT 'client' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE client_id IS NULL) AS n_bad FROM client
           UNION ALL SELECT 'client', 'duplicate_key', (SELECT count(*) FROM (SELECT client_id FROM client WHERE client_id IS NOT NULL GROUP BY client_id HAVING count(*) > 1))
           UNION ALL SELECT 'driver' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE driver_id IS NULL) AS n_bad FROM driver
           UNION ALL SELECT 'driver', 'duplicate_key', (SELECT count(*) FROM (SELECT driver_id FROM driver WHERE driver_id IS NOT NULL GROUP BY driver_id HAVING count(*) > 1))
           UNION ALL SELECT 'vehicle' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE transport_id IS NULL) AS n_bad FROM vehicle
           UNION ALL SELECT 'vehicle', 'duplicate_key', (SELECT count(*) FROM (SELECT transport_id FROM vehicle WHERE transport_id IS NOT NULL GROUP BY transport_id HAVING count(*) > 1))
           UNION ALL SELECT 'booking' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE order_id IS NULL) AS n_bad FROM booking
           UNION ALL SELECT 'booking', 'duplicate_key', (SELECT count(*) FROM (SELECT order_id FROM booking WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1))
           UNION ALL SELECT 'ride' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE ride_id IS NULL) AS n_bad FROM ride
           UNION ALL SELECT 'ride', 'duplicate_key', (SELECT count(*) FROM (SELECT ride_id FROM ride WHERE ride_id IS NOT NULL GROUP BY ride_id HAVING count(*) > 1))
           UNION ALL SELECT 'feedback' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE feedback_id IS NULL) AS n_bad FROM feedback
           UNION ALL SELECT 'feedback', 'duplicate_key', (SELECT count(*) FROM (SELECT feedback_id FROM feedback WHERE feedback_id IS NOT NULL GROUP BY feedback_id HAVING count(*) > 1))
           UNION ALL SELECT 'booking', 'orphan_client_id', count(*) FILTER (WHERE client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client p WHERE p.client_id = x.client_id)) FROM booking x
           UNION ALL SELECT 'booking', 'orphan_tariff_id', count(*) FILTER (WHERE tariff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tariff p WHERE p.tariff_id = x.tariff_id)) FROM booking x
           UNION ALL SELECT 'order_service', 'orphan_order_id', count(*) FILTER (WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM booking p WHERE p.order_id = x.order_id)) FROM order_service x
           UNION ALL SELECT 'order_service', 'orphan_service_type_id', count(*) FILTER (WHERE service_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM service_type p WHERE p.service_type_id = x.service_type_id)) FROM order_service x
           UNION ALL SELECT 'ride', 'orphan_order_id', count(*) FILTER (WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM booking p WHERE p.order_id = x.order_id)) FROM ride x
           UNION ALL SELECT 'ride', 'orphan_driver_id', count(*) FILTER (WHERE driver_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM driver p WHERE p.driver_id = x.driver_id)) FROM ride x
           UNION ALL SELECT 'ride', 'orphan_transport_id', count(*) FILTER (WHERE transport_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicle p WHERE p.transport_id = x.transport_id)) FROM ride x
           UNION ALL SELECT 'vehicle', 'orphan_model_id', count(*) FILTER (WHERE model_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicle_model p WHERE p.model_id = x.model_id)) FROM vehicle x
           UNION ALL SELECT 'vehicle', 'orphan_tariff_id', count(*) FILTER (WHERE tariff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tariff p WHERE p.tariff_id = x.tariff_id)) FROM vehicle x
           UNION ALL SELECT 'feedback', 'orphan_ride_id', count(*) FILTER (WHERE ride_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ride p WHERE p.ride_id = x.ride_id)) FROM feedback x
           UNION ALL SELECT 'ride', 'duplicate_order', (SELECT count(*) FROM (SELECT order_id FROM r GROUP BY order_id HAVING count(DISTINCT ride_id) > 1))"""
    )

LATE_BOOKING_ARRIVALS_SQL = _q(
        """SELECT month, channel, count(*) AS n_orders, count(*) FILTER (WHERE delay_h > 1) AS n_late,
             (count(*) FILTER (WHERE delay_h > 1)) / count(*) AS late_share, max(delay_h) AS max_delay_hours
           FROM (SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month,
                   lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g')) AS channel,
                   (epoch_us(received_at) - (epoch_us(ordered_at) - CASE WHEN month(ordered_at) BETWEEN 4 AND 10 THEN 3 ELSE 2 END * 3600000000)) / 3600000000.0 AS delay_h
                 FROM b) GROUP BY 1, 2"""
    )



def _sat(group_sql: str, key: str, rides_sql: str) -> str:
    return _q(_sat_body(group_sql, key, rides_sql))


def _sat_body(group_sql: str, key: str, rides_sql: str) -> str:
    return (
        f"""SELECT {key}, count(*) AS n_rides, count(*) FILTER (WHERE n > 0) AS n_reviewed, sum(n) AS n_scores,
             CASE WHEN sum(n) > 0 THEN sum(s) / sum(n) END AS mean_score,
             sum(c1) AS n_score_1, sum(c2) AS n_score_2, sum(c3) AS n_score_3, sum(c4) AS n_score_4, sum(c5) AS n_score_5,
             CASE WHEN sum(n) > 0 THEN (sum(c4) + sum(c5)) / sum(n) END AS share_high,
             CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE n > 0)) / count(*) END AS share_reviewed
           FROM (SELECT x.ride_id, {group_sql} AS {key}, count(f.score) AS n, coalesce(sum(f.score), 0) AS s,
                   count(*) FILTER (WHERE f.score = 1) AS c1, count(*) FILTER (WHERE f.score = 2) AS c2,
                   count(*) FILTER (WHERE f.score = 3) AS c3, count(*) FILTER (WHERE f.score = 4) AS c4,
                   count(*) FILTER (WHERE f.score = 5) AS c5
                 FROM ({rides_sql}) x LEFT JOIN fb f ON f.ride_id = x.ride_id AND f.score BETWEEN 1 AND 5
                 GROUP BY x.ride_id, {group_sql})
           GROUP BY {key}"""
    )


CLIENT_SATISFACTION_BY_CLIENT_SQL = _sat(
        "x.client_id", "client_id", "SELECT ride_id, client_id FROM chk WHERE reason IS NULL AND client_id IS NOT NULL"
    )

CLIENT_LIFETIME_VALUE_SQL = _q(
        """SELECT c.client_id,
             (SELECT count(*) FROM b WHERE b.client_id = c.client_id) AS n_orders,
             count(pr.ride_id) AS n_rides, coalesce(sum(pr.total_price), 0) AS total_spent,
             CASE WHEN count(pr.total_price) > 0 THEN sum(pr.total_price) / count(pr.total_price) END AS mean_price,
             min(pr.started_at) AS first_ride_at, max(pr.started_at) AS last_ride_at
           FROM client c LEFT JOIN pr ON pr.client_id = c.client_id GROUP BY c.client_id"""
    )

VEHICLE_UTILIZATION_SQL = _q(
        """SELECT v.transport_id, count(c.ride_id) AS n_rides, count(DISTINCT c.driver_id) AS n_drivers,
             count(*) FILTER (WHERE c.reason IN ('tariff_mismatch', 'missing_tariff')) AS n_mismatch,
             coalesce(sum(pr.distance_km), 0) AS total_km, coalesce(sum(pr.total_price), 0) AS revenue
           FROM vehicle v LEFT JOIN chk c ON c.transport_id = v.transport_id
           LEFT JOIN pr ON pr.ride_id = c.ride_id GROUP BY v.transport_id"""
    )

MODEL_USAGE_SQL = _q(
        """SELECT m.model_id, m.name, (SELECT count(*) FROM vehicle v WHERE v.model_id = m.model_id) AS n_vehicles,
             count(pr.ride_id) AS n_rides, coalesce(sum(pr.distance_km), 0) AS total_km, coalesce(sum(pr.total_price), 0) AS revenue
           FROM vehicle_model m LEFT JOIN pr ON pr.model_id = m.model_id GROUP BY m.model_id, m.name"""
    )

DISCOUNT_USAGE_MONTHLY_SQL = _q(
        """SELECT CAST(date_trunc('month', d.ordered_at) AS DATE) AS month, d.discount_name, count(DISTINCT d.order_id) AS n_orders,
             count(pr.ride_id) FILTER (WHERE pr.total_price IS NOT NULL) AS n_priced_rides,
             coalesce(sum(CASE WHEN pr.total_price IS NOT NULL THEN (pr.distance_km * CAST(pr.price_per_km AS DOUBLE)
                 + CAST(pr.services_total AS DOUBLE)) * CAST(pr.rate AS DOUBLE) END), 0) AS discount_amount
           FROM disc d LEFT JOIN pr ON pr.order_id = d.order_id
           WHERE d.discount_name IS NOT NULL GROUP BY 1, 2"""
    )

DRIVER_RATING_MONTHLY_SQL = _q(
        """SELECT driver_id, month, n_scores, mean_score,
             sum(n_scores) OVER w AS cumulative_n, sum(s) OVER w / sum(n_scores) OVER w AS cumulative_rating
           FROM (SELECT driver_id, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month,
                   count(*) AS n_scores, avg(score) AS mean_score, sum(score) AS s
                 FROM scores GROUP BY 1, 2)
           WINDOW w AS (PARTITION BY driver_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
    )

ORDER_TRENDS_DAILY_SQL = _q(
        """SELECT m.day, coalesce(n_orders, 0) AS n_orders, coalesce(n_clients, 0) AS n_clients,
             coalesce(n_with_ride, 0) AS n_with_ride,
             CASE WHEN coalesce(n_orders, 0) > 0 THEN n_with_ride / n_orders END AS ride_share,
             coalesce(n_orders, 0) - lag(coalesce(n_orders, 0)) OVER (ORDER BY m.day) AS orders_change
           FROM (SELECT CAST(unnest(generate_series(min(CAST(ordered_at AS DATE)), max(CAST(ordered_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM b) m
           LEFT JOIN (SELECT CAST(ordered_at AS DATE) AS day, count(*) AS n_orders, count(DISTINCT client_id) AS n_clients,
                        count(*) FILTER (WHERE order_id IN (SELECT order_id FROM ride)) AS n_with_ride
                      FROM b GROUP BY 1) x ON x.day = m.day"""
    )

START_ZONE_DEMAND_SQL = _q(
        """SELECT CAST(floor(start_lon * 100) AS BIGINT) AS zone_x, CAST(floor(start_lat * 100) AS BIGINT) AS zone_y,
             count(*) AS n_orders, count(DISTINCT client_id) AS n_clients, avg(distance_km) AS mean_distance_km
           FROM (SELECT b.*, bd.distance_km FROM b JOIN bd ON b.order_id = bd.order_id
                 WHERE b.start_lon IS NOT NULL AND b.start_lat IS NOT NULL AND abs(b.start_lon) <= 180 AND abs(b.start_lat) <= 90)
           GROUP BY 1, 2"""
    )

RIDE_SPEED_OUTLIERS_SQL = _q(
        """SELECT ride_id, duration_s, distance_km, speed_kmh, reason FROM (
             SELECT r.ride_id, date_diff('second', r.started_at, r.finished_at) AS duration_s, bd.distance_km,
               CASE WHEN date_diff('second', r.started_at, r.finished_at) <> 0
                    THEN bd.distance_km / (date_diff('second', r.started_at, r.finished_at) / 3600.0) END AS speed_kmh,
               CASE WHEN r.finished_at IS NULL THEN 'not_finished'
                    WHEN date_diff('second', r.started_at, r.finished_at) <= 0 THEN 'non_positive_duration'
                    WHEN bd.distance_km / (date_diff('second', r.started_at, r.finished_at) / 3600.0) > 150 THEN 'too_fast' END AS reason
             FROM r LEFT JOIN bd ON r.order_id = bd.order_id) WHERE reason IS NOT NULL"""
    )

LOW_RATED_RIDES_SQL = _q(
        """SELECT fb.feedback_id, fb.ride_id, fb.score, r.driver_id, r.transport_id, b.tariff_id,
             nullif(regexp_replace(fb.comment, '^\\s+|\\s+$', '', 'g'), '') AS comment, fb.created_at
           FROM fb JOIN r ON fb.ride_id = r.ride_id LEFT JOIN b ON r.order_id = b.order_id WHERE fb.score IN (1, 2)"""
    )

VALIDATE_COORDINATES_SQL = _q(
        """SELECT * FROM (
             SELECT 'booking' AS source, order_id AS owner_id,
               CASE WHEN start_lon IS NULL OR start_lat IS NULL THEN 'start_missing'
                    WHEN abs(start_lon) > 180 OR abs(start_lat) > 90 THEN 'start_out_of_range' END AS reason FROM b
             UNION ALL SELECT 'booking', order_id,
               CASE WHEN end_lon IS NULL OR end_lat IS NULL THEN 'end_missing'
                    WHEN abs(end_lon) > 180 OR abs(end_lat) > 90 THEN 'end_out_of_range' END FROM b
             UNION ALL SELECT 'booking', order_id, 'same_point' FROM b
               WHERE start_lon = end_lon AND start_lat = end_lat AND abs(start_lon) <= 180 AND abs(start_lat) <= 90
             UNION ALL SELECT 'client', client_id,
               CASE WHEN home_lon IS NULL OR home_lat IS NULL THEN 'home_missing'
                    WHEN abs(home_lon) > 180 OR abs(home_lat) > 90 THEN 'home_out_of_range' END
               FROM client WHERE home_lon IS NOT NULL OR home_lat IS NOT NULL) WHERE reason IS NOT NULL"""
    )

RATING_AFTER_DELETE_SQL = _q(
        """SELECT d.driver_id, count(s.score) AS n_scores, coalesce(sum(s.score), 0) AS score_sum,
             CASE WHEN count(s.score) > 0 THEN sum(s.score) / count(s.score) END AS rating
           FROM driver d LEFT JOIN scores s ON s.driver_id = d.driver_id AND s.score NOT IN (1, 2)
           WHERE d.driver_id IN (SELECT r.driver_id FROM fb JOIN r ON fb.ride_id = r.ride_id WHERE fb.score IN (1, 2))
           GROUP BY d.driver_id"""
    )



_CLEAN_CHANNEL = "lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g'))"

CLIENT_SATISFACTION_BY_SERVICE_TYPE_SQL = "WITH " + BASE + ",\nsat AS (" + _sat_body(
        "x.service_type_id", "service_type_id",
        "SELECT DISTINCT c.ride_id, os.service_type_id FROM chk c JOIN order_service os ON os.order_id = c.order_id "
        "WHERE c.reason IS NULL AND os.service_type_id IS NOT NULL",
    ) + "),\nq AS (" + (
        """SELECT st.service_type_id, coalesce(n_rides, 0) AS n_rides, coalesce(n_reviewed, 0) AS n_reviewed,
             coalesce(n_scores, 0) AS n_scores, mean_score, coalesce(n_score_1, 0) AS n_score_1,
             coalesce(n_score_2, 0) AS n_score_2, coalesce(n_score_3, 0) AS n_score_3, coalesce(n_score_4, 0) AS n_score_4,
             coalesce(n_score_5, 0) AS n_score_5, share_high, share_reviewed
           FROM service_type st LEFT JOIN sat s ON s.service_type_id = st.service_type_id"""
    ) + ")\nSELECT * FROM q"

ORDER_TRENDS_WEEKLY_SQL = _q(
        """SELECT m.week_start, coalesce(n_orders, 0) AS n_orders, coalesce(n_clients, 0) AS n_clients,
             coalesce(n_with_ride, 0) AS n_with_ride,
             CASE WHEN coalesce(n_orders, 0) > 0 THEN n_with_ride / n_orders END AS ride_share,
             coalesce(n_orders, 0) - lag(coalesce(n_orders, 0)) OVER (ORDER BY m.week_start) AS orders_change
           FROM (SELECT CAST(unnest(generate_series(min(date_trunc('week', ordered_at)), max(date_trunc('week', ordered_at)), INTERVAL 7 DAY)) AS DATE) AS week_start FROM b) m
           LEFT JOIN (SELECT CAST(date_trunc('week', ordered_at) AS DATE) AS week_start, count(*) AS n_orders,
                        count(DISTINCT client_id) AS n_clients,
                        count(*) FILTER (WHERE order_id IN (SELECT order_id FROM ride)) AS n_with_ride
                      FROM b GROUP BY 1) x ON x.week_start = m.week_start"""
    )

DRIVER_DAILY_UTILIZATION_SQL = _q(
        """SELECT c.driver_id, CAST(c.started_at AS DATE) AS day, count(*) AS n_rides,
             coalesce(sum(CASE WHEN c.finished_at > c.started_at THEN epoch_us(c.finished_at - c.started_at) / 60000000.0 END), 0) AS busy_minutes,
             count(*) FILTER (WHERE c.reason IS NULL) AS n_accepted, coalesce(sum(pr.total_price), 0) AS revenue
           FROM chk c LEFT JOIN pr ON pr.ride_id = c.ride_id WHERE c.driver_id IS NOT NULL GROUP BY 1, 2"""
    )

DEDUPE_BOOKINGS_SQL = _q(
        f"""SELECT order_id, client_id, ordered_at, tariff_id, start_lon, start_lat, end_lon, end_lat,
             {_CLEAN_CHANNEL} AS channel, pickup_note, received_at FROM b"""
    )

STREAM_BOOKINGS_DEDUPE_SQL = _q("SELECT * FROM b")

STREAM_FEEDBACK_ALERTS_SQL = _q(
        """SELECT c.change_id, c.feedback_id, c.ride_id, r.driver_id, c.score, c.changed_at
           FROM (SELECT DISTINCT * FROM feedback_change) c LEFT JOIN r ON r.ride_id = c.ride_id
           WHERE c.sign = 1 AND c.score IN (1, 2)"""
    )

STREAM_DRIVER_RATINGS_SQL = _q(
        """SELECT r.driver_id, sum(c.sign) AS n_scores, sum(c.sign * c.score) AS score_sum,
             CASE WHEN sum(c.sign) <> 0 THEN sum(c.sign * c.score) / sum(c.sign) END AS rating
           FROM (SELECT DISTINCT * FROM feedback_change) c JOIN r ON r.ride_id = c.ride_id
           WHERE c.score BETWEEN 1 AND 5 AND r.driver_id IS NOT NULL GROUP BY r.driver_id"""
    )

STREAM_HOURLY_ORDERS_SQL = _q(
        """SELECT date_trunc('hour', ordered_at) AS hour_start, tariff_id, count(*) AS n_orders,
             count(DISTINCT client_id) AS n_clients FROM b GROUP BY 1, 2"""
    )

STREAM_RIDE_PRICES_SQL = _q(
        """SELECT c.ride_id, CASE WHEN c.reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, c.reason,
             pr.distance_km, pr.total_price
           FROM chk c LEFT JOIN pr ON pr.ride_id = c.ride_id"""
    )

APPLY_FEEDBACK_CHANGES_SQL = _q("SELECT feedback_id, ride_id, score FROM fb")

UPSERT_PRICED_RIDES_SQL = _q("SELECT ride_id, order_id, distance_km, services_total, rate, total_price FROM pr")

INGEST_BOOKINGS_SQL = _q(
        "SELECT d.order_id, d.client_id, d.ordered_at, b.tariff_id, d.discount_id FROM disc d JOIN b ON b.order_id = d.order_id"
    )

INGEST_FEEDBACK_SQL = _q("SELECT * FROM ratings")



_HOME_TRIPS = """th AS MATERIALIZED (
  SELECT b.order_id, b.client_id, b.start_lon, b.start_lat, c.home_lon, c.home_lat
  FROM b JOIN client c ON b.client_id = c.client_id
  WHERE b.start_lon IS NOT NULL AND b.start_lat IS NOT NULL AND abs(b.start_lon) <= 180 AND abs(b.start_lat) <= 90
    AND c.home_lon IS NOT NULL AND c.home_lat IS NOT NULL AND abs(c.home_lon) <= 180 AND abs(c.home_lat) <= 90),
""" + vincenty_ctes("th", "thd", "start_lon", "start_lat", "home_lon", "home_lat", "d", materialized=True)

TRIPS_FROM_HOME_SQL = "WITH " + BASE + ",\n" + _HOME_TRIPS + """,
q AS (SELECT client_id, count(*) AS n_orders, count(*) FILTER (WHERE d <= 0.5) AS n_from_home,
        (count(*) FILTER (WHERE d <= 0.5)) / count(*) AS home_share, avg(d) AS mean_home_distance_km
      FROM thd GROUP BY client_id)
SELECT * FROM q"""

ORIGIN_DESTINATION_MATRIX_SQL = _q(
        """SELECT CAST(floor(b.start_lon * 100) AS BIGINT) AS from_x, CAST(floor(b.start_lat * 100) AS BIGINT) AS from_y,
             CAST(floor(b.end_lon * 100) AS BIGINT) AS to_x, CAST(floor(b.end_lat * 100) AS BIGINT) AS to_y,
             count(*) AS n_orders, avg(bd.distance_km) AS mean_distance_km
           FROM b JOIN bd ON b.order_id = bd.order_id WHERE bd.distance_km IS NOT NULL GROUP BY 1, 2, 3, 4"""
    )

STREAM_SLIDING_DEMAND_SQL = _q(
    """SELECT ws AS window_start, ws + INTERVAL 60 MINUTE AS window_end, tariff_id, count(*) AS n_orders
       FROM (SELECT b.tariff_id, time_bucket(INTERVAL 15 MINUTE, b.ordered_at) - k * INTERVAL 15 MINUTE AS ws
             FROM b CROSS JOIN range(0, 4) t(k))
       GROUP BY 1, 2, 3"""
)

STREAM_DRIVER_SHIFTS_SQL = DRIVER_SHIFTS_SQL.replace(
    "max(finished_at) AS shift_end,\n             coalesce(sum(CASE WHEN finished_at > started_at THEN epoch_us(finished_at - started_at) / 60000000.0 END), 0) AS busy_minutes",
    "",
).replace("count(*) AS n_rides,", "count(*) AS n_rides")

WRITE_FACT_LAYOUT_SQL = _q(
    """SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, count(*) AS n_orders,
         count(DISTINCT client_id) AS n_clients FROM b GROUP BY 1"""
)

GEO_POINTS_SQL = _q(
    """SELECT kind, owner_id, CASE WHEN ok THEN lon END AS lon, CASE WHEN ok THEN lat END AS lat, ok AS valid
       FROM (SELECT 'start' AS kind, order_id AS owner_id, start_lon AS lon, start_lat AS lat FROM b
             UNION ALL SELECT 'end', order_id, end_lon, end_lat FROM b
             UNION ALL SELECT 'home', client_id, home_lon, home_lat FROM client) p
       CROSS JOIN LATERAL (SELECT coalesce(lon IS NOT NULL AND lat IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90, false) AS ok)"""
)

# Every statement above, by the name of the job it states.
REFERENCE_SQL = {
    "priced_rides": PRICED_RIDES_SQL,
    "services_total": SERVICES_TOTAL_SQL,
    "ride_distance": RIDE_DISTANCE_SQL,
    "new_year_discount": NEW_YEAR_DISCOUNT_SQL,
    "regular_client_discount": REGULAR_CLIENT_DISCOUNT_SQL,
    "tenth_order_discount": TENTH_ORDER_DISCOUNT_SQL,
    "assign_discount": ASSIGN_DISCOUNT_SQL,
    "check_tariff_match": CHECK_TARIFF_MATCH_SQL,
    "driver_rating": DRIVER_RATING_SQL,
    "validate_passwords": VALIDATE_PASSWORDS_SQL,
    "validate_feedback_scores": VALIDATE_FEEDBACK_SCORES_SQL,
    "tariff_mismatch_by_driver": TARIFF_MISMATCH_BY_DRIVER_SQL,
    "vehicle_tariff_drift": VEHICLE_TARIFF_DRIFT_SQL,
    "driver_rating_distribution": DRIVER_RATING_DISTRIBUTION_SQL,
    "ride_details": RIDE_DETAILS_SQL,
    "driver_top_revenue": DRIVER_TOP_REVENUE_SQL,
    "client_satisfaction_by_tariff": CLIENT_SATISFACTION_BY_TARIFF_SQL,
    "order_trends_monthly": ORDER_TRENDS_MONTHLY_SQL,
    "management_summary": MANAGEMENT_SUMMARY_SQL,
    "service_popularity": SERVICE_POPULARITY_SQL,
    "tariff_revenue_per_km": TARIFF_REVENUE_PER_KM_SQL,
    "client_monthly_statement": CLIENT_MONTHLY_STATEMENT_SQL,
    "unfulfilled_bookings": UNFULFILLED_BOOKINGS_SQL,
    "hourly_demand_profile": HOURLY_DEMAND_PROFILE_SQL,
    "inactive_clients": INACTIVE_CLIENTS_SQL,
    "driver_shifts": DRIVER_SHIFTS_SQL,
    "channel_mix_monthly": CHANNEL_MIX_MONTHLY_SQL,
    "late_booking_arrivals": LATE_BOOKING_ARRIVALS_SQL,
    "client_satisfaction_by_client": CLIENT_SATISFACTION_BY_CLIENT_SQL,
    "client_lifetime_value": CLIENT_LIFETIME_VALUE_SQL,
    "vehicle_utilization": VEHICLE_UTILIZATION_SQL,
    "model_usage": MODEL_USAGE_SQL,
    "discount_usage_monthly": DISCOUNT_USAGE_MONTHLY_SQL,
    "driver_rating_monthly": DRIVER_RATING_MONTHLY_SQL,
    "order_trends_daily": ORDER_TRENDS_DAILY_SQL,
    "start_zone_demand": START_ZONE_DEMAND_SQL,
    "ride_speed_outliers": RIDE_SPEED_OUTLIERS_SQL,
    "low_rated_rides": LOW_RATED_RIDES_SQL,
    "validate_coordinates": VALIDATE_COORDINATES_SQL,
    "rating_after_delete": RATING_AFTER_DELETE_SQL,
    "client_satisfaction_by_service_type": CLIENT_SATISFACTION_BY_SERVICE_TYPE_SQL,
    "order_trends_weekly": ORDER_TRENDS_WEEKLY_SQL,
    "driver_daily_utilization": DRIVER_DAILY_UTILIZATION_SQL,
    "dedupe_bookings": DEDUPE_BOOKINGS_SQL,
    "trips_from_home": TRIPS_FROM_HOME_SQL,
    "origin_destination_matrix": ORIGIN_DESTINATION_MATRIX_SQL,
    "geo_points": GEO_POINTS_SQL,
}
