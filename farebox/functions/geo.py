"""Points and ellipsoidal distance on WGS84.

Distances are geodesics on the WGS84 ellipsoid, solved with Vincenty's inverse
method (Survey Review, 1975).  The iteration is unrolled into a short chain of
projections so it stays inside whole-stage code generation: each step only
references the previous step's columns, which keeps the expression tree linear.
A vectorised NumPy twin serves the SQL function registered for analysts.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)

# Fixed number of Vincenty steps.  Six reach machine precision for any pair
# that is not nearly antipodal (measured up to 2,800 km; city trips need 3-4).
VINCENTY_STEPS = 6


def valid_point(lon: Column, lat: Column) -> Column:
    """True when both coordinates are present and within WGS84 degree ranges."""
    return (
        lon.isNotNull()
        & lat.isNotNull()
        & (F.abs(lon) <= F.lit(180.0))
        & (F.abs(lat) <= F.lit(90.0))
    )


def point(lon: Column, lat: Column) -> Column:
    """A (lon, lat) struct, NULL when the point is not valid."""
    return F.when(valid_point(lon, lat), F.struct(lon.alias("lon"), lat.alias("lat")))


def _geodesic_sql(columns: list[str], out: str, lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Spark SQL text adding ``out`` to every row of ``{src}``: nested projections, one per half-step."""
    f = repr(WGS84_F)

    def q(c: str) -> str:
        return "`" + c.replace("`", "``") + "`"

    x1, y1, x2, y2 = q(lon1), q(lat1), q(lon2), q(lat2)
    ok = (
        f"({x1} IS NOT NULL AND {y1} IS NOT NULL AND {x2} IS NOT NULL AND {y2} IS NOT NULL "
        f"AND abs({x1}) <= 180 AND abs({y1}) <= 90 AND abs({x2}) <= 180 AND abs({y2}) <= 90)"
    )
    swap = f"({x1} > {x2} OR ({x1} = {x2} AND {y1} > {y2}))"
    sql = f"""SELECT s.*, {ok} AS __g_ok,
        radians(CASE WHEN {swap} THEN {x1} - {x2} ELSE {x2} - {x1} END) AS __g_L,
        atan((1 - {f}) * tan(radians(CASE WHEN {swap} THEN {y2} ELSE {y1} END))) AS __g_u1,
        atan((1 - {f}) * tan(radians(CASE WHEN {swap} THEN {y1} ELSE {y2} END))) AS __g_u2
      FROM {{src}} s"""
    sql = f"SELECT t.*, sin(__g_u1) AS __g_su1, cos(__g_u1) AS __g_cu1, sin(__g_u2) AS __g_su2, cos(__g_u2) AS __g_cu2, __g_L AS __g_lam0 FROM ({sql}) t"

    def terms(k: int, inner: str) -> str:
        lam = f"__g_lam{k}"
        ss = f"sqrt(pow(__g_cu2 * sin({lam}), 2) + pow(__g_cu1 * __g_su2 - __g_su1 * __g_cu2 * cos({lam}), 2))"
        cs = f"(__g_su1 * __g_su2 + __g_cu1 * __g_cu2 * cos({lam}))"
        sa = f"CASE WHEN {ss} = 0 THEN 0D ELSE __g_cu1 * __g_cu2 * sin({lam}) / {ss} END"
        return f"""SELECT t.*, {ss} AS __g_ss{k}, {cs} AS __g_cs{k}, atan2({ss}, {cs}) AS __g_sig{k}, {sa} AS __g_sa{k}
          FROM ({inner}) t"""

    def cosines(k: int, inner: str) -> str:
        c2a = f"(1 - __g_sa{k} * __g_sa{k})"
        c2sm = f"CASE WHEN {c2a} = 0 THEN 0D ELSE __g_cs{k} - 2 * __g_su1 * __g_su2 / {c2a} END"
        return f"SELECT t.*, {c2a} AS __g_c2a{k}, {c2sm} AS __g_c2sm{k} FROM ({inner}) t"

    for k in range(VINCENTY_STEPS):
        sql = cosines(k, terms(k, sql))
        cc = f"({f} / 16 * __g_c2a{k} * (4 + {f} * (4 - 3 * __g_c2a{k})))"
        lam = (
            f"__g_L + (1 - {cc}) * {f} * __g_sa{k} * (__g_sig{k} + {cc} * __g_ss{k} * "
            f"(__g_c2sm{k} + {cc} * __g_cs{k} * (-1 + 2 * __g_c2sm{k} * __g_c2sm{k})))"
        )
        sql = f"SELECT t.*, {lam} AS __g_lam{k + 1} FROM ({sql}) t"
    k = VINCENTY_STEPS
    sql = cosines(k, terms(k, sql))
    a2, b2 = f"{WGS84_A!r} * {WGS84_A!r}", f"{WGS84_B!r} * {WGS84_B!r}"
    usq = f"(__g_c2a{k} * ({a2} - {b2}) / ({b2}))"
    big_a = f"(1 + {usq} / 16384 * (4096 + {usq} * (-768 + {usq} * (320 - 175 * {usq}))))"
    big_b = f"({usq} / 1024 * (256 + {usq} * (-128 + {usq} * (74 - 47 * {usq}))))"
    ss, cs, c2sm = f"__g_ss{k}", f"__g_cs{k}", f"__g_c2sm{k}"
    dsig = (
        f"({big_b} * {ss} * ({c2sm} + {big_b} / 4 * ({cs} * (-1 + 2 * {c2sm} * {c2sm}) "
        f"- {big_b} / 6 * {c2sm} * (-3 + 4 * {ss} * {ss}) * (-3 + 4 * {c2sm} * {c2sm}))))"
    )
    meters = f"{WGS84_B!r} * {big_a} * (__g_sig{k} - {dsig})"
    keep = ", ".join(f"t.{q(c)}" for c in columns)
    # The result leaves through a one-row generator: predicates on it cannot be
    # pushed back into the chain, where inlining every step would blow up the plan.
    return (
        f"SELECT {keep}, inline(array(named_struct('{out}', CASE WHEN __g_ok THEN {meters} / 1000D END))) "
        f"FROM ({sql}) t"
    )


def with_geodesic_km(df: DataFrame, out: str, lon1: str, lat1: str, lon2: str, lat2: str) -> DataFrame:
    """Add ``out``: WGS84 geodesic distance in km between two points, unrounded.

    NULL when any coordinate is NULL or out of range.  The two points are put
    in a canonical order first, so swapping start and end gives the same bits.
    The unrolled iteration is one SQL statement over ``df``, analysed once.
    """
    return df.sparkSession.sql(_geodesic_sql(df.columns, out, lon1, lat1, lon2, lat2), src=df)


def geodesic_km_numpy(lon1, lat1, lon2, lat2) -> np.ndarray:
    """The same Vincenty solution over NumPy arrays; NaN where a point is invalid."""
    lon1, lat1, lon2, lat2 = (np.asarray(x, dtype="float64") for x in (lon1, lat1, lon2, lat2))
    with np.errstate(invalid="ignore"):
        ok = (
            ~np.isnan(lon1) & ~np.isnan(lat1) & ~np.isnan(lon2) & ~np.isnan(lat2)
            & (np.abs(lon1) <= 180) & (np.abs(lat1) <= 90) & (np.abs(lon2) <= 180) & (np.abs(lat2) <= 90)
        )
    swap = (lon1 > lon2) | ((lon1 == lon2) & (lat1 > lat2))
    a_lon, b_lon = np.where(swap, lon2, lon1), np.where(swap, lon1, lon2)
    a_lat, b_lat = np.where(swap, lat2, lat1), np.where(swap, lat1, lat2)
    big_l = np.radians(b_lon - a_lon)
    u1 = np.arctan((1 - WGS84_F) * np.tan(np.radians(a_lat)))
    u2 = np.arctan((1 - WGS84_F) * np.tan(np.radians(b_lat)))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)

    def terms(lam):
        sin_sigma = np.sqrt((cu2 * np.sin(lam)) ** 2 + (cu1 * su2 - su1 * cu2 * np.cos(lam)) ** 2)
        cos_sigma = su1 * su2 + cu1 * cu2 * np.cos(lam)
        sigma = np.arctan2(sin_sigma, cos_sigma)
        with np.errstate(divide="ignore", invalid="ignore"):
            sin_alpha = np.where(sin_sigma == 0, 0.0, cu1 * cu2 * np.sin(lam) / sin_sigma)
            cos2_alpha = 1 - sin_alpha * sin_alpha
            cos_2sm = np.where(cos2_alpha == 0, 0.0, cos_sigma - 2 * su1 * su2 / cos2_alpha)
        return sin_sigma, cos_sigma, sigma, sin_alpha, cos2_alpha, cos_2sm

    lam = big_l
    for _ in range(VINCENTY_STEPS):
        sin_sigma, cos_sigma, sigma, sin_alpha, cos2_alpha, cos_2sm = terms(lam)
        cc = WGS84_F / 16 * cos2_alpha * (4 + WGS84_F * (4 - 3 * cos2_alpha))
        lam = big_l + (1 - cc) * WGS84_F * sin_alpha * (
            sigma + cc * sin_sigma * (cos_2sm + cc * cos_sigma * (-1 + 2 * cos_2sm * cos_2sm))
        )
    sin_sigma, cos_sigma, sigma, _, cos2_alpha, cos_2sm = terms(lam)
    u_sq = cos2_alpha * (WGS84_A**2 - WGS84_B**2) / (WGS84_B**2)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    delta_sigma = big_b * sin_sigma * (
        cos_2sm
        + big_b / 4 * (
            cos_sigma * (-1 + 2 * cos_2sm * cos_2sm)
            - big_b / 6 * cos_2sm * (-3 + 4 * sin_sigma * sin_sigma) * (-3 + 4 * cos_2sm * cos_2sm)
        )
    )
    km = WGS84_B * big_a * (sigma - delta_sigma) / 1000.0
    return np.where(ok, km, np.nan)


def grid_cell(coord: Column) -> Column:
    """Index of a 0.01-degree grid cell along one axis (double arithmetic, then floor)."""
    return F.floor(coord * F.lit(100.0)).cast("bigint")


# Mean latitude of the service area, used to give longitude and latitude
# comparable scale in planar clustering.
CLUSTER_REFERENCE_LAT = 50.45
CLUSTER_LON_SCALE = math.cos(math.radians(CLUSTER_REFERENCE_LAT))
