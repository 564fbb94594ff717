"""Error bounds of sketches and samples, the k-means fixed point, and model quality."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from farebox.functions.geo import CLUSTER_LON_SCALE, grid_cell, valid_point
from farebox.operators.dedupe import distinct_bookings, distinct_feedback
from farebox.plans import analytics
from farebox.plans.common import checked_rides
from farebox.sources.tables import Tables


def _auc(labels, scores) -> float:
    df = pd.DataFrame({"y": labels, "s": scores})
    df["r"] = df["s"].rank()
    pos = df["y"].sum()
    neg = len(df) - pos
    return (df.loc[df["y"] == 1, "r"].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_distinct_client_estimates(spark, sf001):
    t = Tables(spark, sf001)
    exact = distinct_bookings(t.booking).groupBy(F.to_date("ordered_at").alias("day")).agg(
        F.count_distinct("client_id").alias("exact")
    )
    est = analytics.approx_distinct_clients_daily(spark, sf001).join(exact, "day").toPandas()
    err = (est["approx_clients"] - est["exact"]).abs()
    assert (err <= 0.15 * est["exact"] + 1).all()
    assert (err <= 0.05 * est["exact"] + 1).mean() >= 0.95


def test_quantiles_within_rank_error(spark, sf001):
    t = Tables(spark, sf001)
    got = analytics.approx_fare_quantiles_by_tariff(spark, sf001).toPandas().set_index("tariff_id")
    vals = checked_rides(t).where("status = 'accepted' and total_price is not null").select(
        F.col("order_tariff_id").alias("tariff_id"), "total_price"
    ).toPandas()
    for tariff, grp in vals.groupby("tariff_id"):
        v = np.sort(grp["total_price"].to_numpy())
        n = len(v)
        assert got.loc[tariff, "n_rides"] == n
        for q, col in ((0.5, "p50_price"), (0.9, "p90_price"), (0.99, "p99_price")):
            target = math.ceil(q * n)
            ranks = np.nonzero(np.isclose(v, got.loc[tariff, col], rtol=0, atol=1e-9))[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * n + 1


def test_top_zones_and_sample(spark, sf001):
    t = Tables(spark, sf001)
    b = distinct_bookings(t.booking).where(valid_point(F.col("start_lon"), F.col("start_lat")))
    exact = b.groupBy(grid_cell(F.col("start_lon")).alias("zone_x"), grid_cell(F.col("start_lat")).alias("zone_y")).count().toPandas()
    top = analytics.approx_top_start_zones(spark, sf001).toPandas()
    n = b.count()
    twentieth = exact["count"].sort_values(ascending=False).iloc[19]
    merged = top.merge(exact, on=["zone_x", "zone_y"])
    assert len(top) <= 20 and (merged["est_orders"] - merged["count"]).abs().max() <= 0.001 * n
    assert (merged["count"] >= twentieth - 0.002 * n).all()

    sample = analytics.sample_rides_for_audit(spark, sf001)
    again = analytics.sample_rides_for_audit(spark, sf001)
    assert sorted(r[0] for r in sample.select("ride_id").collect()) == sorted(r[0] for r in again.select("ride_id").collect())
    per = checked_rides(t).where("status = 'accepted'").groupBy("order_tariff_id").count().toPandas()
    got = sample.groupBy(F.col("tariff_id").alias("order_tariff_id")).count().toPandas()
    for _, row in per.iterrows():
        k = got.loc[got["order_tariff_id"] == row["order_tariff_id"], "count"].sum()
        assert abs(k - 0.01 * row["count"]) <= 4 * math.sqrt(0.01 * row["count"]) + 1


def test_hotspots_are_a_fixed_point(spark, sf001):
    centres = analytics.pickup_hotspot_clusters(spark, sf001).orderBy("cluster_id").toPandas()
    pts = (
        distinct_bookings(Tables(spark, sf001).booking)
        .where(valid_point(F.col("start_lon"), F.col("start_lat")))
        .select((F.col("start_lon") * CLUSTER_LON_SCALE).alias("x"), F.col("start_lat").alias("y"))
        .toPandas()
    )
    cx = centres["center_lon"].to_numpy() * CLUSTER_LON_SCALE
    cy = centres["center_lat"].to_numpy()
    d = (pts["x"].to_numpy()[:, None] - cx[None, :]) ** 2 + (pts["y"].to_numpy()[:, None] - cy[None, :]) ** 2
    assign = d.argmin(axis=1)
    assert len(centres) == 12 and centres["n_orders"].sum() == len(pts)
    for k in range(12):
        mine = pts[assign == k]
        assert len(mine) == centres.loc[k, "n_orders"] > 0
        assert abs(mine["x"].mean() / CLUSTER_LON_SCALE - centres.loc[k, "center_lon"]) <= 1e-6
        assert abs(mine["y"].mean() - centres.loc[k, "center_lat"]) <= 1e-6


def test_forecast_beats_naive(spark, sf001):
    fc = analytics.demand_forecast_by_tariff(spark, sf001).toPandas()
    assert len(fc) == 155 and (fc["forecast_orders"] >= 0).all()
    b = distinct_bookings(Tables(spark, sf001).booking).select(F.to_date("ordered_at").alias("day"), "tariff_id").toPandas()
    b["day"] = pd.to_datetime(b["day"])
    actual = b[(b["day"] >= "2024-12-01") & (b["day"] <= "2024-12-31")].groupby(["day", "tariff_id"]).size()
    week = b[(b["day"] >= "2024-11-24") & (b["day"] <= "2024-11-30")].groupby([b["day"].dt.dayofweek, "tariff_id"]).size()
    fc["day"] = pd.to_datetime(fc["day"])
    fc["actual"] = [actual.get((d, t), 0) for d, t in zip(fc["day"], fc["tariff_id"])]
    fc["naive"] = [week.get((d.dayofweek, t), 0) for d, t in zip(fc["day"], fc["tariff_id"])]
    wape = (fc["forecast_orders"] - fc["actual"]).abs().sum() / fc["actual"].sum()
    naive = (fc["naive"] - fc["actual"]).abs().sum() / fc["actual"].sum()
    assert wape <= 1.1 * naive


def test_models_rank_held_out_labels(spark, sf001):
    t = Tables(spark, sf001)
    scored = analytics.feedback_score_model(spark, sf001).toPandas()
    labels = distinct_feedback(t.feedback).select("feedback_id", (F.col("score") <= 2).cast("int").alias("y")).toPandas()
    m = scored.merge(labels, on="feedback_id")
    assert m["p_low"].between(0, 1).all() and len(m) == len(scored)
    assert _auc(m["y"], m["p_low"]) >= 0.57

    churn = analytics.client_churn_model(spark, sf001).toPandas()
    after = distinct_bookings(t.booking).where(F.col("ordered_at") >= F.lit("2024-10-01 00:00:00").cast("timestamp_ntz"))
    back = {r[0] for r in after.select("client_id").distinct().collect()}
    churn["y"] = [0 if c in back else 1 for c in churn["client_id"]]
    assert (churn["client_id"] % 2 == 1).all()
    assert _auc(churn["y"], churn["p_churn"]) >= 0.70
