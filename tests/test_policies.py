"""Costs of other discount rules: laws and agreement with the rule in force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.operators.dedupe import distinct_bookings
from farebox.operators.discounts import is_new_year, order_sequence
from farebox.plans import jobs, policies, reports
from farebox.sources.tables import Tables


def test_costs_of_every_policy(spark, sf0001):
    rows = {(r.min_orders, r.months): r for r in policies.discount_policy_costs(spark, sf0001).collect()}
    assert set(rows) == {(n, m) for n in (5, 10, 15, 20, 30) for m in (1, 3, 6, 12)}
    full = rows[15, 3].discount_total + rows[15, 3].revenue
    for r in rows.values():
        assert r.discount_total + r.revenue == pytest.approx(full)
    for m in (1, 3, 6, 12):
        counts = [rows[n, m].n_regular for n in (5, 10, 15, 20, 30)]
        assert counts == sorted(counts, reverse=True)
    # The rule in force, as the jobs judge it.
    given = {r.discount_name: r["count"] for r in jobs.assign_discount(spark, sf0001).groupBy("discount_name").count().collect()}
    assert (rows[15, 3].n_regular, rows[15, 3].n_tenth) == (given["regular_client"], given["tenth_order"])
    total = reports.management_summary(spark, sf0001).where(F.col("level") == "total").first()
    assert (rows[15, 3].discount_total, rows[15, 3].revenue) == (pytest.approx(float(total.discount)), pytest.approx(float(total.net)))
    # Another rule, counted order by order.
    seq = order_sequence(distinct_bookings(Tables(spark, sf0001).booking), 6).where(~is_new_year(F.col("ordered_at")))
    assert rows[10, 6].n_regular == seq.where(F.col("n_recent") >= 10).count()
    assert rows[10, 6].n_tenth == seq.where((F.col("n_recent") < 10) & (F.col("order_no") % 10 == 0)).count()
