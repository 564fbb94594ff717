"""Physical plans: no Python in batch jobs, no Cartesian products, pruned scans."""

from __future__ import annotations

import re

import pytest

from farebox.operators import discounts
from farebox.operators.dedupe import distinct_bookings
from farebox.plans import jobs, reports
from farebox.plans.common import checked_rides
from farebox.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: checked_rides(Tables(s, d)),
        lambda s, d: reports.summary_rows(Tables(s, d)),
        lambda s, d: jobs.driver_rating(s, d),
        lambda s, d: reports.trips_from_home(s, d),
    ],
)
def test_batch_plans_stay_in_the_jvm(spark, sf001, build):
    plan = _plan(build(spark, sf001))
    for node in ("ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.driver_rating(spark, sf001))
    ride_scans = [line for line in plan.splitlines() if "FileScan" in line and "ride.parquet" in line]
    assert ride_scans and all("started_at" not in line for line in ride_scans)
    feedback_scans = [line for line in plan.splitlines() if "FileScan" in line and "feedback.parquet" in line]
    assert feedback_scans and all("comment" not in line for line in feedback_scans)


def test_discount_counting_never_shuffles_by_client_alone_at_order_grain(spark, sf001):
    seq = discounts.order_sequence(distinct_bookings(Tables(spark, sf001).booking))
    plan = _plan(seq)
    # Orders are shuffled by (client, minute); only per-minute counts are shuffled by client.
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    by_client_only = [e for e in exchanges if e.split(",")[0].startswith("client_id") and "slot" not in e]
    assert len(by_client_only) == 1
    assert "Window" in plan
