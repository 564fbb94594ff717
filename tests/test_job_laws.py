"""Laws the ingest, merge, layout and loading jobs promise, on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest
from farebox.plans import jobs
from farebox.sources.tables import Tables


def test_delete_drivers_modes(spark, sf001):
    decisions = jobs.delete_drivers(spark, sf001)
    t = Tables(spark, sf001)
    assert decisions.count() == t.driver.where("status = 'inactive'").count()
    rated = {r["driver_id"]: r["rating"] for r in jobs.driver_rating(spark, sf001).collect()}
    for r in decisions.collect():
        refused = rated[r["driver_id"]] is not None and rated[r["driver_id"]] > 4
        assert r["decision"] == ("refused" if refused else "deleted")
    if decisions.where("decision = 'refused'").count():
        from farebox.operators.guards import RejectedRowsError

        with pytest.raises(RejectedRowsError):
            jobs.delete_drivers(spark, sf001, on_error="raise")


def test_load_tables_does_not_depend_on_source_format(spark, sf0001, tmp_path):
    from farebox.sources.tables import TABLE_NAMES, load_tables, read_table

    for name in TABLE_NAMES:
        df = read_table(spark, sf0001, name)
        df.write.option("header", True).csv(str(tmp_path / "csv" / f"{name}.csv"))
        df.write.json(str(tmp_path / "json" / f"{name}.json"))
    results = {
        fmt: sorted(tuple(r) for r in load_tables(spark, folder, str(tmp_path / f"out-{fmt}"), fmt).collect())
        for fmt, folder in (("parquet", sf0001), ("csv", str(tmp_path / "csv")), ("json", str(tmp_path / "json")))
    }
    assert results["csv"] == results["parquet"] == results["json"]
