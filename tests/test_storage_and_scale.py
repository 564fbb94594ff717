"""Raise modes that write nothing, findable output, tables in several files and many partitions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farebox.operators.guards import RejectedRowsError
from farebox.plans import analytics, jobs
from farebox.sources.schemas import TABLE_NAMES
from farebox.sources.tables import Tables, load_tables, read_table, storage_root


def _stored(spark) -> set[str]:
    root = storage_root(spark).removeprefix("file:")
    return set(os.listdir(root)) if os.path.isdir(root) else set()


@pytest.mark.parametrize("job", [jobs.check_tariff_match, jobs.validate_passwords])
def test_raise_mode_writes_nothing(spark, sf0001, job):
    before = _stored(spark)
    with pytest.raises(RejectedRowsError):
        job(spark, sf0001, on_error="raise")
    assert _stored(spark) == before


def test_driver_snapshot_holds_exactly_the_undeleted(spark, sf0001, tmp_path):
    decisions = jobs.delete_drivers(spark, sf0001, snapshot=str(tmp_path / "drivers"))
    gone = {r[0] for r in decisions.where("decision = 'deleted'").select("driver_id").collect()}
    left = {r[0] for r in spark.read.parquet(str(tmp_path / "drivers")).select("driver_id").collect()}
    assert gone and left == {r[0] for r in Tables(spark, sf0001).driver.select("driver_id").collect()} - gone


def test_clusters_that_do_not_settle_raise(spark):
    points = spark.range(200).select(F.rand(1).alias("x"), F.rand(2).alias("y"))
    with pytest.raises(RuntimeError, match="settle"):
        analytics.kmeans_fixed_point(spark, points, 5, max_rounds=1, tol=-1.0)


def test_clusters_of_many_even_points_settle(spark):
    # Evenly spread points without clusters: moving centres to their means alone takes more than 60 rounds.
    points = spark.range(60_000).selectExpr("id * 0.7548776662466927D % 1 x", "id * 0.5698402909980532D % 1 y")
    centres, assigned = analytics.kmeans_fixed_point(spark, points, 12, max_rounds=30)
    means = assigned.groupBy("cluster_id").agg(F.avg("x").alias("x"), F.avg("y").alias("y")).collect()
    assert len(means) == 12
    assert all(abs(r["x"] - centres[r["cluster_id"]][0]) < 1e-8 and abs(r["y"] - centres[r["cluster_id"]][1]) < 1e-8 for r in means)


def test_csv_text_with_line_breaks_and_quotes(spark, tmp_path):
    # Made-up reviews.
    (tmp_path / "feedback.csv").write_text(
        'feedback_id,ride_id,score,comment,created_at\n1,1,5,"two\nlines, ""quoted""",2024-01-01T00:00:00Z\n2,1,4,,2024-01-01T00:00:00Z\n'
        '3,1,4,"",2024-01-01T00:00:00Z\n'
    )
    rows = read_table(spark, str(tmp_path), "feedback", "csv").orderBy("feedback_id").collect()
    assert [r["comment"] for r in rows] == ['two\nlines, "quoted"', None, ""]


def test_json_without_a_declared_field_is_refused(spark, sf0001, tmp_path):
    for name in TABLE_NAMES:
        table = getattr(Tables(spark, sf0001), name).limit(50)
        (table.drop("driver_id") if name == "ride" else table).write.option("ignoreNullFields", False).json(str(tmp_path / f"{name}.json"))
    with pytest.raises(ValueError, match="ride: .*missing fields .'driver_id'"):
        load_tables(spark, str(tmp_path), str(tmp_path / "out"), "json")
    assert not (tmp_path / "out").exists()
