"""Corrected driver ratings against the dense least-squares solution."""

from __future__ import annotations

import random

import numpy as np
import pytest

from farebox.plans.fairness import fair_ratings

SCHEMA = "driver_id bigint, client_id bigint, score int"


def solve(rows: list[tuple]) -> dict:
    drivers, clients = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.zeros((len(rows), len(drivers) + len(clients)))
    for i, (d, c, _) in enumerate(rows):
        design[i, drivers.index(d)] = design[i, len(drivers) + clients.index(c)] = 1
    scores = np.array([r[2] for r in rows], float)
    effects = np.linalg.solve(design.T @ design + 5 * np.eye(design.shape[1]), design.T @ (scores - scores.mean()))
    return {d: scores.mean() + effects[i] for i, d in enumerate(drivers)}


def check(spark, rows: list[tuple]) -> dict:
    got = {r.driver_id: r for r in fair_ratings(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = solve(rows)
    assert set(got) == set(want)
    for d, fair in want.items():
        own = [r[2] for r in rows if r[0] == d]
        assert (got[d].n_scores, got[d].rating) == (len(own), pytest.approx(np.mean(own)))
        assert got[d].fair_rating == pytest.approx(fair, abs=2e-5)
    return got


def test_two_drivers_with_a_client_each(spark):
    got = check(spark, [(1, 1, 5), (2, 2, 1)])
    assert got[1].fair_rating == pytest.approx(3.2857, abs=1e-4)
    assert got[2].fair_rating == pytest.approx(2.7143, abs=1e-4)


def test_one_strict_client_gives_a_third_of_all_scores(spark):
    rnd = random.Random(2)
    rows = [(rnd.randrange(12), 0, rnd.choice([1, 2])) for _ in range(400)]
    rows += [(rnd.randrange(15), rnd.randrange(1, 90), rnd.choice([3, 4, 5, 5])) for _ in range(800)]
    check(spark, rows)


def test_equal_scores_and_no_scores(spark):
    assert check(spark, [(1, 1, 4), (1, 2, 4), (2, 1, 4)])[2].fair_rating == pytest.approx(4)
    assert fair_ratings(spark.createDataFrame([], SCHEMA)).collect() == []
