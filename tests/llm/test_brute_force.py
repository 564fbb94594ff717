"""Neighbour votes and benchmark leaks against plain searches."""

from __future__ import annotations

import random

import numpy as np
import pytest

from farebox.llm import benchmark_leaks, quality


def made_up(rnd: random.Random, n: int) -> list[str]:
    return ["".join(rnd.choice(["ka", "lo", "mi", "ne", "ru", "ta"]) for _ in range(rnd.randint(1, 3))) for _ in range(n)]


def test_votes_equal_a_search_through_all_neighbours():
    rnd = random.Random(21)
    texts = [" ".join(made_up(rnd, 40)) for _ in range(120)]
    labels = np.array([rnd.randrange(2) for _ in texts])
    model = quality.QualityModel(texts, labels, dimensions=16, neighbours=7)
    asked = [" ".join(made_up(rnd, 30)) for _ in range(40)] + [texts[3]]
    for text, score in zip(asked, model.score(asked, block=16)):
        own = model._project(quality.term_counts(text)[None])[0]
        cosines = [float(own @ other) for other in model.vectors]
        near = sorted(range(len(texts)), key=lambda i: -cosines[i])[:7]
        weights = [max(cosines[i], 0) ** 4 + 1e-6 for i in near]
        votes = sum(w * labels[i] for w, i in zip(weights, near)) + 1e-3 * labels.mean()
        assert score == pytest.approx(votes / (sum(weights) + 1e-3), abs=1e-4)


def test_leaks_equal_a_comparison_of_every_item_with_every_document(spark):
    rnd = random.Random(22)
    items = {i: made_up(rnd, rnd.choice([3, 5, 6, 12, 40, 90])) for i in range(60)}
    docs = {}
    for d in range(80):
        body = made_up(rnd, rnd.choice([0, 20, 300]))
        for i in rnd.sample(sorted(items), 3):
            copy = list(items[i])
            for _ in range(rnd.randrange(4)):  # each changed word spoils up to five shingles
                copy[rnd.randrange(len(copy))] = "other"
            body += copy + made_up(rnd, 4)
        docs[d] = body

    def shingled(text: list[str]) -> set:
        return {tuple(text[i:i + 5]) for i in range(len(text) - 4)}

    want = {}
    for d, body in docs.items():
        there = shingled(body)
        for i, item in items.items():
            own = shingled(item)
            if own and len(own & there) / len(own) >= 0.8:
                want[d, i] = len(own & there) / len(own)
    assert any(share < 1 for share in want.values())

    def table(texts: dict, key: str):
        return spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], f"{key} long, text string")

    for block in (32_000_000, 4_000):
        marked = benchmark_leaks.mark_benchmark_items(table(docs, "doc_id"), table(items, "item_id"), block_chars=block)
        found = {(r["doc_id"], x["item_id"]): x["containment"] for r in marked.collect() for x in r["leaks"]}
        assert found == pytest.approx(want)
