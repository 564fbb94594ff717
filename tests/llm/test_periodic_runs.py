"""Periodic runs against a search of every start and period."""

from __future__ import annotations

import random

from farebox.llm.periodic_runs import collapse_runs, find_runs


def brute_force(words: list[str], min_words: int) -> tuple[list[tuple[int, int, int]], str]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i - start + period >= max(min_words, 2 * period):
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    runs = sorted((start, length, period) for (start, length), period in found.items())
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    made = []
    for _ in range(n):
        words: list[str] = []
        for _ in range(rnd.randint(0, 6)):
            words += [rnd.choice("abcé"[:rnd.randint(1, 4)]) for _ in range(rnd.randint(1, 9))] * rnd.randint(1, 5)
        made.append(rnd.choice(["  ", "\n", "\t "]).join(words))
    return made


def test_runs_match_brute_force():
    for min_words in (12, 5, 2):
        made = texts(min_words, 300)
        for at in range(0, len(made), 7):
            part = made[at:at + 7]
            for text, runs, rest in zip(part, *find_runs([t.encode() for t in part], min_words)):
                assert ([tuple(r) for r in runs.tolist()], rest.decode()) == brute_force(text.split(), min_words)


def test_collapsing_keeps_every_row(spark):
    rows = [(i, t, "x") for i, t in enumerate([None, "", " \n", "a " * 5000, "a b " * 20, *texts(1, 40)])]
    rows += [(3, "a " * 5000, None), (None, "a b c " * 4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")  # runs clashes with a result's name
    got = sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_runs(docs).collect()), key=str)
    white = " \t\n\r\x0b\x0c"
    cut = [[w for w in "".join(" " if c in white else c for c in t or "").split(" ") if w] for _, t, _ in rows]
    assert got == sorted(((i, *brute_force(w, 12)) for (i, _, _), w in zip(rows, cut)), key=str)
    assert collapse_runs(docs.limit(0)).count() == 0
