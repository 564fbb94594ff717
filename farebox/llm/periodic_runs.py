"""Stretches of text that repeat the same words again and again."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.memory import portions, releasing
from farebox.workers import ship_package


def repeating_texts(words: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """Which texts contain some ``length`` words twice, overlaps included; all others are free of runs.

    ``words`` numbers the words of all texts, ``text`` the text that each belongs to.  Strings are compared by
    a 64-bit hash, so a text may be listed without cause but none is missed.
    """
    starts = len(words) - length + 1
    if starts < 2:
        return np.zeros(0, np.int64)
    spread = np.random.default_rng(1).integers(1 << 63, size=int(words.max()) + 1, dtype=np.uint64)[words]
    key = text[:starts].astype(np.uint64)
    for at in range(length):
        key = key * np.uint64(0x9E3779B97F4A7C15) + spread[at:at + starts]
    inside = np.flatnonzero(text[:starts] == text[length - 1:])
    order = inside[np.argsort(key[inside], kind="stable")]
    return np.unique(text[order[1:][key[order[1:]] == key[order[:-1]]]])


def suffix_order(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of all texts in order, texts apart, and how many words each shares with the one before it."""
    n = len(words)
    ends = np.searchsorted(text, text, "right")
    rank = np.unique(text.astype(np.int64) * (int(words.max()) + 1) + words, return_inverse=True)[1].astype(np.int32)
    ranks = [rank]  # ranks[k] compares 2**k words
    step, places = 1, np.arange(n)
    while rank.max() < n - 1:
        after = places + step
        inside = after < ends
        follow = np.where(inside, rank[np.where(inside, after, 0)].astype(np.int64) + 1, 0)
        rank = np.unique(rank.astype(np.int64) * (n + 1) + follow, return_inverse=True)[1].astype(np.int32)
        ranks.append(rank)
        step *= 2
    order = np.empty(n, np.int64)
    order[rank] = places
    left, right, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        # Suffixes cut short by the end of their text have ranks of their own, so equal ranks mean whole windows.
        equal = (left < n) & (right < n)
        equal[equal] = ranks[k][left[equal]] == ranks[k][right[equal]]
        for side in (left, right, shared[1:]):
            side[equal] += 1 << k
    return order, shared


def maximal_runs(order: list[int], shared: list[int], left_word: list[int], min_words: int) -> list[tuple[int, int, int]]:
    """Runs as ``(start, length, period)`` from suffixes in order and the words each shares with the one before.

    The intervals of suffixes that share a prefix form a tree, walked from the leaves up.  Two places of
    different branches share exactly the interval's ``depth`` words; if the words to their left differ too, the pair is
    maximal.  At a distance of at most ``depth`` it spans a run whose period is the distance, or a multiple of the
    period.  The next place that repeats a run's beginning is one period on, so each place is paired only with its
    neighbours in the text.
    """
    found: dict[tuple[int, int], int] = {}

    def join(many: list[int], few: list[int], depth: int) -> list[int]:
        """Places of two branches in text order; keeps the runs between them."""
        if len(many) < len(few):
            many, few = few, many
        for place in few:
            at = bisect_left(many, place)
            for other in many[max(at - 1, 0):at + 1]:
                start, period = (place, other - place) if place < other else (other, place - other)
                if period <= depth and depth + period >= min_words and left_word[start] != left_word[start + period]:
                    run = start, depth + period
                    found[run] = min(period, found.get(run, period))
        if len(few) < 16:
            for place in few:
                insort(many, place)
            return many
        return sorted(many + few)

    least = -(-min_words // 2)
    open_: list[tuple[int, list[int]]] = []  # intervals with the branches met so far
    branch: list[int] = []
    for place, depth in zip([*order, -1], [*shared, 0]):
        while open_ and open_[-1][0] > depth:
            inner, places = open_.pop()
            branch = join(places, branch, inner)
        if depth >= least:
            if open_ and open_[-1][0] == depth:
                branch = join(open_.pop()[1], branch, depth)
            open_.append((depth, branch))
        branch = [place]
    return sorted((start, length, period) for (start, length), period in found.items())


def find_runs(texts: list[bytes], min_words: int) -> tuple[list[np.ndarray], list[bytes]]:
    """Runs of each text as rows ``start, length, period``, and the texts without the repetitions."""
    cut = [t.split() for t in texts]  # ASCII white space
    sizes = np.fromiter(map(len, cut), np.int64, len(cut))
    first = np.cumsum(sizes) - sizes
    runs = [np.zeros((0, 3), np.int64)] * len(texts)
    if sizes.any():
        words = pa.array([w for t in cut for w in t], pa.large_binary()).dictionary_encode().indices.to_numpy()
        text = np.repeat(np.arange(len(texts)), sizes)
        some = np.isin(text, repeating_texts(words, text, -(-min_words // 2)))
        if some.any():
            words, text, places = words[some], text[some], np.flatnonzero(some)
            order, shared = suffix_order(words, text)
            left_word = np.where(np.diff(text, prepend=-1) > 0, -1, np.roll(words, 1))
            rows = np.array(maximal_runs(order.tolist(), shared.tolist(), left_word.tolist(), min_words), np.int64).reshape(-1, 3)
            owner = text[rows[:, 0]]
            rows[:, 0] = places[rows[:, 0]] - first[owner]
            groups = np.split(rows, np.flatnonzero(np.diff(owner)) + 1) if len(rows) else []
            for i, found in zip(np.unique(owner).tolist(), groups):
                runs[i] = found[np.lexsort((found[:, 2], found[:, 0]))]
                # Repetitions begin one period after their run and end with it.
                begun, ended = (np.bincount(found[:, 0] + found[:, column], minlength=sizes[i] + 1) for column in (2, 1))
                cut[i] = [w for w, dropped in zip(cut[i], np.cumsum(begun - ended).tolist()) if not dropped]
    return runs, [b" ".join(t) for t in cut]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 12) -> DataFrame:
    """Find every stretch of words that repeats with some period, and keep each one's first period only.

    A run is a stretch of at least ``min_words`` words and two periods, which no neighbouring word extends.
    Words are separated by ASCII white space and compared exactly.

    Returns one row per input row: ``id_col``, ``runs ARRAY<STRUCT<start, length, period>>`` (in words, in order of start and
    period) and ``collapsed``, the words left after dropping all of each run but its first period, one space between
    them.  NULL and blank texts have no runs and collapse to the empty text.  Repeated rows and NULL ids stay.
    Other columns are ignored.  Documents are searched apart, so a task holds one document or a few small ones.
    """
    ship_package(docs.sparkSession)
    fields = ["start", "length", "period"]

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in portions(batch.column("text")):
                runs, collapsed = find_runs(texts.cast(pa.binary()).to_pylist(), min_words)
                offsets = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                columns = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(runs).T], fields)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(at, len(texts)),
                        pa.ListArray.from_arrays(pa.array(offsets), columns),
                        pa.array(collapsed, pa.binary()).view(pa.string()),
                    ],
                    ["id", "runs", "collapsed"],
                )
                at += len(texts)

    columns = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = columns.schema["id"].dataType.simpleString()
    spec = ", ".join(f"{f}: bigint" for f in fields)
    return columns.mapInArrow(run, f"id {kind}, runs array<struct<{spec}>>, collapsed string").withColumnRenamed("id", id_col)
