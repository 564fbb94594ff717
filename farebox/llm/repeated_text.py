"""Removing long passages that occur more than once in a corpus, exact to the byte.

Whether the ``length`` bytes from a position on occur elsewhere is found as in a suffix array built by
prefix doubling: positions are ranked by ever longer strings, and a position whose string is unique drops out.
Ranks are fingerprints of the strings, so that equal strings get equal ranks on all machines.  To keep
positions far fewer than bytes, neighbouring ones are ranked together while they agree:

1. Every string of ``length`` bytes contains a sample string, the smallest by hash of its substrings of half
   that length.  Equal strings have the same sample at the same place.  Neighbouring positions with one sample
   are a run; a run whose sample is unique in the corpus drops out.
2. Runs are ranked by the whole text they cover.  If that occurs twice, all their positions are repeated.
3. Runs with an equal sample but different surroundings are cut into pieces and then single positions, each time
   ranked by the text that all positions of a piece share (unique: they drop out) and by the text
   that they cover together (repeated: all of them are).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.keyfilter import KeyFilter, key_filter
from farebox.llm.memory import releasing
from farebox.llm.rolling import Fingerprints, mix, sliding_argmin
from farebox.llm.workspace import Workspace, read_corpus_table, unused_name

_BLOCK = 1 << 18  # window starts handled at once
PIECE = 10


def runs_of(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[dict[str, np.ndarray]]:
    """Runs of positions with a common sample, for texts that lie end to end in ``data``.

    Yields arrays ``text`` (index), ``start`` (within the text), ``count``, ``sample`` (its distance from the start),
    ``sample_rank`` and ``rank``, the fingerprint of all text that the run covers, and ``at``, the start in ``data``.
    """
    half = length // 2
    at, end = int(offsets[0]), int(offsets[-1])
    while at + length <= end:
        stop = min(at + _BLOCK, end)
        border = offsets[np.searchsorted(offsets, stop, "right") - 1]
        stop = int(border) if border > at else stop
        part = data[at:min(stop + length - 1, end)]
        if len(part) < length:
            at = stop
            continue
        prints = Fingerprints(part)
        samples = prints.fixed(half)
        chosen = sliding_argmin(samples, length - half + 1)
        # Strings must end where their text ends.
        inner = offsets[(offsets > at) & (offsets < at + len(part))] - at
        crossing = np.zeros(len(chosen) + 1, np.int32)
        np.add.at(crossing, np.clip(inner - length + 1, 0, len(chosen)), 1)
        np.add.at(crossing, np.clip(inner, 0, len(chosen)), -1)
        inside = np.cumsum(crossing[:-1]) == 0
        first = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (inside[1:] != inside[:-1])]))
        count = np.diff(first, append=len(chosen))
        count, first = count[inside[first]], first[inside[first]]
        text = np.searchsorted(offsets, first + at, "right") - 1
        yield {
            "text": text,
            "start": first + at - offsets[text],
            "count": count,
            "sample": chosen[first] - first,
            "sample_rank": samples[chosen[first]],
            "rank": prints.spans(first, first + count - 1 + length),
            "at": first + at,
        }
        at = stop


def _place(text_hash: np.ndarray, start: np.ndarray) -> np.ndarray:
    return mix(text_hash + start.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def _scan(texts: DataFrame, length: int, schema: str, make) -> DataFrame:
    """Apply ``make(run arrays, text hashes, data)`` to all runs of ``texts`` (``h, data``)."""

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("data").cast(pa.large_binary())
            offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
            data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
            hashes = batch.column("h").to_numpy().view(np.uint64)
            for found in runs_of(data, offsets, length):
                yield pa.RecordBatch.from_pydict(make(found, hashes[found["text"]], data))

    return texts.mapInArrow(run, schema)


def _sample_ranks(texts: DataFrame, length: int) -> DataFrame:
    return _scan(texts, length, "sample_rank long", lambda runs, h, data: {"sample_rank": _long(runs["sample_rank"])})


def _runs(texts: DataFrame, length: int, wanted: KeyFilter) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def make(runs: dict, h: np.ndarray, data: np.ndarray) -> dict:
        keep = shared.value(runs["sample_rank"])
        runs = {k: v[keep] for k, v in runs.items()}
        longs = {"h": h[keep], "sample_rank": runs["sample_rank"], "rank": runs["rank"]}
        return {k: _long(v) for k, v in longs.items()} | {k: pa.array(runs[k].astype(np.int32)) for k in ("start", "count")}

    return _scan(texts, length, "h long, sample_rank long, rank long, start int, count int", make)


def _covered_text(texts: DataFrame, length: int, wanted: KeyFilter) -> DataFrame:
    """The bytes covered by the runs whose places are ``wanted``."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def make(runs: dict, h: np.ndarray, data: np.ndarray) -> dict:
        place = _place(h, runs["start"])
        keep = shared.value(place)
        at, count = runs["at"][keep].tolist(), runs["count"][keep]
        return {
            "place": _long(place[keep]),
            "rank": _long(runs["rank"][keep]),
            "sample": pa.array(runs["sample"][keep].astype(np.int32)),
            "count": pa.array(count.astype(np.int32)),
            "covered": pa.array([data[a:a + c - 1 + length].tobytes() for a, c in zip(at, count.tolist())], pa.binary()),
        }

    return _scan(texts, length, "place long, rank long, sample int, count int, covered binary", make)


def _pieces(runs: DataFrame, length: int, size: int) -> DataFrame:
    """Cut runs (``rank, times, sample, covered, open``) into pieces of ``size`` positions, counted back from the sample.

    Only pieces that meet one of the ``open`` ranges are made.  ``core`` is the fingerprint of the text that all positions of a
    piece share, ``whole`` that of the text covered by those that are in the run.
    """

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            column = batch.column("covered").cast(pa.large_binary())
            offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
            for block in range(0, len(batch), 1000):
                own, at, first, last, sample = [], [], [], [], []
                for i in range(block, min(block + 1000, len(batch))):
                    for a, b in rows["open"][i]:
                        # Distances from the sample: position a is the farthest.
                        far, near = rows["sample"][i] - a, rows["sample"][i] - b
                        for piece in range(near // size, far // size + 1):
                            own.append(i)
                            at.append(offsets[i] - offsets[block])
                            sample.append(rows["sample"][i] - piece * size)  # the piece's last position
                            first.append(max(a, sample[-1] - size + 1))
                            last.append(min(b, sample[-1]))
                if not own:
                    continue
                data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[block]:offsets[min(block + 1000, len(batch))]]
                prints = Fingerprints(data)
                base, first, last, end = np.array(at), np.array(first), np.array(last), np.array(sample)
                yield pa.RecordBatch.from_pydict(
                    {
                        "rank": batch.column("rank").take(pa.array(own)),
                        "times": batch.column("times").take(pa.array(own)),
                        "first": pa.array(first.astype(np.int32)),
                        "last": pa.array(last.astype(np.int32)),
                        "core": _long(prints.spans(base + end, base + end - size + 1 + length)),
                        "whole": _long(prints.spans(base + first, base + last + length)),
                    }
                )

    return runs.mapInArrow(run, "rank long, times long, first int, last int, core long, whole long")


def _islands(spans: DataFrame, key: str) -> DataFrame:
    """Unite overlapping and touching ranges ``[start, end)`` of each key into the array ``spans``."""
    order = Window.partitionBy(key).orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = spans.withColumn("new", F.when(F.col("start") <= reach, 0).otherwise(1))
    numbered = begins.withColumn("island", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    united = numbered.groupBy(key, "island").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return united.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def find_repeated_spans(docs: DataFrame, length: int = 200, text_col: str = "text", into: str = "repeated") -> DataFrame:
    """Add to every row of ``docs`` the byte ranges that belong to a string of ``length`` bytes occurring more than once.

    ``into`` is an array of ``start, end`` in the text's UTF-8 bytes, maximal and in order; it is empty if there are none.
    A string may occur twice within one text, also overlapping itself; it never runs from one text into another.
    Equal texts, also in repeated rows, repeat each other.  NULL and short texts have no ranges.  A column named
    ``into`` is replaced; all others are kept.
    """
    work = Workspace(docs.sparkSession, "repeated-text")
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.where(F.octet_length(text_col) >= length).select(F.xxhash64(text).alias("h"), text.cast("binary").alias("data"))

    samples = _sample_ranks(texts, length).groupBy("sample_rank").agg(F.count(F.lit(1)).alias("n"))
    repeated = work.store(samples.where("n > 1").select("sample_rank"), "samples")
    found = _runs(texts, length, key_filter(repeated, "sample_rank"))
    # Runs of equal texts are one row with the number of texts.
    runs = work.store(found.groupBy("h", "start", "count", "sample_rank", "rank").agg(F.count(F.lit(1)).alias("n")), "runs")

    # One run stands for all that cover equal text; any of them will do to look the text up.
    same = runs.groupBy("sample_rank", "rank").agg(
        F.sum("n").alias("times"), F.min(F.struct("h", "start")).alias("one"), F.max("count").alias("count")
    )
    same = work.store(same, "ranked")
    several = same.groupBy("sample_rank").agg(F.count(F.lit(1)).alias("m")).where("m > 1").select("sample_rank")
    ranges = [same.where("times > 1").select("rank", F.lit(0).alias("first"), (F.col("count") - 1).alias("last"))]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = _place(batch.column("h").to_numpy().view(np.uint64), batch.column("start").to_numpy())
            yield pa.RecordBatch.from_pydict({"rank": batch.column("rank"), "times": batch.column("times"), "place": _long(place)})

    unsettled = same.join(several, "sample_rank").select("rank", "times", "one.h", "one.start")
    unsettled = work.store(unsettled.mapInArrow(places, "rank long, times long, place long"), "unsettled")
    covered = _covered_text(texts, length, key_filter(unsettled, "place")).join(unsettled, ["place", "rank"])
    work.drop("samples")
    covered = work.store(covered.dropDuplicates(["rank"]).select("rank", "times", "sample", "count", "covered"), "covered")
    open_ = covered.withColumn("open", F.array(F.struct(F.lit(0).alias("first"), (F.col("count") - 1).alias("last"))))
    for size in (PIECE, 1):
        ranges_in = open_.select("rank", "times", "sample", "covered", F.expr("transform(open, x -> array(x.first, x.last))").alias("open"))
        pieces = work.store(_pieces(ranges_in, length, size), f"pieces-{size}")
        alike = pieces.groupBy("core", "whole").agg(F.sum(F.least("times", F.lit(2))).alias("n"))
        if size > 1:
            alike = work.store(alike, f"alike-{size}")
        twice = pieces.where("times = 1").join(alike.where("n > 1"), ["core", "whole"])
        ranges.append(twice.select("rank", "first", "last"))
        if size > 1:
            differ = alike.groupBy("core").agg(F.count(F.lit(1)).alias("m")).where("m > 1").select("core")
            left = pieces.join(differ, "core").groupBy("rank").agg(F.collect_list(F.struct("first", "last")).alias("open"))
            open_ = covered.join(left, "rank")
    marked = reduce(DataFrame.unionByName, ranges)
    hits = runs.join(marked, "rank").select("h", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("end"))
    spans = work.store(_islands(hits, "h"), "spans").withColumnRenamed("spans", into)
    work.drop_all_but("spans")
    key = unused_name(docs, "h")
    joined = docs.drop(into).withColumn(key, F.xxhash64(text)).join(spans.withColumnRenamed("h", key), key, "left").drop(key)
    return joined.withColumn(into, F.coalesce(F.col(into), F.array().cast("array<struct<start: int, end: int>>")))


def without_spans(text_col: str, spans_col: str) -> Column:
    """The bytes of a text that lie outside its ``start, end`` ranges."""
    raw = f"cast(coalesce({text_col}, '') as binary)"
    gaps = f"zip_with(array_insert({spans_col}.end, 1, 0), array_append({spans_col}.start, octet_length({raw})), (a, b) -> struct(a, b))"
    # Strings hold any bytes here; only strings can be joined.
    kept = f"array_join(transform({gaps}, g -> cast(substring({raw}, g.a + 1, g.b - g.a) as string)), '')"
    return F.expr(f"cast({kept} as binary)")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur more than once."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_repeated_spans(docs, length=200)
    removed = F.expr("aggregate(repeated, 0L, (sum, s) -> sum + s.end - s.start)")
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("repeated").cast("long").alias("n_spans"),
        F.sha2(without_spans("text", "repeated"), 256).alias("kept_sha256"),
    )
