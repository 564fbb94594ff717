"""Finding benchmark test items inside documents."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.memory import releasing
from farebox.llm.rolling import Fingerprints, mix
from farebox.llm.workspace import Workspace, read_corpus_table, unused_name

_IN_WORD = np.zeros(256, bool)
_IN_WORD[97:123] = _IN_WORD[48:58] = _IN_WORD[128:] = True
_PIECE = 1 << 20


def _word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate([[False], _IN_WORD[data], [False]]).astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """A hash of every run of ``words`` words; case and the characters between words do not matter."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    starts, ends = _word_edges(data)
    if len(starts) < words:
        return np.zeros(0, np.uint64)
    found = []
    at = 0
    while at < len(starts):  # long texts word block by word block
        stop = max(int(np.searchsorted(starts, starts[at] + _PIECE)), at + 1)
        base = starts[at]
        found.append(Fingerprints(data[base:ends[stop - 1]]).spans(starts[at:stop] - base, ends[at:stop] - base))
        at = stop
    word = np.concatenate(found)
    total = np.zeros(len(word) - words + 1, np.uint64)
    for i in range(words):
        total = total * np.uint64(0x9E3779B97F4A7C15) + word[i:i + len(total)]
    return mix(total)


def shingles(text: str, words: int) -> set[bytes]:
    """The text's different runs of ``words`` words, lower-cased and joined by spaces."""
    raw = text.lower().encode("utf-8", "replace")
    starts, ends = _word_edges(np.frombuffer(raw, np.uint8))
    found = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    return {b" ".join(found[i:i + words]) for i in range(len(found) - words + 1)}


class ItemIndex:
    """MinHash sketches of test items, partitioned by the items' size.

    An item that is contained to the share ``threshold`` misses at most ``1 - threshold`` of its shingles.
    Its sketch therefore takes one more of its smallest shingle hashes than can be missing, counted
    for the largest item of its size partition: at least one of them occurs in any document that
    contains the item, however long the document is.
    """

    def __init__(self, ids: list[int], texts: list[str], words: int, threshold: float):
        self.words, self.threshold, self.ids, self.texts = words, threshold, ids, texts
        hashes, owners = [], []
        for i, text in enumerate(texts):
            different = np.unique(shingle_hashes(text, words))
            if len(different):
                largest = 2 ** math.ceil(math.log2(len(different)))  # partitions double in size
                sketch = different[:math.floor((1 - threshold) * largest + 1e-9) + 1]
                hashes.append(sketch)
                owners.append(np.full(len(sketch), i))
        order = np.argsort(np.concatenate(hashes), kind="stable") if hashes else np.zeros(0, np.int64)
        self.hashes = np.concatenate(hashes)[order] if hashes else np.zeros(0, np.uint64)
        self.owners = np.concatenate(owners)[order] if hashes else np.zeros(0, np.int64)
        self.different = np.unique(self.hashes)

    def find(self, text: str | None) -> tuple[list[int], list[float]]:
        """Ids of the items that ``text`` contains, and the contained share of their shingles."""
        if not text or not len(self.hashes):
            return [], []
        own = shingle_hashes(text, self.words)
        at = np.searchsorted(self.different, own)
        at[at == len(self.different)] = 0
        met = np.unique(own[self.different[at] == own])
        if not len(met):
            return [], []
        left, right = np.searchsorted(self.hashes, met), np.searchsorted(self.hashes, met, "right")
        candidates = np.unique(np.concatenate([self.owners[a:b] for a, b in zip(left, right)]))
        there = shingles(text, self.words)
        ids, shares = [], []
        for i in candidates.tolist():
            item = shingles(self.texts[i], self.words)
            share = len(item & there) / len(item)
            if share >= self.threshold:
                ids.append(self.ids[i])
                shares.append(share)
        return ids, shares


def _finder(shared: Broadcast):
    @F.pandas_udf("struct<items array<bigint>, shares array<double>>")
    @releasing
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([shared.value.find(t) for t in batch], columns=["items", "shares"])

    return find


def mark_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    words: int = 5,
    threshold: float = 0.8,
    block_chars: int = 32_000_000,
    into: str = "leaks",
) -> DataFrame:
    """Add to every document the test items that it contains.

    ``items`` has ``item_id`` and ``text``.  The new column ``into`` is an array of ``item_id, containment``, empty for
    clean documents; a column of that name is replaced and all others are kept.  An item is found if at
    least ``threshold`` of its different ``words``-word shingles occur in the document, compared word for word.

    Items are held against all documents in blocks of about ``block_chars`` characters.  If there are several, each
    block's result is written before the next is sent out, so no more than one is in memory however many
    benchmarks there are.  NULL texts contain nothing; items with a NULL id
    or with fewer than ``words`` words are never found, as ordinary text contains such phrases.
    """
    work = Workspace(docs.sparkSession, "benchmark-leaks")
    wanted = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = math.ceil((wanted.agg(F.sum(F.length("text"))).collect()[0][0] or 0) / block_chars)
    kind = "array<struct<item_id: bigint, containment: double>>"
    result = docs.withColumn(into, F.array().cast(kind))
    found = unused_name(result, "found")
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").toPandas()
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndex(rows["item_id"].tolist(), rows["text"].tolist(), words, threshold))
        result = result.withColumn(found, _finder(shared)(F.col(text_col)))
        leaks = F.arrays_zip(F.col(found)["items"].alias("item_id"), F.col(found)["shares"].alias("containment")).cast(kind)
        result = result.withColumn(into, F.concat(into, leaks)).drop(found)
        if blocks > 1:
            result = work.store(result, f"block-{block}")
            shared.destroy()
            work.drop_all_but(f"block-{block}")
    return result


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the contained share of it."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_benchmark_items(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.containment")
