"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.memory import releasing
from farebox.llm.workspace import Workspace, read_corpus_table

SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles: a bit is set if more than half of the shingle hashes set it.

    Words are separated by ASCII white space, ``A-Z`` are lower-cased, shingles count as often as they
    occur.  A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    last = ends[min(shingle_words, len(words)) - 1:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts.tolist(), last.tolist())], "<u8")
    # Summed in blocks: a long text's unpacked bits take 64 bytes a shingle.
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        block = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def wildcard_masks(n: int, max_bits: int, together: int | None = None) -> list[int]:
    """Masks of which one at least hides all differences of any two fingerprints within ``max_bits`` bits.

    The 64 bits are cut into so few segments that some ``together`` of them, taken as one, differ in at most one bit; a mask keeps
    such segments but for one bit.  More segments together tell more fingerprints apart but need more masks, so their
    number follows from the number ``n`` of fingerprints.
    """

    def masks(together: int) -> list[int]:
        parts = max_bits // 2 + 1 if together == 1 else max_bits + together - 1
        edges = [64 * i // parts for i in range(parts + 1)]
        chosen = [sum(c) for c in combinations([(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])], together)]
        return [m ^ 1 << bit for m in chosen for bit in range(64) if m >> bit & 1]

    def cost(found: list[int]) -> float:
        """Rows listed and chance pairs met."""
        return n * len(found) + sum(n * n / 2 ** (m.bit_count() + 1) for m in found)

    return masks(together) if together else min((masks(t) for t in range(1, 5)), key=cost)


def near_pairs(fingerprints: DataFrame, max_bits: int, together: int | None = None) -> DataFrame:
    """All pairs ``a < b`` of distinct values in column ``fp`` that differ in at most ``max_bits`` bits, each once.

    Each value is listed under every mask.  Two values within reach agree under one of them at least, so an
    equality join finds every pair; the distance is then verified, and a pair kept only at the first mask it shares.
    The lists are many times larger than the values they come from, which Spark's estimate misses, so the join is
    told to sort and merge: it would otherwise send the lists through the driver.
    """
    found = wildcard_masks(fingerprints.count(), max_bits, together)
    masks = F.lit([m - (1 << 64) if m >> 63 else m for m in found])
    listed = fingerprints.select("fp", F.posexplode(masks).alias("at", "mask")).select("fp", "at", F.col("fp").bitwiseAND(F.col("mask")).alias("rest"))
    other = listed.select(F.col("fp").alias("b"), "at", "rest")
    both = listed.select(F.col("fp").alias("a"), "at", "rest").join(other.hint("merge"), ["at", "rest"])
    differ = F.col("a").bitwiseXOR(F.col("b"))
    near = both.where((F.col("a") < F.col("b")) & (F.bit_count(differ) <= max_bits))
    earlier = F.exists(F.slice(masks, F.lit(1), F.col("at")), lambda mask: differ.bitwiseAND(mask) == 0)
    return near.where(~earlier).select("a", "b")


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked by chains of at most ``max_bits`` differing bits.

    Returns one row per input row: ``id_col``, ``fp`` (the fingerprint as a signed BIGINT) and
    ``component_id``, the smallest id of the group.  Documents with equal fingerprints meet as one
    node, so thousands of copies cost one row in the search.

    NULL and blank texts have fingerprint 0 and are linked like any other.  A row with a NULL id gets a
    group but never names one.  Repeated rows stay.  Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "simhash")

    @releasing
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "fp": [fingerprint(t, shingle_words) for t in batch["text"]]})

    columns = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marked = work.store(columns.mapInPandas(compute, "id long, fp long"), "fingerprints")
    nodes = work.store(marked.groupBy("fp").agg(F.min("id").alias("first_id")), "nodes")
    found = connected_components(near_pairs(nodes, max_bits), work)
    rooted = nodes.join(found.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_fp = rooted.select("fp", "root").join(names, "root").select("fp", "component_id")
    return marked.join(by_fp, "fp").select(F.col("id").alias(id_col), "fp", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, at most four differing bits."""
    groups = simhash_groups(read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
