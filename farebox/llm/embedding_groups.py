"""Near-duplicate embeddings by random projection passes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.workspace import Workspace, read_corpus_table

BITS = 60  # concatenated hash bits of one pass
MOST_PASSES = 64  # beyond, crowded vectors are rather compared in larger groups


def passes_needed(depth: int, threshold: float, missed: float) -> int:
    """Passes after which a pair at ``threshold`` is missed with probability ``missed`` at most.

    A random hyperplane parts two vectors at angle ``a`` with probability ``a / pi``.  A pass meets the two if they
    agree on its first ``depth`` bits, whatever other vectors there are.
    """
    met = (1 - math.acos(threshold) / math.pi) ** depth
    return 1 if met == 1 else math.ceil(math.log(missed) / math.log(1 - met))


def projection_keys(vectors: np.ndarray, passes: int) -> np.ndarray:
    """For each vector (row) and pass (column) the signs of ``BITS`` random projections as one integer."""
    keys = np.zeros((len(vectors), passes), np.int64)
    for p in range(passes):
        planes = np.random.default_rng([p, 2024]).standard_normal((vectors.shape[1], BITS))
        keys[:, p] = (vectors @ planes > 0) @ (np.int64(1) << np.arange(BITS - 1, -1, -1, dtype=np.int64))
    return keys


def first_members(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes ``0 .. n - 1`` with links ``a, b`` the smallest node that each is connected to."""
    first = np.arange(n)
    while True:
        low = np.minimum(first[a], first[b])
        new = first.copy()
        np.minimum.at(new, first[a], low)
        np.minimum.at(new, first[b], low)
        new = new[new]
        if (new == first).all():
            return first
        first = new


def key_range(label: str, number: Column, key: Column, depth: Column) -> Column:
    """Names the vectors of a label that share the first ``depth`` bits of the key of one pass."""
    return F.xxhash64(label, number, depth, F.call_function("shiftright", key, (F.lit(BITS) - depth).cast("int")))


def in_block_pairs(members: DataFrame, group: str, tasks: int) -> DataFrame:
    """Deal out each group, cut into its number of ``blocks``, so that any two members meet in one pair ``i, j``.

    Small groups share a ``task``; each pair of blocks of a large one has its own.
    """
    placed = members.withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    pairs = placed.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    pairs = pairs.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64(group), F.lit(tasks))).otherwise(F.xxhash64(group, "i", "j"))
    return pairs.withColumn("task", task).drop("blocks", "other")


def link_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    window: int = 64,
    missed: float = 1e-4,
    block: int = 2048,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Group vectors of equal label that are linked by chains of cosines of ``threshold`` or more.

    Each pass gives every vector a string of random hash bits and compares all vectors of a label that share the first of
    them, in double precision.  Verified pairs of all passes are united into components, and links are then counted
    over each whole component.  More than ``block`` vectors are compared in pairs of blocks.

    ``missed`` is the probability of missing a pair at the threshold, however crowded its surroundings are: the
    number of passes follows from the number of bits.  That number only decides the cost.  It is chosen by counting how
    many vectors really share their first bits, and rises until a vector meets a few times ``window`` others in a
    pass or further passes would cost more than they save.  Equal vectors are searched as one.

    Returns one row per input row: ``id_col, n_links, component_id`` (the smallest id of the component).  Vectors that are
    NULL, zero, or have NULL or non-finite components, and rows with a NULL label or id, link with nothing.  Repeated
    rows are vectors like any other.  Vectors of different lengths never link.
    """
    work = Workspace(vectors.sparkSession, "embedding-groups")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.expr("id is not null and label is not null and v is not null") & finite & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("label", F.when(usable, F.concat_ws(":", F.size("v").cast("string"), F.col("label").cast("string"))))
    # Two hashes name a vector: 128 bits do not collide.
    same = F.struct(F.xxhash64("label", "v").alias("h"), F.xxhash64(F.lit(1), "label", "v").alias("g"))
    rows = rows.withColumn("same", F.when(F.col("label").isNotNull(), same)).withColumn("row", F.monotonically_increasing_id())
    rows = work.store(rows, "rows")
    known = rows.where("same is not null")
    different = known.groupBy("same").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
    different = work.store(different, "different")
    n = different.count()

    def with_keys(passes: int) -> DataFrame:
        def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, part in batch.groupby(batch["v"].map(len)):
                    v = np.stack(part["v"])
                    v = v / np.abs(v).max(axis=1, keepdims=True)  # no overflow in the squares
                    v /= np.linalg.norm(v, axis=1, keepdims=True)
                    yield part[["row", "label", "copies"]].assign(v=list(v), keys=list(projection_keys(v, passes)))

        single = known.select("row", "label", "v").join(different.select("row", "copies"), "row")
        return single.mapInPandas(hashed, "row long, label string, copies long, v array<double>, keys array<long>")

    # Pairs that a pass would compare at each number of bits, counted over three passes.
    trials = 3
    passes = {d: passes_needed(d, threshold, missed) for d in range(0, BITS + 1, 2)}
    passes = {d: p for d, p in passes.items() if p <= MOST_PASSES}
    tried = with_keys(trials).select("label", F.posexplode("keys").alias("pass", "key"))
    tried = tried.withColumn("depth", F.explode(F.array(*map(F.lit, passes))))
    shared = tried.groupBy("depth", key_range("label", F.col("pass"), F.col("key"), F.col("depth")).alias("range")).count()
    met = {r["depth"]: r["pairs"] / trials for r in shared.groupBy("depth").agg(F.sum(F.expr("double(count) * count / 2")).alias("pairs")).collect()}
    # Bringing a vector to a pass costs about as much as comparing it with eight windows.
    depth = min(passes, key=lambda d: passes[d] * (8 * window * n + met.get(d, 0)))
    ready = work.store(with_keys(passes[depth]), "hashed")

    def ranged(*columns: str) -> DataFrame:
        listed = ready.select(*columns, "label", F.posexplode("keys").alias("pass", "key"))
        return listed.withColumn("range", key_range("label", F.col("pass"), F.col("key"), F.lit(depth))).drop("pass", "key")

    def find_links(group: pd.DataFrame) -> pd.DataFrame:
        a, b = [], []
        for (_, _, i, j), part in group.groupby(["label", "range", "i", "j"]):
            if len(part) > 1:
                v, own, row = np.stack(part["v"]), part["block"].to_numpy(), part["row"].to_numpy()
                left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
                near = np.nonzero(v[left] @ v[right].T >= threshold)
                first = first_members(left[near[0]], right[near[1]], len(v))
                linked = np.flatnonzero(first != np.arange(len(v)))
                a.append(row[linked])
                b.append(row[first[linked]])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)} if a else {"a": [], "b": []}, dtype="int64")

    crowded = ranged().groupBy("range").count().where(F.col("count") > block).select("range", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    members = ranged("row", "v").join(crowded, "range", "left").fillna(1, ["blocks"])
    dealt = in_block_pairs(members, "range", max(1024, n * passes[depth] // 8192))
    links = dealt.groupBy("task").applyInPandas(find_links, "a long, b long")
    roots = work.store(connected_components(links, work).withColumnRenamed("node", "row"), "roots")

    def count_links(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, i, j), part in group.groupby(["root", "i", "j"]):
            v, own, copies = np.stack(part["v"]), part["block"].to_numpy(), part["copies"].to_numpy(float)
            if i == j:
                n = np.concatenate([(v[at:at + 512] @ v.T >= threshold) @ copies for at in range(0, len(v), 512)]) - 1
            else:
                near = (v[own == i] @ v[own == j].T >= threshold).astype(float)
                n = np.zeros(len(v))
                n[own == i], n[own == j] = near @ copies[own == j], copies[own == i] @ near
            found.append(pd.DataFrame({"row": part["row"], "n": n.astype(np.int64)}))
        return pd.concat(found)

    sizes = roots.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    placed = ready.select("row", "v", "copies").join(roots, "row").join(sizes, "root")
    counted = in_block_pairs(placed, "root", 4096).groupBy("task").applyInPandas(count_links, "row long, n long")
    counts = counted.groupBy("row").agg(F.sum("n").alias("n_links"))
    # A vector that is near no other one still links with its own copies.
    rooted = different.join(roots, "row", "left").withColumn("root", F.coalesce("root", "row"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(names, "root").join(counts, "row", "left")
    named = named.select("same", F.coalesce("n_links", F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.select("id", "same").join(named, "same", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.98; the first of each component is kept."""
    found = link_vectors(read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
