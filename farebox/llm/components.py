"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.workspace import Workspace


def _smallest_first(column: str):
    # Ordering nodes by a hash makes every round shrink long chains by a constant share.
    return F.struct(F.xxhash64(column).alias("h"), F.col(column).alias("id"))


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Give every node that has a link the ``root`` of its component.

    ``links`` has two BIGINT columns ``a`` and ``b``.  In each round every node points to the neighbour
    that comes first in hash order (itself included), pointers are followed once more, and the links
    are redrawn between the nodes pointed at.  The graph shrinks geometrically, so the number of
    rounds grows with the logarithm of the longest chain.  Each node sends one combined minimum to a
    shuffle, so a node with many links is no hot spot.  Returns ``node, root``; two nodes are
    connected exactly if their roots are equal.
    """
    edges = work.store(links.where("a <> b").select("a", "b").distinct(), "edges-0")
    steps: list[DataFrame] = []
    while edges.take(1):
        n = len(steps)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min(_smallest_first("b")).alias("near"))
        parents = work.store(
            nearest.select(F.col("a").alias("node"), F.least("near", _smallest_first("a"))["id"].alias("next")), f"parents-{n}"
        )
        further = parents.select(F.col("node").alias("next"), F.col("next").alias("root"))
        step = work.store(parents.join(further, "next").select("node", "root"), f"step-{n}")
        left = step.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        right = step.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        redrawn = edges.join(left, "a").join(right, "b").where("ra <> rb")
        edges = work.store(
            redrawn.select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), f"edges-{n + 1}"
        )
        work.drop(f"parents-{n}")
        work.drop(f"edges-{n}")
        steps.append(step)
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps[0]
    for step in steps[1:]:
        onward = step.select(F.col("node").alias("root"), F.col("root").alias("onward"))
        found = found.join(onward, "root", "left").select("node", F.coalesce("onward", "root").alias("root"))
    return found
