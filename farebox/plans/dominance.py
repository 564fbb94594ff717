"""Counting the rows that come before each row in two orders at once.

For a client's order, for instance: how many of the client's orders were both placed and received no later?
A group may hold a large share of all rows, so none is gathered in one task.  The rows are cut into blocks of similar
size twice, along either order.  What precedes a row in both orders is then in its own block of the second order, in
its own block of the first, or in an earlier block of both:

* the first two are counted inside single blocks;
* the last follows from the number of rows per pair of blocks, one small row each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.plans.common import materialize
from farebox.workers import ship_package

BLOCK_ROWS = 250_000  # a block is held in memory by one task

_SCHEMA = "id bigint, kind string, grp bigint, x bigint, x2 bigint, y bigint, y2 bigint, weight bigint"


def smaller_before(group: np.ndarray, value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For each row the weights of earlier rows of its group with a smaller value; rows are in order of group.

    A value is smaller than another if it has a 0 where they first differ in binary, so each binary digit takes one
    running sum among the values that agree on all higher digits.
    """
    by_value = np.lexsort((value, group))
    new = np.diff(group[by_value], prepend=-1) != 0
    new[1:] |= np.diff(value[by_value]) != 0
    rank = np.empty(len(value), np.int64)
    rank[by_value] = np.cumsum(new) - 1
    found = np.zeros(len(value), np.int64)
    for digit in range(int(rank.max(initial=0)).bit_length()):
        higher = rank >> (digit + 1)
        order = np.argsort(higher, kind="stable")
        one = (rank[order] >> digit & 1).astype(bool)
        zeros = np.cumsum(np.where(one, 0, weight[order]))
        first = np.flatnonzero(np.diff(higher[order], prepend=-1))
        outside = np.repeat(np.concatenate([[0], zeros])[first], np.diff(first, append=len(order)))
        found[order] += np.where(one, zeros - outside, 0)
    # Rows of earlier groups have smaller ranks and come before; they do not count.
    first = np.flatnonzero(np.diff(group, prepend=-1))
    return found - np.repeat(np.concatenate([[0], np.cumsum(weight)])[first], np.diff(first, append=len(group)))


def _places(*columns: np.ndarray) -> np.ndarray:
    """Rank of each row by several columns, equal rows alike."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    for column in columns:
        new[1:] |= column[order[1:]] != column[order[:-1]]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(new)
    return rank


def number_of_blocks(rows: DataFrame) -> int:
    """More rows make more blocks, not larger ones."""
    return max(-(-rows.count() // BLOCK_ROWS), 1)


def _in_blocks(rows: DataFrame, blocks: int, order: tuple[str, str], block: str, count: Callable[[dict], np.ndarray]) -> DataFrame:
    """Cut rows into so many ``blocks`` along ``order`` and add the block's number and ``count`` of its columns to ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if found:
            table = pa.Table.from_batches(found)
            columns = {c: table.column(c).to_numpy() for c in table.column_names if c != "kind"}
            columns["grp"] = _places(columns["grp"])
            table = table.set_column(table.column_names.index("n"), "n", pa.array(columns["n"] + count(columns)))
            number = pa.array(np.full(len(table), TaskContext.get().partitionId(), np.int64))
            yield from table.append_column(block, number).to_batches(max_chunksize=1 << 16)

    keys = ["grp", *order]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + f", {block} bigint"
    return rows.repartitionByRange(blocks, *keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def count_preceding(rows: DataFrame) -> DataFrame:
    """Add ``n``: the weights of rows of the same group that precede a row in both orders, its own included.

    ``rows`` has ``id, kind, grp, x, x2, y, y2, weight``.  The first order is by ``x, x2``, the second by ``y, y2``; rows of weight 0
    only ask for a count.  Two rows with a weight must not be equal in either order.
    """
    spark = rows.sparkSession
    ship_package(spark)
    rows = rows.select(*[F.col(f.split()[0]).cast(f.split()[1]) for f in _SCHEMA.split(", ")], F.lit(0).cast("bigint").alias("n"))
    blocks = number_of_blocks(rows)
    # Within a block of the second order: earlier rows with a smaller place in the first.
    rows = _in_blocks(rows, blocks, ("y", "y2"), "block_y", lambda c: c["weight"] + smaller_before(c["grp"], _places(c["x"], c["x2"]), c["weight"]))
    rows = materialize(spark, rows, "blocks_by_arrival")
    # Within a block of the first order: earlier rows from earlier blocks of the second.
    rows = _in_blocks(rows, blocks, ("x", "x2"), "block_x", lambda c: smaller_before(c["grp"], c["block_y"], c["weight"]))
    rows = materialize(spark, rows, "blocks_by_order")

    def earlier_blocks(cells: pd.DataFrame) -> pd.DataFrame:
        # Of equal block_y the greatest block_x first, so that none of them counts for another.
        cells = cells.sort_values(["block_y", "block_x"], ascending=[True, False])
        one = np.zeros(len(cells), np.int64)
        return cells.assign(before=smaller_before(one, cells["block_x"].to_numpy(), cells["weight"].to_numpy())).drop(columns="weight")

    cells = materialize(spark, rows.groupBy("grp", "block_x", "block_y").agg(F.sum("weight").alias("weight")), "block_sizes")
    # At most one group runs on at each border between two blocks.
    long = cells.groupBy("grp").agg(F.min("block_y").alias("a"), F.max("block_y").alias("b")).where("a < b").select("grp")
    before = cells.join(long, "grp").groupBy("grp").applyInPandas(earlier_blocks, "grp bigint, block_x bigint, block_y bigint, before bigint")
    joined = rows.join(before, ["grp", "block_x", "block_y"], "left")
    return joined.select("id", "kind", (F.col("n") + F.coalesce("before", F.lit(0))).alias("n"))


def orders_known_on_arrival(orders: DataFrame) -> DataFrame:
    """For each order, the client's orders received no later that were also placed no later.

    ``orders`` has ``order_id, client_id, order_us, recv_us, start_us``, one row per order with a client.  Returns ``order_id``,
    ``known`` (all of them, the order itself included) and ``known_recent``, those placed at ``start_us`` or after it.
    Ties are broken by ``order_id``.
    """
    least = F.lit(-(1 << 63)).cast("bigint")
    asked = F.explode(
        F.array(
            F.struct(F.lit("all").alias("kind"), F.col("order_us").alias("x"), F.col("order_id").alias("x2"), F.lit(1).alias("weight")),
            F.struct(F.lit("before").alias("kind"), F.col("start_us").alias("x"), least.alias("x2"), F.lit(0).alias("weight")),
        )
    )
    rows = orders.select(F.col("order_id").alias("id"), F.col("client_id").alias("grp"), F.col("recv_us").alias("y"), F.col("order_id").alias("y2"), asked.alias("a"))
    counted = count_preceding(rows.select("id", "grp", "y", "y2", "a.*"))
    total, before = (F.sum(F.when(F.col("kind") == kind, F.col("n"))) for kind in ("all", "before"))
    return counted.groupBy(F.col("id").alias("order_id")).agg(total.alias("known"), (total - before).alias("known_recent"))
