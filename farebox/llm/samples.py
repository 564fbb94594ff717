"""Bounded samples of labelled documents for fitting models on the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of documents kept back from learning, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def sample_documents(labelled: DataFrame, docs: DataFrame, size: int, features: Column, per_label: bool = False) -> pd.DataFrame:
    """At most ``size`` labelled documents, of all or of every label, with what a model learns from them, on the driver.

    ``labelled`` has ``id, label``, ``docs`` has ``id, text``.  Rows are taken in order of a hash of the
    id, so the sample does not change between runs.  Only ids travel until the sample is fixed; then
    its few rows are sent to the scan of the texts.  ``features`` is computed there from the whole column ``text``, so
    that long texts stay where they are.  Returns ``label, features``.
    """
    known = labelled.where("id is not null and label is not null").select("id", "label", F.xxhash64("id").alias("h"))
    known = known.withColumn("part", F.col("label") if per_label else F.lit(0))
    sizes = {r["part"]: r["n"] for r in known.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Thin large parts first, so that ranking moves a few times the sample and not the table.
    thin = F.lit(False)
    for part, n in sizes.items():
        share = min(1.0, 4 * size / n)
        thin = thin | ((F.col("part") == F.lit(part)) & (F.pmod("h", F.lit(1 << 30)) < int(share * (1 << 30)) + 1))
    rank = F.row_number().over(Window.partitionBy("part").orderBy("h", "id"))
    chosen = known.where(thin).withColumn("r", rank).where(F.col("r") <= size).select("id", "label", "h")
    found = docs.select("id", "text").join(F.broadcast(chosen), "id").select("h", "id", "label", features.alias("features"))
    return found.toPandas().sort_values(["h", "id", "features"])[["label", "features"]]
