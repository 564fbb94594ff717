"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from farebox.sources.tables import new_output_dir
from farebox.workers import ship_package


class Workspace:
    """A fresh folder for one job's intermediate tables.

    A stored table cuts the lineage of what follows and survives the loss of executors.  Tables that
    the final result no longer reads can be dropped; only tables written here are ever removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        ship_package(spark)
        self.spark = spark
        self.root = new_output_dir(spark, name)
        self._written: dict[str, str] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a Parquet table and read it back."""
        path = self.path(name)
        df.write.option("compression", "zstd").parquet(path)
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this workspace wrote and nothing reads any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._written.pop(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def drop_all_but(self, *names: str) -> None:
        for name in set(self._written) - set(names):
            self.drop(name)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
