"""Reading the raw tables, loading typed snapshots and naming output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.schemas import SCHEMAS, TABLE_NAMES


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema.

    Text in CSV may hold line breaks, so Spark reads each CSV file in one task: deliver large tables as many files, or as Parquet.
    """
    reader = spark.read.schema(SCHEMAS[name])
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        # Quoted text may hold line breaks and doubled quotes; an unquoted empty value is NULL, a quoted one is empty text.
        # The two differ only if the mark for NULL is not itself empty.
        return reader.options(header=True, mode="FAILFAST", multiLine=True, escape='"', nullValue="\0").csv(path)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    raise ValueError(f"unsupported source format: {fmt}")


class Tables:
    """The twelve tables of one data folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet", **overrides: DataFrame):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = dict(overrides)
        self.derived: dict[str, DataFrame] = {}  # tables worked out from these, shared by the jobs that need them

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Tables") -> "Tables":
        """The tables of a data folder, or ``source`` itself if it is a bundle of tables already."""
        return source if isinstance(source, Tables) else cls(spark, source)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name, self.fmt)
        return self._cache[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables swapped for other DataFrames."""
        merged = dict(self._cache)
        merged.update(frames)
        return Tables(self.spark, self.data_dir, self.fmt, **merged)


def storage_root(spark: SparkSession) -> str:
    """Shared folder for written tables: the session's checkpoint directory.

    A cluster names it in ``spark.checkpoint.dir``; only when the session has
    none (a local run) is a private folder created and set.  On a cluster such
    a folder would differ from machine to machine, so the job stops instead.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError("name a folder that all machines share in spark.checkpoint.dir")
        configured = tempfile.mkdtemp(prefix="farebox-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def new_output_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh, unused folder for one run's output, under ``root`` or the storage root."""
    base = root or storage_root(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _schema_mismatch(spark: SparkSession, data_dir: str, name: str, fmt: str) -> str | None:
    """Describe how a file's own schema differs from the declared one, or None."""
    declared = SCHEMAS[name]
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        actual = spark.read.parquet(path).schema
        got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
        want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
        return None if got == want else f"{name}: file has {got}, declared {want}"
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        return None if header == declared.names else f"{name}: header {header}, declared {declared.names}"
    if fmt == "json":
        # A row may leave out a field that is NULL; one that no row has is missing, unless there are no rows.
        names = set(spark.read.json(path).columns)
        extra, missing = names - set(declared.names), set(declared.names) - names
        return f"{name}: unexpected fields {sorted(extra)}, missing fields {sorted(missing)}" if names and (extra or missing) else None
    raise ValueError(f"unsupported source format: {fmt}")


def load_tables(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read the twelve tables with declared schemas and write typed Parquet snapshots.

    Every file is checked against its declared schema before anything is
    written, so a mismatch fails the whole load.  Values are kept exactly as
    read.  Returns per table: rows read, distinct whole rows and column count,
    computed from the written snapshots.
    """
    problems = [p for p in (_schema_mismatch(spark, data_dir, n, fmt) for n in TABLE_NAMES) if p]
    if problems:
        raise ValueError("schema mismatch, nothing written: " + "; ".join(problems))
    # Typed reads fail fast on values that do not parse; force that check before any write.
    frames = {name: read_table(spark, data_dir, name, fmt) for name in TABLE_NAMES}
    if fmt != "parquet":
        for frame in frames.values():
            frame.write.format("noop").mode("overwrite").save()
    stats = []
    for name, frame in frames.items():
        target = f"{out_dir.rstrip('/')}/{name}"
        frame.write.mode("overwrite").parquet(target)
        snap = spark.read.schema(SCHEMAS[name]).parquet(target)
        # A whole row as one struct: distinct counting treats NULL fields as equal.
        stats.append(
            snap.agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_distinct(F.struct(*snap.columns)).alias("n_distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "n_rows",
                "n_distinct_rows",
                F.lit(len(SCHEMAS[name].fields)).cast("int").alias("n_columns"),
            )
        )
    result = stats[0]
    for frame in stats[1:]:
        result = result.unionByName(frame)
    return result

