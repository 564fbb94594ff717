"""Whitening of embedding vectors by Golub-Kahan-Lanczos bidiagonalisation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.workspace import Workspace
from farebox.workers import ship_package

NO_SPREAD = 1e-7  # deviations below this share of the largest one are rounding errors


@dataclass(frozen=True)
class Whitening:
    """Principal components of a set of vectors, largest variance first."""

    n: int  # vectors learned from
    sums: np.ndarray  # per dimension; exact for whole numbers up to 2**53
    components: np.ndarray  # one unit vector per row
    variances: np.ndarray
    total_variance: float  # over all dimensions
    identity_error: float = 0.0  # largest absolute entry of the whitened covariance minus the identity

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Project centred rows on the components and scale each to variance 1."""
        return (rows - self.sums / max(self.n, 1)) @ self.components.T / np.sqrt(self.variances)


def is_complete(vector: Column) -> Column:
    """True for a vector without NULL, infinite or undefined entries."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def total(blocks: DataFrame, width: int, of_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``of_rows(rows)`` over all stored blocks of rows.  Every task adds up its own, one task the sums."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [of_rows(np.frombuffer(raw.as_buffer(), "<f8").reshape(-1, width)) for batch in batches for raw in batch.column("rows")]
        if found:
            yield pa.record_batch({"part": [np.sum(found, axis=0)]})

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.sum(batch.column("part").to_pylist(), axis=0) for batch in batches if batch.num_rows]
        yield pa.record_batch({"part": [np.sum(parts, axis=0)]})

    parts = blocks.mapInArrow(partial, "part array<double>").repartition(1)
    # collect() and not first(), which would end the Python worker each time.
    return np.array(parts.mapInArrow(whole, "part array<double>").collect()[0]["part"])


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Deviations and unit components (rows) of centred rows X, given ``product(c) = Xᵀ(Xc) / n``.

    Left vectors are as long as the table, so none is kept: each is ``X c`` for a short vector ``c``, and tasks
    recompute their part of it.  Both sides are orthogonalised against all earlier vectors.  When a direction leads no
    further, the search goes on from a random one, so equal deviations are all found.  It takes ``width`` products.
    """
    random = np.random.default_rng(0)
    right, left, images = (np.zeros((width, width)) for _ in range(3))  # images[i] is Xᵀ times left vector i
    diagonal, above = np.zeros(width), np.zeros(width)

    def outside(v: np.ndarray, known: int) -> np.ndarray:
        for _ in range(2):
            v = v - right[:known].T @ (right[:known] @ v)
        return v

    following = random.standard_normal(width)
    for i in range(width):
        right[i] = following / np.linalg.norm(following)
        c = right[i] - above[i - 1] * left[i - 1]
        image = product(c)
        for _ in range(2):
            overlap = left[:i] @ image
            c, image = c - overlap @ left[:i], image - overlap @ images[:i]
        diagonal[i] = np.sqrt(max(c @ image, 0.0))
        if diagonal[i] > NO_SPREAD * diagonal.max():
            left[i], images[i] = c / diagonal[i], image / diagonal[i]
        else:
            diagonal[i] = 0.0
        following = outside(images[i], i + 1)
        above[i] = np.linalg.norm(following)
        if above[i] <= NO_SPREAD * diagonal.max():
            above[i] = 0.0
            following = outside(random.standard_normal(width), i + 1)
    _, deviations, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above[:-1], 1))
    return deviations, turned @ right


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 32) -> Whitening:
    """Learn the leading ``components`` from all complete vectors, in double precision.

    Vectors that are NULL or hold NULL, infinite or undefined entries are left out, and so are those of
    another length than most (of the longest, if several are as common).  There are fewer components than asked for if
    the vectors vary in fewer directions; an empty table, or one of equal vectors, has none.
    """
    work = Workspace(vectors.sparkSession, "whitening")
    known = vectors.select(F.col(vector_col).cast("array<double>").alias("v")).where(is_complete(F.col("v")) & (F.size("v") > 0))
    sizes = known.groupBy(F.size("v").alias("width")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if sizes is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    width, n = sizes["width"], sizes["n"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"rows": [batch.column("v").flatten().to_numpy().astype("<f8").tobytes()]})

    blocks = work.store(known.where(F.size("v") == width).mapInArrow(pack, "rows binary"), "vectors").persist()
    sums = total(blocks, width, lambda rows: rows.sum(axis=0))
    mean = sums / n

    def product(c: np.ndarray) -> np.ndarray:
        return total(blocks, width, lambda rows: (rows - mean).T @ ((rows - mean) @ c)) / n

    deviations, directions = bidiagonalise(product, width)
    kept = min(components, int((deviations > NO_SPREAD * deviations[0]).sum()))
    model = Whitening(n, sums, directions[:kept], deviations[:kept] ** 2, float((deviations**2).sum()))
    if kept:
        def squared(rows: np.ndarray) -> np.ndarray:
            white = model.apply(rows)
            return (white.T @ white).ravel()

        covariance = total(blocks, width, squared).reshape(kept, kept) / n
        model = Whitening(n, sums, model.components, model.variances, model.total_variance, float(np.abs(covariance - np.eye(kept)).max()))
    blocks.unpersist()
    return model


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Add ``whitened ARRAY<DOUBLE>``, one number per component with mean 0 and variance 1 over the vectors learned from.

    It is NULL where the vector was left out of learning, see ``fit_whitening``.  A column of that name is
    replaced; all others and all rows stay.
    """
    ship_package(vectors.sparkSession)
    width, kept = len(model.sums), len(model.variances)

    @F.arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        rows = model.apply(batch.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)) if kept else np.zeros(0)
        known = batch.is_valid().to_numpy(zero_copy_only=False)
        ends = pa.array(np.cumsum([0, *known * kept]).astype(np.int32))
        return pa.ListArray.from_arrays(ends, pa.array(rows.ravel()), mask=pa.array(~known))

    vector = F.col(vector_col).cast("array<double>")
    usable = F.when(is_complete(vector) & (F.size(vector) == width) & F.lit(width > 0), vector)
    # Exploding the numbers would otherwise compute them twice.
    return vectors.withColumn("whitened", project.asNondeterministic()(usable))
