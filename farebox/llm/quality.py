"""Quality scores by a vote of the most similar labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.samples import held_out, sample_documents
from farebox.llm.workspace import read_corpus_table
from farebox.workers import ship_package

TERMS = 4096
# Upper case, lower case, digits, white space and other ASCII characters; UTF-8 lead and following bytes.
_KINDS = np.full(256, 4, np.uint8)
for _kind, _range in enumerate([(65, 91), (97, 123), (48, 58)]):
    _KINDS[_range[0]:_range[1]] = _kind
_KINDS[[9, 10, 11, 12, 13, 32]] = 3
_KINDS[128:192] = 6
_KINDS[192:] = 5
_STYLE = 18


def term_counts(text: str | None) -> np.ndarray:
    """A text as term weights: hashed three-byte strings, then measures of its style.

    The measures are the shares of each kind of character and of each change between kinds that marks
    layout, the share of different strings among all, and the mean line and word lengths, all of the whole text.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    out = np.zeros(TERMS + _STYLE, np.float32)
    if not len(data):
        out[-1] = 1
        return out
    kinds = _KINDS[data]
    if len(data) > 2:
        wide = data.astype(np.uint32)
        codes = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761) >> np.uint32(20)
        counts = np.bincount(codes, minlength=TERMS)
        out[:TERMS] = np.log1p(counts)
        different = np.count_nonzero(counts) / min(len(codes), TERMS)
    else:
        different = 1.0
    share = np.bincount(kinds, minlength=7) / len(data)
    pairs = np.bincount(kinds[:-1] * 7 + kinds[1:], minlength=49).reshape(7, 7) / len(data)
    lines = np.count_nonzero(data == 10) / len(data)
    out[TERMS:] = [
        *share, pairs[4, 4], pairs[1, 4], pairs[3, 4], pairs[0, 0], pairs[4, 3], pairs[3, 3], pairs[1, 0], different,
        np.log1p(1 / (share[3] + 1e-3)), np.log1p(1 / (lines + 1e-3)), 0,
    ]
    return out


class QualityModel:
    """Labelled documents, given as texts or their term counts, as latent-semantic vectors; similar ones vote on a new document."""

    def __init__(self, texts: list[str | np.ndarray], labels: np.ndarray, dimensions: int = 48, neighbours: int = 25, style_weight: float = 0.5):
        self.neighbours = neighbours
        self.labels = np.asarray(labels, np.float32)
        self.prior = float(self.labels.mean()) if len(labels) else 0.5
        if not len(labels):
            return
        terms = np.stack([t if isinstance(t, np.ndarray) else term_counts(t) for t in texts])
        seen = (terms[:, :TERMS] > 0).mean(axis=0)
        self.centre = terms.mean(axis=0)
        # Rare strings tell more; style measures are brought to a common spread.
        self.weight = np.concatenate([np.log1p(1 / (seen + 1 / len(texts))), 1 / (terms[:, TERMS:].std(axis=0) + 1e-3)]).astype(np.float32)
        self.style_weight = style_weight
        scaled = self._scaled(terms)
        start = np.random.default_rng(7).standard_normal((scaled.shape[1], dimensions + 16), np.float32)
        for _ in range(3):  # subspace iteration towards the leading singular vectors
            start = scaled.T @ np.linalg.qr(scaled @ start)[0]
        basis, _, _ = np.linalg.svd(start, full_matrices=False)
        self.basis = np.ascontiguousarray(basis[:, :dimensions])
        self.vectors = self._project(terms)

    def _scaled(self, terms: np.ndarray) -> np.ndarray:
        scaled = (terms - self.centre) * self.weight
        strings, style = scaled[:, :TERMS], scaled[:, TERMS:]
        strings /= np.linalg.norm(strings, axis=1, keepdims=True) + 1e-9
        style *= self.style_weight / np.sqrt(_STYLE)
        return scaled

    def _project(self, terms: np.ndarray) -> np.ndarray:
        vectors = self._scaled(terms) @ self.basis
        return vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)

    def score(self, texts: list[str | None], block: int = 512) -> np.ndarray:
        """Share of label 1 among each text's nearest labelled documents, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(texts), self.prior)
        k = min(self.neighbours, len(self.labels))
        scores = []
        for at in range(0, len(texts), block):
            cosine = self._project(np.stack([term_counts(t) for t in texts[at:at + block]])) @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0) ** 4 + 1e-6
            # One vote for the overall share keeps a score defined where nothing is similar.
            scores.append(((weight * self.labels[near]).sum(axis=1) + 1e-3 * self.prior) / (weight.sum(axis=1) + 1e-3))
        return np.concatenate(scores).astype(float) if scores else np.zeros(0)


def fit_quality_model(labelled: DataFrame, docs: DataFrame, sample: int = 4000) -> QualityModel:
    """Fit on at most ``sample`` labelled documents, which keep the labels' true shares.

    ``labelled`` has ``id, label`` (0 or 1), ``docs`` has ``id, text``.  Whole texts are counted.  The sample's vectors are all that is
    broadcast later: ``sample`` times the number of dimensions.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: term_counts(t).tobytes())

    rows = sample_documents(labelled.where("label in (0, 1)"), docs, sample, counted("text"))
    return QualityModel([np.frombuffer(x, np.float32) for x in rows["features"]], rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """Add each whole text's quality score, from 0 to 1, to ``docs``.

    NULL and empty texts are scored as empty ones.  Without any labelled document the score is 0.5.
    A column that has the score's name is replaced; all others are kept.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.score(batch.tolist()))

    return docs.withColumn(score_col, score(F.col(text_col)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of them; 0.7 and more counts as good."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out())
    model = fit_quality_model(labels.selectExpr("doc_id id", "quality label"), docs.withColumnRenamed("doc_id", "id"))
    scored = score_quality(docs, model, score_col="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
