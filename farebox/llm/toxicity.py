"""Toxicity scores learned from confirmed toxic texts and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.rolling import Fingerprints
from farebox.llm.samples import held_out, sample_documents
from farebox.llm.workspace import read_corpus_table
from farebox.workers import ship_package

_IN_WORD = np.zeros(256, bool)
_IN_WORD[97:123] = _IN_WORD[48:58] = _IN_WORD[128:] = True


def different_words(text: str | None, block: int = 1 << 20) -> np.ndarray:
    """Sorted fingerprints of the different words of a whole text, lower-cased."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    found = []
    at = 0
    while at < len(data):
        stop = min(at + block, len(data))
        while stop < len(data) and _IN_WORD[data[stop - 1]] and _IN_WORD[data[stop]]:
            stop += 1  # do not cut a word
        part = data[at:stop]
        edges = np.diff(np.concatenate([[False], _IN_WORD[part], [False]]).astype(np.int8))
        found.append(np.unique(Fingerprints(part).spans(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))))
        at = stop
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


class ToxicityModel:
    """Linear classifiers over the presence of words, fitted by non-negative positive-unlabelled learning.

    Unlabelled texts hold an unknown mix: a share ``prior`` of them is toxic.  The risk on clean text is
    thus the risk of calling unlabelled text toxic minus ``prior`` times that of calling toxic text
    toxic.  It cannot be negative; when a fit drives it below zero it is overfitting, and that part of the
    gradient is turned round.  The scores of classifiers fitted on different halves are averaged.

    Texts can be given as their ``different_words``.
    """

    def __init__(
        self, toxic: list[str | np.ndarray], unlabelled: list[str | np.ndarray], prior: float, words: int = 2000, members: int = 4, steps: int = 400
    ):
        self.prior = min(max(prior, 1e-3), 0.999)
        self.words = np.zeros(0, np.uint64)
        self.weights = np.zeros((members, 1), np.float32)
        self.weights[:, -1] = np.log(self.prior / (1 - self.prior))
        if not toxic or not unlabelled:
            return
        sets = [t if isinstance(t, np.ndarray) else different_words(t) for t in toxic + unlabelled]
        positive = np.arange(len(sets)) < len(toxic)
        self.words = self._telling_words(sets, positive, words)
        rows = [self._columns(s) for s in sets]
        random = np.random.default_rng(11)
        self.weights = np.stack([self._fit(rows, positive, random.random(len(sets)) < 0.7, steps) for _ in range(members)])

    @staticmethod
    def _telling_words(sets: list[np.ndarray], positive: np.ndarray, most: int) -> np.ndarray:
        """Words at least three times as frequent in toxic as in unlabelled texts, or the reverse, beyond chance."""
        seen, at = np.unique(np.concatenate(sets), return_inverse=True)
        toxic = np.bincount(at, np.repeat(positive, [len(s) for s in sets]), len(seen))
        other = np.bincount(at, minlength=len(seen)) - toxic
        n, m = positive.sum(), (~positive).sum()
        pooled = (toxic + other + 1) / (n + m + 2)
        z = np.abs(toxic / n - other / m) / np.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
        ratio = (toxic + 0.5) / n / ((other + 0.5) / m)
        z[(toxic + other < 3) | (np.abs(np.log(ratio)) < np.log(3))] = 0
        order = np.argsort(-z, kind="stable")[:most]
        return np.sort(seen[order[z[order] > 4]])

    def _columns(self, present: np.ndarray) -> np.ndarray:
        """Columns of the known words among ``present``, and of the constant."""
        at = np.searchsorted(self.words, present)
        at[at == len(self.words)] = 0
        known = at[self.words[at] == present] if len(self.words) else at[:0]
        return np.append(known, len(self.words))

    def _fit(self, rows: list[np.ndarray], positive: np.ndarray, used: np.ndarray, steps: int) -> np.ndarray:
        if not (used & positive).any() or not (used & ~positive).any():
            used = np.ones(len(rows), bool)
        rows = [r for r, u in zip(rows, used) if u]
        positive = positive[used]
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        column = np.concatenate(rows)
        share = np.where(positive, self.prior / positive.sum(), 1 / (~positive).sum())
        w = np.zeros(len(self.words) + 1)
        w[-1] = np.log(self.prior / (1 - self.prior))
        mean, square = np.zeros_like(w), np.zeros_like(w)
        for step in range(1, steps + 1):
            z = np.bincount(row, w[column], len(rows))
            toxic = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            as_clean = np.logaddexp(0, z) * np.where(positive, -share, share)
            slope_clean = toxic * np.where(positive, -share, share)
            slope_toxic = np.where(positive, (toxic - 1) * share, 0)
            slope = slope_toxic + slope_clean if as_clean.sum() >= 0 else -slope_clean
            gradient = np.bincount(column, slope[row], len(w))
            gradient[:-1] += 2e-4 * w[:-1]
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.999 * square + 0.001 * gradient**2
            w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return w.astype(np.float32)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each whole text is toxic."""
        z = np.array([self.weights[:, self._columns(different_words(t))].sum(axis=1) for t in texts]).reshape(len(texts), -1)
        return (1 / (1 + np.exp(-np.clip(z, -30, 30)))).mean(axis=1)


def fit_toxicity_model(labelled: DataFrame, docs: DataFrame, toxic: int = 3000, unlabelled: int = 6000) -> ToxicityModel:
    """Fit on at most ``toxic`` confirmed toxic documents and ``unlabelled`` documents of any kind.

    ``labelled`` has ``id, label`` (0 or 1), ``docs`` has ``id, text``.  Labels other than 1 only serve to estimate
    the share of toxic documents.  Whole texts are learned from; of each the driver gets its different words, as numbers.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("binary")
    def listed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: different_words(t).tobytes())

    known = labelled.where("label in (0, 1)")
    prior = known.agg(F.avg("label")).collect()[0][0] or 0.0
    confirmed = sample_documents(known.where("label = 1"), docs, toxic, listed("text"))
    others = sample_documents(docs.select("id", F.lit(0).alias("label")), docs, unlabelled, listed("text"))
    return ToxicityModel(*([np.frombuffer(x, np.uint64) for x in rows["features"]] for rows in (confirmed, others)), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity_score") -> DataFrame:
    """Add the probability that each whole text is toxic to ``docs``.

    NULL and empty texts are scored as texts without words.  A column that has the score's name is replaced;
    all others are kept.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.score(batch.tolist()))

    return docs.withColumn(score_col, score(F.col(text_col)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them; 0.3 and more counts as toxic."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out())
    learned = docs.where(~held_out()).withColumnRenamed("doc_id", "id")
    model = fit_toxicity_model(labels.selectExpr("doc_id id", "toxic label"), learned)
    scored = score_toxicity(docs, model, score_col="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
