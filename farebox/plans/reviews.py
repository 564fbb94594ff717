"""What clients write in their reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.dedupe import distinct_feedback
from farebox.operators.ratings import SCORE_MAX, SCORE_MIN
from farebox.plans.common import materialize
from farebox.sources.tables import Tables

LOW_SCORE = 2
# Letters and combining marks; a single apostrophe between two of them belongs to the word.  The possessive
# quantifiers keep the matcher from going back, which would overflow its stack on very long texts.
_WORD = r"[\p{L}\p{M}]++(?:['’][\p{L}\p{M}]++)*+"


def distinct_words(text: Column) -> Column:
    """The different words of a text in lower case, with one form of apostrophe; NULL text has none."""
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), F.lit(0))
    return F.array_distinct(F.transform(found, lambda word: F.translate(word, "’", "'")))


def count_complaint_words(feedback: DataFrame) -> DataFrame:
    """Per word: reviews that contain it, those with a low score, their share, and that share against all reviews' share.

    Only reviews with a score of 1 to 5 and at least one word count.
    """
    reviews = (
        distinct_feedback(feedback)
        .where(F.col("score").between(SCORE_MIN, SCORE_MAX))
        .select((F.col("score") <= LOW_SCORE).alias("low"), distinct_words(F.col("comment")).alias("words"))
        .where(F.size("words") > 0)
    )
    # Every review also counts for the empty word, whose row thus holds the totals: one pass serves both.
    counts = (
        reviews.select("low", F.explode(F.array_append("words", F.lit(""))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.count_if("low").alias("n_low"))
    )
    counts = materialize(feedback.sparkSession, counts, "word_counts")
    total = counts.where(F.col("word") == "").select("n_reviews", "n_low").first()
    overall = total["n_low"] / total["n_reviews"] if total else 0.0
    low_share = F.col("n_low") / F.col("n_reviews")
    lift = low_share / F.lit(overall) if overall else F.lit(None).cast("double")
    return counts.where(F.col("word") != "").select(
        "word", "n_reviews", "n_low", low_share.alias("low_share"), lift.alias("lift")
    )


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words reviews use more often when the score is low."""
    return count_complaint_words(Tables(spark, data_dir).feedback)
