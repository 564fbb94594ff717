"""Turning a table of raw documents into tokenised training text, stage by stage.

``run`` reads the table ``documents`` (``doc_id, text, lang, source, n_chars``) of a data folder and applies ``STAGES`` in order.
Every stage works on all documents that the one before it kept, and its result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.benchmark_leaks import mark_benchmark_items
from farebox.llm.language import UNKNOWN, fit_language_model, identify_language
from farebox.llm.repeated_text import find_repeated_spans, without_spans
from farebox.llm.sentencepieces import encode_and_decode
from farebox.llm.simhash import simhash_groups
from farebox.llm.workspace import Workspace, read_corpus_table, tokenizer_file, unused_name


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letter, whose language cannot be told, and fill in missing ``lang`` values.

    The languages are learned from the documents' own ``lang`` values.  If there are none, ``lang`` stays NULL.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = unused_name(docs, "told")
    found = identify_language(docs, model, into=(told, unused_name(docs, "score")))
    return found.where(F.col(told) != UNKNOWN).withColumn("lang", F.coalesce("lang", told)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; of repeated rows one stays.

    Different texts that share an id are judged apart.  Documents with a NULL id come last in their group.
    """
    # A hash of id and text names a row, the same in every reading of the table.
    row = unused_name(docs, "row")
    keyed = docs.withColumn(row, F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))
    groups = simhash_groups(keyed, id_col=row, shingle_words=4, max_bits=4).select(row, F.col("component_id").alias("group")).distinct()
    ids = keyed.select(row, "doc_id").distinct()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    first = groups.join(ids, row).groupBy("group").agg(F.min(order)["row"].alias(row))
    return keyed.join(first, row, "left_semi").dropDuplicates([row, "doc_id"]).select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut every string of 200 bytes that occurs more than once; a document of which nothing is left goes.

    A character of which only some bytes are cut goes as a whole.  ``n_chars`` is counted anew.
    """
    spans = unused_name(docs, "repeated")
    found = find_repeated_spans(docs, length=200, into=spans)
    rest = F.make_valid_utf8(without_spans("text", spans).cast("string"))
    cut = F.size(spans) > 0
    found = found.withColumn("text", F.when(cut, F.replace(rest, F.lit("�"), F.lit(""))).otherwise(F.col("text")))
    found = found.withColumn("n_chars", F.when(cut, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return found.where(~cut | (F.trim("text") != "")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the table ``benchmark``."""
    leaks = unused_name(docs, "leaks")
    marked = mark_benchmark_items(docs, read_corpus_table(spark, data_dir, "benchmark"), into=leaks)
    return marked.where(F.size(leaks) == 0).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids and the text they decode to."""
    return encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns ``doc_id, ids, decoded``."""
    work = Workspace(spark, "corpus")
    docs = read_corpus_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = work.store(stage(spark, docs, data_dir), f"{number}-{name.replace(' ', '-')}")
    return docs
