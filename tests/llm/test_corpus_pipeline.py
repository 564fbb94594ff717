"""The stages of the corpus pipeline on rows built here."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_corpus_operators import words


def test_stages_decide_and_keep_clean_documents(spark, tmp_path):
    leak, passage = words(50, 30), words(51, 70)
    texts = {i: words(i, 150) for i in range(1, 9)}
    texts |= {20: "123 !!", 21: None, 22: texts[1], 23: words(23, 90) + " " + leak, 24: words(24, 90) + " " + passage, 25: words(25, 90) + " " + passage}
    rows = [(i, t, "aa" if i % 2 else None, "s", len(t or "")) for i, t in texts.items()] + [(8, texts[8], None, "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    gone = [{20, 21}, {22}, set(), {23}, set()]
    left = set(texts)
    for (name, stage), lost in zip(corpus_pipeline.STAGES, gone):
        result = stage(spark, docs, str(tmp_path))
        left -= lost
        ids = [r["doc_id"] for r in result.select("doc_id").collect()]
        assert set(ids) == left, name
        if name != "tokens":
            assert result.columns == docs.columns
            docs = result
        if name == "repeated passages":
            assert not docs.where("doc_id in (24, 25)").filter(docs["text"].contains(passage)).count()
    assert len(ids) == len(left)
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == left


def test_stages_take_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0


def test_documents_stay_where_no_language_is_known(spark):
    rows = [(1, words(1, 20), None, "s", 0), (2, "日本", None, "s", 0), (3, "12 !?", None, "s", 0), (4, None, None, "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["lang"]) for r in kept) == [(1, None), (2, None)]


def test_near_duplicates_are_judged_by_row(spark):
    a, b, c, d = (words(i, 100) for i in range(60, 64))
    rows = [(1, a), (1, b), (2, b), (3, a), (3, a), (None, a), (None, c), (None, c), (None, d), (5, d)]
    docs = spark.createDataFrame([(i, t, None, "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert {(r["doc_id"], r["text"]) for r in kept} == {(1, a), (1, b), (None, c), (5, d)} and len(kept) == 4


def test_other_columns_survive_every_stage(spark, tmp_path):
    spark.createDataFrame([(1, words(70, 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    names = ["row", "group", "told", "score", "lang_pred", "repeated", "leaks", "h", "found"]
    rows = [(i, words(i, 100), "aa", "s", 0, *(f"{n}{i}" for n in names)) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{n}` string" for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert sorted(tuple(r)[5:] for r in docs.collect()) == [r[5:] for r in rows]
