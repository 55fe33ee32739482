"""The corpus pipeline and the quality classifier on the small sample tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from shelfscan.llm import quality


def test_stages_keep_clean_documents_and_columns(spark, sf001):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    left, before = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        after = corpus_pipeline.saved(stage(spark, before, sf001))
        left[name] = {r.doc_id for r in after.select("doc_id").collect()}
        assert left[name] < {r.doc_id for r in before.select("doc_id").collect()} or name == "byte-level BPE"
        if name != "byte-level BPE":
            assert after.schema.simpleString() == docs.schema.simpleString()
        before = after
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    kept = left["quality classifier"]
    right = [(i in kept) == (q == 1) for i, q in labels.items()]
    assert sum(right) / len(right) > 0.95
    assert before.where("n_tokens = 0").count() == 0


def test_line_dedup_keeps_rows_with_null_and_repeated_ids(spark):
    rows = [(None, "a\nb", "x", 3), (None, "c", "y", 1), (1, "d\ne\nf\ng", "x", 7), (1, "h", "y", 1), (2, "d\ne\nf\ni", "z", 7), (3, " ", "z", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")
    got = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert got.schema.simpleString() == docs.schema.simpleString()
    assert sorted(map(tuple, got.collect()), key=str) == sorted([*rows[:4], (2, "i", "z", 1)], key=str)


def test_a_copy_with_a_fifth_more_text_goes(spark):
    words = [f"word{k}" for k in range(124)]  # made up: 100 of the copy's 120 five-word shingles are shared
    docs = spark.createDataFrame([(1, " ".join(words[:104]), "x"), (2, " ".join(words), "x"), (3, "another text", "x")], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()} == {1, 3}


def test_each_row_is_judged_by_its_own_text(spark, scratch):
    passage = " ".join(f"item{k}" for k in range(12))
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, f"no id {passage}"), (None, "clean"), (1, passage), (1, "clean too"), (2, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_benchmark_copies(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "clean"), (1, "clean too"), (2, "")]


def test_near_duplicates_without_an_id_stay(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (4, text), (None, None)], "doc_id long, text string")
    assert sorted(r.doc_id or 0 for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()) == [0, 0, 3, 3]


def test_empty_documents(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q1", "a b")], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_odd_texts_have_a_quality(spark):
    rows = [(None, None, "x"), (1, "", "x"), (2, " \n", "x"), (3, "!", "x"), (3, "ok fine " * 100_000, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality_score string")
    got = quality.score_quality(df, quality.fit(df)).collect()
    assert len(got) == 5 and all(0 <= r.quality_score <= 1 for r in got)
    assert quality.score_quality(df.limit(0), quality.fit(df.limit(0))).count() == 0
