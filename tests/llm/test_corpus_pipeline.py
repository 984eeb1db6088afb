"""Stages of the corpus pipeline over made-up documents."""

from __future__ import annotations

import pytest

import corpus_pipeline

TEXT = "the quick brown fox jumps over the lazy dog while seven small birds sing in the old tree near our house"


@pytest.mark.parametrize("label", [None, "en", "und"])
def test_only_texts_without_a_letter_lack_a_language(spark, label):
    texts = [TEXT, "x", "быстрая лиса", "漢字", None, "", "12 34 !?"]
    docs = spark.createDataFrame([(i, t, label) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3]


def test_unlabelled_documents_get_their_language(spark):
    known = [(1, "the house and the old tree", "en"), (2, "la casa y el perro grande", "es"), (3, "the old house", "fr")]
    docs = spark.createDataFrame([*known, (4, "the old tree and the house", None), (5, "el perro y la casa", None), (6, "1 2", None)], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert kept == {1: "en", 2: "es", 3: "fr", 4: "en", 5: "es"}


def test_each_text_is_labelled_once(spark):
    docs = spark.createDataFrame([(1, "the old house", "en"), (2, "la casa", "es")], "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_one_row_of_each_class_of_near_duplicates_stays(spark):
    other = "rivers and mountains in the weather of late spring"
    rows = [(7, TEXT), (3, TEXT.upper()), (3, TEXT), (3, other), (5, other), (5, other), (4, ""), (2, ""), (2, ""), (None, TEXT), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted((str(r.doc_id), r.text.lower()) for r in kept.collect())
    assert found == [("2", ""), ("3", other), ("3", TEXT), ("None", "alone")]
