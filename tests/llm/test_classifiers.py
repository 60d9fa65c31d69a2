"""Held-out accuracy of the language and quality models, and texts without content."""

import os

import pytest

from tests.llm.texts import ODD, documents, saved
from tidemark.llm import language, quality


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_languages_of_held_out_texts(spark, base):
    found = language.document_languages(spark, base).filter("held_out").join(spark.read.parquet(f"{base}/documents.parquet"), "doc_id")
    rows = found.filter("lang is not null and lang_pred != 'und'").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)


def test_quality_of_held_out_texts(spark, base):
    found = quality.document_quality(spark, base).filter("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    rows = found.filter("quality is not null").collect()
    assert len(rows) > 50 and sum(r.quality == r.predicted for r in rows) > 0.85 * len(rows)


def test_odd_texts_and_few_labels(spark, tmp_path):
    docs = documents(spark, ODD)
    labels = spark.createDataFrame([(3, 1, None), (4, 0, 0), (5, None, 1)], "doc_id long, quality int, toxic int")
    folder = saved(spark, tmp_path / "in", documents=docs, labels=labels)
    rows = sorted(quality.document_quality(spark, folder).collect())
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    kept = quality.accepted(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(r.predicted for r in rows)
    assert {r.lang_pred for r in language.document_languages(spark, folder).collect()} == {"und"}


def test_empty_tables(spark, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    folder = saved(spark, tmp_path / "in", documents=documents(spark, []), labels=labels)
    assert quality.document_quality(spark, folder).collect() == []
    assert language.document_languages(spark, folder).collect() == []


def test_only_letters_tell_a_language():
    model = language.train(["one two", "un deux"], ["en", "fr"])
    assert {language.identify(text, model)[0] for text in ("²", "½ Ⅷ", "12 _ 🙂", "", None)} == {"und"}
    assert language.identify("ª", model)[0] != "und"


@pytest.mark.parametrize("n", [1, 2, 4, 5, 9])
def test_codewords_differ(n):
    codes = language.codewords(n)
    assert len({tuple(c) for c in codes.tolist()}) == n
