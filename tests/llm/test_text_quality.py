"""The quality classifier on held-out documents and odd texts."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import quality, queries
from tests.conftest import data_root


def test_held_out_documents_are_told_apart(spark):
    path = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{path}/labels.parquet")
    judged = queries.document_quality(spark, path).where("held_out").join(labels, "doc_id")
    found = {(r.quality, r.predicted): r["count"] for r in judged.groupBy("quality", "predicted").count().collect()}
    assert found[(0, 0)] >= 0.95 * (found[(0, 0)] + found.get((0, 1), 0))
    assert found[(1, 1)] >= 0.99 * (found[(1, 1)] + found.get((1, 0), 0))


def test_odd_texts_have_scores(spark):
    # Made-up texts: the good ones are plain words, the bad ones shout.
    rows = [("plain words in a row", 1), ("LOUD!! WORDS!!", 0), (None, 1), ("", None)] * 20
    weights = quality.fit(spark.createDataFrame(rows, "text string, label int"))
    odd = spark.createDataFrame([(None,), ("",), ("word " * 300_000,), ("x" * 1_500_000,), ("LOUD!!",)], "text string")
    scores = [r[0] for r in odd.select(quality.score(F.col("text"), weights)).collect()]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] > scores[4]


def test_without_examples_every_score_is_one_half(spark):
    weights = quality.fit(spark.createDataFrame([], "text string, label int"))
    assert spark.range(1).select(quality.score(F.lit("some text"), weights)).first()[0] == pytest.approx(0.5)


def test_a_word_hashes_alike_at_any_place():
    hasher = quality.NgramHasher()
    assert hasher.slots("alpha")[0] == hasher.slots("beta, gamma alpha")[3]


def test_a_label_column_of_the_documents_is_not_the_label_learned(spark):
    docs = spark.createDataFrame([(1, "good text", "x"), (2, "bad", "y")], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    sample = quality.training_sample(docs, labels, "doc_id", "quality")
    assert {tuple(r) for r in sample.collect()} == {("good text", 1), ("bad", 0)}
