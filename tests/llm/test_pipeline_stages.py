"""Each pipeline stage on a small made-up table with nulls, repeated rows and clashing column names."""

import os

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label int, epoch string, print string, copy_id long"
GOOD = "the committee published a clear report about water quality in the northern region last spring and explained every figure"
OTHER = "several engineers measured how much heat the old bridge gains on summer days before they chose another kind of steel"
BAD = "click here buy now cheap cheap win win free free click click"


def _row(doc_id, text, lang="en", source="source_01"):
    return (doc_id, text, lang, source, len(text or ""), 7, "kept", "x", 1)


ROWS = [
    _row(1, GOOD),
    _row(1, GOOD),  # the whole row again
    _row(2, GOOD),  # a copy under another id
    _row(2, OTHER),  # another text under the copy's id
    _row(3, GOOD + " write to jane.roe@example.org"),  # a made-up address
    _row(4, None),
    _row(5, ""),
    _row(None, OTHER + " and then painted it green while nobody from the town council was there to watch them", None, None),
    _row(6, " ".join(f"word{k}" for k in range(30_000))),
]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _labels(spark, folder):
    rows = [(k, k % 2, 0) for k in range(100, 160)]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return [_row(k, (GOOD if quality else BAD) + f" {k}") for k, quality, _ in rows]


def test_near_copies_go_by_row_and_not_by_id(spark, docs):
    kept = pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=repr)
    assert found.count((1, GOOD)) == 1 and (2, GOOD) not in found
    assert (2, OTHER) in found
    assert [doc_id for doc_id, text in found if not text] == [4]
    assert {doc_id for doc_id, _ in found} >= {None, 6}


def test_rejected_texts_go_and_columns_stay(spark, docs, tmp_path):
    labelled = spark.createDataFrame(_labels(spark, tmp_path), SCHEMA)
    kept = pipeline.keep_good_texts(spark, docs.unionByName(labelled), str(tmp_path))
    assert kept.columns == docs.columns
    texts = [r["text"] for r in kept.collect()]
    assert not any((t or "").startswith("click") for t in texts)
    assert texts.count(GOOD) == 3


def test_personal_data_is_replaced_in_place(spark, docs):
    rows = pipeline.remove_personal_data(spark, docs, "").collect()
    assert len(rows) == len(ROWS)
    found = [(r["doc_id"], r["text"], r["n_chars"]) for r in rows]
    assert not any("jane.roe" in (text or "") for _, text, _ in found)
    assert (4, None, None) in found and (5, "", 0) in found and found.count((1, GOOD, len(GOOD))) == 2


def test_mixing_keeps_clashing_columns(spark, docs):
    mixed = pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {r["epoch"] for r in mixed.collect()} <= {"kept"}


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_every_text_is_encoded(spark, docs):
    rows = pipeline.encode(spark, docs, "").collect()
    assert len(rows) == len(ROWS)
    assert {r["doc_id"]: r["n_tokens"] for r in rows if r["doc_id"] in (4, 5)}[5] == 0


def test_stages_take_empty_tables(spark, docs, tmp_path):
    _labels(spark, tmp_path)
    stages = [(name, stage) for name, stage in pipeline.STAGES if name != "encoded" or os.environ.get("TOKENIZER_DIR")]
    for name, stage in stages:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
