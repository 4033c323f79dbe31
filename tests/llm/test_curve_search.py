"""Approximate neighbours against a comparison of all pairs, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import curve_search
from ledgerloom.llm.curve_search import hilbert_keys, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, rank int"


def _exact(rows, asked, k):
    """``{query: [(distance, id)]}`` by comparing every query with every other vector."""
    return {
        q: sorted((float(np.sqrt(((np.array(v, dtype=np.float32).astype(float) - np.array(w, dtype=np.float32)) ** 2).sum())), i) for i, w in rows if i != q)[:k]
        for q, v in rows
        if q in asked
    }


def test_a_curve_visits_every_cell_and_moves_by_one():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("crowded", [False, True])
def test_most_neighbours_are_found_in_many_small_blocks(spark, monkeypatch, crowded):
    monkeypatch.setattr(curve_search, "BLOCK_ROWS", 64)
    monkeypatch.setattr(curve_search, "PART_ROWS", 50)
    random = np.random.default_rng(3)
    vectors = random.normal(size=(1500, 12))
    if crowded:  # a third of all vectors are near copies of one
        vectors[:500] = vectors[0] + random.normal(scale=0.01, size=(500, 12))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(*row, 0) for row in rows], SCHEMA)
    found = nearest_vectors(table, F.col("vec_id") % 10 == 0).collect()
    truth = _exact(rows, set(range(0, 1500, 10)), 10)
    hits = sum(r["vec_id"] in {i for _, i in truth[r["query_id"]]} for r in found)
    assert hits >= 0.9 * 1500
    assert len(found) == 1500 and all(r["query_id"] != r["vec_id"] for r in found)


def test_odd_vectors_ties_and_repeats(spark):
    nan = float("nan")
    rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (4, [0.0, 1.0]),
        (10, [3.0, 4.0]),
        (5, None),
        (6, [0.0, 0.0]),
        (7, [nan, 1.0]),
        (8, [None, 1.0]),
        (20, None),
        (None, [1.0, 0.0]),
    ]
    table = spark.createDataFrame([(*row, 1) for row in rows], SCHEMA)
    found = [tuple(r) for r in nearest_vectors(table, F.col("vec_id") % 10 == 0, k=3).orderBy("query_id", "rank").collect()]
    assert found == [
        (0, 1, 2, 0.0),
        (0, 2, 3, 0.0),
        (0, 3, 4, pytest.approx(2**0.5)),
        (10, 1, 4, pytest.approx(18**0.5)),
        (10, 2, 0, pytest.approx(20**0.5)),
        (10, 3, 2, pytest.approx(20**0.5)),
    ]


def test_an_empty_table_gives_no_neighbours(spark):
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
