"""Hard negatives against a comparison of all pairs, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import hard_negatives as module
from ledgerloom.llm.hard_negatives import hard_negatives, score_bounds

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def _expected(rows, asked, positives=5, negatives=10):
    kept = {(i, label, tuple(int(np.floor(256 * float(np.float32(x)))) for x in v)) for i, v, label in rows}
    out = []
    for anchor, label, weights in kept:
        if anchor not in asked:
            continue
        scored = sorted((-int(np.dot(weights, w)), i, other == label) for i, other, w in kept if i != anchor)
        for score, positive, _ in [s for s in scored if s[2]][:positives]:
            fit = [s for s in scored if not s[2] and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
            out += [(anchor, positive, rank, i, -score, -other) for rank, (other, i, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equal_to_a_comparison_of_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(module, "BLOCK_ROWS", 50)
    monkeypatch.setattr(module, "RUN_ROWS", 16)
    monkeypatch.setattr(module, "VISITORS", 20)
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 8))
    vectors = centres[random.integers(6, size=600)] + random.normal(scale=spread, size=(600, 8))
    vectors[:200] = vectors[0]  # a third of all vectors are equal
    rows = [(i, [float(x) for x in v], int(random.integers(4))) for i, v in enumerate(vectors)]
    found = hard_negatives(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == _expected(rows, set(range(0, 600, 20)))


def test_odd_rows_take_no_part_and_repeats_count_once(spark):
    rows = [
        (0, [1.0, 0.0], 1),
        (1, [1.0, 0.5], 1),
        (1, [1.0, 0.5], 1),
        (2, [0.5, 0.0], 2),
        (3, [0.5, 0.1], 2),
        (4, [-1.0, 0.0], 1),
    ]
    odd = [(5, None, 1), (6, [1.0, 0.0], None), (7, [float("inf"), 0.0], 2), (8, [None, 1.0], 2), (None, [0.5, 0.0], 2)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], SCHEMA)
    found = hard_negatives(table, F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == _expected(rows, {0})
    assert hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_bounds_hold_for_every_row():
    random = np.random.default_rng(1)
    rows, others, references = random.normal(size=(50, 5)), random.normal(size=(80, 5)), np.eye(5)[:3]

    def angles(v):
        return np.arccos(v @ references.T / np.linalg.norm(v, axis=1, keepdims=True))

    runs = [slice(k, k + 8) for k in range(0, 80, 8)]
    far, lengths = angles(others), np.linalg.norm(others, axis=1)
    ranges = [np.stack([f(v[run], axis=0) for run in runs]) for v, f in ((far, np.min), (far, np.max), (lengths, np.min), (lengths, np.max))]
    low, high = score_bounds(angles(rows), np.linalg.norm(rows, axis=1), *ranges)
    scores = rows @ others.T
    for k, run in enumerate(runs):
        assert (scores[:, run] >= low[:, k : k + 1]).all() and (scores[:, run] <= high[:, k : k + 1]).all()
