"""Top matches against the reference SQL and a brute-force search."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import queries, vector_search
from ledgerloom.llm.vector_search_sql import TOP_MATCHES_SQL
from tests.compare import assert_matches_sql
from tests.conftest import data_root


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_equal_the_reference_sql(spark, duck, tables):
    path = os.path.join(data_root(), tables)
    duck.execute(f"CREATE OR REPLACE VIEW embeddings AS SELECT * FROM '{path}/embeddings.parquet'")
    assert_matches_sql(queries.similar_embeddings(spark, path), duck, TOP_MATCHES_SQL)


def test_ties_few_rows_and_unusable_vectors(spark):
    rows = [(0, [1.0, 0.0]), (3, [0.5, 9.0]), (1, [0.5, -9.0]), (2, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.top_matches(table, F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 256 * 128), (0, 2, 3, 256 * 128)]
    assert vector_search.top_matches(table.limit(0), F.lit(True)).count() == 0


def test_pruned_ranges_hold_no_better_match():
    rng = np.random.default_rng(2)
    weights = np.repeat(rng.integers(-200, 200, size=(10, 8)), 200, axis=0) + rng.integers(-20, 20, size=(2000, 8))
    names = rng.permutation(2000)
    places, found, scores = vector_search.RangeIndex(weights, names).top(weights[:50], names[:50], 5)
    for query in range(50):
        all_scores = sorted((-int(s), int(n)) for s, n in zip(weights @ weights[query], names) if n != names[query])
        mine = [(-int(s), int(n)) for p, n, s in zip(places, found, scores) if p == query]
        assert mine == all_scores[:5]
