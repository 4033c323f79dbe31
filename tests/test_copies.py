"""Finding the few copies among a year's lines, without comparing all of them."""

from collections import Counter

from pyspark.sql import functions as F

from ledgerloom.operators.checks import mapping_check
from ledgerloom.operators.feeds import LEASE
from ledgerloom.plans.context import POSTING_INPUTS, PostingContext
from ledgerloom.plans.history import restated_unit_costs
from ledgerloom.sources.tables import distinct_lines, repeated_runs, row_counts

SCHEMA = "batch_id string, row_no long, amount int"


def _lines(spark):
    rows = [("a", n, n % 7) for n in range(-70, 300)] + [("b", n, 1) for n in range(200)]
    return spark.createDataFrame(rows + [("a", 70, 0)] * 3 + [("b", 5, 1), ("b", None, 2), ("b", None, 2), (None, 3, 3), (None, 3, 3)], SCHEMA)


def test_only_runs_with_copies_are_compared(spark):
    lines = _lines(spark)
    runs = repeated_runs(lines).cache()
    assert runs.count() == 4
    found = distinct_lines(lines, ["amount"], runs).collect()
    assert Counter(found) == Counter(lines.distinct().collect())


def test_rows_are_counted_once(spark):
    assert {r["batch_id"]: r["rows"] for r in row_counts(_lines(spark)).collect()} == {"a": 370, "b": 200, None: 1}


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_lines_of_a_year_are_not_all_compared(spark, sf_dir):
    plan = _plan(PostingContext.every(spark, sf_dir).lines(LEASE, POSTING_INPUTS[LEASE]))
    assert "Union" in plan and "LeftAnti" in plan


def test_codes_are_looked_up_once_per_batch(spark, sf_dir):
    tables = PostingContext.every(spark, sf_dir).tables
    missing = mapping_check(tables.lease_lines, tables.pass_on_lines, F.broadcast(tables.lease_accounts), F.broadcast(tables.pass_on_accounts), 30, 30)
    # The codes are made distinct below the join, that is, before they are looked up.
    plan = _plan(missing)
    assert "LeftAnti" not in plan and plan.count("Aggregate [batch_id") >= 3


def test_restated_costs_never_double_the_lines(spark, sf_dir):
    assert "Generate inline" not in _plan(restated_unit_costs(spark, sf_dir))
