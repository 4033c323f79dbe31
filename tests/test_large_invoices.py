"""Invoices too large for one task get the line numbers, heads and totals that one task would give them."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.large_invoices import numbered_across_tasks
from ledgerloom.operators.postings import numbered_groups
from ledgerloom.plans.context import PostingContext
from ledgerloom.rules import DEFAULT_RULES
from tests import fixtures
from tests.compare import rows_of, same_rows


@pytest.mark.parametrize("feed, by_vehicle", [("lease", False), ("pass_on", False), ("pass_on", True)])
def test_a_year_posts_alike_with_a_low_limit(spark, small_dir, feed, by_vehicle):
    usual = PostingContext.every(spark, small_dir).postings(feed, by_vehicle)
    spread = PostingContext.every(spark, small_dir, replace(DEFAULT_RULES, max_invoice_rows=20)).postings(feed, by_vehicle)
    assert spread.dtypes == usual.dtypes
    same_rows(rows_of(spread), rows_of(usual))


def test_one_invoice_is_numbered_by_several_tasks(spark):
    # One made-up invoice of 600 cost centres, each a unit of its own, beside a small invoice.
    lease = [(n, "A", 7, "Leie", None, "10.00", "2.50", "12.50", 2, 5) for n in range(600)]
    lease.append((3, "B", 8, "Leie", None, "10.00", "2.00", "12.00", 2, 99389))
    centres = [(n + 2, n, 9000 - n) for n in range(600)]
    ctx = PostingContext(fixtures.tables(spark, lease, centers=centres), fixtures.BATCH, rules=DEFAULT_RULES)
    groups, spec = ctx.groups("lease"), ctx.spec("lease")
    spread = numbered_across_tasks(groups, spec, invoices=2, tasks=6)
    usual = numbered_groups(groups, spec)
    same_rows(rows_of(spread), rows_of(usual.select(*spread.columns)))
    sizes = spread.where("invoice_no = 7").groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 3 and max(r["count"] for r in sizes) < 300


def test_no_lines_give_no_numbers(spark):
    ctx = PostingContext(fixtures.tables(spark, []), fixtures.BATCH)
    assert numbered_across_tasks(ctx.groups("lease"), ctx.spec("lease"), invoices=0).count() == 0
