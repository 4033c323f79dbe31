"""Versions of monthly runs, late postings, replaced workbooks and the audit trail: their laws on made-up months."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from ledgerloom.plans import history
from ledgerloom.plans.context import PostingContext
from ledgerloom.plans.history import postings_of_every_batch
from ledgerloom.plans.incremental import post_failed_workbooks, stored_postings
from tests.compare import rows_of, same_rows
from tests.fixtures import LEASE, LEASE_MAP, PASS_ON, tables

# A made-up line whose code no mapping row has.
UNKNOWN = (10, "AA1", 1009, "Vask", "20240101-20240131", "80.00", "20.00", "100.00", 2, 11111)


def _months(spark, **lease_by_batch):
    parts = [tables(spark, lease=lease, batch=f"2024-{name[1:]}.xlsm") for name, lease in lease_by_batch.items()]
    union = {
        name: getattr(parts[0], name) for name in ("lease_lines", "pass_on_lines", "cost_center_source")
    }
    for part in parts[1:]:
        union = {name: rows.unionByName(getattr(part, name)) for name, rows in union.items()}
    return replace(parts[0], **union)


def test_a_failed_workbook_is_posted_once_its_code_is_mapped(spark, tmp_path):
    state, given = str(tmp_path / "state"), _months(spark, m01=LEASE, m02=LEASE + [UNKNOWN])
    added = [("Vask", "770000", "Vask", "1100", "Transport", "Vask", "Nei")]
    completed = replace(given, lease_accounts=tables(spark, lease_map=LEASE_MAP + added).lease_accounts)
    expected = rows_of(postings_of_every_batch(PostingContext(completed)).where("batch_id like '2024-02%' and feed = 'lease'"))
    for _ in range(2):
        same_rows(rows_of(post_failed_workbooks(given, completed, state)), expected)
    same_rows(rows_of(stored_postings(spark, state)), rows_of(postings_of_every_batch(PostingContext(completed))))


def test_without_the_code_a_failed_workbook_stays_listed(spark, tmp_path):
    given = _months(spark, m02=[UNKNOWN])
    assert rows_of(post_failed_workbooks(given, given, str(tmp_path))) == []
    assert rows_of(spark.read.parquet(str(tmp_path / "failed_batches"))) == [("2024-02.xlsm", "lease", "Vask")]


def test_the_audit_trail_adds_up_to_the_postings(spark, small_dir):
    trail = history.posting_audit_trail(spark, small_dir)
    postings = history.history_postings(spark, small_dir)
    line = ["batch_id", "feed", "invoice_no", "line_no"]
    taxes = trail.groupBy(*line).agg(F.sum("vat").alias("vat"))
    joined = postings.where("not is_balancing").join(taxes, line, "full")
    assert joined.where("tax is distinct from vat").count() == 0
    invoice = line[:3]
    amounts = trail.groupBy(*invoice).agg(F.sum("amount").alias("amount"), F.sum("difference").alias("difference"), F.count("*").alias("n"))
    sums = postings.groupBy(*invoice).agg(F.sum("net").alias("net"), F.sum(F.when(F.col("is_balancing"), F.col("net"))).alias("rounding"))
    off = amounts.join(sums, invoice, "full").where("coalesce(abs(amount - net) > 0.000001 * n or abs(difference - rounding) > 0.000001 * n, true)")
    assert off.count() == 0


def test_repeated_mapping_rows_count_as_copies(spark):
    ctx = PostingContext(tables(spark, lease=[LEASE[1]], lease_map=[LEASE_MAP[1]] * 2, pass_on=PASS_ON))
    from ledgerloom.operators.totals import traced_lines
    from ledgerloom.plans.context import POSTING_INPUTS

    lines = ctx.lines_with_units("lease", POSTING_INPUTS["lease"])
    found = traced_lines(ctx.spec("lease"), lines, ctx.numbered("lease"), ctx.accounts("lease"), ctx.date_col).first()
    assert (found["copies"], str(found["amount"]), str(found["vat"])) == (2, "200.04", "50.02")
