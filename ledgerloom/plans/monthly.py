"""Monthly jobs over the latest batch: maps, lookups, totals, checks and postings.

Each job reads a folder of landed tables, chooses the latest batch from the folder listing
(``data_files``) and posts it with the posting date named by the batch (the 15th of its month)
unless one is given.  Jobs that must leave tables behind (the cost-centre map, postings, alerts,
rejected lines) write below the shared output folder (see ``ledgerloom.session``) and return what
they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.checks import require_mapped
from ledgerloom.operators.feeds import LEASE, PASS_ON
from ledgerloom.operators.lookups import (
    attach_lease_accounts,
    attach_pass_on_accounts,
    cost_center_map as build_cost_center_map,
    normalized_lease_accounts as normalize_lease_accounts,
)
from ledgerloom.operators.reports import (
    balancing_lines as select_balancing_lines,
    invoice_heads as heads_of,
    invoice_reconciliation as reconcile,
    rounding_alerts as alerts_of,
)
from ledgerloom.operators.strict import require_no_problems
from ledgerloom.operators.totals import (
    lease_account_totals as lease_account_sums,
    lease_charge_totals as lease_charge_sums,
    pass_on_account_totals as pass_on_account_sums,
    pass_on_charge_totals as pass_on_charge_sums,
)
from ledgerloom.plans.context import PostingContext
from ledgerloom.rules import DEFAULT_RULES, PostingRules
from ledgerloom.schemas import POSTING_COLUMNS
from ledgerloom.session import source_state_path
from ledgerloom.sinks.tables import store, store_and_read, write_postings
from ledgerloom.sources.batches import latest_batch as latest_listing_row
from ledgerloom.sources.tables import read_table

Date = dt.date | str | None


# -- batch and map ----------------------------------------------------------------------------
def latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing row of the workbook to post (greatest name, lock files ignored)."""
    listing = read_table(spark, tables_dir, "data_files")
    from ledgerloom.sources.batches import latest_batch_name

    latest_batch_name(listing)  # fails clearly when no workbook qualifies
    return latest_listing_row(listing).select("file_name", "modified_at")


def cost_center_map(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the latest batch's cost-centre to unit map (first sheet row wins) and store it,
    replacing the stored map of the previous run."""
    out = source_state_path(spark, "cost_center_map", tables_dir, output_dir)
    ctx = PostingContext.latest(spark, tables_dir)
    return store_and_read(build_cost_center_map(ctx.tables.cost_center_source), f"{out}/map")


# -- lookups ----------------------------------------------------------------------------------
def lease_lines_with_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PostingContext.latest(spark, tables_dir).lines_with_units(LEASE)


def pass_on_lines_with_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PostingContext.latest(spark, tables_dir).lines_with_units(PASS_ON)


def lease_lines_with_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = PostingContext.latest(spark, tables_dir)
    return attach_lease_accounts(
        ctx.lines_with_units(LEASE), ctx.accounts(LEASE), ctx.accounts_bound(LEASE), ctx.rules
    )


def pass_on_lines_with_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = PostingContext.latest(spark, tables_dir)
    return attach_pass_on_accounts(
        ctx.lines_with_units(PASS_ON), ctx.accounts(PASS_ON), ctx.accounts_bound(PASS_ON), ctx.rules
    )


def normalized_lease_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_lease_accounts(read_table(spark, tables_dir, "lease_accounts"))


# -- totals -----------------------------------------------------------------------------------
def lease_charge_totals(spark: SparkSession, tables_dir: str, posting_date: Date = None) -> DataFrame:
    ctx = PostingContext.latest(spark, tables_dir, posting_date)
    return lease_charge_sums(ctx.lines_with_units(LEASE), ctx.date_col).drop("batch_id")


def lease_account_totals(spark: SparkSession, tables_dir: str, posting_date: Date = None) -> DataFrame:
    ctx = PostingContext.latest(spark, tables_dir, posting_date)
    charge = lease_charge_sums(ctx.lines_with_units(LEASE), ctx.date_col)
    return lease_account_sums(charge, ctx.accounts(LEASE), ctx.accounts_bound(LEASE), ctx.rules).drop("batch_id")


def pass_on_charge_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = PostingContext.latest(spark, tables_dir)
    return pass_on_charge_sums(ctx.lines_with_units(PASS_ON)).drop("batch_id")


def pass_on_vehicle_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = PostingContext.latest(spark, tables_dir)
    totals = pass_on_charge_sums(ctx.lines_with_units(PASS_ON), by_vehicle=True)
    return totals.select(
        "unit", "customer_no", "charge_code", "vehicle", "vat_code", "invoice_no", "amount", "vat"
    )


def pass_on_account_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = PostingContext.latest(spark, tables_dir)
    charge = pass_on_charge_sums(ctx.lines_with_units(PASS_ON))
    return pass_on_account_sums(
        charge, ctx.accounts(PASS_ON), False, ctx.accounts_bound(PASS_ON), ctx.rules
    ).drop("batch_id")


# -- checks -----------------------------------------------------------------------------------
def mapping_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every latest-batch code without a mapping row, per feed (all lines, dropped ones too)."""
    return PostingContext.latest(spark, tables_dir).missing_codes().drop("batch_id")


def rejected_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Latest-batch lines that reach no posting line, with the reason; stored as a table."""
    out = source_state_path(spark, "rejected_lines", tables_dir, output_dir)
    return store_and_read(PostingContext.latest(spark, tables_dir).rejected(), f"{out}/rejected")


# -- postings ---------------------------------------------------------------------------------
def _post_feeds(
    spark: SparkSession,
    tables_dir: str,
    job: str,
    feeds: list[str],
    by_vehicle: bool,
    posting_date: Date,
    output_dir: str | None,
    rules: PostingRules,
    strict: bool = False,
) -> DataFrame:
    """Check the feeds' codes before any write (a missing code stops the run, naming every
    missing code), then store the cost-centre map, the postings by feed and invoice, the
    rounding alerts and the rejected lines.  Returns the stored postings."""
    out = source_state_path(spark, job, tables_dir, output_dir)
    ctx = PostingContext.latest(spark, tables_dir, posting_date, rules)
    require_mapped(ctx.missing_codes().where(F.col("feed").isin(feeds)).drop("batch_id"))
    if strict:
        require_no_problems(ctx.strict_problems(by_vehicle).where(F.col("feed").isin(feeds)))
    # The sheet's row count, taken with the mapping counts, stays a valid bound of the map.
    ctx.stored_map = store_and_read(build_cost_center_map(ctx.tables.cost_center_source), f"{out}/cost_center_map")
    postings = None
    for feed in feeds:
        p = ctx.postings(feed, by_vehicle and feed == PASS_ON).drop("batch_id")
        postings = p if postings is None else postings.unionByName(p)
    stored = write_postings(postings, f"{out}/postings")
    store(alerts_of(stored, rules=rules), f"{out}/rounding_alerts")
    rejected = ctx.rejected(by_vehicle).where(F.col("feed").isin(feeds))
    store(rejected, f"{out}/rejected_lines")
    return stored


def lease_postings(
    spark: SparkSession,
    tables_dir: str,
    posting_date: Date = None,
    output_dir: str | None = None,
    rules: PostingRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Balanced postings of the latest batch's lease lines: one line per account group and one
    rounding-difference line per invoice."""
    return _post_feeds(spark, tables_dir, "lease_postings", [LEASE], False, posting_date, output_dir, rules, strict)


def pass_on_postings(
    spark: SparkSession,
    tables_dir: str,
    posting_date: Date = None,
    output_dir: str | None = None,
    rules: PostingRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Balanced postings of the latest batch's pass-on lines."""
    return _post_feeds(spark, tables_dir, "pass_on_postings", [PASS_ON], False, posting_date, output_dir, rules, strict)


def pass_on_postings_by_vehicle(
    spark: SparkSession,
    tables_dir: str,
    posting_date: Date = None,
    output_dir: str | None = None,
    rules: PostingRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Pass-on postings split by vehicle: every posting line carries its registration number."""
    return _post_feeds(
        spark, tables_dir, "pass_on_postings_by_vehicle", [PASS_ON], True, posting_date, output_dir, rules, strict
    )


def posting_run(
    spark: SparkSession,
    tables_dir: str,
    posting_date: Date = None,
    output_dir: str | None = None,
    rules: PostingRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """The monthly run: check both feeds, store the map, then post both feeds of the latest batch
    and store postings, rounding alerts and rejected lines.  Fails, writing no postings, when any
    code of either feed is unmapped.  With ``strict`` it also fails when lines would be dropped,
    multiplied by a repeated mapping key, or filed under one of several customers."""
    return _post_feeds(spark, tables_dir, "posting_run", [LEASE, PASS_ON], False, posting_date, output_dir, rules, strict)


def postings_write(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The run's postings written split by feed and invoice and read back with their types."""
    out = source_state_path(spark, "postings_write", tables_dir, output_dir)
    ctx = PostingContext.latest(spark, tables_dir)
    missing = ctx.missing_codes()
    require_mapped(missing)
    return write_postings(ctx.both_postings().drop("batch_id"), f"{out}/postings").select(*POSTING_COLUMNS)


# -- per-invoice reports ------------------------------------------------------------------------
def _both(ctx: PostingContext) -> DataFrame:
    return ctx.both_postings().drop("batch_id")


def invoice_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = PostingContext.latest(spark, tables_dir)
    groups = [ctx.groups(feed).select(F.lit(feed).alias("feed"), "invoice_no", "amount") for feed in (LEASE, PASS_ON)]
    return reconcile(_both(ctx), groups[0].unionByName(groups[1]))


def invoice_heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = PostingContext.latest(spark, tables_dir)
    lease = heads_of(ctx.numbered(LEASE).withColumn("feed", F.lit(LEASE)))
    pass_on = heads_of(ctx.numbered(PASS_ON).withColumn("feed", F.lit(PASS_ON)))
    return lease.unionByName(pass_on).drop("batch_id")


def balancing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select_balancing_lines(_both(PostingContext.latest(spark, tables_dir)))


def rounding_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts_of(_both(PostingContext.latest(spark, tables_dir)))
