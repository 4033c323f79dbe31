"""A year of postings: every batch posted on its own terms, in one Spark job.

Each batch is posted exactly as the monthly run would post it as the latest batch: its own
lines, its own cost-centre sheet as map and the posting date named by the batch.  A feed of a
batch with any unmapped code posts nothing, without stopping the other batches or feeds.
Because ``batch_id`` is a key of every step, the twelve monthly runs share one scan, one
aggregation and one window pass instead of running one after another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import batch_month
from ledgerloom.functions.money import net_from_vat
from ledgerloom.operators import ledger
from ledgerloom.operators.feeds import LEASE, PASS_ON
from ledgerloom.operators.joins import bounded_broadcast
from ledgerloom.operators.lookups import cost_center_map
from ledgerloom.operators.reports import rounding_alerts
from ledgerloom.operators.totals import account_groups, traced_lines
from ledgerloom.plans.context import POSTING_INPUTS, REJECT_INPUTS, PostingContext
from ledgerloom.rules import DEFAULT_RULES, PostingRules
from ledgerloom.session import cut_lineage, source_state_path
from ledgerloom.sinks.tables import store, store_and_read, write_postings


def failed_feeds(ctx: PostingContext) -> DataFrame:
    """The batches and feeds that may not be posted because a code has no mapping, stored."""
    return cut_lineage(ctx.missing_codes().select("batch_id", "feed").distinct())


def postings_of_every_batch(
    ctx: PostingContext,
    failed: DataFrame | None = None,
    feeds: tuple[str, ...] = (LEASE, PASS_ON),
    by_vehicle: bool = False,
) -> DataFrame:
    """Postings of every batch of ``feeds`` except the (batch, feed) pairs in ``failed``, a stored
    table.  Their lines are left out before anything is summed."""
    ctx = ctx.without_batches(failed_feeds(ctx) if failed is None else failed)
    return reduce(DataFrame.unionByName, [ctx.postings(feed, by_vehicle and feed == PASS_ON) for feed in feeds])


def history_postings(spark: SparkSession, tables_dir: str, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """The year of postings without storing anything (for reports computed on the fly)."""
    return postings_of_every_batch(PostingContext.every(spark, tables_dir, rules))


def posting_history(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Post every batch of both feeds and store the postings split by batch and feed.

    The failed batches and feeds are stored first with their missing codes
    (``<out>/failed_batches``); the postings follow (``<out>/postings``).
    """
    out = source_state_path(spark, "posting_history", tables_dir, output_dir)
    ctx = PostingContext.every(spark, tables_dir, rules)
    missing = store_and_read(ctx.missing_codes(), f"{out}/failed_batches")
    failed = missing.select("batch_id", "feed").distinct()
    postings = postings_of_every_batch(ctx, failed)
    return write_postings(postings, f"{out}/postings", ("batch_id", "feed"), cluster=False)


def posting_history_by_vehicle(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Post every batch's pass-on lines split by vehicle, for fleet costs per registration number.

    Stores the failed batches with their missing codes, the rejected lines of the posted batches
    (those without a vehicle included) and the postings by batch.
    """
    out = source_state_path(spark, "posting_history_by_vehicle", tables_dir, output_dir)
    ctx = PostingContext.every(spark, tables_dir, rules)
    missing = store_and_read(ctx.missing_codes().where(F.col("feed") == PASS_ON), f"{out}/failed_batches")
    failed = missing.select("batch_id", "feed").distinct()
    rejected = ctx.without_batches(failed).rejected(by_vehicle=True)
    store(rejected.where(F.col("feed") == PASS_ON), f"{out}/rejected_lines")
    postings = postings_of_every_batch(ctx, failed, (PASS_ON,), by_vehicle=True)
    return write_postings(postings, f"{out}/postings", ("batch_id", "feed"), cluster=False)


def alert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounding alerts of every posted workbook of the year."""
    return rounding_alerts(history_postings(spark, tables_dir))


def monthly_account_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.monthly_account_ledger(history_postings(spark, tables_dir))


def unit_costs_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.unit_costs_by_month(history_postings(spark, tables_dir))


def unit_cost_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.unit_cost_changes(history_postings(spark, tables_dir))


def year_to_date_unit_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.year_to_date_unit_costs(history_postings(spark, tables_dir))


def customer_segment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.customer_segment_totals(history_postings(spark, tables_dir))


def posting_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and feed, landed lines tied to rejected lines and postings."""
    ctx = PostingContext.every(spark, tables_dir)
    lines = [
        ctx.checked_lines(feed, REJECT_INPUTS).select("batch_id", F.lit(feed).alias("feed"), "amount", "reason")
        for feed in (LEASE, PASS_ON)
    ]
    return ledger.posting_control_totals(lines[0].unionByName(lines[1]), postings_of_every_batch(ctx))


def _costs(groups: DataFrame, rules: PostingRules, *columns: str) -> DataFrame:
    """Account groups as ``month``, ``unit``, ``net`` and further columns.  A posting line is one group, so
    reports on units need neither line numbers nor balancing lines."""
    net = net_from_vat("amount", "vat", "vat_code", rules).alias("net")
    return groups.select(batch_month("batch_id").alias("month"), "unit", *columns, net)


def recognized_unit_costs(spark: SparkSession, tables_dir: str, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """The cost that belongs to each month once prepaid charges are moved to the month they are for."""
    ctx = PostingContext.every(spark, tables_dir, rules)
    ctx = ctx.without_batches(failed_feeds(ctx))
    pass_on = ctx.groups(PASS_ON).withColumn("prepaid", F.lit(False))
    groups = [_costs(rows, rules, "account", "prepaid") for rows in (ctx.groups(LEASE), pass_on)]
    return ledger.recognized_unit_costs(groups[0].unionByName(groups[1]), rules)


def restated_unit_costs(spark: SparkSession, tables_dir: str, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """The year's cost per unit and month as posted and on the newest cost-centre sheet.  Either is summed
    on its own, so that no task holds the groups of both."""
    ctx = PostingContext.every(spark, tables_dir, rules)
    ctx = ctx.without_batches(failed_feeds(ctx))
    source = ctx.tables.cost_center_source
    newest = cost_center_map(source.where(F.col("batch_id") == source.agg(F.max("batch_id")).first()[0]))
    newest = bounded_broadcast(newest.select(F.col("cost_center").alias("_center"), "unit"), ctx.map_bound, rules)
    costs = []
    for feed in (LEASE, PASS_ON):
        moved = ctx.lines(feed, POSTING_INPUTS[feed]).join(newest, F.col("cost_center").eqNullSafe(F.col("_center")), "left")
        for restated, lines in ((False, ctx.lines_with_units(feed, POSTING_INPUTS[feed])), (True, moved.drop("_center"))):
            groups = account_groups(ctx.spec(feed), lines, ctx.accounts(feed), ctx.date_col, ctx.accounts_bound(feed), rules)
            costs.append(_costs(groups.withColumn("restated", F.lit(restated)), rules, "restated"))
    return ledger.restated_unit_costs(reduce(DataFrame.unionByName, costs), rules)


def posting_audit_trail(spark: SparkSession, tables_dir: str, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Every posting line of the year, balancing lines left out, with the workbook rows it sums."""
    ctx = PostingContext.every(spark, tables_dir, rules)
    ctx = ctx.without_batches(failed_feeds(ctx))
    traced = [
        traced_lines(
            ctx.spec(feed),
            ctx.lines_with_units(feed, POSTING_INPUTS[feed]),
            ctx.numbered(feed),
            ctx.accounts(feed),
            ctx.date_col,
            ctx.accounts_bound(feed),
            rules,
        )
        for feed in (LEASE, PASS_ON)
    ]
    return traced[0].unionByName(traced[1])
