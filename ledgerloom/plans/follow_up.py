"""Jobs that follow up on a year of postings: lines posted late, and lines posted twice.

Neither changes what was posted.  They give the postings, or the amounts, to add to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.money import sum_or_zero
from ledgerloom.operators.corrections import doubled_lines, ledger_differences, next_sheets_with_unit
from ledgerloom.operators.feeds import LEASE, PASS_ON
from ledgerloom.operators.joins import bounded_broadcast, row_bound
from ledgerloom.operators.quality import LEASE_CONTENT
from ledgerloom.plans.context import POSTING_INPUTS, PostingContext
from ledgerloom.plans.history import failed_feeds
from ledgerloom.rules import DEFAULT_RULES, PostingRules
from ledgerloom.session import cut_lineage, source_state_path
from ledgerloom.sinks.tables import store, write_postings
from ledgerloom.sources.batches import numbered_batches

# What makes two lines of a feed equal, whatever their workbook and sheet row.
CONTENT = {LEASE: LEASE_CONTENT, PASS_ON: [c for c in LEASE_CONTENT if c != "period"]}


def held_lines(posted: PostingContext, feed: str) -> DataFrame:
    """Lines dropped for want of a unit, with the first later workbook (``next_batch``) whose
    cost-centre sheet gives their cost centre one, null if none does."""
    held = cut_lineage(posted.checked_lines(feed, POSTING_INPUTS[feed]).where("reason = 'no_unit'").drop("unit", "reason"))
    found = cut_lineage(next_sheets_with_unit(held, posted.cc_map))
    names = found.select(F.struct("batch_id", "cost_center").alias("_place"), "next_batch")
    names = bounded_broadcast(names, row_bound(found), posted.rules)
    return held.withColumn("_place", F.struct("batch_id", "cost_center")).join(names, "_place").drop("_place")


def catch_up_postings(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Post lines that were dropped because their cost centre had no unit, in the first later workbook
    whose cost-centre sheet gives it one, with that workbook's month and sheet.

    Lines of workbooks and feeds that failed the code check aren't held but wait for their codes, so every
    held line's code is mapped.  Lines that no workbook gives a unit yet are stored as ``held_lines``.
    """
    out = source_state_path(spark, "catch_up_postings", tables_dir, output_dir)
    ctx = PostingContext.every(spark, tables_dir, rules)
    posted = ctx.without_batches(failed_feeds(ctx))
    moved, waiting = {}, None
    for feed in (LEASE, PASS_ON):
        placed = held_lines(posted, feed)
        moved[feed] = placed.where("next_batch is not null").withColumn("batch_id", F.col("next_batch")).drop("next_batch")
        left = placed.where("next_batch is null").select(
            F.lit(feed).alias("feed"), "batch_id", "row_no", "invoice_no", "cost_center", "amount", "vat"
        )
        waiting = left if waiting is None else waiting.unionByName(left)
    store(waiting, f"{out}/held_lines")
    return write_postings(ctx.of_lines(moved).both_postings(), f"{out}/postings", ("batch_id", "feed"), cluster=False)


def late_line_register(spark: SparkSession, tables_dir: str, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Cost centres whose lines still wait for a unit, per feed: their lines and kroner, the first workbook
    that held one back, and how many workbooks have come since.  The list to chase missing units by."""
    ctx = PostingContext.every(spark, tables_dir, rules)
    posted = ctx.without_batches(failed_feeds(ctx))
    sheets = [ctx.tables.lease_lines, ctx.tables.pass_on_lines, ctx.tables.cost_center_source]
    positions = numbered_batches(reduce(DataFrame.unionByName, [sheet.select("batch_id") for sheet in sheets]))
    waiting = [
        held_lines(posted, feed).where("next_batch is null").select(F.lit(feed).alias("feed"), "batch_id", "cost_center", "amount")
        for feed in (LEASE, PASS_ON)
    ]
    return waiting[0].unionByName(waiting[1]).join(positions, "batch_id").groupBy("feed", "cost_center").agg(
        F.count("*").alias("lines"),
        sum_or_zero("amount").alias("amount"),
        F.min("batch_id").alias("first_batch"),
        (F.lit(positions.count()) - F.min("batch_pos")).cast("long").alias("workbooks_since"),
    )


def double_posting_corrections(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """What to add to the year's postings, per invoice and account, so that lines sent again in a later
    workbook count once.  Only invoices that hold such lines are posted again, with and without them."""
    out = source_state_path(spark, "double_posting_corrections", tables_dir, output_dir)
    ctx = PostingContext.every(spark, tables_dir, rules)
    posted = ctx.without_batches(failed_feeds(ctx))
    batches = ctx.tables.lease_lines.select("batch_id").unionByName(ctx.tables.pass_on_lines.select("batch_id"))
    positions, lines = numbered_batches(batches), {}
    for feed in (LEASE, PASS_ON):
        columns = list(dict.fromkeys(POSTING_INPUTS[feed] + CONTENT[feed]))
        reached = posted.checked_lines(feed, columns).where("reason is null").drop("unit", "reason")
        lines[feed] = doubled_lines(reached, CONTENT[feed], positions, rules)
    as_posted = ctx.of_lines(lines).both_postings()
    once = ctx.of_lines({feed: rows.where("not doubled") for feed, rows in lines.items()}).both_postings()
    store(ledger_differences(as_posted, once, rules), f"{out}/corrections")
    return spark.read.parquet(f"{out}/corrections")
