"""Replacing workbooks that were posted already: only changed invoices are reversed and posted again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import ledger
from ledgerloom.operators.joins import bounded_broadcast, row_bound
from ledgerloom.operators.replacements import REVERSAL, replacement_entries
from ledgerloom.plans.context import PostingContext
from ledgerloom.plans.history import postings_of_every_batch
from ledgerloom.rules import DEFAULT_RULES, PostingRules
from ledgerloom.sinks.tables import store_and_read, write_postings
from ledgerloom.sinks.versions import VersionedTables


def store_reports(sums: DataFrame, reports: VersionedTables, rules: PostingRules = DEFAULT_RULES) -> None:
    """Store the year's reports, made from ``posting_sums``, and those sums as the next version."""
    reports.publish(
        {
            "sums": sums,
            "monthly_account_ledger": lambda stored: ledger.monthly_account_ledger(stored["sums"], rules),
            "unit_costs_by_month": lambda stored: ledger.unit_costs_by_month(stored["sums"], rules),
            "year_to_date_unit_costs": lambda stored: ledger.year_to_date_unit_costs(stored["sums"], rules),
        }
    )


def repost_replaced_workbooks(posted: DataFrame, ctx: PostingContext, reports: VersionedTables, out: str) -> DataFrame:
    """Entries to add to ``posted``, the stored postings of the workbooks that those of ``ctx`` replace.

    The stored ``reports`` are brought up to date with these entries alone.  A feed whose replacement has an
    unmapped code is listed in ``<out>/failed_batches``, and what was posted for it stands.
    """
    failed = store_and_read(ctx.missing_codes(), f"{out}/failed_batches").select("batch_id", "feed").distinct()
    standing = bounded_broadcast(failed, row_bound(failed), ctx.rules)
    # As columns these take less room than as a checkpoint's rows, and steps read only those they need.
    replaced = store_and_read(postings_of_every_batch(ctx, failed), f"{out}/replacements")
    entries = replacement_entries(posted.join(standing, ["batch_id", "feed"], "left_anti"), replaced, ctx.rules)
    entries = write_postings(entries, f"{out}/entries", ("batch_id", "feed"), cluster=False)
    changes = entries.withColumn("lines", F.when(F.col("entry") == REVERSAL, -1).otherwise(1).cast("long"))
    sums = reports.read("sums")
    store_reports(ledger.posting_sums(sums.unionByName(changes.select(*sums.columns)), ctx.rules), reports, ctx.rules)
    return entries
