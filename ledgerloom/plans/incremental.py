"""Posting workbooks as they arrive, resumable after a stop.

State lives in one folder: ``postings`` (split by batch and feed), ``failed_batches`` (the
missing codes of feeds that could not be posted) and ``posted`` (the record of batches and feeds
posted).  A run posts only what the record lacks, replaces those output folders whole (dynamic
partition overwrite) and records them only after their postings are stored.  A run stopped at any
point therefore leaves either nothing or a complete folder for a feed that is not yet recorded, and
the next run rewrites that folder whole: no gaps, no doubles, no half-written batch.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.feeds import LEASE, PASS_ON
from ledgerloom.operators.joins import bounded_broadcast, row_bound
from ledgerloom.plans.context import PostingContext
from ledgerloom.plans.history import postings_of_every_batch
from ledgerloom.rules import DEFAULT_RULES, PostingRules
from ledgerloom.schemas import POSTINGS
from ledgerloom.session import cut_lineage, source_state_path
from ledgerloom.sinks.tables import read_or_empty
from ledgerloom.sources.tables import LandedTables, row_counts

RECORD = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("posted_at", T.TimestampType()),
    ]
)
FAILED = T.StructType(
    [T.StructField("batch_id", T.StringType()), T.StructField("feed", T.StringType()), T.StructField("code", T.StringType())]
)
HISTORY = T.StructType([T.StructField("batch_id", T.StringType())] + POSTINGS.fields)


def state_folder(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> str:
    """State folder of one source: each source folder keeps its own record."""
    return source_state_path(spark, "incremental_posting", tables_dir, output_dir)


def _arrived(tables: LandedTables, with_sizes: bool) -> DataFrame:
    """Batches and feeds that have lines, and how many distinct rows posting them reads."""

    def rows(table: DataFrame, name: str) -> DataFrame:
        if not with_sizes:
            return table.select("batch_id").distinct().withColumn(name, F.lit(0).cast("long"))
        return row_counts(table).withColumnRenamed("rows", name)

    sheets = rows(tables.cost_center_source, "sheet_rows")
    feeds = [
        rows(lines, "line_rows").select("batch_id", F.lit(feed).alias("feed"), "line_rows")
        for feed, lines in ((LEASE, tables.lease_lines), (PASS_ON, tables.pass_on_lines))
    ]
    size = F.col("line_rows") + F.coalesce("sheet_rows", F.lit(0))
    return feeds[0].unionByName(feeds[1]).join(sheets, "batch_id", "left").select("batch_id", "feed", size.alias("rows"))


def post_new_batches(
    tables: LandedTables,
    state: str,
    rules: PostingRules = DEFAULT_RULES,
    post_grown: bool = False,
    arrived: DataFrame | None = None,
    missing: DataFrame | None = None,
) -> None:
    """Post the batches and feeds of ``tables`` that the record does not hold.

    A feed with missing codes is listed and stays open, so it is posted once the mapping is mended.
    With ``post_grown``, a posted feed whose batch has since gained rows is posted again, whole.
    A caller that has stored what arrived, or the missing codes of all ``tables``, can hand them in.
    """
    spark = tables.lease_lines.sparkSession
    record = read_or_empty(spark, f"{state}/posted", RECORD).select("batch_id", "feed", "rows").distinct()
    arrived = _arrived(tables, post_grown) if arrived is None else arrived
    new = cut_lineage(arrived.join(record, ["batch_id", "feed", "rows"], "left_anti"))
    bound = row_bound(new)
    pairs = bounded_broadcast(new.select("batch_id", "feed"), bound, rules)

    def chosen(rows: DataFrame, feed: str | None = None) -> DataFrame:
        names = pairs if feed is None else pairs.where(F.col("feed") == feed)
        return rows.join(bounded_broadcast(names.select("batch_id").distinct(), bound, rules), "batch_id", "left_semi")

    chosen_tables = replace(
        tables,
        lease_lines=chosen(tables.lease_lines, LEASE),
        pass_on_lines=chosen(tables.pass_on_lines, PASS_ON),
        cost_center_source=chosen(tables.cost_center_source),
    )
    ctx = PostingContext(chosen_tables, None, None, rules)
    # Feeds that failed before are still open, so this run's list is complete and replaces the old one.
    missing = ctx.missing_codes() if missing is None else missing.join(pairs, ["batch_id", "feed"], "left_semi")
    missing = cut_lineage(missing.select(*FAILED.fieldNames()))
    missing.write.mode("overwrite").parquet(f"{state}/failed_batches")
    if not bound:
        return
    failed = missing.select("batch_id", "feed").distinct()
    postings = postings_of_every_batch(ctx, failed).hint("rebalance", "batch_id", "feed")
    postings.sortWithinPartitions("batch_id", "feed", "invoice_no", "line_no").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id", "feed").parquet(f"{state}/postings")
    done = new.join(failed, ["batch_id", "feed"], "left_anti").withColumn("posted_at", F.current_timestamp())
    done.select(*RECORD.fieldNames()).coalesce(1).write.mode("append").parquet(f"{state}/posted")


def stored_postings(spark: SparkSession, state: str) -> DataFrame:
    """All postings but those of feeds that fail by now, as when late rows hold an unmapped code."""
    failed = read_or_empty(spark, f"{state}/failed_batches", FAILED).select("batch_id", "feed").distinct()
    postings = read_or_empty(spark, f"{state}/postings", HISTORY)
    return postings.join(bounded_broadcast(failed, row_bound(failed)), ["batch_id", "feed"], "left_anti")


def incremental_posting(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Post every batch not yet posted and return all stored postings (equal to the history)."""
    state = state_folder(spark, tables_dir, output_dir)
    post_new_batches(LandedTables.load(spark, tables_dir), state, rules)
    return stored_postings(spark, state)


def post_failed_workbooks(
    tables: LandedTables, completed: LandedTables, state: str, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Post the workbooks that the mappings of ``tables`` let fail, now that ``completed`` holds their codes.

    Both hold the same lines.  What could be posted before is posted first, unless the record has it, and
    stays untouched.  Each late workbook keeps its own month and cost-centre sheet.  Returns the late
    postings only; codes that are still missing are in ``failed_batches``.
    """
    missing = cut_lineage(PostingContext(tables, rules=rules).missing_codes())
    failed = missing.select("batch_id", "feed").distinct()
    arrived = cut_lineage(_arrived(tables, with_sizes=True))
    post_new_batches(tables, state, rules, post_grown=True, arrived=arrived, missing=missing)
    post_new_batches(completed, state, rules, post_grown=True, arrived=arrived)
    late = bounded_broadcast(failed, row_bound(failed), rules)
    return stored_postings(failed.sparkSession, state).join(late, ["batch_id", "feed"], "left_semi")
