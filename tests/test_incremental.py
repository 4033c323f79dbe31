"""Incremental posting: resumable, no gaps or doubles, equal to the year of postings."""

import tempfile
from dataclasses import replace

from pyspark.sql import functions as F

from ledgerloom.plans import history, incremental
from ledgerloom.sources.tables import LandedTables
from tests.compare import rows_of, same_rows


def _only(tables: LandedTables, batches) -> LandedTables:
    def keep(df):
        return df.where(F.col("batch_id").isin(batches))

    return LandedTables(
        keep(tables.lease_lines),
        keep(tables.pass_on_lines),
        keep(tables.cost_center_source),
        tables.lease_accounts,
        tables.pass_on_accounts,
        tables.data_files,
    )


def test_batches_arriving_one_by_one_equal_history(spark, small_dir):
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    tables = LandedTables.load(spark, small_dir)
    batches = sorted(r[0] for r in tables.lease_lines.select("batch_id").distinct().collect())
    incremental.post_new_batches(_only(tables, batches[:3]), state)
    posted = rows_of(spark.read.parquet(f"{state}/posted"))
    assert {r[0] for r in posted} == set(batches[:3])
    # A batch that arrives again changes nothing.
    incremental.post_new_batches(_only(tables, batches[:3]), state)
    same_rows(rows_of(spark.read.parquet(f"{state}/posted")), posted)
    incremental.post_new_batches(tables, state)
    expected = history.history_postings(spark, small_dir)
    same_rows(rows_of(incremental.stored_postings(spark, state)), rows_of(expected))


def test_stop_before_recording_resumes_without_doubles(spark, small_dir):
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    tables = LandedTables.load(spark, small_dir)
    incremental.post_new_batches(tables, state)
    # Simulate a run that wrote postings but stopped before recording: drop the record.
    record = spark.read.parquet(f"{state}/posted")
    keep = record.where(F.col("batch_id") < "2024-06").collect()
    spark.createDataFrame(keep, record.schema).write.mode("overwrite").parquet(f"{state}/posted_kept")
    spark.read.parquet(f"{state}/posted_kept").write.mode("overwrite").parquet(f"{state}/posted_tmp")
    spark.read.parquet(f"{state}/posted_tmp").write.mode("overwrite").parquet(f"{state}/posted")
    incremental.post_new_batches(tables, state)
    expected = history.history_postings(spark, small_dir)
    same_rows(rows_of(incremental.stored_postings(spark, state)), rows_of(expected))


def test_a_failed_feed_is_posted_once_its_mapping_is_mended(spark, small_dir):
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    whole = LandedTables.load(spark, small_dir)
    lacking = replace(whole, lease_accounts=whole.lease_accounts.limit(1))
    incremental.post_new_batches(lacking, state)
    assert incremental.stored_postings(spark, state).where("feed = 'lease'").count() == 0
    assert spark.read.parquet(f"{state}/failed_batches").where("feed = 'lease'").count() > 0
    incremental.post_new_batches(whole, state)
    same_rows(rows_of(incremental.stored_postings(spark, state)), rows_of(history.history_postings(spark, small_dir)))


def test_a_run_stopped_after_listing_failures_leaves_nothing_behind(spark, small_dir):
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    whole = LandedTables.load(spark, small_dir)
    # The stopped run had found every code missing and stored that list, but nothing else.
    names = whole.lease_lines.select("batch_id").distinct()
    names.selectExpr("batch_id", "'lease' feed", "'x' code").write.parquet(f"{state}/failed_batches")
    incremental.post_new_batches(whole, state)
    same_rows(rows_of(incremental.stored_postings(spark, state)), rows_of(history.history_postings(spark, small_dir)))
