"""Streaming jobs: final results equal the batch definitions, and restarts change nothing."""

import tempfile

from ledgerloom.plans import incremental
from ledgerloom.plans.history_sql import POSTING_HISTORY_SQL
from ledgerloom.streaming import postings as streaming
from ledgerloom.streaming.streaming_sql import STREAMING_UNMAPPED_CODES_SQL
from tests.compare import assert_matches_sql
from tests.conftest import duck_for


def test_unmapped_code_watch_matches_sql_and_restarts(spark, sf_dir, duck):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = streaming.streaming_unmapped_codes(spark, sf_dir, out)
    assert_matches_sql(first, duck, STREAMING_UNMAPPED_CODES_SQL)
    again = streaming.streaming_unmapped_codes(spark, sf_dir, out)
    assert_matches_sql(again, duck, STREAMING_UNMAPPED_CODES_SQL)


def test_streamed_postings_equal_history(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    con = duck_for(small_dir)
    assert_matches_sql(streaming.streaming_postings(spark, small_dir, out), con, POSTING_HISTORY_SQL)
    # A restart finds nothing new and returns the same rows.
    assert_matches_sql(streaming.streaming_postings(spark, small_dir, out), con, POSTING_HISTORY_SQL)


def test_incremental_posting_matches_history_sql(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    con = duck_for(small_dir)
    assert_matches_sql(incremental.incremental_posting(spark, small_dir, out), con, POSTING_HISTORY_SQL)


def test_batches_are_posted_once_complete_across_arrivals(spark, small_dir):
    from pyspark.sql import functions as F

    from ledgerloom.sources.tables import read_table

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out = f"{root}/landing", f"{root}/out"
    for name in ("lease_accounts", "pass_on_accounts"):
        read_table(spark, small_dir, name).write.parquet(f"{landing}/{name}.parquet")
    batches = sorted(r[0] for r in read_table(spark, small_dir, "lease_lines").select("batch_id").distinct().collect())

    def arrive(chosen):
        for name in ("lease_lines", "pass_on_lines", "cost_center_source"):
            df = read_table(spark, small_dir, name).where(F.col("batch_id").isin(chosen))
            df.write.mode("append").parquet(f"{landing}/{name}.parquet")

    arrive(batches[:3])
    first = streaming.streaming_postings(spark, landing, out, drained=False)
    # The third workbook may still be arriving: only the two before it are posted.
    early = ", ".join(f"'{b}'" for b in batches[:2])
    assert_matches_sql(first, duck_for(small_dir), f"SELECT * FROM ({POSTING_HISTORY_SQL}) WHERE batch_id IN ({early})")
    arrive(batches[3:])
    final = streaming.streaming_postings(spark, landing, out, drained=True)
    assert_matches_sql(final, duck_for(small_dir), POSTING_HISTORY_SQL)


def test_rows_that_arrive_late_are_posted_and_watched(spark, small_dir):
    from pyspark.sql import functions as F

    from ledgerloom.sources.tables import read_table

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out = f"{root}/landing", f"{root}/out"
    for name in ("lease_accounts", "pass_on_accounts"):
        read_table(spark, small_dir, name).write.parquet(f"{landing}/{name}.parquet")
    # The later half of the year comes first, and half of every workbook's rows come at the end.
    for part in (F.col("batch_id") >= "2024-07", F.col("batch_id") < "2024-07"):
        for half in (0, 1):
            for name in ("lease_lines", "pass_on_lines", "cost_center_source"):
                rows = read_table(spark, small_dir, name).where(part & (F.col("row_no") % 2 == half))
                rows.write.mode("append").parquet(f"{landing}/{name}.parquet")
            if half == 0:
                streaming.streaming_postings(spark, landing, out)
                streaming.streaming_unmapped_codes(spark, landing, out)
    con = duck_for(small_dir)
    assert_matches_sql(streaming.streaming_postings(spark, landing, out), con, POSTING_HISTORY_SQL)
    assert_matches_sql(streaming.streaming_unmapped_codes(spark, landing, out), con, STREAMING_UNMAPPED_CODES_SQL)
