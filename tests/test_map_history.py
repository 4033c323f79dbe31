"""Cost-centre map history: merging workbook by workbook equals the full rebuild."""

import random

from pyspark.sql import functions as F

from ledgerloom.operators.lookups import cost_center_map
from ledgerloom.operators.map_history import cost_center_map_history, merge_map_into_history
from ledgerloom.plans import audits
from ledgerloom.schemas import COST_CENTER_SOURCE
from ledgerloom.sources.tables import read_table
from tests.compare import rows_of, same_rows


def _merge_all(spark, maps):
    batches = sorted(r[0] for r in maps.select("batch_id").distinct().collect())
    history = spark.createDataFrame([], "cost_center bigint, valid_from string, valid_to string, unit bigint, current boolean")
    previous = None
    for b in batches:
        snapshot = maps.where(F.col("batch_id") == b)
        history = merge_map_into_history(history, snapshot, b, previous)
        history = spark.createDataFrame(history.collect(), history.schema)
        previous = b
    return history


def test_merge_equals_rebuild_on_small_tables(spark, small_dir):
    maps = cost_center_map(read_table(spark, small_dir, "cost_center_source"))
    same_rows(rows_of(_merge_all(spark, maps)), rows_of(cost_center_map_history(maps)))


def test_gaps_changes_and_null_units(spark):
    # Made-up sheets: centre 1 changes unit, centre 2 skips a month, centre 3 has a null unit.
    rows = [
        ("2024-01", 1, 1, 10, "a"), ("2024-01", 2, 2, 20, "b"), ("2024-01", 3, 3, None, "c"),
        ("2024-02", 1, 1, 11, "a"), ("2024-02", 3, 3, None, "c"), ("2024-02", 4, None, 40, "n"),
        ("2024-03", 1, 1, 11, "a"), ("2024-03", 2, 2, 20, "b"), ("2024-03", 3, 3, 30, "c"), ("2024-03", 4, None, 40, "n"),
    ]
    maps = cost_center_map(spark.createDataFrame(rows, COST_CENTER_SOURCE))
    expected = [
        (1, "2024-01", "2024-01", 10, False),
        (1, "2024-02", "2024-03", 11, True),
        (2, "2024-01", "2024-01", 20, False),
        (2, "2024-03", "2024-03", 20, True),
        (3, "2024-01", "2024-02", None, False),
        (3, "2024-03", "2024-03", 30, True),
        (None, "2024-02", "2024-03", 40, True),
    ]
    same_rows(rows_of(cost_center_map_history(maps)), expected)
    same_rows(rows_of(_merge_all(spark, maps)), expected)


def test_stored_history_is_merged_month_by_month(spark, small_dir):
    import tempfile

    from ledgerloom.plans import audits

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = read_table(spark, small_dir, "cost_center_source")
    batches = sorted(r[0] for r in source.select("batch_id").distinct().collect())
    for name in ("lease_accounts", "pass_on_accounts", "lease_lines", "pass_on_lines", "data_files"):
        read_table(spark, small_dir, name).limit(0).write.parquet(f"{root}/in/{name}.parquet")
    source.where(F.col("batch_id") <= batches[5]).write.parquet(f"{root}/in/cost_center_source.parquet")
    audits.cost_center_map_history(spark, f"{root}/in", f"{root}/out").collect()
    source.where(F.col("batch_id") > batches[5]).write.mode("append").parquet(f"{root}/in/cost_center_source.parquet")
    merged = audits.cost_center_map_history(spark, f"{root}/in", f"{root}/out")
    same_rows(rows_of(merged), rows_of(cost_center_map_history(cost_center_map(source))))


def test_a_sheet_that_arrives_in_two_halves_counts_whole(spark, small_dir, tmp_path):
    source = read_table(spark, small_dir, "cost_center_source")
    for name in ("lease_accounts", "pass_on_accounts", "lease_lines", "pass_on_lines", "data_files"):
        read_table(spark, small_dir, name).limit(0).write.parquet(f"{tmp_path}/in/{name}.parquet")
    for half in (0, 1):
        source.where(F.col("row_no") % 2 == half).write.mode("append").parquet(f"{tmp_path}/in/cost_center_source.parquet")
        found = audits.cost_center_map_history(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        found.count()
    same_rows(rows_of(found), rows_of(cost_center_map_history(cost_center_map(source))))


def test_a_late_workbook_rebuilds_the_history(spark, small_dir):
    import tempfile

    from ledgerloom.plans import audits

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = read_table(spark, small_dir, "cost_center_source")
    for name in ("lease_accounts", "pass_on_accounts", "lease_lines", "pass_on_lines", "data_files"):
        read_table(spark, small_dir, name).limit(0).write.parquet(f"{root}/in/{name}.parquet")
    late = F.col("batch_id").startswith("2024-05")
    source.where(~late).write.parquet(f"{root}/in/cost_center_source.parquet")
    audits.cost_center_map_history(spark, f"{root}/in", f"{root}/out").collect()
    source.where(late).write.mode("append").parquet(f"{root}/in/cost_center_source.parquet")
    merged = audits.cost_center_map_history(spark, f"{root}/in", f"{root}/out")
    same_rows(rows_of(merged), rows_of(cost_center_map_history(cost_center_map(source))))
