"""Posting sheets and per-invoice posting workbooks of the monthly run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.checks import require_mapped
from ledgerloom.operators.layout import posting_sheet
from ledgerloom.plans.context import PostingContext
from ledgerloom.session import source_state_path
from ledgerloom.sinks.workbooks import export_workbooks, write_workbook_files


def posting_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest batch's postings of both feeds laid out as the 37-column posting sheet."""
    ctx = PostingContext.latest(spark, tables_dir)
    require_mapped(ctx.missing_codes())
    return posting_sheet(ctx.both_postings().drop("batch_id"))


def workbook_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One posting workbook per invoice, written as files in a folder per feed that replace
    those of the previous run."""
    out = source_state_path(spark, "workbook_export", tables_dir, output_dir)
    exported = export_workbooks(posting_sheets(spark, tables_dir))
    return write_workbook_files(exported, out)
