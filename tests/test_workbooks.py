"""Workbook codec and per-invoice export: exact round trips."""

import io
import os
import tempfile
import zipfile

from ledgerloom.plans import exports
from ledgerloom.plans.monthly_sql import POSTING_SHEETS_SQL
from ledgerloom.sinks.workbooks import EXPORTED, write_workbook_files
from tests.compare import assert_matches_sql
from tests.conftest import duck_for


def test_posting_sheets_match_sql(spark, small_dir):
    assert_matches_sql(exports.posting_sheets(spark, small_dir), duck_for(small_dir), POSTING_SHEETS_SQL)


def test_a_second_export_leaves_only_its_own_files(spark, tmp_path):
    def exported(*invoices):
        rows = [("lease", n, f"{n}.xlsx", 1, b"x") for n in invoices]
        write_workbook_files(spark.createDataFrame(rows, EXPORTED), str(tmp_path))
        return sorted(os.listdir(tmp_path / "files" / "lease"))

    assert exported(1, 2) == ["1.xlsx", "2.xlsx"]
    assert exported(2, 3) == ["2.xlsx", "3.xlsx"]
