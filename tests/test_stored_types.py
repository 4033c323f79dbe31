"""Stored postings read back with their declared types; text keeps leading zeros."""

import tempfile

from ledgerloom.plans import monthly
from ledgerloom.schemas import POSTINGS


def test_postings_write_keeps_types_and_leading_zeros(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = monthly.postings_write(spark, small_dir, output_dir=out)
    assert [(f.name, f.dataType) for f in first.schema.fields] == [(f.name, f.dataType) for f in POSTINGS.fields]
    processes = {r[0] for r in first.select("process").distinct().collect()}
    assert "0000" in processes and all(len(p) == 4 for p in processes)
    rows = first.count()
    # A second run replaces the first whole.
    again = monthly.postings_write(spark, small_dir, output_dir=out)
    assert again.count() == rows
