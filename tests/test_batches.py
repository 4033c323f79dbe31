"""Choosing the batch: last name in code-point order, lock files ignored, none is an error."""

import datetime as dt

import pytest

from ledgerloom.schemas import DATA_FILES
from ledgerloom.sources.batches import NoBatchError, latest_batch, latest_batch_name


def _listing(spark, rows):
    return spark.createDataFrame(
        [(name, dt.datetime(2024, 1, day), 10, ["Grunnlag_nols"]) for name, day in rows], DATA_FILES
    )


def test_name_order_wins_over_time_and_extension(spark):
    listing = _listing(spark, [("2023-06.xlsm", 28), ("2023-07.xlsm", 1), ("~$2023-07.xlsm", 30), ("2023-07.xlsx", 2)])
    assert latest_batch_name(listing) == "2023-07.xlsx"
    assert [r["file_name"] for r in latest_batch(listing).collect()] == ["2023-07.xlsx"]


def test_only_lock_files_is_an_error(spark):
    with pytest.raises(NoBatchError):
        latest_batch_name(_listing(spark, [("~$2023-07.xlsm", 1)]))
    with pytest.raises(NoBatchError):
        latest_batch_name(_listing(spark, []))
