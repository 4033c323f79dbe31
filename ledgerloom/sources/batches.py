"""Choosing the batch (workbook) to post.

The batch to post is the last file name in name order, ignoring Office lock files (``~$...``).
Modification time, size and extension play no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import bounded_broadcast, row_bound
from ledgerloom.session import cut_lineage

LOCK_PREFIX = "~$"


class NoBatchError(LookupError):
    """The folder listing holds no workbook that can be posted."""


def _candidates(data_files: DataFrame, name_col: str) -> DataFrame:
    return data_files.where(~F.col(name_col).startswith(LOCK_PREFIX))


def latest_batch(data_files: DataFrame, name_col: str = "file_name") -> DataFrame:
    """The listing row of the latest batch: greatest name in code-point (binary) order."""
    candidates = _candidates(data_files, name_col)
    return candidates.orderBy(F.col(name_col).desc()).limit(1)


def latest_batch_name(data_files: DataFrame, name_col: str = "file_name") -> str:
    """Name of the latest batch; fails when no name qualifies.

    Only one scalar travels to the driver; it then becomes a literal filter that Spark pushes
    into the scans of the line tables (and prunes partitions when they are split by batch).
    """
    row = _candidates(data_files, name_col).agg(F.max(name_col).alias("name")).first()
    if row is None or row["name"] is None:
        raise NoBatchError("no workbook to post: the listing holds only lock files or nothing")
    return row["name"]


def select_batch(df: DataFrame, batch_id: str, batch_col: str = "batch_id") -> DataFrame:
    return df.where(F.col(batch_col) == F.lit(batch_id))


def numbered_batches(rows: DataFrame) -> DataFrame:
    """``batch_id`` and its place ``batch_pos`` in name order: one row per workbook, stored and, while
    their number is within bounds, broadcast to joins."""
    names = cut_lineage(rows.select("batch_id").distinct())
    places = names.withColumn("batch_pos", F.row_number().over(Window.orderBy("batch_id")))
    return bounded_broadcast(places, row_bound(names))
