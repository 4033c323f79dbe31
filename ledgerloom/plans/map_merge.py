"""Keeping the history of cost centres up to date, one workbook at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.lookups import cost_center_map
from ledgerloom.operators.map_history import cost_center_map_history, merge_actions, merge_map_into_history
from ledgerloom.sinks.versions import VersionedTables
from ledgerloom.sources.batches import select_batch

COLUMNS = ["cost_center", "valid_from", "valid_to", "unit", "current"]


class HistoryMismatchError(RuntimeError):
    """A merged history differs from the one built anew from the same workbooks."""


def store_map_history(source: DataFrame, versions: VersionedTables) -> None:
    """Build the history of all workbooks of a cost-centre sheet table and make it the current version."""
    history = cost_center_map_history(cost_center_map(source)).select(*COLUMNS)
    versions.publish({"history": history, "batches": source.select("batch_id").distinct()})


def merge_workbook(source: DataFrame, batch_id: str, versions: VersionedTables) -> DataFrame:
    """Merge a workbook's sheet into the stored history and return it with the ``action`` on each row.

    The merged history is compared with one built anew from the workbooks merged so far; only if they
    agree does it become the current version.
    """
    known = versions.read("batches")
    before, after, newest = known.agg(
        F.max(F.when(F.col("batch_id") < batch_id, F.col("batch_id"))),
        F.min(F.when(F.col("batch_id") > batch_id, F.col("batch_id"))),
        F.max("batch_id"),
    ).first()
    stored = versions.read("history")
    sheet = cost_center_map(select_batch(source, batch_id))
    merged = merge_map_into_history(stored, sheet, batch_id, before, after, newest if after else None)
    batches = known.unionByName(select_batch(source, batch_id).select("batch_id")).distinct()
    rebuilt = cost_center_map_history(cost_center_map(source.join(F.broadcast(batches), "batch_id", "left_semi")))
    sides = merged.select(*COLUMNS, F.lit(1).alias("side")).unionByName(rebuilt.select(*COLUMNS, F.lit(-1).alias("side")))
    if sides.groupBy(*COLUMNS).agg(F.sum("side").alias("more")).where("more <> 0").limit(1).count():
        raise HistoryMismatchError(f"merging {batch_id} gives another history than building it anew")
    versions.publish({"history": merge_actions(merged.select(*COLUMNS), stored, batch_id), "batches": batches}, batch_id)
    return versions.read("history")
