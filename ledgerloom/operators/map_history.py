"""A dated history of each cost centre's unit (slowly changing dimension, type 2).

Each workbook's map is one snapshot.  For a cost centre, consecutive listed workbooks with the
same unit (null equal to null) form one row from ``valid_from`` to ``valid_to``; a workbook that
does not list the cost centre closes the row.  ``current`` marks rows that reach the newest
workbook.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sources.batches import numbered_batches


def cost_center_map_history(maps: DataFrame) -> DataFrame:
    """History rows rebuilt from per-batch maps (``batch_id, cost_center, unit``).

    The run detection window is partitioned by cost centre and holds one row per workbook that
    lists it, so it stays small however many lines the workbooks carry.  Workbooks are numbered in
    a table of their own, one row each.
    """
    x = maps.join(numbered_batches(maps), "batch_id")
    w = Window.partitionBy("cost_center").orderBy("batch_pos")
    prev_pos = F.lag("batch_pos").over(w)
    prev_unit = F.lag("unit").over(w)
    starts = prev_pos.isNull() | (prev_pos != F.col("batch_pos") - 1) | ~F.col("unit").eqNullSafe(prev_unit)
    runs = x.withColumn("_start", starts.cast("int")).withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    hist = runs.groupBy("cost_center", "_run").agg(
        F.min("batch_id").alias("valid_from"),
        F.max("batch_id").alias("valid_to"),
        F.first("unit").alias("unit"),
    )
    newest = maps.agg(F.max("batch_id")).first()[0]
    return hist.select(
        "cost_center", "valid_from", "valid_to", "unit", (F.col("valid_to") == F.lit(newest)).alias("current")
    )


def merge_map_into_history(
    history: DataFrame,
    batch_map: DataFrame,
    batch_id: str,
    previous_batch: str | None,
    next_batch: str | None = None,
    newest_batch: str | None = None,
) -> DataFrame:
    """Merge one workbook's map into a stored history, wherever its name sorts.

    ``previous_batch`` and ``next_batch`` are its neighbours among the workbooks merged before, and
    ``newest_batch`` the last of them all if that isn't this one.  Rows that reach across the workbook
    are cut there, one part to either side; then it joins the parts with its own unit.  So it doesn't
    matter in which order workbooks are merged, and merging one again changes nothing.
    """
    here, before, after = F.lit(batch_id), F.lit(previous_batch).cast("string"), F.lit(next_batch).cast("string")
    rows = history.select("cost_center", "valid_from", "valid_to", "unit")
    starts, ends = F.col("valid_from") < here, F.col("valid_to") > here
    touched = F.coalesce((starts & (F.col("valid_to") >= before)) | (ends & (F.col("valid_from") <= after)), F.lit(False))
    touched = touched | ((F.col("valid_from") == here) & (F.col("valid_to") == here))

    def part(which: str) -> Column:
        return F.max(F.when(F.col("side") == which, F.struct("valid_from", "valid_to", "unit"))).alias(which)

    left = rows.where(touched & starts).withColumns({"valid_to": before, "side": F.lit("left")})
    right = rows.where(touched & ends).withColumns({"valid_from": after, "side": F.lit("right")})
    own = batch_map.select("cost_center", here.alias("valid_from"), here.alias("valid_to"), "unit", F.lit("own").alias("side"))
    parts = left.unionByName(right).unionByName(own).groupBy("cost_center").agg(part("left"), part("own"), part("right"))

    def joins(side: str) -> Column:
        same = F.col(f"{side}.unit").eqNullSafe(F.col("own.unit"))
        return F.col("own").isNotNull() & F.col(side).isNotNull() & same

    joined = F.struct(
        F.when(joins("left"), F.col("left.valid_from")).otherwise(here).alias("valid_from"),
        F.when(joins("right"), F.col("right.valid_to")).otherwise(here).alias("valid_to"),
        F.col("own.unit").alias("unit"),
    )
    found = F.array(
        F.when(F.col("own").isNotNull(), joined), *[F.when(~joins(side), F.col(side)) for side in ("left", "right")]
    )
    merged = parts.select("cost_center", F.inline(F.filter(found, lambda row: row.isNotNull())))
    whole = rows.where(~touched).unionByName(merged)
    return whole.withColumn("current", F.col("valid_to") == F.lit(newest_batch or batch_id))


def merge_actions(merged: DataFrame, stored: DataFrame, batch_id: str) -> DataFrame:
    """``merged`` with what merging ``batch_id`` did to each row of the ``stored`` history: ``opened``,
    ``extended`` to it, ``closed`` (no longer current) or ``kept``."""
    old = stored.select(
        F.struct("cost_center", "valid_from").alias("_row"), F.col("valid_to").alias("_to"), F.col("current").alias("_current")
    )
    found = merged.withColumn("_row", F.struct("cost_center", "valid_from")).join(old, "_row", "left")
    here = F.lit(batch_id)
    action = (
        F.when((F.col("valid_from") == here) & F.col("_to").isNull(), "opened")
        .when((F.col("valid_to") == here) & (F.col("_to") != here), "extended")
        .when(F.col("_current") & ~F.col("current"), "closed")
        .otherwise("kept")
    )
    return found.select(*merged.columns, action.alias("action"))
