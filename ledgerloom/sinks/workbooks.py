"""One posting workbook per invoice, built and written by executors.

Each invoice's posting lines form one group (a sheet, so at most one million rows by the file
format); the group is turned into workbook bytes inside a task with Arrow batches, and the files
are written by the tasks themselves, never through the driver.

The files lie in one folder per feed below ``files``.  Like every stored table, Spark's overwrite replaces
that folder whole, so after a run it holds the files of that run alone.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerloom.session import ship_package
from ledgerloom.schemas import SHEET_HEADERS
from ledgerloom.sources.xlsx import write_workbook

EXPORTED = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("invoice_no", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("rows", T.IntegerType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def _cell(v):
    if v is None or (isinstance(v, float) and v != v):
        return None
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, Decimal, str)):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


# Rows a worksheet can hold in the xlsx format, header row included.
SHEET_ROW_LIMIT = 1_048_576


def _build(group: pd.DataFrame) -> pd.DataFrame:
    if len(group) + 1 > SHEET_ROW_LIMIT:
        raise ValueError(
            f"invoice {group['invoice_no'].iloc[0]} has {len(group)} posting lines, more than one "
            "worksheet holds; export it from the postings table instead"
        )
    group = group.sort_values("line_no", kind="stable")
    rows = [(1, list(SHEET_HEADERS))]
    values = group[SHEET_HEADERS].astype(object).itertuples(index=False, name=None)
    for i, vals in enumerate(values, start=2):
        rows.append((i, [_cell(v) for v in vals]))
    feed = group["feed"].iloc[0]
    invoice = int(group["invoice_no"].iloc[0])
    content = write_workbook([("Sheet1", rows)])
    return pd.DataFrame(
        [{"feed": feed, "invoice_no": invoice, "file_name": f"{invoice}.xlsx", "rows": len(group), "content": content}]
    )


def export_workbooks(sheets: DataFrame) -> DataFrame:
    """``(feed, invoice_no, file_name, rows, content)``: one workbook per invoice of a posting
    sheet DataFrame (``feed, invoice_no, line_no`` + the 37 headers)."""

    ship_package(sheets.sparkSession)
    return sheets.groupBy("feed", "invoice_no").applyInPandas(_build, EXPORTED)


def _local(path: str) -> str:
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        raise ValueError(f"workbook files need a mounted shared folder, got {path!r}")
    return path


def write_workbook_files(exported: DataFrame, folder: str) -> DataFrame:
    """Store the workbooks (``<folder>/workbooks``) and write their files
    (``<folder>/files/<feed>/<file_name>``) from the executors in place of the previous run's.
    Returns the stored workbooks."""
    from ledgerloom.sinks.tables import store_and_read

    root = folder.rstrip("/")
    stored = store_and_read(exported, f"{root}/workbooks")
    exported.limit(0).select("file_name").write.mode("overwrite").parquet(f"{root}/files")
    base = _local(f"{root}/files")

    def write_partition(rows):
        for r in rows:
            d = os.path.join(base, r["feed"])
            os.makedirs(d, exist_ok=True)
            target = os.path.join(d, r["file_name"])
            tmp = target + ".part"
            with open(tmp, "wb") as f:
                f.write(r["content"])
            os.replace(tmp, target)

    stored.foreachPartition(write_partition)
    return stored
