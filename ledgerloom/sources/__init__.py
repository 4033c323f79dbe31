"""Readers: landed tables, the batch listing, mapping sheets and workbook archives."""

from ledgerloom.sources.batches import latest_batch, latest_batch_name, select_batch
from ledgerloom.sources.tables import LandedTables, distinct_lines, read_table

__all__ = [
    "LandedTables",
    "distinct_lines",
    "latest_batch",
    "latest_batch_name",
    "read_table",
    "select_batch",
]
