"""The 37-column posting sheet that the ledger import reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.schemas import SHEET_HEADERS

# Sheet column (1-based position) filled from each postings column; every other column is blank.
FILLED = {
    2: "segment",
    3: "account",
    4: "unit",
    6: "process",
    9: "comment",
    10: "vehicle",
    12: "net",
    13: "tax",
    14: "gross",
    15: "tax_code",
    17: "accrual_start",
    18: "accrual_periods",
    28: "net",
    29: "gross",
}


def posting_sheet(postings: DataFrame) -> DataFrame:
    """Postings widened to the 37 sheet headers in order, keyed by feed, invoice and line.

    The vehicle column is filled only when the postings carry vehicles."""
    cols = [F.col("feed"), F.col("invoice_no"), F.col("line_no")]
    for pos, header in enumerate(SHEET_HEADERS, start=1):
        source = FILLED.get(pos)
        if source is not None and source in postings.columns:
            cols.append(F.col(source).alias(header))
        else:
            cols.append(F.lit(None).cast("string").alias(header))
    return postings.select(*cols)
