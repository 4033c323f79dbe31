"""Join helpers that broadcast a dimension only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.rules import DEFAULT_RULES, PostingRules


def bounded_broadcast(df: DataFrame, row_bound: int | None, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Mark ``df`` for broadcast when ``row_bound`` (a proven upper bound of its rows) is within
    ``rules.max_broadcast_rows``; otherwise leave it to a shuffled join, where adaptive execution
    still splits skewed keys and can switch to a broadcast from measured sizes."""
    if row_bound is not None and row_bound <= rules.max_broadcast_rows:
        return F.broadcast(df)
    return df


def row_bound(df: DataFrame) -> int:
    """Row count of a dimension source, used as the size bound of what is derived from it.

    Counting a Parquet scan reads only file footers and the filtered columns."""
    return df.count()
