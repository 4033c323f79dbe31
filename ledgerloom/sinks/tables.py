"""Storing tables and reading them back with their declared types.

Every store replaces the previous run's output whole (``overwrite``).  Reading back applies the
written schema, so partition columns such as ``invoice_no`` keep their types and text columns
such as ``account`` keep their leading zeros.  Reading a stored table also cuts the lineage of
what follows, so a lost executor recomputes from the stored files rather than from the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerloom.session import path_exists


def store(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or schema.fieldNames()))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A stored table, or an empty one where none has been stored yet."""
    empty = spark.createDataFrame([], schema)
    return read_stored(spark, path, empty.schema) if path_exists(spark, path) else empty


def store_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` and return the stored table, with the same column order and types."""
    schema = df.schema
    store(df, path, partition_by)
    return read_stored(df.sparkSession, path, schema, df.columns)


def write_postings(
    postings: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = ("feed", "invoice_no"),
    cluster: bool = True,
) -> DataFrame:
    """Write postings split into folders by ``partition_by``, replacing the previous run, and
    return the stored table.

    With ``cluster`` (for per-invoice folders) rows are first shuffled by the partition columns so
    that each invoice's folder holds one file; posting lines are aggregated groups, so even the
    largest invoice is small.  Without it (for coarse folders such as batch and feed) Spark
    rebalances: small shares are gathered into one file and a large batch is split over tasks.
    Inside a file the lines are in ``line_no`` order.
    """
    parts = list(partition_by)
    df = postings.repartition(*parts) if cluster else postings.hint("rebalance", *parts)
    df = df.sortWithinPartitions(*parts, *[c for c in ("invoice_no", "line_no") if c not in parts])
    return store_and_read(df, path, parts)
