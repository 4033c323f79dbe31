"""The landed tables, read with declared schemas.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``, a file or a folder of
files).  Landed sheets carry ``batch_id`` (the workbook) and ``row_no`` (the sheet row); a sheet
that was landed twice repeats its rows exactly, so every job counts a ``(batch_id, row_no)`` once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import TABLE_SCHEMAS


# Headers must name the declared columns in their order; a file with others fails.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "escape": '"',
    "enforceSchema": "false",
}


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read ``<tables_dir>/<name>.<fmt>`` with its declared schema when it has one.

    A declared schema spares the reader a pass over file footers to infer one, and keeps codes
    as text; Catalyst still prunes the scan to the columns a query uses.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        reader = spark.read.options(**CSV_OPTIONS)
        schema = TABLE_SCHEMAS.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(path)
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.format(fmt).load(path)
    return spark.read.format(fmt).schema(schema).load(path)


# 64 sheet rows in a row make a run, and each row is one bit of its run.
_RUN = "xxhash64(batch_id, row_no >> 6)"
_BIT = "shiftleft(1L, int(row_no & 63))"


def row_counts(df: DataFrame) -> DataFrame:
    """The distinct row numbers per ``batch_id``, as ``rows``.  A run crosses the shuffle as one row."""
    runs = df.groupBy("batch_id", F.expr("row_no >> 6").alias("_run")).agg(F.bit_or(F.expr(_BIT)).alias("_bits"))
    return runs.groupBy("batch_id").agg(F.coalesce(F.sum(F.bit_count("_bits")), F.lit(0)).alias("rows"))


def repeated_runs(df: DataFrame) -> DataFrame:
    """Hashes (``_run``) of the runs that hold copies.  Two runs of one hash are listed without any, which
    only has them searched for copies."""
    runs = df.groupBy(F.expr(_RUN).alias("_run")).agg(F.count("*").alias("_rows"), F.bit_or(F.expr(_BIT)).alias("_bits"))
    return runs.where(F.col("_rows") > F.coalesce(F.bit_count("_bits"), F.lit(0))).select("_run")


def distinct_lines(df: DataFrame, columns: list[str] | None = None, repeated: DataFrame | None = None) -> DataFrame:
    """One row per landed sheet row: rows repeating ``(batch_id, row_no)`` are copies.

    Copies are equal in every column, so a ``distinct`` over the needed columns (always
    including ``batch_id`` and ``row_no``) removes them; only those columns travel.  It runs as
    a hash aggregate with a partial aggregate before the shuffle: copies that land in the same
    input split collapse there, so even a sheet row copied into a third of the data reaches the
    shuffle at most once per split, and distinct rows spread evenly on the whole-row hash.

    With ``repeated``, the stored ``repeated_runs`` of ``df``, only the lines of those runs are compared; all
    others pass without a shuffle.
    """
    if columns is not None:
        keep = ["batch_id", "row_no"] + [c for c in columns if c not in ("batch_id", "row_no")]
        df = df.select(*keep)
    if repeated is None:
        return df.distinct()
    in_run = F.expr(_RUN) == F.col("_run")
    return df.join(repeated, in_run, "left_anti").unionByName(df.join(repeated, in_run, "left_semi").distinct())


@dataclass(frozen=True)
class LandedTables:
    """The six tables a posting run reads."""

    lease_lines: DataFrame
    pass_on_lines: DataFrame
    cost_center_source: DataFrame
    lease_accounts: DataFrame
    pass_on_accounts: DataFrame
    data_files: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "LandedTables":
        def read(name: str) -> DataFrame:
            return read_table(spark, tables_dir, name)

        return cls(
            lease_lines=read("lease_lines"),
            pass_on_lines=read("pass_on_lines"),
            cost_center_source=read("cost_center_source"),
            lease_accounts=read("lease_accounts"),
            pass_on_accounts=read("pass_on_accounts"),
            data_files=read("data_files"),
        )

    def for_batch(self, batch_id: str) -> "LandedTables":
        """The same tables restricted to one batch; the filter reaches the Parquet scan."""
        from ledgerloom.sources.batches import select_batch

        return LandedTables(
            lease_lines=select_batch(self.lease_lines, batch_id),
            pass_on_lines=select_batch(self.pass_on_lines, batch_id),
            cost_center_source=select_batch(self.cost_center_source, batch_id),
            lease_accounts=self.lease_accounts,
            pass_on_accounts=self.pass_on_accounts,
            data_files=self.data_files,
        )
