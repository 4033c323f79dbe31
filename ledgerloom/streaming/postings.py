"""Posting workbooks read as streams, and watching arriving workbooks for unmapped codes.

``streaming_postings`` lands the three streamed sheets (lease lines, pass-on lines and the
cost-centre sheet) into staging tables split by batch, each stream with its own checkpoint, and
then posts every complete batch that is not yet posted through the resumable incremental poster.
A batch is complete once a later batch has started arriving in every streamed table (workbooks
arrive in name order), or when the caller declares the input drained.  Staging is append-only
and may hold copies after a replayed micro-batch; posting counts a ``(batch_id, row_no)`` once,
so replays are harmless.

``streaming_unmapped_codes`` matches streamed lines against the (static) mappings, keeps those
without one, and sums them per feed and code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.money import sum_or_zero
from ledgerloom.functions.text import code_text, strip_code
from ledgerloom.operators.feeds import LEASE, PASS_ON
from ledgerloom.operators.joins import bounded_broadcast
from ledgerloom.plans.incremental import post_new_batches, stored_postings
from ledgerloom.rules import DEFAULT_RULES, PostingRules
from ledgerloom.schemas import TABLE_SCHEMAS
from ledgerloom.session import source_state_path
from ledgerloom.sources.tables import LandedTables, read_table
from ledgerloom.streaming.sources import stream_table

STREAMED = ("lease_lines", "pass_on_lines", "cost_center_source")


def _stage(path: str):
    def write(batch_df: DataFrame, epoch_id: int) -> None:
        batch_df.write.mode("append").partitionBy("batch_id").parquet(path)

    return write


def land_streams(spark: SparkSession, tables_dir: str, state: str, max_files_per_trigger: int | None = None) -> None:
    """Run the three landing streams until they have consumed what has arrived."""
    running = []
    for name in STREAMED:
        q = (
            stream_table(spark, tables_dir, name, max_files_per_trigger)
            .writeStream.foreachBatch(_stage(f"{state}/staging/{name}"))
            .option("checkpointLocation", f"{state}/checkpoints/{name}")
            .trigger(availableNow=True)
            .start()
        )
        running.append(q)
    for q in running:
        q.awaitTermination()


def _staged(spark: SparkSession, state: str, name: str) -> DataFrame:
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{state}/staging/{name}").select(*schema.fieldNames())


def complete_before(spark: SparkSession, state: str) -> str | None:
    """The batch before which all staged ones are complete: a later one has arrived in every table."""
    newest = [_staged(spark, state, name).agg(F.max("batch_id")).first()[0] for name in STREAMED]
    return None if None in newest else min(newest)


def streaming_postings(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    drained: bool = True,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Land the streamed sheets, post each newly complete batch and return all postings.

    ``drained`` says that everything sent so far has arrived, so the newest batch counts as
    complete too.  A posted batch that gains rows later is posted again and replaced whole.
    """
    state = source_state_path(spark, "streaming_postings", tables_dir, output_dir)
    land_streams(spark, tables_dir, state)
    ready = F.lit(True) if drained else F.col("batch_id") < F.lit(complete_before(spark, state))
    staged = LandedTables(
        *(_staged(spark, state, name).where(ready) for name in STREAMED),
        lease_accounts=read_table(spark, tables_dir, "lease_accounts"),
        pass_on_accounts=read_table(spark, tables_dir, "pass_on_accounts"),
    )
    post_new_batches(staged, state, rules, post_grown=True)
    return stored_postings(spark, state)


def land_unmapped_lines(spark: SparkSession, tables_dir: str, state: str, rules: PostingRules = DEFAULT_RULES) -> None:
    """Run both line streams over what has arrived and stage the lines whose code has no mapping."""
    mappings = {
        "lease_lines": (LEASE, strip_code("charge_code"), "lease_accounts"),
        "pass_on_lines": (PASS_ON, code_text("charge_code"), "pass_on_accounts"),
    }
    running = []
    for name, (feed, code, accounts) in mappings.items():
        keys = read_table(spark, tables_dir, accounts).select(code.alias("_key")).distinct()
        keys = bounded_broadcast(keys, keys.count(), rules)
        lines = stream_table(spark, tables_dir, name).select(
            F.lit(feed).alias("feed"), code.alias("code"), "batch_id", "row_no", "amount"
        )
        unmapped = lines.join(keys, lines["code"].eqNullSafe(keys["_key"]), "left_anti")
        running.append(
            unmapped.writeStream.format("parquet")
            .option("path", f"{state}/unmapped/{name}")
            .option("checkpointLocation", f"{state}/checkpoints/{name}")
            .trigger(availableNow=True)
            .start()
        )
    for query in running:
        query.awaitTermination()


def streaming_unmapped_codes(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each code missing from the mapping with its first workbook, lines and kroner, over all that
    has arrived, in whatever order.

    The streams keep only unmapped lines, a small part, and no state.  A sheet row counts once
    however often it was landed or a stopped run repeated it.
    """
    state = source_state_path(spark, "streaming_unmapped_codes", tables_dir, output_dir)
    land_unmapped_lines(spark, tables_dir, state)
    schema = "feed string, code string, batch_id string, row_no long, amount decimal(18,2)"
    parts = [spark.read.schema(schema).parquet(f"{state}/unmapped/{name}") for name in ("lease_lines", "pass_on_lines")]
    return (
        parts[0]
        .unionByName(parts[1])
        .distinct()
        .groupBy("feed", "code")
        .agg(F.min("batch_id").alias("first_batch"), F.count("*").alias("lines"), sum_or_zero("amount").alias("amount"))
    )
