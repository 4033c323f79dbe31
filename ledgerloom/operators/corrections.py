"""Finding what an earlier posting got wrong: lines held back too early and lines posted twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import bounded_broadcast, row_bound
from ledgerloom.rules import DEFAULT_RULES, PostingRules
from ledgerloom.session import cut_lineage

LEDGER_KEYS = ["batch_id", "feed", "invoice_no", "segment", "account", "process", "unit", "tax_code", "accrual_start"]


def next_sheets_with_unit(held: DataFrame, maps: DataFrame) -> DataFrame:
    """``(batch_id, cost_center, next_batch)`` for each batch and cost centre of ``held``: the first later
    workbook whose map (``batch_id, cost_center, unit``) gives the cost centre a unit, null if none does.

    The search runs over one row per workbook and cost centre, however many lines are held."""
    wanted = held.select("batch_id", "cost_center").distinct().withColumn("offer", F.lit(None).cast("string"))
    offers = maps.where(F.col("unit").isNotNull()).select("batch_id", "cost_center", F.col("batch_id").alias("offer"))
    later = Window.partitionBy("cost_center").orderBy("batch_id", F.desc_nulls_last("offer")).rowsBetween(1, Window.unboundedFollowing)
    found = wanted.unionByName(offers).withColumn("next_batch", F.first("offer", ignorenulls=True).over(later))
    return found.where(F.col("offer").isNull()).drop("offer")


def doubled_lines(lines: DataFrame, content: list[str], positions: DataFrame, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """All lines of the invoices that hold a line sent before, with ``doubled`` marking those lines.

    A line was sent before if a line equal in ``content`` (nulls equal too) has an earlier ``batch_pos`` in
    ``positions``.  Contents and invoices found so are stored and few as a rule; beyond the broadcast
    limit the joins are shuffled, and Spark splits their common keys."""
    keyed = lines.join(positions, "batch_id").withColumn("_content", F.struct(*content))
    spans = keyed.groupBy("_content").agg(F.min("batch_pos").alias("_first"), F.max("batch_pos").alias("_last"))
    repeated = cut_lineage(spans.where("_first < _last").select("_content", "_first"))
    marked = keyed.join(bounded_broadcast(repeated, row_bound(repeated), rules), "_content", "left").withColumn(
        "doubled", F.coalesce(F.col("_first") < F.col("batch_pos"), F.lit(False))
    )
    touched = cut_lineage(marked.where("doubled").select("batch_id", "invoice_no").distinct())
    chosen = marked.join(bounded_broadcast(touched, row_bound(touched), rules), ["batch_id", "invoice_no"], "left_semi")
    return cut_lineage(chosen.select(*lines.columns, "doubled"))


def ledger_differences(posted: DataFrame, right: DataFrame, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """What to add to ``posted`` to arrive at ``right``, per invoice and account; equal sums give no row."""
    amounts = {"net": rules.net_type, "tax": "decimal(28,2)", "gross": rules.net_type}
    signed = right.select(*LEDGER_KEYS, *amounts).unionByName(
        posted.select(*LEDGER_KEYS, *[(-F.col(name)).cast(kind).alias(name) for name, kind in amounts.items()])
    )
    sums = signed.groupBy(*LEDGER_KEYS).agg(*[F.sum(name).cast(kind).alias(name) for name, kind in amounts.items()])
    return sums.where("net <> 0 or tax <> 0 or gross <> 0")
