"""Line numbers for invoices with more posting lines than one task should sort.

The usual window puts each invoice in one task.  Here the account groups are range-partitioned by
invoice and line order, so an invoice is spread over as many tasks as its size asks for.  A group's
place in its task, plus the lines of the same invoice in earlier tasks, is its line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import balancing_segment, net_from_vat
from ledgerloom.operators.feeds import FeedSpec
from ledgerloom.operators.joins import bounded_broadcast
from ledgerloom.operators.postings import INVOICE, line_order, numbered_groups
from ledgerloom.rules import DEFAULT_RULES, PostingRules
from ledgerloom.session import cut_lineage

# monotonically_increasing_id holds the task above this bit and the row's place in it below.
_PLACE_BITS = 33


def large_invoices(lines: DataFrame, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Invoices with more than ``rules.max_invoice_rows`` lines; no other can have as many posting lines."""
    sizes = lines.groupBy(*INVOICE).agg(F.count("*").alias("rows"))
    return sizes.where(F.col("rows") > rules.max_invoice_rows).select(*INVOICE)


def numbered_across_tasks(
    groups: DataFrame, spec: FeedSpec, invoices: int, rules: PostingRules = DEFAULT_RULES, tasks: int | None = None
) -> DataFrame:
    """The result of :func:`numbered_groups`, with no invoice held by a single task.

    ``invoices`` bounds the number of invoices in ``groups``.  The ranges are stored in the checkpoint
    folder first: drawn anew after a lost executor, they could fall elsewhere and repeat a number.
    """
    tasks = tasks or int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [*(F.col(c) for c in INVOICE), *line_order(spec)]
    ranged = groups.withColumn("net", net_from_vat("amount", "vat", "vat_code", rules))
    ranged = ranged.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    placed = cut_lineage(ranged.withColumn("_place", F.monotonically_increasing_id()))
    placed = placed.withColumn("_task", F.shiftright("_place", _PLACE_BITS))

    spans = placed.groupBy(*INVOICE, "_task").agg(
        F.min("_place").alias("_start"),
        F.count("*").alias("_rows"),
        F.min_by(F.struct("customer_no", "unit"), "_place").alias("_head"),
        F.sum("amount").alias("_amount"),
        F.sum("net").alias("_net"),
    )
    whole = Window.partitionBy(*INVOICE)
    in_order = whole.orderBy("_task")
    earlier = F.sum("_rows").over(in_order) - F.col("_rows")
    spans = spans.select(
        *INVOICE,
        "_task",
        (earlier - F.col("_start") + 1).alias("_shift"),
        F.first("_head").over(in_order).alias("_head"),
        F.sum("_rows").over(whole).alias("lines"),
        F.sum("_amount").over(whole).cast("decimal(28,2)").alias("invoiced"),
        F.sum("_net").over(whole).cast(rules.net_type).alias("posted_net"),
    )
    # Every border between tasks cuts at most one invoice in two.
    numbered = placed.join(bounded_broadcast(spans, invoices + tasks, rules), [*INVOICE, "_task"])
    return numbered.select(
        *groups.columns,
        "net",
        (F.col("_place") + F.col("_shift")).cast("int").alias("line_no"),
        F.col("_head.customer_no").alias("head_customer_no"),
        F.col("_head.unit").alias("head_unit"),
        "lines",
        "invoiced",
        "posted_net",
        balancing_segment("_head.customer_no", rules).alias("segment"),
    )


def numbered_by_size(
    groups: DataFrame, lines: DataFrame, spec: FeedSpec, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Numbered account groups: large invoices across tasks, all others one task each."""
    large = large_invoices(lines, rules)
    count = large.count()
    if not count:
        return numbered_groups(groups, spec, rules)
    large = bounded_broadcast(large, count, rules)
    across = numbered_across_tasks(groups.join(large, INVOICE, "left_semi"), spec, count, rules)
    return numbered_groups(groups.join(large, INVOICE, "left_anti"), spec, rules).unionByName(across)
