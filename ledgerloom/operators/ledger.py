"""General-ledger reports over a year of postings (``batch_id`` plus the postings columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import batch_month
from ledgerloom.functions.money import sum_or_zero
from ledgerloom.operators.feeds import LEASE, PASS_ON
from ledgerloom.rules import DEFAULT_RULES, PostingRules


def _with_month(postings: DataFrame) -> DataFrame:
    return postings.withColumn("month", batch_month("batch_id"))


SUM_KEYS = ["batch_id", "feed", "is_balancing", "segment", "account", "process", "unit", "tax_code"]


def posting_sums(rows: DataFrame, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Sums from which the reports on accounts and units can be made without the postings.

    ``rows`` are postings, or sums made before together with entries that change them, each with its
    number of ``lines`` (-1 for a line taken back).  Sums that no line is left in go."""
    rows = rows if "lines" in rows.columns else rows.withColumn("lines", F.lit(1))
    amounts = {"net": rules.net_type, "tax": "decimal(28,2)", "gross": rules.net_type}
    sums = [F.sum(name).cast(kind).alias(name) for name, kind in amounts.items()]
    return rows.groupBy(*SUM_KEYS).agg(F.sum("lines").alias("lines"), *sums).where("lines <> 0")


def monthly_account_ledger(postings: DataFrame, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Lines and sums per month, segment, account, process, unit and tax code, balancing lines
    included and both feeds added together.  ``postings`` may also be sums of them (``posting_sums``)."""
    nt = rules.net_type
    lines = F.sum("lines") if "lines" in postings.columns else F.count(F.lit(1))
    return (
        _with_month(postings)
        .groupBy("month", "segment", "account", "process", "unit", "tax_code")
        .agg(
            lines.alias("lines"),
            F.sum("net").cast(nt).alias("net"),
            F.sum("tax").cast("decimal(28,2)").alias("tax"),
            F.sum("gross").cast(nt).alias("gross"),
        )
    )


def _unit_lines(postings: DataFrame) -> DataFrame:
    return _with_month(postings.where(~F.col("is_balancing")))


def unit_costs_by_month(postings: DataFrame, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Posted net per unit and month, lease and pass-on apart (0 when a feed has none)."""
    nt = rules.net_type

    def feed_net(feed: str):
        return F.coalesce(F.sum(F.when(F.col("feed") == feed, F.col("net"))), F.lit(0)).cast(nt)

    return (
        _unit_lines(postings)
        .groupBy("unit", "month")
        .agg(feed_net(LEASE).alias("lease_net"), feed_net(PASS_ON).alias("pass_on_net"))
        .withColumn("total_net", (F.col("lease_net") + F.col("pass_on_net")).cast(nt))
    )


def _unit_account_months(postings: DataFrame, rules: PostingRules) -> DataFrame:
    return (
        _unit_lines(postings)
        .groupBy("unit", "account", "month")
        .agg(F.sum("net").cast(rules.net_type).alias("net"))
    )


def unit_cost_changes(postings: DataFrame, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Month-over-month change of posted net per unit and account.

    The window runs over monthly sums, so each (unit, account) partition holds one row per month.
    """
    nt = rules.net_type
    w = Window.partitionBy("unit", "account").orderBy("month")
    monthly = _unit_account_months(postings, rules)
    return monthly.withColumn("prev_net", F.lag("net").over(w).cast(nt)).withColumn(
        "change", (F.col("net") - F.col("prev_net")).cast(nt)
    )


def year_to_date_unit_costs(postings: DataFrame, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Running year-to-date posted net per unit and account, month by month."""
    nt = rules.net_type
    w = (
        Window.partitionBy("unit", "account", F.substring("month", 1, 4))
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    monthly = _unit_account_months(postings, rules)
    return monthly.withColumn("ytd_net", F.sum("net").over(w).cast(nt))


def customer_segment_totals(postings: DataFrame, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Posted invoices, net and tax per month, feed and balancing segment."""
    return (
        _with_month(postings)
        .groupBy("month", "feed", "segment")
        .agg(
            F.count_distinct("batch_id", "invoice_no").alias("invoices"),
            F.sum("net").cast(rules.net_type).alias("net"),
            F.sum("tax").cast("decimal(28,2)").alias("tax"),
        )
    )


def posting_control_totals(lines: DataFrame, postings: DataFrame, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Per batch and feed: landed lines and kroner, and for posted feeds the rejected lines,
    posted invoices, net and tax, tying the input to the postings.

    ``lines`` are the landed lines of both feeds with ``feed``, ``amount`` and the ``reason`` that keeps
    a line from being posted, null if none does."""
    nt = rules.net_type
    rejected = F.col("reason").isNotNull()
    inputs = lines.groupBy("batch_id", "feed").agg(
        F.count(F.lit(1)).alias("input_lines"),
        sum_or_zero("amount").cast("decimal(28,2)").alias("input_amount"),
        F.count_if(rejected).alias("rejected_lines"),
        sum_or_zero(F.when(rejected, F.col("amount"))).cast("decimal(28,2)").alias("rejected_amount"),
    )
    posted = postings.groupBy("batch_id", "feed").agg(
        F.count_distinct("invoice_no").alias("invoices"),
        F.sum("net").cast(nt).alias("net"),
        F.sum("tax").cast("decimal(28,2)").alias("tax"),
    )
    j = inputs.join(posted, ["batch_id", "feed"], "left")
    is_posted = F.col("invoices").isNotNull()
    return j.select(
        "batch_id",
        "feed",
        "input_lines",
        "input_amount",
        is_posted.alias("posted"),
        F.when(is_posted, F.col("rejected_lines")).alias("rejected_lines"),
        F.when(is_posted, F.col("rejected_amount")).alias("rejected_amount"),
        F.col("invoices").cast("bigint").alias("invoices"),
        "net",
        "tax",
    )


def recognized_unit_costs(costs: DataFrame, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Per unit, account and month: the net posted, the part that belongs to the next month, what the
    month before left to this one, and the cost that so belongs to the month.

    ``costs`` has ``unit``, ``account``, ``month``, ``prepaid`` and ``net``.  A prepaid amount is entered
    twice, as deferred in its own month and as released in the next, so both totals agree."""
    nt, zero = rules.net_type, F.lit(0).cast(rules.net_type)
    following = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
    posted = F.struct(
        F.col("month"), F.col("net").alias("posted"), F.when(F.col("prepaid"), F.col("net")).otherwise(zero).alias("deferred"), zero.alias("released")
    )
    released = F.struct(following.alias("month"), zero.alias("posted"), zero.alias("deferred"), F.col("net").alias("released"))
    entries = F.when(F.col("prepaid"), F.array(posted, released)).otherwise(F.array(posted))
    sums = costs.select("unit", "account", F.inline(entries)).groupBy("unit", "account", "month").agg(
        *[F.sum(name).cast(nt).alias(f"{name}_net") for name in ("posted", "deferred", "released")]
    )
    return sums.withColumn("recognized_net", (F.col("posted_net") - F.col("deferred_net") + F.col("released_net")).cast(nt))


def restated_unit_costs(costs: DataFrame, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Per unit and month: the net as posted, the net on the newest organisation, and the change.

    ``costs`` has ``unit``, ``month``, ``restated`` (which of both a row belongs to) and ``net``."""
    nt = rules.net_type

    def net(restated: bool) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("restated") == restated, F.col("net"))), F.lit(0)).cast(nt)

    sums = costs.groupBy("unit", "month").agg(net(False).alias("posted_net"), net(True).alias("restated_net"))
    return sums.withColumn("change", (F.col("restated_net") - F.col("posted_net")).cast(nt))
