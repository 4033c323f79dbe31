"""The posting core: account groups to numbered posting lines plus one balancing line per invoice.

Per invoice (within its batch) the groups are numbered in the feed's line order.  The first
line's customer picks the balancing segment of every line and its unit goes on the balancing
line.  The balancing (rounding-difference) line takes ``Σ amount − Σ net`` so that the posted
net of the invoice equals its invoiced amount.

Plan shape: one shuffle by (batch, invoice) feeds a single window pass, which computes the line
numbers, the invoice head and the invoice totals together; the balancing line is emitted in the
same pass with ``inline`` instead of a union that would evaluate the upstream plan twice.  The
window only sees aggregated account groups, never raw lines, so its per-invoice sort holds as
many rows as the invoice has posting lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import accrual_start, as_date, month_prefix, next_month
from ledgerloom.functions.money import balancing_segment, gross_amount, net_from_vat, tax_code
from ledgerloom.operators.feeds import FeedSpec
from ledgerloom.rules import DEFAULT_RULES, PostingRules
from ledgerloom.schemas import POSTING_COLUMNS

INVOICE = ["batch_id", "invoice_no"]


def line_order(spec: FeedSpec) -> list[Column]:
    """The feed's order of posting lines within an invoice, as sort columns."""
    cols = []
    for name in spec.line_order:
        if name.startswith("-"):
            cols.append(F.col(name[1:]).desc())
        else:
            cols.append(F.col(name).asc())
    return cols


def numbered_groups(
    groups: DataFrame,
    spec: FeedSpec,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Account groups with ``line_no``, the invoice head and the invoice totals attached."""
    # Spark sorts by the first eight bytes of the first column; those of workbook names are all alike.
    whole = Window.partitionBy("invoice_no", "batch_id")
    ordered = whole.orderBy(*line_order(spec))
    net = net_from_vat("amount", "vat", "vat_code", rules)
    return (
        groups.withColumn("net", net)
        .withColumn("line_no", F.row_number().over(ordered).cast("int"))
        .withColumn("head_customer_no", F.first("customer_no").over(ordered))
        .withColumn("head_unit", F.first("unit").over(ordered))
        .withColumn("lines", F.count(F.lit(1)).over(whole))
        .withColumn("invoiced", F.sum("amount").over(whole).cast("decimal(28,2)"))
        .withColumn("posted_net", F.sum("net").over(whole).cast(rules.net_type))
        .withColumn("segment", balancing_segment("head_customer_no", rules))
    )


def posting_lines(
    numbered: DataFrame,
    spec: FeedSpec,
    posting_date: Column | dt.date | str,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Posting rows (``batch_id`` first, then the postings columns) from numbered groups."""
    pd_ = as_date(posting_date)
    nt = rules.net_type
    if spec.accrues:
        prepaid = F.col("prepaid")
        comment = F.concat(
            F.when(prepaid, month_prefix(next_month(pd_))).otherwise(month_prefix(pd_)),
            F.col("account_text"),
        )
        acc_start = F.when(prepaid, accrual_start(pd_))
        acc_periods = F.when(prepaid, F.lit(1)).cast("int")
    else:
        comment = F.concat(month_prefix(pd_), F.col("account_text"))
        acc_start = F.lit(None).cast("string")
        acc_periods = F.lit(None).cast("int")

    def row(line_no, is_bal, account, unit, process, comment_, net_, tax, gross, tax_code_, a_start, a_periods, vehicle):
        fields = [
            line_no.cast("int").alias("line_no"),
            F.lit(is_bal).alias("is_balancing"),
            F.col("segment").alias("segment"),
            account.cast("string").alias("account"),
            unit.cast("bigint").alias("unit"),
            process.cast("string").alias("process"),
            comment_.cast("string").alias("comment"),
            net_.cast(nt).alias("net"),
            tax.cast("decimal(28,2)").alias("tax"),
            gross.cast(nt).alias("gross"),
            tax_code_.cast("int").alias("tax_code"),
            a_start.cast("string").alias("accrual_start"),
            a_periods.cast("int").alias("accrual_periods"),
        ]
        if spec.by_vehicle:
            fields.append(vehicle.cast("string").alias("vehicle"))
        return F.struct(*fields)

    posting = row(
        F.col("line_no"),
        False,
        F.col("account"),
        F.col("unit"),
        F.col("process"),
        comment,
        F.col("net"),
        F.col("vat"),
        gross_amount("net", "vat", rules),
        tax_code("vat_code", rules),
        acc_start,
        acc_periods,
        F.col("vehicle") if spec.by_vehicle else None,
    )
    residual = (F.col("invoiced") - F.col("posted_net")).cast(nt)
    balancing = row(
        F.col("lines") + 1,
        True,
        F.lit(rules.balancing_account),
        F.col("head_unit"),
        F.lit(rules.balancing_process),
        F.concat(F.date_format(pd_, spec.balancing_month_pattern), F.lit("_" + rules.balancing_suffix)),
        residual,
        F.lit(0),
        residual,
        F.lit(0),
        F.lit(None),
        F.lit(None),
        F.lit(None) if spec.by_vehicle else None,
    )
    rows = F.when(F.col("line_no") == F.col("lines"), F.array(posting, balancing)).otherwise(
        F.array(posting)
    )
    out = numbered.select("batch_id", F.lit(spec.name).alias("feed"), "invoice_no", F.inline(rows))
    cols = ["batch_id"] + POSTING_COLUMNS + (["vehicle"] if spec.by_vehicle else [])
    return out.select(*cols)


def post_groups(
    groups: DataFrame,
    spec: FeedSpec,
    posting_date: Column | dt.date | str,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Account groups to posting rows, balancing lines included."""
    return posting_lines(numbered_groups(groups, spec, rules), spec, posting_date, rules)
