"""Data-quality reports over landed lines of every workbook.

All reports count a landed ``(batch_id, row_no)`` once; callers pass de-duplicated lines
(``ledgerloom.sources.tables.distinct_lines``) unless a report is about the copies themselves.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import (
    accrual_start,
    batch_posting_date,
    months_between_periods,
    period_month,
    is_prepaid,
)
from ledgerloom.functions.money import net_from_vat, sum_or_zero, tax_code
from ledgerloom.functions.text import code_text, strip_code
from ledgerloom.operators.feeds import LEASE, PASS_ON
from ledgerloom.operators.joins import bounded_broadcast, row_bound
from ledgerloom.rules import DEFAULT_RULES, PostingRules
from ledgerloom.session import cut_lineage
from ledgerloom.sources.batches import numbered_batches

LEASE_CONTENT = ["invoice_no", "vehicle", "charge_code", "period", "amount", "vat", "vat_code", "customer_no"]


def _count() -> F.Column:
    return F.count(F.lit(1))


def landed_row_repeats(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and workbook: landed rows, distinct sheet rows and the exact repeats."""
    out = None
    for name, df in tables.items():
        r = df.groupBy("batch_id").agg(
            _count().alias("rows"), F.count_distinct("row_no").alias("distinct_rows")
        ).select(F.lit(name).alias("table_name"), "batch_id", "rows", "distinct_rows")
        out = r if out is None else out.unionByName(r)
    return out.withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


def resent_invoice_lines(lines: DataFrame) -> DataFrame:
    """Lease lines whose content already came in an earlier workbook.

    The content is one struct column: struct equality treats null fields as equal.  Only contents
    seen in two or more workbooks are kept, stored, and joined back: as a broadcast while they are
    few, and beyond that in a shuffled join whose very common contents Spark splits.
    """
    positions = numbered_batches(lines)
    keyed = lines.join(positions, "batch_id").withColumn("_content", F.struct(*LEASE_CONTENT))
    spans = keyed.groupBy("_content").agg(F.min("batch_pos").alias("_first"), F.max("batch_pos").alias("_last"))
    repeated = cut_lineage(spans.where("_first < _last").select("_content", "_first"))
    later = keyed.join(bounded_broadcast(repeated, row_bound(repeated)), "_content").where("_first < batch_pos")
    names = positions.select(F.col("batch_id").alias("first_batch"), F.col("batch_pos").alias("_first"))
    return later.join(names, "_first").select("batch_id", "row_no", "invoice_no", "first_batch", "amount")


def invoice_batch_spread(lease_lines: DataFrame, pass_on_lines: DataFrame) -> DataFrame:
    """Invoice numbers whose lines come in two or more workbooks.

    Lines are counted per invoice and workbook first (a hash aggregate), so the per-invoice
    aggregate works on one row per workbook."""
    both = lease_lines.select(F.lit(LEASE).alias("feed"), "invoice_no", "batch_id").unionByName(
        pass_on_lines.select(F.lit(PASS_ON).alias("feed"), "invoice_no", "batch_id")
    )
    per_batch = (
        both.where(F.col("invoice_no").isNotNull())
        .groupBy("feed", "invoice_no", "batch_id")
        .agg(_count().alias("_n"))
    )
    return (
        per_batch.groupBy("feed", "invoice_no")
        .agg(
            _count().alias("batches"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
            F.sum("_n").cast("bigint").alias("lines"),
        )
        .where(F.col("batches") >= 2)
    )


def _batch_month_start(batch_col: str = "batch_id") -> F.Column:
    return batch_posting_date(batch_col, 1)


def late_billed_lines(lines: DataFrame, min_months: int = 2) -> DataFrame:
    """Per workbook and lateness, lease lines billed ``min_months`` or more months after the
    period they charge for (lines with a valid period only)."""
    late = months_between_periods(_batch_month_start(), period_month("period"))
    return (
        lines.withColumn("months_late", late)
        .where(F.col("months_late") >= min_months)
        .groupBy("batch_id", "months_late")
        .agg(_count().alias("lines"), sum_or_zero("amount").alias("amount"))
    )


def period_format_issues(lines: DataFrame) -> DataFrame:
    """Per workbook, period values (null included) that do not start with a valid yyyyMM."""
    return (
        lines.where(period_month("period").isNull())
        .groupBy("batch_id", "period")
        .agg(_count().alias("lines"))
    )


def cost_center_conflicts(source: DataFrame) -> DataFrame:
    """Cost centres listed more than once in a workbook's cost-centre sheet."""
    return (
        source.groupBy("batch_id", "cost_center")
        .agg(
            _count().alias("rows"),
            F.count_distinct("unit").alias("units"),
            F.min_by("unit", "row_no").alias("first_unit"),
        )
        .where(F.col("rows") >= 2)
    )


def amount_vat_mismatches(lines: DataFrame, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Lease lines whose amount including VAT, or whose VAT at the coded rate, disagrees."""
    m = "decimal(28,2)"
    incl = lines.where(
        F.col("amount").isNotNull()
        & F.col("vat").isNotNull()
        & F.col("amount_incl_vat").isNotNull()
        & (F.col("amount_incl_vat") != F.col("amount") + F.col("vat"))
    ).select(
        "batch_id",
        "row_no",
        F.lit("incl_vat").alias("kind"),
        (F.col("amount") + F.col("vat")).cast(m).alias("expected"),
        F.col("amount_incl_vat").cast(m).alias("actual"),
    )
    rate = F.when(F.col("vat_code") == rules.vat_code_25, F.lit(Decimal("0.25"))).when(
        F.col("vat_code") == rules.vat_code_12, F.lit(Decimal("0.12"))
    )
    expected = F.round(F.col("amount") * rate, 2).cast(m)
    vat_rate = lines.where(
        F.col("vat_code").isin(rules.vat_code_25, rules.vat_code_12)
        & F.col("amount").isNotNull()
        & F.col("vat").isNotNull()
    ).select(
        "batch_id",
        "row_no",
        F.lit("vat_rate").alias("kind"),
        expected.alias("expected"),
        F.col("vat").cast(m).alias("actual"),
    ).where(F.abs(F.col("actual") - F.col("expected")) > F.lit(Decimal("0.01")))
    return incl.unionByName(vat_rate)


def zero_vat_taxed_lines(lease_lines: DataFrame, pass_on_lines: DataFrame, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Invoices with lines coded 25 % or 12 % VAT that carry exactly zero VAT."""
    cols = ["batch_id", "invoice_no", "vat_code", "vat", "amount"]
    both = lease_lines.select(F.lit(LEASE).alias("feed"), *cols).unionByName(
        pass_on_lines.select(F.lit(PASS_ON).alias("feed"), *cols)
    )
    return (
        both.where(F.col("vat_code").isin(rules.vat_code_25, rules.vat_code_12) & (F.col("vat") == 0))
        .groupBy("feed", "batch_id", "invoice_no")
        .agg(_count().alias("lines"), sum_or_zero("amount").alias("amount"))
    )


def mixed_customer_invoices(lease_lines: DataFrame, pass_on_lines: DataFrame) -> DataFrame:
    """Invoices whose lines carry two or more customer numbers (ascending, without repeats).

    Customers are first counted per invoice and customer, so each invoice then gathers one row
    per distinct customer, never its raw lines.
    """
    cols = ["batch_id", "invoice_no", "customer_no"]
    both = lease_lines.select(F.lit(LEASE).alias("feed"), *cols).unionByName(
        pass_on_lines.select(F.lit(PASS_ON).alias("feed"), *cols)
    )
    per_customer = (
        both.where(F.col("invoice_no").isNotNull() & F.col("customer_no").isNotNull())
        .groupBy("feed", "batch_id", "invoice_no", "customer_no")
        .agg(_count().alias("n"))
    )
    return (
        per_customer.groupBy("feed", "batch_id", "invoice_no")
        .agg(
            F.array_sort(F.collect_list("customer_no")).alias("customers"),
            F.sum("n").cast("bigint").alias("lines"),
        )
        .where(F.size("customers") >= 2)
    )


def mapping_fanout_codes(lease_accounts: DataFrame, pass_on_accounts: DataFrame) -> DataFrame:
    """Mapping keys held by two or more mapping rows (they multiply the amounts of their lines)."""
    lease = lease_accounts.select(F.lit(LEASE).alias("feed"), strip_code("charge_code").alias("code"))
    pass_on = pass_on_accounts.select(F.lit(PASS_ON).alias("feed"), code_text("charge_code").alias("code"))
    return (
        lease.unionByName(pass_on)
        .groupBy("feed", "code")
        .agg(_count().alias("copies"))
        .where(F.col("copies") >= 2)
    )


def prepaid_lease_lines(lines: DataFrame, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Lease lines billed for the month after their batch's posting month (accrued lines)."""
    pdate = batch_posting_date("batch_id", rules.posting_day)
    return lines.where(is_prepaid("period", pdate)).select(
        "batch_id",
        "row_no",
        "invoice_no",
        strip_code("charge_code").alias("code"),
        "period",
        "amount",
        accrual_start(pdate).alias("accrual_start"),
    )


def vat_code_summary(lease_lines: DataFrame, pass_on_lines: DataFrame, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Per workbook, feed and VAT code: invoiced sums, the net derived from the summed VAT and
    the tax code that would be posted."""
    cols = ["batch_id", "vat_code", "amount", "vat"]
    both = lease_lines.select(F.lit(LEASE).alias("feed"), *cols).unionByName(
        pass_on_lines.select(F.lit(PASS_ON).alias("feed"), *cols)
    )
    sums = both.groupBy("feed", "batch_id", "vat_code").agg(
        _count().alias("lines"), sum_or_zero("amount").alias("amount"), sum_or_zero("vat").alias("vat")
    )
    return sums.withColumn("derived_net", net_from_vat("amount", "vat", "vat_code", rules)).withColumn(
        "tax_code", tax_code("vat_code", rules)
    )


def charge_code_usage(
    lease_lines: DataFrame,
    pass_on_lines: DataFrame,
    lease_accounts: DataFrame,
    pass_on_accounts: DataFrame,
    lease_bound: int | None = None,
    pass_on_bound: int | None = None,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Per feed and code: use over all workbooks and whether a mapping row covers it."""

    def usage(feed: str, lines: DataFrame, code, keys: DataFrame, bound) -> DataFrame:
        per_batch = lines.withColumn("code", code).groupBy("code", "batch_id").agg(
            _count().alias("_n"), F.sum("amount").alias("_amount")
        )
        used = per_batch.groupBy("code").agg(
            F.sum("_n").cast("bigint").alias("lines"),
            sum_or_zero("_amount").alias("amount"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
        k = bounded_broadcast(keys.distinct().withColumn("_mapped", F.lit(True)), bound, rules)
        j = used.join(k, used["code"].eqNullSafe(k["_map_code"]), "left")
        return j.select(
            F.lit(feed).alias("feed"),
            "code",
            "lines",
            "amount",
            "first_batch",
            "last_batch",
            F.coalesce("_mapped", F.lit(False)).alias("mapped"),
        )

    lease = usage(
        LEASE,
        lease_lines,
        strip_code("charge_code"),
        lease_accounts.select(strip_code("charge_code").alias("_map_code")),
        lease_bound,
    )
    pass_on = usage(
        PASS_ON,
        pass_on_lines,
        code_text("charge_code"),
        pass_on_accounts.select(code_text("charge_code").alias("_map_code")),
        pass_on_bound,
    )
    return lease.unionByName(pass_on)


def unmapped_cost_centers(
    feed_lines: dict[str, DataFrame],
    cc_map: DataFrame,
    map_row_bound: int | None = None,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Per feed, workbook and cost centre, lines that get no unit from their own workbook's map:
    ``not_listed`` when the sheet lacks the cost centre, ``null_unit`` when its first row has
    no unit."""
    m = cc_map.select(
        F.col("batch_id").alias("_map_batch"),
        F.col("cost_center").alias("_map_cost_center"),
        "unit",
        F.lit(True).alias("_listed"),
    )
    m = bounded_broadcast(m, map_row_bound, rules)
    out = None
    for feed, lines in feed_lines.items():
        x = lines.select("batch_id", "cost_center", "amount")
        cond = (x["batch_id"] == m["_map_batch"]) & x["cost_center"].eqNullSafe(m["_map_cost_center"])
        j = x.join(m, cond, "left").where(F.col("unit").isNull())
        r = j.withColumn(
            "reason", F.when(F.col("_listed").isNull(), F.lit("not_listed")).otherwise(F.lit("null_unit"))
        ).groupBy("batch_id", "cost_center", "reason").agg(
            _count().alias("lines"), sum_or_zero("amount").alias("amount")
        ).select(F.lit(feed).alias("feed"), "batch_id", "cost_center", "reason", "lines", "amount")
        out = r if out is None else out.unionByName(r)
    return out


def line_validation(
    feed: str,
    lines_with_units: DataFrame,
    unmapped_flag: F.Column,
) -> DataFrame:
    """One row per failing check of each line: null invoice, customer, VAT code or amount, an
    unmapped code, no unit from its own workbook's map and, for lease, a bad period."""
    checks = [
        ("null_invoice", F.col("invoice_no").isNull()),
        ("null_customer", F.col("customer_no").isNull()),
        ("null_vat_code", F.col("vat_code").isNull()),
        ("null_amount", F.col("amount").isNull()),
        ("unmapped_code", unmapped_flag),
        ("no_unit", F.col("unit").isNull()),
    ]
    if feed == LEASE:
        checks.append(("bad_period", period_month("period").isNull()))
    failing = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return lines_with_units.select(
        F.lit(feed).alias("feed"), "batch_id", "row_no", F.explode(failing).alias("check")
    )
