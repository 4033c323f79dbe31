"""Charge and account totals of both feeds.

Each total drops lines with a null group key (they are reported by ``rejected_lines``) and sums
amounts with null counted as 0.  Posting fuses the charge and account sums into one aggregation
(``account_groups``): sums distribute over the mapping join, even when a key has two mapping rows,
so joining first and summing once gives the same groups with a single shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import is_prepaid
from ledgerloom.functions.money import net_from_vat, sum_or_zero
from ledgerloom.functions.text import strip_code
from ledgerloom.operators.feeds import LEASE_FEED, PASS_ON_BY_VEHICLE_FEED, PASS_ON_FEED, FeedSpec
from ledgerloom.operators.joins import bounded_broadcast
from ledgerloom.operators.lookups import normalized_lease_accounts
from ledgerloom.rules import DEFAULT_RULES, PostingRules


def _all_not_null(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def lease_charge_lines(lines_with_units: DataFrame, posting_date: Column | dt.date | str) -> DataFrame:
    """Lease lines with their stripped ``code`` and ``prepaid`` flag (before any drop)."""
    return lines_with_units.withColumn("code", strip_code("charge_code")).withColumn(
        "prepaid", is_prepaid("period", posting_date)
    )


def lease_charge_totals(lines_with_units: DataFrame, posting_date: Column | dt.date | str) -> DataFrame:
    """Sum lease lines per unit, invoice, stripped code, prepaid flag, VAT code and customer."""
    keys = list(LEASE_FEED.charge_keys)
    x = lease_charge_lines(lines_with_units, posting_date).where(_all_not_null(keys))
    return x.groupBy("batch_id", *keys).agg(
        sum_or_zero("amount").alias("amount"),
        sum_or_zero("vat").alias("vat"),
        sum_or_zero("amount_incl_vat").alias("amount_incl_vat"),
    )


def lease_account_totals(
    charge_totals: DataFrame,
    accounts: DataFrame,
    accounts_row_bound: int | None = None,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Re-sum lease charge totals per account group (the groups that become posting lines)."""
    a = normalized_lease_accounts(accounts).withColumnRenamed("charge_code", "_map_code")
    a = bounded_broadcast(a.where(_all_not_null(LEASE_FEED.account_fields)), accounts_row_bound, rules)
    j = charge_totals.join(a, charge_totals["code"] == a["_map_code"], "inner")
    return j.groupBy("batch_id", *LEASE_FEED.group_keys).agg(
        sum_or_zero("amount").alias("amount"), sum_or_zero("vat").alias("vat")
    )


def pass_on_charge_totals(lines_with_units: DataFrame, by_vehicle: bool = False) -> DataFrame:
    """Sum pass-on lines per unit, customer, code, VAT code and invoice (and vehicle if asked)."""
    spec = PASS_ON_BY_VEHICLE_FEED if by_vehicle else PASS_ON_FEED
    keys = list(spec.charge_keys)
    x = lines_with_units.where(_all_not_null(keys))
    return x.groupBy("batch_id", *keys).agg(
        sum_or_zero("amount").alias("amount"), sum_or_zero("vat").alias("vat")
    )


def pass_on_account_totals(
    charge_totals: DataFrame,
    accounts: DataFrame,
    by_vehicle: bool = False,
    accounts_row_bound: int | None = None,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Re-sum pass-on charge totals per account group."""
    spec = PASS_ON_BY_VEHICLE_FEED if by_vehicle else PASS_ON_FEED
    a = accounts.select(F.col("charge_code").alias("_map_code"), *spec.account_fields)
    a = bounded_broadcast(a.where(_all_not_null(spec.account_fields)), accounts_row_bound, rules)
    j = charge_totals.join(a, charge_totals["charge_code"] == a["_map_code"], "inner")
    return j.groupBy("batch_id", *spec.group_keys).agg(
        sum_or_zero("amount").alias("amount"), sum_or_zero("vat").alias("vat")
    )


def account_groups(
    spec: FeedSpec,
    lines_with_units: DataFrame,
    accounts: DataFrame,
    posting_date: Column | dt.date | str,
    accounts_row_bound: int | None = None,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Account totals straight from the lines: one broadcast join and one aggregation.

    Equal to charge totals followed by account totals, because both drop the same null keys and
    a sum of per-charge sums is the sum of the lines.  Partial aggregation runs before the
    shuffle, so a very large invoice or cost centre is combined on the map side.
    """
    j = _lines_on_accounts(spec, lines_with_units, accounts, posting_date, accounts_row_bound, rules, ())
    return j.groupBy("batch_id", *spec.group_keys).agg(
        sum_or_zero("amount").alias("amount"), sum_or_zero("vat").alias("vat")
    )


def _lines_on_accounts(
    spec: FeedSpec, lines_with_units: DataFrame, accounts: DataFrame, posting_date, bound, rules, further: tuple[str, ...], counted: bool = False
) -> DataFrame:
    """Lines with the keys of each account group that their code leads to.  With ``counted``, mapping rows
    that lead to the same group give one row and their number as ``copies``."""
    if spec.accrues:
        x = lease_charge_lines(lines_with_units, posting_date)
        a = normalized_lease_accounts(accounts)
    else:
        x = lines_with_units
        a = accounts.select("charge_code", *spec.account_fields)
    code_col = "code" if spec.accrues else "charge_code"
    x = x.where(_all_not_null(spec.charge_keys)).select(
        "batch_id", *further, code_col, *[k for k in spec.group_keys if k not in spec.account_fields], "amount", "vat"
    )
    a = a.where(_all_not_null(spec.account_fields)).withColumnRenamed("charge_code", "_map_code")
    if counted:
        a = a.groupBy(*a.columns).agg(F.count(F.lit(1)).alias("copies"))
    a = bounded_broadcast(a, bound, rules)
    return x.join(a, x[code_col] == a["_map_code"], "inner")


def traced_lines(
    spec: FeedSpec,
    lines_with_units: DataFrame,
    numbered: DataFrame,
    accounts: DataFrame,
    posting_date: Column | dt.date | str,
    accounts_row_bound: int | None = None,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Each posting line of ``numbered`` with every landed line it sums: the line's ``row_no``, its share of
    the sums and of the invoice's rounding difference.

    The lines meet the numbered groups in a shuffled join on the group's keys, so an invoice or a group
    with very many lines is split by adaptive execution instead of being sorted in one task."""
    lines = _lines_on_accounts(spec, lines_with_units, accounts, posting_date, accounts_row_bound, rules, ("row_no",), True)
    keys = ["batch_id", *spec.group_keys]
    own = {name: (F.coalesce(name, F.lit(0)) * F.col("copies")).cast("decimal(28,2)") for name in ("amount", "vat")}
    difference = F.col("amount") - net_from_vat("amount", "vat", "vat_code", rules)
    return (
        lines.withColumns(own)
        .join(numbered.select(*keys, "line_no"), keys)
        .select(
            "batch_id", F.lit(spec.name).alias("feed"), "invoice_no", "line_no", "row_no", "copies", "amount", "vat",
            difference.cast(rules.net_type).alias("difference"),
        )
    )
