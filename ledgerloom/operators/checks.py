"""Mapping checks and the lines that reach no posting line.

Codes are checked on every line of a batch, including lines that are dropped later.  A null code
is missing unless the mapping itself holds a null key (null keys match each other here, as they
do in the cost-centre lookup).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import sum_or_zero
from ledgerloom.functions.text import code_text, strip_code
from ledgerloom.operators.feeds import LEASE, LEASE_FEED, PASS_ON, PASS_ON_BY_VEHICLE_FEED, PASS_ON_FEED
from ledgerloom.operators.joins import bounded_broadcast
from ledgerloom.rules import DEFAULT_RULES, PostingRules


class UnmappedCodesError(LookupError):
    """Charge codes of a batch have no mapping row; nothing may be posted."""


def _lease_keys(accounts: DataFrame) -> DataFrame:
    return accounts.select(strip_code("charge_code").alias("_map_code")).distinct()


def _pass_on_keys(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("charge_code").alias("_map_code")).distinct()


def unmapped_lease_lines(lines: DataFrame, accounts: DataFrame, accounts_row_bound=None, rules=DEFAULT_RULES) -> DataFrame:
    """Lease lines whose stripped code equals no stripped mapping key, with ``code`` added."""
    x = lines.withColumn("code", strip_code("charge_code"))
    keys = bounded_broadcast(_lease_keys(accounts), accounts_row_bound, rules)
    return x.join(keys, x["code"].eqNullSafe(keys["_map_code"]), "left_anti")


def unmapped_pass_on_lines(lines: DataFrame, accounts: DataFrame, accounts_row_bound=None, rules=DEFAULT_RULES) -> DataFrame:
    """Pass-on lines whose exact code equals no mapping key."""
    keys = bounded_broadcast(_pass_on_keys(accounts), accounts_row_bound, rules)
    return lines.join(keys, lines["charge_code"].eqNullSafe(keys["_map_code"]), "left_anti")


def flag_mapped(feed: str, lines: DataFrame, accounts: DataFrame, accounts_row_bound=None, rules=DEFAULT_RULES) -> DataFrame:
    """Lines with a boolean ``mapped``: whether any mapping key equals the line's code (stripped
    for lease, exact for pass-on; a null code is mapped only by a null key).  One broadcast
    lookup, no shuffle."""
    if feed == LEASE:
        code = strip_code("charge_code")
        keys = _lease_keys(accounts)
    else:
        code = F.col("charge_code")
        keys = _pass_on_keys(accounts)
    keys = bounded_broadcast(keys.withColumn("_hit", F.lit(True)), accounts_row_bound, rules)
    x = lines.withColumn("_line_code", code)
    j = x.join(keys, x["_line_code"].eqNullSafe(keys["_map_code"]), "left")
    return j.withColumn("mapped", F.coalesce("_hit", F.lit(False))).drop("_line_code", "_map_code", "_hit")


def unmapped_lease_codes(lines: DataFrame, accounts: DataFrame, accounts_row_bound=None, rules=DEFAULT_RULES) -> DataFrame:
    """Per batch, the lease codes missing from the mapping with their lines and kroner."""
    return (
        unmapped_lease_lines(lines, accounts, accounts_row_bound, rules)
        .groupBy("batch_id", "code")
        .agg(F.count(F.lit(1)).alias("lines"), sum_or_zero("amount").alias("amount"))
    )


def unmapped_pass_on_codes(lines: DataFrame, accounts: DataFrame, accounts_row_bound=None, rules=DEFAULT_RULES) -> DataFrame:
    """Per batch, the pass-on codes missing from the mapping with their lines and kroner."""
    return (
        unmapped_pass_on_lines(lines, accounts, accounts_row_bound, rules)
        .groupBy("batch_id", "charge_code")
        .agg(F.count(F.lit(1)).alias("lines"), sum_or_zero("amount").alias("amount"))
    )


def mapping_check(
    lease_lines: DataFrame,
    pass_on_lines: DataFrame,
    lease_accounts: DataFrame,
    pass_on_accounts: DataFrame,
    lease_bound=None,
    pass_on_bound=None,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """One row per batch, feed and missing code (pass-on codes written as decimal digits).

    Each code of a batch is looked up once, not on every line that has it.  The lookup is an outer join,
    as Spark would move an anti join back to the lines."""

    def missing(feed: str, lines: DataFrame, code: Column, accounts: DataFrame, bound) -> DataFrame:
        codes = lines.select("batch_id", "charge_code").distinct()
        unmapped = flag_mapped(feed, codes, accounts, bound, rules).where(~F.col("mapped"))
        return unmapped.select("batch_id", F.lit(feed).alias("feed"), code.alias("code"))

    lease = missing(LEASE, lease_lines, strip_code("charge_code"), lease_accounts, lease_bound)
    pass_on = missing(PASS_ON, pass_on_lines, code_text("charge_code"), pass_on_accounts, pass_on_bound)
    return lease.unionByName(pass_on).distinct()


def require_mapped(missing: DataFrame) -> None:
    """Stop the run when any code is missing, naming each missing code once."""
    codes = missing.select("feed", "code").distinct().orderBy("feed", "code")
    lines = [f"{r['feed']}: {'<null>' if r['code'] is None else r['code']}" for r in codes.toLocalIterator()]
    if lines:
        raise UnmappedCodesError("charge codes missing in the mapping:\n" + "\n".join(lines))


def with_reject_reason(
    feed: str,
    lines_with_units: DataFrame,
    accounts: DataFrame,
    accounts_row_bound=None,
    rules: PostingRules = DEFAULT_RULES,
    by_vehicle: bool = False,
) -> DataFrame:
    """Lines with the first ``reason`` that keeps them out of every account group, null if none does.

    ``no_unit``: the cost centre gives no unit; ``null_key``: another charge key is null (postings split
    by vehicle need the vehicle too);
    ``no_account``: no mapping row with every account field filled matches the code.
    """
    if feed == LEASE:
        spec = LEASE_FEED
        x = lines_with_units.withColumn("_code", strip_code("charge_code"))
        keys = strip_code("charge_code")
        other_keys = ["invoice_no", "_code", "vat_code", "customer_no"]
    else:
        spec = PASS_ON_BY_VEHICLE_FEED if by_vehicle else PASS_ON_FEED
        x = lines_with_units.withColumn("_code", F.col("charge_code"))
        keys = F.col("charge_code")
        other_keys = [k if k != "charge_code" else "_code" for k in spec.charge_keys if k != "unit"]
    complete = F.lit(True)
    for c in spec.account_fields:
        complete = complete & F.col(c).isNotNull()
    good = accounts.where(complete).select(keys.alias("_good_code")).distinct()
    good = bounded_broadcast(good, accounts_row_bound, rules)
    j = x.join(good, x["_code"] == good["_good_code"], "left")
    null_key = F.lit(False)
    for c in other_keys:
        null_key = null_key | F.col(c).isNull()
    reason = (
        F.when(F.col("unit").isNull(), F.lit("no_unit"))
        .when(null_key, F.lit("null_key"))
        .when(F.col("_good_code").isNull(), F.lit("no_account"))
    )
    return j.withColumn("reason", reason).select(*lines_with_units.columns, "reason")


def rejected_lines(
    feed: str,
    lines_with_units: DataFrame,
    accounts: DataFrame,
    accounts_row_bound=None,
    rules: PostingRules = DEFAULT_RULES,
    by_vehicle: bool = False,
) -> DataFrame:
    """Lines that contribute to no account group, with the first reason that drops them."""
    lines = with_reject_reason(feed, lines_with_units, accounts, accounts_row_bound, rules, by_vehicle)
    return lines.where(F.col("reason").isNotNull()).select(
        F.lit(feed).alias("feed"), "batch_id", "row_no", "invoice_no", "reason", "amount", "vat"
    )
