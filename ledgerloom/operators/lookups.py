"""Dimension lookups: the cost-centre map, units on lines and ledger accounts on charge codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import strip_code
from ledgerloom.operators.joins import bounded_broadcast
from ledgerloom.rules import DEFAULT_RULES, PostingRules

LEASE_ACCOUNT_FIELDS = ["account", "account_name", "process", "process_name", "account_text"]
PASS_ON_ACCOUNT_FIELDS = ["charge_desc"] + LEASE_ACCOUNT_FIELDS


def cost_center_map(source: DataFrame, order_col: str = "row_no") -> DataFrame:
    """One row per (batch, cost centre): the unit of the cost centre's first sheet row.

    The first row wins even when its unit is null; a null cost centre is a key of its own.
    ``min_by`` is a partial aggregate, so a cost centre listed very often is combined on the
    map side, and repeated landed rows (identical copies) cannot change the result.
    """
    return source.groupBy("batch_id", "cost_center").agg(
        F.min_by("unit", order_col).alias("unit")
    ).select("cost_center", "unit", "batch_id")


def attach_units(
    lines: DataFrame,
    cc_map: DataFrame,
    map_row_bound: int | None = None,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Add ``unit`` from the same batch's cost-centre map.

    Null cost centres match a null map key; a miss gives a null unit and the row count is kept.
    """
    m = cc_map.select(
        F.col("batch_id").alias("_map_batch"),
        F.col("cost_center").alias("_map_cost_center"),
        F.col("unit"),
    )
    m = bounded_broadcast(m, map_row_bound, rules)
    cond = (lines["batch_id"] == m["_map_batch"]) & lines["cost_center"].eqNullSafe(
        m["_map_cost_center"]
    )
    return lines.join(m, cond, "left").drop("_map_batch", "_map_cost_center")


def normalized_lease_accounts(accounts: DataFrame) -> DataFrame:
    """Lease mapping with stripped keys and without the accrual column; repeats are kept."""
    return accounts.select(
        strip_code("charge_code").alias("charge_code"), *LEASE_ACCOUNT_FIELDS
    )


def attach_lease_accounts(
    lines: DataFrame,
    accounts: DataFrame,
    accounts_row_bound: int | None = None,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Lines with their stripped code and every matching lease mapping row.

    Codes match case-sensitively after stripping; a key with two mapping rows doubles the line,
    no match keeps one row with null account fields, and a null code matches nothing.
    """
    a = normalized_lease_accounts(accounts).withColumnRenamed("charge_code", "_map_code")
    a = bounded_broadcast(a, accounts_row_bound, rules)
    stripped = lines.withColumn("charge_code", strip_code("charge_code"))
    return stripped.join(a, stripped["charge_code"] == a["_map_code"], "left").drop("_map_code")


def attach_pass_on_accounts(
    lines: DataFrame,
    accounts: DataFrame,
    accounts_row_bound: int | None = None,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Lines with every pass-on mapping row of an equal code (exact, null matching nothing)."""
    a = accounts.select(
        F.col("charge_code").alias("_map_code"), *PASS_ON_ACCOUNT_FIELDS
    )
    a = bounded_broadcast(a, accounts_row_bound, rules)
    return lines.join(a, lines["charge_code"] == a["_map_code"], "left").drop("_map_code")
