"""What strict posting refuses: amounts that plain posting drops, multiplies or files under one of
several customers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import sum_or_zero
from ledgerloom.functions.text import code_text, strip_code
from ledgerloom.operators.feeds import LEASE, PASS_ON
from ledgerloom.operators.joins import bounded_broadcast, row_bound
from ledgerloom.operators.quality import mapping_fanout_codes


class StrictPostingError(ValueError):
    """A batch has lines that strict posting refuses; nothing may be posted."""


def _counted(rows: DataFrame, problem: str, subject: Column) -> DataFrame:
    keys = ["batch_id", "feed", F.lit(problem).alias("problem"), subject.cast("string").alias("subject")]
    return rows.groupBy(*keys).agg(F.sum("lines").alias("lines"), sum_or_zero("amount").alias("amount"))


def strict_problems(
    lease_lines: DataFrame, pass_on_lines: DataFrame, rejected: DataFrame, lease_accounts: DataFrame, pass_on_accounts: DataFrame
) -> DataFrame:
    """Per batch and feed, each problem with its lines and kroner.

    ``dropped_lines``: lines in ``rejected``, by reason.  ``repeated_key``: lines whose code has two or
    more mapping rows.  ``mixed_customers``: lines of invoices with two or more customers.  Lines are
    summed per code, customer and invoice before anything is compared.
    """
    columns = ["batch_id", "invoice_no", "customer_no", "amount"]
    lines = lease_lines.select(F.lit(LEASE).alias("feed"), strip_code("charge_code").alias("code"), *columns).unionByName(
        pass_on_lines.select(F.lit(PASS_ON).alias("feed"), code_text("charge_code").alias("code"), *columns)
    )
    sums = [F.count("*").alias("lines"), sum_or_zero("amount").alias("amount")]
    dropped = rejected.groupBy("batch_id", "feed", "reason").agg(*sums)

    repeated = mapping_fanout_codes(lease_accounts, pass_on_accounts).select("feed", "code")
    by_code = lines.groupBy("batch_id", "feed", "code").agg(*sums)
    bound = row_bound(lease_accounts) + row_bound(pass_on_accounts)
    multiplied = by_code.join(bounded_broadcast(repeated, bound), ["feed", "code"])

    known = lines.where(F.col("invoice_no").isNotNull() & F.col("customer_no").isNotNull())
    by_customer = known.groupBy("batch_id", "feed", "invoice_no", "customer_no").agg(*sums)
    by_invoice = by_customer.groupBy("batch_id", "feed", "invoice_no").agg(
        F.count("*").alias("customers"), F.sum("lines").alias("lines"), F.sum("amount").alias("amount")
    )
    parts = [
        _counted(dropped, "dropped_lines", F.col("reason")),
        _counted(multiplied, "repeated_key", F.col("code")),
        _counted(by_invoice.where("customers >= 2"), "mixed_customers", F.col("invoice_no")),
    ]
    return reduce(DataFrame.unionByName, parts)


def require_no_problems(problems: DataFrame) -> None:
    """Stop the run when there is any problem, naming every one."""
    ordered = problems.orderBy("feed", "problem", "subject")
    found = [f"{r['feed']}: {r['problem']} {r['subject']} ({r['lines']} lines, {r['amount']})" for r in ordered.toLocalIterator()]
    if found:
        raise StrictPostingError("strict posting refuses:\n" + "\n".join(found))
