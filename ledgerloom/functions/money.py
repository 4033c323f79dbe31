"""Amount rules: net from VAT, gross, tax codes and balancing segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.rules import DEFAULT_RULES, PostingRules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_or_zero(c: Column | str, type_: str = "decimal(28,2)") -> Column:
    """Sum that skips nulls and gives 0 for a group without any value."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(type_)


def net_from_vat(
    amount: Column | str,
    vat: Column | str,
    vat_code: Column | str,
    rules: PostingRules = DEFAULT_RULES,
) -> Column:
    """Net amount derived from the VAT: ``vat * 4`` for 25 % VAT, ``vat / 0.12`` for 12 % VAT,
    otherwise the invoiced amount.  Every branch is rounded half-up to ``rules.net_scale``."""
    t = rules.net_type
    code = _col(vat_code)
    v = _col(vat)
    return (
        F.when(code == rules.vat_code_25, (v * F.lit(rules.vat_multiplier_25)).cast(t))
        .when(code == rules.vat_code_12, (v / F.lit(rules.vat_divisor_12)).cast(t))
        .otherwise(_col(amount).cast(t))
    )


def gross_amount(net: Column | str, vat: Column | str, rules: PostingRules = DEFAULT_RULES) -> Column:
    return (_col(net) + _col(vat)).cast(rules.net_type)


def tax_code(vat_code: Column | str, rules: PostingRules = DEFAULT_RULES) -> Column:
    code = _col(vat_code)
    return (
        F.when(code == rules.vat_code_25, F.lit(rules.tax_code_25))
        .when(code == rules.vat_code_12, F.lit(rules.tax_code_12))
        .otherwise(F.lit(rules.tax_code_other))
        .cast("int")
    )


def balancing_segment(customer_no: Column | str, rules: PostingRules = DEFAULT_RULES) -> Column:
    """Balancing segment selected by a customer number; a null customer gets the default."""
    return F.when(
        _col(customer_no) == rules.special_customer, F.lit(rules.special_segment)
    ).otherwise(F.lit(rules.default_segment))
