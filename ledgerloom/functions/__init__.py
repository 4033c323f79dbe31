"""Scalar business rules as native Spark Column expressions (no Python UDFs)."""

from ledgerloom.functions.calendar import (
    accrual_start,
    batch_month,
    batch_posting_date,
    invoice_period,
    month_prefix,
    months_between_periods,
    next_month,
    period_month,
    is_prepaid,
)
from ledgerloom.functions.money import (
    balancing_segment,
    gross_amount,
    net_from_vat,
    sum_or_zero,
    tax_code,
)
from ledgerloom.functions.text import WHITESPACE, code_text, strip_code, vehicle_key

__all__ = [
    "WHITESPACE",
    "accrual_start",
    "balancing_segment",
    "batch_month",
    "batch_posting_date",
    "code_text",
    "gross_amount",
    "invoice_period",
    "is_prepaid",
    "month_prefix",
    "months_between_periods",
    "net_from_vat",
    "next_month",
    "period_month",
    "strip_code",
    "sum_or_zero",
    "tax_code",
    "vehicle_key",
]
