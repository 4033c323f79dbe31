"""Month arithmetic for posting dates, billing periods and batch names.

A posting run has a posting date; the posting month and the month after it decide comments,
accruals and which lines are prepaid.  Batches are named ``yyyy-MM...`` after the month they
were delivered for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(d: Column | dt.date | str) -> Column:
    """A posting date given as a date, an ISO string or a date Column."""
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def next_month(d: Column | dt.date | str) -> Column:
    return F.add_months(as_date(d), 1)


def month_prefix(d: Column | dt.date | str, pattern: str = "yyyy_MM_") -> Column:
    """The month of ``d`` formatted with a Spark datetime pattern, e.g. ``2024_12_``."""
    return F.date_format(as_date(d), pattern)


def batch_month(batch_id: Column | str) -> Column:
    """The ``yyyy-MM`` month that a batch (workbook) name starts with."""
    return F.substring(_col(batch_id), 1, 7)


def batch_posting_date(batch_id: Column | str, day: int = 15) -> Column:
    """Posting date of a batch: the given day of the month named by the batch."""
    return F.make_date(
        F.substring(_col(batch_id), 1, 4).cast("int"),
        F.substring(_col(batch_id), 6, 2).cast("int"),
        F.lit(day),
    )


def period_month(period: Column | str) -> Column:
    """First day of the billing month a period starts with, or null when it does not start with
    a valid ``yyyyMM`` (six ASCII digits, month 01-12)."""
    p = _col(period)
    valid = p.rlike("^[0-9]{4}(0[1-9]|1[0-2])")
    return F.when(
        valid,
        F.make_date(F.substring(p, 1, 4).cast("int"), F.substring(p, 5, 2).cast("int"), F.lit(1)),
    )


def months_between_periods(later: Column, earlier: Column) -> Column:
    """Whole months from ``earlier`` to ``later`` (both first days of a month)."""
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    ).cast("int")


def invoice_period(period: Column | str) -> Column:
    """The billed month of a period as ``yyyy - MM``: characters 1-4, a separator, characters
    5-6.  No date validation: a malformed period gives a string no month equals."""
    p = _col(period)
    return F.concat(F.substring(p, 1, 4), F.lit(" - "), F.substring(p, 5, 2))


def is_prepaid(period: Column | str, posting_date: Column | dt.date | str) -> Column:
    """True exactly when the period's billed month is the month after the posting month.
    Past, later, malformed, short and null periods are not prepaid (never null)."""
    target = F.date_format(next_month(posting_date), "yyyy - MM")
    return F.coalesce(invoice_period(period) == target, F.lit(False))


def accrual_start(posting_date: Column | dt.date | str) -> Column:
    """Accrual start of a prepaid line: ``MM.MM.yyyy`` of the next month, the month written in
    place of the day as the ledger import expects it."""
    return F.date_format(next_month(posting_date), "MM.MM.yyyy")
