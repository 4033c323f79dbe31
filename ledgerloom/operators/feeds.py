"""Descriptions of the two invoice feeds, which differ only in keys, order and a few texts."""

from __future__ import annotations

from dataclasses import dataclass

LEASE = "lease"
PASS_ON = "pass_on"


@dataclass(frozen=True)
class FeedSpec:
    name: str
    # Keys of the per-charge sums; a line with a null in any of them is not posted.
    charge_keys: tuple[str, ...]
    # Mapping fields that become group keys of the account totals.
    account_fields: tuple[str, ...]
    # Keys of the account totals (the posting lines), batch excluded.
    group_keys: tuple[str, ...]
    # Order of posting lines within an invoice (a total order over the group keys).
    line_order: tuple[str, ...]
    # Whether lines billed for next month are accrued (lease only).
    accrues: bool
    # Spark date pattern of the balancing comment's month, before the suffix.
    balancing_month_pattern: str
    # Whether each posting line carries its vehicle.
    by_vehicle: bool = False


_ACCOUNTS = ("account", "account_name", "process", "process_name", "account_text")

LEASE_FEED = FeedSpec(
    name=LEASE,
    charge_keys=("unit", "invoice_no", "code", "prepaid", "vat_code", "customer_no"),
    account_fields=_ACCOUNTS,
    group_keys=("unit", "invoice_no", "prepaid") + _ACCOUNTS + ("vat_code", "customer_no"),
    # unit, prepaid lines first, then the account fields, VAT code and customer.
    line_order=("unit", "-prepaid") + _ACCOUNTS + ("vat_code", "customer_no"),
    accrues=True,
    balancing_month_pattern="yyyy - MM",
)

PASS_ON_FEED = FeedSpec(
    name=PASS_ON,
    charge_keys=("unit", "customer_no", "charge_code", "vat_code", "invoice_no"),
    account_fields=("charge_desc",) + _ACCOUNTS,
    group_keys=("unit", "customer_no", "vat_code", "invoice_no", "charge_desc") + _ACCOUNTS,
    line_order=(
        "account_text",
        "unit",
        "customer_no",
        "vat_code",
        "charge_desc",
        "account",
        "account_name",
        "process",
        "process_name",
    ),
    accrues=False,
    balancing_month_pattern="yyyy_MM",
)

PASS_ON_BY_VEHICLE_FEED = FeedSpec(
    name=PASS_ON,
    charge_keys=PASS_ON_FEED.charge_keys + ("vehicle",),
    account_fields=PASS_ON_FEED.account_fields,
    group_keys=PASS_ON_FEED.group_keys + ("vehicle",),
    line_order=PASS_ON_FEED.line_order + ("vehicle",),
    accrues=False,
    balancing_month_pattern="yyyy_MM",
    by_vehicle=True,
)
