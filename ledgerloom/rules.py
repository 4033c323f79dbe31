"""Business constants of the posting rules, kept in one frozen dataclass.

Every operator takes a ``PostingRules`` so that a ledger with other accounts or segments
can be posted without touching code.  The defaults are the rules of the lease ledger.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class PostingRules:
    # Customer number whose invoices post to the special balancing segment.
    special_customer: int = 99389
    special_segment: str = "000726"
    default_segment: str = "000020"
    # Account and process of the rounding-difference (balancing) line.
    balancing_account: str = "779000"
    balancing_process: str = "0000"
    # VAT codes: 2 is 25 % VAT (net = vat * 4), 4 is 12 % VAT (net = vat / 0.12).
    vat_code_25: int = 2
    vat_code_12: int = 4
    vat_multiplier_25: Decimal = Decimal("4")
    vat_divisor_12: Decimal = Decimal("0.12")
    # Tax codes written on posting lines for VAT codes 2 and 4; any other code posts 0.
    tax_code_25: int = 1
    tax_code_12: int = 13
    tax_code_other: int = 0
    # A balancing line whose absolute net exceeds this many kroner raises an alert.
    alert_threshold: Decimal = Decimal("100")
    # Decimal places of the derived net amount.
    net_scale: int = 6
    # Suffix of the balancing line's comment.
    balancing_suffix: str = "Ørediff"
    # Largest dimension (in rows) that is shipped to every executor as a broadcast.
    max_broadcast_rows: int = 2_000_000
    # Most lines of an invoice whose posting lines one task numbers; larger invoices are spread over tasks.
    max_invoice_rows: int = 2_000_000
    # Day of the month used as posting date when it is derived from a batch name.
    posting_day: int = 15

    @property
    def net_type(self) -> str:
        return f"decimal(28,{self.net_scale})"


DEFAULT_RULES = PostingRules()
