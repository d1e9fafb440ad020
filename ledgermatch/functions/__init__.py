"""Row-level column expressions: dates, amounts, invoice numbers, ids, HTML."""

from ledgermatch.functions.amounts import (
    round_amount,
    tax_difference,
    total_tax,
    within_tolerance,
)
from ledgermatch.functions.dates import fiscal_year, parse_invoice_date
from ledgermatch.functions.html import count_matching_elements, strip_inert_markup
from ledgermatch.functions.invoice import (
    normalize_invoice_no,
    strip_invoice_tokens,
    valid_gstin,
)

__all__ = [
    "count_matching_elements",
    "fiscal_year",
    "normalize_invoice_no",
    "parse_invoice_date",
    "round_amount",
    "strip_inert_markup",
    "strip_invoice_tokens",
    "tax_difference",
    "total_tax",
    "valid_gstin",
    "within_tolerance",
]
