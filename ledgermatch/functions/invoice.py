"""Invoice numbers and supplier ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fiscal-year fragments removed from invoice numbers, in the order they are tried.
# A fragment is removed only when the untouched number contains it.
YEAR_TOKENS = (
    "2017-18",
    "2017-2018",
    "2018-19",
    "2018-2019",
    "/1718",
    "/1819",
    "/17-18",
    "17-18/",
    "17-18",
    "18-19",
    "/2017",
    "/2018",
    "/2019",
)

# Separators deleted after the year fragments.
SEPARATORS = "-/&"

# Length of a well-formed GSTIN.
GSTIN_LENGTH = 15


def strip_invoice_tokens(invoiceno: Column) -> Column:
    """Delete ASCII spaces and letters, then fiscal-year fragments, then separators.

    Other white space, Unicode letters and other punctuation stay.
    """
    current = F.regexp_replace(invoiceno, "[ A-Za-z]", "")
    for token in YEAR_TOKENS:
        found = F.when(invoiceno.contains(token), F.lit(token)).otherwise(F.lit(""))
        current = F.replace(current, found, F.lit(""))
    return F.translate(current, SEPARATORS, "")


def normalize_invoice_no(invoiceno: Column) -> Column:
    """Stripped number without leading zeros; a missing number gives ``'0'``.

    The text ``'0'``, ``'000'`` and all-letter numbers give the empty string.
    """
    return F.coalesce(F.regexp_replace(strip_invoice_tokens(invoiceno), "^0+", ""), F.lit("0"))


def valid_gstin(ctinno: Column) -> Column:
    """True exactly when the id has 15 characters; no trimming, pattern or checksum; null is false."""
    return F.coalesce(F.length(ctinno) == GSTIN_LENGTH, F.lit(False))
