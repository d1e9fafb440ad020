"""Tax amounts: totals, rounding and the tolerance test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(18,2)"

# Largest absolute difference between the two ledgers' totals that still matches.
DEFAULT_TOLERANCE = 10


def total_tax(cgst: Column, sgst: Column, igst: Column) -> Column:
    """Central + state + integrated tax with missing components as 0 (cess is never part)."""
    zero = F.lit(0).cast(AMOUNT)
    return (F.coalesce(cgst, zero) + F.coalesce(sgst, zero) + F.coalesce(igst, zero)).cast(
        AMOUNT
    )


def round_amount(amount: Column) -> Column:
    """Round to whole rupees with ties to the even neighbour (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(amount, 0).cast("long")


def tax_difference(own: Column, other: Column) -> Column:
    """Own total minus the counterpart's; null when either is null."""
    return own - other


def within_tolerance(own: Column, other: Column, tolerance: float | Column = DEFAULT_TOLERANCE) -> Column:
    """True when the difference lies in [-tolerance, tolerance] and the counterpart is non-zero.

    A zero counterpart counts as absent; a null on either side is false.
    """
    diff = own - other
    return F.coalesce(diff.between(-tolerance, tolerance) & (other != 0), F.lit(False))
