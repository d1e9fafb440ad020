"""One outcome label per line, from the first rule that holds.

Rules, in order: bad supplier id, duplicate, zero final tax (data quality);
the strongest match stage (stage 5 outranks stage 4); which ledger shows more
tax when stage 1 or 2 found a counterpart that differs; else one-sided.  The
label texts are kept exactly as reports and downstream users know them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermatch.operators.ordinals import SIDE
from ledgermatch.operators.prepare import REGISTER

# Data-quality labels.
GSTIN_ERROR = "GSTIN_Number_Error"
DUPLICATE = "Duplicate_Invoice"
ZERO_TAX = "Total_Tax_Value_is_Zero"

# The two zero-tax causes that the zero label hides (diagnostics only).
NEGATIVE_TAX = "Total_Tax_is_Negative"
NUMBER_WRONG = "Invoice_number_Wrong"

# Match labels by stage; stage 5 is labelled 4 and stage 4 is labelled 5.
STAGE_LABELS = {
    1: "1_Completely_Matched",
    2: "2_Conditionally_Matched",
    3: "3_Taxablevalue_Tax_Matched",
    5: "4_GSTIN+TotalTaxSum_Tax_Matched",
    4: "5_GSTIN_Only_Tax_Matched",
}

# Labels for a counterpart that differs.
EXCESS_IN_PORTAL = "Excess_Tax_in_Portal"
EXCESS_IN_INVOICE = "Excess_Tax_in_Invoice"

# One-sided labels (spelling as reported).
REGISTER_ONLY = "Available_in_Purchse_register_Not_in_Portal"
PORTAL_ONLY = "Available_in_Portal_Not_In_Purchse_register"

GRAND_TOTAL = "GrandTotal"


def is_register() -> Column:
    return F.col(SIDE) == F.lit(REGISTER)


def label_data_quality() -> Column:
    """Bad id, duplicate or zero final tax; null when none applies."""
    return (
        F.when(~F.col("valid_id"), F.lit(GSTIN_ERROR))
        .when(F.col("dup1") | F.col("dup2"), F.lit(DUPLICATE))
        .when(F.col("tax2") == 0, F.lit(ZERO_TAX))
    )


def label_match_tier(stages=(1, 2, 3, 5, 4)) -> Column:
    """The strongest stage that matched the line; null if none."""
    label = None
    for stage in stages:
        cond, text = F.col(f"s{stage}_matched"), F.lit(STAGE_LABELS[stage])
        label = F.when(cond, text) if label is None else label.when(cond, text)
    return label


def _excess(stage: int) -> Column:
    other, diff = F.col(f"s{stage}_other"), F.col(f"s{stage}_diff")
    portal_more = F.when(is_register(), diff < 0).otherwise(diff > 0)
    return F.when(
        (other != 0) & (diff != 0),
        F.when(portal_more, F.lit(EXCESS_IN_PORTAL)).otherwise(F.lit(EXCESS_IN_INVOICE)),
    )


def label_excess_tax(stages=(1, 2)) -> Column:
    """Which ledger shows more tax, from stage 1's difference, else stage 2's; null otherwise."""
    return F.coalesce(*[_excess(s) for s in stages])


def label_one_sided() -> Column:
    return F.when(is_register(), F.lit(REGISTER_ONLY)).otherwise(F.lit(PORTAL_ONLY))


def final_remarks(match_stages=(1, 2, 3, 5, 4), excess_stages=(1, 2)) -> Column:
    """First rule that holds: data quality, match tier, excess tax, one-sided."""
    return F.coalesce(
        label_data_quality(),
        label_match_tier(match_stages),
        label_excess_tax(excess_stages),
        label_one_sided(),
    )


def zero_reason() -> Column:
    """Why the final tax is zero: missing number, duplicate, negative tax, else zero tax."""
    return (
        F.when(F.col("tax2") != 0, F.lit(None).cast("string"))
        .when(F.col("invoice_missing"), F.lit(NUMBER_WRONG))
        .when(F.col("dup1") | F.col("dup2"), F.lit(DUPLICATE))
        .when(F.col("raw_tax") < 0, F.lit(NEGATIVE_TAX))
        .otherwise(F.lit(ZERO_TAX))
    )
