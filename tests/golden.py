"""A hand-built pair of ledgers with the label every line must get.

Each case has its own supplier id; tax sits in igst.  The rows are invented for
the tests and pin the tolerance ends, the stage order, duplicates, zero tax and
the one-sided labels.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

BASE_DATE = "2018-06-15"

# (case, side, invoiceno, taxablevalue, tax, label, date override, rate override)
CASES = [
    (1, "R", "A1", 1000, 180, "L1", None, None),
    (1, "P", "A1", 1000, 190, "L1", None, None),
    (2, "R", "A1", 1000, 180, "XP", None, None),
    (2, "P", "A1", 1000, 191, "XP", None, None),
    (3, "R", "A1", 1000, 200, "XI", None, None),
    (3, "P", "A1", 1000, 180, "XI", None, None),
    (4, "R", "INV/007/2018-19", 1000, 180, "L2", None, None),
    (4, "P", "7", 1000, 180, "L2", None, None),
    (5, "R", "A1", 1000, 180, "L3", None, None),
    (5, "P", "B2", 1000, 185, "L3", None, None),
    (6, "R", "A1", 1000, 180, "L4", None, None),
    (6, "P", "B2", 1500, 180, "L4", None, None),
    (7, "R", "A1", 1000, 100, "L5", None, None),
    (7, "R", "A2", 2000, 200, "L5", None, None),
    (7, "P", "B9", 3000, 305, "L5", None, None),
    (8, "R", "A1", 1000, 180, "RONLY", None, None),
    (9, "P", "A1", 1000, 180, "PONLY", None, None),
    (10, "R", "A1", 1000, 180, "L1", None, None),
    (10, "R", "A1", 1000, 180, "DUP", None, None),
    (10, "P", "A1", 1000, 180, "L1", None, None),
    (11, "R", "A1", 1000, 180, "BADID", None, None),
    (12, "R", None, 1000, 180, "ZERO", None, None),
    (12, "R", "A2", -500, -90, "ZERO", None, None),
    (12, "R", "A3", 700, Decimal("0.5"), "ZERO", None, None),
    (13, "R", "A1", 100, 100, "L1", None, None),
    (13, "R", "A1", 200, 200, "L1", None, None),
    (13, "R", "A1", 300, 300, "L5", None, None),
    (13, "P", "A1", 250, 250, "L1", None, None),
    (13, "P", "A1", 350, 350, "L1", None, None),
    (14, "R", "A1", 1000, 180, "L1", "2018-03-31", None),
    (14, "P", "A1", 1000, 180, "L1", "2018-04-01", None),
    (15, "R", "A1", 1000, 500, "RONLY", "2017-06-15", None),
    (15, "R", "A2", 2000, 180, "L5", None, None),
    (15, "P", "B9", 3000, 180, "PONLY", "2017-06-15", None),
    (16, "R", "A-1", 1000, 180, "L1", None, None),
    (16, "R", "A/1", 1000, 180, "DUP", None, None),
    (16, "P", "A-1", 1000, 180, "L1", None, None),
    (17, "R", "A-1", 1000, 180, "XP", None, None),
    (17, "P", "1", 1200, 250, "XP", None, None),
    (18, "R", "A7", 1000, 360, "RONLY", None, None),
    (18, "R", "B1", 900, 180, "L1", None, None),
    (18, "P", "B1", 1000, 180, "L1", None, None),
    (18, "P", "B2", 1000, 180, "L3", None, None),
    (19, "R", "A1", 2000, 180, "L1", None, None),
    (19, "P", "A1", 1000, 90, "L1", None, None),
    (19, "P", "A1", 1000, 90, "L1", None, 9),
]

LABELS = {
    "BADID": "GSTIN_Number_Error",
    "DUP": "Duplicate_Invoice",
    "ZERO": "Total_Tax_Value_is_Zero",
    "L1": "1_Completely_Matched",
    "L2": "2_Conditionally_Matched",
    "L3": "3_Taxablevalue_Tax_Matched",
    "L4": "4_GSTIN+TotalTaxSum_Tax_Matched",
    "L5": "5_GSTIN_Only_Tax_Matched",
    "XP": "Excess_Tax_in_Portal",
    "XI": "Excess_Tax_in_Invoice",
    "RONLY": "Available_in_Purchse_register_Not_in_Portal",
    "PONLY": "Available_in_Portal_Not_In_Purchse_register",
}

COMPANY = "29AAAAA0000A1Z5"

REGISTER_SCHEMA = (
    "row_id bigint, run_id bigint, gstin string, invoice_date string, customer_name string, "
    "invoiceno string, ctinno string, taxablevalue decimal(18,2), cgst decimal(18,2), "
    "sgst decimal(18,2), igst decimal(18,2)"
)
PORTAL_SCHEMA = (
    "row_id bigint, run_id bigint, gstin string, ctinno string, invoiceno string, "
    "invoice_date date, rate decimal(18,2), taxablevalue decimal(18,2), igst decimal(18,2), "
    "cgst decimal(18,2), sgst decimal(18,2), cess decimal(18,2)"
)


def supplier(case: int) -> str:
    return "BAD" if case == 11 else f"27AAAAA{case:04d}A1Z5"


def golden_ledgers(spark: SparkSession, run_id: int = 1) -> tuple[DataFrame, DataFrame, dict]:
    """(register, portal, expected) where expected maps (side, row_id) to the label."""
    register, portal, expected = [], [], {}
    zero = Decimal("0")
    for case, side, number, value, tax, code, date, rate in CASES:
        day = date or BASE_DATE
        if side == "R":
            row_id = len(register) + 1
            register.append(
                (row_id, run_id, COMPANY, day, "Supplier", number, supplier(case),
                 Decimal(value), zero, zero, Decimal(tax))
            )
            expected[("Invoice", row_id)] = LABELS[code]
        else:
            row_id = len(portal) + 1
            portal.append(
                (row_id, run_id, COMPANY, supplier(case), number, dt.date.fromisoformat(day),
                 Decimal(rate or 18), Decimal(value), Decimal(tax), zero, zero, None)
            )
            expected[("Portal", row_id)] = LABELS[code]
    return (
        spark.createDataFrame(register, REGISTER_SCHEMA),
        spark.createDataFrame(portal, PORTAL_SCHEMA),
        expected,
    )
