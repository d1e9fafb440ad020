"""End-to-end reconciliation of a purchase register against the tax portal.

``reconcile_detail`` returns one row per input line with every intermediate
value (cleaned amounts, duplicate flags, the five stages' totals and flags
and the final label); ``labelled_ledger`` keeps the reported columns.  The
plan is one lazy DataFrame: row-local cleaning, then one shuffle per key
(two duplicate keys and five stage keys), each split into bounded buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.amounts import AMOUNT
from ledgermatch.operators.labels import final_remarks
from ledgermatch.operators.matching import run_stages
from ledgermatch.operators.ordinals import SIDE
from ledgermatch.operators.prepare import (
    MISSING_TEXT,
    ReconcileOptions,
    base_ledger,
    by_supplier_size,
    clean_steps,
    portal_ledger,
    register_ledger,
    stack_ledgers,
)


def build_ledger(register: DataFrame, portal: DataFrame, options: ReconcileOptions = ReconcileOptions()) -> DataFrame:
    """Both ledgers stacked in the common layout (portal first)."""
    return stack_ledgers(
        portal_ledger(portal, strict_dates=options.strict_dates),
        register_ledger(register, strict_dates=options.strict_dates),
    )


def reconcile_detail(
    register: DataFrame, portal: DataFrame, options: ReconcileOptions = ReconcileOptions()
) -> DataFrame:
    """Every line of both ledgers with its cleaned values, stage results and ``Final_Remarks``."""
    return reconcile_stacked(build_ledger(register, portal, options), options)


def reconcile_stacked(ledger: DataFrame, options: ReconcileOptions = ReconcileOptions()) -> DataFrame:
    """As :func:`reconcile_detail` for an already stacked ledger."""
    return by_supplier_size(base_ledger(ledger, options), options, label_lines)


def label_lines(rows: DataFrame, options: ReconcileOptions) -> DataFrame:
    """All stages and ``Final_Remarks`` for lines that went through :func:`base_ledger`."""
    rows = run_stages(clean_steps(rows, options), options)
    return rows.withColumn("Final_Remarks", final_remarks())


def labelled_ledger(detail: DataFrame) -> DataFrame:
    """The reported columns: missing ids as ``'0'``, missing components as 0, components unzeroed."""
    zero = F.lit(0).cast(AMOUNT)
    return detail.select(
        "run_id",
        "row_id",
        SIDE,
        F.col("ctinno_key").alias("ctinno"),
        "FY",
        F.coalesce("gstin", F.lit(MISSING_TEXT)).alias("gstin"),
        "invoice_date",
        F.col("invoiceno_key").alias("invoiceno"),
        F.col("norm").alias("invoiceno_New1"),
        F.col("tv").alias("taxablevalue"),
        F.col("tax2").alias("totaltax"),
        "Final_Remarks",
        *[F.coalesce(c, zero).alias(c) for c in ("cgst", "sgst", "igst")],
    )


def reconcile(register: DataFrame, portal: DataFrame, options: ReconcileOptions = ReconcileOptions()) -> DataFrame:
    """The labelled ledger: one row per input line with one ``Final_Remarks``."""
    return labelled_ledger(reconcile_detail(register, portal, options))
