"""Reconciling several versions of the same ledgers in one pass.

A correction, or lines that arrive late, change only some suppliers' lines, and
every key starts with (run, supplier).  So only the lines of those suppliers are
reconciled again: each version's lines get a number, and all versions go through
the stages together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.labels import final_remarks
from ledgermatch.operators.matching import (
    drop_positions,
    match_exact_invoice,
    match_invoice_total,
    match_normalized_invoice,
    match_supplier_year,
    match_taxable_value,
    stage_matches,
)
from ledgermatch.operators.ordinals import SIDE
from ledgermatch.operators.prepare import (
    SUPPLIER_KEY,
    ReconcileOptions,
    by_supplier_size,
    clean_steps,
    flag_normalized_duplicates,
    step,
)
from ledgermatch.operators.reconcile import label_lines
from ledgermatch.session import materialize

BEFORE, AFTER = 0, 1
VERSION = "version"


def lines_of_suppliers(rows: DataFrame, suppliers: DataFrame) -> DataFrame:
    """The lines whose (run, supplier) is listed in ``suppliers``.

    Each task keeps its part of the list in memory, so the lines need no sort.
    """
    return rows.join(suppliers.select(*SUPPLIER_KEY).distinct().hint("shuffle_hash"), list(SUPPLIER_KEY), "left_semi")


def compare_versions(rows: DataFrame, options: ReconcileOptions = ReconcileOptions()) -> DataFrame:
    """Label and final tax of each line before and after a change.

    ``rows`` are lines from :func:`~ledgermatch.operators.prepare.base_ledger` with
    ``version`` (``BEFORE`` or ``AFTER``), and hold every line of each supplier that the change
    touches.  Gives one row per line: ``remarks_before``, ``tax_before``,
    ``remarks_after`` and ``tax_after``, null where a version lacks the line.
    """
    rows = materialize(rows, "versions")
    labelled = by_supplier_size(rows, replace(options, version=VERSION), label_lines)

    def of(version: int, column: str) -> Column:
        return F.max(F.when(F.col(VERSION) == version, F.col(column)))

    return labelled.groupBy(SIDE, "run_id", "row_id").agg(
        of(BEFORE, "Final_Remarks").alias("remarks_before"),
        of(BEFORE, "tax2").alias("tax_before"),
        of(AFTER, "Final_Remarks").alias("remarks_after"),
        of(AFTER, "tax2").alias("tax_after"),
    )


def label_at_tolerances(tolerances: Sequence[int]) -> Callable[[DataFrame, ReconcileOptions], DataFrame]:
    """Steps for :func:`~ledgermatch.operators.prepare.by_supplier_size` that label each line once per tolerance.

    The totals of stages 1, 2 and 4 do not depend on the tolerance and are
    formed once.  Only then is each line repeated, with the column ``tolerance``.
    """

    def label(rows: DataFrame, options: ReconcileOptions) -> DataFrame:
        rows = step(drop_positions(match_exact_invoice(clean_steps(rows, options), options), 1), "stage1", options)
        rows = step(flag_normalized_duplicates(rows, options), "normalized_duplicates", options)
        rows = step(drop_positions(match_normalized_invoice(rows, options), 2), "stage2", options)
        rows = step(drop_positions(match_supplier_year(rows, options), 4), "stage4", options)
        rows = rows.withColumn("tolerance", F.explode(F.array(*[F.lit(t) for t in tolerances])))
        own = replace(options, version="tolerance", tolerance=F.col("tolerance"))
        rows = rows.withColumns(
            {f"s{stage}_matched": stage_matches(stage, F.col(f"s{stage}_own"), F.col(f"s{stage}_other"), own.tolerance) for stage in (1, 2, 4)}
        )
        rows = step(drop_positions(match_taxable_value(rows, own), 3), "stage3", own)
        return drop_positions(match_invoice_total(rows, own), 5).withColumn("Final_Remarks", final_remarks())

    return label
