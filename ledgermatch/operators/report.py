"""Report tables built from the labelled ledger.

The two pivots put each ledger's tax in its own column with conditional sums
(one aggregation, one shuffle, map-side partial sums) and add one grand-total
row per run with grouping sets rather than a rollup, which would also add
subtotals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.labels import GRAND_TOTAL
from ledgermatch.operators.ordinals import SIDE
from ledgermatch.operators.prepare import PORTAL, REGISTER


def side_sum(col: str, side: str) -> Column:
    """Sum of ``col`` over one ledger's lines; 0 where that ledger has none."""
    return F.coalesce(F.sum(F.when(F.col(SIDE) == side, F.col(col))), F.lit(0)).cast("long")


def side_count(side: str) -> Column:
    return F.count(F.when(F.col(SIDE) == side, F.lit(1))).cast("long")


def pivot_with_grand_total(
    labelled: DataFrame,
    keys: Sequence[str],
    *,
    per: Sequence[str] = ("run_id",),
    value: str = "totaltax",
) -> DataFrame:
    """Tax per ``keys`` with one column per ledger, plus one ``GrandTotal`` row per ``per`` group.

    On the total row the first key is ``GrandTotal`` and the other keys are empty text.
    """
    per, keys = list(per), list(keys)
    grouped = labelled.groupingSets([[*per, *keys], per], *per, *keys).agg(
        side_sum(value, REGISTER).alias("Invoice"),
        side_sum(value, PORTAL).alias("Portal"),
        F.grouping(keys[0]).alias("__total"),
    )
    key_cols = [
        F.when(F.col("__total") == 1, F.lit(GRAND_TOTAL if i == 0 else "")).otherwise(F.col(k)).alias(k)
        for i, k in enumerate(keys)
    ]
    return grouped.select(*per, *key_cols, "Invoice", "Portal")


def order_report(pivot: DataFrame, keys: Sequence[str], per: Sequence[str] = ("run_id",)) -> DataFrame:
    """Rows of each run together, sorted by the keys with the total row last, for writing.

    Rows are dealt by ranges of run and key, so a large run spreads over several
    tasks whose files follow each other in order.
    """
    is_total = (F.col(keys[0]) == GRAND_TOTAL) & (F.col(keys[-1]) == "")
    order = [*map(F.col, per), is_total.asc(), *map(F.col, keys)]
    return pivot.repartitionByRange(*order).sortWithinPartitions(*order)


def pivot_by_invoice(labelled: DataFrame, per: Sequence[str] = ("run_id",)) -> DataFrame:
    """Tax per label, supplier and invoice number, one column per ledger, plus the grand total."""
    return pivot_with_grand_total(labelled, ["Final_Remarks", "ctinno", "invoiceno"], per=per)


def pivot_by_year(labelled: DataFrame, per: Sequence[str] = ("run_id",)) -> DataFrame:
    """Tax per label and fiscal year, one column per ledger, plus the grand total."""
    return pivot_with_grand_total(labelled, ["Final_Remarks", "FY"], per=per)


def label_totals(labelled: DataFrame) -> DataFrame:
    """Per label: line counts and tax totals of each ledger."""
    return labelled.groupBy("Final_Remarks").agg(
        side_count(REGISTER).alias("register_lines"),
        side_count(PORTAL).alias("portal_lines"),
        side_sum("totaltax", REGISTER).alias("Invoice"),
        side_sum("totaltax", PORTAL).alias("Portal"),
    )
