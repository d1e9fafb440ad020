"""The five match stages.

Every line goes through every stage and nothing is removed once matched.  A
stage groups the lines of both ledgers by its key; per side it takes the key's
total tax ``T``, its line count ``n`` and the line's position ``k`` (by
``row_id``).  Each stage adds ``sN_own``, ``sN_other``, ``sN_diff`` and
``sN_matched`` (plus ``sN_k``, ``sN_n_own``, ``sN_n_other`` and
``sN_t_other`` for the diagnostics that need them).

How the counterpart total is formed differs by stage:

* stages 1 and 2: ``other`` is ``T_other`` when ``k <= n_other``, else
  ``n_other * T_other``; 0 when the other side has no line in the key;
* stages 3 and 5: only lines unmatched by earlier stages take part; ``own`` is
  null for the others, and ``other`` is ``T_other`` when the other side has a
  taking-part line whose position is at most ``n_own``;
* stage 4: ``other`` is ``T_other`` when ``k <= n_other``, else the mean
  ``other`` of this side's paired lines of the same supplier in any year.

A line matches when ``other`` is non-zero and ``-t <= own - other <= t``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions.amounts import within_tolerance
from ledgermatch.operators.ordinals import SIDE
from ledgermatch.operators.prepare import (
    ReconcileOptions,
    flag_normalized_duplicates,
    positions,
    step,
)

STAGE_KEYS = {
    1: ("run_key", "ctinno_key", "invoiceno_key"),
    2: ("run_key", "ctinno_key", "norm", "FY"),
    3: ("run_key", "ctinno_key", "tv", "FY"),
    4: ("run_key", "ctinno_key", "FY"),
    5: ("run_key", "ctinno_key", "T1", "FY"),
}

# Stage order in which a line's match label is decided: stage 5 outranks stage 4.
LABEL_ORDER = (1, 2, 3, 5, 4)


def _positions(rows: DataFrame, stage: int, value: str, options: ReconcileOptions, **kw) -> DataFrame:
    return positions(rows, STAGE_KEYS[stage], options, value=value, prefix=f"s{stage}_", **kw)


def _counterpart_total(stage: int):
    k, n_other, t_other = (F.col(f"s{stage}_{c}") for c in ("k", "n_other", "t_other"))
    return (
        F.when(n_other == 0, F.lit(0).cast("long"))
        .when(k <= n_other, t_other)
        .otherwise(n_other * t_other)
    )


def stage_matches(stage: int, own: Column, other: Column, tolerance: float | Column) -> Column:
    """Whether a line matches in a stage, given both totals; duplicates cannot match in stages 1 and 2."""
    matches = within_tolerance(own, other, tolerance)
    for duplicate in {1: ("dup1",), 2: ("dup1", "dup2")}.get(stage, ()):
        matches = ~F.col(duplicate) & matches
    return matches


def match_exact_invoice(rows: DataFrame, options: ReconcileOptions = ReconcileOptions()) -> DataFrame:
    """Stage 1 on (supplier, raw invoice number) with ``tax1``; repeats (``dup1``) cannot match.

    Also adds ``T1``, the line's own stage-1 total, which keys stage 5.
    """
    out = _positions(rows, 1, "tax1", options)
    own, other = F.col("s1_t_own"), _counterpart_total(1)
    return out.withColumns(
        {
            "s1_own": own,
            "s1_other": other,
            "s1_diff": own - other,
            "s1_matched": stage_matches(1, own, other, options.tolerance),
            "T1": own,
        }
    ).drop("s1_t_own")


def match_normalized_invoice(rows: DataFrame, options: ReconcileOptions = ReconcileOptions()) -> DataFrame:
    """Stage 2 on (supplier, normalized number, fiscal year) with ``tax2``; no duplicate can match."""
    out = _positions(rows, 2, "tax2", options)
    own, other = F.col("s2_t_own"), _counterpart_total(2)
    return out.withColumns(
        {
            "s2_own": own,
            "s2_other": other,
            "s2_diff": own - other,
            "s2_matched": stage_matches(2, own, other, options.tolerance),
        }
    ).drop("s2_t_own")


def _match_remaining(rows: DataFrame, stage: int, eligible, options: ReconcileOptions) -> DataFrame:
    flag = f"s{stage}_eligible"
    out = _positions(rows.withColumn(flag, eligible), stage, "tax2", options, eligible=flag)
    own = F.when(F.col(flag), F.col(f"s{stage}_t_own"))
    other = F.when(F.col(f"s{stage}_k_elig_other") <= F.col(f"s{stage}_n_own"), F.col(f"s{stage}_t_other"))
    return out.withColumns(
        {
            f"s{stage}_own": own,
            f"s{stage}_other": other,
            f"s{stage}_diff": own - other,
            f"s{stage}_matched": within_tolerance(own, other, options.tolerance),
        }
    ).drop(flag, f"s{stage}_t_own", f"s{stage}_k_elig_other")


def match_taxable_value(rows: DataFrame, options: ReconcileOptions = ReconcileOptions()) -> DataFrame:
    """Stage 3 on (supplier, rounded taxable value, fiscal year) for lines stages 1-2 left unmatched."""
    return _match_remaining(rows, 3, ~F.col("s1_matched") & ~F.col("s2_matched"), options)


def match_invoice_total(rows: DataFrame, options: ReconcileOptions = ReconcileOptions()) -> DataFrame:
    """Stage 5 on (supplier, stage-1 own total, fiscal year) for lines stages 1-3 left unmatched."""
    eligible = ~F.col("s1_matched") & ~F.col("s2_matched") & ~F.col("s3_matched")
    return _match_remaining(rows, 5, eligible, options)


def _supplier_mean_of_paired(buckets: DataFrame, options: ReconcileOptions) -> DataFrame:
    """Adds ``s4_supplier_mean``: mean counterpart total of this side's paired lines of the supplier.

    Works on the small per-(key, bucket, side) table: a key has
    ``min(n_own, n_other)`` paired lines on a side, each with ``T_other``.
    """
    supplier = ["run_key", "ctinno_key", SIDE, *options.version_key]
    paired = F.least("s4_n_own", "s4_n_other")
    per_key = buckets.filter(F.col("__off") == 0).select(
        *supplier, paired.alias("__p"), (paired * F.col("s4_t_other")).alias("__ps")
    )
    means = per_key.groupBy(*supplier).agg(
        (F.sum("__ps") / F.when(F.sum("__p") > 0, F.sum("__p"))).cast("double").alias("s4_supplier_mean")
    )
    return buckets.join(means, on=supplier, how="left")


def match_supplier_year(rows: DataFrame, options: ReconcileOptions = ReconcileOptions()) -> DataFrame:
    """Stage 4 on (supplier, fiscal year); unpaired lines borrow the supplier's mean from other years."""
    out = _positions(rows, 4, "tax2", options, extend=partial(_supplier_mean_of_paired, options=options))
    own = F.col("s4_t_own").cast("double")
    paired = F.col("s4_k") <= F.col("s4_n_other")
    if options.windowed:
        supplier = Window.partitionBy("run_key", "ctinno_key", SIDE, *options.version_key)
        mean = F.avg(F.when(paired, F.col("s4_t_other"))).over(supplier)
        out = out.withColumn("s4_supplier_mean", mean.cast("double"))
    other = F.when(paired, F.col("s4_t_other").cast("double")).otherwise(F.col("s4_supplier_mean"))
    return out.withColumns(
        {
            "s4_own": F.col("s4_t_own"),
            "s4_other": other,
            "s4_diff": own - other,
            "s4_matched": within_tolerance(own, other, options.tolerance),
        }
    ).drop("s4_t_own", "s4_supplier_mean")


def drop_positions(rows: DataFrame, stage: int) -> DataFrame:
    """Drop a stage's positions and counts once its own/other/diff/matched are set."""
    return rows.drop(*[f"s{stage}_{c}" for c in ("k", "n_own", "n_other", "t_other")])


def run_stages(rows: DataFrame, options: ReconcileOptions = ReconcileOptions()) -> DataFrame:
    """Stage 1, the normalized duplicate check, then stages 2 to 5, in the order they depend on.

    Each stage keeps ``own``, ``other``, ``diff`` and ``matched``; positions
    and counts are dropped so that later shuffles stay narrow.
    """
    rows = step(drop_positions(match_exact_invoice(rows, options), 1), "stage1", options)
    rows = step(flag_normalized_duplicates(rows, options), "normalized_duplicates", options)
    rows = step(drop_positions(match_normalized_invoice(rows, options), 2), "stage2", options)
    rows = step(drop_positions(match_taxable_value(rows, options), 3), "stage3", options)
    rows = step(drop_positions(match_supplier_year(rows, options), 4), "stage4", options)
    return drop_positions(match_invoice_total(rows, options), 5)
