"""Reports built from the labelled ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.operators.labels import (
    EXCESS_IN_INVOICE,
    EXCESS_IN_PORTAL,
    PORTAL_ONLY,
    REGISTER_ONLY,
    STAGE_LABELS,
    label_data_quality,
    label_excess_tax,
    label_one_sided,
)
from ledgermatch.operators.matching import LABEL_ORDER
from ledgermatch.operators.ordinals import SIDE
from ledgermatch.operators.prepare import (
    PORTAL,
    REGISTER,
    ReconcileOptions,
    base_ledger,
    by_supplier_size,
    clean_steps,
    step,
)
from ledgermatch.operators.matching import match_exact_invoice as stage1
from ledgermatch.operators.prepare import flag_normalized_duplicates
from ledgermatch.operators.reconcile import labelled_ledger
from ledgermatch.operators.report import pivot_by_invoice as invoice_pivot
from ledgermatch.operators.report import pivot_by_year as year_pivot
from ledgermatch.operators.report import pivot_with_grand_total, side_count, side_sum
from ledgermatch.operators.versions import label_at_tolerances
from ledgermatch.plans.ledger import detail, ledger, labelled_lines

TOP_SUPPLIERS = 20


def is_matched_label() -> Column:
    """Labels of a match stage start with a digit (1_ to 5_)."""
    return F.col("Final_Remarks").rlike("^[0-9]")


def pivot_by_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregation report: tax per label, supplier and number per ledger, and a grand total per run."""
    return invoice_pivot(labelled_lines(spark, data_dir))


def pivot_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary report: tax per label and fiscal year per ledger, and a grand total per run."""
    return year_pivot(labelled_lines(spark, data_dir))


def label_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and tax per run, ledger and label."""
    return labelled_lines(spark, data_dir).groupBy("run_id", SIDE, "Final_Remarks").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("totaltax").cast("long").alias("tax")
    )


def one_sided_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines found in one ledger only, for follow-up with suppliers."""
    rows = labelled_lines(spark, data_dir).filter(F.col("Final_Remarks").isin(REGISTER_ONLY, PORTAL_ONLY))
    return rows.select(
        SIDE, "row_id", "run_id", "ctinno", "invoiceno", "invoice_date", "FY", "taxablevalue", "totaltax"
    )


def _supplier_status(labelled: DataFrame) -> DataFrame:
    matched = is_matched_label()
    return labelled.groupBy("run_id", "ctinno").agg(
        side_sum("totaltax", REGISTER).alias("register_tax"),
        side_sum("totaltax", PORTAL).alias("portal_tax"),
        F.coalesce(F.sum(F.when(matched & (F.col(SIDE) == REGISTER), F.col("totaltax"))), F.lit(0))
        .cast("long")
        .alias("matched_register"),
        F.coalesce(F.sum(F.when(matched & (F.col(SIDE) == PORTAL), F.col("totaltax"))), F.lit(0))
        .cast("long")
        .alias("matched_portal"),
    ).withColumn("gap", F.col("register_tax") - F.col("portal_tax"))


def supplier_reconciliation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and supplier: each ledger's tax, the matched part and the gap."""
    return _supplier_status(labelled_lines(spark, data_dir))


def top_mismatch_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 suppliers per run with the largest unmatched tax gap.

    The rank filter lets Spark keep only each partition's best 20 per run
    before the shuffle, so a run with many suppliers never lands whole in one task.
    """
    status = _supplier_status(labelled_lines(spark, data_dir))
    unmatched = F.abs(
        (F.col("register_tax") - F.col("matched_register")) - (F.col("portal_tax") - F.col("matched_portal"))
    )
    scored = status.select("run_id", "ctinno", unmatched.alias("unmatched"))
    order = Window.partitionBy("run_id").orderBy(F.desc("unmatched"), F.asc_nulls_last("ctinno"))
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= TOP_SUPPLIERS)
    return ranked.select("run_id", F.col("rank").cast("int"), "ctinno", "unmatched")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per run: its company, line counts, tax per ledger and matched share of register tax."""
    base = detail(spark, data_dir)
    labelled = base.select(
        "run_id", SIDE, F.col("gstin").alias("raw_gstin"), F.col("tax2").alias("totaltax"), "Final_Remarks"
    )
    per_gstin = (
        labelled.filter(F.col("raw_gstin").isNotNull())
        .groupBy("run_id", "raw_gstin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Most lines first, then the smallest text.
    company = per_gstin.groupBy("run_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("raw_gstin"))).getField("raw_gstin").alias("gstin")
    )
    matched = is_matched_label() & (F.col(SIDE) == REGISTER)
    totals = labelled.groupBy("run_id").agg(
        side_count(REGISTER).alias("register_lines"),
        side_count(PORTAL).alias("portal_lines"),
        side_sum("totaltax", REGISTER).alias("register_tax"),
        side_sum("totaltax", PORTAL).alias("portal_tax"),
        F.coalesce(F.sum(F.when(matched, F.col("totaltax"))), F.lit(0)).alias("__matched"),
    )
    share = F.when(F.col("register_tax") != 0, F.col("__matched") / F.col("register_tax"))
    return totals.join(company, "run_id", "left").select(
        "run_id", "gstin", "register_lines", "portal_lines", "register_tax", "portal_tax",
        share.cast("double").alias("matched_share"),
    )


def company_fy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and fiscal year over all its runs: matched and unmatched tax per ledger."""
    labelled = labelled_lines(spark, data_dir)
    m = is_matched_label()

    def part(matched: Column, side: str) -> Column:
        return F.coalesce(
            F.sum(F.when(matched & (F.col(SIDE) == side), F.col("totaltax"))), F.lit(0)
        ).cast("long")

    return labelled.groupBy("gstin", "FY").agg(
        part(m, REGISTER).alias("matched_invoice"),
        part(m, PORTAL).alias("matched_portal"),
        part(~m, REGISTER).alias("unmatched_invoice"),
        part(~m, PORTAL).alias("unmatched_portal"),
    )


def excess_tax_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and supplier, tax on lines labelled as excess in the portal or in the register."""
    labelled = labelled_lines(spark, data_dir).filter(
        F.col("Final_Remarks").isin(EXCESS_IN_PORTAL, EXCESS_IN_INVOICE)
    )
    return labelled.groupBy("run_id", "ctinno", "Final_Remarks").agg(
        side_sum("totaltax", REGISTER).alias("Invoice"),
        side_sum("totaltax", PORTAL).alias("Portal"),
        F.count(F.lit(1)).alias("lines"),
    )


def fy_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and fiscal year, tax matched exactly, differing or one-sided, from stage 1 only."""

    def pipeline(rows: DataFrame, options: ReconcileOptions) -> DataFrame:
        rows = step(stage1(clean_steps(rows, options), options), "stage1", options)
        return flag_normalized_duplicates(rows, options)

    options = ReconcileOptions()
    rows = by_supplier_size(base_ledger(ledger(spark, data_dir, options), options), options, pipeline)
    label = F.coalesce(
        label_data_quality(),
        F.when(F.col("s1_matched"), F.lit(STAGE_LABELS[1])),
        label_excess_tax((1,)),
        label_one_sided(),
    )
    labelled = rows.select("run_id", SIDE, label.alias("Final_Remarks"), "FY", F.col("tax2").alias("totaltax"))
    return pivot_with_grand_total(labelled, ["Final_Remarks", "FY"])


def stage_cascade_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, side and stage (in label order 1, 2, 3, 5, 4): lines newly matched and lines still open."""
    rows = detail(spark, data_dir)
    position = None
    for i, stage in enumerate(LABEL_ORDER):
        cond = F.col(f"s{stage}_matched")
        position = F.when(cond, F.lit(i)) if position is None else position.when(cond, F.lit(i))
    rows = rows.select(
        "run_id", SIDE, "tax2", position.alias("pos"), label_data_quality().isNull().alias("clean")
    )
    aggs = []
    for i, _stage in enumerate(LABEL_ORDER):
        new = F.col("clean") & (F.col("pos") == i)
        remaining = F.col("clean") & (F.col("pos").isNull() | (F.col("pos") > i))
        aggs += [
            F.count(F.when(new, F.lit(1))).alias(f"new_lines_{i}"),
            F.coalesce(F.sum(F.when(new, F.col("tax2"))), F.lit(0)).cast("long").alias(f"new_tax_{i}"),
            F.count(F.when(remaining, F.lit(1))).alias(f"remaining_{i}"),
        ]
    per_side = rows.groupBy("run_id", SIDE).agg(*aggs)
    entries = ", ".join(
        f"{stage}, new_lines_{i}, new_tax_{i}, remaining_{i}" for i, stage in enumerate(LABEL_ORDER)
    )
    unpivoted = per_side.select(
        "run_id",
        SIDE,
        F.expr(f"stack({len(LABEL_ORDER)}, {entries}) as (stage, new_lines, new_tax, remaining_lines)"),
    )
    return unpivoted.select(
        "run_id",
        SIDE,
        F.col("stage").cast("int"),
        F.col("new_lines").cast("long"),
        F.col("new_tax").cast("long"),
        F.col("remaining_lines").cast("long"),
    )


TOLERANCES = (0, 10, 100)


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and tax per label when every stage's tolerance is 0, 10 and 100 rupees."""
    options = ReconcileOptions()
    labelled = by_supplier_size(base_ledger(ledger(spark, data_dir), options), options, label_at_tolerances(TOLERANCES))
    return labelled.groupBy("tolerance", SIDE, "Final_Remarks").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("tax2").cast("long").alias("tax")
    )


def supplier_year_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier and fiscal year over all runs: each ledger's tax, its unmatched part and the gap.

    ``gap`` is unmatched register tax minus unmatched portal tax; following
    it across years shows whether a supplier's filings are catching up.
    """
    labelled = labelled_lines(spark, data_dir)
    unmatched = ~is_matched_label()

    def part(cond: Column, side: str) -> Column:
        return F.coalesce(F.sum(F.when(cond & (F.col(SIDE) == side), F.col("totaltax"))), F.lit(0)).cast("long")

    grouped = labelled.groupBy("ctinno", "FY").agg(
        F.countDistinct("run_id").alias("runs"),
        side_sum("totaltax", REGISTER).alias("register_tax"),
        side_sum("totaltax", PORTAL).alias("portal_tax"),
        part(unmatched, REGISTER).alias("unmatched_register"),
        part(unmatched, PORTAL).alias("unmatched_portal"),
    )
    return grouped.withColumn("gap", F.col("unmatched_register") - F.col("unmatched_portal"))
