"""Reconciliation jobs over the register and portal tables, and their per-line views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators.labels import (
    label_data_quality,
    label_excess_tax,
    label_match_tier,
    zero_reason,
)
from ledgermatch.operators.matching import (
    match_exact_invoice as stage1,
    match_invoice_total as stage5,
    match_normalized_invoice as stage2,
    match_supplier_year as stage4,
    match_taxable_value as stage3,
)
from ledgermatch.operators.ordinals import SIDE
from ledgermatch.operators.prepare import (
    ReconcileOptions,
    base_ledger,
    by_supplier_size,
    clean_ledger,
    clean_steps,
    flag_normalized_duplicates,
    fully_cleaned,
    positions,
    step,
)
from ledgermatch.operators.reconcile import build_ledger, labelled_ledger, reconcile_stacked
from ledgermatch.operators.matching import STAGE_KEYS
from ledgermatch.sources.sinks import default_table_location, write_table
from ledgermatch.sources.tables import portal_lines, register_lines

LINE_KEY = (SIDE, "row_id", "run_id")


def ledger(spark: SparkSession, data_dir: str, options: ReconcileOptions = ReconcileOptions()) -> DataFrame:
    """Both tables stacked in the common layout."""
    return build_ledger(register_lines(spark, data_dir), portal_lines(spark, data_dir), options)


def detail(spark: SparkSession, data_dir: str, options: ReconcileOptions = ReconcileOptions()) -> DataFrame:
    """Every line with its cleaned values, all stage results and its label."""
    return reconcile_stacked(ledger(spark, data_dir, options), options)


def labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled ledger: every line of every run with one outcome; each run is reconciled alone."""
    return labelled_ledger(detail(spark, data_dir))


def reconcile_ledgers(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the labelled ledger as a table partitioned by run, and return its rows as stored."""
    labelled = labelled_lines(spark, data_dir)
    path = path or default_table_location(spark, "labelled_ledger", data_dir)
    write_table(labelled, path, partition_by="run_id")
    runs = register_lines(spark, data_dir).select("run_id").unionByName(portal_lines(spark, data_dir).select("run_id"))
    runs = runs.distinct().withColumnRenamed("run_id", "own_run")
    stored = spark.read.schema(labelled.schema).parquet(path)
    # One run is one folder: the list is short, and no run's lines are brought together in one task.
    return stored.join(F.broadcast(runs), F.col("run_id").eqNullSafe(F.col("own_run")), "left_semi").select(labelled.columns)


def reconcile_single_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled ledger when all lines form one run (run_id is passed through, in no key)."""
    return labelled_ledger(detail(spark, data_dir, ReconcileOptions(per_run=False)))


def reconcile_reference_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled ledger when only fiscal years 2017-18 to 2020-21 are labelled; other dates get '0'."""
    return labelled_ledger(detail(spark, data_dir, ReconcileOptions(fiscal_years=(2017, 2020))))


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return fully_cleaned(ledger(spark, data_dir))


def cleaned_line_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, the cleaned values the stages read: year, rounded amounts, duplicate flags, tax1, tax2."""
    return _cleaned(spark, data_dir).select(
        SIDE, "run_id", "row_id", "FY", "tv", "raw_tax", "dup1", "tax1", "norm", "dup2", "tax2", "valid_id"
    )


def exact_duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats of a line with the same supplier, number, year, rounded value and raw tax."""
    rows = clean_ledger(ledger(spark, data_dir))
    return rows.select(*LINE_KEY, F.col("dup1").alias("is_duplicate"))


def normalized_duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate marks extended to repeats of a normalized number with the same cleaned tax."""
    return _cleaned(spark, data_dir).select(
        *LINE_KEY, F.col("dup2").alias("is_duplicate"), F.col("tax2").alias("totaltax")
    )


def duplicate_invoice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate lines with the first line of their group and the tax that was zeroed."""
    rows = _cleaned(spark, data_dir).filter(F.col("dup1") | F.col("dup2"))
    return rows.select(
        *LINE_KEY,
        F.when(F.col("dup1"), F.col("dup1_first_row_id")).otherwise(F.col("dup2_first_row_id")).alias(
            "first_row_id"
        ),
        F.when(F.col("dup1"), F.lit("exact")).otherwise(F.lit("normalized")).alias("kind"),
        F.col("raw_tax").alias("zeroed_tax"),
    )


def data_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad supplier id, duplicate or zero final tax, else null."""
    return _cleaned(spark, data_dir).select(*LINE_KEY, label_data_quality().alias("label"))


def zero_tax_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose final tax is zero and the cause, including the causes the labels hide."""
    rows = _cleaned(spark, data_dir).filter(F.col("tax2") == 0)
    return rows.select(SIDE, "run_id", "row_id", zero_reason().alias("zero_reason"), "raw_tax")


def _stage_columns(stage: int, own_type: str = "long", other_type: str = "long") -> list:
    return [
        F.col(f"s{stage}_own").cast(own_type).alias("own"),
        F.col(f"s{stage}_other").cast(other_type).alias("other"),
        F.col(f"s{stage}_diff").cast(other_type).alias("diff"),
        F.col(f"s{stage}_matched").alias("matched"),
    ]


def _through_stage2(rows: DataFrame, options: ReconcileOptions) -> DataFrame:
    rows = step(stage1(clean_steps(rows, options), options), "stage1", options)
    rows = step(flag_normalized_duplicates(rows, options), "normalized_duplicates", options)
    return step(stage2(rows, options), "stage2", options)


def _cleaned_steps(rows: DataFrame, options: ReconcileOptions) -> DataFrame:
    return flag_normalized_duplicates(clean_steps(rows, options), options)


def match_exact_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1: supplier and raw invoice number, tolerance 10."""
    rows = _split(spark, data_dir, lambda r, o: stage1(clean_steps(r, o), o))
    return rows.select(*LINE_KEY, *_stage_columns(1))


def match_normalized_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2: supplier, normalized invoice number and fiscal year, tolerance 10."""
    rows = _split(spark, data_dir, lambda r, o: stage2(_cleaned_steps(r, o), o))
    return rows.select(*LINE_KEY, *_stage_columns(2))


def match_taxable_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 3: supplier, rounded taxable value and fiscal year, for lines stages 1-2 left."""
    rows = _split(spark, data_dir, lambda r, o: stage3(_through_stage2(r, o), o))
    return rows.select(*LINE_KEY, *_stage_columns(3))


def match_supplier_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 4: supplier and fiscal year, unpaired lines borrowing the supplier's mean."""
    rows = _split(spark, data_dir, lambda r, o: stage4(_cleaned_steps(r, o), o))
    return rows.select(*LINE_KEY, *_stage_columns(4, "long", "double"))


def match_invoice_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 5: supplier, stage-1 invoice total and fiscal year, for lines stages 1-3 left."""

    def pipeline(rows: DataFrame, options: ReconcileOptions) -> DataFrame:
        rows = step(stage3(_through_stage2(rows, options), options), "stage3", options)
        return stage5(rows, options)

    return _split(spark, data_dir, pipeline).select(*LINE_KEY, *_stage_columns(5))


def match_tier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest stage that matched each line (stage 5 outranks stage 4), else null."""
    return detail(spark, data_dir).select(*LINE_KEY, label_match_tier().alias("label"))


def excess_tax_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """For lines left unmatched and not flagged by data quality: which ledger shows more tax."""
    label = F.when(
        label_data_quality().isNull() & label_match_tier().isNull(), label_excess_tax()
    )
    return detail(spark, data_dir).select(*LINE_KEY, label.alias("label"))


def _split(spark: SparkSession, data_dir: str, pipeline, options: ReconcileOptions = ReconcileOptions()) -> DataFrame:
    return by_supplier_size(base_ledger(ledger(spark, data_dir, options), options), options, pipeline)


def positive_counterpart_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the stage-5 counterpart exists at the line's position and its total is above 0."""

    def pipeline(rows: DataFrame, options: ReconcileOptions) -> DataFrame:
        rows = step(stage1(clean_steps(rows, options), options), "stage1", options)
        rows = flag_normalized_duplicates(rows, options)
        return positions(rows, STAGE_KEYS[5], options, value="tax2", prefix="p5_")

    rows = _split(spark, data_dir, pipeline)
    flag = (F.col("p5_k") <= F.col("p5_n_other")) & (F.col("p5_t_other") > 0)
    return rows.select(SIDE, "row_id", F.coalesce(flag, F.lit(False)).alias("flag5"))


def _k1_positions(rows: DataFrame, options: ReconcileOptions, value: str | None = None) -> DataFrame:
    return positions(rows, STAGE_KEYS[1], options, value=value, prefix="o_")


def occurrence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each line among its side's lines with the same supplier and number, and both counts."""
    rows = _split(spark, data_dir, _k1_positions)
    return rows.select(
        *LINE_KEY,
        F.col("o_k").alias("occurrence"),
        F.col("o_n_own").alias("n_own"),
        F.col("o_n_other").alias("n_other"),
    )


def invoice_key_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total ``tax1`` and line count of each supplier-and-number key per side, on each of its lines."""
    rows = _split(spark, data_dir, lambda r, o: _k1_positions(clean_steps(r, o), o, "tax1"))
    return rows.select(*LINE_KEY, F.col("o_t_own").alias("key_total"), F.col("o_n_own").alias("key_lines"))


def paired_lines(rows: DataFrame, options: ReconcileOptions = ReconcileOptions()) -> DataFrame:
    """Each line with the other side's line of the same stage-1 key and position.

    Rows are unique per (key, side, position), so the self-join pairs lines
    one to one and never multiplies them; its join key includes the position,
    so a hot key spreads over many partitions.
    """
    ranked = _k1_positions(rows, options, "tax1")
    partner = ranked.select(
        *[F.col(c) for c in STAGE_KEYS[1]],
        F.when(F.col(SIDE) == "Invoice", F.lit("Portal")).otherwise(F.lit("Invoice")).alias(SIDE),
        F.col("o_k"),
        F.col("row_id").alias("partner_row_id"),
        F.col("invoice_date").alias("partner_date"),
        F.col("FY").alias("partner_fy"),
    )
    joined = ranked.join(partner, on=[*STAGE_KEYS[1], SIDE, "o_k"], how="left")
    return joined.withColumn(
        "partner_total", F.when(F.col("partner_row_id").isNotNull(), F.col("o_t_other"))
    )


def occurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs the k-th line of a key on one side with the k-th line on the other side."""
    rows = _split(spark, data_dir, lambda r, o: paired_lines(clean_steps(r, o), o))
    return rows.select(
        *LINE_KEY, F.col("o_k").alias("occurrence"), "partner_row_id", "partner_total"
    )


def fy_boundary_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-1 pairs whose register and portal lines fall in different fiscal years."""
    rows = _split(spark, data_dir, lambda r, o: paired_lines(clean_steps(r, o), o))
    shifted = rows.filter(
        (F.col(SIDE) == "Invoice") & F.col("partner_row_id").isNotNull() & (F.col("FY") != F.col("partner_fy"))
    )
    return shifted.select(
        F.col("row_id").alias("register_row_id"),
        F.col("partner_row_id").alias("portal_row_id"),
        "run_id",
        F.col("invoice_date").alias("register_date"),
        F.col("partner_date").alias("portal_date"),
        F.col("FY").alias("register_fy"),
        F.col("partner_fy").alias("portal_fy"),
    )


def counterpart_exists_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For stage keys 1-4, whether the other side has a line at the same key and position."""

    def pipeline(rows: DataFrame, options: ReconcileOptions) -> DataFrame:
        for stage in (1, 2, 3, 4):
            rows = positions(rows, STAGE_KEYS[stage], options, prefix=f"c{stage}_")
            rows = rows.withColumn(f"flag{stage}", F.col(f"c{stage}_k") <= F.col(f"c{stage}_n_other"))
            rows = step(rows.drop(f"c{stage}_k", f"c{stage}_n_own", f"c{stage}_n_other"), f"flags{stage}", options)
        return rows

    return _split(spark, data_dir, pipeline).select(SIDE, "row_id", "flag1", "flag2", "flag3", "flag4")

