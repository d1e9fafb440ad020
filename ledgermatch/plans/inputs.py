"""Per-line views and totals of the input ledgers, before any matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.amounts import round_amount, total_tax
from ledgermatch.functions.dates import fiscal_year, parse_invoice_date
from ledgermatch.functions.invoice import normalize_invoice_no, strip_invoice_tokens, valid_gstin
from ledgermatch.operators.ordinals import SIDE
from ledgermatch.operators.prepare import MISSING_TEXT, fill_missing
from ledgermatch.plans.ledger import ledger
from ledgermatch.sources.tables import portal_lines, register_lines


def parse_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register date text read by the ordered readings; unreadable non-null text fails the job."""
    reg = register_lines(spark, data_dir)
    return reg.select(
        "row_id",
        F.col("invoice_date").alias("invoice_date_text"),
        parse_invoice_date(F.col("invoice_date")).alias("invoice_date"),
    )


def stack_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both ledgers in one table tagged by source, amounts as stored."""
    return ledger(spark, data_dir).select(
        SIDE, "run_id", "row_id", "gstin", "ctinno", "invoiceno", "invoice_date",
        "taxablevalue", "cgst", "sgst", "igst",
    )


def fiscal_year_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """April-to-March fiscal year of each line; '0' for a missing date."""
    return ledger(spark, data_dir).select(
        SIDE, "row_id", "invoice_date", fiscal_year(F.col("invoice_date")).alias("FY")
    )


def round_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxable value and raw total tax rounded to whole rupees, ties to even."""
    zero = F.lit(0).cast("decimal(18,2)")
    return ledger(spark, data_dir).select(
        SIDE,
        "row_id",
        round_amount(F.coalesce("taxablevalue", zero)).alias("taxable_rounded"),
        round_amount(total_tax(F.col("cgst"), F.col("sgst"), F.col("igst"))).alias("tax_rounded"),
    )


def total_tax_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """cgst + sgst + igst of each line, missing components as 0."""
    return ledger(spark, data_dir).select(
        SIDE, "row_id", "run_id", total_tax(F.col("cgst"), F.col("sgst"), F.col("igst")).alias("total_tax")
    )


def strip_invoice_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice numbers without letters, spaces, fiscal-year fragments and separators."""
    rows = ledger(spark, data_dir).filter(F.col("invoiceno").isNotNull())
    return rows.select(SIDE, "row_id", "invoiceno", strip_invoice_tokens(F.col("invoiceno")).alias("stripped"))


def normalize_invoice_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalized invoice number used by stage 2 and the second duplicate check."""
    return ledger(spark, data_dir).select(
        SIDE, "row_id", "invoiceno", normalize_invoice_no(F.col("invoiceno")).alias("invoiceno_New1")
    )


def gstin_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier ids failing the 15-character check (no trimming; null fails)."""
    return ledger(spark, data_dir).select(
        SIDE,
        "row_id",
        "run_id",
        "ctinno",
        F.length("ctinno").cast("int").alias("id_length"),
        valid_gstin(F.col("ctinno")).alias("valid_id"),
    )


def invalid_gstin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, side and failing supplier id: line count and raw tax."""
    rows = ledger(spark, data_dir).filter(~valid_gstin(F.col("ctinno")))
    return rows.groupBy("run_id", SIDE, "ctinno").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(total_tax(F.col("cgst"), F.col("sgst"), F.col("igst"))).cast("decimal(18,2)").alias("raw_tax"),
    )


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register lines with missing text as '0', missing amounts as 0, and the fiscal year."""
    return fill_missing(register_lines(spark, data_dir))


def fiscal_year_tax_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw line count, taxable value and tax per run, fiscal year and ledger."""
    rows = ledger(spark, data_dir).withColumn("FY", fiscal_year(F.col("invoice_date")))
    return rows.groupBy("run_id", "FY", SIDE).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("taxablevalue"), F.lit(0)).cast("decimal(28,2)").alias("taxable"),
        F.sum(total_tax(F.col("cgst"), F.col("sgst"), F.col("igst"))).cast("decimal(28,2)").alias("raw_tax"),
    )


def reused_invoice_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier invoice numbers used in two or more fiscal years, per side and run."""
    rows = ledger(spark, data_dir).filter(F.col("ctinno").isNotNull() & F.col("invoiceno").isNotNull())
    rows = rows.withColumn("FY", fiscal_year(F.col("invoice_date")))
    grouped = rows.groupBy(SIDE, "run_id", "ctinno", "invoiceno").agg(
        F.countDistinct("FY").alias("years"),
        F.count(F.lit(1)).alias("lines"),
        F.min("FY").alias("first_fy"),
        F.max("FY").alias("last_fy"),
    )
    return grouped.filter(F.col("years") >= 2)


def split_rate_portal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portal invoices filed as lines at two or more tax rates, with combined amounts."""
    portal = portal_lines(spark, data_dir)
    zero = F.lit(0).cast("decimal(18,2)")
    grouped = portal.groupBy("run_id", "ctinno", "invoiceno", "invoice_date").agg(
        F.countDistinct("rate").alias("rates"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.coalesce("taxablevalue", zero)).cast("decimal(28,2)").alias("taxable"),
        F.sum(total_tax(F.col("cgst"), F.col("sgst"), F.col("igst"))).cast("decimal(28,2)").alias("tax"),
    )
    return grouped.filter(F.col("rates") >= 2)


def normalized_number_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups where distinct raw numbers of one supplier collapse to one normalized number."""
    rows = ledger(spark, data_dir).select(
        "run_id",
        F.coalesce("ctinno", F.lit(MISSING_TEXT)).alias("ctinno"),
        normalize_invoice_no(F.col("invoiceno")).alias("invoiceno_New1"),
        "invoiceno",
    )
    grouped = rows.groupBy("run_id", "ctinno", "invoiceno_New1").agg(
        F.countDistinct("invoiceno").alias("raw_numbers"), F.count(F.lit(1)).alias("lines")
    )
    return grouped.filter(F.col("raw_numbers") >= 2)


def late_register_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register lines loaded after their run's main load time (its most frequent upload time)."""
    reg = register_lines(spark, data_dir).select("row_id", "run_id", "uploaded_at")
    per_time = reg.groupBy("run_id", "uploaded_at").agg(F.count(F.lit(1)).alias("n"))
    # Most lines first, then the earliest time.
    load = per_time.groupBy("run_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), "uploaded_at")).getField("uploaded_at").alias("load_time")
    )
    late = reg.join(load, "run_id").filter(F.col("uploaded_at") > F.col("load_time"))
    delay = F.timestamp_diff("SECOND", F.col("load_time"), F.col("uploaded_at"))
    return late.select("row_id", "run_id", "uploaded_at", delay.cast("long").alias("delay_seconds"))

