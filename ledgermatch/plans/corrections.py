"""What corrections and late lines change in a reconciliation that was already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.dates import parse_invoice_date
from ledgermatch.operators.ordinals import SIDE
from ledgermatch.operators.prepare import REGISTER, SUPPLIER_KEY, base_ledger, fully_cleaned, register_ledger
from ledgermatch.operators.reconcile import build_ledger, reconcile, reconcile_stacked
from ledgermatch.operators.repairs import with_filed_numbers, with_repaired_ids, with_settled_dates
from ledgermatch.operators.versions import AFTER, BEFORE, VERSION, compare_versions, lines_of_suppliers
from ledgermatch.plans.inputs import late_register_lines
from ledgermatch.session import materialize
from ledgermatch.sources.sinks import default_table_location, write_table
from ledgermatch.sources.tables import portal_lines, register_lines

REGISTER_FIELDS = ("row_id", "run_id", "gstin", "invoice_date", "invoiceno", "ctinno", "taxablevalue", "cgst", "sgst", "igst")


def late_line_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late register lines, and every other line whose label or tax they changed.

    Only suppliers with a late line are reconciled, once without and once with
    their late lines; nothing can change for the others.
    """
    late = late_register_lines(spark, data_dir).select(F.lit(REGISTER).alias(SIDE), "row_id", F.lit(True).alias("is_late"))
    rows = base_ledger(build_ledger(register_lines(spark, data_dir), portal_lines(spark, data_dir)))
    rows = materialize(rows.join(late, [SIDE, "row_id"], "left").fillna(False, ["is_late"]), "marked_late")
    touched = lines_of_suppliers(rows, rows.where("is_late"))
    versions = F.when(F.col("is_late"), F.array(F.lit(AFTER))).otherwise(F.array(F.lit(BEFORE), F.lit(AFTER)))
    outcomes = compare_versions(touched.withColumn(VERSION, F.explode(versions)))
    # Every line is in the second reconciliation; only late ones are not in the first.
    changed = F.col("remarks_before").isNull() | (F.col("remarks_before") != F.col("remarks_after")) | (F.col("tax_before") != F.col("tax_after"))
    return outcomes.where(changed).select(
        "run_id",
        SIDE,
        "row_id",
        F.col("remarks_before").isNull().alias("is_late"),
        F.col("remarks_before").alias("first_remarks"),
        F.col("remarks_after").alias("final_remarks"),
        F.col("tax_before").alias("first_tax"),
        F.col("tax_after").alias("final_tax"),
    )


def supplier_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register lines whose mistyped supplier id the portal's ids repair, and what that changes.

    Only suppliers that gain a line are reconciled again.  A mistyped id has no
    other lines than those that leave it, and they are reconciled alone as they were.
    """
    register, portal = register_lines(spark, data_dir).select(*REGISTER_FIELDS), portal_lines(spark, data_dir)
    repaired = materialize(with_repaired_ids(register, portal), "repaired_ids")
    moved = repaired.where("repaired_ctinno is not null")
    after = repaired.withColumn("ctinno", F.coalesce("repaired_ctinno", "ctinno"))
    gaining = moved.select(F.col("run_id").alias(SUPPLIER_KEY[0]), F.col("repaired_ctinno").alias(SUPPLIER_KEY[1]))
    as_were = base_ledger(register_ledger(moved)).withColumn(VERSION, F.lit(BEFORE))
    as_repaired = lines_of_suppliers(base_ledger(build_ledger(after, portal)), gaining).withColumn(VERSION, F.lit(AFTER))
    outcomes = compare_versions(as_were.unionByName(as_repaired)).where(F.col(SIDE) == REGISTER)
    return moved.join(outcomes, ["row_id", "run_id"]).select(
        "row_id", "run_id", "ctinno", "repaired_ctinno", "remarks_before", "remarks_after", "tax_after"
    )


def _settled(register: DataFrame, portal: DataFrame) -> DataFrame:
    """Register lines with their dates settled: ``invoice_date`` is a date, ``invoice_date_text`` the text."""
    lines = with_settled_dates(register, portal).withColumn("invoice_date_text", F.col("invoice_date"))
    return lines.withColumn("invoice_date", F.when(F.col("reads_day_first"), F.col("day_first")).otherwise(parse_invoice_date(F.col("invoice_date"))))


def invoice_date_repairs(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Register lines whose slashed date is day first by the portal's dates, and what the new dates change.

    Writes the labelled ledger with the new dates to ``path``.  With the old dates
    only the suppliers that have such a line are reconciled.
    """
    register, portal = register_lines(spark, data_dir).select(*REGISTER_FIELDS), portal_lines(spark, data_dir)
    settled = materialize(_settled(register, portal), "settled_dates")
    path = path or default_table_location(spark, "redated_ledger", data_dir)
    labelled = materialize(reconcile(settled, portal), "labelled")
    write_table(labelled, path, partition_by="run_id")

    redated = settled.where("reads_day_first")
    suppliers = redated.select(F.col("run_id").alias(SUPPLIER_KEY[0]), F.coalesce("ctinno", F.lit("0")).alias(SUPPLIER_KEY[1]))
    old = build_ledger(register, portal).withColumns({SUPPLIER_KEY[0]: F.col("run_id"), SUPPLIER_KEY[1]: F.coalesce("ctinno", F.lit("0"))})
    before = reconcile_stacked(materialize(lines_of_suppliers(old, suppliers), "old_dates"))
    remarks = [
        lines.where(F.col(SIDE) == REGISTER).select("row_id", "run_id", F.col("Final_Remarks").alias(name))
        for lines, name in ((before, "remarks_before"), (labelled, "remarks_after"))
    ]
    return redated.join(remarks[0], ["row_id", "run_id"]).join(remarks[1], ["row_id", "run_id"]).select(
        "row_id", "run_id", "invoice_date_text", F.col("month_first").alias("date_before"), F.col("day_first").alias("date_after"),
        "by_evidence", "remarks_before", "remarks_after",
    )


def corrected_register(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The register as it should be booked: ids, dates and numbers from the portal, without duplicates, reconciled again.

    Writes ``register`` (the corrected lines with their amounts) and
    ``removed_duplicates`` under ``folder``.
    """
    base = folder or default_table_location(spark, "corrected_register", data_dir)
    register, portal = register_lines(spark, data_dir).select(*REGISTER_FIELDS), portal_lines(spark, data_dir)
    lines = with_repaired_ids(register, portal).withColumnsRenamed({"ctinno": "ctinno_read"})
    lines = materialize(lines.withColumn("ctinno", F.coalesce("repaired_ctinno", "ctinno_read")).drop("repaired_ctinno"), "repaired_ids")
    lines = _settled(lines, portal)
    lines = with_filed_numbers(lines, portal).withColumnRenamed("invoiceno", "invoiceno_read")
    lines = lines.withColumn("invoiceno", F.coalesce("filed_invoiceno", "invoiceno_read"))
    names = {
        "ctinno": ~F.col("ctinno").eqNullSafe(F.col("ctinno_read")),
        "invoiceno": ~F.col("invoiceno").eqNullSafe(F.col("invoiceno_read")),
        "invoice_date": F.col("reads_day_first"),
    }
    changed = F.filter(F.array(*[F.when(differs, F.lit(name)) for name, differs in names.items()]), lambda name: name.isNotNull())
    lines = materialize(lines.select(*REGISTER_FIELDS, changed.alias("changed")), "corrected")

    duplicates = fully_cleaned(register_ledger(lines)).where("dup2").select("run_id", "row_id")
    write_table(duplicates, f"{base}/removed_duplicates")
    removed = spark.read.schema(duplicates.schema).parquet(f"{base}/removed_duplicates")
    write_table(lines.join(removed, ["run_id", "row_id"], "left_anti"), f"{base}/register")
    kept = spark.read.schema(lines.schema).parquet(f"{base}/register")
    labels = reconcile(kept, portal).where(F.col(SIDE) == REGISTER).select("row_id", "run_id", "Final_Remarks")
    return kept.join(labels, ["row_id", "run_id"]).select("row_id", "run_id", "ctinno", "invoiceno", "invoice_date", "changed", "Final_Remarks")
