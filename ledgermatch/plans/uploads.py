"""Jobs over raw uploaded CSV files: splitting, checking, typing and reconciling them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators.prepare import ReconcileOptions
from ledgermatch.operators.reconcile import reconcile
from ledgermatch.operators.report import order_report, pivot_by_invoice, pivot_by_year
from ledgermatch.session import materialize
from ledgermatch.sources.records import join_records
from ledgermatch.sources.sinks import default_table_location, write_report, write_table
from ledgermatch.sources.tables import read_table
from ledgermatch.sources.uploads import checked_lines, file_check, split_checked, split_lines, typed_ledger


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_lines(read_table(spark, data_dir, "upload_lines"))


def lenient_csv_lines(spark: SparkSession, data_dir: str, dropped_path: str | None = None) -> DataFrame:
    """Kept data lines of every uploaded file with their fields; dropped lines are recorded aside.

    Over-long lines go to the dropped-lines table (``dropped_path``, by
    default under the session's warehouse) with their line_id.
    """
    split = _split(spark, data_dir)
    dropped = split.filter(F.col("status") == "dropped").select(
        "line_id", "upload_id", "side", "line_no", "line", "n_fields"
    )
    write_table(dropped, dropped_path or default_table_location(spark, "dropped_csv_lines", data_dir))
    kept = split.filter(F.col("status") == "kept")
    return kept.select("line_id", "upload_id", "side", "line_no", "fields")


def read_multiline_uploads(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Kept records of every uploaded file; a quoted field with line breaks, such as an address, stays whole.

    Over-long records and files that end inside a quoted field are left out.
    ``dropped_records`` and ``rejected_files`` under ``folder`` list them with their line_id.
    """
    base = folder or default_table_location(spark, "multiline_uploads", data_dir)
    records = materialize(join_records(read_table(spark, data_dir, "upload_lines")), "records")
    split = split_lines(records).withColumnRenamed("line_no", "first_line")
    write_table(split.where("status = 'dropped'").select("line_id", "upload_id", "side", "first_line", "last_line", "line", "n_fields"), f"{base}/dropped_records")
    write_table(split.where("status = 'unclosed'").select("line_id", "upload_id", "side", "file_name", "first_line"), f"{base}/rejected_files")
    return split.where("status = 'kept'").select("line_id", "upload_id", "side", "first_line", "last_line", "fields")


def upload_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: header width and counts of kept, padded, dropped and blank lines."""
    return file_check(_split(spark, data_dir))


def _read_side(spark: SparkSession, data_dir: str, side: str, folder: str | None) -> DataFrame:
    good, quarantine = typed_ledger(_split(spark, data_dir), side)
    base = folder or default_table_location(spark, f"{side}_csv", data_dir)
    write_table(quarantine, f"{base}/quarantine")
    write_table(good, f"{base}/ledger")
    return spark.read.parquet(f"{base}/ledger")


def read_register_csv(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Uploaded register files as the typed 9-column ledger; unreadable lines are quarantined.

    Writes ``ledger`` and ``quarantine`` tables under ``folder`` and returns the ledger.
    """
    return _read_side(spark, data_dir, "register", folder)


def read_portal_csv(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Uploaded portal files as the typed 18-column ledger; unreadable lines are quarantined."""
    return _read_side(spark, data_dir, "portal", folder)


def reconcile_uploaded_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each upload reconciled end to end from its two raw files; returns the fiscal-year summary.

    An upload is one run.  Writes Main_Output, Aggregation and Summary,
    partitioned by upload, under ``folder``.
    """
    base = folder or default_table_location(spark, "uploads", data_dir)
    split = _split(spark, data_dir)
    # Each side's lines are split and typed once; everything after reads the written copy.
    for side in ("register", "portal"):
        write_table(checked_lines(split, side), f"{base}/checked_{side}")
    register, register_bad = split_checked(spark.read.parquet(f"{base}/checked_register"), "register")
    portal, portal_bad = split_checked(spark.read.parquet(f"{base}/checked_portal"), "portal")
    write_table(register_bad.unionByName(portal_bad), f"{base}/quarantine")
    register = register.withColumn("run_id", F.col("upload_id"))
    portal = portal.withColumn("run_id", F.col("upload_id"))
    labelled = reconcile(register, portal, ReconcileOptions(strict_dates=False)).withColumnRenamed(
        "run_id", "upload_id"
    )
    per = ("upload_id",)
    uploads = register.select("upload_id").unionByName(portal.select("upload_id")).distinct()
    write_table(labelled, f"{base}/Main_Output", partition_by="upload_id")
    stored = spark.read.parquet(f"{base}/Main_Output").join(uploads, "upload_id", "left_semi")
    paths = write_report(
        {
            "Aggregation": order_report(pivot_by_invoice(stored, per=per), ["Final_Remarks", "ctinno", "invoiceno"], per),
            "Summary": order_report(pivot_by_year(stored, per=per), ["Final_Remarks", "FY"], per),
        },
        base,
        partition_by="upload_id",
    )
    summary = spark.read.parquet(paths["Summary"]).join(uploads, "upload_id", "left_semi")
    return summary.select(F.col("upload_id").cast("long"), "Final_Remarks", "FY", "Invoice", "Portal")
