"""Jobs that write the reconciliation's report tables.

Output tables are partitioned by run and written with dynamic partition
overwrite: a rerun, or a restart after a stop, replaces exactly the runs it
carries, so no run is ever written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators.ordinals import SIDE
from ledgermatch.operators.report import order_report, pivot_by_invoice, pivot_by_year
from ledgermatch.plans.ledger import labelled_lines
from ledgermatch.operators.prepare import ReconcileOptions
from ledgermatch.operators.reconcile import reconcile
from ledgermatch.session import materialize
from ledgermatch.sources.sinks import default_table_location, write_table
from ledgermatch.sources.tables import portal_lines, read_stored, register_lines

STORED_LINES = f"run_id bigint, {SIDE} string, row_id bigint, Final_Remarks string, totaltax bigint"


def reconcile_report_tables(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Reconcile both tables and write Main_Output, Aggregation and Summary; returns the Summary.

    The pivots are computed from the written Main_Output, so their totals
    equal the labelled ledger's as stored.
    """
    base = folder or default_table_location(spark, "reports", data_dir)
    labelled = labelled_lines(spark, data_dir)
    write_table(labelled, f"{base}/Main_Output", partition_by="run_id")
    runs = register_lines(spark, data_dir).select("run_id").unionByName(
        portal_lines(spark, data_dir).select("run_id")
    ).distinct()
    # One run is one folder: the list is short, and no run's lines are brought together in one task.
    runs = F.broadcast(runs)
    stored = spark.read.parquet(f"{base}/Main_Output").join(runs, "run_id", "left_semi")
    invoice_keys, year_keys = ["Final_Remarks", "ctinno", "invoiceno"], ["Final_Remarks", "FY"]
    write_table(order_report(pivot_by_invoice(stored), invoice_keys), f"{base}/Aggregation", partition_by="run_id", ordered=True)
    write_table(order_report(pivot_by_year(stored), year_keys), f"{base}/Summary", partition_by="run_id", ordered=True)
    summary = spark.read.parquet(f"{base}/Summary").join(runs, "run_id", "left_semi")
    return summary.select(F.col("run_id").cast("long"), "Final_Remarks", "FY", "Invoice", "Portal")


def batch_of_run(run_id, batches: int):
    """Batch number of a run: a hash of its id, so every batch holds whole runs."""
    return F.pmod(F.xxhash64(run_id), F.lit(batches))


def merge_runs(labelled: DataFrame, store: str) -> None:
    """Replace the stored rows of every run in ``labelled`` with its rows; other runs stay."""
    write_table(labelled, store, partition_by="run_id")


def run_contents(lines: DataFrame) -> DataFrame:
    """Per run, what its lines hold: their number and two order-free checksums."""
    line = F.xxhash64(*lines.columns)
    return lines.groupBy("run_id").agg(
        F.concat_ws("-", F.count(F.lit(1)), F.bit_xor(line), F.sum(line.bitwiseAND(F.lit(0xFFFFFFFF)))).alias("contents")
    )


def report_upsert_by_run(spark: SparkSession, data_dir: str, store: str | None = None, batches: int = 1) -> DataFrame:
    """Keep a stored labelled ledger current: new and re-sent runs replace all stored rows of the same run.

    A run is merged when its lines differ from those last merged, so repeating the
    job changes nothing.  Runs are reconciled whole, in ``batches`` groups; what
    was merged is noted after each, so a restarted job goes on with the rest.
    """
    store = store or default_table_location(spark, "labelled_store", data_dir)
    register, portal = register_lines(spark, data_dir), portal_lines(spark, data_dir)
    now = run_contents(register).join(run_contents(portal).withColumnRenamed("contents", "portal"), "run_id", "full")
    now = now.select("run_id", F.concat_ws("|", F.coalesce("contents", F.lit("")), F.coalesce("portal", F.lit(""))).alias("contents"))
    merged = read_stored(spark, f"{store}_merged", "run_id bigint, contents string")
    changed = materialize(now.join(merged, ["run_id", "contents"], "left_anti"), "changed_runs")
    for batch in range(batches):
        runs = changed.where(batch_of_run(F.col("run_id"), batches) == batch)
        if runs.isEmpty():
            continue
        lines = (table.join(F.broadcast(runs.select("run_id")), "run_id", "left_semi") for table in (register, portal))
        merge_runs(reconcile(*lines, ReconcileOptions()), store)
        write_table(runs, f"{store}_merged", partition_by="run_id")
    return read_stored(spark, store, STORED_LINES).join(F.broadcast(now.select("run_id")), "run_id", "left_semi")
