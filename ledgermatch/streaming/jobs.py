"""Streaming jobs.

Each job reads its table as a stream with an available-now trigger (all
input present when it starts, then stop) and keeps its progress in a
checkpoint folder, so a restart continues after the last committed batch.
Sinks are written so that re-running a batch leaves the same result:

* append-once sinks write each batch into its own ``batch_id`` partition with
  dynamic overwrite, so a replayed batch replaces its own output;
* keyed results are rewritten per affected partition from stored state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.dates import try_parse_invoice_date
from ledgermatch.functions.invoice import valid_gstin
from ledgermatch.operators.activity import daily_greeting_totals, greeting_boxes
from ledgermatch.operators.ordinals import SIDE
from ledgermatch.operators.prepare import ReconcileOptions, portal_ledger, register_ledger
from ledgermatch.operators.reconcile import labelled_ledger, reconcile_stacked
from ledgermatch.sources.sinks import default_table_location, write_table
from ledgermatch.sources.tables import read_stored
from ledgermatch.streaming.sources import run_to_end, progress_location, stream_table

SIGNUP = "signup"


def _start(stream: DataFrame, output: str, data_dir: str, handler, mode: str = "append"):
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", progress_location(output, data_dir))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows exactly once: a replay overwrites its own partition."""
    tagged = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    write_table(tagged, path, partition_by="batch_id")


def stream_daily_signups(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Daily signup counts kept current as events stream in; late events update their day.

    No watermark is set, so no late event is dropped; the state holds one
    count per day.  Each batch rewrites the day partitions it changed.
    """
    out = folder or default_table_location(spark, "stream_daily_signups", data_dir)
    events = stream_table(spark, data_dir, "events")
    counts = (
        events.filter((F.col("event_type") == SIGNUP) & F.col("ts").isNotNull())
        .groupBy(F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("events"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.withColumn("part_day", F.col("day")), out, partition_by="part_day")

    _start(counts, out, data_dir, handle, mode="update")
    result = read_stored(spark, out, "day date, events bigint")
    return result.select("day", F.col("events").cast("long"))


LOG_SCHEMA = "account_id bigint, bday timestamp, tcount bigint, inserted_at timestamp"


def stream_greeting_log_totals(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per-account daily greeting totals kept current as log rows stream in; replays count once.

    Each batch appends the log rows not seen before to a store of distinct
    rows (partitioned by month), then recomputes the totals of the months it
    touched from that store.  A replayed batch finds its rows already stored,
    so nothing is counted twice across restarts.
    """
    base = folder or default_table_location(spark, "stream_greeting_totals", data_dir)
    seen_path, totals_path = f"{base}/distinct_rows", f"{base}/totals"
    log = stream_table(spark, data_dir, "greeting_log")

    def handle(batch: DataFrame, batch_id: int) -> None:
        month = F.date_format("bday", "yyyy-MM")
        rows = batch.dropDuplicates().withColumn("month", month)
        seen = read_stored(spark, seen_path, LOG_SCHEMA + ", month string")
        months = rows.select("month").distinct()
        known = seen.join(months, "month", "left_semi")
        same = [rows[c].eqNullSafe(known[c]) for c in rows.columns]
        new = rows.join(known, on=same, how="left_anti")
        new.write.mode("append").partitionBy("month").parquet(seen_path)
        stored = spark.read.parquet(seen_path).join(months, "month", "left_semi")
        totals = daily_greeting_totals(stored.drop("month")).withColumn("month", month_of_day)
        write_table(totals, totals_path, partition_by="month")

    month_of_day = F.date_format("day", "yyyy-MM")
    _start(log, base, data_dir, handle)
    result = read_stored(
        spark, totals_path, "account_id bigint, day date, runs bigint, greetings bigint, last_bday timestamp"
    )
    return result.select("account_id", "day", "runs", "greetings", "last_bday")


def stream_page_counts(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Greeting boxes of page captures appended to the count log as captures stream in, once each."""
    log = log_path or default_table_location(spark, "stream_count_log", data_dir)
    pages = stream_table(spark, data_dir, "greeting_pages")
    counts = pages.select(
        "page_id", "account_id", F.col("captured_at").alias("bday"), greeting_boxes(F.col("html")).alias("tcount")
    )
    _start(counts, log, data_dir, lambda df, i: _write_batch(df, log, i))
    result = read_stored(spark, log, "page_id bigint, account_id bigint, bday timestamp, tcount bigint")
    return result.select("page_id", "account_id", "bday", "tcount")


def intake_reason():
    """First failing check of a register line, else null."""
    text = F.col("invoice_date")
    return (
        F.when(text.isNotNull() & try_parse_invoice_date(text).isNull(), F.lit("bad_date"))
        .when(~valid_gstin(F.col("ctinno")), F.lit("bad_id"))
        .when(F.col("invoiceno").isNull(), F.lit("no_number"))
        .when(F.col("taxablevalue").isNull(), F.lit("no_value"))
    )


def stream_register_intake(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Register lines validated as they stream in: good lines to the ledger, others to quarantine.

    Every batch writes into its own partition of both tables, so each line
    lands exactly once even when a batch is replayed after a restart.
    """
    base = folder or default_table_location(spark, "stream_register_intake", data_dir)
    lines = stream_table(spark, data_dir, "register_lines").withColumn("reason", intake_reason())

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("parsed_date", try_parse_invoice_date(F.col("invoice_date")))
        _write_batch(checked.filter(F.col("reason").isNull()), f"{base}/ledger", batch_id)
        _write_batch(checked.filter(F.col("reason").isNotNull()), f"{base}/quarantine", batch_id)

    _start(lines, base, data_dir, handle)
    schema = "row_id bigint, run_id bigint, parsed_date date, reason string"
    both = read_stored(spark, f"{base}/ledger", schema).select("row_id", "run_id", "parsed_date", "reason")
    bad = read_stored(spark, f"{base}/quarantine", schema).select("row_id", "run_id", "parsed_date", "reason")
    return both.unionByName(bad).select(
        "row_id", "run_id", F.col("parsed_date").alias("invoice_date"), "reason"
    )


def lines_of_touched_runs(stored: DataFrame, batch_id: int) -> DataFrame:
    """All stored lines of the runs that have lines in the batch.

    The runs come from the batch's own folders.  That filter lets Spark skip the
    folders of all other runs before it reads any line.  Runs are folders, so
    their list is short and goes to every task; a large run's lines stay spread.
    """
    runs = stored.where(F.col("batch_id") == batch_id).select("run_id").distinct()
    return stored.join(F.broadcast(runs), "run_id", "left_semi").drop("batch_id")


def stream_run_reconcile(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Runs reconciled as their lines stream in, and again whenever more of their lines arrive.

    Each batch stores its lines (partitioned by run and batch, so a replay
    overwrites itself), then reconciles every run it touched from all stored
    lines of those runs and replaces those runs' labels.
    """
    base = folder or default_table_location(spark, "stream_run_reconcile", data_dir)
    lines_path, labels_path = f"{base}/lines", f"{base}/labels"
    register = register_ledger(stream_table(spark, data_dir, "register_lines"))
    portal = portal_ledger(stream_table(spark, data_dir, "portal_lines"))
    stacked = portal.unionByName(register)
    options = ReconcileOptions()

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "run_id", "batch_id"
        ).parquet(lines_path)
        labelled = labelled_ledger(reconcile_stacked(lines_of_touched_runs(spark.read.parquet(lines_path), batch_id), options))
        write_table(labelled, labels_path, partition_by="run_id")

    _start(stacked, base, data_dir, handle)
    return read_stored(spark, labels_path, f"run_id bigint, {SIDE} string, row_id bigint, Final_Remarks string, totaltax bigint")
