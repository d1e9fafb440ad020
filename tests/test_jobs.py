"""Jobs that write: reruns replace, logs append, streams restart without loss or repeats."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from ledgermatch.plans import activity, jobs, ledger
from ledgermatch.sources.sinks import write_table
from ledgermatch.streaming import jobs as streams


def small(data_root):
    return os.path.join(data_root, "sf0.001")


def key_rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_report_tables_rerun_replaces(spark, data_root, scratch_dir):
    folder = small(data_root)
    first = key_rows(jobs.reconcile_report_tables(spark, folder, scratch_dir), ["run_id", "Final_Remarks", "FY", "Invoice", "Portal"])
    second = key_rows(jobs.reconcile_report_tables(spark, folder, scratch_dir), ["run_id", "Final_Remarks", "FY", "Invoice", "Portal"])
    assert first == second
    main = spark.read.parquet(f"{scratch_dir}/Main_Output")
    lines = spark.read.parquet(f"{folder}/register_lines.parquet").count() + spark.read.parquet(
        f"{folder}/portal_lines.parquet"
    ).count()
    assert main.count() == lines
    totals = {(r.run_id): (r.Invoice, r.Portal) for r in spark.read.parquet(f"{scratch_dir}/Summary").filter(
        F.col("Final_Remarks") == "GrandTotal").collect()}
    sums = main.groupBy("run_id").agg(
        F.sum(F.when(F.col("Datasource") == "Invoice", F.col("totaltax")).otherwise(0)).alias("i"),
        F.sum(F.when(F.col("Datasource") == "Portal", F.col("totaltax")).otherwise(0)).alias("p"),
    )
    assert {r.run_id: (r.i, r.p) for r in sums.collect()} == totals


def test_lines_without_a_run_are_stored_and_returned(spark, data_root, scratch_dir):
    lines = 0
    for name in ("register_lines", "portal_lines"):
        table = spark.read.parquet(f"{small(data_root)}/{name}.parquet").limit(40)
        table = table.withColumn("run_id", F.when(F.col("row_id") % 4 > 0, F.col("run_id")))
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
        lines += spark.read.parquet(f"{scratch_dir}/{name}.parquet").where("run_id is null").count()
    stored = ledger.reconcile_ledgers(spark, scratch_dir, f"{scratch_dir}/labelled")
    assert stored.count() == 80 and stored.where("run_id is null").count() == lines > 0


def test_small_runs_get_one_file_and_large_ones_several(spark, scratch_dir):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    lines = spark.range(0, 200_000, numPartitions=8).select(F.when(F.col("id") % 10 < 5, 0).otherwise(F.col("id") % 40).alias("run_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    before = spark.conf.get(size)
    spark.conf.set(size, "1MB")
    try:
        write_table(lines, f"{scratch_dir}/lines", partition_by="run_id")
    finally:
        spark.conf.set(size, before)
    files = {run: len(glob.glob(f"{scratch_dir}/lines/run_id={run}/*.parquet")) for run in (0, 5, 9, 39)}
    assert files.pop(0) > 2 and set(files.values()) <= {1, 2}
    assert spark.read.parquet(f"{scratch_dir}/lines").count() == 200_000


def test_only_folders_of_touched_runs_are_read(spark, scratch_dir):
    stored = spark.range(4000).selectExpr("id AS row_id", "id % 40 AS run_id", "CASE WHEN id % 40 < 3 AND id > 3000 THEN 1 ELSE 0 END AS batch_id")
    stored.repartition(1).write.partitionBy("run_id", "batch_id").parquet(f"{scratch_dir}/lines")
    touched = streams.lines_of_touched_runs(spark.read.parquet(f"{scratch_dir}/lines"), batch_id=1)
    assert {r.run_id: r["count"] for r in touched.groupBy("run_id").count().collect()} == {0: 100, 1: 100, 2: 100}
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.split("PartitionFilters")[1]


@pytest.fixture
def no_small_tables(spark):
    """Tables count as too large to send to every task unless the code says otherwise, as they do at full size."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def dealt_by_run(df):
    """Whether a plan brings all rows of a run together for a join."""
    return "SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_streamed_lines_of_a_run_stay_spread(spark, scratch_dir, no_small_tables):
    spark.range(400).selectExpr("id AS row_id", "id % 4 AS run_id", "id % 2 AS batch_id").write.partitionBy("run_id", "batch_id").parquet(f"{scratch_dir}/lines")
    touched = streams.lines_of_touched_runs(spark.read.parquet(f"{scratch_dir}/lines"), batch_id=1)
    assert touched.count() == 200 and not dealt_by_run(touched)


def test_labelled_lines_of_a_run_stay_spread(spark, data_root, scratch_dir, no_small_tables):
    assert not dealt_by_run(ledger.reconcile_ledgers(spark, small(data_root), f"{scratch_dir}/labelled"))


def test_reported_lines_of_a_run_stay_spread(spark, data_root, scratch_dir, no_small_tables):
    assert not dealt_by_run(jobs.reconcile_report_tables(spark, small(data_root), f"{scratch_dir}/reports"))


def test_upsert_by_batches_equals_whole(spark, data_root, scratch_dir):
    folder = small(data_root)
    cols = ["run_id", "Datasource", "row_id", "Final_Remarks", "totaltax"]
    whole = key_rows(ledger.reconcile_ledgers(spark, folder), cols)
    three = key_rows(jobs.report_upsert_by_run(spark, folder, f"{scratch_dir}/store3", batches=3), cols)
    one = key_rows(jobs.report_upsert_by_run(spark, folder, f"{scratch_dir}/store1", batches=1), cols)
    again = key_rows(jobs.report_upsert_by_run(spark, folder, f"{scratch_dir}/store3", batches=3), cols)
    assert whole == three == one == again


def test_count_log_appends_each_run(spark, data_root, scratch_dir):
    folder = small(data_root)
    log = f"{scratch_dir}/count_log"
    first = activity.greeting_count_log(spark, folder, log).count()
    activity.greeting_count_log(spark, folder, log)
    assert spark.read.parquet(log).count() == 2 * first


def test_stream_page_counts_once_across_restarts(spark, data_root, scratch_dir):
    folder = small(data_root)
    log = f"{scratch_dir}/stream_log"
    first = key_rows(streams.stream_page_counts(spark, folder, log), ["page_id", "tcount"])
    second = key_rows(streams.stream_page_counts(spark, folder, log), ["page_id", "tcount"])
    batch = key_rows(activity.greeting_box_counts(spark, folder), ["page_id", "boxes"])
    assert first == second == batch


def test_stream_greeting_totals_equal_batch(spark, data_root, scratch_dir):
    folder = small(data_root)
    cols = ["account_id", "day", "runs", "greetings", "last_bday"]
    streamed = key_rows(streams.stream_greeting_log_totals(spark, folder, f"{scratch_dir}/totals"), cols)
    again = key_rows(streams.stream_greeting_log_totals(spark, folder, f"{scratch_dir}/totals"), cols)
    assert streamed == again == key_rows(activity.greeting_daily_totals(spark, folder), cols)


def test_stream_daily_signups_equal_batch(spark, data_root, scratch_dir):
    folder = small(data_root)
    streamed = key_rows(streams.stream_daily_signups(spark, folder, f"{scratch_dir}/signups"), ["day", "events"])
    assert streamed == key_rows(activity.daily_event_counts(spark, folder), ["day", "events"])


def test_stream_register_intake_lands_each_line_once(spark, data_root, scratch_dir):
    folder = small(data_root)
    out = streams.stream_register_intake(spark, folder, f"{scratch_dir}/intake")
    register = spark.read.parquet(f"{folder}/register_lines.parquet")
    assert out.count() == register.count()
    assert out.select("row_id").distinct().count() == register.count()
    bad_ids = register.filter(F.coalesce(F.length("ctinno") != 15, F.lit(True))).count()
    assert out.filter(F.col("reason") == "bad_id").count() <= bad_ids


def test_stream_run_reconcile_equals_batch(spark, data_root, scratch_dir):
    folder = small(data_root)
    cols = ["run_id", "Datasource", "row_id", "Final_Remarks", "totaltax"]
    streamed = key_rows(streams.stream_run_reconcile(spark, folder, f"{scratch_dir}/runs"), cols)
    assert streamed == key_rows(ledger.reconcile_ledgers(spark, folder), cols)


def test_written_pivots_sorted_with_total_last(spark, data_root, scratch_dir):
    folder = small(data_root)
    jobs.reconcile_report_tables(spark, folder, scratch_dir)
    for row in spark.read.parquet(f"{scratch_dir}/Summary").select("run_id").distinct().collect():
        part = spark.read.parquet(f"{scratch_dir}/Summary/run_id={row.run_id}").collect()
        keys = [(r.Final_Remarks, r.FY) for r in part]
        assert keys[-1] == ("GrandTotal", "")
        assert keys[:-1] == sorted(keys[:-1])


def test_upsert_takes_new_and_resent_runs(spark, data_root, scratch_dir):
    folder, cols = small(data_root), ["run_id", "Datasource", "row_id", "Final_Remarks", "totaltax"]
    tables = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in ("register_lines", "portal_lines")}
    first, second = [r.run_id for r in tables["register_lines"].groupBy("run_id").count().orderBy("count").limit(2).collect()]
    sent = [
        F.col("run_id") == first,
        (F.col("run_id") == first) & (F.col("row_id") % 2 == 0),
        F.col("run_id").isin(first, second),
    ]
    for turn, part in enumerate(sent):
        now = f"{scratch_dir}/in{turn}"
        for name, table in tables.items():
            table.where(part).write.parquet(f"{now}/{name}.parquet")
        stored = jobs.report_upsert_by_run(spark, now, f"{scratch_dir}/store", batches=2)
        assert key_rows(stored, cols) == key_rows(ledger.labelled_lines(spark, now), cols)


def test_streams_fill_every_output_and_take_late_lines(spark, data_root, scratch_dir):
    lines = spark.read.parquet(f"{small(data_root)}/register_lines.parquet")
    path = f"{scratch_dir}/in/register_lines.parquet"
    lines.where("row_id % 3 <> 0").write.parquet(path)
    early = lines.where("row_id % 3 <> 0").count()
    for out in "ab":
        assert streams.stream_register_intake(spark, f"{scratch_dir}/in", f"{scratch_dir}/{out}").count() == early
    lines.where("row_id % 3 = 0").write.mode("append").parquet(path)
    assert streams.stream_register_intake(spark, f"{scratch_dir}/in", f"{scratch_dir}/a").count() == lines.count()
