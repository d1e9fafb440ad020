"""Chains, nearest lines and versions of a ledger against brute force.  All rows are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from ledgermatch.operators import versions
from ledgermatch.operators.chains import chain_ends
from ledgermatch.operators.nearest import NO_DAY, nearest_lines
from ledgermatch.operators.prepare import ReconcileOptions, base_ledger, by_supplier_size
from ledgermatch.operators.reconcile import label_lines, reconcile_stacked
from ledgermatch.operators.repairs import with_settled_dates
from ledgermatch.plans import followup, ledger


def test_long_chains_end_after_few_rounds(spark, monkeypatch):
    from ledgermatch.operators import chains

    written = []
    keep = chains.materialize
    monkeypatch.setattr(chains, "materialize", lambda df, name: written.append(name) or keep(df, name))
    links = [("a", i, i - 1) for i in range(1, 500)] + [("b", i, 0) for i in range(1, 50)] + [("b", 100, 99), ("b", 99, 7)]
    ends = chain_ends(spark.createDataFrame(links, "Datasource string, row_id long, parent long")).collect()
    assert {(r.Datasource, r.row_id): r.end for r in ends} == {(t, i): 0 for t, i, _ in links}
    assert len(written) <= 12


@pytest.mark.parametrize("within", [None, 10])
def test_nearest_lines_match_all_pairs(spark, within):
    draw = random.Random(4)

    def lines(n):
        return [(draw.choice("xyz"), draw.randrange(-30, 400), draw.choice([NO_DAY, draw.randrange(40)]), i) for i in range(n)]

    wanted, known = lines(400), lines(60)
    tables = [spark.createDataFrame(t, "supplier string, tax long, day int, row_id long") for t in (wanted, known)]
    found = {(r.supplier, r.tax, r.day): (r.near.difference, r.near.row_id, r.near.tax) for r in nearest_lines(*tables, ["supplier"], within).collect()}
    expected = {}
    for supplier, tax, day, _ in wanted:
        pairs = []
        for other, its_tax, its_day, row in known:
            if other == supplier and (within is None or abs(tax - its_tax) <= within):
                days = abs(day - its_day) if NO_DAY not in (day, its_day) else 10**9
                pairs.append((abs(tax - its_tax), days, row, its_tax))
        if pairs:
            difference, _, row, its_tax = min(pairs)
            expected[supplier, tax, day] = (difference, row, its_tax)
    assert found == expected


@pytest.mark.parametrize("large_supplier_lines", [2_000_000, 50])
def test_versions_equal_separate_reconciliations(spark, data_root, large_supplier_lines):
    """Also where large suppliers go through buckets narrower than their keys."""
    options = ReconcileOptions(large_supplier_lines=large_supplier_lines, bucket_width=64)
    lines = ledger.ledger(spark, os.path.join(data_root, "sf0.001")).where("run_id % 2 = 0 or Datasource = 'Portal'").cache()
    fewer = F.col("row_id") % 5 != 0
    rows = base_ledger(lines).withColumn("version", F.explode(F.when(fewer, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1)))))
    both = versions.compare_versions(rows, options)
    for version, part in (("before", lines.where(fewer)), ("after", lines)):
        alone = reconcile_stacked(part).select("Datasource", "row_id", "Final_Remarks", "tax2")
        found = both.where(F.col(f"remarks_{version}").isNotNull()).select("Datasource", "row_id", f"remarks_{version}", f"tax_{version}")
        assert alone.exceptAll(found).count() == found.exceptAll(alone).count() == 0


def test_tolerances_in_buckets(spark, data_root):
    lines = ledger.ledger(spark, os.path.join(data_root, "sf0.001")).where("row_id % 3 = 0")
    label = versions.label_at_tolerances([0, 100])
    options = ReconcileOptions(large_supplier_lines=50, bucket_width=64)
    swept = by_supplier_size(base_ledger(lines), options, label).select("tolerance", "Datasource", "row_id", "Final_Remarks").cache()
    for tolerance in (0, 100):
        alone = reconcile_stacked(lines, ReconcileOptions(tolerance=tolerance)).select("Datasource", "row_id", "Final_Remarks")
        found = swept.where(F.col("tolerance") == tolerance).drop("tolerance")
        assert alone.exceptAll(found).count() == found.exceptAll(alone).count() == 0


def test_more_lines_are_dealt_over_more_tasks(spark):
    rows = spark.range(4000).selectExpr("id AS row_id", "id % 5 AS run_key", "CAST(id % 400 AS STRING) AS ctinno_key")
    dealt = by_supplier_size(rows, ReconcileOptions(lines_per_task=100), lambda lines, options: lines)
    held = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 4000 and dealt.rdd.getNumPartitions() == 40 and max(held) <= 400


def test_evidence_is_grouped_where_a_suppliers_lines_are(spark):
    ledgers = spark.createDataFrame(
        [("Invoice", 1, 1, "29ABCDE1234F1Z5", "A-7", 18), ("Portal", 1, 1, "29ABCDE1234F1Z5", "A-7", 18), ("Portal", 1, 2, "29ABCDE1234F1Z5", "B-8", 500)],
        "Datasource string, run_id long, row_id long, ctinno string, invoiceno string, igst int",
    )
    ledgers = ledgers.selectExpr(
        "*", "'x' AS gstin", "DATE'2020-05-01' AS invoice_date", "CAST(100 AS DECIMAL(18,2)) AS taxablevalue", "CAST(0 AS DECIMAL(18,2)) AS cgst",
        "CAST(0 AS DECIMAL(18,2)) AS sgst", "CAST(0 AS DECIMAL(18,2)) AS rate",
    ).withColumn("igst", F.col("igst").cast("decimal(18,2)"))
    evidence = by_supplier_size(base_ledger(ledgers), ReconcileOptions(), lambda lines, options: followup.evidence_of_matches(label_lines(lines, options)))
    first = evidence.where("Final_Remarks = '1_Completely_Matched'").collect()
    assert [(r.matched_on, r.register_rows, r.portal_rows, r.register_tax, r.labelled_portal) for r in first] == [("A-7", [1], [1], 18, 1)]
    plan = evidence._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_lines_are_found_by_supplier_without_sorting_them(spark):
    size = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(size)
    spark.conf.set(size, "-1")
    try:
        rows = spark.range(100).selectExpr("id AS row_id", "id % 5 AS run_key", "CAST(id % 10 AS STRING) AS ctinno_key")
        found = versions.lines_of_suppliers(rows, rows.where("ctinno_key = '3'"))
        assert found.count() == 10 and "Sort" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(size, before)


def test_a_runs_lines_stay_spread_when_their_dates_are_settled(spark):
    size = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(size)
    spark.conf.set(size, "-1")
    try:
        register = spark.createDataFrame([(1, "A", "17", "03/04/2020"), (1, "B", "18", "05/06/2020")], "run_id long, ctinno string, invoiceno string, invoice_date string")
        portal = spark.createDataFrame([(1, "A", "17", "2020-04-03")], "run_id long, ctinno string, invoiceno string, invoice_date string")
        settled = with_settled_dates(register, portal.withColumn("invoice_date", F.col("invoice_date").cast("date")))
        assert {(r.ctinno, r.reads_day_first, r.by_evidence) for r in settled.collect()} == {("A", True, True), ("B", True, False)}
        assert "BroadcastHashJoin [run_id" in settled._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(size, before)
