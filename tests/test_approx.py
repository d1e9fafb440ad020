"""Sketch-based queries stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from ledgermatch.functions.amounts import total_tax
from ledgermatch.functions.dates import fiscal_year
from ledgermatch.plans import approx, ledger
from ledgermatch.sources.tables import read_table


def test_distinct_suppliers_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r.run_id, r.Datasource, r.FY): r.suppliers for r in approx.approx_distinct_suppliers(spark, folder).collect()}
    rows = ledger.ledger(spark, folder).withColumn("FY", fiscal_year(F.col("invoice_date")))
    exact = {
        (r.run_id, r.Datasource, r.FY): r.n
        for r in rows.groupBy("run_id", "Datasource", "FY").agg(F.countDistinct("ctinno").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, key


def test_daily_unique_users_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.day: (r.users, r.events) for r in approx.approx_daily_unique_users(spark, folder).collect()}
    events = read_table(spark, folder, "events").filter(F.col("ts").isNotNull())
    exact = events.groupBy(F.to_date("ts").alias("day")).agg(
        F.countDistinct("user_id").alias("u"), F.count(F.lit(1)).alias("e")
    )
    for r in exact.collect():
        users, count = got[r.day]
        assert count == r.e
        assert abs(users - r.u) <= 0.05 * r.u


def test_tax_quantiles_are_members_near_exact_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r.Datasource, r.Final_Remarks): (r.p50, r.p90, r.p99) for r in approx.approx_tax_quantiles(spark, folder).collect()}
    labelled = ledger.reconcile_ledgers(spark, folder).filter(F.col("totaltax") > 0)
    groups = labelled.groupBy("Datasource", "Final_Remarks").agg(F.sort_array(F.collect_list("totaltax")).alias("v"))
    for r in groups.collect():
        values, n = r.v, len(r.v)
        for q, est in zip((0.5, 0.9, 0.99), got[(r.Datasource, r.Final_Remarks)]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (r.Datasource, r.Final_Remarks, q)
            assert min(abs(x - target) for x in ranks) <= max(1, 0.01 * n)


def test_supplier_tax_share(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r.run_id, r.ctinno): r.tax for r in approx.approx_supplier_tax_share(spark, folder).collect()}
    reg = read_table(spark, folder, "register_lines").withColumn(
        "t", total_tax(F.col("cgst"), F.col("sgst"), F.col("igst"))
    )
    per = reg.groupBy("run_id", "ctinno").agg(F.sum("t").alias("tax"))
    runs = per.groupBy("run_id").agg(F.sum("tax").alias("total"))
    for r in per.join(runs, "run_id").collect():
        share = float(r.tax) / float(r.total) if r.total else 0
        if share >= 0.01:
            assert got[(r.run_id, r.ctinno)] == r.tax
        elif share < 0.009:
            assert (r.run_id, r.ctinno) not in got
