"""The hand-built ledger pair: every line gets its expected label by every method."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgermatch.operators.prepare import ReconcileOptions
from ledgermatch.operators.reconcile import reconcile
from ledgermatch.operators.report import pivot_by_year
from tests.golden import golden_ledgers

METHODS = {
    "windows": ReconcileOptions(),
    "buckets": ReconcileOptions(large_supplier_lines=0),
    "tiny_buckets": ReconcileOptions(large_supplier_lines=0, bucket_width=2),
    "mixed": ReconcileOptions(large_supplier_lines=2, bucket_width=3),
}


@pytest.mark.parametrize("method", sorted(METHODS))
def test_golden_labels(spark, method):
    register, portal, expected = golden_ledgers(spark)
    rows = reconcile(register, portal, METHODS[method]).collect()
    assert len(rows) == len(expected)
    got = {(r.Datasource, r.row_id): r.Final_Remarks for r in rows}
    assert got == expected


def test_golden_grand_totals(spark):
    register, portal, _ = golden_ledgers(spark)
    summary = pivot_by_year(reconcile(register, portal))
    total = summary.filter(F.col("Final_Remarks") == "GrandTotal").collect()
    assert [(r.FY, r.Invoice, r.Portal) for r in total] == [("", 4480, 3701)]
    rest = summary.filter(F.col("Final_Remarks") != "GrandTotal").agg(F.sum("Invoice"), F.sum("Portal")).first()
    assert tuple(rest) == (4480, 3701)


def test_runs_are_reconciled_alone(spark):
    register1, portal1, expected = golden_ledgers(spark, run_id=1)
    register2, portal2, _ = golden_ledgers(spark, run_id=2)
    rows = reconcile(register1.unionByName(register2), portal1.unionByName(portal2)).collect()
    assert len(rows) == 2 * len(expected)
    for r in rows:
        assert r.Final_Remarks == expected[(r.Datasource, r.row_id)]


def test_single_run_mixes_runs(spark):
    register1, portal1, _ = golden_ledgers(spark, run_id=1)
    register2, portal2, _ = golden_ledgers(spark, run_id=2)
    shifted_register = register2.withColumn("row_id", F.col("row_id") + 1000)
    shifted_portal = portal2.withColumn("row_id", F.col("row_id") + 1000)
    rows = reconcile(
        register1.unionByName(shifted_register),
        portal1.unionByName(shifted_portal),
        ReconcileOptions(per_run=False),
    ).collect()
    labels = {(r.Datasource, r.row_id): r.Final_Remarks for r in rows}
    # The second copy of every register line repeats the first, so it is a duplicate.
    assert labels[("Invoice", 1001)] == "Duplicate_Invoice"
    assert {r.run_id for r in rows} == {1, 2}
