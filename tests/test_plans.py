"""Plan shape: the reconciliation shuffles once, scans only what it reads, and runs no Python."""

from __future__ import annotations

import contextlib
import io
import os

from ledgermatch.plans import activity, inputs, ledger


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_reconcile_shuffles_once_without_python(spark, data_root):
    plan = plan_text(ledger.labelled_lines(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_read_only_used_columns(spark, data_root):
    plan = plan_text(inputs.total_tax_per_line(spark, os.path.join(data_root, "sf0.001")))
    assert "customer_name" not in plan and "taxablevalue" not in plan
    counts = plan_text(activity.daily_event_counts(spark, os.path.join(data_root, "sf0.001")))
    assert "EqualTo(event_type,signup)" in counts
    read_schema = counts.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema.startswith("struct<ts:timestamp") and read_schema.count(":") == 2
