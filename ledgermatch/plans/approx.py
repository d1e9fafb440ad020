"""Approximate counts and quantiles, computed with mergeable sketches.

Each task builds a small sketch per group and only the sketches shuffle, so
the cost does not grow with the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.amounts import total_tax
from ledgermatch.functions.dates import fiscal_year
from ledgermatch.operators.ordinals import SIDE
from ledgermatch.plans.ledger import ledger, labelled_lines
from ledgermatch.sources.tables import read_table, register_lines

# HyperLogLog sketch size: 2^14 buckets, about 0.8% relative standard error.
# Small sets are kept as exact lists of hashes inside the sketch.
SKETCH_LOG_K = 14

# Rank accuracy of the quantile sketch: rank error at most 1/10000 of the group.
QUANTILE_ACCURACY = 10000

# Share of a run's register tax that makes a supplier a large one.
LARGE_SHARE = 0.01


def distinct_estimate(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), SKETCH_LOG_K)).cast("long")


def approx_distinct_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct supplier ids per run, ledger and fiscal year."""
    rows = ledger(spark, data_dir).select(
        "run_id", SIDE, fiscal_year(F.col("invoice_date")).alias("FY"), "ctinno"
    )
    return rows.groupBy("run_id", SIDE, "FY").agg(
        F.coalesce(distinct_estimate("ctinno"), F.lit(0)).alias("suppliers")
    )


def approx_daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users and the exact event count per day."""
    events = read_table(spark, data_dir, "events").filter(F.col("ts").isNotNull())
    return events.groupBy(F.to_date("ts").alias("day")).agg(
        F.coalesce(distinct_estimate("user_id"), F.lit(0)).alias("users"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_tax_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of positive line tax per ledger and label."""
    labelled = labelled_lines(spark, data_dir).filter(F.col("totaltax") > 0)
    q = F.percentile_approx("totaltax", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    grouped = labelled.groupBy(SIDE, "Final_Remarks").agg(q.alias("q"))
    return grouped.select(
        SIDE,
        "Final_Remarks",
        *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_supplier_tax_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers holding at least 1% of their run's register tax.

    Per-supplier sums are combined map-side; the run totals come from the
    per-supplier table, so the lines are read once and shuffled as partial sums.
    """
    reg = register_lines(spark, data_dir)
    per_supplier = reg.groupBy("run_id", "ctinno").agg(
        F.sum(total_tax(F.col("cgst"), F.col("sgst"), F.col("igst"))).alias("tax")
    )
    per_run = per_supplier.groupBy("run_id").agg(F.sum("tax").alias("run_tax"))
    shares = per_supplier.join(per_run, "run_id")
    large = shares.filter(
        (F.col("run_tax") != 0) & (F.col("tax") / F.col("run_tax") >= F.lit(LARGE_SHARE))
    )
    return large.select("run_id", "ctinno", F.col("tax").cast("decimal(28,2)"))
