"""Greeting and event counting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.html import count_matching_elements
from ledgermatch.operators.activity import (
    account_activity,
    count_trend,
    daily_counts,
    daily_greeting_totals,
    greeting_boxes,
)
from ledgermatch.sources.sinks import append_count_log, default_table_location
from ledgermatch.sources.tables import read_table

SIGNUP = "signup"


def greeting_box_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greeting boxes on each stored page capture."""
    pages = read_table(spark, data_dir, "greeting_pages")
    return pages.select("page_id", "account_id", "captured_at", greeting_boxes(F.col("html")).alias("boxes"))


def count_log_rows(pages: DataFrame) -> DataFrame:
    """One count-log row per page capture: the capture time is the log time."""
    return pages.select(
        "page_id",
        "account_id",
        F.col("captured_at").alias("bday"),
        greeting_boxes(F.col("html")).alias("tcount"),
    )


def greeting_count_log(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Counts each capture's greeting boxes and appends one row per capture to the count log.

    Returns the rows of this run.  A rerun appends them again, as a daily job
    that logs every run does.
    """
    rows = count_log_rows(read_table(spark, data_dir, "greeting_pages"))
    target = log_path or default_table_location(spark, "greeting_count_log", data_dir)
    return append_count_log(rows, target)


def greeting_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greetings and log rows per account by day, month and year, every logged row counting."""
    log = read_table(spark, data_dir, "greeting_log")
    daily = log.groupBy("account_id", F.to_date("bday").alias("day")).agg(
        F.sum("tcount").alias("greetings"), F.count(F.lit(1)).alias("log_rows")
    )
    trend = count_trend(daily, sums={"greetings": "greetings", "log_rows": "log_rows"}, keys=["account_id"])
    return trend.select("grain", "account_id", "period", "greetings", "log_rows")


def greeting_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and day: runs, greetings and the latest log time, with exact replays counted once."""
    return daily_greeting_totals(read_table(spark, data_dir, "greeting_log"))


def greeting_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: span, active days, total greetings and busiest day over the whole log."""
    return account_activity(daily_greeting_totals(read_table(spark, data_dir, "greeting_log")))


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup events per calendar day."""
    events = read_table(spark, data_dir, "events")
    return daily_counts(events, "ts", F.col("event_type") == SIGNUP)


def order_count_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per day, month and year of the order date."""
    orders = read_table(spark, data_dir, "orders")
    daily = daily_counts(orders, "o_orderdate").withColumnRenamed("events", "orders")
    return count_trend(daily, sums={"orders": "orders"}).select("grain", "period", "orders")


def page_element_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links whose address holds ``https://`` on each stored web page."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", count_matching_elements(F.col("html"), "a", "href", "https://").alias("matches"))
