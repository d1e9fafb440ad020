"""Counting activity: boxes on stored pages, daily counts and day/month/year roll-ups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.html import count_matching_elements

# A greeting box: a textarea whose title holds this phrase.
GREETING_TAG = "textarea"
GREETING_ATTRIBUTE = "title"
GREETING_PHRASE = "Write a birthday wish on"

GRAINS = ("day", "month", "year")


def greeting_boxes(html: Column) -> Column:
    """Number of greeting boxes on a page."""
    return count_matching_elements(html, GREETING_TAG, GREETING_ATTRIBUTE, GREETING_PHRASE)


def daily_counts(df: DataFrame, ts: str, where: Column | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """One count per calendar day of ``ts`` (and ``keys``); rows with a null ``ts`` are left out."""
    rows = df.filter(F.col(ts).isNotNull())
    if where is not None:
        rows = rows.filter(where)
    return rows.groupBy(*keys, F.to_date(ts).alias("day")).agg(F.count(F.lit(1)).alias("events"))


def count_trend(
    daily: DataFrame,
    *,
    day: str = "day",
    sums: dict[str, str],
    keys: Sequence[str] = (),
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Roll daily totals up to each grain: one row per (grain, keys, period).

    ``period`` is the first day of the day, month or year.  ``sums`` maps each
    output column to the daily column it adds up.  Rolling up the daily table
    instead of the raw rows keeps every grain's input small.
    """
    result = None
    for grain in grains:
        period = F.to_date(F.date_trunc(grain, F.col(day))).alias("period")
        rolled = daily.groupBy(*keys, period).agg(
            *[F.sum(src).cast("long").alias(out) for out, src in sums.items()]
        )
        rolled = rolled.select(F.lit(grain).alias("grain"), *keys, "period", *sums)
        result = rolled if result is None else result.unionByName(rolled)
    return result


def distinct_log_rows(log: DataFrame) -> DataFrame:
    """Count-log rows with exact replays removed (rows equal in every column are one).

    An aggregate, so each task removes its own copies before the shuffle.
    """
    return log.dropDuplicates()


def daily_greeting_totals(log: DataFrame) -> DataFrame:
    """Per account and day: runs logged, greetings and the latest log time, replays counted once."""
    rows = distinct_log_rows(log)
    return rows.groupBy("account_id", F.to_date("bday").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("tcount").cast("long").alias("greetings"),
        F.max("bday").alias("last_bday"),
    )


def account_activity(daily: DataFrame) -> DataFrame:
    """Per account: first and last day, active days, total greetings and the busiest day (earliest on ties)."""
    day_number = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    return daily.groupBy("account_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.when(F.col("greetings") > 0, F.lit(1))).alias("active_days"),
        F.sum("greetings").cast("long").alias("greetings"),
        F.max(F.struct(F.col("greetings"), (-day_number).alias("neg"), F.col("day")))
        .getField("day")
        .alias("busiest_day"),
    )
