"""Greeting counts, the count log roll-ups and daily event counts against direct computation."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from ledgermatch.operators.activity import (
    account_activity,
    count_trend,
    daily_counts,
    daily_greeting_totals,
)

LOG_SCHEMA = "account_id bigint, bday timestamp, tcount bigint, inserted_at timestamp"


def ts(day, hour=9):
    return dt.datetime(2020, 1, day, hour)


# Count-log rows made up for the test: a replay, a rerun, a late row and a null insert time.
LOG = [
    (1, ts(1), 2, ts(1)),
    (1, ts(1), 2, ts(1)),
    (1, ts(1, 18), 3, ts(1, 18)),
    (1, ts(3), 0, ts(3)),
    (2, ts(2), 5, ts(9)),
    (2, ts(2), 5, None),
    (2, ts(2), 5, None),
    (2, ts(4), 5, ts(4)),
]


def test_daily_totals_count_replays_once(spark):
    got = {
        (r.account_id, r.day): (r.runs, r.greetings, r.last_bday)
        for r in daily_greeting_totals(spark.createDataFrame(LOG, LOG_SCHEMA)).collect()
    }
    assert got == {
        (1, dt.date(2020, 1, 1)): (2, 5, ts(1, 18)),
        (1, dt.date(2020, 1, 3)): (1, 0, ts(3)),
        (2, dt.date(2020, 1, 2)): (2, 10, ts(2)),
        (2, dt.date(2020, 1, 4)): (1, 5, ts(4)),
    }


def test_account_activity(spark):
    daily = daily_greeting_totals(spark.createDataFrame(LOG, LOG_SCHEMA))
    got = {r.account_id: r for r in account_activity(daily).collect()}
    assert (got[1].first_day, got[1].last_day, got[1].active_days, got[1].greetings) == (
        dt.date(2020, 1, 1), dt.date(2020, 1, 3), 1, 5,
    )
    assert got[1].busiest_day == dt.date(2020, 1, 1)
    # Ties go to the earliest day.
    assert (got[2].greetings, got[2].busiest_day) == (15, dt.date(2020, 1, 2))


def test_count_trend_matches_direct_sums(spark):
    log = spark.createDataFrame(LOG, LOG_SCHEMA)
    daily = log.groupBy("account_id", F.to_date("bday").alias("day")).agg(
        F.sum("tcount").alias("greetings"), F.count(F.lit(1)).alias("log_rows")
    )
    got = {
        (r.grain, r.account_id, r.period): (r.greetings, r.log_rows)
        for r in count_trend(daily, sums={"greetings": "greetings", "log_rows": "log_rows"}, keys=["account_id"]).collect()
    }
    expected = defaultdict(lambda: [0, 0])
    for account, bday, tcount, _ in LOG:
        for grain, period in (
            ("day", bday.date()),
            ("month", bday.date().replace(day=1)),
            ("year", bday.date().replace(month=1, day=1)),
        ):
            expected[(grain, account, period)][0] += tcount
            expected[(grain, account, period)][1] += 1
    assert got == {k: tuple(v) for k, v in expected.items()}


def test_daily_counts_filter_and_nulls(spark):
    events = spark.createDataFrame(
        [(ts(1), "signup"), (ts(1, 23), "signup"), (ts(2), "Signup"), (None, "signup"), (ts(3), "click")],
        "ts timestamp, event_type string",
    )
    got = {r.day: r.events for r in daily_counts(events, "ts", F.col("event_type") == "signup").collect()}
    assert got == {dt.date(2020, 1, 1): 2}
