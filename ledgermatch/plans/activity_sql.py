"""Reference SQL (DuckDB) for the counting jobs."""

from __future__ import annotations

DAILY_EVENT_COUNTS_SQL = """
SELECT CAST(ts AS DATE) AS day, count(*) AS events FROM events
WHERE event_type = 'signup' AND ts IS NOT NULL GROUP BY 1
"""

ORDER_COUNT_TREND_SQL = """
SELECT g.grain, CAST(date_trunc(g.grain, o_orderdate) AS DATE) AS period, count(*) AS orders
FROM orders, (VALUES ('day'), ('month'), ('year')) AS g(grain)
WHERE o_orderdate IS NOT NULL GROUP BY ALL
"""

GREETING_TRENDS_SQL = """
SELECT g.grain, account_id, CAST(date_trunc(g.grain, bday) AS DATE) AS period,
       CAST(sum(tcount) AS BIGINT) AS greetings, count(*) AS log_rows
FROM greeting_log, (VALUES ('day'), ('month'), ('year')) AS g(grain) GROUP BY ALL
"""

GREETING_DAILY_TOTALS_SQL = """
SELECT account_id, CAST(bday AS DATE) AS day, count(*) AS runs, CAST(sum(tcount) AS BIGINT) AS greetings,
       max(bday) AS last_bday
FROM (SELECT DISTINCT * FROM greeting_log) GROUP BY ALL
"""

GREETING_ACCOUNT_ACTIVITY_SQL = f"""
WITH d AS ({GREETING_DAILY_TOTALS_SQL})
SELECT account_id, min(day) AS first_day, max(day) AS last_day, count(*) FILTER (WHERE greetings > 0) AS active_days,
       CAST(sum(greetings) AS BIGINT) AS greetings, arg_max(day, (greetings, -epoch(day))) AS busiest_day
FROM d GROUP BY account_id
"""
