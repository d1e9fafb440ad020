"""Reference SQL (DuckDB) for corrections and late lines: plain pairwise joins and whole second reconciliations."""

from __future__ import annotations

from ledgermatch.plans.inputs_sql import LATE_REGISTER_LINES_SQL
from ledgermatch.plans.ledger_sql import (
    CLEANED_LINES_SQL,
    NORMALIZED_SQL,
    PARSED_DATE_SQL,
    RECONCILE_LEDGERS_SQL,
    fiscal_year_sql,
)


def _over(sql: str, register: str) -> str:
    """``sql`` with the rows of ``register`` in place of the register lines."""
    return sql.replace("FROM register_lines", f"FROM ({register}) AS register_lines")


LATE_LINE_LABEL_CHANGES_SQL = f"""
WITH late AS ({LATE_REGISTER_LINES_SQL}),
early AS ({_over(RECONCILE_LEDGERS_SQL, "SELECT * FROM register_lines WHERE row_id NOT IN (SELECT row_id FROM late)")}),
full_run AS ({RECONCILE_LEDGERS_SQL})
SELECT f.run_id, Datasource, f.row_id, e.row_id IS NULL AS is_late, e.Final_Remarks AS first_remarks,
       f.Final_Remarks AS final_remarks, e.totaltax AS first_tax, f.totaltax AS final_tax
FROM full_run f LEFT JOIN early e USING (Datasource, run_id, row_id)
WHERE e.row_id IS NULL OR e.Final_Remarks <> f.Final_Remarks OR e.totaltax <> f.totaltax
"""


def _bare(column: str) -> str:
    return f"translate(regexp_replace({column}, '[\\s\\p{{Z}}]', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


_ID_REPAIRS = f"""
SELECT r.run_id, r.ctinno, min(p.ctinno) AS repaired_ctinno
FROM (SELECT DISTINCT run_id, ctinno FROM register_lines WHERE ctinno IS NOT NULL) r
JOIN (SELECT DISTINCT run_id, ctinno FROM portal_lines WHERE length(ctinno) = 15) p
  ON p.run_id = r.run_id AND starts_with({_bare('p.ctinno')}, {_bare('r.ctinno')})
WHERE length({_bare('r.ctinno')}) >= 14
  AND NOT EXISTS (SELECT 1 FROM portal_lines q WHERE q.run_id = r.run_id AND q.ctinno = r.ctinno)
GROUP BY ALL HAVING count(*) = 1
"""

_WITH_IDS = f"""
SELECT l.* REPLACE (coalesce(repaired_ctinno, l.ctinno) AS ctinno)
FROM register_lines l LEFT JOIN ({_ID_REPAIRS}) i ON i.run_id = l.run_id AND i.ctinno = l.ctinno
"""

SUPPLIER_ID_REPAIRS_SQL = f"""
SELECT l.row_id, l.run_id, l.ctinno, i.repaired_ctinno, b.Final_Remarks AS remarks_before,
       a.Final_Remarks AS remarks_after, a.totaltax AS tax_after
FROM register_lines l JOIN ({_ID_REPAIRS}) i ON i.run_id = l.run_id AND i.ctinno = l.ctinno
JOIN ({RECONCILE_LEDGERS_SQL}) b ON b.Datasource = 'Invoice' AND b.row_id = l.row_id
JOIN ({_over(RECONCILE_LEDGERS_SQL, _WITH_IDS)}) a ON a.Datasource = 'Invoice' AND a.row_id = l.row_id
"""

_SETTLED_DATES = f"""
WITH lines AS (
  SELECT *, {NORMALIZED_SQL} AS norm,
    CASE WHEN regexp_full_match(invoice_date, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN CAST(try_strptime(invoice_date, '%m/%d/%Y') AS DATE) END AS month_first,
    CASE WHEN regexp_full_match(invoice_date, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN CAST(try_strptime(invoice_date, '%d/%m/%Y') AS DATE) END AS day_first
  FROM register_lines),
filed AS (SELECT run_id, ctinno, {NORMALIZED_SQL} AS norm, invoice_date AS filed_date FROM portal_lines WHERE invoice_date IS NOT NULL),
nearest AS (
  SELECT l.row_id, min(abs(month_first - filed_date)) - min(abs(day_first - filed_date)) AS nearer
  FROM lines l JOIN filed f ON f.run_id = l.run_id AND f.ctinno = l.ctinno AND f.norm = l.norm
  WHERE month_first <> day_first AND l.norm <> '' AND l.invoiceno IS NOT NULL GROUP BY ALL),
majority AS (SELECT run_id, sum(sign(nearer)) > 0 AS leads FROM nearest JOIN lines USING (row_id) GROUP BY run_id)
SELECT l.*, coalesce(nearer <> 0, false) AS by_evidence,
       coalesce(month_first <> day_first, false) AND CASE WHEN coalesce(nearer, 0) = 0 THEN coalesce(leads, false) ELSE nearer > 0 END AS reads_day_first
FROM lines l LEFT JOIN nearest USING (row_id) LEFT JOIN majority m ON m.run_id = l.run_id
"""

_REDATED = "SELECT * REPLACE (CASE WHEN reads_day_first THEN strftime(day_first, '%Y-%m-%d') ELSE invoice_date END AS invoice_date) FROM"

INVOICE_DATE_REPAIRS_SQL = f"""
SELECT s.row_id, s.run_id, s.invoice_date AS invoice_date_text, month_first AS date_before, day_first AS date_after, by_evidence,
       b.Final_Remarks AS remarks_before, a.Final_Remarks AS remarks_after
FROM ({_SETTLED_DATES}) s
JOIN ({RECONCILE_LEDGERS_SQL}) b ON b.Datasource = 'Invoice' AND b.row_id = s.row_id
JOIN ({_over(RECONCILE_LEDGERS_SQL, f"{_REDATED} ({_SETTLED_DATES})")}) a ON a.Datasource = 'Invoice' AND a.row_id = s.row_id
WHERE reads_day_first
"""

# Ids first, then dates, then numbers: each reads the lines that the one before corrected.
_DATED = f"{_REDATED} ({_over(_SETTLED_DATES, _WITH_IDS)})"
_FILED_NUMBERS = f"""
SELECT run_id, ctinno, {NORMALIZED_SQL} AS norm, {fiscal_year_sql('invoice_date')} AS FY, min(invoiceno) AS filed_invoiceno
FROM portal_lines GROUP BY ALL HAVING count(DISTINCT invoiceno) = 1
"""
_NUMBERED = f"""
SELECT d.* EXCLUDE (parsed) REPLACE (CASE WHEN d.norm <> '' AND d.invoiceno IS NOT NULL THEN coalesce(filed_invoiceno, d.invoiceno) ELSE d.invoiceno END AS invoiceno)
FROM (SELECT *, {PARSED_DATE_SQL} AS parsed FROM ({_DATED})) d
LEFT JOIN ({_FILED_NUMBERS}) f ON f.run_id = d.run_id AND f.ctinno = d.ctinno AND f.norm = d.norm AND f.FY = {fiscal_year_sql('parsed')}
"""
_WITHOUT_DUPLICATES = f"""
SELECT * FROM numbered
WHERE row_id NOT IN (SELECT row_id FROM ({_over(CLEANED_LINES_SQL, 'SELECT * FROM numbered')}) WHERE Datasource = 'Invoice' AND dup2)
"""

CORRECTED_REGISTER_SQL = f"""
WITH numbered AS MATERIALIZED ({_NUMBERED}), kept AS MATERIALIZED ({_WITHOUT_DUPLICATES})
SELECT k.row_id, k.run_id, k.ctinno, k.invoiceno, a.invoice_date,
       list_filter([CASE WHEN k.ctinno IS DISTINCT FROM l.ctinno THEN 'ctinno' END, CASE WHEN k.invoiceno IS DISTINCT FROM l.invoiceno THEN 'invoiceno' END,
                    CASE WHEN k.reads_day_first THEN 'invoice_date' END], lambda name: name IS NOT NULL) AS changed,
       a.Final_Remarks
FROM kept k JOIN register_lines l ON l.row_id = k.row_id
JOIN ({_over(RECONCILE_LEDGERS_SQL, 'SELECT * FROM kept')}) a ON a.Datasource = 'Invoice' AND a.row_id = k.row_id
"""
