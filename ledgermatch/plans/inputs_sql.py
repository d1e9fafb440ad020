"""Reference SQL (DuckDB) for the per-line views and input totals."""

from __future__ import annotations

from ledgermatch.plans.ledger_sql import NORMALIZED_SQL, PARSED_DATE_SQL, STACKED_LEDGER_SQL, fiscal_year_sql

_RAW_TAX = "CAST(coalesce(cgst, 0) + coalesce(sgst, 0) + coalesce(igst, 0) AS DECIMAL(18,2))"

PARSE_INVOICE_DATES_SQL = f"""
SELECT row_id, invoice_date AS invoice_date_text, {PARSED_DATE_SQL} AS invoice_date FROM register_lines
"""

STACK_LEDGERS_SQL = f"""
SELECT Datasource, run_id, row_id, gstin, ctinno, invoiceno, invoice_date, taxablevalue, cgst, sgst, igst
FROM ({STACKED_LEDGER_SQL})
"""

FISCAL_YEAR_LABELS_SQL = f"""
SELECT Datasource, row_id, invoice_date, {fiscal_year_sql('invoice_date')} AS FY FROM ({STACKED_LEDGER_SQL})
"""

ROUND_AMOUNTS_SQL = f"""
SELECT Datasource, row_id, CAST(round_even(coalesce(taxablevalue, 0), 0) AS BIGINT) AS taxable_rounded,
       CAST(round_even({_RAW_TAX}, 0) AS BIGINT) AS tax_rounded
FROM ({STACKED_LEDGER_SQL})
"""

TOTAL_TAX_PER_LINE_SQL = f"""
SELECT Datasource, row_id, run_id, {_RAW_TAX} AS total_tax FROM ({STACKED_LEDGER_SQL})
"""

GSTIN_LENGTH_CHECK_SQL = f"""
SELECT Datasource, row_id, run_id, ctinno, CAST(length(ctinno) AS INTEGER) AS id_length,
       coalesce(length(ctinno) = 15, false) AS valid_id
FROM ({STACKED_LEDGER_SQL})
"""

INVALID_GSTIN_REPORT_SQL = f"""
SELECT run_id, Datasource, ctinno, count(*) AS lines, CAST(sum({_RAW_TAX}) AS DECIMAL(18,2)) AS raw_tax
FROM ({STACKED_LEDGER_SQL}) WHERE NOT coalesce(length(ctinno) = 15, false)
GROUP BY ALL
"""

FILL_MISSING_VALUES_SQL = f"""
SELECT row_id, run_id, coalesce(gstin, '0') AS gstin, coalesce(customer_name, '0') AS customer_name,
       coalesce(invoiceno, '0') AS invoiceno, coalesce(ctinno, '0') AS ctinno,
       coalesce(taxablevalue, 0) AS taxablevalue, coalesce(cgst, 0) AS cgst, coalesce(sgst, 0) AS sgst,
       coalesce(igst, 0) AS igst, {fiscal_year_sql('d')} AS FY, invoiceno IS NULL AS invoice_missing
FROM (SELECT *, {PARSED_DATE_SQL} AS d FROM register_lines)
"""

FISCAL_YEAR_TAX_TOTALS_SQL = f"""
SELECT run_id, {fiscal_year_sql('invoice_date')} AS FY, Datasource, count(*) AS lines,
       CAST(coalesce(sum(taxablevalue), 0) AS DECIMAL(28,2)) AS taxable, CAST(sum({_RAW_TAX}) AS DECIMAL(28,2)) AS raw_tax
FROM ({STACKED_LEDGER_SQL}) GROUP BY ALL
"""

REUSED_INVOICE_NUMBERS_SQL = f"""
SELECT Datasource, run_id, ctinno, invoiceno, count(DISTINCT FY) AS years, count(*) AS lines,
       min(FY) AS first_fy, max(FY) AS last_fy
FROM (SELECT *, {fiscal_year_sql('invoice_date')} AS FY FROM ({STACKED_LEDGER_SQL}))
WHERE ctinno IS NOT NULL AND invoiceno IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT FY) >= 2
"""

SPLIT_RATE_PORTAL_LINES_SQL = f"""
SELECT run_id, ctinno, invoiceno, invoice_date, count(DISTINCT rate) AS rates, count(*) AS lines,
       CAST(sum(coalesce(taxablevalue, 0)) AS DECIMAL(28,2)) AS taxable, CAST(sum({_RAW_TAX}) AS DECIMAL(28,2)) AS tax
FROM portal_lines GROUP BY ALL HAVING count(DISTINCT rate) >= 2
"""

NORMALIZED_NUMBER_COLLISIONS_SQL = f"""
SELECT run_id, coalesce(ctinno, '0') AS ctinno, {NORMALIZED_SQL} AS invoiceno_New1,
       count(DISTINCT invoiceno) AS raw_numbers, count(*) AS lines
FROM ({STACKED_LEDGER_SQL}) GROUP BY ALL HAVING count(DISTINCT invoiceno) >= 2
"""

LATE_REGISTER_LINES_SQL = """
WITH per_time AS (SELECT run_id, uploaded_at, count(*) AS n FROM register_lines GROUP BY ALL),
load AS (SELECT run_id, arg_min(uploaded_at, (-n, uploaded_at)) AS load_time FROM per_time GROUP BY run_id)
SELECT r.row_id, r.run_id, r.uploaded_at, CAST(floor((epoch_us(r.uploaded_at) - epoch_us(l.load_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM register_lines r JOIN load l USING (run_id) WHERE r.uploaded_at > l.load_time
"""
