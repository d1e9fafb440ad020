"""Reference SQL (DuckDB) for the reports built from the labelled ledger."""

from __future__ import annotations

from ledgermatch.plans.ledger_sql import (
    CLEANED_LINES_SQL,
    DATA_QUALITY_SQL,
    DETAIL_SQL,
    RECONCILE_LEDGERS_SQL,
    _stage_sql,
    labelled_sql,
)

_LABELLED = f"({RECONCILE_LEDGERS_SQL})"
_INV = "CAST(coalesce(sum(totaltax) FILTER (WHERE Datasource = 'Invoice'), 0) AS BIGINT)"
_POR = "CAST(coalesce(sum(totaltax) FILTER (WHERE Datasource = 'Portal'), 0) AS BIGINT)"
_MATCHED = "regexp_matches(Final_Remarks, '^[0-9]')"


def _pivot(keys: list[str], source: str = _LABELLED) -> str:
    first, rest = keys[0], keys[1:]
    key_cols = ", ".join(
        [f"CASE WHEN grouping({first}) = 1 THEN 'GrandTotal' ELSE {first} END AS {first}"]
        + [f"CASE WHEN grouping({k}) = 1 THEN '' ELSE {k} END AS {k}" for k in rest]
    )
    return f"""
SELECT run_id, {key_cols}, {_INV} AS Invoice, {_POR} AS Portal
FROM {source} GROUP BY GROUPING SETS ((run_id, {', '.join(keys)}), (run_id))
"""


PIVOT_BY_INVOICE_SQL = _pivot(["Final_Remarks", "ctinno", "invoiceno"])
PIVOT_BY_YEAR_SQL = _pivot(["Final_Remarks", "FY"])
RECONCILE_REPORT_TABLES_SQL = PIVOT_BY_YEAR_SQL
REPORT_UPSERT_BY_RUN_SQL = f"SELECT run_id, Datasource, row_id, Final_Remarks, totaltax FROM {_LABELLED}"
STREAM_RUN_RECONCILE_SQL = REPORT_UPSERT_BY_RUN_SQL

LABEL_ROW_COUNTS_SQL = f"""
SELECT run_id, Datasource, Final_Remarks, count(*) AS lines, CAST(sum(totaltax) AS BIGINT) AS tax
FROM {_LABELLED} GROUP BY ALL
"""

ONE_SIDED_INVOICES_SQL = f"""
SELECT Datasource, row_id, run_id, ctinno, invoiceno, invoice_date, FY, taxablevalue, totaltax FROM {_LABELLED}
WHERE Final_Remarks IN ('Available_in_Purchse_register_Not_in_Portal', 'Available_in_Portal_Not_In_Purchse_register')
"""

_STATUS = f"""
SELECT run_id, ctinno, {_INV} AS register_tax, {_POR} AS portal_tax,
  CAST(coalesce(sum(totaltax) FILTER (WHERE Datasource = 'Invoice' AND {_MATCHED}), 0) AS BIGINT) AS matched_register,
  CAST(coalesce(sum(totaltax) FILTER (WHERE Datasource = 'Portal' AND {_MATCHED}), 0) AS BIGINT) AS matched_portal
FROM {_LABELLED} GROUP BY ALL
"""

SUPPLIER_RECONCILIATION_STATUS_SQL = f"""
SELECT *, register_tax - portal_tax AS gap FROM ({_STATUS})
"""

TOP_MISMATCH_SUPPLIERS_SQL = f"""
SELECT run_id, CAST(rank AS INTEGER) AS rank, ctinno, unmatched FROM (
  SELECT run_id, ctinno, abs((register_tax - matched_register) - (portal_tax - matched_portal)) AS unmatched,
         row_number() OVER (PARTITION BY run_id
           ORDER BY abs((register_tax - matched_register) - (portal_tax - matched_portal)) DESC, ctinno ASC NULLS LAST) AS rank
  FROM ({_STATUS})) WHERE rank <= 20
"""

COMPANY_FY_SUMMARY_SQL = f"""
SELECT gstin, FY,
  CAST(coalesce(sum(totaltax) FILTER (WHERE Datasource = 'Invoice' AND {_MATCHED}), 0) AS BIGINT) AS matched_invoice,
  CAST(coalesce(sum(totaltax) FILTER (WHERE Datasource = 'Portal' AND {_MATCHED}), 0) AS BIGINT) AS matched_portal,
  CAST(coalesce(sum(totaltax) FILTER (WHERE Datasource = 'Invoice' AND NOT {_MATCHED}), 0) AS BIGINT) AS unmatched_invoice,
  CAST(coalesce(sum(totaltax) FILTER (WHERE Datasource = 'Portal' AND NOT {_MATCHED}), 0) AS BIGINT) AS unmatched_portal
FROM {_LABELLED} GROUP BY ALL
"""

EXCESS_TAX_BY_SUPPLIER_SQL = f"""
SELECT run_id, ctinno, Final_Remarks, {_INV} AS Invoice, {_POR} AS Portal, count(*) AS lines
FROM {_LABELLED} WHERE Final_Remarks IN ('Excess_Tax_in_Portal', 'Excess_Tax_in_Invoice') GROUP BY ALL
"""

TOLERANCE_SWEEP_SQL = " UNION ALL ".join(
    f"""SELECT CAST({t} AS INTEGER) AS tolerance, Datasource, Final_Remarks, count(*) AS lines,
       CAST(sum(totaltax) AS BIGINT) AS tax FROM ({labelled_sql(t)}) GROUP BY ALL"""
    for t in (0, 10, 100)
)

_STAGE1_ONLY = f"""
WITH cleaned AS ({CLEANED_LINES_SQL}),
{_stage_sql("cleaned", 1, "c0, i0", "tax1", "A").replace("-TOL AND TOL", "-10 AND 10")}
SELECT run_id, Datasource, FY, tax2 AS totaltax,
  coalesce({DATA_QUALITY_SQL},
    CASE WHEN m1 THEN '1_Completely_Matched' END,
    CASE WHEN other1 <> 0 AND diff1 <> 0 THEN
      CASE WHEN (Datasource = 'Invoice' AND diff1 < 0) OR (Datasource = 'Portal' AND diff1 > 0)
           THEN 'Excess_Tax_in_Portal' ELSE 'Excess_Tax_in_Invoice' END END,
    CASE WHEN Datasource = 'Invoice' THEN 'Available_in_Purchse_register_Not_in_Portal'
         ELSE 'Available_in_Portal_Not_In_Purchse_register' END) AS Final_Remarks
FROM m1x
"""

FY_MATCH_SUMMARY_SQL = _pivot(["Final_Remarks", "FY"], f"({_STAGE1_ONLY})")

RUN_SUMMARY_SQL = f"""
WITH d AS ({CLEANED_LINES_SQL}),
lab AS {_LABELLED},
company AS (
  SELECT run_id, arg_min(gstin, (-n, gstin)) AS gstin
  FROM (SELECT run_id, gstin, count(*) AS n FROM d WHERE gstin IS NOT NULL GROUP BY ALL) GROUP BY run_id),
totals AS (
  SELECT run_id, count(*) FILTER (WHERE Datasource = 'Invoice') AS register_lines,
         count(*) FILTER (WHERE Datasource = 'Portal') AS portal_lines,
         {_INV} AS register_tax, {_POR} AS portal_tax,
         coalesce(sum(totaltax) FILTER (WHERE Datasource = 'Invoice' AND {_MATCHED}), 0) AS matched
  FROM lab GROUP BY run_id)
SELECT t.run_id, c.gstin, register_lines, portal_lines, register_tax, portal_tax,
       CASE WHEN register_tax <> 0 THEN CAST(matched AS DOUBLE) / register_tax END AS matched_share
FROM totals t LEFT JOIN company c USING (run_id)
"""

SUPPLIER_YEAR_GAP_SQL = f"""
SELECT ctinno, FY, count(DISTINCT run_id) AS runs, {_INV} AS register_tax, {_POR} AS portal_tax,
  CAST(coalesce(sum(totaltax) FILTER (WHERE Datasource = 'Invoice' AND NOT {_MATCHED}), 0) AS BIGINT) AS unmatched_register,
  CAST(coalesce(sum(totaltax) FILTER (WHERE Datasource = 'Portal' AND NOT {_MATCHED}), 0) AS BIGINT) AS unmatched_portal,
  CAST(coalesce(sum(totaltax) FILTER (WHERE Datasource = 'Invoice' AND NOT {_MATCHED}), 0) AS BIGINT)
    - CAST(coalesce(sum(totaltax) FILTER (WHERE Datasource = 'Portal' AND NOT {_MATCHED}), 0) AS BIGINT) AS gap
FROM {_LABELLED} GROUP BY ctinno, FY
"""

_STAGE_ORDER = ((1, 1), (2, 2), (3, 3), (4, 5), (5, 4))

STAGE_CASCADE_TRACE_SQL = f"""
WITH d AS ({DETAIL_SQL}),
lines AS (
  SELECT run_id, Datasource, tax2, ({DATA_QUALITY_SQL}) IS NULL AS clean,
    CASE WHEN m1 THEN 1 WHEN m2 THEN 2 WHEN m3 THEN 3 WHEN m5 THEN 4 WHEN m4 THEN 5 END AS pos
  FROM d),
stages AS (SELECT * FROM (VALUES {", ".join(f"({p}, {s})" for p, s in _STAGE_ORDER)}) AS t(pos, stage))
SELECT l.run_id, l.Datasource, CAST(s.stage AS INTEGER) AS stage,
  count(*) FILTER (WHERE clean AND l.pos = s.pos) AS new_lines,
  CAST(coalesce(sum(tax2) FILTER (WHERE clean AND l.pos = s.pos), 0) AS BIGINT) AS new_tax,
  count(*) FILTER (WHERE clean AND (l.pos IS NULL OR l.pos > s.pos)) AS remaining_lines
FROM lines l, stages s GROUP BY l.run_id, l.Datasource, s.stage
"""
