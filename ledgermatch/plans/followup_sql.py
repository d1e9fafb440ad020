"""Reference SQL (DuckDB) for the follow-up reports, written from their rules with plain pairwise joins."""

from __future__ import annotations

from ledgermatch.plans.ledger_sql import CLEANED_LINES_SQL, DETAIL_SQL, DUPLICATE_INVOICE_REPORT_SQL, OCCURRENCE_PAIRS_SQL, RECONCILE_LEDGERS_SQL, STACKED_LEDGER_SQL

SUGGESTED_COUNTERPARTS_SQL = f"""
WITH led AS MATERIALIZED ({RECONCILE_LEDGERS_SQL}),
pairs AS (
  SELECT r.run_id, r.row_id AS register_row_id, p.row_id AS portal_row_id, r.ctinno = p.ctinno AS same_supplier,
         r.invoiceno_New1 = p.invoiceno_New1 AND r.invoiceno_New1 <> '' AS same_number, r.totaltax - p.totaltax AS tax_difference,
         abs(date_diff('day', r.invoice_date, p.invoice_date)) AS days
  FROM led r JOIN led p ON r.run_id = p.run_id
  WHERE r.Final_Remarks = 'Available_in_Purchse_register_Not_in_Portal' AND p.Final_Remarks = 'Available_in_Portal_Not_In_Purchse_register'),
scored AS (SELECT *, same_supplier::INT + same_number::INT + (abs(tax_difference) <= 10)::INT AS agree FROM pairs)
SELECT * EXCLUDE (agree, days) FROM scored WHERE agree >= 2
QUALIFY row_number() OVER (PARTITION BY register_row_id ORDER BY agree DESC, abs(tax_difference), days NULLS LAST, portal_row_id) = 1
"""

DUPLICATE_CHAIN_REPORT_SQL = f"""
WITH RECURSIVE dup AS MATERIALIZED ({DUPLICATE_INVOICE_REPORT_SQL}),
walk AS (
  SELECT Datasource, row_id, first_row_id AS at_row, zeroed_tax FROM dup
  UNION ALL SELECT w.Datasource, w.row_id, d.first_row_id, w.zeroed_tax FROM walk w JOIN dup d ON d.Datasource = w.Datasource AND d.row_id = w.at_row),
ended AS (SELECT w.* FROM walk w LEFT JOIN dup d ON d.Datasource = w.Datasource AND d.row_id = w.at_row WHERE d.row_id IS NULL),
members AS (SELECT * FROM ended UNION ALL SELECT DISTINCT Datasource, at_row, at_row, 0 FROM ended),
led AS MATERIALIZED ({CLEANED_LINES_SQL}),
named AS (SELECT m.*, l.invoiceno FROM members m JOIN led l ON l.Datasource = m.Datasource AND l.row_id = m.row_id),
spelled AS (SELECT Datasource, at_row, invoiceno, min(row_id) AS first FROM named WHERE invoiceno IS NOT NULL GROUP BY ALL),
lists AS (SELECT Datasource, at_row, list(invoiceno ORDER BY first) AS spellings FROM spelled GROUP BY ALL HAVING count(*) >= 2),
sums AS (SELECT Datasource, at_row, count(*) AS lines, sum(zeroed_tax) AS zeroed_tax FROM members GROUP BY ALL)
SELECT l.Datasource, l.run_id, l.row_id AS first_row_id, l.c0 AS ctinno, l.norm AS invoiceno_New1, spellings, lines, zeroed_tax
FROM lists JOIN sums USING (Datasource, at_row) JOIN led l ON l.Datasource = lists.Datasource AND l.row_id = at_row
"""

# Label, fiscal year and rest of the key, and tax of each stage.
_EVIDENCE_KEYS = (
    ("1_Completely_Matched", "''", "i0", "tax1"),
    ("2_Conditionally_Matched", "FY", "norm", "tax2"),
    ("3_Taxablevalue_Tax_Matched", "FY", "CAST(tv AS VARCHAR)", "tax2"),
    ("4_GSTIN+TotalTaxSum_Tax_Matched", "FY", "CAST(own1 AS VARCHAR)", "tax2"),
    ("5_GSTIN_Only_Tax_Matched", "FY", "''", "tax2"),
)
_EVIDENCE = " UNION ALL ".join(
    f"""
SELECT run_id, '{label}' AS label, c0 AS ctinno, {year} AS FY, {rest} AS matched_on,
  coalesce(list(row_id ORDER BY row_id) FILTER (WHERE Datasource = 'Invoice' AND {tax} <> 0), []) AS register_rows,
  coalesce(list(row_id ORDER BY row_id) FILTER (WHERE Datasource = 'Portal' AND {tax} <> 0), []) AS portal_rows,
  CAST(coalesce(sum({tax}) FILTER (WHERE Datasource = 'Invoice'), 0) AS BIGINT) AS register_tax,
  CAST(coalesce(sum({tax}) FILTER (WHERE Datasource = 'Portal'), 0) AS BIGINT) AS portal_tax,
  count(*) FILTER (WHERE Datasource = 'Invoice' AND Final_Remarks = '{label}') AS labelled_register,
  count(*) FILTER (WHERE Datasource = 'Portal' AND Final_Remarks = '{label}') AS labelled_portal
FROM d GROUP BY 1, 2, 3, 4, 5"""
    for label, year, rest, tax in _EVIDENCE_KEYS
)
MATCH_EVIDENCE_SQL = f"""
WITH d AS MATERIALIZED ({DETAIL_SQL})
SELECT * RENAME (label AS Final_Remarks) FROM ({_EVIDENCE}) WHERE labelled_register + labelled_portal > 0
"""


def _wrong_head(side: str) -> str:
    return f"""CASE WHEN expected = 'state' THEN coalesce({side}.igst, 0) <> 0
    ELSE coalesce({side}.cgst, 0) <> 0 OR coalesce({side}.sgst, 0) <> 0 END"""


TAX_HEAD_MISMATCHES_SQL = f"""
WITH p AS (
  SELECT *, CASE WHEN left(ctinno, 2) = left(placeofsupply, 2) AND NOT coalesce(starts_with(invoicetype, 'SEZ'), false)
                 THEN 'state' ELSE 'integrated' END AS expected
  FROM portal_lines WHERE ctinno IS NOT NULL AND placeofsupply IS NOT NULL)
SELECT r.row_id AS register_row_id, p.row_id AS portal_row_id, r.run_id, expected, coalesce(r.cgst, 0) + coalesce(r.sgst, 0) AS state_tax,
       coalesce(r.igst, 0) AS integrated_tax, {_wrong_head('p')} AS portal_wrong
FROM ({OCCURRENCE_PAIRS_SQL}) o JOIN register_lines r ON r.row_id = o.row_id JOIN p ON p.row_id = o.partner_row_id
WHERE Datasource = 'Invoice' AND {_wrong_head('r')}
"""

CREDIT_BY_RETURN_PERIOD_SQL = f"""
WITH l AS (
  SELECT l.run_id, period, totaltax, regexp_matches(Final_Remarks, '^[0-9]') AS matched, coalesce(counter_filing_status = 'Y', false) AS filed
  FROM ({RECONCILE_LEDGERS_SQL}) l JOIN portal_lines p ON p.row_id = l.row_id WHERE Datasource = 'Portal')
SELECT run_id, period, count(*) AS lines,
       CAST(coalesce(sum(totaltax) FILTER (WHERE matched AND filed), 0) AS BIGINT) AS claimable,
       CAST(coalesce(sum(totaltax) FILTER (WHERE matched AND NOT filed), 0) AS BIGINT) AS awaiting_filing,
       CAST(coalesce(sum(totaltax) FILTER (WHERE NOT matched), 0) AS BIGINT) AS unmatched
FROM l GROUP BY ALL
"""

TAX_DIFFERENCE_BREAKDOWN_SQL = f"""
WITH kept AS (
  SELECT s.*, coalesce(s.taxablevalue, 0) AS value, coalesce(s.cgst, 0) + coalesce(s.sgst, 0) + coalesce(s.igst, 0) AS tax
  FROM ({STACKED_LEDGER_SQL}) s JOIN ({CLEANED_LINES_SQL}) c ON c.Datasource = s.Datasource AND c.row_id = s.row_id
  WHERE NOT dup2 AND s.ctinno IS NOT NULL AND s.invoiceno IS NOT NULL),
sums AS (
  SELECT run_id, ctinno, invoiceno,
    sum(value) FILTER (WHERE Datasource = 'Invoice') AS register_value, sum(value) FILTER (WHERE Datasource = 'Portal') AS portal_value,
    sum(tax) FILTER (WHERE Datasource = 'Invoice') AS register_tax, sum(tax) FILTER (WHERE Datasource = 'Portal') AS portal_tax
  FROM kept GROUP BY ALL),
effects AS (
  SELECT *, register_tax - portal_tax AS difference,
    CASE WHEN portal_value <> 0 THEN round_even(CAST(register_value - portal_value AS DOUBLE) * CAST(portal_tax AS DOUBLE) / CAST(portal_value AS DOUBLE), 0) END AS value_effect
  FROM sums WHERE abs(register_tax - portal_tax) > 10)
SELECT *, difference - value_effect AS rate_effect FROM effects
"""
