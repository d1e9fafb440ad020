"""Reference SQL (DuckDB) for the reconciliation jobs, written directly from the rules.

Each stage is a plain window/join formulation over both tables registered as
views ``register_lines`` and ``portal_lines``; tests compare the Spark jobs
with these statements.
"""

from __future__ import annotations

# Register date text read by the ordered readings (month-first before day-first).
PARSED_DATE_SQL = """
CASE
  WHEN regexp_full_match(invoice_date, '\\d{4}-\\d{2}-\\d{2}( ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d)?')
    THEN CAST(try_strptime(split_part(invoice_date, ' ', 1), '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(invoice_date, '\\d{1,2}/\\d{1,2}/\\d{4}')
    THEN CAST(coalesce(try_strptime(invoice_date, '%m/%d/%Y'), try_strptime(invoice_date, '%d/%m/%Y')) AS DATE)
  WHEN regexp_full_match(invoice_date, '\\d{1,2}-[A-Za-z]{3}-\\d{4}')
    THEN CAST(try_strptime(invoice_date, '%d-%b-%Y') AS DATE)
  WHEN regexp_full_match(invoice_date, '\\d{1,2}-\\d{1,2}-\\d{4}')
    THEN CAST(try_strptime(invoice_date, '%d-%m-%Y') AS DATE)
END
"""


def fiscal_year_sql(col: str, years: tuple[int, int] | None = None) -> str:
    start = f"year({col} - INTERVAL 3 MONTH)"
    label = f"printf('%d-%02d', {start}, ({start} + 1) % 100)"
    if years is None:
        return f"CASE WHEN {col} IS NULL THEN '0' ELSE {label} END"
    return f"CASE WHEN {col} IS NOT NULL AND {start} BETWEEN {years[0]} AND {years[1]} THEN {label} ELSE '0' END"


_TOKENS = (
    "2017-18", "2017-2018", "2018-19", "2018-2019", "/1718", "/1819", "/17-18",
    "17-18/", "17-18", "18-19", "/2017", "/2018", "/2019",
)


def _stripped(col: str) -> str:
    text = f"regexp_replace({col}, '[ A-Za-z]', '', 'g')"
    for token in _TOKENS:
        text = f"replace({text}, CASE WHEN contains({col}, '{token}') THEN '{token}' ELSE '' END, '')"
    return f"regexp_replace({text}, '[-/&]', '', 'g')"


STRIPPED_SQL = _stripped("invoiceno")
NORMALIZED_SQL = f"coalesce(ltrim({STRIPPED_SQL}, '0'), '0')"

STACKED_LEDGER_SQL = f"""
SELECT 'Portal' AS Datasource, run_id, row_id, gstin, ctinno, invoiceno, invoice_date,
       taxablevalue, cgst, sgst, igst, rate
FROM portal_lines
UNION ALL
SELECT 'Invoice', run_id, row_id, gstin, ctinno, invoiceno, {PARSED_DATE_SQL},
       taxablevalue, cgst, sgst, igst, CAST(0 AS DECIMAL(18,2))
FROM register_lines
"""

def cleaned_lines_sql(per_run: bool = True, years: tuple[int, int] | None = None) -> str:
    run_key = "run_id" if per_run else "0"
    return f"""
WITH led AS ({STACKED_LEDGER_SQL}),
base AS (
  SELECT *, {run_key} AS run_key, coalesce(ctinno, '0') AS c0, coalesce(invoiceno, '0') AS i0,
    {fiscal_year_sql('invoice_date', years)} AS FY,
    CAST(round_even(coalesce(taxablevalue, 0), 0) AS BIGINT) AS tv,
    CAST(coalesce(cgst, 0) + coalesce(sgst, 0) + coalesce(igst, 0) AS DECIMAL(18,2)) AS raw_tax,
    coalesce(length(ctinno) = 15, false) AS valid_id,
    {NORMALIZED_SQL} AS norm
  FROM led),
d1 AS (
  SELECT *, row_number() OVER (PARTITION BY run_key, Datasource, c0, i0, FY, tv, raw_tax, rate ORDER BY row_id) > 1 AS dup1,
         min(row_id) OVER (PARTITION BY run_key, Datasource, c0, i0, FY, tv, raw_tax, rate) AS first1
  FROM base),
t1 AS (
  SELECT *, CAST(round_even(CASE WHEN dup1 OR raw_tax < 0 OR invoiceno IS NULL THEN 0 ELSE raw_tax END, 0) AS BIGINT) AS tax1
  FROM d1),
d2 AS (
  SELECT *, dup1 OR row_number() OVER (PARTITION BY run_key, Datasource, c0, norm, FY, tv, tax1, rate ORDER BY row_id) > 1 AS dup2,
         min(row_id) OVER (PARTITION BY run_key, Datasource, c0, norm, FY, tv, tax1, rate) AS first2
  FROM t1)
SELECT *, CASE WHEN dup2 THEN CAST(0 AS BIGINT) ELSE tax1 END AS tax2 FROM d2
"""


CLEANED_LINES_SQL = cleaned_lines_sql()

CLEANED_LINE_TAX_SQL = f"""
SELECT Datasource, run_id, row_id, FY, tv, raw_tax, dup1, tax1, norm, dup2, tax2, valid_id
FROM ({CLEANED_LINES_SQL})
"""


def _stage_sql(prev: str, stage: int, keys: str, value: str, kind: str) -> str:
    """One stage as CTEs named g{stage} (per side totals) and s{stage} (lines with results)."""
    key_eq = " AND ".join(f"o.{k.strip()} = t.{k.strip()}" for k in keys.split(","))
    elig = {
        "A": "true",
        "C": "true",
        "B3": "NOT m1 AND NOT m2",
        "B5": "NOT m1 AND NOT m2 AND NOT m3",
    }[kind]
    ranked = f"""
r{stage} AS (
  SELECT *, row_number() OVER (PARTITION BY run_key, Datasource, {keys} ORDER BY row_id) AS k{stage},
         ({elig}) AS e{stage}
  FROM {prev}),
g{stage} AS (
  SELECT run_key, Datasource, {keys}, sum({value}) AS T, count(*) AS n, min(CASE WHEN e{stage} THEN k{stage} END) AS ek
  FROM r{stage} GROUP BY ALL),
j{stage} AS (
  SELECT t.*, g.T AS t_own{stage}, g.n AS n_own{stage},
         coalesce(o.n, 0) AS n_other{stage}, coalesce(o.T, 0) AS t_other{stage}, o.ek AS ek_other{stage}
  FROM r{stage} t
  JOIN g{stage} g ON g.run_key = t.run_key AND g.Datasource = t.Datasource AND {key_eq.replace('o.', 'g.')}
  LEFT JOIN g{stage} o ON o.run_key = t.run_key AND o.Datasource <> t.Datasource AND {key_eq})"""
    if kind == "A":
        dup = "NOT dup1" if stage == 1 else "NOT dup1 AND NOT dup2"
        result = f"""
s{stage} AS (
  SELECT *, t_own{stage} AS own{stage},
    CASE WHEN n_other{stage} = 0 THEN 0 WHEN k{stage} <= n_other{stage} THEN t_other{stage}
         ELSE n_other{stage} * t_other{stage} END AS other{stage}
  FROM j{stage}),
m{stage}x AS (
  SELECT *, own{stage} - other{stage} AS diff{stage},
    {dup} AND other{stage} <> 0 AND own{stage} - other{stage} BETWEEN -TOL AND TOL AS m{stage}
  FROM s{stage})"""
    elif kind == "C":
        result = f"""
s{stage} AS (
  SELECT *, t_own{stage} AS own{stage},
    CAST(CASE WHEN k{stage} <= n_other{stage} THEN t_other{stage}
         ELSE avg(CASE WHEN k{stage} <= n_other{stage} THEN t_other{stage} END)
              OVER (PARTITION BY run_key, Datasource, c0) END AS DOUBLE) AS other{stage}
  FROM j{stage}),
m{stage}x AS (
  SELECT *, own{stage} - other{stage} AS diff{stage},
    coalesce(other{stage} <> 0 AND own{stage} - other{stage} BETWEEN -TOL AND TOL, false) AS m{stage}
  FROM s{stage})"""
    else:
        result = f"""
s{stage} AS (
  SELECT *, CASE WHEN e{stage} THEN t_own{stage} END AS own{stage},
    CASE WHEN ek_other{stage} <= n_own{stage} THEN t_other{stage} END AS other{stage}
  FROM j{stage}),
m{stage}x AS (
  SELECT *, own{stage} - other{stage} AS diff{stage},
    coalesce(other{stage} <> 0 AND own{stage} - other{stage} BETWEEN -TOL AND TOL, false) AS m{stage}
  FROM s{stage})"""
    return ranked + "," + result


def _stages_sql(tolerance: int = 10) -> str:
    parts = [
        _stage_sql("cleaned", 1, "c0, i0", "tax1", "A"),
        _stage_sql("m1x", 2, "c0, norm, FY", "tax2", "A"),
        _stage_sql("m2x", 3, "c0, tv, FY", "tax2", "B3"),
        _stage_sql("m3x", 4, "c0, FY", "tax2", "C"),
        _stage_sql("m4x", 5, "c0, own1, FY", "tax2", "B5"),
    ]
    return ",".join(parts).replace("-TOL AND TOL", f"-{tolerance} AND {tolerance}")


FINAL_REMARKS_SQL = """
CASE
  WHEN NOT valid_id THEN 'GSTIN_Number_Error'
  WHEN dup1 OR dup2 THEN 'Duplicate_Invoice'
  WHEN tax2 = 0 THEN 'Total_Tax_Value_is_Zero'
  WHEN m1 THEN '1_Completely_Matched'
  WHEN m2 THEN '2_Conditionally_Matched'
  WHEN m3 THEN '3_Taxablevalue_Tax_Matched'
  WHEN m5 THEN '4_GSTIN+TotalTaxSum_Tax_Matched'
  WHEN m4 THEN '5_GSTIN_Only_Tax_Matched'
  WHEN other1 <> 0 AND diff1 <> 0 THEN
    CASE WHEN (Datasource = 'Invoice' AND diff1 < 0) OR (Datasource = 'Portal' AND diff1 > 0)
         THEN 'Excess_Tax_in_Portal' ELSE 'Excess_Tax_in_Invoice' END
  WHEN other2 <> 0 AND diff2 <> 0 THEN
    CASE WHEN (Datasource = 'Invoice' AND diff2 < 0) OR (Datasource = 'Portal' AND diff2 > 0)
         THEN 'Excess_Tax_in_Portal' ELSE 'Excess_Tax_in_Invoice' END
  WHEN Datasource = 'Invoice' THEN 'Available_in_Purchse_register_Not_in_Portal'
  ELSE 'Available_in_Portal_Not_In_Purchse_register'
END
"""


def reconcile_detail_sql(tolerance: int = 10, per_run: bool = True, years: tuple[int, int] | None = None) -> str:
    return f"""
WITH cleaned AS ({cleaned_lines_sql(per_run, years)}),
{_stages_sql(tolerance)}
SELECT *, {FINAL_REMARKS_SQL} AS Final_Remarks FROM m5x
"""


def labelled_sql(tolerance: int = 10, per_run: bool = True, years: tuple[int, int] | None = None) -> str:
    return f"""
SELECT run_id, row_id, Datasource, c0 AS ctinno, FY, coalesce(gstin, '0') AS gstin, invoice_date,
       i0 AS invoiceno, norm AS invoiceno_New1, tv AS taxablevalue, tax2 AS totaltax, Final_Remarks,
       coalesce(cgst, 0) AS cgst, coalesce(sgst, 0) AS sgst, coalesce(igst, 0) AS igst
FROM ({reconcile_detail_sql(tolerance, per_run, years)})
"""


RECONCILE_LEDGERS_SQL = labelled_sql()
RECONCILE_SINGLE_RUN_SQL = labelled_sql(per_run=False)
RECONCILE_REFERENCE_YEARS_SQL = labelled_sql(years=(2017, 2020))
DETAIL_SQL = reconcile_detail_sql()

MATCH_EXACT_INVOICE_SQL = f"""
SELECT Datasource, row_id, run_id, own1 AS own, other1 AS other, diff1 AS diff, m1 AS matched
FROM ({reconcile_detail_sql()})
"""

MATCH_SUPPLIER_YEAR_SQL = f"""
SELECT Datasource, row_id, run_id, own4 AS own, other4 AS other, diff4 AS diff, m4 AS matched
FROM ({reconcile_detail_sql()})
"""

MATCH_INVOICE_TOTAL_SQL = f"""
SELECT Datasource, row_id, run_id, own5 AS own, other5 AS other, diff5 AS diff, m5 AS matched
FROM ({reconcile_detail_sql()})
"""

OCCURRENCE_NUMBERS_SQL = f"""
SELECT Datasource, row_id, run_id, k1 AS occurrence, n_own1 AS n_own, n_other1 AS n_other
FROM ({reconcile_detail_sql()})
"""

NORMALIZE_INVOICE_NUMBERS_SQL = f"""
SELECT Datasource, row_id, invoiceno, {NORMALIZED_SQL} AS invoiceno_New1
FROM ({STACKED_LEDGER_SQL})
"""

STRIP_INVOICE_TOKENS_SQL = f"""
SELECT Datasource, row_id, invoiceno, {STRIPPED_SQL} AS stripped
FROM ({STACKED_LEDGER_SQL}) WHERE invoiceno IS NOT NULL
"""

MATCH_NORMALIZED_INVOICE_SQL = f"""
SELECT Datasource, row_id, run_id, own2 AS own, other2 AS other, diff2 AS diff, m2 AS matched
FROM ({DETAIL_SQL})
"""

MATCH_TAXABLE_VALUE_SQL = f"""
SELECT Datasource, row_id, run_id, own3 AS own, other3 AS other, diff3 AS diff, m3 AS matched
FROM ({DETAIL_SQL})
"""

DATA_QUALITY_SQL = """
CASE WHEN NOT valid_id THEN 'GSTIN_Number_Error'
     WHEN dup1 OR dup2 THEN 'Duplicate_Invoice'
     WHEN tax2 = 0 THEN 'Total_Tax_Value_is_Zero' END
"""

MATCH_TIER_SQL = """
CASE WHEN m1 THEN '1_Completely_Matched' WHEN m2 THEN '2_Conditionally_Matched'
     WHEN m3 THEN '3_Taxablevalue_Tax_Matched' WHEN m5 THEN '4_GSTIN+TotalTaxSum_Tax_Matched'
     WHEN m4 THEN '5_GSTIN_Only_Tax_Matched' END
"""

DATA_QUALITY_LABELS_SQL = f"""
SELECT Datasource, row_id, run_id, {DATA_QUALITY_SQL} AS label FROM ({CLEANED_LINES_SQL})
"""

MATCH_TIER_LABELS_SQL = f"""
SELECT Datasource, row_id, run_id, {MATCH_TIER_SQL} AS label FROM ({DETAIL_SQL})
"""

EXCESS_TAX_LABELS_SQL = f"""
SELECT Datasource, row_id, run_id,
  CASE WHEN ({DATA_QUALITY_SQL}) IS NULL AND ({MATCH_TIER_SQL}) IS NULL
        AND Final_Remarks IN ('Excess_Tax_in_Portal', 'Excess_Tax_in_Invoice') THEN Final_Remarks END AS label
FROM ({DETAIL_SQL})
"""

EXACT_DUPLICATE_FLAGS_SQL = f"""
SELECT Datasource, row_id, run_id, dup1 AS is_duplicate FROM ({CLEANED_LINES_SQL})
"""

NORMALIZED_DUPLICATE_FLAGS_SQL = f"""
SELECT Datasource, row_id, run_id, dup2 AS is_duplicate, tax2 AS totaltax FROM ({CLEANED_LINES_SQL})
"""

DUPLICATE_INVOICE_REPORT_SQL = f"""
SELECT Datasource, row_id, run_id, CASE WHEN dup1 THEN first1 ELSE first2 END AS first_row_id,
       CASE WHEN dup1 THEN 'exact' ELSE 'normalized' END AS kind, raw_tax AS zeroed_tax
FROM ({CLEANED_LINES_SQL}) WHERE dup1 OR dup2
"""

ZERO_TAX_REASONS_SQL = f"""
SELECT Datasource, run_id, row_id,
  CASE WHEN invoiceno IS NULL THEN 'Invoice_number_Wrong' WHEN dup1 OR dup2 THEN 'Duplicate_Invoice'
       WHEN raw_tax < 0 THEN 'Total_Tax_is_Negative' ELSE 'Total_Tax_Value_is_Zero' END AS zero_reason,
  raw_tax
FROM ({CLEANED_LINES_SQL}) WHERE tax2 = 0
"""

INVOICE_KEY_TOTALS_SQL = f"""
SELECT Datasource, row_id, run_id, t_own1 AS key_total, n_own1 AS key_lines FROM ({DETAIL_SQL})
"""

COUNTERPART_EXISTS_FLAGS_SQL = f"""
SELECT Datasource, row_id, k1 <= n_other1 AS flag1, k2 <= n_other2 AS flag2,
       k3 <= n_other3 AS flag3, k4 <= n_other4 AS flag4
FROM ({DETAIL_SQL})
"""

POSITIVE_COUNTERPART_FLAGS_SQL = f"""
SELECT Datasource, row_id, k5 <= n_other5 AND t_other5 > 0 AS flag5 FROM ({DETAIL_SQL})
"""

_PAIRS_SQL = f"""
WITH d AS ({DETAIL_SQL})
SELECT a.*, b.row_id AS partner_row_id, b.invoice_date AS partner_date, b.FY AS partner_fy,
       CASE WHEN b.row_id IS NOT NULL THEN a.t_other1 END AS partner_total
FROM d a LEFT JOIN d b
  ON a.run_id = b.run_id AND a.c0 = b.c0 AND a.i0 = b.i0 AND a.k1 = b.k1 AND a.Datasource <> b.Datasource
"""

OCCURRENCE_PAIRS_SQL = f"""
SELECT Datasource, row_id, run_id, k1 AS occurrence, partner_row_id, partner_total FROM ({_PAIRS_SQL})
"""

FY_BOUNDARY_SHIFTS_SQL = f"""
SELECT row_id AS register_row_id, partner_row_id AS portal_row_id, run_id, invoice_date AS register_date,
       partner_date AS portal_date, FY AS register_fy, partner_fy AS portal_fy
FROM ({_PAIRS_SQL})
WHERE Datasource = 'Invoice' AND partner_row_id IS NOT NULL AND FY <> partner_fy
"""
