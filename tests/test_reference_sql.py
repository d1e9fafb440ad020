"""Jobs against independent reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from ledgermatch.operators.prepare import ReconcileOptions
from ledgermatch.operators.reconcile import labelled_ledger
from ledgermatch.plans import activity, activity_sql, corrections, corrections_sql, followup, followup_sql, inputs, inputs_sql, jobs, ledger, ledger_sql, reports, reports_sql
from tests.reference import assert_same_rows, duckdb_over

# (job, reference SQL, scale)
CASES = [
    (ledger.reconcile_ledgers, ledger_sql.RECONCILE_LEDGERS_SQL, "sf0.01"),
    (reports.pivot_by_year, reports_sql.PIVOT_BY_YEAR_SQL, "sf0.01"),
    (ledger.cleaned_line_tax, ledger_sql.CLEANED_LINE_TAX_SQL, "sf0.01"),
    (ledger.reconcile_single_run, ledger_sql.RECONCILE_SINGLE_RUN_SQL, "sf0.001"),
    (ledger.reconcile_reference_years, ledger_sql.RECONCILE_REFERENCE_YEARS_SQL, "sf0.001"),
    (ledger.match_exact_invoice, ledger_sql.MATCH_EXACT_INVOICE_SQL, "sf0.001"),
    (ledger.match_normalized_invoice, ledger_sql.MATCH_NORMALIZED_INVOICE_SQL, "sf0.001"),
    (ledger.match_taxable_value, ledger_sql.MATCH_TAXABLE_VALUE_SQL, "sf0.001"),
    (ledger.match_supplier_year, ledger_sql.MATCH_SUPPLIER_YEAR_SQL, "sf0.001"),
    (ledger.match_invoice_total, ledger_sql.MATCH_INVOICE_TOTAL_SQL, "sf0.001"),
    (ledger.occurrence_numbers, ledger_sql.OCCURRENCE_NUMBERS_SQL, "sf0.001"),
    (ledger.occurrence_pairs, ledger_sql.OCCURRENCE_PAIRS_SQL, "sf0.001"),
    (ledger.fy_boundary_shifts, ledger_sql.FY_BOUNDARY_SHIFTS_SQL, "sf0.001"),
    (ledger.invoice_key_totals, ledger_sql.INVOICE_KEY_TOTALS_SQL, "sf0.001"),
    (ledger.counterpart_exists_flags, ledger_sql.COUNTERPART_EXISTS_FLAGS_SQL, "sf0.001"),
    (ledger.positive_counterpart_flags, ledger_sql.POSITIVE_COUNTERPART_FLAGS_SQL, "sf0.001"),
    (ledger.data_quality_labels, ledger_sql.DATA_QUALITY_LABELS_SQL, "sf0.001"),
    (ledger.match_tier_labels, ledger_sql.MATCH_TIER_LABELS_SQL, "sf0.001"),
    (ledger.excess_tax_labels, ledger_sql.EXCESS_TAX_LABELS_SQL, "sf0.001"),
    (ledger.exact_duplicate_flags, ledger_sql.EXACT_DUPLICATE_FLAGS_SQL, "sf0.001"),
    (ledger.normalized_duplicate_flags, ledger_sql.NORMALIZED_DUPLICATE_FLAGS_SQL, "sf0.001"),
    (ledger.duplicate_invoice_report, ledger_sql.DUPLICATE_INVOICE_REPORT_SQL, "sf0.001"),
    (ledger.zero_tax_reasons, ledger_sql.ZERO_TAX_REASONS_SQL, "sf0.001"),
    (inputs.normalize_invoice_numbers, ledger_sql.NORMALIZE_INVOICE_NUMBERS_SQL, "sf0.01"),
    (inputs.strip_invoice_tokens_job, ledger_sql.STRIP_INVOICE_TOKENS_SQL, "sf0.01"),
    (inputs.parse_invoice_dates, inputs_sql.PARSE_INVOICE_DATES_SQL, "sf0.01"),
    (inputs.stack_ledgers, inputs_sql.STACK_LEDGERS_SQL, "sf0.01"),
    (inputs.fiscal_year_labels, inputs_sql.FISCAL_YEAR_LABELS_SQL, "sf0.01"),
    (inputs.round_amounts, inputs_sql.ROUND_AMOUNTS_SQL, "sf0.01"),
    (inputs.total_tax_per_line, inputs_sql.TOTAL_TAX_PER_LINE_SQL, "sf0.01"),
    (inputs.gstin_length_check, inputs_sql.GSTIN_LENGTH_CHECK_SQL, "sf0.01"),
    (inputs.invalid_gstin_report, inputs_sql.INVALID_GSTIN_REPORT_SQL, "sf0.01"),
    (inputs.fill_missing_values, inputs_sql.FILL_MISSING_VALUES_SQL, "sf0.01"),
    (inputs.fiscal_year_tax_totals, inputs_sql.FISCAL_YEAR_TAX_TOTALS_SQL, "sf0.01"),
    (inputs.reused_invoice_numbers, inputs_sql.REUSED_INVOICE_NUMBERS_SQL, "sf0.01"),
    (inputs.split_rate_portal_lines, inputs_sql.SPLIT_RATE_PORTAL_LINES_SQL, "sf0.01"),
    (inputs.normalized_number_collisions, inputs_sql.NORMALIZED_NUMBER_COLLISIONS_SQL, "sf0.01"),
    (inputs.late_register_lines, inputs_sql.LATE_REGISTER_LINES_SQL, "sf0.01"),
    (activity.daily_event_counts, activity_sql.DAILY_EVENT_COUNTS_SQL, "sf0.01"),
    (activity.order_count_trend, activity_sql.ORDER_COUNT_TREND_SQL, "sf0.01"),
    (activity.greeting_trends, activity_sql.GREETING_TRENDS_SQL, "sf0.01"),
    (activity.greeting_daily_totals, activity_sql.GREETING_DAILY_TOTALS_SQL, "sf0.01"),
    (activity.greeting_account_activity, activity_sql.GREETING_ACCOUNT_ACTIVITY_SQL, "sf0.01"),
    (reports.pivot_by_invoice, reports_sql.PIVOT_BY_INVOICE_SQL, "sf0.001"),
    (reports.label_row_counts, reports_sql.LABEL_ROW_COUNTS_SQL, "sf0.001"),
    (reports.one_sided_invoices, reports_sql.ONE_SIDED_INVOICES_SQL, "sf0.001"),
    (reports.supplier_reconciliation_status, reports_sql.SUPPLIER_RECONCILIATION_STATUS_SQL, "sf0.001"),
    (reports.top_mismatch_suppliers, reports_sql.TOP_MISMATCH_SUPPLIERS_SQL, "sf0.001"),
    (reports.company_fy_summary, reports_sql.COMPANY_FY_SUMMARY_SQL, "sf0.001"),
    (reports.excess_tax_by_supplier, reports_sql.EXCESS_TAX_BY_SUPPLIER_SQL, "sf0.001"),
    (reports.tolerance_sweep, reports_sql.TOLERANCE_SWEEP_SQL, "sf0.001"),
    (reports.fy_match_summary, reports_sql.FY_MATCH_SUMMARY_SQL, "sf0.001"),
    (reports.run_summary, reports_sql.RUN_SUMMARY_SQL, "sf0.001"),
    (jobs.reconcile_report_tables, reports_sql.RECONCILE_REPORT_TABLES_SQL, "sf0.001"),
    (reports.supplier_year_gap, reports_sql.SUPPLIER_YEAR_GAP_SQL, "sf0.001"),
    (reports.stage_cascade_trace, reports_sql.STAGE_CASCADE_TRACE_SQL, "sf0.001"),
    (corrections.late_line_label_changes, corrections_sql.LATE_LINE_LABEL_CHANGES_SQL, "sf0.001"),
    (corrections.supplier_id_repairs, corrections_sql.SUPPLIER_ID_REPAIRS_SQL, "sf0.001"),
    (corrections.invoice_date_repairs, corrections_sql.INVOICE_DATE_REPAIRS_SQL, "sf0.001"),
    (corrections.corrected_register, corrections_sql.CORRECTED_REGISTER_SQL, "sf0.001"),
    (followup.suggested_counterparts, followup_sql.SUGGESTED_COUNTERPARTS_SQL, "sf0.001"),
    (followup.duplicate_chain_report, followup_sql.DUPLICATE_CHAIN_REPORT_SQL, "sf0.001"),
    (followup.match_evidence, followup_sql.MATCH_EVIDENCE_SQL, "sf0.001"),
    (followup.tax_head_mismatches, followup_sql.TAX_HEAD_MISMATCHES_SQL, "sf0.001"),
    (followup.credit_by_return_period, followup_sql.CREDIT_BY_RETURN_PERIOD_SQL, "sf0.001"),
    (followup.tax_difference_breakdown, followup_sql.TAX_DIFFERENCE_BREAKDOWN_SQL, "sf0.001"),
]


@pytest.fixture(scope="module")
def connections(data_root):
    return {}


def _con(connections, data_root, scale):
    if scale not in connections:
        connections[scale] = duckdb_over(os.path.join(data_root, scale))
    return connections[scale]


@pytest.mark.parametrize("job,sql,scale", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, connections, job, sql, scale):
    folder = os.path.join(data_root, scale)
    assert_same_rows(job(spark, folder), _con(connections, data_root, scale), sql)


def test_bucketed_method_matches_reference_sql(spark, data_root, connections):
    """Large-supplier handling (buckets narrower than a key) gives the same ledger."""
    folder = os.path.join(data_root, "sf0.001")
    options = ReconcileOptions(large_supplier_lines=40, bucket_width=16)
    got = labelled_ledger(ledger.detail(spark, folder, options))
    assert_same_rows(got, _con(connections, data_root, "sf0.001"), ledger_sql.RECONCILE_LEDGERS_SQL)
