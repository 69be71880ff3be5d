"""Every query with a SQL statement returns exactly what the statement returns.

Run on the smallest extract and on the folder of awkward rows (NULLs, re-sent
rows, repeated keys), so both the rules and their NULL handling are covered.
"""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql
from wardline import jobs
from wardline.functions import draws
from wardline.plans import activity, checks, collections, combined, derive, revenue, views
from wardline.sources import ingest, refresh, upsert
from wardline.streaming import collections_stream, visit_stream

CASES = {
    "revenue_lines": (jobs.revenue_lines, views.REVENUE_LINES_SQL),
    "visit_facts": (jobs.visit_facts, views.VISIT_FACTS_SQL),
    "admission_facts": (jobs.admission_facts, views.ADMISSION_FACTS_SQL),
    "appointment_facts": (jobs.appointment_facts, views.APPOINTMENT_FACTS_SQL),
    "patient_profiles": (jobs.patient_profiles, views.PATIENT_PROFILES_SQL),
    "collection_lines": (jobs.collection_lines, views.COLLECTION_LINES_SQL),
    "patient_receivables": (jobs.patient_receivables, views.PATIENT_RECEIVABLES_SQL),
    "revenue_mix_by_patient_type": (jobs.revenue_mix_by_patient_type, revenue.REVENUE_MIX_BY_PATIENT_TYPE_SQL),
    "revenue_mix_by_department": (jobs.revenue_mix_by_department, revenue.REVENUE_MIX_BY_DEPARTMENT_SQL),
    "revenue_by_department": (jobs.revenue_by_department, revenue.REVENUE_BY_DEPARTMENT_SQL),
    "revenue_by_doctor": (jobs.revenue_by_doctor, revenue.REVENUE_BY_DOCTOR_SQL),
    "revenue_by_payer": (jobs.revenue_by_payer, revenue.REVENUE_BY_PAYER_SQL),
    "revenue_by_month": (jobs.revenue_by_month, revenue.REVENUE_BY_MONTH_SQL),
    "revenue_yoy_monthly": (jobs.revenue_yoy_monthly, revenue.REVENUE_YOY_MONTHLY_SQL),
    "revenue_yoy_yearly": (jobs.revenue_yoy_yearly, revenue.REVENUE_YOY_YEARLY_SQL),
    "top_doctors_by_revenue": (jobs.top_doctors_by_revenue, revenue.TOP_DOCTORS_BY_REVENUE_SQL),
    "payer_mix_by_month": (jobs.payer_mix_by_month, revenue.PAYER_MIX_BY_MONTH_SQL),
    "payer_claim_aging": (jobs.payer_claim_aging, revenue.PAYER_CLAIM_AGING_SQL),
    "statement_turnaround_by_month": (jobs.statement_turnaround_by_month, revenue.STATEMENT_TURNAROUND_BY_MONTH_SQL),
    "open_statement_aging": (jobs.open_statement_aging, revenue.OPEN_STATEMENT_AGING_SQL),
    "collections_by_cashier": (jobs.collections_by_cashier, collections.COLLECTIONS_BY_CASHIER_SQL),
    "collections_by_fund_method": (jobs.collections_by_fund_method, collections.COLLECTIONS_BY_FUND_METHOD_SQL),
    "collections_by_patient_type": (jobs.collections_by_patient_type, collections.COLLECTIONS_BY_PATIENT_TYPE_SQL),
    "daily_cash_position": (jobs.daily_cash_position, collections.DAILY_CASH_POSITION_SQL),
    "collection_balance_by_patient": (
        jobs.collection_balance_by_patient,
        collections.COLLECTION_BALANCE_BY_PATIENT_SQL,
    ),
    "collection_balance_by_month": (jobs.collection_balance_by_month, collections.COLLECTION_BALANCE_BY_MONTH_SQL),
    "collection_lines_top1_cashier": (
        jobs.collection_lines_top1_cashier,
        collections.COLLECTION_LINES_TOP1_CASHIER_SQL,
    ),
    "detect_cashier_fund_fanout": (jobs.detect_cashier_fund_fanout, collections.DETECT_CASHIER_FUND_FANOUT_SQL),
    "visit_volume_by_department": (jobs.visit_volume_by_department, activity.VISIT_VOLUME_BY_DEPARTMENT_SQL),
    "visit_volume_by_doctor_month": (jobs.visit_volume_by_doctor_month, activity.VISIT_VOLUME_BY_DOCTOR_MONTH_SQL),
    "new_vs_returning_by_month": (jobs.new_vs_returning_by_month, activity.NEW_VS_RETURNING_BY_MONTH_SQL),
    "admission_volume_by_class": (jobs.admission_volume_by_class, activity.ADMISSION_VOLUME_BY_CLASS_SQL),
    "admission_volume_by_month": (jobs.admission_volume_by_month, activity.ADMISSION_VOLUME_BY_MONTH_SQL),
    "average_los_by_class": (jobs.average_los_by_class, activity.AVERAGE_LOS_BY_CLASS_SQL),
    "readmissions_by_month": (jobs.readmissions_by_month, activity.READMISSIONS_BY_MONTH_SQL),
    "bed_turnover_by_class": (jobs.bed_turnover_by_class, activity.BED_TURNOVER_BY_CLASS_SQL),
    "los_percentiles_by_class": (jobs.los_percentiles_by_class, activity.LOS_PERCENTILES_BY_CLASS_SQL),
    "bed_state": (jobs.bed_state, activity.BED_STATE_SQL),
    "bed_state_consistent": (jobs.bed_state_consistent, activity.BED_STATE_CONSISTENT_SQL),
    "bed_occupancy_by_class": (jobs.bed_occupancy_by_class, activity.BED_OCCUPANCY_BY_CLASS_SQL),
    "daily_inpatient_census": (jobs.daily_inpatient_census, activity.DAILY_INPATIENT_CENSUS_SQL),
    "appointment_rates_by_doctor": (jobs.appointment_rates_by_doctor, activity.APPOINTMENT_RATES_BY_DOCTOR_SQL),
    "appointment_outcomes_by_month": (
        jobs.appointment_outcomes_by_month,
        activity.APPOINTMENT_OUTCOMES_BY_MONTH_SQL,
    ),
    "appointment_gender_mismatches": (
        jobs.appointment_gender_mismatches,
        activity.APPOINTMENT_GENDER_MISMATCHES_SQL,
    ),
    "patient_demographics": (jobs.patient_demographics, activity.PATIENT_DEMOGRAPHICS_SQL),
    "derive_statements": (jobs.derive_statements, derive.DERIVE_STATEMENTS_SQL),
    "attribute_lines": (jobs.attribute_lines, derive.ATTRIBUTE_LINES_SQL),
    "patient_owed": (jobs.patient_owed, derive.PATIENT_OWED_SQL),
    "load_audit": (jobs.load_audit, checks.LOAD_AUDIT_SQL),
    "constraint_check": (jobs.constraint_check, checks.CONSTRAINT_CHECK_SQL),
    "reconcile_collections_daily_cashier": (
        jobs.reconcile_collections_daily_cashier,
        checks.RECONCILE_COLLECTIONS_DAILY_CASHIER_SQL,
    ),
    "edge_case_audit": (jobs.edge_case_audit, checks.EDGE_CASE_AUDIT_SQL),
    "orphan_reference_report": (jobs.orphan_reference_report, checks.ORPHAN_REFERENCE_REPORT_SQL),
    "statement_rule_mismatches": (jobs.statement_rule_mismatches, checks.STATEMENT_RULE_MISMATCHES_SQL),
    "late_bill_lines_report": (jobs.late_bill_lines_report, checks.LATE_BILL_LINES_REPORT_SQL),
    "doctor_scorecard": (jobs.doctor_scorecard, combined.DOCTOR_SCORECARD_SQL),
    "department_monthly_kpis": (jobs.department_monthly_kpis, combined.DEPARTMENT_MONTHLY_KPIS_SQL),
    "patient_account_summary": (jobs.patient_account_summary, combined.PATIENT_ACCOUNT_SUMMARY_SQL),
    "revenue_vs_collections_by_month": (
        jobs.revenue_vs_collections_by_month,
        combined.REVENUE_VS_COLLECTIONS_BY_MONTH_SQL,
    ),
    "keyed_draw": (jobs.keyed_draw, draws.KEYED_DRAW_SQL),
    "bill_line_upsert": (jobs.bill_line_upsert, upsert.BILL_LINE_UPSERT_SQL),
    "ingest_hospital_extract": (jobs.ingest_hospital_extract, ingest.INGEST_HOSPITAL_EXTRACT_SQL),
    "full_view_refresh": (jobs.full_view_refresh, refresh.FULL_VIEW_REFRESH_SQL),
    "receipt_stream_collections": (jobs.receipt_stream_collections, collections_stream.RECEIPT_STREAM_COLLECTIONS_SQL),
    "visit_stream_daily_volume": (jobs.visit_stream_daily_volume, visit_stream.VISIT_STREAM_DAILY_VOLUME_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_on_small_extract(spark, small_dir, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_on_awkward_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)
