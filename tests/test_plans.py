"""Physical plans stay on the JVM, never form Cartesian products and push work into the scans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from wardline import jobs

BATCH_JOBS = [
    "revenue_lines", "visit_facts", "admission_facts", "appointment_facts", "patient_profiles",
    "collection_lines", "patient_receivables", "revenue_mix_by_patient_type", "revenue_mix_by_department",
    "revenue_by_department", "revenue_by_doctor", "revenue_by_payer", "revenue_by_month", "revenue_yoy_monthly",
    "revenue_yoy_yearly", "top_doctors_by_revenue", "payer_mix_by_month", "collections_by_cashier",
    "collections_by_fund_method", "collections_by_patient_type", "daily_cash_position",
    "collection_balance_by_patient", "collection_balance_by_month", "collection_lines_top1_cashier",
    "detect_cashier_fund_fanout", "visit_volume_by_department", "visit_volume_by_doctor_month",
    "new_vs_returning_by_month", "approx_distinct_patients_by_month", "admission_volume_by_class",
    "admission_volume_by_month", "average_los_by_class", "readmissions_by_month", "bed_turnover_by_class", "statement_turnaround_by_month", "open_statement_aging", "los_percentiles_by_class",
    "approx_los_percentiles_by_class", "bed_state", "bed_state_consistent", "bed_occupancy_by_class",
    "daily_inpatient_census", "appointment_rates_by_doctor", "appointment_outcomes_by_month",
    "appointment_gender_mismatches", "patient_demographics", "derive_statements", "attribute_lines",
    "patient_owed", "load_audit", "constraint_check", "reconcile_collections_daily_cashier", "edge_case_audit",
    "orphan_reference_report", "statement_rule_mismatches", "late_bill_lines_report", "doctor_scorecard",
    "department_monthly_kpis", "patient_account_summary", "keyed_draw", "synth_visits", "synth_admissions",
    "synth_bill_lines", "synth_receipts", "synth_appointments",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_is_native_and_join_safe(spark, small_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_current_lines_limit_groups_before_the_shuffle(spark, small_dir):
    plan = plan_text(jobs.revenue_lines(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = plan_text(jobs.revenue_lines(spark, small_dir))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,3)" in plan
    assert "ReadSchema: struct<id:bigint,patient_type_id:int,status:int,issue_date" in plan
    assert "note" not in plan  # the free-text column is never read


def test_first_visit_rule_does_not_window_over_patients(spark, small_dir):
    plan = plan_text(jobs.new_vs_returning_by_month(spark, small_dir))
    assert "Window" not in plan
    assert "partial_min" in plan
