"""Laws that hold on any extract: row counts kept, totals that add up, joins that never multiply."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wardline import jobs
from wardline.plans import checks, collections, views
from wardline.sources.tables import load_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def extract(request, data_root):
    return f"{data_root}/{request.param}"


def test_fact_views_keep_every_input_row(spark, extract):
    t = load_tables(spark, extract)
    assert jobs.visit_facts(spark, extract).count() == t.visits.count()
    assert jobs.admission_facts(spark, extract).count() == t.admissions.count()
    assert jobs.appointment_facts(spark, extract).count() == t.appointments.count()
    assert jobs.patient_profiles(spark, extract).count() == t.patients.count()
    assert jobs.bed_state(spark, extract).count() == t.beds.count()


def test_gross_is_net_plus_discount_and_types_add_up(spark, extract):
    lines = jobs.revenue_lines(spark, extract)
    assert lines.where(F.col("gross_amount") != F.col("net_amount") + F.col("discount_amt")).count() == 0
    total = {r.patient_type_label: r.net for r in lines.groupBy("patient_type_label").agg(F.sum("net_amount").alias("net")).collect()}
    mix = jobs.revenue_mix_by_patient_type(spark, extract).collect()
    for label, net in total.items():
        rows = [r for r in mix if r.patient_type_label == label]
        assert sum(r.net for r in rows) == net
        if net != 0:
            assert abs(sum(r.share for r in rows) - 1.0) < 1e-9
    by_department = jobs.revenue_by_department(spark, extract).agg(F.sum("net"), F.sum("lines")).first()
    assert by_department[0] == sum(total.values()) and by_department[1] == lines.count()


def test_one_match_join_keeps_receipt_count_and_daily_totals(spark, extract):
    t = load_tables(spark, extract)
    distinct = views.collected_receipts(t.receipts)
    top1 = collections.collection_lines_top1_cashier(t.receipts, t.cashier_funds, t.staff)
    assert top1.count() == distinct.count()
    daily_a = {r.d: r.s for r in top1.groupBy(F.col("date_key").alias("d")).agg(F.sum("amount").alias("s")).collect()}
    daily_b = {
        r.d: r.s
        for r in distinct.groupBy(F.col("created_date").cast("date").alias("d")).agg(F.sum("amount").alias("s")).collect()
    }
    assert daily_a == daily_b


def test_collections_view_reconciles_with_distinct_receipts(spark, extract):
    t = load_tables(spark, extract)
    rows = views.collection_rows(t.receipts, t.lookups, t.cashier_funds, t.staff, None)
    distinct_receipts = t.receipts.dropDuplicates(["id"])
    result = checks.reconcile_collections_daily_cashier(distinct_receipts, rows)
    assert result.where(~F.col("matched")).count() == 0
    # the raw extract (re-sent copies counted) differs exactly by the copies
    raw = checks.reconcile_collections_daily_cashier(t.receipts, rows).agg(F.sum("row_diff")).first()[0]
    qualifying = t.receipts.where((F.col("status") == 1) & F.col("payment_code").isin(1, 2, 4))
    assert raw == qualifying.count() - qualifying.select("id").distinct().count()


def test_balances_split_totals_consistently(spark, extract):
    by_patient = jobs.collection_balance_by_patient(spark, extract).agg(F.sum("to_collect"), F.sum("collected")).first()
    by_month = jobs.collection_balance_by_month(spark, extract).agg(F.sum("to_collect"), F.sum("collected")).first()
    assert tuple(by_patient) == tuple(by_month)
    census = jobs.daily_inpatient_census(spark, extract)
    assert census.where(F.col("occupied_beds") > F.col("inpatients")).count() == 0
