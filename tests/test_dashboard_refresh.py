"""The dashboard refresh and the nightly run store exactly what the queries compute from raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.support import bag
from wardline import jobs
from wardline.operators.current import current_bill_lines
from wardline.plans import dashboard
from wardline.sources import refresh
from wardline.sources.tables import load_tables


def same(a, b):
    assert list(a.columns) == list(b.columns)
    assert bag(tuple(r) for r in a.collect()) == bag(tuple(r) for r in b.collect())


def test_stored_measures_equal_direct_queries(spark, small_dir, scratch):
    t = load_tables(spark, small_dir)
    refresh.full_refresh(spark, refresh.curated_views(t), f"{scratch}/views")
    measures = dashboard.dashboard_measures(spark, f"{scratch}/views", t.lookups, t.staff, t.beds, t.receipts)
    counts = dashboard.refresh_measures(spark, measures, f"{scratch}/measures")
    assert {r.measure_name for r in counts.collect()} == set(measures)
    for name in ("revenue_by_department", "revenue_yoy_monthly", "top_doctors_by_revenue", "daily_cash_position",
                 "revenue_by_doctor", "collections_by_cashier", "visit_volume_by_doctor_month",
                 "collection_balance_by_month", "new_vs_returning_by_month", "average_los_by_class",
                 "bed_occupancy_by_class", "bed_turnover_by_class", "readmissions_by_month",
                 "appointment_rates_by_doctor", "patient_demographics"):
        same(spark.table(name), getattr(jobs, name)(spark, small_dir))


def test_nightly_run_publishes_views_from_current_lines(spark, odd_dir, scratch):
    summary = dashboard.nightly_refresh(spark, odd_dir, scratch, run_id="night-1")
    steps = {(r.step, r.name): r.row_count for r in summary.collect()}
    for name in refresh.VIEW_DATE_COLUMNS:
        same(spark.table(name), getattr(jobs, name)(spark, odd_dir))
        assert steps[("views", name)] == spark.table(name).count()
    same(spark.table("revenue_mix_by_patient_type"), jobs.revenue_mix_by_patient_type(spark, odd_dir))
    assert steps[("reconcile", "unmatched_day_cashier_groups")] == spark.table(
        "collections_reconciliation").where("NOT matched").count()
    assert steps[("reconcile", "unmatched_day_cashier_groups")] == 0  # both sides come from the loaded tables
    same(spark.table("edge_case_audit"), jobs.edge_case_audit(spark, odd_dir))
    same(spark.table("cashier_fund_fanout"), jobs.detect_cashier_fund_fanout(spark, odd_dir))


def test_damaged_month_of_published_collections_is_found(spark, small_dir, scratch):
    t = load_tables(spark, small_dir)
    lines = refresh.curated_views(t)["collection_lines"]
    refresh.full_refresh(spark, refresh.curated_views(t), scratch)
    month = dt.date(2024, 11, 1)
    half = refresh.with_month("collection_lines", lines).where("id % 2 = 0").where(F.col("month") == month)
    refresh.snapshot(spark, scratch, "collection_lines").replace_partitions(half, {month.isoformat()}, "damage")
    found = dashboard.published_findings(spark, scratch, t.receipts, t.cashier_funds)["collections_reconciliation"]
    intact = jobs.reconcile_collections_daily_cashier(spark, small_dir)
    in_month = F.trunc("date_key", "month") == month
    assert found.where(in_month & ~F.col("matched")).count() > intact.where(in_month & ~F.col("matched")).count()
    same(found.where(~in_month), intact.where(~in_month))


def test_nightly_run_restarts_where_it_stopped(spark, small_dir, scratch):
    from wardline.sources.ingest import ingest_extract, loaded_table

    # the run stopped after loading three tables
    ingest_extract(spark, small_dir, f"{scratch}/extract", run_id="night-7", tables=("lookups", "staff", "beds"))
    version = loaded_table(spark, f"{scratch}/extract", "staff").version
    summary = dashboard.nightly_refresh(spark, small_dir, scratch, run_id="night-7")
    assert loaded_table(spark, f"{scratch}/extract", "staff").version == version
    same(spark.table("revenue_lines"), jobs.revenue_lines(spark, small_dir))
    rerun = dashboard.nightly_refresh(spark, small_dir, scratch, run_id="night-7")
    assert bag(tuple(r) for r in rerun.collect()) == bag(tuple(r) for r in summary.collect())


def test_nightly_run_merges_a_delivery_of_several_years_at_once(spark, small_dir, scratch):
    from wardline.sources.upsert import CurrentLinesStore

    feed = load_tables(spark, small_dir).bill_lines
    assert feed.select(F.year("updated_at")).distinct().count() > 1
    dashboard.nightly_refresh(spark, small_dir, scratch)
    store = CurrentLinesStore(spark, f"{scratch}/current_lines")
    assert store.table.version.number == 0  # written once, not once per year
    same(store.read(), current_bill_lines(feed))


def test_second_load_of_a_date_is_refused(spark, small_dir, scratch):
    import pytest

    from wardline.sources.ingest import ingest_extract

    ingest_extract(spark, small_dir, scratch, run_id="a", tables=("lookups",))
    with pytest.raises(FileExistsError):
        ingest_extract(spark, small_dir, scratch, run_id="b", tables=("lookups",))
