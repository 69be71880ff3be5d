"""Dashboard refresh: measures from the view snapshots, and the nightly end-to-end run."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import rules as R
from wardline.plans import activity, checks, collections, revenue
from wardline.sources.concurrency import run_all
from wardline.sources.ingest import ingest_extract, ingested_tables
from wardline.sources.refresh import curated_views, full_refresh, read_view, stored_manifest
from wardline.sources.snapshots import SnapshotTable
from wardline.sources.upsert import CurrentLinesStore


def dashboard_measures(
    spark: SparkSession,
    views_root: str,
    lookups: DataFrame,
    staff: DataFrame,
    beds: DataFrame,
    receipts: DataFrame,
    as_of: dt.date = R.DEFAULT_AS_OF,
) -> dict[str, DataFrame]:
    """Every dashboard page's measures computed from the published view snapshots.

    ``receipts`` only adds the cashier assignment, which the collections view leaves out.
    """
    rl = read_view(spark, views_root, "revenue_lines")
    vf = read_view(spark, views_root, "visit_facts")
    af = read_view(spark, views_root, "admission_facts")
    apf = read_view(spark, views_root, "appointment_facts")
    pp = read_view(spark, views_root, "patient_profiles")
    cl = read_view(spark, views_root, "collection_lines")
    pr = read_view(spark, views_root, "patient_receivables")
    return {
        # revenue and comparison pages
        "revenue_by_department": revenue.revenue_by_department(rl, lookups),
        "revenue_by_doctor": revenue.revenue_by_doctor(rl, staff),
        "revenue_by_payer": revenue.revenue_by_payer(rl, lookups),
        "revenue_mix_by_patient_type": revenue.revenue_mix_by_patient_type(rl),
        "revenue_yoy_monthly": revenue.revenue_yoy_monthly(rl),
        "revenue_yoy_yearly": revenue.revenue_yoy_yearly(rl),
        "top_doctors_by_revenue": revenue.top_doctors_by_revenue(rl, staff),
        # collections page
        "collections_by_cashier": collections.collections_by_cashier(collections.with_cashier_id(cl, receipts)),
        "collections_by_fund_method": collections.collections_by_fund_method(cl),
        "collections_by_patient_type": collections.collections_by_patient_type(cl),
        "daily_cash_position": collections.daily_cash_position(cl),
        "collection_balance_by_month": collections.collection_balance_by_month(pr, cl),
        # visits page
        "visit_volume_by_department": activity.visit_volume_by_department(vf),
        "visit_volume_by_doctor_month": activity.visit_volume_by_doctor_month(vf),
        "new_vs_returning_by_month": activity.new_vs_returning_by_month(vf),
        # admissions page
        "admission_volume_by_class": activity.admission_volume_by_class(af, beds, lookups),
        "average_los_by_class": activity.average_los_by_class(af, beds),
        "bed_occupancy_by_class": activity.bed_occupancy_by_class(activity.bed_state(beds, af)),
        "bed_turnover_by_class": activity.bed_turnover_by_class(af, beds, lookups),
        "readmissions_by_month": activity.readmissions_by_month(af, 30, as_of),
        # appointments page
        "appointment_rates_by_doctor": activity.appointment_rates_by_doctor(apf, staff),
        "appointment_outcomes_by_month": activity.appointment_outcomes_by_month(apf),
        # patients page
        "patient_demographics": activity.patient_demographics(pp),
    }


def refresh_measures(
    spark: SparkSession,
    measures: dict[str, DataFrame],
    root: str,
    as_of: dt.date = R.DEFAULT_AS_OF,
    run_id: str | None = None,
) -> DataFrame:
    """Store each measure as a snapshot partitioned by reporting date and publish it.

    Other reporting dates keep their stored measures. A restart with the same ``run_id``
    skips measures that run already published.
    Returns one row per measure with its stored row count.
    """
    run_id = run_id or uuid.uuid4().hex

    def refresh_one(name: str, df: DataFrame) -> None:
        table = SnapshotTable(spark, f"{root.rstrip('/')}/{name}", "refreshed_on")
        if run_id not in table.runs():
            table.replace_partitions(df.withColumn("refreshed_on", F.lit(as_of)), {as_of.isoformat()}, run_id)

    run_all({name: (lambda n=name, d=df: refresh_one(n, d)) for name, df in measures.items()})
    parts = []
    for name in measures:
        stored = SnapshotTable(spark, f"{root.rstrip('/')}/{name}", "refreshed_on").read(parts={as_of.isoformat()})
        stored.drop("refreshed_on").createOrReplaceTempView(name)
        parts.append(
            stored.groupBy(F.lit(name).alias("measure_name"), "refreshed_on").agg(
                F.count(F.lit(1)).alias("row_count")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def published_findings(
    spark: SparkSession, views_root: str, receipts: DataFrame, cashier_funds: DataFrame
) -> dict[str, DataFrame]:
    """Checks of what was published, so that a damaged or stale snapshot shows."""
    collected = collections.with_cashier_id(read_view(spark, views_root, "collection_lines"), receipts)
    return {
        "collections_reconciliation": checks.reconcile_collections_daily_cashier(receipts, collected),
        "edge_case_audit": checks.edge_case_audit(
            read_view(spark, views_root, "admission_facts"), read_view(spark, views_root, "revenue_lines")
        ),
        "cashier_fund_fanout": collections.detect_cashier_fund_fanout(receipts, cashier_funds),
    }


def nightly_refresh(
    spark: SparkSession,
    extract_dir: str,
    root: str,
    as_of: dt.date = R.DEFAULT_AS_OF,
    run_id: str | None = None,
) -> DataFrame:
    """The daily end-to-end run over one extract.

    1. ingest the extract into typed, de-duplicated tables (the ``as_of`` load);
    2. merge the bill line change feed into the current-lines table;
    3. refresh the seven view snapshots from the ingested tables and current lines;
    4. refresh every dashboard measure from the snapshots;
    5. reconcile the published collections with the raw receipts per day and cashier, audit
       business-rule edge cases and join fan-out, and store the findings;
    6. publish views, measures and findings under their names for SQL users.

    Every step is published atomically and skipped when rerun with the same
    ``run_id``, so a run stopped at any point can be restarted where it stopped.

    Returns one summary row per produced table: (step, name, row_count).
    """
    run_id = run_id or uuid.uuid4().hex
    root = root.rstrip("/")
    summary = ingest_extract(spark, extract_dir, f"{root}/extract", as_of, run_id)
    tables = ingested_tables(spark, f"{root}/extract", as_of)
    store = CurrentLinesStore(spark, f"{root}/current_lines")
    store.merge(tables["bill_lines"], f"load-{as_of.isoformat()}")  # one batch, however many years it covers
    views = curated_views({**tables, "bill_lines": store.read()}, as_of, lines_are_current=True)
    full_refresh(spark, views, f"{root}/views", run_id)
    measures = dashboard_measures(spark, f"{root}/views", tables["lookups"], tables["staff"], tables["beds"], tables["receipts"], as_of)
    measure_counts = refresh_measures(spark, measures, f"{root}/measures", as_of, run_id)
    findings = published_findings(spark, f"{root}/views", tables["receipts"], tables["cashier_funds"])
    finding_counts = refresh_measures(spark, findings, f"{root}/findings", as_of, run_id)
    recon = spark.table("collections_reconciliation")
    steps = [
        summary.select(F.lit("ingest").alias("step"), F.col("table_name").alias("name"), F.col("rows_written").alias("row_count")),
        store.read().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("merge").alias("step"), F.lit("current_lines").alias("name"), "row_count"
        ),
        stored_manifest(spark, f"{root}/views", list(views))
        .groupBy("view_name")
        .agg(F.sum("row_count").cast("bigint").alias("row_count"))
        .select(F.lit("views").alias("step"), F.col("view_name").alias("name"), "row_count"),
        measure_counts.select(F.lit("measures").alias("step"), F.col("measure_name").alias("name"), "row_count"),
        finding_counts.select(F.lit("findings").alias("step"), F.col("measure_name").alias("name"), "row_count"),
        recon.agg(F.count_if(~F.col("matched")).alias("row_count")).select(
            F.lit("reconcile").alias("step"), F.lit("unmatched_day_cashier_groups").alias("name"), "row_count"
        ),
    ]
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out
