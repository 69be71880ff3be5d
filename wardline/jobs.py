"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding one Parquet file (or folder) per table of the
hospital extract. Jobs read only the tables they need, with declared schemas,
and return lazy DataFrames; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import draws
from wardline.functions.rules import DEFAULT_AS_OF
from wardline.plans import activity, allocations, checks, collections, combined, dashboard, derive, encounter_checks, past, revenue, revenue_cube, star, views, waits
from wardline.sources import refresh
from wardline.sources.ingest import ingest_extract
from wardline.sources.pseudonyms import write_pseudonymised
from wardline.sources.publication import publish_validated
from wardline.sources.snapshots import work_root
from wardline.sources.staff_history import record_staff_measures
from wardline.sources.tables import conform, load_tables
from wardline.sources.upsert import CurrentLinesStore, merge_feed
from wardline.streaming.bed_board import stream_bed_board
from wardline.streaming.collections_stream import stream_collection_lines
from wardline.streaming.visit_stream import stream_daily_visit_counts
from wardline.synth import generators as G
from wardline.synth.database import build_database


def _revenue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return views.revenue_lines(t.bill_lines, t.statements, t.visits, t.admissions)


def _issued_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue lines without revenue type, for measures that never read it."""
    t = load_tables(spark, data_dir)
    return views.issued_lines(t.bill_lines, t.statements)


def _admission_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.admission_facts(load_tables(spark, data_dir).admissions, DEFAULT_AS_OF)


def _appointment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.appointment_facts(load_tables(spark, data_dir).appointments, DEFAULT_AS_OF)


def _visit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.visit_rows(load_tables(spark, data_dir).visits)


def _collection_rows(spark: SparkSession, data_dir: str, with_patient: bool) -> DataFrame:
    t = load_tables(spark, data_dir)
    return views.collection_rows(
        t.receipts, t.lookups, t.cashier_funds, t.staff, t.statements if with_patient else None
    )


def _receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return views.patient_receivables(t.bill_lines, t.statements)


# --- curated views --------------------------------------------------------------


def revenue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billable current lines on issued statements, classified by revenue type."""
    return _revenue_lines(spark, data_dir)


def visit_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outpatient visit with date key and patient gender."""
    t = load_tables(spark, data_dir)
    return views.visit_facts(t.visits, t.patients)


def admission_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every admission with length of stay and status label as of the reporting date."""
    t = load_tables(spark, data_dir)
    return views.admission_facts(t.admissions, DEFAULT_AS_OF)


def appointment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every appointment with its effective outcome as of the reporting date."""
    t = load_tables(spark, data_dir)
    return views.appointment_facts(t.appointments, DEFAULT_AS_OF)


def patient_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient with age band and demographic labels."""
    t = load_tables(spark, data_dir)
    return views.patient_profiles(t.patients, t.lookups, DEFAULT_AS_OF)


def collection_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct collected receipts with fund, cashier, patient and labels."""
    t = load_tables(spark, data_dir)
    return views.collection_lines(t.receipts, t.lookups, t.cashier_funds, t.staff, t.statements)


def patient_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billable self-pay lines on statements that are not canceled."""
    t = load_tables(spark, data_dir)
    return views.patient_receivables(t.bill_lines, t.statements)


# --- revenue page ------------------------------------------------------------------


def revenue_mix_by_patient_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash, Credit and Copayment split of issued revenue for IPD and OPD."""
    return revenue.revenue_mix_by_patient_type(_revenue_lines(spark, data_dir))


def revenue_mix_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash, Credit and Copayment net revenue and shares per department."""
    return revenue.revenue_mix_by_department(_revenue_lines(spark, data_dir))


def revenue_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross, net and discount totals per department with its title."""
    t = load_tables(spark, data_dir)
    return revenue.revenue_by_department(_issued_lines(spark, data_dir), t.lookups)


def revenue_by_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross, net and discount totals per doctor with the doctor's name."""
    t = load_tables(spark, data_dir)
    return revenue.revenue_by_doctor(_issued_lines(spark, data_dir), t.staff)


def revenue_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issued revenue per payer, patient-paid lines as their own group."""
    t = load_tables(spark, data_dir)
    return revenue.revenue_by_payer(_issued_lines(spark, data_dir), t.lookups)


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly issued revenue by inpatient or outpatient."""
    return revenue.revenue_by_month(_issued_lines(spark, data_dir))


def revenue_yoy_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net revenue against the same month a year earlier."""
    return revenue.revenue_yoy_monthly(_issued_lines(spark, data_dir))


def revenue_yoy_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly net revenue per department against the previous year."""
    return revenue.revenue_yoy_yearly(_issued_lines(spark, data_dir))


def top_doctors_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten doctors with the most issued net revenue and their shares."""
    t = load_tables(spark, data_dir)
    return revenue.top_doctors_by_revenue(_issued_lines(spark, data_dir), t.staff)


def payer_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly split of insured revenue among payers."""
    return revenue.payer_mix_by_month(_revenue_lines(spark, data_dir))


def statement_turnaround_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from statement creation to issue, per issue month and patient type."""
    return revenue.statement_turnaround_by_month(load_tables(spark, data_dir).statements)


def open_statement_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements still open on the reporting date, by patient type and age band."""
    t = load_tables(spark, data_dir)
    return revenue.open_statement_aging(t.bill_lines, t.statements, DEFAULT_AS_OF)


def payer_claim_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insured revenue per payer by age since billing, as of the reporting date."""
    t = load_tables(spark, data_dir)
    return revenue.payer_claim_aging(_revenue_lines(spark, data_dir), t.lookups, DEFAULT_AS_OF)


def revenue_slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store issued revenue for every combination of the page's filters; returns the stored table."""
    cube = revenue_cube.revenue_cube(_revenue_lines(spark, data_dir))
    return revenue_cube.store_cube(cube, work_root(spark, "revenue-cube"))


# --- collections page ------------------------------------------------------------


def collections_by_cashier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, down payments, refunds and net collected per cashier assignment."""
    return collections.collections_by_cashier(_collection_rows(spark, data_dir, with_patient=False))


def collections_by_fund_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net collected per fund and payment method."""
    return collections.collections_by_fund_method(_collection_rows(spark, data_dir, with_patient=False))


def collections_by_patient_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net collected for inpatient, outpatient and unmatched statements."""
    return collections.collections_by_patient_type(_collection_rows(spark, data_dir, with_patient=True))


def daily_cash_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily collections with a month-to-date running total."""
    return collections.daily_cash_position(_collection_rows(spark, data_dir, with_patient=False))


def collection_balance_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient, owed minus net collected with a due/settled/overpaid flag."""
    t = load_tables(spark, data_dir)
    return collections.collection_balance_by_patient(
        _receivables(spark, data_dir), views.receipt_amounts(t.receipts, t.statements)
    )


def collection_balance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, owed against net collected with the balance flag."""
    t = load_tables(spark, data_dir)
    return collections.collection_balance_by_month(_receivables(spark, data_dir), views.receipt_amounts(t.receipts))


def collection_lines_top1_cashier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collections joined to one deterministic cashier assignment per fund."""
    t = load_tables(spark, data_dir)
    return collections.collection_lines_top1_cashier(t.receipts, t.cashier_funds, t.staff)


def detect_cashier_fund_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funds with several cashier assignments and the rows a fund-keyed join would add."""
    t = load_tables(spark, data_dir)
    return collections.detect_cashier_fund_fanout(t.receipts, t.cashier_funds)


# --- visits, admissions, beds, appointments, patients ------------------------------


def visit_volume_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and distinct patients per department."""
    return activity.visit_volume_by_department(_visit_rows(spark, data_dir))


def visit_volume_by_doctor_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and distinct patients per doctor and month."""
    return activity.visit_volume_by_doctor_month(_visit_rows(spark, data_dir))


def new_vs_returning_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """New versus returning visits per month over all history."""
    return activity.new_vs_returning_by_month(_visit_rows(spark, data_dir))


def approx_distinct_patients_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and a sketch-based distinct patient count per month."""
    return activity.approx_distinct_patients_by_month(_visit_rows(spark, data_dir))


def admission_volume_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions per ward class with canceled ones counted separately."""
    t = load_tables(spark, data_dir)
    return activity.admission_volume_by_class(_admission_facts(spark, data_dir), t.beds, t.lookups)


def admission_volume_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly admissions per section with canceled count and average stay."""
    return activity.admission_volume_by_month(_admission_facts(spark, data_dir))


def bed_turnover_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from a discharge to the bed's next admission, per ward class and month."""
    t = load_tables(spark, data_dir)
    return activity.bed_turnover_by_class(_admission_facts(spark, data_dir), t.beds, t.lookups)


def readmissions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharges per month and the share readmitted within 30 days."""
    return activity.readmissions_by_month(_admission_facts(spark, data_dir), 30, DEFAULT_AS_OF)


def average_los_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average length of stay per ward class, current inpatients included."""
    t = load_tables(spark, data_dir)
    return activity.average_los_by_class(_admission_facts(spark, data_dir), t.beds)


def los_percentiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile length of stay per ward class."""
    t = load_tables(spark, data_dir)
    return activity.los_percentiles_by_class(_admission_facts(spark, data_dir), t.beds)


def approx_los_percentiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile length of stay per ward class."""
    t = load_tables(spark, data_dir)
    return activity.approx_los_percentiles_by_class(_admission_facts(spark, data_dir), t.beds)


def bed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bed snapshot from the active admissions."""
    t = load_tables(spark, data_dir)
    return activity.bed_state(t.beds, t.admissions)


def bed_state_consistent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bed snapshot whose occupant is the patient of the latest active admission."""
    t = load_tables(spark, data_dir)
    return activity.bed_state(t.beds, t.admissions, consistent=True)


def bed_occupancy_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of beds currently occupied per ward class."""
    t = load_tables(spark, data_dir)
    return activity.bed_occupancy_by_class(activity.bed_state(t.beds, t.admissions))


def daily_inpatient_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Midnight inpatient census per day and ward class."""
    t = load_tables(spark, data_dir)
    return activity.daily_inpatient_census(t.admissions, t.beds)


def appointment_rates_by_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion, cancellation and no-show rates per bookable doctor."""
    t = load_tables(spark, data_dir)
    return activity.appointment_rates_by_doctor(_appointment_facts(spark, data_dir), t.staff)


def appointment_outcomes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly appointments by effective outcome."""
    return activity.appointment_outcomes_by_month(_appointment_facts(spark, data_dir))


def appointment_gender_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments whose copied gender differs from the patient's."""
    t = load_tables(spark, data_dir)
    return activity.appointment_gender_mismatches(t.appointments, t.patients)


def patient_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient counts and shares by age group, gender, nationality and source."""
    t = load_tables(spark, data_dir)
    return activity.patient_demographics(views.patient_profiles(t.patients, t.lookups, DEFAULT_AS_OF))


# --- derivations -------------------------------------------------------------------


def derive_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One statement per encounter rebuilt from visits and admissions."""
    t = load_tables(spark, data_dir)
    return derive.derive_statements(t.visits, t.admissions)


def attribute_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines with their statement's and encounter's attributes."""
    t = load_tables(spark, data_dir)
    return derive.attribute_lines(t.bill_lines, t.statements, t.visits, t.admissions)


def patient_owed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per statement, the net amount of current lines no payer covers."""
    t = load_tables(spark, data_dir)
    return derive.patient_owed(t.statements, t.bill_lines)


# --- checks --------------------------------------------------------------------------


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and status histograms of every table."""
    return checks.load_audit(load_tables(spark, data_dir).all())


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate keys and NULL required columns per table."""
    return checks.constraint_check(load_tables(spark, data_dir).all())


def reconcile_collections_daily_cashier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw receipts against the collections view per day and cashier assignment."""
    t = load_tables(spark, data_dir)
    return checks.reconcile_collections_daily_cashier(t.receipts, _collection_rows(spark, data_dir, with_patient=False))


def edge_case_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of business-rule edge cases by the result each receives."""
    return checks.edge_case_audit(_admission_facts(spark, data_dir), _revenue_lines(spark, data_dir))


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose references point to no parent row."""
    return checks.orphan_reference_report(load_tables(spark, data_dir).all())


def statement_rule_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements whose status disagrees with their encounter's."""
    t = load_tables(spark, data_dir)
    return checks.statement_rule_mismatches(t.statements, t.visits, t.admissions)


def late_bill_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines posted after their statement was issued."""
    t = load_tables(spark, data_dir)
    return checks.late_bill_lines_report(t.bill_lines, t.statements)


# --- cross-page reports ----------------------------------------------------------------


def doctor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit volume, issued revenue and appointment completion per doctor."""
    t = load_tables(spark, data_dir)
    rates = activity.appointment_rates_by_doctor(_appointment_facts(spark, data_dir), t.staff)
    return combined.doctor_scorecard(_visit_rows(spark, data_dir), _issued_lines(spark, data_dir), rates, t.staff)


def department_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, admissions and issued revenue per department and month."""
    return combined.department_monthly_kpis(
        _visit_rows(spark, data_dir), _admission_facts(spark, data_dir), _issued_lines(spark, data_dir)
    )


def patient_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient: encounters, issued billing, owed, collected and balance."""
    t = load_tables(spark, data_dir)
    return combined.patient_account_summary(
        t.patients,
        t.visits,
        t.admissions,
        views.patient_line_amounts(t.bill_lines, t.statements),
        views.receipt_amounts(t.receipts, t.statements),
    )


def revenue_vs_collections_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient-share revenue against net collected per month."""
    t = load_tables(spark, data_dir)
    return combined.revenue_vs_collections_by_month(_revenue_lines(spark, data_dir), views.receipt_amounts(t.receipts))


# --- keyed draws -----------------------------------------------------------------------


def keyed_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable draw in [0, 100) per distinct bill line id (seed 42, salt 'payer')."""
    ids = load_tables(spark, data_dir).bill_lines.select("id").distinct()
    return ids.select("id", draws.keyed_draw(F.col("id"), "payer", 100, 42).alias("draw"))


# --- past states ---------------------------------------------------------------------


def views_as_of_past_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store revenue, receivables and admissions as of 2024-07-01; returns rows and totals per month."""
    t, root = load_tables(spark, data_dir), work_root(spark, "views-as-of-2024-07-01")
    then = past.past_views(
        t.statements, t.statement_history, t.admissions, t.admission_history, t.bill_lines, t.visits, dt.date(2024, 7, 1)
    )
    refresh.store_views(spark, then, root)
    return past.monthly_totals({name: refresh.snapshot(spark, root, name).read() for name in then})


def revenue_restatement_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issued revenue per month at its close and today: lines added, removed and re-priced since."""
    t = load_tables(spark, data_dir)
    return past.revenue_restatement(t.statements, t.statement_history, t.bill_lines)


def unbilled_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished visits and stays never billed, billed without services, or billed twice."""
    t = load_tables(spark, data_dir)
    return encounter_checks.unbilled_encounters(t.visits, t.admissions, t.statements, t.bill_lines)


def bed_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which one bed was booked for several stays at once."""
    return encounter_checks.bed_double_bookings(load_tables(spark, data_dir).admissions, DEFAULT_AS_OF)


def discharge_step_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waits of inpatients per ward class in each step from admission to final discharge."""
    t = load_tables(spark, data_dir)
    return waits.discharge_step_times(t.admission_history, t.admissions, t.beds)


# --- collections per bill line -----------------------------------------------------------


def _allocated(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return allocations.allocated_collections(t.receipts, t.receipt_allocations, t.bill_lines)


def allocated_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every collected receipt split over its bill lines; allocations to correct are written as tables."""
    t, root = load_tables(spark, data_dir), work_root(spark, "allocation-findings")
    too_much = allocations.overallocated_receipts(t.receipts, t.receipt_allocations)
    too_much.write.parquet(f"{root}/overallocated_receipts")
    unknown = allocations.allocations_to_unknown_lines(t.receipt_allocations, t.bill_lines)
    unknown.write.parquet(f"{root}/allocations_to_unknown_lines")
    return _allocated(spark, data_dir)


def collections_by_department_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected against to-collect per department and doctor."""
    t = load_tables(spark, data_dir)
    owed = views.receivable_lines(t.bill_lines, t.statements)
    return allocations.collections_by_department_doctor(owed, _allocated(spark, data_dir), t.lookups, t.staff)


def receivables_aging_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """What patients still owe per department and age of the bill on the reporting date."""
    t = load_tables(spark, data_dir)
    owed = views.receivable_lines(t.bill_lines, t.statements)
    return allocations.receivables_aging_by_department(owed, _allocated(spark, data_dir), DEFAULT_AS_OF)


def unapplied_cash_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open bill lines paid with money that receipts of the same bill left without a line."""
    t = load_tables(spark, data_dir)
    owed = views.receivable_lines(t.bill_lines, t.statements)
    return allocations.unapplied_cash_matching(owed, _allocated(spark, data_dir), t.receipts)


# --- loading, merging and refreshing -------------------------------------------------


def ingest_hospital_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract into typed, de-duplicated tables with constraint findings."""
    return ingest_extract(spark, data_dir, work_root(spark, "extract"))


def bill_line_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bill line change feed, batch by batch, into a current-lines table."""
    store = CurrentLinesStore(spark, work_root(spark, "current-lines"))
    return merge_feed(store, load_tables(spark, data_dir).bill_lines)


def full_view_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the seven views as month-partitioned snapshots; returns the manifest."""
    views_ = refresh.curated_views(load_tables(spark, data_dir), DEFAULT_AS_OF)
    return refresh.full_refresh(spark, views_, work_root(spark, "views"))


def incremental_view_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh October to December 2024 of the event views over a stored snapshot."""
    views_ = refresh.curated_views(load_tables(spark, data_dir), DEFAULT_AS_OF)
    root = work_root(spark, "views")
    if not refresh.snapshot(spark, root, "revenue_lines").exists():
        refresh.full_refresh(spark, views_, root)
    return refresh.incremental_refresh(spark, views_, root, dt.date(2024, 10, 1), dt.date(2024, 12, 1))


def validated_view_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the seven views, check the stored rows, and publish those that pass; returns the checks."""
    return publish_validated(spark, load_tables(spark, data_dir).all(), work_root(spark, "validated-views"), DEFAULT_AS_OF)


def pseudonymised_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the extract without recognisable persons; returns its patients and their links.

    The setting ``wardline.pseudonym.secret`` keeps new ids the same between runs; without it they differ.
    """
    secret = spark.conf.get("wardline.pseudonym.secret", None) or secrets.token_hex(32)
    return write_pseudonymised(spark, load_tables(spark, data_dir).all(), work_root(spark, "pseudonymised"), secret)


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facts and complete dimensions; returns how many references take the unknown row."""
    tables = load_tables(spark, data_dir).all()
    return star.build_star(spark, tables, refresh.curated_views(tables, DEFAULT_AS_OF), work_root(spark, "star"))


def staff_measures_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the staff measures of two reporting dates in a row; returns both from the stored history."""
    tables, root = load_tables(spark, data_dir).all(), work_root(spark, "staff-measures")
    record_staff_measures(spark, tables, DEFAULT_AS_OF - dt.timedelta(days=1), root)
    return record_staff_measures(spark, tables, DEFAULT_AS_OF, root)


def dashboard_measures_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the view snapshots, then store every dashboard measure computed from them."""
    t = load_tables(spark, data_dir)
    root = work_root(spark, "dashboard")
    refresh.full_refresh(spark, refresh.curated_views(t, DEFAULT_AS_OF), f"{root}/views")
    measures = dashboard.dashboard_measures(spark, f"{root}/views", t.lookups, t.staff, t.beds, t.receipts, DEFAULT_AS_OF)
    return dashboard.refresh_measures(spark, measures, f"{root}/measures", DEFAULT_AS_OF)


def nightly_hospital_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, merge, refresh views and measures, reconcile and publish."""
    return dashboard.nightly_refresh(spark, data_dir, work_root(spark, "nightly"), DEFAULT_AS_OF)


# --- streams ------------------------------------------------------------------------------


def _stream_path(data_dir: str, table: str) -> str:
    """A table's path as a pattern: file streams take folders or patterns, and a table may be a single file."""
    return f"{data_dir}/{table}.parque[t]"


def receipt_stream_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the receipts into the collections table; returns the stored table."""
    t = load_tables(spark, data_dir)
    root = work_root(spark, "receipt-stream")
    return stream_collection_lines(
        spark,
        _stream_path(data_dir, "receipts"),
        t.lookups,
        t.cashier_funds,
        t.staff,
        t.statements,
        f"{root}/collections",
        f"{root}/checkpoint",
    )


def visit_stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the visits into per-day, per-department counts; returns the current counts."""
    root = work_root(spark, "visit-stream")
    return stream_daily_visit_counts(
        spark, _stream_path(data_dir, "visits"), f"{root}/counters", f"{root}/checkpoint"
    )


def live_bed_board_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the admission status log into the stored bed board; returns the board."""
    t = load_tables(spark, data_dir)
    return stream_bed_board(spark, _stream_path(data_dir, "admission_history"), t.admissions, t.beds, work_root(spark, "bed-board"))


# --- synthetic tables -------------------------------------------------------------------


def synth_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in visits for the given patients with a skewed doctor mix."""
    t = load_tables(spark, data_dir)
    return conform(G.synth_visits(t.patients, t.staff), "visits")


def synth_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in admissions on the given beds with dates agreeing with status."""
    t = load_tables(spark, data_dir)
    return conform(G.synth_admissions(t.patients, t.beds, t.staff), "admissions")


def synth_bill_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in service lines on the given statements."""
    t = load_tables(spark, data_dir)
    return conform(G.synth_bill_lines(t.statements, t.visits, t.admissions), "bill_lines")


def synth_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in receipts sized from what each statement's patient owes."""
    t = load_tables(spark, data_dir)
    return conform(G.synth_receipts(t.statements, t.bill_lines, t.cashier_funds), "receipts")


def synth_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in past and future bookings for the given patients."""
    t = load_tables(spark, data_dir)
    return conform(G.synth_appointments(t.patients, t.staff), "appointments")


def demo_database_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a made-up hospital database three times the size of the given one; returns its checks."""
    return build_database(spark, load_tables(spark, data_dir).all(), work_root(spark, "demo-database"), 3)
