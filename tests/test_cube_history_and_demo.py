"""The revenue cube, staff history, cash matching and the made-up database: SQL and laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, bag
from wardline import jobs
from wardline.plans import allocations, revenue_cube, views
from wardline.sources import staff_history
from wardline.sources.refresh import curated_views
from wardline.sources.tables import load_tables
from wardline.synth.database import HospitalMaker, Profile, build_database

STATEMENTS = {
    "revenue_slicer_cube": revenue_cube.REVENUE_SLICER_CUBE_SQL,
    "staff_measures_history": staff_history.STAFF_MEASURES_HISTORY_SQL,
    "unapplied_cash_matching": allocations.UNAPPLIED_CASH_MATCHING_SQL,
}


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_its_statement(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), data_dir, STATEMENTS[name])


def test_a_slice_tells_no_payer_from_all_payers(spark, small_dir):
    t = load_tables(spark, small_dir)
    lines = views.revenue_lines(t.bill_lines, t.statements, t.visits, t.admissions)
    cube = revenue_cube.revenue_cube(lines)

    def totals(rows):
        return rows.agg(F.sum("net_amount"), F.count(F.lit(1)), F.count_distinct("patient_id")).first()

    for chosen, rows in (({}, lines), ({"payer_id": None}, lines.where("payer_id is null")),
                         ({"year": 2024, "revenue_type": "Cash"}, lines.where("year(billing_date) = 2024 and revenue_type = 'Cash'"))):
        assert tuple(revenue_cube.slice_cube(cube, chosen).select("net", "lines", "patients").first()) == tuple(totals(rows))
    by_doctor = revenue_cube.slice_cube(cube, {"year": 2024}, by=["staff_id"])
    assert by_doctor.count() == lines.where("year(billing_date) = 2024").select("staff_id").distinct().count()
    with pytest.raises(ValueError, match="ward"):
        revenue_cube.slice_cube(cube, {"ward": 1})


def test_cube_sums_a_patients_lines_without_copying_patients_per_subset(spark):
    """Made-up lines: patient 1 sees two doctors of a department, and one line has no patient."""
    lines = spark.sql("select date'2024-03-01' billing_date, 5L section_id, staff staff_id, payer payer_id, 'Cash' revenue_type, patient patient_id, "
                      "10.00BD gross_amount, 9.00BD net_amount, 1.00BD discount_amt from values "
                      "(1L, null, 1L), (1L, 7L, 1L), (2L, null, 1L), (2L, null, 2L), (2L, null, null) as t(staff, payer, patient)")
    cube = revenue_cube.revenue_cube(lines)
    assert "Expand" not in cube._jdf.queryExecution().optimizedPlan().toString()
    found = {(row.filters, row.staff_id, row.payer_id): (row.lines, row.patients) for row in cube.collect()}
    assert len({filters for filters, _, _ in found}) == 32
    assert found["", None, None] == found["section_id", None, None] == (5, 2)
    assert (found["staff_id", 1, None], found["staff_id", 2, None]) == ((2, 1), (3, 2))
    assert (found["payer_id", None, None], found["payer_id", None, 7]) == ((4, 2), (1, 1))


def test_recording_a_date_again_replaces_only_its_rows(spark, small_dir, scratch):
    tables = load_tables(spark, small_dir).all()
    days = [dt.date(2024, 7, 1), dt.date(2025, 1, 1)]
    for day in days:
        history = staff_history.record_staff_measures(spark, tables, day, scratch)
    before = {day: bag(map(tuple, history.where(F.col("reporting_date") == day).collect())) for day in days}
    no_visits = tables | {"visits": tables["visits"].limit(0)}
    history = staff_history.record_staff_measures(spark, no_visits, days[0], scratch)
    after = {day: bag(map(tuple, history.where(F.col("reporting_date") == day).collect())) for day in days}
    assert after[days[1]] == before[days[1]]
    assert after[days[0]] == {row: n for row, n in before[days[0]].items() if row[1] != "visits_by_doctor"} != before[days[0]]
    assert {row[0] for row in spark.table(staff_history.PUBLISHED_NAME).select("reporting_date").distinct().collect()} == {days[1]}


def test_free_money_pays_the_oldest_lines_after_refunds(spark):
    """A made-up bill: receipts 1 and 2 hold 30 and 50 without a line, receipt 3 refunds 60."""
    day = "timestamp_ntz'2024-01-0{} 08:00:00'"
    receivables = spark.sql("select * from values (11L, 7L, 15.00BD, {0}), (12L, 7L, 40.00BD, {1}), (13L, 8L, 9.00BD, {0}) "
                            "as t(id, statement_id, net_amount, created_date)".format(day.format(2), day.format(1)))
    receipts = spark.sql("select id, 7L statement_id, 1 status, code payment_code, amount, at created_date from values "
                         "(1L, 1, 30.00BD, {}), (2L, 1, 50.00BD, {}), (3L, 2, 60.00BD, {}) as t(id, code, amount, at)"
                         .format(*map(day.format, (3, 4, 5))))
    allocated = spark.sql("select * from values (1L, cast(null as bigint), 30.00BD), (2L, 99L, 50.00BD), (3L, null, -60.00BD) "
                          "as t(receipt_id, bill_line_id, amount)")
    # the refund takes all of receipt 2 and 10 of receipt 1; line 12 is older than line 11
    paid = allocations.unapplied_cash_matching(receivables, allocated, receipts).collect()
    assert [tuple(map(float, row)) for row in paid] == [(1, 12, 7, 20, 20)]


def test_made_database_is_linked_and_alike(spark, small_dir, scratch):
    given = load_tables(spark, small_dir)
    checks = build_database(spark, given.all(), f"{scratch}/a", 3).collect()
    for row in checks:
        table = given.table(row.table_name)
        assert (row.row_count, row.repeated_ids, row.orphans) == (3 * table.select("id").distinct().count(), 0, 0)
        assert row.share_gap <= 0.02 + 2 / table.count() ** 0.5
    made = load_tables(spark, f"{scratch}/a")
    assert all(view.count() for view in curated_views(made).values())
    assert made.patients.join(given.patients, ["full_name", "birth_date"]).isEmpty()
    assert made.admissions.where("(status in (1, 2, 3, 4)) != (discharge_date is null) or discharge_date < admission_date "
                                 "or discharge_date >= '2025-01-01'").isEmpty()
    assert made.appointments.where("(status in (1, 2)) != (date >= '2025-01-01')").isEmpty()
    patient = made.patients.select(F.col("id").alias("patient_id"), F.col("gender_id").alias("own"))
    assert made.appointments.join(patient, "patient_id").where("not gender_id <=> own").isEmpty()
    encounter = made.visits.select(F.col("id").alias("encounter_id"), F.col("patient_id").alias("own"), "doctor_id")
    bills = made.statements.where("patient_type_id = 2").join(encounter, "encounter_id")
    assert not bills.isEmpty() and bills.where("patient_id != own").isEmpty()
    per_doctor = sorted((n for _, n in made.visits.groupBy("doctor_id").count().collect()), reverse=True)
    assert sum(per_doctor[: max(1, len(per_doctor) // 5)]) > sum(per_doctor) / 2

    build_database(spark, given.all(), f"{scratch}/b", 3)
    again = load_tables(spark, f"{scratch}/b")
    assert all(made.table(row.table_name).exceptAll(again.table(row.table_name)).isEmpty() for row in checks)


def test_made_tables_are_dealt_into_short_tasks(spark):
    maker = HospitalMaker(spark, {}, {"bill_lines": Profile(200_000_000, 200_000_000, ((1, 200_000_000),))}, 3)
    assert 600_000_000 / maker._ids("bill_lines").rdd.getNumPartitions() <= 500_000
