"""Wrongly billed encounters, double bookings, and the copy without recognisable persons."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, bag
from wardline import jobs
from wardline.plans.encounter_checks import UNBILLED_ENCOUNTERS_SQL
from wardline.sources.pseudonyms import scrambled, write_pseudonymised
from wardline.sources.tables import load_tables


def test_unbilled_encounters_match_their_statement(spark, odd_dir):
    assert_matches_sql(jobs.unbilled_encounters(spark, odd_dir), odd_dir, UNBILLED_ENCOUNTERS_SQL)


def test_double_bookings_equal_a_walk_over_all_instants(spark, odd_dir):
    beds, found = defaultdict(list), []
    for row in pq.read_table(f"{odd_dir}/admissions.parquet").to_pylist():
        begin, end = row["admission_date"], row["discharge_date"] or dt.datetime(2025, 1, 1)
        if row["bed_id"] is not None and row["status"] != 6 and begin and begin < end:
            beds[row["bed_id"]].append((begin, end))
    for bed, stays in beds.items():
        instants, period = sorted({x for stay in stays for x in stay}), None
        for begin, end in zip(instants, [*instants[1:], None]):
            here = {k for k, stay in enumerate(stays) if stay[0] <= begin < stay[1]}
            if len(here) > 1:
                period = period or [begin, end, set(), 0]
                period = [period[0], end, period[2] | here, max(period[3], len(here))]
            elif period:
                found.append((bed, period[0], period[1], len(period[2]), period[3]))
                period = None
    assert found and bag(map(tuple, jobs.bed_double_bookings(spark, odd_dir).collect())) == bag(found)


def test_scrambled_ids_are_unique_and_keyed(spark):
    ids = spark.range(20_000).union(spark.createDataFrame([(-1,), (2**63 - 1,), (-(2**63),), (2**32,)], "id bigint"))
    new = ids.select("id", scrambled(F.col("id"), "made-up secret").alias("a"), scrambled(F.col("id"), "another").alias("b"))
    counts = new.agg(F.count_distinct("a"), F.count_distinct("b"), F.count_if(F.col("a") == F.col("b")), F.count_if(F.col("a") == F.col("id"))).first()
    assert tuple(counts) == (20_004, 20_004, 0, 0)
    assert spark.range(1).select(scrambled(F.lit(None).cast("bigint"), "made-up secret")).first()[0] is None


def test_copy_keeps_figures_and_hides_persons(spark, small_dir, tmp_path):
    tables = load_tables(spark, small_dir).all()
    first, again, other = (
        write_pseudonymised(spark, tables, str(tmp_path / name), secret).collect()
        for name, secret in (("a", "made-up secret"), ("b", "made-up secret"), ("c", "another"))
    )
    assert bag(map(tuple, first)) == bag(map(tuple, again))
    assert bag(r[1:] for r in first) == bag(r[1:] for r in other) and not {r[0] for r in first} & {r[0] for r in other}
    assert sum(r.bill_rows for r in first) > 0 and not {r[0] for r in first} & {r.id for r in tables["patients"].collect()}
    copy = str(tmp_path / "a")
    for report in (jobs.revenue_mix_by_patient_type, jobs.new_vs_returning_by_month, jobs.patient_demographics):
        assert bag(map(tuple, report(spark, copy).collect())) == bag(map(tuple, report(spark, small_dir).collect()))
    hidden = load_tables(spark, copy)
    assert not hidden.patients.where("full_name IS NOT NULL OR month(birth_date) > 1").count()
    assert not hidden.staff.where("full_name IS NOT NULL").count() and not hidden.bill_lines.where("note IS NOT NULL").count()
