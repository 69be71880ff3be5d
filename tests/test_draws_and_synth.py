"""Keyed draws match a brute-force digest and synthetic tables do not depend on partitioning."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.support import bag
from wardline.functions.draws import keyed_draw, weighted_choice
from wardline.plans import views
from wardline.sources.tables import load_tables
from wardline.synth import generators as G


def brute_draw(key: int, salt: str, n: int, seed: int) -> int:
    digest = hashlib.md5(f"{seed}:{salt}:{key}".encode()).hexdigest()
    return int(digest[:8], 16) % n


def test_keyed_draw_matches_digest(spark):
    keys = [0, 1, 7, -3, 2**40 + 5, 123456789012, -(2**62)]
    df = spark.createDataFrame([(k,) for k in keys], "id long")
    got = {r.id: r.d for r in df.select("id", keyed_draw(F.col("id"), "payer", 100, 42).alias("d")).collect()}
    assert got == {k: brute_draw(k, "payer", 100, 42) for k in keys}


def test_keyed_draw_ignores_partitioning(spark):
    base = spark.range(0, 5000)
    a = base.repartition(1).select("id", keyed_draw(F.col("id"), "s", 7, 1).alias("d"))
    b = base.repartition(13, "id").select("id", keyed_draw(F.col("id"), "s", 7, 1).alias("d"))
    assert bag(tuple(r) for r in a.collect()) == bag(tuple(r) for r in b.collect())


def test_weighted_choice_bands(spark):
    df = spark.createDataFrame([(0.0,), (0.59,), (0.6,), (0.99,)], "u double")
    got = [r.v for r in df.select(weighted_choice(F.col("u"), [("a", 0.6), ("b", 0.4)], 1.0).alias("v")).collect()]
    assert got == ["a", "a", "b", "b"]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_tables(spark, f"{data_root}/sf0.001")


def _same_on_any_partitioning(make):
    one, many = make(1), make(11)
    assert bag(tuple(r) for r in one.collect()) == bag(tuple(r) for r in many.collect())
    return one


def test_synth_visits(spark, tables):
    out = _same_on_any_partitioning(lambda n: G.synth_visits(tables.patients.repartition(n), tables.staff))
    assert out.select("id").distinct().count() == out.count() > 0
    doctors = tables.staff.select(F.col("id").alias("doctor_id"), F.col("section_id").alias("doc_section"))
    joined = out.join(doctors, "doctor_id", "left")
    assert joined.where(F.col("doc_section").isNull() & F.col("section_id").isNotNull()).count() == 0
    assert joined.where(~F.col("section_id").eqNullSafe(F.col("doc_section"))).count() == 0
    top8 = out.groupBy("doctor_id").count().orderBy(F.col("count").desc()).limit(8).agg(F.sum("count")).first()[0]
    assert top8 / out.count() > 0.5  # skewed doctor mix


def test_synth_admissions_dates_agree_with_status(spark, tables):
    out = _same_on_any_partitioning(lambda n: G.synth_admissions(tables.patients.repartition(n), tables.beds, tables.staff))
    assert out.where((F.col("status") == 5) & ~(F.col("discharge_date") > F.col("admission_date"))).count() == 0
    assert out.where((F.col("status") == 6) & ~(F.col("discharge_date") == F.col("admission_date"))).count() == 0
    assert out.where(F.col("status").between(1, 4) & F.col("discharge_date").isNotNull()).count() == 0
    beds = tables.beds.select(F.col("id").alias("bed_id"), F.col("section_id").alias("bed_section"))
    assert out.join(beds, "bed_id").where(~F.col("section_id").eqNullSafe(F.col("bed_section"))).count() == 0


def test_synth_bill_lines_and_receipts_feed_the_views(spark, tables):
    lines = _same_on_any_partitioning(
        lambda n: G.synth_bill_lines(tables.statements.repartition(n), tables.visits, tables.admissions)
    )
    assert lines.select("id").distinct().count() == lines.count() > 0
    assert lines.where(F.col("net_amount") < 0).count() == 0
    receipts = G.synth_receipts(tables.statements, lines, tables.cashier_funds)
    assert receipts.select("id").distinct().count() == receipts.count() > 0
    cf = tables.cashier_funds.select(F.col("id").alias("cashier_id"), F.col("fund_id").alias("cf_fund"))
    assert receipts.join(cf, "cashier_id").where(F.col("fund_id") != F.col("cf_fund")).count() == 0
    revenue = views.revenue_lines(lines, tables.statements, tables.visits, tables.admissions)
    assert revenue.count() > 0
    assert {r.revenue_type for r in revenue.select("revenue_type").distinct().collect()} <= {"Cash", "Credit", "Copayment"}


def test_synth_appointments(spark, tables):
    out = _same_on_any_partitioning(lambda n: G.synth_appointments(tables.patients.repartition(n), tables.staff))
    as_of = G.SynthConfig().as_of
    future = out.where(F.col("date") >= F.lit(as_of))
    assert future.where(~F.col("status").isin(1, 2)).count() == 0
    assert out.where(F.col("date") < F.lit(as_of)).where(~F.col("status").isin(3, 4, 5, 6)).count() == 0
    pats = tables.patients.select(F.col("id").alias("patient_id"), F.col("gender_id").alias("pg"))
    assert out.join(pats, "patient_id").where(~F.col("gender_id").eqNullSafe(F.col("pg"))).count() == 0
