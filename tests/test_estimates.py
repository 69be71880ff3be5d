"""Sketch-based measures stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from wardline import jobs
from wardline.plans import activity, views
from wardline.sources.tables import load_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_patients_within_bounds(spark, data_root, folder):
    medium_dir = f"{data_root}/{folder}"
    visits = views.visit_rows(load_tables(spark, medium_dir).visits)
    exact = {
        r.month: (r.visits, r.n)
        for r in visits.where(F.col("date_key").isNotNull())
        .groupBy(F.trunc("date_key", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("patient_id").alias("n"))
        .collect()
    }
    got = {r.month: (r.visits, r.approx_patients) for r in jobs.approx_distinct_patients_by_month(spark, medium_dir).collect()}
    assert set(got) == set(exact)
    for month, (visits_, est) in got.items():
        n_visits, n = exact[month]
        assert visits_ == n_visits
        if n < 100:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n


def test_approx_distinct_is_exact_on_small_groups(spark):
    df = spark.createDataFrame([(i % 37, "2024-01-05") for i in range(500)], "patient_id long, d string")
    rows = activity.approx_distinct_patients_by_month(df.select("patient_id", F.to_date("d").alias("date_key"))).collect()
    assert [(r.visits, r.approx_patients) for r in rows] == [(500, 37)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_los_percentiles_within_rank_bound(spark, data_root, folder):
    medium_dir = f"{data_root}/{folder}"
    t = load_tables(spark, medium_dir)
    stays = activity.los_stays(views.admission_facts(t.admissions), t.beds)
    by_class: dict = {}
    for r in stays.select("class_id", "length_of_stay").collect():
        by_class.setdefault(r.class_id, []).append(r.length_of_stay)
    got = jobs.approx_los_percentiles_by_class(spark, medium_dir).collect()
    assert {r.class_id for r in got} == set(by_class)
    for r in got:
        values = sorted(by_class[r.class_id])
        n = len(values)
        assert r.stays == n
        slack = max(1, math.ceil(0.01 * n))
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} not a stay length of class {r.class_id}"
            assert min(abs(k - target) for k in ranks) <= slack


def test_exact_percentiles_nearest_rank(spark):
    df = spark.createDataFrame(
        [(i, 1, 1, 1) for i in range(1, 11)], "id long, bed_id long, status int, length_of_stay int"
    )
    facts = df.withColumn("length_of_stay", F.col("id").cast("int"))
    beds = spark.createDataFrame([(1, 3)], "id long, class_id long")
    r = activity.los_percentiles_by_class(facts, beds).first()
    assert (r.stays, r.p50, r.p90, r.max_los) == (10, 5, 9, 10)
