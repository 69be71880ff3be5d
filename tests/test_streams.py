"""Streams process files in any order, drop re-sent rows and survive a restart."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import bag
from wardline import jobs
from wardline.plans import views
from wardline.sources.tables import load_tables
from wardline.streaming.collections_stream import stream_collection_lines
from wardline.streaming.visit_stream import stream_daily_visit_counts


def drop_files(df, folder, name, parts):
    """Write ``df`` split into ``parts`` files, newest rows first (late data arrives last)."""
    ordered = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(F.col("created_date").desc())))
    for b in range(1, parts + 1):
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(folder, f"{name}-{b}"))


def test_receipt_stream_restart_equals_collections_view(spark, small_dir, scratch):
    t = load_tables(spark, small_dir)
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    batches = os.path.join(scratch, "staged")
    drop_files(t.receipts, batches, "receipts", 4)
    # the first two files arrive, then the stream stops
    for b in (1, 2):
        os.rename(os.path.join(batches, f"receipts-{b}"), os.path.join(source, f"receipts-{b}"))
    args = (t.lookups, t.cashier_funds, t.staff, t.statements, os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt"))
    first = stream_collection_lines(spark, source + "/*", *args, max_files_per_trigger=1)
    assert first.count() > 0
    # the rest arrive, plus a re-sent copy of the first file; the stream restarts from its checkpoint
    for b in (3, 4):
        os.rename(os.path.join(batches, f"receipts-{b}"), os.path.join(source, f"receipts-{b}"))
    t.receipts.write.parquet(os.path.join(source, "receipts-resent"))
    final = stream_collection_lines(spark, source + "/*", *args, max_files_per_trigger=1)
    want = views.collection_lines(t.receipts, t.lookups, t.cashier_funds, t.staff, t.statements)
    assert bag(tuple(r) for r in final.collect()) == bag(tuple(r) for r in want.collect())


def test_visit_stream_restart_counts_each_visit_once(spark, small_dir, scratch):
    t = load_tables(spark, small_dir)
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    visits = t.visits.withColumn("created_date", F.col("visit_date"))
    staged = os.path.join(scratch, "staged")
    drop_files(visits, staged, "visits", 3)
    os.rename(os.path.join(staged, "visits-1"), os.path.join(source, "visits-1"))
    store, ckpt = os.path.join(scratch, "counters"), os.path.join(scratch, "ckpt")
    stream_daily_visit_counts(spark, source + "/*", store, ckpt, max_files_per_trigger=1)
    for b in (2, 3):
        os.rename(os.path.join(staged, f"visits-{b}"), os.path.join(source, f"visits-{b}"))
    final = stream_daily_visit_counts(spark, source + "/*", store, ckpt, max_files_per_trigger=1)
    want = (
        views.visit_rows(t.visits)
        .groupBy("date_key", "section_id")
        .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("patient_id").alias("distinct_patients"))
    )
    assert bag(tuple(r) for r in final.collect()) == bag(tuple(r) for r in want.collect())


def test_visits_stored_as_a_folder_are_streamed(spark, small_dir, scratch):
    spark.read.parquet(f"{small_dir}/visits.parquet").repartition(3).write.parquet(f"{scratch}/visits.parquet")
    streamed, direct = (jobs.visit_stream_daily_volume(spark, folder) for folder in (scratch, small_dir))
    assert bag(map(tuple, streamed.collect())) == bag(map(tuple, direct.collect()))
