"""Snapshot refresh laws: full, incremental and resumed refreshes store the same rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.support import bag
from wardline.sources import refresh
from wardline.sources.snapshots import ConcurrentRefresh, SnapshotTable
from wardline.sources.tables import load_tables


def stored(spark, root, name):
    return bag(tuple(r) for r in refresh.read_view(spark, root, name).collect())


def expected(views, name):
    return bag(tuple(r) for r in views[name].collect())


def test_full_refresh_stores_each_view_and_registers_it(spark, small_dir, scratch):
    views = refresh.curated_views(load_tables(spark, small_dir))
    manifest = refresh.full_refresh(spark, views, scratch)
    for name, df in views.items():
        assert stored(spark, scratch, name) == expected(views, name)
        assert spark.table(name).count() == df.count()
    counts = {(r.view_name, r.month): r.row_count for r in manifest.collect()}
    assert sum(v for (n, _), v in counts.items() if n == "visit_facts") == views["visit_facts"].count()
    assert all(v > 0 for v in counts.values())


def test_refresh_replaces_previous_snapshot(spark, small_dir, scratch):
    t = load_tables(spark, small_dir)
    views = refresh.curated_views(t)
    half = {**t.all(), "visits": t.visits.where(F.col("id") % 2 == 0)}
    refresh.full_refresh(spark, refresh.curated_views(half), scratch)
    refresh.full_refresh(spark, views, scratch)
    assert stored(spark, scratch, "visit_facts") == expected(views, "visit_facts")


def test_incremental_refresh_equals_full_refresh(spark, small_dir, scratch):
    """Inputs changed only inside the refreshed months: the snapshot then equals a full refresh."""
    t = load_tables(spark, small_dir)
    current = refresh.curated_views(t)
    inside = (F.col("visit_date") >= F.lit(dt.datetime(2024, 11, 1))) & (F.col("visit_date") < F.lit(dt.datetime(2024, 12, 1)))
    old_tables = {**t.all(), "visits": t.visits.where(~inside | F.col("visit_date").isNull())}
    refresh.full_refresh(spark, refresh.curated_views(old_tables), scratch)
    rewritten = refresh.incremental_refresh(spark, current, scratch, dt.date(2024, 10, 1), dt.date(2024, 12, 1))
    for name in current:
        assert stored(spark, scratch, name) == expected(current, name), name
    months = {r.month for r in rewritten.where(F.col("view_name") == "visit_facts").collect()}
    assert months <= {dt.date(2024, 10, 1), dt.date(2024, 11, 1), dt.date(2024, 12, 1)}


def test_incremental_refresh_drops_emptied_month(spark, small_dir, scratch):
    t = load_tables(spark, small_dir)
    refresh.full_refresh(spark, refresh.curated_views(t), scratch)
    november = (F.col("visit_date") >= F.lit(dt.datetime(2024, 11, 1))) & (F.col("visit_date") < F.lit(dt.datetime(2024, 12, 1)))
    emptied = {**t.all(), "visits": t.visits.where(~november | F.col("visit_date").isNull())}
    views = {"visit_facts": refresh.curated_views(emptied)["visit_facts"]}
    rewritten = refresh.incremental_refresh(spark, views, scratch, dt.date(2024, 11, 1), dt.date(2024, 11, 1))
    assert [(r.view_name, r.month, r.row_count) for r in rewritten.collect()] == [
        ("visit_facts", dt.date(2024, 11, 1), 0)
    ]
    months = set(refresh.snapshot(spark, scratch, "visit_facts").version.folders)
    assert "2024-11-01" not in months


def test_resumed_refresh_equals_uninterrupted(spark, small_dir, scratch):
    views = refresh.curated_views(load_tables(spark, small_dir))
    names = list(views)
    run_id = "nightly-1"
    refresh.full_refresh(spark, {n: views[n] for n in names[:2]}, scratch, run_id)
    # a write that stopped before publishing leaves files no manifest points to
    refresh.snapshot(spark, scratch, names[2]).write_partitions(refresh.with_month(names[2], views[names[2]]).limit(5), run_id)
    before = refresh.snapshot(spark, scratch, names[0]).version
    manifest = refresh.full_refresh(spark, views, scratch, run_id)
    assert refresh.snapshot(spark, scratch, names[0]).version == before  # not rewritten
    for name in names:
        assert stored(spark, scratch, name) == expected(views, name), name
    total = {r.view_name: 0 for r in manifest.collect()}
    for r in manifest.collect():
        total[r.view_name] += r.row_count
    assert total == {n: views[n].count() for n in names}


def test_leftovers_of_a_stopped_publication_block_nobody(spark, scratch):
    os.makedirs(f"{scratch}/t/_current")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, part string")
    for leftover in ("draft-1", "draft-2"):
        with open(f"{scratch}/t/_current/{leftover}", "w") as half_written:
            half_written.write("{")
    SnapshotTable(spark, f"{scratch}/t", "part").replace(rows, "first")
    table = SnapshotTable(spark, f"{scratch}/t", "part")
    table.replace_partitions(rows.filter("part = 'a'").withColumn("id", F.lit(7).cast("bigint")), {"a"}, "second")
    assert stored_rows(spark, scratch) == [(2, "b"), (7, "a")]
    assert sorted(map(tuple, table.before("second").read().collect())) == [(1, "a"), (2, "b")]
    assert not table.before("first").exists()


def stored_rows(spark, scratch) -> list[tuple]:
    return sorted(map(tuple, SnapshotTable(spark, f"{scratch}/t", "part").read().collect()))


def delayed(table: SnapshotTable, meanwhile) -> None:
    """Let another writer finish between this one's last look at the table and its publication."""
    claim, waiting = table._claim, [meanwhile]

    def late(version):
        if waiting:
            waiting.pop()()
        return claim(version)

    table._claim = late


@pytest.mark.parametrize("parts", [("a", "b"), ("a", "a")])
def test_a_delayed_writer_loses_nothing_silently(spark, scratch, parts):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, part string")
    SnapshotTable(spark, f"{scratch}/t", "part").replace(rows, "first")
    slow, fast = (SnapshotTable(spark, f"{scratch}/t", "part") for _ in range(2))

    def own(part: str, added: int):
        return rows.filter(F.col("part") == part).withColumn("id", F.col("id") + added)

    delayed(slow, lambda: fast.replace_partitions(own(parts[1], 10), {parts[1]}, "fast"))
    if parts[0] == parts[1]:
        with pytest.raises(ConcurrentRefresh):
            slow.replace_partitions(own(parts[0], 20), {parts[0]}, "slow")
        assert stored_rows(spark, scratch) == [(2, "b"), (11, "a")]
    else:
        slow.replace_partitions(own(parts[0], 20), {parts[0]}, "slow")
        assert stored_rows(spark, scratch) == [(12, "b"), (21, "a")]
