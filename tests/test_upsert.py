"""The current-lines merge is order-independent, idempotent and restartable."""

from __future__ import annotations

from tests.support import bag
from wardline.operators.current import current_bill_lines
from wardline.sources.tables import load_tables
from wardline.sources.upsert import CurrentLinesStore, feed_batches_by_year


def rows(df):
    return bag(tuple(r) for r in df.collect())


def test_merge_any_order_equals_latest_versions(spark, odd_dir, scratch):
    feed = load_tables(spark, odd_dir).bill_lines
    want = rows(current_bill_lines(feed))
    batches = feed_batches_by_year(feed)
    forward = CurrentLinesStore(spark, f"{scratch}/fwd", bucket_width=5_000)
    for batch_id, batch in batches:
        assert forward.merge(batch, batch_id)
    backward = CurrentLinesStore(spark, f"{scratch}/bwd", bucket_width=5_000)
    for batch_id, batch in reversed(batches):
        backward.merge(batch, batch_id)
    assert rows(forward.read()) == want
    assert rows(backward.read()) == want


def test_rerun_and_repeat_are_harmless(spark, small_dir, scratch):
    feed = load_tables(spark, small_dir).bill_lines
    store = CurrentLinesStore(spark, scratch, bucket_width=2_000)
    batches = feed_batches_by_year(feed)
    for batch_id, batch in batches:
        store.merge(batch, batch_id)
    first = rows(store.read())
    assert not store.merge(batches[0][1], batches[0][0])  # same batch id: skipped
    store.merge(feed, "replayed-feed")  # the same rows under a new id change nothing
    assert rows(store.read()) == first == rows(current_bill_lines(feed))


def test_a_small_batch_leaves_other_stored_lines_in_place(spark, small_dir, scratch, monkeypatch):
    feed = load_tables(spark, small_dir).bill_lines
    store = CurrentLinesStore(spark, scratch, bucket_width=2_000)
    late = feed.where("id % 50 = 0")
    store.merge(feed.where("id % 50 != 0 or year(updated_at) < 2024"), "earlier")
    written, replace = [], store.table.replace_partitions
    monkeypatch.setattr(store.table, "replace_partitions", lambda df, *a, **k: written.append(df) or replace(df, *a, **k))
    store.merge(late, "late")
    assert "Join LeftAnti" in written[0]._jdf.queryExecution().optimizedPlan().toString()
    assert rows(store.read()) == rows(current_bill_lines(feed))
