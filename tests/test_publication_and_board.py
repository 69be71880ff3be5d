"""Validated publication, the star schema, the live bed board and discharge waits."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_same_rows, bag, duck
from wardline import jobs
from wardline.plans import star, views, waits
from wardline.sources import refresh
from wardline.sources.changes import refresh_changes
from wardline.sources.publication import publish_validated
from wardline.sources.tables import load_tables
from wardline.sources.upsert import CurrentLinesStore
from wardline.streaming.bed_board import LIVE_BED_BOARD_SQL, stream_bed_board


def test_only_views_that_pass_are_published(spark, odd_dir, scratch):
    tables = load_tables(spark, odd_dir).all()
    good = refresh.curated_views(tables)
    first = publish_validated(spark, tables, scratch, run_id="first").collect()
    assert len(first) == 19 and all(r.passed for r in first)
    lines = good["revenue_lines"]
    twice = lines.unionByName(lines.where("id % 50 = 0"))
    unpriced = good["patient_receivables"].withColumn("total_to_collect", F.lit(1).cast("decimal(12,2)"))
    damaged = {**good, "revenue_lines": twice, "patient_receivables": unpriced}
    second = publish_validated(spark, tables, scratch, run_id="second", views=damaged)
    failed = {(r.view_name, r.check_name) for r in second.where("NOT passed").collect()}
    assert {("revenue_lines", "rows"), ("revenue_lines", "repeats"), ("patient_receivables", "amount")} <= failed
    for name in good:
        kept = name in ("revenue_lines", "patient_receivables")
        assert refresh.snapshot(spark, f"{scratch}/views", name).version.runs == (("first",) if kept else ("first", "second"))
    assert refresh.read_view(spark, f"{scratch}/views", "revenue_lines").count() == lines.count()


def test_every_fact_reference_finds_one_dimension_row(spark, odd_dir):
    con = duck(odd_dir)
    facts = {
        "revenue_lines": views.REVENUE_LINES_SQL, "visit_facts": views.VISIT_FACTS_SQL, "admission_facts": views.ADMISSION_FACTS_SQL,
        "appointment_facts": views.APPOINTMENT_FACTS_SQL, "collection_lines": views.COLLECTION_LINES_SQL,
    }
    keys = {"patient": "SELECT id FROM patients", "staff": "SELECT id FROM staff", "bed": "SELECT id FROM beds"}
    for group in ("section", "payer", "fund"):
        keys[group] = f"SELECT DISTINCT code FROM lookups WHERE upper(trim(group_code)) = '{group.upper()}'"
    dates = [f"SELECT {'billing_date' if name == 'revenue_lines' else 'date_key'} AS d FROM ({sql})" for name, sql in facts.items()]
    keys["date"] = f"SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE FROM ({' UNION ALL '.join(dates)})"
    expected = []
    for fact, sql in facts.items():
        columns = con.sql(sql).columns
        for reference, dimension in star.REFERENCES.items():
            if reference in columns:
                expected += con.sql(
                    f"SELECT '{fact}', '{reference}', '{dimension}', (SELECT count(*) + 1 FROM ({keys[dimension]})), count(*), "
                    f"count(*) FILTER (WHERE {reference} IS NULL OR {reference} NOT IN ({keys[dimension]})) FROM ({sql})"
                ).fetchall()
    assert_same_rows(jobs.star_schema_build(spark, odd_dir), expected)


def test_board_ignores_the_order_of_arrival(spark, odd_dir, scratch, tmp_path):
    entries = pq.read_table(f"{odd_dir}/admission_history.parquet")
    t, log = load_tables(spark, odd_dir), tmp_path / "log"
    log.mkdir()
    expected = duck(odd_dir).sql(LIVE_BED_BOARD_SQL).fetchall()

    def arrive(name: str, rows) -> None:
        pq.write_table(rows, tmp_path / name)
        shutil.move(tmp_path / name, log / name)

    half = len(entries) // 2
    late_first = entries.sort_by([("changed_at", "descending")])
    arrive("1.parquet", late_first.slice(0, half))
    stream_bed_board(spark, str(log), t.admissions, t.beds, f"{scratch}/board")
    arrive("2.parquet", late_first.slice(half))
    arrive("3.parquet", entries.slice(0, 100))  # sent again
    board = stream_bed_board(spark, str(log), t.admissions, t.beds, f"{scratch}/board", 1)
    assert_same_rows(board, expected)
    assert_same_rows(stream_bed_board(spark, str(log), t.admissions, t.beds, f"{scratch}/board"), expected)


def test_waits_match_their_statement(spark, odd_dir):
    assert_matches_sql(jobs.discharge_step_times(spark, odd_dir), odd_dir, waits.DISCHARGE_STEP_TIMES_SQL)


@pytest.mark.parametrize("late", ["id % 97 = 0"])
def test_changed_months_alone_are_rewritten(spark, small_dir, scratch, late):
    """A delivery of late receipts and re-priced lines, on views stored without them."""
    tables, new = load_tables(spark, small_dir).all(), {}
    for name in ("bill_lines", "receipts"):
        new[name] = tables[name].where(late)
    for name in ("statements", "visits"):
        new[name] = tables[name].limit(0)
    store = CurrentLinesStore(spark, f"{scratch}/current_lines")
    store.merge(tables["bill_lines"].where(f"NOT ({late})"), "before")
    before = {**tables, "bill_lines": store.read(), "receipts": tables["receipts"].where(f"NOT ({late})")}
    refresh.store_views(spark, refresh.curated_views(before, lines_are_current=True), f"{scratch}/views", "before")
    found = refresh_changes(spark, tables, new, scratch).collect()
    for name in ("revenue_lines", "collection_lines", "patient_receivables"):
        stored = bag(map(tuple, refresh.read_view(spark, f"{scratch}/views", name).collect()))
        assert stored == bag(map(tuple, refresh.curated_views(tables)[name].collect())), name
    assert not any(r.refreshed for r in found if r.view_name == "visit_facts")
    assert all(r.refreshed for r in found if r.rows_before != r.rows_after)
