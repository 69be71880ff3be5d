"""Past states and allocated collections against SQL over the raw tables, and their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, bag, duck
from wardline import jobs
from wardline.plans import allocations, past, views
from wardline.sources.tables import load_tables

STATEMENTS = {
    "views_as_of_past_date": past.VIEWS_AS_OF_PAST_DATE_SQL,
    "allocated_collections": allocations.ALLOCATED_COLLECTIONS_SQL,
    "collections_by_department_doctor": allocations.COLLECTIONS_BY_DEPARTMENT_DOCTOR_SQL,
    "receivables_aging_by_department": allocations.RECEIVABLES_AGING_BY_DEPARTMENT_SQL,
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_report_matches_its_statement(spark, odd_dir, name):
    assert_matches_sql(getattr(jobs, name)(spark, odd_dir), odd_dir, STATEMENTS[name])


def test_restatement_equals_a_rebuild_of_every_month(spark, odd_dir):
    con, months = duck(odd_dir), {}
    for k in range(12 * 3 + 6):
        month, close = (dt.date(2022 + n // 12, n % 12 + 1, 1) for n in (k, k + 1))
        then, now = (
            dict(con.sql(f"{tables} SELECT id, net_amount FROM ({views.REVENUE_LINES_SQL}) "
                         f"WHERE date_trunc('month', billing_date) = DATE '{month}'").fetchall())
            for tables in (f"WITH {past.PAST_TABLES_SQL}".replace(":moment", str(close)), "")
        )
        if then or now:
            months[month] = (
                sum(then.values()), sum(now[i] for i in now.keys() - then.keys()), sum(then[i] for i in then.keys() - now.keys()),
                sum(now[i] - then[i] for i in now.keys() & then.keys()), sum(now.values()),
            )
    found = jobs.revenue_restatement_by_month(spark, odd_dir).collect()
    assert {r.month: tuple(map(float, r[1:])) for r in found} == {m: tuple(map(float, v)) for m, v in months.items()}
    assert sum(r.removed_net + r.added_net for r in found) > 0


def test_rows_recorded_later_never_change_the_past(spark, small_dir):
    t, day = load_tables(spark, small_dir), dt.date(2024, 7, 1)
    moment = F.lit(dt.datetime(2024, 7, 1)).cast("timestamp_ntz")

    def totals(cut):
        then = past.past_views(t.statements, cut(t.statement_history, "changed_at"), t.admissions,
                               cut(t.admission_history, "changed_at"), cut(t.bill_lines, "updated_at"), t.visits, day)
        return {name: bag(map(tuple, df.collect())) for name, df in then.items()}

    assert totals(lambda rows, _: rows) == totals(lambda rows, time: rows.where(F.col(time) < moment))


def test_allocated_money_adds_up(spark, odd_dir):
    split = jobs.allocated_collections(spark, odd_dir).groupBy("date_key").agg(F.sum("amount").alias("net"))
    daily = jobs.daily_cash_position(spark, odd_dir)
    net = next(c for c in daily.columns if c.startswith("net"))
    assert bag(map(tuple, split.collect())) == bag(map(tuple, daily.select("date_key", net).collect()))
