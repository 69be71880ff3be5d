"""Bringing the stored views up to date with one delivery of rows.

The delivery itself says which months it touches: those in which a delivered row, or a row that
reads one, was or now is part of a view. Only these months are rebuilt, so a bill of last year
that got a late line costs one month of last year and nothing else. Views that depend on the
reporting date are rewritten whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import rules as R
from wardline.plans import views as V
from wardline.sources.concurrency import run_all
from wardline.sources.refresh import CLOCK_VIEWS, VIEW_DATE_COLUMNS, curated_views, publish_for_sql, snapshot, with_month
from wardline.sources.upsert import CurrentLinesStore

DELIVERED_TABLES = ("bill_lines", "statements", "receipts", "visits")

CHANGES_SCHEMA = "view_name string, month date, rows_before bigint, rows_after bigint, refreshed boolean"


def _ids(rows: DataFrame, column: str) -> DataFrame:
    return rows.select(F.col("id").alias(column)).distinct()


def _months(rows: DataFrame, date: str, touched: Mapping[str, DataFrame]) -> DataFrame:
    """Months of the rows that have one of the ``touched`` ids in the column of that name."""
    found = [rows.join(ids, column, "left_semi").select(R.month_start(F.col(date)).alias("month")) for column, ids in touched.items()]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out.distinct()


def touched_months(
    tables: Mapping[str, DataFrame], delivery: Mapping[str, DataFrame], lines_before: DataFrame, lines: DataFrame
) -> dict[str, DataFrame]:
    """Per event view, the months that hold a row which the delivery adds, removes or may change.

    ``tables`` are the tables with the delivery. Current lines are given as they were before and
    are now, since a new version can take a line out of a month or to another bill.
    """
    new = {name: _ids(delivery[name], "id") for name in DELIVERED_TABLES}
    of_bill = new["statements"].withColumnRenamed("id", "statement_id")
    outpatient = (F.col("patient_type_id") == R.OUTPATIENT) & F.col("encounter_id").isNotNull()
    found = {"revenue_lines": None, "patient_receivables": None}
    for state in (lines_before, lines):
        issued = V.issued_lines(state, tables["statements"], lines_are_current=True).withColumn(
            "visit_id", F.when(outpatient, F.col("encounter_id"))
        )
        owed = V.receivable_lines(state, tables["statements"], lines_are_current=True)
        by_line = {"id": new["bill_lines"], "statement_id": of_bill}
        parts = {
            "revenue_lines": _months(issued, "billing_date", {**by_line, "visit_id": new["visits"].withColumnRenamed("id", "visit_id")}),
            "patient_receivables": _months(owed, "date_key", by_line),
        }
        found = {name: part if found[name] is None else found[name].union(part) for name, part in parts.items()}
    receipts = V.collected_receipts(tables["receipts"])
    return found | {
        "collection_lines": _months(receipts, "created_date", {"id": new["receipts"], "statement_id": of_bill}),
        "visit_facts": _months(tables["visits"], "visit_date", {"id": new["visits"]}),
    }


def _in_months(date: Column, months: set[str | None]) -> Column:
    month = R.month_start(date)
    named = month.isin(*[dt.date.fromisoformat(m) for m in months if m is not None])
    return named | month.isNull() if None in months else named


def refresh_changes(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    delivery: Mapping[str, DataFrame],
    root: str,
    as_of: dt.date = R.DEFAULT_AS_OF,
    run_id: str = "delivery",
) -> DataFrame:
    """Merge the delivered bill lines and refresh the months that the delivery touches.

    ``root`` holds ``current_lines`` and ``views`` of the earlier state; ``tables`` are all tables
    with the delivery, whose other tables than bill lines are read from there. ``run_id`` names the
    delivery: after a stop, the same call goes on where it ended, and repeats nothing. The same rows
    under another name change nothing either.

    Returns ``view_name``, ``month``, ``rows_before``, ``rows_after`` and ``refreshed`` for every
    month that held rows before or after. Months without rows any more are removed.
    """
    store = CurrentLinesStore(spark, f"{root}/current_lines")
    store.merge(delivery["bill_lines"], run_id)
    lines = store.read()
    touched = touched_months(tables, delivery, store.before(run_id), lines)
    views = curated_views({**tables, "bill_lines": lines}, as_of, lines_are_current=True)

    def refresh_one(name: str) -> None:
        table, rows = snapshot(spark, f"{root}/views", name), views[name]
        if run_id in table.runs():
            return
        if name in CLOCK_VIEWS:
            table.replace(with_month(name, rows), run_id)
            return
        months = {None if row.month is None else row.month.isoformat() for row in touched[name].distinct().collect()}
        if months:
            rows = rows.where(_in_months(F.col(VIEW_DATE_COLUMNS[name]), months))
            table.replace_partitions(with_month(name, rows), months, run_id)

    run_all({name: (lambda n=name: refresh_one(n)) for name in views})
    publish_for_sql(spark, f"{root}/views", list(views))
    return changes_of(spark, f"{root}/views", run_id)


def changes_of(spark: SparkSession, views_root: str, run_id: str) -> DataFrame:
    """What one run changed in the stored views, month by month."""
    out = spark.createDataFrame([], CHANGES_SCHEMA)
    for name in VIEW_DATE_COLUMNS:
        after = snapshot(spark, views_root, name)
        before = after.before(run_id)
        old, new = before.version.folders, after.version.folders
        moved = [None if m is None else dt.date.fromisoformat(m) for m in {*old, *new} if old.get(m) != new.get(m)]
        earlier = before.read() if before.version.schema else after.read().limit(0)
        counts = earlier.select("month", F.lit(1).alias("old"), F.lit(0).alias("new")).union(
            after.read().select("month", F.lit(0), F.lit(1))
        ).groupBy("month").agg(F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"))
        refreshed = F.when(F.col("month").isNull(), None in moved).otherwise(F.col("month").isin(*[m for m in moved if m]))
        out = out.unionAll(counts.select(F.lit(name).alias("view_name"), "month", "rows_before", "rows_after", refreshed))
    return out
