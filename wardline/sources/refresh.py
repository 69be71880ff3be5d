"""Materialising the curated views as month-partitioned reporting snapshots.

Dashboards import the snapshots instead of re-running the view joins. Each view
lives in its own snapshot table partitioned by ``month`` (the first day of the
month of its date column) and is published as a whole through its pointer, so
a reader never sees part of a refresh.

* ``full_refresh`` rewrites every view. Given the same ``run_id`` after a stop,
  it skips views that run already published and rewrites the others into fresh
  folders, so the finished snapshot equals an uninterrupted run.
* ``incremental_refresh`` rewrites only the months in a range for the event
  views and whole views for the clock-dependent ones (their rows change with
  the reporting date alone). A month in the range that has become empty is
  dropped from the snapshot.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from wardline.functions import rules as R
from wardline.plans import views as V
from wardline.sources.concurrency import DEFAULT_PARALLEL_WRITES, run_all
from wardline.sources.snapshots import SnapshotTable

# The curated views, in publication order, and the date column each is partitioned by.
VIEW_DATE_COLUMNS: dict[str, str] = {
    "revenue_lines": "billing_date",
    "visit_facts": "date_key",
    "admission_facts": "date_key",
    "appointment_facts": "date_key",
    "patient_profiles": "date_key",
    "collection_lines": "date_key",
    "patient_receivables": "date_key",
}

# Views whose rows change with the reporting date alone; always rewritten whole.
CLOCK_VIEWS: tuple[str, ...] = ("admission_facts", "appointment_facts", "patient_profiles")

MANIFEST_COLUMNS = StructType(
    [
        StructField("view_name", StringType()),
        StructField("month", DateType()),
        StructField("row_count", LongType()),
    ]
)


def curated_views(
    tables: Mapping[str, DataFrame] | object,
    as_of: dt.date = R.DEFAULT_AS_OF,
    lines_are_current: bool = False,
) -> dict[str, DataFrame]:
    """The seven views over a set of tables (a ``HospitalTables`` or a name -> DataFrame map)."""
    t = tables if isinstance(tables, Mapping) else tables.all()
    return {
        "revenue_lines": V.revenue_lines(
            t["bill_lines"], t["statements"], t["visits"], t["admissions"], lines_are_current
        ),
        "visit_facts": V.visit_facts(t["visits"], t["patients"]),
        "admission_facts": V.admission_facts(t["admissions"], as_of),
        "appointment_facts": V.appointment_facts(t["appointments"], as_of),
        "patient_profiles": V.patient_profiles(t["patients"], t["lookups"], as_of),
        "collection_lines": V.collection_lines(
            t["receipts"], t["lookups"], t["cashier_funds"], t["staff"], t["statements"]
        ),
        "patient_receivables": V.patient_receivables(t["bill_lines"], t["statements"], lines_are_current),
    }


def with_month(view_name: str, df: DataFrame) -> DataFrame:
    return df.withColumn("month", R.month_start(F.col(VIEW_DATE_COLUMNS[view_name])))


def snapshot(spark: SparkSession, root: str, view_name: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{root.rstrip('/')}/{view_name}", "month")


def read_view(spark: SparkSession, root: str, view_name: str) -> DataFrame:
    """The published snapshot of one view, without its partition column."""
    return snapshot(spark, root, view_name).read().drop("month")


def publish_for_sql(spark: SparkSession, root: str, view_names: Sequence[str]) -> dict[str, DataFrame]:
    """Register each published snapshot as a temporary view under its view name."""
    published = {}
    for name in view_names:
        df = snapshot(spark, root, name).read()
        df.drop("month").createOrReplaceTempView(name)
        published[name] = df
    return published


def manifest_of(published: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts per (view, month) of what is stored, counted from the published data."""
    parts = [
        df.groupBy(F.lit(name).alias("view_name"), F.col("month")).agg(F.count(F.lit(1)).alias("row_count"))
        for name, df in published.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_manifest(spark: SparkSession, root: str, view_names: Sequence[str]) -> DataFrame:
    """Row counts per (view, month) of the stored snapshots under ``root``."""
    return manifest_of({name: snapshot(spark, root, name).read() for name in view_names})


def store_views(
    spark: SparkSession,
    views: Mapping[str, DataFrame],
    root: str,
    run_id: str | None = None,
    parallel_writes: int = DEFAULT_PARALLEL_WRITES,
) -> None:
    """Write every view as a complete new snapshot, without touching the names that SQL users read."""
    run_id = run_id or uuid.uuid4().hex

    def refresh_one(name: str, df: DataFrame) -> None:
        table = snapshot(spark, root, name)
        if run_id not in table.runs():  # else published by this run before it was stopped
            table.replace(with_month(name, df), run_id)

    run_all({name: (lambda n=name, d=df: refresh_one(n, d)) for name, df in views.items()}, parallel_writes)


def full_refresh(
    spark: SparkSession,
    views: Mapping[str, DataFrame],
    root: str,
    run_id: str | None = None,
    parallel_writes: int = DEFAULT_PARALLEL_WRITES,
) -> DataFrame:
    """Write every view as a complete new snapshot and publish each one when it is done.

    Returns the stored manifest: one row per (view, month) holding rows.
    """
    store_views(spark, views, root, run_id, parallel_writes)
    return manifest_of(publish_for_sql(spark, root, list(views)))


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every month start from ``first`` to ``last`` inclusive."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def incremental_refresh(
    spark: SparkSession,
    views: Mapping[str, DataFrame],
    root: str,
    first_month: dt.date,
    last_month: dt.date,
    run_id: str | None = None,
    clock_views: Sequence[str] = CLOCK_VIEWS,
) -> DataFrame:
    """Rewrite the months ``first_month..last_month`` of event views and clock views whole.

    Returns one row per rewritten (view, month) with its new stored row count;
    a month that was removed because it became empty has count 0.
    """
    run_id = run_id or uuid.uuid4().hex
    months = month_starts(first_month, last_month)
    in_range = {m.isoformat() for m in months}
    rewritten: list[tuple[str, dt.date | None, int]] = []
    for name, df in views.items():
        table = snapshot(spark, root, name)
        before = set(table.version.folders)
        if name in clock_views:
            written = table.replace(with_month(name, df), run_id)
            touched = before
        else:
            # a range of the date itself, not of its month, so that the scans can skip other dates
            date = F.col(VIEW_DATE_COLUMNS[name])
            fresh = df.where((date >= F.lit(months[0])) & (date < F.add_months(F.lit(months[-1]), 1)))
            written = table.replace_partitions(with_month(name, fresh), in_range, run_id)
            touched = before & in_range
        rewritten += [(name, _as_date(part), written.get(part, 0)) for part in touched | set(written)]
    publish_for_sql(spark, root, list(views))
    return spark.createDataFrame(rewritten, MANIFEST_COLUMNS)


def _as_date(part: str | None) -> dt.date | None:
    return None if part is None else dt.date.fromisoformat(part)


# ---------------------------------------------------------------------------
# SQL statement of the manifest of a full refresh.

FULL_VIEW_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view_name, CAST(date_trunc('month', {col}) AS DATE) AS month, count(*) AS row_count "
    f"FROM ({sql}) GROUP BY 2"
    for name, col, sql in (
        ("revenue_lines", "billing_date", V.REVENUE_LINES_SQL),
        ("visit_facts", "date_key", V.VISIT_FACTS_SQL),
        ("admission_facts", "date_key", V.ADMISSION_FACTS_SQL),
        ("appointment_facts", "date_key", V.APPOINTMENT_FACTS_SQL),
        ("patient_profiles", "date_key", V.PATIENT_PROFILES_SQL),
        ("collection_lines", "date_key", V.COLLECTION_LINES_SQL),
        ("patient_receivables", "date_key", V.PATIENT_RECEIVABLES_SQL),
    )
)
