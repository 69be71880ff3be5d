"""Loading the daily hospital extract into typed tables.

Each table is read with its declared schema, exact re-sent rows are dropped
(versions of a bill line that differ in any column are kept), and the rows are
written typed as that day's partition of the table (``load_date``). Earlier
loads stay as their own partitions. The constraint findings over the written
rows are stored as a table of their own.

Loads are published as snapshot tables, so a load stopped part-way
and restarted with the same ``run_id`` keeps the tables it already published
and writes the rest; a second load of the same date under another run id is
refused instead of overwriting the first.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.rules import DEFAULT_AS_OF
from wardline.plans.checks import constraint_findings
from wardline.sources.concurrency import run_all
from wardline.sources.schemas import REQUIRED_COLUMNS, TABLE_NAMES
from wardline.sources.snapshots import SnapshotTable
from wardline.sources.tables import conform, read_table


def loaded_table(spark: SparkSession, target_root: str, name: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{target_root.rstrip('/')}/{name}", "load_date")


def findings_table(spark: SparkSession, target_root: str, name: str) -> SnapshotTable:
    """Constraint findings of one table's loads, partitioned by load date."""
    return SnapshotTable(spark, f"{target_root.rstrip('/')}/_constraint_findings/{name}", "load_date")


def ingested_tables(
    spark: SparkSession, target_root: str, load_date: dt.date = DEFAULT_AS_OF, tables: Sequence[str] = TABLE_NAMES
) -> dict[str, DataFrame]:
    """The typed tables of one load, with the source tables' columns and types."""
    part = {load_date.isoformat()}
    return {name: loaded_table(spark, target_root, name).read(parts=part).drop("load_date") for name in tables}


def ingest_extract(
    spark: SparkSession,
    source_dir: str,
    target_root: str,
    load_date: dt.date = DEFAULT_AS_OF,
    run_id: str | None = None,
    tables: Sequence[str] = TABLE_NAMES,
) -> DataFrame:
    """Ingest ``tables`` of the extract in ``source_dir`` as the ``load_date`` load.

    Returns one row per table with rows read, repeats dropped, rows written and
    the number of constraint violations found in the written rows.
    """
    run_id = run_id or uuid.uuid4().hex
    part = load_date.isoformat()

    def load(name: str) -> None:
        table = loaded_table(spark, target_root, name)
        if run_id not in table.runs():
            if part in table.version.folders:
                raise FileExistsError(f"{name} already holds the {part} load; refusing to overwrite it")
            rows = conform(read_table(spark, source_dir, name).dropDuplicates(), name)
            table.replace_partitions(rows.withColumn("load_date", F.lit(load_date)), {part}, run_id, arranged=True)
        if name in REQUIRED_COLUMNS:
            found = findings_table(spark, target_root, name)
            if run_id not in found.runs():
                stored = table.read(parts={part}).drop("load_date")
                checks = constraint_findings(stored, name, "id", REQUIRED_COLUMNS[name])
                found.replace_partitions(checks.withColumn("load_date", F.lit(load_date)), {part}, run_id)

    run_all({name: (lambda n=name: load(n)) for name in tables})
    written = ingested_tables(spark, target_root, load_date, tables)
    checked = [n for n in tables if n in REQUIRED_COLUMNS]
    per_table = None
    for name in checked:
        one = findings_table(spark, target_root, name).read(parts={part}).groupBy(
            F.col("table_name").alias("_t")
        ).agg(F.sum("violations").cast("bigint").alias("findings"))
        per_table = one if per_table is None else per_table.unionByName(one)
    if per_table is None:
        per_table = spark.createDataFrame([], "_t string, findings bigint")
    counts = None
    for name in tables:
        # two scalar subqueries over one driving row: no join between the counts
        one = spark.range(1).select(
            F.lit(name).alias("table_name"),
            read_table(spark, source_dir, name).agg(F.count(F.lit(1))).scalar().alias("rows_read"),
            written[name].agg(F.count(F.lit(1))).scalar().alias("rows_written"),
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts.join(per_table, F.col("table_name") == F.col("_t"), "left").select(
        "table_name",
        "rows_read",
        (F.col("rows_read") - F.col("rows_written")).alias("repeats_dropped"),
        "rows_written",
        F.coalesce(F.col("findings"), F.lit(0).cast("bigint")).alias("findings"),
    )


def _ingest_sql() -> str:
    parts = []
    for name in TABLE_NAMES:
        required = REQUIRED_COLUMNS.get(name)
        if required:
            nulls = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in required)
            findings = f"(SELECT count(*) - count(DISTINCT id) + {nulls} FROM d)"
        else:
            findings = "0"
        parts.append(
            f"(WITH d AS (SELECT DISTINCT * FROM {name}) "
            f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, "
            f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM d) AS repeats_dropped, "
            f"(SELECT count(*) FROM d) AS rows_written, CAST({findings} AS BIGINT) AS findings)"
        )
    return "\nUNION ALL\n".join(parts)


# SQL statement of the ingest summary.
INGEST_HOSPITAL_EXTRACT_SQL = _ingest_sql()
