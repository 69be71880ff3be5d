"""Revenue, visits and collections per member of staff, kept for every reporting date."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import rules as R
from wardline.plans import views as V
from wardline.sources.snapshots import SnapshotTable

PUBLISHED_NAME = "staff_measures"


def staff_measures(t: Mapping[str, DataFrame], reporting_date: dt.date) -> DataFrame:
    """Rows and amounts per doctor or cashier assignment, from everything dated before the reporting date."""

    def measure(name: str, rows: DataFrame, member: str, date: str, amount: Column) -> DataFrame:
        return (
            rows.where(F.col(date) < F.lit(reporting_date))
            .groupBy(F.lit(reporting_date).alias("reporting_date"), F.lit(name).alias("measure"), F.col(member).alias("member_id"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum(amount).cast("decimal(24,2)").alias("amount"))
        )

    receipts = V.collected_receipts(t["receipts"]).withColumn("date_key", F.col("created_date").cast("date"))
    collected = F.when(F.col("payment_code") == R.REFUND, -F.col("amount")).otherwise(F.col("amount"))
    return (
        measure("revenue_by_doctor", V.issued_lines(t["bill_lines"], t["statements"]), "staff_id", "billing_date", F.col("net_amount"))
        .unionByName(measure("visits_by_doctor", V.visit_rows(t["visits"]), "doctor_id", "date_key", F.lit(None).cast("decimal(12,2)")))
        .unionByName(measure("collections_by_cashier", receipts, "cashier_id", "date_key", collected))
    )


def staff_history(spark: SparkSession, root: str) -> SnapshotTable:
    """The stored measures under ``root``, a partition per reporting date."""
    return SnapshotTable(spark, f"{root.rstrip('/')}/staff_measures", "reporting_date")


def record_staff_measures(
    spark: SparkSession, tables: Mapping[str, DataFrame], reporting_date: dt.date, root: str, run_id: str | None = None
) -> DataFrame:
    """Store one reporting date's measures beside those of all others; returns the whole history.

    A date that is recorded again replaces its own rows alone. SQL users read the latest
    reporting date as ``staff_measures``, also after an earlier one was recorded anew.
    """
    history = staff_history(spark, root)
    history.replace_partitions(
        staff_measures(tables, reporting_date), {reporting_date.isoformat()}, run_id or uuid.uuid4().hex
    )
    latest = max(history.version.folders, default=None)
    history.read({latest}).createOrReplaceTempView(PUBLISHED_NAME)
    return history.read()


STAFF_MEASURES_HISTORY_SQL = f"""
WITH fact AS (
  SELECT 'revenue_by_doctor' AS measure, staff_id AS member_id, billing_date AS day, net_amount AS amount FROM ({V.REVENUE_LINES_SQL})
  UNION ALL
  SELECT 'visits_by_doctor', doctor_id, date_key, NULL FROM ({V.VISIT_FACTS_SQL})
  UNION ALL
  SELECT 'collections_by_cashier', cashier_id, CAST(created_date AS DATE), CASE payment_code WHEN 2 THEN -amount ELSE amount END
  FROM (SELECT DISTINCT * FROM receipts WHERE status = 1 AND payment_code IN (1, 2, 4)))
SELECT reporting_date, measure, member_id, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(24,2)) AS amount
FROM fact JOIN (VALUES (DATE '2024-12-31'), (DATE '2025-01-01')) AS run(reporting_date) ON day < reporting_date
GROUP BY ALL
"""
