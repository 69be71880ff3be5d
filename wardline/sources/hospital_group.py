"""The reporting views of several hospitals in one place.

Hospitals number their patients, bills and staff alike, so each hospital's views are built from
its own extract alone and only the finished rows are stored together, with the hospital as a column.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.concurrency import run_all
from wardline.sources.refresh import VIEW_DATE_COLUMNS, with_month
from wardline.sources.snapshots import SnapshotTable

# What a view's rows are counted by, and the amount that is summed.
VIEW_LABELS = {
    "revenue_lines": "revenue_type", "visit_facts": "gender", "admission_facts": "admission_status",
    "appointment_facts": "appointment_status", "patient_profiles": "source_label", "collection_lines": "cashier_name",
}
VIEW_AMOUNTS = {"revenue_lines": "net_amount", "collection_lines": "amount", "patient_receivables": "total_to_collect"}


def group_view(spark: SparkSession, root: str, view_name: str) -> SnapshotTable:
    """One view of all hospitals, a partition per hospital."""
    return SnapshotTable(spark, f"{root.rstrip('/')}/{view_name}", "hospital_id")


def load_hospital(
    spark: SparkSession, hospital_id: int, views: Mapping[str, DataFrame], root: str, run_id: str | None = None
) -> None:
    """Store one hospital's views in place of its earlier ones; no other hospital's files are touched.

    After a stop, the same ``run_id`` skips the views that it has published already.
    """
    run_id = run_id or uuid.uuid4().hex

    def load(name: str) -> None:
        table = group_view(spark, root, name)
        if run_id not in table.runs():
            rows = with_month(name, views[name]).withColumn("hospital_id", F.lit(hospital_id))
            table.replace_partitions(rows, {str(hospital_id)}, run_id)

    run_all({name: (lambda n=name: load(n)) for name in views})


def group_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows and amounts per hospital, view, month and label of the stored views."""
    parts = []
    for name in VIEW_DATE_COLUMNS:
        label, amount = (F.col(of[name]) if name in of else F.lit(None) for of in (VIEW_LABELS, VIEW_AMOUNTS))
        parts.append(
            group_view(spark, root, name).read()
            .groupBy("hospital_id", F.lit(name).alias("view_name"), "month", label.cast("string").alias("label"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum(amount.cast("decimal(12,2)")).cast("decimal(22,2)").alias("amount"))
        )
    totals = parts[0]
    for part in parts[1:]:
        totals = totals.unionByName(part)
    return totals
