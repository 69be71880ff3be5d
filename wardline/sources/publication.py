"""Publishing the views only after their stored rows agree with the source tables.

Each view is written to folders that nobody reads yet and checked there. A view that fails a
check isn't published: readers keep its last good snapshot, and the findings say what is wrong.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import rules as R
from wardline.operators.current import current_bill_lines
from wardline.plans import checks, collections
from wardline.plans import views as V
from wardline.sources.concurrency import run_all
from wardline.sources.refresh import curated_views, snapshot, with_month


def _figures(rows: DataFrame, view_name: str, side: str, **figures: Column) -> DataFrame:
    """One row per figure of a view and one for its number of rows, all from one pass over ``rows``."""
    kind = "decimal(38,2)"
    named = [F.struct(F.lit(name).alias("check_name"), F.coalesce(value, F.lit(0)).cast(kind).alias(side)) for name, value in figures.items()]
    named.append(F.struct(F.lit("rows").alias("check_name"), F.count(F.lit(1)).cast(kind).alias(side)))
    return rows.agg(F.array(*named).alias("figures")).select(F.lit(view_name).alias("view_name"), F.inline("figures"))


def source_figures(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """What the source tables say each view must hold, without running the views."""
    statements, admissions = tables["statements"], tables["admissions"]
    billable = current_bill_lines(tables["bill_lines"]).where(
        R.is_billable(F.col("status"), F.col("net_amount"), F.col("action_id"))
    )

    def on(which: Column) -> DataFrame:
        return billable.join(statements.where(which).select(F.col("id").alias("statement_id")), "statement_id", "left_semi")

    live = on(F.col("status") != R.STATEMENT_CANCELED).where(F.col("payer_id").isNull())
    none, no_payer = F.lit(0), F.col("payer_id").isNull()
    canceled = F.coalesce(F.col("status") == R.ADMISSION_CANCELED, F.lit(False))
    same_day = F.col("admission_date").cast("date") == F.col("discharge_date").cast("date")
    return [
        _figures(on(F.col("status") == R.STATEMENT_ISSUED), "revenue_lines", "source_value",
                 amount=F.sum("net_amount"), repeats=none, no_payer=F.count_if(no_payer)),
        _figures(live, "patient_receivables", "source_value", amount=F.sum("net_amount")),
        _figures(V.collected_receipts(tables["receipts"]), "collection_lines", "source_value",
                 amount=F.sum("amount"), repeats=none),
        _figures(admissions, "admission_facts", "source_value",
                 repeats=none, canceled=F.count_if(canceled), same_day=F.count_if(~canceled & same_day)),
        *[_figures(tables[source], view, "source_value", repeats=none) for source, view in
          (("visits", "visit_facts"), ("appointments", "appointment_facts"), ("patients", "patient_profiles"))],
    ]


def stored_figures(stored: Mapping[str, DataFrame]) -> list[DataFrame]:
    """The same figures from the rows that were written."""
    repeats = F.count(F.lit(1)) - F.count_distinct("id")
    canceled = F.coalesce(F.col("status") == R.ADMISSION_CANCELED, F.lit(False))
    same_day = F.col("admission_date").cast("date") == F.col("discharge_date").cast("date")
    patient_pays = F.col("payer_id").isNull() & F.col("revenue_type").isin("Cash", "Copayment")
    figures = {
        "revenue_lines": {"amount": F.sum("net_amount"), "repeats": repeats, "no_payer": F.count_if(patient_pays)},
        "patient_receivables": {"amount": F.sum("total_to_collect")},
        "collection_lines": {"amount": F.sum("amount"), "repeats": repeats},
        "admission_facts": {
            "repeats": repeats, "canceled": F.count_if(F.col("length_of_stay") == 0),
            "same_day": F.count_if(~canceled & same_day & (F.col("length_of_stay") == 1)),
        },
    }
    return [_figures(df, name, "stored_value", **figures.get(name, {"repeats": repeats})) for name, df in stored.items()]


def compare_figures(tables: Mapping[str, DataFrame], stored: Mapping[str, DataFrame]) -> DataFrame:
    """``view_name``, ``check_name``, ``source_value``, ``stored_value`` and whether they are equal."""
    both, *more = source_figures(tables) + stored_figures(stored)
    for one in more:
        both = both.unionByName(one, allowMissingColumns=True)
    sides = [F.max(side).alias(side) for side in ("source_value", "stored_value")]
    return both.groupBy("view_name", "check_name").agg(*sides).withColumn("passed", F.expr("source_value <=> stored_value"))


def publish_validated(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    as_of: dt.date = R.DEFAULT_AS_OF,
    run_id: str | None = None,
    views: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Write all views, check what was written, and publish those that pass; returns the checks.

    Below ``root``, ``findings/<run id>`` also gets the stored collections against raw receipts per
    day and cashier, and the funds whose join would repeat receipts.
    """
    run_id = run_id or uuid.uuid4().hex
    views = {name: with_month(name, df) for name, df in (views or curated_views(tables, as_of)).items()}
    targets = {name: snapshot(spark, f"{root}/views", name) for name in views}
    written = run_all({name: (lambda n=name: targets[n].write_partitions(views[n], run_id)) for name in views})
    stored = {name: targets[name].unpublished(written[name], views[name].schema) for name in views}
    collected = collections.with_cashier_id(stored["collection_lines"], tables["receipts"])
    findings = {
        "checks": compare_figures(tables, stored),
        "collections_reconciliation": checks.reconcile_collections_daily_cashier(tables["receipts"], collected),
        "cashier_fund_fanout": collections.detect_cashier_fund_fanout(tables["receipts"], tables["cashier_funds"]),
    }
    folder = f"{root}/findings/{run_id}-{uuid.uuid4().hex[:8]}"
    run_all({name: (lambda n=name, df=df: df.write.parquet(f"{folder}/{n}")) for name, df in findings.items()})
    verdicts = spark.read.schema(findings["checks"].schema).parquet(f"{folder}/checks")
    failed = {row.view_name for row in verdicts.where("NOT passed").select("view_name").distinct().collect()}
    for name in views.keys() - failed:
        if run_id not in targets[name].runs():
            targets[name].publish(written[name], run_id, views[name].schema)
    return verdicts
