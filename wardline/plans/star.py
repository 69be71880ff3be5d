"""The star schema that dashboards import: facts and complete dimensions.

Every dimension has one more row, with key -1, for references that are missing or lead nowhere.
So each reference of each fact finds exactly one dimension row, and totals agree on every page.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.joins import lookup_titles
from wardline.sources.concurrency import run_all

UNKNOWN = -1

# which dimension a fact column refers to
REFERENCES = {
    "patient_id": "patient", "staff_id": "staff", "doctor_id": "staff", "resource_id": "staff", "section_id": "section",
    "payer_id": "payer", "fund_id": "fund", "bed_id": "bed", "billing_date": "date", "date_key": "date",
}
FACTS = ("revenue_lines", "visit_facts", "admission_facts", "appointment_facts", "collection_lines")


def date_number(date: Column) -> Column:
    """A date as a whole number, like 20241231."""
    return (10000 * F.year(date) + 100 * F.month(date) + F.day(date)).cast("bigint")


def references(fact: DataFrame) -> dict[str, str]:
    return {column: REFERENCES[column] for column in fact.columns if column in REFERENCES}


def date_dimension(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Every day from the first to the last date of any fact, with year, quarter and month."""
    spans = None
    for fact in facts.values():
        for column, dimension in references(fact).items():
            if dimension == "date":
                span = fact.agg(F.min(column).alias("first"), F.max(column).alias("last"))
                spans = span if spans is None else spans.union(span)
    days = spans.agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first IS NOT NULL")
    day = F.col("date")
    return days.select(F.explode(F.sequence("first", "last")).alias("date")).select(
        date_number(day).alias("key"), "date", F.year(day).alias("year"), F.quarter(day).alias("quarter"),
        F.month(day).alias("month"), F.trunc(day, "month").alias("month_start"),
    )


def dimensions(tables: Mapping[str, DataFrame], profiles: DataFrame, facts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """All dimensions by name, each with a unique ``key`` and its unknown row. ``profiles`` are the patient profiles."""
    found = {
        "patient": profiles.withColumnRenamed("id", "key"),
        "staff": tables["staff"].withColumnRenamed("id", "key"),
        "bed": tables["beds"].select(F.col("id").alias("key"), "code", "room_code", "class_id", "section_id"),
        "date": date_dimension(facts),
    }
    for group in ("section", "payer", "fund"):
        found[group] = lookup_titles(tables["lookups"], group.upper()).withColumnRenamed("code", "key")
    unknown = tables["staff"].sparkSession.range(1).select(F.lit(UNKNOWN).cast("bigint").alias("key"))
    return {name: df.unionByName(unknown, allowMissingColumns=True) for name, df in found.items()}


def with_keys(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """The fact with a ``<reference>_key`` per reference that is sure to be in its dimension."""
    for column, dimension in references(fact).items():
        value = date_number(F.col(column)) if dimension == "date" else F.col(column)
        if dimension == "date":  # the date dimension has no gaps, so that every date is in it
            fact = fact.withColumn(f"{column}_key", F.coalesce(value, F.lit(UNKNOWN).cast("bigint")))
            continue
        keys = dims[dimension].select(F.col("key").alias(f"{column}_key"))
        fact = fact.join(keys, value == F.col(f"{column}_key"), "left").withColumn(
            f"{column}_key", F.coalesce(f"{column}_key", F.lit(UNKNOWN).cast("bigint"))
        )
    return fact


def reference_summary(facts: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> DataFrame:
    """Per fact and reference, the sizes of both tables and how many rows take the unknown row."""
    sizes = None
    for name, df in dims.items():
        size = df.agg(F.count(F.lit(1)).alias("dimension_rows")).withColumn("dimension", F.lit(name))
        sizes = size if sizes is None else sizes.unionByName(size)
    rows = None
    for name, fact in facts.items():
        named = [
            F.struct(F.lit(column).alias("reference"), F.lit(dimension).alias("dimension"),
                     F.count_if(F.col(f"{column}_key") == UNKNOWN).alias("unknown_rows"))
            for column, dimension in references(fact).items()
        ]
        one = fact.agg(F.count(F.lit(1)).alias("fact_rows"), F.array(*named).alias("named")).select(
            F.lit(name).alias("fact"), "fact_rows", F.inline("named")
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows.join(sizes, "dimension").select(
        "fact", "reference", "dimension", "dimension_rows", "fact_rows", "unknown_rows"
    )


def build_star(spark: SparkSession, tables: Mapping[str, DataFrame], views: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write every dimension and fact as a table of its own below ``root``; returns the reference summary."""

    def written(frames: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
        run_all({name: (lambda n=name, df=df: df.write.parquet(f"{root}/{folder}/{n}")) for name, df in frames.items()})
        return {name: spark.read.schema(df.schema).parquet(f"{root}/{folder}/{name}") for name, df in frames.items()}

    facts = {name: views[name] for name in FACTS}
    dims = written(dimensions(tables, views["patient_profiles"], facts), "dimensions")
    return reference_summary(written({name: with_keys(fact, dims) for name, fact in facts.items()}, "facts"), dims)
