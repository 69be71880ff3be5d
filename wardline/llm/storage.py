"""Intermediate tables of the corpus jobs, kept in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardline.sources.snapshots import work_root


def stored(df: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Write ``df`` once as Parquet and return the written table.

    The files lie in storage every executor reaches, so a lost executor costs
    its running tasks and never the table, and later steps don't recompute it.
    """
    spark = df.sparkSession
    path = work_root(spark, purpose)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
