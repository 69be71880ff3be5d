"""Keeping the latest version of each row of a change feed, and dropping re-sent copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Planned as a ``row_number() == 1`` window, which Spark turns into a
    map-side group limit before the shuffle, so each task only ships its own
    latest row per key. Rows tied on (key, version) must be identical copies.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(version).desc()))
    return df.withColumn("_version_rank", rank).where(F.col("_version_rank") == 1).drop("_version_rank")


def current_bill_lines(bill_lines: DataFrame) -> DataFrame:
    """The current version of every bill line (the latest ``updated_at`` per id).

    Voided lines stay as rows: filters on status belong after this step, since a
    line's latest version may void an earlier billable one.
    """
    return latest_versions(bill_lines, "id", "updated_at")


def distinct_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Drop re-sent copies that share a key (copies are identical in every column)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)
