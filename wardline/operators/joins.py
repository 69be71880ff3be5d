"""Join patterns of the hospital model.

No join here carries a broadcast hint. Lookup tables are small files, so the
planner's size check (``spark.sql.autoBroadcastJoinThreshold``) and adaptive
execution broadcast them when their measured size allows and fall back to a
shuffle join when it does not; event tables are never forced into a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.rules import INPATIENT, OUTPATIENT, normalized_group


def encounters(visits: DataFrame, admissions: DataFrame, *columns: str) -> DataFrame:
    """Visits and admissions as one keyed relation of encounters.

    An encounter is addressed by ``(patient_type_id, encounter_id)``: 2 for a
    visit, 1 for an admission. Visit and admission ids overlap, so the type is
    always part of the key. ``columns`` are projected from both sides; the
    admission's ``admission_doctor`` is exposed as ``doctor_id``.
    """

    def side(df: DataFrame, patient_type: int) -> DataFrame:
        cols = [F.lit(patient_type).alias("enc_patient_type_id"), F.col("id").alias("enc_id")]
        for c in columns:
            src = "admission_doctor" if (c == "doctor_id" and patient_type == INPATIENT) else c
            cols.append(F.col(src).alias(f"enc_{c}"))
        return df.select(*cols)

    return side(visits, OUTPATIENT).unionByName(side(admissions, INPATIENT))


def attach_encounter(
    fact: DataFrame,
    visits: DataFrame,
    admissions: DataFrame,
    patient_type: str,
    encounter_id: str,
    columns: Sequence[str],
) -> DataFrame:
    """Left-join encounter attributes onto ``fact`` by its polymorphic reference.

    The two encounter tables are unioned first, so the fact side is shuffled
    once instead of once per encounter table. Attributes arrive as
    ``enc_<column>`` and are NULL when no encounter matches.
    """
    enc = encounters(visits, admissions, *columns)
    cond = (F.col(patient_type) == F.col("enc_patient_type_id")) & (F.col(encounter_id) == F.col("enc_id"))
    return fact.join(enc, cond, "left").drop("enc_patient_type_id", "enc_id")


def lookup_titles(lookups: DataFrame, group: str, active_only: bool = False) -> DataFrame:
    """``(code, title)`` of one lookup group, one row per code (smallest lookup_id wins).

    Group codes are compared ignoring case and trailing spaces.
    """
    rows = lookups.where(normalized_group(F.col("group_code")) == group.upper())
    if active_only:
        rows = rows.where(F.col("is_active"))
    return rows.groupBy("code").agg(F.min_by("title", "lookup_id").alias("title"))


def attach_title(
    fact: DataFrame,
    lookups: DataFrame,
    group: str,
    key: str,
    alias: str,
    default: str | None = None,
    active_only: bool = False,
) -> DataFrame:
    """Left-join a lookup title onto ``fact``; rows never multiply or disappear."""
    titles = lookup_titles(lookups, group, active_only).select(
        F.col("code").alias(f"_{alias}_code"), F.col("title").alias(f"_{alias}_title")
    )
    out = fact.join(titles, F.col(key) == F.col(f"_{alias}_code"), "left")
    title = F.col(f"_{alias}_title")
    if default is not None:
        title = F.coalesce(title, F.lit(default))
    return out.withColumn(alias, title).drop(f"_{alias}_code", f"_{alias}_title")


def attach_one_match(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    order_by: Sequence[Column],
    columns: Sequence[str],
) -> DataFrame:
    """Left-join at most one ``dim`` row per key, the first by ``order_by``.

    The top-1 row per key is picked on the dimension side before the join, so the
    fact side can never be multiplied by a one-to-many key and keeps its row count.
    """
    rank = F.row_number().over(Window.partitionBy(dim_key).orderBy(*order_by))
    first = (
        dim.withColumn("_match_rank", rank)
        .where(F.col("_match_rank") == 1)
        .select(F.col(dim_key).alias("_match_key"), *[F.col(c) for c in columns])
    )
    return fact.join(first, F.col(fact_key) == F.col("_match_key"), "left").drop("_match_key")


def overwrite_matched(
    base: DataFrame,
    updates: DataFrame,
    key: str,
    update_key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Set ``columns`` of matched ``base`` rows from ``updates``; other rows keep their values.

    The DataFrame form of ``UPDATE t SET ... FROM t JOIN u``: ``updates`` must hold
    at most one row per ``update_key``.
    """
    renamed = updates.select(
        F.col(update_key).alias("_upd_key"),
        F.lit(True).alias("_upd_matched"),
        *[F.col(c).alias(f"_upd_{c}") for c in columns],
    )
    joined = base.join(renamed, F.col(key) == F.col("_upd_key"), "left")
    matched = F.col("_upd_matched").isNotNull()
    out = joined
    for c in columns:
        out = out.withColumn(c, F.when(matched, F.col(f"_upd_{c}")).otherwise(F.col(c)))
    return out.drop("_upd_key", "_upd_matched", *[f"_upd_{c}" for c in columns])
