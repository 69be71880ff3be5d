"""Daily visit counts per department, kept current as visits stream in.

The stream keeps one counter per (day, department, patient) in the state
store. Each micro-batch emits the counters it changed (update mode) and a
``foreachBatch`` writer appends them under the micro-batch id (a replayed
attempt of the same id writes identical rows beside it). The counters carry
full values, not deltas, so
re-applying a batch after a restart is harmless; the current figures are the
latest counter per key, rolled up to (day, department): visits is the sum of
counters and distinct patients the number of keys.

There is no watermark: a visit arriving after visits of later days still
counts toward its own day.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.sources.schemas import SCHEMAS


def visit_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["visits"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def stream_daily_visit_counts(
    spark: SparkSession,
    visits_source: str,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every visits file available now and return the current daily counts."""
    visits = visit_stream(spark, visits_source, max_files_per_trigger)
    counters = (
        visits.select(F.col("visit_date").cast("date").alias("date_key"), "section_id", "patient_id")
        .groupBy("date_key", "section_id", "patient_id")
        .agg(F.count(F.lit(1)).alias("visits"))
    )

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed micro-batch recomputes identical counters; each attempt gets its own
        # folder, so nothing is overwritten and readers keep one row per key and batch.
        attempt = uuid.uuid4().hex[:12]
        batch.write.mode("errorifexists").parquet(f"{store.rstrip('/')}/batch_id={batch_id}/attempt={attempt}")

    query = (
        counters.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(store_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return daily_visit_counts(spark, store)


def daily_visit_counts(spark: SparkSession, store: str) -> DataFrame:
    """Current (day, department) figures from the stored counters."""
    counters = spark.read.parquet(store).drop("attempt")
    keys = ["date_key", "section_id", "patient_id"]
    latest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("batch_id").desc()))
    current = counters.withColumn("_rank", latest).where(F.col("_rank") == 1)
    return current.groupBy("date_key", "section_id").agg(
        F.sum("visits").cast("bigint").alias("visits"),
        F.count(F.lit(1)).alias("distinct_patients"),
    )


# SQL statement of the final counts over all visits.
VISIT_STREAM_DAILY_VOLUME_SQL = """
SELECT CAST(visit_date AS DATE) AS date_key, section_id, count(*) AS visits,
       count(DISTINCT patient_id) AS distinct_patients
FROM visits GROUP BY 1, 2
"""
