"""The live bed board, kept current from the stream of admission status changes.

The stored state is the latest known status of every admission, by the time of the change and
not of its arrival. A late or repeated entry therefore changes nothing, and a micro-batch that
is replayed after a stop leaves the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import rules as R
from wardline.sources.schemas import SCHEMAS
from wardline.sources.snapshots import SnapshotTable

IDS_PER_PARTITION = 10_000_000
LEAVING_STATUSES = (2, 3, 4)


def latest_statuses(entries: DataFrame) -> DataFrame:
    """One row per admission: its entry with the latest ``changed_at``, ties by the larger ``id``."""
    latest = F.max(F.struct("changed_at", "id", "status")).alias("latest")
    return entries.groupBy("admission_id").agg(latest).select("admission_id", "latest.*")


def merge_statuses(table: SnapshotTable, entries: DataFrame, run_id: str) -> None:
    """Bring the stored statuses up to date; only the id ranges that the entries fall in are rewritten."""
    id_range = F.floor(F.col("admission_id") / IDS_PER_PARTITION).cast("bigint")
    touched = {str(row[0]) for row in entries.select(id_range).distinct().collect()}
    if touched:
        known = entries.select("admission_id", "changed_at", "id", "status")
        if table.exists():
            known = known.unionByName(table.read(parts=touched).drop("id_range"))
        table.replace_partitions(latest_statuses(known).withColumn("id_range", id_range), touched, run_id)


def bed_board(statuses: DataFrame, admissions: DataFrame, beds: DataFrame) -> DataFrame:
    """A row per bed: who takes it, and how many of them are about to leave."""
    active = statuses.where(F.col("status").isin(*R.ACTIVE_ADMISSION_STATUSES)).select("admission_id", "status")
    placed = admissions.select(F.col("id").alias("admission_id"), "bed_id").join(active, "admission_id")
    taken = placed.groupBy("bed_id").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("status").isin(*LEAVING_STATUSES)).alias("leaving"),
        F.max("admission_id").alias("admission_id"),
    )
    rows = beds.select(F.col("id").alias("bed_id"), "code", "class_id").join(taken, "bed_id", "left")
    return rows.select(
        "bed_id", "code", "class_id", F.col("active").isNotNull().alias("occupied"),
        F.coalesce("active", F.lit(0)).alias("active_admissions"), F.coalesce("leaving", F.lit(0)).alias("leaving"), "admission_id",
    )


def stream_bed_board(
    spark: SparkSession,
    entries_source: str,
    admissions: DataFrame,
    beds: DataFrame,
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every log file available now, and return the stored board.

    After each micro-batch, ``board`` and ``occupancy`` (share of taken beds per ward class) below
    ``root`` are replaced. The stream keeps its progress there too, so a restart goes on where it stopped.
    """
    reader = spark.readStream.schema(SCHEMAS["admission_history"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def tables(name: str, partition: str) -> SnapshotTable:
        return SnapshotTable(spark, f"{root}/{name}", partition)

    def update(batch: DataFrame, batch_id: int) -> None:
        statuses, run_id = tables("statuses", "id_range"), f"batch-{batch_id}"
        merge_statuses(statuses, batch, run_id)
        if statuses.exists():
            tables("board", "class_id").replace(bed_board(statuses.read(), admissions, beds), run_id)
            share = F.avg(F.col("occupied").cast("int")).alias("occupied_share")
            occupancy = tables("board", "class_id").read().groupBy("class_id").agg(F.count(F.lit(1)).alias("beds"), share)
            tables("occupancy", "class_id").replace(occupancy, run_id)

    query = (
        reader.parquet(entries_source).writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    board = tables("board", "class_id")
    return board.read() if board.exists() else bed_board(latest_statuses(spark.createDataFrame([], SCHEMAS["admission_history"])), admissions, beds)


# SQL statement of the board after all entries.
LIVE_BED_BOARD_SQL = """
WITH latest AS (
  SELECT admission_id, status FROM admission_history
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY changed_at DESC, id DESC) = 1),
active AS (
  SELECT a.id, a.bed_id, l.status FROM latest l JOIN admissions a ON a.id = l.admission_id WHERE l.status IN (1, 2, 3, 4))
SELECT b.id AS bed_id, b.code, b.class_id, count(a.id) > 0 AS occupied, count(a.id) AS active_admissions,
       count(*) FILTER (WHERE a.status IN (2, 3, 4)) AS leaving, max(a.id) AS admission_id
FROM beds b LEFT JOIN active a ON a.bed_id = b.id GROUP BY ALL
"""
