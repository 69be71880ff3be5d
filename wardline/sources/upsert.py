"""Merging the bill line change feed into a current-lines table.

The source system re-sends a line whenever it is voided or re-priced, and some
rows arrive twice. The current-lines table keeps exactly the latest version
(greatest ``updated_at``) of every line id.

The table is a snapshot table partitioned into id ranges (``id div
bucket_width``). A batch only rewrites the ranges its ids fall in: new lines
land in new ranges, so a daily batch touches few old partitions. Inside each
touched range the stored rows and the batch rows are reduced to the latest
version per id, which makes a merge

* order-independent: an older version never replaces a newer one;
* idempotent: merging the same rows again yields the same table;
* restartable: a batch id that already published a version is skipped, and a
  batch stopped before publishing leaves only unreferenced files behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.current import latest_versions
from wardline.sources.snapshots import SnapshotTable

DEFAULT_BUCKET_WIDTH = 1_000_000
SMALL_BATCH = 1_000_000  # rows whose ids every task can hold


class CurrentLinesStore:
    """The stored current version of every bill line."""

    def __init__(self, spark: SparkSession, root: str, bucket_width: int = DEFAULT_BUCKET_WIDTH):
        self.spark = spark
        self.table = SnapshotTable(spark, root, "id_range")
        self.bucket_width = bucket_width

    def _with_range(self, df: DataFrame) -> DataFrame:
        return df.withColumn("id_range", F.floor(F.col("id") / F.lit(self.bucket_width)).cast("bigint"))

    def applied_batches(self) -> set[str]:
        return self.table.runs()

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge one batch of the feed; returns False when the batch was already applied."""
        if batch_id in self.applied_batches():
            return False
        incoming = self._with_range(batch)
        # The touched id ranges are one small row per range.
        arrived = {str(r.id_range): r["count"] for r in incoming.groupBy("id_range").count().collect()}
        touched, others = set(arrived), None
        if self.table.exists():
            stored = self.table.read(parts=touched)
            if sum(arrived.values()) <= SMALL_BATCH:
                # Stored lines without a new version stay where they lie: only the others are exchanged.
                ids = F.broadcast(incoming.select(F.col("id").alias("arrived_id")).distinct())
                arrives = F.col("id").eqNullSafe(F.col("arrived_id"))
                stored, others = stored.join(ids, arrives, "left_semi"), stored.join(ids, arrives, "left_anti")
            incoming = stored.unionByName(incoming)
        # In order of id, one exchange brings the versions of a line together and the lines of a range.
        merged = latest_versions(incoming.repartitionByRange("id"), "id", "updated_at")
        self.table.replace_partitions(merged if others is None else merged.unionByName(others), touched, batch_id, arranged=True)
        return True

    def before(self, batch_id: str) -> DataFrame:
        """The lines as they were before a batch, or as they are if it wasn't applied."""
        past = self.table.before(batch_id)
        return past.read().drop("id_range") if past.version.schema else self.read().limit(0)

    def read(self) -> DataFrame:
        """The current lines, one row per id, without the range column."""
        return self.table.read().drop("id_range")


def feed_batches_by_year(bill_lines: DataFrame, prefix: str = "") -> list[tuple[str, DataFrame]]:
    """Split a change feed into the yearly batches it arrived in (by ``updated_at``).

    Batch ids are ``<prefix>updated-<year>``; give each delivered feed its own
    prefix (its load date, say) so that its batches are not mistaken for the
    already-applied batches of an earlier delivery. Only the list of distinct
    years is brought to the driver.
    """
    years = sorted(
        r.y for r in bill_lines.select(F.year("updated_at").alias("y")).distinct().collect() if r.y is not None
    )
    batches = [(f"{prefix}updated-{y}", bill_lines.where(F.year("updated_at") == y)) for y in years]
    if bill_lines.where(F.col("updated_at").isNull()).limit(1).count():
        batches.append((f"{prefix}updated-unknown", bill_lines.where(F.col("updated_at").isNull())))
    return batches


def merge_feed(store: CurrentLinesStore, bill_lines: DataFrame, prefix: str = "") -> DataFrame:
    """Merge a whole change feed batch by batch and return the current lines."""
    for batch_id, batch in feed_batches_by_year(bill_lines, prefix):
        store.merge(batch, batch_id)
    return store.read()


# SQL statement of the merged current-lines table over the whole feed.
BILL_LINE_UPSERT_SQL = """
SELECT id, statement_id, encounter_id, patient_id, staff_id, section_id, action_id, payer_id,
       net_amount, discount_amt, status, created_date, updated_at, note
FROM bill_lines
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
"""
