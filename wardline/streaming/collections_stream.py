"""Receipts as a stream, maintaining the collections view incrementally.

Receipts files arrive in any order, late ones included. The stream keeps the
collection rule (active payments, refunds and down payments), drops receipt ids
it has already emitted (exact de-duplication in the state store, with no
watermark, so a receipt sent months late is still kept), enriches each receipt
with stream-static joins to the statement, fund and cashier tables, and appends
the rows to a Parquet table. The file sink's commit log and the checkpoint make
each micro-batch land exactly once, so a restart neither loses nor repeats
receipts.

For very large id spaces, run the session with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so de-duplication state
lives on local disk instead of the executor heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans import views as V
from wardline.sources.schemas import SCHEMAS


def receipt_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Receipts files in the folder ``source`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS["receipts"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def stream_collection_lines(
    spark: SparkSession,
    receipts_source: str,
    lookups: DataFrame,
    cashier_funds: DataFrame,
    staff: DataFrame,
    statements: DataFrame,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every receipts file available now into the collections table at ``sink``.

    Re-running with the same ``checkpoint`` continues where the last run stopped.
    Returns the table as stored.
    """
    receipts = receipt_stream(spark, receipts_source, max_files_per_trigger)
    rows = V.collection_lines(receipts, lookups, cashier_funds, staff, statements)
    query = (
        rows.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_collection_table(spark, sink)


def read_collection_table(spark: SparkSession, sink: str) -> DataFrame:
    """The streamed collections table, read through the sink's commit log."""
    columns = [
        "id",
        "statement_id",
        "amount",
        "payment_code",
        "payment_type",
        "fund_id",
        "date_key",
        "patient_id",
        "patient_type_id",
        "fund_name",
        "cashier_name",
        "payment_code_label",
        "payment_method_label",
        "patient_type_label",
    ]
    return spark.read.parquet(sink).select(*[F.col(c) for c in columns])


# SQL statement of the final streamed table: the collections view over all receipts.
RECEIPT_STREAM_COLLECTIONS_SQL = V.COLLECTION_LINES_SQL
