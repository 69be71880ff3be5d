"""Exact copies of texts, found through an extendible-hash index on shared files.

The index maps a text's 64-bit key to a chain of entries, one per distinct text
with that key. A directory over the leading key bits says which bucket a key
belongs to: every bucket splits in two, again and again, until it holds at most
``bucket_capacity`` keys, so dense key ranges get deeper buckets than sparse ones.
Each bucket is one folder of Parquet files, written by the tasks that own its key
range.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.storage import stored
from wardline.llm.text import text_or_empty

BUCKET_CAPACITY = 1_000_000
MAX_DIRECTORY_BITS = 16


def _leading_bits(key: Column, bits: Column) -> Column:
    """The first ``bits`` bits of a 64-bit key as a number; 0 for no bits."""
    return F.when(bits == 0, F.lit(0)).otherwise(
        F.call_function("shiftrightunsigned", key, (64 - bits).cast("int"))
    )


def bucket_directory(keys: DataFrame, bucket_capacity: int) -> DataFrame:
    """Which bucket each directory cell points to: ``cell``, ``depth``, ``bucket``.

    The directory has as many cells as its deepest bucket needs, ``2**16`` at most,
    whatever the number of keys. A cell points to the shallowest bucket around it
    that fits ``bucket_capacity``; cells of the full depth may hold more.
    """
    doublings = math.ceil(math.log2(max(keys.count(), 1) / bucket_capacity)) + 2
    depth = min(max(doublings, 0), MAX_DIRECTORY_BITS)
    cells = keys.groupBy(_leading_bits(F.col("key"), F.lit(depth)).alias("cell")).count()
    nested = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(depth)))).withColumn(
        "bucket", F.call_function("shiftrightunsigned", F.col("cell"), depth - F.col("depth"))
    )
    sized = nested.groupBy("depth", "bucket").agg(
        F.sum("count").alias("n_keys"), F.collect_list("cell").alias("cells")
    )
    fitting = sized.filter((F.col("n_keys") <= bucket_capacity) | (F.col("depth") == depth))
    return (
        fitting.select("depth", "bucket", F.explode("cells").alias("cell"))
        .groupBy("cell")
        .agg(F.min(F.struct("depth", "bucket")).alias("first"))
        .select("cell", F.lit(depth).alias("directory_depth"), "first.depth", "first.bucket")
    )


def build_index(documents: DataFrame, bucket_capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Write the index of all distinct texts and return it.

    Columns: ``key``, ``chain`` (an entry per distinct text: ``sha256``, ``keep_id``,
    the largest doc_id, and ``group_size``), ``depth`` and ``bucket``. Texts are
    compared byte by byte: grouping is by key and whole text, and copies merge within
    each task before the shuffle, so a text that a third of all rows share stays cheap.
    """
    entries = (
        documents.select("doc_id", text_or_empty(F.col("text")).alias("text"))
        .groupBy(F.xxhash64("text").alias("key"), "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", F.sha2("text", 256).alias("sha256"), "keep_id", "group_size")
    )
    chains = stored(
        entries.groupBy("key").agg(F.collect_list(F.struct("sha256", "keep_id", "group_size")).alias("chain")),
        "text-chains",
    )
    directory = bucket_directory(chains, bucket_capacity)
    depth = F.lit(directory.select(F.max("directory_depth")).first()[0] or 0)
    placed = chains.withColumn("cell", _leading_bits(F.col("key"), depth)).join(
        F.broadcast(directory.drop("directory_depth")), "cell"
    )
    owned = placed.drop("cell").repartitionByRange("depth", "bucket", "key")
    return stored(owned, "text-index", "depth", "bucket")


def find_copies(documents: DataFrame, bucket_capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Group equal texts: one row per input row with the row of its group that stays.

    Returns ``document`` (the row's columns), ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Null equals the empty text. The largest doc_id of a group stays;
    rows that repeat it all count as kept. Where no row of a group has a doc_id,
    ``keep_id`` is null and all its rows stay. An empty table gives an empty result.
    """
    index = build_index(documents, bucket_capacity).select("key", "chain")
    text = text_or_empty(F.col("document.text"))
    rows = documents.select(F.struct("*").alias("document")).select(
        "document", F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256")
    )
    found = rows.join(index, "key").withColumn(
        "entry", F.element_at(F.filter("chain", lambda x: x["sha256"] == F.col("text_sha256")), 1)
    )
    return found.select(
        "document",
        "entry.keep_id",
        "entry.group_size",
        F.col("document.doc_id").eqNullSafe(F.col("entry.keep_id")).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document and which document of it stays."""
    copies = find_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return copies.select("document.doc_id", "keep_id", "group_size", "kept", "text_sha256")
