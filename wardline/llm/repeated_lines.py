"""Removal of lines that many documents share (menus, notices, licence headers).

Lines are compared by a key: blanks stripped at both ends, A-Z in lower case.
Only fixed-width fingerprints of the long lines are shuffled to count documents
per key; only texts that lose lines move, to meet the positions to drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.sieve import Sieve
from wardline.llm.storage import stored
from wardline.llm.text import BLANKS, UPPER, fingerprint, lines, text_or_empty

MIN_LINE_CHARS = 40
MIN_DOCUMENTS = 5


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = MIN_LINE_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Drop lines whose key at least ``min_documents`` documents hold, but for the largest doc_id.

    Returns one row per input row: ``document`` (its columns, with ``text``
    rewritten), ``n_lines`` before dropping and ``n_dropped``. Null and empty texts
    have one empty line and come back as empty text. Rows that repeat a doc_id count
    as one document and are rewritten one by one; rows without doc_id count together
    as one document that is never the largest. Keys are told apart by 128-bit
    fingerprint and length.
    """
    rows = documents.select(F.struct("*").alias("document"))
    text = F.col("document.text")
    identity = [F.col("document.doc_id").alias("doc_id"), F.xxhash64(text_or_empty(text)).alias("text_id")]
    long_lines = (
        rows.select(*identity, F.posexplode(lines(text)).alias("at", "line"))
        .withColumn("line", F.btrim("line", F.lit(BLANKS)))
        .withColumn("chars", F.length("line"))
        .filter(F.col("chars") >= min_chars)
        .withColumn("key", fingerprint(F.translate("line", UPPER, UPPER.lower())))
        .select("doc_id", "text_id", "at", "chars", F.col("key.a").alias("a"), F.col("key.b").alias("b"))
    )
    # counts are merged in each task before the shuffle, so a line that a third of all documents hold
    # is a few rows here; joining on the length too gives the join exchanges of its own, which adaptive
    # execution can split where one key is hot
    shared = (
        long_lines.groupBy("a", "b")
        .agg(
            F.count_distinct(F.struct("doc_id")).alias("n_documents"),
            F.max("doc_id").alias("keeper"),
            F.max("chars").alias("chars"),
        )
        .filter(F.col("n_documents") >= min_documents)
        .select("a", "b", "chars", "keeper")
    )
    dropped = stored(
        long_lines.join(shared, ["a", "b", "chars"])
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_id")
        .agg(F.collect_set("at").alias("dropped")),
        "dropped-lines",
    )
    identified = rows.select("document", F.struct(*identity).alias("row"))
    affected = Sieve(dropped.select("text_id")).may_hold(F.col("row.text_id"))
    paired = (
        identified.filter(affected)
        .join(
            dropped,
            F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("row.text_id") == F.col("text_id")),
            "left",
        )
        .select("document", "dropped")
        .union(identified.filter(~affected).select("document", F.lit(None).cast("array<int>")))
    )
    split = lines(text)
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("dropped")), lambda at: F.get(split, at)
    )
    rewritten = F.when(F.col("dropped").isNull(), text_or_empty(text)).otherwise(F.array_join(kept, "\n"))
    return paired.select(
        F.col("document").withField("text", rewritten).alias("document"),
        F.size(split).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def line_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the long lines it shares: line counts and the digest of what stays."""
    result = drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return result.select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2("document.text", 256).alias("kept_sha256")
    )
