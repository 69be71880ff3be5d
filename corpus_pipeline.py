"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns what the next one works on;
:func:`run` writes every stage's result to shared storage, so a restart of a later
stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.mixing import mixed_documents
from wardline.llm.near_copies import drop_near_copies
from wardline.llm.packing import pack_documents
from wardline.llm.quality import judge
from wardline.llm.repeated_lines import drop_repeated_lines
from wardline.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return judge(docs).filter("kept").select("document.*")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long lines that many of them share; ``n_chars`` follows the text."""
    lean = drop_repeated_lines(docs).select("document.*")
    return lean.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the shares that the source weights ask for, repeated where a source is small."""
    return mixed_documents(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_shared_lines),
    ("near-duplicate removal", remove_near_copies),
    ("source mixing", mix_by_source),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
