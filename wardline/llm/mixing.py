"""Mixing sources to target weights.

Every source gets a budget of words from its weight. Its documents are put in
random order by a keyed hash, and the mix takes them in that order until the
budget is spent, starting over when the source is smaller than its budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.storage import stored
from wardline.llm.text import words

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target size of every source, given one row per source with ``source`` and ``source_size``.

    Sources in code-point order (null last) take the weights in turn and share the
    total size by them. No target exceeds ``max_epochs`` times its source's size; what
    that leaves over is shared by weight among the others. Filling sources in the order
    in which they reach their limit settles this in one pass over the list of sources.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = sizes.select(
        "*",
        F.get(F.array(*[F.lit(w) for w in weights]), turn).alias("weight"),
        (max_epochs * F.col("source_size")).alias("limit"),
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = (F.sum("source_size").over(everything) - full) / F.sum("weight").over(rest)
    shared = weighted.withColumn("share", share).withColumn(
        "within", F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.col("share"))
    )
    level = F.first("within", ignorenulls=True).over(everything)
    return shared.withColumn("level", level).select(
        "source",
        "source_size",
        F.least(F.col("limit").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"),
    )


def mix_sources(documents: DataFrame, size: Column, seed: int = 0) -> DataFrame:
    """How much of every document the mix takes.

    ``size`` is an expression over ``documents`` and counts what the budgets are in.
    Returns one row per input row: ``document`` (its columns), ``size``, ``source_size``,
    ``target`` and ``taken``, which counts repeats and is at most ``MAX_EPOCHS`` times the
    size. Within a source the taken sizes add up to the rounded target exactly: the
    document at the cut is taken in part. The order is a hash of ``seed`` and the row, so
    reruns agree; repeated rows are interchangeable. Documents of size 0 and null
    texts take part with 0, null is a source of its own, an empty table gives an empty
    result.

    Rows are sorted by source and hash across all tasks, and each task's running
    totals start where the tasks before it ended, so a large source is spread out.
    """
    rows = documents.select(
        F.struct("*").alias("document"), F.coalesce(size, F.lit(0)).cast("bigint").alias("size"),
        F.col("source"), F.xxhash64(F.lit(seed), *[F.col(c) for c in documents.columns]).alias("draw"),
    )
    ordered = rows.repartitionByRange("source", "draw").withColumn("part", F.spark_partition_id())
    placed = stored(ordered, "mixing-order")
    parts = placed.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    budgets = stored(
        starts.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))).select(
            F.col("p.source").alias("from_source"), F.col("part").alias("from_part"), "before", "source_size", "target"
        ),
        "mixing-budgets",
    )
    within = Window.partitionBy("source", "part").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    running = placed.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = running.join(
        budgets,
        (F.col("part") == F.col("from_part")) & F.col("source").eqNullSafe(F.col("from_source")),
    )
    budget, total = F.round("target").cast("bigint"), F.col("source_size")
    start = F.col("before") + F.col("within")
    epochs = F.floor(F.try_divide(budget, total))
    last = F.greatest(F.lit(0), F.least(F.col("size"), budget - epochs * total - start))
    taken = F.when(total > 0, epochs * F.col("size") + last).otherwise(F.lit(0))
    return joined.select("document", "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def mixed_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix, with all their columns, measured in words.

    A document comes as often as the mix takes it. The one at a source's cut stays whole,
    so a source may exceed its target by less than one document.
    """
    mixed = mix_sources(documents, F.size(words(F.col("text"))), seed)
    copies = F.ceil(F.try_divide(F.col("taken"), F.col("size"))).cast("int")
    repeated = mixed.filter("taken > 0").select("document", F.explode(F.sequence(F.lit(1), copies)))
    return repeated.select("document.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = documents.select("doc_id", "source", F.size(words(F.col("text"))).alias("n_words"))
    return mix_sources(sized, F.col("n_words")).select("document.doc_id", "size", "source_size", "target", "taken")
