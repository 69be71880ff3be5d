"""The trie of all beginnings that conversations share.

A beginning is known by a digest of its turns in order. A count-min sketch of all digests
proves for most of them that no other conversation has them; from there on a conversation
is alone, and its nodes are made where it lies. Only beginnings that may be shared are
shuffled and grouped exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.sieve import MAX_WORDS, is_set, stored_bits
from wardline.llm.storage import stored
from wardline.llm.text import fingerprint, words

SKETCH_ROWS = 2
COUNTERS_PER_PREFIX = 8

NODE = ["depth", "a", "b"]


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` of the trie, and for every conversation the node where it ends.

    A node is named by ``conv_id``, the smallest conversation that begins with it, and its
    ``depth``, the number of turns; the root has depth 0. Columns of ``nodes``:
    ``parent_conv_id`` (null for the root), ``n_convs`` (conversations beginning with it),
    ``n_children``, ``n_leaves`` (nodes without children below it, itself included) and
    ``saved_words``: words that needn't be read again if each node below it, itself included,
    is read once for all its conversations. Columns of ``endings``: ``conv_id``,
    ``node_conv_id`` and ``depth``.
    """

    nodes: DataFrame
    endings: DataFrame


class PrefixCounts:
    """A count-min sketch of digests whose counters stop at two, so that each takes one bit.

    It never takes more than ``MAX_WORDS`` words (8 MB). With too many digests for that it proves
    fewer of them single, and grouping does the rest.
    """

    def __init__(self, digests: DataFrame):
        n_words = min(MAX_WORDS, 1 + digests.count() * SKETCH_ROWS * COUNTERS_PER_PREFIX // 64)
        self.width = 64 * n_words // SKETCH_ROWS
        counters = digests.select(F.explode(F.array(*self._places(F.col("a"), F.col("b")))).alias("at"))
        self.several = stored_bits(counters.groupBy("at").count().filter("count > 1").select("at"), n_words)

    def _places(self, *digest: Column) -> list[Column]:
        return [k * self.width + F.pmod(F.xxhash64(F.lit(k), *digest), F.lit(self.width)) for k in range(SKETCH_ROWS)]

    def prove_single(self, *digest: Column) -> Column:
        """Whether the estimate, the least of a digest's counters, is one."""
        several, single = self.several.scalar(), F.lit(False)
        for at in self._places(*digest):
            single = single | ~is_set(several, at)
        return single


def _beginnings(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """A row per conversation and depth from 0: digest, that of the parent, words of the last turn, more to come."""
    said = fingerprint(F.struct(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))))
    narrow = turns.select("conv_id", "turn", said.alias("said"), F.size(words(F.col("text"))).alias("n_words"))
    ids = turns.select("conv_id") if conv_ids is None else turns.select("conv_id").union(conv_ids.select("conv_id"))
    roots = ids.distinct().select("conv_id", F.lit(True).alias("is_root"))
    order = Window.partitionBy("conv_id").orderBy(F.desc("is_root"), F.col("turn").asc_nulls_first(), "said")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = (
        narrow.withColumn("is_root", F.lit(False)).unionByName(roots, allowMissingColumns=True)
        .withColumn("depth", F.row_number().over(order) - 1)
        .withColumn("step", fingerprint(F.struct("depth", "said")))
    )
    for part in ("a", "b"):  # turns carry their place, so that the sum of the steps depends on the order
        step = F.when(F.col("is_root"), F.lit(0)).otherwise(F.col("step")[part])
        steps = steps.withColumn(part, F.bit_xor(step).over(so_far)).withColumn(f"parent_{part}", F.col(part).bitwiseXOR(step))
    return steps.select(
        "conv_id", *NODE, "parent_a", "parent_b", F.coalesce("n_words", F.lit(0)).alias("n_words"),
        F.lead("depth").over(order).isNotNull().alias("goes_on"),
    )


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> PrefixTrie:
    """The trie of conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by number (null first); equal numbers, repeated rows included, are turns
    of their own in an order that depends on nothing but their content. Null roles and texts are
    empty. ``conv_ids`` may name conversations without turns, which end at the root. Rows without
    conv_id form one conversation, whose id is larger than all others where a node is named.
    Other columns are ignored; empty tables give an empty trie.
    """
    beginnings = stored(_beginnings(turns, conv_ids), "beginnings")
    counts = PrefixCounts(beginnings.select("a", "b"))
    before = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    marked = beginnings.withColumn("single", counts.prove_single(F.col("a"), F.col("b")))
    screened = stored(marked.withColumn("alone", F.coalesce(F.bool_or("single").over(before), F.lit(False))), "screened")
    tails, heads = screened.filter("alone"), screened.filter("NOT alone")

    grouped = stored(
        heads.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
            F.first("parent_a").alias("parent_a"), F.first("parent_b").alias("parent_b"), F.first("n_words").alias("n_words"),
            F.bool_or(F.col("single") & F.col("goes_on")).cast("int").alias("tails"),
        ),
        "shared-beginnings",
    )
    parent = [(F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")]
    children = grouped.filter("depth > 0").groupBy(*parent).agg(F.count(F.lit(1)).alias("n"))
    saving = (F.col("n_convs") - 1) * F.col("n_words")
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = stored(
        grouped.join(children, NODE, "left")
        .withColumn("n_children", F.coalesce("n", F.lit(0)) + F.col("tails"))
        .withColumn("saved_above", F.coalesce(F.sum(saving).over(above), F.lit(0))),
        "trie-nodes",
    )
    # what each conversation adds to every node it begins with: the nodes that are named after it
    named = nodes.groupBy("conv_id").agg(
        F.sum(saving).alias("saved"), F.count_if((F.col("n_children") == 0) | (F.col("tails") == 1)).alias("leaves")
    )
    same_conversation = F.col("h.conv_id").eqNullSafe(F.col("n.conv_id"))
    below = (
        heads.alias("h").join(named.alias("n"), same_conversation)
        .groupBy(*NODE).agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("n_leaves"))
    )
    parents = grouped.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                             F.col("conv_id").alias("parent_conv_id"))
    shared = (
        nodes.join(below, NODE).join(parents, ["depth", "parent_a", "parent_b"], "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                (F.col("saved") - F.col("saved_above")).alias("saved_words"))
    )
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    own = tails.select("conv_id", "depth", "conv_id", one, F.col("goes_on").cast("bigint"), one, none)
    ends = heads.filter("NOT goes_on").select("conv_id", *NODE).join(
        grouped.select(*NODE, F.col("conv_id").alias("node_conv_id")), NODE
    )
    return PrefixTrie(
        shared.unionAll(own).withColumn("depth", F.col("depth").cast("bigint")),
        ends.select("conv_id", "node_conv_id", F.col("depth").cast("bigint").alias("depth")).unionAll(
            tails.filter("NOT goes_on").select("conv_id", "conv_id", F.col("depth").cast("bigint"))
        ),
    )
