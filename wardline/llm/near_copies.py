"""Near copies of texts by HyperMinHash sketches, confirmed on full shingle sets.

Texts with the same set of shingles form a class and are compared only once. A
class's sketch is cut into bands; classes that agree on a band are candidates. Within
a band every class first meets one pivot, the first class in a global random order.
Sketches estimate the similarity of the candidates, and what may reach the threshold is
confirmed on the full sets, one link per class. Only bands that still span several
components go on: there, classes meet more pivots in other components, which is every open
pair of a small band. Large bands that span several components even then are compared in
full, block against block, so that pivots never decide what is a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.components import components
from wardline.llm.shingles import REGISTERS, batches, estimated_similarity, shingle_sets, sketches
from wardline.llm.sieve import Sieve
from wardline.llm.storage import stored
from wardline.llm.text import text_or_empty

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
BAND_REGISTERS = 5
PIVOTS = 8
# what a task holds at once of a large band
BLOCK_CLASSES = 1024
BLOCK_SHINGLES = 2_000_000
# five standard deviations of an estimate from 128 registers
ESTIMATE_MARGIN = 0.18
NO_ID = 2**63 - 1

SKETCH_SCHEMA = "id bigint, text_id bigint, n_shingles bigint, set_a bigint, set_b bigint, sketch binary"


def sketch_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Per row: number of shingles, a 128-bit fingerprint of their set, and the set's sketch."""

    def sketch(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column(2).to_pylist()
            for part in batches(texts):
                n = part.stop - part.start
                owner, hashes = shingle_sets(texts[part], shingle_words)
                counts = np.bincount(owner, minlength=n)
                begins = np.concatenate([[0], np.cumsum(counts)])
                sums = np.zeros((2, len(hashes) + 1), np.uint64)
                np.cumsum(hashes, out=sums[0, 1:])
                np.cumsum((hashes ^ (hashes >> np.uint64(29))) * (hashes | np.uint64(1)), out=sums[1, 1:])
                set_a, set_b = (sums[:, begins[1:]] - sums[:, begins[:-1]]).view(np.int64)
                registers = sketches(owner, hashes, n)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[part], batch.column(1)[part], pa.array(counts), pa.array(set_a), pa.array(set_b),
                        pa.array([row.tobytes() for row in registers], pa.binary()),
                    ],
                    names=[field.split(" ")[0] for field in SKETCH_SCHEMA.split(", ")],
                )

    return _identified(documents).mapInArrow(sketch, SKETCH_SCHEMA)


def _identified(documents: DataFrame) -> DataFrame:
    """``id`` (rows without doc_id come last), ``text_id`` and ``text``: what tells rows apart."""
    text = text_or_empty(F.col("text"))
    return documents.select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("text_id"), text.alias("text")
    )


def _bands() -> Column:
    """A key for each band of a sketch."""
    return F.array(
        *[
            F.xxhash64(F.lit(at), F.substring("sketch", 2 * at + 1, 2 * BAND_REGISTERS))
            for at in range(0, REGISTERS - BAND_REGISTERS + 1, BAND_REGISTERS)
        ]
    )


def _members(classes: DataFrame, *columns: str) -> DataFrame:
    """A row per class and band of its sketch; ``draw`` places the class in the random order."""
    return classes.select("node", *columns, F.xxhash64("node").alias("draw"), F.explode(_bands()).alias("band"))


def _first_pairs(classes: DataFrame) -> DataFrame:
    """Every class (``a``) with the first pivot (``b``) of each band that it shares."""
    members = _members(classes)
    first = (
        members.groupBy("band")
        .agg(F.min(F.struct("draw", "node")).alias("pivot"), F.count(F.lit(1)).alias("company"))
        .filter("company > 1")
    )
    return (
        members.join(first, "band")
        .filter(F.col("node") != F.col("pivot.node"))
        .select(F.col("node").alias("a"), F.col("pivot.node").alias("b"), F.col("pivot.draw").alias("pivot_draw"))
        .distinct()
    )


def _pairs_apart(classes: DataFrame, roots: DataFrame) -> DataFrame:
    """Classes with up to ``PIVOTS`` pivots of their bands, as far as these lie in other components."""
    members = _members(classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "root")
    spread = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    members = stored(members.join(spread.select("band"), "band"), "spread-bands")
    pivots = (
        members.withColumn("turn", F.row_number().over(Window.partitionBy("band").orderBy("draw", "node")))
        .filter(F.col("turn") <= PIVOTS)
        .select("band", F.col("node").alias("b"), F.col("draw").alias("pivot_draw"), F.col("root").alias("pivot_root"))
    )
    return (
        members.join(pivots, "band")
        .filter((F.struct("draw", "node") > F.struct("pivot_draw", "b")) & (F.col("root") != F.col("pivot_root")))
        .select(F.col("node").alias("a"), "b", "pivot_draw")
        .distinct()
    )


def _estimated(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """The pairs whose sketches allow for a similarity of ``least``."""

    @F.pandas_udf("double")
    def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), np.uint16).reshape(-1, REGISTERS) for x in (left, right))
        return pd.Series(estimated_similarity(a, b))

    # Spark would copy a deterministic function into the filter below and so compute it twice
    similarity = similarity.asNondeterministic()
    sketch = classes.select("node", "sketch")
    return (
        pairs.join(sketch.select(F.col("node").alias("a"), F.col("sketch").alias("left")), "a")
        .join(sketch.select(F.col("node").alias("b"), F.col("sketch").alias("right")), "b")
        .select("a", "b", "pivot_draw", similarity("left", "right").alias("estimate"))
        .filter(F.col("estimate") >= least - ESTIMATE_MARGIN)
    )


def _beyond_pivots(
    documents: DataFrame, classes: DataFrame, roots: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Confirmed links (``a``, ``b``) between components that still share a large band.

    Only bands with more members than pivots and more than one component are looked at.
    Their members are dealt into blocks by hash, and each task compares two blocks: by
    sketches, then by full shingle sets. A member gives one link to each other component
    of a block, so the result stays small where whole components are similar.
    """
    members = classes.join(roots, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"), "n_shingles", F.explode(_bands()).alias("band")
    )
    unsettled = (
        members.groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"),
            F.min("root").alias("low"), F.max("root").alias("high"),
        )
        .filter((F.col("n") > PIVOTS) & (F.col("low") != F.col("high")))
        .select("band", F.ceil(F.greatest(F.col("n") / BLOCK_CLASSES, F.col("size") / BLOCK_SHINGLES)).alias("n_blocks"))
    )
    crowded = stored(
        members.join(unsettled, "band").select(
            "band", "n_blocks", "node", F.xxhash64("root").alias("root"),
            F.pmod(F.xxhash64("band", "node"), "n_blocks").alias("block"),
        ),
        "crowded-bands",
    )

    def sets(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column(1).to_pylist()
            for part in batches(texts):
                owner, hashes = shingle_sets(texts[part], shingle_words)
                ends = np.cumsum(np.bincount(owner, minlength=part.stop - part.start))[:-1]
                own = pa.array([x.tobytes() for x in np.split(hashes, ends)], pa.binary())
                # made anew here, since carrying sketches through every band costs far more disk
                sketch = pa.array([x.tobytes() for x in sketches(owner, hashes, part.stop - part.start)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], own, sketch], names=["node", "shingles", "sketch"]
                )

    node = "struct<id: bigint, text_id: bigint>"
    shingles = _texts_of(crowded.select("node"), documents).mapInArrow(sets, f"node {node}, shingles binary, sketch binary")
    dealt = (
        crowded.join(shingles, "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
        .select("band", "first", "second", "block", "node", "root", "sketch", "shingles")
    )

    def similar(group: pa.Table) -> pa.Table:
        group = group.sort_by("block")
        block, root = group["block"].to_numpy(), group["root"].to_numpy()
        sketch = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        own = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
        sizes = np.array([len(x) for x in own])
        known, numbers = np.unique(np.concatenate(own), return_inverse=True)
        own, held = np.split(numbers, np.cumsum(sizes)[:-1]), np.zeros(len(known), bool)
        within = group["first"][0] == group["second"][0]
        n_first = len(block) if within else np.searchsorted(block, group["first"][0].as_py(), side="right")
        links = []
        for at in range(n_first):
            others = np.arange(at + 1 if within else n_first, len(block))
            others = others[root[others] != root[at]]
            estimate = estimated_similarity(sketch[at : at + 1], sketch[others])
            others = others[estimate >= percent / 100 - ESTIMATE_MARGIN]
            if len(others):
                held[own[at]] = True
                shared = np.array([np.count_nonzero(held[own[k]]) for k in others])
                held[own[at]] = False
                others = others[100 * shared >= percent * (sizes[at] + sizes[others] - shared)]
                links += [(at, others[k]) for k in np.unique(root[others], return_index=True)[1]]
        nodes = group["node"].combine_chunks()
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": nodes.take(pa.array(a)), "b": nodes.take(pa.array(b))})

    return dealt.groupBy("band", "first", "second").applyInArrow(similar, f"a {node}, b {node}")


def _texts_of(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """``node`` and ``text`` of every class in ``nodes``."""
    needed = stored(nodes.distinct(), "candidates")
    compared = Sieve(needed.select("node.*")).may_hold(F.col("id"), F.col("text_id"))
    return stored(
        _identified(documents).filter(compared).select(F.struct("id", "text_id").alias("node"), "text")
        .join(needed, "node").dropDuplicates(["node"]),
        "candidate-texts",
    )


def _confirmed(pairs: DataFrame, documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    texts = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), documents)

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        verdicts: list[bool] = []
        both = [text for pair in zip(left, right, strict=True) for text in pair]
        for part in batches(both):
            # a slice may end between the two texts of a pair: pairs are taken by their first text
            pair = both[part.start + part.start % 2 : part.stop + part.stop % 2]
            owner, hashes = shingle_sets(pair, shingle_words)
            total = np.bincount(owner // 2, minlength=len(pair) // 2)
            order = np.lexsort((hashes, owner // 2))
            who, what = (owner // 2)[order], hashes[order]
            shared = np.bincount(who[1:][(who[1:] == who[:-1]) & (what[1:] == what[:-1])], minlength=len(pair) // 2)
            verdicts.extend(100 * shared >= percent * (total - shared))
        return pd.Series(verdicts)

    return (
        pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")
        .filter(similar("left", "right"))
        .select("a", "b")
    )


def group_near_copies(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, min_similarity_percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Connect documents whose shingle sets have a Jaccard similarity of the given percentage or more.

    Returns a row per input row: ``doc_id``, ``text_id`` (a hash of the text, which with
    doc_id tells rows apart), ``n_shingles``, ``component_id``, the smallest doc_id
    reachable over links, and ``stays``, true for one text of each component. Texts without words, null ones included, have no shingles and no
    links. Rows that repeat a doc_id are linked by their own texts. Rows without doc_id
    count as the largest: where a component has no other, its id is null. Other columns
    are ignored; an empty table gives an empty result.
    """
    least = min_similarity_percent / 100
    rows = stored(sketch_documents(documents, shingle_words), "sketches")
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = stored(
        rows.filter("n_shingles > 0")
        .groupBy(*same_set)
        .agg(F.min(F.struct("id", "text_id")).alias("node"), F.first("sketch").alias("sketch")),
        "text-classes",
    )
    candidates = stored(_estimated(_first_pairs(classes), classes, least), "candidate-links")
    # one link per class: to the first pivot that looks similar beyond doubt, else to the most similar one
    doubtful = F.col("estimate") < least + ESTIMATE_MARGIN / 3
    choice = F.struct(doubtful, F.when(doubtful, -F.col("estimate")).otherwise(0.0), "pivot_draw")
    likely = stored(candidates.groupBy("a").agg(F.min_by("b", choice).alias("b")), "candidate-links")
    links = stored(_confirmed(likely, documents, shingle_words, min_similarity_percent), "links")
    apart = stored(_estimated(_pairs_apart(classes, components(links)), classes, least), "candidate-links")
    links = links.union(stored(_confirmed(apart, documents, shingle_words, min_similarity_percent), "links"))
    roots = components(links)
    rest = stored(_beyond_pivots(documents, classes, roots, shingle_words, min_similarity_percent), "links")
    if not rest.isEmpty():
        roots = components(links.union(rest))
    rooted = classes.join(roots, "node", "left").select(*same_set, F.coalesce("root", "node").alias("root"))
    own = F.struct("id", "text_id")
    component = F.coalesce("root", own)
    return rows.join(rooted, same_set, "left").select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "text_id", "n_shingles",
        F.nullif(component["id"], F.lit(NO_ID)).alias("component_id"), (component == own).alias("stays"),
    )


def drop_near_copies(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, min_similarity_percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """One document of each group of near copies, with all its columns.

    Rows that agree in doc_id and text are one document. Texts without words have no copies.
    """
    groups = group_near_copies(documents, shingle_words, min_similarity_percent)
    staying = groups.filter("stays").select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text_id").distinct()
    row = [F.coalesce("document.doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64(text_or_empty(F.col("document.text"))).alias("text_id")]
    return (
        documents.select(F.struct("*").alias("document"))
        .select("document", *row)
        .join(staying, ["id", "text_id"])
        .dropDuplicates(["id", "text_id"])
        .select("document.*")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    groups = group_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), 3, 85)
    return groups.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
