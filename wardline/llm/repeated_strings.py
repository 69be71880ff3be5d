"""Removal of long byte strings that occur more than once in the corpus.

Every start of a ``length``-byte string belongs to the string's anchor. Starts with
the same anchor are judged together: if all their bytes occur elsewhere in the same
arrangement, all are repeated; if the bytes that they have in common occur nowhere
else, none is. Only the rest is cut into finer cells and judged again, down to
single starts. All rounds count 64-bit hashes, merged in each task before the
shuffle, so a passage that a third of all documents share is no larger a group than
any other, and no text is compared with another one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.anchors import GRAM_BYTES, RollingHash, anchor_of_each
from wardline.llm.shingles import batches
from wardline.llm.sieve import Sieve
from wardline.llm.storage import stored
from wardline.llm.text import text_or_empty

LENGTH = 400
CELL_STARTS = (16, 1)

TEXT_KEY = ["text_id", "n_bytes"]
CELL_SCHEMA = "text_id bigint, n_bytes int, anchor int, nearest int, furthest int, shared bigint, whole bigint"


def _keyed(documents: DataFrame) -> DataFrame:
    text = text_or_empty(F.col("text"))
    return documents.select(F.xxhash64(text).alias("text_id"), F.octet_length(text).alias("n_bytes"), text.alias("text"))


def _cells(rolling: RollingHash, owner, begin, anchor, nearest, furthest, width: int, length: int) -> list[np.ndarray]:
    """Cut ranges of starts into cells of a fixed grid of distances from the anchor.

    ``shared`` hashes the bytes common to all strings of the grid's cell, ``whole`` the bytes of
    all strings whose starts are really there.
    """
    first = nearest // width
    n_cells = furthest // width - first + 1
    unit = np.repeat(np.arange(len(anchor)), n_cells)
    cell = np.arange(len(unit)) - np.repeat(np.cumsum(n_cells) - n_cells, n_cells) + first[unit]
    low, high = cell * width, np.minimum(cell * width + width - 1, length - GRAM_BYTES)
    at, near, far = anchor[unit], np.maximum(nearest[unit], low), np.minimum(furthest[unit], high)
    odd = np.uint64(0x9E3779B97F4A7C15)
    shared = rolling(at - low, at - high + length) ^ (cell.astype(np.uint64) * odd)
    whole = rolling(at - far, at - near + length) ^ ((near * length + far).astype(np.uint64) * odd)
    return [owner[unit], at - begin[unit], near, far, shared.view(np.int64), whole.view(np.int64)]


def _cell_batch(keys: list[pa.Array], cells: list[np.ndarray]) -> pa.RecordBatch:
    owner, *rest = cells
    columns = [key.take(pa.array(owner)) for key in keys]
    kinds = [pa.int32()] * 3 + [pa.int64()] * 2
    return pa.RecordBatch.from_arrays(
        columns + [pa.array(values).cast(kind) for values, kind in zip(rest, kinds, strict=True)],
        names=[field.split(" ")[0] for field in CELL_SCHEMA.split(", ")],
    )


def _anchored_starts(documents: DataFrame, length: int) -> DataFrame:
    """All starts of every text, one row per anchor."""

    def find(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column(2).to_pylist()
            for part in batches(texts):
                encoded = [text.encode() for text in texts[part]]
                sizes = np.array([len(x) for x in encoded])
                begins = np.cumsum(sizes) - sizes
                data = np.frombuffer(b"".join(encoded), np.uint8)
                if sizes.max(initial=0) < length:
                    continue
                rolling = RollingHash(data)
                anchors = anchor_of_each(rolling, len(data), length)
                inside = np.zeros(len(data) + 1, np.int64)
                long = sizes >= length
                np.add.at(inside, begins[long], 1)
                np.add.at(inside, (begins + sizes)[long] - length + 1, -1)
                starts = np.flatnonzero(np.cumsum(inside)[: len(anchors)])
                own = anchors[starts]
                new = np.ones(len(starts), bool)
                new[1:] = (own[1:] != own[:-1]) | (starts[1:] != starts[:-1] + 1)
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(starts)) - 1
                anchor = own[first]
                text = np.searchsorted(begins, starts[first], side="right") - 1
                cells = _cells(
                    rolling, text, begins[text], anchor, anchor - starts[last], anchor - starts[first],
                    length, length,
                )
                yield _cell_batch([batch.column(0)[part], batch.column(1)[part]], cells)

    return _keyed(documents).mapInArrow(find, CELL_SCHEMA)


def _finer(texts: DataFrame, cells: DataFrame, width: int, length: int) -> DataFrame:
    """Undecided cells cut into cells of ``width`` starts."""

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for at in range(batch.num_rows):
                data = np.frombuffer(batch.column(2)[at].as_py().encode(), np.uint8)
                units = batch.column(3)[at].values
                anchor, nearest, furthest = (units.field(k).to_numpy().astype(np.int64) for k in range(3))
                zeros = np.zeros(len(anchor), np.int64)
                cells = _cells(RollingHash(data), zeros, zeros, anchor, nearest, furthest, width, length)
                yield _cell_batch([batch.column(0)[at : at + 1], batch.column(1)[at : at + 1]], cells)

    units = cells.groupBy(*TEXT_KEY).agg(F.collect_list(F.struct("anchor", "nearest", "furthest")).alias("cells"))
    return texts.join(units, TEXT_KEY).select(*TEXT_KEY, "text", "cells").mapInArrow(cut, CELL_SCHEMA)


def _judged(cells: DataFrame) -> DataFrame:
    """Cells that are ``repeated`` as a whole or still ``undecided``; others hold no repeated string.

    Of equal cells in an undecided group one goes on, as a witness for the rest.
    """
    place = F.struct(*TEXT_KEY, "anchor")
    wholes = cells.groupBy("shared", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("witness"))
    groups = wholes.groupBy("shared").agg(
        F.sum("n").alias("members"), F.count(F.lit(1)).alias("variants"), F.max("shared").alias("same")
    )
    known = (
        wholes.withColumn("same", F.col("shared"))
        .join(groups.filter("members > 1"), ["shared", "same"])
        .select("shared", "whole", (F.col("n") > 1).alias("repeated"), (F.col("variants") > 1).alias("split"), "witness")
    )
    undecided = F.col("split") & (~F.col("repeated") | (place == F.col("witness")))
    return cells.join(known, ["shared", "whole"]).select(
        *TEXT_KEY, "anchor", "nearest", "furthest", "repeated", undecided.alias("undecided")
    ).filter("repeated or undecided")


def drop_repeated_strings(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8; overlapping occurrences and those within one text count, matches
    never cross texts, and all strings are judged on the input. Returns a row per input
    row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``, the remaining bytes, which need not be valid UTF-8. Null texts are empty,
    repeated rows remove each other when long enough, rows without doc_id are treated like
    others, other columns are ignored, an empty table gives an empty result.
    """
    judged = stored(_judged(stored(_anchored_starts(documents, length), "cells")), "judged-cells")
    found = judged.filter("repeated")
    open_texts = judged.filter("undecided").select(*TEXT_KEY).distinct()
    wanted = Sieve(open_texts).may_hold(*map(F.col, TEXT_KEY))
    texts = stored(
        _keyed(documents).filter(wanted).join(open_texts, TEXT_KEY).dropDuplicates(TEXT_KEY), "undecided-texts"
    )
    for width in CELL_STARTS:
        finer = stored(_finer(texts, judged.filter("undecided"), width, length), "cells")
        judged = stored(_judged(finer), "judged-cells")
        found = found.union(judged.filter("repeated"))

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            results = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                data, kept, end, removed, runs = text.as_py().encode(), [], 0, 0, 0
                for span in spans.as_py() or ():
                    begin, until = span["begin"], span["until"]
                    if begin > end or not runs:
                        kept.append(data[end:begin])
                        runs, end = runs + 1, begin
                    removed += max(0, until - end)
                    end = max(end, until)
                results.append((len(data), removed, runs, b"".join([*kept, data[end:]])))
            sizes, removed, runs, kept = zip(*results, strict=True) if results else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    span = F.struct(
        (F.col("anchor") - F.col("furthest")).alias("begin"),
        (F.col("anchor") - F.col("nearest") + length).alias("until"),
    )
    spans = stored(found.groupBy(*TEXT_KEY).agg(F.sort_array(F.collect_set(span)).alias("spans")), "repeated-spans")
    text = text_or_empty(F.col("text"))
    rows = documents.select(
        "doc_id", text.alias("text"), F.xxhash64(text).alias("text_id"), F.octet_length(text).alias("n_bytes")
    )
    affected = Sieve(spans.select(*TEXT_KEY)).may_hold(*map(F.col, TEXT_KEY))
    cleaned = rows.filter(affected).join(spans, TEXT_KEY, "left").select("doc_id", "text", "spans")
    untouched = rows.filter(~affected).select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType))
    return cleaned.union(untouched).mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )


def string_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that the corpus repeats: counts and digest of the rest."""
    result = drop_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
