"""Packing documents into fixed-length training sequences by length patterns.

Only the histogram of piece lengths decides how to pack, and it has at most one
bin per length whatever the corpus size. Patterns of up to three lengths that
fill a sequence exactly get repeat counts by non-negative least squares against
the histogram; counts are rounded, and what they leave over is packed best fit or
by filling up one sequence after another with any lengths left. The latter is also
tried on the whole histogram, since a few dominant lengths may fit no such pattern.
The way with the fewest sequences is taken.
The resulting plan is a table of places per length. The i-th piece of a length takes
the i-th place, so documents never meet in a join or a group to be packed.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.storage import stored
from wardline.llm.text import text_or_empty
from wardline.llm.tokens import token_bytes

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = b"\0\0\0\0"

PIECE_FIELDS = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint"


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a first that may be shorter."""
    first = (n_tokens - 1) % capacity + 1
    starts = [0, *range(first, n_tokens, capacity)]
    return [(start, capacity if start else first) for start in starts]


def tokenized_pieces(documents: DataFrame, tokenizer_dir: str, capacity: int, with_ids: bool) -> DataFrame:
    """Pieces of every document, numbered per task and length in order of appearance."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = token_bytes(text.as_py(), tokenizer_dir) + END_OF_DOCUMENT
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    own = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, piece, start, length, zlib.crc32(own), task, seen[length], *[own] * with_ids))
                    seen[length] += 1
            columns = list(zip(*rows, strict=True)) or [()] * len(fields)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, kinds)], names=fields
            )

    schema = PIECE_FIELDS + (", ids binary" if with_ids else "")
    fields = [field.split(" ")[0] for field in schema.split(", ")]
    types = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    kinds = [types[field.split(" ")[1]] for field in schema.split(", ")]
    return documents.select("doc_id", text_or_empty(F.col("text"))).mapInArrow(pieces, schema)


def _fit_patterns(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns of one to three lengths that fill a sequence, and their fitted repeat counts."""
    capacity = len(histogram) - 1
    longest = np.arange(1, capacity + 1)
    step = max(1, capacity // 128)  # the middle length of a triple comes from a grid
    a, b = (x.ravel() for x in np.meshgrid(longest, np.arange(0, capacity, step)))
    c = capacity - a - b
    patterns = np.stack([a, b, c], axis=1)[(c >= 0) & (a >= c)]
    pairs = np.stack([longest, 0 * longest, capacity - longest], axis=1)[2 * longest >= capacity]
    patterns = np.unique(np.sort(np.concatenate([patterns, pairs]), axis=1), axis=0)
    patterns = patterns[((histogram[patterns] > 0) | (patterns == 0)).all(axis=1)]
    wanted = histogram.astype(float)
    wanted[0] = 0
    repeats = np.zeros(len(patterns))
    if not len(patterns):
        return patterns, repeats

    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(patterns[:, k], x, capacity + 1) for k in range(3))
        total[0] = 0
        return total

    steepest = used(np.ones(len(patterns)))[patterns].sum(axis=1).max()
    point, momentum = repeats, 1.0
    for _ in range(300):  # accelerated projected gradient: each step keeps all counts at 0 or more
        residual = used(point) - wanted
        moved = np.maximum(0, point - residual[patterns].sum(axis=1) / steepest)
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        point, repeats, momentum = moved + (momentum - 1) / following * (moved - repeats), moved, following
    return patterns, repeats


def _best_fit(left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pack from the longest piece down, each into the fullest sequence that has room for it."""
    capacity = len(left) - 1
    open_by_space: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            space = next((s for s in range(length, capacity) if open_by_space[s]), None)
            if space is None:
                fits = capacity // length
                full, rest = divmod(count, fits)
                groups = [((length,) * fits, full), ((length,) * rest, 1 if rest else 0)]
                for lengths, times in groups:
                    if times:
                        open_by_space[capacity - sum(lengths)].append((lengths, times))
                break
            lengths, times = open_by_space[space].pop()
            taken = min(times, count)
            if times > taken:
                open_by_space[space].append((lengths, times - taken))
            open_by_space[space - length].append(((*lengths, length), taken))
            count -= taken
    return [group for groups in open_by_space.values() for group in groups]


def _fullest_sequence(longest: int, left: np.ndarray) -> tuple[int, ...]:
    """``longest`` and those of the pieces left that fill its sequence best, long ones first."""
    space = len(left) - 1 - longest
    reached = [1]  # bit s is set where the steps so far can fill s tokens
    steps: list[tuple[int, int]] = []
    for n in (np.flatnonzero(left[1 : min(longest, space) + 1])[::-1] + 1).tolist():
        copies, step = min(int(left[n]) - (n == longest), space // n), 1
        while copies:
            step = min(step, copies)
            steps.append((n, step))
            reached.append((reached[-1] | reached[-1] << n * step) & ((2 << space) - 1))
            copies, step = copies - step, 2 * step
        if reached[-1] >> space:
            break
    filled, lengths = reached[-1].bit_length() - 1, [longest]
    for (n, step), before in zip(reversed(steps), reversed(reached[:-1]), strict=True):
        if not before >> filled & 1:
            lengths += [n] * step
            filled -= n * step
    return tuple(lengths)


def _fill_up(left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pack from the longest piece down, each with the pieces that fill its sequence best."""
    left, packed = left.copy(), []
    for length in range(len(left) - 1, 0, -1):
        while left[length]:
            lengths = _fullest_sequence(length, left)
            times = min(int(left[n]) // lengths.count(n) for n in set(lengths))
            packed.append((lengths, times))
            for n in lengths:
                left[n] -= times
    return packed


def pack_histogram(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """How often to use which combination of lengths so that every piece has a place."""
    left = histogram.astype(np.int64)
    packed: list[tuple[tuple[int, ...], int]] = []
    patterns, fitted = _fit_patterns(histogram)
    rounded = np.diff(np.floor(np.cumsum(fitted) + 0.5), prepend=0).astype(np.int64)
    for at in np.flatnonzero(rounded):
        lengths = tuple(int(n) for n in patterns[at] if n)
        times = min(int(rounded[at]), *(int(left[n]) // lengths.count(n) for n in lengths))
        if times > 0:
            packed.append((lengths, times))
            for n in lengths:
                left[n] -= times
    ways = [packed + _best_fit(left), packed + _fill_up(left), _fill_up(histogram)]
    return min(ways, key=lambda groups: sum(times for _, times in groups))


def places(packed: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first, sequence, offset), sorted: from its ``first``-th piece on, pieces of
    ``length`` go to sequences from ``sequence`` on, at ``offset``."""
    rows, given, sequence = [], defaultdict(int), 0
    for lengths, times in packed:
        offset = 0
        for length in lengths:
            rows.append((length, given[length], sequence, offset))
            given[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack_documents(
    documents: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    A document is its ids and a closing id 0; null texts are empty and so a single 0.
    Longer documents are cut into full pieces after a first one that may be shorter.
    Returns a row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` (places in a sequence have no gaps); with ``with_ids``
    also ``ids``, little-endian unsigned 32-bit. Repeated rows are packed one by one,
    null doc_ids stay null, other input columns are ignored, an empty table gives an
    empty result.
    """
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = stored(tokenized_pieces(documents, tokenizer_dir, capacity, with_ids), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        histogram[row.length] = row.n
    plan = places(pack_histogram(histogram))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = int(histogram.max()) + 1
        keys = plan[:, 0] * reach + plan[:, 1]
        for batch in batches:
            length, nth = (batch.column(name).to_numpy() for name in ("length", "rank"))
            row = np.searchsorted(keys, length * reach + nth, side="right") - 1
            found = {"sequence_id": plan[row, 2] + nth - plan[row, 1], "offset": plan[row, 3]}
            kept = {name: batch.column(name) for name in batch.schema.names if name != "rank"}
            yield pa.RecordBatch.from_pydict(kept | {k: pa.array(v) for k, v in found.items()})

    ranked = pieces.join(starts, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids,
        (F.col("before") + F.col("nth")).alias("rank"),
    )
    fields = [f"{name} {kind}" for name, kind in ranked.dtypes if name != "rank"]
    return ranked.mapInArrow(place, ", ".join([*fields, "sequence_id bigint", "offset bigint"]))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
