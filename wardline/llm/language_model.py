"""Scoring texts with a smoothed n-gram model that is learned from the corpus itself.

The model is a weighted automaton. Its states are word sequences seen in training, an arc
reads one more word, and a failure arc drops the oldest word of the state at a price. A text
is read once from left to right and carries its state along.

The whole model fits nowhere, but a block of texts only meets its own n-grams. So every block
asks for these once: they are counted over all blocks by ranges of their hashes, and the counts
come back to the block, which builds its part of the automaton from them. First all words and
pairs are asked for. Of longer n-grams only those need asking whose beginning and end both
occur in other blocks too.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.shingles import batches, hashed_words, mixed
from wardline.llm.text import text_or_empty

# how many made-up observations the shorter history adds to the counts of a one- and a two-word history
PRIORS = (1000.0, 5.0)
BLOCK_BYTES = 12_000_000
RANGE_NGRAMS = 2_000_000

START, END = np.uint64(0x5EED0F7E), np.uint64(0xE0D0F7E5)

ASKED = "size int, range bigint, block bigint, ngrams binary, counts binary"
ANSWERED = "size int, range bigint, block bigint, counts binary"
SCORED = (
    "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
)


def _packed(numbers: np.ndarray) -> bytes:
    """All numbers, their bytes ordered by place value, since leading zeros compress best side by side."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


class BlockNgrams:
    """All n-grams of a block of texts, each text being a start mark, its words and an end mark.

    N-grams are numbered by size, then hash: ``keys[k]`` are the hashes of those of ``k + 1``
    tokens, whose numbers begin at ``first[k]``. ``at[k]`` has for every token the number of the
    n-gram of that size that ends there, if the text reaches back so far (``whole[k]``).
    ``history`` and ``shorter`` lead from an n-gram to the one without its last or first token.
    """

    def __init__(self, texts: list[str], longest: int):
        parts = [hashed_words(texts[part]) for part in batches(texts)]
        lengths = np.concatenate([np.diff(first) for _, first in parts])
        words = np.concatenate([hashes for hashes, _ in parts])
        ends = np.cumsum(lengths)
        tokens = np.insert(words, np.concatenate([ends - lengths, ends]), 0)  # room for both marks of each text
        self.lengths = lengths + 2
        self.begins = np.cumsum(self.lengths) - self.lengths
        tokens[self.begins] = START
        tokens[self.begins + self.lengths - 1] = END
        place = np.arange(len(tokens)) - np.repeat(self.begins, self.lengths)
        self.whole = place >= np.arange(longest)[:, None]
        self.at = np.zeros((longest, len(tokens)), np.int32)
        self.keys, self.first, links, hashes = [], [0], [], tokens
        for k in range(longest):
            here = np.flatnonzero(self.whole[k])
            if k:
                hashes = mixed(np.concatenate([hashes[:1], hashes[:-1]]) * np.uint64(3) + tokens + np.uint64(k))
            keys, sample, number = np.unique(hashes[here], return_index=True, return_inverse=True)
            self.at[k, here] = self.first[k] + number
            links.append((self.at[k - 1, here[sample] - 1], self.at[k - 1, here[sample]]))
            self.keys.append(keys)
            self.first.append(self.first[k] + len(keys))
        self.history, self.shorter = (np.concatenate(x) for x in zip(*links, strict=True))

    def counts(self, training: np.ndarray, answers: pa.Table | None) -> tuple[np.ndarray, np.ndarray]:
        """How often training texts hold each n-gram, and which ones other blocks may hold too.

        Sizes without answers yet have the counts of this block alone.
        """
        used = self.whole & np.repeat(training, self.lengths)
        counts = np.bincount(self.at[used], minlength=self.first[-1])
        elsewhere = np.ones(len(counts), bool)
        for k in range(len(self.keys)):
            size = slice(self.first[k], self.first[k + 1])
            if k >= 2:  # words and pairs are asked for together
                elsewhere[size] = elsewhere[self.history[size]] & elsewhere[self.shorter[size]]
            answered = None if answers is None else answers.filter(pc.field("size") == k)
            if answered:
                asked = self.first[k] + np.flatnonzero(elsewhere[size])
                found = np.concatenate([_unpacked(x.as_py(), np.int64) for x in answered.sort_by("range")["counts"]])
                counts[asked], elsewhere[asked] = found >> 1, found & 1
        return counts, elsewhere


class Automaton:
    """The part of the model that a block of texts can reach.

    A state is the number of its n-gram in the block; one more state without words is the last.
    """

    def __init__(self, block: BlockNgrams, counts: np.ndarray, words: dict[str, int], priors: tuple[float, ...]):
        self.block, n, first = block, len(counts), block.first
        self.known = np.append(counts > 0, True)
        # unseen words are one kind of word, as frequent as words that training texts hold once
        unseen = (words["once"] + 1) / (words["tokens"] + 1 + (words["distinct"] > 0))
        probability = np.where(counts > 0, (1 - unseen) * counts / max(words["tokens"], 1), unseen)
        self.size = np.append(np.repeat(np.arange(1, len(first), dtype=np.int8), np.diff(first)), np.int8(0))
        self.failure = np.where(self.size > 1, np.append(block.shorter, np.int32(n)), np.int32(n))
        self.penalty = np.zeros(n + 1)
        self.following = np.where(self.known, np.arange(n + 1, dtype=np.int32), np.int32(n))
        for k, prior in enumerate(priors, 1):
            ngram, state = slice(first[k], first[k + 1]), slice(first[k - 1], first[k])
            history, shorter = counts[block.history[ngram]], probability[block.shorter[ngram]]
            self.penalty[state] = np.log10(prior / (counts[state] + prior))
            probability[ngram] = (counts[ngram] + prior * shorter) / (history + prior)
        # the longest n-grams are arcs only and lead to the state of their last words
        self.following[first[-2] : n] = self.following[block.shorter[first[-2] :]]
        self.log = np.log10(probability, out=probability)

    def scores(self) -> np.ndarray:
        """The log10 probability of each text; all texts of the block take a step at a time."""
        order = np.argsort(-self.block.lengths, kind="stable")
        begins, lengths, nowhere = self.block.begins[order], self.block.lengths[order], len(self.log)
        total, state = np.zeros(len(order)), self.block.at[0][begins]
        reading = len(order) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
        for step in range(1, lengths[0]):
            token = begins[: reading[step]] + step
            state = state[: len(token)]
            arc = self.block.at[self.size[state], token]
            failed = np.flatnonzero(~self.known[arc] & (state != nowhere))
            while len(failed):
                total[failed] += self.penalty[state[failed]]
                state[failed] = self.failure[state[failed]]
                arc[failed] = self.block.at[self.size[state[failed]], token[failed]]
                failed = failed[~self.known[arc[failed]] & (state[failed] != nowhere)]
            total[: len(token)] += self.log[arc]
            state = self.following[arc]
        result = np.empty(len(order))
        result[order] = total
        return result


def count_words(rows: DataFrame) -> dict[str, int]:
    """Number of words and end marks in training texts, how many are distinct and how many occur once."""

    def count(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in table:
            texts = batch.column(0).to_pylist()
            for part in batches(texts):
                hashes, first = hashed_words(texts[part])
                words, n = np.unique(np.append(hashes, np.repeat(END, len(first) - 1)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    words = rows.filter("training").select("text").mapInArrow(count, "word bigint, n bigint")
    found = words.groupBy("word").agg(F.sum("n").alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("distinct"),
        F.count_if(F.col("n") == 1).alias("once"),
    )
    return found.first().asDict()


def score_texts(
    documents: DataFrame,
    training: Column,
    priors: tuple[float, ...] = PRIORS,
    block_bytes: int = BLOCK_BYTES,
    range_ngrams: int = RANGE_NGRAMS,
) -> DataFrame:
    """Score every text with a model learned from the rows for which ``training`` is true.

    Tokens are the words, A-Z in lower case, and one end mark. ``priors`` has an entry per word
    of the longest history. Words that training texts don't hold count as one kind of word.
    Returns a row per input row: ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens that
    occur in training texts), ``train_tokens``, ``base_score`` (log10 probability by single words,
    with 0.1 added to each count) and ``score`` (by the automaton). Null texts are empty and have
    the end mark alone; a null ``training`` is false. Repeated rows count and are scored one by
    one, other columns are ignored, an empty table gives an empty result.

    Texts are dealt to blocks of about ``block_bytes``, and n-grams to ranges of ``range_ngrams``
    at most. They are told apart by 64-bit hashes.
    """
    text = text_or_empty(F.col("text"))
    rows = documents.select("doc_id", text.alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    words, longest = count_words(rows), len(priors) + 1
    total_bytes = rows.agg(F.sum(F.octet_length("text") + 2)).first()[0] or 0
    n_blocks = math.ceil(total_bytes / block_bytes) or 1
    # every second byte can end an n-gram of each size; words and pairs are asked for together
    range_bits = max(0, math.ceil(math.log2(max(1, total_bytes / range_ngrams))))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)))

    def ask(sizes: range, block: pa.Table, answers: pa.Table | None = None) -> pa.Table:
        ngrams = BlockNgrams(block["text"].to_pylist(), sizes.stop)
        counts, elsewhere = ngrams.counts(block["training"].to_numpy(), answers)
        ends = np.arange(1, 2**range_bits, dtype=np.uint64) << np.uint64(64 - range_bits if range_bits else 0)
        asked = []
        for k in sizes:
            needed = np.flatnonzero(elsewhere[ngrams.first[k] : ngrams.first[k + 1]])
            keys, own = ngrams.keys[k][needed], counts[ngrams.first[k] + needed]
            cuts = np.searchsorted(keys, ends)
            for at, (part, n) in enumerate(zip(np.split(keys, cuts), np.split(own, cuts), strict=True)):
                asked.append((k, at, block["block"][0].as_py(), _packed(np.diff(part, prepend=np.uint64(0))), _packed(n)))
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*asked, strict=True), kinds, strict=True)],
                        names=["size", "range", "block", "ngrams", "counts"])

    def ask_longer(sizes: range) -> Callable[[pa.Table, pa.Table], pa.Table]:
        return lambda block, answers: ask(sizes, block, answers)

    def answer(asked: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpacked(x.as_py(), np.uint64), dtype=np.uint64) for x in asked["ngrams"]]
        counts = np.concatenate([_unpacked(x.as_py(), np.int64) for x in asked["counts"]])
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals, several = np.zeros(len(at), np.int64), np.bincount(at) > 1
        np.add.at(totals, at, counts)
        found = 2 * totals[at] + several[at]  # the last bit says that more than one block asks
        answers = pa.array(map(_packed, np.split(found, np.cumsum([len(x) for x in keys])[:-1])), pa.binary())
        return asked.select(["size", "range", "block"]).append_column("counts", answers)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        ngrams = BlockNgrams(block["text"].to_pylist(), longest)
        counts, _ = ngrams.counts(block["training"].to_numpy(), answers)
        read = np.ones(len(ngrams.at[0]), bool)
        read[ngrams.begins] = False
        seen, owner = counts[ngrams.at[0]][read], np.repeat(np.arange(len(block)), ngrams.lengths - 1)
        base = np.log10((seen + 0.1) / (words["tokens"] + 0.1 * (words["distinct"] + 1)))
        return pa.table(
            {
                "doc_id": block["doc_id"], "training": block["training"], "n_tokens": ngrams.lengths - 1,
                "n_known": np.bincount(owner[seen > 0], minlength=len(block)),
                "train_tokens": np.full(len(block), words["tokens"]),
                "base_score": np.bincount(owner, base, len(block)),
                "score": Automaton(ngrams, counts, words, priors).scores(),
            }
        )

    blocks, by_range = dealt.groupBy("block"), ["size", "range"]
    asked = blocks.applyInArrow(lambda block: ask(range(2), block), ASKED)
    answers = asked.groupBy(by_range).applyInArrow(answer, ANSWERED)
    for k in range(2, longest):
        asked = blocks.cogroup(answers.groupBy("block")).applyInArrow(ask_longer(range(k, k + 1)), ASKED)
        answers = answers.union(asked.groupBy(by_range).applyInArrow(answer, ANSWERED))
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(score, SCORED)


def held_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of nine tenths of them, the others being held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(documents, ~held_out).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
