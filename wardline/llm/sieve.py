"""Keeping rows without a join partner out of a join's shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.storage import stored

BITS_PER_KEY = 12
N_HASHES = 4
MAX_WORDS = 2**20


def stored_bits(places: DataFrame, n_words: int) -> DataFrame:
    """A row of ``n_words`` 64-bit ``words`` whose bits are set at the given places (column ``at``)."""
    words = places.select(
        F.floor(F.col("at") / 64).alias("word"),
        F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("at") % 64).cast("int")).alias("bits"),
    ).union(places.sparkSession.range(n_words).select("id", F.lit(0).cast("bigint")))
    merged = words.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    ordered = F.sort_array(F.collect_list(F.struct("word", "bits")))
    return stored(merged.agg(ordered["bits"].alias("words")), "sieve")


def is_set(words: Column, at: Column) -> Column:
    return F.getbit(F.get(words, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1


class Sieve:
    """A Bloom filter of the rows of ``keys``, for dropping most others before an exact join.

    It never takes more than ``MAX_WORDS`` 64-bit words (8 MB), so it is safe to send to
    every task; with too many keys for that it lets more through and the join does the rest.
    """

    def __init__(self, keys: DataFrame):
        self.n_words = min(MAX_WORDS, max(1, keys.count() * BITS_PER_KEY // 64))
        places = keys.select(F.explode(F.array(*self._places([F.col(c) for c in keys.columns]))).alias("at"))
        self.words = stored_bits(places, self.n_words)

    def _places(self, key: list[Column]) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(k), *key), F.lit(64 * self.n_words)) for k in range(N_HASHES)]

    def may_hold(self, *key: Column) -> Column:
        words, found = self.words.scalar(), F.lit(True)
        for at in self._places(list(key)):
            found = found & is_set(words, at)
        return found
