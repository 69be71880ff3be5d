"""URL rules judged through a cascade of Bloom filters.

A Bloom filter of the listed keys lets some unlisted ones through. The cascade's
next level holds exactly those, found by testing every key that the corpus has;
the level after holds the listed keys which that one catches wrongly, and so on
until nothing is wrong. For the corpus it was built over, membership is then exact
and needs no join: the filters travel as small constants inside the projection.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.storage import stored
from wardline.llm.text import UPPER

# host and path prefix, then what to do with urls below them
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
# words in host names that no rule covers
BLOCKED_HOST_WORDS = ("adult", "bets", "casino", "pills", "porn", "viagra", "xxx")


@dataclass(frozen=True)
class BloomFilter:
    level: int
    n_bits: int
    n_hashes: int
    words: str  # 64-bit words as comma-separated numbers, one constant once the plan is optimised

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.level), F.lit(i), key), F.lit(self.n_bits)) for i in range(self.n_hashes)]

    def may_hold(self, key: Column) -> Column:
        bits = F.split(F.lit(self.words), ",").cast("array<bigint>")
        found = F.lit(True)
        for at in self.positions(key):
            found = found & (F.getbit(F.get(bits, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1)
        return found


def _bloom_filter(keys: DataFrame, n_keys: int, false_positive_rate: float, level: int) -> BloomFilter:
    n_hashes = max(1, round(-math.log2(false_positive_rate)))
    empty = BloomFilter(level, 64 * math.ceil(n_keys * n_hashes / math.log(2) / 64), n_hashes, "")
    found = (
        keys.select(F.explode(F.array(*empty.positions(F.col("key")))).alias("at"))
        .groupBy(F.floor(F.col("at") / 64).alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("at") % 64).cast("int"))).alias("bits"))
    )
    words = ["0"] * (empty.n_bits // 64)
    for row in found.collect():  # about 1.5 n_hashes bits for each key of this level
        words[row.word] = str(row.bits)
    return BloomFilter(level, empty.n_bits, n_hashes, ",".join(words))


def build_cascade(keys: DataFrame) -> list[BloomFilter]:
    """Filters that tell listed from unlisted keys without error for every row of ``keys``.

    ``keys`` has distinct ``key`` values and ``listed``. The first level's error rate
    follows the share of listed keys, so that both sides of every later level are small.
    """
    keys = stored(keys, "filter-keys")
    n_listed, n_other = keys.agg(
        F.coalesce(F.sum(F.col("listed").cast("bigint")), F.lit(0)), F.count_if(~F.col("listed"))
    ).first()
    held, others, n_held = keys.filter("listed"), keys.filter("not listed"), n_listed
    rate = min(0.5, max(n_listed, 1) / max(n_other, 1))
    levels: list[BloomFilter] = []
    while n_held:
        level = _bloom_filter(held, n_held, rate, len(levels))
        levels.append(level)
        held, others = others.filter(level.may_hold(F.col("key"))), held
        n_held, rate = held.count(), 0.5
    return levels


def is_listed(levels: Sequence[BloomFilter], key: Column) -> Column:
    """Exact membership of a key that the cascade was built over."""
    if not levels:
        return F.lit(False)
    return levels[0].may_hold(key) & ~is_listed(levels[1:], key)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty for null and without ``://``."""
    after = F.when(F.locate("://", url) > 0, F.substr(url, F.locate("://", url) + 3))
    rest = F.coalesce(after, F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return _lower_ascii(host), path


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = RULES,
    blocked_host_words: Sequence[str] = BLOCKED_HOST_WORDS,
) -> DataFrame:
    """Allow or block every page by the longest rule that fits its url.

    A rule ``host/path`` fits its host and all subdomains where the url's path starts
    with the rule's. Pages without a rule are blocked if a word of their host name is
    listed, else allowed; so are pages whose url is null or has no host. Returns
    ``page`` (the row's columns), ``host``, ``path``, ``rule`` and ``verdict``, one row per
    input row; equal urls get equal verdicts.
    """
    # only host endings with as many labels, and path starts as long, as some rule has can be listed
    hosts = [rule.split("/", 1)[0] for rule, _ in rules]
    label_counts = sorted({host.count(".") + 1 for host in hosts})
    path_lengths = sorted({len(rule) - len(host) for (rule, _), host in zip(rules, hosts, strict=True)})
    host, path = host_and_path(F.col("page.url"))
    parsed = pages.select(F.struct("*").alias("page")).select("page", host.alias("host"), path.alias("path"))
    endings = [F.substring_index("host", ".", -n) for n in label_counts]
    candidates = [F.concat(ending, F.substring("path", 1, n)) for ending in endings for n in path_lengths]
    keyed = parsed.select(
        "*",
        F.array_distinct(F.array(*candidates)).alias("rule_keys"),
        F.transform(F.split("host", "[.-]"), lambda word: F.concat(F.lit("word "), word)).alias("word_keys"),
    )
    listed = [rule for rule, _ in rules] + [f"word {word}" for word in blocked_host_words]
    spark = pages.sparkSession
    universe = (
        keyed.select(F.explode(F.concat("rule_keys", "word_keys")).alias("key"), F.lit(False).alias("listed"))
        .union(spark.createDataFrame([(key, True) for key in listed], "key string, listed boolean"))
        .groupBy("key")
        .agg(F.max("listed").alias("listed"))
    )
    cascade = build_cascade(universe)
    blocking = build_cascade(
        spark.createDataFrame([(rule, verdict == "block") for rule, verdict in rules], "key string, listed boolean")
    )
    fitting = F.filter("rule_keys", lambda key: is_listed(cascade, key))
    longest = F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key).alias("n"), key.alias("rule"))))
    by_host = F.exists("word_keys", lambda key: is_listed(cascade, key))
    ruled = keyed.select("page", "host", "path", longest["rule"].alias("rule"), by_host.alias("by_host"))
    blocked = F.when(F.col("rule").isNotNull(), is_listed(blocking, F.col("rule"))).otherwise(F.col("by_host"))
    return ruled.select(
        "page", "host", "path", "rule", F.when(blocked, F.lit("block")).otherwise(F.lit("allow")).alias("verdict")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict for every page of the crawl."""
    judged = judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return judged.select("page.page_id", "host", "path", "rule", "verdict")
