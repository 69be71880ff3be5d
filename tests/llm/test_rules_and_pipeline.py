"""Line, quality, url and mixing rules against plain Python versions, and every stage of the pipeline."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from wardline.llm.mixing import source_targets
from wardline.llm.quality import judge
from wardline.llm.repeated_lines import drop_repeated_lines
from wardline.llm.url_filter import judge_urls

BLANKS = " \t\n\x0b\f\r"
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda x: x[0].lower(), text)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up prose with shared lines, copies, near copies, symbols, repeats, nulls and repeated rows."""
    rng = random.Random(9)
    vocabulary = ["the", "and", "of", "#tag", "a$b"] + ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(900)]
    shared = [" ".join(rng.choices(vocabulary[5:], k=12)) for _ in range(4)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(vocabulary, [60, 40, 40, 1, 1] + [1] * 900, k=n))

    texts = []
    for k in range(60):
        lines = [prose(rng.choice([5, 40, 90])) for _ in range(rng.randint(1, 4))]
        lines += [rng.choice(("", " ", "\t")) + (line.upper() if rng.random() < 0.4 else line) for line in shared if rng.random() < 0.3]
        texts.append("\n".join(rng.sample(lines, len(lines)) + lines[:1] * (k % 5 == 0)))
    texts += [texts[3], texts[3], texts[4] + " end", prose(12_000), "", None, " \n\t", "a b c " * 40, "one two"]
    rows = [(k, text, "en", f"s{k % 4}" if k % 7 else None, len(text or "")) for k, text in enumerate(texts)]
    return [*rows, rows[7], rows[7]]


def test_lines_equal_a_plain_version(spark, rows):
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[lower(line.strip(BLANKS))].add(doc_id)
    expected = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        keys = [lower(line.strip(BLANKS)) for line in lines]
        stay = [len(key) < 40 or len(holders[key]) < 5 or doc_id == max(holders[key]) for key in keys]
        expected[doc_id, "\n".join(itertools.compress(lines, stay)), len(lines), len(lines) - sum(stay)] += 1
    found = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert Counter(map(tuple, found.select("document.doc_id", "document.text", "n_lines", "n_dropped").collect())) == expected
    assert sum(key[3] for key in expected) > 20


def test_quality_counts_equal_a_plain_version(spark, rows):
    expected = Counter()
    for doc_id, text, *_ in rows:
        own = words(text)
        windows = Counter(zip(own, own[1:], own[2:]))
        repeated = {k + j for k in range(len(own) - 2) for j in range(3) if windows[tuple(own[k : k + 3])] > 1}
        full = [line for line in (text or "").split("\n") if line.strip(BLANKS)]
        failed = len(own) < 50 or 100 * len(repeated) > 50 * len(own)
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        expected[doc_id, len(own), sum(map(len, own)), symbols, len(full) - len(set(full)), len(repeated), failed] += 1
    columns = ["document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = judge(spark.createDataFrame(rows, SCHEMA))
    assert Counter(map(tuple, judged.select(*columns).collect())) == expected
    assert judged.where("kept AND base_failed").count() == 0 < judged.where("kept").count()


def test_url_rules_equal_a_plain_version(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    hosts = ["org", "example.org", "a.b.EXAMPLE.org", "badexample.org", "x.com", "com", "orgs", "net", ""]
    tails = ["", "/", "/es", "/es/", "/en/1", "/en/12?x", "/en/2", "/fr/#a", "/de/x/", "?/de/", "/DE/"]
    urls = [f"{scheme}{host}{tail}" for scheme in ("http://", "s3a://", "") for host in hosts for tail in tails]
    expected = {}
    for url in urls:
        host, path = "", ""
        if "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        fit = [r for r in rules if re.search(rf"(^|\.){re.escape(r.split('/')[0])}$", lower(host)) and path.startswith(r[r.index("/") :])]
        longest = max(fit, key=len, default=None)
        expected[url] = (lower(host), path, longest, rules.get(longest, "allow"))
    pages = spark.createDataFrame([(url, "clash") for url in urls], "url string, path string")
    found = judge_urls(pages).select("page.url", "host", "path", "rule", "verdict").collect()
    assert {r.url: tuple(r[1:]) for r in found} == expected and len(found) == len(urls)


@pytest.mark.parametrize("sizes", [[100, 5, 90, 0, 400], [10, 10], [7], [1, 1000, 1, 1000, 1, 3], [0, 0]])
def test_targets_equal_repeated_sharing(spark, sizes):
    names = [f"s{k}" for k in range(len(sizes) - 1)] + [None]
    weights, target, open_ = [k % 3 + 1 for k in range(len(sizes))], [0.0] * len(sizes), set(range(len(sizes)))
    while open_:  # hand out what is left by weight, close whoever reaches the limit, and start again
        left = sum(sizes) - sum(target[k] for k in range(len(sizes)) if k not in open_)
        share = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if share * weights[k] > 3 * sizes[k]}
        for k in open_:
            target[k] = 3.0 * sizes[k] if k in full else share * weights[k]
        open_ = open_ - full if full else set()
    table = spark.createDataFrame(list(zip(names, sizes, strict=True)), "source string, source_size bigint")
    found = {r.source: r.target for r in source_targets(table).collect()}
    assert found == pytest.approx(dict(zip(names, target, strict=True)))


def test_every_stage_takes_odd_rows_and_keeps_the_columns(spark, rows, monkeypatch):
    documents = spark.createDataFrame(rows, SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        empty = stage(spark, documents.limit(0), "")
        assert empty.count() == 0, name
        result = stage(spark, documents, "")
        if name == "sequence packing":
            assert result.agg({"length": "sum"}).first()[0] > 0
            continue
        assert result.columns == documents.columns == empty.columns, name
        found = Counter(r.doc_id for r in result.collect())
        clean = {k for k, text, *_ in rows if len(words(text)) >= 50}
        if name == "quality rules":
            assert found.keys() <= clean and len(found) > 0.8 * len(clean)
            assert found[7] == (3 if 7 in found else 0)
        if name == "line dedup":
            assert found == Counter(r[0] for r in rows)
        if name == "near-duplicate removal":
            assert max(found.values()) == 1 and len(found.keys() & {3, 60, 61}) == 1
            assert found.keys() >= {r[0] for r in rows[:60]} - {3, 4}
