"""Ranked search against a plain Python ranking, on small made-up texts with awkward rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from wardline.llm import lexical_search
from wardline.llm.lexical_search import search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda x: x[0].lower(), term) for term in re.findall(TERM, text or "")]


def plain_ranking(documents, queries, results: int) -> Counter:
    counted = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in documents]
    counted = [(doc_id, own) for doc_id, own in counted if own]
    total = sum(own.total() for _, own in counted)
    holding = Counter(term for _, own in counted for term in own)
    ranked = Counter()
    for item_id, text, *_ in queries:
        scores = []
        for doc_id, own in counted:
            m, score = 50 + 50 * own.total() * len(counted) // total, 0
            for term in set(terms(text)) & set(own):
                weight = math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding[term] + 1)))
                score += weight * (10**9 * own[term] // (1000 * own[term] + 20 * m))
            if score:
                scores.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scores)[:results], 1):
            ranked[item_id, rank, doc_id, -score] += 1
    return ranked


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(3)
    vocabulary = ["the", "of", "Ünder", "x1"] + [f"w{k}é" for k in range(400)]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]

    def prose(n: int) -> str:
        return rng.choice(" -\x7f").join(rng.choices(vocabulary, weights, k=n))

    documents = [(k, prose(rng.choice([1, 5, 40, 200])), "clash") for k in range(700)]
    documents += [(700, prose(20000), None), (701, None, "x"), (702, "", "x"), (703, " -- ", "x"), (None, prose(30), "x")]
    documents += [documents[5], documents[5], (704, documents[5][1].upper(), "x")]
    queries = [(k, prose(12), 1) for k in range(25)] + [(25, None, 1), (26, "...", 1), (27, "nowhere", 1), (None, "the w7é", 1), (28, "THE the", 2)]
    return documents, queries


def test_search_ranks_like_a_plain_scan(spark, tables, monkeypatch):
    documents, queries = tables
    monkeypatch.setattr(lexical_search, "WINDOW_DOCUMENTS", 32)
    left = spark.createDataFrame(documents, "doc_id bigint, text string, item_id string").repartition(3)
    right = spark.createDataFrame(queries, "item_id bigint, text string, doc_id int")
    wanted = plain_ranking(documents, queries, 7)
    for block_terms in (150, 100_000):
        found = search(left, right, 7, block_terms)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert Counter(map(tuple, found.collect())) == wanted
    assert search(left.limit(0), right).count() == 0 and search(left, right.limit(0)).count() == 0
