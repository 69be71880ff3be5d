"""Scores of the backoff automaton against a plain interpolated n-gram model, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wardline.llm.language_model import score_texts


def tokens(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda x: x[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + ["</s>"]


def plain_scores(rows, priors) -> Counter:
    """Every probability by recursion from the longest history to none."""
    ngrams, words = Counter(), Counter()
    for _, text, training, *_ in rows:
        if training:
            own = ["<s>", *tokens(text)]
            words.update(own[1:])
            ngrams.update(tuple(own[k : k + n]) for n in range(1, len(priors) + 2) for k in range(len(own) - n + 1))
    total, once = words.total(), sum(n == 1 for n in words.values())
    unseen = (once + 1) / (total + 1 + (total > 0))

    def probability(history: tuple, word: str) -> float:
        if not history:
            return (1 - unseen) * words[word] / total if words[word] else unseen
        prior = priors[len(history) - 1]
        return (ngrams[*history, word] + prior * probability(history[1:], word)) / (ngrams[history] + prior)

    found = Counter()
    for doc_id, text, training, *_ in rows:
        own = ["<s>", *tokens(text)]
        score = sum(math.log10(probability(tuple(own[max(0, k - len(priors)) : k]), own[k])) for k in range(1, len(own)))
        base = sum(math.log10((words[w] + 0.1) / (total + 0.1 * (len(words) + 1))) for w in own[1:])
        known = sum(words[w] > 0 for w in own[1:])
        found[doc_id, bool(training), len(own) - 1, known, total, round(base, 6), round(score, 6)] += 1
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocabulary = ["The", "of", "é"] + [f"w{k}" for k in range(60)]
    texts = [" ".join(rng.choices(vocabulary, [9, 5, 3] + [1] * 60, k=rng.choice([1, 6, 50]))) for _ in range(120)]
    texts += [" ".join(rng.choices(vocabulary, k=6000)), None, "", " \n", "unheard-of words here", texts[3], texts[3].upper()]
    rows = [(k, text, k % 7 != 0, "clash") for k, text in enumerate(texts)]
    return [*rows, rows[5], rows[5], (None, texts[8], None, "x")]


@pytest.mark.parametrize("priors,blocks", [((1000.0, 5.0), (3000, 9000)), ((20.0,), (10**6, 10**6)), ((50.0, 9.0, 2.0), (20000, 8000))])
def test_scores_equal_a_plain_model(spark, rows, priors, blocks):
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, training boolean, block string").repartition(3)
    found = score_texts(documents, F.col("training"), priors, *blocks).collect()
    rounded = Counter((*row[:5], round(row.base_score, 6), round(row.score, 6)) for row in found)
    assert rounded == plain_scores(rows, priors)


def test_odd_corpora(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, training boolean, block string")
    assert score_texts(documents.limit(0), F.lit(True)).count() == 0
    untrained = score_texts(documents, F.lit(False)).collect()
    assert len(untrained) == len(rows) and {(r.score, r.n_known, r.train_tokens) for r in untrained} == {(0.0, 0, 0)}
    empty = score_texts(documents.select("doc_id", F.lit(None).cast("string").alias("text")), F.lit(True)).collect()
    assert {r.n_tokens for r in empty} == {1} and all(r.score <= 0 for r in empty)
