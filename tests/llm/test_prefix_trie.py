"""The prefix trie against a plain nested walk over made-up conversations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from wardline.llm import prefix_trie as module
from wardline.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string"


def plain_trie(rows, extra=()) -> tuple[Counter, Counter]:
    spoken = {conv_id: [] for conv_id in extra}
    for conv_id, turn, role, text, *_ in rows:
        spoken.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    said = {conv_id: tuple(x[2:] for x in sorted(turns)) for conv_id, turns in spoken.items()}
    members = defaultdict(list)
    for conv_id, turns in said.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    name = {node: min((i for i in ids if i is not None), default=None) for node, ids in members.items()}
    children = Counter(node[:-1] for node in members if node)
    nodes = Counter()
    for node, ids in members.items():
        below = [x for x in members if x[: len(node)] == node]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x)
        leaves = sum(not children[x] for x in below)
        nodes[name[node], len(node), name[node[:-1]] if node else None, len(ids), children[node], leaves, saved] += 1
    return nodes, Counter((conv_id, name[turns], len(turns)) for conv_id, turns in said.items())


@pytest.fixture(scope="module")
def rows():
    rng, rows = random.Random(2), []
    made_up = ["hi there", "hello", None, "so what now", "bye"]  # made-up turns
    for conv_id in range(150):
        for turn in range(rng.choice([1, 2, 3, 6])):
            text = rng.choice(made_up) if turn < 3 or rng.random() < 0.5 else f"only here {conv_id}"
            rows.append((conv_id, turn * 2, "user" if turn % 2 else "bot", text, "clash"))
    rows += [(200, turn, "user", "on and on", "x") for turn in range(300)]
    return [*rows, (0, None, None, "first", "x"), (None, 1, "bot", "hello", "x"), (None, 2, "bot", "alone", "x"), (201, 1, "bot", "hello", "x")]


@pytest.mark.parametrize("counters", [8, 0])
def test_trie_equals_a_plain_walk(spark, rows, counters, monkeypatch):
    monkeypatch.setattr(module, "COUNTERS_PER_PREFIX", counters)  # without counters hardly anything is proven single
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    trie = prefix_trie(turns, spark.createDataFrame([(300,), (5,)], "conv_id bigint"))
    nodes, endings = plain_trie(rows, (300,))
    assert Counter(map(tuple, trie.nodes.collect())) == nodes
    assert Counter(map(tuple, trie.endings.collect())) == endings


def test_repeated_turns_and_empty_tables(spark):
    turns = [(1, 1, "bot", "again", "x"), (1, 1, "bot", "again", "x"), (2, 1, "bot", "again", "x")]  # made-up turns
    trie = prefix_trie(spark.createDataFrame(turns, SCHEMA))
    assert Counter(map(tuple, trie.nodes.collect())) == plain_trie(turns)[0]
    empty = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert empty.nodes.count() == 0 and empty.endings.count() == 0
