"""The conversation trie equals one built from all starts in memory."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketlens.llm import conversation_trie as trie


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for key in sorted(conversations):
        turns = tuple(conversations[key])
        ends[turns].append(key)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
    children = Counter(start[:-1] for start in members if start)
    leaves, saved = Counter(), Counter()
    for start, own in members.items():
        words = len(start[-1][1].split()) if start else 0
        for depth in range(len(start) + 1):
            saved[start[:depth]] += (len(own) - 1) * words
            leaves[start[:depth]] += not children[start]
    return sorted(
        (own[0], len(start), members[start[:-1]][0] if start else -1, len(own), children[start], leaves[start],
         saved[start], hashlib.sha256(",".join(map(str, ends.get(start, []))).encode()).hexdigest())
        for start, own in members.items()
    )


def rows_of(result) -> list[tuple]:
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in result.collect())


@pytest.mark.parametrize("part_nodes", [1 << 17, 4])
def test_equals_brute_force(spark, monkeypatch, part_nodes):
    monkeypatch.setattr(trie, "PART_NODES", part_nodes)
    monkeypatch.setattr(trie.math, "isqrt", lambda n: 0)
    monkeypatch.setattr(trie, "BLOCK_TURNS", 3)
    random = np.random.default_rng(4)
    # Made-up chat turns from few texts, so that many conversations start alike.
    conversations = {
        key: [("user" if i % 2 else "bot", f"turn {random.integers(0, 2)}") for i in range(random.integers(1, 9))]
        for key in range(120)
    }
    conversations |= {key: [("user", "the same words again")] * 5 for key in range(500, 560)}
    rows = [(key, i, *turn) for key, turns in conversations.items() for i, turn in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    keys = spark.createDataFrame([(900,), (900,), (3,), (None,)], "conv_id long")
    result = trie.conversation_trie(trie.numbered_turns(table), keys)
    assert rows_of(result) == expected(conversations | {900: []})


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, None, "a"), (1, 2, "user", None), (1, 2, "user", None), (2, 0, "", "a"), (None, 0, "user", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as depth", "2 as key")
    result = trie.conversation_trie(trie.numbered_turns(table))
    assert rows_of(result) == expected({1: [("", "a"), ("user", ""), ("user", "")], 2: [("", "a")]})


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert trie.conversation_trie(trie.numbered_turns(table)).count() == 0


def test_subtree_totals_of_a_random_forest():
    random = np.random.default_rng(1)
    parent = np.array([-1, -1, *(random.integers(-1, i) for i in range(2, 300))])
    depth = np.zeros(len(parent), int)
    for i, up in enumerate(parent):
        depth[i] = depth[up] + 1 if up >= 0 else 0
    order = np.argsort(depth, kind="stable")
    place = np.argsort(order)
    parent, depth = np.where(parent[order] >= 0, place[parent[order]], -1), depth[order]
    values = random.integers(0, 9, (len(parent), 2))
    sums = values.copy()
    for i in range(len(parent) - 1, -1, -1):
        if parent[i] >= 0:
            sums[parent[i]] += sums[i]
    assert (trie.subtree_totals(parent, depth, values) == sums).all()
