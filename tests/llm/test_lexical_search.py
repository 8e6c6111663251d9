"""Ranked word search equals scoring every document."""

import math
import re
from collections import Counter

import numpy as np

from marketlens.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs: list[tuple], queries: dict[int, str], k: int) -> list[tuple]:
    docs = [(key, Counter(terms(text))) for key, text in docs if terms(text)]
    total = sum(own.total() for _, own in docs)
    having = Counter(word for _, own in docs for word in own)
    out = []
    for query, text in queries.items():
        scores = []
        for key, own in docs:
            norm = 50 + 50 * own.total() * len(docs) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * having[w] + 1)))
                * (1_000_000_000 * own[w] // (1000 * own[w] + 20 * norm))
                for w in set(terms(text)) if w in own
            )
            if score > 0:
                scores.append((-score, key))
        out += [(query, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 200)
    random = np.random.default_rng(8)
    words = ["Éa", "be", "CE", "de2", "x y", "f", "größe", "h　", "i", "j"]
    docs = [(i, ", ".join(random.choice(words, random.integers(1, 30), p=np.arange(10, 0, -1) / 55))) for i in range(700)]
    docs += [(i, docs[5][1]) for i in range(700, 760)] + [(5, docs[5][1]), (760, None), (761, ""), (762, "!?")]
    queries = {i: " ".join(random.choice(words, 4)) for i in range(20)} | {50: "unheard of", 51: None, 52: "be " * 300}
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "'x' as query")
    asked = spark.createDataFrame([*queries.items(), (None, "be"), (3, queries[3])], "item_id long, text string")
    found = lexical_search.rank_documents(table.repartition(3), asked, k=15)
    assert sorted(map(tuple, found.collect())) == sorted(expected(docs, queries, 15))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "be")], "item_id long, text string")
    assert lexical_search.rank_documents(docs, asked).count() == 0
    some = spark.createDataFrame([(1, "be")], "doc_id long, text string")
    assert lexical_search.rank_documents(some, asked.where("false")).count() == 0


def test_bounds_close_balls_that_cannot_hold_answers():
    # Documents about one of ten things each: a query needs few leaves.
    random = np.random.default_rng(2)
    columns = np.repeat(np.arange(4000) % 10 * 3, 3) + np.tile(np.arange(3), 4000)
    vectors = lexical_search.Sparse(np.arange(0, 12_001, 3), columns, random.integers(900, 1000, 12_000))
    tree = lexical_search.ball_tree(np.arange(4000), vectors, 30)
    best = lexical_search.Best(5, np.zeros(0, np.int64), np.zeros(0, np.int64))
    weights = np.array([7, 7, 7])
    read = lexical_search.search_tree(tree, np.array([3, 4, 5]), weights, 30, best)
    scores = np.where(np.arange(4000) % 10 == 1, 7 * vectors.values.reshape(-1, 3).sum(axis=1), 0)
    order = np.lexsort((np.arange(4000), -scores))[:5]
    assert best.ids.tolist() == order.tolist() and best.scores.tolist() == scores[order].tolist()
    assert read < sum(leaf is not None for leaf in tree.leaves) / 2
