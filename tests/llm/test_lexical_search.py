"""Ranked search against scoring every document; all texts are made up for the test."""

import collections
import math
import random
import re

import pytest

from adtally.llm import lexical_search
from adtally.llm.lexical_search import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
DOCS = "doc_id long, text string, score long, query string"


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, queries, k):
    counted = [(i, collections.Counter(terms(t))) for i, t in docs if terms(t)]
    n, length = len(counted), sum(sum(c.values()) for _, c in counted)
    held = collections.Counter(w for _, c in counted for w in c)
    by_id = collections.defaultdict(set)
    for item, text in queries:
        by_id[item] |= set(terms(text))
    out = []
    for item, wanted in by_id.items():
        scores = []
        for i, c in counted:
            m = 100 - 50 + (50 * sum(c.values()) * n) // length
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * ((10**9 * c[w]) // (1000 * c[w] + 20 * m)) for w in wanted if c[w])
            scores += [(-s, i is None, i or 0)] if s else []
        out += [(item, rank, None if none else i, -s) for rank, (s, none, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("cells", [1 << 20, 640])
def test_same_ranking_as_scoring_every_document(spark, monkeypatch, cells):
    monkeypatch.setattr(lexical_search, "CELLS", cells)  # few cells make many blocks of documents
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(60)]
    prose = lambda n: " ".join(vocabulary[min(59, int(rng.expovariate(0.12)))] for _ in range(n))
    docs = [(i, prose(rng.randint(1, 60))) for i in range(700)]
    docs += [(900, None), (901, ""), (902, "..."), (903, "Élan-W1 É"), (904, "w1," * 3000), (None, "w1 w50"), (5, docs[5][1]), (6, "w58 W59")]
    docs += [(1000 + i, docs[7][1]) for i in range(60)]  # many copies tie
    queries = [(i, prose(12)) for i in range(9)] + [(20, None), (21, "nowhere"), (22, "É w1"), (1, "w59"), (23, docs[7][1]), (None, "w2")]
    got = search(spark.createDataFrame([(*d, 0, "x") for d in docs], DOCS), spark.createDataFrame(queries, "item_id long, text string"), k=7)
    assert sorted((tuple(r) for r in got.select("item_id", "rank", "doc_id", "score").collect()), key=str) == brute_force(docs, queries, 7)


def test_queries_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES", 2)
    docs, queries = [(1, "a b"), (2, "b c c"), (3, "d")], [(i, w) for i, w in enumerate("abcde")]
    got = search(spark.createDataFrame([(*d, 0, "x") for d in docs], DOCS), spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted((tuple(r) for r in got.select("item_id", "rank", "doc_id", "score").collect()), key=str) == brute_force(docs, queries, 50)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a", 0, "x")], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs.limit(0), queries).collect() == search(docs, queries.limit(0)).collect() == []
    assert search(docs, queries).columns == ["item_id", "rank", "doc_id", "score"]
