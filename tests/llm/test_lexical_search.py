"""Ranks and scores against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from shopflow.llm import lexical_search
from shopflow.llm.lexical_search import search


def terms(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items, k=10):
    counts = [(d, Counter(terms(t))) for d, t in docs]
    n = sum(1 for _, c in counts if c)
    length = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, words in wanted.items():
        scored = []
        for d, c in counts:
            if d is None or not c:
                continue
            m = 10 + 90 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in words if c[t])
            if score > 0:
                scored.append((-score, d))
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=str)


def check(spark, frame, docs, items):
    queries = spark.createDataFrame(items, "item_id int, text string")
    found = search(frame(docs), queries)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(docs, items)


@pytest.mark.parametrize("bucket", [7, 1024])
def test_equals_brute_force(spark, frame, monkeypatch, bucket):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    rng = random.Random(bucket)
    words = [f"w{i}" for i in range(300)] + ["Ärger", "ÉTÉ", "é"]
    pick = lambda n: " ".join(words[min(int(rng.expovariate(0.02)), 302)] for _ in range(n))
    docs = [(i, pick(rng.choice([1, 5, 40, 400]))) for i in range(600)]
    docs += [(700 + i, docs[0][1]) for i in range(30)] + [(800, None), (801, ""), (802, "...!"), (None, pick(30)), (803, "W1, w1! " * 30_000)]
    docs += [(5, docs[5][1])] * 3
    items = [(i, pick(12)) for i in range(25)] + [(3, pick(3)), (3, None), (30, None), (31, "unknownterm"), (None, "w1 w2 w2"), (32, docs[0][1])]
    check(spark, frame, docs, items)


def test_empty_tables(spark, frame):
    check(spark, frame, [], [(1, "a")])
    check(spark, frame, [(1, None)], [(1, "a")])
    check(spark, frame, [(1, "a")], [])
    check(spark, frame, [(1, "a"), (2, "b")], [(1, "a"), (2, "?")])
