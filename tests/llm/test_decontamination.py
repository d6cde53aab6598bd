"""Benchmark passages against a plain search for every window in every document."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from shopflow.llm.decontamination import FmIndex, find_items, remove_items


def words_of(text: str | None) -> list[str]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def brute_force(texts, items, window=10):
    out = {}
    for doc_id, text in texts.items():
        words, hit, found = words_of(text), set(), set()
        for item, phrase in items:
            phrase = words_of(phrase)
            size = min(window, len(phrase))
            for p in range(len(phrase) - size + 1 if size else 0):
                for i in range(len(words) - size + 1):
                    if words[i:i + size] == phrase[p:p + size]:
                        hit.update(range(i, i + size))
                        found.add(str(item))
        out[doc_id] = (len(words), hit, sorted(found))
    return out


@pytest.fixture(scope="module")
def case():
    rng = random.Random(3)
    pool = ["the", "of", "and", "Zoë", "x1", "42", "ñu", "in", "A"]
    items = [(i, " ".join(rng.choice(pool) for _ in range(rng.choice([3, 10, 11, 25])))) for i in range(30)]
    items += [(100, None), (101, "..."), (102, items[4][1]), (None, "the of"), items[5], (6, items[7][1])]
    texts = {}
    for i in range(80):
        words = [rng.choice(pool + ["other", "word"]) for _ in range(rng.randrange(60))]
        if i % 3 == 0:
            words[5:5] = items[i % 30][1].upper().replace("Ë", "ë").replace("Ñ", "ñ").split()
        texts[i] = rng.choice([" ", ", ", "\n"]).join(words)
    texts |= {200: None, 201: "", 202: "the of " * 2000, 203: texts[0]}
    return texts, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 900])
def test_equals_brute_force(spark, frame, case, block_bytes):
    texts, items = case
    found = find_items(frame(texts), spark.createDataFrame(items, "item_id int, text string"), block_bytes=block_bytes)
    got = {r.doc_id: (r.n_words, {i for s in r.spans for i in range(s.start, s.end)}, r["items"]) for r in found.collect()}
    assert got == brute_force(texts, [i for i in items if i[0] is not None])


def test_removal_keeps_everything_else(spark, frame):
    items = spark.createDataFrame([(1, "one two three"), (2, None)], "item_id int, text string")
    docs = frame([(1, "Say: ONE two-three, end"), (2, "one two"), (3, None), (None, "one two three"), (2, "one two")])
    cut = remove_items(docs, find_items(docs, items))
    assert cut.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in cut.collect() if r.text is not None) == [
        (0, ""), (1, "Say: , end"), (2, "one two"), (2, "one two")]


def test_empty_tables(spark, frame):
    items = spark.createDataFrame([], "item_id int, text string")
    assert find_items(frame({}), items).collect() == []
    assert [r["items"] for r in find_items(frame({1: "a b"}), items).collect()] == [[]]


def test_index_counts_and_locates():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(1, 4, 500), 0)
    index = FmIndex(text, 4)
    phrases = [[1, 2], [3, 3, 1], [2]]
    low, high = index.search(np.concatenate(phrases), np.array([0, 2, 5]), np.array([2, 3, 1]))
    for phrase, a, b in zip(phrases, low, high):
        want = [i for i in range(500) if list(text[i:i + len(phrase)]) == phrase]
        assert sorted(index.locate(np.arange(a, b))) == want
