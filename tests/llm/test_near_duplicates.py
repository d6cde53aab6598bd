"""Near-duplicate groups against comparing all pairs of shingle sets."""

from __future__ import annotations

import random
import re
import tracemalloc
from math import comb

import numpy as np
import pyarrow as pa

from shopflow.llm import near_duplicates
from shopflow.llm.near_duplicates import COORDINATES, _parities, group_near_duplicates, least_matches


def brute_force(texts, size, percent):
    sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        runs = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)] or ([tuple(words)] if words else [])
        sets[doc_id] = set(runs)
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in texts}


def test_equals_brute_force(frame):
    rng = random.Random(2)
    pool = [f"w{i}" for i in range(300)]
    texts, doc_id = {}, 0
    for _ in range(12):
        base = [rng.choice(pool) for _ in range(rng.randrange(40, 200))]
        for _ in range(rng.randrange(1, 14)):
            words = list(base)
            for _ in range(rng.randrange(0, 6)):
                words[rng.randrange(len(words))] = rng.choice(pool)
            texts[doc_id := doc_id + 3] = " ".join(words).title() if rng.random() < 0.3 else " ".join(words)
    texts |= {1000: None, 1001: "", 1002: "one two", 1003: "ONE  two", 1004: "one", 1005: texts[3], 1006: "go " * 5000, 1007: "go go go go"}
    found = group_near_duplicates(frame(texts), shingle=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(texts, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_pages_of_one_template_equal_brute_force(frame):
    rng = random.Random(4)
    head, foot = ([f"{end}{i}" for i in range(60)] for end in "hf")

    def page(own):
        return head + [f"w{rng.randrange(10**6)}" for _ in range(own)] + foot

    # most pages are about 70 % alike; those with little text of their own link, and so do copies of the others
    pages = [page(rng.choice((3, 8, 12, 25, 28, 30))) for _ in range(150)]
    pages += [[*words[:-2], "new", "end"] for words in pages[::10]]
    texts = {i: " ".join(words) for i, words in enumerate(pages)}
    found = group_near_duplicates(frame(texts), shingle=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(texts, 3, 85)


def test_finds_every_link_of_the_given_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    rows = sorted((r.doc_id, r.text or "") for r in docs.collect())
    numbers, sets = {}, []
    for _, text in rows:
        words = re.findall(r"[^ \t-\r]+", "".join(c.lower() if c < "\x80" else c for c in text))
        runs = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        sets.append(np.array([numbers.setdefault(run, len(numbers)) for run in runs], dtype=np.int64))
    sizes = np.array([len(s) for s in sets])
    members = np.concatenate(sets)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(members, kind="stable")]
    ends = np.concatenate([[0], np.cumsum(np.bincount(members))])

    component = {r.doc_id: r.component_id for r in group_near_duplicates(docs).collect()}
    links = 0
    for i, own in enumerate(sets):
        if len(own):
            common = np.bincount(np.concatenate([holders[ends[m]:ends[m + 1]] for m in own]), minlength=len(sets))
            for j in np.flatnonzero(100 * common >= 80 * (sizes + len(own) - common)):
                links += i < j
                assert component[rows[i][0]] == component[rows[j][0]]
    assert links


def test_empty_table_and_missing_ids(frame):
    assert group_near_duplicates(frame({})).collect() == []
    found = group_near_duplicates(frame([(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f")])).collect()
    assert all(r.kept for r in found) and len(found) == 3


def test_parity_bits_never_exceed_the_difference():
    rng = np.random.default_rng(5)
    for shared, own in ((0, 0), (3, 1), (200, 20), (5000, 3000)):
        a, b, both = (rng.integers(0, 1 << 63, n).astype(np.uint64) for n in (own, own // 2, shared))
        hashes = np.concatenate([both, a, both, b])
        texts = np.repeat([0, 1], [shared + own, shared + own // 2])
        first, second = np.split(_parities(texts, hashes, 2), 2)
        differ = sum(int(x).bit_count() for x in (first ^ second).view(np.uint64))
        assert differ <= own + own // 2
        assert own > 100 or differ >= 0.9 * (own + own // 2)


def test_pairs_at_the_threshold_are_hardly_ever_missed():
    for percent in (80, 85, 90, 95):
        missed = sum(comb(COORDINATES, n) * percent**n * (100 - percent)**(COORDINATES - n) for n in range(least_matches(percent)))
        assert missed <= 2e-6 * 100**COORDINATES


def test_signatures_take_little_memory():
    texts = [" ".join(f"w{i * j % 9973}" for j in range(600)) for i in range(1, 1500)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in near_duplicates._signatures(5)(iter([batch]))) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 50 << 20
    finally:
        tracemalloc.stop()
