"""Repeated passages against a brute-force search over all windows."""

from __future__ import annotations

import random

from shopflow.llm.substrings import remove_repeats


def brute_force(texts: dict[int, str | None], length: int) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").encode().split()
        gone = set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out[doc_id] = (len(words), len(gone), kept)
    return out


def result(df) -> dict[int, tuple[int, int, str]]:
    return {r.doc_id: (r.n_words, r.n_removed, r.text) for r in df.collect()}


def sample_texts() -> dict[int, str | None]:
    rng = random.Random(5)
    pool = [f"w{i}é" for i in range(400)]
    passages = [[rng.choice(pool) for _ in range(n)] for n in (19, 20, 21, 35, 90)]
    texts: dict[int, str | None] = {}
    for i in range(60):
        words = [rng.choice(pool) for _ in range(rng.randrange(0, 80))]
        for p in rng.sample(passages, rng.randrange(0, 4)):
            at = rng.randrange(0, len(words) + 1)
            cut = p[rng.randrange(0, 3):]
            words[at:at] = cut
        texts[i * 3] = rng.choice([" ", "\n", "\t  "]).join(words)
    texts |= {500: None, 501: "", 502: "  \n ", 503: "For " * 3000, 504: texts[3], 505: texts[3], 506: "  x y"}
    return texts


def test_equals_brute_force(frame):
    texts = sample_texts()
    assert result(remove_repeats(frame(texts))) == brute_force(texts, 20)


def test_spans_are_maximal(frame):
    shared = " ".join(f"s{i}" for i in range(50))
    rows = remove_repeats(frame({1: shared, 2: f"a b {shared} c"})).orderBy("doc_id").collect()
    assert rows[0].removed == []
    assert [(s.start, s.end) for s in rows[1].removed] == [(2, 52)]
    assert rows[1].text == "a b c"


def test_empty_table_and_missing_ids(frame):
    assert remove_repeats(frame({})).collect() == []
    text = " ".join(map(str, range(30)))
    rows = remove_repeats(frame([(None, text), (None, text), (4, text), (4, text)])).collect()
    assert [r.n_removed for r in rows] == [0, 0, 0, 0]


def test_only_texts_shorter_than_a_passage(frame):
    texts = {1: "a b c", 2: "", 3: None, 4: "a b c"}
    assert result(remove_repeats(frame(texts))) == brute_force(texts, 20)
