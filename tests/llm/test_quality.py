"""Text measures against plain Python, and the ratio of trusted to ordinary text."""

from __future__ import annotations

import random
import re
from collections import Counter

from shopflow.llm.quality import judge_quality, ngram_weights


def measure(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_python(frame):
    rng = random.Random(8)
    texts = {i: " ".join(rng.choice(["a", "b&", "é🙂", "the\n", "of"]) for _ in range(rng.randrange(120))) for i in range(60)}
    texts |= {90: None, 91: "", 92: " \n ", 93: "x " * 9, 94: "one two three four five six seven eight " * 700, 95: "a b c\x1cd"}
    docs = frame(texts)
    rows = judge_quality(docs, ngram_weights(docs, docs.limit(0))).collect()
    assert {r.doc_id: tuple(r.quality)[:5] for r in rows} == {i: measure(t) for i, t in texts.items()}
    for r in rows:
        q = r.quality
        assert q.base_failed == (q.n_words < 20 or 100 * q.n_repeat_words > 30 * q.n_words)
        assert q.kept == (not q.base_failed) and q.score == 0


def test_text_unlike_the_trusted_scores_lower(frame):
    rng = random.Random(1)
    write = lambda pool: " ".join(rng.choice(pool) for _ in range(200))
    good, bad = [f"good{i}" for i in range(50)], [f"bad{i}" for i in range(50)]
    docs = frame({i: write(bad if i % 4 == 0 else good) for i in range(80)})
    rows = judge_quality(docs, ngram_weights(docs, docs.where("doc_id % 4 = 1"))).collect()
    assert all(r.quality.kept == (r.doc_id % 4 != 0) for r in rows)


def test_empty_table(frame):
    docs = frame({})
    assert judge_quality(docs, ngram_weights(docs, docs)).collect() == []
