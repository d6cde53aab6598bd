"""Boilerplate lines go, copied documents and ordinary lines stay."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from shopflow.llm.expressions import words
from shopflow.llm.line_templates import drop_boilerplate, generalise


def test_only_recurring_templates_are_dropped(frame):
    name = lambda i: "abcdef"[i // 6] + "ghijkl"[i % 6]
    own = {i: (f"the story of {name(i)}", f"so it ended for {name(i)}\nThe end.") for i in range(30)}
    texts = {i: f"{a}\nCopyright 20{i:02} by Example Press, all rights reserved\n{b}" for i, (a, b) in own.items()}
    texts |= {100 + i: "One copied line of prose\nand another copied line here\nThe end." for i in range(40)}
    texts |= {200: None, 201: "", 202: "\n\n", 203: "a b c d e f\n" * 3000}
    docs = frame(texts)
    cut = drop_boilerplate(docs)
    assert cut.columns == docs.columns
    rows = {r.doc_id: r.text for r in cut.collect()}
    kept = texts | {i: "\n".join(lines) for i, lines in own.items()}
    assert rows == {i: text and text.removesuffix("\nThe end.") for i, text in kept.items()}


def test_empty_table_and_repeated_rows(frame):
    assert drop_boilerplate(frame({})).collect() == []
    rows = drop_boilerplate(frame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d")])).collect()
    assert [r.text for r in rows] == ["a b c d"] * 3


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))


def test_fixed_blocks_go_whatever_stands_around_them_and_in_copies(frame):
    rng = random.Random(3)
    block = "Read more on our pages\nSubscribe to our weekly letter\nContact the editors by mail"
    own = {i: (prose(rng, 20), prose(rng, 20)) for i in range(30)}
    own |= {100 + i: own[0] for i in range(200)}
    rows = drop_boilerplate(frame({i: f"{a}\n\n{block}\n\n{b}" for i, (a, b) in own.items()})).collect()
    assert {r.doc_id: r.text for r in rows} == {i: f"{a}\n\n\n{b}" for i, (a, b) in own.items()}


def test_near_copies_keep_their_prose(frame):
    rng = random.Random(4)
    lines, texts = [prose(rng, 30).split() for _ in range(4)], {}
    for i in range(300):
        copy = [list(line) for line in lines]
        for _ in range(2):
            rng.choice(copy)[rng.randrange(6)] = prose(rng, 1)
        texts[i] = "\n".join(map(" ".join, copy))
    assert {r.doc_id: r.text for r in drop_boilerplate(frame(texts)).collect()} == texts


def test_fields_with_digits_are_generalised_in_linear_time(spark):
    texts = ["a1 b2c\td 3\n4x", "no digits", "é9 7", "", "x" * 2_000_000, "x" * 1_000_000 + "1"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(F.array_join(generalise(words(F.col("text"))), " ")).collect()
    assert [r[0] for r in rows] == ["0 0 d 0 0", "no digits", "0 0", "", "x" * 2_000_000, "0"]


def brute_force(texts, least_places=10):
    """The same rule in plain Python, for texts of so few words that all their runs are looked at."""
    def path(line):
        words = re.findall(r"[^ \t-\r]+", line)
        return (len(words), *("0" if re.search("[0-9]", w) else w for w in words[:6])) if words else None

    distinct, holders = {t for t in texts.values() if t}, Counter()
    runs = {}
    for text in distinct:
        words = [w for w in re.split(r"[ \t-\r.,;:!?0-9]+", text.lower()) if w]
        runs[text] = {tuple(words[i:i + 4]) for i in range(len(words) - 3)}
        assert len(words) <= 35
        holders.update(runs[text])
    places = Counter()
    for text in distinct:
        counts = sorted((holders[run] for run in runs[text]), reverse=True)
        copies = counts[math.ceil(len(counts) * 0.57) - 1] if counts else 1
        places.update({line: Fraction(1, copies) for line in {path(line) for line in text.split("\n")} - {None}})
    return {i: text and "\n".join(line for line in text.split("\n") if places[path(line)] < least_places) for i, text in texts.items()}


def test_equals_brute_force(frame):
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "pu", "ra") for b in ("s", "t", "n", "r", "ll", "m", "")]
    footers = ["All rights reserved", "Page {} of {}", "Read more", "Posted on {} May by the shop team here"]
    texts = {}
    for i in range(160):
        lines = [" ".join(rng.choices(words, k=rng.randrange(3, 9))) for _ in range(2)]
        lines += [footer.format(rng.randrange(99), 7) for footer in footers if rng.random() < 0.1]
        rng.shuffle(lines)
        texts[i] = "\n".join(lines)
    # copies with one word changed, exact copies, and lines without words
    base = [rng.choices(words, k=10) for _ in range(2)]
    for i in range(200, 240):
        changed = [list(line) for line in base]
        changed[1][-1] = rng.choice(words)
        texts[i] = "\n".join(map(" ".join, changed))
    texts |= {300: texts[1], 301: texts[2] + "\n\n", 302: None, 303: "", 304: "\n \n", 305: "Read more"}
    expected = brute_force(texts)
    assert 10 < sum(expected[i] != texts[i] for i in texts) < 100
    assert {r.doc_id: r.text for r in drop_boilerplate(frame(texts)).collect()} == expected
