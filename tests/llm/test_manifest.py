"""The tree and its proofs against a version that builds everything in one list."""

from __future__ import annotations

from hashlib import sha256

from shopflow.llm.manifest import build_manifest, verify

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id bigint, source string, text string, number int, parent string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def row(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(hashes, at):
    """Root over ``hashes`` and the siblings on the way from place ``at``."""
    siblings = []
    while len(hashes) > 1:
        run = hashes[at - at % 3:][:3]
        siblings += run[:at % 3] + run[at % 3 + 1:]
        hashes, at = [digest(*hashes[i:i + 3]) for i in range(0, len(hashes), 3)], at // 3
    return hashes[0], siblings


def expected(rows):
    order = sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[0] is not None, r[0] or 0, row(r)))
    groups = {}
    for r in order:
        groups.setdefault(r[1], []).append(row(r))
    tops = [climb(hashes, 0)[0] for hashes in groups.values()]
    for i, hashes in enumerate(groups.values()):
        for at, leaf in enumerate(hashes):
            top, low = climb(hashes, at)
            root, high = climb(tops, i)
            yield leaf, top, root, low + high


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)


def check(spark, rows):
    docs = frame(spark, rows)
    found = verify(docs, build_manifest(docs, COLUMNS)).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in found) == sorted(expected(rows))
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_equals_brute_force(spark):
    rows = [(i, f"s{i % 7}", f"text ü {i}") for i in range(40)] + [(100 + i, "S", None) for i in range(29)]
    check(spark, rows + [(200, None, ""), (200, None, ""), (200, None, "other"), (None, "s1", "no id"), (300, "ä", "alone")])


def test_one_group_and_one_row(spark):
    check(spark, [(i, "a", "x") for i in range(10)])
    check(spark, [(1, None, None)])
    docs = frame(spark, [])
    assert verify(docs, build_manifest(docs, COLUMNS)).collect() == []


def test_changed_and_missing_rows_fail(spark):
    rows = [(i, f"s{i % 4}", f"line {i}\n") for i in range(30)]
    delivered = [(i, s, t.strip() if i % 3 == 0 else t) for i, s, t in rows if i != 7]
    found = verify(frame(spark, delivered), build_manifest(frame(spark, rows), COLUMNS)).collect()
    assert {r.doc_id for r in found if not r.verified} == {7, *range(0, 30, 3)}
    assert [r.folded_root for r in found if r.doc_id == 7] == [None]
