"""The best items of every user, compared with scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from shopflow.operators import best_scores


@pytest.mark.parametrize("k", [3, 60])
def test_best_unseen_items_equal_those_of_all_pairs(spark, monkeypatch, k):
    for name, value in (("BLOCK_ITEMS", 8), ("FEW_USERS", 20), ("SLICE_USERS", 7)):
        monkeypatch.setattr(best_scores, name, value)
    # small whole numbers are exact in any order of adding, and many scores and items are equal
    draw = np.random.default_rng(5)
    users, items = draw.integers(-3, 4, (50, 3)), draw.integers(-2, 3, (70, 3))
    seen = {(u, i) for u in range(50) for i in range(70) if draw.random() < (0.9 if u == 7 else 0.1)}
    table = [spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(rows)], "id int, features array<float>")
             for rows in (users, items)]
    found = best_scores.best_unseen(*table, spark.createDataFrame(sorted(seen), "uid int, pid int"), k).collect()

    got = {(r.uid, r["rank"]): (r.pid, r.score) for r in found}
    scores = users @ items.T
    best = {(u, n): scores[u, i] for u in range(50) for n, i in enumerate(
        sorted((i for i in range(70) if (u, i) not in seen), key=lambda i: -scores[u, i])[:k], 1)}
    assert len(found) == len(got)
    assert {key: score for key, (_, score) in got.items()} == best
    assert all(scores[u, pid] == score and (u, pid) not in seen for (u, _), (pid, score) in got.items())
    assert len({(u, pid) for (u, _), (pid, _) in got.items()}) == len(got)
