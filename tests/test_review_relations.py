"""Related products and suspicious reviews, worked by hand or by brute force on made-up reviews."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from shopflow.plans import related_products as related
from shopflow.plans.suspicious_reviews import score_suspicious_reviews

REVIEW = "product_id string, user_id string, review_id string, review_content string, created_at timestamp_ntz, is_verified_purchase boolean"


def brute_force(pairs):
    readers = {}
    for product, user in pairs:
        if product and user:
            readers.setdefault(product, set()).add(user)
    rows = set()
    for p, r in readers.items():
        near = sorted((-len(r & s) / len(r | s), q, len(r & s)) for q, s in readers.items() if q != p and len(r & s) > 1)
        rows |= {(p, i + 1, q, n, -d) for i, (d, q, n) in enumerate(near[:5])}
    return rows


@pytest.mark.parametrize("block", [3, 1000])
def test_related_products_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(related, "BLOCK", block)
    rng = random.Random(5)
    # two people review nearly everything, and some products have exactly the same reviewers
    pairs = [(f"p{p}", f"u{u}") for p in range(60) for u in [0, 1, *rng.sample(range(2, 12), rng.randrange(4))] if rng.random() < 0.9]
    pairs += [(f"same{p}", u) for p in range(9) for u in ("x", "y")] + [("lone", "z"), (None, "x"), ("p1", None)] + pairs[:40]
    found = related.related_products(spark.createDataFrame(pairs, "product_id string, user_id string"))
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(pairs))


def test_no_reviews_no_related_products(spark):
    assert related.related_products(spark.createDataFrame([], "product_id string, user_id string")).collect() == []


def test_copied_texts_bursts_and_haste_raise_the_score(spark):
    noon = datetime(2024, 1, 10, 12)
    rows = [("calm", f"c{i}", f"calm{i}", f"I have used number {i} for weeks", noon + timedelta(days=9 * i), True) for i in range(8)]
    rows += [("calm", f"k{i}", f"copy{i}", "Best thing EVER, buy it now" + "!" * i, noon + timedelta(days=9 * i + 4), True) for i in range(4)]
    # around midnight, so that the reviews fall on two days
    rows += [("rush", f"r{i}", f"rush{i}", None, datetime(2024, 1, 10, 19) + timedelta(hours=i), True) for i in range(10)]
    rows += [("rush", "later", "late", "", noon + timedelta(days=99), True), ("calm", "c9", "timeless", "short", None, None)]
    rows += [(f"h{i}", "hasty", f"haste{i}", "ok", noon, True) for i in range(6)]
    found = {r.review_id: r for r in score_suspicious_reviews(spark.createDataFrame(rows + rows[:5], REVIEW)).collect()}
    assert len(found) == len(rows)
    assert all(found[f"calm{i}"].score == 0 for i in range(8)) and found["late"].score == 0
    assert all((found[f"copy{i}"].n_authors, found[f"copy{i}"].score) == (4, 0.6) for i in range(4))
    assert all(found[f"rush{i}"].n_near == 10 and found[f"rush{i}"].score > 0.4 for i in range(10))
    assert all((found[f"haste{i}"].n_same_day, found[f"haste{i}"].score) == (6, 0.25) for i in range(6))
    assert found["timeless"].score == 0.1
