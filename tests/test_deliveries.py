"""Tracing the feed, worked by hand on listings made up for these tests."""

from __future__ import annotations

from decimal import Decimal

from shopflow.plans.deliveries import first_listings, recover_reviews
from shopflow.sources.feed import FEED_SCHEMA

LISTING = {"product_id": "p", "product_name": "Lamp", "category": "Home", "actual_price": Decimal("5.00"), "about_product": "x",
           "img_link": "i", "product_link": "l"}


def feed(spark, *rows):
    """Listings from (src_row, users, names, reviews, titles, contents, changed columns)."""
    lists = ("src_row", "user_id", "user_name", "review_id", "review_title", "review_content")
    full = [LISTING | dict(zip(lists, row)) | (row[6] if len(row) > 6 else {}) for row in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in FEED_SCHEMA.fields) for r in full], FEED_SCHEMA)


def test_texts_with_commas_stay_with_their_review(spark):
    raw = feed(spark,
               (1, "u1,u2", "Ann,Bo", "r1,r2", "Good, but loud,Fine", "Yes, yes, yes,No"),
               (2, "u1,u2", "Ann,Bo", "r1,r2", ",Fine", "a,b"),
               (3, "u1,u2", "Ann,Bo", "r1,r2", "one,two,three", "a,b"),
               (4, None, None, None, None, None))
    reviews, failed = recover_reviews(raw)
    assert [(r.src_row, r.position, r.user_id, r.review_title, r.review_content) for r in reviews.orderBy("src_row", "position").collect()] == [
        (1, 1, "u1", "Good, but loud", "Yes, yes, yes"), (1, 2, "u2", "Fine", "No"), (2, 1, "u1", "", "a"), (2, 2, "u2", "Fine", "b")]
    assert {(r.src_row, r.n_review_title, r.n_user_id) for r in failed.collect()} == {(3, 3, 2), (4, 0, 0)}


def test_only_the_first_of_equal_listings_is_unpacked(spark):
    row = ("u1", "a", "r1", "t", "c")
    raw = feed(spark, (7, *row), (3, *row), (5, *row, {"img_link": None}), (9, *row, {"img_link": None}), (8, *row, {"rating_count": 1}))
    assert sorted(r.src_row for r in first_listings(raw).collect()) == [3, 5, 8]
