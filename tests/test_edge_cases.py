"""Hand-built rows for the shop's unpacking, matching, numbering and text rules."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopflow.context import RunContext
from shopflow.functions.text import concat_text, contains_nonempty, fold_key, last_digits, split_tokens
from shopflow.functions.time import years_after_date
from shopflow.operators.dedup import distinct_folded
from shopflow.operators.keys import append_keys, dense_keys, number_within_groups
from shopflow.plans import normalize
from shopflow.sources.feed import FEED_SCHEMA

CTX = RunContext()


def feed(spark, rows):
    """Feed rows from (src_row, product_id, user_id, user_name, review_id, title, content)."""
    full = []
    for src, pid, users, names, rids, titles, contents in rows:
        full.append((pid, "Cable", "Electronics|Cables", Decimal("9.99"), Decimal("4.10"), 12, "About it",
                     users, names, rids, titles, contents, "https://img.example.com/1", "https://shop.example.com/1", src))
    return spark.createDataFrame(full, FEED_SCHEMA)


@pytest.fixture
def alignment_feed(spark):
    # two listings of same-named products; a stray comma in the first content list
    return feed(spark, [
        (1, "P1", "U1, U2", "Ann,Bo", "R1,R2", "Good,Bad", "fast, cheap,broke"),
        (2, "P2", "U1,,U30", "Ann,Cy", "R3,R4", "Fine,Meh", "ok,slow"),
    ])


@pytest.fixture
def alignment_allow(spark):
    return spark.createDataFrame([("P1", "U1"), ("P2", "U3")], "product_id string, user_id string")


def triples(df):
    return sorted((r.product_id, r.user_id, r.review_id, r.review_content) for r in df.collect())


def test_split_tokens_blank_lists_give_nothing(spark):
    df = spark.createDataFrame([(None,), ("",), (" , ",), ("a,\tb , ,c",)], "s string")
    got = [r.t for r in df.select(split_tokens("s").alias("t")).collect()]
    assert got == [[], [], [], ["a", "\tb", "c"]]


def test_text_helpers(spark):
    row = spark.range(1).select(
        concat_text(F.lit("a"), F.lit(None).cast("string"), F.lit(7)).alias("c"),
        last_digits(F.lit(7)).alias("d7"),
        last_digits(F.lit(12345)).alias("d5"),
        contains_nonempty(F.lit(""), F.lit("abc")).alias("empty_needle"),
        years_after_date(RunContext(as_of=datetime(2024, 2, 29, 10, 0)), 1).alias("next_year"),
    ).first()
    assert (row.c, row.d7, row.d5, row.empty_needle) == ("a7", "0007", "2345", False)
    assert str(row.next_year) == "2025-02-28"


def test_folded_distinct_keeps_smallest_original(spark):
    df = spark.createDataFrame([("abc",), ("ABC",), ("ABC ",), ("äbc",), (None,)], "v string")
    assert sorted(r.v for r in distinct_folded(df, "v").collect()) == ["ABC", "äbc"]


def test_price_numbering_nulls_first(spark):
    df = spark.createDataFrame([("P", Decimal("5"), 1), ("P", None, 2), ("P", Decimal("3"), 3)],
                               "g string, price decimal(10,2), k int")
    got = {r.k: r.n for r in number_within_groups(df, ["g"], ["price", "k"], "n").collect()}
    assert got == {1: 3, 2: 1, 3: 2}


def test_dense_keys_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), (F.col("id") % 3).alias("g"))
    expected = [(i, i + 1) for i in range(5000)]
    for parts in [1, 3, 11]:
        keyed = dense_keys(base.repartition(parts), ["v"], "k")
        assert sorted((r.v, r.k) for r in keyed.collect()) == expected


def test_hot_group_numbering_is_dense(spark):
    # one key holds most rows
    df = spark.range(0, 3000).select(F.when(F.col("id") < 2500, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("g"),
                                     F.col("id").alias("o"))
    got = number_within_groups(df, ["g"], ["o"], "n").where(F.col("g") == "hot")
    assert sorted(r.n for r in got.collect()) == list(range(1, 2501))


def test_append_keys_continue_after_maximum(spark):
    existing = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    new = spark.createDataFrame([("x",), ("y",)], "v string")
    assert sorted(r.id for r in append_keys(new, existing, "id", ["v"], "id").collect()) == [4, 5]


def test_products_differing_after_4000_characters_stay_apart(spark):
    long_a = "x" * 4000 + "a"
    long_b = "x" * 4000 + "b"
    staged = spark.createDataFrame(
        [("P1", "Name", "C", long_a), ("P1", "Name", "C", long_b)],
        "product_id string, product_name string, category string, about_product string",
    ).select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                    [("rating", "decimal(3,2)"), ("rating_count", "int"), ("img_link", "string"), ("product_link", "string")]])
    products = normalize.build_products(staged, normalize.build_categories(staged, CTX)).collect()
    assert len(products) == 2 and all(len(p.about_product) == 4000 for p in products)


def test_fold_key_ignores_case_and_trailing_spaces_only(spark):
    df = spark.createDataFrame([("A-1 ",), (" a-1",), ("á-1",)], "s string")
    keys = [r.k for r in df.select(fold_key("s").alias("k")).collect()]
    assert keys == ["a-1", " a-1", "á-1"]


def test_running_sum_and_previous_row_with_a_hot_group(spark):
    from shopflow.operators.keys import previous_in_groups, running_sum_within_groups

    # one account holds most rows, so it spans several range partitions
    df = spark.range(0, 4000).select(
        F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 7 + 2).cast("bigint").alias("u"),
        ((F.col("id") * 37) % 4000).alias("t"),
        (F.col("id") % 13).cast("decimal(38,2)").alias("v"),
    )
    rows = sorted(((r.u, r.t, r.v) for r in df.collect()))
    expected, prev = {}, {}
    last = {}
    for u, t, v in rows:
        total = expected.get(("sum", u), Decimal(0)) + v
        expected[("sum", u)] = total
        expected[(u, t)] = total
        prev[(u, t)] = last.get(u)
        last[u] = t
    summed = running_sum_within_groups(df, ["u"], ["t"], "v", "run").collect()
    assert all(r.run == expected[(r.u, r.t)] for r in summed) and len(summed) == 4000
    linked = previous_in_groups(df, ["u"], ["t"], ["t"]).collect()
    assert all(r.prev_t == prev[(r.u, r.t)] for r in linked) and len(linked) == 4000


def test_exclusive_prefix_sums_across_partitions(spark):
    from shopflow.operators.keys import exclusive_prefix_sums

    df = spark.range(0, 3000).select(((F.col("id") * 7919) % 3000).alias("o"), (F.col("id") % 5).alias("v"))
    rows = sorted((r.o, r.v) for r in df.collect())
    expected, running = {}, 0
    for o, v in rows:
        expected[o] = running
        running += v
    got = {r.o: r.before_v for r in exclusive_prefix_sums(df.repartition(7), ["o"], ["v"]).collect()}
    assert got == expected


def test_feed_wide_alignment_with_repeated_listing(spark):
    # a listing delivered twice (same src_row, same content) contributes its tokens twice
    f = feed(spark, [
        (1, "P1", "U1,U2", "Ann,Bo", "R1,R2", "a,b", "x,y"),
        (1, "P1", "U1,U2", "Ann,Bo", "R1,R2", "a,b", "x,y"),
        (2, "P2", "U3", "Cy,Di", "R3", "c", "z"),
    ])
    from shopflow.operators.lists import zip_across_feed

    got = sorted((r.tuple_no, r.user_id, r.user_name) for r in zip_across_feed(f).collect())
    assert got == [(1, "U1", "Ann"), (2, "U2", "Bo"), (3, "U1", "Ann"), (4, "U2", "Bo"), (5, "U3", "Cy")]


def test_accent_folding_matches_canonical_decomposition(spark):
    import unicodedata

    from shopflow.functions.text import strip_accents

    # made-up words with accents from several scripts, plus a few letters NFD keeps
    words = ["Åse", "résumé", "Dvořák", "Ελληνικά", "Йошкар", "Tiếng Việt", "søren", "straße", "é"]
    got = [r.s for r in spark.createDataFrame([(w,) for w in words], "w string")
           .select(strip_accents("w").alias("s")).collect()]
    expected = ["".join(c for c in unicodedata.normalize("NFD", w) if not unicodedata.combining(c)) for w in words]
    assert got == expected


def test_upserts_are_idempotent(spark, sf001):
    from shopflow.sources.tables import read_table

    staged = read_table(spark, sf001, "staged_review")
    users = normalize.upsert_users(read_table(spark, sf001, "site_user"), staged, CTX)
    once = sorted(tuple(r) for r in users.collect())
    twice = sorted(tuple(r) for r in normalize.upsert_users(spark.createDataFrame(once, users.schema), staged, CTX).collect())
    assert once == twice
    cats = normalize.upsert_categories(read_table(spark, sf001, "product_category"), staged, CTX)
    once = sorted(tuple(r) for r in cats.collect())
    again = normalize.upsert_categories(spark.createDataFrame(once, cats.schema), staged, CTX)
    assert sorted(tuple(r) for r in again.collect()) == once
