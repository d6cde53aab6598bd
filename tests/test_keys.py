"""Keys of pairs, where a common value makes far more pairs than there are rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopflow.operators import keys
from shopflow.plans import normalize


def test_pairs_are_keyed_in_order_without_sorting_them(spark, monkeypatch):
    monkeypatch.setattr(keys, "PIECE_PAIRS", 500)
    monkeypatch.setattr(keys, "BLOCK", 7)
    stored, freeze = [], keys.freeze

    def counted(df, label):
        frozen = freeze(df, label)
        stored.append(frozen.count())
        return frozen

    monkeypatch.setattr(keys, "freeze", counted)
    # group 0 holds rows of both names, some rows are equal, and one group has no number
    rows = [("common", i % 90 if i % 90 > 3 else None if i % 90 == 3 else 0, f"t{i % 50}") for i in range(120)]
    rows += [("rare", 0, "t5"), ("rare", 0, "t5"), ("rare", 1, None), (None, 2, "x"), ("unknown", 2, "x")]
    partners = [("common", 3 * i) for i in range(60)] + [("rare", 10), ("rare", 100), (None, 7)]
    found = keys.paired_with_keys(spark.createDataFrame(rows, "name string, grp int, title string"),
                                  spark.createDataFrame(partners, "name string, product int"),
                                  "name", ["grp"], "product", ["title"], "key").select("key", "grp", "product", "title").collect()
    pairs = [(g, p, t) for name, g, t in rows for other, p in partners if name is not None and name == other]
    pairs.sort(key=lambda pair: [(x is not None, x) for x in pair])
    assert sorted(tuple(r) for r in found) == [(i, *pair) for i, pair in enumerate(pairs, 1)]
    # what is sorted and stored are the rows, the partners and the pairs of mixed groups
    assert sum(stored) < len(pairs) / 5


def test_pairs_of_a_common_value_are_made_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(keys, "PIECE_PAIRS", 500)
    rows = spark.range(100).select(F.lit("common").alias("name"), F.col("id").alias("row"))
    partners = spark.range(100).select(F.lit("common").alias("name"), F.col("id").alias("product"))
    pairs = keys.paired_with_keys(rows, partners, "name", ["row"], "product", [], "key")
    made = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(made) == 10_000
    assert max(made) <= 3000


def test_most_repeated_rows_are_written_first(spark):
    names = [f"rare{i}" for i in range(40)] + ["very common"]
    rows = spark.createDataFrame([(name, i) for i, name in enumerate(names * 3)], "name string, row int")
    partners = spark.createDataFrame([(name, i) for i, name in enumerate(names + names[-1:] * 30)], "name string, product int")
    packed = keys.pair_in_blocks(rows, partners, "name", ["row"], "product", [])
    tasks = {}
    for task, size in packed.select(F.spark_partition_id(), F.size("_partners")).collect():
        tasks.setdefault(task, []).append(size)
    assert sorted(sum(tasks.values(), [])) == [1] * 120 + [31] * 3
    assert all(sizes == sorted(sizes, reverse=True) for sizes in tasks.values())


def test_numbers_rank_as_text(spark):
    for last, digits in ((1, 1), (9, 1), (10, 2), (101, 3), (1234, 4), (57, 5)):
        found = spark.range(1, last + 1).select("id", keys.rank_as_text(F.col("id"), F.lit(last).cast("bigint"), digits).alias("rank")).collect()
        assert [r.id for r in sorted(found, key=lambda r: r.rank)] == sorted(range(1, last + 1), key=str)
        assert sorted(r.rank for r in found) == list(range(1, last + 1))


@pytest.mark.parametrize("match", ["name", "source_id"])
def test_items_of_a_bestseller_are_keyed_without_sorting_them(spark, monkeypatch, match):
    stored, freeze = [], keys.freeze

    def counted(df, label):
        frozen = freeze(df, label)
        stored.append(frozen.count())
        return frozen

    monkeypatch.setattr(keys, "freeze", counted)
    # some ids go on after another id and a hyphen, so that their codes mix
    rows = [("B", "lamp", i % 7 or None, f"R{i}") for i in range(90)] + [("B!", "cup", 3, "R1"), ("C", "cup", 1, "R2"), ("C-1", "pen", 2, "R3")]
    rows += [("C", "pen", 1, f"S{i}") for i in range(11)]
    products = [(i, "Lamp ", "B") for i in range(1, 61)] + [(61, "cup", "B!"), (62, "cup", "C"), (63, "pen", "C-1")]
    found = normalize.build_product_items(
        spark.createDataFrame(rows, "product_id string, product_name string, actual_price int, review_id string"),
        spark.createDataFrame(products, "product_id bigint, product_name string, source_product_id string"), match).collect()

    pairs = sorted((source, price or 0, key) for source, name, price, _ in rows for key, other, of in products
                   if (of == source if match == "source_id" else other.strip().lower() == name))
    numbers, items = Counter(), []
    for source, price, key in pairs:
        numbers[source] += 1
        items.append((f"{source}-{numbers[source]}", key, price or None))
    assert sorted((r.product_item_id, r.sku, r.product_id, r.unit_price) for r in found) == [(i, *x) for i, x in enumerate(sorted(items), 1)]
    assert sum(stored) < len(pairs) / 10
