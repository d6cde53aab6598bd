"""Product history, account segments, category repair, product search and pages, worked by hand on made-up rows."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from shopflow.plans.category_repair import repair_tree
from shopflow.plans.product_history import product_history
from shopflow.plans.product_search import build_index, search
from shopflow.plans.segments import segment_accounts
from shopflow.sources.storage import TableStore, new_folder

DAY = datetime(2024, 1, 1)


def test_history_joins_equal_states_and_fills_gaps(spark):
    rows = [("p", d, price, rating, None) for d, price, rating in (
        (0, 5, None), (1, 5, None), (1, 4, None), (2, None, 3), (3, 5, 3), (4, 6, 3), (5, 5, 3), (None, 9, 9))]
    staged = spark.createDataFrame([(p, None if d is None else DAY + timedelta(d), price, rating, n) for p, d, price, rating, n in rows],
                                   "product_id string, created_at timestamp_ntz, actual_price int, rating int, rating_count int")
    found = [((r.valid_from - DAY).days, r.valid_to and (r.valid_to - DAY).days, r.actual_price, r.rating)
             for r in product_history(staged).orderBy("valid_from").collect()]
    assert found == [(0, 2, 5, None), (2, 4, 5, 3), (4, 5, 6, 3), (5, None, 5, 3)]


def test_segments_score_equal_accounts_alike(spark):
    # account u spends u, but accounts 1 to 4 spend the same; the last order of account 9 is cancelled
    orders = [(u, u, 1, Decimal(max(u, 4)), DAY + timedelta(u)) for u in range(10)] + [(99, 9, 5, Decimal(50), DAY + timedelta(99))]
    table = spark.createDataFrame(orders + orders[:3], "order_id int, user_id int, status_id int, order_total decimal(10,2), order_date timestamp_ntz")
    found = {r.user_id: (r.recency_score, r.frequency_score, r.spend_score) for r in segment_accounts(table).collect()}
    assert found == {u: (1 + u // 2, 1, 1 if u < 5 else 1 + u // 2) for u in range(10)}
    assert segment_accounts(table.limit(0)).count() == 0


def test_repaired_tree_needs_no_second_repair(spark):
    categories = spark.createDataFrame([(4, 9, "Home | lamps"), (2, None, "home|Lamps"), (7, 2, "Toys"), (8, None, "Home|Beds|Big")],
                                       "category_id bigint, parent_category_id bigint, category_name string")
    products = spark.createDataFrame([(1, 4), (2, 2), (3, 7), (4, None), (5, 77)], "product_id bigint, category_id bigint")
    store = TableStore(spark, new_folder(spark, "test"))
    found = {tuple(r) for r in map(lambda r: (r[0], r[1], r[2], tuple(r[3]), r[4]), repair_tree(store, categories, products).collect())}
    assert found == {(9, None, "Home", (), 0), (10, 9, "Home|Beds", (), 0), (8, 10, "Home|Beds|Big", (), 0),
                     (2, 9, "Home|lamps", (4,), 2), (7, None, "Toys", (), 1)}
    assert {tuple(r) for r in store.read("product").collect()} == {(1, 2), (2, 2), (3, 7), (4, None), (5, 77)}

    again = repair_tree(TableStore(spark, new_folder(spark, "test")), store.read("product_category"), store.read("product"))
    assert {(r[0], r[1], r[2], tuple(r[3]), r[4]) for r in again.collect()} == {(*row[:3], (), row[4]) for row in found}


def test_search_ranks_rare_and_repeated_words_first(spark):
    products = spark.createDataFrame([(1, "Red lamp", None), (2, "RED red lamp", ""), (3, "Blue lamp", "lamp-shade"), (4, None, None)],
                                     "product_id bigint, product_name string, about_product string")
    index = build_index(products, new_folder(spark, "test"))
    found = search(*index, ["red lamp", "Shade", "nothing"]).orderBy("phrase", "rank").collect()
    assert [(r.phrase, r.rank, r.product_id) for r in found] == [("Shade", 1, 3), ("red lamp", 1, 2), ("red lamp", 2, 1), ("red lamp", 3, 3)]
