"""Bringing stored shop tables up to date with a new staging snapshot.

Known products take their newest values and keep their keys. What the snapshot brings anew -
reviewers, categories, products - is appended with keys after the largest stored one, together
with what every product and account needs: a stock item, a cart, a payment method. Only the
product table is written anew; the others grow by a part. All tables change in one step, so a
reader sees the shop before or after the refresh, and a run that was stopped can start again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.context import DEFAULT_CONTEXT, RunContext
from shopflow.functions.text import fold_key, left_chars
from shopflow.operators.keys import append_keys
from shopflow.plans import activity
from shopflow.plans.accounts import lookup_key, reviewer_key, reviewer_key_sql
from shopflow.plans.normalize import (
    ABOUT_PRODUCT_CHARS,
    LINK_CHARS,
    PRODUCT_COLUMNS,
    REVIEW_CONTENT_CHARS,
    REVIEW_TITLE_CHARS,
    STOCK_PER_ITEM,
    UPSERTED_CATEGORIES_SQL,
    UPSERTED_USERS_SQL,
    build_products,
    new_categories,
    new_users,
    upsert_categories,
)
from shopflow.plans.pipeline import insert_select
from shopflow.plans.schema import PRODUCT, USER_REVIEW, conform
from shopflow.plans.staging import ALL_STAGED_REVIEWS_SQL, stage_reviews
from shopflow.sources.storage import Conflict, TableStore, freeze, new_folder, open_tables
from shopflow.sources.tables import read_table, table_path

REFRESHED_TABLES = ["site_user", "product_category", "product", "product_item", "shopping_cart", "user_payment_method"]
STORED_PRODUCT_COLUMNS = PRODUCT_COLUMNS[:-1]
#: columns that tell reviews apart
DELIVERED_COLUMNS = ["external_review_id", "user_id", "product_id", "review_title", "review_content"]
#: columns that a snapshot updates; its rows of one product are compared by them if their times are equal
_VALUES = ["product_name", "category", "about_product", "rating", "rating_count", "img_link", "product_link"]


def source_id(link: str = "product_link"):
    """The source product id in a product's link: what follows the last ``/dp/``; NULL if nothing does."""
    tail = F.regexp_extract(F.substring_index(F.col(link), "/dp/", -1), "^[^/?#]*", 0)
    return F.when(F.col(link).contains("/dp/") & (tail != ""), tail)


def category_keys(categories: DataFrame) -> DataFrame:
    """The smallest key of each category name, ignoring case and trailing spaces: ``name``, ``category_id``."""
    return categories.groupBy(fold_key("category_name").alias("name")).agg(F.min("category_id").alias("category_id"))


def current_listings(staged: DataFrame) -> DataFrame:
    """The newest staged row of each source product id, as ``source`` with its values and price.

    The newest time is found first by a hash aggregation, so that only rows of that time are
    compared by their text, and a bestseller's reviews are never sorted.
    """
    newest = staged.groupBy(F.col("product_id").alias("source")).agg(F.max("created_at").alias("_at"))
    late = staged.join(newest, (staged["product_id"] == newest["source"]) & staged["created_at"].eqNullSafe(newest["_at"]))
    best = late.groupBy("source").agg(F.max(F.struct(*_VALUES, "actual_price")).alias("_v"))
    return best.select("source", "_v.*")


def merge_products(stored: DataFrame, categories: DataFrame, staged: DataFrame) -> DataFrame:
    """Stored products with the newest staged values, and new ones for unknown source ids, written once.

    Adds ``source``, ``price`` (of the newest listing) and ``state``: kept, changed or added.
    """
    cats, now = category_keys(categories), current_listings(staged)
    now = freeze(now.join(cats, fold_key(now["category"]) == cats["name"], "left").select(
        "source", "category_id", "product_name", left_chars("about_product", ABOUT_PRODUCT_CHARS).alias("about_product"),
        "rating", "rating_count", *[left_chars(c, LINK_CHARS).alias(c) for c in ("img_link", "product_link")],
        F.col("actual_price").alias("price")), "listings")
    old = stored.withColumn("_source", source_id())
    both = old.join(now, old["_source"] == now["source"], "left")
    values = STORED_PRODUCT_COLUMNS[1:]
    listed = now["source"].isNotNull()
    same = reduce(lambda a, b: a & b, [old[c].eqNullSafe(now[c]) for c in values])
    merged = both.select(
        old["product_id"], *[F.when(listed, now[c]).otherwise(old[c]).alias(c) for c in values], "source", "price",
        F.when(listed & ~same, F.lit("changed")).otherwise(F.lit("kept")).alias("state"))
    new = now.join(old.select("_source").distinct(), now["source"] == F.col("_source"), "left_anti")
    added = append_keys(new, stored, "product_id", ["source"], "product_id").withColumn("state", F.lit("added"))
    return freeze(merged.unionByName(added), "products")


def refresh_products(stored: DataFrame, categories: DataFrame, staged: DataFrame) -> DataFrame:
    """The product table after merging a staging snapshot; ``categories`` hold the snapshot's names already."""
    return merge_products(stored, categories, staged).select(*STORED_PRODUCT_COLUMNS)


def new_items(products: DataFrame, stored: DataFrame) -> DataFrame:
    """One stock item for each added product, at its newest price.

    Its SKU is ``<source id>-<n>`` with n above that of every stored SKU of the same source id,
    ignoring case, so it is unique among stored and new items.
    """
    parts = stored.select(F.regexp_extract(fold_key("sku"), r"(?s)^(.*)-(\d{1,9})$", 1).alias("_id"),
                          F.regexp_extract("sku", r"-(\d{1,9}) *$", 1).alias("_n"))
    used = parts.where("_n <> ''").groupBy("_id").agg(F.max(F.col("_n").cast("bigint")).alias("_top"))
    new = products.where("state = 'added'").select("product_id", "source", "price", fold_key("source").alias("_fold"))
    # source ids are distinct, so a group holds only those that differ in case or trailing spaces
    order = F.row_number().over(Window.partitionBy("_fold").orderBy("source"))
    numbered = new.join(used, new["_fold"] == used["_id"], "left").withColumn("_n", order + F.coalesce("_top", F.lit(0)))
    items = numbered.select(
        "product_id", F.concat("source", F.lit("-"), F.col("_n").cast("string")).alias("sku"),
        F.lit(STOCK_PER_ITEM).cast("int").alias("qty_in_stock"), F.col("price").alias("unit_price"))
    return append_keys(items, stored, "product_item_id", ["product_id"], "product_item_id").select(
        "product_item_id", "product_id", "sku", "qty_in_stock", "unit_price")


def _continue(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows keyed 1, 2, ... moved behind the largest stored key."""
    top = stored.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    return rows.withColumn(key, F.col(key) + F.lit(top).cast("bigint"))


def refresh_shop_database(store: TableStore, staged: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Merge a staging snapshot into all stored tables; returns table_name, n_before, n_added, n_changed.

    A second run with the same snapshot adds and changes nothing. If another writer publishes
    first, everything is worked out again on top of its rows.
    """
    spark = store.spark
    while True:
        version = store.version()
        before = {name: store.read(name, version) for name in REFRESHED_TABLES}
        paths: dict[str, str] = {}

        def add(name: str, rows: DataFrame) -> DataFrame:
            paths[name] = store.write_attempt(name, rows.select(*before[name].columns))
            return spark.read.parquet(paths[name])

        def accounts() -> None:
            users = before["site_user"].unionByName(add("site_user", new_users(before["site_user"], staged, ctx)))
            for name, key, build in (("shopping_cart", "cart_id", activity.build_carts),
                                     ("user_payment_method", "user_payment_id", activity.build_payment_methods)):
                lacking = users.join(before[name].select("user_id").distinct(), "user_id", "left_anti")
                add(name, _continue(build(lacking, ctx), before[name], key))

        def catalog() -> DataFrame:
            categories = before["product_category"].unionByName(
                add("product_category", new_categories(before["product_category"], staged, ctx)))
            merged = merge_products(before["product"], categories, staged)
            add("product", merged)
            add("product_item", new_items(merged, before["product_item"]))
            return merged

        # accounts and catalog don't depend on each other: their jobs run concurrently
        with ThreadPoolExecutor(2) as pool:
            first, second = pool.submit(accounts), pool.submit(catalog)
            first.result()
            merged = second.result()
        try:
            store.publish_all({n: p for n, p in paths.items() if n != "product"}, {"product": paths["product"]}, after=version)
        except Conflict:
            continue
        counts = []
        for name in REFRESHED_TABLES:
            added = merged.where("state = 'added'") if name == "product" else spark.read.parquet(paths[name])
            changed = merged.where("state = 'changed'").count() if name == "product" else 0
            counts.append((name, before[name].count(), added.count(), changed))
        return spark.createDataFrame(counts, "table_name string, n_before bigint, n_added bigint, n_changed bigint")


def _delivered_reviews(staged: DataFrame, users: DataFrame, products: DataFrame, ctx: RunContext) -> DataFrame:
    """Staged reviews with every account and product (``source``, ``product_id``) they belong to."""
    owners = users.select(reviewer_key(ctx).alias("_owner"), F.col("user_id").alias("_user")).distinct()
    keys = products.select("source", F.col("product_id").alias("_product"))
    found = staged.join(keys, staged["product_id"] == keys["source"]).join(owners, lookup_key(staged["user_id"]) == F.col("_owner"))
    return found.select(
        F.col("review_id").alias("external_review_id"), F.col("_user").alias("user_id"), F.col("_product").alias("product_id"),
        left_chars("review_title", REVIEW_TITLE_CHARS).alias("review_title"),
        left_chars("review_content", REVIEW_CONTENT_CHARS).alias("review_content"), "external_user_id", "is_verified_purchase", "created_at",
    ).dropDuplicates(DELIVERED_COLUMNS)


def load_next_delivery(store: TableStore, raw: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Load one more feed delivery into a shop that holds tables; returns its reviews with the shop's keys.

    New accounts, categories and products, one item for each new product, and the reviews are
    appended together or not at all; stored rows stay as they are. Reviews that the shop holds
    already are not stored again, so loading a delivery twice adds nothing the second time if
    product links hold the source ids.
    """
    spark = store.spark
    staged = freeze(stage_reviews(raw, None, ctx), "delivery")
    while True:
        version = store.version()
        tables = store.tables(version)
        before = {name: store.read(name, version) for name in ("site_user", "product_category", "product", "product_item")}
        paths: dict[str, str] = {}

        def add(name: str, rows: DataFrame) -> DataFrame:
            paths[name] = store.write_attempt(name, rows)
            return spark.read.parquet(paths[name])

        users = before["site_user"].unionByName(add("site_user", new_users(before["site_user"], staged, ctx)))
        categories = before["product_category"].unionByName(
            add("product_category", new_categories(before["product_category"], staged, ctx)))
        new = merge_products(before["product"], categories, staged).where("state = 'added'")
        add("product", new.select(*STORED_PRODUCT_COLUMNS))
        add("product_item", new_items(new, before["product_item"]))
        known = before["product"].select(source_id().alias("source"), "product_id").unionByName(new.select("source", "product_id"))
        reviews = freeze(_delivered_reviews(staged, users, known, ctx), "reviews")
        stored = store.read("user_review", version) if "user_review" in tables else conform(reviews.limit(0), USER_REVIEW)
        old = stored.select(*[F.col(c).alias("_" + c) for c in DELIVERED_COLUMNS])
        same = reduce(lambda a, b: a & b, [reviews[c].eqNullSafe(old["_" + c]) for c in DELIVERED_COLUMNS])
        fresh = append_keys(reviews.join(old, same, "left_anti"), stored, "review_id", DELIVERED_COLUMNS, "review_id")
        add("user_review", conform(fresh, USER_REVIEW))
        try:
            store.publish_all(paths, after=version)
            return reviews.select(*DELIVERED_COLUMNS)
        except Conflict:
            continue


def insert_products(store: TableStore, categories: DataFrame, staged: DataFrame) -> DataFrame:
    """Append the products that a staging snapshot selects to the stored ones, known or not.

    Names of over 500 characters are left out. Raises ``LoadRejected``, changing nothing, if a row breaks a rule.
    """
    longest = next(c.max_chars for c in PRODUCT.columns if c.name == "product_name")
    fitting = staged.where(F.coalesce(F.length("product_name"), F.lit(0)) <= longest)
    named = category_keys(categories).withColumnRenamed("name", "category_name")
    selected = build_products(fitting, named).withColumnRenamed("product_id", "position").drop("source_product_id")
    return insert_select(staged.sparkSession, store, PRODUCT, selected, ["position"], {"product_category": categories})


# --- jobs over a table folder ---------------------------------------------------------

def run_refresh_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the staging snapshot into the current products."""
    staged = read_table(spark, tables_dir, "staged_review")
    categories = upsert_categories(read_table(spark, tables_dir, "product_category"), staged)
    store = open_tables(spark, "refresh_products", {"product": table_path(tables_dir, "product")})
    while True:
        version = store.version()
        path = store.write_attempt("product", refresh_products(store.read("product", version), categories, staged))
        try:
            return store.read("product", store.publish_all({}, {"product": path}, after=version))
        except Conflict:
            continue


def _shop_of(spark: SparkSession, tables_dir: str, names: list[str]) -> TableStore:
    """A new shop whose first version is the folder's tables, read where they lie."""
    store = TableStore(spark, new_folder(spark, "shops"))
    store.publish_all({name: table_path(tables_dir, name) for name in names})
    return store


def run_refresh_shop_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the staging snapshot into a shop that starts with the folder's tables, and report the changes."""
    return refresh_shop_database(_shop_of(spark, tables_dir, REFRESHED_TABLES), read_table(spark, tables_dir, "staged_review"))


def run_load_next_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the folder's feed into a shop that starts with the folder's tables."""
    store = _shop_of(spark, tables_dir, ["site_user", "product_category", "product", "product_item"])
    return load_next_delivery(store, read_table(spark, tables_dir, "raw_feed"))


def run_insert_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the staging snapshot's products to a shop that starts with the folder's product table."""
    return insert_products(_shop_of(spark, tables_dir, ["product"]), read_table(spark, tables_dir, "product_category"),
                           read_table(spark, tables_dir, "staged_review"))


# --- Reference SQL (DuckDB) for tests -------------------------------------------------

_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ["created_at", *_VALUES])

_MERGE_CTES = f"""cats AS ({UPSERTED_CATEGORIES_SQL}),
keys AS (SELECT lower(rtrim(category_name, ' ')) AS name, min(category_id) AS category_id FROM cats GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {_ORDER}) AS rn FROM staged_review),
listed AS (SELECT product_id AS source, keys.category_id, product_name, left(about_product, {ABOUT_PRODUCT_CHARS}) AS about_product,
             rating, rating_count, left(img_link, {LINK_CHARS}) AS img_link, left(product_link, {LINK_CHARS}) AS product_link
           FROM ranked LEFT JOIN keys ON lower(rtrim(category, ' ')) = name WHERE rn = 1),
old AS (SELECT *, CASE WHEN contains(product_link, '/dp/') THEN
          nullif(regexp_extract(list_last(string_split(product_link, '/dp/')), '^[^/?#]*'), '') END AS src FROM product),
top AS (SELECT coalesce(max(product_id), 0) AS m FROM product),
added AS (SELECT m + row_number() OVER (ORDER BY source) AS product_id, listed.* EXCLUDE (source) FROM listed, top
          WHERE source NOT IN (SELECT src FROM old WHERE src IS NOT NULL)),
merged AS (SELECT old.product_id, {', '.join(f'CASE WHEN source IS NULL THEN old.{c} ELSE listed.{c} END AS {c}' for c in STORED_PRODUCT_COLUMNS[1:])}
           FROM old LEFT JOIN listed ON src = source)"""

# The product table after merging the staging snapshot.
REFRESHED_PRODUCTS_SQL = f"WITH {_MERGE_CTES} SELECT * FROM merged UNION ALL SELECT * FROM added"

# How many rows every stored table had, gained and changed by the merge.
REFRESH_COUNTS_SQL = f"""WITH {_MERGE_CTES}, users AS ({UPSERTED_USERS_SQL}),
counts AS (
  SELECT 'site_user' AS table_name, (SELECT count(*) FROM site_user) AS n_before, (SELECT count(*) FROM users) AS n_after
  UNION ALL SELECT 'product_category', (SELECT count(*) FROM product_category), (SELECT count(*) FROM cats)
  UNION ALL SELECT 'product', (SELECT count(*) FROM product), (SELECT count(*) FROM product) + (SELECT count(*) FROM added)
  UNION ALL SELECT 'product_item', (SELECT count(*) FROM product_item), (SELECT count(*) FROM product_item) + (SELECT count(*) FROM added)
  UNION ALL SELECT 'shopping_cart', (SELECT count(*) FROM shopping_cart), (SELECT count(*) FROM shopping_cart) +
    (SELECT count(DISTINCT user_id) FROM users u WHERE NOT EXISTS (SELECT 1 FROM shopping_cart c WHERE c.user_id = u.user_id))
  UNION ALL SELECT 'user_payment_method', (SELECT count(*) FROM user_payment_method), (SELECT count(*) FROM user_payment_method) +
    (SELECT count(DISTINCT user_id) FROM users u WHERE NOT EXISTS (SELECT 1 FROM user_payment_method c WHERE c.user_id = u.user_id)))
SELECT table_name, n_before, n_after - n_before AS n_added, CASE WHEN table_name = 'product' THEN
  (SELECT count(*) FROM merged JOIN product p USING (product_id)
   WHERE {' OR '.join(f'merged.{c} IS DISTINCT FROM p.{c}' for c in STORED_PRODUCT_COLUMNS[1:])}) ELSE 0 END AS n_changed FROM counts"""

_KEYS = ["product_id", "product_name", "about_product", "rating", "rating_count", "img_link", "product_link"]
_SAME = ", ".join(c if c.startswith("rating") else f"lower(rtrim({c}, ' '))" for c in _KEYS)
_FIRST = ", ".join(f"{c} NULLS FIRST" for c in _KEYS)

# Stored products, and those selected from the staging snapshot behind them.
INSERTED_PRODUCTS_SQL = f"""WITH keys AS (SELECT lower(rtrim(category_name, ' ')) AS name, min(category_id) AS category_id
          FROM product_category GROUP BY 1),
selected AS (SELECT s.*, keys.category_id FROM staged_review s LEFT JOIN keys ON lower(rtrim(category, ' ')) = name
             WHERE length(product_name) <= 500),
firsts AS (SELECT *, row_number() OVER (PARTITION BY {_SAME}, category_id ORDER BY {_FIRST}) AS rn FROM selected),
top AS (SELECT coalesce(max(product_id), 0) AS m FROM product)
SELECT * FROM product
UNION ALL
SELECT m + row_number() OVER (ORDER BY {_FIRST}, category_id NULLS FIRST), category_id, product_name, left(about_product, {ABOUT_PRODUCT_CHARS}),
  rating, rating_count, left(img_link, {LINK_CHARS}), left(product_link, {LINK_CHARS}) FROM firsts, top WHERE rn = 1"""


# The reviews of a further delivery, with the keys of their accounts and products.
DELIVERED_REVIEWS_SQL = f"""WITH staged_review AS ({ALL_STAGED_REVIEWS_SQL}), users AS ({UPSERTED_USERS_SQL}), {_MERGE_CTES},
newest AS (SELECT m + row_number() OVER (ORDER BY source) AS product_id, source FROM listed, top
           WHERE source NOT IN (SELECT src FROM old WHERE src IS NOT NULL)),
known AS (SELECT product_id, src FROM old WHERE src IS NOT NULL UNION ALL SELECT product_id, source FROM newest)
SELECT DISTINCT s.review_id AS external_review_id, u.user_id, known.product_id, left(review_title, {REVIEW_TITLE_CHARS}) AS review_title,
  left(review_content, {REVIEW_CONTENT_CHARS}) AS review_content
FROM staged_review s JOIN known ON src = s.product_id
JOIN users u ON {reviewer_key_sql('u.email')} = lower(strip_accents(rtrim(s.user_id, ' ')))"""
