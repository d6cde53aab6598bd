"""Normalizing the staging table into shop tables: users, categories, products, items, reviews.

Every table gets dense surrogate keys 1..N in a fixed order (see ``operators.keys``).
Text is matched the way the shop compares it:

* categories, product names: ignoring case and trailing spaces (accents matter);
* reviewer ids against account emails: ignoring case and accents.

Products are looked up by name (``match='name'``, the shop's rule, which multiplies
items and reviews when several products share a name) or by source product id
(``match='source_id'``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.context import DEFAULT_CONTEXT, RunContext
from shopflow.functions.text import fold_key, identity_key, left_chars
from shopflow.functions.time import null_ntz, run_time
from shopflow.operators.dedup import distinct_folded, smallest_row
from shopflow.operators.keys import (
    append_keys,
    dense_keys,
    exclusive_prefix_sums,
    number_within_groups,
    pair_in_blocks,
    paired_with_keys,
    rank_as_text,
    unpack_pairs,
)
from shopflow.sources.storage import Conflict, TableStore, freeze, open_tables
from shopflow.sources.tables import read_table, table_path

# Stored text lengths (characters).
ABOUT_PRODUCT_CHARS = 4000
LINK_CHARS = 1000
REVIEW_TITLE_CHARS = 500
REVIEW_CONTENT_CHARS = 4000

STOCK_PER_ITEM = 10

USER_COLUMNS = ["user_id", "email", "password_hash", "phone", "created_at", "is_active", "deleted_at"]
CATEGORY_COLUMNS = ["category_id", "parent_category_id", "category_name", "created_at"]
PRODUCT_GROUP_COLUMNS = ["product_id", "product_name", "about_product", "rating", "rating_count", "img_link", "product_link"]
PRODUCT_COLUMNS = [
    "product_id", "category_id", "product_name", "about_product", "rating", "rating_count",
    "img_link", "product_link", "source_product_id",
]
ITEM_COLUMNS = ["product_item_id", "product_id", "sku", "qty_in_stock", "unit_price"]
REVIEW_COLUMNS = [
    "review_id", "external_review_id", "user_id", "product_id", "review_title", "review_content",
    "external_user_id", "is_verified_purchase", "created_at",
]


def _account_rows(ids: DataFrame, ctx: RunContext) -> DataFrame:
    """Account columns for reviewer ids in column ``ext`` (keys already in ``user_id``)."""
    return ids.select(
        "user_id",
        F.concat(F.col("ext"), F.lit(ctx.email_suffix)).alias("email"),
        F.concat(F.lit("hash_"), F.col("ext")).alias("password_hash"),
        F.lit(None).cast("string").alias("phone"),
        run_time(ctx).alias("created_at"),
        F.lit(True).alias("is_active"),
        null_ntz().alias("deleted_at"),
    )


def reviewer_ids(staged: DataFrame) -> DataFrame:
    """Distinct external reviewer ids (ignoring case and trailing spaces) as ``ext``."""
    return distinct_folded(staged, "external_user_id", "ext")


def build_users(staged: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One active account per distinct reviewer id, keyed in binary order of the id."""
    return _account_rows(dense_keys(reviewer_ids(staged), ["ext"], "user_id"), ctx)


def build_categories(staged: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One category per distinct category string (unsplit, no parent)."""
    names = distinct_folded(staged, "category", "category_name")
    keyed = dense_keys(names, ["category_name"], "category_id")
    return keyed.select(
        "category_id",
        F.lit(None).cast("bigint").alias("parent_category_id"),
        "category_name",
        run_time(ctx).alias("created_at"),
    )


def build_products(staged: DataFrame, categories: DataFrame) -> DataFrame:
    """One product per distinct attribute tuple, with its category key looked up by name.

    Text is grouped ignoring case and trailing spaces; the group's smallest row supplies
    the values. Keys follow the uncut values, then the text is cut to stored lengths.
    ``source_product_id`` keeps the feed's product id for lookups by id. Reviews of one
    product repeat its attributes, so equal rows are reduced to one before anything else.
    """
    cats = categories.select(fold_key("category_name").alias("_ck"), F.col("category_id").alias("_cid"))
    listed = staged.select(*PRODUCT_GROUP_COLUMNS, "category").distinct()
    rows = listed.join(cats, fold_key(listed["category"]) == cats["_ck"], "left")
    text = {"product_id", "product_name", "about_product", "img_link", "product_link"}
    keys = [fold_key(c).alias("_k_" + c) if c in text else F.col(c).alias("_k_" + c) for c in PRODUCT_GROUP_COLUMNS]
    grouped = rows.groupBy(*keys, F.col("_cid").alias("category_id")).agg(smallest_row(PRODUCT_GROUP_COLUMNS).alias("_rep"))
    reps = grouped.select("category_id", *[F.col("_rep." + c).alias(c) for c in PRODUCT_GROUP_COLUMNS])
    keyed = dense_keys(reps.withColumnRenamed("product_id", "source_product_id"),
                       ["source_product_id", *PRODUCT_GROUP_COLUMNS[1:], "category_id"], "product_id")
    return keyed.select(
        "product_id",
        "category_id",
        "product_name",
        left_chars("about_product", ABOUT_PRODUCT_CHARS).alias("about_product"),
        "rating",
        "rating_count",
        left_chars("img_link", LINK_CHARS).alias("img_link"),
        left_chars("product_link", LINK_CHARS).alias("product_link"),
        "source_product_id",
    )


def _match_keys(match: str) -> tuple[Column, Column]:
    """What is compared under a match rule: of a staged row, and of a product."""
    if match == "name":
        return fold_key("product_name"), fold_key("product_name")
    if match == "source_id":
        return F.col("product_id"), F.col("source_product_id")
    raise ValueError(f"unknown match rule {match!r}")


def _sku_ranges(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Where the SKUs of each source id stand among all, if these are sorted as text.

    ``_total`` counts the items of the id, ``_before`` those of earlier ids. An id that goes on
    after another id and a hyphen has SKUs between those of the other: such ids are one
    ``_family`` that begins after ``_base`` items; ``_alone`` tells that an id has none.
    """
    sizes = found.groupBy("_match").agg(F.count(F.lit(1)).alias("_size"))
    totals = freeze(rows.groupBy("product_id", "_match").agg(F.count(F.lit(1)).alias("_rows")).join(sizes, "_match").groupBy("product_id").agg(
        F.sum(F.col("_rows") * F.col("_size")).alias("_total")), "totals")
    parts = F.split("product_id", "-")
    beginnings = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "-"))
    roots = totals.where("product_id is not null").select("product_id", F.explode(beginnings).alias("_root")).join(
        totals.select(F.col("product_id").alias("_root")), "_root").groupBy("product_id").agg(F.concat(F.min("_root"), F.lit("-")).alias("_family"))
    placed = exclusive_prefix_sums(totals.join(roots, "product_id", "left"), ["_family", "product_id"], ["_total"], "_before")
    family = Window.partitionBy("_family")
    return placed.select("product_id", "_family", "_total", F.col("_before_total").alias("_before"),
                         F.min("_before_total").over(family).alias("_base"), (F.count(F.lit(1)).over(family) == 1).alias("_alone"))


def build_product_items(staged: DataFrame, products: DataFrame, match: str = "name") -> DataFrame:
    """One stock item per (staged row, matching product).

    The SKU is ``<source product id>-<n>``, n numbering the pairs of one source id by
    ascending price (NULLs first), then product key. A bestseller has many rows and many
    products, so the pairs are numbered without sorting them (see ``pair_in_blocks``), and the
    key of an item follows from n and the SKUs of other ids. Only ids that go on after another
    id and a hyphen have their items sorted.
    """
    of_row, of_product = _match_keys(match)
    rows = staged.select(of_row.alias("_match"), "product_id", "actual_price", "review_id").where("_match is not null")
    found = products.select(of_product.alias("_match"), F.col("product_id").alias("_pkey"))
    ranges = freeze(_sku_ranges(rows, found), "skus")
    # one number reaches the driver
    digits = len(str(ranges.agg(F.max("_total")).first()[0] or 0))
    known = ["_before", "_total", "_base", "_alone"]
    placed = rows.join(ranges, rows["product_id"].eqNullSafe(ranges["product_id"])).select(rows["*"], "_family", *known)
    pairs = paired_with_keys(placed, found, "_match", ["_family", "product_id", "actual_price"], "_pkey", ["review_id", *known], "_g")
    number = F.col("_g") - F.col("_before")
    items = pairs.select(
        "_family", *known, number.alias("_n"),
        F.col("_pkey").alias("product_id"),
        F.concat(F.col("product_id"), F.lit("-"), number.cast("string")).alias("sku"),
        F.lit(STOCK_PER_ITEM).cast("int").alias("qty_in_stock"),
        F.col("actual_price").alias("unit_price"),
    )
    keyed = items.where("_alone").withColumn("product_item_id", F.col("_before") + rank_as_text(F.col("_n"), F.col("_total"), digits)).select(*ITEM_COLUMNS)
    if ranges.where("NOT _alone").isEmpty():
        return keyed
    mixed = number_within_groups(items.where("NOT _alone").drop("_n"), ["_family"], ["sku"], "_n")
    return keyed.unionByName(mixed.withColumn("product_item_id", F.col("_base") + F.col("_n")).select(*ITEM_COLUMNS))


def build_review_blocks(staged: DataFrame, users: DataFrame, products: DataFrame, ctx: RunContext = DEFAULT_CONTEXT,
                        match: str = "name") -> DataFrame:
    """The rows of ``build_reviews``, with the reviews that differ only in their product packed together (see ``pair_in_blocks``)."""
    of_row, of_product = _match_keys(match)
    u = users.select(
        identity_key(F.replace(F.col("email"), F.lit(ctx.email_suffix), F.lit(""))).alias("_ukey"),
        F.col("user_id"),
    )
    rows = staged.select(
        of_row.alias("_match"),
        F.col("review_id").alias("external_review_id"),
        left_chars("review_title", REVIEW_TITLE_CHARS).alias("review_title"),
        left_chars("review_content", REVIEW_CONTENT_CHARS).alias("review_content"),
        "external_user_id",
        "is_verified_purchase",
        "created_at",
    )
    with_user = rows.join(u, identity_key(rows["external_user_id"]) == u["_ukey"]).drop("_ukey")
    found = products.select(of_product.alias("_match"), "product_id")
    return pair_in_blocks(with_user, found, "_match", ["external_review_id", "user_id"], "product_id", REVIEW_COLUMNS[4:])


def build_reviews(staged: DataFrame, users: DataFrame, products: DataFrame, ctx: RunContext = DEFAULT_CONTEXT,
                  match: str = "name") -> DataFrame:
    """One review per (staged row, matching account, matching product).

    The account is found through its email with the domain removed, ignoring case and
    accents; a NULL reviewer id matches nothing. Products that share a name multiply the
    reviews, so these are keyed without sorting them.
    """
    return unpack_pairs(build_review_blocks(staged, users, products, ctx, match), "product_id", "review_id").select(*REVIEW_COLUMNS)


def new_users(stored: DataFrame, staged: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One account per reviewer id not yet present, keyed after the largest stored key.

    A reviewer exists when some account (active or not) has the email id+domain,
    ignoring case and accents.
    """
    cand = reviewer_ids(staged)
    existing = stored.select(identity_key("email").alias("_ekey")).distinct()
    new = cand.join(existing, identity_key(F.concat(cand["ext"], F.lit(ctx.email_suffix))) == existing["_ekey"], "left_anti")
    return _account_rows(append_keys(new, stored, "user_id", ["ext"], "user_id"), ctx)


def upsert_users(stored: DataFrame, staged: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Stored accounts plus one new account per reviewer id not yet present."""
    return stored.select(*USER_COLUMNS).unionByName(new_users(stored, staged, ctx))


def new_categories(stored: DataFrame, staged: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One category per staged category string not yet present, keyed after the largest stored key."""
    cand = distinct_folded(staged, "category", "category_name")
    existing = stored.select(fold_key("category_name").alias("_ck")).distinct()
    new = cand.join(existing, fold_key(cand["category_name"]) == existing["_ck"], "left_anti")
    keyed = append_keys(new, stored, "category_id", ["category_name"], "category_id")
    return keyed.select(
        "category_id", F.lit(None).cast("bigint").alias("parent_category_id"), "category_name",
        run_time(ctx).alias("created_at"),
    )


def upsert_categories(stored: DataFrame, staged: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Stored categories plus one new category per staged category string not yet present."""
    return stored.select(*CATEGORY_COLUMNS).unionByName(new_categories(stored, staged, ctx))


def append_missing(store: TableStore, name: str, missing: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Append to a stored table the rows that ``missing`` finds lacking in it; returns the table afterwards.

    If another writer publishes first, what is missing is worked out again, so no row comes twice.
    """
    while True:
        version = store.version()
        path = store.write_attempt(name, missing(store.read(name, version)))
        if store.spark.read.parquet(path).isEmpty():
            return store.read(name, version)
        try:
            return store.read(name, store.publish_all({name: path}, after=version))
        except Conflict:
            continue


# --- jobs over a table folder ---------------------------------------------------------

def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_review")


def run_build_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts for the reviewers of the staging table."""
    return build_users(_staged(spark, tables_dir))


def run_build_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories of the staging table."""
    return build_categories(_staged(spark, tables_dir))


def run_build_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products of the staging table, with category keys."""
    staged = _staged(spark, tables_dir)
    return build_products(staged, build_categories(staged))


def _products(staged: DataFrame) -> DataFrame:
    # keyed tables are projections of frozen Parquet, so reading them twice recomputes little
    return build_products(staged, build_categories(staged))


def run_build_product_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock items, staged rows joined back to products by name."""
    staged = _staged(spark, tables_dir)
    return build_product_items(staged, _products(staged), match="name")


def run_build_product_items_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock items, staged rows joined to products by source product id."""
    staged = _staged(spark, tables_dir)
    return build_product_items(staged, _products(staged), match="source_id")


def run_build_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews resolved through account emails and product names."""
    staged = _staged(spark, tables_dir)
    return build_reviews(staged, build_users(staged), _products(staged), match="name")


def run_build_reviews_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews resolved through account emails and source product ids."""
    staged = _staged(spark, tables_dir)
    return build_reviews(staged, build_users(staged), _products(staged), match="source_id")


def run_upsert_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the staging snapshot's reviewers into the current accounts."""
    store = open_tables(spark, "upsert_users", {"site_user": table_path(tables_dir, "site_user")})
    return append_missing(store, "site_user", lambda stored: new_users(stored, _staged(spark, tables_dir)))


def run_upsert_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the staging snapshot's new category strings to the current categories."""
    store = open_tables(spark, "upsert_categories", {"product_category": table_path(tables_dir, "product_category")})
    return append_missing(store, "product_category", lambda stored: new_categories(stored, _staged(spark, tables_dir)))


# --- Reference SQL (DuckDB) for tests -------------------------------------------------

def _fold(x: str) -> str:
    return f"lower(rtrim({x}, ' '))"


_USERS_CTE = f"""ids AS (SELECT min(external_user_id) AS ext FROM staged_review
             WHERE external_user_id IS NOT NULL GROUP BY {_fold('external_user_id')}),
users AS (SELECT row_number() OVER (ORDER BY ext) AS user_id, ext || '@example.com' AS email,
            'hash_' || ext AS password_hash, CAST(NULL AS VARCHAR) AS phone,
            TIMESTAMP '2024-02-29 12:00:00' AS created_at, TRUE AS is_active,
            CAST(NULL AS TIMESTAMP) AS deleted_at FROM ids)"""

_CATEGORIES_CTE = f"""cnames AS (SELECT min(category) AS category_name FROM staged_review
             WHERE category IS NOT NULL GROUP BY {_fold('category')}),
cats AS (SELECT row_number() OVER (ORDER BY category_name) AS category_id,
           CAST(NULL AS BIGINT) AS parent_category_id, category_name,
           TIMESTAMP '2024-02-29 12:00:00' AS created_at FROM cnames)"""

_NF = " NULLS FIRST"
_PRODUCT_ORDER = ", ".join(c + _NF for c in PRODUCT_GROUP_COLUMNS)

_PRODUCTS_CTE = f"""{_CATEGORIES_CTE},
prow AS (SELECT s.*, c.category_id FROM staged_review s LEFT JOIN cats c
           ON {_fold('s.category')} = {_fold('c.category_name')}),
pgrp AS (SELECT *, row_number() OVER (PARTITION BY {_fold('product_id')}, {_fold('product_name')},
           {_fold('about_product')}, rating, rating_count, {_fold('img_link')}, {_fold('product_link')}, category_id
           ORDER BY {_PRODUCT_ORDER}) AS rn FROM prow),
preps AS (SELECT {', '.join(PRODUCT_GROUP_COLUMNS)}, category_id FROM pgrp WHERE rn = 1),
products AS (SELECT row_number() OVER (ORDER BY {_PRODUCT_ORDER}, category_id NULLS FIRST) AS product_id,
           category_id, product_name, left(about_product, {ABOUT_PRODUCT_CHARS}) AS about_product, rating,
           rating_count, left(img_link, {LINK_CHARS}) AS img_link, left(product_link, {LINK_CHARS}) AS product_link,
           product_id AS source_product_id FROM preps)"""

# Accounts built from the staging table's reviewer ids.
USERS_SQL = f"WITH {_USERS_CTE} SELECT * FROM users"

# Categories built from the staging table's category strings.
CATEGORIES_SQL = f"WITH {_CATEGORIES_CTE} SELECT * FROM cats"

# Products built from the staging table.
PRODUCTS_SQL = f"WITH {_PRODUCTS_CTE} SELECT * FROM products"


def _items_sql(on: str) -> str:
    return f"""WITH {_PRODUCTS_CTE},
pairs AS (SELECT s.product_id AS src, s.actual_price, p.product_id AS pkey
          FROM staged_review s JOIN products p ON {on}),
numbered AS (SELECT *, row_number() OVER (PARTITION BY src ORDER BY actual_price NULLS FIRST, pkey) AS n FROM pairs),
items AS (SELECT pkey AS product_id, src || '-' || CAST(n AS VARCHAR) AS sku, CAST(10 AS INTEGER) AS qty_in_stock,
          actual_price AS unit_price FROM numbered)
SELECT row_number() OVER (ORDER BY sku) AS product_item_id, * FROM items"""


# Stock items, staged rows joined to products by name.
ITEMS_BY_NAME_SQL = _items_sql(f"{_fold('s.product_name')} = {_fold('p.product_name')}")

# Stock items, staged rows joined to products by source product id.
ITEMS_BY_ID_SQL = _items_sql("s.product_id = p.source_product_id")


def _reviews_sql(on: str) -> str:
    order = ", ".join(c + _NF for c in REVIEW_COLUMNS[1:])
    return f"""WITH {_USERS_CTE}, {_PRODUCTS_CTE},
r AS (SELECT s.review_id AS external_review_id, u.user_id, p.product_id,
        left(s.review_title, {REVIEW_TITLE_CHARS}) AS review_title,
        left(s.review_content, {REVIEW_CONTENT_CHARS}) AS review_content,
        s.external_user_id, s.is_verified_purchase, s.created_at
      FROM staged_review s
      JOIN users u ON lower(strip_accents(replace(u.email, '@example.com', ''))) = lower(strip_accents(s.external_user_id))
      JOIN products p ON {on})
SELECT row_number() OVER (ORDER BY {order}) AS review_id, * FROM r"""


# Reviews resolved through emails and product names.
REVIEWS_BY_NAME_SQL = _reviews_sql(f"{_fold('s.product_name')} = {_fold('p.product_name')}")

# Reviews resolved through emails and source product ids.
REVIEWS_BY_ID_SQL = _reviews_sql("s.product_id = p.source_product_id")

# Stored accounts merged with the staging snapshot's new reviewers.
UPSERTED_USERS_SQL = f"""WITH ids AS (SELECT min(external_user_id) AS ext FROM staged_review
             WHERE external_user_id IS NOT NULL GROUP BY {_fold('external_user_id')}),
new AS (SELECT ext FROM ids WHERE NOT EXISTS (SELECT 1 FROM site_user u
         WHERE lower(strip_accents(u.email)) = lower(strip_accents(ids.ext || '@example.com')))),
top AS (SELECT coalesce(max(user_id), 0) AS m FROM site_user)
SELECT * FROM site_user
UNION ALL
SELECT top.m + row_number() OVER (ORDER BY ext), ext || '@example.com', 'hash_' || ext, CAST(NULL AS VARCHAR),
  TIMESTAMP '2024-02-29 12:00:00', TRUE, CAST(NULL AS TIMESTAMP) FROM new, top"""

# Stored categories plus the staging snapshot's new category strings.
UPSERTED_CATEGORIES_SQL = f"""WITH c AS (SELECT min(category) AS name FROM staged_review
             WHERE category IS NOT NULL GROUP BY {_fold('category')}),
new AS (SELECT name FROM c WHERE NOT EXISTS (SELECT 1 FROM product_category p
         WHERE {_fold('p.category_name')} = {_fold('c.name')})),
top AS (SELECT coalesce(max(category_id), 0) AS m FROM product_category)
SELECT * FROM product_category
UNION ALL
SELECT top.m + row_number() OVER (ORDER BY name), CAST(NULL AS BIGINT), name, TIMESTAMP '2024-02-29 12:00:00'
FROM new, top"""
