"""Audits of the feed, the staging table and the stored shop tables.

Each audit returns the offending rows so a data team can see exactly what to fix; the
load uses the same checks to refuse bad data before writing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.text import fold_key, is_blank
from shopflow.operators.lists import PACKED_COLUMNS, explode_positions, token_counts
from shopflow.operators.quality import (
    dangling_references,
    duplicate_or_null_keys,
    length_rule,
    range_rule,
    rule_violations,
)
from shopflow.sources import lookups
from shopflow.sources.tables import read_table

# Feed columns the staging table requires, in report order.
FEED_REQUIRED_COLUMNS = [
    "product_id", "product_name", "category", "about_product", "user_id", "user_name", "review_id",
    "review_title", "review_content", "img_link", "product_link",
]

# The feed's content columns (everything but the delivery's row number).
FEED_CONTENT_COLUMNS = [
    "product_id", "product_name", "category", "actual_price", "rating", "rating_count", "about_product",
    "user_id", "user_name", "review_id", "review_title", "review_content", "img_link", "product_link",
]

# Declared character limits of the staging table's text columns.
STAGED_LENGTH_LIMITS = [
    ("product_id", 50), ("product_name", 450), ("category", 200), ("user_id", 50), ("user_name", 100),
    ("review_id", 100), ("review_title", 200), ("img_link", 700), ("external_user_id", 100),
]

# First (key) column of each stored shop table.
PRIMARY_KEYS = [
    ("product_category", "category_id"), ("product", "product_id"), ("product_item", "product_item_id"),
    ("site_user", "user_id"), ("shopping_cart", "cart_id"), ("user_payment_method", "user_payment_id"),
    ("shop_order", "order_id"),
]

# Foreign keys between stored tables: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("product", "category_id", "product_category", "category_id"),
    ("product_category", "parent_category_id", "product_category", "category_id"),
    ("product_item", "product_id", "product", "product_id"),
    ("shopping_cart", "user_id", "site_user", "user_id"),
    ("user_payment_method", "user_id", "site_user", "user_id"),
    ("shop_order", "user_id", "site_user", "user_id"),
    ("shop_order", "payment_method_id", "user_payment_method", "user_payment_id"),
]

# Foreign keys into the seeded lookup lists: (child table, child column, lookup).
LOOKUP_KEYS = [
    ("user_payment_method", "payment_type_id", "payment_type"),
    ("shop_order", "shipping_method_id", "shipping_method"),
    ("shop_order", "status_id", "order_status"),
]


def split_packed_column(raw: DataFrame, col: str = "user_id") -> DataFrame:
    """One row per kept token of a packed list: src_row, 1-based position, token."""
    return explode_positions(raw, col, ["src_row"])


def uneven_feed_rows(raw: DataFrame) -> DataFrame:
    """Feed rows whose five packed lists hold different numbers of tokens."""
    counted = token_counts(raw.select("src_row", "product_id", *PACKED_COLUMNS))
    names = ["n_" + c for c in PACKED_COLUMNS]
    uneven = F.least(*[F.col(n) for n in names]) != F.greatest(*[F.col(n) for n in names])
    return counted.where(uneven).select("src_row", "product_id", *names)


def find_missing_required(raw: DataFrame) -> DataFrame:
    """(src_row, column_name, is_null) for required feed values that are NULL or blank."""
    checks = F.array(*[
        F.when(is_blank(c), F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("is_null")))
        for c in FEED_REQUIRED_COLUMNS
    ])
    return raw.select("src_row", F.inline(F.filter(checks, lambda x: x.isNotNull())))


def audit_staged_types(staged: DataFrame) -> DataFrame:
    """Staged values that break the staging table's length and range rules."""
    rules = [length_rule(c, n) for c, n in STAGED_LENGTH_LIMITS] + [
        range_rule("rating", (F.col("rating") < 0) | (F.col("rating") > 5)),
        range_rule("rating_count", F.col("rating_count") < 0),
        range_rule("actual_price", F.col("actual_price") < 0),
    ]
    return rule_violations(staged, ["review_id", "product_id"], rules)


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate or NULL key values in the first column of each stored shop table."""
    out = None
    for name, key in PRIMARY_KEYS:
        part = duplicate_or_null_keys(tables[name], key, name)
        out = part if out is None else out.unionByName(part)
    return out


def check_foreign_keys(tables: dict[str, DataFrame], lookup_tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose reference points to no parent, for every shop foreign key."""
    first_col = {name: key for name, key in PRIMARY_KEYS}
    parts = []
    for child, ref, parent, pkey in FOREIGN_KEYS:
        parts.append(dangling_references(tables[child], first_col[child], ref, tables[parent], pkey, f"{child}.{ref}"))
    for child, ref, lookup in LOOKUP_KEYS:
        lk = lookup_tables[lookup]
        parts.append(dangling_references(tables[child], first_col[child], ref, lk, lk.columns[0], f"{child}.{ref}"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _folded_groups(df: DataFrame, text: str, id_col: str, out_text: str, n_name: str, ids_name: str,
                   distinct_ids: bool) -> DataFrame:
    """Groups of rows whose ``text`` is equal ignoring case and trailing spaces.

    Groups are first counted with a partial aggregate; ids are gathered only for the
    groups that repeat.
    """
    keyed = df.withColumn("_fold", fold_key(text)).where(F.col(text).isNotNull())
    count = F.countDistinct(id_col) if distinct_ids else F.count(F.lit(1))
    groups = keyed.groupBy("_fold").agg(F.min(text).alias(out_text), count.alias(n_name)).where(F.col(n_name) >= 2)
    gather = F.collect_set(id_col) if distinct_ids else F.collect_list(id_col)
    ids = keyed.join(groups.select("_fold"), "_fold", "left_semi").groupBy("_fold").agg(
        F.array_sort(gather).alias(ids_name)
    )
    return groups.join(ids, "_fold").select(out_text, n_name, ids_name)


def find_duplicate_skus(items: DataFrame) -> DataFrame:
    """SKUs that repeat ignoring case and trailing spaces, with the items holding them."""
    return _folded_groups(items, "sku", "product_item_id", "sku", "n_items", "product_item_ids", False)


def find_duplicate_order_numbers(orders: DataFrame) -> DataFrame:
    """Order numbers used by two or more distinct orders (re-sent copies are one order)."""
    return _folded_groups(orders, "order_number", "order_id", "order_number", "n_orders", "order_ids", True)


def shared_name_products(products: DataFrame) -> DataFrame:
    """Product names carried by several stored products (the cause of name fan-out)."""
    return _folded_groups(products, "product_name", "product_id", "product_name", "n_products", "product_ids", False)


def repeated_feed_listings(raw: DataFrame) -> DataFrame:
    """Listings delivered more than once: identical in all 14 content columns, new src_row.

    Rows are grouped on a digest of their content, so the shuffle carries a 32-byte key
    and a row number instead of the text; each group reports its smallest src_row as the
    original, the number of copies and every src_row in ascending order.
    """
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in FEED_CONTENT_COLUMNS])), 256)
    keyed = raw.select(digest.alias("_digest"), "product_id", "src_row")
    groups = keyed.groupBy("_digest").agg(
        F.min("product_id").alias("product_id"), F.count(F.lit(1)).alias("n_copies"),
        F.min("src_row").alias("first_src_row"), F.array_sort(F.collect_list("src_row")).alias("src_rows"),
    )
    return groups.where(F.col("n_copies") >= 2).select("product_id", "first_src_row", "n_copies", "src_rows")


def default_payment_conflicts(methods: DataFrame) -> DataFrame:
    """Accounts whose number of default payment methods is not exactly one."""
    per_user = methods.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_methods"),
        F.count(F.when(F.col("is_default"), F.lit(1))).alias("n_default"),
    )
    return per_user.where(F.col("n_default") != 1)


# --- jobs over a table folder ---------------------------------------------------------

def _shop_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name, _ in PRIMARY_KEYS}


def lookup_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "payment_type": lookups.payment_type(spark),
        "shipping_method": lookups.shipping_method(spark),
        "order_status": lookups.order_status(spark),
    }


def run_split_packed_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's packed user id lists, one row per kept token."""
    return split_packed_column(read_table(spark, tables_dir, "raw_feed"))


def run_uneven_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows whose alignment is unreliable."""
    return uneven_feed_rows(read_table(spark, tables_dir, "raw_feed"))


def run_find_missing_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with NULL or blank required values."""
    return find_missing_required(read_table(spark, tables_dir, "raw_feed"))


def run_audit_staged_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged values breaking declared lengths and ranges."""
    return audit_staged_types(read_table(spark, tables_dir, "staged_review"))


def run_check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate or NULL primary keys of the stored shop tables."""
    return check_primary_keys(_shop_tables(spark, tables_dir))


def run_check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dangling references of the stored shop tables."""
    return check_foreign_keys(_shop_tables(spark, tables_dir), lookup_tables(spark))


def run_find_duplicate_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated stock-keeping codes."""
    return find_duplicate_skus(read_table(spark, tables_dir, "product_item"))


def run_find_duplicate_order_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order numbers shared by different orders."""
    return find_duplicate_order_numbers(read_table(spark, tables_dir, "shop_order"))


def run_shared_name_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names carried by several products."""
    return shared_name_products(read_table(spark, tables_dir, "product"))


def run_repeated_feed_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed listings delivered more than once with the same content."""
    return repeated_feed_listings(read_table(spark, tables_dir, "raw_feed"))


def run_default_payment_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts without exactly one default payment method."""
    return default_payment_conflicts(read_table(spark, tables_dir, "user_payment_method"))


# --- Reference SQL (DuckDB) for tests -------------------------------------------------

def _duck_tokens(col: str) -> str:
    return f"coalesce(list_filter(list_transform(string_split({col}, ','), lambda x: trim(x, ' ')), lambda x: x <> ''), [])"


# Packed user id lists, one row per kept token.
SPLIT_USER_IDS_SQL = f"""SELECT src_row, CAST(p AS INTEGER) AS position, toks[p] AS token
FROM (SELECT src_row, toks, unnest(range(1, len(toks) + 1)) AS p
      FROM (SELECT src_row, {_duck_tokens('user_id')} AS toks FROM raw_feed))"""

# Feed rows with uneven packed lists.
UNEVEN_FEED_ROWS_SQL = f"""SELECT * FROM (SELECT src_row, product_id,
  {', '.join(f"CAST(len({_duck_tokens(c)}) AS INTEGER) AS n_{c}" for c in PACKED_COLUMNS)} FROM raw_feed)
WHERE least({', '.join('n_' + c for c in PACKED_COLUMNS)}) <> greatest({', '.join('n_' + c for c in PACKED_COLUMNS)})"""

# Required feed values that are NULL or blank.
MISSING_REQUIRED_SQL = " UNION ALL ".join(
    f"SELECT src_row, '{c}' AS column_name, {c} IS NULL AS is_null FROM raw_feed WHERE {c} IS NULL OR trim({c}, ' ') = ''"
    for c in FEED_REQUIRED_COLUMNS
)

# Staged values breaking length and range rules.
STAGED_TYPE_VIOLATIONS_SQL = " UNION ALL ".join(
    [f"SELECT review_id, product_id, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS length, "
     f"{n} AS limit_value FROM staged_review WHERE length({c}) > {n}" for c, n in STAGED_LENGTH_LIMITS]
    + [f"SELECT review_id, product_id, '{c}', CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM staged_review WHERE {cond}"
       for c, cond in [("rating", "rating < 0 OR rating > 5"), ("rating_count", "rating_count < 0"),
                       ("actual_price", "actual_price < 0")]]
)

# Duplicate or NULL primary keys.
PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, count(*) AS n_rows FROM {t} GROUP BY {k} "
    f"HAVING count(*) > 1 OR {k} IS NULL" for t, k in PRIMARY_KEYS
)

_FIRST = dict(PRIMARY_KEYS)
_LOOKUP_RANGES = {"payment_type": 4, "shipping_method": 3, "order_status": 5}

# Dangling foreign keys.
FOREIGN_KEY_VIOLATIONS_SQL = " UNION ".join(
    [f"SELECT DISTINCT '{c}.{r}' AS constraint, CAST(x.{_FIRST[c]} AS BIGINT) AS child_key, CAST(x.{r} AS BIGINT) AS missing_value "
     f"FROM {c} x WHERE x.{r} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{k} = x.{r})"
     for c, r, p, k in FOREIGN_KEYS]
    + [f"SELECT DISTINCT '{c}.{r}', CAST(x.{_FIRST[c]} AS BIGINT), CAST(x.{r} AS BIGINT) FROM {c} x "
       f"WHERE x.{r} IS NOT NULL AND x.{r} NOT BETWEEN 1 AND {_LOOKUP_RANGES[lk]}" for c, r, lk in LOOKUP_KEYS]
)


def _folded_groups_sql(table: str, text: str, id_col: str, n_name: str, ids_name: str, distinct_ids: bool) -> str:
    cnt = f"count(DISTINCT {id_col})" if distinct_ids else "count(*)"
    agg = f"list_sort(list_distinct(list({id_col})))" if distinct_ids else f"list_sort(list({id_col}))"
    return f"""SELECT min({text}) AS {text}, {cnt} AS {n_name}, {agg} AS {ids_name}
FROM {table} WHERE {text} IS NOT NULL GROUP BY lower(rtrim({text}, ' ')) HAVING {cnt} >= 2"""


# Repeated SKUs.
DUPLICATE_SKUS_SQL = _folded_groups_sql("product_item", "sku", "product_item_id", "n_items", "product_item_ids", False)

# Order numbers used by several orders.
DUPLICATE_ORDER_NUMBERS_SQL = _folded_groups_sql("shop_order", "order_number", "order_id", "n_orders", "order_ids", True)

# Names shared by several products.
SHARED_NAME_PRODUCTS_SQL = _folded_groups_sql("product", "product_name", "product_id", "n_products", "product_ids", False)

# Accounts without exactly one default payment method.
DEFAULT_PAYMENT_CONFLICTS_SQL = """SELECT user_id, count(*) AS n_methods, count(*) FILTER (WHERE is_default) AS n_default
FROM user_payment_method GROUP BY user_id HAVING count(*) FILTER (WHERE is_default) <> 1"""

# Listings delivered more than once with identical content.
REPEATED_FEED_LISTINGS_SQL = f"""SELECT min(product_id) AS product_id, min(src_row) AS first_src_row, count(*) AS n_copies,
  list_sort(list(src_row)) AS src_rows
FROM raw_feed GROUP BY {', '.join(FEED_CONTENT_COLUMNS)} HAVING count(*) >= 2"""
