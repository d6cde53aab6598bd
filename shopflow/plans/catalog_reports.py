"""Reports over the stored catalog: prices, stock, and the category tree."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.graph import walk_parents
from shopflow.operators.keys import number_within_groups
from shopflow.operators.layout import clustered_write
from shopflow.sources.storage import new_folder
from shopflow.sources.tables import read_table

# Unit-price bands: label and lower bound (inclusive), in ascending order.
PRICE_BANDS = [
    ("<100", None),
    ("100-499.99", Decimal("100")),
    ("500-999.99", Decimal("500")),
    ("1000-4999.99", Decimal("1000")),
    ("5000+", Decimal("5000")),
]

OUTLIER_FACTOR = 5
PRICE_RANGE = (Decimal("100.00"), Decimal("500.00"))
QUARTILE_ACCURACY = 10000


def price_band(price: str = "unit_price"):
    p = F.col(price)
    band = F.when(p.isNull(), F.lit("unknown"))
    for label, low in reversed(PRICE_BANDS):
        band = band.when(p >= F.lit(low), F.lit(label)) if low is not None else band.otherwise(F.lit(label))
    return band


def price_band_distribution(items: DataFrame) -> DataFrame:
    """Items and units in stock per unit-price band."""
    return items.groupBy(price_band().alias("band")).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.coalesce(F.sum(F.coalesce(F.col("qty_in_stock"), F.lit(0)).cast("bigint")), F.lit(0)).alias("total_stock"),
    )


def _item_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items with the category of the product they carry (left join; NULL if unknown)."""
    p = products.select(F.col("product_id").alias("_pid"), F.col("category_id")).dropDuplicates(["_pid"])
    return items.join(p, items["product_id"] == p["_pid"], "left").drop("_pid")


def stock_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items, units and out-of-stock items per category (unknown categories in one group)."""
    return _item_categories(items, products).groupBy("category_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.coalesce(F.sum(F.coalesce(F.col("qty_in_stock"), F.lit(0)).cast("bigint")), F.lit(0)).alias("total_stock"),
        F.count(F.when(F.col("qty_in_stock") == 0, F.lit(1))).alias("n_out_of_stock"),
    )


def _priced_items(items: DataFrame, products: DataFrame) -> DataFrame:
    return _item_categories(items, products).where(F.col("category_id").isNotNull() & F.col("unit_price").isNotNull())


def price_outliers(items: DataFrame, products: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Items priced above ``factor`` times the lower median price of their category.

    The exact lower median (position ceil(n/2)) comes from the skew-safe per-group
    numbering, so one large category, or one common price, is spread over many tasks.
    """
    priced = _priced_items(items, products).select("product_item_id", "category_id", "unit_price")
    numbered = number_within_groups(priced, ["category_id"], ["unit_price", "product_item_id"], "_pos")
    sizes = priced.groupBy("category_id").agg(F.count(F.lit(1)).alias("_n"))
    medians = (
        numbered.join(sizes, "category_id")
        .where(F.col("_pos") == F.ceil(F.col("_n") / 2))
        .select("category_id", F.col("unit_price").alias("category_median"))
    )
    flagged = priced.join(medians, "category_id").where(F.col("unit_price") > F.col("category_median") * factor)
    return flagged.select("product_item_id", "category_id", "unit_price", F.col("category_median").cast("decimal(10,2)"))


def approx_price_quartiles(items: DataFrame, products: DataFrame, accuracy: int = QUARTILE_ACCURACY) -> DataFrame:
    """Per category: exact priced-item count and approximate price quartiles (mergeable sketches)."""
    q = F.percentile_approx("unit_price", [0.25, 0.5, 0.75], accuracy)
    agg = _priced_items(items, products).groupBy("category_id").agg(F.count(F.lit(1)).alias("n_items"), q.alias("_q"))
    return agg.select(
        "category_id", "n_items", *[F.col("_q")[i].cast("decimal(10,2)").alias(f"q{i + 1}") for i in range(3)]
    )


def _category_nodes(categories: DataFrame) -> DataFrame:
    return categories.groupBy(F.col("category_id").alias("id")).agg(F.min("parent_category_id").alias("parent"))


def category_paths(categories: DataFrame) -> DataFrame:
    """Every category's chain of parents to its root, or a broken flag."""
    walks = walk_parents(_category_nodes(categories))
    ok = F.col("end") == "root"
    return walks.select(
        F.col("id").alias("category_id"),
        F.when(ok, F.element_at("chain", -1)).alias("root_id"),
        F.when(ok, F.size("chain") - 1).cast("int").alias("depth"),
        F.when(ok, F.reverse("chain")).alias("path"),
        (~ok).alias("broken"),
    )


def category_subtree_counts(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Products directly in each category and in its whole subtree."""
    walks = walk_parents(_category_nodes(categories))
    direct = products.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(F.count(F.lit(1)).alias("_n"))
    # each category's products count for every node on its upward chain
    credited = walks.join(direct, walks["id"] == direct["category_id"]).select(F.explode("chain").alias("_anc"), "_n")
    subtree = credited.groupBy("_anc").agg(F.sum("_n").alias("n_subtree"))
    nodes = walks.select(F.col("id").alias("category_id"))
    return (
        nodes.join(direct, "category_id", "left")
        .join(subtree, nodes["category_id"] == subtree["_anc"], "left")
        .select("category_id", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_direct"),
                F.coalesce("n_subtree", F.lit(0)).cast("bigint").alias("n_subtree"))
    )


# --- jobs over a table folder ---------------------------------------------------------

def _items(spark, d):
    return read_table(spark, d, "product_item")


def _products(spark, d):
    return read_table(spark, d, "product")


def run_price_band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock per price band."""
    return price_band_distribution(_items(spark, tables_dir))


def run_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items priced far above their category's median."""
    return price_outliers(_items(spark, tables_dir), _products(spark, tables_dir))


def run_stock_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock per category."""
    return stock_by_category(_items(spark, tables_dir), _products(spark, tables_dir))


def run_approx_price_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price quartiles per category."""
    return approx_price_quartiles(_items(spark, tables_dir), _products(spark, tables_dir))


def run_category_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root paths of all categories."""
    return category_paths(read_table(spark, tables_dir, "product_category"))


def run_category_subtree_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product counts per category subtree."""
    return category_subtree_counts(read_table(spark, tables_dir, "product_category"), _products(spark, tables_dir))


def run_items_in_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items priced 100.00-500.00, served from a copy clustered by price."""
    by_price = clustered_write(_items(spark, tables_dir), new_folder(spark, "product_item_by_price"), ["unit_price", "product_item_id"])
    low, high = PRICE_RANGE
    return by_price.where(F.col("unit_price").between(F.lit(low), F.lit(high)))


# --- Reference SQL (DuckDB) for tests -------------------------------------------------

# Stock per price band.
PRICE_BANDS_SQL = """SELECT CASE WHEN unit_price IS NULL THEN 'unknown' WHEN unit_price >= 5000 THEN '5000+'
  WHEN unit_price >= 1000 THEN '1000-4999.99' WHEN unit_price >= 500 THEN '500-999.99'
  WHEN unit_price >= 100 THEN '100-499.99' ELSE '<100' END AS band,
  count(*) AS n_items, CAST(coalesce(sum(coalesce(qty_in_stock, 0)), 0) AS BIGINT) AS total_stock
FROM product_item GROUP BY 1"""

_ITEM_CATS = """(SELECT i.*, p.category_id FROM product_item i LEFT JOIN
  (SELECT product_id, any_value(category_id) AS category_id FROM product GROUP BY product_id) p ON p.product_id = i.product_id)"""

# Stock per category.
STOCK_BY_CATEGORY_SQL = f"""SELECT category_id, count(*) AS n_items, CAST(coalesce(sum(coalesce(qty_in_stock, 0)), 0) AS BIGINT) AS total_stock,
  count(*) FILTER (WHERE qty_in_stock = 0) AS n_out_of_stock FROM {_ITEM_CATS} GROUP BY 1"""

# Items above five times their category's lower median price.
PRICE_OUTLIERS_SQL = f"""WITH x AS (SELECT * FROM {_ITEM_CATS} WHERE category_id IS NOT NULL AND unit_price IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY unit_price) AS pos,
        count(*) OVER (PARTITION BY category_id) AS n FROM x),
m AS (SELECT category_id, unit_price AS category_median FROM r WHERE pos = ceil(n / 2))
SELECT x.product_item_id, x.category_id, x.unit_price, m.category_median FROM x JOIN m USING (category_id)
WHERE x.unit_price > 5 * m.category_median"""

# Items priced 100.00-500.00.
ITEMS_IN_PRICE_RANGE_SQL = "SELECT * FROM product_item WHERE unit_price BETWEEN 100.00 AND 500.00"

# Category paths to the root.
CATEGORY_PATHS_SQL = """WITH RECURSIVE nodes AS (SELECT category_id AS id, min(parent_category_id) AS parent
  FROM product_category GROUP BY category_id),
walk(id, cur, next, chain, done, broken) AS (
  SELECT id, id, parent, [id], parent IS NULL, FALSE FROM nodes
  UNION ALL
  SELECT w.id, n.id, n.parent, list_append(w.chain, n.id), n.id IS NULL OR list_contains(w.chain, n.id) OR n.parent IS NULL,
         n.id IS NULL OR list_contains(w.chain, n.id)
  FROM walk w LEFT JOIN nodes n ON n.id = w.next WHERE NOT w.done)
SELECT id AS category_id,
  CASE WHEN NOT broken THEN chain[len(chain)] END AS root_id,
  CASE WHEN NOT broken THEN CAST(len(chain) - 1 AS INTEGER) END AS depth,
  CASE WHEN NOT broken THEN list_reverse(chain) END AS path, broken
FROM walk WHERE done"""

# Products per category and per subtree, chains followed through existing rows only.
CATEGORY_SUBTREE_COUNTS_SQL = """WITH RECURSIVE nodes AS (SELECT category_id AS id, min(parent_category_id) AS parent
  FROM product_category GROUP BY category_id),
walk(id, next, chain, done) AS (
  SELECT id, parent, [id], parent IS NULL FROM nodes
  UNION ALL
  SELECT w.id, n.parent, CASE WHEN n.id IS NULL OR list_contains(w.chain, n.id) THEN w.chain ELSE list_append(w.chain, n.id) END,
         n.id IS NULL OR list_contains(w.chain, n.id) OR n.parent IS NULL
  FROM walk w LEFT JOIN nodes n ON n.id = w.next WHERE NOT w.done),
chains AS (SELECT id, chain FROM walk WHERE done),
direct AS (SELECT category_id, count(*) AS n FROM product WHERE category_id IN (SELECT id FROM nodes) GROUP BY 1),
credited AS (SELECT unnest(c.chain) AS anc, d.n FROM chains c JOIN direct d ON d.category_id = c.id),
subtree AS (SELECT anc, sum(n) AS n FROM credited GROUP BY anc)
SELECT nodes.id AS category_id, CAST(coalesce(direct.n, 0) AS BIGINT) AS n_direct,
  CAST(coalesce(subtree.n, 0) AS BIGINT) AS n_subtree
FROM nodes LEFT JOIN direct ON direct.category_id = nodes.id LEFT JOIN subtree ON subtree.anc = nodes.id"""
