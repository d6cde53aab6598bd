"""Rebuilding the category hierarchy from the category names, which hold whole paths such as 'Home|Lamps'."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.text import trim_spaces
from shopflow.operators.keys import append_keys
from shopflow.sources.storage import TableStore, freeze, new_folder
from shopflow.sources.tables import read_table


def _leading(depth: Column) -> Column:
    return F.array_join(F.slice("parts", F.lit(1), depth), "|")


def repair_categories(categories: DataFrame) -> DataFrame:
    """One category for each path and each leading part of a path, under its right parent.

    Paths that differ only in case or in spaces around their parts are one category, which keeps the
    smallest id and spelling; ``merged_category_ids`` lists the other ids. Missing ancestors get new ids. Stored parents are ignored.
    """
    parts = F.transform(F.split("category_name", r"\|", -1), trim_spaces)
    places = categories.select("category_id", parts.alias("parts")).withColumn("depth", F.explode(F.sequence(F.lit(1), F.size("parts"))))
    own_id = F.when(F.col("depth") == F.size("parts"), F.col("category_id"))
    nodes = freeze(places.groupBy(F.lower(_leading(F.col("depth"))).alias("path")).agg(
        F.min(F.when(F.col("depth") > 1, F.lower(_leading(F.col("depth") - 1)))).alias("parent_path"),
        F.min(_leading(F.col("depth"))).alias("category_name"), F.min(own_id).alias("category_id"),
        F.array_sort(F.collect_set(own_id)).alias("ids")), "category_nodes")

    added = append_keys(nodes.where("category_id is null").drop("category_id"), categories, "category_id", ["category_name"], "category_id")
    nodes = nodes.where("category_id is not null").unionByName(added)
    parents = nodes.select(F.col("path").alias("parent_path"), F.col("category_id").alias("parent_category_id"))
    return nodes.join(parents, "parent_path", "left").select(
        "category_id", "parent_category_id", "category_name", F.array_remove("ids", F.col("category_id")).alias("merged_category_ids"))


def move_products(products: DataFrame, repaired: DataFrame) -> DataFrame:
    """``products`` with the ids of merged categories replaced by the kept ones."""
    moved = repaired.select(F.col("category_id").alias("kept_id"), F.explode("merged_category_ids").alias("merged_id"))
    category = F.coalesce("kept_id", "category_id").alias("category_id")
    return products.join(moved, products["category_id"] == moved["merged_id"], "left").select(
        *(category if c == "category_id" else products[c] for c in products.columns))


def repair_tree(store: TableStore, categories: DataFrame, products: DataFrame) -> DataFrame:
    """Publish repaired categories and their products together; returns the categories with their number of products."""
    spark = store.spark
    repaired = freeze(repair_categories(categories), "repaired_categories")
    store.publish_all({
        "product_category": store.write_attempt("product_category", repaired.drop("merged_category_ids")),
        "product": store.write_attempt("product", move_products(products, repaired))})
    counts = spark.read.parquet(*store.locations("product")).groupBy("category_id").agg(F.count(F.lit(1)).alias("n_products"))
    return repaired.join(counts, "category_id", "left").fillna(0, ["n_products"])


def run_repair_category_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category hierarchy rebuilt from the stored names."""
    store = TableStore(spark, new_folder(spark, "repaired_categories"))
    return repair_tree(store, read_table(spark, tables_dir, "product_category"), read_table(spark, tables_dir, "product"))


# --- Reference SQL (DuckDB) for tests -------------------------------------------------

# Categories rebuilt from all leading parts of all paths.
REPAIRED_CATEGORIES_SQL = """WITH paths AS (SELECT category_id, list_transform(string_split(category_name, '|'), lambda x: trim(x, ' ')) AS parts
  FROM product_category),
places AS (SELECT category_id, parts, unnest(range(1, len(parts) + 1)) AS depth FROM paths),
named AS (SELECT CASE WHEN depth = len(parts) THEN category_id END AS own_id, array_to_string(parts[1:depth], '|') AS name,
  CASE WHEN depth > 1 THEN lower(array_to_string(parts[1:depth - 1], '|')) END AS parent_path FROM places),
nodes AS (SELECT lower(name) AS path, min(parent_path) AS parent_path, min(name) AS category_name, min(own_id) AS own_id,
  coalesce(list_sort(list(DISTINCT own_id) FILTER (own_id IS NOT NULL)), []) AS ids FROM named GROUP BY 1),
keyed AS (SELECT *, coalesce(own_id, (SELECT max(category_id) FROM product_category)
  + row_number() OVER (PARTITION BY own_id IS NULL ORDER BY category_name)) AS category_id FROM nodes)
SELECT k.category_id, p.category_id AS parent_category_id, k.category_name, k.ids[2:] AS merged_category_ids,
  (SELECT count(*) FROM product WHERE list_contains(k.ids, product.category_id)) AS n_products
FROM keyed k LEFT JOIN keyed p ON p.path = k.parent_path"""
