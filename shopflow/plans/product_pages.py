"""One document for each product's shop page: where it stands in the catalog, its prices, stock and newest reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.plans.catalog_reports import CATEGORY_PATHS_SQL, category_paths
from shopflow.plans.refresh import source_id
from shopflow.sources.storage import freeze, new_folder, write_parquet
from shopflow.sources.tables import read_table
from shopflow.streaming.jobs import REVIEW_WINNERS_SQL, review_winners

SHOWN_REVIEWS = 10
REVIEW_FIELDS = ["review_id", "user_name", "review_title", "review_content", "created_at"]


def _in_order(place: str, *columns: str):
    """``columns`` of all rows of a group, as structs in the order of ``place``."""
    rows = F.array_sort(F.collect_list(F.struct(place, F.struct(*columns).alias("row"))))
    return F.transform(rows, lambda r: r["row"])


def breadcrumbs(categories: DataFrame) -> DataFrame:
    """(category_id, breadcrumb): names from the root down to each category whose chain of parents is whole."""
    steps = category_paths(categories).where("not broken").select("category_id", F.posexplode("path").alias("at", "step"))
    names = categories.select(F.col("category_id").alias("step"), "category_name")
    return steps.join(names, "step").groupBy("category_id").agg(_in_order("at", "category_name")["category_name"].alias("breadcrumb"))


def newest_reviews(staged: DataFrame) -> DataFrame:
    """(source, n_reviews, newest_reviews) of each source product id, from the current version of every review.

    Reviews are cut to the newest few before they are shuffled by product, so a bestseller's page is built like any other.
    """
    current = freeze(review_winners(staged).select(F.col("product_id").alias("source"), *REVIEW_FIELDS), "current_reviews")
    order = Window.partitionBy("source").orderBy(F.desc_nulls_last("created_at"), "review_id")
    shown = current.select("source", *REVIEW_FIELDS, F.row_number().over(order).alias("at")).where(F.col("at") <= SHOWN_REVIEWS)
    return current.groupBy("source").agg(F.count(F.lit(1)).alias("n_reviews")).join(
        shown.groupBy("source").agg(_in_order("at", *REVIEW_FIELDS).alias("newest_reviews")), "source")


def build_product_pages(products: DataFrame, categories: DataFrame, items: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per product; products with the same source id show the same reviews."""
    stock = items.groupBy("product_id").agg(
        F.min("unit_price").alias("min_price"), F.max("unit_price").alias("max_price"), F.sum("qty_in_stock").alias("stock"))
    reviews = newest_reviews(staged)
    pages = products.select("product_id", "product_name", "category_id", source_id().alias("source")).join(
        breadcrumbs(categories), "category_id", "left").join(stock, "product_id", "left").join(reviews, "source", "left")
    none = F.array().cast(reviews.schema["newest_reviews"].dataType)
    return pages.select(
        "product_id", "product_name", "breadcrumb", "min_price", "max_price", F.coalesce("stock", F.lit(0)).cast("bigint").alias("stock"),
        F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"), F.coalesce("newest_reviews", none).alias("newest_reviews"))


def run_build_product_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the page documents of all stored products and return them as stored."""
    path = new_folder(spark, "product_pages")
    write_parquet(build_product_pages(*(read_table(spark, tables_dir, name) for name in (
        "product", "product_category", "product_item", "staged_review"))), path)
    return spark.read.parquet(path)


# --- Reference SQL (DuckDB) for tests -------------------------------------------------

# One page document per product.
PRODUCT_PAGES_SQL = f"""WITH paths AS ({CATEGORY_PATHS_SQL}), winners AS ({REVIEW_WINNERS_SQL}),
trails AS (SELECT p.category_id, list(c.category_name ORDER BY p.at) AS breadcrumb
  FROM (SELECT category_id, unnest(path) AS step, unnest(range(len(path))) AS at FROM paths WHERE NOT broken) p
  JOIN product_category c ON c.category_id = p.step GROUP BY 1),
stock AS (SELECT product_id, min(unit_price) AS min_price, max(unit_price) AS max_price, sum(qty_in_stock) AS stock FROM product_item GROUP BY 1),
reviews AS (SELECT product_id AS source, count(*) AS n_reviews,
  list({{{', '.join(f"'{c}': {c}" for c in REVIEW_FIELDS)}}} ORDER BY created_at DESC NULLS LAST, review_id)[:{SHOWN_REVIEWS}] AS newest_reviews
  FROM winners GROUP BY 1)
SELECT product_id, product_name, breadcrumb, min_price, max_price, coalesce(stock, 0) AS stock,
  coalesce(n_reviews, 0) AS n_reviews, coalesce(newest_reviews, []) AS newest_reviews
FROM product LEFT JOIN trails USING (category_id) LEFT JOIN stock USING (product_id)
LEFT JOIN reviews ON contains(product_link, '/dp/') AND source = regexp_extract(string_split(product_link, '/dp/')[-1], '^[^/?#]*') AND source <> ''"""
