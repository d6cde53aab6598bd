"""Reports over the staging table: products, reviewers, departments, days and versions.

All are grouped aggregations. Distinct counts are exact unless the name says
approximate; repeated rows and re-crawled versions of a review never inflate counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.text import trim_spaces
from shopflow.operators.lists import STAGED_KEY_COLUMNS
from shopflow.sources.tables import read_table

STAGED_ALL_COLUMNS = STAGED_KEY_COLUMNS + ["is_verified_purchase", "created_at", "external_user_id"]

TOP_PRODUCTS = 3
SKETCH_LG_K = 14


def department(category: str = "category"):
    """Top-level department: text before the first '|', trimmed of spaces, lower-cased."""
    return F.lower(trim_spaces(F.substring_index(F.col(category), "|", 1)))


def conflicting_review_versions(staged: DataFrame) -> DataFrame:
    """Review ids that arrive in more than one differing version."""
    versions = staged.select(*STAGED_ALL_COLUMNS).distinct()
    per_review = versions.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.countDistinct("review_content").alias("n_contents"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    return per_review.where(F.col("n_versions") >= 2)


def product_review_summary(staged: DataFrame) -> DataFrame:
    """Per product: reviews, reviewers, verified reviews, first/last review, best rating."""
    return staged.groupBy("product_id").agg(
        F.countDistinct("review_id").alias("n_reviews"),
        F.countDistinct("user_id").alias("n_reviewers"),
        F.countDistinct(F.when(F.col("is_verified_purchase"), F.col("review_id"))).alias("n_verified"),
        F.min("created_at").alias("first_review_at"),
        F.max("created_at").alias("last_review_at"),
        F.max("rating").alias("max_rating"),
    )


def category_review_rollup(staged: DataFrame) -> DataFrame:
    """Per department: products, reviews, and the mean of each product's best rating."""
    rows = staged.select(department().alias("department"), "product_id", "review_id", "rating")
    counts = rows.groupBy("department").agg(
        F.countDistinct("product_id").alias("n_products"),
        F.countDistinct("review_id").alias("n_reviews"),
    )
    best = rows.groupBy("department", "product_id").agg(F.max("rating").alias("_best"))
    ratings = best.groupBy("department").agg(F.avg(F.col("_best").cast("double")).alias("avg_rating"))
    return counts.join(ratings, "department", "left").select("department", "n_products", "n_reviews", "avg_rating")


def top_products_per_category(staged: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Products ranked by distinct reviews within their category; ranks up to k, ties kept.

    The rank filter uses a literal bound, which Spark evaluates as a group limit before
    the shuffle, so a large category sends at most k tied groups per task.
    """
    per_product = staged.groupBy(F.lower(trim_spaces("category")).alias("category"), "product_id").agg(
        F.countDistinct("review_id").alias("n_reviews")
    )
    w = Window.partitionBy("category").orderBy(F.col("n_reviews").desc())
    ranked = per_product.withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= k).select("category", "product_id", "n_reviews", F.col("rank").cast("int"))


def reviewer_activity(staged: DataFrame) -> DataFrame:
    """Per reviewer: reviews, products, names used, first and last review time."""
    return staged.groupBy("user_id").agg(
        F.countDistinct("review_id").alias("n_reviews"),
        F.countDistinct("product_id").alias("n_products"),
        F.countDistinct("user_name").alias("n_names"),
        F.min("created_at").alias("first_review_at"),
        F.max("created_at").alias("last_review_at"),
    )


def daily_review_counts(staged: DataFrame) -> DataFrame:
    """Per calendar day of review time: distinct reviews, reviewers, and raw rows."""
    return (
        staged.where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(
            F.countDistinct("review_id").alias("n_reviews"),
            F.countDistinct("user_id").alias("n_reviewers"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def product_rating_changes(staged: DataFrame) -> DataFrame:
    """Products whose (rating, rating count) differs between snapshots, with the ranges."""
    snaps = staged.select("product_id", "rating", "rating_count").distinct()
    per_product = snaps.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("rating_count").alias("min_count"),
        F.max("rating_count").alias("max_count"),
    )
    return per_product.where(F.col("n_snapshots") >= 2)


def approx_reviewers_per_product(staged: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per product, a HyperLogLog estimate of distinct reviewers.

    The sketches are built per task and merged in the shuffle, so a bestseller costs
    one fixed-size sketch per task. Small sets are kept as exact hash lists inside the
    sketch, so products with few reviewers get (almost surely) exact counts; at
    2**14 registers the relative standard error for large sets is under 1%.
    """
    sketch = F.hll_sketch_agg("user_id", lg_k)
    return staged.groupBy("product_id").agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("est_reviewers"))


# --- jobs over a table folder ---------------------------------------------------------

def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_review")


def run_conflicting_review_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged review ids with several differing versions."""
    return conflicting_review_versions(_staged(spark, tables_dir))


def run_product_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review summary per staged product."""
    return product_review_summary(_staged(spark, tables_dir))


def run_category_review_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged reviews rolled up to departments."""
    return category_review_rollup(_staged(spark, tables_dir))


def run_top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three reviewed products per category."""
    return top_products_per_category(_staged(spark, tables_dir))


def run_reviewer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity profile per reviewer."""
    return reviewer_activity(_staged(spark, tables_dir))


def run_daily_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review counts per day."""
    return daily_review_counts(_staged(spark, tables_dir))


def run_product_rating_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose rating changed between snapshots."""
    return product_rating_changes(_staged(spark, tables_dir))


def run_approx_reviewers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewers per product."""
    return approx_reviewers_per_product(_staged(spark, tables_dir))


# --- Reference SQL (DuckDB) for tests -------------------------------------------------

_ALL = ", ".join(STAGED_ALL_COLUMNS)

# Review ids with several distinct versions.
CONFLICTING_VERSIONS_SQL = f"""SELECT review_id, count(*) AS n_versions, count(DISTINCT review_content) AS n_contents,
  min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM (SELECT DISTINCT {_ALL} FROM staged_review) GROUP BY review_id HAVING count(*) >= 2"""

# Review summary per product.
PRODUCT_REVIEW_SUMMARY_SQL = """SELECT product_id, count(DISTINCT review_id) AS n_reviews, count(DISTINCT user_id) AS n_reviewers,
  count(DISTINCT CASE WHEN is_verified_purchase THEN review_id END) AS n_verified,
  min(created_at) AS first_review_at, max(created_at) AS last_review_at, max(rating) AS max_rating
FROM staged_review GROUP BY product_id"""

_DEPT = "lower(trim(split_part(category, '|', 1), ' '))"

# Department rollup of staged reviews.
CATEGORY_ROLLUP_SQL = f"""WITH r AS (SELECT {_DEPT} AS department, product_id, review_id, rating FROM staged_review),
c AS (SELECT department, count(DISTINCT product_id) AS n_products, count(DISTINCT review_id) AS n_reviews FROM r GROUP BY department),
b AS (SELECT department, product_id, max(rating) AS best FROM r GROUP BY department, product_id),
a AS (SELECT department, avg(CAST(best AS DOUBLE)) AS avg_rating FROM b GROUP BY department)
SELECT c.department, n_products, n_reviews, avg_rating FROM c LEFT JOIN a USING (department)"""

# Top three reviewed products per category, ties included.
TOP_PRODUCTS_SQL = """WITH p AS (SELECT lower(trim(category, ' ')) AS category, product_id, count(DISTINCT review_id) AS n_reviews
  FROM staged_review GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY n_reviews DESC) AS INTEGER) AS rank FROM p)
SELECT * FROM r WHERE rank <= 3"""

# Activity per reviewer.
REVIEWER_ACTIVITY_SQL = """SELECT user_id, count(DISTINCT review_id) AS n_reviews, count(DISTINCT product_id) AS n_products,
  count(DISTINCT user_name) AS n_names, min(created_at) AS first_review_at, max(created_at) AS last_review_at
FROM staged_review GROUP BY user_id"""

# Review counts per day.
DAILY_REVIEW_COUNTS_SQL = """SELECT CAST(created_at AS DATE) AS day, count(DISTINCT review_id) AS n_reviews,
  count(DISTINCT user_id) AS n_reviewers, count(*) AS n_rows
FROM staged_review WHERE created_at IS NOT NULL GROUP BY 1"""

# Products whose rating snapshot changed.
RATING_CHANGES_SQL = """SELECT product_id, count(*) AS n_snapshots, min(rating) AS min_rating, max(rating) AS max_rating,
  min(rating_count) AS min_count, max(rating_count) AS max_count
FROM (SELECT DISTINCT product_id, rating, rating_count FROM staged_review) GROUP BY product_id HAVING count(*) >= 2"""
