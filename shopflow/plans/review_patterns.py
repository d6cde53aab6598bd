"""Patterns in the staging table: heavy reviewers, copied reviews, reviewer communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.graph import connected_components
from shopflow.operators.similarity import shingle_hashes, similar_pairs, word_shingles, words_of
from shopflow.sources.storage import freeze
from shopflow.sources.tables import read_table

# Heavy reviewers: every reviewer with at least REPORT_SHARE of all rows is reported,
# none below MIN_SHARE, and counts are within MAX_ERROR_SHARE of the truth.
REPORT_SHARE = 0.002
MIN_SHARE = 0.0015
MAX_ERROR_SHARE = 0.0005
#: counters of the sketch: its error is at most 3.5 rows in as many, well within the shares above
COUNTERS = 1 << 15

MIN_WORDS = 30
SHINGLE_WORDS = 5
SIMILARITY = 0.7
LSH_BANDS = 20
LSH_ROWS = 5


def approx_heavy_reviewers(staged: DataFrame) -> DataFrame:
    """Reviewers holding a large share of all staged rows, with sketch counts.

    Reporting estimates at or above the midpoint of the two shares meets both bounds, as the
    sketch errs by less than half the gap between them. One mergeable sketch per task is all
    that is shuffled.
    """
    most = int(1 / MIN_SHARE) + 1
    sketch = staged.agg(
        F.expr(f"approx_top_k(user_id, {most}, {COUNTERS})").alias("top"), F.count(F.lit(1)).alias("n"))
    counts = sketch.select("n", F.inline("top").alias("user_id", "est_rows"))
    return counts.where(F.col("est_rows") >= (REPORT_SHARE + MIN_SHARE) / 2 * F.col("n")).select("user_id", "est_rows")


def latest_versions(staged: DataFrame) -> DataFrame:
    """One row per review id: latest created_at, ties to the largest content."""
    best = staged.groupBy("review_id").agg(F.max(F.struct("created_at", "review_content")).alias("_v"))
    return best.select("review_id", F.col("_v.review_content").alias("review_content"))


def near_duplicate_reviews(staged: DataFrame) -> DataFrame:
    """Pairs of different reviews whose long texts have Jaccard similarity >= 0.7 (5-word shingles)."""
    words = latest_versions(staged).select("review_id", words_of("review_content").alias("_words"))
    long_texts = words.where(F.size("_words") >= MIN_WORDS)
    docs = long_texts.select("review_id", shingle_hashes(word_shingles("_words", SHINGLE_WORDS)).alias("shingles"))
    pairs = similar_pairs(docs, "review_id", "shingles", SIMILARITY, LSH_BANDS, LSH_ROWS)
    return pairs.select(F.col("a").alias("review_id_a"), F.col("b").alias("review_id_b"), "similarity")


def co_review_components(staged: DataFrame) -> DataFrame:
    """Products grouped into communities connected through shared reviewers.

    A reviewer of a single product cannot connect two products, so the graph is first
    contracted to products: each reviewer of several products links all of them to the
    smallest of them (a star, never all pairs). Components are then found on products
    only, and reviewers are counted per component afterwards.
    """
    pairs = staged.select("product_id", "user_id").where(
        F.col("product_id").isNotNull() & F.col("user_id").isNotNull()
    ).distinct()
    pairs = freeze(pairs, "reviewer_products")
    hubs = pairs.groupBy("user_id").agg(F.min("product_id").alias("_hub"), F.count(F.lit(1)).alias("_n"))
    star = pairs.join(hubs.where(F.col("_n") > 1), "user_id").select(
        F.col("product_id").alias("src"), F.col("_hub").alias("dst")
    )
    labels = connected_components(pairs.select(F.col("product_id").alias("node")), star)
    comp = labels.select(F.col("node").alias("product_id"), F.col("label").alias("component"))
    users = pairs.join(comp, "product_id").select("component", "user_id").distinct()
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("n_products")).join(
        users.groupBy("component").agg(F.count(F.lit(1)).alias("n_users")), "component"
    )
    return comp.join(sizes, "component").select("product_id", "component", "n_products", "n_users")


# --- jobs over a table folder ---------------------------------------------------------

def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_review")


def run_approx_heavy_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewers with a large share of staged rows."""
    return approx_heavy_reviewers(_staged(spark, tables_dir))


def run_near_duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearly identical long reviews."""
    return near_duplicate_reviews(_staged(spark, tables_dir))


def run_co_review_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product communities linked by shared reviewers."""
    return co_review_components(_staged(spark, tables_dir))


# --- Reference SQL (DuckDB) for tests -------------------------------------------------

# Product communities: reachability over the reviewer-product graph, smallest product id.
CO_REVIEW_COMPONENTS_SQL = """WITH RECURSIVE e0 AS (SELECT DISTINCT '0' || product_id AS a, '1' || user_id AS b FROM staged_review
  WHERE product_id IS NOT NULL AND user_id IS NOT NULL),
edges AS (SELECT a AS src, b AS dst FROM e0 UNION SELECT b, a FROM e0),
nodes AS (SELECT DISTINCT src AS node FROM edges),
reach(node, label) AS (SELECT node, node FROM nodes UNION SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.node),
comp AS (SELECT node, min(label) AS label FROM reach GROUP BY node),
sizes AS (SELECT label, count(*) FILTER (WHERE node LIKE '0%') AS n_products,
  count(*) FILTER (WHERE node LIKE '1%') AS n_users FROM comp GROUP BY label)
SELECT substr(c.node, 2) AS product_id, substr(c.label, 2) AS component, s.n_products, s.n_users
FROM comp c JOIN sizes s USING (label) WHERE c.node LIKE '0%'"""
