"""The history of each product's price, rating and rating count, as versions with their time of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.sources.tables import read_table

TRACKED = ["actual_price", "rating", "rating_count"]


def product_history(staged: DataFrame) -> DataFrame:
    """One row for each run of equal values, valid from its first time to the start of the next.

    Rows of one time count as one state, with the largest value of each column; a missing value
    is taken from the state before. States are few next to the reviews that repeat them, and are
    built before the shuffle, so a product with very many reviews is no heavier than others.
    """
    states = staged.where("created_at is not null").groupBy("product_id", "created_at").agg(*(F.max(c).alias(c) for c in TRACKED))
    in_time = Window.partitionBy("product_id").orderBy("created_at")
    filled = states.withColumns({c: F.last(c, ignorenulls=True).over(in_time) for c in TRACKED})
    values = F.struct(*TRACKED)
    starts = filled.withColumn("before", F.lag(values).over(in_time)).where(~F.col("before").eqNullSafe(values))
    return starts.select("product_id", F.col("created_at").alias("valid_from"),
                         F.lead("created_at").over(in_time).alias("valid_to"), *TRACKED)


def run_product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of every staged product."""
    return product_history(read_table(spark, tables_dir, "staged_review"))


# --- Reference SQL (DuckDB) for tests -------------------------------------------------

# Versions of every product, numbered by the changes before them.
PRODUCT_HISTORY_SQL = f"""WITH states AS (SELECT product_id, created_at, {', '.join(f'max({c}) AS {c}' for c in TRACKED)}
  FROM staged_review WHERE created_at IS NOT NULL GROUP BY ALL),
filled AS (SELECT product_id, created_at, {', '.join(f'last_value({c} IGNORE NULLS) OVER w AS {c}' for c in TRACKED)}
  FROM states WINDOW w AS (PARTITION BY product_id ORDER BY created_at)),
marked AS (SELECT *, row_number() OVER w = 1 OR {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in TRACKED)} AS starts
  FROM filled WINDOW w AS (PARTITION BY product_id ORDER BY created_at))
SELECT product_id, created_at AS valid_from, lead(created_at) OVER (PARTITION BY product_id ORDER BY created_at) AS valid_to,
  {', '.join(TRACKED)} FROM marked WHERE starts"""
