"""Customer segments: how recently, how often and for how much each account orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.keys import exclusive_prefix_sums
from shopflow.sources.storage import freeze
from shopflow.sources.tables import read_table

CANCELLED = 5
SCORES = {"recency_score": "last_order_at", "frequency_score": "n_orders", "spend_score": "total_spent"}
FIFTHS = 5


def fifths(accounts: DataFrame, value: str) -> Column:
    """Score from 1 (lowest fifth of ``accounts`` by ``value``) to 5; equal values score the same.

    Distinct values are counted and summed in order. Only the value at which each further fifth
    starts reaches the driver, so rows are scored where they are.
    """
    counts = accounts.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    below = exclusive_prefix_sums(counts, [value], ["n"])
    total = accounts.count()
    starts = below.agg(*(F.min(F.when(FIFTHS * F.col("before_n") >= k * total, F.col(value))).cast("string") for k in range(1, FIFTHS))).first()
    kind = accounts.schema[value].dataType
    return sum((F.when(F.col(value) >= F.lit(s).cast(kind), 1).otherwise(0) for s in starts if s is not None), F.lit(1))


def segment_accounts(orders: DataFrame) -> DataFrame:
    """Scores of every account with an order that was not cancelled; copies of an order count once."""
    placed = orders.dropDuplicates(["order_id"]).where(~F.col("status_id").eqNullSafe(F.lit(CANCELLED)))
    accounts = freeze(placed.groupBy("user_id").agg(
        F.max("order_date").alias("last_order_at"), F.count(F.lit(1)).alias("n_orders"),
        F.sum("order_total").cast("decimal(20,2)").alias("total_spent")), "accounts")
    return accounts.withColumns({score: fifths(accounts, value) for score, value in SCORES.items()})


def run_segment_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and spend scores of all ordering accounts."""
    return segment_accounts(read_table(spark, tables_dir, "shop_order"))


# --- Reference SQL (DuckDB) for tests -------------------------------------------------

# Scores from the number of accounts with a smaller value.
ACCOUNT_SEGMENTS_SQL = f"""WITH accounts AS (SELECT user_id, max(order_date) AS last_order_at, count(*) AS n_orders,
  CAST(sum(order_total) AS DECIMAL(20,2)) AS total_spent
  FROM (SELECT DISTINCT ON (order_id) * FROM shop_order) WHERE status_id IS DISTINCT FROM {CANCELLED} GROUP BY user_id)
SELECT *, {', '.join(f'1 + 5 * (rank() OVER (ORDER BY {value}) - 1) // count(*) OVER () AS {score}' for score, value in SCORES.items())}
FROM accounts"""
