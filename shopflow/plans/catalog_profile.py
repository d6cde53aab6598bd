"""Making stored tables available by name, and profiling every column as read by name."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.plans.schema import SPECS
from shopflow.sources.feed import FEED_SCHEMA
from shopflow.sources.storage import shared_root
from shopflow.sources.tables import table_path

PUBLISHED_TABLES = ["raw_feed", "allow_list", "staged_review", "product_category", "product", "product_item", "site_user",
                    "shopping_cart", "user_payment_method", "shop_order"]


def register_tables(spark: SparkSession, database: str, paths: dict[str, str]) -> None:
    """Create a namespace whose tables are the Parquet folders or files ``paths``; what exists already stays."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{shared_root(spark)}/shopflow/catalog/{database}'")
    for name, path in paths.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` USING parquet LOCATION '{path}'")


def profile_table(table: DataFrame, name: str) -> DataFrame:
    """table_name, column_name, position, n_rows, n_nulls and n_distinct of every column.

    All columns are counted exactly in one pass: every row becomes (column, digest of value)
    rows, whose repeats are combined before they are shuffled, so one common value costs a row
    for each task and long texts never travel.
    """
    values = F.array(*[F.struct(F.lit(i).alias("position"), F.unhex(F.md5(F.col(f"`{c}`").cast("string").cast("binary"))).alias("value"))
                       for i, c in enumerate(table.columns, 1)])
    seen = table.select(F.inline(values)).groupBy("position", "value").agg(F.count("*").alias("n"))
    # an empty table has columns, too
    columns = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name")) for i, c in enumerate(table.columns, 1)])
    named = table.sparkSession.range(1).select(F.inline(columns))
    counts = seen.groupBy("position").agg(F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_nulls"),
                                          F.count("value").alias("n_distinct"))
    return named.join(counts, "position", "left").select(
        F.lit(name).alias("table_name"), "column_name", "position",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_nulls", "n_distinct")])


def publish_shop_tables(spark: SparkSession, database: str, paths: dict[str, str]) -> DataFrame:
    """Register tables in a namespace and profile them as read from there."""
    register_tables(spark, database, paths)
    return reduce(DataFrame.unionByName, [profile_table(spark.table(f"`{database}`.`{name}`"), name) for name in paths])


def run_publish_shop_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder's shop tables by name, in a namespace of their own, with a profile of all columns."""
    database = "shop_tables_" + hashlib.sha256(tables_dir.encode()).hexdigest()[:12]
    return publish_shop_tables(spark, database, {name: table_path(tables_dir, name) for name in PUBLISHED_TABLES})


# --- Reference SQL (DuckDB) for tests -------------------------------------------------

_COLUMNS = {name: SPECS[name].column_names for name in PUBLISHED_TABLES if name in SPECS} | {
    "raw_feed": FEED_SCHEMA.fieldNames(), "allow_list": ["product_id", "user_id"]}

# Rows, NULLs and distinct values of every column of the published tables.
COLUMN_PROFILES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {i} AS position, count(*) AS n_rows, count(*) - count({c}) AS n_nulls, "
    f"count(DISTINCT {c}) AS n_distinct FROM {t}" for t in PUBLISHED_TABLES for i, c in enumerate(_COLUMNS[t], 1))
