"""Bulk data-quality checks: each returns the violating rows, never raises by itself.

The checks run over whole tables in one pass each and are built from joins and
aggregations with partial (map-side) steps, so they scale like the tables themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import col_of


def duplicate_or_null_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """(table_name, key_value, n_rows) for key values held by several rows, and NULL keys."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
    bad = counts.where((F.col("n_rows") > 1) | F.col("key_value").isNull())
    return bad.select(F.lit(table_name).alias("table_name"), F.col("key_value").cast("bigint"), "n_rows")


def dangling_references(child: DataFrame, child_key: str, ref: str, parent: DataFrame, parent_key: str,
                        constraint: str) -> DataFrame:
    """(constraint, child_key, missing_value) for non-NULL references with no parent row.

    A left anti join against the distinct parent keys; repeated child rows report once.
    """
    refs = child.select(F.col(child_key).cast("bigint").alias("child_key"), F.col(ref).cast("bigint").alias("missing_value"))
    refs = refs.where(F.col("missing_value").isNotNull())
    keys = parent.select(F.col(parent_key).cast("bigint").alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    missing = refs.join(keys, refs["missing_value"] == keys["_pk"], "left_anti")
    return missing.select(F.lit(constraint).alias("constraint"), "child_key", "missing_value").distinct()


def rule_violations(df: DataFrame, keep: list[str], rules: list[tuple[str, Column, Column, Column]]) -> DataFrame:
    """One row per (row, broken rule): ``keep`` columns, column_name, length, limit_value.

    ``rules`` holds (column_name, broken, length, limit) expressions. All rules are
    evaluated in one narrow pass; no shuffle.
    """
    checks = F.array(*[
        F.when(broken, F.struct(F.lit(name).alias("column_name"), length.cast("int").alias("length"),
                                limit.cast("int").alias("limit_value")))
        for name, broken, length, limit in rules
    ])
    kept = F.filter(checks, lambda x: x.isNotNull())
    return df.select(*keep, F.inline(kept))


def length_rule(col: str, limit: int) -> tuple[str, Column, Column, Column]:
    n = F.length(col_of(col))
    return col, n > limit, n, F.lit(limit)


def range_rule(col: str, broken: Column) -> tuple[str, Column, Column, Column]:
    return col, broken, F.lit(None), F.lit(None)
