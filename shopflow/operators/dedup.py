"""Deduplicating text under the shop's comparison rules.

A group of values equal under a rule is represented by its smallest original value in
binary order, so the result is deterministic and returns plain strings. The smallest text
of a group needs a sort, so equal values are first reduced to one by a hash aggregate with
a partial (map-side) step: a hot value costs one row per task in the shuffle, and only
distinct values are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import fold_key


def distinct_folded(df: DataFrame, col: str, out: str | None = None, key=fold_key) -> DataFrame:
    """One row per distinct non-NULL ``col`` under ``key``; the smallest original wins."""
    out = out or col
    return (
        df.where(F.col(col).isNotNull())
        .select(col)
        .distinct()
        .groupBy(key(col).alias("_fold"))
        .agg(F.min(col).alias(out))
        .select(out)
    )


def smallest_row(cols: list[str]) -> Column:
    """The smallest row of a group in the order of ``cols`` (ascending, NULLs first)."""
    return F.min(F.struct(*[F.col(c) for c in cols]))
