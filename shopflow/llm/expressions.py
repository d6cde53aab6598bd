"""Column expressions on text that several operators share; all of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space as a Java pattern
SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """What stands between white space; null has no words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def pair_hashes(left: Column, right: Column) -> Column:
    """Hash of each left element with the right element at the same place, as far as both go."""
    size = F.least(F.size(left), F.size(right))
    return F.zip_with(F.slice(left, F.lit(1), size), F.slice(right, F.lit(1), size), lambda a, b: F.xxhash64(a, b))


def behind(values: Column, steps: int) -> Column:
    """``values`` without its first ``steps`` elements."""
    return F.slice(values, F.lit(steps + 1), F.size(values))
