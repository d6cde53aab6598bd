"""Time expressions. Times are ``timestamp_ntz`` (UTC wall clock, no zone shift)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.context import RunContext
from shopflow.functions.text import col_of


def run_time(ctx: RunContext) -> Column:
    """The run time as a timestamp_ntz literal (independent of the session time zone)."""
    return F.lit(ctx.as_of_text).cast("timestamp_ntz")


def run_date(ctx: RunContext) -> Column:
    return F.lit(ctx.as_of.strftime("%Y-%m-%d")).cast("date")


def days_before(ctx: RunContext, days: str | Column) -> Column:
    """The run time minus a whole number of days, keeping the time of day."""
    return F.timestamp_add("DAY", -col_of(days).cast("int"), run_time(ctx))


def years_after_date(ctx: RunContext, years: int) -> Column:
    """The run date plus whole years; 29 February becomes 28 February."""
    return F.add_months(run_date(ctx), 12 * years)


def ntz(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def null_ntz() -> Column:
    return F.lit(None).cast("timestamp_ntz")


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    return F.timestamp_diff("SECOND", col_of(start), col_of(end))
