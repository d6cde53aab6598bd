"""Physical-plan properties: no Python in the hot path, no products of large inputs,
no single-task windows over data rows, and filters pushed into the Parquet scan."""

from __future__ import annotations

import pytest

from shopflow.plans import catalog_reports, normalize, review_reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_single_partition_window_in_keyed_tables(spark, sf001):
    for job in [normalize.run_build_users, normalize.run_build_product_items, normalize.run_build_reviews]:
        text = plan_text(job(spark, sf001))
        assert "SinglePartition" not in text


def test_price_range_filter_reaches_the_scan(spark, sf001):
    text = plan_text(catalog_reports.run_items_in_price_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(unit_price), GreaterThanOrEqual(unit_price" in text


def test_report_reads_only_needed_columns(spark, sf001):
    text = plan_text(review_reports.run_daily_review_counts(spark, sf001))
    assert "ReadSchema: struct<user_id:string,review_id:string,created_at:timestamp_ntz>" in text


def test_top_n_per_group_limits_before_the_shuffle(spark, sf001):
    text = plan_text(review_reports.run_top_products_per_category(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text
