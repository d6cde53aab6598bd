"""Streaming jobs: files arrive in several batches, queries stop and restart, and the final
tables equal the batch results."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from oracle import diff
from shopflow.sources.storage import shared_root
from shopflow.sources.tables import read_table
from shopflow.streaming import jobs as streams


def _folder(spark, name):
    return f"{shared_root(spark)}/tests/{name}-{uuid.uuid4().hex}"


def test_hourly_revenue_and_dedup_survive_restarts(spark, sf001, duck_sf001):
    orders = read_table(spark, sf001, "shop_order")
    schema = orders.schema
    source = _folder(spark, "orders")
    sink = streams.VersionedSink(spark, _folder(spark, "versions"), "hourly")
    ckpt = _folder(spark, "ckpt")
    dedup_out, dedup_ckpt = _folder(spark, "dedup"), _folder(spark, "dckpt")
    parts = [orders.where(F.col("order_id") % 3 == i) for i in range(3)]
    for i, part in enumerate(parts):
        part.unionByName(orders.where(F.col("order_id") % 5 == 0)).coalesce(1).write.mode("append").parquet(source)
        streams.start_hourly_order_revenue(spark, source, sink, ckpt, schema, max_files=1).awaitTermination()
        streams.start_dedup_orders(spark, source, dedup_out, dedup_ckpt, schema, max_files=1).awaitTermination()
    _, _, bad = diff(sink.latest(), duck_sf001, streams.HOURLY_ORDER_REVENUE_SQL)
    assert not bad, bad
    _, _, bad = diff(spark.read.parquet(dedup_out), duck_sf001, streams.DEDUP_ORDERS_SQL)
    assert not bad, bad


def test_review_upsert_any_arrival_order(spark, sf001, duck_sf001):
    staged = read_table(spark, sf001, "staged_review")
    schema = staged.schema
    source = _folder(spark, "staged")
    merge = streams.ReviewTableMerge(spark, _folder(spark, "reviews"))
    ckpt = _folder(spark, "ckpt")
    # newest versions first, oldest last
    late_first = [staged.where(F.col("created_at") >= "2023-03-01"), staged.where(F.col("created_at") < "2023-03-01"),
                  staged.where(F.col("created_at").isNull())]
    for part in late_first:
        part.coalesce(1).write.mode("append").parquet(source)
        streams.start_review_upsert(spark, source, merge, ckpt, schema, max_files=1).awaitTermination()
    _, _, bad = diff(merge.latest(), duck_sf001, streams.REVIEW_WINNERS_SQL)
    assert not bad, bad
