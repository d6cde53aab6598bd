"""Stored tables that are used again, and inputs longer or later than usual."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from shopflow.operators.graph import connected_components, walk_parents
from shopflow.sources.storage import file_fingerprints, shared_root
from shopflow.sources.tables import read_table
from shopflow.streaming import jobs as streams


def _folder(spark, name):
    return f"{shared_root(spark)}/tests/{name}-{uuid.uuid4().hex}"


def test_review_table_keeps_its_bucket_count(spark, sf001):
    rows = read_table(spark, sf001, "staged_review").dropDuplicates(["review_id"]).limit(300).persist()
    root = _folder(spark, "reviews")
    streams.ReviewTableMerge(spark, root, buckets=4).write(rows, 0)
    streams.ReviewTableMerge(spark, root, buckets=9).write(rows.limit(20), 1)
    stored = streams.ReviewTableMerge(spark, root).latest()
    assert stored.count() == stored.select("review_id").distinct().count() == rows.count()


def test_fingerprint_sees_nested_files(spark):
    path = _folder(spark, "nested")
    spark.range(3).withColumn("part", F.lit(1)).write.partitionBy("part").parquet(path)
    before = file_fingerprints(spark, path)
    spark.range(3).withColumn("part", F.lit(1)).write.partitionBy("part").mode("append").parquet(path)
    assert len(file_fingerprints(spark, path)) > len(before)


def test_an_order_that_is_years_late_counts(spark):
    source, sink = _folder(spark, "orders"), streams.VersionedSink(spark, _folder(spark, "versions"), "hourly")
    checkpoint, schema = _folder(spark, "checkpoint"), "order_id bigint, order_date timestamp_ntz, order_total decimal(10,2)"
    for order_id, year in ((1, 2024), (2, 2021), (2, 2021)):
        rows = spark.createDataFrame([(order_id, dt.datetime(year, 2, 3, 4, 5), None)], schema)
        rows.write.mode("append").parquet(source)
        streams.start_hourly_order_revenue(spark, source, sink, checkpoint, rows.schema).awaitTermination()
    assert sorted((r.window_start.year, r.n_orders) for r in sink.latest().collect()) == [(2021, 1), (2024, 1)]


def test_digest_tells_rows_with_control_characters_apart(spark):
    rows = spark.createDataFrame([("a\u0001vb", "c"), ("a", "b\u0001vc")], "x string, y string")
    assert rows.select(streams._row_hash(["x", "y"])).distinct().count() == 2


def test_graphs_end_only_when_nothing_changes(spark):
    chain = spark.createDataFrame([(i, i - 1 if i else None) for i in range(12)], "id bigint, parent bigint")
    assert {r["end"]: len(r.chain) for r in walk_parents(chain).where("id = 11").collect()} == {"root": 12}
    edges = chain.where("parent is not null").select(F.col("id").alias("src"), F.col("parent").alias("dst"))
    labels = connected_components(chain.select(F.col("id").alias("node")), edges)
    assert labels.select("label").distinct().count() == 1
