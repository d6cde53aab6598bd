"""Incremental versions of staging and of the order feeds, on Structured Streaming.

Every query reads arriving Parquet files, keeps its progress and operator state in a
checkpoint folder, and writes through a sink that is safe to replay: the file sink's
own transaction log, or a ``foreachBatch`` writer that publishes one version per batch
id and skips batch ids already published. A stopped query restarted on the same
checkpoint neither loses nor repeats rows.

Random staging columns are hashes of row content, so they do not depend on batch
boundaries or restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.context import DEFAULT_CONTEXT, RunContext
from shopflow.operators.lists import STAGED_KEY_COLUMNS
from shopflow.plans.staging import STAGED_COLUMNS, add_staging_columns, unpack_feed
from shopflow.sources.feed import FEED_SCHEMA
from shopflow.sources.storage import TableStore, glob_paths, is_folder, new_folder, path_exists, touch_file, write_parquet


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving under ``path``.

    ``path`` is a folder that receives files, or one delivered file (then its folder is
    watched for that file name only).
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path_exists(spark, path) and not is_folder(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _row_hash(cols: list[str]):
    """A 256-bit digest of several columns, NULLs distinguished from any text."""
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def staged_review_stream(feed: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Staged rows of an arriving feed, each distinct 14-column tuple once across batches.

    The deduplication state holds a digest of the tuple instead of the tuple itself.
    """
    tuples = unpack_feed(feed).select(*STAGED_KEY_COLUMNS).withColumn("_digest", _row_hash(STAGED_KEY_COLUMNS))
    return add_staging_columns(tuples.dropDuplicates(["_digest"]), ctx)


def start_stage_reviews(spark: SparkSession, source: str, output: str, checkpoint: str,
                        ctx: RunContext = DEFAULT_CONTEXT, max_files: int | None = None, available_now: bool = True):
    """Stage feed files arriving in ``source`` into the Parquet table at ``output``."""
    staged = staged_review_stream(file_stream(spark, source, FEED_SCHEMA, max_files), ctx)
    writer = staged.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def deduplicated_orders(orders: DataFrame) -> DataFrame:
    """Each order id once; state is keyed by the id."""
    return orders.dropDuplicates(["order_id"])


def start_dedup_orders(spark: SparkSession, source: str, output: str, checkpoint: str, schema: T.StructType,
                       max_files: int | None = None):
    """Forward each order record once from ``source`` into the Parquet table at ``output``."""
    out = deduplicated_orders(file_stream(spark, source, schema, max_files))
    return (
        out.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )


def hourly_order_revenue(orders: DataFrame) -> DataFrame:
    """Orders and exact revenue per hour of order time, each order id counted once.

    There is no watermark: a record counts however late it arrives, at the price of state
    that holds every order id.
    """
    return deduplicated_orders(orders).groupBy(F.date_trunc("hour", F.col("order_date")).cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("order_total").cast("decimal(20,2)").alias("revenue")
    )


class VersionedSink:
    """``foreachBatch`` target that publishes one full version of a table per batch id.

    A replayed batch id is skipped, so restarts never double count. The current table
    is the version of the highest published batch id.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.store_root = root
        self.name = name
        self.spark = spark

    def _store(self, batch_id: int) -> TableStore:
        return TableStore(self.spark, f"{self.store_root}/batch={batch_id:012d}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        store = self._store(batch_id)
        if store.committed(self.name):
            return
        store.commit(self.name, df)

    def latest(self) -> DataFrame | None:
        batches = glob_paths(self.spark, f"{self.store_root}/batch=*/_committed/*")
        if not batches:
            return None
        last = sorted(b.split("/_committed/")[0] for b in batches)[-1]
        return TableStore(self.spark, last).read(self.name)


def start_hourly_order_revenue(spark: SparkSession, source: str, sink: VersionedSink, checkpoint: str,
                               schema: T.StructType, max_files: int | None = None):
    """Maintain hourly order revenue; every batch publishes the complete current result."""
    agg = hourly_order_revenue(file_stream(spark, source, schema, max_files))
    return (
        agg.writeStream.outputMode("complete").foreachBatch(sink.write).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


# Winner of several versions of one review: latest created_at (NULL oldest), then the
# largest content, then the largest remaining columns left to right.
WINNER_ORDER = ["created_at", "review_content", "product_id", "product_name", "category", "actual_price", "rating",
                "rating_count", "about_product", "user_id", "user_name", "review_title", "img_link", "product_link",
                "is_verified_purchase", "external_user_id"]


def review_winners(staged: DataFrame) -> DataFrame:
    """One row per review id: its winning version (a max over an ordered struct)."""
    best = staged.groupBy("review_id").agg(F.max(F.struct(*WINNER_ORDER)).alias("_w"))
    return best.select(*[F.col("_w." + c).alias(c) if c != "review_id" else F.col("review_id") for c in STAGED_COLUMNS])


class ReviewTableMerge:
    """``foreachBatch`` target merging changed winners into the stored review table.

    The table is split into hash buckets of review_id, each stored as its own Parquet
    folder. A batch rewrites only the buckets its changed review ids fall into: the
    bucket's previous rows without the changed ids, plus the changed rows. The batch
    is committed by marker files naming its attempt and touched buckets, written after
    the data; the current table is, per bucket, the folder of the latest committed
    batch that touched it. A replayed batch id that is already committed is skipped.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        # the count belongs to the table: rows written under another one would not be found again
        stored = glob_paths(spark, f"{self.root}/_buckets/*")
        if stored:
            self.buckets = int(stored[0].rsplit("/", 1)[1])
        else:
            # by default as many buckets as the session's shuffle partitions (sized for the data)
            self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            touch_file(spark, f"{self.root}/_buckets/{self.buckets}")

    def _bucket(self):
        return F.pmod(F.xxhash64("review_id"), F.lit(self.buckets)).cast("int")

    def _committed(self) -> list[tuple[str, str]]:
        done = glob_paths(self.spark, f"{self.root}/_batches/*/*/_DONE")
        return sorted((d.split("/")[-3], d.split("/")[-2]) for d in done)

    def current_paths(self) -> dict[int, str]:
        """Bucket -> folder of its current rows."""
        paths: dict[int, str] = {}
        for batch, attempt in self._committed():
            for entry in glob_paths(self.spark, f"{self.root}/_batches/{batch}/{attempt}/bucket-*"):
                b = int(entry.rsplit("-", 1)[1])
                paths[b] = f"{self.root}/data/{batch}-{attempt}/_bucket={b}"
        return paths

    def write(self, changed: DataFrame, batch_id: int) -> None:
        batch = f"{batch_id:012d}"
        if glob_paths(self.spark, f"{self.root}/_batches/{batch}/*/_DONE"):
            return
        rows = changed.select(*STAGED_COLUMNS).withColumn("_bucket", self._bucket()).persist()
        # one small number per touched bucket reaches the driver
        touched = sorted(r[0] for r in rows.select("_bucket").distinct().collect())
        if touched:
            current = self.current_paths()
            merged = rows
            previous = [current[b] for b in touched if b in current]
            if previous:
                old = self.spark.read.parquet(*previous).select(*STAGED_COLUMNS)
                kept = old.join(rows.select("review_id"), "review_id", "left_anti")
                merged = kept.withColumn("_bucket", self._bucket()).unionByName(rows)
            attempt = uuid.uuid4().hex
            write_parquet(merged, f"{self.root}/data/{batch}-{attempt}", partition_by=["_bucket"])
            for b in touched:
                touch_file(self.spark, f"{self.root}/_batches/{batch}/{attempt}/bucket-{b}")
            touch_file(self.spark, f"{self.root}/_batches/{batch}/{attempt}/_DONE")
        rows.unpersist()

    def latest(self) -> DataFrame | None:
        paths = self.current_paths()
        if not paths:
            return None
        return self.spark.read.parquet(*paths.values()).select(*STAGED_COLUMNS)


def start_review_upsert(spark: SparkSession, source: str, merge: ReviewTableMerge, checkpoint: str,
                        schema: T.StructType, max_files: int | None = None):
    """Keep the review table current from arriving staging files."""
    winners = review_winners(file_stream(spark, source, schema, max_files))
    return (
        winners.writeStream.outputMode("update").foreachBatch(merge.write).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


# --- jobs over a table folder ---------------------------------------------------------

def _source(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def run_stream_stage_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the folder's feed files as a stream; returns the staging table afterwards."""
    root = new_folder(spark, "stream_stage_reviews")
    q = start_stage_reviews(spark, _source(tables_dir, "raw_feed"), f"{root}/table", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(_staged_schema(spark)).parquet(f"{root}/table")


def _staged_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], FEED_SCHEMA)
    return add_staging_columns(unpack_feed(empty).select(*STAGED_KEY_COLUMNS), DEFAULT_CONTEXT).schema


def run_stream_dedup_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward the folder's order records once each; returns the order table afterwards."""
    root = new_folder(spark, "stream_dedup_orders")
    src = _source(tables_dir, "shop_order")
    schema = spark.read.parquet(src).schema
    start_dedup_orders(spark, src, f"{root}/table", f"{root}/checkpoint", schema).awaitTermination()
    return spark.read.schema(schema).parquet(f"{root}/table")


def run_stream_hourly_order_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly order revenue maintained from the folder's order records."""
    root = new_folder(spark, "stream_hourly_order_revenue")
    src = _source(tables_dir, "shop_order")
    schema = spark.read.parquet(src).schema
    sink = VersionedSink(spark, f"{root}/versions", "hourly_order_revenue")
    start_hourly_order_revenue(spark, src, sink, f"{root}/checkpoint", schema).awaitTermination()
    result = sink.latest()
    if result is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, n_orders bigint, revenue decimal(20,2)")
    return result


def run_stream_review_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table kept current from the folder's staging records."""
    root = new_folder(spark, "stream_review_upsert")
    src = _source(tables_dir, "staged_review")
    schema = spark.read.parquet(src).schema
    merge = ReviewTableMerge(spark, f"{root}/versions")
    start_review_upsert(spark, src, merge, f"{root}/checkpoint", schema).awaitTermination()
    result = merge.latest()
    if result is None:
        return spark.createDataFrame([], schema).select(*STAGED_COLUMNS)
    return result


# --- Reference SQL (DuckDB) for tests -------------------------------------------------

_ONE_ORDER = "(SELECT * FROM shop_order QUALIFY row_number() OVER (PARTITION BY order_id) = 1)"

# Hourly order counts and revenue, one record per order id.
HOURLY_ORDER_REVENUE_SQL = f"""SELECT date_trunc('hour', order_date) AS window_start, count(*) AS n_orders,
  CAST(sum(order_total) AS DECIMAL(20,2)) AS revenue FROM {_ONE_ORDER} GROUP BY 1"""

# One record per order id.
DEDUP_ORDERS_SQL = f"SELECT * FROM {_ONE_ORDER}"

# The winning version of every review id.
REVIEW_WINNERS_SQL = f"""SELECT {', '.join(STAGED_COLUMNS)} FROM staged_review
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY {', '.join(c + ' DESC NULLS LAST' for c in WINNER_ORDER)}) = 1"""
