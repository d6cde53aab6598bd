"""Reading delivered feed files and storing the valid listings.

Files are read with the declared 15-column schema (never inferred) and fail fast on a
record that cannot be parsed. Validation marks each row with the names of its failed
columns; one write, partitioned by outcome, stores valid rows as a typed Parquet table
and failed rows with their reasons in a quarantine folder - a single pass over the
input, so valid + quarantined rows always equal the input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.text import is_blank
from shopflow.sources.storage import new_folder, write_parquet

FEED_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("actual_price", T.DecimalType(10, 2)),
    T.StructField("rating", T.DecimalType(3, 2)),
    T.StructField("rating_count", T.IntegerType()),
    T.StructField("about_product", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("review_title", T.StringType()),
    T.StructField("review_content", T.StringType()),
    T.StructField("img_link", T.StringType()),
    T.StructField("product_link", T.StringType()),
    T.StructField("src_row", T.LongType()),
])

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# Feed columns that must hold a non-blank value (NULL price, rating and count are valid).
FEED_REQUIRED_TEXT = [
    "product_id", "product_name", "category", "about_product", "img_link", "product_link",
    "user_id", "user_name", "review_id", "review_title", "review_content",
]


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet", multiline: bool = False) -> DataFrame:
    """Read feed files with the declared schema; unparsable records fail the read.

    CSV files have a header and use double quotes with doubled-quote escaping; set
    ``multiline`` when quoted values contain line breaks (such files cannot be split).
    """
    if fmt == "csv":
        reader = (
            spark.read.schema(FEED_SCHEMA).option("header", True).option("mode", "FAILFAST")
            .option("quote", '"').option("escape", '"').option("multiLine", multiline)
        )
        return reader.csv(path)
    if fmt == "json":
        return spark.read.schema(FEED_SCHEMA).option("mode", "FAILFAST").option("multiLine", multiline).json(path)
    if fmt == "parquet":
        return spark.read.schema(FEED_SCHEMA).parquet(path)
    raise ValueError(f"unsupported feed format {fmt!r}")


def failed_columns(df: DataFrame) -> DataFrame:
    """Add ``failed_columns``: names of the columns that break the feed rules (empty if valid)."""
    checks = [F.when(F.col("src_row").isNull(), F.lit("src_row"))] + [
        F.when(is_blank(c), F.lit(c)) for c in FEED_REQUIRED_TEXT
    ]
    return df.withColumn("failed_columns", F.filter(F.array(*checks), lambda x: x.isNotNull()))


def store_feed(spark: SparkSession, feed: DataFrame, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate and store the feed; returns (valid listings, quarantined rows with reasons)."""
    root = root or new_folder(spark, "raw_feed")
    marked = failed_columns(feed.select(*FEED_COLUMNS)).withColumn(
        "outcome", F.when(F.size("failed_columns") == 0, F.lit("valid")).otherwise(F.lit("quarantine"))
    )
    write_parquet(marked, root, partition_by=["outcome"])
    schema = T.StructType(FEED_SCHEMA.fields + [
        T.StructField("failed_columns", T.ArrayType(T.StringType())), T.StructField("outcome", T.StringType()),
    ])
    stored = spark.read.schema(schema).parquet(root)
    valid = stored.where(F.col("outcome") == "valid").select(*FEED_COLUMNS)
    quarantine = stored.where(F.col("outcome") == "quarantine").drop("outcome")
    return valid, quarantine


def run_load_raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the delivered feed files, quarantine bad rows, return the stored valid listings."""
    valid, _ = store_feed(spark, read_feed(spark, f"{tables_dir.rstrip('/')}/raw_feed.parquet", "parquet"))
    return valid


# --- Reference SQL (DuckDB) for tests -------------------------------------------------

# Feed rows that pass validation, unchanged.
VALID_FEED_SQL = f"""SELECT {', '.join(FEED_COLUMNS)} FROM raw_feed WHERE src_row IS NOT NULL AND
  {' AND '.join(f"{c} IS NOT NULL AND trim({c}, ' ') <> ''" for c in FEED_REQUIRED_TEXT)}"""
