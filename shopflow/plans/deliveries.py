"""What the feed delivered: reviews with commas in their texts, the fate of every review, and the files it came in.

Re-delivered listings, lost reviews and failed rows are traced by ``src_row`` and position,
which no two rows share. Joins use these keys or digests, so a listing that is delivered
again and again puts no more work on one task than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.context import DEFAULT_CONTEXT, RunContext
from shopflow.functions.text import is_blank, split_tokens, trim_spaces
from shopflow.operators.lists import PACKED_COLUMNS, PRODUCT_COLUMNS, REQUIRED_PRODUCT_COLUMNS, STAGED_KEY_COLUMNS, token_arrays
from shopflow.operators.matching import keep_allowed_substring
from shopflow.plans.audits import FEED_CONTENT_COLUMNS
from shopflow.plans.staging import _DUCK_ALLOW_SUBSTRING, _duck_tokens, stage_reviews, write_staging
from shopflow.sources.feed import FEED_REQUIRED_TEXT
from shopflow.sources.storage import new_folder, write_parquet
from shopflow.sources.tables import read_table

ID_LISTS = ["user_id", "review_id"]


def _digest(columns: list[str]) -> Column:
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def split_texts(packed: str) -> Column:
    """Split a packed list of texts at each comma without a space behind it; empty texts keep their place."""
    parts = F.transform(F.split(packed, ",(?! )", -1), trim_spaces)
    return F.when(is_blank(packed), F.array().cast("array<string>")).otherwise(parts)


def recover_reviews(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(reviews, failed feed rows): texts that contain commas stay whole, next to their own review.

    People write a space behind a comma, the feed does not. A feed row is recovered if its five
    lists then have equally many parts; the others come with the numbers of parts as ``n_<list>``.
    """
    parts = {f"_{c}": split_tokens(c) if c in ID_LISTS else split_texts(c) for c in PACKED_COLUMNS}
    rows = raw.withColumns(parts).withColumns({f"n_{c}": F.size(f"_{c}") for c in PACKED_COLUMNS})
    sizes = [F.col(f"n_{c}") for c in PACKED_COLUMNS]
    whole = (F.least(*sizes) == F.greatest(*sizes)) & (sizes[0] > 0)
    reviews = rows.where(whole).select(
        "src_row", "product_id", F.posexplode(F.arrays_zip(*parts)).alias("at", "review")).select(
        "src_row", (F.col("at") + 1).alias("position"), "product_id", *(F.col(f"review._{c}").alias(c) for c in PACKED_COLUMNS))
    return reviews, rows.where(~whole).drop(*parts)


def trace_reviews(raw: DataFrame, allow: DataFrame) -> DataFrame:
    """What became of each review id of the feed under staging with the allow-list.

    ``outcome`` is 'cut' (another list of its row is shorter), 'incomplete' (the listing lacks a
    required value), 'unwanted' (not on the allow-list), 'repeated' (equal to an earlier one) or 'staged'.
    ``aligned`` is false if the row's lists differ in length, as its texts may then belong to other reviews.
    """
    lists = [F.col(f"_t_{c}") for c in PACKED_COLUMNS]
    sizes = [F.size(tokens) for tokens in lists]
    rows = token_arrays(raw).select(
        "src_row", *PRODUCT_COLUMNS, *lists, F.least(*sizes).alias("shortest"), (F.least(*sizes) == F.greatest(*sizes)).alias("aligned"))
    complete = ~F.greatest(*(F.col(c).isNull() for c in REQUIRED_PRODUCT_COLUMNS))
    ids = rows.select("src_row", "product_id", "shortest", "aligned", complete.alias("complete"),
                      F.posexplode("_t_review_id").alias("at", "review_id")).withColumn("position", F.col("at") + 1)

    tuples = rows.where(complete).select("src_row", *PRODUCT_COLUMNS, F.posexplode(
        F.slice(F.arrays_zip(*lists), F.lit(1), F.col("shortest"))).alias("at", "tuple")).select(
        "src_row", (F.col("at") + 1).alias("position"), *PRODUCT_COLUMNS, *(F.col(f"tuple._t_{c}").alias(c) for c in PACKED_COLUMNS))
    wanted = keep_allowed_substring(tuples, allow).select("src_row", "position", _digest(STAGED_KEY_COLUMNS).alias("digest"))
    first = wanted.groupBy("digest").agg(F.min(F.struct("src_row", "position")).alias("place")).select("place.*")
    # each wanted place comes once, each first one twice
    places = wanted.select("src_row", "position").unionByName(first).groupBy("src_row", "position").count()

    outcome = (F.when(F.col("at") >= F.col("shortest"), "cut").when(~F.col("complete"), "incomplete")
               .when(F.col("count").isNull(), "unwanted").when(F.col("count") == 1, "repeated").otherwise("staged"))
    return ids.join(places, ["src_row", "position"], "left").select(
        "src_row", "position", "product_id", "review_id", outcome.alias("outcome"), "aligned")


def first_listings(raw: DataFrame) -> DataFrame:
    """``raw`` without listings that an earlier feed row, by ``src_row``, already delivered with identical content."""
    first = raw.select("src_row", _digest(FEED_CONTENT_COLUMNS).alias("digest")).groupBy("digest").agg(F.min("src_row").alias("src_row"))
    return raw.join(first, "src_row", "left_semi")


def _with_delivery(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    failed = F.greatest(*(is_blank(c) for c in FEED_REQUIRED_TEXT))
    return raw.select("src_row", "product_id", failed.alias("failed")).join(deliveries, "src_row", "left")


def quarantine_rates(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Listings of each delivered file, and how many of them fail validation; unknown files count together."""
    return _with_delivery(raw, deliveries).groupBy("file_name", "delivered_at").agg(
        F.count(F.lit(1)).alias("n_listings"), F.count_if("failed").alias("n_quarantined")).withColumn(
        "quarantine_rate", F.col("n_quarantined") / F.col("n_listings"))


def feed_freshness(raw: DataFrame, deliveries: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """When a valid listing of each product last arrived, and its age at the run time in whole hours."""
    last = _with_delivery(raw, deliveries).groupBy("product_id").agg(
        F.max(F.when(~F.col("failed"), F.col("delivered_at"))).alias("last_delivered_at"))
    now = F.lit(ctx.as_of_text).cast("timestamp_ntz")
    microseconds = F.timestamp_diff("MICROSECOND", F.col("last_delivered_at"), now)
    return last.withColumn("age_hours", F.floor(microseconds / 3_600_000_000))


# --- jobs over a table folder ---------------------------------------------------------

def run_recover_packed_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews with their own texts, commas included; feed rows that can't be recovered go to a quarantine."""
    reviews, failed = recover_reviews(read_table(spark, tables_dir, "raw_feed"))
    write_parquet(failed, new_folder(spark, "unrecovered_feed"))
    return reviews


def run_trace_feed_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every review that the feed delivered."""
    return trace_reviews(read_table(spark, tables_dir, "raw_feed"), read_table(spark, tables_dir, "allow_list"))


def run_stage_reviews_by_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every review, unpacking each listing once however often it was delivered, and store the result."""
    return write_staging(spark, stage_reviews(first_listings(read_table(spark, tables_dir, "raw_feed")), None))


def run_delivery_quarantine_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of failed listings in each delivered file."""
    return quarantine_rates(read_table(spark, tables_dir, "raw_feed"), read_table(spark, tables_dir, "feed_delivery"))


def run_feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of each product's newest valid listing."""
    return feed_freshness(read_table(spark, tables_dir, "raw_feed"), read_table(spark, tables_dir, "feed_delivery"))


# --- Reference SQL (DuckDB) for tests -------------------------------------------------

_TEXT_PARTS = ", ".join(
    f"CASE WHEN trim(coalesce({c}, ''), ' ') = '' THEN [] ELSE list_transform(string_split(replace({c}, ', ', chr(1)), ','), "
    f"lambda x: trim(replace(x, chr(1), ', '), ' ')) END AS {c}_parts" for c in PACKED_COLUMNS if c not in ID_LISTS)

# Reviews of feed rows whose lists have equally many parts, commas inside texts kept.
RECOVERED_REVIEWS_SQL = f"""WITH parts AS (SELECT src_row, product_id, {_TEXT_PARTS},
  {', '.join(f'{_duck_tokens(c)} AS {c}_parts' for c in ID_LISTS)} FROM raw_feed),
places AS (SELECT *, unnest(range(1, len(user_id_parts) + 1)) AS position FROM parts
  WHERE {' AND '.join(f'len({c}_parts) = len(user_id_parts)' for c in PACKED_COLUMNS)})
SELECT src_row, position, product_id, {', '.join(f'{c}_parts[position] AS {c}' for c in PACKED_COLUMNS)} FROM places"""

# Outcome of every review id in the feed.
TRACED_REVIEWS_SQL = f"""WITH lists AS (SELECT src_row, {', '.join(PRODUCT_COLUMNS)},
  {', '.join(f'{_duck_tokens(c)} AS {c}_parts' for c in PACKED_COLUMNS)} FROM raw_feed),
t AS (SELECT * EXCLUDE ({', '.join(f'{c}_parts' for c in PACKED_COLUMNS)}), {', '.join(f'{c}_parts[position] AS {c}' for c in PACKED_COLUMNS)}
  FROM (SELECT *, unnest(range(1, len(review_id_parts) + 1)) AS position,
    least({', '.join(f'len({c}_parts)' for c in PACKED_COLUMNS)}) AS shortest,
    greatest({', '.join(f'len({c}_parts)' for c in PACKED_COLUMNS)}) AS longest FROM lists)),
judged AS (SELECT *, CASE WHEN position > shortest THEN 'cut' WHEN {' OR '.join(f'{c} IS NULL' for c in REQUIRED_PRODUCT_COLUMNS)}
  THEN 'incomplete' WHEN NOT {_DUCK_ALLOW_SUBSTRING} THEN 'unwanted' ELSE 'staged' END AS fate FROM t)
SELECT src_row, position, product_id, review_id, shortest = longest AS aligned, CASE WHEN fate = 'staged' AND
  row_number() OVER (PARTITION BY fate, {', '.join(STAGED_KEY_COLUMNS)} ORDER BY src_row, position) > 1 THEN 'repeated' ELSE fate END AS outcome
FROM judged"""

_FAILED = " OR ".join(f"{c} IS NULL OR trim({c}, ' ') = ''" for c in FEED_REQUIRED_TEXT)

# Listings and failed listings of each delivered file.
QUARANTINE_RATES_SQL = f"""SELECT file_name, delivered_at, count(*) AS n_listings, count(*) FILTER ({_FAILED}) AS n_quarantined,
  n_quarantined / n_listings AS quarantine_rate FROM raw_feed LEFT JOIN feed_delivery USING (src_row) GROUP BY ALL"""

# Last valid arrival of each product.
FEED_FRESHNESS_SQL = f"""SELECT product_id, max(delivered_at) FILTER (NOT ({_FAILED})) AS last_delivered_at,
  CAST(floor((epoch_us(TIMESTAMP '{DEFAULT_CONTEXT.as_of_text}') - epoch_us(last_delivered_at)) / 3600000000) AS BIGINT) AS age_hours
FROM raw_feed LEFT JOIN feed_delivery USING (src_row) GROUP BY product_id"""
