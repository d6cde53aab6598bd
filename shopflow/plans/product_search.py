"""Product search: a stored word index, and the best matches of search phrases by BM25."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.text import concat_text
from shopflow.operators.layout import clustered_write
from shopflow.sources.storage import freeze, new_folder
from shopflow.sources.tables import read_table

PHRASES = ["wireless portable", "stainless foldable", "smart green"]
MATCHES = 10
WORD = r"[\p{L}\p{Nd}]+"
#: how soon further occurrences of a word stop counting, and how much long texts are marked down
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def build_index(products: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write and return (words, summary): each product's words with their occurrences, and the size of the collection.

    Words are stored in order, so a search reads only the files and row groups that hold its words.
    """
    text = concat_text("product_name", F.lit(" "), "about_product")
    texts = freeze(products.select("product_id", F.transform(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower).alias("words")), "product_words")
    words = texts.select("product_id", F.size("words").alias("n_words"), F.explode("words").alias("word")).groupBy(
        "word", "product_id", "n_words").agg(F.count(F.lit(1)).alias("occurrences"))
    summary = texts.agg(F.count(F.lit(1)).alias("n_products"), F.avg(F.size("words")).alias("mean_words"))
    return clustered_write(words, path, ["word", "product_id"]), freeze(summary, "product_words_summary")


def search(words: DataFrame, summary: DataFrame, phrases: list[str], matches: int = MATCHES) -> DataFrame:
    """The best products for each phrase, from the index alone; equal scores by product id."""
    spark, size = words.sparkSession, summary.first()
    wanted = [(phrase, word) for phrase in phrases for word in sorted(set(phrase.lower().split()))]
    hits = words.where(F.col("word").isin(sorted({word for _, word in wanted})))
    # as many rows as the phrases have words
    holders = hits.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    asked = F.broadcast(spark.createDataFrame(wanted, "phrase string, word string").join(holders, "word"))

    rarity = F.log(1 + (size.n_products - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("n_words") / F.lit(size.mean_words)
    weight = rarity * (SATURATION + 1) * F.col("occurrences") / (F.col("occurrences") + SATURATION * length)
    scored = hits.join(asked, "word").groupBy("phrase", "product_id").agg(F.round(F.sum(weight), 6).alias("score"))
    best = Window.partitionBy("phrase").orderBy(F.desc("score"), "product_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= matches).select("phrase", "rank", "product_id", "score")


def run_search_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index all products and find the ten best for each of the shop's usual phrases."""
    words, summary = build_index(read_table(spark, tables_dir, "product"), new_folder(spark, "product_index"))
    return search(words, summary, PHRASES)


# --- Reference SQL (DuckDB) for tests -------------------------------------------------

# Best ten products for each phrase.
PRODUCT_SEARCH_SQL = f"""WITH texts AS (SELECT product_id, list_transform(regexp_extract_all(
    coalesce(product_name, '') || ' ' || coalesce(about_product, ''), '{WORD}'), lambda x: lower(x)) AS words FROM product),
phrases AS (SELECT phrase, unnest(string_split(phrase, ' ')) AS word FROM (SELECT unnest({PHRASES}) AS phrase)),
hits AS (SELECT phrase, word, product_id, len(words) AS n, len(list_filter(words, lambda x: x = word)) AS f FROM phrases, texts),
rare AS (SELECT *, count(*) OVER (PARTITION BY phrase, word) AS d FROM hits WHERE f > 0),
scored AS (SELECT phrase, product_id, round(sum(ln(1 + ((SELECT count(*) FROM texts) - d + 0.5) / (d + 0.5)) * 2.2 * f
    / (f + 1.2 * (0.25 + 0.75 * n / (SELECT avg(len(words)) FROM texts)))), 6) AS score FROM rare GROUP BY ALL)
SELECT phrase, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, product_id) AS rank, product_id, score
FROM scored QUALIFY rank <= 10"""
