"""How likely each review is fake, judged without labels.

Three signs count: the same text from several reviewers, many reviews of a product within a
day compared with its usual rate, and many reviews by one person on one day. Reviews of
unverified purchases are a little more suspicious. Each sign lies between 0 and 1; the score
is the chance that at least one of them is right, if each is trusted as far as its weight.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.sources.storage import freeze
from shopflow.sources.tables import read_table

#: how far each sign is trusted
WEIGHTS = {"copied": 0.8, "burst": 0.5, "hasty": 0.5, "unverified": 0.1}
#: shorter texts are often equal by chance
LEAST_WORDS = 5
#: reviews that a person may well write on one day
USUAL_A_DAY = 3
DAY = 86_400
KEY = ["product_id", "user_id", "review_id"]


def newest_reviews(staged: DataFrame) -> DataFrame:
    """One row for each review in its newest version: its second and day, and a digest of its text without case and punctuation."""
    newest = staged.groupBy(*KEY).agg(F.max(F.struct("created_at", "review_content", "is_verified_purchase")).alias("v")).select(*KEY, "v.*")
    plain = F.trim(F.regexp_replace(F.lower("review_content"), r"[^\p{L}\p{N}]+", " "))
    second = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', created_at)")
    return newest.select(*KEY, F.col("is_verified_purchase").alias("verified"), second.alias("second"), F.floor(second / DAY).alias("day"),
                         F.when(F.size(F.split(plain, " ")) >= LEAST_WORDS, F.md5(plain)).alias("text"))


def count_within_a_day(reviews: DataFrame) -> DataFrame:
    """``KEY`` and ``near``: reviews of the same product at most twelve hours away, itself included.

    The window runs within one product and day, so that a bestseller is spread over many
    tasks; each review also goes to the neighbouring day that lies within reach.
    """
    reach = DAY // 2
    neighbour = F.col("day") + F.when(F.col("second") % DAY < reach, -1).otherwise(1)
    spread = reviews.where("second is not null").select(*KEY, "second", "day", F.explode(F.array("day", neighbour)).alias("piece"))
    around = Window.partitionBy("product_id", "piece").orderBy("second").rangeBetween(-reach, reach)
    return spread.withColumn("near", F.count(F.lit(1)).over(around)).where("piece = day").select(*KEY, "near")


def score_suspicious_reviews(staged: DataFrame) -> DataFrame:
    """Each review with the counts behind its signs and its ``score`` (0 to 1, higher: likelier fake).

    ``n_authors`` counts reviewers with the same text, ``n_near`` reviews of the product within
    twelve hours, ``n_same_day`` reviews by the reviewer that day. A review without a time
    counts as alone in its day, one without text as not copied.
    """
    reviews = freeze(newest_reviews(staged), "reviews")
    authors = reviews.where("text is not null").select("text", "user_id").distinct().groupBy("text").agg(
        F.count(F.lit(1)).alias("n_authors")).where("n_authors > 1")
    rates = reviews.groupBy("product_id").agg((F.count("second") / (1 + (F.max("second") - F.min("second")) / DAY)).alias("rate"))
    days = reviews.where("day is not null").groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n_same_day")).where("n_same_day > 1")

    known = reviews.join(authors, "text", "left").join(days, ["user_id", "day"], "left").join(rates, "product_id", "left").join(
        count_within_a_day(reviews), KEY, "left")
    one = F.lit(1).cast("bigint")
    counted = known.select(*KEY, *(F.coalesce(c, one).alias(n) for c, n in (
        ("n_authors", "n_authors"), ("near", "n_near"), ("n_same_day", "n_same_day"))), "verified", F.coalesce("rate", F.lit(0.0)).alias("rate"))
    signs = {
        "copied": 1 - 1 / F.col("n_authors"),
        "burst": F.greatest(F.lit(0.0), 1 - (1 + 2 * F.col("rate")) / F.col("n_near")),
        "hasty": F.greatest(F.lit(0.0), 1 - USUAL_A_DAY / F.col("n_same_day")),
        "unverified": F.when(F.col("verified"), 0.0).otherwise(1.0),
    }
    innocent = reduce(mul, (1 - WEIGHTS[name] * sign for name, sign in signs.items()))
    return counted.select(*KEY, "n_authors", "n_near", "n_same_day", F.round(1 - innocent, 6).alias("score"))


def run_score_suspicious_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A score for every review of the staging table."""
    return score_suspicious_reviews(read_table(spark, tables_dir, "staged_review"))


# --- Reference SQL (DuckDB) for tests -------------------------------------------------

SUSPICIOUS_REVIEWS_SQL = """WITH v AS (SELECT *, CAST(floor(epoch(created_at)) AS BIGINT) AS s,
    trim(regexp_replace(lower(review_content), '[^\\p{L}\\p{N}]+', ' ', 'g')) AS plain FROM staged_review
  QUALIFY row_number() OVER (PARTITION BY product_id, user_id, review_id
    ORDER BY created_at DESC NULLS LAST, review_content DESC NULLS LAST, is_verified_purchase DESC NULLS LAST) = 1),
t AS (SELECT *, s // 86400 AS d, CASE WHEN len(string_split(plain, ' ')) >= 5 THEN plain END AS body FROM v),
a AS (SELECT body, count(DISTINCT user_id) AS n FROM t WHERE body IS NOT NULL GROUP BY 1),
u AS (SELECT user_id, d, count(*) AS n FROM t WHERE d IS NOT NULL GROUP BY 1, 2),
p AS (SELECT product_id, count(s) / (1 + (max(s) - min(s)) / 86400) AS rate FROM t GROUP BY 1),
b AS (SELECT x.product_id, x.user_id, x.review_id, count(*) AS n FROM t x JOIN t y
  ON x.product_id = y.product_id AND abs(x.s - y.s) <= 43200 GROUP BY 1, 2, 3),
c AS (SELECT t.product_id, t.user_id, t.review_id, coalesce(a.n, 1) AS n_authors, coalesce(b.n, 1) AS n_near,
    coalesce(u.n, 1) AS n_same_day, coalesce(is_verified_purchase, false) AS verified, coalesce(rate, 0) AS rate
  FROM t LEFT JOIN a USING (body) LEFT JOIN u ON u.user_id = t.user_id AND u.d = t.d LEFT JOIN p ON p.product_id = t.product_id
  LEFT JOIN b ON b.product_id = t.product_id AND b.user_id = t.user_id AND b.review_id = t.review_id)
SELECT product_id, user_id, review_id, n_authors, n_near, n_same_day,
  round(1 - (1 - 0.8 * (1 - 1 / n_authors)) * (1 - 0.5 * greatest(0, 1 - (1 + 2 * rate) / n_near))
    * (1 - 0.5 * greatest(0, 1 - 3 / n_same_day)) * (1 - CASE WHEN verified THEN 0 ELSE 0.1 END), 6) AS score FROM c"""
