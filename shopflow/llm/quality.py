"""Quality rules: plain text measures, and how much a document reads like trusted text.

Words and word pairs are hashed into buckets. Two multinomials over these buckets, one of
trusted documents and one of the whole corpus, give each n-gram a log-likelihood ratio; a
document's score is the mean over its n-grams, so length does not matter, and a fixed
threshold decides. Everything is DataFrame expressions: no Python runs in tasks, and
documents are never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.expressions import behind, let, pair_hashes, words
from shopflow.llm.flat import sample_by_label
from shopflow.sources.tables import read_table

BUCKETS = 1 << 13
#: most trusted documents whose n-grams make up the target distribution
MOST_TRUSTED = 5000
#: documents below this mean log-likelihood ratio are rejected
LEAST_SCORE = -0.1
WINDOW = 8


def _bucket(*hashes: Column) -> Column:
    """Bucket of a word, or of a word and the next one; behind the last word stands the end of the text."""
    return F.pmod(F.xxhash64(*(F.coalesce(h, F.lit(0)) for h in hashes)), F.lit(BUCKETS)).cast("int")


def _repeated_words(hashes: Column) -> Column:
    """Words in runs of ``WINDOW`` words that the text holds twice or more."""
    def covered(runs: Column) -> Column:
        # equal runs are neighbours after sorting
        places = let(F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), lambda s: F.filter(
            s, lambda e, i: F.coalesce(e["h"] == F.get(s, i - 1)["h"], F.lit(False)) | F.coalesce(e["h"] == F.get(s, i + 1)["h"], F.lit(False))))
        starts = F.sort_array(F.transform(places, lambda e: e["i"]))
        first = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(starts, first, lambda done, i: F.struct(
            (done["n"] + F.least(F.lit(WINDOW), i - done["last"])).alias("n"), i.alias("last")))["n"]

    two = let(hashes, lambda h: pair_hashes(h, behind(h, 1)))
    four = let(two, lambda h: pair_hashes(h, behind(h, 2)))
    eight = let(four, lambda h: pair_hashes(h, behind(h, 4)))
    return let(eight, lambda runs: F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(covered(runs)))


def ngram_weights(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """Log-likelihood ratio of every bucket, trusted documents (ids in ``trusted``) against all documents.

    Counts go to the driver once per bucket. Without trusted documents all ratios are 0.
    """
    marked = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words")).join(
        F.broadcast(trusted.select(F.col(id_col).alias("id"), F.lit(1).alias("trusted")).distinct()), "id", "left")
    pairs = marked.select("trusted", F.explode(F.arrays_zip(
        F.col("words").alias("word"), behind(F.col("words"), 1).alias("next"))).alias("pair"))
    word, following = F.xxhash64("pair.word"), F.when(F.col("pair.next").isNotNull(), F.xxhash64("pair.next"))
    counts = pairs.select("trusted", F.explode(F.array(_bucket(word), _bucket(word, following))).alias("bucket")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("all"), F.count("trusted").alias("trusted")).collect()
    total, target = sum(r["all"] for r in counts), sum(r.trusted for r in counts)
    weights = [0.0] * BUCKETS
    if target:
        for r in counts:
            # one pseudo-count for each bucket, shaped like the corpus
            expected = r["all"] / total
            weights[r.bucket] = math.log((r.trusted + BUCKETS * expected) / (target + BUCKETS) / expected)
    return weights


def judge_quality(docs: DataFrame, weights: list[float], least_score: float = LEAST_SCORE, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``quality``: text measures, ``score``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words, or with more than 30 % of them in
    repeated runs. Null and empty texts have no words, score 0 and fail.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    table = F.split(F.lit(" ".join(f"{w:.5f}" for w in weights)), " ").cast("array<double>")
    lines = F.transform(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), lambda line: F.xxhash64(line))
    ratios = F.transform("_hashes", lambda h, i: F.get(table, _bucket(h)) + F.get(table, _bucket(h, F.get("_hashes", i + 1))))
    score = F.aggregate(ratios, F.lit(0.0), lambda total, x: total + x) / F.greatest(F.lit(1), 2 * F.size("_hashes"))
    measures = F.struct(
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("_hashes")).cast("bigint").alias("n_repeat_words"),
        score.alias("score"))

    def verdict(q: Column) -> Column:
        failed = (q["n_words"] < 20) | (100 * q["n_repeat_words"] > 30 * q["n_words"])
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score")
        return F.struct(*(q[n].alias(n) for n in names), failed.alias("base_failed"), (~failed & (q["score"] >= least_score)).alias("kept"))

    split = docs.drop("quality").withColumn("_words", words(text))
    hashed = split.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    return hashed.withColumn("quality", let(measures, verdict)).drop("_words", "_hashes")


def run_judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and verdict for each document, against documents labelled as good."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    good = read_table(spark, tables_dir, "labels").where("quality = 1")
    weights = ngram_weights(docs, sample_by_label(good, MOST_TRUSTED, label_col="quality"))
    return judge_quality(docs, weights).select("doc_id", "quality.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
