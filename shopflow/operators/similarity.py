"""Near-duplicate text detection: word shingles, MinHash signatures and LSH banding.

Everything runs as built-in expressions: shingles are array transformations, kept as 64-bit
hashes so that sets are smaller than their texts, MinHash
signatures one grouped aggregation, bands exploded rows; candidates come from a
self-join on (band, bucket), and each candidate pair is verified with the exact Jaccard
index of the two shingle sets. Texts with identical shingle sets are collapsed before
banding, so exact copies cost one signature and their pairs are produced directly.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.sources.storage import freeze

PRIME = 2147483647  # 2**31 - 1, the modulus of the MinHash hash family


def words_of(text_col: str):
    """Lower-cased words of a text split on white space."""
    return F.filter(F.split(F.lower(F.col(text_col)), r"\s+"), lambda w: w != F.lit(""))


def word_shingles(words_col: str, size: int):
    """Distinct ``size``-word shingles of a word-list column.

    The i-th shingle joins the i-th element of ``size`` shifted copies of the list (a
    lambda that sliced the list itself would copy it once per shingle).
    """
    words = F.col(words_col)
    n = F.greatest(F.size(words) - size + 1, F.lit(1))
    shifted = [F.slice(words, k + 1, n) for k in range(size)]
    zipped = F.arrays_zip(*[s.alias(f"w{k}") for k, s in enumerate(shifted)])
    grams = F.transform(zipped, lambda z: F.concat_ws(" ", *[z[f"w{k}"] for k in range(size)]))
    return F.array_distinct(grams)


def shingle_hashes(shingles: Column) -> Column:
    """64-bit hashes of a list of shingles, the input of ``similar_pairs``."""
    return F.transform(shingles, lambda s: F.xxhash64(s))


def minhash_signatures(sets: DataFrame, key: str, hashes_col: str, n_hashes: int, seed: int) -> DataFrame:
    """(key, _sig): ``n_hashes`` MinHash values per set of 64-bit hashes, from the family (a*x + b) mod p.

    Shingle hashes are exploded and each hash function is one ``min`` aggregate, so the
    work is a single hash aggregation with a partial step before the shuffle.
    """
    rng = random.Random(seed)
    coeffs = [(rng.randrange(1, PRIME), rng.randrange(0, PRIME)) for _ in range(n_hashes)]
    x = F.col("_x").bitwiseAND(F.lit(PRIME))
    exploded = sets.select(key, F.explode(hashes_col).alias("_x"))
    mins = [F.min((x * F.lit(a) + F.lit(b)) % F.lit(PRIME)).alias(f"_m{i}") for i, (a, b) in enumerate(coeffs)]
    return exploded.groupBy(key).agg(*mins).select(key, F.array(*[F.col(f"_m{i}") for i in range(n_hashes)]).alias("_sig"))


def similar_pairs(docs: DataFrame, id_col: str, shingles_col: str, threshold: float, bands: int, rows: int,
                  seed: int = 7) -> DataFrame:
    """Pairs (a, b), a < b, with exact Jaccard similarity >= threshold, found through LSH.

    ``shingles_col`` holds sets of 64-bit hashes and ``id_col`` is unique. A pair with
    similarity s becomes a candidate with probability 1 - (1 - s**rows)**bands.
    """
    # shingle sets are read several times below: materialize them once
    groups = freeze(docs.select(
        F.col(id_col), F.col(shingles_col),
        F.sha2(F.array_sort(F.col(shingles_col)).cast("string"), 256).alias("_set"),
    ), "shingles")
    reps = freeze(groups.groupBy("_set").agg(F.any_value(shingles_col).alias("_sh")), "shingle_sets")
    signed = minhash_signatures(reps, "_set", "_sh", bands * rows, seed)
    banded = signed.select(
        "_set",
        F.posexplode(F.array(*[
            F.xxhash64(F.slice(F.col("_sig"), b * rows + 1, rows)) for b in range(bands)
        ])).alias("_band", "_bucket"),
    )
    x, y = banded.alias("x"), banded.alias("y")
    cand = (
        x.join(y, (F.col("x._band") == F.col("y._band")) & (F.col("x._bucket") == F.col("y._bucket"))
               & (F.col("x._set") < F.col("y._set")))
        .select(F.col("x._set").alias("_sa"), F.col("y._set").alias("_sb"))
        .distinct()
    )
    sa = reps.select(F.col("_set").alias("_sa"), F.col("_sh").alias("_ha"))
    sb = reps.select(F.col("_set").alias("_sb"), F.col("_sh").alias("_hb"))
    scored = cand.join(sa, "_sa").join(sb, "_sb").select(
        "_sa", "_sb",
        (F.size(F.array_intersect("_ha", "_hb")) / F.size(F.array_union("_ha", "_hb"))).alias("similarity"),
    ).where(F.col("similarity") >= threshold)
    members = groups.select("_set", F.col(id_col).alias("_id"))
    ma = members.select(F.col("_set").alias("_sa"), F.col("_id").alias("_a"))
    mb = members.select(F.col("_set").alias("_sb"), F.col("_id").alias("_b"))
    across = scored.join(ma, "_sa").join(mb, "_sb").select("_a", "_b", "similarity")
    within = ma.join(mb, ma["_sa"] == mb["_sb"]).where(F.col("_a") < F.col("_b")).select(
        "_a", "_b", F.lit(1.0).alias("similarity")
    )
    return across.unionByName(within).select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"), "similarity")
