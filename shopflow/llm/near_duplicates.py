"""Groups of nearly identical documents: an inverted join on MinHash coordinates.

1. Each document's set of word shingles becomes a signature of ``COORDINATES`` minima.
   Documents with equal sets are one class from here on.
2. *Posting.* A class is posted under its coordinate-value pairs. Two sets as similar as
   asked agree in ``least_matches`` coordinates or more (all but ``MISSED`` of such pairs at most),
   so each class skips its ``least_matches - 1`` most frequent values and is posted under the
   rest only: two classes that agree often enough still meet. Values that no other class
   has are never posted.
3. *Counting.* Classes that meet count their equal coordinates, and candidates that pass
   are confirmed on their full sets.
4. *Skipping.* Only the connected component of a document is asked for, so classes already
   connected need no comparison. First, each list of postings is compared with one leader,
   the class with the fewest shingles of its own, which is the most typical copy; each round
   merges components. What is then left outside a list's largest component is compared with
   all others in the list, but for pairs that their own shingles or parity bits rule out. A
   group of copies so costs about its size, not its square, and no link is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.flat import Words, mix, run_hashes, slices, split_words, text_bytes
from shopflow.operators.graph import connected_components
from shopflow.sources.storage import freeze
from shopflow.sources.tables import read_table

COORDINATES = 32
#: share of the pairs just as similar as asked that may go unseen
MISSED = 2e-6
LEADER_ROUNDS = 2
#: parity bits of a set, and the 64-bit numbers that hold them
PARITY_BITS = 1 << 10
PARITY_LONGS = PARITY_BITS // 64
_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct shingles of each text, in text order; a short text is one shingle."""
    at, hashes = words.windows(size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    texts = np.concatenate([words.text_of[at], short])
    hashes = np.concatenate([hashes, run_hashes(words.hashes, words.first[short], words.first[short + 1])])
    _, example = np.unique(hashes ^ mix(texts.astype(np.uint64) + np.uint64(1)), return_index=True)
    example = example[np.argsort(texts[example], kind="stable")]
    return texts[example], hashes[example]


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, hashes = _shingles(split_words(*text_bytes(batch.column("text")), fold=True), size)
            counts = np.bincount(texts, minlength=batch.num_rows)
            some = np.flatnonzero(counts)
            first = (np.cumsum(counts) - counts)[some]
            minima = np.zeros((batch.num_rows, COORDINATES), np.int32)
            prints = np.zeros(batch.num_rows, np.uint64)
            if len(some):
                prints[some] = np.add.reduceat(mix(hashes + np.uint64(1)), first)
                for j, factor in enumerate(_FACTORS):
                    minima[some, j] = np.minimum.reduceat(hashes * factor, first) >> np.uint64(33)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts), pa.array(prints.view(np.int64)), pa.ListArray.from_arrays(
                    np.arange(0, minima.size + 1, COORDINATES, dtype=np.int32), pa.array(minima.ravel()))],
                ["id", "n_shingles", "print", "minima"])
    return run


def _parities(texts: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` texts, whether an odd number of its shingles falls to each bit, as 64-bit numbers.

    A shingle of both sets changes no bit between them, so two sets differ in at least as many
    shingles as bits.
    """
    filled, counts = np.unique(texts * PARITY_BITS + (mix(hashes) % np.uint64(PARITY_BITS)).astype(np.int64), return_counts=True)
    bits = np.zeros(n * PARITY_BITS, np.uint8)
    bits[filled] = counts & 1
    return np.packbits(bits).view(np.int64)


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, hashes = _shingles(split_words(*text_bytes(batch.column("text")), fold=True), size)
            offsets = np.searchsorted(texts, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64))), pa.ListArray.from_arrays(
                    np.arange(0, batch.num_rows * PARITY_LONGS + 1, PARITY_LONGS, dtype=np.int32),
                    pa.array(_parities(texts, hashes, batch.num_rows)))],
                ["id", "members", "parity"])
    return run


def least_matches(percent: int) -> int:
    """In how many coordinates two sets ``percent`` % alike agree at least, but for ``MISSED`` of such pairs."""
    p, below, n = percent / 100, 0.0, 0
    while n < COORDINATES and (below := below + comb(COORDINATES, n) * p**n * (1 - p)**(COORDINATES - n)) <= MISSED:
        n += 1
    return n


def _post(classes: DataFrame, matches: int) -> DataFrame:
    """(key, id, minima): each class under the rarer ones of its shared coordinate-value pairs."""
    values = classes.select("id", F.posexplode("minima").alias("at", "value")).select(
        "id", (F.shiftleft(F.col("at").cast("bigint"), 32) + F.col("value")).alias("key"))
    shared = values.groupBy("key").count().where("count > 1")
    ranked = values.join(shared, "key").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("count", "key"))).alias("keys"))
    prefix = ranked.where(F.size("keys") >= matches).select(
        "id", F.explode(F.slice("keys", F.lit(1), F.size("keys") - (matches - 1))["key"]).alias("key"))
    return prefix.join(classes.select("id", "minima"), "id")


def _agree(a: str, b: str, percent: int) -> F.Column:
    """Do two signatures agree in enough coordinates?"""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) >= least_matches(percent)


def _may_link(a: str, b: str, percent: int) -> F.Column:
    """Can two sets be similar enough, given their sizes, the shingles that no other candidate has, and parity bits?"""
    def fits(size: str, own: str, other: str) -> F.Column:
        return 100 * (F.col(size) - F.col(own)) >= percent * (F.col(other) + F.col(own))

    differ = reduce(add, (F.bit_count(F.col(f"{a}parity")[i].bitwiseXOR(F.col(f"{b}parity")[i])) for i in range(PARITY_LONGS)))
    close = (100 + percent) * differ <= (100 - percent) * (F.col(f"{a}size") + F.col(f"{b}size"))
    return fits(f"{a}size", f"{a}own", f"{b}size") & fits(f"{b}size", f"{b}own", f"{a}size") & close


def _measure(sets: DataFrame) -> DataFrame:
    """(id, size, parity, own) of each set; ``own`` counts the shingles found in no other set."""
    single = sets.select("id", F.explode("members").alias("shingle")).groupBy("shingle").agg(
        F.count(F.lit(1)).alias("sets"), F.min("id").alias("id")).where("sets = 1")
    return sets.select("id", F.size("members").alias("size"), "parity").join(
        single.groupBy("id").agg(F.count(F.lit(1)).alias("own")), "id", "left").fillna(0, ["own"])


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose full sets are similar enough."""
    a, b = (sets.select(F.col("id").alias(end), F.col("members").alias(name)) for end, name in (("src", "a"), ("dst", "b")))
    common = F.size(F.array_intersect("a", "b"))
    similar = pairs.join(a, "src").join(b, "dst").where(
        100 * common >= percent * (F.size("a") + F.size("b") - common))
    return similar.select("src", "dst")


def _with_leaders(members: DataFrame, percent: int) -> DataFrame:
    """One candidate pair for each component: with the leader of a list that it shares with another component."""
    order = F.struct((F.col("own") / F.col("size")).alias("rank"), "id", "label", "minima", "size", "own", "parity")
    lists = members.groupBy("key").agg(F.min(order).alias("leader"), F.min("label").alias("low"), F.max("label").alias("high"))
    met = members.join(lists.where("low < high").select("key", "leader"), "key").where("label != leader.label")
    return met.where(_may_link("", "leader.", percent) & _agree("minima", "leader.minima", percent)).groupBy("label").agg(
        F.min(F.struct("leader.rank", F.col("id").alias("src"), F.col("leader.id").alias("dst"))).alias("best")).select("best.src", "best.dst")


def _with_rest(members: DataFrame, percent: int) -> DataFrame:
    """All candidate pairs between a list's largest component and the rest, and within the rest.

    A class needs a partner of at most ``reach / percent`` shingles, as its own ones are missing there.
    Classes that find none in their list, such as pages with one template, are left out before any pair is made.
    """
    members = members.withColumn("reach", 100 * (F.col("size") - F.col("own")) - percent * F.col("own"))
    main = members.groupBy("key", "label").agg(
        F.count(F.lit(1)).alias("count"), F.min("size").alias("least"), F.max("reach").alias("most")).groupBy("key").agg(
        F.max(F.struct("count", "label"))["label"].alias("main"), F.count(F.lit(1)).alias("parts"),
        F.min("least").alias("least"), F.max("most").alias("most")).where("parts > 1")
    split = members.join(main.drop("parts"), "key").where(
        (F.col("reach") >= percent * F.col("least")) & (F.col("most") >= percent * F.col("size")))
    rest = split.where("label != main").select("key", *(F.col(c).alias(f"a_{c}") for c in ("id", "label", "minima", "size", "own", "parity")))
    met = rest.join(split, "key").where((F.col("a_label") != F.col("label")) & ((F.col("label") == F.col("main")) | (F.col("a_id") < F.col("id"))))
    return met.where(_may_link("a_", "", percent) & _agree("a_minima", "minima", percent)).select(
        F.col("a_id").alias("src"), F.col("id").alias("dst")).distinct()


def group_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Connected components of documents whose sets of ``shingle``-word runs are at least ``percent`` % alike.

    Similarity is the size of the intersection over that of the union; A-Z compare as a-z.
    ``percent`` may be 80 or more. Returns ``id_col``, ``n_shingles``, ``component_id`` (the
    smallest id in the component) and ``kept`` (true for that document only).

    Texts without words, null texts and rows without an id are linked with nothing and kept.
    Rows that share an id share a component.
    """
    if percent < 80:
        raise ValueError("signatures are too short to find pairs below 80 percent")
    kind = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = freeze(docs.mapInArrow(_signatures(shingle), f"id {kind}, n_shingles bigint, print bigint, minima array<int>"), "signatures")
    known = signed.where("n_shingles > 0 and id is not null")
    classes = known.groupBy("print", "n_shingles").agg(F.min("id").alias("id"), F.any_value("minima").alias("minima"))
    posted = freeze(_post(classes, least_matches(percent)), "postings")
    members = posted.select("id").distinct()
    sets = freeze(docs.join(members, "id").mapInArrow(_sets(shingle), f"id {kind}, members array<bigint>, parity array<bigint>"), "shingles")

    posted = freeze(posted.join(_measure(sets).distinct(), "id"), "postings")

    labels, links = members.select(F.col("id").alias("node"), F.col("id").alias("label")), None
    for candidates in [_with_leaders] * LEADER_ROUNDS + [_with_rest]:
        found = _confirm(candidates(posted.join(labels.withColumnRenamed("node", "id"), "id"), percent), sets, percent)
        links = freeze(found if links is None else links.unionByName(found), "links")
        labels = connected_components(members.select(F.col("id").alias("node")), links)

    grouped = classes.select("print", "n_shingles", F.col("id").alias("node")).join(labels, "node", "left").select(
        "print", "n_shingles", F.coalesce("label", "node").alias("component_id"))
    out = signed.join(grouped, ["print", "n_shingles"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), component).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def run_group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, with one document kept of each."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, percent=85)
