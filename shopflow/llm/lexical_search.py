"""Ranked search for words: the best documents of the whole table for each of many queries.

A document's score for a query is an inner product. The query holds a weight for each of its
terms, rare ones more; the document holds an impact for each, which grows with how often the
term occurs and shrinks with the document's length. Most documents can't reach a query's best
ten, and lengths of vectors show it: an inner product is at most the product of both lengths
(Cauchy-Schwarz). Documents are therefore taken in buckets, longest vectors first. A bucket is
skipped for all queries that it can't reach, and inside it the impacts of a query's heaviest
terms bound what the rest can add. What survives is scored again exactly, in integers.

Documents are never shuffled. Their terms are counted once and stored; each task ranks its own
documents and returns its best for each query. Queries are searched in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.flat import ALPHANUMERIC, slices, split_words, text_bytes
from shopflow.sources.storage import freeze
from shopflow.sources.tables import read_table

#: most bytes of query text that are sent to every task at once
BLOCK_BYTES = 4 << 20
#: documents in a bucket of vectors of similar length
BUCKET = 1024
#: heaviest terms of a query that are looked at before the rest
HEAVIEST = 4
#: most (query, document) pairs whose bounds are held at once
PAIRS = 1 << 21


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions start, start + 1, ... of several ranges, one after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Queries:
    """The different terms of each query, as places in a sorted vocabulary."""

    def __init__(self, texts: list[list[str | None]]):
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        words = split_words(*text_bytes(pa.array([x for t in texts for x in t], pa.string())), ALPHANUMERIC, fold=True)
        self.vocabulary, term = np.unique(words.hashes, return_inverse=True)
        pairs = np.unique(np.stack([owner[words.text_of], term]), axis=1)
        self.query, self.term, self.size = pairs[0], pairs[1], len(texts)

    def weigh(self, holding: np.ndarray, documents: int) -> None:
        """Set the terms' weights from the number of documents that hold each, and order every query by them."""
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        order = np.lexsort((-self.weights[self.term], self.query))
        self.term = self.term[order]
        self.first = np.searchsorted(self.query, np.arange(self.size + 1))
        squares = np.concatenate([[0], np.cumsum(self.weights[self.term].astype(float) ** 2)])
        self.heavy = np.minimum(self.first[:-1] + HEAVIEST, self.first[1:])
        self.length = np.sqrt(squares[self.first[1:]] - squares[self.first[:-1]])
        self.rest = np.sqrt(np.maximum(0, squares[self.first[1:]] - squares[self.heavy]))


class Bucket:
    """Impacts of some documents, by document and by term."""

    def __init__(self, terms: np.ndarray, impacts: np.ndarray, sizes: np.ndarray, vocabulary: int):
        self.size = len(sizes)
        doc = np.repeat(np.arange(self.size), sizes)
        order = np.argsort(terms, kind="stable")
        self.doc, self.impacts = doc[order], impacts[order]
        self.first = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.key = terms[order] * self.size + self.doc

    def bounds(self, queries: Queries, chosen: np.ndarray, longest: np.ndarray) -> np.ndarray:
        """The most that each document can score for each chosen query, given the documents' vector lengths."""
        heavy = queries.heavy[chosen] - queries.first[chosen]
        term = queries.term[_ranges(queries.first[chosen], heavy)]
        found = self.first[term + 1] - self.first[term]
        at = _ranges(self.first[term], found)
        row = np.repeat(np.repeat(np.arange(len(chosen)), heavy), found)
        known = np.bincount(row * self.size + self.doc[at], self.impacts[at] * np.repeat(queries.weights[term], found).astype(float),
                            len(chosen) * self.size)
        return known.reshape(len(chosen), self.size) + queries.rest[chosen][:, None] * longest

    def scores(self, queries: Queries, query: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Exact score of each pair of a query and a document."""
        sizes = (queries.first[1:] - queries.first[:-1])[query]
        term = queries.term[_ranges(queries.first[query], sizes)]
        key = term * self.size + np.repeat(doc, sizes)
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        part = np.where(self.key[at] == key, self.impacts[at] * queries.weights[term], 0)
        total = np.concatenate([[0], np.cumsum(part)])
        ends = np.cumsum(sizes)
        return total[ends] - total[ends - sizes]


class Best:
    """The ``k`` best (score, id) of each query so far; equal scores by ascending id."""

    def __init__(self, queries: int, k: int, least: np.ndarray):
        self.k, self.least = k, least.copy()
        self.query, self.score, self.id = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.score, self.id = (x[rank < self.k] for x in (query, score, ids))
        full = rank == self.k - 1
        self.least[query[full]] = np.maximum(self.least[query[full]], score[full])


def _count_terms(vocabulary: np.ndarray):
    """For each document its number of terms, and which terms of ``vocabulary`` it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(*text_bytes(batch.column("text")), ALPHANUMERIC, fold=True)
            at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
            known = vocabulary[at] == words.hashes
            pairs, times = np.unique(words.text_of[known] * len(vocabulary) + at[known], return_counts=True)
            offsets = pa.array(np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(words.counts), pa.ListArray.from_arrays(offsets, pa.array((pairs % len(vocabulary)).astype(np.int32))),
                pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))], ["id", "n", "terms", "times"])
    return run


def _rank(queries: Queries, documents: int, length: int, k: int, least: np.ndarray, most: int | None = None):
    """Best documents of a task for each query; with ``most``, of its first so many documents only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, seen = Best(queries.size, k, least), 0
        for batch in batches:
            if most is not None:
                batch = batch.slice(0, max(0, most - seen))
                seen += batch.num_rows
            if not batch.num_rows:
                continue
            terms, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            ids, n = batch.column("id").to_numpy(), batch.column("n").to_numpy()
            sizes = batch.column("terms").value_lengths().to_numpy().astype(np.int64)
            first = np.cumsum(sizes) - sizes
            share = 10 + 90 * n * documents // length
            impacts = 1000000000 * times // (1000 * times + 8 * np.repeat(share, sizes))
            squares = np.concatenate([[0], np.cumsum(impacts.astype(float) ** 2)])
            # rounding must never make a bound too small
            vector = np.sqrt(squares[first + sizes] - squares[first]) * (1 + 1e-9) + 1
            order = np.argsort(-vector, kind="stable")
            for start in range(0, len(order), BUCKET):
                docs = order[start:start + BUCKET]
                reached = np.flatnonzero((queries.length * vector[docs[0]] >= best.least) & (queries.length > 0))
                if not len(reached):
                    continue
                at = _ranges(first[docs], sizes[docs])
                bucket = Bucket(terms[at], impacts[at], sizes[docs], len(queries.vocabulary))
                for some in np.array_split(reached, -(-len(reached) * len(docs) // PAIRS)):
                    query, doc = np.nonzero(bucket.bounds(queries, some, vector[docs]) >= np.maximum(1, best.least[some])[:, None])
                    if len(query):
                        score = bucket.scores(queries, some[query], doc)
                        hit = score > 0
                        best.add(some[query][hit], score[hit], ids[docs[doc]][hit])
        yield pa.RecordBatch.from_arrays([pa.array(best.query), pa.array(best.id), pa.array(best.score)], ["query", "id", "score"])
    return run


def _search(docs: DataFrame, texts: list[list[str | None]], k: int) -> DataFrame | None:
    """(query, id, score, rank) of the best documents for each of a block of queries."""
    queries = Queries(texts)
    if not len(queries.vocabulary):
        return None
    terms = freeze(docs.mapInArrow(_count_terms(queries.vocabulary), "id bigint, n bigint, terms array<int>, times array<int>"), "terms")
    documents, length = terms.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not length:
        return None
    # one number for each term of the block reaches the driver
    holding = np.zeros(len(queries.vocabulary), np.int64)
    for term, count in terms.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = count
    queries.weigh(holding, documents)
    kind, least = "query bigint, id bigint, score bigint", np.zeros(queries.size, np.int64)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    terms = terms.where(F.col("id").isNotNull() & (F.size("terms") > 0))
    # the k-th best of a few documents of each task is a first bar for all; one number for each query reaches the driver
    trial = terms.mapInArrow(_rank(queries, documents, length, k, least, BUCKET), kind).withColumn("rank", F.row_number().over(order))
    for query, score in trial.where(F.col("rank") == k).select("query", "score").collect():
        least[query] = score
    found = terms.mapInArrow(_rank(queries, documents, length, k, least), kind)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_col``, rank, ``id_col``, score.

    Terms are runs of ASCII letters, digits and non-ASCII characters, compared with A-Z as a-z.
    Document ids are whole numbers; documents without one are never found, but count in the
    statistics. Equal scores go by ascending id, and a repeated row ranks once for each copy.
    Rows that share an item id are one item with the terms of all. Null and empty texts have no terms.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    spark, found = docs.sparkSession, []
    schema = f"item {items.schema['item'].dataType.simpleString()}, query bigint"
    for block in range(blocks):
        texts: dict = {}
        for item, text in items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect():
            texts.setdefault(item, []).append(text)
        ranked = _search(docs, list(texts.values()), k)
        if ranked is not None:
            found.append(ranked.join(F.broadcast(spark.createDataFrame([(x, i) for i, x in enumerate(texts)], schema)), "query"))
    if not found:
        found.append(spark.createDataFrame([], f"{schema}, rank int, id bigint, score bigint"))
    return reduce(DataFrame.unionByName, found).select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def run_search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
