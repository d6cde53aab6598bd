"""Removing passages that repeat across or within documents: seed and extend.

A repeated passage of ``length`` words or more is found in three steps:

1. *Seeds.* Every window of ``length`` words chooses one run of ``SEED_WORDS`` words in
   it as its anchor: the one with the smallest hash (winnowing). Equal windows choose
   equal anchors, so only documents that share an anchor can share a window, and about
   one word in eight is an anchor.
2. *Extension.* An anchor that several documents hold is extended to both sides, over all
   windows that chose it. Where the whole stretch is found in an earlier document, all its
   windows are repeats. The first document with a stretch compares its windows one by one,
   as other stretches may share a part of them.
3. *Maximal repeats.* Windows that already started earlier are merged into maximal spans,
   and the words in them are removed.

All groupings are sums over (hash, document) pairs: no two documents are ever paired, so a
passage that a third of all documents share costs one row for each of them. Documents are
shuffled once; all later steps read the same exchange.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.flat import Words, cover, mix, run_hashes, runs, slices, split_words, text_bytes
from shopflow.sources.tables import read_table

SEED_WORDS = 6


def _anchors(words: Words, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor word chosen by each window starting at ``at``, and the hash of the run at every word."""
    starts = np.arange(max(0, len(words.hashes) - SEED_WORDS + 1))
    seeds = run_hashes(words.hashes, starts, starts + SEED_WORDS)
    best, width, wanted = starts, 1, length - SEED_WORDS + 1
    while width < wanted and len(best):
        step = min(width, wanted - width)
        left, right = best[:-step], best[step:]
        best = np.where(seeds[right] < seeds[left], right, left)
        width += step
    return best[at], seeds


def _window_starts(words: Words, length: int) -> np.ndarray:
    at = np.arange(len(words.hashes))
    return at[np.repeat(words.first[1:], words.counts) - at >= length]


def _within(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Make hashes comparable only inside one text."""
    return hashes ^ mix(texts.astype(np.uint64) + np.uint64(1))


def _again(keys: np.ndarray) -> np.ndarray:
    """Which keys have occurred at an earlier index."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[order[1:][keys[order[1:]] == keys[order[:-1]]]] = True
    return again


def _rows(batch: pa.RecordBatch, texts: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes.view(np.int64)), batch.column("id").take(pa.array(texts))], ["hash", "id"])


def _listed(batch: pa.RecordBatch) -> np.ndarray:
    """The hashes listed beside each text, comparable only inside this text."""
    lists = batch.column("hashes")
    return _within(lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64),
                   np.repeat(np.arange(len(lists)), np.nan_to_num(lists.value_lengths().to_numpy(
                       zero_copy_only=False)).astype(np.int64)))


def _with_list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Only documents that have a list beside them."""
    return (batch.filter(batch.column("hashes").is_valid()) for batch in batches)


def _seeds(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(*text_bytes(batch.column("text")))
            anchors, seeds = _anchors(words, _window_starts(words, length), length)
            anchors = anchors[np.diff(anchors, prepend=-1) != 0]
            texts = words.text_of[anchors]
            new = ~_again(_within(seeds[anchors], texts))
            yield _rows(batch, texts[new], seeds[anchors][new])
    return run


def _stretches(words: Words, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows with one anchor form a stretch.

    Returns the stretch of each window, and the anchor's hash, text and hash of all words of each stretch.
    """
    anchors, seeds = _anchors(words, at, length)
    new = np.diff(anchors, prepend=-1) != 0
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[:len(first)] - 1
    return np.cumsum(new) - 1, seeds[anchors[first]], words.text_of[at[first]], run_hashes(words.hashes, at[first], at[last] + length)


def _extend(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(_with_list(batches)):
            words = split_words(*text_bytes(batch.column("text")))
            _, seeds, texts, hashes = _stretches(words, _window_starts(words, length), length)
            shared = np.isin(_within(seeds, texts), _listed(batch))
            texts, hashes = texts[shared], hashes[shared]
            new = ~_again(_within(hashes, texts))
            yield _rows(batch, texts[new], hashes[new])
    return run


def _compare(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(_with_list(batches)):
            words = split_words(*text_bytes(batch.column("text")))
            at, hashes = words.windows(length)
            stretch, _, texts, whole = _stretches(words, at, length)
            listed = np.isin(_within(whole, texts), _listed(batch))[stretch]
            texts, hashes = words.text_of[at][listed], hashes[listed]
            new = ~_again(_within(hashes, texts))
            yield _rows(batch, texts[new], hashes[new])
    return run


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            words = split_words(data, offsets)
            at, hashes = words.windows(length)
            keys, listed = _within(hashes, words.text_of[at]), _listed(batch)
            stretch, _, texts, whole = _stretches(words, at, length)
            repeated = at[_again(keys) | np.isin(keys, listed) | np.isin(_within(whole, texts), listed)[stretch]]
            gone = cover(repeated, repeated + length, len(words.hashes))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(words.counts), *_spans(words, gone), _join_words(data, offsets, words, ~gone)],
                ["id", "n_words", "n_removed", "removed", "text"])
    return run


def _spans(words: Words, gone: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Removed words of each text, and their maximal spans [start, end) in word positions."""
    starts, ends = runs(gone, words.first)
    base = words.first[words.text_of[starts]] if len(starts) else starts
    total = np.concatenate([[0], np.cumsum(gone)])[words.first]
    spans = pa.StructArray.from_arrays([pa.array(starts - base), pa.array(ends - base)], ["start", "end"])
    return pa.array(np.diff(total)), pa.ListArray.from_arrays(
        pa.array(np.searchsorted(starts, words.first).astype(np.int32)), spans)


def _join_words(data: np.ndarray, offsets: np.ndarray, words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    at = np.flatnonzero(kept)
    texts = words.text_of[at]
    take = cover(words.starts[at], words.ends[at], len(data))
    # a kept word with another one behind it keeps the byte that follows, as its space
    gaps = words.ends[at[:-1][texts[1:] == texts[:-1]]]
    take[gaps] = True
    data = data.copy()
    data[gaps] = ord(" ")
    ends = np.concatenate([[0], np.cumsum(take)])[offsets]
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[take])).cast(pa.string())


def _with_first(pairs: DataFrame) -> DataFrame:
    """(hash, id) pairs with the smallest id of each hash."""
    return pairs.join(pairs.groupBy("hash").agg(F.min("id").alias("first")), "hash")


def remove_repeats(docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word in a run of ``length`` words that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same document.
    Returns one row per document: ``id_col``, ``n_words``, ``n_removed``, ``removed`` (the
    maximal repeated spans as word positions) and ``text`` (the kept words joined by one
    space). Words are what stands between ASCII white space.

    Null and empty texts have no words and give an empty text. Rows with the same id, and
    rows without an id, are compared with themselves and with other ids only.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    pairs, listed = f"hash bigint, id {kind}", F.collect_list("hash").alias("hashes")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    seeds = docs.mapInArrow(_seeds(length), pairs).where("id is not null")
    shared = seeds.groupBy("hash").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("hash")
    seeded = seeds.join(shared, "hash").groupBy("id").agg(listed)

    # left joins all three: inner ones would filter the documents first, and so shuffle them once more
    stretches = _with_first(docs.join(seeded, "id", "left").mapInArrow(_extend(length), pairs))
    opened = stretches.where("id = first").groupBy("id").agg(listed)
    windows = _with_first(docs.join(opened, "id", "left").mapInArrow(_compare(length), pairs))
    later = stretches.unionByName(windows).where("id > first").groupBy("id").agg(listed)

    schema = f"id {kind}, n_words bigint, n_removed bigint, removed array<struct<start:bigint,end:bigint>>, text string"
    return docs.join(later, "id", "left").mapInArrow(_remove(length), schema).withColumnRenamed("id", id_col)


def run_remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text in runs of 20 words, and a digest of what is left."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
