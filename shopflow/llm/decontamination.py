"""Finding passages of benchmark items in training documents with an FM-index.

Each task indexes the documents of its partition shard by shard and searches all benchmark
phrases in them: a phrase is looked up from its last word to its first, narrowing a range
of the sorted suffixes with two rank queries on a wavelet matrix per word, so the search
costs the same however often a phrase occurs. Places come from sampled suffix positions.

A phrase holds only benchmark words, so the shard's text is cut at every other word, and
stretches shorter than the shortest phrase are left out before suffixes are sorted.

Documents are never shuffled and items are searched in blocks of bounded size: only the
places found are merged per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.flat import ALPHANUMERIC, cover, run_hashes, runs, slices, split_words, text_bytes
from shopflow.sources.tables import read_table

#: most bytes of benchmark text that are sent to every task at once
BLOCK_BYTES = 16 << 20
SAMPLE_EVERY = 16


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling; the last symbol must be unique."""
    rank, step = symbols.astype(np.int64), 1
    while True:
        key = rank * (len(rank) + int(rank.max()) + 1) + np.roll(rank, -step)
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(key[order[1:]] != key[order[:-1]])])
        rank[order] = new
        if new[-1] == len(new) - 1:
            return order
        step *= 2


class FmIndex:
    """Counts and locates phrases in a sequence of symbols 0..size-1 whose last symbol is unique."""

    def __init__(self, symbols: np.ndarray, size: int):
        order = sort_suffixes(symbols)
        self.last = symbols[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=size))])
        self.levels = []
        rest = self.last
        for bit in reversed(range(max(1, int(size - 1).bit_length()))):
            on = (rest >> bit & 1).astype(bool)
            ones = np.concatenate([[0], np.cumsum(on)])
            self.levels.append((bit, ones, len(rest) - ones[-1]))
            rest = np.concatenate([rest[~on], rest[on]])
        self.sampled = order % SAMPLE_EVERY == 0
        self.sample_of = np.cumsum(self.sampled) - 1
        self.positions = order[self.sampled]

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The first row of ``symbol`` plus how often it precedes the suffixes above ``row``."""
        low, high = np.zeros_like(row), row
        for bit, ones, zeros in self.levels:
            on = (symbol >> bit & 1).astype(bool)
            low = np.where(on, zeros + ones[low], low - ones[low])
            high = np.where(on, zeros + ones[high], high - ones[high])
        return self.smaller[symbol] + high - low

    def search(self, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that begin with each phrase ``words[start:start + size]``."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.last))
        for step in range(1, int(sizes.max()) + 1):
            at = np.flatnonzero((sizes >= step) & (low < high))
            symbol = words[starts[at] + sizes[at] - step]
            low[at], high[at] = self.step(symbol, low[at]), self.step(symbol, high[at])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row: walk towards the front of the text until a sampled row."""
        rows, walked = rows.copy(), np.zeros(len(rows), np.int64)
        while len(at := np.flatnonzero(~self.sampled[rows])):
            rows[at] = self.step(self.last[rows[at]], rows[at])
            walked[at] += 1
        return self.positions[self.sample_of[rows]] + walked


class Phrases:
    """All windows of ``window`` words of some items; a shorter item is one window.

    Kept as 32-bit places in one flat array of words, as it is sent to every task. Rows that
    share an item's name are one item.
    """

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        words = split_words(*text_bytes(pa.array([t for _, t in items], pa.string())), ALPHANUMERIC, fold=True)
        self.names, item = np.unique(np.array([name for name, _ in items], object), return_inverse=True)
        self.vocabulary, codes = np.unique(words.hashes, return_inverse=True)
        at, owner = np.arange(len(codes)), words.text_of
        sizes = np.minimum(words.counts, window)[owner]
        whole = words.first[1:][owner] - at >= sizes
        at, owner, sizes = at[whole], owner[whole], sizes[whole]
        _, example, inverse = np.unique(run_hashes(words.hashes, at, at + sizes), return_index=True, return_inverse=True)
        self.codes, self.starts, self.sizes = (x.astype(np.int32) for x in (codes, at[example], sizes[example]))
        pairs = np.unique(np.stack([inverse, item[owner]]), axis=1).astype(np.int32)
        self.items, self.first_item = pairs[1], np.searchsorted(pairs[0], np.arange(len(example) + 1)).astype(np.int32)

    def find(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, word position) of every occurrence among words that belong to the texts ``first``."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.starts):
            return nothing
        code = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        starts, ends = runs(self.vocabulary[code] == hashes, first)
        long = ends - starts >= self.sizes.min()
        starts, sizes = starts[long], (ends - starts)[long] + 1
        if not len(starts):
            return nothing
        # the stretches one after another, each closed by a separator of its own; the very last is the smallest
        closing = np.cumsum(sizes) - 1
        origin = np.arange(closing[-1] + 1) + np.repeat(starts - (closing + 1 - sizes), sizes)
        symbols = np.append(code, 0)[origin] + len(starts)
        symbols[closing] = np.append(np.arange(1, len(starts)), 0)
        index = FmIndex(symbols, len(starts) + len(self.vocabulary))
        low, high = index.search(self.codes + len(starts), self.starts, self.sizes)
        found = np.repeat(np.arange(len(low)), high - low)
        rows = np.arange(len(found)) - np.repeat(np.cumsum(high - low) - high, high - low)
        return found, origin[index.locate(rows)]


SPANS = "array<struct<start:bigint,end:bigint>>"


def _search(phrases: Phrases):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            words = split_words(data, offsets, ALPHANUMERIC, fold=True)
            window, at = phrases.find(words.hashes, words.first)
            starts, ends = runs(cover(at, at + phrases.sizes[window], len(words.hashes)), words.first)
            spans = pa.StructArray.from_arrays([pa.array(starts - words.first[words.text_of[starts]]),
                                                pa.array(ends - words.first[words.text_of[starts]])], ["start", "end"])
            # items by text: first each window once per text, then the items that hold it
            pairs = np.unique(np.stack([words.text_of[at], window]), axis=1)
            count = np.diff(phrases.first_item)[pairs[1]]
            item = np.arange(count.sum()) + np.repeat(phrases.first_item[pairs[1]] - np.cumsum(count) + count, count)
            text, item = np.unique(np.stack([np.repeat(pairs[0], count), phrases.items[item]]), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("print"), pa.array(words.counts),
                 pa.ListArray.from_arrays(np.searchsorted(starts, words.first).astype(np.int32), spans),
                 pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(offsets))).astype(np.int32),
                                          pa.array(phrases.names[item], pa.string()))],
                ["id", "print", "n_words", "spans", "items"])
    return run


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which items have a run of ``window`` words in which documents, and where.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared with A-Z as
    a-z. An item with fewer words must occur as a whole. Returns ``id_col``, ``print`` (hash
    of the text), ``n_words``, ``spans`` (the words found, as merged ranges of word positions)
    and ``items`` (ids as strings, sorted), one row per different (id, text).

    Null and empty texts have no words; items without words are never found.
    """
    items = items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where("item is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("print"))
    schema = f"id {docs.schema['id'].dataType.simpleString()}, print bigint, n_words bigint, spans {SPANS}, items array<string>"
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        found.append(docs.mapInArrow(_search(Phrases([(r.item, r.text) for r in rows], window)), schema))
    merged = reduce(DataFrame.unionByName, found).groupBy("id", "print").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.array_sort(F.flatten(F.collect_set("items"))).alias("items"))
    return merged.withColumnRenamed("id", id_col)


def _cut(at: int):
    """Cut the word ranges in the last column out of the text in column ``at``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, spans = batch.columns[:-1], batch.columns[-1]
            data, offsets = text_bytes(columns[at])
            words = split_words(data, offsets, ALPHANUMERIC, fold=True)
            base = np.repeat(words.first[:-1], np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
            start, end = (spans.flatten().field(k).to_numpy() + base for k in (0, 1))
            kept = ~cover(words.starts[start], words.ends[end - 1], len(data))
            ends = np.concatenate([[0], np.cumsum(kept)])[offsets].astype(np.int64)
            cut = pa.LargeStringArray.from_buffers(len(spans), pa.py_buffer(ends), pa.py_buffer(data[kept])).cast(pa.string())
            columns[at] = pc.if_else(columns[at].is_null(), columns[at], cut)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])
    return run


def remove_items(docs: DataFrame, found: DataFrame, text_col: str = "text") -> DataFrame:
    """Cut the passages that ``find_items`` found out of the documents; all other text and columns stay as they are.

    A passage goes from its first to its last word; punctuation around it stays.
    """
    key, spans = (next(c for c in (name + "_" * n for n in range(99)) if c not in docs.columns) for name in ("print", "spans"))
    hit = found.where(F.size("spans") > 0).groupBy(F.col("print").alias(key)).agg(F.first("spans").alias(spans))
    marked = docs.withColumn(key, F.xxhash64(text_col)).join(hit, key, "left").select(*docs.columns, spans)
    return marked.mapInArrow(_cut(docs.columns.index(text_col)), docs.schema)


def run_find_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain 10-word passages of benchmark items, how many words, and of which items."""
    found = find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    positions = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"] - 1)))
    return found.select(
        "doc_id", "n_words", F.size(F.array_distinct(positions)).cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
