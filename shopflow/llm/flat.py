"""Words of many texts as flat numpy arrays.

Python tasks receive documents in Arrow batches. Looping over words in Python would cost
about a microsecond each, so the operators here work on the UTF-8 bytes of many texts at
once: a 256-entry table tells which bytes belong to words, and a polynomial hash over a
running sum gives every word, and every run of words, a 64-bit fingerprint without
creating a single Python string.

Hashes are equal on every machine and in every batch, so they can be joined on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

#: working arrays take about thirty times as much, in every worker
SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def byte_class(outside: str) -> np.ndarray:
    """Which of the 256 bytes belong to words: all but those of ``outside`` (Latin-1 code points)."""
    table = np.ones(256, bool)
    table[list(outside.encode("latin-1"))] = False
    return table


#: words are separated by space, tab, line feed, vertical tab, form feed and carriage return
SPACED = byte_class(" \t\n\v\f\r")
#: words are ASCII letters and digits and everything beyond ASCII
ALPHANUMERIC = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _BYTES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]


def _power(base: int, n: int) -> np.ndarray:
    """The powers 0..n-1 of ``base`` modulo 2**64; kept for slices of the usual size."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= SLICE_BYTES + 1:
            _powers[base] = known
    return known[:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run ``values[start:end]``; equal runs get equal hashes wherever they stand."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_INVERSE, len(values) + 1)[starts])


def runs(mask: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of True; a run never crosses an index in ``first``."""
    edge = np.zeros(len(mask) + 1, bool)
    edge[first] = True
    before, after = np.concatenate([[False], mask]), np.concatenate([mask, [False]])
    return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))


def cover(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the ranges [start, end)."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


@dataclass
class Words:
    """The words of several texts. ``first[i]:first[i+1]`` are the words of text i."""

    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start index and hash of every run of ``size`` words that lies within one text."""
        at = np.arange(max(0, len(self.hashes) - size + 1))
        left = np.repeat(self.first[1:], self.counts)[:len(at)] - at
        at = at[left >= size]
        return at, run_hashes(self.hashes, at, at + size)


def split_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = SPACED, fold: bool = False) -> Words:
    """Find the words of the texts ``data[offsets[i]:offsets[i+1]]``; ``fold`` treats A-Z as a-z."""
    starts, ends = runs(inside[data], offsets)
    hashes = run_hashes((_FOLDED if fold else _BYTES)[data], starts, ends)
    return Words(np.searchsorted(starts, offsets), starts, ends, hashes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of an Arrow string column; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold about ``size`` bytes; a longer text stands alone.

    Workers serve many tasks, so memory that this one no longer needs is given back at its end.
    """
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
            yield batch.slice(start, min(end, batch.num_rows) - start)
            start = end
    pa.default_memory_pool().release_unused()


def add_column(docs: DataFrame, name: str, kind: DataType, compute: Callable[[pa.Array], pa.Array],
               text_col: str = "text", keep: list[str] | None = None, size: int = SLICE_BYTES) -> DataFrame:
    """``docs`` with one more column computed from the text, in Arrow batches and without a shuffle.

    A column already called ``name`` is replaced. ``keep`` names the columns to return
    (default: all), so that texts need not travel back. ``size`` is about how many bytes of
    text are computed at once.
    """
    docs = docs.drop(name)
    keep = docs.columns if keep is None else keep
    at = [docs.columns.index(c) for c in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, size):
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in at), compute(batch.column(text_col))], [*keep, name])

    return docs.mapInArrow(run, StructType([*(docs.schema[c] for c in keep), StructField(name, kind)]))


def sample_by_label(rows: DataFrame, most: int, id_col: str = "doc_id", label_col: str = "label") -> DataFrame:
    """At most ``most`` rows (id, label) of each label, chosen by a hash of the id; rows without either are left out."""
    rows = rows.select(F.col(id_col).alias(id_col), F.col(label_col).alias(label_col)).dropna()
    labels = sorted(r[0] for r in rows.select(label_col).distinct().collect())
    parts = [rows.where(F.col(label_col) == x).orderBy(F.xxhash64(id_col), id_col).limit(most) for x in labels]
    return reduce(DataFrame.unionByName, parts, rows.limit(0))
