"""Encoding each distinct word of a task once.

Byte-pair tokenizers that split at white space give a word the same ids wherever it
stands. Corpora repeat most words, so a worker keeps the ids of the words it has met and
copies them with numpy; only new words reach the tokenizer.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from shopflow.llm.flat import split_words, text_bytes

#: words kept by a worker; beyond it the cache starts afresh (about 100 MB)
MOST_WORDS = 2_000_000


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices of all ranges [start, start + size), one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class TokenCache:
    """``encode`` turns a list of words into all their ids, flat, and the number of ids of each word."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = MOST_WORDS):
        self.encode_words, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts, self.sizes, self.ids = (np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32))

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, sizes = self.encode_words(words)
        at = np.searchsorted(self.hashes, hashes)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.hashes, self.starts, self.sizes = (
            np.insert(old, at, new) for old, new in ((self.hashes, hashes), (self.starts, starts), (self.sizes, sizes)))
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, flat, and the offsets at which each text's ids begin."""
        data, offsets = text_bytes(texts)
        words = split_words(data, offsets)
        distinct, example, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, distinct), max(0, len(self.hashes) - 1))
        new = np.flatnonzero(self.hashes[at] != distinct) if len(self.hashes) else np.arange(len(distinct))
        if len(new) and len(self.hashes) + len(new) > self.most:
            # these texts need all their words at once, even if they are more than the cache should keep
            self._clear()
            new = np.arange(len(distinct))
        if len(new):
            raw = data.tobytes()
            self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(
                words.starts[example[new]].tolist(), words.ends[example[new]].tolist())])
        at = np.searchsorted(self.hashes, distinct)[inverse]
        sizes = self.sizes[at].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[spread(self.starts[at], sizes)], total[words.first]
