"""Byte-pair encoding of whole texts, and decoding, in batched numpy merge rounds.

The symbols of many words lie in one flat array. Each round looks every neighbouring pair
up by binary search in the sorted pair table, finds the lowest rank within each word, and
merges those pairs in all words at once; words without a pair left drop out. Texts are
normalized and split as the tokenizer's file says, and give the ids its library gives.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shopflow.llm.flat import SLICE_BYTES, slices
from shopflow.llm.token_cache import TokenCache, spread
from shopflow.sources.tables import read_table

NO_RANK = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class Bpe:
    """A byte-level BPE tokenizer with word ends, read from the text of its JSON file.

    Supported files normalize with NFC, white space to blanks and lower case, keep the
    matches of one split pattern, and mark word ends with a suffix.
    """

    def __init__(self, config: str):
        file = json.loads(config)
        steps = [s["type"] for s in file["normalizer"]["normalizers"]]
        split = file["pre_tokenizer"]["pretokenizers"][0]
        if steps != ["NFC", "Replace", "Lowercase"] or not split["invert"] or split["behavior"] != "Removed":
            raise ValueError(f"this tokenizer's text preparation is not supported: {steps}, {split}")
        model = file["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.specials = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.final = np.array([vocab[c + end] for c in letters])
        self.tokens = [""] * (1 + max([*vocab.values(), *self.specials.values()]))
        for token, i in chain(vocab.items(), self.specials.items()):
            self.tokens[i] = token
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, made = (np.array([vocab[x] for x in column]) for column in (*zip(*merges), [a + b for a, b in merges]))
        pairs = left << 32 | right
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks, self.made = pairs[order], order, made
        # a merge whose product takes part in an earlier merge must not run ahead at several places of a word
        first_use = np.full(len(self.tokens), NO_RANK)
        np.minimum.at(first_use, np.concatenate([left, right]), np.tile(np.arange(len(merges)), 2))
        self.at_once = first_use[made] > np.arange(len(merges))

    def _pieces(self, word: str) -> list[str]:
        # the library folds letter by letter, so a final sigma is an ordinary one
        return self.pattern.findall(unicodedata.normalize("NFC", word).replace("Σ", "σ").lower())

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, flat, and the number of ids of each."""
        pieces, special = [], {}
        counts = np.zeros(len(words), np.int64)
        for i, word in enumerate(words):
            if self.special and "<" in word or self.special and self.special.search(word):
                found = []
                for part in self.special.split(word):
                    if part in self.specials:
                        special[len(pieces) + len(found)] = self.specials[part]
                        found.append("\0")
                    else:
                        found += self._pieces(part)
            else:
                found = self._pieces(word)
            counts[i] = len(found)
            pieces += found
        raw = [p.encode() for p in pieces]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols, last = self.inner[data], np.cumsum(sizes) - 1
        symbols[last] = self.final[data[last]]
        if special:
            symbols[last[list(special)]] = list(special.values())
        ids, piece = self.merge(symbols, np.repeat(np.arange(len(raw)), sizes))
        word_of = np.repeat(np.arange(len(words)), counts)
        return ids, np.bincount(word_of[piece], minlength=len(words))

    def merge(self, symbols: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each piece's symbols until no known pair is left; returns the ids and the piece of each."""
        done = []
        while len(symbols):
            keys = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            rank = np.append(np.where((self.pairs[at] == keys) & (piece[:-1] == piece[1:]), self.ranks[at], NO_RANK), NO_RANK)
            first = np.flatnonzero(np.diff(piece, prepend=-1))
            sizes = np.diff(first, append=len(piece))
            best = np.repeat(np.minimum.reduceat(rank, first), sizes)
            over = best == NO_RANK
            done.append((symbols[over], piece[over]))
            merged = np.flatnonzero((rank == best) & ~over)
            merged = merged[self._apart(merged, piece[merged], best[merged])]
            symbols[merged] = self.made[best[merged]]
            over[merged + 1] = True
            symbols, piece = symbols[~over], piece[~over]
        if not done:
            return symbols, piece
        symbols, piece = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(piece, kind="stable")
        return symbols[order], piece[order]

    def _apart(self, at: np.ndarray, piece: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Of equal pairs that overlap, take every other one from the left; of some merges, only a piece's first."""
        index = np.arange(len(at))
        starts = np.diff(at, prepend=-2) != 1
        every_other = (index - np.maximum.accumulate(np.where(starts, index, 0))) % 2 == 0
        return every_other & (self.at_once[rank] | (np.diff(piece, prepend=-1) != 0))

    def decode(self, ids: np.ndarray) -> str:
        """Tokens joined by blanks, as the library does for a file without a decoder."""
        return " ".join([self.tokens[i] for i in ids.tolist()])


_caches: dict[str, tuple[Bpe, TokenCache]] = {}


def _tokenizer(config: str) -> tuple[Bpe, TokenCache]:
    """The tokenizer of this worker, kept between tasks with the words it has met."""
    if config not in _caches:
        bpe = Bpe(config)
        _caches[config] = bpe, TokenCache(bpe.encode_words)
    return _caches[config]


def read_config(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Text of a tokenizer file in ``folder`` (by default the one that TOKENIZER_DIR names), read once by the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, config: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id_col`` and ``ids``, one row per input row; null and empty texts have none."""
    broadcast = docs.sparkSession.sparkContext.broadcast(config)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, cache = _tokenizer(broadcast.value)
        for batch in slices(batches, size=SLICE_BYTES // 2):
            ids, offsets = cache.encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(ids))], ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, config: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for as column ``text_col`` (null ids: empty)."""
    broadcast = tokens.sparkSession.sparkContext.broadcast(config)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, _ = _tokenizer(broadcast.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                lists = part.column(at)
                texts = [bpe.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in lists]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, text_col])

    at = tokens.columns.index(ids_col)
    return tokens.mapInArrow(run, StructType([*tokens.schema.fields, StructField(text_col, StringType())]))


def run_encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, with digests of its ids and of the text they decode to."""
    config = read_config()
    tokens = decode(encode(read_table(spark, tables_dir, "documents"), config), config)
    return tokens.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
