"""Toxic spans and document scores from a linear-chain conditional random field.

Every word is toxic or not, depending on its letters and on its neighbours. The field is
trained on labelled words: labels come per document, so the words of toxic documents that
hardly occur in clean ones are labelled toxic, by whole word or by beginning (inflected and
disguised forms share one). Forward and backward messages give every word's probability;
a document's score follows from the number and share of toxic words to be expected.

Messages of two states are one number, their ratio, and a step is a linear fraction of it.
Long rows of steps are therefore cut into pieces that numpy runs side by side.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from shopflow.llm.flat import ALPHANUMERIC, Words, add_column, mix, run_hashes, runs, sample_by_label, split_words, text_bytes
from shopflow.sources.tables import read_table

#: most labelled documents of each class that are used for training
PER_CLASS = 1000
#: UTF-8 bytes beyond which a document is not used for training
LONGEST = 1 << 15
#: words whose messages are held at once in training
PIECE = 1 << 16
#: bytes at the beginning of a word that are features, beside the whole word
BEGINNINGS = (4, 5, 6)
BUCKETS = 1 << 18
#: bytes of text that a task tags at once; a byte takes some 80 bytes of memory while it does
SLICE_BYTES = 1 << 19
STEPS = 30
#: a word or beginning must stand at as many different places as this share of the toxic documents to be labelled toxic
LEAST_SHARE = 0.025


def chain(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """All u[t] = (a[t] u[t-1] + b[t]) / (c[t] u[t-1] + d[t]), from u[-1] = 0, for positive coefficients."""
    n = len(a)
    length = max(1, int(np.sqrt(n)))
    pieces = -(-n // length)
    # padded with steps that change nothing, then one row for each position in a piece
    a, b, c, d = (np.concatenate([x, np.full(pieces * length - n, fill)]).reshape(pieces, length).T.copy()
                  for x, fill in ((a, 1.0), (b, 0.0), (c, 0.0), (d, 1.0)))
    p, q, r, s = np.ones(pieces), np.zeros(pieces), np.zeros(pieces), np.ones(pieces)
    for i in range(length):
        p, q, r, s = a[i] * p + b[i] * r, a[i] * q + b[i] * s, c[i] * p + d[i] * r, c[i] * q + d[i] * s
        size = p + q + r + s
        p, q, r, s = p / size, q / size, r / size, s / size
    u = np.zeros(pieces)
    for i, (pi, qi, ri, si) in enumerate(zip(p[:-1].tolist(), q.tolist(), r.tolist(), s.tolist())):
        u[i + 1] = (pi * u[i] + qi) / (ri * u[i] + si)
    out = np.empty((length, pieces))
    for i in range(length):
        out[i] = u = (a[i] * u + b[i]) / (c[i] * u + d[i])
    return out.T.ravel()[:n]


def _words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words without regard to case, and the feature buckets of each."""
    data, offsets = text_bytes(texts)
    data = data.copy()
    # accented capitals of Western European languages are one step of 32 below their small letters
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    data[capital] += 32
    upper = (data >= ord("A")) & (data <= ord("Z"))
    data[upper] += 32
    words = split_words(data, offsets, ALPHANUMERIC)
    values = data.astype(np.uint64) + np.uint64(1)
    hashes = [words.hashes] + [run_hashes(values, words.starts, np.minimum(words.starts + n, words.ends)) + np.uint64(n) for n in BEGINNINGS]
    return words, np.stack([mix(h) >> np.uint64(64 - 18) for h in hashes]).astype(np.int64)


@dataclass
class ToxicityModel:
    """``weights`` of the features; ``steps[i, j]`` is the weight of state j after state i, ``start`` of a toxic first word.

    ``scale`` turns the expected number of toxic words, and their share, into a document's score.
    """

    weights: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS))
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    start: float = -12.0
    scale: np.ndarray = field(default_factory=lambda: np.array([0.0, 3.0, 0.0]))

    def odds(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Evidence of each word and its forward and backward message, all as odds of the toxic state."""
        own = np.exp(np.clip(self.weights[features].sum(axis=0) + self.start, -30, 30))
        m = np.exp(self.steps)
        opening, closing = np.zeros(len(own), bool), np.zeros(len(own), bool)
        filled = np.flatnonzero(np.diff(first))
        opening[first[filled]] = closing[first[filled + 1] - 1] = True
        forward = chain(np.where(opening, 0, own * m[1, 1]), np.where(opening, own, own * m[0, 1]),
                        np.where(opening, 0, m[1, 0]), np.where(opening, 1, m[0, 0]))
        after = np.append(own[1:], 1)
        backward = chain(*(x[::-1] for x in (
            np.where(closing, 0, after * m[1, 1]), np.where(closing, 1, m[1, 0]),
            np.where(closing, 0, after * m[0, 1]), np.where(closing, 1, m[0, 0]))))[::-1]
        return own, forward, backward

    @staticmethod
    def _amounts(odds: np.ndarray, first: np.ndarray) -> np.ndarray:
        """For each text: 1, and the logarithms of its expected number of toxic words and of their share."""
        # the faint doubt about ordinary words must not add up in long texts
        likely = np.where(odds > 0.01, odds / (1 + odds), 0)
        expected = np.diff(np.concatenate([[0], np.cumsum(likely)])[first])
        return np.stack([np.ones(len(expected)), np.log(np.maximum(expected, 0) + 0.05),
                         np.log(np.maximum(expected, 0) / np.maximum(1, np.diff(first)) + 1e-4)], axis=1)

    def tag(self, texts: pa.Array) -> pa.Array:
        words, features = _words(texts)
        if not len(words.hashes):
            score, spans = np.zeros(len(texts)), (words.starts, words.ends, np.zeros(len(texts) + 1, np.int32))
        else:
            _, forward, backward = self.odds(features, words.first)
            odds = forward * backward
            score = np.where(words.counts > 0, 1 / (1 + np.exp(-(self._amounts(odds, words.first) @ self.scale))), 0)
            first, last = runs(odds >= 1, words.first)
            _, offsets = text_bytes(texts)
            base = offsets[words.text_of[first]]
            spans = words.starts[first] - base, words.ends[last - 1] - base, np.searchsorted(first, words.first).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(np.clip(score, 0, 1)), pa.ListArray.from_arrays(
            spans[2], pa.StructArray.from_arrays([pa.array(spans[0]), pa.array(spans[1])], ["start", "end"]))], ["score", "spans"])


def _describe(texts: pa.Array) -> pa.Array:
    """For training: five 32-bit numbers for each word of each text, its feature buckets and a hash of its neighbours."""
    words, features = _words(texts)
    first = words.first[:-1][words.counts > 0]
    before, after = np.roll(words.hashes, 1), np.roll(words.hashes, -1)
    before[first] = after[first - 1] = 0
    rows = np.concatenate([features, (mix(before * np.uint64(3) + after) >> np.uint64(32))[None].astype(np.int64)]).astype(np.uint32)
    return pa.array([rows[:, a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:])], pa.binary())


def _label_words(features: np.ndarray, places: np.ndarray, bad: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The toxic words of toxic documents, and the features that tell them: common there, hardly found in clean ones.

    ``bad`` marks the words of toxic documents. Features count once for every pair of
    neighbours they stand between, so a sentence that many copies of one toxic document
    repeat proves nothing about its other words.
    """
    found = np.zeros((2, BUCKETS))
    for row in features:
        _, example = np.unique(row.astype(np.uint64) << np.uint64(32) | places, return_index=True)
        for i in (0, 1):
            found[i] += np.bincount(row[example[bad[example] == i]], minlength=BUCKETS)
    clean, toxic_share = found[0] / max(1, (~bad).sum()), found[1] / bad.sum()
    telling = (found[1] >= max(4, LEAST_SHARE * toxic.sum())) & (toxic_share > 20 * clean)
    return bad & telling[features].any(axis=0), telling


def _slopes(model: ToxicityModel, features: np.ndarray, first: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """How the likelihood of the labels ``y`` changes with the weights, the steps and the start."""
    own, forward, backward = model.odds(features, first)
    odds = forward * backward
    error = y - odds / (1 + odds)
    inner = np.ones(len(y), bool)
    inner[first[:-1]] = False
    inner = np.flatnonzero(inner)
    left, right = y[inner - 1], y[inner]
    seen = np.array([[(~left & ~right).sum(), (~left & right).sum()], [(left & ~right).sum(), (left & right).sum()]], float)
    m, before, here = np.exp(model.steps), forward[inner - 1], own[inner] * backward[inner]
    joint = np.array([[np.full(len(inner), m[0, 0]), m[0, 1] * here], [before * m[1, 0], before * m[1, 1] * here]])
    return sum(np.bincount(row, error, BUCKETS) for row in features), seen - (joint / joint.sum(axis=(0, 1))).sum(axis=2), error.sum()


def fit(texts: list[bytes], toxic: np.ndarray, rounds: int = STEPS) -> ToxicityModel:
    """Maximize the likelihood of the labelled words by adaptive gradient steps.

    ``texts`` come from ``_describe``. Slopes are added up over pieces of some documents each,
    so that only the texts' 32-bit numbers are held at once.
    """
    model = ToxicityModel()
    texts, toxic = [t for t in texts if t], toxic[[bool(t) for t in texts]]
    if not toxic.any():
        return model
    words = np.concatenate([np.frombuffer(t, np.uint32).reshape(len(BEGINNINGS) + 2, -1) for t in texts], axis=1)
    features, sizes = words[:-1].view(np.int32), np.array([len(t) for t in texts]) // (4 * len(words))
    first = np.concatenate([[0], np.cumsum(sizes)])
    y, telling = _label_words(features, words[-1], np.repeat(toxic, sizes), toxic)
    # each piece starts with the first document behind a multiple of its size
    cuts = np.unique(np.append(np.searchsorted(first, np.arange(0, first[-1], PIECE)), len(texts)))
    pieces = [(features[:, first[a]:first[b]], first[a:b + 1] - first[a], y[first[a]:first[b]]) for a, b in zip(cuts[:-1], cuts[1:])]
    # only telling features carry weight, so a word never seen counts like any clean word
    weight_size, step_size, start_size = np.full(BUCKETS, 1e-3), np.full((2, 2), 1e-3), 1e-3
    for _ in range(rounds):
        slope, slope_steps, slope_start = -0.01 * model.weights, -0.01 * model.steps, 0.0
        for piece in pieces:
            a, b, c = _slopes(model, *piece)
            slope, slope_steps, slope_start = slope + telling * a, slope_steps + b, slope_start + c
        weight_size, step_size, start_size = weight_size + slope ** 2, step_size + slope_steps ** 2, start_size + slope_start ** 2
        model.weights = model.weights + slope / np.sqrt(weight_size)
        model.steps = model.steps + 0.5 * slope_steps / np.sqrt(step_size)
        model.start += 0.5 * slope_start / np.sqrt(start_size)
    amounts = []
    for part, starts, _ in pieces:
        _, forward, backward = model.odds(part, starts)
        amounts.append(model._amounts(forward * backward, starts))
    model.scale = _fit_scores(np.concatenate(amounts), toxic)
    return model


def _fit_scores(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-(x @ w)))
        slope = x.T @ (toxic - p) / len(x) - 1e-3 * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + 1e-3 * np.eye(len(w)), slope)
    return w


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> ToxicityModel:
    """Learn from at most ``per_class`` toxic and as many clean documents of up to ``LONGEST`` bytes.

    Only numbers for each of their words go to the driver. Without a toxic document to learn
    from, everything scores near 0.
    """
    sample = F.broadcast(sample_by_label(labels, per_class, id_col, label_col))
    known = docs.select(id_col, text_col).where(F.octet_length(text_col) <= LONGEST).join(sample, id_col)
    rows = add_column(known, "words", BinaryType(), _describe, text_col, [id_col, label_col], SLICE_BYTES).collect()
    rows.sort(key=lambda r: (r[0], r[2]))
    return fit([r[2] for r in rows], np.array([r[1] == 1 for r in rows], bool))


def tag_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a column ``toxicity``: ``score`` (0 to 1) and ``spans``, the toxic words as UTF-8 byte ranges.

    Null and empty texts score 0. ``keep`` names the columns to return (default: all).
    """
    kind = StructType.fromDDL("score double, spans array<struct<start:bigint,end:bigint>>")
    return add_column(docs, "toxicity", kind, model.tag, text_col, keep, SLICE_BYTES)


def run_score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labels by a checksum of their document ids."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = tag_toxic(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "toxicity.score", (F.col("toxicity.score") >= 0.7).cast("int").alias("predicted"))
