"""Language identification in two steps: the family first, then the language within it.

Linear support vector machines on letter trigrams decide. Families are separated one
against the rest; within a family there is one machine for every two languages, trained on
these two alone, so that close relatives are told apart by what differs between them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructType

from shopflow.llm.flat import add_column, byte_class, sample_by_label, text_bytes
from shopflow.sources.tables import read_table

#: ISO 639-1 codes by language family; a language that is not listed is a family of its own
FAMILIES = {
    "germanic": "en de nl sv da no is af", "romance": "fr es it pt ro ca gl", "slavic": "ru uk pl cs sk bg sr hr sl",
    "uralic": "fi et hu", "turkic": "tr az kk uz", "indic": "hi bn mr ur pa",
}
#: most labelled documents of each language that are used for training
PER_LANGUAGE = 400
BUCKETS = 1 << 12
UNKNOWN = "und"
_LETTERS = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalpha()))
_FOLDED = np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.uint32) * _LETTERS


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for each byte, of the three letters (or gaps) that start there; BUCKETS at the end of a text."""
    data, offsets = text_bytes(texts)
    letters = np.concatenate([_FOLDED[data], np.zeros(2, np.uint32)])
    codes = (letters[:-2] << np.uint32(16) | letters[1:-1] << np.uint32(8) | letters[2:]) * np.uint32(2654435761)
    buckets = (codes >> np.uint32(20)).astype(np.int64)
    ends = offsets[1:][np.diff(offsets) > 1]
    buckets[ends - 1] = buckets[ends - 2] = BUCKETS
    buckets[offsets[1:][np.diff(offsets) == 1] - 1] = BUCKETS
    return buckets, offsets


def _profile(texts: pa.Array) -> pa.Array:
    """Share of each trigram bucket in each text."""
    buckets, offsets = _trigrams(texts)
    rows = [np.bincount(buckets[a:b], minlength=BUCKETS + 1)[:BUCKETS] / max(1, b - a - 2) for a, b in zip(offsets[:-1], offsets[1:])]
    return pa.array([r.astype(np.float32) for r in rows], pa.list_(pa.float32()))


def _train_machine(x: np.ndarray, y: np.ndarray, steps: int = 200, penalty: float = 1e-3) -> np.ndarray:
    """Weights and bias (last) of a linear SVM with squared hinge loss, by accelerated gradient descent; y is -1 or 1."""
    y = y.astype(np.float32)
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = v = np.zeros(x.shape[1], np.float32)
    rate = np.float32(1 / (2 * (np.square(x).sum(axis=1) * share).sum() + penalty))
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ v))
        new = v + rate * (2 * ((share * y * slack) @ x) - np.float32(penalty) * v)
        v, w = new + np.float32(step / (step + 3)) * (new - w), new
    return w


@dataclass
class LanguageModel:
    """Names and weights of all machines: each family against the rest, then pairs of languages."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        if not self.families:
            return pa.array([{"lang": UNKNOWN, "score": 0.0}] * len(texts), pa.struct([("lang", pa.string()), ("score", pa.float64())]))
        buckets, offsets = _trigrams(texts)
        n = np.maximum(1, np.diff(offsets) - 2)
        margins = {}
        names = [*self.families, *self.pairs] if len(self.families) > 1 else self.pairs
        for name, w, b in zip(names, self.weights, self.bias):
            total = np.concatenate([[0.0], np.cumsum(w[buckets], dtype=np.float64)])[offsets]
            margins[name] = np.diff(total) / n + b
        sure = lambda margin: 1 / (1 + np.exp(-4 * np.clip(margin, -50, 50)))
        families = np.array([margins.get(f, np.ones(len(n))) for f in self.families])
        chosen = families.argmax(axis=0)
        languages, scores = np.full(len(n), UNKNOWN, object), np.zeros(len(n))
        for i, members in enumerate(self.families.values()):
            # a language wins by its duels, then by its closest one
            duels = np.array([[margins[a, b] if (a, b) in margins else -margins[b, a] for b in members if b != a]
                              or [np.full(len(n), 50.0)] for a in members])
            rank = (duels > 0).sum(axis=1) + 0.99 * sure(duels.min(axis=1))
            best, own = rank.argmax(axis=0), chosen == i
            languages[own] = np.array(members, object)[best[own]]
            closest = duels.min(axis=1)[best, np.arange(len(n))]
            scores[own] = (sure(families[i]) * sure(closest))[own]
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores.round(6))], ["lang", "score"])


def train(docs: DataFrame, per_language: int = PER_LANGUAGE, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> LanguageModel:
    """Learn from at most ``per_language`` labelled documents of each language; their trigram shares go to the driver."""
    sample = F.broadcast(sample_by_label(docs, per_language, id_col, lang_col).select(id_col).distinct())
    rows = docs.select(id_col, text_col, lang_col).join(sample, id_col).where(F.col(lang_col).isNotNull())
    rows = add_column(rows, "profile", ArrayType(FloatType()), _profile, text_col, [id_col, lang_col]).collect()
    rows.sort(key=lambda r: (r[0], r[1]))
    langs = np.array([r[1] for r in rows], object)
    x = np.array([r[2] for r in rows], np.float32).reshape(len(rows), BUCKETS)
    scale = np.sqrt(x.sum(axis=0, dtype=np.float64) / max(1, len(x)) + 1e-6).astype(np.float32)
    x = np.hstack([x / scale, np.ones((len(x), 1), np.float32)])

    family_of = {lang: family for family, members in FAMILIES.items() for lang in members.split()}
    families: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        families.setdefault(family_of.get(lang, lang), []).append(lang)
    pairs = [pair for members in families.values() for pair in combinations(members, 2)]
    machines = [_train_machine(x, np.where(np.isin(langs, m), 1, -1)) for m in families.values()] if len(families) > 1 else []
    for a, b in pairs:
        own = np.isin(langs, [a, b])
        machines.append(_train_machine(x[own], np.where(langs[own] == a, 1, -1)))
    w = np.array(machines).reshape(len(machines), BUCKETS + 1)
    weights = np.hstack([w[:, :-1] / scale, np.zeros((len(w), 1))]).astype(np.float32)
    return LanguageModel(families, pairs, weights, w[:, -1])


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a column ``language``: struct of ``lang`` and ``score`` (0 to 1).

    Texts that are null or have no letter, and all texts if the model has learned no
    language, are ``und`` with score 0. ``keep`` names the columns to return (default: all).
    """
    plain = next(c for c in ("letters" + "_" * n for n in range(99)) if c not in docs.columns)
    keep = docs.columns if keep is None else keep
    marked = docs.withColumn(plain, F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))
    kind = StructType.fromDDL("lang string, score double")
    found = add_column(marked, "language", kind, model.predict, text_col, [c for c in keep if c != "language"] + [plain])
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return found.withColumn("language", F.when(F.col(plain), F.col("language")).otherwise(unknown)).drop(plain)


def run_identify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the documents by a checksum of their ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify(docs.drop("lang"), train(docs.where(~held_out)), keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
