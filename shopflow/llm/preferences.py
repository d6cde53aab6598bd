"""Quality scores learned from preferences between documents, with the Bradley-Terry model.

The model knows no classes, only pairs of documents of which one is better. The chance that a
document wins is the logistic function of the difference of two strengths, and a strength is
linear in a few measures of the whole text: repetition, symbols, capitals, numbers and word
lengths. Strengths have no zero of their own, so the line between good and bad is drawn where
the fewest labelled documents fall on the wrong side.

Every labelled document counts, and every pair of a good and a bad one. The pairs are not formed:
documents of nearly equal strength are summed up by Spark, and only the sums meet on the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import add, mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from shopflow.llm.flat import add_column, byte_class, mix, split_words, text_bytes
from shopflow.sources.storage import freeze
from shopflow.sources.tables import read_table

#: steps of strength in which documents are summed up, for comparing them and for drawing the line
COMPARED_STEPS, LINE_STEPS = 10_000, 20_000
#: the score at which a document counts as good
LEAST_GOOD = 0.7

_LINES = byte_class("\n")
_CHARS = [chr(c) for c in range(128)]
#: kinds of bytes whose shares are measured
_KINDS = [~byte_class("".join(c for c in _CHARS if test(c))) for test in (
    lambda c: c.isupper(), lambda c: c.isdigit(), lambda c: c in ".,;:!?'\"()-", lambda c: c.isprintable() and not c.isalnum() and c not in " .,;:!?'\"()-")]


def _repeated(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """For each text, how many of its hashes stand there a second time or later."""
    _, first = np.unique(mix(hashes + mix(text.astype(np.uint64) + np.uint64(1))), return_index=True)
    return np.bincount(text, minlength=texts) - np.bincount(text[first], minlength=texts)


def measure(texts: pa.Array) -> np.ndarray:
    """One row of measures for each text; null and empty texts count as nothing repeated and no symbols."""
    data, offsets = text_bytes(texts)
    n, size = len(texts), np.maximum(1, np.diff(offsets))
    words, lines = split_words(data, offsets), split_words(data, offsets, _LINES)
    at, triples = words.windows(3)
    shares = [np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets]) / size for kind in _KINDS]
    shares.append(_repeated(triples, words.text_of[at], n) / np.maximum(1, words.counts))
    shares.append(_repeated(lines.hashes, lines.text_of, n) / np.maximum(1, lines.counts))
    return np.stack([*(np.log(s + 0.01) for s in shares), np.log(size / np.maximum(1, words.counts)), np.log1p(words.counts)], axis=1)


@dataclass
class QualityModel:
    """``weights`` of the measures, and the strength ``line`` at which a document counts as good.

    Measures outside the ``range`` that training saw count as its ends.
    """

    weights: np.ndarray
    line: float
    range: tuple[np.ndarray, np.ndarray]

    def score(self, texts: pa.Array) -> pa.Array:
        above = np.clip(measure(texts), *self.range) @ self.weights - self.line + np.log(LEAST_GOOD / (1 - LEAST_GOOD))
        return pa.array(1 / (1 + np.exp(-np.clip(above, -30, 30))))


#: for each group of documents: their number, the sum of their measures and the sum of these measures' products
Sums = tuple[np.ndarray, np.ndarray, np.ndarray]


def each_alone(rows: np.ndarray, weights: np.ndarray | None) -> Sums:
    """Every row of measures as a group of its own."""
    return np.ones(len(rows)), rows, rows[:, :, None] * rows[:, None, :]


def sum_by_strength(rows: DataFrame, weights: np.ndarray | None, width: np.ndarray, steps: int) -> Sums:
    """Documents of nearly equal strength as one group: at most about ``steps`` groups reach the driver.

    The columns of ``rows`` are the measures, ``width`` is how far each of them ranges.
    """
    names, at = rows.columns, F.lit(0)
    if weights is not None and np.abs(weights) @ width > 0:
        # as one constant array, the weights leave the generated code as it is, so it is compiled only once
        scaled = F.lit((weights * steps / (np.abs(weights) @ width)).tolist())
        at = F.floor(F.aggregate(F.zip_with(F.array(*names), scaled, mul), F.lit(0.0), add))
    products = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[i:]]
    found = np.array(rows.groupBy(at.alias("at")).agg(F.count(F.lit(1)), *(F.sum(c) for c in names), *products).collect(), float)
    found = found[np.argsort(found[:, 0])]
    squares, upper = np.zeros((len(found), len(names), len(names))), np.triu_indices(len(names))
    squares[:, upper[0], upper[1]] = squares[:, upper[1], upper[0]] = found[:, 2 + len(names):]
    return found[:, 1], found[:, 2:2 + len(names)], squares


def compare(good, bad, sums: Callable[..., Sums] = each_alone, steps: int = 25, penalty: float = 1e-2) -> np.ndarray:
    """Weights under which good documents most likely win against bad ones, over all pairs, by Newton steps.

    ``sums`` groups the documents of a class by the strengths that the weights so far give them.
    """
    w = None
    for _ in range(steps):
        (n, x, xx), (m, y, yy) = sums(good, w), sums(bad, w)
        w = np.zeros(x.shape[1]) if w is None else w
        lost = 1 / (1 + np.exp(np.clip((x @ w / n)[:, None] - y @ w / m, -30, 30)))
        close, pairs = lost * (1 - lost), n.sum() * m.sum()
        both = x.T @ close @ y
        curve = np.tensordot(close @ m, xx, 1) + np.tensordot(n @ close, yy, 1) - both - both.T
        change = np.linalg.solve(curve / pairs + penalty * np.eye(len(w)), ((lost @ m) @ x - (n @ lost) @ y) / pairs - penalty * w)
        w = w + change
        if np.abs(change).max() < 1e-4:
            break
    return w


def best_quantile(strengths: np.ndarray, good: np.ndarray, counts: np.ndarray | None = None) -> float:
    """The strength that leaves the fewest good documents below and bad ones above; a tie is halved.

    ``counts`` tells how many documents each strength stands for (default: one).
    """
    order = np.argsort(strengths, kind="stable")
    wrong = np.concatenate([[0], np.cumsum((np.where(good, 1, -1) * (1 if counts is None else counts))[order])])
    best = np.flatnonzero(wrong == wrong.min())
    cut = best[len(best) // 2]
    return float(strengths[order[[max(cut - 1, 0), min(cut, len(order) - 1)]]].mean())


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn from all documents labelled good (1) or bad; only sums of their measures go to the driver.

    Without documents of both classes, all score the same and count as good.
    """
    names = [f"measure{i}" for i in range(len(_KINDS) + 4)]
    measured = add_column(docs.select(id_col, text_col), "measures", ArrayType(DoubleType()),
                          lambda texts: pa.array(list(measure(texts)), pa.list_(pa.float64())), text_col, [id_col])
    # texts are measured before the join, so that it never moves them
    known = freeze(measured.join(labels.select(id_col, label_col).dropna(), id_col).select(
        (F.col(label_col) == 1).alias("good"), *(F.col("measures")[i].alias(c) for i, c in enumerate(names))), "measures")
    classes = [known.where("good").select(*names), known.where("NOT good").select(*names)]
    if any(rows.isEmpty() for rows in classes):
        nothing = np.zeros(len(names))
        return QualityModel(nothing, 0.0, (nothing, nothing))
    least, most, spread = np.array(known.agg(*(f(c) for f in (F.min, F.max, F.stddev_pop) for c in names)).first(), float).reshape(3, -1)
    spread += 1e-6
    classes = [rows.select(*((F.col(c) / float(s)).alias(c) for c, s in zip(names, spread))) for rows in classes]
    width = (most - least) / spread
    # sums differ in their last digits with the order of the rows
    weights = compare(*classes, partial(sum_by_strength, width=width, steps=COMPARED_STEPS)).round(6)
    (n, x, _), (m, y, _) = (sum_by_strength(rows, weights, width, LINE_STEPS) for rows in classes)
    line = best_quantile(np.concatenate([x @ weights / n, y @ weights / m]), np.arange(len(n) + len(m)) < len(n), np.concatenate([n, m]))
    return QualityModel(weights / spread, round(line, 6), (least, most))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a column ``quality`` from 0 to 1; ``keep`` names the columns to return (default: all).

    A null or empty text is scored by its measures like any other: nothing in it repeats.
    """
    return add_column(docs, "quality", DoubleType(), model.score, text_col, keep)


def run_score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, learned from three quarters of the labels by a checksum of their document ids."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = score_quality(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= LEAST_GOOD).cast("int").alias("predicted"))
