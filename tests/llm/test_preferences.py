"""Preferences that can be checked by hand, and documents that the model has not seen."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shopflow.llm.preferences import best_quantile, compare, measure, run_score_quality, score_quality, train


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = run_score_quality(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    counts = {(r.quality, r.predicted): r["count"] for r in found.groupBy("quality", "predicted").count().collect()}
    # about one label in twenty does not fit its document
    assert counts[0, 0] >= 0.9 * (counts[0, 0] + counts.get((0, 1), 0))
    assert counts[1, 1] >= 0.98 * (counts[1, 1] + counts.get((1, 0), 0))


def test_weights_follow_the_winners():
    rng = np.random.default_rng(1)
    good, bad = rng.normal(size=(200, 3)), rng.normal(size=(100, 3))
    good[:, 0] += 2
    bad[:, 1] += 1
    w = compare(good, bad)
    assert w[0] > 0.5 and w[1] < -0.3 and abs(w[2]) < 0.3


def test_all_pairs_count():
    rng = np.random.default_rng(2)
    good, bad = rng.normal(size=(300, 2)) + 0.5, rng.normal(size=(200, 2))
    w = compare(good, bad, penalty=0.01)
    won = (good[:, None] - bad[None]).reshape(-1, 2)
    assert np.allclose(won.T @ (1 / (1 + np.exp(won @ w))) / len(won), 0.01 * w, atol=1e-5)


def test_every_labelled_document_counts(spark, frame):
    # made-up texts of one word each, as long as their number
    texts = {i: "x" * i if i % 2 else "#" * i for i in range(1, 4801)}
    labels = spark.createDataFrame([(i, i % 2) for i in texts], "doc_id bigint, quality int")
    model = train(frame(texts), labels)
    rows = measure(pa.array(texts.values()))
    assert np.allclose(model.range, (rows.min(axis=0), rows.max(axis=0)))
    good, spread = np.arange(len(rows)) % 2 == 0, rows.std(axis=0) + 1e-6
    assert np.allclose(model.weights * spread, compare(rows[good] / spread, rows[~good] / spread), atol=2e-3)


def test_line_between_classes():
    strengths, good = np.array([5.0, 1, 2, 9, 7, 3]), np.array([True, False, False, True, True, True])
    assert 2 < best_quantile(strengths, good) < 3


def test_measures_of_whole_texts():
    texts = ["a b c a b c\nx\nx", "A1 #!", "", None, "a"]
    rows = np.exp(measure(pa.array(texts)))
    assert np.allclose(rows[0][4:6], [1 / 8 + 0.01, 1 / 3 + 0.01])
    assert np.allclose(rows[1][:4], [0.2 + 0.01] * 4)
    assert np.allclose(rows[2], rows[3]) and np.isfinite(rows).all()


def test_odd_rows_and_missing_classes(spark, frame):
    words = lambda i: " ".join(f"w{i * j % 97}" for j in range(1, 40))
    texts = {i: words(i) if i % 3 else "spam! " * 30 for i in range(1, 90)}
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in texts] + [(None, 1), (5000, None)], "doc_id bigint, quality int")
    model = train(frame(texts), labels)
    docs = frame([(1, words(101)), (2, "spam! " * 500_000), (3, None), (4, ""), (4, "")])
    rows = score_quality(docs, model).collect()
    score = {r.doc_id: r.quality for r in rows}
    assert len(rows) == 5 and score[1] >= 0.7 > score[2] and 0 <= score[4] == score[3] <= 1
    single = train(frame(texts), labels.where("quality = 1"))
    assert {r.quality >= 0.7 for r in score_quality(docs, single).collect()} == {True}
    assert score_quality(frame({}), model).collect() == []
