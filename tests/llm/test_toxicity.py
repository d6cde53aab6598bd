"""The chain against summing over all taggings, and scores of documents that the model has not seen."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shopflow.llm.toxicity import BUCKETS, ToxicityModel, run_score_toxicity, tag_toxic, train


def test_marginals_equal_sums_over_all_taggings():
    rng = np.random.default_rng(4)
    model = ToxicityModel(rng.normal(size=BUCKETS), rng.normal(size=(2, 2)), -0.5)
    features, first = rng.integers(0, BUCKETS, (4, 11)), np.array([0, 4, 4, 5, 11])
    _, forward, backward = model.odds(features, first)
    for a, b in zip(first[:-1], first[1:]):
        total = np.zeros((b - a, 2))
        for tags in product((0, 1), repeat=b - a):
            weight = sum(model.weights[features[:, a + i]].sum() + model.start for i, t in enumerate(tags) if t)
            weight += sum(model.steps[x, y] for x, y in zip(tags, tags[1:]))
            for i, t in enumerate(tags):
                total[i, t] += np.exp(weight)
        assert np.allclose((forward * backward)[a:b], total[:, 1] / np.maximum(total[:, 0], 1e-300))


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = run_score_toxicity(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    # a few documents of the table are labelled toxic without a toxic word
    assert counts[1, 1] >= 0.9 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.02 * counts[0, 0]


def test_odd_texts_and_spans(spark, frame):
    # invented insults for the test
    texts = {i: f"fine day{i} {'zorgling' if i % 2 else 'and'} sun{i} " * 3 for i in range(60)}
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (99, None)], "doc_id bigint, toxic int")
    model = train(frame(texts), labels)
    rows = {r.doc_id: r.toxicity for r in tag_toxic(frame({1: "A ZORGLING!", 2: "fine day", 3: None, 4: "", 5: "day " * 100_000}), model).collect()}
    assert rows[1].score > 0.7 and [(s.start, s.end) for s in rows[1].spans] == [(2, 10)]
    assert max(rows[i].score for i in (2, 3, 4, 5)) < 0.5


def test_without_toxic_labels(spark, frame):
    model = train(frame({1: "a"}), spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert model.tag(pa.array(["a b", None])).field("score").to_numpy().max() < 0.01


def test_empty_texts_score_nothing_beside_others(spark, frame):
    texts = {i: f"fine day{i} {'zorgling' if i % 2 else 'and'} sun{i} " * 3 for i in range(60)}
    model = train(frame(texts), spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id bigint, toxic int"))
    assert model.tag(pa.array(["a zorgling", "", None, "!?"])).field("score").to_pylist()[1:] == [0, 0, 0]
