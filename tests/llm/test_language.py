"""Languages of documents that the model has not seen."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopflow.llm.language import identify, run_identify, train


def test_held_out_accuracy(spark, data_root):
    found = run_identify(spark, f"{data_root}/sf0.1").where("held_out")
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "lang")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_texts(frame):
    docs = frame({1: "the cat and the dog", 2: None, 3: "", 4: "12 !?", 5: "a", 6: "the " * 50_000})
    found = identify(docs, train(docs))
    assert found.columns == [*docs.columns, "language"]
    rows = {r.doc_id: r.language for r in found.collect()}
    assert {i: r.lang for i, r in rows.items()} == {1: "en", 2: "und", 3: "und", 4: "und", 5: "en", 6: "en"}
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_nothing_to_learn_from(frame):
    rows = identify(frame({1: "some text"}), train(frame({}))).collect()
    assert [r.language.lang for r in rows] == ["und"]
