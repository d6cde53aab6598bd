"""The whole way from documents to token ids, on tables with nulls and repeated rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    tokens = corpus_pipeline.run(spark, odd)
    ids = {r.doc_id for r in tokens.select("doc_id").collect()}
    assert ids <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert len(ids) > 0.75 * docs.count()
    assert tokens.where("size(ids) > 0").count() > 0.95 * len(ids)


def test_repeated_rows_are_one_document(spark, frame):
    text = "one two three four five six seven"
    docs = frame([(1, text), (1, text), (2, text), (None, "a b c"), (None, "a b c"), (None, "d e f")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "a b c"), (0, "d e f"), (1, text)]
