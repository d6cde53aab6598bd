"""From raw documents to training tokens, in stages that are written and read again.

Toxic documents go, boilerplate lines go, one document of each group of near duplicates
stays, benchmark passages are cut out, and what is left becomes token ids. Each stage is a
function of (spark, docs, tables_dir); all but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.llm import bpe, decontamination, line_templates, near_duplicates, toxicity
from shopflow.sources.storage import freeze
from shopflow.sources.tables import read_table

LEAST_TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that a model trained on the labelled ones finds toxic."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    scored = toxicity.tag_toxic(docs, model)
    return scored.where(scored["toxicity.score"] < LEAST_TOXIC).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines whose template recurs across unrelated documents."""
    return line_templates.drop_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    Rows that repeat an id and its text, or a text without an id, are one document.
    """
    kept = near_duplicates.group_near_duplicates(docs).where("kept").select("doc_id").distinct()
    left = docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")
    return left.dropDuplicates(["doc_id", "text"])


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut every ten-word passage of a benchmark item out of the documents."""
    return decontamination.remove_items(docs, decontamination.find_items(docs, read_table(spark, tables_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    config = bpe.read_config()
    return bpe.decode(bpe.encode(docs, config), config)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; each result is stored in the shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = freeze(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
