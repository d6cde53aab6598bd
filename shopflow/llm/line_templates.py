"""Dropping boilerplate lines with a log-template tree.

A line's template is found by walking a tree of fixed depth: its number of words, then its
leading words, with every field that holds a digit generalised; whatever follows is free to
vary. A short line is its own path. Templates that turn up again and again in unrelated documents are boilerplate, and
their lines are dropped from all documents.

Copies of one document repeat all its lines too, often with a few words changed. So that
copied prose stays whole here and is left to document deduplication, each of n copies counts
for 1/n. A text has n copies if n texts hold each of 57 % of its runs of four words, judged
by the runs with the smallest hashes, without case, punctuation and digits. No Python runs in tasks; what is shuffled is a
few numbers for each line and document, and the documents once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.expressions import let, words
from shopflow.sources.storage import freeze
from shopflow.sources.tables import read_table

#: leading words that a template fixes
DEPTH = 6
#: unrelated documents that make a template boilerplate
LEAST_PLACES = 10
#: runs of words that represent a text, and the share of them that copies have in common
SAMPLE = 32
COMMON = 0.57


def generalise(fields: Column) -> Column:
    """``fields`` with 0 in place of each one that holds a digit."""
    return F.transform(fields, lambda field: F.when(field.rlike("[0-9]"), "0").otherwise(field))


def template(line: Column) -> Column:
    """Hash of a line's path through the tree, its fields generalised; null for a line without words."""
    return let(words(line), lambda w: F.when(
        F.size(w) > 0, F.xxhash64(F.size(w), generalise(F.slice(w, 1, DEPTH)))))


def sample_runs(text: Column) -> Column:
    """The smallest hashes of runs of four words; copies have most of them in common."""
    spaced = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D.,;:!?0-9]+"), "")
    # one pass over the words; the last three places start no whole run
    runs = let(spaced, lambda w: F.slice(F.transform(w, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in (1, 2, 3)))),
                                         F.lit(1), F.greatest(F.size(w) - 3, F.lit(0))))
    return F.array_distinct(F.slice(F.sort_array(runs), 1, SAMPLE))


def count_copies(texts: DataFrame) -> DataFrame:
    """(print, copies): how many different texts hold each of most of a text's ``runs``; null or no row if it has no copy."""
    runs = texts.select("print", F.size("runs").alias("size"), F.explode("runs").alias("run")).distinct()
    shared = runs.groupBy("run").count().where("count > 1")
    return runs.join(shared, "run").groupBy("print", "size").agg(F.sort_array(F.collect_list("count"), asc=False).alias("counts")).select(
        "print", F.get("counts", F.ceil(F.col("size") * COMMON).cast("int") - 1).alias("copies"))


def find_boilerplate(docs: DataFrame, text_col: str = "text", least_places: int = LEAST_PLACES) -> DataFrame:
    """(print, lines): for each text, by its hash, the positions of its boilerplate lines."""
    text = F.col(text_col)
    texts = freeze(docs.select(F.xxhash64(text).alias("print"), F.transform(F.split(text, "\n"), template).alias("templates"),
                               sample_runs(text).alias("runs")), "lines")

    lines = texts.select("print", F.posexplode("templates").alias("line", "template")).where("template is not null")
    common = lines.select("print", "template").distinct().join(count_copies(texts), "print", "left").groupBy("template").agg(
        F.sum(1 / F.coalesce("copies", F.lit(1))).alias("places")).where(F.round("places", 6) >= least_places)
    return lines.join(common.select("template"), "template").groupBy("print").agg(F.collect_set("line").alias("lines"))


def drop_boilerplate(docs: DataFrame, text_col: str = "text", least_places: int = LEAST_PLACES) -> DataFrame:
    """``docs`` without boilerplate lines; all other lines, rows and columns stay as they are.

    Null and empty texts stay. A document of nothing but boilerplate becomes empty.
    """
    key, gone = (next(c for c in (name + "_" * n for n in range(99)) if c not in docs.columns) for name in ("print", "lines"))
    found = find_boilerplate(docs, text_col, least_places).toDF(key, gone)
    rest = let(F.split(F.col(text_col), "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone)), lambda i: F.get(lines, i)), "\n"))
    text = F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(rest).alias(text_col)
    marked = docs.withColumn(key, F.xxhash64(text_col)).join(found, key, "left")
    return marked.select(*[text if c == text_col else F.col(f"`{c}`") for c in docs.columns])


def run_drop_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without lines whose template recurs across unrelated documents."""
    return drop_boilerplate(read_table(spark, tables_dir, "documents"))
