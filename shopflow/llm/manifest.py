"""A Merkle tree over a table: proof, for every row, that it belongs to one published digest.

Each group of rows (for example one source) has a tree of its own, in the order of the ids;
the roots of the groups, in the order of their names, are the leaves of one more tree, whose
root stands for the whole table. Every node digests up to three consecutive nodes below it.

Levels are built from the bottom, one grouping each, and stored as rows that name their
parent. To check a delivered copy, a recursive query climbs from each of its rows: a step
finds the parent, adds the row's siblings to the proof and folds them with what it carries.
Rows meet at most two siblings a step, so no task ever holds a group.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.operators.keys import dense_keys
from shopflow.sources.storage import freeze

#: nodes that one parent digests
FANOUT = 3
#: rows that are worth a task and a file of their own
FILE_ROWS = 1 << 14
#: heights below this belong to the trees of the groups, the others to the tree above them
_UPPER = 32


def digest(text: Column) -> Column:
    """SHA-256 of UTF-8 text, as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def hex_text(value: Column) -> Column:
    return F.lower(F.hex(value))


def row_digest(columns: list[str]) -> Column:
    """Digest of some columns in order: each as its length in UTF-8 bytes, a colon and its text; ``-`` for null."""
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


@dataclass
class Manifest:
    """``leaves``: number, id, hash, parent, slot, top, ``size`` of them; ``nodes``: node, parent, slot, top, hash, children.

    ``slot`` is the place among the children of ``parent``, and ``top`` marks the root of a group.
    """

    leaves: DataFrame
    nodes: DataFrame
    size: int
    columns: list[str]
    id_col: str


def _store(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` written and read again, in no more files than ``count`` rows need: every step of a climb reads all nodes."""
    return freeze(rows.coalesce(1 + count // FILE_ROWS), "manifest")


def _linked(level: DataFrame, height: int, groups: int) -> DataFrame:
    """Add to the nodes of one height their parent's number and their place below it.

    A node is numbered by its height and the first row below it. ``at`` is its place among the
    ``size`` nodes of its tree, ``first`` the tree's first row, ``rank`` the group's place.
    """
    def number(first, at, height):
        return (first + at * FANOUT ** (height % _UPPER)) * 64 + height

    above = number(F.lit(0), F.expr(f"rank div {FANOUT}"), _UPPER + 1) if groups > 1 and height < _UPPER else F.lit(None).cast("bigint")
    own = number(F.col("first"), F.expr(f"at div {FANOUT}"), height + 1)
    return level.withColumns({
        "parent": F.when(F.col("size") > 1, own).otherwise(above),
        "slot": F.when(F.col("size") > 1, F.col("at") % FANOUT).otherwise(F.col("rank") % FANOUT).cast("int"),
        "top": (F.col("size") == 1) & F.lit(height < _UPPER),
    })


def _parents(level: DataFrame, height: int, groups: int, rows: int) -> DataFrame:
    """The nodes one step above the linked nodes ``level``, about ``rows`` of them, stored."""
    children = F.transform(F.sort_array(F.collect_list(F.struct("slot", "hash"))), lambda c: c["hash"])
    grouped = level.groupBy(F.col("parent").alias("node")).agg(
        *[F.first(c).alias(c) for c in ("rank", "first")], F.first(F.ceil(F.col("size") / FANOUT)).alias("size"),
        F.first(F.expr(f"at div {FANOUT}")).alias("at"), children.alias("children"))
    hashed = grouped.withColumn("hash", digest(F.array_join(F.transform("children", hex_text), "")))
    return _store(_linked(hashed, height, groups), rows)


def _heights(size: int) -> int:
    """Levels above ``size`` leaves."""
    return 0 if size <= 1 else 1 + _heights(-(-size // FANOUT))


def build_manifest(docs: DataFrame, columns: list[str] | None = None, id_col: str = "doc_id", group_col: str = "source") -> Manifest:
    """The Merkle tree of ``docs`` over ``columns`` (default: all).

    Rows are ordered by group, id and content, nulls first; a null group is a group. Rows that
    repeat an id are leaves of their own. An empty table has no leaves and no root.
    """
    columns = columns or docs.columns
    hashed = freeze(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{group_col}`").alias("group"), row_digest(columns).alias("hash")), "leaves")
    numbered = dense_keys(hashed, ["group", "id", "hash"], "number", start=0)
    groups = dense_keys(numbered.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("size")), ["group"], "rank", start=0)
    # three numbers reach the driver
    largest, total, count = groups.agg(F.coalesce(F.max("size"), F.lit(0)), F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    named = groups.withColumnRenamed("group", "name")
    leaves = numbered.join(named, numbered["group"].eqNullSafe(named["name"])).withColumn("at", F.col("number") - F.col("first"))
    leaves = _store(_linked(leaves, 0, count).drop("group", "name"), total)

    levels = [leaves]
    for height in range(1, _heights(largest) + 1):
        levels.append(_parents(levels[-1].where("size > 1"), height, count, count + total // FANOUT ** height))
    if count > 1:
        roots = reduce(DataFrame.unionByName, [x.where("top").select("parent", "slot", "hash", "rank") for x in levels])
        level = roots.select("*", F.lit(0).cast("bigint").alias("first"), F.lit(count).cast("bigint").alias("size"), F.col("rank").alias("at"))
        for height in range(1, _heights(count) + 1):
            levels.append(_parents(level, _UPPER + height, count, count // FANOUT ** height))
            level = levels[-1]
    stored = ["node", "parent", "slot", "top", "hash", "children"]
    empty = leaves.limit(0).select(F.lit(0).cast("bigint").alias("node"), "parent", "slot", "top", "hash", F.array("hash").alias("children"))
    nodes = reduce(DataFrame.unionByName, [x.select(*stored) for x in levels[1:]], empty)
    return Manifest(leaves.select("number", "id", "hash", "parent", "slot", "top"), nodes, total, columns, id_col)


#: one row for every leaf and height: what a step adds to the proof, and the digest carried on
CLIMB = """
WITH RECURSIVE climb AS (
  SELECT number, id, parent, slot, 0 AS height, folded, slice(array(hash), 1, 0) AS siblings, hash, top FROM {leaves}
  UNION ALL
  SELECT c.number, c.id, n.parent, n.slot, c.height + 1,
         if(c.folded IS NULL, NULL, unhex(sha2(array_join(transform(n.children, (h, i) -> lower(hex(if(i = c.slot, c.folded, h)))), ''), 256))),
         filter(n.children, (h, i) -> i <> c.slot), if(n.top OR n.parent IS NULL, n.hash, NULL), n.top
  FROM climb c JOIN {nodes} n ON c.parent = n.node)
SELECT * FROM climb LIMIT ALL
"""


def verify(delivered: DataFrame, manifest: Manifest) -> DataFrame:
    """Fold every row of ``delivered`` up to the root: one row for each leaf of the manifest.

    Returns the id, ``leaf``, ``subroot`` (of its group), ``root``, ``proof`` (the siblings'
    digests from the bottom up), ``folded_root`` and ``verified``. If no delivered row of that
    id is unchanged, the one with the smallest digest is folded; without any, ``folded_root`` is null.
    """
    found = freeze(delivered.select(F.col(f"`{manifest.id_col}`").alias("_id"), row_digest(manifest.columns).alias("_hash")).distinct(), "delivered")
    leaves = manifest.leaves
    same = leaves.join(found, leaves["id"].eqNullSafe(found["_id"]) & (leaves["hash"] == found["_hash"]), "left").drop("_id")
    other = found.groupBy("_id").agg(F.min("_hash").alias("_other"))
    start = _store(same.join(other, same["id"].eqNullSafe(other["_id"]), "left").select(
        *leaves.columns, F.coalesce("_hash", "_other").alias("folded")), manifest.size)
    steps = delivered.sparkSession.sql(CLIMB, leaves=start, nodes=manifest.nodes)
    last = F.col("parent").isNull()
    rows = steps.groupBy("number", "id").agg(
        F.max(F.when(F.col("height") == 0, F.col("hash"))).alias("leaf"), F.max(F.when(F.col("top"), F.col("hash"))).alias("subroot"),
        F.max(F.when(last, F.col("hash"))).alias("root"), F.max(F.when(last, F.col("folded"))).alias("folded_root"),
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("height", "siblings"))), lambda s: s["siblings"])).alias("proof"))
    return rows.select(
        F.col("id").alias(manifest.id_col), *[hex_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
        F.transform("proof", hex_text).alias("proof"), hex_text(F.col("folded_root")).alias("folded_root"),
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
