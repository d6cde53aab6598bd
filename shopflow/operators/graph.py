"""Graph algorithms as iterated joins: connected components and parent-chain walks.

Each round is a handful of joins and aggregations over the whole edge or node set; the
state is written to the shared folder between rounds so lineage stays short and a lost
executor only recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.sources.storage import freeze


def _freeze(df: DataFrame) -> DataFrame:
    return freeze(df, "graph")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has a ``node`` column, ``edges`` has ``src`` and ``dst`` (undirected). Ids
    may be any orderable type. Each round takes, per node, the smallest label among its
    neighbours (an aggregation, so a hub node costs one partial row per task) and then
    short-cuts every label to its label's label (pointer jumping), which keeps the
    number of rounds near logarithmic in the component diameter. Stops when no label
    changes.
    """
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    e = _freeze(e.select("src", "dst").unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    # first round for free: a node's label starts as the smallest of itself and its neighbours
    start = e.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("_nl"))
    nodes = nodes.select("node").where(F.col("node").isNotNull()).distinct()
    labels = _freeze(nodes.join(start, "node", "left").select(
        "node", F.least(F.col("node"), F.coalesce(F.col("_nl"), F.col("node"))).alias("label")))
    unchanged = False
    while not unchanged:
        l_dst = labels.select(F.col("node").alias("dst"), F.col("label").alias("_nl"))
        best = e.join(l_dst, "dst").groupBy(F.col("src").alias("node")).agg(F.min("_nl").alias("_nl"))
        step = labels.join(best, "node", "left").select(
            "node", "label", F.least(F.col("label"), F.coalesce(F.col("_nl"), F.col("label"))).alias("_new")
        )
        hop = step.select(F.col("node").alias("_ln"), F.col("_new").alias("_ll"))
        jumped = step.join(hop, step["_new"] == hop["_ln"], "left").select(
            "node",
            F.least(F.col("_new"), F.coalesce(F.col("_ll"), F.col("_new"))).alias("label"),
            F.col("label").alias("_old"),
        )
        jumped = _freeze(jumped)
        # the convergence test scans the frozen round only: no join
        unchanged = jumped.where(F.col("label") != F.col("_old")).isEmpty()
        labels = jumped.drop("_old")
    return labels


def walk_parents(nodes: DataFrame) -> DataFrame:
    """Follow parent links upward from every node.

    ``nodes`` has ``id`` and ``parent`` (one row per id). Returns (id, chain, end) where
    chain lists the existing ids visited from the node upward (the node first), and end
    is 'root' when a node with NULL parent was reached, 'missing' when a parent id had
    no row, and 'cycle' when a node would be revisited. Each round advances every
    unfinished walk by one link with one join against the node table.
    """
    table = nodes.select(F.col("id").alias("_id"), F.col("parent").alias("_parent"))
    state = nodes.select("id", F.array(F.col("id")).alias("chain"), F.col("parent").alias("next"),
                         F.lit(None).cast("string").alias("end"))
    state = state.withColumn("end", F.when(F.col("next").isNull(), F.lit("root")))
    state = _freeze(state)
    # a walk ends at a root, a missing parent or a repeated node, so the loop ends as well
    while not (active := state.where(F.col("end").isNull())).isEmpty():
        done = state.where(F.col("end").isNotNull())
        stepped = active.join(table, active["next"] == table["_id"], "left")
        end = (
            F.when(F.col("_id").isNull(), F.lit("missing"))
            .when(F.array_contains(F.col("chain"), F.col("_id")), F.lit("cycle"))
            .when(F.col("_parent").isNull(), F.lit("root"))
        )
        grow = F.col("_id").isNotNull() & ~F.array_contains(F.col("chain"), F.col("_id"))
        advanced = stepped.select(
            "id",
            F.when(grow, F.concat(F.col("chain"), F.array(F.col("_id")))).otherwise(F.col("chain")).alias("chain"),
            F.col("_parent").alias("next"),
            end.alias("end"),
        )
        state = _freeze(done.unionByName(advanced))
    return state.select("id", "chain", "end")
