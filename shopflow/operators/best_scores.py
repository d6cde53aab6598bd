"""The best-scoring items of every user under a factor model.

A score is the product of two short vectors, so every user meets every item. Users are dealt
out in groups, one task each, and the items pass by in blocks, longest vectors first. A task
keeps the k best items of its users and leaves out users for whom a block is too short to
hold a better one. Neither memory nor what is shuffled grows with the number of scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.keys import dense_keys

#: users of a task at most and, while there are few, about at least; items in a block; users scored at once
GROUP_USERS, FEW_USERS, BLOCK_ITEMS, SLICE_USERS = 32_768, 1000, 4096, 1024


class _Best:
    """The k best items so far of each user of a group."""

    def __init__(self, users: pa.Table, k: int):
        self.ids, self.k = _flat(users["ids"]), k
        self.factors = _flat(users["factors"]).reshape(len(self.ids), -1)
        self.norms = np.linalg.norm(self.factors, axis=1)
        places = _flat(users["seen"])
        owners = np.repeat(np.arange(len(self.ids)), users["seen"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False))
        order = np.argsort(places, kind="stable")
        self.seen, self.seen_by = places[order], owners[order]
        self.floor = np.full(len(self.ids), np.finfo(np.float32).min, np.float32)
        self.kept = (np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.float32))
        self.new, self.waiting, self.passed = [], 0, 0

    def add(self, items: np.ndarray, factors: np.ndarray) -> None:
        """Score the next block of items."""
        factors = factors.reshape(len(items), -1)
        longest = np.linalg.norm(factors, axis=1).max() * 1.0001  # more than rounding can add
        users = np.flatnonzero(self.norms * longest >= self.floor)
        first, last = np.searchsorted(self.seen, [self.passed, self.passed + len(items)])
        for i in range(0, len(users), SLICE_USERS):
            self._score(users[i:i + SLICE_USERS], items, factors, self.seen_by[first:last], self.seen[first:last] - self.passed)
        self.passed += len(items)

    def _score(self, users: np.ndarray, items: np.ndarray, factors: np.ndarray, seen_by: np.ndarray, seen: np.ndarray) -> None:
        scores = self.factors[users] @ factors.T
        row = np.minimum(np.searchsorted(users, seen_by), len(users) - 1)
        here = users[row] == seen_by
        scores[row[here], seen[here]] = -np.inf
        # equal items stand in order of their ids, so a later one is never better
        better = scores > self.floor[users, None]
        if len(items) > self.k and np.count_nonzero(better) > 4 * self.k * len(users):
            better &= scores >= np.partition(scores, -self.k, axis=1)[:, -self.k, None]
        user, item = np.nonzero(better)
        self.new.append((users[user], items[item], scores[user, item]))
        self.waiting += len(user)
        if self.waiting > self.k * max(SLICE_USERS, len(self.ids) // 4):
            self.settle()

    def settle(self) -> np.ndarray:
        """Keep the k best items of each user; returns their ranks."""
        user, item, score = (np.concatenate(x) for x in zip(self.kept, *self.new, strict=True))
        order = np.lexsort((item, -score, user))
        rank = np.arange(len(order)) - np.searchsorted(user[order], user[order])
        order, rank = order[rank < self.k], rank[rank < self.k] + 1
        self.kept, self.new, self.waiting = (user[order], item[order], score[order]), [], 0
        full = rank == self.k
        self.floor[self.kept[0][full]] = self.kept[2][full]
        return rank


def _flat(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return values.flatten().to_numpy(zero_copy_only=False)


def _search(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        users, best = [], None
        for batch in batches:
            n = int(np.count_nonzero(batch.column("block").to_numpy() < 0))  # users come before all items
            if n:
                users.append(batch.slice(0, n))
            if n < batch.num_rows and users:
                best = best or _Best(pa.Table.from_batches(users), k)
                for i in range(n, batch.num_rows):
                    best.add(_flat(batch.column("ids").slice(i, 1)), _flat(batch.column("factors").slice(i, 1)))
        if best:
            rank = best.settle()
            user, item, score = best.kept
            yield pa.RecordBatch.from_arrays(
                [pa.array(best.ids[user]), pa.array(item), pa.array(rank.astype(np.int32)), pa.array(score.astype(np.float64))],
                ["uid", "pid", "rank", "score"])

    return run


def best_unseen(users: DataFrame, items: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """The k items with the highest score for each user, without those in ``seen`` (uid, pid): uid, pid, rank, score.

    ``users`` and ``items`` have an ``id`` (int; those of users dense) and its ``features``. Equal items rank by id.
    """
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    placed = dense_keys(items.select(F.col("id").alias("pid"), "features", (-length).alias("_short")), ["_short", "pid"], "_at", start=0)
    lists = seen.join(placed.select("pid", "_at"), "pid").groupBy("uid").agg(F.collect_set("_at").alias("seen"))
    n = users.count()
    few = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(min(few, 1 + n // FEW_USERS), -(-n // GROUP_USERS))

    none = F.array().cast("array<bigint>")
    askers = users.join(lists, users["id"] == lists["uid"], "left").select(
        F.pmod("id", F.lit(groups)).cast("int").alias("group"), F.lit(-1).cast("bigint").alias("block"),
        F.array("id").alias("ids"), F.col("features").alias("factors"), F.coalesce("seen", none).alias("seen"))
    blocks = placed.groupBy(F.floor(F.col("_at") / BLOCK_ITEMS).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("_at", "pid", "features"))).alias("_items"))
    copies = blocks.select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "block", F.col("_items.pid").alias("ids"),
        F.flatten("_items.features").alias("factors"), none.alias("seen"))
    dealt = askers.unionByName(copies).repartitionById(groups, F.col("group")).sortWithinPartitions("block")
    return dealt.drop("group").mapInArrow(_search(k), "uid int, pid int, rank int, score double")
