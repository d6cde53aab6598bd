"""Dense surrogate keys and per-group numbering without a single-partition window.

``row_number() over (order by ...)`` moves every row into one task. Instead:

1. range-partition on the ordering columns and sort within partitions, so partition i
   holds the i-th slice of the global order (a hot key is split across partitions by
   the later ordering columns);
2. tag each row with ``monotonically_increasing_id`` (partition index in the upper
   bits, position within the partition in the lower 33 bits) and write the result as
   Parquet to the shared folder, which freezes the sampled range bounds and the
   positions so both passes below see the same rows in the same places, even after an
   executor is lost;
3. count rows per partition - one number per partition, a size bounded by the
   partition count - and turn the counts into running offsets on the driver, which
   go back into the plan as one constant array;
4. key = start + offset of the partition + position within it.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.sources.storage import freeze

#: about how many pairs one piece of a join makes, and how many partners stand in one of its rows
PIECE_PAIRS, BLOCK = 1_000_000, 1000

_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _frozen_ranges(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, tagged with ``_pos`` and frozen.

    ``_pos`` records the range partition and the position in it at write time, so the
    stored copy can be read back with any split of files and still yield the same keys.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return freeze(ranged.withColumn("_pos", F.monotonically_increasing_id()), "ranges")


def dense_keys(df: DataFrame, order_by: list, key: str, start: int = 1, keep_partition: bool = False) -> DataFrame:
    """Add ``key`` = start, start+1, ... following ``order_by`` (ascending, NULLs first).

    Rows tied on ``order_by`` get distinct consecutive keys in an unspecified order.
    With ``keep_partition`` the range partition index stays as column ``_part``.
    """
    frozen = _frozen_ranges(df, _cols(order_by)).withColumn("_part", F.shiftright(F.col("_pos"), _POS_BITS))
    # one row per partition reaches the driver: bounded by the partition count
    counts = dict(frozen.groupBy("_part").agg(F.count(F.lit(1))).collect())
    first = _partition_offset(counts, start)
    keyed = frozen.withColumn(key, (first + F.col("_pos").bitwiseAND(F.lit(_POS_MASK))).cast("bigint"))
    keyed = keyed.drop("_pos")
    return keyed if keep_partition else keyed.drop("_part")


def _partition_offset(counts: dict[int, int], start: int = 0) -> Column:
    """The running total of per-partition counts before each row's partition.

    The totals (one per range partition, computed on the driver) become one constant
    array written as a single SQL literal, looked up by partition index.
    """
    before, running = [], start
    for i in range(max(counts, default=-1) + 1):
        before.append(running)
        running += counts.get(i, 0) or 0
    table = F.expr("array(" + ", ".join(f"CAST({b} AS BIGINT)" for b in before) + ")") if before else F.array().cast("array<bigint>")
    return F.element_at(table, (F.col("_part") + 1).cast("int"))


def append_keys(df: DataFrame, existing: DataFrame, existing_key: str, order_by: list, key: str) -> DataFrame:
    """Dense keys that continue after the largest key of ``existing`` (1 if it is empty)."""
    # one aggregated number reaches the driver
    top = existing.agg(F.coalesce(F.max(existing_key), F.lit(0)).cast("bigint")).first()[0]
    return dense_keys(df, order_by, key, start=int(top) + 1)


def number_within_groups(df: DataFrame, group_by: list[str], order_by: list, name: str) -> DataFrame:
    """``row_number() over (partition by group_by order by order_by)``, skew-safe.

    A single hot group is spread over many range partitions instead of one task: rows
    get a global dense key in (group, order) order, and the group's first key is
    subtracted. The per-group minimum is a partial aggregate, so hot groups cost
    nothing extra in the shuffle.
    """
    keyed = dense_keys(df, [*group_by, *order_by], "_g")
    firsts = keyed.groupBy(*group_by).agg(F.min("_g").alias("_g0"))
    cond = [keyed[c].eqNullSafe(firsts[c]) for c in group_by]
    joined = keyed.join(firsts, cond).select(keyed["*"], firsts["_g0"])
    return joined.withColumn(name, (F.col("_g") - F.col("_g0") + 1).cast("bigint")).drop("_g", "_g0")


def running_sum_within_groups(df: DataFrame, group_by: list[str], order_by: list, value: str, name: str) -> DataFrame:
    """``sum(value) over (partition by group_by order by order_by rows unbounded preceding)``.

    Skew-safe: rows are split into range partitions of the global (group, order) order,
    so a hot group spans several partitions. Running sums are taken per (group,
    partition) piece, and each piece adds the totals of the same group's earlier
    pieces - a second, tiny window with at most one row per partition for any group.
    Also adds ``_g``, the row's position in the global order.
    """
    keyed = dense_keys(df, [*group_by, *order_by], "_g", keep_partition=True)
    piece = Window.partitionBy(*group_by, "_part").orderBy("_g").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = keyed.withColumn("_c", F.sum(value).over(piece))
    totals = within.groupBy(*group_by, "_part").agg(F.sum(value).alias("_t"))
    earlier = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_by, "_part", F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_o"))
    cond = [within[c].eqNullSafe(offsets[c]) for c in group_by] + [within["_part"] == offsets["_part"]]
    joined = within.join(offsets, cond).select(within["*"], offsets["_o"])
    return joined.withColumn(name, F.col("_c") + F.col("_o")).drop("_c", "_o", "_part")


def previous_in_groups(df: DataFrame, group_by: list[str], order_by: list, cols: list[str], prefix: str = "prev_") -> DataFrame:
    """``lag(col) over (partition by group_by order by order_by)`` for each of ``cols``, skew-safe.

    Every row gets its global position ``_g`` in (group, order) order; the previous row
    of the same group is the row at ``_g - 1`` if it has the same group - an equi-join
    on a unique key, so no group is ever handled by a single task.
    """
    keyed = dense_keys(df, [*group_by, *order_by], "_g")
    prev = keyed.select(*[F.col(c).alias("_pg_" + c) for c in group_by], (F.col("_g") + 1).alias("_next"),
                        *[F.col(c).alias(prefix + c) for c in cols])
    cond = [keyed["_g"] == prev["_next"]] + [keyed[c].eqNullSafe(prev["_pg_" + c]) for c in group_by]
    joined = keyed.join(prev, cond, "left")
    return joined.select(keyed["*"], *[prev[prefix + c] for c in cols])


def exclusive_prefix_sums(df: DataFrame, order_by: list, values: list[str], prefix: str = "before_") -> DataFrame:
    """For each row, the sums of ``values`` over all rows earlier in ``order_by`` order.

    Rows are range-partitioned on the order and frozen (so no task holds more than its
    share), summed cumulatively within each range partition, and shifted by the totals
    of the earlier partitions - one number per partition and value, collected to the
    driver in a single aggregation.
    """
    frozen = _frozen_ranges(df, _cols(order_by)).withColumn("_part", F.shiftright(F.col("_pos"), _POS_BITS))
    totals = frozen.groupBy("_part").agg(*[F.sum(v).alias(v) for v in values]).collect()
    within = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    out = frozen
    for v in values:
        first = _partition_offset({r["_part"]: r[v] for r in totals})
        earlier = F.coalesce(F.sum(v).over(within), F.lit(0))
        out = out.withColumn(prefix + v, (first + earlier).cast("bigint"))
    return out.drop("_part", "_pos")


def pair_in_blocks(rows: DataFrame, partners: DataFrame, on: str, first: list[str], partner: str, rest: list[str]) -> DataFrame:
    """Every row with every partner of equal ``on``, up to ``BLOCK`` partners in one row; ``unpack_pairs`` gives each its own.

    A value with many rows and many partners makes far more pairs than there is input, so the
    pairs are neither sorted nor shuffled. The rows are sorted, and each knows how many pairs
    stand before it; where all rows of one ``first`` share their partners, the key of a pair
    follows from the ranks of its row and partner. Only the pairs of the other rows are sorted.
    Pairs are made in pieces of about ``PIECE_PAIRS``, however common a value is.
    """
    placed = dense_keys(partners.where(F.col(on).isNotNull()).select(on, partner), [on, partner], "_g")
    lists = placed.groupBy(on).agg(F.min("_g").alias("_list"), F.count(F.lit(1)).alias("_size"))
    sorted_rows = exclusive_prefix_sums(rows.join(lists, on).drop(on), [*first, *rest], ["_size"], "_before")
    groups = sorted_rows.groupBy(*first).agg(
        F.min("_before_size").alias("_start"), F.count(F.lit(1)).alias("_rows"), (F.min("_list") != F.max("_list")).alias("_mixed"))
    cond = [sorted_rows[c].eqNullSafe(groups[c]) for c in first]
    ready = sorted_rows.join(groups, cond).select(sorted_rows["*"], "_start", "_rows", "_mixed")

    # only lists with very many pairs are cut, so there are few of them
    cut = F.broadcast(sorted_rows.groupBy("_list").agg(F.ceil(F.sum("_size") / PIECE_PAIRS).alias("_pieces")).where("_pieces > 1"))
    pieces = F.coalesce("_pieces", F.lit(1))
    ready = ready.join(cut, "_list", "left").withColumn("_piece", F.pmod(F.xxhash64("_before_size"), pieces)).drop("_pieces")
    blocks = placed.join(lists, on).groupBy("_list", F.floor((F.col("_g") - F.col("_list")) / BLOCK).alias("_block")).agg(
        F.sort_array(F.collect_list(partner)).alias("_partners"))
    copies = blocks.join(cut, "_list", "left").select(
        "_list", "_block", "_partners", F.explode(F.sequence(F.lit(0).cast("bigint"), pieces - 1)).alias("_piece"))
    # few bytes are read here and very many pairs written, so the number of tasks follows that of the pairs, which reaches the driver
    total = sorted_rows.agg(F.sum("_size")).first()[0] or 0
    few = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = 2 + max(2 * total // PIECE_PAIRS, min(few, 50 * total // PIECE_PAIRS))
    packed = ready.repartition(tasks, "_list", "_piece").join(copies.repartition(tasks, "_list", "_piece"), ["_list", "_piece"])
    row = ((F.col("_before_size") - F.col("_start")) / F.col("_size")).cast("bigint")
    alike = packed.where("NOT _mixed").select(
        *first, *rest, (F.col("_start") + F.col("_block") * BLOCK * F.col("_rows") + row + 1).alias("_from"),
        F.col("_rows").alias("_step"), "_partners")
    # Parquet keeps repeated text once while a column has few texts, so the most repeated come first
    alike = alike.sortWithinPartitions(F.size("_partners").desc())
    pairs = packed.where("_mixed").select("_start", *first, F.explode("_partners").alias(partner), *rest)
    mixed = number_within_groups(pairs, first, [partner, *rest], "_n")
    return alike.unionByName(mixed.select(
        *first, *rest, (F.col("_start") + F.col("_n")).alias("_from"), F.lit(1).cast("bigint").alias("_step"), F.array(partner).alias("_partners")))


def unpack_pairs(packed: DataFrame, partner: str, key: str) -> DataFrame:
    """One row for each partner in the blocks of ``pair_in_blocks``, with its ``key``."""
    others = [c for c in packed.columns if c not in ("_from", "_step", "_partners")]
    pairs = packed.select(*others, "_from", "_step", F.posexplode("_partners").alias("_at", partner))
    return pairs.select((F.col("_from") + F.col("_at") * F.col("_step")).alias(key), *others, partner)


def paired_with_keys(rows: DataFrame, partners: DataFrame, on: str, first: list[str], partner: str, rest: list[str],
                     key: str) -> DataFrame:
    """Every row with every partner of equal ``on``, keyed 1, 2, ... in the order of ``first``, ``partner``, ``rest``."""
    return unpack_pairs(pair_in_blocks(rows, partners, on, first, partner, rest), partner, key).select(key, *first, partner, *rest)


def rank_as_text(number: Column, last: Column, digits: int) -> Column:
    """The place of ``number`` when 1, 2, ... ``last`` are sorted as text: 1, 10, 100, 11, ...; ``last`` has up to ``digits`` digits."""
    scale = F.element_at(F.array(*[F.lit(10**i).cast("bigint") for i in range(digits)]), digits + 1 - F.length(number.cast("string")))
    filled, places = number * scale, []
    for n in range(digits):
        # numbers of n + 1 digits up to this one: its own beginning counts, what continues it does not
        start, shift = F.lit(10**n).cast("bigint"), F.lit(10**(digits - 1 - n)).cast("bigint")
        upto = F.call_function("div", filled, shift) - F.when(number < start, 1).otherwise(0)
        places.append(F.greatest(F.least(last, upto) - start + 1, F.lit(0).cast("bigint")))
    return reduce(add, places)
