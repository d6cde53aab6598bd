"""Unpacking comma-packed review lists.

The feed carries five parallel lists per listing (user ids, user names, review ids,
titles and contents). Tokens are split on a plain ',', trimmed of U+0020 spaces, and
empty tokens are dropped.

* ``zip_per_row`` pairs the i-th tokens of the five lists inside one feed row, so a
  stray comma can only misalign that row. It is a narrow transformation: no shuffle.
* ``zip_across_feed`` is the shop's original alignment: each list is numbered over the
  whole feed in (src_row, position) order and the n-th tokens of all lists are paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import split_tokens
from shopflow.operators.keys import exclusive_prefix_sums

PACKED_COLUMNS = ["user_id", "user_name", "review_id", "review_title", "review_content"]

PRODUCT_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "actual_price",
    "rating",
    "rating_count",
    "about_product",
    "img_link",
    "product_link",
]

# Product columns that the staging table requires to be present.
REQUIRED_PRODUCT_COLUMNS = ["product_name", "category", "about_product", "img_link", "product_link"]

STAGED_KEY_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "actual_price",
    "rating",
    "rating_count",
    "about_product",
    "user_id",
    "user_name",
    "review_id",
    "review_title",
    "review_content",
    "img_link",
    "product_link",
]


def token_arrays(df: DataFrame, cols: list[str] = PACKED_COLUMNS, prefix: str = "_t_") -> DataFrame:
    """Add one array column of kept tokens per packed column."""
    return df.withColumns({prefix + c: split_tokens(c) for c in cols})


def zip_per_row(raw: DataFrame, keep: list[str] = PRODUCT_COLUMNS) -> DataFrame:
    """One row per review tuple: the i-th tokens of the five lists of one feed row.

    A row yields as many tuples as its shortest list; tuples carry the ``keep`` columns.
    """
    arrays = token_arrays(raw.select(*keep, *PACKED_COLUMNS))
    names = ["_t_" + c for c in PACKED_COLUMNS]
    shortest = F.least(*[F.size(F.col(n)) for n in names])
    zipped = F.slice(F.arrays_zip(*[F.col(n) for n in names]), 1, shortest)
    exploded = arrays.select(*keep, F.inline(zipped))
    return exploded.select(*keep, *[F.col("_t_" + c).alias(c) for c in PACKED_COLUMNS])


def token_counts(raw: DataFrame, cols: list[str] = PACKED_COLUMNS) -> DataFrame:
    """Number of kept tokens per packed column, as ``n_<column>`` int columns."""
    return raw.withColumns({"n_" + c: F.size(split_tokens(c)).cast("int") for c in cols})


def explode_positions(raw: DataFrame, col: str, keep: list[str]) -> DataFrame:
    """One row per kept token of ``col`` with its 1-based position among kept tokens."""
    return raw.select(*keep, F.posexplode(split_tokens(col)).alias("_p", "token")).select(
        *keep, (F.col("_p") + 1).cast("int").alias("position"), "token"
    )


def zip_across_feed(raw: DataFrame, order_col: str = "src_row") -> DataFrame:
    """The review tuples of the whole feed, each list numbered across all rows.

    Returns (tuple_no, user_id, user_name, review_id, review_title, review_content).
    Tokens are numbered per list in (``order_col``, position) order; re-delivered copies
    of a row (same ``order_col``, same content) contribute their tokens once per copy,
    one copy after the other. The numbering needs only each row's token counts: their
    running totals in row order (computed over small rows, range-partitioned) give every
    row the number of its first token. The five numbered lists are then aligned with one
    grouped shuffle on the number; numbers that not all lists reach are dropped, so the
    shortest list sets the count.
    """
    listings = raw.select(order_col, *PACKED_COLUMNS).groupBy(order_col).agg(
        F.count(F.lit(1)).alias("_copies"), *[F.first(c).alias(c) for c in PACKED_COLUMNS]
    )
    arrays = token_arrays(listings)
    sizes = arrays.select(order_col, *[
        (F.size("_t_" + c) * F.col("_copies")).cast("bigint").alias("_n_" + c) for c in PACKED_COLUMNS
    ])
    starts = exclusive_prefix_sums(sizes, [order_col], ["_n_" + c for c in PACKED_COLUMNS])
    rows = arrays.join(starts, order_col)
    # all five lists of a row in one pass: (list, first number, length, tokens) per list
    lists = F.array(*[
        F.struct(F.lit(c).alias("_list"), F.col("before__n_" + c).alias("_base"),
                 F.size("_t_" + c).alias("_len"), F.col("_t_" + c).alias("_toks"))
        for c in PACKED_COLUMNS
    ])
    per_row = rows.select("_copies", F.inline(lists))
    per_copy = per_row.select("_list", "_base", "_len", "_toks",
                              F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("_copy"))
    tokens = per_copy.select("_list", "_base", "_len", "_copy", F.posexplode("_toks").alias("_p", "_tok"))
    per_list = tokens.select(
        "_list", (F.col("_base") + F.col("_copy") * F.col("_len") + F.col("_p") + 1).alias("tuple_no"), "_tok"
    )
    aligned = per_list.groupBy("tuple_no").agg(
        *[F.max(F.when(F.col("_list") == c, F.col("_tok"))).alias(c) for c in PACKED_COLUMNS]
    )
    complete = F.lit(True)
    for c in PACKED_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return aligned.where(complete)
