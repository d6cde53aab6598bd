"""Moving stored shop tables into copies that obey the declared rules.

Tables are taken parents first. A row goes to quarantine if a text is too long, if its code
repeats one of an earlier row, or if it refers to a row that is missing or in quarantine
itself; so failures spread along references, within a table as well, until nothing changes.
All copies and their quarantines become visible in one step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.text import fold_key
from shopflow.plans.audits import lookup_tables
from shopflow.plans.schema import SPECS, TableSpec
from shopflow.sources.storage import TableStore, freeze, new_folder
from shopflow.sources.tables import read_table

#: tables that are moved, parents before children
MIGRATED_TABLES = ["product_category", "product", "product_item", "site_user", "shopping_cart", "user_payment_method", "shop_order"]


def _too_long(spec: TableSpec) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(F.length(c.name) > c.max_chars, F.lit(False)) for c in spec.columns if c.max_chars],
                  F.lit(False))


def _mark_repeats(rows: DataFrame, key: str, text: str) -> DataFrame:
    """Set ``reason`` where ``text`` equals that of a row with a smaller key, ignoring case and trailing spaces."""
    # only texts that repeat are joined, however often the most common one occurs
    firsts = rows.groupBy(fold_key(text).alias("_text")).agg(F.min(key).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    later = F.when(F.col(key) > F.col("_first"), F.lit("duplicate"))
    return rows.join(firsts, fold_key(rows[text]) == firsts["_text"], "left").withColumn(
        "reason", F.coalesce("reason", later)).drop("_text", "_first", "_n")


def _mark_lost(rows: DataFrame, ref: str, parents: DataFrame, parent_key: str) -> DataFrame:
    """Set ``reason`` where ``ref`` names no row of ``parents``."""
    known = parents.select(F.col(parent_key).cast("bigint").alias("_parent")).distinct()
    lost = F.when(F.col(ref).isNotNull() & F.col("_parent").isNull(), F.lit("reference"))
    return rows.join(known, rows[ref] == known["_parent"], "left").withColumn("reason", F.coalesce("reason", lost)).drop("_parent")


def split_rows(spec: TableSpec, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """One copy of each row with its ``reason``: length, duplicate or reference, the first that applies; NULL if it keeps all rules.

    ``parents`` are valid rows of the tables that it refers to. References within the table are
    followed until no further row fails, one round for each step of the longest chain of failures.
    """
    rows = rows.dropDuplicates([spec.key]).withColumn("reason", F.when(_too_long(spec), F.lit("length")))
    for text in spec.unique:
        rows = _mark_repeats(rows, spec.key, text)
    for ref, parent, parent_key in spec.foreign_keys:
        if parent != spec.name:
            rows = _mark_lost(rows, ref, parents[parent], parent_key)
    rows = freeze(rows, "migrated")
    for ref, parent, parent_key in spec.foreign_keys:
        while parent == spec.name:
            failed = rows.where("reason IS NOT NULL").count()
            rows = freeze(_mark_lost(rows, ref, rows.where("reason IS NULL"), parent_key), "migrated")
            if rows.where("reason IS NOT NULL").count() == failed:
                break
    return rows


def migrate_stored_tables(store: TableStore, tables: dict[str, DataFrame], lookups: dict[str, DataFrame]) -> DataFrame:
    """Write valid rows of ``tables`` to tables of the same names, the others to ``rejected_<name>``.

    Returns table_name, key_value and reason of every rejected row. Rows with equal keys are copies and count once.
    """
    valid, paths, failed = dict(lookups), {}, []
    for name in MIGRATED_TABLES:
        spec, columns = SPECS[name], tables[name].columns
        rows = split_rows(spec, tables[name], valid)
        valid[name] = rows.where("reason IS NULL").select(*columns)
        paths[name] = store.write_attempt(name, valid[name])
        paths[f"rejected_{name}"] = store.write_attempt(f"rejected_{name}", rows.where("reason IS NOT NULL"))
        failed.append(store.spark.read.parquet(paths[f"rejected_{name}"]).select(
            F.lit(name).alias("table_name"), F.col(spec.key).cast("bigint").alias("key_value"), "reason"))
    store.publish_all({}, paths)
    return reduce(DataFrame.unionByName, failed)


def run_migrate_stored_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move the folder's shop tables into valid copies in a new place, and list the rows left behind."""
    tables = {name: read_table(spark, tables_dir, name) for name in MIGRATED_TABLES}
    return migrate_stored_tables(TableStore(spark, new_folder(spark, "migrated")), tables, lookup_tables(spark))


# --- Reference SQL (DuckDB) for tests -------------------------------------------------

def _reasons_sql(name: str, lost: str) -> str:
    """(key_value, reason) of each row of table ``name``; ``lost`` tells rows ``t`` with a broken reference."""
    spec = SPECS[name]
    long = " OR ".join(f"length({c.name}) > {c.max_chars}" for c in spec.columns if c.max_chars) or "FALSE"
    repeat = " OR ".join(f"EXISTS (SELECT 1 FROM {name} o WHERE lower(rtrim(o.{c}, ' ')) = lower(rtrim(t.{c}, ' ')) AND o.{spec.key} < t.{spec.key})"
                         for c in spec.unique) or "FALSE"
    return f"""SELECT DISTINCT ON (t.{spec.key}) t.*, t.{spec.key} AS key_value,
  CASE WHEN {long} THEN 'length' WHEN {repeat} THEN 'duplicate' WHEN {lost} THEN 'reference' END AS reason FROM {name} t"""


def _lost(ref: str, parent: str, key: str) -> str:
    return f"(t.{ref} IS NOT NULL AND t.{ref} NOT IN (SELECT {key} FROM {parent} WHERE reason IS NULL AND {key} IS NOT NULL))"


# Rows that break a length, uniqueness or reference rule, or depend on one that does.
REJECTED_ROWS_SQL = f"""WITH RECURSIVE roots AS ({_reasons_sql('product_category',
    't.parent_category_id NOT IN (SELECT category_id FROM product_category WHERE category_id IS NOT NULL)')}),
fallen AS (SELECT category_id FROM roots WHERE reason IS NOT NULL
           UNION SELECT c.category_id FROM roots c JOIN fallen f ON c.parent_category_id = f.category_id),
c AS (SELECT * REPLACE (coalesce(reason, CASE WHEN category_id IN (SELECT category_id FROM fallen WHERE category_id IS NOT NULL)
        THEN 'reference' END) AS reason) FROM roots),
p AS ({_reasons_sql('product', _lost('category_id', 'c', 'category_id'))}),
i AS ({_reasons_sql('product_item', _lost('product_id', 'p', 'product_id'))}),
u AS ({_reasons_sql('site_user', 'FALSE')}),
k AS ({_reasons_sql('shopping_cart', _lost('user_id', 'u', 'user_id'))}),
m AS ({_reasons_sql('user_payment_method', _lost('user_id', 'u', 'user_id') + ' OR t.payment_type_id NOT BETWEEN 1 AND 4')}),
o AS ({_reasons_sql('shop_order', ' OR '.join([_lost('user_id', 'u', 'user_id'), _lost('payment_method_id', 'm', 'user_payment_id'),
                                              't.shipping_method_id NOT BETWEEN 1 AND 3', 't.status_id NOT BETWEEN 1 AND 5']))})
""" + " UNION ALL ".join(f"SELECT '{name}' AS table_name, key_value, reason FROM {short} WHERE reason IS NOT NULL"
                         for name, short in zip(MIGRATED_TABLES, "cpiukmo"))
