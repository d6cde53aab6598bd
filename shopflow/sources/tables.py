"""Reading stored tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``. Readers
never infer anything: column pruning and filters reach the Parquet scan because the
plans above select and filter declaratively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read every row and column of a stored table."""
    return spark.read.parquet(table_path(tables_dir, name))
