"""Table layouts for lookups: a copy clustered by a key serves range and point lookups.

A row store would use an index. On Parquet the equivalent is a copy range-partitioned
and sorted on the lookup key: every file and row group then covers a narrow key range,
so a filter pushed into the scan skips everything outside it by min/max statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopflow.sources.storage import write_parquet


def clustered_write(df: DataFrame, path: str, order: list[str]) -> DataFrame:
    """Write ``df`` range-partitioned and sorted by ``order``; read it back.

    End ``order`` with a unique column: range bounds then split a value shared by many
    rows (a heavy account, a common or NULL price) over several files instead of one.
    """
    write_parquet(df.repartitionByRange(*order).sortWithinPartitions(*order), path)
    return df.sparkSession.read.parquet(path)
