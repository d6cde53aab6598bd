"""Accounts merged and erased, a second delivery and column profiles, worked by hand."""

from __future__ import annotations

import uuid
from shopflow.plans.catalog_profile import publish_shop_tables
from shopflow.sources.storage import TableStore, new_folder, shared_root


def empty_store(spark):
    return TableStore(spark, f"{shared_root(spark)}/tests/accounts-{uuid.uuid4().hex}")


def test_profiles_by_name(spark):
    path, none = new_folder(spark, "profile"), new_folder(spark, "profile")
    rows = spark.createDataFrame([("a", 1), ("A", None), (None, 1), ("a", 1), ("", 2)], "t string, `a.b` int")
    rows.write.parquet(path)
    rows.limit(0).write.parquet(none)
    for _ in range(2):
        found = publish_shop_tables(spark, "profiles_" + path[-8:], {"some": path, "none": none}).collect()
        assert sorted(map(tuple, found)) == [("none", "a.b", 2, 0, 0, 0), ("none", "t", 1, 0, 0, 0), ("some", "a.b", 2, 5, 1, 2), ("some", "t", 1, 5, 1, 3)]
