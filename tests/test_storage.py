"""Tables become visible only when published; a table is the union of its parts."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from shopflow.sources.storage import Conflict, TableStore, freeze, shared_root


def test_unpublished_attempt_is_invisible_and_parts_add_up(spark):
    store = TableStore(spark, f"{shared_root(spark)}/tests/store-{uuid.uuid4().hex}")
    first = spark.createDataFrame([(1,), (2,)], "k bigint")
    path = store.write_attempt("t", first)
    assert not store.committed("t")
    store.publish("t", path)
    assert sorted(r.k for r in store.read("t").collect()) == [1, 2]
    store.commit("t", spark.createDataFrame([(3,)], "k bigint"))
    assert sorted(r.k for r in store.read("t").collect()) == [1, 2, 3]
    store.write_attempt("t", spark.createDataFrame([(4,)], "k bigint"))
    assert store.read("t").count() == 3


def test_frozen_copy_keeps_rows_and_types(spark):
    df = spark.createDataFrame([(1, "a", None)], "k bigint, s string, t timestamp_ntz")
    frozen = freeze(df, "test")
    assert frozen.schema == df.schema and frozen.collect() == df.collect()


def test_tables_change_together_and_a_late_writer_is_refused(spark):
    store = TableStore(spark, f"{shared_root(spark)}/tests/store-{uuid.uuid4().hex}")
    row = lambda k: spark.createDataFrame([(k,)], "k bigint")
    assert store.version() == 0 and store.tables() == {}
    base = store.publish_all({"a": store.write_attempt("a", row(1)), "b": store.write_attempt("b", row(2))})
    late = store.write_attempt("a", row(9))
    store.publish_all({"a": store.write_attempt("a", row(3))}, {"b": store.write_attempt("b", row(4))}, after=base)
    with pytest.raises(Conflict):
        store.publish_all({"a": late}, after=base)
    read = lambda name, *version: sorted(r.k for r in store.read(name, *version).collect())
    assert (read("a"), read("b")) == ([1, 3], [4]) and (read("a", base), read("b", base)) == ([1], [2])


def test_writers_at_once_lose_nothing(spark):
    store = TableStore(spark, f"{shared_root(spark)}/tests/store-{uuid.uuid4().hex}")
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda i: store.publish("t", f"/part-{i}"), range(12)))
    assert store.version() == 12 and sorted(store.locations("t")) == sorted(f"/part-{i}" for i in range(12))
