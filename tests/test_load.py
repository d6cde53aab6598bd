"""The whole load, its restartable form, and its refusal to publish broken data."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from shopflow.sources.feed import FEED_SCHEMA, read_feed, store_feed
from shopflow.sources.storage import shared_root
from shopflow.sources.tables import read_table


def _inputs(spark, folder):
    return read_table(spark, folder, "raw_feed"), read_table(spark, folder, "allow_list")


def _root(spark):
    return f"{shared_root(spark)}/tests/{uuid.uuid4().hex}"


def test_feed_csv_round_trip_and_quarantine(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    # made-up listing: a quoted field with a comma, a doubled quote and a line break
    header = ",".join(f.name for f in FEED_SCHEMA.fields)
    good = 'P1,"Cable, ""long""\nmodel",C|D,9.99,4.10,3,About,U1,Ann,R1,T,"fine, ok",img,link,1'
    bad = "P2,Name,C,,,,About,   ,Bo,R2,T,c,img,link,2"
    with open(f"{folder}/feed.csv", "w") as fh:
        fh.write(header + "\n" + good + "\n" + bad + "\n")
    feed = read_feed(spark, folder, "csv", multiline=True)
    valid, quarantine = store_feed(spark, feed, root=f"{_root(spark)}/raw_feed")
    rows = valid.collect()
    assert len(rows) == 1 and rows[0].product_name == 'Cable, "long"\nmodel' and rows[0].review_content == "fine, ok"
    q = quarantine.collect()
    assert len(q) == 1 and q[0].failed_columns == ["user_id"]
    assert valid.count() + quarantine.count() == feed.count()


def test_feed_rows_are_either_stored_or_quarantined(spark, odd):
    from shopflow.sources.feed import FEED_REQUIRED_TEXT

    feed = read_feed(spark, f"{odd}/raw_feed.parquet", "parquet")
    valid, quarantine = store_feed(spark, feed, root=f"{_root(spark)}/raw_feed")
    assert valid.count() + quarantine.count() == feed.count()
    for r in quarantine.collect():
        assert r.failed_columns
        for c in r.failed_columns:
            v = r[c]
            assert v is None or (c in FEED_REQUIRED_TEXT and v.strip(" ") == "")
