"""Streaming jobs give the batch answers, whatever the batch cuts and restarts."""

from __future__ import annotations

import os
import uuid

import pytest

from tests.conftest import assert_same_rows
from tokomart.operators import cleaning
from tokomart.sources.feeds import read_feed
from tokomart.sources.storage import shared_root
from tokomart.streaming.versions import VersionedTable


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def landed(spark, request):
    """A small feed cut by landing time into six files: plain, and with odd rows."""
    root = os.path.join(shared_root(spark), "tests", f"landing-{uuid.uuid4().hex[:8]}")
    feed = read_feed(spark, request.getfixturevalue(request.param), "transaction_feed")
    feed.repartitionByRange(6, "ingested_at").write.parquet(root)
    return feed, root


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_merges_write_each_row_a_few_times(spark):
    """Merges leave the latest version of every key, and no batch rewrites the whole table."""
    path = os.path.join(shared_root(spark), "tests", f"versions-{uuid.uuid4().hex[:8]}")
    schema = "booking_id string, ingested_at int, v int"
    table = VersionedTable(spark, path, spark.createDataFrame([], schema).schema, cleaning.latest_versions, folders=2)
    assert table.rows().count() == 0
    batches = 10
    for i in range(batches):
        new = spark.createDataFrame([(f"b{i}", i, i), ("often", i, i), ("first", -i, i)], schema).coalesce(1)
        table.merge(new, i)
        if i == 4:  # a batch that is replayed changes nothing
            table.merge(new, i)
    expected = [(f"b{i}", i, i) for i in range(batches)] + [("often", batches - 1, batches - 1), ("first", 0, 0)]
    assert_same_rows(rows(table.rows()), expected, "versions")
    assert spark.read.parquet(os.path.join(path, "rows")).count() < 5 * batches
