"""Commit-log tables: atomic replace, replay-safe slices, and sets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelframe.sources import tables
from reelframe.sources.tables import CommittedSet, CommittedTable

SCHEMA = "k int, v string"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replace_shows_only_the_newest_version(spark, scratch):
    t = CommittedTable(spark, f"{scratch}/t")
    assert not t.exists()
    t.replace(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    t.replace(spark.createDataFrame([(3, "c")], SCHEMA))
    assert _rows(t.read()) == [(3, "c")]


def test_replayed_slice_supersedes_its_earlier_attempt(spark, scratch):
    t = CommittedTable(spark, f"{scratch}/t")
    t.append(spark.createDataFrame([(1, "a")], SCHEMA), "000000000000")
    t.append(spark.createDataFrame([(2, "b")], SCHEMA), "000000000001")
    t.append(spark.createDataFrame([(2, "b")], SCHEMA), "000000000001")
    assert _rows(t.read()) == [(1, "a"), (2, "b")]


def test_empty_slices_read_with_their_schema(spark, scratch):
    t = CommittedTable(spark, f"{scratch}/t")
    t.append(spark.createDataFrame([], SCHEMA), "000000000000")
    df = t.read()
    assert df.columns == ["k", "v"] and df.count() == 0


def test_failed_write_publishes_nothing(spark, scratch):
    t = CommittedTable(spark, f"{scratch}/t")
    t.replace(spark.createDataFrame([(1, "a")], SCHEMA))
    bad = spark.createDataFrame([(1, "a")], SCHEMA).selectExpr("k", "raise_error('stop') AS v")
    with pytest.raises(Exception):
        t.replace(bad)
    assert _rows(t.read()) == [(1, "a")]


def test_set_becomes_visible_at_commit(spark, scratch):
    root = f"{scratch}/s"
    first = CommittedSet(spark, root)
    first.stage("x", spark.createDataFrame([(1, "a")], SCHEMA))
    assert CommittedSet.names(spark, root) == set()
    first.commit()
    second = CommittedSet(spark, root)
    second.stage("x", spark.createDataFrame([(2, "b")], SCHEMA))
    assert _rows(CommittedSet.read(spark, root, "x")) == [(1, "a")]
    second.commit()
    assert _rows(CommittedSet.read(spark, root, "x")) == [(2, "b")]


def test_set_slices_union_one_attempt_each(spark, scratch):
    root = f"{scratch}/s"
    for version, rows in (("000000000000", [(1, "a")]), ("000000000001", [(2, "b")]), ("000000000001", [(2, "b")])):
        part = CommittedSet(spark, root, version=version)
        part.stage("x", spark.createDataFrame(rows, SCHEMA))
        part.commit()
    unfinished = CommittedSet(spark, root, version="000000000002")
    unfinished.stage("x", spark.createDataFrame([(3, "c")], SCHEMA))
    got = CommittedSet.read(spark, root, "x")
    assert _rows(got) == [(1, "a"), (2, "b")]


def test_compacted_slices_read_the_same(spark, scratch):
    plain, summed = CommittedTable(spark, f"{scratch}/plain"), CommittedTable(spark, f"{scratch}/summed")

    def total(df):
        return df.groupBy("v").agg(F.sum("k").cast("int").alias("k")).select("k", "v")

    for i in range(6):
        rows = spark.createDataFrame([(i, "a")], SCHEMA)
        plain.append(rows, f"{i:03d}")
        summed.append(rows, f"{i:03d}")
        if i in (0, 3, 5):
            tables.compact(spark, plain.root)
            tables.compact(spark, summed.root, {summed.NAME: total})
    # The last slice is written again, as a restarted stream does.
    summed.append(spark.createDataFrame([(5, "a")], SCHEMA), "005")
    assert _rows(plain.read()) == [(i, "a") for i in range(6)]
    assert _rows(summed.read()) == [(5, "a"), (10, "a")]
    assert len(tables._commits(spark, summed.root)) == 2
