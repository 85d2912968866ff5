"""Joins through a hot-key split give the same rows as a plain join."""

from __future__ import annotations

import pytest

from reelframe.operators.relational import HotKeySplit


@pytest.mark.parametrize("how", ["inner", "left_semi", "left"])
def test_split_join_equals_plain_join(spark, how):
    # One key holds most rows; a few keys are rare; one key has no value row.
    big = spark.createDataFrame(
        [("hot", i) for i in range(500)] + [(f"k{i}", i) for i in range(50)] + [("orphan", 1)], "key string, v int"
    )
    per_key = spark.createDataFrame([("hot", 1.5)] + [(f"k{i}", float(i)) for i in range(50)], "key string, x double")
    split = HotKeySplit(big, "key", max_hot=10, min_rows=1)
    assert split.has_hot and [r.key for r in split.hot.collect()] == ["hot"]
    expected = sorted(map(tuple, big.join(per_key, "key", how).collect()), key=repr)
    got = sorted(map(tuple, split.join(per_key, how).select(*big.join(per_key, "key", how).columns).collect()), key=repr)
    assert got == expected


def test_no_hot_key_joins_plainly(spark):
    big = spark.createDataFrame([(f"k{i}", i) for i in range(100)], "key string, v int")
    per_key = spark.createDataFrame([(f"k{i}", float(i)) for i in range(100)], "key string, x double")
    split = HotKeySplit(big, "key", max_hot=10, min_rows=1)
    assert not split.has_hot
    assert split.join(per_key).count() == 100


def test_split_on_two_columns(spark):
    big = spark.createDataFrame([("a", 1, i) for i in range(300)] + [("b", 2, i) for i in range(5)], "g string, r int, v int")
    per_key = spark.createDataFrame([("a", 1, 0.5), ("b", 2, 0.25)], "g string, r int, p double")
    split = HotKeySplit(big, ["g", "r"], max_hot=10, min_rows=1)
    assert [tuple(r) for r in split.hot.collect()] == [("a", 1)]
    got = sorted(map(tuple, split.join(per_key).select("g", "r", "v", "p").collect()))
    assert got == sorted(map(tuple, big.join(per_key, ["g", "r"]).select("g", "r", "v", "p").collect()))
