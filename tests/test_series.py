"""Rival series against a join of all pairs."""

from __future__ import annotations

import pytest

from reelframe import jobs, schemas
from reelframe.plans.series import CONCURRENT_SERIES_SQL, concurrent_series

from .builders import ratings, tt
from .oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, scale):
    assert_same(jobs.concurrent_series(spark, f"{data_root}/{scale}"), f"{data_root}/{scale}", CONCURRENT_SERIES_SQL)


def test_years_include_both_ends(spark):
    rows = [(1, 1990, 1995, ["A", "A"]), (2, 1995, None, ["B", "A"]), (3, 1996, 1990, ["A"]), (4, 2020, None, ["A"]), (5, 1980, 1990, ["", "A"])]
    series = [(tt(i), "tvSeries", None, None, 0, first, last, None, genres) for i, first, last, genres in rows]
    catalog = spark.createDataFrame(series, schemas.TITLE_BASICS)
    rated = ratings(spark, [(tt(i), 5.0, i * 10) for i in (1, 2, 3, 5)] + [(tt(1), 5.0, 99)])
    got = sorted(map(tuple, concurrent_series(catalog, rated).collect()))
    assert got == [(tt(1), 1, tt(5), 50), (tt(1), 2, tt(2), 20), (tt(2), 1, tt(1), 99), (tt(4), 1, tt(2), 20), (tt(5), 1, tt(1), 99)]
    assert concurrent_series(catalog.limit(0), rated).count() == 0
