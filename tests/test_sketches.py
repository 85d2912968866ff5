"""Approximate queries stay within their error bounds against exact DuckDB answers."""

from __future__ import annotations

import math

import pytest

from reelframe import jobs

from .oracle import duckdb_rows

EXACT_PERSON_COUNTS = """
SELECT nconst, count(DISTINCT tconst) AS c FROM (
  SELECT tconst, unnest(list_concat(coalesce(directors, []), coalesce(writers, []))) AS nconst FROM title_crew
) WHERE nconst IS NOT NULL AND nconst <> '' GROUP BY nconst
"""

EXACT_DECADE_PEOPLE = """
WITH d AS (SELECT tconst, min(startYear) - ((min(startYear) % 10) + 10) % 10 AS decade
           FROM title_basics WHERE startYear IS NOT NULL GROUP BY tconst),
c AS (SELECT tconst, unnest(list_concat(coalesce(directors, []), coalesce(writers, []))) AS nconst FROM title_crew)
SELECT d.decade, count(DISTINCT c.nconst) AS c FROM c JOIN d ON c.tconst = d.tconst
WHERE c.nconst IS NOT NULL AND c.nconst <> '' GROUP BY d.decade
"""

SORTED_RATINGS = """
WITH t AS (SELECT DISTINCT tconst, titleType FROM title_basics),
r AS (SELECT DISTINCT tconst, averageRating, numVotes FROM title_ratings)
SELECT t.titleType, list_sort(list(r.averageRating)) AS v FROM r JOIN t ON r.tconst = t.tconst GROUP BY t.titleType
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_person_title_counts_within_bounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    exact = dict(duckdb_rows(folder, EXACT_PERSON_COUNTS)[1])
    got = {r.nconst: r.title_count_estimate for r in jobs.approx_person_title_counts(spark, folder).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[k] - c) <= 0.03 * c + 1 for k, c in exact.items())
    assert close >= 0.99 * len(exact)
    assert all(abs(got[k] - c) <= 0.10 * c + 1 for k, c in exact.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decade_people_within_bounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    exact = dict(duckdb_rows(folder, EXACT_DECADE_PEOPLE)[1])
    got = {r.decade: r.people_estimate for r in jobs.approx_distinct_people_by_decade(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - c) <= 0.05 * c + 1 for d, c in exact.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rating_quantiles_within_rank_bounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    values = {t: [float(x) for x in v] for t, v in duckdb_rows(folder, SORTED_RATINGS)[1]}
    rows = jobs.approx_rating_quantiles(spark, folder).collect()
    assert {r.titleType for r in rows} == set(values)
    for r in rows:
        v = values[r.titleType]
        n = len(v)
        assert r.titles == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(v) if x == float(est)]
            assert positions, (r.titleType, q, est)
            assert min(positions) <= target + 0.01 * n and max(positions) >= target - 0.01 * n
