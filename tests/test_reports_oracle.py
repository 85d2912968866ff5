"""Each report agrees with an independent DuckDB statement on the sample catalogs."""

from __future__ import annotations

import pytest

from reelframe import jobs
from reelframe.plans import reports

from .oracle import assert_same

CASES = [
    (jobs.genre_growth, reports.GENRE_GROWTH_SQL),
    (jobs.genre_period_delta, reports.GENRE_PERIOD_DELTA_SQL),
    (jobs.genre_growth_by_type, reports.GENRE_GROWTH_BY_TYPE_SQL),
    (jobs.genre_ratings_by_decade, reports.GENRE_RATINGS_BY_DECADE_SQL),
    (jobs.genre_ratings_by_decade_nested, reports.GENRE_RATINGS_BY_DECADE_NESTED_SQL),
    (jobs.decade_genre_weighted_rating, reports.DECADE_GENRE_WEIGHTED_RATING_SQL),
    (jobs.top_directors, reports.TOP_DIRECTORS_SQL),
    (jobs.top_writers, reports.TOP_WRITERS_SQL),
    (jobs.director_rating_stats, reports.DIRECTOR_RATING_STATS_SQL),
    (jobs.top_directors_by_genre, reports.TOP_DIRECTORS_BY_GENRE_SQL),
    (jobs.prolific_crew, reports.PROLIFIC_CREW_SQL),
    (jobs.person_title_counts, reports.PERSON_TITLE_COUNTS_SQL),
    (jobs.prolific_crew_by_period, reports.PROLIFIC_CREW_BY_PERIOD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_duckdb(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql)
