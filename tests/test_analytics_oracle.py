"""Catalog analytics agree with independent DuckDB statements on the samples."""

from __future__ import annotations

import pytest

from reelframe import jobs
from reelframe.plans import analytics as Q

from .oracle import assert_same

CASES = [
    (jobs.namesake_groups, Q.NAMESAKE_GROUPS_SQL),
    (jobs.dual_role_people, Q.DUAL_ROLE_PEOPLE_SQL),
    (jobs.profession_cohorts, Q.PROFESSION_COHORTS_SQL),
    (jobs.person_career_span, Q.PERSON_CAREER_SPAN_SQL),
    (jobs.directors_by_decade_top, Q.DIRECTORS_BY_DECADE_TOP_SQL),
    (jobs.director_writer_pairs, Q.DIRECTOR_WRITER_PAIRS_SQL),
    (jobs.genre_cooccurrence, Q.GENRE_COOCCURRENCE_SQL),
    (jobs.genre_decade_trend, Q.GENRE_DECADE_TREND_SQL),
    (jobs.decade_type_counts, Q.DECADE_TYPE_COUNTS_SQL),
    (jobs.runtime_by_decade, Q.RUNTIME_BY_DECADE_SQL),
    (jobs.genre_vote_share, Q.GENRE_VOTE_SHARE_SQL),
    (jobs.genre_rating_rollup, Q.GENRE_RATING_ROLLUP_SQL),
    (jobs.rating_percentile_in_decade, Q.RATING_PERCENTILE_IN_DECADE_SQL),
    (jobs.rating_histogram, Q.RATING_HISTOGRAM_SQL),
    (jobs.unrated_titles_by_type, Q.UNRATED_TITLES_BY_TYPE_SQL),
    (jobs.top_titles_per_genre, Q.TOP_TITLES_PER_GENRE_SQL),
    (jobs.title_genre_pairs, Q.TITLE_GENRE_PAIRS_SQL),
    (jobs.title_credits, Q.TITLE_CREDITS_SQL),
    (jobs.rated_titles, Q.RATED_TITLES_SQL),
    (jobs.orphan_crew_ids, Q.ORPHAN_CREW_IDS_SQL),
    (jobs.orphan_title_refs, Q.ORPHAN_TITLE_REFS_SQL),
    (jobs.duplicate_rows_report, Q.DUPLICATE_ROWS_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_duckdb(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql)
