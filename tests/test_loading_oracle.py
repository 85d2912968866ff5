"""Load, quarantine, merge, history and export jobs agree with DuckDB statements."""

from __future__ import annotations

import pytest

from reelframe import jobs
from reelframe.plans import loading

from .oracle import assert_same

CASES = [
    (jobs.load_title_basics, loading.LOAD_TITLE_BASICS_SQL),
    (jobs.load_title_ratings, loading.LOAD_TITLE_RATINGS_SQL),
    (jobs.load_title_crew, loading.LOAD_TITLE_CREW_SQL),
    (jobs.load_name_basics, loading.LOAD_NAME_BASICS_SQL),
    (jobs.quarantine_dump_lines, loading.QUARANTINE_DUMP_LINES_SQL),
    (jobs.dump_verdict_counts, loading.DUMP_VERDICT_COUNTS_SQL),
    (jobs.merge_title_basics, loading.MERGE_TITLE_BASICS_SQL),
    (jobs.merge_title_ratings, loading.MERGE_TITLE_RATINGS_SQL),
    (jobs.merge_title_crew, loading.MERGE_TITLE_CREW_SQL),
    (jobs.merge_name_basics, loading.MERGE_NAME_BASICS_SQL),
    (jobs.title_changes, loading.TITLE_CHANGES_SQL),
    (jobs.rating_history, loading.RATING_HISTORY_SQL),
    (jobs.export_catalog_tsv, loading.EXPORT_CATALOG_TSV_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_duckdb(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql)
