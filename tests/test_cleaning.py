"""Cleaned tables, title documents and weekly charts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from reelframe import jobs, schemas
from reelframe.plans import charts, cleaning, documents
from reelframe.sources.catalog import Catalog

from .builders import crew, names, nm, ratings, titles, tt
from .oracle import assert_same

CASES = [
    (jobs.standardize_titles, cleaning.STANDARDIZE_TITLES_SQL),
    (jobs.publish_clean_catalog, cleaning.CLEAN_CATALOG_SQL),
    (jobs.title_documents, documents.TITLE_DOCUMENTS_SQL),
    (jobs.weekly_vote_gainers, charts.WEEKLY_VOTE_GAINERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_duckdb(spark, data_root, scale, job, sql):
    assert_same(job(spark, f"{data_root}/{scale}"), f"{data_root}/{scale}", sql)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_most_common_spelling_wins(spark):
    catalog = titles(
        spark,
        [
            (tt(1), "Movie ", 2000, ["drama", "\tDrama", "", "ÉPOQUE"]),
            (tt(1), "Movie ", 2000, ["drama", "\tDrama", "", "ÉPOQUE"]),
            (tt(2), "movie", 2000, ["Drama ", "époque"]),
            (tt(3), "Movie", 2000, ["Drama", " "]),
            (tt(4), " \n", 2000, [" "]),
            (tt(5), None, 2000, None),
        ],
    )
    once = cleaning.standardize_titles(catalog)
    got = {r["tconst"]: (r["titleType"], r["genres"]) for r in once.collect()}
    assert once.count() == 5 and got == {
        tt(1): ("Movie", ["Drama", "ÉPOQUE"]),
        tt(2): ("Movie", ["Drama", "ÉPOQUE"]),
        tt(3): ("Movie", ["Drama"]),
        tt(4): (None, []),
        tt(5): (None, None),
    }
    assert rows(cleaning.standardize_titles(once)) == rows(once)


def test_cleaning_again_changes_nothing(spark, data_root):
    catalog = Catalog(spark, f"{data_root}/odd")
    once = {t: rows.checkpoint() for t, rows in cleaning.clean_catalog({t: catalog.table(t) for t in schemas.CATALOG}).items()}
    for table, again in cleaning.clean_catalog(once).items():
        assert rows(again) == rows(once[table])


def test_documents_name_people_in_order(spark):
    people = names(spark, [(nm(1), "Ann"), (nm(1), "Ann"), (nm(2), None)])
    credited = crew(spark, [(tt(1), [nm(3), nm(1), "", nm(3)], [nm(1), nm(2)]), (tt(2), None, []), (tt(7), [nm(1)], None)])
    rated = ratings(spark, [(tt(1), 5.0, 10), (tt(1), 6.0, 10), (tt(1), 9.0, 2), (tt(7), 5.0, 1)])
    catalog = titles(spark, [(tt(1), "movie", 2000, ["A"])] * 2 + [(tt(2), None, None, None), (tt(3), "short", 1, [])])
    got = {r["tconst"]: r for r in documents.title_documents(catalog, rated, credited, people).collect()}
    assert set(got) == {tt(1), tt(2), tt(3)}
    assert (got[tt(1)]["averageRating"], got[tt(1)]["numVotes"]) == (Decimal("6.0"), 10)
    assert [tuple(p) for p in got[tt(1)]["directors"]] == [(nm(3), None), (nm(1), "Ann")]
    assert [tuple(p) for p in got[tt(1)]["writers"]] == [(nm(1), "Ann"), (nm(2), None)]
    assert got[tt(2)]["directors"] == got[tt(3)]["writers"] == [] and got[tt(2)]["numVotes"] is None


def test_gains_count_from_the_last_snapshot_before_the_week(spark):
    def line(i, day, title, votes, number=1, received=None):
        at = dt.datetime(2026, 10, day, 12, tzinfo=dt.timezone.utc)
        return (i, "title.ratings", "f", at, received or at, number, f"{title}\t5.0\t{votes}")

    late = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame(
        [
            line(1, 5, tt(1), 100),  # a Monday
            line(2, 11, tt(1), 130),  # the Sunday after it
            line(3, 8, tt(1), 900, received=late),  # in between, received late
            line(4, 26, tt(1), 150),  # two weeks without a snapshot before it
            line(5, 26, tt(1), 190, number=2),
            line(6, 26, tt(2), 7),
            line(7, 27, tt(3), 5),
        ],
        schemas.DUMP_LINES,
    )
    catalog = titles(spark, [(tt(1), "movie", 2000, None)])
    got = charts.weekly_vote_gainers(catalog, ratings(spark, [(tt(1), 5.0, 40), (tt(1), 6.0, 60), (tt(3), 5.0, 5)]), lines)
    assert sorted(map(tuple, got.collect())) == [
        (dt.date(2026, 10, 5), 1, tt(1), f"Title {tt(1)}", 70, 130),
        (dt.date(2026, 10, 26), 1, tt(1), f"Title {tt(1)}", 60, 190),
        (dt.date(2026, 10, 26), 2, tt(2), None, 7, 7),
    ]


def _jobs_of(spark, group, build):
    """The Spark jobs that run while a table is only being planned."""
    spark.sparkContext.setJobGroup(group, group)
    build()
    found = spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    spark.sparkContext.setJobGroup("tests", "tests")
    return list(found)


def test_documents_read_the_crew_in_one_pass(spark):
    people = names(spark, [(nm(1), "Ann"), (nm(1), "Ann"), (nm(2), None)])
    credited = crew(spark, [(tt(1), [nm(2), nm(1), nm(2)], [nm(1)])])
    assert _jobs_of(spark, "documents", lambda: documents.named_crew(credited, people)) == []
    row = documents.named_crew(credited, people).first()
    assert [tuple(p) for p in row["directors"]] == [(nm(2), None), (nm(1), "Ann")]
    assert [tuple(p) for p in row["writers"]] == [(nm(1), "Ann")]


def test_known_ids_are_kept_in_one_pass(spark):
    people = names(spark, [(nm(1), "Ann"), (nm(1), "Ann"), (nm(3), None)])
    credited = crew(spark, [(tt(1), [nm(3), nm(2), nm(1), nm(3)], None), (tt(2), [nm(2)], [nm(1)])])

    def kept():
        return cleaning.keep_known_ids(credited, "tconst", ("directors", "writers"), people, "nconst")

    assert _jobs_of(spark, "known ids", kept) == []
    assert sorted(map(tuple, kept().collect())) == [(tt(1), [nm(3), nm(1)], None), (tt(2), [], [nm(1)])]
