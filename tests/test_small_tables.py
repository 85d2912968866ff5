"""Jobs on a few rows each, with results worked out by hand."""

from __future__ import annotations

import pytest

from reelframe import jobs, schemas
from reelframe.operators import graph
from reelframe.operators.graph import bfs_degrees, connected_components
from reelframe.operators.relational import broadcast_if_small
from reelframe.plans import analytics, network, refresh
from reelframe.sources.tables import CommittedSet

from .builders import crew, names, nm, ratings, titles, tt


def _write(tables, folder):
    for table, df in tables.items():
        df.write.parquet(f"{folder}/{table}.parquet")


def test_export_returns_one_row_per_person_despite_line_breaks(spark, scratch):
    tables = {
        "title_basics": titles(spark, []),
        "title_ratings": ratings(spark, []),
        "title_crew": crew(spark, []),
        "name_basics": names(spark, [(nm(1), "Two\nlines"), (nm(2), "Carriage\r")]),
    }
    _write(tables, scratch)
    lines = {r["line"].split("\t")[0]: r["line"] for r in jobs.export_catalog_tsv(spark, scratch).collect()}
    assert len(lines) == 2 and lines[nm(1)].split("\t")[1] == "Two\nlines"


def test_orphan_references_have_a_row_per_place(spark):
    people = spark.createDataFrame([(nm(1), "A", None, None, None, [tt(1), tt(9), tt(9)])], schemas.NAME_BASICS)
    got = analytics.orphan_title_refs(titles(spark, [(tt(1), "movie", 2000, None)]), ratings(spark, []), crew(spark, []), people)
    assert sorted(map(tuple, got.collect())) == [
        ("name_basics.knownForTitles", 3, 2, 1),
        ("title_crew.tconst", 0, 0, 0),
        ("title_ratings.tconst", 0, 0, 0),
    ]


def test_pairs_from_a_title_with_hundreds_of_people(spark):
    directors, writers = [nm(i) for i in range(400)], [nm(i) for i in range(300, 700)]
    rows = [(tt(0), directors, writers)] + [(tt(i), [nm(5), nm(350)], [nm(350), nm(600)]) for i in (1, 2)]
    got = analytics.director_writer_pairs(crew(spark, rows)).collect()
    assert sorted(map(tuple, got)) == [(nm(5), nm(350), 3), (nm(5), nm(600), 3), (nm(350), nm(600), 3)]


def test_a_chain_of_more_than_five_hundred_links_is_one_component(spark):
    links = spark.createDataFrame([(tt(i), nm(p)) for i in range(520) for p in (i, i + 1)], "tconst string, nconst string")
    found = connected_components(links)
    assert found.count() == 521 and [r[0] for r in found.select("component").distinct().collect()] == [nm(0)]


def test_degrees_along_a_ring(spark):
    ring = [(tt(i), nm((i + k) % 9)) for i in range(9) for k in (0, 1)] + [(tt(99), nm(98))]
    got = bfs_degrees(spark.createDataFrame(ring, "tconst string, nconst string"), nm(0)).collect()
    assert {r["nconst"]: r["degree"] for r in got} == {nm(i): min(i, 9 - i) for i in range(9)}


def test_small_steps_of_a_search_do_not_shuffle_all_credits(spark, monkeypatch):
    plans, limit = [], spark.conf.get("spark.sql.autoBroadcastJoinThreshold")

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return broadcast_if_small(df)

    monkeypatch.setattr(graph, "broadcast_if_small", noted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        chain = [(tt(i), nm(i + k)) for i in range(3) for k in (0, 1)]
        got = bfs_degrees(spark.createDataFrame(chain, "tconst string, nconst string"), nm(0)).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert {r["nconst"]: r["degree"] for r in got} == {nm(i): i for i in range(4)}
    semi_joins = [line for plan in plans for line in plan.splitlines() if "LeftSemi" in line]
    assert semi_joins and all("BroadcastHashJoin" in line for line in semi_joins)


def test_top_ranks_need_a_person_row(spark):
    ranks = spark.createDataFrame([(nm(1), 0.4), (nm(2), 0.3), (nm(3), 0.2), (nm(4), 0.2)], "nconst string, score double")
    people = names(spark, [(nm(2), "B"), (nm(2), "B"), (nm(3), "Z"), (nm(4), None)])
    got = network.person_rank_top(ranks, people).orderBy("rank").collect()
    assert [tuple(r)[:3] for r in got] == [(1, nm(2), "B"), (2, nm(4), ""), (3, nm(3), "Z")]


def test_reports_from_four_text_files(spark, scratch):
    lines = {
        "title_basics": [f"{tt(i)}\tmovie\tT\tT\t0\t2015\t\\N\t90\tNoir" for i in range(5)],
        "title_ratings": [f"{tt(i)}\t9.{i}\t20000" for i in range(5)],
        "title_crew": [f"{tt(i)}\t{nm(1)}\t\\N" for i in range(5)],
        "name_basics": [f"{nm(1)}\tAda\t\\N\t\\N\t\\N\t{tt(1)}"],
    }
    files = {}
    for table, rows in lines.items():
        files[table] = f"{scratch}/{table}"
        spark.createDataFrame([(row,) for row in rows], "value string").write.text(files[table])
    got = refresh.reports_from_text_files(spark, files, f"{scratch}/out").collect()
    assert sorted((r["report"], r["position"], r["decade"], r["name"], round(r["value"], 6)) for r in got) == [
        ("genre_growth", 1, None, "Noir", 5.0),
        ("genre_ratings_by_decade", 1, 2010, "Noir", 9.2),
        ("prolific_crew", 1, None, "Ada", 5.0),
        ("top_directors", 1, None, "Ada", 9.2),
    ]
    spark.createDataFrame([("tt0000007\tmovie",)], "value string").write.mode("append").text(files["title_basics"])
    with pytest.raises(Exception, match="field_count"):
        refresh.reports_from_text_files(spark, files, f"{scratch}/failed")
    assert len(refresh.reports_from_text_files(spark, files, f"{scratch}/left", mode="quarantine").collect()) == 4


def test_lines_that_no_report_needs_are_validated_too(spark, scratch):
    lines = {
        "title_basics": "tt0000001\tshort\tA\tA\t0\t1850\t\\N\t\\N\t\\N",
        "title_ratings": "tt0000001\t5.0\t3",
        "title_crew": "tt0000001\tnm0000001",  # a field is missing
        "name_basics": "nm0000001\tAnn\t\\N\t\\N\t\\N\t\\N",
    }
    for table, line in lines.items():
        spark.createDataFrame([(line,)], "value string").write.text(f"{scratch}/{table}")
    files = {table: f"{scratch}/{table}" for table in lines}
    with pytest.raises(Exception, match="invalid title.crew line"):
        refresh.reports_from_text_files(spark, files, f"{scratch}/out")
    assert not CommittedSet.names(spark, f"{scratch}/out")
