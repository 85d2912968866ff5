"""Titles entered twice against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from reelframe import schemas
from reelframe.plans.typos import _shortened, misspelled_titles, name_typos
from reelframe.sources.catalog import Catalog

from .builders import crew, nm, tt


def one_typo(a, b):
    """Whether editing `a` in one place gives `b`."""
    if a == b or re.findall("[0-9]+", a) != re.findall("[0-9]+", b):
        return False
    if len(a) == len(b):
        differing = [i for i in range(len(a)) if a[i] != b[i]]
        i = differing[0]
        return len(differing) == 1 or (differing == [i, i + 1] and a[i] == b[i + 1] and a[i + 1] == b[i])
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_names_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    names = sorted({"".join(rng.choices("ab1é𝄞", k=rng.randint(0, 5))) for _ in range(400)})
    got = sorted(map(tuple, name_typos(spark.createDataFrame([(n,) for n in names], "name string")).collect()))
    expected = [(a, b) for a, b in itertools.combinations(names, 2) if one_typo(a, b)]
    assert got == sorted(expected) and len(got) > 300


def test_names_are_shortened_in_all_tasks(spark):
    names = spark.range(800).select(F.concat(F.lit("part "), "id").alias("name")).distinct()
    rows = _shortened(names).groupBy(F.spark_partition_id()).count().collect()
    assert len(rows) == int(spark.conf.get("spark.sql.shuffle.partitions")) and max(r["count"] for r in rows) < 2 * min(r["count"] for r in rows)


def test_unknown_years_agree_with_all(spark):
    years = [None, None, 1990, 1990, 1991]
    rows = [(tt(i), "movie", f"Harbo{'ru'[i % 2]}", None, 0, year, None, None, None) for i, year in enumerate(years * 2)]
    got = misspelled_titles(spark.createDataFrame(rows, schemas.TITLE_BASICS), crew(spark, [(tt(i), [nm(1), nm(2)], None) for i in range(10)]))
    expected = [(a[0], b[0]) for a, b in itertools.combinations(rows, 2) if a[2] != b[2] and (None in (a[5], b[5]) or a[5] == b[5])]
    assert sorted((r["tconst"], r["other_tconst"]) for r in got.collect()) == expected


def test_crew_and_year_must_agree(spark):
    rows = [
        (tt(1), "The Godfather ", 1972),
        (tt(1), "The Godfather ", 1972),
        (tt(2), "the godfahter", None),
        (tt(3), "The Godfathers", 1973),
        (tt(4), "the Godfather", 1972),
        (tt(5), None, None),
        (tt(6), "The Godfathe", 1972),
    ]
    full = [(t, "movie", name, name, 0, year, None, None, None) for t, name, year in rows]
    people = crew(spark, [(tt(i), [nm(1), ""], [nm(2)]) for i in (1, 3, 4, 5)] + [(tt(2), None, [nm(1), nm(2)]), (tt(6), [""], [nm(9)])])
    got = misspelled_titles(spark.createDataFrame(full, schemas.TITLE_BASICS), people)
    assert sorted(map(tuple, got.collect())) == [
        (tt(1), "The Godfather ", tt(2), "the godfahter"),
        (tt(2), "the godfahter", tt(4), "the Godfather"),
    ]


def test_catalog_matches_a_plain_search(spark, data_root):
    catalog = Catalog(spark, f"{data_root}/odd")
    people = {}
    for row in catalog.title_crew.collect():
        people.setdefault(row["tconst"], set()).update(p for p in [*(row["directors"] or ()), *(row["writers"] or ())] if p)
    titles_of = {}
    rows = {r["tconst"]: r for r in catalog.title_basics.collect() if r["primaryTitle"] is not None}
    for tconst in rows:
        for person in people.get(tconst, ()):
            titles_of.setdefault(person, set()).add(tconst)
    names = {t: r["primaryTitle"].strip(" \t\n\r\x0b\x0c").lower() for t, r in rows.items()}
    expected = set()
    for group in titles_of.values():
        by_length = {}
        for t in group:
            by_length.setdefault(len(names[t]), []).append(t)
        for n, some in by_length.items():
            for a, b in itertools.chain(itertools.combinations(some, 2), itertools.product(some, by_length.get(n + 1, ()))):
                years = {rows[a]["startYear"], rows[b]["startYear"]} - {None}
                if len(years) < 2 and one_typo(names[a], names[b]):
                    a, b = sorted((a, b))
                    expected.add((a, rows[a]["primaryTitle"], b, rows[b]["primaryTitle"]))
    got = misspelled_titles(catalog.title_basics, catalog.title_crew).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
