"""The four reports on small hand-built catalogs, including their edge cases."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from reelframe.plans import reports

from .builders import crew, names, nm, ratings, titles, tt


def _pairs(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("rank").collect()]


# --- genre growth ---------------------------------------------------------


def _growth(spark, rows):
    return _pairs(reports.genre_growth(titles(spark, rows)), "genre", "growth")


def test_growth_of_a_small_archive(spark):
    # (titles of 1990-2000, titles of 2010-2020) per genre; Sport has 2001-2009 only.
    archive = {"Western": (4, 1), "Musical": (1, 6), "Noir": (2, 4), "War": (0, 2), "Family": (3, 3), "News": (7, 0)}
    years = [(g, y) for g, (early, late) in archive.items() for y in [1991] * early + [2018] * late]
    rows = [(tt(i), "tvSeries" if i % 2 else "movie", y, [g]) for i, (g, y) in enumerate([*years, ("Sport", 2004)])]
    assert _growth(spark, rows) == [("Musical", 5), ("Noir", 2), ("War", 2), ("Family", 0), ("Western", -3)]


def test_growth_leaves_out_incomplete_and_other_titles(spark):
    rows = [
        (tt(1), "video", 2012, ["Noir"]),
        (tt(2), None, 2012, ["Noir"]),
        (tt(3), "tvSeries", None, ["Noir"]),
        (tt(4), "tvSeries", 2012, None),
        (tt(5), "tvSeries", 2012, ["Noir", "Musical"]),
    ]
    assert _growth(spark, rows) == [("Musical", 1), ("Noir", 1)]


def test_growth_matches_a_plain_count(spark):
    rng = random.Random(21)
    genres = ["Noir", "Musical", "War", "Sport", "News", "Family", "Western"]
    kinds = ["movie", "tvSeries", "short", "videoGame"]
    rows = [(tt(i), rng.choice(kinds), rng.randrange(1980, 2030), rng.sample(genres, rng.randrange(4))) for i in range(700)]
    change = Counter()
    for _, kind, year, found in rows:
        if kind in ("movie", "tvSeries"):
            for genre in found:
                change[genre] += (2010 <= year <= 2020) - (1990 <= year <= 2000)
    assert _growth(spark, rows) == sorted(change.items(), key=lambda x: (-x[1], x[0]))[:5]


def test_growth_period_edges_and_series(spark):
    years = [1989, 1990, 2000, 2001, 2009, 2010, 2020, 2021]
    rows = [(tt(i), "tvSeries", y, ["War"]) for i, y in enumerate(years)]
    # 1990 and 2000 count -1 each, 2010 and 2020 +1 each.
    assert _growth(spark, rows) == [("War", 0)]


def test_growth_repeats_and_exact_strings(spark):
    rows = [
        (tt(1), "movie", 2015, ["Drama", "Drama", "drama", "Drama ", ""]),
        (tt(1), "movie", 2015, ["Drama", "Drama", "drama", "Drama ", ""]),
    ]
    assert _growth(spark, rows) == [("Drama", 4), ("", 2), ("Drama ", 2), ("drama", 2)]


def test_growth_tie_across_fifth_place(spark):
    rows = [(tt(i), "movie", 2015, [g]) for i, g in enumerate("FEDCBA")]
    assert _growth(spark, rows) == [(g, 1) for g in "ABCDE"]


# --- genre ratings by decade ----------------------------------------------


def _decades(spark, title_rows, rating_rows):
    df = reports.genre_ratings_by_decade(titles(spark, title_rows), ratings(spark, rating_rows))
    return [(r.decade, r.rank, r.genre, r.weighted_rating) for r in df.orderBy("decade", "rank").collect()]


def test_decades_need_five_titles_with_year_and_genre(spark):
    # Noir has five titles of the 2010s, Musical four: its fifth lacks a year.
    t = [(tt(i), "tvMovie", 2010 + i, ["Noir", "Musical"] if i < 4 else ["Noir"]) for i in range(5)]
    t += [(tt(5), "tvMovie", None, ["Musical"]), (tt(6), "tvMovie", 2019, None)]
    r = [(tt(i), 6.4, 30) for i in range(7)]
    assert _decades(spark, t, r) == [(2010, 1, "Noir", 6.4)]


def test_decades_match_exact_arithmetic(spark):
    rng = random.Random(22)
    genres = ["Noir", "Musical", "War", "Sport", "News"]
    t = [(tt(i), "movie", rng.randrange(1955, 1985), rng.sample(genres, 2)) for i in range(160)]
    r = [(tt(i), rng.randrange(10, 101) / 10, rng.randrange(1, 5000)) for i in range(150)]
    groups = defaultdict(list)
    for (_, _, year, found), (_, rating, votes) in zip(t, r):
        for genre in found:
            groups[year // 10 * 10, genre].append((Fraction(str(rating)), votes))
    means = {k: sum(a * v for a, v in x) / sum(v for _, v in x) for k, x in groups.items() if len(x) >= 5}
    want = []
    for decade in sorted({d for d, _ in means}):
        best = sorted((-m, g) for (d, g), m in means.items() if d == decade)[:3]
        want += [(decade, rank, g, pytest.approx(float(-m))) for rank, (m, g) in enumerate(best, 1)]
    assert _decades(spark, t, r) == want


def test_decades_null_type_is_counted(spark):
    t = [(tt(i), None, 1950, ["Drama"]) for i in range(5)]
    r = [(tt(i), 7.0, 10) for i in range(5)]
    assert _decades(spark, t, r) == [(1950, 1, "Drama", 7.0)]


def test_decades_year_bounds_cut_and_unrated(spark):
    t, r, i = [], [], 0
    for year in (1899, 1900, 2029, 2030):
        for _ in range(5):
            t.append((tt(i), "movie", year, ["Drama"]))
            r.append((tt(i), 6.0, 10))
            i += 1
    for g, rating in (("A", 9.0), ("B", 8.0), ("C", 7.0), ("D", 6.0)):
        for _ in range(5):
            t.append((tt(i), "movie", 1950, [g]))
            r.append((tt(i), rating, 10))
            i += 1
    for k in range(5):  # five titles, one unrated: the group falls below five
        t.append((tt(i), "movie", 1960, ["E"]))
        if k:
            r.append((tt(i), 9.0, 10))
        i += 1
    got = _decades(spark, t, r)
    assert [(d, g) for d, _, g, _ in got] == [(1900, "Drama"), (1950, "A"), (1950, "B"), (1950, "C"), (2020, "Drama")]


def test_decades_zero_votes_rank_last_and_no_overflow(spark):
    t = [(tt(i), "movie", 1970, ["Big"]) for i in range(5)] + [(tt(i), "movie", 1970, ["Zero"]) for i in range(5, 10)]
    r = [(tt(i), 5.0, 2_000_000_000) for i in range(5)] + [(tt(i), 9.0, 0) for i in range(5, 10)]
    got = _decades(spark, t, r)
    assert [(g, w) for _, _, g, w in got] == [("Big", 5.0), ("Zero", None)]


# --- top directors --------------------------------------------------------


def _directors(spark, credits, people, votes=None):
    """credits: {director id: [ratings]}; every title has one director."""
    c, r, i = [], [], 0
    for person, values in credits.items():
        for v in values:
            rating, n = v if isinstance(v, tuple) else (v, votes or 10000)
            c.append((tt(i), [person], None))
            r.append((tt(i), rating, n))
            i += 1
    df = reports.top_directors(names(spark, people), ratings(spark, r), crew(spark, c))
    return [(x.director, x.avg_rating) for x in df.orderBy("rank").collect()]


def test_directors_qualify_by_three_acclaimed_titles(spark):
    credits = {
        nm(1): [9.9, 9.7, (9.8, 9_999)],  # one title lacks a vote
        nm(2): [9.9, 9.7, 8.5],  # one rating is not above the threshold
        nm(3): [8.6, 8.7, 9.4, 2.0],  # the bad title does not count
        nm(4): [9.6, 8.8, 8.6],
        nm(5): [9.6, 9.6, 9.6],  # has no name
        nm(6): [8.7, 8.6, 9.4],  # a namesake with the mean of nm(3)
    }
    people = [(nm(1), "Ada"), (nm(2), "Bo"), (nm(3), "Cy"), (nm(4), "Di"), (nm(5), None), (nm(6), "Cy")]
    assert _directors(spark, credits, people) == [("Di", 9.0), ("Cy", pytest.approx(8.9)), ("Cy", pytest.approx(8.9))]


def test_directors_share_titles_and_ties_go_by_name(spark):
    c = [(tt(i), [nm(7), nm(8), nm(9)], None) for i in range(4)]
    r = [(tt(i), 8.8 + i / 10, 12_345) for i in range(4)]
    people = [(nm(7), "Zoe"), (nm(8), "Abe"), (nm(9), "Moe")]
    df = reports.top_directors(names(spark, people), ratings(spark, r), crew(spark, c))
    assert _pairs(df, "director", "avg_rating") == [(name, pytest.approx(8.95)) for name in ("Abe", "Moe", "Zoe")]


def test_directors_exactly_ten_thousand_votes_qualify(spark):
    got = _directors(spark, {nm(1): [(9.0, 10000), (9.0, 10000), (9.0, 10000)]}, [(nm(1), "One")])
    assert got == [("One", 9.0)]


def test_directors_null_named_with_three_titles_dropped(spark):
    assert _directors(spark, {nm(1): [9.0, 9.0, 9.0]}, [(nm(1), None)]) == []


def test_directors_id_listed_twice_counts_twice(spark):
    c = [(tt(1), [nm(1), nm(1)], None), (tt(2), [nm(1)], None)]
    r = [(tt(1), 9.0, 20000), (tt(2), 8.7, 20000)]
    df = reports.top_directors(names(spark, [(nm(1), "One")]), ratings(spark, r), crew(spark, c))
    assert [(x.director, x.avg_rating) for x in df.collect()] == [("One", pytest.approx(8.9))]


def test_directors_limit_follows_name_join(spark):
    credits = {nm(i): [9.9 - i * 0.05] * 3 for i in range(12)}
    people = [(nm(i), f"P{i:02d}") for i in range(1, 12)]  # nm(0), the best, has no person row
    got = _directors(spark, credits, people)
    assert [g[0] for g in got] == [f"P{i:02d}" for i in range(1, 11)]


def test_directors_repeated_person_rows_count_once(spark):
    got = _directors(spark, {nm(1): [9.0] * 3}, [(nm(1), "One"), (nm(1), "One")])
    assert got == [("One", 9.0)]


# --- prolific crew --------------------------------------------------------


def _crew_counts(spark, title_rows, crew_rows, people):
    df = reports.prolific_crew(titles(spark, title_rows), names(spark, people), crew(spark, crew_rows))
    return [(x.name, x.title_count) for x in df.orderBy("rank").collect()]


def test_crew_counts_match_a_plain_count(spark):
    rng = random.Random(23)
    people = [(nm(i), f"Person {i % 6}") for i in range(9)]  # three pairs of namesakes
    t = [(tt(i), rng.choice(["movie", "short"]), rng.choice([None, *range(1992, 2024)]), None) for i in range(120)]
    pick = lambda: rng.choice([None, rng.choices([p for p, _ in people], k=rng.randrange(5))])
    c = [(tt(i), pick(), pick()) for i in range(120)]
    periods = [*range(1995, 2001), *range(2005, 2011), *range(2015, 2021)]
    counts = Counter(p for (_, _, year, _), (_, d, w) in zip(t, c) if year in periods for p in {*(d or []), *(w or [])})
    want = sorted(((dict(people)[p], n) for p, n in counts.items()), key=lambda x: (-x[1], x[0]))
    assert _crew_counts(spark, t, c, people) == want


@pytest.mark.parametrize(("year", "counted"), [(1994, 0), (2000, 1), (2001, 0), (2004, 0), (2010, 1), (2011, 0), (2020, 1)])
def test_crew_period_borders(spark, year, counted):
    got = _crew_counts(spark, [(tt(3), "tvSpecial", year, None)], [(tt(3), [nm(2)], [nm(2)])], [(nm(2), "Uma")])
    assert got == [("Uma", 1)] * counted


def test_reports_on_empty_tables(spark):
    t, r, c, n = titles(spark, []), ratings(spark, []), crew(spark, []), names(spark, [])
    found = [reports.genre_growth(t), reports.genre_ratings_by_decade(t, r), reports.top_directors(n, r, c), reports.prolific_crew(t, n, c)]
    assert [df.count() for df in found] == [0, 0, 0, 0]


def test_nested_decade_lists_come_in_order(spark):
    t = [(tt(i), "movie", 1930 + 10 * (i // 10), ["Low" if i % 2 else "High"]) for i in range(40)]
    r = [(tt(i), 3.0 if i % 2 else 7.0, 5) for i in range(40)]
    rows = reports.nest_by_decade(reports.genre_ratings_by_decade(titles(spark, t).repartition(5), ratings(spark, r))).collect()
    assert [row[0] for row in rows] == [1930, 1940, 1950, 1960]
    assert all([entry[0] for entry in row[1]] == ["High", "Low"] for row in rows)


def test_crew_writer_null_name_missing_id_and_repeated_title(spark):
    t = [(tt(1), "movie", 1995, None), (tt(1), "movie", 1995, None), (tt(2), "movie", 1995, None)]
    c = [(tt(1), None, [nm(1)]), (tt(2), [nm(2), nm(9), ""], None)]
    people = [(nm(1), "Writer"), (nm(2), None)]
    assert _crew_counts(spark, t, c, people) == [("", 1), ("Writer", 1)]


def test_crew_limit_follows_name_join(spark):
    t, c = [], []
    for p in range(12):
        for k in range(20 - p):
            i = p * 100 + k
            t.append((tt(i), "movie", 1995, None))
            c.append((tt(i), [nm(p)], None))
    people = [(nm(p), f"P{p:02d}") for p in range(1, 12)]
    got = _crew_counts(spark, t, c, people)
    assert [g[0] for g in got] == [f"P{p:02d}" for p in range(1, 11)]


def test_titles_count_in_every_overlapping_period(spark):
    t = titles(spark, [(tt(1), "movie", 1995, None), (tt(2), "movie", 2003, None), (tt(3), "movie", None, None)])
    c = crew(spark, [(tt(i), [nm(1)], [nm(1)]) for i in (1, 2, 3)])
    found = reports.prolific_crew_by_period(t, names(spark, [(nm(1), "A")]), c, periods=((1990, 2000), (1990, 2010), (2020, 2030)))
    assert sorted((r["period"], r["title_count"]) for r in found.collect()) == [("1990-2000", 1), ("1990-2010", 2)]
