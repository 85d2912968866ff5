"""Teams against the common crews of every combination of titles."""

from __future__ import annotations

import random

import pytest

from reelframe import jobs
from reelframe.operators.relational import credits
from reelframe.plans.teams import busy_crews, crew_teams, least_titles
from reelframe.sources.catalog import Catalog

from .builders import crew


def plain_teams(rows, k=100):
    crews = {}
    for tconst, directors, writers in rows:
        crews.setdefault(tconst, set()).update(p for p in [*(directors or ()), *(writers or ())] if p)
    crews = [frozenset(people) for people in crews.values() if len(people) >= 3]
    common = set()
    for people in crews:
        common |= {people} | {shared for other in common if len(shared := people & other) >= 3}
    counts = [(-sum(team <= people for people in crews), sorted(team)) for team in common]
    best = sorted(c for c in counts if c[0] <= -3)[:k]
    return [(i + 1, people, -n) for i, (n, people) in enumerate(best)]


def test_made_up_crews(spark):
    rng = random.Random(6)
    steady = [f"nm{i}" for i in range(30, 48)]
    rows = [(f"tt{i}", rng.sample([f"nm{p}" for p in range(12)], rng.randint(0, 8)), ["", "nm1"]) for i in range(60)]
    rows += [(f"tt{i}", steady + rng.choice([[], ["nm1"], ["nm2"]]), steady[:2]) for i in range(100, 120)]
    rows += [rows[3], ("tt3", ["nm5"], None)]
    expected = plain_teams(rows)
    assert [tuple(r) for r in crew_teams(crew(spark, rows)).orderBy("rank").collect()] == expected and len(expected) == 100
    # Steady crews alone would fill a short list.
    best = crew_teams(crew(spark, rows + rows[60:70] * 2), k=3).orderBy("rank").collect()
    assert [tuple(r) for r in best] == plain_teams(rows, k=3)
    assert crew_teams(crew(spark, [])).count() == 0


def test_search_starts_near_the_titles_of_the_last_team(spark):
    """Three people recur in crews that are never the same twice."""
    rows = [(f"tt{i}", [f"nm{i % 4}", "nm8", "nm9"], [f"nm{100 + i}"]) for i in range(80)]
    crews = busy_crews(credits(crew(spark, rows)), 3)
    assert least_titles(crews, 3, 3, k=4) == 20 and least_titles(crews, 3, 3, k=5) == 3
    assert [r["titles"] for r in crew_teams(crew(spark, rows), k=4).collect()] == [20] * 4


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog(spark, data_root, scale):
    rows = Catalog(spark, f"{data_root}/{scale}").title_crew.collect()
    got = jobs.crew_teams(spark, f"{data_root}/{scale}").orderBy("rank").collect()
    assert [tuple(r) for r in got] == plain_teams(map(tuple, rows))
