"""Numbers exchanged between blocks of titles and people, against sums in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from reelframe.operators import credit_blocks, relational

from .builders import crew


def test_everyone_gets_the_sums_of_their_titles(spark, monkeypatch):
    monkeypatch.setattr(credit_blocks, "BLOCK_CREDITS", 100)
    rng = random.Random(2)
    # One person is on every title, and every third credit is listed twice.
    credits = [(f"tt{i}", f"nm{p}") for i in range(900) for p in {0, *(rng.randrange(1, 300) for _ in range(i % 4))}]
    titles, people = credit_blocks.cut(spark.createDataFrame(credits + credits[::3], "tconst string, nconst string"))
    assert titles.getNumPartitions() > 20

    state = people.mapValues(lambda part: np.array([[float(name.as_py()[2:]) for name in part.names]]))
    found = credit_blocks.sums_over_titles(titles, people, state).values().collect()
    got = {name: (float(s), t, w) for part, _, sums in found for name, s, t, w in zip(part.names.to_pylist(), sums, part.titles, part.links)}

    crews = defaultdict(list)
    for title, person in credits:
        crews[title].append(person)
    expected = defaultdict(lambda: (0.0, 0, 0))
    for members in crews.values():
        total = sum(float(p[2:]) for p in members)
        for person in members:
            s, t, w = expected[person]
            expected[person] = (s + total, t + 1, w + len(members) - 1)
    assert got == expected

    # However many titles the busy person has in a block, the block gets one number of theirs.
    sent = sum(len(index) for part in people.values().collect() for index in part.sent.values())
    assert sent <= len(credits) - 900 + titles.getNumPartitions()


def test_listed_credits_need_no_shuffle(spark):
    rows = [("tt1", ["nm1", "", None], ["nm1", "nm2"]), ("tt1", None, ["nm2"]), ("tt2", [], None)]
    listed = relational.listed_credits(crew(spark, rows))
    assert "Exchange" not in listed._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, listed.collect())) == [("tt1", "nm1"), ("tt1", "nm1"), ("tt1", "nm2"), ("tt1", "nm2")]
    assert sorted(map(tuple, relational.credits(crew(spark, rows)).collect())) == [("tt1", "nm1"), ("tt1", "nm2")]
