"""Periodic runs against a plain test of every period."""

from __future__ import annotations

import random

from reelframe.llm.periodic_runs import periodic_runs


def plain_runs(words, least_periods, least_words):
    runs, n = {}, len(words)
    for period in range(1, n // least_periods + 1):
        begin = 0
        while begin + period < n:
            end = begin
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - begin + period
            if length >= max(least_words, least_periods * period):
                # Periods ascend, so a multiple of one finds its stretch taken.
                runs.setdefault((begin, length), period)
            begin = end + 1
    return sorted(((b, n, p) for (b, n), p in runs.items()), key=lambda r: (r[0], r[2]))


def made_up_texts(rng, count):
    """Words from small alphabets with repeated stretches put in at random places."""
    for _ in range(count):
        words = rng.choices("abc"[: rng.randint(1, 3)], k=rng.choice([0, 1, 5, 30, 80]))
        for _ in range(rng.choice([0, 1, 2])):
            unit = rng.choices("abcd", k=rng.randint(1, 6))
            at = rng.randint(0, len(words))
            words[at:at] = (unit * 9)[: len(unit) * rng.randint(2, 8) + rng.randint(0, len(unit))]
        yield "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)


def test_matches_a_plain_search(spark):
    texts = [None, "", " \n ", "é", *made_up_texts(random.Random(8), 500)]
    docs = spark.createDataFrame([(i, t, "r", 0) for i, t in enumerate(texts)], "doc_id long, text string, runs string, start int")
    for periods, least in ((4, 6), (2, 2)):
        rows = docs.select("doc_id", periodic_runs("text", periods, least).alias("found")).collect()
        assert len(rows) == len(texts)
        for row in rows:
            words = (texts[row["doc_id"]] or "").split()
            runs = plain_runs(words, periods, least)
            assert [tuple(r) for r in row["found"]["runs"]] == runs
            dropped = {i for begin, length, period in runs for i in range(begin + period, begin + length)}
            assert row["found"]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert docs.limit(0).select(periodic_runs("text")).count() == 0


def test_very_long_repetitions(spark):
    texts = ["x " * 200_000, "x y z " * 60_000 + "end"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["found"] for r in docs.select("doc_id", periodic_runs("text").alias("found")).collect()}
    assert [tuple(r) for r in got[0]["runs"]] == [(0, 200_000, 1)] and got[0]["collapsed"] == "x"
    assert [tuple(r) for r in got[1]["runs"]] == [(0, 180_000, 3)] and got[1]["collapsed"] == "x y z end"
