"""Benchmark passages in documents against a plain search at every position."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from reelframe.llm import jobs
from reelframe.llm.phrase_index import PositionalIndex, contamination


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_contamination(text, items, window=10):
    words, hit, found = terms(text), set(), set()
    for item, passage in items:
        own = terms(passage)
        for begin in range(max(1, len(own) - window + 1) if own else 0):
            part = own[begin : begin + window]
            for i in range(len(words) - len(part) + 1):
                if words[i : i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def made_up_tables(seed):
    """Texts of few different words, so that passages meet by chance too."""
    rng = random.Random(seed)
    words = ["the", "The", "É", "é", "a1", "x", "_", "-", "ß", "7"]
    items = [(i, "".join(rng.choice(words) + rng.choice(" \n,") for _ in range(rng.choice([0, 1, 3, 10, 11, 25])))) for i in range(12)]
    items += [(3, "the the the the the the the the the the the"), (20, None), (21, "é"), (22, "nowhere at all")]
    texts = [None, "", "...", "é", "THE É"]
    for _ in range(60):
        parts = ["".join(rng.choice(words) + " " for _ in range(rng.choice([0, 5, 40])))]
        parts += [rng.choice(items)[1] or "" for _ in range(rng.choice([0, 1, 2]))]
        texts.append(" ".join(rng.sample(parts, len(parts))))
    texts.append("the " * 3000)
    return [(i, t, 5, "w") for i, t in enumerate(texts)], items


def test_matches_a_plain_search(spark):
    for seed in (1, 2):
        docs, items = made_up_tables(seed)
        table = spark.createDataFrame(docs, "doc_id long, text string, position int, word string").repartition(3)
        got = contamination(table, spark.createDataFrame(items, "item_id long, text string")).collect()
        assert {r["doc_id"]: tuple(r)[1:] for r in got} == {i: plain_contamination(t, items) for i, t, *_ in docs}


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "b"), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([(None, "b c"), ("q", "B"), ("q", "b")], "item_id string, text string")
    got = sorted(contamination(docs, items).collect(), key=repr)
    assert [tuple(r) for r in got] == [(1, 3, 2, ["q"]), (1, 3, 2, ["q"]), (None, 0, 0, []), (None, 1, 1, ["q"])]
    assert contamination(docs.limit(0), items).count() == 0
    assert {r["n_hit"] for r in contamination(docs, items.limit(0)).collect()} == {0}


def test_proximity_allows_words_in_between(spark):
    docs = spark.createDataFrame([(1, "new big york city"), (2, "new york"), (3, "new one two three york")], "doc_id long, text string")
    passages = spark.createDataFrame([(7, ["new", "york"])], "passage long, words array<string>")
    index = PositionalIndex.build(docs, passages.select(F.explode("words").alias("word")))

    def places(slack):
        found = index.find(passages, slack).join(index.documents, "doc")
        return sorted((r["id"], r["begin"], r["end"]) for r in found.collect())

    assert places(0) == [(2, 0, 2)]
    assert places(1) == [(1, 0, 3), (2, 0, 2)]


def test_job_digests(spark, tmp_path):
    docs, items = made_up_tables(3)
    spark.createDataFrame(docs, "doc_id long, text string, position int, word string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in jobs.benchmark_contamination(spark, str(tmp_path)).collect()}
    for i, text, *_ in docs:
        n, hit, found = plain_contamination(text, items)
        assert got[i] == (n, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), hit > 0)
