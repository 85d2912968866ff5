"""Repeated passages against a plain lookup of every window."""

from __future__ import annotations

import random

from reelframe.llm.passage_dedup import remove_repeats


def plain(texts, window):
    words = [(t or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") for t in texts]
    words = [[w for w in found if w] for found in words]
    first = {}
    for doc, found in enumerate(words):
        for i in range(len(found) - window + 1):
            first.setdefault(tuple(found[i : i + window]), doc)
    result = {}
    for doc, found in enumerate(words):
        removed = set()
        for i in range(len(found) - window + 1):
            if first[tuple(found[i : i + window])] < doc:
                removed.update(range(i, i + window))
        result[doc] = (len(found), len(removed), " ".join(w for i, w in enumerate(found) if i not in removed))
    return result


def test_same_words_go_as_in_a_plain_lookup(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}é" for i in range(300)]
    passages = [rng.choices(vocabulary, k=k) for k in (49, 50, 51, 60, 75, 200)]
    texts = [None, "", "\x0b ", "short text"]
    for i in range(60):
        parts = [rng.choices(vocabulary, k=rng.randrange(0, 90)) for _ in range(3)]
        parts += rng.choices(passages, k=rng.randrange(3))
        rng.shuffle(parts)
        texts.append("\n ".join(w for part in parts for w in part))
    for i in (10, 20, 20, 30):
        words = texts[i].split()
        if i == 30:
            words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += ["a " * 120, "a " * 60, "b a " + "a " * 70, "a b " * 40, "b a " * 40]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string, start int").repartition(3)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in remove_repeats(docs).collect()}
    want = plain(texts, 50)
    assert {i: v[:2] for i, v in got.items()} == {i: v[:2] for i, v in want.items()}
    assert got == want
    assert remove_repeats(docs.limit(0)).count() == 0


def test_rows_that_share_or_lack_an_id(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(5, text), (5, text), (None, text), (7, text)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, 80), (5, 0), (5, 0), (7, 80)]
