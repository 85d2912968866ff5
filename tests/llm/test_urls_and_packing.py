"""URL rules, packing and the pipeline on small tables."""

from __future__ import annotations

import itertools
import random

import numpy as np

import corpus_pipeline
from reelframe.llm import length_buckets, url_rules
from reelframe.llm.length_buckets import best_lengths, pack

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/e", "block")]
URLS = {
    None: (None, "allow", "", ""),
    "": (None, "allow", "", ""),
    "example.com/en/": (None, "allow", "", ""),
    "http://Example.COM/en/1?x=/": ("example.com/en/", "block", "example.com", "/en/1"),
    "https://a.www.example.com/en/#t": ("www.example.com/en/", "allow", "a.www.example.com", "/en/"),
    "https://badexample.com/en/": ("com/", "allow", "badexample.com", "/en/"),
    "https://example.com": (None, "allow", "example.com", ""),
    "ftp://x.net/es/a://b.com/": ("net/e", "block", "x.net", "/es/a://b.com/"),
    "http://net/E": (None, "allow", "net", "/E"),
    "http://" + "a." * 50_000 + "net/e": ("net/e", "block", "a." * 50_000 + "net", "/e"),
    "http://.example.com./en/": (None, "allow", ".example.com.", "/en/"),
}


def test_the_longest_rule_decides(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*URLS, *URLS])], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = url_rules.judge(pages, rules).collect()
    assert len(got) == 2 * len(URLS)
    assert all((r["_rule"], r["_verdict"], r["_host"], r["_path"]) == URLS[r["url"]] for r in got)
    assert url_rules.judge(pages.limit(0), rules).count() == 0
    assert {r["_verdict"] for r in url_rules.judge(pages, rules.limit(0)).collect()} == {"allow"}


def test_the_filter_has_every_entry_and_few_others(spark):
    entries = [f"host{i}.org/{i}" for i in range(2000)]
    table = url_rules.bloom_filter(spark.createDataFrame([(e,) for e in entries], "entry string"))
    assert all(url_rules.maybe_listed(table, e) for e in entries)
    assert sum(url_rules.maybe_listed(table, e + "x") for e in entries) < 200


def padding(lengths, counts, borders):
    return sum(c * (min(b for b in borders if b >= n) - n) for n, c in zip(lengths, counts))


def test_bucket_lengths_pad_the_least():
    rng = random.Random(1)
    for buckets in (1, 2, 3, 9):
        lengths = sorted(rng.sample(range(100), 8))
        counts = [rng.randrange(1, 50) for _ in lengths]
        found = best_lengths(np.array(lengths), np.array(counts), buckets)
        choices = itertools.combinations(lengths, min(buckets, len(lengths)))
        assert padding(lengths, counts, found) == min(padding(lengths, counts, c) for c in choices if c[-1] == lengths[-1])


def test_every_token_is_packed_once(spark):
    rng = random.Random(2)
    totals = [None, 0, 1, 100, 101, 1000, *(rng.randrange(400) for _ in range(300))]
    lengths = spark.createDataFrame([(i, n, "x") for i, n in enumerate(totals)], "doc_id long, n_tokens long, share string")
    rows = pack(lengths, context=100, buckets=4, batch_tokens=300).collect()
    by_doc = {i: sorted((r["first_token"], r["n_tokens"]) for r in rows if r["doc_id"] == i) for i in range(len(totals))}
    for i, total in enumerate(totals):
        assert sum(n for _, n in by_doc[i]) == (total or 0)
        assert all(a + n == b for (a, n), (b, _) in itertools.pairwise(by_doc[i]))
    assert len({r["bucket_tokens"] for r in rows}) == 4
    assert all(r["n_tokens"] <= r["bucket_tokens"] for r in rows)
    batches = {}
    for r in rows:
        batches.setdefault(r["batch"], []).append((r["slot"], r["bucket_tokens"]))
    for members in batches.values():
        assert sorted(slot for slot, _ in members) == list(range(len(members)))
        assert len({n for _, n in members}) == 1 and (len(members) == 1 or sum(n for _, n in members) <= 300)
    assert pack(lengths.limit(0)).count() == 0


def test_only_sequences_of_a_bucket_count_for_its_shares(spark, monkeypatch):
    monkeypatch.setattr(length_buckets, "SHARE_ROWS", 40)
    lengths = spark.createDataFrame([(i, 10 if i < 400 else 100) for i in range(430)], "doc_id long, n_tokens long")
    rows = pack(lengths, context=100, buckets=2, batch_tokens=1000).collect()
    assert len({r["batch"] for r in rows if r["bucket_tokens"] == 100}) == 3


def test_pipeline_stages_take_effect(spark, scratch):
    rng = random.Random(4)
    words = "mill river stone field winter market bridge garden letter window harbour candle".split()

    def prose():
        return "\n".join(" ".join(rng.choices(words, k=12)).capitalize() + "." for _ in range(30))

    one, two, three = prose(), prose(), prose()
    # The key is made up for the test.
    texts = [one, one + " ", two + "\nHome | News | Sport | Travel | About | Help", "too short", None, ""]
    texts.append(three + "\nThe password: abcdefghij123 is old. ")
    rows = [(i, t, "en", "s", 5, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, row string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, scratch)
        if name != "packing":
            assert result.dtypes == docs.dtypes, name
        assert stage(spark, docs.limit(0), scratch).count() == 0, name
        docs = result
        kept.append(sorted(r["doc_id"] for r in docs.select("doc_id").distinct().collect()))
        if name == "secret_scan":
            found = {r["doc_id"]: r for r in docs.collect()}
    assert kept[0] == [0, 1, 2, 6] and kept[1:] == [kept[1]] * 4 and len(kept[1]) == 3
    assert found[2]["text"] == two and found[2]["n_chars"] == len(two)
    assert found[6]["text"].endswith("The [SECRET] is old. ")
    assert corpus_pipeline.run(spark, scratch).select("doc_id").distinct().count() == 3
