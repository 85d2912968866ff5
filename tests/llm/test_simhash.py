"""Near duplicates against a plain comparison of all fingerprints."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from reelframe.llm import simhash
from reelframe.llm.components import connected


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(1, len(words))))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values):
    parent = list(range(len(values)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(values)), 2):
        if (values[i] ^ values[j]).bit_count() <= 3:
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    return [root(i) for i in range(len(values))]


def test_documents_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = [f"W{i}é" for i in range(50)]
    texts = [None, "", " \n", "one", "One two", "one two three", " "]
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([5, 40, 400]))
        texts.append(" ".join(base))
        for _ in range(4):
            changed = list(base)
            changed[rng.randrange(len(changed))] = rng.choice(words)
            texts.append("\t".join(changed))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, root string, first int")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == prints
    assert [got[i]["component_id"] for i in range(len(texts))] == plain_components(prints)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(plain_components(prints)))


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_one_mask_leaves_out_any_differing_bits(distance):
    rng = random.Random(distance)
    for bits in (range(64), range(5, 25)):
        masks = simhash.covering_masks(bits, distance)
        assert len(masks) == 2 ** (distance + 1) - 1
        for _ in range(3000):
            differing = sum(1 << b for b in rng.sample(list(bits), distance))
            assert any(mask & differing == 0 for mask in masks)


def test_crowded_buckets_are_dealt_out_again(spark, monkeypatch):
    rng = random.Random(9)
    near = {sum(1 << b for b in rng.sample(range(40), 2)) for _ in range(150)}
    values = sorted(near | {rng.getrandbits(63) for _ in range(50)})
    for crowded in (20, 4096):
        monkeypatch.setattr(simhash, "CROWDED_BUCKET", crowded)
        table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
        roots = {r["node"]: r["root"] for r in connected(simhash.fingerprint_links(table, 3)).collect()}
        assert [roots.get(v, v) for v in values] == [values[i] for i in plain_components(values)]


@pytest.mark.parametrize("size", [7, 23, 64])
def test_crowded_buckets_go_on_in_the_next_batch(monkeypatch, size):
    monkeypatch.setattr(simhash, "CROWDED_BUCKET", 20)
    # Two crowded buckets in a row, then a small one.
    buckets = {(1, 0): range(0, 90, 2), (1, 1): range(1, 75, 2), (2, 0): (4, 12)}
    rows = np.array([(*where, value) for where, values in buckets.items() for value in values], np.int64)
    batches = [pa.record_batch(list(rows[i : i + size].T), ["mask", "key", "fingerprint"]) for i in range(0, len(rows), size)]
    found = [r for batch in simhash._links_of_sorted(iter(batches), 3) for r in batch.to_pylist()]
    masks = [1 | simhash._signed(mask) for mask in simhash.covering_masks(range(1, 64), 3)]
    dealt = sorted((r["mask"], r["a"]) for r in found if r["b"] is None)
    assert dealt == sorted((mask, value) for mask in masks for value in [*buckets[1, 0], *buckets[1, 1]])
    assert [{r["a"], r["b"]} for r in found if r["b"] is not None] == [{4, 12}]


def test_long_chains_become_one_component(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1001), (1001, 1000)]
    got = {r["node"]: r["root"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0
