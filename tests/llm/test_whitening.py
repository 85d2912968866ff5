"""Whitened embeddings against a plain decomposition with numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelframe.llm import whitening


def plain_whitening(vectors, components=4):
    x = [[math.floor(256 * float(np.float32(c))) for c in v] for v in vectors]
    fit = np.array(sorted(set(map(tuple, x))), float)
    n, sums = len(fit), [sum(column) for column in zip(*set(map(tuple, x)))]
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    whitened = (np.array(x) - fit.mean(axis=0)) @ axes[:, :components] / np.sqrt(values[:components])
    deviations = [sum((n * a - s) ** 2 for a, s in zip(row, sums)) for row in x]
    return n, deviations, whitened, values[:components] / values.sum()


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, x int, id string")


def test_matches_numpy_and_leaves_out_broken_vectors(spark):
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(400, 7)) @ rng.normal(size=(7, 7)) * [1, 1, 1, 1, 1, 1, 1e-1] + 5
    vectors = mixed.tolist() + [mixed[0].tolist()] * 50
    nan, inf = float("nan"), float("inf")
    broken = [None, [], [None] * 7, [nan] + [1.0] * 6, [1.0] * 6 + [inf], [1.0, 2.0]]
    rows = [(i, v, 1, "a") for i, v in enumerate(vectors + broken)]
    got = whitening.whiten(table(spark, rows).repartition(5)).collect()
    n, deviations, whitened, explained = plain_whitening(vectors)
    assert len(got) == 4 * len(vectors) and {r["n"] for r in got} == {n}
    signs = {}
    for r in sorted(got, key=lambda r: r["vec_id"]):
        i, c = r["vec_id"], r["component"] - 1
        assert r["deviation"] == deviations[i]
        assert math.isclose(r["explained"], explained[c], rel_tol=1e-9)
        sign = signs.setdefault(c, np.sign(r["whitened"] * whitened[i, c]))
        assert math.isclose(r["whitened"], sign * whitened[i, c], rel_tol=1e-7, abs_tol=1e-9)
        assert r["identity_error"] < 1e-9


def test_dependent_dimensions_have_no_component(spark):
    rng = np.random.default_rng(4)
    plane = rng.integers(-9, 9, (60, 2)) @ np.array([[1, 0, 2, 0], [0, 1, 1, 0]])
    got = whitening.whiten(table(spark, [(i, v, 1, "a") for i, v in enumerate(plane.astype(float).tolist())])).collect()
    assert {r["component"] for r in got} == {1, 2} and len(got) == 120
    assert math.isclose(sum({r["component"]: r["explained"] for r in got}.values()), 1.0)
    assert got[0]["identity_error"] < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, 1, "a")], [(1, [1.0, 2.0], 1, "a")] * 3])
def test_nothing_varies(spark, rows):
    got = whitening.whiten(table(spark, rows))
    assert got.columns[:2] == ["vec_id", "component"] and got.count() == 0


def test_huge_entries_lose_only_the_exact_distance(spark):
    rows = [(i, [1e15 * i, float(i % 3)], 1, "a") for i in range(20)]
    got = whitening.whiten(table(spark, rows), components=1).collect()
    assert len(got) == 20 and {r["deviation"] for r in got} == {None}
