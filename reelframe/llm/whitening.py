"""Whiten embeddings with principal components found by shifted CholeskyQR.

The centred vectors form a tall matrix A. A distributed pass sums its Gram
matrix, whose Cholesky factor R turns A into nearly orthonormal rows by a
triangular solve; the next pass does so with those rows, until their Gram
matrix is the identity. A small shift on the diagonal keeps the first factors
defined for vectors with dependent dimensions. The product of all factors is
the R of A, and its singular value decomposition gives the components with the
precision of a decomposition of A itself, which the covariance can't.

Only matrices of dimensions x dimensions reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.tables import stored

LARGEST_LONG = 2**63 - 1
EPSILON = np.finfo(np.float64).eps


def fixed_point(vector: str | Column, steps: int) -> Column:
    """A vector's entries as whole numbers of 1/steps, rounded down.

    Null for a null or empty vector and for one with null or non-finite entries.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < F.lit(float("inf"))))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the vectors that it was fitted to."""

    count: int
    sums: tuple[int, ...]
    components: np.ndarray  # one unit vector in each column, by falling variance
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def means(self) -> np.ndarray:
        return np.array([s / self.count for s in self.sums])

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        """Each row's projections on the components, scaled to variance one."""
        return (vectors - self.means) @ self.components / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distance of each row from the mean times `count` squared, exact; null beyond a long."""
        largest = self.count * max(abs(int(vectors.max(initial=0))), abs(int(vectors.min(initial=0))))
        fits = len(self.sums) * (largest + max(map(abs, self.sums))) ** 2 <= LARGEST_LONG
        kind = np.int64 if fits else object
        squares = ((vectors.astype(kind) * self.count - np.array(self.sums, kind)) ** 2).sum(axis=1)
        return squares if fits else np.array([s if s <= LARGEST_LONG else None for s in squares], object)


def _added(rows: pa.Table) -> pa.Table:
    cells = _matrix(rows["cells"].combine_chunks(), len(rows["cells"][0]))
    return pa.table({"line": rows["line"][:1], "cells": [cells.sum(axis=0)]})


def gram_matrix(vectors: DataFrame, width: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The Gram matrix of the prepared rows of `x`, added up within tasks first."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = prepare(_matrix(batch["x"], width))
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            yield pa.record_batch({"line": pa.array(range(len(total)), pa.int32()), "cells": list(total)})

    schema = "line int, cells array<double>"
    lines = vectors.select("x").mapInArrow(partial, schema).groupBy("line").applyInArrow(_added, schema).collect()
    return np.array([line["cells"] for line in sorted(lines, key=lambda line: line["line"])])


def _cholesky(gram: np.ndarray) -> np.ndarray:
    """Upper factor of a Gram matrix, shifted as far as rounding errors demand."""
    size = len(gram)
    shift = 11 * size * (size + 1) * EPSILON * np.linalg.norm(gram, 2)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(size)).T
        except np.linalg.LinAlgError:
            shift *= 10


def triangular_factor(vectors: DataFrame, means: np.ndarray) -> np.ndarray:
    """R of the QR decomposition of the centred rows of `x`, up to a rotation from the left."""
    factors: list[np.ndarray] = []

    def orthogonalised(rows: np.ndarray) -> np.ndarray:
        # Solving with each factor in turn is more precise than with their product.
        return reduce(lambda q, factor: np.linalg.solve(factor.T, q), factors, (rows - means).T).T

    while True:
        gram = gram_matrix(vectors, len(means), orthogonalised)
        if not gram.any():
            return np.zeros_like(gram)
        # Directions without variance stay zero, all others approach one.
        values, axes = np.linalg.eigh(gram)
        if factors and np.abs(values * (values - 1)).max() < 1e-3:
            remainder = np.sqrt(values.clip(0))[:, None] * axes.T
            return reduce(lambda product, factor: product @ factor, reversed(factors), remainder)
        factors.append(_cholesky(gram))


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """The whitening of the distinct vectors `x` (array<bigint>), each counting once.

    Components without variance are left out. None if there are no vectors.
    """
    distinct = stored(vectors.select("x").distinct(), "distinct_vectors")
    width = distinct.select(F.max(F.size("x"))).first()[0]
    if width is None:
        return None
    exact = [F.sum(F.get("x", F.lit(i)).cast("decimal(19,0)")) for i in range(width)]
    count, *sums = distinct.agg(F.count("x"), *exact).first()
    fitted = Whitening(count, tuple(map(int, sums)), np.empty((width, 0)), np.empty(0), 0.0)
    _, scales, axes = np.linalg.svd(triangular_factor(distinct, fitted.means))
    varied = int((scales > scales[0] * width * EPSILON * 8).sum())
    some = slice(0, min(components, varied))
    fitted = Whitening(count, fitted.sums, axes[some].T, scales[some] ** 2 / count, float((scales**2).sum() / count))
    if not len(fitted.variances):
        return fitted
    covariance = gram_matrix(distinct, width, fitted.whitened) / count
    error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return Whitening(count, fitted.sums, fitted.components, fitted.variances, fitted.total_variance, error)


def whiten(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", steps: int = 256, components: int = 4
) -> DataFrame:
    """One row per vector and component: its whitened value and how well the component explains the data.

    Entries are taken as whole numbers of 1/steps, rounded down. The fit counts
    every distinct vector once, so copies don't shift it; all rows are whitened.
    Columns: the id, component (from 1, by falling variance), n (distinct
    vectors), deviation (exact squared distance from the mean times n squared;
    null beyond a long), whitened, explained (the component's share of the
    variance) and identity_error (how far the covariance of the whitened vectors
    is from the identity at most).

    Null and empty vectors and those with null or non-finite entries are left
    out. Of vectors of several lengths the longest count. Repeated rows and ids
    each get their own result. Components without variance have no rows, so
    a table of equal vectors gives none. Other columns are ignored.
    """
    vectors = rows.select(F.col(id_col).alias("id"), fixed_point(vector_col, steps).alias("x")).where("x IS NOT NULL")
    longest = vectors.select(F.max(F.size("x"))).first()[0] or 0
    vectors = vectors.where(F.size("x") == longest)
    fitted = fit(vectors, components)
    id_type = rows.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = len(fitted.variances) if fitted else 0
        shares = fitted.variances / fitted.total_variance if found else np.empty(0)
        for batch in batches if found else ():
            x = _matrix(batch["x"], longest)
            size = len(x) * found
            yield pa.record_batch(
                {
                    "id": batch["id"].take(pa.array(np.repeat(np.arange(len(x)), found))),
                    "component": np.tile(np.arange(1, found + 1, dtype=np.int32), len(x)),
                    "n": np.full(size, fitted.count),
                    "deviation": pa.array(np.repeat(fitted.deviations(x), found), pa.int64()),
                    "whitened": fitted.whitened(x).ravel(),
                    "explained": np.tile(shares, len(x)),
                    "identity_error": np.full(size, fitted.identity_error),
                }
            )

    return vectors.mapInArrow(results, schema).withColumnRenamed("id", id_col)
