"""Small catalog tables built in the test, with defaults for unmentioned fields."""

from __future__ import annotations

import decimal

from reelframe import schemas


def titles(spark, rows):
    """rows: (tconst, titleType, startYear, genres) tuples."""
    full = [(t, tt, f"Title {t}", f"Title {t}", 0, y, None, 90, g) for t, tt, y, g in rows]
    return spark.createDataFrame(full, schemas.TITLE_BASICS)


def ratings(spark, rows):
    """rows: (tconst, rating, votes) tuples; rating given as a float or string."""
    full = [(t, decimal.Decimal(str(r)), v) for t, r, v in rows]
    return spark.createDataFrame(full, schemas.TITLE_RATINGS)


def crew(spark, rows):
    """rows: (tconst, directors, writers) tuples."""
    return spark.createDataFrame(rows, schemas.TITLE_CREW)


def names(spark, rows):
    """rows: (nconst, primaryName) tuples."""
    full = [(n, name, None, None, None, None) for n, name in rows]
    return spark.createDataFrame(full, schemas.NAME_BASICS)


def tt(i: int) -> str:
    return f"tt{i:07d}"


def nm(i: int) -> str:
    return f"nm{i:07d}"
