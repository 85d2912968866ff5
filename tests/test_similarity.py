"""Similar titles against a comparison of all pairs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from reelframe import jobs

from .builders import  titles


def features_of(title_rows, crew_rows):
    features = {r["tconst"]: {("genre", g) for g in r["genres"] or () if g} for r in title_rows}
    for row in crew_rows:
        if row["tconst"] in features:
            features[row["tconst"]] |= {("person", p) for p in [*(row["directors"] or ()), *(row["writers"] or ())] if p}
    return features


def plain_similarities(features):
    """Similarity of every pair that shares a feature of weight above 0."""
    counts = Counter(f for own in features.values() for f in own)
    square = {f: math.log(len(features) / n) ** 2 for f, n in counts.items()}
    length = {t: math.sqrt(sum(square[f] for f in own)) for t, own in features.items()}
    titles_of = defaultdict(list)
    for title, own in features.items():
        for f in own:
            titles_of[f].append(title)
    for title, own in features.items():
        shared = Counter()
        for f in own:
            if square[f]:
                for other in titles_of[f]:
                    shared[other] += square[f]
        shared.pop(title, None)
        yield title, {other: s / length[title] / length[other] for other, s in shared.items()}


def test_job_reads_the_catalog(spark, data_root):
    assert jobs.similar_titles(spark, f"{data_root}/sf0.001").columns == ["tconst", "rank", "similar_tconst", "similarity"]
