"""Stages of the corpus pipeline keep the columns they are given."""

from __future__ import annotations

import pytest

PROSE = "The old mill stands by the river. Children fish there in summer, and farmers rest in its shade at noon."


def test_columns_named_like_working_columns_pass_unchanged(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    # The key is made up for the test.
    text = PROSE + "\nNobody remembers the token=abcdef123456 that once opened its gate."
    taken = ["cleaned_text", "Masked_Text", "secrets", "_secrets", "_kinds", "_candidate", "row", "kept", "_kept_id"]
    rows = [(1, text, len(text), *taken), (2, None, None, *taken)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, n_chars int, {' string, '.join(taken)} string")
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == ["doc_id", "text", "n_chars", *taken]
    masked = text.replace("token=abcdef123456", "[SECRET]")
    assert [tuple(r) for r in docs.collect()] == [(1, masked, len(masked), *taken)]
