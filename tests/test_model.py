"""The rating model beats the mean-rating baseline on held-out titles."""

from __future__ import annotations

import math

import pytest

from reelframe import jobs
from reelframe.plans.model import is_holdout, title_labels
from reelframe.sources.catalog import Catalog


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_holdout_rmse_beats_baseline(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    cat = Catalog(spark, folder)
    preds = jobs.predict_title_rating(spark, folder)
    titles = cat.title_basics.select("tconst").distinct()
    assert preds.count() == titles.count()
    assert preds.where("predicted_rating < 1.0 OR predicted_rating > 10.0 OR predicted_rating IS NULL").count() == 0
    labels = title_labels(cat.title_ratings).join(titles, "tconst")
    train_mean = labels.where(~is_holdout()).agg({"label": "avg"}).first()[0]
    held = labels.where(is_holdout()).join(preds, "tconst").collect()
    model_se = sum((r.predicted_rating - r.label) ** 2 for r in held)
    base_se = sum((train_mean - r.label) ** 2 for r in held)
    assert math.sqrt(model_se / len(held)) <= 0.97 * math.sqrt(base_se / len(held))
