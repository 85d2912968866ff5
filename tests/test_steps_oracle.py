"""Each report step over whole tables agrees with a DuckDB statement."""

from __future__ import annotations

import pytest

from reelframe import jobs
from reelframe.plans import steps

from .oracle import assert_same

NAMES = [
    "filter_title_types", "filter_year_range", "filter_year_periods", "filter_high_rated", "filter_not_null",
    "project_columns", "explode_genres", "explode_directors", "union_crew_roles", "join_title_ratings",
    "join_director_ratings", "join_person_names", "semi_join_ratings", "semi_join_crew", "distinct_credits",
    "min_support", "decade_bucket", "period_weight", "coalesce_scalars", "coalesce_arrays",
    "null_marker_columns", "validate_records",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_step_matches_duckdb(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    assert_same(getattr(jobs, name)(spark, folder), folder, getattr(steps, name.upper() + "_SQL"))
