"""Results do not depend on the number of shuffle partitions or input splits."""

from __future__ import annotations

import pytest

from reelframe import jobs


@pytest.mark.parametrize(
    "job",
    [jobs.genre_growth, jobs.genre_ratings_by_decade, jobs.top_directors, jobs.prolific_crew, jobs.runtime_by_decade,
     jobs.rating_percentile_in_decade, jobs.genre_rating_rollup],
    ids=lambda j: j.__name__,
)
def test_same_result_for_any_partitioning(spark, data_root, job):
    folder = f"{data_root}/sf0.01"
    results = []
    for parts in ("1", "8", "37"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536" if parts == "37" else "134217728")
        results.append(sorted(job(spark, folder).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "134217728")
    assert results[0] == results[1] == results[2]
