"""Approximate counts and quantiles from mergeable sketches.

Sketches are built per task on the map side and merged after the shuffle, so
no exact set of (person, title) pairs or sorted group is ever materialized:

* distinct counts use Apache DataSketches HLL (``hll_sketch_agg``), which
  stays an exact list for small groups and grows to at most 2^lg_k registers;
* quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions import columns as C
from reelframe.operators import relational as R

# lg of the number of HLL registers: relative standard error is about
# 1.04 / sqrt(2^lg_k), i.e. 1.15% at 13 and 0.4% at 16.
PERSON_LG_K = 13
DECADE_LG_K = 16
QUANTILE_ACCURACY = 10000


def _credited(crew: DataFrame) -> DataFrame:
    """(tconst, nconst) for every non-empty director or writer element; repeats kept."""
    ids = F.concat(C.nonempty_elements("directors"), C.nonempty_elements("writers"))
    return crew.select("tconst", F.explode(ids).alias("nconst"))


def approx_person_title_counts(crew: DataFrame, lg_k: int = PERSON_LG_K) -> DataFrame:
    """(nconst, title_count_estimate): approximate distinct titles per credited person."""
    return (
        _credited(crew)
        .groupBy("nconst")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("tconst", lg_k)).alias("title_count_estimate"))
    )


def approx_distinct_people_by_decade(titles: DataFrame, crew: DataFrame, lg_k: int = DECADE_LG_K) -> DataFrame:
    """(decade, people_estimate): approximate distinct credited people per title decade."""
    decades = R.title_first_year(titles).select("tconst", C.decade_of("year").alias("decade"))
    per = _credited(crew).join(decades, "tconst", "inner")
    return per.groupBy("decade").agg(F.hll_sketch_estimate(F.hll_sketch_agg("nconst", lg_k)).alias("people_estimate"))


def approx_rating_quantiles(titles: DataFrame, ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(titleType, titles, p50, p90) of ratings per title type."""
    t = titles.select("tconst", "titleType").distinct()
    r = ratings.select("tconst", "averageRating", "numVotes").distinct()
    joined = r.join(t, "tconst", "inner")
    q = joined.groupBy("titleType").agg(
        F.count(F.lit(1)).alias("titles"),
        F.percentile_approx("averageRating", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "titleType",
        "titles",
        F.col("_q")[0].cast("decimal(3,1)").alias("p50"),
        F.col("_q")[1].cast("decimal(3,1)").alias("p90"),
    )
