"""Series that compete for the same audience at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions import columns as C
from reelframe.operators import relational as R


def running_years(titles: DataFrame) -> DataFrame:
    """(tconst, genre, year): for every series its genres in every year it was on air.

    A series without an end is on air for good. Years after the last start of
    any series are left out: two series that ever meet do so by then.
    """
    series = titles.where("titleType = 'tvSeries' AND startYear IS NOT NULL").select(
        "tconst", "startYear", "endYear", F.array_distinct(C.nonempty_elements("genres")).alias("genres")
    )
    last = series.agg(F.max("startYear")).first()[0]
    ends = F.least("endYear", F.lit(last).cast("int"))
    aired = series.dropDuplicates(["tconst"]).withColumn("ends", ends).where("ends >= startYear")
    return aired.select("tconst", "genres", F.explode(F.sequence("startYear", "ends")).alias("year")).select(
        "tconst", F.explode("genres").alias("genre"), "year"
    )


def concurrent_series(titles: DataFrame, ratings: DataFrame, k: int = 3) -> DataFrame:
    """(tconst, rank, rival_tconst, votes): each series' k most voted rivals of a common genre and year.

    A rival among the k best of a series is also among the k + 1 best of any
    genre and year that both share, so only these meet the series.
    """
    years = running_years(titles)
    votes = ratings.groupBy(F.col("tconst").alias("rival_tconst")).agg(F.max("numVotes").alias("votes"))
    order = [F.desc("votes"), F.asc("rival_tconst")]
    rated = years.withColumnRenamed("tconst", "rival_tconst").join(votes, "rival_tconst")
    best = R.broadcast_if_small(R.rank_within(rated, ["genre", "year"], order, k + 1).drop("rank"))
    met = years.join(best, ["genre", "year"]).where("tconst != rival_tconst").select("tconst", "rival_tconst", "votes").distinct()
    return R.rank_within(met, ["tconst"], order, k).select("tconst", "rank", "rival_tconst", "votes")


CONCURRENT_SERIES_SQL = """
WITH series AS (
  SELECT DISTINCT tconst, startYear AS first_year, coalesce(endYear, 2147483647) AS last_year, coalesce(genres, []) AS genres
  FROM title_basics WHERE titleType = 'tvSeries' AND startYear IS NOT NULL
),
aired AS (SELECT * REPLACE (list_filter(genres, lambda g: g <> '') AS genres) FROM series WHERE last_year >= first_year),
rated AS (SELECT tconst, max(numVotes) AS votes FROM title_ratings GROUP BY tconst)
SELECT a.tconst, row_number() OVER (PARTITION BY a.tconst ORDER BY votes DESC, b.tconst) AS rank, b.tconst AS rival_tconst, votes
FROM aired a
JOIN aired b ON a.tconst <> b.tconst AND a.first_year <= b.last_year AND b.first_year <= a.last_year AND list_has_any(a.genres, b.genres)
JOIN rated r ON r.tconst = b.tconst
QUALIFY rank <= 3
"""
