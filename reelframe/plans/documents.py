"""One self-contained document per title, for search and display."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.operators import relational as R

ROLES = ("directors", "writers")


def named_crew(crew: DataFrame, names: DataFrame) -> DataFrame:
    """(tconst, directors, writers): lists of (nconst, name) in their order, repeated ids at their first place.

    An id without a row in `names` has a null name.
    """
    people = names.select(F.col("nconst").alias("element"), F.col("primaryName").alias("name"))
    listed = R.list_elements(crew.dropDuplicates(["tconst"]), "tconst", ROLES)
    # Repeated people are left to gather_lists: without a step between shuffle and join, Spark can split a busy person's rows.
    named = listed.join(people, "element", "left")
    return R.gather_lists(named, "tconst", ROLES, F.struct(F.col("element").alias("nconst"), "name"))


def title_documents(titles: DataFrame, ratings: DataFrame, crew: DataFrame, names: DataFrame) -> DataFrame:
    """Every title with its rating and the names of its directors and writers.

    Of several ratings the one with most votes counts, then the highest. Titles
    without a crew have empty lists.
    """
    single = titles.select("tconst", "titleType", "primaryTitle", "startYear", "genres").dropDuplicates(["tconst"])
    rated = ratings.groupBy("tconst").agg(F.max(F.struct("numVotes", "averageRating")).alias("best"))
    credited = named_crew(crew.join(titles.select("tconst"), "tconst", "left_semi"), names)
    nobody = F.array().cast(credited.schema["directors"].dataType)
    return (
        single.join(rated, "tconst", "left")
        .join(credited, "tconst", "left")
        .select(*single.columns, "best.averageRating", "best.numVotes", *[F.coalesce(r, nobody).alias(r) for r in ROLES])
    )


def _sql_people(role: str) -> str:
    return f"""
SELECT tconst, list({{'nconst': nconst, 'name': primaryName}} ORDER BY place) AS {role} FROM (
  SELECT tconst, nconst, min(place) AS place
  FROM (SELECT tconst, unnest({role}) AS nconst, generate_subscripts({role}, 1) AS place FROM title_crew)
  WHERE nconst <> '' GROUP BY ALL
) LEFT JOIN (SELECT DISTINCT nconst, primaryName FROM name_basics) USING (nconst) GROUP BY tconst
"""


TITLE_DOCUMENTS_SQL = f"""
SELECT t.tconst, titleType, primaryTitle, startYear, genres, averageRating, numVotes,
       coalesce(directors, []) AS directors, coalesce(writers, []) AS writers
FROM (SELECT DISTINCT * FROM title_basics) t
LEFT JOIN (
  SELECT * FROM title_ratings
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY numVotes DESC, averageRating DESC) = 1
) USING (tconst)
LEFT JOIN ({_sql_people("directors")}) USING (tconst)
LEFT JOIN ({_sql_people("writers")}) USING (tconst)
"""
