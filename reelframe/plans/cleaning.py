"""Clean catalog tables: uniform spelling, one row per id, no dangling references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe import schemas
from reelframe.functions import columns as C
from reelframe.operators import relational as R

ID_LISTS = {"title_crew": ("directors", "writers"), "name_basics": ("knownForTitles",)}


def _variant_key(value: str | Column) -> Column:
    return F.lower(C.strip_edges(C.col(value)))


def common_spellings(values: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """(variant, spelling): for values equal but for case and surrounding white space, the spelling most ids have.

    Ties go to the smallest spelling. `variant` is the value trimmed and in lower case.
    """
    trimmed = values.select(id_col, C.strip_edges(F.col(value_col)).alias("spelling")).where("spelling != ''").distinct()
    counts = trimmed.groupBy("spelling").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(F.lower("spelling").alias("variant")).agg(
        F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("spelling")
    )


def standardize_titles(titles: DataFrame) -> DataFrame:
    """One row per title, with the variants of each title type and genre replaced by the most common spelling.

    Blank types become null and blank genres are dropped; a genre that repeats
    after replacement stays at its first place. Cleaning the result again
    changes nothing.
    """
    single = titles.dropDuplicates(["tconst"])
    types = R.broadcast_if_small(common_spellings(single, "tconst", "titleType"))
    genres = R.list_elements(single, "tconst", ["genres"])
    spelled = genres.withColumn("variant", _variant_key("element")).join(
        R.broadcast_if_small(common_spellings(genres, "tconst", "element")), "variant"
    )
    lists = R.gather_lists(spelled, "tconst", ["genres"], F.col("spelling")).withColumnRenamed("genres", "_genres")
    joined = (
        single.withColumn("variant", _variant_key("titleType")).join(types, "variant", "left").join(lists, "tconst", "left")
    )
    cleaned = F.when(F.col("genres").isNotNull(), F.array_distinct(C.array_or_empty("_genres")))
    return joined.withColumns({"titleType": F.col("spelling"), "genres": cleaned}).select(*titles.columns)


def keep_known_ids(rows: DataFrame, key: str, lists: tuple[str, ...], known: DataFrame, known_key: str) -> DataFrame:
    """`rows` (one per key) with only those ids in their lists that `known` has, each at its first place.

    A null list stays null, and one without known ids becomes empty.
    """
    elements = R.list_elements(rows, key, lists)
    found = elements.join(known.select(F.col(known_key).alias("element")), "element", "left_semi")
    kept = R.gather_lists(found, key, lists, F.col("element"))
    joined = rows.join(kept.select(key, *[F.col(name).alias(f"_{name}") for name in lists]), key, "left")
    return joined.withColumns(
        {name: F.when(F.col(name).isNotNull(), C.array_or_empty(f"_{name}")) for name in lists}
    ).select(*rows.columns)


def clean_catalog(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four catalog tables with one row per id and no references to missing rows.

    Titles are standardized. Of several ratings of a title the one with most
    votes stays, then the highest. Ratings and crews of unknown titles go, and
    lists keep the ids that have a row.
    """
    titles, names = tables["title_basics"], tables["name_basics"].dropDuplicates(["nconst"])
    best = F.max(F.struct("numVotes", "averageRating")).alias("best")
    ratings = tables["title_ratings"].groupBy("tconst").agg(best).select("tconst", "best.averageRating", "best.numVotes")
    crew = tables["title_crew"].dropDuplicates(["tconst"]).join(titles, "tconst", "left_semi")
    return {
        "title_basics": standardize_titles(titles),
        "title_ratings": ratings.join(titles, "tconst", "left_semi"),
        "title_crew": keep_known_ids(crew, "tconst", ID_LISTS["title_crew"], tables["name_basics"], "nconst"),
        "name_basics": keep_known_ids(names, "nconst", ID_LISTS["name_basics"], titles, "tconst"),
    }


def as_one_table(tables: dict[str, DataFrame]) -> DataFrame:
    """All rows of the catalog tables under table_name and id, with null for columns that a table lacks."""
    named = [
        rows.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).alias("id"), *rows.columns[1:])
        for name, rows in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


# --- DuckDB statements of the same jobs, used as independent checks -------

_TRIMMED = "regexp_replace({}, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')"


def _sql_spellings(values: str) -> str:
    return f"""
SELECT variant, first(spelling ORDER BY n DESC, spelling) AS spelling FROM (
  SELECT lower(spelling) AS variant, spelling, count(DISTINCT tconst) AS n
  FROM (SELECT tconst, {_TRIMMED.format("value")} AS spelling FROM ({values})) WHERE spelling <> '' GROUP BY ALL
) GROUP BY variant
"""


_GENRE_VALUES = "SELECT tconst, unnest(genres) AS value FROM title_basics"

STANDARDIZE_TITLES_SQL = f"""
WITH single AS (SELECT DISTINCT * FROM title_basics),
types AS ({_sql_spellings("SELECT tconst, titleType AS value FROM title_basics")}),
genre_names AS ({_sql_spellings(_GENRE_VALUES)}),
placed AS (SELECT tconst, unnest(genres) AS value, generate_subscripts(genres, 1) AS place FROM single),
firsts AS (
  SELECT tconst, spelling, min(place) AS place
  FROM placed JOIN genre_names ON variant = lower({_TRIMMED.format("value")}) GROUP BY ALL
),
lists AS (SELECT tconst, list(spelling ORDER BY place) AS names FROM firsts GROUP BY tconst)
SELECT s.tconst, spelling AS titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes,
       CASE WHEN genres IS NOT NULL THEN coalesce(names, []) END AS genres
FROM single s LEFT JOIN types ON variant = lower({_TRIMMED.format("titleType")}) LEFT JOIN lists USING (tconst)
"""


def _sql_known(table: str, key: str, ids: str, known: str) -> str:
    """The ids of a list column that have a row in `known`, each at its first place."""
    known_key = schemas.CATALOG[known].fieldNames()[0]
    return f"""
SELECT {key}, list(id ORDER BY place) AS known_{ids} FROM (
  SELECT {key}, id, min(place) AS place
  FROM (SELECT {key}, unnest({ids}) AS id, generate_subscripts({ids}, 1) AS place FROM {table})
  WHERE id IN (SELECT {known_key} FROM {known}) GROUP BY ALL
) GROUP BY {key}
"""


def _sql_kept(ids: str) -> str:
    return f"CASE WHEN {ids} IS NOT NULL THEN coalesce(known_{ids}, []) END AS {ids}"


CLEAN_CATALOG_SQL = f"""
SELECT 'title_basics' AS table_name, tconst AS id, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear,
       runtimeMinutes, genres, NULL::DECIMAL(3,1) AS averageRating, NULL::INTEGER AS numVotes, NULL::VARCHAR[] AS directors,
       NULL::VARCHAR[] AS writers, NULL::VARCHAR AS primaryName, NULL::INTEGER AS birthYear, NULL::INTEGER AS deathYear,
       NULL::VARCHAR[] AS primaryProfession, NULL::VARCHAR[] AS knownForTitles
FROM ({STANDARDIZE_TITLES_SQL})
UNION ALL BY NAME
SELECT 'title_ratings' AS table_name, tconst AS id, averageRating, numVotes
FROM (
  SELECT * FROM title_ratings
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY numVotes DESC, averageRating DESC) = 1
) WHERE tconst IN (SELECT tconst FROM title_basics)
UNION ALL BY NAME
SELECT 'title_crew' AS table_name, tconst AS id, {_sql_kept("directors")}, {_sql_kept("writers")}
FROM (SELECT DISTINCT * FROM title_crew)
LEFT JOIN ({_sql_known("title_crew", "tconst", "directors", "name_basics")}) USING (tconst)
LEFT JOIN ({_sql_known("title_crew", "tconst", "writers", "name_basics")}) USING (tconst)
WHERE tconst IN (SELECT tconst FROM title_basics)
UNION ALL BY NAME
SELECT 'name_basics' AS table_name, nconst AS id, primaryName, birthYear, deathYear, primaryProfession, {_sql_kept("knownForTitles")}
FROM (SELECT DISTINCT * FROM name_basics)
LEFT JOIN ({_sql_known("name_basics", "nconst", "knownForTitles", "title_basics")}) USING (nconst)
"""
