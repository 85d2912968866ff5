"""The individual steps of the four reports, as named operators over whole tables.

Each step is the piece of a report that it names, applied to the catalog
tables exactly as the report applies it, so it can be inspected, reused and
tested on its own. The reports in reelframe.plans.reports are built from the
same primitives (reelframe.operators, reelframe.functions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions import columns as C
from reelframe.operators import aggregates as A
from reelframe.operators import relational as R
from reelframe.plans import reports

# --- filters --------------------------------------------------------------


def filter_title_types(titles: DataFrame, title_types=reports.REPORT_TYPES) -> DataFrame:
    """Title rows of the given types (exact strings) that have a year and genres."""
    return titles.where(
        F.col("titleType").isin(*title_types) & F.col("startYear").isNotNull() & F.col("genres").isNotNull()
    )


def filter_year_range(titles: DataFrame, years=reports.DECADE_YEARS) -> DataFrame:
    """Title rows whose startYear lies in one inclusive range."""
    return titles.where(F.col("startYear").between(*years))


def filter_year_periods(titles: DataFrame, periods=reports.CREW_PERIODS) -> DataFrame:
    """Title rows whose startYear lies in any of several inclusive ranges."""
    return titles.where(C.in_ranges("startYear", periods))


def filter_high_rated(ratings: DataFrame, rating_above: float = 8.5, min_votes: int = 10000) -> DataFrame:
    """Rating rows strictly above the rating threshold with at least min_votes votes."""
    return ratings.where(reports.high_rated_condition(rating_above, min_votes))


def filter_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Rows whose given columns are all non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def project_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select and rename columns: {new name: existing column}."""
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])


# --- generators -----------------------------------------------------------


def explode_genres(titles: DataFrame) -> DataFrame:
    """(tconst, startYear, genre): one row per genre element of every title row."""
    return R.explode_list(titles, "genres", "genre", ["tconst", "startYear"])


def explode_directors(crew: DataFrame) -> DataFrame:
    """(tconst, nconst): one row per director element of every crew row."""
    return R.explode_list(crew, "directors", "nconst", ["tconst"])


def union_crew_roles(crew: DataFrame) -> DataFrame:
    """(tconst, nconst): every director element and every writer element (UNION ALL)."""
    ids = F.concat(C.array_or_empty("directors"), C.array_or_empty("writers"))
    return crew.select("tconst", F.explode(ids).alias("nconst"))


# --- joins ----------------------------------------------------------------


def join_title_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every matching (title row, rating row) pair, inner join on tconst."""
    return titles.select("tconst", "titleType", "startYear", "genres").join(
        ratings.select("tconst", "averageRating", "numVotes"), "tconst", "inner"
    )


def join_director_ratings(ratings: DataFrame, crew: DataFrame, rating_above: float = 8.5, min_votes: int = 10000) -> DataFrame:
    """(tconst, nconst, averageRating): director credits on qualifying titles."""
    qualifying = filter_high_rated(ratings, rating_above, min_votes).select("tconst", "averageRating")
    return qualifying.join(explode_directors(crew), "tconst", "inner").select("tconst", "nconst", "averageRating")


def join_person_names(stats: DataFrame, names: DataFrame, name_col: str = "name", null_name: str | None = "") -> DataFrame:
    """Per-person rows with the person's name; see relational.attach_names."""
    return R.attach_names(stats, names, name_col, null_name)


def semi_join_ratings(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Rating rows of titles that appear in `titles`."""
    return ratings.join(titles.select("tconst"), "tconst", "left_semi")


def semi_join_crew(crew: DataFrame, titles: DataFrame) -> DataFrame:
    """Crew rows of titles that appear in `titles`; repeated title rows do not multiply them."""
    return crew.join(titles.select("tconst"), "tconst", "left_semi")


# --- aggregations, ranking and scalars ------------------------------------


def distinct_credits(crew: DataFrame) -> DataFrame:
    """Distinct (tconst, nconst) pairs over both roles, empty ids dropped."""
    return R.credits(crew)


def min_support(groups: DataFrame, k: int, n_col: str = "n") -> DataFrame:
    """Groups with at least k rows (HAVING n >= k)."""
    return groups.where(F.col(n_col) >= k)


def decade_bucket(titles: DataFrame) -> DataFrame:
    """(tconst, startYear, decade) for every title row with a year."""
    return titles.where(F.col("startYear").isNotNull()).select(
        "tconst", "startYear", C.decade_of("startYear").alias("decade")
    )


def period_weight(titles: DataFrame, earlier=reports.EARLIER, later=reports.LATER) -> DataFrame:
    """(tconst, startYear, weight): -1 in the earlier period, +1 in the later; others dropped."""
    w = C.period_weight("startYear", earlier, later)
    return titles.select("tconst", "startYear", w.alias("weight")).where(F.col("weight").isNotNull())


def coalesce_scalars(names: DataFrame) -> DataFrame:
    """(nconst, name): a null name becomes the empty string."""
    return names.select("nconst", F.coalesce(F.col("primaryName"), F.lit("")).alias("name"))


def coalesce_arrays(crew: DataFrame) -> DataFrame:
    """Crew rows with null directors or writers lists replaced by empty lists."""
    return crew.select("tconst", C.array_or_empty("directors").alias("directors"), C.array_or_empty("writers").alias("writers"))


# --- DuckDB statements of the steps over whole tables ---------------------

_DEC = "(startYear - ((startYear % 10) + 10) % 10)"

FILTER_TITLE_TYPES_SQL = """
SELECT * FROM title_basics
WHERE titleType IN ('movie', 'tvSeries') AND startYear IS NOT NULL AND genres IS NOT NULL
"""

FILTER_YEAR_RANGE_SQL = "SELECT * FROM title_basics WHERE startYear BETWEEN 1900 AND 2029"

FILTER_YEAR_PERIODS_SQL = """
SELECT * FROM title_basics
WHERE startYear BETWEEN 1995 AND 2000 OR startYear BETWEEN 2005 AND 2010 OR startYear BETWEEN 2015 AND 2020
"""

FILTER_HIGH_RATED_SQL = "SELECT * FROM title_ratings WHERE averageRating > 8.5 AND numVotes >= 10000"

FILTER_NOT_NULL_SQL = "SELECT * FROM title_crew WHERE directors IS NOT NULL"

PROJECT_COLUMNS_SQL = "SELECT nconst, primaryName AS director FROM name_basics"

EXPLODE_GENRES_SQL = "SELECT tconst, startYear, unnest(genres) AS genre FROM title_basics"

EXPLODE_DIRECTORS_SQL = "SELECT tconst, unnest(directors) AS nconst FROM title_crew"

UNION_CREW_ROLES_SQL = """
SELECT tconst, unnest(list_concat(coalesce(directors, []), coalesce(writers, []))) AS nconst FROM title_crew
"""

JOIN_TITLE_RATINGS_SQL = """
SELECT t.tconst, t.titleType, t.startYear, t.genres, r.averageRating, r.numVotes
FROM title_basics t JOIN title_ratings r ON t.tconst = r.tconst
"""

JOIN_DIRECTOR_RATINGS_SQL = """
SELECT r.tconst, d.nconst, r.averageRating
FROM title_ratings r JOIN (SELECT tconst, unnest(directors) AS nconst FROM title_crew) d ON r.tconst = d.tconst
WHERE r.averageRating > 8.5 AND r.numVotes >= 10000
"""

JOIN_PERSON_NAMES_SQL = f"""
WITH t AS ({reports.PERSON_TITLE_COUNTS_SQL})
SELECT DISTINCT t.nconst, t.title_count, coalesce(n.primaryName, '') AS name
FROM t JOIN name_basics n ON t.nconst = n.nconst
"""

SEMI_JOIN_RATINGS_SQL = """
SELECT * FROM title_ratings r WHERE r.tconst IN (
  SELECT tconst FROM title_basics WHERE startYear BETWEEN 1900 AND 2029 AND genres IS NOT NULL)
"""

SEMI_JOIN_CREW_SQL = """
SELECT * FROM title_crew c WHERE c.tconst IN (
  SELECT tconst FROM title_basics
  WHERE startYear BETWEEN 1995 AND 2000 OR startYear BETWEEN 2005 AND 2010 OR startYear BETWEEN 2015 AND 2020)
"""

DISTINCT_CREDITS_SQL = """
SELECT DISTINCT tconst, nconst FROM (
  SELECT tconst, unnest(list_concat(coalesce(directors, []), coalesce(writers, []))) AS nconst FROM title_crew
) WHERE nconst IS NOT NULL AND nconst <> ''
"""

MIN_SUPPORT_SQL = f"SELECT * FROM ({reports.DECADE_GENRE_WEIGHTED_RATING_SQL}) WHERE n >= 5"

DECADE_BUCKET_SQL = f"""
SELECT tconst, startYear, CAST({_DEC} AS INTEGER) AS decade FROM title_basics WHERE startYear IS NOT NULL
"""

PERIOD_WEIGHT_SQL = """
SELECT tconst, startYear,
       CASE WHEN startYear BETWEEN 1990 AND 2000 THEN -1 WHEN startYear BETWEEN 2010 AND 2020 THEN 1 END AS weight
FROM title_basics
WHERE startYear BETWEEN 1990 AND 2000 OR startYear BETWEEN 2010 AND 2020
"""

COALESCE_SCALARS_SQL = "SELECT nconst, coalesce(primaryName, '') AS name FROM name_basics"

COALESCE_ARRAYS_SQL = """
SELECT tconst, coalesce(directors, []::VARCHAR[]) AS directors, coalesce(writers, []::VARCHAR[]) AS writers FROM title_crew
"""


def dump_fields(lines: DataFrame) -> DataFrame:
    """(line_id, source, fields): each dump line split into fields, \\N as null."""
    from reelframe.sources import dumps

    split = dumps.with_fields(lines)
    return split.select("line_id", "source", F.transform(dumps.FIELDS, C.null_marker).alias("fields"))


def validate_records(lines: DataFrame) -> DataFrame:
    """(line_id, source, verdict) of every dump line."""
    from reelframe.sources import dumps

    return dumps.annotate(lines).select("line_id", "source", "verdict")


NULL_MARKER_COLUMNS_SQL = """
SELECT line_id, source, list_transform(string_split(regexp_replace(line, '\\t+$', ''), chr(9)), lambda x: nullif(x, '\\N')) AS fields
FROM dump_lines
"""


def _validate_records_sql() -> str:
    from reelframe.plans import loading

    return f"SELECT line_id, source, verdict FROM ({loading._sql_annotated()})"


VALIDATE_RECORDS_SQL = _validate_records_sql()
