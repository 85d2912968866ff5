"""The four catalog reports and their unranked and per-group variants.

* genre growth: genres whose title count grew most between two periods
* genre ratings by decade: best genres of each decade by vote-weighted rating
* top directors / writers: best plain mean over highly rated, popular titles
* prolific crew: people credited on the most distinct titles of some periods

Thresholds are keyword arguments whose defaults are the standard report.
Every ranking is a total order (ties broken by name and then id), so results
are repeatable whatever the partitioning.
"""

from __future__ import annotations

import decimal
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions import columns as C
from reelframe.operators import aggregates as A
from reelframe.operators import relational as R

EARLIER = (1990, 2000)
LATER = (2010, 2020)
REPORT_TYPES = ("movie", "tvSeries")
DECADE_YEARS = (1900, 2029)
CREW_PERIODS = ((1995, 2000), (2005, 2010), (2015, 2020))


# --- genre growth ---------------------------------------------------------


def _genre_elements(titles: DataFrame, title_types: Sequence[str] | None) -> DataFrame:
    """(titleType, startYear, genre) per list element; repeated rows and elements count."""
    kept = titles.where(F.col("startYear").isNotNull() & F.col("genres").isNotNull())
    if title_types is None:
        kept = kept.where(F.col("titleType").isNotNull())
    else:
        kept = kept.where(F.col("titleType").isin(*title_types))
    return R.explode_list(kept, "genres", "genre", ["titleType", "startYear"])


def genre_period_delta(titles: DataFrame, earlier=EARLIER, later=LATER, title_types=REPORT_TYPES) -> DataFrame:
    """(genre, earlier, later, growth) for every genre seen in either period."""
    elements = _genre_elements(titles, title_types)
    return A.period_delta(elements, ["genre"], "startYear", earlier, later).select(
        "genre", F.col("earlier").cast("long"), F.col("later").cast("long"), "growth"
    )


def genre_growth(titles: DataFrame, earlier=EARLIER, later=LATER, title_types=REPORT_TYPES, k: int = 5) -> DataFrame:
    """(rank, genre, growth): the k genres that grew most, ties by genre."""
    delta = genre_period_delta(titles, earlier, later, title_types)
    top = R.rank_top(delta, k, [F.desc("growth"), F.asc("genre")])
    return top.select("rank", "genre", "growth")


def genre_growth_by_type(titles: DataFrame, earlier=EARLIER, later=LATER, k: int = 5) -> DataFrame:
    """(titleType, rank, genre, growth): genre growth ranked within every title type."""
    elements = _genre_elements(titles, None)
    delta = A.period_delta(elements, ["titleType", "genre"], "startYear", earlier, later)
    ranked = R.rank_within(delta, ["titleType"], [F.desc("growth"), F.asc("genre")], k)
    return ranked.select("titleType", "rank", "genre", "growth")


# --- genre ratings by decade ----------------------------------------------


def rated_genre_contributions(titles: DataFrame, ratings: DataFrame, years=DECADE_YEARS) -> DataFrame:
    """(decade, genre, averageRating, numVotes): one row per genre element of
    every joined (title row, rating row) pair, any title type.

    The join runs on narrow rows before the lists are expanded.
    """
    kept = titles.where(F.col("startYear").between(*years) & F.col("genres").isNotNull()).select(
        "tconst", C.decade_of("startYear").alias("decade"), "genres"
    )
    joined = kept.join(ratings.select("tconst", "averageRating", "numVotes"), "tconst", "inner")
    return R.explode_list(joined, "genres", "genre", ["decade", "averageRating", "numVotes"])


def decade_genre_weighted_rating(titles: DataFrame, ratings: DataFrame, years=DECADE_YEARS) -> DataFrame:
    """(decade, genre, n, votes, weighted_rating) with no support or rank cut."""
    contributions = rated_genre_contributions(titles, ratings, years)
    return A.weighted_rating(contributions, ["decade", "genre"]).select(
        "decade", "genre", "n", "votes", "weighted_rating"
    )


def genre_ratings_by_decade(titles: DataFrame, ratings: DataFrame, years=DECADE_YEARS, min_titles: int = 5, k: int = 3) -> DataFrame:
    """(decade, rank, genre, weighted_rating): the k best supported genres per decade."""
    scored = decade_genre_weighted_rating(titles, ratings, years).where(F.col("n") >= min_titles)
    ranked = R.rank_within(
        scored, ["decade"], [F.desc_nulls_last("weighted_rating"), F.asc("genre")], k
    )
    return ranked.select("decade", "rank", "genre", "weighted_rating")


def nest_by_decade(flat: DataFrame) -> DataFrame:
    """(decade, top_genres ARRAY<STRUCT<genre, weighted_rating>>) in rank order."""
    return (
        flat.groupBy("decade")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "genre", "weighted_rating"))).alias("_ranked"))
        .select(
            "decade",
            F.transform("_ranked", lambda s: F.struct(s["genre"].alias("genre"), s["weighted_rating"].alias("weighted_rating"))).alias(
                "top_genres"
            ),
        )
        .orderBy("decade")
    )


# --- top directors and writers --------------------------------------------


def high_rated_condition(rating_above: float = 8.5, min_votes: int = 10000) -> F.Column:
    """averageRating > rating_above and numVotes >= min_votes.

    A decimal literal keeps the comparison on the DECIMAL(3,1) column, so the
    threshold reaches the Parquet scan and prunes row groups by statistics.
    """
    threshold = F.lit(decimal.Decimal(str(rating_above)))
    return (F.col("averageRating") > threshold) & (F.col("numVotes") >= min_votes)


def _high_rated(ratings: DataFrame, rating_above: float, min_votes: int) -> DataFrame:
    return ratings.where(high_rated_condition(rating_above, min_votes)).select("tconst", "averageRating")


def role_rating_stats(ratings: DataFrame, crew: DataFrame, role: str = "directors", rating_above: float = 8.5, min_votes: int = 10000) -> DataFrame:
    """(nconst, n, avg_rating) over every credit in `role` on a qualifying title.

    Every matching (rating row, crew row) pair counts and an id listed twice
    counts twice. Partial aggregation collapses a heavily credited person on
    the map side before the shuffle.
    """
    joined = _high_rated(ratings, rating_above, min_votes).join(crew.select("tconst", role), "tconst", "inner")
    per_credit = R.explode_list(joined, role, "nconst", ["averageRating"])
    return A.plain_mean(per_credit, ["nconst"]).select("nconst", "n", "avg_rating")


def director_rating_stats(ratings: DataFrame, crew: DataFrame, rating_above: float = 8.5, min_votes: int = 10000) -> DataFrame:
    return role_rating_stats(ratings, crew, "directors", rating_above, min_votes)


def _top_by_role(names, ratings, crew, role, name_col, rating_above, min_votes, min_titles, k) -> DataFrame:
    stats = role_rating_stats(ratings, crew, role, rating_above, min_votes).where(F.col("n") >= min_titles)
    named = R.attach_names(stats, names, name_col, null_name=None)
    top = R.rank_top(named, k, [F.desc("avg_rating"), F.asc(name_col), F.asc("nconst")])
    return top.select("rank", "nconst", name_col, "avg_rating")


def top_directors(names: DataFrame, ratings: DataFrame, crew: DataFrame, rating_above: float = 8.5, min_votes: int = 10000, min_titles: int = 3, k: int = 10) -> DataFrame:
    """(rank, nconst, director, avg_rating): the k best named directors."""
    return _top_by_role(names, ratings, crew, "directors", "director", rating_above, min_votes, min_titles, k)


def top_writers(names: DataFrame, ratings: DataFrame, crew: DataFrame, rating_above: float = 8.5, min_votes: int = 10000, min_titles: int = 3, k: int = 10) -> DataFrame:
    """(rank, nconst, writer, avg_rating): the k best named writers."""
    return _top_by_role(names, ratings, crew, "writers", "writer", rating_above, min_votes, min_titles, k)


def top_directors_by_genre(titles: DataFrame, names: DataFrame, ratings: DataFrame, crew: DataFrame, rating_above: float = 8.5, min_votes: int = 10000, min_titles: int = 3, k: int = 3) -> DataFrame:
    """(genre, rank, nconst, director, avg_rating): the k best named directors per genre."""
    qualifying = _high_rated(ratings, rating_above, min_votes)
    joined = qualifying.join(crew.select("tconst", "directors"), "tconst", "inner")
    per_credit = R.explode_list(joined, "directors", "nconst", ["tconst", "averageRating"])
    # Only the genres of qualifying titles are needed: a semi-join first keeps
    # the distinct over (title, genre) to those few titles.
    genres = R.title_genres(titles.join(qualifying.select("tconst"), "tconst", "left_semi"))
    per_genre = per_credit.join(genres, "tconst", "inner")
    stats = A.plain_mean(per_genre, ["genre", "nconst"]).where(F.col("n") >= min_titles)
    named = R.attach_names(stats, names, "director", null_name=None)
    ranked = R.rank_within(named, ["genre"], [F.desc("avg_rating"), F.asc("director"), F.asc("nconst")], k)
    return ranked.select("genre", "rank", "nconst", "director", "avg_rating")


# --- prolific crew --------------------------------------------------------


def person_title_counts(titles: DataFrame, crew: DataFrame, periods=CREW_PERIODS) -> DataFrame:
    """(nconst, title_count): distinct in-period titles each person directs or writes."""
    in_scope = titles.where(C.in_ranges("startYear", periods)).select("tconst")
    scoped_crew = crew.join(in_scope, "tconst", "left_semi")
    return A.distinct_count(R.credits(scoped_crew), ["nconst"], "tconst", "title_count")


def prolific_crew(titles: DataFrame, names: DataFrame, crew: DataFrame, periods=CREW_PERIODS, k: int = 10) -> DataFrame:
    """(rank, nconst, name, title_count): the k people on the most distinct titles."""
    counts = person_title_counts(titles, crew, periods)
    named = R.attach_names(counts, names, "name", null_name="")
    top = R.rank_top(named, k, [F.desc("title_count"), F.asc("name"), F.asc("nconst")])
    return top.select("rank", "nconst", "name", "title_count")


def periods_with(year: str, periods) -> F.Column:
    """The labels of all periods that hold the year; they may overlap."""
    return F.array_compact(F.array(*[F.when(F.col(year).between(lo, hi), F.lit(f"{lo}-{hi}")) for lo, hi in periods]))


def prolific_crew_by_period(titles: DataFrame, names: DataFrame, crew: DataFrame, periods=CREW_PERIODS, k: int = 10) -> DataFrame:
    """(period, rank, nconst, name, title_count): prolific crew ranked within each period."""
    scoped = (
        titles.where(C.in_ranges("startYear", periods))
        .select("tconst", F.explode(periods_with("startYear", periods)).alias("period"))
        .distinct()
    )
    # Crew rows meet their titles' periods before the lists are expanded, so
    # one distinct over (period, person, title) removes every repeat.
    ids = F.concat(C.nonempty_elements("directors"), C.nonempty_elements("writers"))
    per_period = crew.join(scoped, "tconst", "inner").select("period", "tconst", F.explode(ids).alias("nconst"))
    counts = A.distinct_count(per_period, ["period", "nconst"], "tconst", "title_count")
    named = R.attach_names(counts, names, "name", null_name="")
    ranked = R.rank_within(named, ["period"], [F.desc("title_count"), F.asc("name"), F.asc("nconst")], k)
    return ranked.select("period", "rank", "nconst", "name", "title_count")


# --- DuckDB statements of the same reports, used as independent checks ----

_DECADE = "(startYear - ((startYear % 10) + 10) % 10)"

GENRE_PERIOD_DELTA_SQL = """
WITH e AS (
  SELECT unnest(genres) AS genre,
         CASE WHEN startYear BETWEEN 1990 AND 2000 THEN -1
              WHEN startYear BETWEEN 2010 AND 2020 THEN 1 END AS w
  FROM title_basics
  WHERE titleType IN ('movie', 'tvSeries') AND startYear IS NOT NULL AND genres IS NOT NULL
)
SELECT genre,
       CAST(count(*) FILTER (WHERE w < 0) AS BIGINT) AS earlier,
       CAST(count(*) FILTER (WHERE w > 0) AS BIGINT) AS later,
       CAST(sum(w) AS BIGINT) AS growth
FROM e WHERE w IS NOT NULL GROUP BY genre
"""

GENRE_GROWTH_SQL = f"""
WITH g AS ({GENRE_PERIOD_DELTA_SQL})
SELECT CAST(row_number() OVER (ORDER BY growth DESC, genre) AS INTEGER) AS rank, genre, growth
FROM g ORDER BY growth DESC, genre LIMIT 5
"""

GENRE_GROWTH_BY_TYPE_SQL = """
WITH e AS (
  SELECT titleType, unnest(genres) AS genre,
         CASE WHEN startYear BETWEEN 1990 AND 2000 THEN -1
              WHEN startYear BETWEEN 2010 AND 2020 THEN 1 END AS w
  FROM title_basics
  WHERE titleType IS NOT NULL AND startYear IS NOT NULL AND genres IS NOT NULL
), g AS (
  SELECT titleType, genre, CAST(sum(w) AS BIGINT) AS growth FROM e WHERE w IS NOT NULL GROUP BY titleType, genre
), r AS (
  SELECT titleType, CAST(row_number() OVER (PARTITION BY titleType ORDER BY growth DESC, genre) AS INTEGER) AS rank,
         genre, growth FROM g
)
SELECT * FROM r WHERE rank <= 5
"""

DECADE_GENRE_WEIGHTED_RATING_SQL = f"""
WITH t AS (
  SELECT tconst, {_DECADE} AS decade, genres FROM title_basics
  WHERE startYear BETWEEN 1900 AND 2029 AND genres IS NOT NULL
), j AS (
  SELECT t.decade, unnest(t.genres) AS genre, r.averageRating, r.numVotes
  FROM t JOIN title_ratings r ON t.tconst = r.tconst
), g AS (
  SELECT decade, genre, count(*) AS n, sum(numVotes) AS votes,
         sum(CAST(averageRating * 10 AS BIGINT) * numVotes) AS wt
  FROM j GROUP BY decade, genre
)
SELECT CAST(decade AS INTEGER) AS decade, genre, CAST(n AS BIGINT) AS n, CAST(votes AS BIGINT) AS votes,
       CASE WHEN votes <> 0 THEN CAST(wt AS DOUBLE) / CAST(10 * votes AS DOUBLE) END AS weighted_rating
FROM g
"""

GENRE_RATINGS_BY_DECADE_SQL = f"""
WITH s AS ({DECADE_GENRE_WEIGHTED_RATING_SQL}), r AS (
  SELECT decade,
         CAST(row_number() OVER (PARTITION BY decade ORDER BY weighted_rating DESC NULLS LAST, genre) AS INTEGER) AS rank,
         genre, weighted_rating
  FROM s WHERE n >= 5
)
SELECT * FROM r WHERE rank <= 3
"""


def _role_stats_sql(role: str) -> str:
    return f"""
WITH q AS (SELECT tconst, averageRating FROM title_ratings WHERE averageRating > 8.5 AND numVotes >= 10000),
c AS (SELECT unnest(cr.{role}) AS nconst, q.averageRating FROM q JOIN title_crew cr ON q.tconst = cr.tconst)
SELECT nconst, CAST(count(*) AS BIGINT) AS n,
       CAST(sum(CAST(averageRating * 10 AS BIGINT)) AS DOUBLE) / CAST(10 * count(*) AS DOUBLE) AS avg_rating
FROM c GROUP BY nconst
"""


DIRECTOR_RATING_STATS_SQL = _role_stats_sql("directors")


def _top_role_sql(role: str, name_col: str) -> str:
    return f"""
WITH s AS ({_role_stats_sql(role)}),
p AS (SELECT DISTINCT nconst, primaryName FROM name_basics WHERE primaryName IS NOT NULL),
r AS (SELECT s.nconst, p.primaryName AS {name_col}, s.avg_rating FROM s JOIN p ON s.nconst = p.nconst WHERE s.n >= 3)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, {name_col}, nconst) AS INTEGER) AS rank,
       nconst, {name_col}, avg_rating
FROM r ORDER BY avg_rating DESC, {name_col}, nconst LIMIT 10
"""


TOP_DIRECTORS_SQL = _top_role_sql("directors", "director")
TOP_WRITERS_SQL = _top_role_sql("writers", "writer")

TOP_DIRECTORS_BY_GENRE_SQL = """
WITH q AS (SELECT tconst, averageRating FROM title_ratings WHERE averageRating > 8.5 AND numVotes >= 10000),
c AS (SELECT q.tconst, unnest(cr.directors) AS nconst, q.averageRating FROM q JOIN title_crew cr ON q.tconst = cr.tconst),
tg AS (SELECT DISTINCT tconst, genre FROM (SELECT tconst, unnest(genres) AS genre FROM title_basics)),
s AS (
  SELECT tg.genre, c.nconst, count(*) AS n, sum(CAST(c.averageRating * 10 AS BIGINT)) AS t
  FROM c JOIN tg ON c.tconst = tg.tconst GROUP BY tg.genre, c.nconst HAVING count(*) >= 3
),
p AS (SELECT DISTINCT nconst, primaryName FROM name_basics WHERE primaryName IS NOT NULL),
r AS (
  SELECT s.genre, s.nconst, p.primaryName AS director, CAST(s.t AS DOUBLE) / CAST(10 * s.n AS DOUBLE) AS avg_rating
  FROM s JOIN p ON s.nconst = p.nconst
), k AS (
  SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, director, nconst) AS INTEGER) AS rank,
         nconst, director, avg_rating FROM r
)
SELECT * FROM k WHERE rank <= 3
"""

_CREDIT_PAIRS = """
  SELECT DISTINCT tconst, nconst FROM (
    SELECT tconst, unnest(list_concat(coalesce(directors, []), coalesce(writers, []))) AS nconst FROM title_crew
  ) WHERE nconst IS NOT NULL AND nconst <> ''
"""

PERSON_TITLE_COUNTS_SQL = f"""
WITH s AS (
  SELECT DISTINCT tconst FROM title_basics
  WHERE startYear BETWEEN 1995 AND 2000 OR startYear BETWEEN 2005 AND 2010 OR startYear BETWEEN 2015 AND 2020
), c AS ({_CREDIT_PAIRS})
SELECT nconst, CAST(count(*) AS BIGINT) AS title_count FROM c WHERE tconst IN (SELECT tconst FROM s) GROUP BY nconst
"""

PROLIFIC_CREW_SQL = f"""
WITH t AS ({PERSON_TITLE_COUNTS_SQL}),
p AS (SELECT DISTINCT nconst, coalesce(primaryName, '') AS name FROM name_basics),
r AS (SELECT t.nconst, p.name, t.title_count FROM t JOIN p ON t.nconst = p.nconst)
SELECT CAST(row_number() OVER (ORDER BY title_count DESC, name, nconst) AS INTEGER) AS rank, nconst, name, title_count
FROM r ORDER BY title_count DESC, name, nconst LIMIT 10
"""

PROLIFIC_CREW_BY_PERIOD_SQL = f"""
WITH s AS (
  SELECT DISTINCT tconst,
         CASE WHEN startYear BETWEEN 1995 AND 2000 THEN '1995-2000'
              WHEN startYear BETWEEN 2005 AND 2010 THEN '2005-2010'
              WHEN startYear BETWEEN 2015 AND 2020 THEN '2015-2020' END AS period
  FROM title_basics
), c AS ({_CREDIT_PAIRS}),
t AS (
  SELECT s.period, c.nconst, CAST(count(DISTINCT c.tconst) AS BIGINT) AS title_count
  FROM c JOIN s ON c.tconst = s.tconst WHERE s.period IS NOT NULL GROUP BY s.period, c.nconst
),
p AS (SELECT DISTINCT nconst, coalesce(primaryName, '') AS name FROM name_basics),
r AS (
  SELECT t.period, CAST(row_number() OVER (PARTITION BY t.period ORDER BY t.title_count DESC, p.name, t.nconst) AS INTEGER) AS rank,
         t.nconst, p.name, t.title_count
  FROM t JOIN p ON t.nconst = p.nconst
)
SELECT * FROM r WHERE rank <= 10
"""

GENRE_RATINGS_BY_DECADE_NESTED_SQL = f"""
SELECT decade, list({{'genre': genre, 'weighted_rating': weighted_rating}} ORDER BY rank) AS top_genres
FROM ({GENRE_RATINGS_BY_DECADE_SQL}) GROUP BY decade
"""
