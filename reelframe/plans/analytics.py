"""Catalog analytics: genre and decade profiles, people, bridges and data quality.

All are compositions of joins, distinct projections and aggregations. Where a
result needs an order statistic (medians, percentiles), it is computed from a
histogram of the few distinct values, not by sorting or collecting a whole
group, so a decade or title type holding a third of all rows never lands in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe import schemas
from reelframe.functions import columns as C
from reelframe.operators import aggregates as A
from reelframe.operators import relational as R
from reelframe.plans.reports import DECADE_YEARS
from reelframe.session import shared_dir

# Columns of the decade pivot, in output order; any other type is 'other'.
PIVOT_TYPES = ("movie", "tvSeries", "tvEpisode", "short")

# Largest table joined by broadcast after an exact row count.
BROADCAST_MAX_ROWS = 1_000_000

# Unicode white space, for names whose surrounding blanks do not matter.
_EDGE_UNICODE_SPACE = r"(?U)^\s+|\s+$"


# --- people ---------------------------------------------------------------


def namesake_groups(names: DataFrame) -> DataFrame:
    """(name_key, people, nconsts): ids sharing a name up to case and surrounding blanks."""
    keyed = (
        names.where(F.col("primaryName").isNotNull())
        .select(F.lower(F.regexp_replace("primaryName", _EDGE_UNICODE_SPACE, "")).alias("name_key"), "nconst")
        .where(F.col("name_key") != "")
        .distinct()
    )
    # Most names are unique: count first (a partial aggregate), then build id
    # lists only for the names that two or more people share.
    shared = keyed.groupBy("name_key").agg(F.count(F.lit(1)).alias("people")).where(F.col("people") >= 2)
    lists = (
        keyed.join(shared.select("name_key"), "name_key", "left_semi")
        .groupBy("name_key")
        .agg(F.array_sort(F.collect_list("nconst")).alias("nconsts"))
    )
    return shared.join(lists, "name_key", "inner").select("name_key", "people", "nconsts")


def dual_role_people(crew: DataFrame) -> DataFrame:
    """(nconst, titles): people who direct and write the same title."""
    both = R.credits(crew, ["directors"]).intersect(R.credits(crew, ["writers"]))
    return both.groupBy("nconst").agg(F.count(F.lit(1)).alias("titles"))


def profession_cohorts(names: DataFrame) -> DataFrame:
    """(birth_decade, profession, people): distinct people per birth decade and profession."""
    kept = names.where(F.col("birthYear").isNotNull() & F.col("primaryProfession").isNotNull())
    per = kept.select(
        C.decade_of("birthYear").alias("birth_decade"),
        F.explode(F.array_distinct("primaryProfession")).alias("profession"),
        "nconst",
    )
    return A.distinct_count(per, ["birth_decade", "profession"], "nconst", "people")


def person_career_span(titles: DataFrame, crew: DataFrame) -> DataFrame:
    """(nconst, first_year, last_year, span, titles) over credited titles with a year."""
    years = (
        titles.where(F.col("startYear").isNotNull())
        .groupBy("tconst")
        .agg(F.min("startYear").alias("lo"), F.max("startYear").alias("hi"))
    )
    per = R.credits(crew).join(years, "tconst", "inner")
    out = per.groupBy("nconst").agg(
        F.min("lo").alias("first_year"), F.max("hi").alias("last_year"), F.count(F.lit(1)).alias("titles")
    )
    return out.select(
        "nconst", "first_year", "last_year", (F.col("last_year") - F.col("first_year")).alias("span"), "titles"
    )


def directors_by_decade_top(titles: DataFrame, crew: DataFrame, k: int = 3) -> DataFrame:
    """(decade, rank, nconst, titles): the k directors on the most titles of each decade."""
    decades = R.title_first_year(titles).select("tconst", C.decade_of("year").alias("decade"))
    per = R.credits(crew, ["directors"]).join(decades, "tconst", "inner")
    counts = per.groupBy("decade", "nconst").agg(F.count(F.lit(1)).alias("titles"))
    ranked = R.rank_within(counts, ["decade"], [F.desc("titles"), F.asc("nconst")], k)
    return ranked.select("decade", "rank", "nconst", "titles")


def director_writer_pairs(crew: DataFrame, min_titles: int = 3) -> DataFrame:
    """(director, writer, titles): ordered pairs of different people on >= min_titles titles.

    Only people with `min_titles` titles in a role can be in a pair, so all
    others leave before pairs are formed. That keeps the guests of a long series
    with hundreds of names from being paired with each other.
    """

    def regulars(role: str, name: str) -> DataFrame:
        credits = R.credits(crew, [role]).withColumnRenamed("nconst", name)
        often = credits.groupBy(name).count().where(F.col("count") >= min_titles).select(name)
        return credits.join(often, name, "left_semi")

    d, w = regulars("directors", "director"), regulars("writers", "writer")
    pairs = d.join(w, "tconst", "inner").where(F.col("director") != F.col("writer"))
    return (
        pairs.groupBy("director", "writer")
        .agg(F.count(F.lit(1)).alias("titles"))
        .where(F.col("titles") >= min_titles)
    )


# --- genres and decades ---------------------------------------------------


def genre_cooccurrence(titles: DataFrame) -> DataFrame:
    """(genre_a, genre_b, titles): titles carrying both genres, genre_a < genre_b."""
    g = R.title_genres(titles)
    a = g.withColumnRenamed("genre", "genre_a")
    b = g.withColumnRenamed("genre", "genre_b")
    pairs = a.join(b, "tconst", "inner").where(F.col("genre_a") < F.col("genre_b"))
    return pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("titles"))


def genre_decade_trend(titles: DataFrame) -> DataFrame:
    """(genre, decade, titles, previous, change) against the decade before."""
    kept = titles.where(F.col("startYear").isNotNull() & F.col("genres").isNotNull())
    per = kept.select(F.explode("genres").alias("genre"), C.decade_of("startYear").alias("decade"), "tconst")
    counts = A.distinct_count(per, ["genre", "decade"], "tconst", "titles")
    before = counts.select("genre", (F.col("decade") + 10).alias("decade"), F.col("titles").alias("previous"))
    joined = counts.join(before, ["genre", "decade"], "left").withColumn("previous", F.coalesce("previous", F.lit(0).cast("long")))
    return joined.select("genre", "decade", "titles", "previous", (F.col("titles") - F.col("previous")).alias("change"))


def decade_type_counts(titles: DataFrame) -> DataFrame:
    """(decade, movie, tvSeries, tvEpisode, short, other, total): distinct titles per decade and type."""
    triples = (
        titles.where(F.col("startYear").isNotNull())
        .select("tconst", "titleType", C.decade_of("startYear").alias("decade"))
        .distinct()
    )
    known = F.col("titleType").isin(*PIVOT_TYPES)
    aggs = [F.count(F.when(F.col("titleType") == t, 1)).alias(t) for t in PIVOT_TYPES]
    aggs.append(F.count(F.when(~known | F.col("titleType").isNull(), 1)).alias("other"))
    aggs.append(F.count_distinct("tconst").alias("total"))
    return triples.groupBy("decade").agg(*aggs)


def runtime_by_decade(titles: DataFrame) -> DataFrame:
    """(decade, titles, avg_runtime, median_runtime) of movies.

    The median comes from a histogram of runtimes per decade: counts of each
    distinct runtime, a running total in runtime order, then the value(s) at
    the middle position(s).
    """
    # Rows with equal tconst are copies, so distinct (tconst, year, runtime)
    # rows are the distinct title rows.
    movies = (
        titles.where((F.col("titleType") == "movie") & F.col("startYear").isNotNull() & F.col("runtimeMinutes").isNotNull())
        .select("tconst", "startYear", "runtimeMinutes")
        .distinct()
        .select(C.decade_of("startYear").alias("decade"), F.col("runtimeMinutes").alias("runtime"))
    )
    hist = movies.groupBy("decade", "runtime").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("decade").orderBy("runtime")
    cum = hist.withColumn("upto", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).withColumn(
        "n", F.sum("c").over(Window.partitionBy("decade"))
    )
    lo_pos = F.floor((F.col("n") + 1) / 2)
    hi_pos = F.floor(F.col("n") / 2) + 1

    def covers(pos):
        return (F.col("upto") - F.col("c") < pos) & (F.col("upto") >= pos)

    marked = cum.select(
        "decade",
        "n",
        (F.col("runtime").cast("long") * F.col("c")).alias("total"),
        F.when(covers(lo_pos), F.col("runtime")).alias("lo"),
        F.when(covers(hi_pos), F.col("runtime")).alias("hi"),
    )
    out = marked.groupBy("decade").agg(
        F.first("n").alias("titles"),
        F.sum("total").alias("total"),
        F.max("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    return out.select(
        "decade",
        "titles",
        (F.col("total").cast("double") / F.col("titles").cast("double")).alias("avg_runtime"),
        ((F.col("lo").cast("double") + F.col("hi").cast("double")) / 2.0).alias("median_runtime"),
    )


def genre_vote_share(titles: DataFrame, ratings: DataFrame, years=DECADE_YEARS) -> DataFrame:
    """(decade, genre, votes, share): a genre's votes over the votes of its decade."""
    kept = titles.where(F.col("startYear").between(*years) & F.col("genres").isNotNull()).select(
        "tconst", C.decade_of("startYear").alias("decade"), "genres"
    )
    joined = kept.join(ratings.select("tconst", "numVotes"), "tconst", "inner")
    decade_votes = joined.groupBy("decade").agg(F.sum(F.col("numVotes").cast("long")).alias("decade_votes"))
    per_genre = (
        joined.select("decade", F.explode("genres").alias("genre"), "numVotes")
        .groupBy("decade", "genre")
        .agg(F.sum(F.col("numVotes").cast("long")).alias("votes"))
    )
    return per_genre.join(decade_votes, "decade", "inner").select(
        "decade",
        "genre",
        "votes",
        F.when(F.col("decade_votes") != 0, F.col("votes").cast("double") / F.col("decade_votes").cast("double")).alias("share"),
    )


def genre_rating_rollup(titles: DataFrame, ratings: DataFrame, years=DECADE_YEARS) -> DataFrame:
    """(level, decade, genre, n, votes, weighted_rating) at genre, decade and overall level.

    One pass with grouping sets over the genre-expanded joined rows; the
    decade and overall levels count each joined row once through its first
    list position (a row with an empty list still counts there).
    """
    kept = titles.where(F.col("startYear").between(*years) & F.col("genres").isNotNull()).select(
        "tconst", C.decade_of("startYear").alias("decade"), "genres"
    )
    joined = kept.join(ratings.select("tconst", "averageRating", "numVotes"), "tconst", "inner")
    rows = joined.select("decade", F.posexplode_outer("genres").alias("pos", "genre"), "averageRating", "numVotes")
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    elem = F.col("pos").isNotNull()
    votes = F.col("numVotes").cast("long")
    weighted = C.tenths("averageRating") * votes
    agg = rows.rollup("decade", "genre").agg(
        F.grouping_id().alias("_g"),
        F.count(F.when(elem, 1)).alias("n_g"),
        F.sum(F.when(elem, votes)).alias("v_g"),
        F.sum(F.when(elem, weighted)).alias("w_g"),
        F.count(F.when(first, 1)).alias("n_r"),
        F.sum(F.when(first, votes)).alias("v_r"),
        F.sum(F.when(first, weighted)).alias("w_r"),
    )
    is_genre = F.col("_g") == 0
    level = F.when(is_genre, "genre").when(F.col("_g") == 1, "decade").otherwise("all")
    n = F.when(is_genre, F.col("n_g")).otherwise(F.col("n_r"))
    v = F.coalesce(F.when(is_genre, F.col("v_g")).otherwise(F.col("v_r")), F.lit(0).cast("long"))
    w = F.coalesce(F.when(is_genre, F.col("w_g")).otherwise(F.col("w_r")), F.lit(0).cast("long"))
    out = agg.select(
        level.alias("level"), "decade", "genre", n.alias("n"), v.alias("votes"), C.exact_ratio(w, v).alias("weighted_rating")
    )
    return out.where(F.col("n") > 0)


def rating_percentile_in_decade(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every rated title's percentile among titles of its type and decade.

    percentile = (titles of the group rated lower) / (group size - 1). The
    lower counts come from a per-group histogram of the distinct ratings (at
    most 1,999 DECIMAL(3,1) values), joined back by (group, rating).
    """
    shared_dir(titles.sparkSession)
    t = (
        titles.where(F.col("titleType").isNotNull() & F.col("startYear").isNotNull())
        .select("tconst", "titleType", "startYear")
        .distinct()
    )
    joined = t.join(ratings.select("tconst", "averageRating", "numVotes").distinct(), "tconst", "inner").select(
        "tconst", "titleType", C.decade_of("startYear").alias("decade"), "averageRating", "numVotes"
    )
    group = ["titleType", "decade"]
    hist = joined.groupBy(*group, "averageRating").agg(F.count(F.lit(1)).alias("c")).checkpoint(eager=True)
    w = Window.partitionBy(*group).orderBy("averageRating")
    ranks = hist.select(
        *group,
        "averageRating",
        F.coalesce(F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("lower"),
        F.sum("c").over(Window.partitionBy(*group)).alias("n"),
    )
    pct = F.when(F.col("n") > 1, F.col("lower").cast("double") / (F.col("n") - 1).cast("double")).otherwise(F.lit(0.0))
    per_rating = ranks.select(*group, "averageRating", pct.alias("percentile"))
    # One (group, rating) may hold a large share of all titles. The table of
    # percentiles has one row per (group, rating), counted exactly here, so
    # it is broadcast when that count is small; beyond it the join shuffles
    # and adaptive execution splits heavy keys.
    if hist.count() <= BROADCAST_MAX_ROWS:
        per_rating = F.broadcast(per_rating)
    keyed = joined.join(per_rating, [*group, "averageRating"], "inner")
    return keyed.select("tconst", "titleType", "decade", "averageRating", "numVotes", "percentile")


def rating_histogram(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """(titleType, band, titles, votes) per whole-point rating band."""
    t = titles.select("tconst", "titleType").distinct()
    joined = ratings.select("tconst", "averageRating", "numVotes").distinct().join(t, "tconst", "inner")
    return joined.groupBy("titleType", F.floor("averageRating").cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("titles"), F.sum(F.col("numVotes").cast("long")).alias("votes")
    )


def unrated_titles_by_type(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """(titleType, titles, unrated, unrated_share) per title type."""
    rated = ratings.select("tconst").distinct().withColumn("_rated", F.lit(True))
    t = titles.select("titleType", "tconst").distinct().join(rated, "tconst", "left")
    out = t.groupBy("titleType").agg(
        F.count(F.lit(1)).alias("titles"), F.count(F.when(F.col("_rated").isNull(), 1)).alias("unrated")
    )
    return out.withColumn("unrated_share", F.col("unrated").cast("double") / F.col("titles").cast("double"))


def top_titles_per_genre(titles: DataFrame, ratings: DataFrame, min_votes: int = 10000, k: int = 10) -> DataFrame:
    """(genre, rank, tconst, primaryTitle, averageRating, numVotes): the k best titles per genre."""
    best = R.latest_per_key(
        ratings.where(F.col("numVotes") >= min_votes),
        ["tconst"],
        ("averageRating", "numVotes"),
        ["averageRating", "numVotes"],
    )
    # Only titles with enough votes are ranked: a semi-join keeps the genre
    # distinct and the title lookup to those titles.
    candidates = titles.join(best.select("tconst"), "tconst", "left_semi")
    info = candidates.groupBy("tconst").agg(F.min("primaryTitle").alias("primaryTitle"))
    genres = R.title_genres(candidates)
    rows = best.join(genres, "tconst", "inner").join(info, "tconst", "inner")
    ranked = R.rank_within(rows, ["genre"], [F.desc("averageRating"), F.desc("numVotes"), F.asc("tconst")], k)
    return ranked.select("genre", "rank", "tconst", "primaryTitle", "averageRating", "numVotes")


# --- bridges --------------------------------------------------------------


def title_genre_pairs(titles: DataFrame) -> DataFrame:
    """(tconst, genre, decade): one row per title and genre."""
    per = titles.select("tconst", F.explode("genres").alias("genre"), "startYear")
    first = titles.groupBy("tconst").agg(F.min("startYear").alias("year"))
    return (
        per.select("tconst", "genre")
        .distinct()
        .join(first, "tconst", "inner")
        .select("tconst", "genre", C.decade_of("year").alias("decade"))
    )


def title_credits(crew: DataFrame) -> DataFrame:
    """(tconst, nconst, role): one row per title, person and role."""
    return R.role_credits(crew).select("tconst", "nconst", "role")


def rated_titles(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct title rows joined with distinct rating rows."""
    t = titles.distinct().select("tconst", "titleType", "primaryTitle", "startYear", "runtimeMinutes", "genres")
    return t.join(ratings.select("tconst", "averageRating", "numVotes").distinct(), "tconst", "inner")


# --- data quality ---------------------------------------------------------


def orphan_crew_ids(crew: DataFrame, names: DataFrame) -> DataFrame:
    """(nconst, titles, director_titles, writer_titles) of credited ids without a person row.

    Counts are aggregated per id before the anti-join, so the join sees one
    row per id however many titles credit it.
    """
    roles = R.role_credits(crew)
    per_title = roles.groupBy("nconst", "tconst").agg(
        F.max(F.when(F.col("role") == "director", 1).otherwise(0)).alias("d"),
        F.max(F.when(F.col("role") == "writer", 1).otherwise(0)).alias("w"),
    )
    counts = per_title.groupBy("nconst").agg(
        F.count(F.lit(1)).alias("titles"),
        F.sum("d").cast("long").alias("director_titles"),
        F.sum("w").cast("long").alias("writer_titles"),
    )
    return counts.join(names.select("nconst"), "nconst", "left_anti")


TITLE_REFERENCES = ("title_ratings.tconst", "title_crew.tconst", "name_basics.knownForTitles")


def orphan_title_refs(titles: DataFrame, ratings: DataFrame, crew: DataFrame, names: DataFrame) -> DataFrame:
    """(place, refs, missing_refs, missing_ids) for each place that references titles."""
    refs = (
        ratings.select(F.lit("title_ratings.tconst").alias("place"), "tconst")
        .unionByName(crew.select(F.lit("title_crew.tconst").alias("place"), "tconst"))
        .unionByName(names.select(F.lit("name_basics.knownForTitles").alias("place"), F.explode("knownForTitles").alias("tconst")))
    )
    # References are counted per (place, tconst) first: a title that many
    # rows point to becomes one row before the join with the title ids.
    per_id = refs.groupBy("place", "tconst").agg(F.count(F.lit(1)).alias("c"))
    known = titles.select("tconst").distinct().withColumn("_known", F.lit(True))
    marked = per_id.join(known, "tconst", "left")
    missing = F.col("_known").isNull()
    found = marked.groupBy("place").agg(
        F.sum("c").alias("refs"),
        F.sum(F.when(missing, F.col("c"))).alias("missing_refs"),
        F.count(F.when(missing, 1)).alias("missing_ids"),
    )
    places = titles.sparkSession.createDataFrame([(place,) for place in TITLE_REFERENCES], "place string")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("refs", "missing_refs", "missing_ids")]
    return places.join(found, "place", "left").select("place", *counts)


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows, distinct_rows, distinct_keys, repeated_keys, conflicting_keys)."""
    out = None
    for name, df in tables.items():
        columns = schemas.CATALOG[name].fieldNames()
        key = columns[0]
        per_row = df.select(*columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("c"))
        per_key = per_row.groupBy(key).agg(F.sum("c").alias("rows_k"), F.count(F.lit(1)).alias("variants"))
        summary = per_key.agg(
            F.coalesce(F.sum("rows_k"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum("variants"), F.lit(0)).cast("long").alias("distinct_rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count(F.when(F.col("rows_k") > 1, 1)).alias("repeated_keys"),
            F.count(F.when(F.col("variants") > 1, 1)).alias("conflicting_keys"),
        ).select(F.lit(name).alias("table_name"), "*")
        out = summary if out is None else out.unionByName(summary)
    return out


# --- DuckDB statements of the same queries, used as independent checks ---

_DEC = "({y} - (({y} % 10) + 10) % 10)"


def _dec(y: str) -> str:
    return _DEC.format(y=y)


_CREDITS = """
  SELECT DISTINCT tconst, nconst FROM (
    SELECT tconst, unnest(list_concat(coalesce(directors, []), coalesce(writers, []))) AS nconst FROM title_crew
  ) WHERE nconst IS NOT NULL AND nconst <> ''
"""


def _role_pairs(role: str) -> str:
    return f"SELECT DISTINCT tconst, nconst FROM (SELECT tconst, unnest({role}) AS nconst FROM title_crew) WHERE nconst <> ''"


NAMESAKE_GROUPS_SQL = """
WITH k AS (
  SELECT DISTINCT lower(regexp_replace(primaryName, '^\\s+|\\s+$', '', 'g')) AS name_key, nconst
  FROM name_basics WHERE primaryName IS NOT NULL
)
SELECT name_key, CAST(count(*) AS BIGINT) AS people, list_sort(list(nconst)) AS nconsts
FROM k WHERE name_key <> '' GROUP BY name_key HAVING count(*) >= 2
"""

DUAL_ROLE_PEOPLE_SQL = f"""
WITH b AS (({_role_pairs("directors")}) INTERSECT ({_role_pairs("writers")}))
SELECT nconst, CAST(count(*) AS BIGINT) AS titles FROM b GROUP BY nconst
"""

PROFESSION_COHORTS_SQL = f"""
SELECT CAST({_dec("birthYear")} AS INTEGER) AS birth_decade, profession, CAST(count(DISTINCT nconst) AS BIGINT) AS people
FROM (SELECT birthYear, nconst, unnest(primaryProfession) AS profession FROM name_basics
      WHERE birthYear IS NOT NULL AND primaryProfession IS NOT NULL)
GROUP BY ALL
"""

PERSON_CAREER_SPAN_SQL = f"""
WITH y AS (SELECT tconst, min(startYear) AS lo, max(startYear) AS hi FROM title_basics WHERE startYear IS NOT NULL GROUP BY tconst),
c AS ({_CREDITS})
SELECT c.nconst, min(y.lo) AS first_year, max(y.hi) AS last_year, max(y.hi) - min(y.lo) AS span,
       CAST(count(*) AS BIGINT) AS titles
FROM c JOIN y ON c.tconst = y.tconst GROUP BY c.nconst
"""

DIRECTORS_BY_DECADE_TOP_SQL = f"""
WITH d AS (SELECT tconst, {_dec("min(startYear)")} AS decade FROM title_basics WHERE startYear IS NOT NULL GROUP BY tconst),
c AS ({_role_pairs("directors")}),
n AS (SELECT d.decade, c.nconst, count(*) AS titles FROM c JOIN d ON c.tconst = d.tconst GROUP BY ALL),
r AS (SELECT CAST(decade AS INTEGER) AS decade,
             CAST(row_number() OVER (PARTITION BY decade ORDER BY titles DESC, nconst) AS INTEGER) AS rank,
             nconst, CAST(titles AS BIGINT) AS titles FROM n)
SELECT * FROM r WHERE rank <= 3
"""

DIRECTOR_WRITER_PAIRS_SQL = f"""
WITH d AS ({_role_pairs("directors")}), w AS ({_role_pairs("writers")})
SELECT d.nconst AS director, w.nconst AS writer, CAST(count(*) AS BIGINT) AS titles
FROM d JOIN w ON d.tconst = w.tconst WHERE d.nconst <> w.nconst
GROUP BY ALL HAVING count(*) >= 3
"""

_TITLE_GENRES = "SELECT DISTINCT tconst, genre FROM (SELECT tconst, unnest(genres) AS genre FROM title_basics)"

GENRE_COOCCURRENCE_SQL = f"""
WITH g AS ({_TITLE_GENRES})
SELECT a.genre AS genre_a, b.genre AS genre_b, CAST(count(*) AS BIGINT) AS titles
FROM g a JOIN g b ON a.tconst = b.tconst AND a.genre < b.genre GROUP BY ALL
"""

GENRE_DECADE_TREND_SQL = f"""
WITH c AS (
  SELECT genre, decade, count(DISTINCT tconst) AS titles FROM (
    SELECT unnest(genres) AS genre, {_dec("startYear")} AS decade, tconst FROM title_basics
    WHERE startYear IS NOT NULL AND genres IS NOT NULL
  ) GROUP BY ALL
)
SELECT c.genre, CAST(c.decade AS INTEGER) AS decade, CAST(c.titles AS BIGINT) AS titles,
       CAST(coalesce(p.titles, 0) AS BIGINT) AS previous, CAST(c.titles - coalesce(p.titles, 0) AS BIGINT) AS change
FROM c LEFT JOIN c p ON p.genre = c.genre AND p.decade = c.decade - 10
"""

DECADE_TYPE_COUNTS_SQL = f"""
WITH t AS (SELECT DISTINCT tconst, titleType, {_dec("startYear")} AS decade FROM title_basics WHERE startYear IS NOT NULL)
SELECT CAST(decade AS INTEGER) AS decade,
       CAST(count(*) FILTER (WHERE titleType = 'movie') AS BIGINT) AS movie,
       CAST(count(*) FILTER (WHERE titleType = 'tvSeries') AS BIGINT) AS tvSeries,
       CAST(count(*) FILTER (WHERE titleType = 'tvEpisode') AS BIGINT) AS tvEpisode,
       CAST(count(*) FILTER (WHERE titleType = 'short') AS BIGINT) AS short,
       CAST(count(*) FILTER (WHERE titleType IS NULL OR titleType NOT IN ('movie', 'tvSeries', 'tvEpisode', 'short')) AS BIGINT) AS other,
       CAST(count(DISTINCT tconst) AS BIGINT) AS total
FROM t GROUP BY decade
"""

RUNTIME_BY_DECADE_SQL = f"""
WITH m AS (
  SELECT DISTINCT * FROM title_basics
  WHERE titleType = 'movie' AND startYear IS NOT NULL AND runtimeMinutes IS NOT NULL
)
SELECT CAST({_dec("startYear")} AS INTEGER) AS decade, CAST(count(*) AS BIGINT) AS titles,
       CAST(sum(runtimeMinutes) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_runtime,
       CAST(median(runtimeMinutes) AS DOUBLE) AS median_runtime
FROM m GROUP BY 1
"""

_JOINED_ROWS = f"""
  SELECT {_dec("t.startYear")} AS decade, t.genres, r.averageRating, r.numVotes
  FROM title_basics t JOIN title_ratings r ON t.tconst = r.tconst
  WHERE t.startYear BETWEEN 1900 AND 2029 AND t.genres IS NOT NULL
"""

GENRE_VOTE_SHARE_SQL = f"""
WITH j AS ({_JOINED_ROWS}),
d AS (SELECT decade, sum(numVotes) AS dv FROM j GROUP BY decade),
g AS (SELECT decade, genre, sum(numVotes) AS votes FROM (SELECT decade, unnest(genres) AS genre, numVotes FROM j) GROUP BY ALL)
SELECT CAST(g.decade AS INTEGER) AS decade, g.genre, CAST(g.votes AS BIGINT) AS votes,
       CASE WHEN d.dv <> 0 THEN CAST(g.votes AS DOUBLE) / CAST(d.dv AS DOUBLE) END AS share
FROM g JOIN d ON g.decade = d.decade
"""

GENRE_RATING_ROLLUP_SQL = f"""
WITH j AS ({_JOINED_ROWS}),
e AS (SELECT decade, unnest(genres) AS genre, averageRating, numVotes FROM j),
lv AS (
  SELECT 'genre' AS level, decade, genre, count(*) AS n, sum(numVotes) AS votes,
         sum(CAST(averageRating * 10 AS BIGINT) * numVotes) AS w FROM e GROUP BY decade, genre
  UNION ALL
  SELECT 'decade', decade, NULL, count(*), sum(numVotes), sum(CAST(averageRating * 10 AS BIGINT) * numVotes) FROM j GROUP BY decade
  UNION ALL
  SELECT 'all', NULL, NULL, count(*), sum(numVotes), sum(CAST(averageRating * 10 AS BIGINT) * numVotes) FROM j
)
SELECT level, CAST(decade AS INTEGER) AS decade, genre, CAST(n AS BIGINT) AS n, CAST(coalesce(votes, 0) AS BIGINT) AS votes,
       CASE WHEN votes <> 0 THEN CAST(w AS DOUBLE) / CAST(10 * votes AS DOUBLE) END AS weighted_rating
FROM lv WHERE n > 0
"""

RATING_PERCENTILE_IN_DECADE_SQL = f"""
WITH t AS (SELECT DISTINCT tconst, titleType, startYear FROM title_basics WHERE titleType IS NOT NULL AND startYear IS NOT NULL),
r AS (SELECT DISTINCT tconst, averageRating, numVotes FROM title_ratings),
j AS (SELECT t.tconst, t.titleType, CAST({_dec("t.startYear")} AS INTEGER) AS decade, r.averageRating, r.numVotes
      FROM t JOIN r ON t.tconst = r.tconst)
SELECT tconst, titleType, decade, averageRating, numVotes,
       CAST(coalesce(percent_rank() OVER (PARTITION BY titleType, decade ORDER BY averageRating), 0) AS DOUBLE) AS percentile
FROM j
"""

RATING_HISTOGRAM_SQL = """
WITH t AS (SELECT DISTINCT tconst, titleType FROM title_basics),
r AS (SELECT DISTINCT tconst, averageRating, numVotes FROM title_ratings)
SELECT t.titleType, CAST(floor(r.averageRating) AS INTEGER) AS band, CAST(count(*) AS BIGINT) AS titles,
       CAST(sum(r.numVotes) AS BIGINT) AS votes
FROM r JOIN t ON r.tconst = t.tconst GROUP BY ALL
"""

UNRATED_TITLES_BY_TYPE_SQL = """
WITH t AS (SELECT DISTINCT titleType, tconst FROM title_basics),
u AS (SELECT t.titleType, t.tconst, NOT EXISTS (SELECT 1 FROM title_ratings r WHERE r.tconst = t.tconst) AS unrated FROM t)
SELECT titleType, CAST(count(*) AS BIGINT) AS titles, CAST(count(*) FILTER (WHERE unrated) AS BIGINT) AS unrated,
       CAST(count(*) FILTER (WHERE unrated) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS unrated_share
FROM u GROUP BY titleType
"""

TOP_TITLES_PER_GENRE_SQL = f"""
WITH b AS (
  SELECT tconst, averageRating, numVotes FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY averageRating DESC, numVotes DESC) AS _r
    FROM title_ratings WHERE numVotes >= 10000
  ) WHERE _r = 1
),
g AS ({_TITLE_GENRES}),
i AS (SELECT tconst, min(primaryTitle) AS primaryTitle FROM title_basics GROUP BY tconst),
x AS (
  SELECT g.genre, CAST(row_number() OVER (PARTITION BY g.genre ORDER BY b.averageRating DESC, b.numVotes DESC, b.tconst) AS INTEGER) AS rank,
         b.tconst, i.primaryTitle, b.averageRating, b.numVotes
  FROM b JOIN g ON b.tconst = g.tconst JOIN i ON b.tconst = i.tconst
)
SELECT * FROM x WHERE rank <= 10
"""

TITLE_GENRE_PAIRS_SQL = f"""
WITH f AS (SELECT tconst, min(startYear) AS y FROM title_basics GROUP BY tconst)
SELECT g.tconst, g.genre, CAST({_dec("f.y")} AS INTEGER) AS decade
FROM ({_TITLE_GENRES}) g JOIN f ON g.tconst = f.tconst
"""

TITLE_CREDITS_SQL = """
SELECT DISTINCT tconst, nconst, role FROM (
  SELECT tconst, unnest(directors) AS nconst, 'director' AS role FROM title_crew
  UNION ALL
  SELECT tconst, unnest(writers) AS nconst, 'writer' AS role FROM title_crew
) WHERE nconst <> ''
"""

RATED_TITLES_SQL = """
WITH t AS (SELECT DISTINCT * FROM title_basics), r AS (SELECT DISTINCT * FROM title_ratings)
SELECT t.tconst, t.titleType, t.primaryTitle, t.startYear, t.runtimeMinutes, t.genres, r.averageRating, r.numVotes
FROM t JOIN r ON t.tconst = r.tconst
"""

ORPHAN_CREW_IDS_SQL = f"""
WITH c AS ({TITLE_CREDITS_SQL})
SELECT nconst, CAST(count(DISTINCT tconst) AS BIGINT) AS titles,
       CAST(count(DISTINCT tconst) FILTER (WHERE role = 'director') AS BIGINT) AS director_titles,
       CAST(count(DISTINCT tconst) FILTER (WHERE role = 'writer') AS BIGINT) AS writer_titles
FROM c WHERE nconst NOT IN (SELECT nconst FROM name_basics) GROUP BY nconst
"""

ORPHAN_TITLE_REFS_SQL = """
WITH refs AS (
  SELECT 'title_ratings.tconst' AS place, tconst FROM title_ratings
  UNION ALL SELECT 'title_crew.tconst', tconst FROM title_crew
  UNION ALL SELECT 'name_basics.knownForTitles', unnest(knownForTitles) FROM name_basics
),
m AS (SELECT place, tconst, tconst NOT IN (SELECT tconst FROM title_basics) AS missing FROM refs)
SELECT place, CAST(count(*) AS BIGINT) AS refs, CAST(count(*) FILTER (WHERE missing) AS BIGINT) AS missing_refs,
       CAST(count(DISTINCT tconst) FILTER (WHERE missing) AS BIGINT) AS missing_ids
FROM m GROUP BY place
"""


def _dup_sql(table: str) -> str:
    key = schemas.CATALOG[table].fieldNames()[0]
    return f"""
SELECT '{table}' AS table_name,
       CAST((SELECT count(*) FROM {table}) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(DISTINCT {key}) FROM {table}) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
       CAST((SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) GROUP BY {key} HAVING count(*) > 1)) AS BIGINT)
         AS conflicting_keys
"""


DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(_dup_sql(t) for t in schemas.CATALOG)
