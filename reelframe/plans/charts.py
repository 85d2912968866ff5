"""Charts over time from the daily dumps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.operators import relational as R
from reelframe.plans import loading
from reelframe.sources import dumps


def week_of(at: str) -> Column:
    """The Monday of a timestamp's week in UTC, whatever the session time zone."""
    day = F.floor(F.unix_seconds(at) / 86400)
    # Day 0 was a Thursday.
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))


def weekly_votes(ratings: DataFrame, lines: DataFrame) -> DataFrame:
    """(week_start, tconst, votes, gain) of every title and week with a snapshot.

    votes come from the week's last snapshot. They gained on the last snapshot
    before the week, or else on the catalog's highest count, or else on none.
    """
    order = ("snapshot_at", "line_no", "file")
    parsed = dumps.parse_source(lines, "title.ratings", "quarantine", keep=order)
    weekly = R.latest_per_key(parsed.withColumn("week_start", week_of("snapshot_at")), ["tconst", "week_start"], order, ["numVotes"])
    # The latest earlier week with a snapshot holds the latest earlier snapshot.
    earlier = F.lag("numVotes").over(Window.partitionBy("tconst").orderBy("week_start"))
    known = ratings.groupBy("tconst").agg(F.max("numVotes").alias("known"))
    before = F.coalesce("earlier", "known", F.lit(0)).cast("long")
    return (
        weekly.withColumn("earlier", earlier)
        .join(known, "tconst", "left")
        .select("week_start", "tconst", F.col("numVotes").alias("votes"), (F.col("numVotes") - before).alias("gain"))
    )


def weekly_vote_gainers(titles: DataFrame, ratings: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """Per week, the k titles that gained the most votes, with their current names."""
    gains = weekly_votes(ratings, lines).where("gain > 0")
    # Both the names and the result need the few titles on the chart.
    chart = R.broadcast_if_small(R.rank_within(gains, ["week_start"], [F.desc("gain"), F.asc("tconst")], k))
    charted = chart.select("tconst").distinct()
    current = loading.merge(titles, lines, "title_basics").join(charted, "tconst", "left_semi")
    names = current.select("tconst", "primaryTitle").dropDuplicates(["tconst"])
    return chart.join(names, "tconst", "left").select("week_start", "rank", "tconst", "primaryTitle", "gain", "votes")


WEEKLY_VOTE_GAINERS_SQL = f"""
WITH snapshots AS (
  SELECT tconst, snapshot_at, numVotes AS votes, CAST(date_trunc('week', timezone('UTC', snapshot_at)) AS DATE) AS week_start
  FROM ({loading.typed_lines_sql("title_ratings", "snapshot_at, line_no, file")})
  QUALIFY row_number() OVER (PARTITION BY tconst, snapshot_at ORDER BY line_no DESC, file DESC) = 1
),
weekly AS (SELECT * FROM snapshots QUALIFY row_number() OVER (PARTITION BY tconst, week_start ORDER BY snapshot_at DESC) = 1),
gains AS (
  SELECT w.*, votes - coalesce(
    (SELECT arg_max(s.votes, s.snapshot_at) FROM snapshots s WHERE s.tconst = w.tconst AND s.week_start < w.week_start),
    (SELECT max(numVotes) FROM title_ratings r WHERE r.tconst = w.tconst), 0) AS gain
  FROM weekly w
),
chart AS (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, tconst) AS rank FROM gains WHERE gain > 0
)
SELECT week_start, rank, tconst, primaryTitle, gain, votes
FROM chart LEFT JOIN (SELECT DISTINCT tconst, primaryTitle FROM ({loading.MERGE_TITLE_BASICS_SQL})) USING (tconst)
WHERE rank <= 10
"""
