"""Teams of people who keep making titles together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.operators import relational as R
from reelframe.session import shared_dir


def inseparable_people(credits: DataFrame, min_titles: int) -> DataFrame:
    """(member, people): people with at least `min_titles` titles, grouped where all their titles are the same.

    `member` is the smallest id of a group. Title sets are told apart by two
    hashes and their size, so nobody's titles gather in one place.
    """
    titles = credits.groupBy("nconst").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("tconst")).alias("a"), F.bit_xor(F.xxhash64(F.lit("b"), "tconst")).alias("b")
    )
    alike = titles.where(F.col("n") >= min_titles).groupBy("n", "a", "b")
    return alike.agg(F.min("nconst").alias("member"), F.sort_array(F.collect_list("nconst")).alias("people")).drop("n", "a", "b")


def busy_crews(credits: DataFrame, min_people: int) -> DataFrame:
    """(tconst, people, most): the crews of `min_people` or more, with each person's number of titles.

    A team in the crew can have `most` titles at best, as only fewer than
    `min_people` of the people have more.
    """
    # Stored, so that the join can split the credits of a very busy person.
    counts = credits.groupBy("nconst").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    crews = credits.join(counts, "nconst").groupBy("tconst").agg(F.sort_array(F.collect_list(F.struct("n", "nconst")), asc=False).alias("people"))
    return crews.where(F.size("people") >= min_people).withColumn("most", F.col("people")[min_people - 1]["n"])


def teams_from(credits: DataFrame, min_people: int, min_titles: int) -> DataFrame:
    """(people, titles): all teams with at least `min_people` people and `min_titles` titles."""
    groups = inseparable_people(credits, min_titles).checkpoint()
    members = credits.join(groups.select(F.col("member").alias("nconst")), "nconst", "left_semi")
    crews = members.groupBy("tconst").agg(F.collect_list("nconst").alias("items")).checkpoint()
    # FPGrowth rounds the share of titles up to a whole number.
    share = (min_titles - 0.5) / max(crews.count(), min_titles)
    sets = FPGrowth(itemsCol="items", minSupport=share, minConfidence=1.0).fit(crews).freqItemsets
    sets = sets.select(F.sort_array("items").alias("items"), F.col("freq").alias("titles")).checkpoint()
    # Whoever can join a set without losing a title belongs to it.
    smaller = sets.where(F.size("items") > 1).select("titles", "items", F.explode("items").alias("left_out"))
    open_sets = smaller.select(F.array_remove("items", F.col("left_out")).alias("items"), "titles").distinct()
    closed = sets.join(open_sets, ["items", "titles"], "left_anti").withColumn("team", F.monotonically_increasing_id()).checkpoint()
    named = closed.select("team", "titles", F.explode("items").alias("member")).join(groups, "member")
    teams = named.groupBy("team", "titles").agg(F.sort_array(F.flatten(F.collect_list("people"))).alias("people"))
    return teams.where(F.size("people") >= min_people).select("people", "titles")


def least_titles(crews: DataFrame, min_people: int, min_titles: int, k: int) -> int:
    """A number of titles that each of the k best teams has.

    The busiest `min_people` people of a crew belong to some team with all the
    titles they lead in this way. Two such groups never belong to the same team,
    or both would be in each other's crews, and lead them.
    """
    leading = crews.groupBy(F.slice("people", 1, min_people)["nconst"]).agg(F.count(F.lit(1)).alias("titles"))
    found, fewest = leading.orderBy(F.desc("titles")).limit(k).agg(F.count(F.lit(1)), F.min("titles")).first()
    return max(min_titles, fewest) if found == k else min_titles


def crew_teams(crew: DataFrame, min_people: int = 3, min_titles: int = 3, k: int = 100) -> DataFrame:
    """(rank, people, titles): the k teams with most titles.

    A team is everyone who is in the crew of all its titles, so a smaller group
    counts only where it made further titles without the rest. People who never
    work apart enter the search as one, which keeps a steady crew from
    multiplying into all its subsets, and only people and crews with enough
    titles for the k best are searched.
    """
    shared_dir(crew.sparkSession)
    crews = busy_crews(R.credits(crew), min_people).checkpoint()
    fewest = least_titles(crews, min_people, min_titles, k)
    busy = F.filter("people", lambda p: p["n"] >= fewest)["nconst"]
    credits = crews.where(F.col("most") >= fewest).select("tconst", F.explode(busy).alias("nconst"))
    return R.rank_top(teams_from(credits, min_people, fewest), k, [F.desc("titles"), F.asc("people")]).select("rank", "people", "titles")
