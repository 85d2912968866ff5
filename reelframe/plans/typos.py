"""Find titles that were probably entered twice, with a typo in one of the names.

Two names one typo apart become equal when at most one character is left out of
each. Every name is therefore listed under itself and under what stays without
each of its characters, and only names that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions import columns as C
from reelframe.operators import relational as R


def _without(name: Column, place: Column) -> Column:
    """The name without the character at a place, counted from 1; whole for place 0."""
    rest = F.concat(F.substring(name, F.lit(1), place - 1), F.substring(name, place + 1, F.length(name)))
    return F.when(place == 0, name).otherwise(rest)


def _numbers(name: Column) -> Column:
    return F.concat_ws(" ", F.regexp_extract_all(name, F.lit("[0-9]+"), F.lit(0)))


def _shortened(names: DataFrame) -> DataFrame:
    """(name, place, rest): each name whole and without each of its characters, as a hash with its numbers."""
    # Names take little room until they become a row per character, so they would otherwise be read by a few tasks.
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = names.select("name", F.xxhash64(_numbers(F.col("name"))).alias("numbers")).repartition(tasks)
    places = spread.select("name", "numbers", F.explode(F.sequence(F.lit(0), F.length("name"))).alias("place"))
    return places.select("name", "place", F.xxhash64("numbers", _without(F.col("name"), F.col("place"))).alias("rest"))


def name_typos(names: DataFrame) -> DataFrame:
    """(name, other_name), name < other_name: distinct names that are exactly one typo apart.

    A typo inserts, deletes or replaces a character or swaps two neighbours.
    Names with different numbers are different parts of a series, not typos.
    Most names meet no other, so only hashes are shuffled to find those that do.
    """
    listed = _shortened(names)
    hashed = listed.select("rest", F.xxhash64("name").alias("id"))
    meeting = hashed.groupBy("rest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    met = listed.join(R.broadcast_if_small(meeting.select("rest")), "rest").checkpoint()
    others = met.select("rest", F.col("name").alias("other_name"), F.col("place").alias("other_place"))
    pairs = met.join(others, "rest").where("name < other_name")
    same_rest = _without(F.col("name"), F.col("place")) == _without(F.col("other_name"), F.col("other_place"))
    same_numbers = _numbers(F.col("name")) == _numbers(F.col("other_name"))
    # Leaving a character out of both names at one place undoes a replacement, at
    # neighbouring places a swap. Leaving it out of one undoes an insertion.
    moved = F.substring("name", F.col("place"), F.lit(1)) == F.substring("other_name", F.col("other_place"), F.lit(1))
    one_typo = (
        (F.col("place") == F.col("other_place"))
        | (F.least("place", "other_place") == 0)
        | ((F.abs(F.col("place") - F.col("other_place")) == 1) & moved)
    )
    return pairs.where(one_typo & same_rest & same_numbers).select("name", "other_name").distinct()


def misspelled_titles(titles: DataFrame, crew: DataFrame) -> DataFrame:
    """(tconst, title, other_tconst, other_title): titles of one crew and year whose names are one typo apart.

    Case and surrounding white space don't matter. The years agree if one is
    unknown, and one shared person is enough.
    """
    named = (
        titles.select("tconst", F.col("primaryTitle").alias("title"), "startYear")
        .where(F.col("title").isNotNull())
        .dropDuplicates(["tconst"])
        .withColumn("name", F.lower(C.strip_edges(F.col("title"))))
    )
    credits = R.credits(crew)
    pairs = R.broadcast_if_small(name_typos(named.select("name").distinct()))
    spelled = pairs.select(F.explode(F.array("name", "other_name")).alias("name")).distinct()
    # Few people have titles of both names, so whole titles are only looked up for these.
    used = named.select("tconst", "name").join(spelled, "name", "left_semi").join(credits, "tconst").select("nconst", "name").distinct()
    both = used.join(pairs, "name").join(used.withColumnRenamed("name", "other_name"), ["nconst", "other_name"])
    both = R.broadcast_if_small(both.select("nconst", "name", "other_name"))
    wanted = both.select("nconst", F.explode(F.array("name", "other_name")).alias("name")).distinct()
    people = credits.join(wanted.select("nconst").distinct(), "nconst", "left_semi")
    credited = named.join(wanted.select("name").distinct(), "name", "left_semi").join(people, "tconst").join(wanted, ["nconst", "name"], "left_semi")
    credited = credited.select("tconst", "title", "startYear", "name", "nconst").checkpoint()
    # Titles meet once if their years agree: under the year, or where the first or only the other one is unknown.
    year = F.col("startYear").cast("string")
    years = F.when(year.isNull(), F.array(F.lit("any"))).otherwise(F.array(year, F.lit("unknown")))
    other_years = F.array(F.lit("any"), F.coalesce(year, F.lit("unknown")))
    other = credited.select(*[F.col(c).alias(f"other_{c}") for c in ("tconst", "title", "name")], "nconst", F.explode(other_years).alias("year"))
    shared = credited.withColumn("year", F.explode(years)).join(both, ["nconst", "name"]).join(other, ["other_name", "nconst", "year"])
    first, second = F.struct("tconst", "title"), F.struct(F.col("other_tconst").alias("tconst"), F.col("other_title").alias("title"))
    ordered = shared.select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b")).distinct()
    return ordered.select("a.tconst", "a.title", F.col("b.tconst").alias("other_tconst"), F.col("b.title").alias("other_title"))
