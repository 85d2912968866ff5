"""Network queries over shared credits: components, degrees of separation, centrality.

Nodes are the non-empty director and writer ids of title_crew; two people are
linked when both are listed, in any role, on rows of the same title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.operators import graph as G
from reelframe.operators import relational as R

DEFAULT_START = "nm0000007"


def collaboration_components(crew: DataFrame) -> DataFrame:
    """(nconst, component, size): each person's component and its number of people."""
    return G.connected_components(R.listed_credits(crew))


def separation_degrees(crew: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    """(nconst, degree) for everyone reachable from `start`, start at degree 0."""
    return G.bfs_degrees(R.credits(crew), start).select("nconst", F.col("degree").cast("int").alias("degree"))


def person_rank(crew: DataFrame, damping: float = 0.85, tol: float = 1e-4) -> DataFrame:
    """(nconst, score): weighted PageRank of the shared-credit network; scores sum to 1."""
    return G.weighted_pagerank(R.listed_credits(crew), damping=damping, tol=tol)


def person_rank_top(ranks: DataFrame, names: DataFrame, k: int = 100) -> DataFrame:
    """(rank, nconst, name, score): the k best-ranked people that have a row in `names`.

    A missing name is empty. Equal scores are ordered by name and then id.
    """
    people = names.select("nconst", F.coalesce("primaryName", F.lit("")).alias("name")).distinct()
    order = [F.desc("score"), F.asc("name"), F.asc("nconst")]
    best = ranks.join(people, "nconst").orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "nconst", "name", "score")


def regular_links(crew: DataFrame, min_titles: int = 3) -> DataFrame:
    """(node, other), both ways: people who share at least `min_titles` titles.

    Only people with that many titles can have a link, and titles with the same
    such people are paired up once, as the episodes of a series mostly have.
    """
    credits = R.credits(crew)
    often = credits.groupBy("nconst").count().where(F.col("count") >= min_titles).select("nconst")
    regulars = credits.join(often, "nconst", "left_semi")
    crews = regulars.groupBy("tconst").agg(F.sort_array(F.collect_list("nconst")).alias("people"))
    distinct = crews.where(F.size("people") > 1).groupBy("people").agg(F.count(F.lit(1)).alias("titles"))
    one = distinct.select("people", "titles", F.posexplode("people").alias("place", "node"))
    pairs = one.select("node", "titles", F.explode(F.slice("people", F.col("place") + 2, F.size("people"))).alias("other"))
    linked = pairs.groupBy("node", "other").agg(F.sum("titles").alias("titles")).where(F.col("titles") >= min_titles)
    back = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return linked.select(F.inline(F.array(F.struct("node", "other"), back)))


def crew_cores(crew: DataFrame, min_titles: int = 3) -> DataFrame:
    """(nconst, core, links): how deep each person sits among regular collaborators."""
    cores = G.core_numbers(regular_links(crew, min_titles))
    return cores.select(F.col("node").alias("nconst"), F.col("core").cast("int").alias("core"), "links")
