"""Iterative graph algorithms over the person-title credit graph.

People are linked when they share a title. Instead of materializing every
pair of people on a title (quadratic in the size of a crew list), the
algorithms pass messages over the bipartite (title, person) credit table:
person -> title -> person. Each round is a pair of joins and aggregations;
aggregations are partial on the map side, so a heavily credited person does
not gather all of their credits in one task.

Rounds run until a fixed point, tested with one small aggregate per round.
Lineage is cut with reliable checkpoints to the shared checkpoint folder,
so a lost executor recomputes at most a few rounds. Ranking, which needs many
rounds over all credits, exchanges arrays of numbers instead (credit_blocks). Joins of the credits with
per-person values go through a HotKeySplit: a person credited on a large
share of all titles is joined by broadcast instead of landing in one task.
"""

from __future__ import annotations

import uuid
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.operators import credit_blocks
from reelframe.operators.relational import HotKeySplit, broadcast_if_small
from reelframe.session import job_dir

# A person id is joined by broadcast once it holds this many credits (and
# more than a thousandth of all credits); see HotKeySplit.
HOT_MIN_ROWS = 1_000_000
# After so many rounds of ranking the scores are stored, so that earlier rounds can be forgotten.
CHECKPOINT_ROUNDS = 5


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _union(parts: list[DataFrame]) -> DataFrame:
    """All parts in one table, joined pairwise so that the plan stays shallow."""
    while len(parts) > 1:
        parts = [reduce(DataFrame.unionByName, parts[i : i + 2]) for i in range(0, len(parts), 2)]
    return parts[0]


def _stored(df: DataFrame) -> DataFrame:
    """The rows written to the shared folder and read back, planned by their real size.

    A checkpoint keeps the estimated size of its plan. Joins multiply estimates, so
    over many rounds these become numbers that take minutes to multiply.
    """
    path = job_dir(df.sparkSession, "links", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _contracted(links: DataFrame) -> DataFrame:
    """(id, root): one common node for all nodes that the stored `links` (a, b) connect.

    Each node joins the smallest of its neighbours and itself. What is left are the
    links between those, in which most nodes are gone. With numbers in random order,
    long chains lose a part of their nodes in every round too. At the end the rounds
    are followed backwards.
    """
    rounds = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lows = both.groupBy("a").agg(F.min("b").alias("low"))
        # Stored, so that joins with it can split the links of a busy person.
        near = _checkpointed(lows.select(F.col("a").alias("id"), F.least("a", "low").alias("root")))
        rounds.append(near)
        ends = links.join(near.toDF("a", "low_a"), "a").join(near.toDF("b", "low_b"), "b").where("low_a != low_b")
        links = _stored(ends.select(F.least("low_a", "low_b").alias("a"), F.greatest("low_a", "low_b").alias("b")).distinct())
    roots = links.toDF("id", "root")
    for near in reversed(rounds):
        roots = near.join(roots.toDF("root", "last"), "root", "left").select("id", F.coalesce("last", "root").alias("root"))
    return roots


def connected_components(credits: DataFrame, hot_min_rows: int = HOT_MIN_ROWS) -> DataFrame:
    """(nconst, component, size): the smallest person id reachable through shared titles, and how many people share it.

    People are numbered by hashes, with another seed if two of them get the same
    number. A title links each of its people to the one with the smallest number.
    """
    people = credits.select("nconst").distinct()
    seed = 0
    while True:
        number = F.xxhash64(F.lit(seed), "nconst").alias("id")
        numbered = _checkpointed(people.select("nconst", number))
        if numbered.groupBy("id").count().where("count > 1").isEmpty():
            break
        seed += 1
    lowest = F.min("a").over(Window.partitionBy("tconst")).alias("b")
    links = _checkpointed(credits.select("tconst", number.alias("a")).select("a", lowest).where("a != b"))
    roots = numbered.join(_contracted(links), "id", "left").select("nconst", F.coalesce("root", "id").alias("root"))
    roots = _checkpointed(roots)
    groups = _checkpointed(roots.groupBy("root").agg(F.min("nconst").alias("component"), F.count(F.lit(1)).alias("size")))
    # A giant component is one hot key: its row is joined by broadcast.
    split = HotKeySplit(roots, "root", min_rows=hot_min_rows, counts=groups.select("root", F.col("size").alias("_rows")))
    return split.join(groups).select("nconst", "component", "size")


def bfs_degrees(credits: DataFrame, start: str, hot_min_rows: int = HOT_MIN_ROWS) -> DataFrame:
    """(nconst, degree): shortest number of shared-title links from `start`.

    A title of the frontier that was seen before can only be one of the last
    round, and a person reached again can only be in the frontier or, through a
    title of this round, at the same distance as it. So each round is compared
    with the one before alone, and what was visited is put together at the end.
    Small rounds are broadcast, so they don't shuffle all credits.
    """
    spark = credits.sparkSession
    credits = _checkpointed(credits.select("tconst", "nconst").distinct())
    by_person = HotKeySplit(credits, "nconst", min_rows=hot_min_rows)
    frontier = broadcast_if_small(credits.where(F.col("nconst") == F.lit(start)).select("nconst").distinct())
    last_titles = spark.createDataFrame([], "tconst string")
    levels = []
    while not frontier.isEmpty():
        levels.append(frontier.withColumn("degree", F.lit(len(levels))))
        titles = by_person.join(frontier, "left_semi").select("tconst").distinct()
        last_titles = broadcast_if_small(titles.join(last_titles, "tconst", "left_anti"))
        reached = credits.join(last_titles, "tconst", "left_semi").select("nconst").distinct()
        frontier = broadcast_if_small(reached.join(frontier, "nconst", "left_anti"))
    return _union(levels) if levels else frontier.withColumn("degree", F.lit(0))


def weighted_pagerank(
    credits: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-4,
    max_rounds: int | None = None,
    hot_min_rows: int = HOT_MIN_ROWS,
) -> DataFrame:
    """(nconst, score): PageRank of the co-credit graph, edge weight = shared titles.

    With x(u) = s(u) / W(u) for people with edges (W = total edge weight), a
    person's incoming mass is the sum over their titles of (sum of x on the
    title) minus their own x per title: the weighted sum over neighbours,
    computed without listing neighbour pairs.

    People without edges are isolated: they receive only the teleport share
    and the evenly spread mass of the isolated people themselves, so with m
    of them among n people each has exactly c = (1 - d) / (n - d * m), and
    every person gets the same base c. No global sum is needed per round.
    The ranking ends once no score changes by more than `tol`; `max_rounds` can
    stop it earlier, with an error. The start is proportional to edge weight, the
    solution of the walk without teleport.

    Links go both ways, so the walk has real eigenvalues between -1 and 1, and
    Chebyshev's weights for that range apply: each round steps on from the last
    but one. With damping 0.85 the error then falls by 0.56 a round, not 0.85.

    Rounds exchange bare numbers between blocks of titles and people (see
    credit_blocks). A block is sent a person's x once, however many titles they
    have there, so busy people need no join of their own and `hot_min_rows`,
    which the other searches take too, changes nothing here.
    """
    spark = credits.sparkSession
    titles, people = credit_blocks.cut(credits)
    counts = people.map(lambda row: np.array([len(row[1].links), np.sum(row[1].links == 0), np.sum(row[1].links)]))
    n, m, total_w = counts.fold(np.zeros(3), np.add).tolist()
    if n == 0:
        return spark.createDataFrame([], "nconst string, score double")
    base = (1.0 - damping) / (n - damping * m)
    start = (1.0 - base * m) / (total_w or 1.0)
    state = people.mapValues(lambda part: np.tile(np.where(part.links > 0, start, 0.0), (2, 1)))
    rounds, step, worst = 0, 1.0, np.inf
    while worst >= tol:
        if rounds == max_rounds:
            raise RuntimeError(f"ranking did not converge in {max_rounds} rounds")
        rounds += 1

        def stepped(found: tuple, step: float = step) -> np.ndarray:
            part, (x, before), sums = found
            target = (base + damping * (sums - part.titles * x)) / np.maximum(part.links, 1)
            return np.stack([np.where(part.links > 0, before + step * (target - before), 0.0), x])

        state = credit_blocks.sums_over_titles(titles, people, state).mapValues(stepped).persist(StorageLevel.MEMORY_AND_DISK)
        if rounds % CHECKPOINT_ROUNDS == 0:
            state.checkpoint()
        worst = state.map(lambda row: np.max(np.abs(row[1][0] - row[1][1]) / np.where(row[1][0] > 0, row[1][0], 1.0))).max()
        step = 1 / (1 - damping**2 * (0.5 if rounds == 1 else step / 4))

    def scored(row: tuple) -> tuple[list, list]:
        part, state = row[1]
        return part.names.to_pylist(), np.where(part.links > 0, state[0] * part.links, base).tolist()

    rows = credit_blocks.beside_people(people, state).map(scored)
    lists = spark.createDataFrame(rows, "nconst array<string>, score array<double>", verifySchema=False)
    return lists.select(F.inline(F.arrays_zip("nconst", "score")))


def core_numbers(links: DataFrame) -> DataFrame:
    """(node, core, links): how deep each node of an undirected graph sits in its dense parts.

    `links` holds every link in both directions as (node, other). core is the
    largest k for which a node belongs to a group whose members all have k links
    inside it. Starting from its number of links, each node lowers its estimate to
    the largest k for which k neighbours still have an estimate of k or more;
    where no estimate changes any more, all are exact. A node's neighbours are
    counted by estimate first, so a hub's never gather in one place.
    """
    links = _checkpointed(links.select("node", "other").distinct())
    nodes = links.groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    state = _checkpointed(nodes.withColumn("core", F.col("links")))
    downward = Window.partitionBy("node").orderBy(F.desc("near")).rowsBetween(Window.unboundedPreceding, 0)
    while True:
        near = links.join(state.select(F.col("node").alias("other"), F.col("core").alias("near")), "other")
        counts = near.groupBy("node", "near").agg(F.count(F.lit(1)).alias("n"))
        supported = counts.withColumn("n", F.sum("n").over(downward)).groupBy("node").agg(F.max(F.least("near", "n")).alias("supported"))
        after = _checkpointed(
            state.join(supported, "node").select("node", "links", F.least("core", "supported").alias("core"), F.col("core").alias("before"))
        )
        if after.where("core < before").isEmpty():
            return after.select("node", "core", "links")
        state = after.drop("before")
