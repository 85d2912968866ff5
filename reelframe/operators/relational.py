"""Relational building blocks over the catalog tables.

Each function maps DataFrames to a DataFrame and names its columns; the
reports are compositions of these. No function collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions import columns as C


def explode_list(df: DataFrame, list_col: str, as_col: str, keep: Sequence[str]) -> DataFrame:
    """One row per element of a list column (a null or empty list gives none)."""
    return df.select(*keep, F.explode(list_col).alias(as_col))


def credits(crew: DataFrame, roles: Sequence[str] = ("directors", "writers")) -> DataFrame:
    """Distinct (tconst, nconst) pairs credited in any of the given roles.

    Empty-string elements are not ids and are dropped; null lists count as
    empty. One scan of the crew table feeds all roles.
    """
    return listed_credits(crew, roles).distinct()


def listed_credits(crew: DataFrame, roles: Sequence[str] = ("directors", "writers")) -> DataFrame:
    """The pairs of `credits` as often as they are listed, which takes no shuffle."""
    ids = F.concat(*[C.nonempty_elements(r) for r in roles]) if len(roles) > 1 else C.nonempty_elements(roles[0])
    return crew.select("tconst", F.explode(ids).alias("nconst"))


def role_credits(crew: DataFrame) -> DataFrame:
    """Distinct (tconst, nconst, role) rows, role being 'director' or 'writer'."""
    tagged = F.concat(
        F.transform(C.nonempty_elements("directors"), lambda x: F.struct(x.alias("nconst"), F.lit("director").alias("role"))),
        F.transform(C.nonempty_elements("writers"), lambda x: F.struct(x.alias("nconst"), F.lit("writer").alias("role"))),
    )
    return crew.select("tconst", F.inline(tagged)).distinct()


def title_genres(titles: DataFrame) -> DataFrame:
    """Distinct (tconst, genre) over all rows of each title, genres as stored."""
    return explode_list(titles, "genres", "genre", ["tconst"]).distinct()


def title_first_year(titles: DataFrame) -> DataFrame:
    """(tconst, year): the smallest non-null startYear among a title's rows."""
    return (
        titles.where(F.col("startYear").isNotNull())
        .groupBy("tconst")
        .agg(F.min("startYear").alias("year"))
    )


def distinct_people(names: DataFrame) -> DataFrame:
    """(nconst, primaryName) with identical repeated person rows counted once."""
    return names.select("nconst", "primaryName").distinct()


def attach_names(stats: DataFrame, names: DataFrame, name_col: str, null_name: str | None) -> DataFrame:
    """Inner-join per-person stats with person names by nconst.

    With null_name None, people whose name is null are dropped; otherwise the
    null name is replaced by null_name. Ids without a person row are dropped.
    Stats are joined after aggregation, one row per id, so the join is not
    skewed by heavily credited people. Identical repeated person rows are
    collapsed after the join: the result is already partitioned by nconst, so
    this costs no second shuffle of the people table.
    """
    people = names.select("nconst", "primaryName")
    if null_name is None:
        people = people.where(F.col("primaryName").isNotNull())
        named = F.col("primaryName")
    else:
        named = F.coalesce(F.col("primaryName"), F.lit(null_name))
    return stats.join(people, "nconst", "inner").withColumn(name_col, named).drop("primaryName").distinct()


def rank_top(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows in a total order, numbered from 1.

    Planned as a TakeOrderedAndProject: each task keeps its own k best rows
    and only those reach the final merge.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """At most k rows per group in a total order, numbered from 1.

    row_number with a constant bound becomes a WindowGroupLimit, which also
    runs before the shuffle, so each task sends at most k rows per group.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For each key, the values of the row that is greatest in `order`.

    Computed as a max_by aggregate over a struct, which Spark aggregates
    partially on the map side, so a key that recurs in many rows never has
    all of its rows gathered in one place.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in values])
    return (
        df.groupBy(*key)
        .agg(F.max_by(payload, ordering).alias("_winner"))
        .select(*key, *[F.col(f"_winner.{c}").alias(c) for c in values])
    )


class HotKeySplit:
    """A large table split by how often its join key occurs, for repeated joins.

    Keys holding more than 1/max_hot of all rows (and at least min_rows
    rows) are hot; there can be at most max_hot of them, so their per-key
    values have a proven size bound and are broadcast. Hot rows join against
    that broadcast without a shuffle; the remaining rows take an ordinary
    shuffled join, in which no key is heavy. When no key is hot the table
    is joined as it is. The split is computed once and reused by every
    join, as in the rounds of an iterative algorithm.
    """

    def __init__(
        self,
        big: DataFrame,
        key: str | Sequence[str],
        max_hot: int = 1000,
        min_rows: int = 1_000_000,
        counts: DataFrame | None = None,
    ):
        """counts, if given, holds the rows per key as column `_rows` (one row per key)."""
        from reelframe.session import shared_dir

        shared_dir(big.sparkSession)
        self.key = [key] if isinstance(key, str) else list(key)
        key = self.key
        self.big = big
        if counts is None:
            counts = big.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
        counts = counts.persist()
        total = counts.agg(F.sum("_rows")).first()[0] or 0
        hot = counts.where(
            (F.col("_rows") * F.lit(max_hot) > F.lit(total)) & (F.col("_rows") >= F.lit(min_rows))
        ).select(*key)
        self.hot = hot.checkpoint(eager=True)
        counts.unpersist()
        self.has_hot = self.hot.limit(1).count() > 0
        if self.has_hot:
            self.hot_rows = big.join(F.broadcast(self.hot), key, "left_semi").checkpoint(eager=True)
            self.cold_rows = big.join(F.broadcast(self.hot), key, "left_anti").checkpoint(eager=True)

    def join(self, per_key: DataFrame, how: str = "inner") -> DataFrame:
        """big joined with a table of at most one row per key."""
        if not self.has_hot:
            return self.big.join(per_key, self.key, how)
        hot_values = per_key.join(F.broadcast(self.hot), self.key, "left_semi")
        hot_part = self.hot_rows.join(F.broadcast(hot_values), self.key, how)
        cold_part = self.cold_rows.join(per_key, self.key, how)
        return hot_part.unionByName(cold_part)


def broadcast_if_small(per_key: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """`per_key`, computed once and marked for broadcast if it has at most `max_rows` rows.

    A larger one is joined by a shuffle, where adaptive execution splits heavy keys.
    """
    from reelframe.session import shared_dir

    shared_dir(per_key.sparkSession)
    stored = per_key.checkpoint(eager=True)
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def list_elements(df: DataFrame, key: str, lists: Sequence[str]) -> DataFrame:
    """(key, list, position, element): the elements of list columns.

    Nulls and empty strings are left out, and repeated elements count at their
    first place only.
    """
    tagged = [
        F.transform(
            F.array_distinct(C.nonempty_elements(name)),
            lambda x, i: F.struct(F.lit(name).alias("list"), i.alias("position"), x.alias("element")),
        )
        for name in lists
    ]
    return df.select(key, F.inline(F.concat(*tagged)))


def gather_lists(elements: DataFrame, key: str, lists: Sequence[str], value: Column) -> DataFrame:
    """One row per key with its lists rebuilt from `value`, in the order of `position`.

    The opposite of list_elements, after its rows were joined or filtered. A key
    without rows is missing, and a list without rows is empty. Of several values
    for one position, as a join with repeated rows gives them, the smallest stays.
    """
    placed = F.struct("position", value.alias("value"))
    gathered = elements.groupBy(key).agg(*[F.sort_array(F.collect_list(F.when(F.col("list") == name, placed))).alias(name) for name in lists])

    def single(name: str) -> Column:
        first = F.filter(name, lambda e, i: (i == 0) | (e["position"] != F.get(F.col(name), i - 1)["position"]))
        return F.transform(first, lambda e: e["value"]).alias(name)

    return gathered.select(key, *[single(name) for name in lists])
