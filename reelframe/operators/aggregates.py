"""Aggregations shared by the reports.

Ratings are DECIMAL(3,1). Sums run over exact integer tenths in BIGINT and are
divided once as doubles, so results do not depend on the order of addition or
on the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions import columns as C


def period_delta(df: DataFrame, key: Sequence[str], year: str, earlier: tuple[int, int], later: tuple[int, int]) -> DataFrame:
    """Per key: rows in the earlier period, in the later one, and their difference.

    One conditional aggregation replaces two counts and a join.
    """
    w = C.period_weight(year, earlier, later)
    return (
        df.withColumn("_w", w)
        .where(F.col("_w").isNotNull())
        .groupBy(*key)
        .agg(
            F.count(F.when(F.col("_w") < 0, 1)).alias("earlier"),
            F.count(F.when(F.col("_w") > 0, 1)).alias("later"),
            F.sum("_w").cast("long").alias("growth"),
        )
    )


def weighted_rating(df: DataFrame, key: Sequence[str], rating: str = "averageRating", votes: str = "numVotes") -> DataFrame:
    """Per key: n rows, vote total and sum(rating * votes) / sum(votes)."""
    return (
        df.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col(votes).cast("long")).alias("votes"),
            F.sum(C.tenths(rating) * F.col(votes).cast("long")).alias("_weighted_tenths"),
        )
        .withColumn("weighted_rating", C.exact_ratio(F.col("_weighted_tenths"), F.col("votes")))
        .drop("_weighted_tenths")
    )


def plain_mean(df: DataFrame, key: Sequence[str], rating: str = "averageRating") -> DataFrame:
    """Per key: n rows and the unweighted mean rating."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(C.tenths(rating)).alias("_tenths"))
        .withColumn("avg_rating", C.exact_ratio(F.col("_tenths"), F.col("n")))
        .drop("_tenths")
    )


def distinct_count(pairs: DataFrame, key: Sequence[str], counted: str, as_col: str) -> DataFrame:
    """Exact number of distinct `counted` values per key.

    The pairs are first made distinct (a shuffle keyed by the whole pair, so a
    heavily credited person is spread over many tasks), then counted with a
    partial aggregate per key.
    """
    return pairs.select(*key, counted).distinct().groupBy(*key).agg(F.count(F.lit(1)).alias(as_col))
