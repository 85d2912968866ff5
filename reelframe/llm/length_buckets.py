"""Pack token sequences into padded batches with as little padding as possible.

Documents longer than the context are cut into sequences. The lengths of all
sequences give a histogram with one count per length, and dynamic programming
over it finds the bucket lengths with the least padding in total. Inside each
bucket, batches hold as many padded sequences as the token budget allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.session import shared_dir

# Batches form among about this many sequences of a bucket, so that no task
# orders a whole bucket. Each such share leaves one batch partly filled at most.
SHARE_ROWS = 20_000


def best_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The bucket lengths that pad a histogram of ascending lengths the least.

    A bucket pads its sequences to the longest of them. `least[j]` is the
    smallest padding of the first j lengths with the buckets used so far.
    """
    lengths, counts = lengths.astype(np.float64), counts.astype(np.float64)
    rows = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)])
    size = len(lengths)
    least, choices = np.concatenate([[0.0], np.full(size, np.inf)]), []
    for _ in range(min(buckets, size)):
        after, begins = np.full(size + 1, np.inf), np.zeros(size + 1, np.int64)
        for j in range(1, size + 1):
            padding = least[:j] + lengths[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            begins[j] = padding.argmin()
            after[j] = padding[begins[j]]
        least = after
        choices.append(begins)
    borders, j = [], size
    for begins in reversed(choices):
        borders.append(int(lengths[j - 1]))
        j = begins[j]
    return borders[::-1]


def pack(
    lengths: DataFrame,
    id_col: str = "doc_id",
    tokens_col: str = "n_tokens",
    context: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """One row per sequence: doc_id, part, first_token, n_tokens, bucket_tokens, batch, slot.

    Parts of a document follow each other, each with `context` tokens but the
    last. A document without tokens, or with a null length, gives one empty
    sequence. `bucket_tokens` is the padded length; a batch has at most
    `batch_tokens` of them, or one sequence where that is less. Rows that
    repeat an id are packed one by one. No rows give no rows. Other columns of
    `lengths` are ignored.
    """
    shared_dir(lengths.sparkSession)
    counted = lengths.select(F.col(id_col).alias("doc_id"), F.coalesce(tokens_col, F.lit(0)).cast("long").alias("total"))
    last_part = F.greatest(F.ceil(F.col("total") / context) - 1, F.lit(0)).cast("int")
    parts = (
        counted.checkpoint()
        .select("doc_id", "total", F.explode(F.sequence(F.lit(0), last_part)).alias("part"))
        .withColumn("first_token", F.col("part").cast("long") * context)
        .withColumn("n_tokens", F.least(F.col("total") - F.col("first_token"), F.lit(context)).cast("int"))
        .drop("total")
    )
    # At most context + 1 rows.
    histogram = parts.groupBy("n_tokens").count().orderBy("n_tokens").toPandas()
    sizes, counts = histogram["n_tokens"].to_numpy(), histogram["count"].to_numpy()
    bucket, share, room = F.lit(0), F.lit(0), F.lit(1)
    borders = best_lengths(sizes, counts, buckets)
    for below, length in reversed(list(zip([-1, *borders], borders))):
        inside = F.col("n_tokens") <= length
        shares = -(-int(counts[(sizes > below) & (sizes <= length)].sum()) // SHARE_ROWS)
        bucket = F.when(inside, F.lit(length)).otherwise(bucket)
        share = F.when(inside, F.pmod(F.xxhash64("doc_id", "part"), F.lit(shares))).otherwise(share)
        room = F.when(inside, F.lit(max(1, batch_tokens // max(length, 1)))).otherwise(room)
    order = Window.partitionBy("bucket_tokens", "share").orderBy("doc_id", "part")
    return (
        parts.withColumns({"bucket_tokens": bucket.cast("int"), "share": share.cast("long"), "room": room})
        .withColumn("place", F.row_number().over(order) - 1)
        .select(
            "doc_id",
            "part",
            "first_token",
            "n_tokens",
            "bucket_tokens",
            F.concat_ws("-", "bucket_tokens", "share", F.floor(F.col("place") / F.col("room"))).alias("batch"),
            (F.col("place") % F.col("room")).cast("int").alias("slot"),
        )
    )
