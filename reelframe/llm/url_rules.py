"""Judge URLs by a list of sites and site sections.

A rule names a host and the beginning of a path; it fits that host, all its
subdomains, and every path that begins so. A blocked Bloom filter of the listed
entries, one machine word per block, tells which parts of a URL may be listed.
Those few are joined with the list itself, which removes false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
BITS_PER_RULE = 16
# The filter is sent to every executor. With more rules than fit in these
# 64 MB it only lets more false positives through to the join.
MAX_BLOCKS = 1 << 23
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: str | Column) -> Column:
    """The part after `://`, with A-Z lower-cased; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, UPPER.lower()), F.lit(""))


def path_of(url: str | Column) -> Column:
    """What follows the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def _bits(hashed: Column) -> Column:
    """Four bits of a block's word, taken from the lower half of the hash."""
    places = [(F.shiftrightunsigned(hashed, 6 * i) % 64).cast("int") for i in range(4)]
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def bloom_filter(entries: DataFrame) -> np.ndarray:
    """The filter of all strings in column `entry`."""
    blocks = min(MAX_BLOCKS, max(1, entries.count() * BITS_PER_RULE // 64 + 1))
    hashed = F.xxhash64("entry")
    words = (
        entries.groupBy((F.shiftrightunsigned(hashed, 32) % blocks).alias("block"))
        .agg(F.bit_or(_bits(hashed)).alias("word"))
        .toPandas()
    )
    table = np.zeros(blocks, np.uint64)
    table[words["block"].to_numpy(np.int64)] = words["word"].to_numpy(np.int64).view(np.uint64)
    return table


def maybe_listed(table: np.ndarray, entry: str) -> bool:
    hashed = xxhash.xxh64_intdigest(entry, SEED)
    wanted = 0
    for i in range(4):
        wanted |= 1 << (hashed >> 6 * i) % 64
    return int(table[(hashed >> 32) % len(table)]) & wanted == wanted


def _entries(host: str, path: str, lengths: list[int], longest: int) -> Iterator[str]:
    """Every host and path beginning under which the URL could be listed, for hosts up to the longest listed one."""
    dot = len(host)
    while dot >= 0:
        dot = host.rfind(".", 0, dot)
        if len(host) - dot - 1 > longest:
            return
        for length in lengths:
            if length <= len(path):
                yield host[dot + 1 :] + path[:length]


def judge(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """`pages` with columns `_host`, `_path`, `_rule` and `_verdict`.

    `rules` has columns host, path and verdict. Of all rules that fit, the one
    with the most characters decides; if an entry is listed twice with
    different verdicts, the alphabetically last one holds, so that block beats
    allow. URLs that no rule fits have a null rule and the verdict `default`; so
    have null URLs and those without `://`, whose host and path are empty.
    Repeated rows are judged alike, and no rows give no rows. Columns that are
    already called like the results are replaced.
    """
    pages = pages.drop("_host", "_path", "_rule", "_verdict")
    listed = (
        rules.select(F.concat("host", "path").alias("entry"), F.length("path").alias("length"), "verdict")
        .groupBy("entry", "length")
        .agg(F.max("verdict").alias("verdict"))
    )
    # One row per path length in use, which the longest URL bounds.
    shapes = listed.groupBy("length").agg(F.max(F.length("entry") - F.col("length")).alias("host")).collect()
    lengths, longest = sorted(s["length"] for s in shapes), max((s["host"] for s in shapes), default=0)
    table = pages.sparkSession.sparkContext.broadcast(bloom_filter(listed))

    @F.arrow_udf("array<string>")
    def possible(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [
            [e for e in _entries(host, path, lengths, longest) if maybe_listed(table.value, e)]
            for host, path in zip(hosts.to_pylist(), paths.to_pylist())
        ]
        return pa.array(found, pa.list_(pa.string()))

    addressed = pages.withColumns({"_host": host_of(pages[url_col]), "_path": path_of(pages[url_col])})
    best = (
        addressed.select("_host", "_path")
        .distinct()
        .select("_host", "_path", F.explode(possible("_host", "_path")).alias("entry"))
        .join(listed.select("entry", "verdict"), "entry")
        .groupBy("_host", "_path")
        .agg(F.max(F.struct(F.length("entry").alias("size"), "entry", "verdict")).alias("best"))
        .select("_host", "_path", F.col("best.entry").alias("_rule"), F.col("best.verdict").alias("_verdict"))
        # Dealt out evenly, so that the join can split a URL of very many pages.
        .hint("rebalance")
    )
    joined = addressed.join(best, ["_host", "_path"], "left")
    return joined.select(
        *pages.columns, "_host", "_path", "_rule", F.coalesce("_verdict", F.lit(default)).alias("_verdict")
    )
