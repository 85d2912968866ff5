"""Near duplicates by SimHash fingerprints, without missing any pair.

Fingerprints that differ in at most `distance` bits are found with a covering
family of bit masks: however the differing bits lie, one mask leaves them all
out, so the two fingerprints agree under that mask and meet in its bucket.
Buckets with too many members to compare are dealt out again under masks that
cover their remaining bits, which keeps the guarantee at any size.

Only distinct fingerprints are compared, and a bucket reports links that
connect its members rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.components import connected
from reelframe.session import shared_dir

SEED = 42
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Shingles whose bits are counted at once.
COUNTED = 1 << 16
# Buckets up to this size are compared pair by pair.
SMALL_BUCKET = 16
# Larger buckets than this are dealt out again under further masks.
CROWDED_BUCKET = 4096
LINKS = "a long, b long, mask long"


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text's word shingles, as an unsigned number.

    Letters A-Z are lower-cased. A text with fewer words than a shingle has one
    shingle of all its words, and one without words has fingerprint zero.
    """
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    width = min(shingle, len(words))
    borders = zip(starts[: len(words) - width + 1].tolist(), (ends[width - 1 :] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in borders], np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNTED):
        some = hashes[i : i + COUNTED]
        counts += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: str | Column, shingle: int) -> Column:
    """The fingerprints of a text column as bigint, the top bit being the sign."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t.as_py() or "", shingle) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return hashed(text)


def covering_masks(bits: Iterable[int], distance: int) -> list[int]:
    """Masks over `bits` of which one leaves out any `distance` of them.

    Every bit gets a non-zero vector of distance + 1 binary digits. Each
    non-zero vector v gives the mask of those bits whose vectors have an odd
    product with v. For any `distance` bits there is a v whose products with
    all of them are even.
    """
    vectors = (1 << (distance + 1)) - 1
    placed = [(bit, 1 + i % vectors) for i, bit in enumerate(bits)]
    return [sum(1 << bit for bit, m in placed if (m & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _near(left: np.ndarray, right: np.ndarray, distance: int) -> np.ndarray:
    # Unsigned, since the bits of a negative number are counted in its absolute value.
    return np.bitwise_count((left ^ right).view(np.uint64)) <= distance


def _connections(members: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links from each member to one it was reached from, for a bucket too large for all pairs."""
    waiting = members
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            one = reached.pop()
            near = _near(waiting, one, distance)
            yield from ((int(one), int(other)) for other in waiting[near])
            reached.extend(waiting[near])
            waiting = waiting[~near]


def _links_of_sorted(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links inside each bucket, from rows (mask, key, fingerprint) sorted by bucket.

    Members of crowded buckets are returned as rows (fingerprint, null, mask)
    for each of the further masks.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("mask", pa.int64())])
    # The crowded bucket that the last batch ended in; its further rows are dealt out again too.
    continued: np.ndarray | None = None
    rest = np.empty((0, 3), np.int64)

    def link_rows(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        new = np.flatnonzero(np.any(rows[1:, :2] != rows[:-1, :2], axis=1)) + 1
        borders = np.concatenate([[0], new, [len(rows)]])
        sizes = np.diff(borders)
        bucket, values = np.repeat(np.arange(len(sizes)), sizes), rows[:, 2]
        small = np.repeat(sizes <= SMALL_BUCKET, sizes)
        found = []
        for shift in range(1, min(SMALL_BUCKET, sizes.max())):
            close = _near(values[shift:], values[:-shift], distance)
            at = np.flatnonzero(close & (bucket[shift:] == bucket[:-shift]) & small[shift:])
            found.append(np.stack([values[at], values[at + shift]], axis=1))
        for i in np.flatnonzero(sizes > SMALL_BUCKET).tolist():
            members = values[borders[i] : borders[i + 1]]
            if len(members) > CROWDED_BUCKET:
                yield from deal_again(members, int(rows[borders[i], 0]))
            elif links := list(_connections(members, distance)):
                found.append(np.array(links, np.int64))
        pairs = np.concatenate([np.empty((0, 2), np.int64), *found])
        yield pa.record_batch([pairs[:, 0], pairs[:, 1], pa.nulls(len(pairs), pa.int64())], schema)

    def deal_again(members: np.ndarray, mask: int) -> Iterator[pa.RecordBatch]:
        free = [bit for bit in range(64) if not mask >> bit & 1]
        for further in covering_masks(free, distance):
            masks = np.full(len(members), mask | _signed(further), np.int64)
            yield pa.record_batch([members, pa.nulls(len(members), pa.int64()), masks], schema)

    for batch in batches:
        rows = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns], axis=1)
        if continued is not None:
            same = np.all(rows[:, :2] == continued, axis=1)
            if same.any():
                yield from deal_again(rows[same, 2], int(continued[0]))
            rows = rows[~same]
        if not len(rows):
            continue
        rows = np.concatenate([rest, rows])
        last = len(rows) - int(np.all(rows[:, :2] == rows[-1, :2], axis=1).sum())
        if last:
            yield from link_rows(rows[:last])
        rest, continued = rows[last:], None
        if len(rest) > CROWDED_BUCKET:
            continued = rest[0, :2]
            yield from deal_again(rest[:, 2], int(continued[0]))
            rest = rest[:0]
    if len(rest):
        yield from link_rows(rest)


def fingerprint_links(values: DataFrame, distance: int) -> DataFrame:
    """(a, b): links that connect all distinct values `fingerprint` within `distance` bits of each other."""
    masks = F.array(*[F.lit(_signed(mask)) for mask in covering_masks(range(64), distance)])
    dealt = values.select("fingerprint", F.explode(masks).alias("mask"))
    links = None
    while True:
        buckets = (
            dealt.select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint")
            .repartition("mask", "key")
            .sortWithinPartitions("mask", "key")
        )
        found = buckets.mapInArrow(lambda rows: _links_of_sorted(rows, distance), LINKS).checkpoint()
        pairs = found.where(F.col("b").isNotNull()).select("a", "b")
        links = pairs if links is None else links.unionByName(pairs)
        dealt = found.where(F.col("b").isNull()).select(F.col("a").alias("fingerprint"), "mask").distinct()
        if dealt.isEmpty():
            return links.distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """One row per input row: doc_id, fingerprint (bigint) and component_id.

    Two documents are linked if their fingerprints differ in at most
    `distance` bits; component_id is the smallest id reachable over links. Null
    and blank texts have fingerprint zero and are linked like others. Repeated
    rows share a component, and no rows give no rows. Other columns of `docs`
    are ignored.
    """
    shared_dir(docs.sparkSession)
    marked = docs.select(F.col(id_col).alias("doc_id"), fingerprints(text_col, shingle).alias("fingerprint")).checkpoint()
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected(fingerprint_links(first.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    rooted = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    components = rooted.join(smallest, "root").select("fingerprint", "component_id").checkpoint()
    return marked.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: int) -> DataFrame:
    """`docs` with one document of each component, the one with the smallest id."""
    found = near_duplicates(docs, id_col, text_col, **settings)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_kept_id"]), "left_semi")
