"""Remove passages that an earlier document already holds.

Every document is parsed against the texts of all others, as in relative
Lempel-Ziv coding. The reference is indexed in blocks: the words around anchors
that depend on content alone, so equal passages have equal anchors and blocks
wherever they stand. A run of blocks that an earlier document has too is a
factor copied from the reference, and its words are removed.

Where a factor ends, the blocks of the two texts differ in part. Only there
single windows are compared, so the result is the same as if every window of
`window` words had been looked up in all earlier documents.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.tables import stored
from reelframe.llm.text import whole

# An odd number has an inverse modulo 2^64, so hashes of word sequences can be
# moved to any position.
BASE = 0x9E3779B97F4A7C15
# Gives windows a second hash, so that 128 bits tell them apart.
CHECK_BASE = 0xD6E8FEB86659FD93
KNOWN_WORDS = 1 << 18
# Stands for a missing id and is larger than all others.
NO_ID = 2**63 - 1
BLOCKS = "array<struct<anchor: bigint, block: bigint, start: int, count: int>>"


class WordHashes(dict):
    """64-bit hashes of words, computed once while they are remembered."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def _word_hashes() -> WordHashes:
    return WordHashes()


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> np.ndarray:
    powers = np.full(1 << bits, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class WordSequence:
    """Hashes of any run of a text's words, independent of its position."""

    def __init__(self, text: str, *bases: int):
        known = _word_hashes()
        if len(known) > KNOWN_WORDS:
            known.clear()
        words = text.encode().split()
        self.size = len(words)
        bits = max(10, self.size.bit_length())
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, self.size)
        self.scales = [
            (
                np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(base, bits)[: self.size])]),
                _powers(pow(base, -1, 1 << 64), bits),
            )
            for base in bases or (BASE,)
        ]

    def hashes(self, starts: np.ndarray, ends: np.ndarray, scale: int = 0) -> np.ndarray:
        """A hash of the words of each range; each scale gives another one."""
        sums, shift = self.scales[scale]
        return _mixed((sums[ends] - sums[starts]) * shift[starts])


def blocks(text: str, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, block, start, count) of every block of a text.

    The anchor of a window is its sequence of window/2 + 1 words with the
    smallest hash. A block is a run of `count` windows from `start` that share
    an anchor; its hash covers all their words. Anchors overlap or touch, so no
    word between two of them escapes.
    """
    sequence, gram = WordSequence(text), window // 2 + 1
    if sequence.size < window:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    starts = np.arange(sequence.size - gram + 1)
    grams = sequence.hashes(starts, starts + gram)
    choices = np.lib.stride_tricks.sliding_window_view(grams, window - gram + 1)
    anchors = choices.argmin(axis=1) + np.arange(len(choices))
    start = np.flatnonzero(np.diff(anchors, prepend=-1))
    count = np.diff(start, append=len(anchors))
    place = (count * window + anchors[start] - start).astype(np.uint64)
    return grams[anchors[start]], _mixed(sequence.hashes(start, start + count + window - 1) + place), start, count


def _list_array(rows: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Array:
    offsets = np.cumsum([0, *(len(row[0]) for row in rows)])
    columns = [np.concatenate(column) if rows else np.empty(0) for column in zip(*rows)] or [np.empty(0)] * len(names)
    kinds = [pa.int64() if name in ("anchor", "block", "hash", "check") else pa.int32() for name in names]
    arrays = [
        pa.array(c.view(np.int64) if c.dtype == np.uint64 else c).cast(kind) for c, kind in zip(columns, kinds)
    ]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(arrays, names))


def _covered(marks: pa.Scalar, size: int, reach: int) -> np.ndarray:
    """Which of `size` places lie in a marked run; `reach` is added to its length."""
    change = np.zeros(size + 1, np.int64)
    if marks.is_valid:
        starts = marks.values.field("start").to_numpy()
        np.add.at(change, starts, 1)
        np.add.at(change, starts + marks.values.field("count").to_numpy() + reach, -1)
    return np.cumsum(change)[:-1] > 0


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """One row per input row: doc_id, n_words, n_removed and kept_text.

    A word is removed if a window of `window` words around it also occurs in a
    document with a smaller id. All windows are judged on the texts as given.
    The kept words are joined by single spaces. Texts that are null, empty or
    shorter than a window lose nothing. Rows that share an id take nothing from
    each other, and a missing id counts as the largest. No rows give no rows.
    Other columns of `docs` are ignored.
    """

    @F.arrow_udf(BLOCKS)
    def listed(texts: pa.Array) -> pa.Array:
        return _list_array([blocks(t.as_py(), window) for t in texts], ["anchor", "block", "start", "count"])

    @F.arrow_udf("array<struct<hash: bigint, check: bigint, start: int>>")
    def windows(texts: pa.Array, marks: pa.Array) -> pa.Array:
        rows = []
        for text, marked in zip(texts, marks):
            if not marked.is_valid or len(marked) == 0:
                rows.append((np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64)))
                continue
            sequence = WordSequence(text.as_py(), BASE, CHECK_BASE)
            starts = np.flatnonzero(_covered(marked, sequence.size - window + 1, 0))
            ends = starts + window
            rows.append((sequence.hashes(starts, ends), sequence.hashes(starts, ends, 1), starts))
        return _list_array(rows, ["hash", "check", "start"])

    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, kept_text: string>")
    def cleaned(texts: pa.Array, marks: pa.Array) -> pa.Array:
        rows = []
        for text, marked in zip(texts, marks):
            words = text.as_py().encode().split()
            kept = ~_covered(marked, len(words), window - 1)
            rows.append((len(words), len(words) - int(kept.sum()), b" ".join(compress(words, kept)).decode()))
        counts, removed, left = zip(*rows) if rows else ((), (), ())
        arrays = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.string())]
        return pa.StructArray.from_arrays(arrays, ["n_words", "n_removed", "kept_text"])

    # Without nulls Spark adds no filters for them, and all joins share one shuffle of the texts.
    texts = docs.select(F.coalesce(F.col(id_col), F.lit(NO_ID)).alias("doc"), whole(text_col).alias("text"))
    texts = texts.withColumn("content", F.xxhash64("text"))
    document = ["doc", "content"]
    found = stored(
        texts.select(*document, F.explode(listed("text")).alias("b")).select(*document, "b.*"), "passage_blocks"
    )
    shared = (
        found.groupBy("anchor")
        .agg(
            F.min("doc").alias("first"),
            F.max("doc").alias("last"),
            (F.min("block") != F.max("block")).alias("ragged"),
        )
        .where("first < last")
        .select("anchor", "first", "ragged")
        # Dealt out evenly, so that the join can split an anchor of very many documents.
        .hint("rebalance")
    )
    marks = (
        found.drop("block")
        .join(shared, "anchor")
        .where("ragged or first < doc")
        .groupBy(*document)
        .agg(
            F.collect_list(F.when(~F.col("ragged"), F.struct("start", "count"))).alias("copied"),
            F.collect_list(F.when(F.col("ragged"), F.struct("start", "count"))).alias("ragged"),
        )
    )
    single = (
        texts.join(marks, document, "left")
        .select(*document, F.explode(windows("text", "ragged")).alias("w"))
        .select(*document, "w.*")
    )
    earlier = single.groupBy("hash", "check").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    repeated = (
        single.join(earlier.select("hash", "check", "first").hint("rebalance"), ["hash", "check"])
        .where("first < doc")
        .groupBy(*document)
        .agg(F.collect_list(F.struct("start", F.lit(1).alias("count"))).alias("repeated"))
    )
    nothing = F.array().cast("array<struct<start: int, count: int>>")
    copied = F.concat(F.coalesce("copied", nothing), F.coalesce("repeated", nothing))
    return (
        texts.join(marks, document, "left")
        .join(repeated, document, "left")
        .select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), cleaned("text", copied).alias("result"))
        .select("doc_id", "result.*")
    )
