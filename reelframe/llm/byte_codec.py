"""Encode texts into byte-level BPE token ids, and decode ids into bytes."""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.text import text_groups
from reelframe.llm.vocabularies import (
    SPLIT,
    Splitter,
    letters_unknown_to_ranks,
    rank_merger,
    ranked_tokens,
    read_bytes,
)

# A worker keeps the tokens of this many distinct pieces, or of pieces of so many
# characters; then it starts anew.
CACHED_PIECES = 1 << 20
CACHED_CHARS = 1 << 23


class PieceTokens:
    """Token ids of the pieces seen so far, in one growing array."""

    def __init__(self, ranks: dict[bytes, int], splitter: Splitter):
        self.merger = rank_merger(ranks)
        self.splitter = splitter
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.chars = 0
        self.ids, self.starts, self.counts = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        if len(self.number) > CACHED_PIECES or self.chars > CACHED_CHARS:
            self.forget()
        pieces = [self.splitter.pieces(text) for text in texts]
        new = list(set(chain.from_iterable(pieces)).difference(self.number))
        ids, counts = self.merger.merge([p.encode() for p in new])
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        self.chars += sum(map(len, new))
        numbers = np.fromiter(map(self.number.__getitem__, chain.from_iterable(pieces)), np.int64)
        lengths = self.counts[numbers]
        ends = np.cumsum(lengths)
        within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)
        borders = np.cumsum([0, *map(len, pieces)])
        totals = np.diff(np.concatenate([[0], ends])[borders])
        return self.ids[np.repeat(self.starts[numbers], lengths) + within], totals


@lru_cache(maxsize=2)
def _encoder(content: bytes, split: str, newer: str) -> PieceTokens:
    return PieceTokens(ranked_tokens(content), Splitter(split, newer))


@lru_cache(maxsize=2)
def _token_bytes(content: bytes) -> np.ndarray:
    """The bytes of each token id."""
    ranks = ranked_tokens(content)
    tokens = np.full(max(ranks.values()) + 1, None, object)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


class ByteCodec:
    """Encodes and decodes columns with the ranks of one vocabulary file.

    Each match of `split` is encoded separately and no special tokens are
    used. A null text counts as empty and gives no ids; null ids give empty
    bytes. Decoding what was encoded returns the text's UTF-8 bytes.
    """

    def __init__(self, spark: SparkSession, path: str, split: str = SPLIT):
        content = read_bytes(path)
        self.content: Broadcast[bytes] = spark.sparkContext.broadcast(content)
        self.split = split, letters_unknown_to_ranks(ranked_tokens(content), split)

    def encode(self, text: str | Column) -> Column:
        """The token ids of a text column, as array<int>."""
        content, split = self.content, self.split

        @F.arrow_udf("array<int>")
        def encoded(texts: pa.Array) -> pa.Array:
            encoder, ids, counts = _encoder(content.value, *split), [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
            for group in text_groups(texts):
                some, totals = encoder.encode(group)
                ids.append(some)
                counts.append(totals)
            offsets = pa.array(np.cumsum(np.concatenate(counts)), pa.int32())
            return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids), pa.int32()))

        # Else Spark would encode again for every use of the ids.
        return encoded.asNondeterministic()(text)

    def decode(self, ids: str | Column) -> Column:
        """The bytes behind a column of token ids, as binary."""
        content = self.content

        @F.arrow_udf("binary")
        def decoded(rows: pa.Array) -> pa.Array:
            tokens = _token_bytes(content.value)
            return pa.array(
                [b"".join(tokens[row.values.to_numpy()]) if row.is_valid else b"" for row in rows], pa.binary()
            )

        return decoded(ids)

    def round_trip(self, text: str | Column) -> Column:
        """What a text column encodes to and decodes to again, without keeping either.

        A struct of n_tokens, ids_sha256 (of the decimal ids, joined by one
        space) and decoded_sha256 (of the bytes), both in lowercase hex.
        """
        content, split = self.content, self.split

        @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
        def digests(texts: pa.Array) -> pa.Array:
            encoder, tokens = _encoder(content.value, *split), _token_bytes(content.value)
            rows = []
            for group in text_groups(texts):
                ids, totals = encoder.encode(group)
                for own in np.split(ids, np.cumsum(totals)[:-1]):
                    listed, decoded = " ".join(map(str, own.tolist())), b"".join(tokens[own])
                    rows.append((len(own), sha256(listed.encode()).hexdigest(), sha256(decoded).hexdigest()))
            counts, *hashes = zip(*rows) if rows else ((), (), ())
            return pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), *[pa.array(column, pa.string()) for column in hashes]],
                ["n_tokens", "ids_sha256", "decoded_sha256"],
            )

        # Else Spark would encode again for every use of the result.
        return digests.asNondeterministic()(text)
