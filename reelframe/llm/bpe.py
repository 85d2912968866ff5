"""Byte-pair merging of many pieces at once in padded integer matrices.

Pieces are bucketed by length, so that a matrix holds rows of similar width.
In each round every row merges its leftmost pair of lowest rank, which removes
exactly one symbol from each row: the matrix stays rectangular and shrinks by
a column. Rows without a pair left are taken out. Ranks of pairs come from a
hash table, and only the two pairs beside a merge are looked up again.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np

NO_RANK = np.int32(2**31 - 1)
# Pieces above this length are merged with a heap, whose work grows with
# n log n instead of the square of the length.
MATRIX_WIDTH = 128
MATRIX_CELLS = 1 << 20


class PairTable:
    """A hash table from pairs of token ids to (rank, merged id), probed with whole arrays."""

    MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        bits = max(4, int(len(left) * 3).bit_length())
        self.shift = np.uint64(64 - bits)
        self.mask = (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.rank = np.full(1 << bits, NO_RANK, np.int32)
        self.merged = np.full(1 << bits, -1, np.int32)
        keys = self._key(left, right)
        slots = self._slot(keys)
        waiting = np.arange(len(keys))
        while len(waiting):
            free = self.keys[slots[waiting]] == -1
            _, first = np.unique(slots[waiting][free], return_index=True)
            placed = waiting[free][first]
            self.keys[slots[placed]] = keys[placed]
            self.rank[slots[placed]] = rank[placed]
            self.merged[slots[placed]] = merged[placed]
            waiting = np.setdiff1d(waiting, placed, assume_unique=True)
            slots[waiting] = (slots[waiting] + 1) & self.mask

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | right.astype(np.int64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * self.MULTIPLIER) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Slots of the pairs; pairs that never merge get a free slot, with NO_RANK."""
        keys = np.ascontiguousarray(self._key(left, right)).ravel()
        # Padding is negative and must not meet the marker of free slots.
        keys[keys < 0] = 2**62
        slots = self._slot(keys)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.mask
            open_ = open_[(self.keys[slots[open_]] != keys[open_]) & (self.keys[slots[open_]] != -1)]
        return slots.reshape(left.shape)


class Merger:
    """Merges pieces of bytes into token ids."""

    def __init__(self, byte_ids: np.ndarray, pairs: PairTable):
        self.byte_ids = byte_ids
        self.pairs = pairs

    def merge(self, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in one array, and how many each piece has."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts, owners, tokens = np.zeros(len(pieces), np.int64), [np.empty(0, np.int64)], [np.empty(0, np.int32)]
        for rows, width in self._buckets(sizes):
            if width > MATRIX_WIDTH:
                merged = ((np.array([row]), self._merge_long(pieces[row])[None]) for row in rows)
            else:
                matrix = np.full((len(rows), width), -1, np.int32)
                filled = np.arange(width) < sizes[rows, None]
                matrix[filled] = self.byte_ids[np.frombuffer(b"".join([pieces[row] for row in rows]), np.uint8)]
                merged = ((rows[done], ids) for done, ids in self._rounds(matrix))
            for done, ids in merged:
                counts[done] = (ids >= 0).sum(axis=1)
                owners.append(np.repeat(done, counts[done]))
                tokens.append(ids[ids >= 0])
        order = np.argsort(np.concatenate(owners), kind="stable")
        return np.concatenate(tokens)[order], counts

    @staticmethod
    def _buckets(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Row numbers by width, in parts of limited matrix size."""
        low, width = 0, 4
        while low < sizes.max(initial=0):
            rows = np.flatnonzero((sizes > low) & (sizes <= width))
            step = max(1, MATRIX_CELLS // width)
            for i in range(0, len(rows), step):
                yield rows[i : i + step], width
            low, width = width, width * 2

    def _rounds(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(row numbers, their tokens) as rows run out of pairs."""
        rows = np.arange(len(ids))
        slots = self.pairs.find(ids[:, :-1], ids[:, 1:])
        while len(rows):
            ranks = self.pairs.rank[slots]
            at = ranks.argmin(axis=1) if slots.shape[1] else np.zeros(len(rows), np.int64)
            active = ranks[np.arange(len(rows)), at] != NO_RANK if slots.shape[1] else np.zeros(len(rows), bool)
            if not active.all():
                yield rows[~active], ids[~active]
                rows, ids, slots, at = rows[active], ids[active], slots[active], at[active]
                if not len(rows):
                    return
            every, width = np.arange(len(rows)), ids.shape[1]
            ids[every, at] = self.pairs.merged[slots[every, at]]
            ids = ids[np.arange(width) != at[:, None] + 1].reshape(len(rows), width - 1)
            slots = slots[np.arange(width - 1) != at[:, None]].reshape(len(rows), width - 2)
            before = np.flatnonzero(at > 0)
            slots[before, at[before] - 1] = self.pairs.find(ids[before, at[before] - 1], ids[before, at[before]])
            after = np.flatnonzero(at < width - 2)
            slots[after, at[after]] = self.pairs.find(ids[after, at[after]], ids[after, at[after] + 1])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece: lowest rank first, leftmost among equals."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        slots = self.pairs.find(ids[:-1], ids[1:])
        ranks, ids, n = self.pairs.rank[slots], ids.tolist(), len(ids)
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(int(ranks[i]), i, ids[i], ids[i + 1]) for i in np.flatnonzero(ranks != NO_RANK).tolist()]
        heapq.heapify(heap)

        def offer(i: int) -> None:
            slot = int(self.pairs.find(np.array([ids[i]]), np.array([ids[following[i]]]))[0])
            if (rank := int(self.pairs.rank[slot])) != NO_RANK:
                heapq.heappush(heap, (rank, i, ids[i], ids[following[i]]))

        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = following[i]
            if j >= n or ids[i] != left or ids[j] != right:
                continue
            slot = int(self.pairs.find(np.array([left]), np.array([right]))[0])
            ids[i], ids[j] = int(self.pairs.merged[slot]), -1
            following[i] = following[j]
            if following[i] < n:
                previous[following[i]] = i
                offer(i)
            if previous[i] >= 0:
                offer(previous[i])
        return np.array([i for i in ids if i >= 0], np.int32)
