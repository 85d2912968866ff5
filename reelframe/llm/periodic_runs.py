"""Find stretches of a text that repeat the same words over and over.

A square is a sequence of words that follows itself at once. Where a square
can't be shifted to the right, its two halves begin suffixes that agree in
exactly the square's period, so they part at one border of an LCP interval of
that depth. For every such border the suffixes on its smaller side look up in
the inverse suffix array whether the suffix one period before or behind them lies
on the other side. Shifting the squares found to the left as far as the words
agree gives the maximal runs. Intervals are just slots of the suffix array; no
suffix tree is built.

Many documents share one suffix array. Their words are numbered separately, so
that no suffix agrees with one of another document.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelframe.llm.text import WORD, text_groups

RUN_TYPE = "struct<start: bigint, length: bigint, period: bigint>"
# Arrays for comparisons and lookups hold about this many cells at once.
CELLS = 1 << 20


def suffix_array(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the slot of each suffix; `ends` bounds each word's document.

    Groups of suffixes that agree in the first words are sorted by the group of
    what follows, which doubles the words compared each time.
    """
    order, slots = np.argsort(words, kind="stable"), np.arange(len(words))
    first, second, reach, suffixes = words[order], np.zeros(len(words), np.int64), 1, order
    unsorted, rank = slots, np.empty(len(words), np.int64)
    while len(unsorted):
        begins = np.ones(len(unsorted) + 1, bool)
        begins[1:-1] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        heads = np.maximum.accumulate(np.where(begins[:-1], np.arange(len(unsorted)), 0))
        rank[suffixes] = unsorted[heads]
        unsorted = unsorted[~(begins[:-1] & begins[1:])]
        suffixes = order[unsorted]
        ahead = suffixes + reach
        inside = ahead < ends[suffixes]
        first, second = rank[suffixes], np.where(inside, rank[np.where(inside, ahead, 0)], -1)
        by_rank = np.lexsort((second, first))
        suffixes, first, second = suffixes[by_rank], first[by_rank], second[by_rank]
        order[unsorted] = suffixes
        reach *= 2
    return order, rank


def agreement(words: np.ndarray, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from each pair of different places on, forward or backward."""
    bounded = np.append(words, -1)
    found, open_, width = np.zeros(len(a), np.int64), np.arange(len(a)), 4
    while len(open_):
        whole = np.zeros(len(open_), bool)
        rows = max(1, CELLS // width)
        for i in range(0, len(open_), rows):
            part = open_[i : i + rows]
            steps = (found[part][:, None] + np.arange(width)) * step
            same = bounded[(a[part, None] + steps).clip(-1, len(words))] == bounded[(b[part, None] + steps).clip(-1, len(words))]
            whole[i : i + rows] = same.all(axis=1)
            found[part] += np.where(whole[i : i + rows], width, same.argmin(axis=1))
        open_, width = open_[whole], min(width * 2, CELLS)
    return found


def common_prefixes(words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many words each suffix shares with the one in the slot before it."""
    before = np.full(len(words), -1)
    before[order[1:]] = order[:-1]
    places = np.arange(len(words))
    # If the words in front of both suffixes agree too, those two are neighbours
    # as well and share one word more. Only the others are compared.
    derived = (places > 0) & (before > 0) & (words[places - 1] == words[before.clip(1) - 1])
    compared = np.flatnonzero(~derived & (before >= 0))
    shared = np.zeros(len(words), np.int64)
    shared[compared] = agreement(words, compared, before[compared], 1)
    source = np.maximum.accumulate(np.where(derived, 0, places))
    return (shared[source] - (places - source))[order]


def interval_sides(shared: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For every border between slots, where its LCP interval begins on the left and ends on the right.

    The left side stops at borders as deep as this one, so that two suffixes
    are on different sides of just one border.
    """
    left, right, open_ = [0] * len(shared), [len(shared)] * len(shared), [0]
    for slot, depth in enumerate(shared):
        while open_ and shared[open_[-1]] > depth:
            right[open_.pop()] = slot
        left[slot] = open_[-1] if open_ else 0
        open_.append(slot)
    return np.array(left, np.int64), np.array(right, np.int64)


def branching_squares(words: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(end, period) of squares that can't shift right, if `least` periods fit into the document."""
    order, rank = suffix_array(words, ends)
    depth = common_prefixes(words, order)
    left, right = interval_sides(depth.tolist())
    begins = np.searchsorted(ends, ends)
    borders = np.flatnonzero((depth > 0) & (depth * least <= (ends - begins)[order]))
    sizes = np.minimum(borders - left[borders], right[borders] - borders)
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    parts = np.cumsum(sizes) // CELLS
    for part in np.split(np.arange(len(borders)), np.flatnonzero(np.diff(parts)) + 1):
        border, size = np.repeat(borders[part], sizes[part]), sizes[part]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        on_left = border - left[border] <= right[border] - border
        suffix = order[np.where(on_left, left[border], border) + within]
        low, high = np.where(on_left, border, left[border]), np.where(on_left, right[border], border)
        for sign in (1, -1):
            other = suffix + sign * depth[border]
            inside = (other >= 0) & (other < len(words))
            slot = rank[np.where(inside, other, 0)]
            meets = np.flatnonzero(inside & (slot >= low) & (slot < high))
            period = depth[border[meets]]
            found.append((np.minimum(suffix[meets], other[meets]) + 2 * period, period))
    end, period = map(np.concatenate, zip(*found))
    return end, period


def find_runs(words: np.ndarray, ends: np.ndarray, least_periods: int, least_words: int) -> np.ndarray:
    """Rows (start, length, period) of all maximal runs, by start and then period."""
    end, period = branching_squares(words, ends, least_periods)
    by_end = np.lexsort((period, end))
    end, period = end[by_end], period[by_end]
    runs = [np.empty((0, 3), np.int64)]
    while len(end):
        smallest = np.flatnonzero(np.diff(end, prepend=-1))
        length = period[smallest] + agreement(words, end[smallest] - 1, end[smallest] - 1 - period[smallest], -1)
        runs.append(np.stack([end[smallest] - length, length, period[smallest]], axis=1))
        # Longer squares inside the run only repeat a multiple of its period.
        covered = np.repeat(length, np.diff(np.append(smallest, len(end))))
        rest = 2 * period > covered
        rest[smallest] = False
        end, period = end[rest], period[rest]
    every = np.concatenate(runs)
    every = every[every[:, 1] >= np.maximum(least_words, least_periods * every[:, 2])]
    return every[np.lexsort((every[:, 2], every[:, 0]))]


def _runs_of_group(texts: list[str], least_periods: int, least_words: int) -> list[dict]:
    split = [re.findall(WORD, text) for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    every = list(chain.from_iterable(split))
    number = {word: i for i, word in enumerate(set(every))}
    words = np.fromiter(map(number.__getitem__, every), np.int64, len(every))
    borders = np.concatenate([[0], np.cumsum(sizes)])
    runs = find_runs(words + np.repeat(np.arange(len(texts)), sizes) * len(number), np.repeat(borders[1:], sizes), least_periods, least_words)

    starts, stops = runs[:, 0] + runs[:, 2], runs[:, 0] + runs[:, 1]
    change = np.bincount(starts, minlength=len(every) + 1) - np.bincount(stops, minlength=len(every) + 1)
    kept = np.cumsum(change) == 0
    first = np.searchsorted(runs[:, 0], borders)
    results = []
    for i, own in enumerate(split):
        found = runs[first[i] : first[i + 1]]
        if len(found):
            own = [word for word, stays in zip(own, kept[borders[i] : borders[i + 1]]) if stays]
        rows = [{"start": s - int(borders[i]), "length": n, "period": p} for s, n, p in found.tolist()]
        results.append({"runs": rows, "collapsed": " ".join(own)})
    return results


def periodic_runs(text: str | Column, least_periods: int = 4, least_words: int = 6) -> Column:
    """Struct of `runs` and `collapsed` for a text column.

    A run is a stretch of words with a smallest period that fits into it
    `least_periods` times or more, of at least `least_words` words, that no
    neighbouring word continues. `runs` lists start (number of the first word,
    from 0), length and period by start and then period. `collapsed` holds the
    words joined by one space, and of every run only its first period, unless
    another run covers that too.

    Words are parted by ASCII blanks. Null and blank texts have no runs and
    collapse to the empty text. Texts of any length are searched whole.
    """

    @F.arrow_udf(f"struct<runs: array<{RUN_TYPE}>, collapsed: string>")
    def found(texts: pa.Array) -> pa.Array:
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        rows = [row for group in text_groups(texts) for row in _runs_of_group(group, least_periods, least_words)]
        return pa.array(rows, pa.struct([("runs", pa.list_(run)), ("collapsed", pa.string())]))

    # Else Spark would search again for every use of the result.
    return found.asNondeterministic()(text)
