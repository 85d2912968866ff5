"""The credit table cut into blocks of titles and of people that exchange numbers.

A round over the network sends a number from every person to their titles and one
back. As rows of a join, each of these numbers would travel with its ids. Here every
title and every person belongs to a block, which knows once and for all in which
order another block sends its people's numbers, so only the numbers travel, as
arrays of 32-bit floats. A person with many titles in one block is sent there once.

Block k of either kind lies in partition k, so only messages are shuffled.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CREDITS = 1_000_000


class Titles(NamedTuple):
    """Credits as pairs of a title and a place in the numbers received, block by block of people."""

    title: np.ndarray
    place: np.ndarray
    homes: np.ndarray
    ends: np.ndarray


class People(NamedTuple):
    """People with their titles, their links, and their positions in what each block of titles gets."""

    names: pa.Array
    titles: np.ndarray
    links: np.ndarray
    sent: dict[int, np.ndarray]


def _same(block: int) -> int:
    return block


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partition of credits (tconst, nconst, home) as its block of titles and lists of people for their blocks."""
    batches = list(batches)
    if not sum(b.num_rows for b in batches):
        return
    block = TaskContext.get().partitionId()
    rows = pa.Table.from_batches(batches).combine_chunks()
    title = pc.dictionary_encode(rows["tconst"].combine_chunks()).indices.to_numpy()
    people = pc.dictionary_encode(rows["nconst"].combine_chunks())
    person = people.indices.to_numpy()
    home = np.empty(len(people.dictionary), "i4")
    home[person] = rows["home"].to_numpy()
    # By name, so that a block that has to be computed again keeps its order.
    order = pc.sort_indices(pa.table({"home": home, "name": people.dictionary}), [("home", "ascending"), ("name", "ascending")]).to_numpy()
    place = np.empty(len(order), "i4")
    place[order] = np.arange(len(order), dtype="i4")
    place = place[person]
    others = np.bincount(title)[title] - 1
    titles, links = np.bincount(place), np.bincount(place, others).astype("i8")
    homes, starts = np.unique(home[order], return_index=True)
    ends = np.append(starts[1:], len(order))
    yield _piece(block, pickle.dumps(Titles(title, place, homes, ends)))
    for to, start, end in zip(homes.tolist(), starts, ends):
        names = people.dictionary.take(pa.array(order[start:end]))
        yield _piece(to, pickle.dumps((block, names, titles[start:end], links[start:end])))


def _piece(block: int, content: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "content": pa.array([content], pa.binary())})


def _gathered(rows: Iterator[tuple[int, Any]]) -> Iterator[tuple[int, People]]:
    """Each block of people, put together from the lists that the blocks of titles sent."""
    lists = defaultdict(list)
    for block, part in rows:
        if not isinstance(part, Titles):
            lists[block].append(part)
    for block, parts in lists.items():
        parts.sort(key=lambda part: part[0])
        people = pc.dictionary_encode(pa.concat_arrays([names for _, names, _, _ in parts]))
        index = people.indices.to_numpy()
        titles, links = (np.bincount(index, np.concatenate([p[i] for p in parts])) for i in (2, 3))
        ends = np.cumsum([len(names) for _, names, _, _ in parts])
        sent = dict(zip([p[0] for p in parts], np.split(index, ends[:-1])))
        yield block, People(people.dictionary, titles, links, sent)


def cut(credits: DataFrame) -> tuple[RDD, RDD]:
    """(block, Titles) and (block, People) of all credits (tconst, nconst); repeated rows count once."""
    n = max(credits.sparkSession.sparkContext.defaultParallelism, -(-credits.count() // BLOCK_CREDITS))
    placed = credits.repartition(n, "tconst").distinct().withColumn("home", F.pmod(F.xxhash64("nconst"), F.lit(n)).cast("int"))
    pieces = placed.mapInArrow(_pieces, "block int, content binary").rdd.map(lambda r: (r.block, pickle.loads(r.content)))
    dealt = pieces.partitionBy(n, _same)
    titles = dealt.filter(lambda row: isinstance(row[1], Titles)).persist(StorageLevel.MEMORY_AND_DISK)
    people = dealt.mapPartitions(_gathered, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
    return titles, people


def _beside(rows: Iterator[tuple[int, Any]], kind: type) -> Iterator[tuple[int, Any, list]]:
    """(block, its Titles or People, all else that came for it)."""
    blocks, rest = {}, defaultdict(list)
    for block, part in rows:
        if isinstance(part, kind):
            blocks[block] = part
        else:
            rest[block].append(part)
    for block, part in blocks.items():
        yield block, part, rest[block]


def _send(rows: Iterator) -> Iterator:
    for block, part, (state,) in _beside(rows, People):
        for to, index in part.sent.items():
            yield to, (block, state[0][index].astype("f4"))


def _answer(rows: Iterator) -> Iterator:
    for block, part, messages in _beside(rows, Titles):
        came = dict(messages)
        numbers = np.concatenate([came[home] for home in part.homes.tolist()])
        sums = np.bincount(part.title, numbers[part.place])
        back = np.bincount(part.place, sums[part.title]).astype("f4")
        for home, answers in zip(part.homes.tolist(), np.split(back, part.ends[:-1])):
            yield home, (block, answers)


def _add(rows: Iterator) -> Iterator:
    for block, part, rest in _beside(rows, People):
        sums = np.zeros(len(part.names))
        for sender, answers in (x for x in rest if isinstance(x, tuple)):
            sums += np.bincount(part.sent[sender], answers, len(sums))
        yield block, (part, next(x for x in rest if isinstance(x, np.ndarray)), sums)


def sums_over_titles(titles: RDD, people: RDD, state: RDD) -> RDD:
    """(block, (People, state, sums)): for each person, the numbers of everyone on each of their titles, added up.

    `state` holds (block, array) with one column per person; its first row has the numbers.
    """
    n = titles.getNumPartitions()
    sent = people.union(state).mapPartitions(_send).partitionBy(n, _same)
    answers = titles.union(sent).mapPartitions(_answer).partitionBy(n, _same)
    return people.union(state).union(answers).mapPartitions(_add, preservesPartitioning=True)


def _pair(rows: Iterator) -> Iterator:
    for block, part, (state,) in _beside(rows, People):
        yield block, (part, state)


def beside_people(people: RDD, state: RDD) -> RDD:
    """(block, (People, state))."""
    return people.union(state).mapPartitions(_pair, preservesPartitioning=True)
