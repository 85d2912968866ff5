"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but the six ASCII blanks; other Unicode spaces
# are part of a word.
BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
# Python workers take texts in groups of about this many characters.
GROUP_CHARS = 1 << 20


def unused_name(columns: list[str], name: str) -> str:
    """The name, lengthened until no column has it, whatever its case."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name += "_"
    return name


def whole(text: str | Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def on_one_line(text: Column) -> Column:
    """The text with every blank turned into a space."""
    for blank in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return text


def words_of(flat: Column) -> Column:
    """The words of a text whose blanks are all spaces.

    Splitting at a plain character is several times faster than matching words.
    """
    return F.array_remove(F.split(flat, " ", -1), "")


def word_chars(flat: Column) -> Column:
    """How many code points the words of such a text have."""
    return F.length(F.replace(flat, F.lit(" "), F.lit(""))).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, evaluating `value` once however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def pairs_of_neighbours(items: Column, body: Callable[[Column, Column], Column]) -> Column:
    """`body` of each element and its successor."""
    count = F.greatest(F.size(items) - 1, F.lit(0))
    return F.zip_with(F.slice(items, F.lit(1), count), F.slice(items, F.lit(2), count), body)


def in_blocks(items: Column) -> Column:
    """The items in arrays of about the square root of their number.

    Work that copies or scans its array for every item then grows far less
    than with the square of their number.
    """

    def cut(items: Column) -> Column:
        width = F.greatest(F.ceil(F.sqrt(F.size(items))).cast("int"), F.lit(1))
        starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), width), lambda start: start <= F.size(items))
        return F.transform(starts, lambda start: F.slice(items, start, width))

    return let(items, cut)


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For every number, those up to it combined with 0, as in running sums."""

    def listed(numbers: Column, start: Column) -> Column:
        def step(state: Column, number: Column) -> Column:
            last = combine(state["last"], number)
            return F.struct(last.alias("last"), F.array_append(state["all"], last).alias("all"))

        state = F.struct(start.alias("last"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(numbers, state, step, lambda state: state["all"])

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, n: combine(total, n)))
        before = F.array_prepend(listed(totals, F.lit(0)), F.lit(0))
        return F.flatten(F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), listed))

    return let(in_blocks(numbers), joined)


def span_list(spans: Column) -> Column:
    """Spans (start, rank, kind, end) as `kind:start:end`, by start and then rank."""
    return F.array_join(
        F.transform(
            F.array_sort(spans),
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def text_groups(texts: pa.Array, chars: int = GROUP_CHARS) -> Iterator[list[str]]:
    """The texts in groups of limited size, with null as the empty text."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group
