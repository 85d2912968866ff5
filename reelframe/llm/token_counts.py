"""Count the tokens of texts without encoding most of them.

Most pieces of ordinary text are vocabulary strings that encode as one token.
Which ones do is proved once, by merging the whole vocabulary. Such pieces
count as one without another look; only the others are merged, and their
counts are remembered.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.byte_codec import CACHED_PIECES, text_groups
from reelframe.llm.vocabularies import SPLIT, Splitter, letters_unknown_to_json, merge_list, read_bytes


def whole_tokens(content: bytes) -> list[str]:
    """The vocabulary strings that are one piece of text and encode as one token."""
    tokens, merger, _ = merge_list(content)
    split = regex.compile(SPLIT)
    texts = []
    for token in tokens:
        try:
            text = token.decode()
        except UnicodeDecodeError:
            continue
        if split.findall(text) == [text]:
            texts.append(text)
    _, counts = merger.merge([text.encode() for text in texts])
    return [text for text, count in zip(texts, counts.tolist()) if count == 1]


class PieceCounts:
    def __init__(self, content: bytes, whole: tuple[str, ...], newer: str):
        _, self.merger, special = merge_list(content)
        self.whole = dict.fromkeys(whole, 1)
        self.counts = dict(self.whole)
        self.splitter = Splitter(SPLIT, newer)
        self.strings = special
        self.special = regex.compile("|".join(map(regex.escape, special)) or "(?!)")

    def of(self, texts: list[str]) -> list[int]:
        if len(self.counts) > CACHED_PIECES + len(self.whole):
            self.counts = dict(self.whole)
        parts = [self.special.split(text) if self.holds_special(text) else [text] for text in texts]
        pieces = [list(chain.from_iterable(map(self.splitter.pieces, found))) for found in parts]
        new = list(set(chain.from_iterable(pieces)).difference(self.counts))
        self.counts.update(zip(new, self.merger.merge([p.encode() for p in new])[1].tolist()))
        return [len(part) - 1 + sum(map(self.counts.__getitem__, found)) for part, found in zip(parts, pieces)]

    def holds_special(self, text: str) -> bool:
        return any(string in text for string in self.strings)


@lru_cache(maxsize=2)
def _counter(content: bytes, whole: tuple[str, ...], newer: str) -> PieceCounts:
    return PieceCounts(content, whole, newer)


class TokenCounter:
    """Counts tokens as the tokenizer in a JSON file gives them.

    Special strings inside a text count as one token each; none are added. A
    null text counts as empty and has no tokens.
    """

    def __init__(self, spark: SparkSession, path: str):
        content = read_bytes(path)
        self.vocabulary = spark.sparkContext.broadcast(
            (content, tuple(whole_tokens(content)), letters_unknown_to_json(content))
        )

    def count(self, text: str | Column) -> Column:
        """The number of tokens of a text column, as bigint."""
        vocabulary = self.vocabulary

        @F.arrow_udf("bigint")
        def counted(texts: pa.Array) -> pa.Array:
            counter = _counter(*vocabulary.value)
            return pa.array([n for group in text_groups(texts) for n in counter.of(group)], pa.int64())

        return counted(text)
