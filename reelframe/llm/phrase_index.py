"""Find passages of a benchmark in a corpus with a positional inverted index.

The index stores, for every occurrence of a benchmark term in the corpus, the
document and the position: the term's postings. A passage is looked up from its
rarest term on: each posting of that term proposes a place for the passage, and
only places stay where the postings of its other terms, shifted by their offsets
in the passage, meet. So the long lists of frequent terms are only asked about
the few places that are left.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.llm.tables import stored
from reelframe.llm.text import whole

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# ASCII characters that are neither letters nor digits.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def terms_of(text: str | Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    plain = F.translate(whole(text), CAPITALS + SEPARATORS, CAPITALS.lower() + " " * len(SEPARATORS))
    return F.array_remove(F.split(plain, " ", -1), "")


def passages_of(terms: Column, window: int) -> Column:
    """Every `window` consecutive terms; all terms where there are fewer, nothing where there are none."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(terms) - window + 1, F.lit(1)))
    return F.when(F.size(terms) > 0, F.transform(starts, lambda start: F.slice(terms, start, F.lit(window))))


@dataclass(frozen=True)
class PositionalIndex:
    """Postings (doc, position, term) of some terms in all documents.

    `documents` has one row per document: doc (the index's own number), id and
    n_terms. `terms` numbers the terms.
    """

    postings: DataFrame
    documents: DataFrame
    terms: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, words: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> PositionalIndex:
        """Index where the terms in `words` (word) occur in `docs`."""
        # The empty word ends each document, so that its position tells the length.
        end = words.sparkSession.range(1).select(F.lit("").alias("word"))
        numbered = words.select("word").distinct().unionByName(end).withColumn("term", F.monotonically_increasing_id())
        terms = stored(numbered, "index_terms")
        texts = docs.select(
            F.monotonically_increasing_id().alias("doc"), F.col(id_col).alias("id"), terms_of(text_col).alias("words")
        )
        every = texts.select("doc", "id", F.posexplode(F.array_append("words", F.lit(""))).alias("position", "word"))
        ends = F.col("word") == ""
        listed = stored(
            every.join(terms, "word").select(
                "doc", "position", F.when(~ends, F.col("term")).alias("term"), F.when(ends, F.col("id")).alias("id"), ends.alias("ends")
            ),
            "index_postings",
        )
        return cls(
            listed.where(~F.col("ends")).select("doc", "position", "term"),
            listed.where("ends").select("doc", "id", F.col("position").cast("long").alias("n_terms")),
            terms,
        )

    def find(self, passages: DataFrame, slack: int = 0) -> DataFrame:
        """(doc, passage, begin, end): where `passages` (passage, words) occur, end exclusive.

        With `slack`, each term may lie that many positions away from its place
        beside the rarest one; begin and end then span the terms found.
        """
        counts = self.postings.groupBy("term").agg(F.count("*").alias("n")).join(self.terms, "term")
        offsets = passages.select("passage", F.size("words").alias("size"), F.posexplode("words").alias("offset", "word"))
        by_rarity = Window.partitionBy("passage").orderBy("n", "offset")
        ranked = offsets.join(counts, "word").withColumn("rank", F.row_number().over(by_rarity))
        # A passage with a term that no document has can't occur.
        complete = F.count("*").over(Window.partitionBy("passage")) == F.col("size")
        plan = stored(ranked.withColumn("complete", complete).where("complete").drop("complete", "word", "n"), "index_lookups")

        places = self.postings.join(plan.where("rank = 1"), "term").select(
            "doc", "passage", (F.col("position") - F.col("offset")).alias("start")
        )
        shifts = F.explode(F.sequence(F.lit(-slack), F.lit(slack)))
        # The two rarest terms leave few places to try with all terms.
        for asked in (F.least(F.lit(2), F.col("size")), F.col("size")):
            lookups = plan.where(F.col("rank") <= asked)
            expected = places.join(lookups, "passage").select(
                "doc", "passage", "start", "term", "offset", asked.alias("asked"), shifts.alias("shift")
            )
            expected = expected.withColumn("position", F.col("start") + F.col("offset") + F.col("shift")).drop("shift")
            lists = self.postings.join(lookups.select("term").distinct(), "term", "left_semi")
            met = stored(expected, "index_places").join(lists, ["doc", "position", "term"])
            places = (
                met.groupBy("doc", "passage", "start", "asked")
                .agg(
                    F.count_distinct("offset").alias("n") if slack else F.count("*").alias("n"),
                    F.min("position").alias("begin"),
                    (F.max("position") + 1).alias("end"),
                )
                .where("n = asked")
            )
        return places.select("doc", "passage", "begin", "end")


def contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    slack: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document: how much of it occurs in benchmark items.

    A passage is `window` consecutive terms of an item, or all terms of a shorter
    one. Columns: the document's id, n_terms, n_hit (terms inside a passage) and
    items (ids of items with passages in the document, as strings in ascending
    order).

    Null and blank texts have no terms and match nothing. Rows that share an id
    are judged each for itself. Items with the same id count once, and items
    without one mark terms but aren't listed. Without documents there are no
    rows; without items nothing is hit. Other columns are ignored.
    """
    passages = items.select(
        F.col(item_col).cast("string").alias("item"), F.explode(passages_of(terms_of(item_text_col), window)).alias("words")
    ).distinct()
    # Items can share passages, which are looked up once.
    distinct = stored(passages.select("words").distinct().withColumn("passage", F.monotonically_increasing_id()), "passages")
    index = PositionalIndex.build(docs, distinct.select(F.explode("words").alias("word")), id_col, text_col)
    found = stored(index.find(distinct, slack), "index_matches")

    covered = found.select("doc", "begin", "end").distinct()
    hit = (
        covered.select("doc", F.explode(F.sequence("begin", F.col("end") - 1)).alias("position"))
        .distinct()
        .groupBy("doc")
        .agg(F.count("*").alias("n_hit"))
    )
    owners = passages.join(distinct, "words").select("passage", "item")
    listed = (
        found.select("doc", "passage").distinct().join(owners, "passage").select("doc", "item").distinct()
        .groupBy("doc").agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    nothing = F.array().cast("array<string>")
    return (
        index.documents.join(hit, "doc", "left")
        .join(listed, "doc", "left")
        .select(
            F.col("id").alias(id_col),
            "n_terms",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", nothing).alias("items"),
        )
    )
