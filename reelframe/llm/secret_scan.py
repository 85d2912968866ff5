"""Find credentials in texts with a trigram index and regular expressions.

Each rule's pattern is turned into the trigrams that any match must contain.
An inverted index lists the documents of each such trigram; intersecting its
postings leaves the candidates of a rule, and only those are matched against
the pattern. Rules without mandatory trigrams, such as bare hexadecimal keys,
scan every text. Everything runs in built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.text import let, running, span_list, whole
from reelframe.llm.trigrams import required_trigrams

SPAN = "array<struct<start: int, rank: int, kind: string, end: int>>"


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of `pattern` whose `group` has `min_chars` or more."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_chars=20),
    # Shorter runs fail anyway, and this way they are never listed.
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Widely documented shapes of keys and tokens.
TOKEN_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("payment", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,100}:[^\s/:@]{1,100}@(?=[A-Za-z0-9])"),
)
RULES = BASE_RULES + TOKEN_RULES


def trigram_postings(docs: DataFrame, trigrams: Sequence[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The inverted index (trigram, doc_id) of the given lower-case trigrams."""
    present = let(
        F.lower(whole(text_col)),
        lambda text: F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams])),
    )
    return docs.select(F.explode(present).alias("trigram"), F.col(id_col).alias("doc_id"))


def candidates(docs: DataFrame, rules: Sequence[Rule], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, kinds): the indexed rules that may match each document.

    A document is a candidate when one alternative of the rule has all its
    trigrams there. The postings of a document come from one row, so they are
    counted before the shuffle.
    """
    needs = [
        (trigram, f"{rule.kind} {i}", rule.kind, len(alternative))
        for rule in rules
        for i, alternative in enumerate(required_trigrams(rule.pattern))
        for trigram in sorted(alternative)
    ]
    terms = docs.sparkSession.createDataFrame(needs, "trigram string, alternative string, kind string, needed int")
    postings = trigram_postings(docs, sorted({n[0] for n in needs}), id_col, text_col).distinct()
    return (
        postings.join(F.broadcast(terms), "trigram")
        .groupBy("doc_id", "alternative", "kind", "needed")
        .count()
        .where(F.col("count") == F.col("needed"))
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _matches(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's spans, with offsets in code points.

    Splitting at the pattern gives the text between matches, so offsets are
    running sums of lengths.
    """

    def placed(hits: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(hits))
        ends = running(F.zip_with(gaps, hits, lambda gap, hit: F.length(gap) + F.length(hit)), lambda a, b: a + b)

        def span(hit: Column, end: Column) -> Column:
            measured = hit if rule.group == 0 else F.regexp_extract(hit, rule.pattern, rule.group)
            found = F.struct(
                (end - F.length(hit)).alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end")
            )
            return F.when(F.length(measured) >= rule.min_chars, found)

        return F.when(F.size(hits) > 0, F.array_compact(F.zip_with(hits, ends, span)))

    found = let(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), placed)
    return F.coalesce(found.cast(SPAN), F.array().cast(SPAN))


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    spans_col: str = "_secrets",
) -> DataFrame:
    """`docs` with a column `spans_col`: the spans (start, rank, kind, end) of all rules.

    Offsets count code points and ends are exclusive. Rank is the position of
    the rule in `rules`. Spans of different rules may overlap. A null or empty
    text has no spans, repeated rows are scanned one by one, and rows that
    share an id share their candidates, which changes no match. No rows give
    no rows. A column that is already called `spans_col` is replaced.
    """
    indexed = [r for r in rules if all(required_trigrams(r.pattern))]
    found = candidates(docs, indexed, id_col, text_col).select(F.col("doc_id").alias("_candidate"), F.col("kinds").alias("_kinds"))
    text = whole(docs[text_col])
    spans = [
        F.when(F.array_contains(found["_kinds"], rule.kind), _matches(text, rule, rank)).otherwise(F.array().cast(SPAN))
        if rule in indexed
        else _matches(text, rule, rank)
        for rank, rule in enumerate(rules)
    ]
    return docs.join(found, docs[id_col].eqNullSafe(found["_candidate"]), "left").select(
        *[docs[c] for c in docs.columns if c.lower() != spans_col.lower()], F.array_sort(F.concat(*spans)).alias(spans_col)
    )


def spans_of_kind(spans: str | Column, *kinds: str) -> Column:
    """The spans of the given kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def mask_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """`text` with every span replaced by `mask`; overlapping spans share one mask.

    Spans are worked off in blocks of about the square root of their number, each
    on its own part of the text, so that long texts aren't copied for every span.
    """
    width = F.greatest(F.ceil(F.sqrt(F.size(spans))).cast("int"), F.lit(1))

    def state(at: Column, rest: Column, out: Column) -> Column:
        """How far the text is done, what is left of the block's part, and the masked text."""
        return F.struct(at.alias("at"), rest.alias("rest"), out.alias("out"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(done["rest"], F.lit(1), F.greatest(span["start"] - done["at"], F.lit(0)))
        first = (span["start"] >= done["at"]) | (done["at"] == 0)
        at = F.greatest(done["at"], span["end"])
        rest = F.substring(done["rest"], at - done["at"] + 1, F.length(done["rest"]))
        return state(at, rest, F.concat(done["out"], gap, F.when(first, F.lit(mask)).otherwise(F.lit(""))))

    def block(blocks: Column, start: Column) -> Column:
        at = F.element_at(blocks, -1)["at"]
        last = F.get(spans, F.least(start + width, F.size(spans) + 1) - 2)["start"]
        part = F.substring(text, at + 1, F.greatest(last - at, F.lit(0)))
        return F.array_append(blocks, F.aggregate(F.slice(spans, start, width), state(at, part, F.lit("")), step))

    def joined(blocks: Column) -> Column:
        rest = F.substring(text, F.element_at(blocks, -1)["at"] + 1, F.length(text))
        return F.concat(F.array_join(F.transform(blocks, lambda b: b["out"]), ""), rest)

    none = F.array(state(F.lit(0), F.lit(""), F.lit(""))).cast("array<struct<at: int, rest: string, out: string>>")
    starts = F.sequence(F.lit(1), F.greatest(F.size(spans), F.lit(1)), width)
    return F.when(F.size(spans) > 0, F.aggregate(starts, none, block, joined)).otherwise(text)


def secret_spans(spans: str | Column) -> Column:
    """Spans as `kind:start:end`, comma-joined."""
    return span_list(F.col(spans) if isinstance(spans, str) else spans)
