"""Find e-mail and IP addresses, card and phone numbers in texts.

Fixed rules find the usual forms. A model of whole spans adds the forms that
people write instead, such as phone numbers without a country code or spelled
out e-mail addresses. It learns from the corpus itself: spans found by the
rules, as they stand and rewritten in those other forms.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.span_model import Span, SpanModel, luhn

KINDS = ("email", "ip", "card", "phone")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# What the rules may have missed: many digits close together, or an address.
HINT = re.compile(r"(?:[0-9][^0-9\n]{0,3}){6}[0-9]|@|[(\[]at[)\]]|\x20at\x20[^\s]+\x20dot\x20")
REACH = 40
# Longer stretches of text are read in parts, which bounds the memory for candidates.
PART = 1000


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of LOCAL @ DOMAIN, from left to right.

    Looking at each @ avoids trying every letter of a long run as a beginning.
    """
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text[start - 1]):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", at + 1)


def rule_spans(text: str) -> list[Span]:
    """The spans (start, end, kind) that the fixed rules find."""
    spans = [(a, b, "email") for a, b in _emails(text)]
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            spans.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((*m.span(), "card"))
    for m in PHONE.finditer(text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append((*m.span(), "phone"))
    return spans


class Covered:
    """The parts of a text that lie in spans, searched by bisection."""

    def __init__(self, spans: Iterable[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end, _ in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def touches(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start

    def gaps(self, length: int) -> Iterator[tuple[int, int]]:
        """The parts of a text of this length that lie between the spans."""
        return zip([0, *self.ends], [*self.starts, length])


def _trimmed(text: str, start: int, a: int, b: int, stop: int) -> tuple[int, int]:
    """The stretch from start to stop around a and b, cut at blanks where there are some."""
    first, last = text.find(" ", start, a), text.rfind(" ", b, stop)
    return first if start and first >= 0 else start, last if stop < len(text) and last >= 0 else stop


def _surroundings(text: str, hints: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Stretches of text that hold every hint with what is around it; overlapping ones become one."""
    groups: list[list[int]] = []
    for a, b in hints:
        if groups and a - REACH <= groups[-1][1] + REACH:
            groups[-1][1] = b
        else:
            groups.append([a, b])
    for a, b in groups:
        yield _trimmed(text, max(0, a - REACH), a, b, min(len(text), b + REACH))


def _short_samples(text: str, hints: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Short separate stretches around hints to learn from; not every hint gets one."""
    end = 0
    for a, b in hints:
        start, stop = max(end, a - REACH), min(len(text), b + REACH)
        if a < end:
            continue
        start, end = _trimmed(text, start, a, b, stop)
        yield start, end


def _read(text: str, start: int, stop: int, model: SpanModel) -> Iterator[Span]:
    """The model's spans in a stretch of text.

    Parts of a long stretch overlap, and a span counts where the part shows
    what is around it.
    """
    settled = start
    while True:
        end = min(stop, start + PART)
        border = end if end == stop else end - 2 * REACH
        for a, b, kind in model.find(text[start:end]):
            if settled <= start + a < border:
                settled = start + b
                yield start + a, start + b, kind
        if end == stop:
            return
        settled = max(settled, border)
        start = settled - 2 * REACH


def added_spans(text: str, ruled: list[Span], model: SpanModel) -> list[Span]:
    """The spans that the model adds beside those of the rules.

    Each gap between ruled spans is read by itself, so that neither a hint nor
    a span can begin in a ruled one and hide the value next to it.
    """
    found = []
    for begin, end in Covered(ruled).gaps(len(text)):
        gap = text[begin:end]
        for start, stop in _surroundings(gap, [m.span() for m in HINT.finditer(gap)]):
            found.extend((begin + a, begin + b, kind) for a, b, kind in _read(gap, start, stop, model))
    return found


def _other_forms(value: str, kind: str, rng: random.Random) -> tuple[str, bool]:
    """The value in another form, and whether that still is personal data."""
    digits = re.sub("[^0-9]", "", value)
    if kind == "email":
        at, dot = rng.choice(((" at ", " dot "), (" (at) ", " (dot) "), ("(at)", "."), (" [at] ", " [dot] ")))
        name, domain = value.split("@")
        return name + at + domain.replace(".", dot), True
    if kind == "phone" and len(digits) >= 10:
        area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
        forms = (f"({area}) {office}-{line}", f"{area}-{office}-{line}", f"{area}.{office}.{line}", f"1-{area}-{office}-{line}")
        # Plain numbers, amounts and times look alike but mean nothing.
        others = (digits[-10:], f"{int(digits[-10:]):,}", f"20{digits[-2:]}-{digits[:2]}-{digits[2:4]} {digits[4:6]}:{digits[6:8]}")
        return (rng.choice(forms), True) if rng.random() < 0.6 else (rng.choice(others), False)
    if kind == "card":
        separator = rng.choice("./")
        return separator.join(digits[i : i + 4] for i in range(0, len(digits), 4)), True
    return value, True


def examples(text: str, rng: random.Random) -> Iterator[tuple[str, list[Span]]]:
    """Labelled stretches of a text, each as it stands and with its first span rewritten."""
    spans = sorted(rule_spans(text))
    for start, stop in _short_samples(text, [m.span() for m in HINT.finditer(text)]):
        inside = [(a - start, b - start, k) for a, b, k in spans if start <= a and b <= stop]
        part = text[start:stop]
        yield part, inside
        if inside and not Covered(inside[1:]).touches(*inside[0][:2]):
            a, b, kind = inside[0]
            form, personal = _other_forms(part[a:b], kind, rng)
            moved = len(form) - (b - a)
            rest = [(c + moved, d + moved, k) for c, d, k in inside[1:]]
            yield part[:a] + form + part[b:], [(a, a + len(form), kind)] * personal + rest


def learn(docs: DataFrame, text_col: str = "text", sample: int = 300, stretches: int = 4) -> SpanModel:
    """Fit the model on at most `sample` documents that hold digits or an @.

    Of each, at most `stretches` labelled stretches are drawn from the whole
    text. Without any there is nothing to learn, and the model adds no spans.
    """

    @F.arrow_udf("array<struct<text: string, spans: array<struct<start: int, end: int, kind: string>>>>")
    def drawn(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            rng = random.Random(len(text.as_py()))
            found = list(examples(text.as_py(), rng))
            chosen = rng.sample(found, min(stretches, len(found)))
            rows.append([{"text": t, "spans": [{"start": a, "end": b, "kind": k} for a, b, k in spans]} for t, spans in chosen])
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
        return pa.array(rows, pa.list_(pa.struct([("text", pa.string()), ("spans", pa.list_(span))])))

    hinted = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike(r"@|\+[0-9]|[0-9]{4}[ -]?[0-9]{4}"))
    labelled = hinted.limit(sample).select(F.inline(drawn("text"))).collect()
    return SpanModel(KINDS).fit([(row["text"], [tuple(span) for span in row["spans"]]) for row in labelled])


def personal_spans(text: str | Column, model: SpanModel) -> Column:
    """The spans of a text column, ordered by start and kind, as array<struct<kind, start, end, ruled>>.

    Offsets count code points and ends are exclusive. `ruled` tells the spans of
    the fixed rules from those that the model adds; these never overlap a
    ruled one. A null or empty text has none.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, ruled: boolean>>")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            text = value.as_py() or ""
            ruled = rule_spans(text)
            spans = [(*s, True) for s in ruled] + [(*s, False) for s in added_spans(text, ruled, model)]
            spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
            rows.append([{"kind": k, "start": a, "end": b, "ruled": r} for a, b, k, r in spans])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("ruled", pa.bool_())])
        return pa.array(rows, pa.list_(kind))

    return found(text)
