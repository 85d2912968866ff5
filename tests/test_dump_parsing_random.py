"""Random dump lines: the Spark validator and typer agree with a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import decimal
import random
import re

from reelframe import schemas
from reelframe.sources import dumps

WS = " \t\n\x0b\f\r"
INT_RE = re.compile(r"[ \t\n\x0b\f\r]*[+-]?[0-9]+[ \t\n\x0b\f\r]*")
DEC_RE = re.compile(r"[ \t\n\x0b\f\r]*[+-]?[0-9]+(\.[0-9]+)?[ \t\n\x0b\f\r]*")


def _null(f):
    return None if f == "\\N" else f


def _int(f):
    if f is None:
        return True, None
    if not INT_RE.fullmatch(f):
        return False, None
    v = int(f.strip(WS))
    return (-(2**31) <= v < 2**31), v


def _rating(f):
    if f is None:
        return True, None
    if not DEC_RE.fullmatch(f):
        return False, None
    v = decimal.Decimal(f.strip(WS)).quantize(decimal.Decimal("0.1"), rounding=decimal.ROUND_HALF_UP)
    return abs(v) < 100, v


def _list(f):
    if f is None:
        return None
    if f == "":
        return [""]
    cut = f.rstrip(",")
    return [] if cut == "" else cut.split(",")


def expected(source, line):
    fields = [_null(x) for x in line.rstrip("\t").split("\t")]
    spec = dumps.SPECS[source]
    if len(fields) != len(spec):
        return "field_count", None
    if any(fields[i] is None for i, f in enumerate(spec) if f.required):
        return "null_required", None
    values = []
    for i, f in enumerate(spec):
        x = fields[i]
        if f.kind == "int":
            ok, v = _int(x)
        elif f.kind == "rating":
            ok, v = _rating(x)
        elif f.kind == "list":
            ok, v = True, _list(x)
        else:
            ok, v = True, x
        if not ok:
            return "bad_number", None
        values.append(v)
    return "ok", tuple(values)


# Made-up field values covering the edge cases of every rule.
_ANY = ["tt0000001", "nm0000002", "movie", "", "\\N", "x1", "Drama,Comedy", "a,,b", ",", "a,b,", '"Quoted', "Ünï"]
_INTS = [" 12 ", "+7", "-3", "12\r", "0", "1995", "007", "\\N", "2147483647", "2147483648", "1 2", "x1"]
_RATINGS = ["8.45", "7", " 6.5 ", "-0.05", "10.0", "99.94", "99.95", "9.", "1.25", ".5", "\\N", "8.0\r"]


def _field(rng, kind):
    if rng.random() < 0.1:
        return rng.choice(_ANY + _INTS + _RATINGS)
    return rng.choice({"int": _INTS, "rating": _RATINGS}.get(kind, _ANY))


def _line(rng, spec):
    kinds = [f.kind for f in spec]
    n = max(0, len(kinds) + rng.choice([0, 0, 0, 0, 0, 0, -1, 1]))
    kinds = (kinds + ["str"])[:n] if n <= len(kinds) + 1 else kinds
    line = "\t".join(_field(rng, k) for k in kinds)
    return line + rng.choice(["", "", "\t", "\t\t", "\r"])


def test_random_lines_match_the_rules(spark):
    rng = random.Random(7)
    when = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    rows, expect = [], {}
    for i in range(1500):
        source = rng.choice(list(dumps.SPECS))
        line = _line(rng, dumps.SPECS[source])
        rows.append((i, source, f"{source}.tsv/2026-10-01/chunk-0", when, when, i, line))
        expect[i] = (source, *expected(source, line))
    for source in dumps.SPECS:
        assert sum(1 for e in expect.values() if e[0] == source and e[1] == "ok") >= 20, source
    lines = spark.createDataFrame(rows, schemas.DUMP_LINES)
    got = {r.line_id: r.verdict for r in dumps.annotate(lines).collect()}
    assert got == {i: e[1] for i, e in expect.items()}
    for source, spec in dumps.SPECS.items():
        typed = {r.line_id: tuple(r)[1:] for r in dumps.parse_source(lines, source).collect()}
        want = {i: e[2] for i, e in expect.items() if e[0] == source and e[1] == "ok"}
        assert typed == want, source
