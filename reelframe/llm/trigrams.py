"""Which trigrams a text must contain for a regular expression to match it.

A pattern becomes a list of alternatives; each alternative is a set of
trigrams that all have to occur. An empty set says that some match needs no
trigram at all, so that the index cannot help and texts are scanned in full.
"""

from __future__ import annotations

import re

# Where a pattern has more alternatives than this, the parts that multiply
# them are treated as arbitrary text: the query gets weaker but stays right.
MAX_ALTERNATIVES = 64
MAX_CLASS = 6

# An alternative is a tuple of literal runs with arbitrary text between them.
ANYTHING = [("", "")]


def _joined(left: list[tuple], right: list[tuple]) -> list[tuple]:
    if len(left) * len(right) > MAX_ALTERNATIVES:
        right = ANYTHING
    return list(dict.fromkeys((*a[:-1], a[-1] + b[0], *b[1:]) for a in left for b in right))


def _class_members(items: list) -> list[str] | None:
    members: list[str] = []
    for kind, value in items:
        if str(kind) == "LITERAL":
            members.append(chr(value))
        elif str(kind) == "RANGE" and value[1] - value[0] < MAX_CLASS:
            members.extend(map(chr, range(value[0], value[1] + 1)))
        else:
            return None
    return members if len(members) <= MAX_CLASS else None


def _runs(parsed) -> list[tuple]:
    found: list[tuple] = [("",)]
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            part = [(chr(value).lower(),)]
        elif kind == "IN" and (members := _class_members(value)):
            part = [(c.lower(),) for c in members]
        elif kind == "SUBPATTERN":
            part = _runs(value[-1])
        elif kind == "BRANCH":
            part = [run for branch in value[1] for run in _runs(branch)]
        elif kind in ("AT", "ASSERT", "ASSERT_NOT"):
            continue
        elif kind in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            least, most, item = value
            if least == 0:
                part = [("",), *_runs(item)] if most == 1 else ANYTHING
            else:
                part = _runs(item) if most == 1 else _joined(_runs(item), ANYTHING)
        else:
            part = ANYTHING
        found = _joined(found, part)
    return found


def required_trigrams(pattern: str) -> list[frozenset[str]]:
    """The alternatives of `pattern`, lower-cased, without those that another one implies."""
    alternatives = {
        frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2))
        for runs in _runs(re._parser.parse(pattern))
    }
    return sorted((a for a in alternatives if not any(b < a for b in alternatives)), key=sorted)
