"""Scalar column expressions shared by the loaders and the reports.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = "\\N"

# Anchors are \A and \z: Java's "$" also matches before a final line
# terminator, which would let "a\t\r" lose its tab. White space is the ASCII
# set space, tab, line feed, vertical tab, form feed and carriage return.
_WS = r"[ \t\n\x0B\f\r]"
_INT_PATTERN = rf"\A{_WS}*[+-]?[0-9]+{_WS}*\z"
_DECIMAL_PATTERN = rf"\A{_WS}*[+-]?[0-9]+(\.[0-9]+)?{_WS}*\z"
_EDGE_SPACE = rf"\A{_WS}+|{_WS}+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decade_of(year: str | Column) -> Column:
    """Round a year down to its decade (1994 -> 1990, -5 -> -10)."""
    y = col(year)
    return (y - F.pmod(y, F.lit(10))).cast("int")


def in_ranges(year: str | Column, ranges: Sequence[tuple[int, int]]) -> Column:
    """True when the year lies in any of the inclusive ranges."""
    y = col(year)
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | y.between(lo, hi)
    return cond


def period_weight(year: str | Column, earlier: tuple[int, int], later: tuple[int, int]) -> Column:
    """-1 in the earlier period, +1 in the later one, null elsewhere."""
    y = col(year)
    return F.when(y.between(*earlier), F.lit(-1)).when(y.between(*later), F.lit(1))


def empty_string_array() -> Column:
    return F.array().cast("array<string>")


def array_or_empty(c: str | Column) -> Column:
    """A null list counts as an empty one."""
    return F.coalesce(col(c), empty_string_array())


def nonempty_elements(c: str | Column) -> Column:
    """Elements of a list that are real ids: not null and not the empty string."""
    return F.filter(array_or_empty(c), lambda x: x.isNotNull() & (x != F.lit("")))


def tenths(rating: str | Column) -> Column:
    """A DECIMAL(3,1) rating as an exact integer number of tenths."""
    return (col(rating) * F.lit(10)).cast("long")


def exact_ratio(numerator_tenths: Column, denominator: Column) -> Column:
    """numerator / (10 * denominator) as one correctly rounded double; null on 0."""
    den = (denominator.cast("long") * F.lit(10)).cast("double")
    return F.when(denominator != 0, numerator_tenths.cast("double") / den)


# --- dump field parsing ---------------------------------------------------


def null_marker(field: Column) -> Column:
    """A field equal to \\N is null; any other value is kept verbatim."""
    return F.when(field != F.lit(NULL_MARKER), field)


def strip_edges(field: Column) -> Column:
    return F.regexp_replace(field, _EDGE_SPACE, "")


def is_integer_text(field: Column) -> Column:
    """Optional surrounding white space, optional sign, digits, 32-bit range."""
    return field.rlike(_INT_PATTERN) & strip_edges(field).try_cast("int").isNotNull()


def parse_integer(field: Column) -> Column:
    return strip_edges(field).try_cast("int")


def is_rating_text(field: Column) -> Column:
    """A decimal number that, rounded half up to one decimal, fits DECIMAL(3,1)."""
    return field.rlike(_DECIMAL_PATTERN) & parse_rating(field).isNotNull()


def parse_rating(field: Column) -> Column:
    return strip_edges(field).try_cast("decimal(3,1)")


def split_list(field: Column) -> Column:
    """Comma list: trailing commas dropped, all-commas -> [], empty -> ['']."""
    trimmed = F.regexp_replace(field, r",+\z", "")
    return (
        F.when(field.isNull(), F.lit(None).cast("array<string>"))
        .when(field == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), empty_string_array())
        .otherwise(F.split(trimmed, ",", -1))
    )


def split_fields(line: Column) -> Column:
    """Drop trailing tab characters, then split on every tab."""
    return F.split(F.regexp_replace(line, r"\t+\z", ""), "\t", -1)


def format_list(c: str | Column) -> Column:
    """Inverse of split_list for export: elements joined by commas, null as \\N."""
    return F.coalesce(F.array_join(col(c), ","), F.lit(NULL_MARKER))


def format_scalar(c: str | Column) -> Column:
    return F.coalesce(col(c).cast("string"), F.lit(NULL_MARKER))
