"""Validate and type the positional tab-separated dump lines.

A line is split after dropping trailing tabs; a field equal to \\N is null.
Each source has a fixed field list; a line is valid when it has exactly that
many fields, its required fields are not null and its numbers parse. The
first failed check names the reason: 'field_count', 'null_required' or
'bad_number'. Validation is a column expression, so it runs inside the scan
stage with no Python and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions import columns as C

OK = "ok"
FIELD_COUNT = "field_count"
NULL_REQUIRED = "null_required"
BAD_NUMBER = "bad_number"
UNKNOWN_SOURCE = "unknown_source"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "str", "int", "rating" or "list"
    required: bool = False


# The field lists of the four dump files, in file order.
SPECS: dict[str, tuple[Field, ...]] = {
    "title.basics": (
        Field("tconst", "str", True),
        Field("titleType", "str"),
        Field("primaryTitle", "str"),
        Field("originalTitle", "str"),
        Field("isAdult", "int", True),
        Field("startYear", "int"),
        Field("endYear", "int"),
        Field("runtimeMinutes", "int"),
        Field("genres", "list"),
    ),
    "title.ratings": (
        Field("tconst", "str", True),
        Field("averageRating", "rating", True),
        Field("numVotes", "int", True),
    ),
    "title.crew": (
        Field("tconst", "str", True),
        Field("directors", "list"),
        Field("writers", "list"),
    ),
    "name.basics": (
        Field("nconst", "str", True),
        Field("primaryName", "str"),
        Field("birthYear", "int"),
        Field("deathYear", "int"),
        Field("primaryProfession", "list"),
        Field("knownForTitles", "list"),
    ),
}

FIELDS = "_fields"


def _raw(i: int) -> Column:
    return C.null_marker(F.get(F.col(FIELDS), i))


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the split fields as one array column, computed once per line.

    The array is produced by a one-element generator: a filter on the verdict
    cannot be pushed below a generator, so Catalyst does not inline the split
    into each of the many field checks (measured 4x faster than a plain
    projection on the sample dumps).
    """
    return lines.select("*", F.explode(F.array(C.split_fields(F.col(line_col)))).alias(FIELDS))


def spec_verdict(source: str) -> Column:
    """Verdict of one line against the spec of `source`; needs with_fields."""
    spec = SPECS[source]
    required = [_raw(i).isNull() for i, f in enumerate(spec) if f.required]
    bad = []
    for i, f in enumerate(spec):
        if f.kind == "int":
            bad.append(_raw(i).isNotNull() & ~C.is_integer_text(_raw(i)))
        elif f.kind == "rating":
            bad.append(_raw(i).isNotNull() & ~C.is_rating_text(_raw(i)))

    def any_of(conds):
        out = F.lit(False)
        for c in conds:
            out = out | c
        return out

    return (
        F.when(F.size(F.col(FIELDS)) != len(spec), F.lit(FIELD_COUNT))
        .when(any_of(required), F.lit(NULL_REQUIRED))
        .when(any_of(bad), F.lit(BAD_NUMBER))
        .otherwise(F.lit(OK))
    )


def verdict(source_col: str = "source") -> Column:
    """Verdict of each line against its own source's spec; needs with_fields."""
    out = None
    for source in SPECS:
        cond = F.col(source_col) == F.lit(source)
        out = F.when(cond, spec_verdict(source)) if out is None else out.when(cond, spec_verdict(source))
    return out.otherwise(F.lit(UNKNOWN_SOURCE))


def typed_columns(source: str) -> list[Column]:
    """The typed fields of a valid line of `source`; needs with_fields."""
    out = []
    for i, f in enumerate(SPECS[source]):
        raw = _raw(i)
        if f.kind == "str":
            value = raw
        elif f.kind == "int":
            value = C.parse_integer(raw)
        elif f.kind == "rating":
            value = C.parse_rating(raw)
        else:
            value = C.split_list(raw)
        out.append(value.alias(f.name))
    return out


def annotate(lines: DataFrame) -> DataFrame:
    """All dump lines with a `verdict` column, checked against their source."""
    return with_fields(lines).withColumn("verdict", verdict()).drop(FIELDS)


def quarantine_rows(lines: DataFrame) -> DataFrame:
    """(line_id, source, file, line_no, reason, line) of every invalid line."""
    return (
        annotate(lines)
        .where(F.col("verdict") != F.lit(OK))
        .select("line_id", "source", "file", "line_no", F.col("verdict").alias("reason"), "line")
    )


def verdict_counts(lines: DataFrame) -> DataFrame:
    """(source, verdict, lines, distinct_lines) over every delivered copy."""
    return (
        annotate(lines)
        .groupBy("source", "verdict")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("file", "line_no").alias("distinct_lines"),
        )
    )


def parse_source(lines: DataFrame, source: str, mode: str = "quarantine", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed rows of the valid lines of one source.

    mode 'quarantine' leaves invalid lines out; mode 'fail' makes the first
    invalid line that a task meets raise an error, so an action over the
    result (such as writing it) fails and commits nothing.
    """
    if mode not in ("quarantine", "fail"):
        raise ValueError("mode must be 'quarantine' or 'fail'")
    own = with_fields(lines.where(F.col("source") == F.lit(source)))
    check = spec_verdict(source)
    if mode == "fail":
        guard = F.when(check == F.lit(OK), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit(f"invalid {source} line ("), check, F.lit("): "), F.col("line")))
        )
        valid = own.where(guard)
    else:
        valid = own.where(check == F.lit(OK))
    return valid.select(*[F.col(k) for k in keep], *typed_columns(source))


def parse_text_lines(text: DataFrame, source: str, mode: str = "fail") -> DataFrame:
    """Typed rows of a plain text file of one source (spark.read.text output)."""
    lines = text.select(F.lit(source).alias("source"), F.col("value").alias("line"))
    return parse_source(lines, source, mode, keep=())
