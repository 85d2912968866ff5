"""Schemas of the four catalog tables and of the raw dump lines.

Each catalog table mirrors one positional, tab-separated dump file; the field
order here is the order of the fields in the file.
"""

from __future__ import annotations

from pyspark.sql import types as T

_STR = T.StringType()
_INT = T.IntegerType()
_LIST = T.ArrayType(T.StringType(), containsNull=True)

TITLE_BASICS = T.StructType(
    [
        T.StructField("tconst", _STR, False),
        T.StructField("titleType", _STR),
        T.StructField("primaryTitle", _STR),
        T.StructField("originalTitle", _STR),
        T.StructField("isAdult", _INT, False),
        T.StructField("startYear", _INT),
        T.StructField("endYear", _INT),
        T.StructField("runtimeMinutes", _INT),
        T.StructField("genres", _LIST),
    ]
)

TITLE_RATINGS = T.StructType(
    [
        T.StructField("tconst", _STR, False),
        T.StructField("averageRating", T.DecimalType(3, 1), False),
        T.StructField("numVotes", _INT, False),
    ]
)

TITLE_CREW = T.StructType(
    [
        T.StructField("tconst", _STR, False),
        T.StructField("directors", _LIST),
        T.StructField("writers", _LIST),
    ]
)

NAME_BASICS = T.StructType(
    [
        T.StructField("nconst", _STR, False),
        T.StructField("primaryName", _STR),
        T.StructField("birthYear", _INT),
        T.StructField("deathYear", _INT),
        T.StructField("primaryProfession", _LIST),
        T.StructField("knownForTitles", _LIST),
    ]
)

DUMP_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("source", _STR, False),
        T.StructField("file", _STR, False),
        T.StructField("snapshot_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("line_no", _INT, False),
        T.StructField("line", _STR, False),
    ]
)

CATALOG = {
    "title_basics": TITLE_BASICS,
    "title_ratings": TITLE_RATINGS,
    "title_crew": TITLE_CREW,
    "name_basics": NAME_BASICS,
}

# Dump source name of each catalog table, as written in dump_lines.source.
SOURCE_OF_TABLE = {
    "title_basics": "title.basics",
    "title_ratings": "title.ratings",
    "title_crew": "title.crew",
    "name_basics": "name.basics",
}
TABLE_OF_SOURCE = {source: table for table, source in SOURCE_OF_TABLE.items()}
