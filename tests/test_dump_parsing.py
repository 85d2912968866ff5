"""Validation and typing of positional dump lines, on lines written for the test."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from reelframe import schemas
from reelframe.plans import loading
from reelframe.sources import dumps

T = "\t"
SNAP = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def _lines(spark, source, texts):
    rows = [(i, source, f"{source}.tsv/2026-10-01/chunk-0", SNAP, SNAP, i, text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, schemas.DUMP_LINES)


def _verdicts(spark, source, texts):
    df = dumps.annotate(_lines(spark, source, texts))
    return [r.verdict for r in df.orderBy("line_id").collect()]


# Made-up title.basics lines, one per rule.
BASICS = {
    "ok": T.join(["tt0000001", "movie", '"Quoted', "Original", "0", "1995", r"\N", "104", "Drama,Comedy"]),
    "short": T.join(["tt0000001", "movie", "x", "x", "0", "1995", r"\N", "104"]),
    "long": T.join(["tt0000001", "movie", "x", "x", "0", "1995", r"\N", "104", "Drama", "extra"]),
    "blank": "",
    "null_id": T.join([r"\N", "movie", "x", "x", "0", "1995", r"\N", "104", "Drama"]),
    "bad_year": T.join(["tt0000001", "movie", "x", "x", "0", "19x5", r"\N", "104", "Drama"]),
    "huge_year": T.join(["tt0000001", "movie", "x", "x", "0", "99999999999", r"\N", "104", "Drama"]),
    "padded": T.join(["tt0000001", "movie", "x", "x", " 0 ", "+1995", r"\N", "-4", "Drama"]),
    "trailing_tabs": T.join(["tt0000001", "movie", "x", "x", "0", "1995", r"\N", "104", "Drama"]) + T + T,
    "empty_last": T.join(["tt0000001", "movie", "x", "x", "0", "1995", r"\N", "104", ""]),
    "header": T.join(schemas.TITLE_BASICS.fieldNames()),
}


def test_basics_verdicts(spark):
    got = dict(zip(BASICS, _verdicts(spark, "title.basics", list(BASICS.values()))))
    assert got == {
        "ok": "ok",
        "short": "field_count",
        "long": "field_count",
        "blank": "field_count",
        "null_id": "null_required",
        "bad_year": "bad_number",
        "huge_year": "bad_number",
        "padded": "ok",
        "trailing_tabs": "ok",
        "empty_last": "field_count",
        "header": "bad_number",
    }


def test_basics_values_are_verbatim(spark):
    line = T.join(["tt0000009", "", '"Half', "Ünïcode 名前", "1", r"\N", "2001", "0", "a,,b"])
    row = dumps.parse_source(_lines(spark, "title.basics", [line]), "title.basics").first()
    assert (row.titleType, row.primaryTitle, row.originalTitle) == ("", '"Half', "Ünïcode 名前")
    assert (row.isAdult, row.startYear, row.endYear, row.runtimeMinutes) == (1, None, 2001, 0)
    assert row.genres == ["a", "", "b"]


@pytest.mark.parametrize(
    "field,expected",
    [("a,b,", ["a", "b"]), ("a,,b", ["a", "", "b"]), (",", []), (",,,", []), ("", [""]), (r"\N", None), (" a ", [" a "])],
)
def test_list_fields(spark, field, expected):
    line = T.join(["tt0000001", field, "nm0000001"])
    row = dumps.parse_source(_lines(spark, "title.crew", [line]), "title.crew").first()
    assert row.directors == expected


def test_ratings_rules(spark):
    texts = [
        T.join(["tt1", "8.45", "100"]),
        T.join(["tt2", " 7 ", "12\r"]),
        T.join(["tt3", "99.95", "1"]),
        T.join(["tt4", "8.", "1"]),
        T.join(["tt5", r"\N", "1"]),
        T.join(["tt6", "-0.05", "-3"]),
        T.join(["tt7", "8.0", "2147483648"]),
    ]
    assert _verdicts(spark, "title.ratings", texts) == ["ok", "ok", "bad_number", "bad_number", "null_required", "ok", "bad_number"]
    rows = dumps.parse_source(_lines(spark, "title.ratings", texts), "title.ratings").orderBy("line_id").collect()
    assert [(r.tconst, r.averageRating, r.numVotes) for r in rows] == [
        ("tt1", decimal.Decimal("8.5"), 100),
        ("tt2", decimal.Decimal("7.0"), 12),
        ("tt6", decimal.Decimal("-0.1"), -3),
    ]


def test_crew_header_is_data(spark):
    assert _verdicts(spark, "title.crew", [T.join(["tconst", "directors", "writers"])]) == ["ok"]


def test_fail_mode_raises_even_for_unselected_fields(spark, scratch):
    texts = [BASICS["ok"], BASICS["bad_year"]]
    lines = _lines(spark, "title.basics", texts)
    with pytest.raises(Exception, match="invalid title.basics line"):
        loading.load_table(spark, lines, "title_basics", scratch, mode="fail")
    ok_only = _lines(spark, "title.basics", [BASICS["ok"]])
    assert loading.load_table(spark, ok_only, "title_basics", scratch, mode="fail").count() == 1


def test_failed_load_publishes_nothing(spark, scratch):
    lines = _lines(spark, "title.basics", [BASICS["ok"], BASICS["short"]])
    with pytest.raises(Exception):
        loading.load_table(spark, lines, "title_basics", scratch, mode="fail")
    from reelframe.sources.tables import CommittedTable

    assert not CommittedTable(spark, f"{scratch}/title_basics").exists()


def test_quarantine_mode_routes_invalid_lines(spark, scratch):
    lines = _lines(spark, "title.basics", list(BASICS.values()))
    typed = loading.load_table(spark, lines, "title_basics", scratch, mode="quarantine")
    assert typed.count() == 3
    from reelframe.sources.tables import CommittedTable

    bad = CommittedTable(spark, f"{scratch}/quarantine/title_basics").read()
    assert sorted(r.reason for r in bad.collect()) == sorted(["field_count"] * 4 + ["null_required"] + ["bad_number"] * 3)


def test_text_file_load_with_and_without_header(spark, scratch):
    body = [T.join(["tt1", "8.5", "10"]), T.join(["tt2", "7.0", "20"])]
    path = f"{scratch}/ratings.tsv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join([T.join(schemas.TITLE_RATINGS.fieldNames()), *body]) + "\n")
    with pytest.raises(Exception):
        loading.load_text_file(spark, path, "title_ratings").count()
    df = loading.load_text_file(spark, path, "title_ratings", header=True)
    assert sorted((r.tconst, float(r.averageRating), r.numVotes) for r in df.collect()) == [("tt1", 8.5, 10), ("tt2", 7.0, 20)]


def test_export_round_trip(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    tables = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in schemas.CATALOG}
    out = f"{scratch}/export"
    loading.write_export(loading.export_lines(tables), out)
    lines = loading.read_export(spark, out)
    for table, source in schemas.SOURCE_OF_TABLE.items():
        own = lines.where(F.col("source") == source)
        back = dumps.parse_text_lines(own.select(F.col("line").alias("value")), source, mode="quarantine")
        cols = schemas.CATALOG[table].fieldNames()
        lists = [f.name for f in schemas.CATALOG[table].fields if f.dataType.typeName() == "array"]
        strings = [f.name for f in schemas.CATALOG[table].fields if f.dataType.typeName() == "string"]
        # The law excludes empty lists, lists ending in '', and strings that are \N or hold tabs, commas or breaks.
        keep = F.lit(True)
        for c in lists:
            keep = keep & (F.col(c).isNull() | ((F.size(c) > 0) & (F.element_at(c, -1) != "")))
            keep = keep & ~F.exists(F.coalesce(F.col(c), F.array()), lambda x: x.rlike("[,\t\n\r]") | (x == "\\N"))
        for c in strings:
            keep = keep & (F.col(c).isNull() | ~(F.col(c).rlike("[\t\n\r]") | (F.col(c) == "\\N")))
        key = cols[0]
        excluded = tables[table].where(~keep).select(key)
        original = tables[table].select(*cols).join(excluded, key, "left_anti")
        restored = back.select(*cols).join(excluded, key, "left_anti")
        assert restored.exceptAll(original).count() == 0
        assert original.exceptAll(restored).count() == 0
