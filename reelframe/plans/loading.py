"""Load, quarantine, export and merge jobs over the dump lines.

* load: valid lines of one source become the typed table; in 'fail' mode any
  invalid line fails the job before anything is published.
* quarantine: every invalid line with the first rule it breaks.
* export: the four tables written back as positional dump lines.
* merge: valid lines upserted into a catalog table, newest snapshot winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe import schemas
from reelframe.functions import columns as C
from reelframe.operators import relational as R
from reelframe.sources import dumps
from reelframe.sources.tables import CommittedSet, CommittedTable

# The update that wins per key: latest snapshot, then highest line number,
# then greatest file name; the time a line was received plays no part.
WINNER_ORDER = ("snapshot_at", "line_no", "file")


def key_of(table: str) -> str:
    return schemas.CATALOG[table].fieldNames()[0]


def typed_lines(lines: DataFrame, table: str, mode: str = "quarantine") -> DataFrame:
    """(line_id, typed columns...) of the valid dump lines of a catalog table."""
    return dumps.parse_source(lines, schemas.SOURCE_OF_TABLE[table], mode)


def load_table(spark: SparkSession, lines: DataFrame, table: str, out_root: str, mode: str = "fail") -> DataFrame:
    """Validate every line of the table's source and publish the typed table.

    In 'quarantine' mode invalid lines are published to the quarantine table
    instead. Returns the published typed rows, read back from storage.
    """
    source = schemas.SOURCE_OF_TABLE[table]
    typed = typed_lines(lines, table, mode)
    target = CommittedTable(spark, f"{out_root}/{table}")
    if mode == "quarantine":
        bad = dumps.quarantine_rows(lines.where(F.col("source") == F.lit(source)))
        CommittedTable(spark, f"{out_root}/quarantine/{table}").replace(bad)
    target.replace(typed)
    return target.read()


def load_text_file(spark: SparkSession, path: str, table: str, mode: str = "fail", header: bool = False) -> DataFrame:
    """A typed catalog table from a TSV file or folder of the table's dump format.

    With header=True, lines that are exactly the tab-joined field names are
    dropped before validation; by default such a line is data like any other.
    """
    text = spark.read.text(path)
    if header:
        names = "\t".join(schemas.CATALOG[table].fieldNames())
        text = text.where(F.col("value") != F.lit(names))
    return dumps.parse_text_lines(text, schemas.SOURCE_OF_TABLE[table], mode)


def quarantine(spark: SparkSession, lines: DataFrame, out_root: str) -> DataFrame:
    """Publish and return every invalid dump line with its reason."""
    target = CommittedTable(spark, f"{out_root}/quarantine/all")
    target.replace(dumps.quarantine_rows(lines))
    return target.read()


# --- export ---------------------------------------------------------------


def export_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """(source, line): every row of each given table as a positional dump line."""
    out = None
    for table, df in tables.items():
        fields = []
        for f in schemas.CATALOG[table].fields:
            if f.dataType.typeName() == "array":
                fields.append(C.format_list(f.name))
            else:
                fields.append(C.format_scalar(f.name))
        part = df.select(F.lit(schemas.SOURCE_OF_TABLE[table]).alias("source"), F.concat_ws("\t", *fields).alias("line"))
        out = part if out is None else out.unionByName(part)
    return out


def write_export(lines: DataFrame, out_dir: str) -> None:
    """One folder of text files per source: out_dir/source=<source>/part-*."""
    lines.write.mode("errorifexists").partitionBy("source").text(out_dir)


def read_export(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.text(out_dir).select("source", F.col("value").alias("line"))


# --- merge ----------------------------------------------------------------


def winning_updates(lines: DataFrame, table: str) -> DataFrame:
    """One row per key: the values of its winning valid dump line."""
    source = schemas.SOURCE_OF_TABLE[table]
    columns = schemas.CATALOG[table].fieldNames()
    key = columns[0]
    parsed = dumps.parse_source(lines, source, "quarantine", keep=WINNER_ORDER)
    return R.latest_per_key(parsed, [key], WINNER_ORDER, columns[1:]).select(*columns)


def updates_so_far(lines: DataFrame, table: str, earlier: DataFrame | None = None) -> DataFrame:
    """One row per updated key: the values of its winning line, and that line's WINNER_ORDER.

    `earlier` holds the result for all deliveries before. A late line of an
    older snapshot then never replaces a newer value, so taking deliveries one
    by one gives the same rows as taking them all at once, and taking one again
    changes nothing.
    """
    columns = schemas.CATALOG[table].fieldNames()
    rows = dumps.parse_source(lines, schemas.SOURCE_OF_TABLE[table], "quarantine", keep=WINNER_ORDER)
    if earlier is not None:
        rows = rows.unionByName(earlier)
    return R.latest_per_key(rows, [columns[0]], WINNER_ORDER, [*columns[1:], *WINNER_ORDER])


def with_updates(target: DataFrame, updates: DataFrame, table: str) -> DataFrame:
    """Target rows whose key has no update, unchanged, plus the row of every updated key."""
    columns = schemas.CATALOG[table].fieldNames()
    kept = target.select(*columns).join(updates.select(columns[0]), columns[0], "left_anti")
    return kept.unionByName(updates.select(*columns))


def merge(target: DataFrame, lines: DataFrame, table: str) -> DataFrame:
    """The target table with the winning updates of `lines`."""
    return with_updates(target, winning_updates(lines, table), table)


def stage_merge(published: CommittedSet, target: DataFrame, lines: DataFrame, table: str) -> DataFrame:
    """Add `target`, merged with this delivery and those published before, to the set; return the merged rows.

    Only the updates are carried from delivery to delivery, so each merge reads
    the target table as it is now and joins it once.
    """
    name = f"{table}_updates"
    earlier = published.current(name)
    updates = published.stage(name, updates_so_far(lines, table, earlier))
    return published.stage(table, with_updates(target, updates, table))


def merge_job(spark: SparkSession, target: DataFrame, lines: DataFrame, table: str, out_root: str) -> DataFrame:
    """Merge a delivery, and those published under out_root before, into `target`; return the merged rows.

    The merged table, the updates behind it and the delivery's quarantine
    appear together.
    """
    published = CommittedSet(spark, out_root)
    rows = stage_merge(published, target, lines, table)
    published.stage("quarantine", dumps.quarantine_rows(lines.where(F.col("source") == F.lit(schemas.SOURCE_OF_TABLE[table]))))
    published.commit()
    return rows


# --- change reports -------------------------------------------------------


def title_changes(titles: DataFrame, lines: DataFrame) -> DataFrame:
    """(tconst, change, changed_columns): each dumped title against the catalog."""
    columns = schemas.TITLE_BASICS.fieldNames()
    updates = winning_updates(lines, "title_basics")
    # A delivery touches few titles of a large catalog: only those are
    # de-duplicated and compared.
    touched = titles.select(*columns).join(updates.select("tconst"), "tconst", "left_semi")
    current = touched.dropDuplicates(["tconst"])
    old = current.select("tconst", *[F.col(c).alias(f"_old_{c}") for c in columns[1:]]).withColumn("_exists", F.lit(True))
    joined = updates.join(old, "tconst", "left")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in columns[1:]])
    )
    return joined.select(
        "tconst",
        F.when(F.col("_exists").isNull(), F.lit("insert"))
        .when(F.size(diffs) == 0, F.lit("same"))
        .otherwise(F.lit("update"))
        .alias("change"),
        F.when(F.col("_exists").isNotNull(), diffs).alias("changed_columns"),
    )


def rating_history(lines: DataFrame) -> DataFrame:
    """(tconst, averageRating, numVotes, valid_from, valid_to): rating versions.

    One value per (tconst, snapshot) — the highest line number, then the
    greatest file — then consecutive equal values merged into one version.
    """
    parsed = dumps.parse_source(lines, "title.ratings", "quarantine", keep=WINNER_ORDER)
    per_snapshot = R.latest_per_key(parsed, ["tconst", "snapshot_at"], ("line_no", "file"), ["averageRating", "numVotes"])
    w = Window.partitionBy("tconst").orderBy("snapshot_at")
    prev = F.struct(
        F.lag("averageRating").over(w).alias("averageRating"), F.lag("numVotes").over(w).alias("numVotes")
    )
    changed = per_snapshot.withColumn(
        "_new", F.lag("snapshot_at").over(w).isNull() | ~prev.eqNullSafe(F.struct("averageRating", "numVotes"))
    )
    versions = changed.where("_new").withColumnRenamed("snapshot_at", "valid_from")
    return versions.select(
        "tconst",
        "averageRating",
        "numVotes",
        "valid_from",
        F.lead("valid_from").over(Window.partitionBy("tconst").orderBy("valid_from")).alias("valid_to"),
    )


# --- DuckDB statements of the same jobs, used as independent checks -------

_WS = "[ \\t\\n\\x0B\\f\\r]"


def _sql_field(i: int) -> str:
    return f"nullif(f[{i + 1}], '\\N')"


def _sql_int_ok(x: str) -> str:
    return (
        f"({x} IS NULL OR (regexp_full_match({x}, '{_WS}*[+-]?[0-9]+{_WS}*') "
        f"AND try_cast(regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g') AS INTEGER) IS NOT NULL))"
    )


def _sql_rating_ok(x: str) -> str:
    return (
        f"({x} IS NULL OR (regexp_full_match({x}, '{_WS}*[+-]?[0-9]+([.][0-9]+)?{_WS}*') "
        f"AND try_cast(regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g') AS DECIMAL(3,1)) IS NOT NULL))"
    )


def _sql_value(i: int, kind: str) -> str:
    x = _sql_field(i)
    stripped = f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"
    if kind == "int":
        return f"CAST({stripped} AS INTEGER)"
    if kind == "rating":
        return f"CAST({stripped} AS DECIMAL(3,1))"
    if kind == "list":
        cut = f"regexp_replace({x}, ',+$', '')"
        return (
            f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} = '' THEN [''] "
            f"WHEN {cut} = '' THEN []::VARCHAR[] ELSE string_split({cut}, ',') END"
        )
    return x


def _sql_verdict(source: str) -> str:
    spec = dumps.SPECS[source]
    required = " OR ".join(f"{_sql_field(i)} IS NULL" for i, f in enumerate(spec) if f.required)
    numbers = [
        _sql_int_ok(_sql_field(i)) if f.kind == "int" else _sql_rating_ok(_sql_field(i))
        for i, f in enumerate(spec)
        if f.kind in ("int", "rating")
    ]
    bad = " AND ".join(numbers) if numbers else "TRUE"
    return (
        f"CASE WHEN len(f) <> {len(spec)} THEN 'field_count' WHEN {required} THEN 'null_required' "
        f"WHEN NOT ({bad}) THEN 'bad_number' ELSE 'ok' END"
    )


def _sql_annotated() -> str:
    cases = " ".join(f"WHEN '{s}' THEN {_sql_verdict(s)}" for s in dumps.SPECS)
    return f"""
SELECT *, CASE source {cases} ELSE 'unknown_source' END AS verdict
FROM (SELECT *, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS f FROM dump_lines)
"""


QUARANTINE_DUMP_LINES_SQL = f"""
SELECT line_id, source, file, line_no, verdict AS reason, line FROM ({_sql_annotated()}) WHERE verdict <> 'ok'
"""

DUMP_VERDICT_COUNTS_SQL = f"""
SELECT source, verdict, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT (file, line_no)) AS BIGINT) AS distinct_lines
FROM ({_sql_annotated()}) GROUP BY source, verdict
"""


def typed_lines_sql(table: str, keep: str = "line_id") -> str:
    source = schemas.SOURCE_OF_TABLE[table]
    cols = ", ".join(f"{_sql_value(i, f.kind)} AS {f.name}" for i, f in enumerate(dumps.SPECS[source]))
    return f"SELECT {keep}, {cols} FROM ({_sql_annotated()}) WHERE source = '{source}' AND verdict = 'ok'"


LOAD_TITLE_BASICS_SQL = typed_lines_sql("title_basics")
LOAD_TITLE_RATINGS_SQL = typed_lines_sql("title_ratings")
LOAD_TITLE_CREW_SQL = typed_lines_sql("title_crew")
LOAD_NAME_BASICS_SQL = typed_lines_sql("name_basics")


def _sql_winners(table: str) -> str:
    columns = schemas.CATALOG[table].fieldNames()
    key = columns[0]
    return f"""
SELECT {", ".join(columns)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY snapshot_at DESC, line_no DESC, file DESC) AS _r
  FROM ({typed_lines_sql(table, "snapshot_at, line_no, file")})
) WHERE _r = 1
"""


def _sql_merge(table: str) -> str:
    columns = ", ".join(schemas.CATALOG[table].fieldNames())
    key = schemas.CATALOG[table].fieldNames()[0]
    return f"""
WITH u AS ({_sql_winners(table)})
SELECT {columns} FROM {table} t WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.{key} = t.{key})
UNION ALL
SELECT {columns} FROM u
"""


MERGE_TITLE_BASICS_SQL = _sql_merge("title_basics")
MERGE_TITLE_RATINGS_SQL = _sql_merge("title_ratings")
MERGE_TITLE_CREW_SQL = _sql_merge("title_crew")
MERGE_NAME_BASICS_SQL = _sql_merge("name_basics")

_TB_COLUMNS = schemas.TITLE_BASICS.fieldNames()

TITLE_CHANGES_SQL = f"""
WITH u AS ({_sql_winners("title_basics")}),
t AS (SELECT DISTINCT * FROM title_basics),
j AS (SELECT u.*, {", ".join(f"t.{c} AS old_{c}" for c in _TB_COLUMNS)} FROM u LEFT JOIN t ON u.tconst = t.tconst),
d AS (
  SELECT tconst, old_tconst IS NOT NULL AS existed,
         list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM old_{c} THEN '{c}' END" for c in _TB_COLUMNS[1:])}],
                     lambda x: x IS NOT NULL) AS diffs
  FROM j
)
SELECT tconst,
       CASE WHEN NOT existed THEN 'insert' WHEN len(diffs) = 0 THEN 'same' ELSE 'update' END AS change,
       CASE WHEN existed THEN diffs END AS changed_columns
FROM d
"""

RATING_HISTORY_SQL = f"""
WITH p AS ({typed_lines_sql("title_ratings", "snapshot_at, line_no, file")}),
s AS (
  SELECT tconst, snapshot_at, averageRating, numVotes FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst, snapshot_at ORDER BY line_no DESC, file DESC) AS _r FROM p
  ) WHERE _r = 1
),
c AS (
  SELECT *, lag(averageRating) OVER w AS pr, lag(numVotes) OVER w AS pv, lag(snapshot_at) OVER w AS ps
  FROM s WINDOW w AS (PARTITION BY tconst ORDER BY snapshot_at)
),
v AS (
  SELECT tconst, averageRating, numVotes, snapshot_at AS valid_from FROM c
  WHERE ps IS NULL OR pr IS DISTINCT FROM averageRating OR pv IS DISTINCT FROM numVotes
)
SELECT tconst, averageRating, numVotes, timezone('UTC', valid_from) AS valid_from,
       timezone('UTC', lead(valid_from) OVER (PARTITION BY tconst ORDER BY valid_from)) AS valid_to
FROM v
"""


def _sql_export(table: str) -> str:
    parts = []
    for f in schemas.CATALOG[table].fields:
        if f.dataType.typeName() == "array":
            parts.append(f"coalesce(array_to_string({f.name}, ','), '\\N')")
        else:
            parts.append(f"coalesce(CAST({f.name} AS VARCHAR), '\\N')")
    return f"SELECT '{schemas.SOURCE_OF_TABLE[table]}' AS source, concat_ws(chr(9), {', '.join(parts)}) AS line FROM {table}"


EXPORT_CATALOG_TSV_SQL = "\nUNION ALL\n".join(_sql_export(t) for t in schemas.CATALOG)
