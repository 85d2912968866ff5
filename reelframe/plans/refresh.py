"""Batch entry points: the four standard reports, and the daily catalog refresh.

Both publish their outputs as one commit-log set (reelframe.sources.tables),
so readers see either the previous complete set or the new one; a run that
stops part-way publishes nothing, and a rerun over the same input publishes
the same rows again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe import schemas
from reelframe.plans import loading, reports
from reelframe.sources import dumps
from reelframe.sources.tables import CommittedSet

REPORTS = ("genre_growth", "genre_ratings_by_decade", "top_directors", "prolific_crew")


def standard_reports(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four reports with their default parameters, Q2 flat (one row per decade and rank)."""
    tb, tr, tc, nb = (tables[t] for t in ("title_basics", "title_ratings", "title_crew", "name_basics"))
    return {
        "genre_growth": reports.genre_growth(tb),
        "genre_ratings_by_decade": reports.genre_ratings_by_decade(tb, tr),
        "top_directors": reports.top_directors(nb, tr, tc),
        "prolific_crew": reports.prolific_crew(tb, nb, tc),
    }


def _summary(spark: SparkSession, counts: dict[str, int], name_col: str) -> DataFrame:
    rows = [(name, int(n)) for name, n in counts.items()]
    return spark.createDataFrame(rows, f"{name_col} string, rows bigint")


def run_reports(spark: SparkSession, tables: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Compute and publish the four reports; (report, rows) of what was written."""
    published = CommittedSet(spark, out_root)
    counts = {}
    for name, df in standard_reports(tables).items():
        counts[name] = published.stage(name, df).count()
    published.commit()
    return _summary(spark, counts, "report")


def reports_from_text_files(spark: SparkSession, files: dict[str, str], out_root: str, mode: str = "fail") -> DataFrame:
    """Compute and publish the four reports straight from text files without header.

    `files` names a file or folder per catalog table. Every line is validated:
    an invalid one fails the run before anything is published, or is left out
    in mode "quarantine". Returns (report, position, decade, nconst, name,
    value), one row per report row in the order of each report.
    """
    # Stored in full first: a report skips lines and fields that it has no use
    # for, and they would escape validation. Without a commit no reader sees them.
    typed = CommittedSet(spark, f"{out_root}/typed")
    tables = {table: typed.stage(table, loading.load_text_file(spark, files[table], table, mode)) for table in schemas.CATALOG}
    published = CommittedSet(spark, out_root)
    written = {name: published.stage(name, df) for name, df in standard_reports(tables).items()}
    published.commit()
    labels = {
        "genre_growth": ("genre", "growth"),
        "genre_ratings_by_decade": ("genre", "weighted_rating"),
        "top_directors": ("director", "avg_rating"),
        "prolific_crew": ("name", "title_count"),
    }
    parts = []
    for report, df in written.items():
        name, value = labels[report]
        decade = F.col("decade") if "decade" in df.columns else F.lit(None)
        person = F.col("nconst") if "nconst" in df.columns else F.lit(None)
        # A report has a few dozen rows, so numbering them in one task is cheap.
        position = F.row_number().over(Window.orderBy(*[c for c in ("decade", "rank") if c in df.columns]))
        parts.append(
            df.select(
                F.lit(report).alias("report"),
                position.alias("position"),
                decade.cast("int").alias("decade"),
                person.cast("string").alias("nconst"),
                F.col(name).alias("name"),
                F.col(value).cast("double").alias("value"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def lines_received(lines: DataFrame, since: dt.date | None, day: dt.date) -> DataFrame:
    """Dump lines that arrived from one UTC calendar day, or from the beginning, to the end of another."""

    def midnight(d: dt.date) -> Column:
        return F.lit(dt.datetime.combine(d, dt.time(), tzinfo=dt.timezone.utc))

    arrived = lines.where(F.col("received_at") < midnight(day + dt.timedelta(days=1)))
    return arrived if since is None else arrived.where(F.col("received_at") >= midnight(since))


def daily_refresh(spark: SparkSession, tables: dict[str, DataFrame], lines: DataFrame, out_root: str, day: dt.date | None = None) -> DataFrame:
    """Merge the valid dump lines received up to `day` into the four tables, then recompute the reports.

    Lines are taken from the last day of the previous refresh on, since more
    may have arrived on it later; merging a line again changes nothing. Without
    a previous day everything up to `day` is merged, and without `day` all of
    `lines`.

    Merges into `tables` as they are now. Alongside each merged table it keeps
    the winning line of every key updated so far, so a late line of an older
    snapshot never replaces a newer value merged on an earlier day. Publishes
    the merged tables, their updates, the quarantine of the lines taken, the
    day reached and the four reports as one set.
    Returns (table, rows) per published table.
    """
    published = CommittedSet(spark, out_root)
    last = published.current("merged_to")
    reached = last.first()["day"] if last else None
    taken = lines if day is None else lines_received(lines, reached and min(reached, day), day)
    reached = max(filter(None, (reached, day)), default=None)
    merged = {table: loading.stage_merge(published, tables[table], taken, table) for table in schemas.CATALOG}
    counts = {table: rows.count() for table, rows in merged.items()}
    counts["quarantine"] = published.stage("quarantine", dumps.quarantine_rows(taken)).count()
    for name, df in standard_reports(merged).items():
        counts[name] = published.stage(name, df).count()
    if reached:
        published.stage("merged_to", spark.createDataFrame([(reached,)], "day date"))
    published.commit()
    return _summary(spark, counts, "table")


# --- DuckDB statement of the run summary, used as an independent check ----

RUN_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS rows FROM ({sql})"
    for name, sql in (
        ("genre_growth", reports.GENRE_GROWTH_SQL),
        ("genre_ratings_by_decade", reports.GENRE_RATINGS_BY_DECADE_SQL),
        ("top_directors", reports.TOP_DIRECTORS_SQL),
        ("prolific_crew", reports.PROLIFIC_CREW_SQL),
    )
)
