"""Report runs and daily refreshes publish whole, repeatable result sets."""

from __future__ import annotations

from decimal import Decimal

from reelframe import schemas
from reelframe.plans import loading, refresh, reports
from reelframe.sources.catalog import Catalog
from reelframe.sources.tables import CommittedSet

from .oracle import assert_same


def _tables(spark, folder):
    c = Catalog(spark, folder)
    return {t: c.table(t) for t in schemas.CATALOG}


def test_run_reports_writes_the_four_reports(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    summary = refresh.run_reports(spark, _tables(spark, folder), scratch)
    assert_same(summary, folder, refresh.RUN_REPORTS_SQL)
    assert_same(CommittedSet.read(spark, scratch, "genre_growth"), folder, reports.GENRE_GROWTH_SQL)
    assert_same(CommittedSet.read(spark, scratch, "prolific_crew"), folder, reports.PROLIFIC_CREW_SQL)
    again = refresh.run_reports(spark, _tables(spark, folder), scratch)
    assert sorted(again.collect()) == sorted(summary.collect())
    assert_same(CommittedSet.read(spark, scratch, "top_directors"), folder, reports.TOP_DIRECTORS_SQL)


def test_unfinished_set_stays_invisible(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    refresh.run_reports(spark, _tables(spark, folder), scratch)
    before = CommittedSet.read(spark, scratch, "genre_growth").collect()
    pending = CommittedSet(spark, scratch)
    pending.stage("genre_growth", spark.createDataFrame([], "rank int, genre string, growth bigint"))
    assert CommittedSet.read(spark, scratch, "genre_growth").collect() == before


def test_daily_refresh_merges_then_reports(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    c = Catalog(spark, folder)
    summary = {r.table: r.rows for r in refresh.daily_refresh(spark, _tables(spark, folder), c.dump_lines, scratch).collect()}
    assert set(summary) == set(schemas.CATALOG) | {"quarantine"} | set(refresh.REPORTS)
    assert_same(CommittedSet.read(spark, scratch, "title_ratings"), folder, loading.MERGE_TITLE_RATINGS_SQL)
    assert_same(CommittedSet.read(spark, scratch, "title_basics"), folder, loading.MERGE_TITLE_BASICS_SQL)
    # A second refresh with the same lines changes nothing: the merge is idempotent.
    again = {r.table: r.rows for r in refresh.daily_refresh(spark, _tables(spark, folder), c.dump_lines, scratch).collect()}
    assert again == summary
    assert_same(CommittedSet.read(spark, scratch, "title_crew"), folder, loading.MERGE_TITLE_CREW_SQL)


def test_refresh_day_by_day_equals_all_at_once(spark, data_root, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    folder = f"{data_root}/odd"
    c = Catalog(spark, folder)
    days = sorted(r.d for r in c.dump_lines.select(F.to_date("received_at").alias("d")).distinct().collect())
    daily_root = f"{scratch}/daily"
    # Deliveries are grouped into a few multi-day batches to keep the test short.
    step = max(1, len(days) // 4)
    for i in range(0, len(days), step):
        batch_days = days[i : i + step]
        start = dt.datetime.combine(batch_days[0], dt.time(), tzinfo=dt.timezone.utc)
        end = dt.datetime.combine(batch_days[-1], dt.time(), tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
        batch = c.dump_lines.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end)))
        refresh.daily_refresh(spark, _tables(spark, folder), batch, daily_root)
    for table, sql in (
        ("title_ratings", loading.MERGE_TITLE_RATINGS_SQL),
        ("title_basics", loading.MERGE_TITLE_BASICS_SQL),
        ("title_crew", loading.MERGE_TITLE_CREW_SQL),
        ("name_basics", loading.MERGE_NAME_BASICS_SQL),
    ):
        assert_same(CommittedSet.read(spark, daily_root, table), folder, sql)


def test_late_line_of_older_snapshot_does_not_override_next_day(spark, scratch):
    import datetime as dt

    from reelframe import schemas

    # Made-up dump lines: day one brings the 5 October value, day two a late
    # line of the older 3 October snapshot for the same title.
    utc = dt.timezone.utc
    oct3, oct5 = dt.datetime(2026, 10, 3, tzinfo=utc), dt.datetime(2026, 10, 5, tzinfo=utc)
    day1, day2 = dt.datetime(2026, 10, 5, 6, tzinfo=utc), dt.datetime(2026, 10, 6, 6, tzinfo=utc)
    lines = spark.createDataFrame(
        [
            (1, "title.ratings", "title.ratings.tsv/2026-10-05/chunk-0", oct5, day1, 1, "tt0000001\t8.0\t100"),
            (2, "title.ratings", "title.ratings.tsv/2026-10-03/chunk-0", oct3, day2, 1, "tt0000001\t5.0\t50"),
        ],
        schemas.DUMP_LINES,
    )
    empty = {t: spark.createDataFrame([], schemas.CATALOG[t]) for t in schemas.CATALOG}
    root = f"{scratch}/late"
    refresh.daily_refresh(spark, empty, lines, root, day=day1.date())
    refresh.daily_refresh(spark, empty, lines, root, day=day2.date())
    rows = [(r.tconst, float(r.averageRating), r.numVotes) for r in CommittedSet.read(spark, root, "title_ratings").collect()]
    assert rows == [("tt0000001", 8.0, 100)]


def test_lines_of_days_without_a_refresh_are_merged(spark, scratch):
    import datetime as dt

    # Made-up dump lines: refreshes run on the 5th and the 8th only, and one
    # line of the 5th arrives after the first of them.
    def line(i, day):
        at = dt.datetime(2026, 10, day, 6, tzinfo=dt.timezone.utc)
        return (i, "title.ratings", f"ratings/{day}", at, at, i, f"tt{i}\t8.0\t{i}")

    early, later = [line(1, 4), line(2, 5)], [line(3, 5), line(4, 6), line(5, 8), line(6, 9)]
    empty = {t: spark.createDataFrame([], schemas.CATALOG[t]) for t in schemas.CATALOG}
    expected = {5: [1, 2], 8: [1, 2, 3, 4, 5]}
    for day, lines in ((5, early), (8, early + later), (5, early + later), (8, early + later)):
        received = spark.createDataFrame(lines, schemas.DUMP_LINES)
        refresh.daily_refresh(spark, empty, received, scratch, day=dt.date(2026, 10, day))
        merged = sorted(r.numVotes for r in CommittedSet.read(spark, scratch, "title_ratings").collect())
        assert merged == (expected[day] if lines is early else expected[8])


def test_merges_take_the_catalog_as_it_is_now(spark, scratch):
    import datetime as dt

    # Made-up dump lines; between the deliveries the catalog gains tt5, changes tt0 and loses tt4.
    def delivery(i, text):
        at = dt.datetime(2026, 10, i, tzinfo=dt.timezone.utc)
        return spark.createDataFrame([(i, "title.ratings", f"ratings/{i}", at, at, i, text)], schemas.DUMP_LINES)

    def catalog(**votes):
        return spark.createDataFrame([(key, Decimal("5.0"), n) for key, n in votes.items()], schemas.TITLE_RATINGS)

    loading.merge_job(spark, catalog(tt0=1, tt1=1, tt4=4), delivery(1, "tt1\t8.0\t100"), "title_ratings", scratch)
    merged = loading.merge_job(spark, catalog(tt0=2, tt1=1, tt5=5), delivery(2, "tt2\t7.0\t20"), "title_ratings", scratch)
    assert sorted((r.tconst, r.numVotes) for r in merged.collect()) == [("tt0", 2), ("tt1", 100), ("tt2", 20), ("tt5", 5)]


def test_merges_build_on_the_last_delivery(spark, scratch):
    import datetime as dt

    # Made-up dump lines: the second delivery brings a new title, an invalid
    # line and a late line of an older snapshot.
    def line(i, day, text):
        at = dt.datetime(2026, 10, day, tzinfo=dt.timezone.utc)
        return (i, "title.ratings", f"ratings/{day}", at, at, i, text)

    first = [line(1, 5, "tt1\t8.0\t100"), line(2, 5, "tt2\t7.0\t10")]
    second = [line(3, 3, "tt1\t5.0\t50"), line(4, 6, "tt3\t6.0\t60"), line(5, 6, "tt4\tbad\t1")]
    target = spark.createDataFrame([("tt0", Decimal("5.0"), 9), *[("tt2", Decimal("6.0"), 1)] * 2], schemas.TITLE_RATINGS)
    for lines in (first, second, second):
        delivery = spark.createDataFrame(lines, schemas.DUMP_LINES)
        merged = loading.merge_job(spark, target, delivery, "title_ratings", scratch)
    rows = sorted((r.tconst, r.numVotes) for r in merged.collect())
    assert rows == [("tt0", 9), ("tt1", 100), ("tt2", 10), ("tt3", 60)]
    assert [r.line_id for r in CommittedSet.read(spark, scratch, "quarantine").collect()] == [5]
    at_once = loading.merge(target, spark.createDataFrame(first + second, schemas.DUMP_LINES), "title_ratings")
    assert sorted((r.tconst, r.numVotes) for r in at_once.collect()) == rows
