"""Streams over hand-made dump lines, restarted between deliveries."""

from __future__ import annotations

import datetime as dt

from reelframe import schemas
from reelframe.streaming import dump_streams


def test_first_copies_pass_once_and_unchanged(spark, scratch):
    # Made-up lines around the end of daylight saving time in New York.
    rows = """
        (1, 'f', 1, '2026-11-01T05:30:00Z', 'first'), (2, 'f', 1, '2026-11-01T06:30:00Z', 'copy'),
        (4, 'f', 2, '2026-11-01T06:30:00Z', 'tie'), (3, 'f', 2, '2026-11-01T06:30:00Z', 'first'),
        (5, 'f', 1, '2026-11-01T07:30:00Z', 'late copy'), (6, 'g', 1, '2026-11-01T07:30:00Z', 'first')
    """
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        lines = spark.sql(
            f"""SELECT CAST(id AS BIGINT) AS line_id, 's' AS source, file, CAST(at AS TIMESTAMP) AS snapshot_at,
                CAST(at AS TIMESTAMP) AS received_at, no AS line_no, line FROM VALUES {rows} AS t(id, file, no, at, line)"""
        )
        for i, part in enumerate(("line_id <= 4", "line_id > 4")):
            lines.where(part).repartition(3).write.parquet(f"{scratch}/in/chunk-{i}")
            stream = dump_streams.dump_stream(spark, f"{scratch}/in/chunk-*")
            dump_streams.dedupe_lines(stream, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
        got = dump_streams.read_dedupe_lines(spark, f"{scratch}/out")
        assert got.columns == schemas.DUMP_LINES.fieldNames()
        expected = lines.where("line = 'first'")
        assert got.count() == 3 and got.exceptAll(expected).isEmpty()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def _delivered(number, source, file, snapshot, received, line_no, line):
    start = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    return (number, source, file, start + snapshot, start + received, line_no, line)


def test_pauses_of_exactly_the_limit_keep_a_session(spark, scratch):
    minutes = [0, 30, 60, 91, 121]
    late = dt.timedelta(minutes=91, microseconds=-1) - dt.timedelta(minutes=1)
    rows = [_delivered(i, "s", "f", dt.timedelta(), dt.timedelta(minutes=m), i, "x") for i, m in enumerate(minutes)]
    joining = _delivered(9, "s", "f", dt.timedelta(), late, 9, "x")
    seen = []
    for part in (rows, [joining]):
        spark.createDataFrame(part, schemas.DUMP_LINES).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        dump_streams.delivery_sessions(dump_streams.dump_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
        seen.append(sorted(r["lines"] for r in dump_streams.read_delivery_sessions(spark, f"{scratch}/out").collect()))
    assert seen == [[2, 3], [6]]


def test_ties_between_files_go_to_the_greatest(spark, scratch):
    day = dt.timedelta(days=1)
    movie, short = (f"tt0000001\t{kind}\tA\tA\t0\t\\N\t\\N\t\\N\t\\N" for kind in ("movie", "short"))
    rows = [
        _delivered(1, "title.basics", "b", day, day, 5, movie),
        _delivered(2, "title.basics", "a", day, day, 5, short),
        _delivered(3, "title.basics", "c", day * 2, day, 9, short),
    ]
    spark.createDataFrame(rows, schemas.DUMP_LINES).write.parquet(f"{scratch}/in")
    titles = spark.createDataFrame([], schemas.TITLE_BASICS)
    dump_streams.new_title_counts(dump_streams.dump_stream(spark, f"{scratch}/in"), titles, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert [tuple(r) for r in dump_streams.read_new_title_counts(spark, f"{scratch}/out").collect()] == [(dt.date(2026, 10, 2), 1, 1)]
