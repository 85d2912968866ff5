"""Structured Streaming jobs over arriving dump lines.

Every job takes a streaming DataFrame with the dump_lines schema (from any
source: a landing folder of Parquet files, Kafka, ...), an output folder and a
checkpoint folder, and returns the started StreamingQuery. Progress and
operator state live in the checkpoint; results are appended per micro-batch
to commit-log tables (reelframe.sources.tables), where a replayed batch
supersedes its earlier attempt, so a restart neither loses nor duplicates
rows. Each job has a matching reader that turns the sink into its final
result.

* load_dump: validate, route typed rows per source and invalid lines to quarantine.
* latest_ratings: current rating per title, newest snapshot winning (state store).
* daily_line_counts: distinct and invalid lines per source and snapshot day.
* dedupe_lines: the first received copy of every file line.
* rating_alerts: moves of a whole point between consecutive snapshots of a title.
* new_title_counts: titles the catalog does not hold, per first snapshot day.
* first_ratings: when each title the catalog does not hold was listed and first rated.
* delivery_sessions: the bursts in which each file's lines arrive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelframe import schemas
from reelframe.operators import relational as R
from reelframe.sources import dumps
from reelframe.sources.tables import CommittedSet, CommittedTable, compact

WINNER_ORDER = ("snapshot_at", "line_no", "file")
LATE_LIMIT = "16 days"


def dump_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Dump lines arriving as Parquet files in a landing folder, oldest file first."""
    reader = spark.readStream.schema(schemas.DUMP_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _version(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _start(df: DataFrame, handler, checkpoint: str, mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _snapshot_date(c: str = "snapshot_at") -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(c)) / 86400).cast("int"))


# --- load_dump ------------------------------------------------------------


def load_dump(lines: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Validate each arriving line; typed rows per source, invalid lines to quarantine.

    Each micro-batch is split and checked once (persisted), and its six
    outputs are published together as one slice of a commit-log set.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = dumps.with_fields(batch).withColumn("verdict", dumps.verdict()).persist()
        ok = F.col("verdict") == F.lit(dumps.OK)
        out = CommittedSet(batch.sparkSession, out_root, version=_version(batch_id))
        for table, source in schemas.SOURCE_OF_TABLE.items():
            typed = checked.where((F.col("source") == F.lit(source)) & ok).select("line_id", *dumps.typed_columns(source))
            out.stage(table, typed)
        bad = checked.where(~ok).select(
            "line_id", "source", "file", "line_no", F.col("verdict").alias("reason"), "line"
        )
        out.stage("quarantine", bad)
        out.stage("_routed", checked.groupBy("source", "verdict").agg(F.count(F.lit(1)).alias("lines")))
        out.commit()
        checked.unpersist()

    return _start(lines, handle, checkpoint, available_now=available_now)


_ROUTED = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("lines", T.LongType()),
    ]
)
_QUARANTINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


def _line_totals(routed: DataFrame) -> DataFrame:
    return routed.groupBy("source", "verdict").agg(F.sum("lines").cast("long").alias("lines"))


def read_load_dump_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """(source, verdict, lines): rows routed to each sink over the whole stream."""
    return _line_totals(CommittedSet.read(spark, out_root, "_routed", _ROUTED))


def read_load_dump_table(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """A typed sink ('title_basics', ...) with line_id, or 'quarantine'."""
    if name == "quarantine":
        return CommittedSet.read(spark, out_root, name, _QUARANTINE)
    schema = T.StructType([T.StructField("line_id", T.LongType()), *schemas.CATALOG[name].fields])
    return CommittedSet.read(spark, out_root, name, schema)


def read_load_dump_sinks(spark: SparkSession, out_root: str) -> DataFrame:
    """Every row of the typed sinks and the quarantine, under the name of its sink."""
    sinks = [
        read_load_dump_table(spark, out_root, name).select(F.lit(name).alias("sink"), "*") for name in (*schemas.CATALOG, "quarantine")
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sinks)


# --- latest_ratings -------------------------------------------------------


def latest_ratings(lines: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert the current rating per tconst; the newest snapshot wins, not the latest arrival.

    A streaming max_by aggregate keeps one winner per title in the state
    store; each batch appends the titles whose winner changed, and the reader
    takes the last change of each.
    """
    valid = dumps.parse_source(lines, "title.ratings", "quarantine", keep=WINNER_ORDER)
    winners = valid.groupBy("tconst").agg(
        F.max_by(F.struct("averageRating", "numVotes", "snapshot_at"), F.struct(*WINNER_ORDER)).alias("w")
    )
    changed = winners.select("tconst", "w.averageRating", "w.numVotes", "w.snapshot_at")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        CommittedTable(batch.sparkSession, f"{out_root}/latest_ratings").append(rows, _version(batch_id))

    return _start(changed, handle, checkpoint, mode="update", available_now=available_now)


def _newest_ratings(changes: DataFrame) -> DataFrame:
    return R.latest_per_key(changes, ["tconst"], ("batch_id",), ["averageRating", "numVotes", "snapshot_at", "batch_id"])


def read_latest_ratings(spark: SparkSession, out_root: str) -> DataFrame:
    """(tconst, averageRating, numVotes, snapshot_at): the current table."""
    return _newest_ratings(CommittedTable(spark, f"{out_root}/latest_ratings").read()).drop("batch_id")


# --- daily_line_counts ----------------------------------------------------


def daily_line_counts(lines: DataFrame, out_root: str, checkpoint: str, late_limit: str = LATE_LIMIT, available_now: bool = True) -> StreamingQuery:
    """Distinct and invalid lines per source and snapshot day.

    Re-delivered copies are dropped by a streaming deduplication on (file,
    line_no) whose state is released once the watermark, late_limit behind
    the newest snapshot seen, passes a line's snapshot. Each batch appends the
    counts of its newly seen lines; the reader adds them up.
    """
    first = lines.withWatermark("snapshot_at", late_limit).dropDuplicates(["file", "line_no", "snapshot_at"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        counted = (
            dumps.annotate(batch)
            .groupBy("source", _snapshot_date().alias("snapshot_date"))
            .agg(
                F.count(F.lit(1)).alias("lines"),
                F.count(F.when(F.col("verdict") != F.lit(dumps.OK), 1)).alias("bad_lines"),
            )
        )
        CommittedTable(batch.sparkSession, f"{out_root}/daily_line_counts").append(counted, _version(batch_id))

    return _start(first, handle, checkpoint, available_now=available_now)


def _daily_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("source", "snapshot_date").agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("bad_lines").cast("long").alias("bad_lines")
    )


def read_daily_line_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return _daily_totals(CommittedTable(spark, f"{out_root}/daily_line_counts").read())


# --- dedupe_lines ---------------------------------------------------------


def dedupe_lines(lines: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each (file, line_no) downstream once: the first received copy.

    A streaming aggregate keeps the time of the micro-batch that first held a
    line; only lines first seen in the current one pass. Within a batch the
    earliest copy wins (received_at, then line_id).
    """
    now = F.current_timestamp()
    first = (
        lines.withColumn("_seen", now)
        .groupBy("file", "line_no")
        .agg(
            F.min_by(F.struct(*schemas.DUMP_LINES.fieldNames()), F.struct("received_at", "line_id")).alias("_first"),
            F.min("_seen").alias("_seen"),
        )
        .where(F.col("_seen") == now)
        .select("_first.*")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        CommittedTable(batch.sparkSession, f"{out_root}/dedupe_lines").append(batch, _version(batch_id))

    return _start(first, handle, checkpoint, mode="update", available_now=available_now)


def read_dedupe_lines(spark: SparkSession, out_root: str) -> DataFrame:
    return CommittedTable(spark, f"{out_root}/dedupe_lines").read(schemas.DUMP_LINES)


# --- rating_alerts --------------------------------------------------------

ALERT_COLUMNS = ("tconst", "snapshot_at", "old_rating", "new_rating", "delta")


def _winning_snapshots(ratings: DataFrame) -> DataFrame:
    """One rating per title and snapshot: of the highest line number, then the greatest file."""
    return R.latest_per_key(ratings, ["tconst", "snapshot_at"], ("line_no", "file"), ["averageRating", "line_no", "file"])


def rating_alerts(lines: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Alerts for ratings that differ by 1.0 or more from the title's snapshot before.

    A streaming aggregate keeps the winning line of each title's snapshots. Each
    batch adds those that changed to a table and compares all snapshots of their
    titles anew. A late line thus takes its place in snapshot order and may add
    or withdraw alerts.
    """
    changed = _winning_snapshots(dumps.parse_source(lines, "title.ratings", "quarantine", keep=WINNER_ORDER))

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = CommittedSet(batch.sparkSession, f"{out_root}/rating_alerts", _version(batch_id))
        known = out.current("snapshots")
        arrived = out.stage("snapshots", batch)
        titles = arrived.select("tconst").distinct()
        history = arrived if known is None else _winning_snapshots(arrived.unionByName(known.join(titles, "tconst", "left_semi")))
        before = F.lag("averageRating").over(Window.partitionBy("tconst").orderBy("snapshot_at"))
        moves = history.select(
            "tconst", "snapshot_at", before.alias("old_rating"), F.col("averageRating").alias("new_rating")
        ).withColumn("delta", (F.col("new_rating") - F.col("old_rating")).cast("decimal(3,1)"))
        # A title without alerts gets an empty row, which withdraws earlier ones.
        alerts = titles.join(moves.where(F.abs("delta") >= 1), "tconst", "left")
        out.stage("alerts", alerts.withColumn("batch_id", F.lit(batch_id).cast("long")))
        out.commit()

    return _start(changed, handle, checkpoint, mode="update", available_now=available_now)


def _newest_alerts(changes: DataFrame) -> DataFrame:
    """For each title, the alert list of its latest batch."""
    latest = changes.groupBy("tconst").agg(F.max("batch_id").alias("batch_id"))
    return changes.join(latest, ["tconst", "batch_id"], "left_semi")


def read_rating_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """The current alerts of every title."""
    current = _newest_alerts(CommittedSet.read(spark, f"{out_root}/rating_alerts", "alerts"))
    return current.where(F.col("snapshot_at").isNotNull()).select(*ALERT_COLUMNS)


# --- new_title_counts -----------------------------------------------------


def _earliest() -> F.Column:
    """Greatest for the earliest snapshot, and within it for the winning line."""
    return F.struct((-F.unix_micros("snapshot_at")).alias("before"), "line_no", "file")


def _new_titles(valid: DataFrame, titles: DataFrame) -> DataFrame:
    """The rows whose title the catalog lacks.

    The catalog's distinct ids are materialized once as a reliable checkpoint
    that keeps their hash partitioning by tconst, so each micro-batch
    shuffles only its own rows instead of re-reading the catalog.
    """
    known = titles.select("tconst").distinct().checkpoint(eager=True)
    return valid.join(known, "tconst", "left_anti")


def new_title_counts(lines: DataFrame, titles: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """First snapshot day of each arriving title that the catalog lacks.

    A streaming aggregate per title keeps its earliest snapshot, and of that the
    line with the highest number and then the greatest file.
    """
    new = _new_titles(dumps.parse_source(lines, "title.basics", "quarantine", keep=WINNER_ORDER), titles)
    is_movie = (F.col("titleType") == F.lit("movie")).alias("is_movie")
    first = new.groupBy("tconst").agg(F.max_by(F.struct("snapshot_at", is_movie), _earliest()).alias("w"))
    out = first.select("tconst", "w.snapshot_at", F.coalesce("w.is_movie", F.lit(False)).alias("is_movie"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        CommittedTable(batch.sparkSession, f"{out_root}/new_titles").append(rows, _version(batch_id))

    return _start(out, handle, checkpoint, mode="update", available_now=available_now)


def _newest_titles(changes: DataFrame) -> DataFrame:
    return R.latest_per_key(changes, ["tconst"], ("batch_id",), ["snapshot_at", "is_movie", "batch_id"])


def read_new_title_counts(spark: SparkSession, out_root: str) -> DataFrame:
    current = _newest_titles(CommittedTable(spark, f"{out_root}/new_titles").read())
    return current.groupBy(_snapshot_date().alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("new_titles"), F.count(F.when(F.col("is_movie"), 1)).alias("new_movies")
    )


# --- first_ratings --------------------------------------------------------


def first_ratings(lines: DataFrame, titles: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Match each arriving title that the catalog lacks with its first rating.

    Either may arrive first and any time later, so both kinds of lines meet in
    one aggregate per title, which holds the earliest snapshot of each.
    """
    listed, rated = (
        dumps.parse_source(lines, source, "quarantine", keep=WINNER_ORDER) for source in ("title.basics", "title.ratings")
    )
    both = listed.select("tconst", *WINNER_ORDER, F.lit(None).alias("rating")).unionByName(
        rated.select("tconst", *WINNER_ORDER, F.struct("snapshot_at", "averageRating", "numVotes").alias("rating"))
    )
    is_rating = F.col("rating").isNotNull()
    firsts = _new_titles(both, titles).groupBy("tconst").agg(
        F.min(F.when(~is_rating, F.col("snapshot_at"))).alias("listed_at"),
        F.max_by("rating", F.when(is_rating, _earliest())).alias("first"),
    )
    out = firsts.where("listed_at IS NOT NULL AND first IS NOT NULL").select(
        "tconst", "listed_at", F.col("first.snapshot_at").alias("rated_at"), "first.averageRating", "first.numVotes"
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        CommittedTable(batch.sparkSession, f"{out_root}/first_ratings").append(rows, _version(batch_id))

    return _start(out, handle, checkpoint, mode="update", available_now=available_now)


def _newest_first_ratings(changes: DataFrame) -> DataFrame:
    return R.latest_per_key(changes, ["tconst"], ("batch_id",), ["listed_at", "rated_at", "averageRating", "numVotes", "batch_id"])


def read_first_ratings(spark: SparkSession, out_root: str) -> DataFrame:
    """(tconst, listed_at, rated_at, averageRating, numVotes) of the new titles that have both."""
    return _newest_first_ratings(CommittedTable(spark, f"{out_root}/first_ratings").read()).drop("batch_id")


# --- delivery_sessions ----------------------------------------------------


def delivery_sessions(lines: DataFrame, out_root: str, checkpoint: str, pause: str = "30 minutes", available_now: bool = True) -> StreamingQuery:
    """Bursts of arriving lines per file, parted by pauses longer than `pause`.

    A late row can join two bursts, so the whole result is kept and published
    with every batch. It has few rows: a file arrives in a burst or two.
    """
    burst = F.session_window("received_at", pause)
    sessions = lines.groupBy("source", "file", burst).agg(
        F.min("received_at").alias("session_start"), F.max("received_at").alias("session_end"), F.count(F.lit(1)).alias("lines")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        CommittedTable(batch.sparkSession, f"{out_root}/delivery_sessions").replace(batch.drop("session_window"))

    return _start(sessions, handle, checkpoint, mode="complete", available_now=available_now)


def read_delivery_sessions(spark: SparkSession, out_root: str) -> DataFrame:
    return CommittedTable(spark, f"{out_root}/delivery_sessions").read()


# --- upkeep ---------------------------------------------------------------

# How the rows of each job's micro-batches come together, where they aren't simply added.
_COMBINED = {
    "latest_ratings": {CommittedTable.NAME: _newest_ratings},
    "daily_line_counts": {CommittedTable.NAME: _daily_totals},
    "dedupe_lines": {},
    "rating_alerts": {"alerts": _newest_alerts, "snapshots": _winning_snapshots},
    "new_titles": {CommittedTable.NAME: _newest_titles},
    "first_ratings": {CommittedTable.NAME: _newest_first_ratings},
}


def compact_sinks(spark: SparkSession, out_root: str) -> None:
    """Gather what the jobs under `out_root` wrote per micro-batch, for instance every night.

    Results stay the same; their readers then open a few folders instead of
    one for every micro-batch. The jobs may go on running.
    """
    compact(spark, out_root, {"_routed": _line_totals})
    for job, combine in _COMBINED.items():
        compact(spark, f"{out_root}/{job}", combine)
