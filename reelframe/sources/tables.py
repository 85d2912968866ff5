"""Parquet tables that are replaced or extended atomically.

A write goes to a fresh folder that no reader looks at; only after Spark has
committed it is one small record added to ``_commits``. Readers see only the
folders that these records name, so a job that stops part-way leaves nothing
visible, and a rerun publishes a new version instead of deleting the old one.

* A whole version replaces everything before it (batch jobs).
* A slice adds rows under a version string, such as a micro-batch id. A slice
  that is written again supersedes its earlier attempt, so a restarted stream
  never duplicates rows. ``compact`` turns gathered slices into a whole version.

Commits are ordered by their number, not by a clock. One writer at a time is
expected per folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT = "number long, version string, attempt string, whole boolean, tables string"
Combine = Callable[[DataFrame], DataFrame]


def _commits(spark: SparkSession, root: str) -> list[Row]:
    """The newest whole version and the slices after it, one attempt each, in order."""
    try:
        log = spark.read.schema(_COMMIT).parquet(f"{root}/_commits")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    start = log.where("whole").agg(F.max("number")).first()[0] or 0
    visible: dict[str, Row] = {}
    for commit in log.where(F.col("number") >= start).orderBy("number", "whole", "attempt").collect():
        if commit.whole:
            visible.clear()
        visible[commit.version] = commit
    return sorted(visible.values(), key=lambda commit: commit.number)


def _tables(spark: SparkSession, commits: list[Row]) -> dict[str, DataFrame]:
    """The tables that the commits hold together."""
    written: dict[str, list[dict]] = {}
    for commit in commits:
        for name, table in json.loads(commit.tables).items():
            written.setdefault(name, []).append(table)
    return {
        name: spark.read.schema(T.StructType.fromJson(parts[-1]["schema"])).parquet(*[p["path"] for p in parts])
        for name, parts in written.items()
    }


class CommittedSet:
    """Several tables published together: all become visible in one commit.

    ``stage`` writes one table of the set to a fresh folder and returns it
    read back (so later tables of the set can be computed from stored data
    rather than recomputed); ``commit`` then adds one record naming every
    staged table. Until then readers keep seeing the previous set.
    """

    def __init__(self, spark: SparkSession, root: str, version: str | None = None):
        """`version` names a slice; without it the set is a new whole version."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._whole = version is None
        self._attempt = uuid.uuid4().hex
        self._version = version or self._attempt
        self._staged: dict[str, dict] = {}

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.root}/data/version={self._version}/attempt={self._attempt}/{name}"
        df.write.mode("errorifexists").parquet(path)
        self._staged[name] = {"path": path, "schema": df.schema.jsonValue()}
        return self.spark.read.schema(df.schema).parquet(path)

    def current(self, name: str) -> DataFrame | None:
        """The table as published before this set, if there is one."""
        return _tables(self.spark, _commits(self.spark, self.root)).get(name)

    def commit(self) -> None:
        """Publish the staged tables."""
        self._publish(max((c.number for c in _commits(self.spark, self.root)), default=0) + 1)

    def _publish(self, number: int) -> None:
        record = (number, self._version, self._attempt, self._whole, json.dumps(self._staged))
        self.spark.createDataFrame([record], _COMMIT).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    @staticmethod
    def names(spark: SparkSession, root: str) -> set[str]:
        """The tables that are published under `root`."""
        return set(_tables(spark, _commits(spark, root.rstrip("/"))))

    @staticmethod
    def read(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        """A published table. One that was never written is empty if `schema` is given."""
        found = _tables(spark, _commits(spark, root.rstrip("/"))).get(name)
        if found is not None:
            return found
        if schema is None:
            raise FileNotFoundError(f"no committed table {name} under {root}")
        return spark.createDataFrame([], schema)


def compact(spark: SparkSession, root: str, combine: Mapping[str, Combine] = {}) -> None:
    """Publish all slices but the newest as one whole version, for readers to open fewer folders.

    `combine` names, for tables whose slices supersede or add to each other,
    the function that reduces their rows. The newest slice stays as it is, since
    a restarted stream may write it again. The version takes the place of the
    last slice in it, so a stream may go on writing meanwhile.
    """
    earlier = _commits(spark, root.rstrip("/"))[:-1]
    if len(earlier) < 2:
        return
    whole = CommittedSet(spark, root)
    for name, rows in _tables(spark, earlier).items():
        whole.stage(name, combine[name](rows) if name in combine else rows)
    whole._publish(earlier[-1].number)


class CommittedTable:
    """A single table with a commit log of its own."""

    NAME = "rows"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def replace(self, df: DataFrame) -> None:
        """Publish df as the whole content of the table."""
        published = CommittedSet(self.spark, self.root)
        published.stage(self.NAME, df)
        published.commit()

    def append(self, df: DataFrame, version: str) -> None:
        """Add df as the slice `version`; a later attempt of it replaces this one."""
        published = CommittedSet(self.spark, self.root, version)
        published.stage(self.NAME, df)
        published.commit()

    def exists(self) -> bool:
        return bool(CommittedSet.names(self.spark, self.root))

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        return CommittedSet.read(self.spark, self.root, self.NAME, schema)
