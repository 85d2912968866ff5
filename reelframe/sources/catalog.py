"""Read the catalog tables stored as Parquet, one file or folder per table.

Reads are lazy; Catalyst pushes each query's filters and column selection into
the Parquet scan, so a report that needs two columns reads only those two.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelframe import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


KNOWN_SCHEMAS = {**schemas.CATALOG, "dump_lines": schemas.DUMP_LINES}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table by name, e.g. read_table(spark, "/data/catalog", "title_basics").

    Known tables are read with their declared schema, which skips the job
    that would otherwise open file footers to discover it.
    """
    reader = spark.read
    if name in KNOWN_SCHEMAS:
        reader = reader.schema(KNOWN_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class Catalog:
    """The four catalog tables and the raw dump lines of one catalog folder."""

    spark: SparkSession
    base_dir: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def title_basics(self) -> DataFrame:
        return self._read("title_basics")

    @property
    def title_ratings(self) -> DataFrame:
        return self._read("title_ratings")

    @property
    def title_crew(self) -> DataFrame:
        return self._read("title_crew")

    @property
    def name_basics(self) -> DataFrame:
        return self._read("name_basics")

    @property
    def dump_lines(self) -> DataFrame:
        return self._read("dump_lines")

    def table(self, name: str) -> DataFrame:
        if name not in schemas.CATALOG and name != "dump_lines":
            raise KeyError(name)
        return self._read(name)
