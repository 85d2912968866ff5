"""Intermediate tables of the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from reelframe.session import job_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared folder and read back.

    Later stages then neither compute them again nor depend on lost executors,
    and Spark chooses how to join them by their true size.
    """
    folder = job_dir(rows.sparkSession, name, uuid.uuid4().hex)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
