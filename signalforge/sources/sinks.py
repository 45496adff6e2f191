"""Writing job outputs: Parquet tables and JSON Lines folders.

Writers never replace existing data. A job that overwrites its outputs writes each run into a new folder
and marks it when all is written; readers ask :func:`current_run` for the newest marked one, so they never
see half of a run, and a failed run leaves the outputs before it in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from signalforge.sources.storage import existing, touch

_COMPLETE = "_COMPLETE"


@contextmanager
def new_run(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """A new folder under ``output_dir`` for one run's outputs, the current one once the block succeeds."""
    started = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    folder = f"{output_dir}/run-{started}-{uuid.uuid4().hex[:8]}"
    yield folder
    touch(spark, f"{folder}/{_COMPLETE}")


def current_run(spark: SparkSession, output_dir: str) -> str:
    """The folder of the newest complete run under ``output_dir``."""
    runs = existing(spark, f"{output_dir}/run-*/{_COMPLETE}")
    if not runs:
        raise FileNotFoundError(f"no complete run in {output_dir}")
    return runs[-1].rpartition("/")[0]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` (an error if one exists) and return it, read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path``, creating it when missing."""
    df.write.mode("append").parquet(path)


def append_rows(df: DataFrame, fmt: str, path: str | None = None, options: dict | None = None) -> None:
    """Append ``df`` to any Spark sink, chosen by format and options, such as a search index or a database."""
    df.write.format(fmt).options(**(options or {})).mode("append").save(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write a new JSON Lines folder (an error if one exists). Null fields are written, not dropped."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
