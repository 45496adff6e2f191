"""An idempotent micro-batch sink that never deletes: each batch is written once, under its id.

A micro-batch replayed after a failure finds its committed output (``_SUCCESS``) and writes nothing;
if the earlier attempt never committed, a new attempt folder is written, and the uncommitted one holds
only Spark's ``_temporary`` files, which readers ignore. Readers resolve keys across batches: the row of
the latest batch wins (an upsert by key).

:func:`compact` keeps reading cheap: it rewrites what is still live as one snapshot, and readers take the newest
snapshot and the batches that it doesn't cover. A snapshot counts once it is complete, so one that was cut short
changes nothing, and batches committed meanwhile aren't covered and stay.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalforge.sources.sinks import new_run, write_table
from signalforge.sources.storage import existing, touch


def _committed(spark: SparkSession, sink_dir: str, batch: str = "*") -> list[str]:
    """Folders of committed attempts, of one batch or all."""
    return [p.rpartition("/")[0] for p in existing(spark, f"{sink_dir}/batch_id={batch}/attempt=*/_SUCCESS")]


def write_batch(df: DataFrame, batch_id: int, sink_dir: str) -> None:
    if _committed(df.sparkSession, sink_dir, str(batch_id)):
        return
    df.write.mode("errorifexists").parquet(f"{sink_dir}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def append_batch(df: DataFrame, sink_dir: str) -> str:
    """Write the rows of a job outside a stream as a batch of their own, later than all before it; its folder."""
    folder = f"{sink_dir}/batch_id={time.time_ns() // 1000}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def forward_batch(spark: SparkSession, batch_id: int, sink_dir: str, send: Callable[[DataFrame], None]) -> None:
    """Hand the committed rows of a batch to ``send``, for a topic or an index beside the folder.

    A batch that was sent is marked and never sent again. One that failed while sending is sent again with the
    very same rows, so a target that writes by id, such as an index, holds each row once.
    """
    mark = f"{sink_dir}/batch_id={batch_id}/_SENT"
    if not existing(spark, mark):
        send(spark.read.parquet(*_committed(spark, sink_dir, str(batch_id))))
        touch(spark, mark)


def _name(folder: str) -> str:
    return "/".join(folder.rstrip("/").split("/")[-2:])


def newest_snapshot(spark: SparkSession, sink_dir: str) -> tuple[str | None, set[str]]:
    """The folder of the newest complete snapshot, if any, and the names of the batches that it covers."""
    complete = existing(spark, f"{sink_dir}/snapshots/run-*/_COMPLETE")
    if not complete:
        return None, set()
    folder = complete[-1].rpartition("/")[0]
    return folder, {row.value for row in spark.read.text(f"{folder}/covered").collect()}


def _rows(spark: SparkSession, sink_dir: str, snapshot: str | None, folders: list[str]) -> DataFrame:
    parts = [spark.read.parquet(f"{snapshot}/rows")] if snapshot else []
    if folders:
        parts.append(spark.read.option("basePath", sink_dir).parquet(*folders).drop("attempt"))
    if not parts:
        raise FileNotFoundError(f"no batch has been committed to {sink_dir}")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def read_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All committed rows of the sink that no snapshot has dropped, with their ``batch_id``; attempts that never
    committed are left out."""
    snapshot, covered = newest_snapshot(spark, sink_dir)
    return _rows(spark, sink_dir, snapshot, [f for f in _committed(spark, sink_dir) if _name(f) not in covered])


def latest_rows(rows: DataFrame, key: list[str], order: list[str] | None = None) -> DataFrame:
    """Per key, the row of the latest batch (then the greatest ``order``)."""
    rank = F.struct("batch_id", *(order or []))
    rest = F.struct(*[c for c in rows.columns if c not in key])
    return rows.groupBy(*key).agg(F.max_by(rest, rank).alias("_r")).select(*key, "_r.*").select(*rows.columns)


def read_latest(spark: SparkSession, sink_dir: str, key: list[str], order: list[str] | None = None) -> DataFrame:
    """The sink content as an upsert by ``key`` leaves it: :func:`latest_rows` of all batches."""
    return latest_rows(read_sink(spark, sink_dir), key, order).drop("batch_id")


class Compaction(NamedTuple):
    """Rows before and after, and the folders that the new snapshot replaces."""

    before: DataFrame
    after: DataFrame
    replaced: list[str]


def compact(spark: SparkSession, sink_dir: str, live: Callable[[DataFrame], DataFrame], sort_by: list[str]) -> Compaction:
    """Rewrite the sink as a snapshot of its ``live`` rows, sorted by ``sort_by``.

    ``live`` gets all rows and keeps ``batch_id``. Replaced folders hold nothing that a new reader needs. Remove them
    once readers that started before are done, but leave the newest batch to a stream that may have to repeat it.
    """
    snapshot, covered = newest_snapshot(spark, sink_dir)
    folders = _committed(spark, sink_dir)
    before = _rows(spark, sink_dir, snapshot, [f for f in folders if _name(f) not in covered])
    with new_run(spark, f"{sink_dir}/snapshots") as run:
        after = write_table(live(before).repartition(*sort_by).sortWithinPartitions(*sort_by), f"{run}/rows")
        spark.createDataFrame([(_name(f),) for f in folders], "value string").coalesce(1).write.text(f"{run}/covered")
    return Compaction(before, after, folders + ([snapshot] if snapshot else []))


def batch_ids_before(spark: SparkSession, sink_dir: str, batch_id: int) -> DataFrame | None:
    """Rows written by earlier batches (partition pruning on ``batch_id``), or None before the first."""
    if not _committed(spark, sink_dir):
        return None
    return read_sink(spark, sink_dir).where(F.col("batch_id") < batch_id)
