"""Session helpers: a local session for development and tests, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app_name: str = "signalforge", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session for development: UTC, adaptive execution, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir`` (also used by ``checkpoint()``).

    A local session without the setting gets a fresh temporary folder (local mode has one machine);
    on a cluster the setting is required, because a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs write their tables under it")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="signalforge-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "signalforge", job, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage: an eager checkpoint under the shared checkpoint folder.

    For intermediates that several later steps read (each would otherwise recompute them, parsing
    JSON again); lost executors then re-read the checkpoint instead of recomputing the lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Shuffles of what starts inside the block have ``n`` partitions; with None the session's setting stays."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n or before))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
