"""What lies in a folder, asked through Hadoop's file systems, so any path that Spark reads works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def existing(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern such as ``folder/*/_SUCCESS``, in order; none if nothing is there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def table_exists(spark: SparkSession, path: str) -> bool:
    """True once a write to ``path`` has been committed; what a failed write leaves behind does not count."""
    return bool(existing(spark, f"{path}/_SUCCESS"))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, as a mark that something is done; nothing happens if it exists."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    file.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(file)


def remove(spark: SparkSession, folders: list[str]) -> None:
    """Remove folders with all they hold. Callers pass only folders that they wrote themselves in this run."""
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
