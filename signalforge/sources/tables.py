"""Explicit schemas of the landed tables and a reader for a folder of Parquet tables.

Reading with an explicit schema keeps jobs stable when a landed file drifts, and lets Catalyst prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

_TYPES = {
    "STRING": StringType(), "INT": IntegerType(), "BIGINT": LongType(), "DOUBLE": DoubleType(),
    "DATE": DateType(), "TIMESTAMP": TimestampType(), "BINARY": BinaryType(),
}


def _schema(*fields: tuple[str, str]) -> StructType:
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in fields])


SCHEMAS: dict[str, StructType] = {
    "watchlist": _schema(("ticker", "STRING"), ("pos", "INT")),
    "price_bars": _schema(
        ("ticker", "STRING"), ("bar_date", "DATE"), ("bar_ts", "TIMESTAMP"), ("open", "DOUBLE"), ("high", "DOUBLE"),
        ("low", "DOUBLE"), ("close", "DOUBLE"), ("volume", "BIGINT"),
    ),
    "news_items": _schema(
        ("ticker", "STRING"), ("poll_ts", "TIMESTAMP"), ("item_pos", "BIGINT"), ("uuid", "STRING"), ("title", "STRING"),
        ("providerPublishTime", "BIGINT"), ("publisher", "STRING"),
    ),
    "post_messages": _schema(
        ("kafka_partition", "INT"), ("kafka_offset", "BIGINT"), ("kafka_ts", "TIMESTAMP"), ("topic", "STRING"), ("value", "BINARY"),
    ),
    "model_replies": _schema(
        ("reply_id", "BIGINT"), ("kafka_partition", "INT"), ("kafka_offset", "BIGINT"), ("attempt", "INT"),
        ("requested_ts", "TIMESTAMP"), ("http_status", "INT"), ("latency_ms", "INT"), ("completion", "STRING"),
    ),
    "corpus_texts": _schema(("text_id", "BIGINT"), ("split", "STRING"), ("text", "STRING"), ("label", "INT")),
    "teacher_replies": _schema(
        ("reply_id", "BIGINT"), ("text_id", "BIGINT"), ("requested_ts", "TIMESTAMP"), ("model", "STRING"),
        ("temperature", "DOUBLE"), ("reply", "STRING"), ("error", "STRING"),
    ),
    "chat_examples": _schema(("example_id", "BIGINT"), ("file", "STRING"), ("line_no", "BIGINT"), ("text", "STRING")),
    "student_outputs": _schema(
        ("output_id", "BIGINT"), ("example_id", "BIGINT"), ("model_version", "STRING"), ("generated_ts", "TIMESTAMP"),
        ("response", "STRING"),
    ),
    "training_log": _schema(
        ("run_id", "STRING"), ("iteration", "INT"), ("train_loss", "DOUBLE"), ("val_loss", "DOUBLE"),
        ("learning_rate", "DOUBLE"), ("tokens_per_sec", "DOUBLE"), ("peak_mem_gb", "DOUBLE"), ("logged_ts", "TIMESTAMP"),
    ),
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``) with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream of arriving Parquet files (the schema is required for streams)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(folder, name))


def read_json_records(spark: SparkSession, path: str, name: str, streaming: bool = False, strict: bool = False) -> DataFrame:
    """Landed JSON Lines records of table ``name`` with its declared schema: batch or stream.

    ``strict`` fails on the first malformed line (as when reading rendered examples); otherwise a
    malformed line becomes a row of nulls and the read continues.
    """
    reader = spark.readStream if streaming else spark.read
    mode = "FAILFAST" if strict else "PERMISSIVE"
    return reader.schema(SCHEMAS[name]).option("mode", mode).option("allowSingleQuotes", "false").json(path)


def read_price_bars(spark: SparkSession, folder: str, since=None) -> DataFrame:
    """Daily bars, optionally from ``since`` (a date) on; the filter reaches the Parquet scan."""
    bars = read_table(spark, folder, "price_bars")
    return bars if since is None else bars.where(bars.bar_date >= since)


def read_corpus(spark: SparkSession, folder: str, split: str = "train") -> DataFrame:
    """One split of the labelled corpus; the split filter reaches the Parquet scan."""
    corpus = read_table(spark, folder, "corpus_texts")
    return corpus.where(corpus.split == split)
