"""The post topic: reading raw records as a stream and publishing post messages.

With the Kafka connector on the classpath, ``format="kafka"`` reads and writes the broker directly;
any file format gives the same ``value`` column offline (for replays and tests).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalforge.sources.tables import SCHEMAS

POST_TOPIC = "financial_raw_text"
POST_MESSAGE_FIELDS = ["post_id", "timestamp", "source", "text", "author"]


def read_post_stream(spark: SparkSession, fmt: str = "kafka", path: str | None = None, options: dict | None = None,
                     max_per_trigger: int | None = None) -> DataFrame:
    """Raw topic records as a stream with columns (kafka_partition, kafka_offset, kafka_ts, topic, value).

    Kafka subscribes to the post topic from the latest offsets unless ``options`` say otherwise; a
    file format reads landed records with the declared schema.
    """
    if fmt == "kafka":
        opts = {"subscribe": POST_TOPIC, "startingOffsets": "latest"} | (options or {})
        if max_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(
            F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("kafka_ts"), "topic", "value",
        )
    reader = spark.readStream.schema(SCHEMAS["post_messages"]).format(fmt).options(**(options or {}))
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.load(path)


def post_message_value(posts: DataFrame) -> DataFrame:
    """One unkeyed UTF-8 JSON message per post, with nulls written rather than dropped."""
    value = F.to_json(F.struct(*POST_MESSAGE_FIELDS), {"ignoreNullFields": "false"})
    return posts.select(value.alias("value"))


def publish_posts(posts: DataFrame, fmt: str = "kafka", path: str | None = None, options: dict | None = None) -> None:
    """Publish posts to the topic (``fmt="kafka"``) or append them as text lines to a folder."""
    messages = post_message_value(posts)
    if fmt == "kafka":
        messages.write.format("kafka").options(**({"topic": POST_TOPIC} | (options or {}))).save()
    else:
        messages.write.mode("append").format(fmt).options(**(options or {})).save(path)


def read_published(spark: SparkSession, fmt: str = "kafka", path: str | None = None, options: dict | None = None) -> DataFrame:
    """All messages on the topic so far, as a table with ``value``; the counterpart of :func:`publish_posts`."""
    if fmt == "kafka":
        options = {"subscribe": POST_TOPIC, "startingOffsets": "earliest"} | (options or {})
    return spark.read.format(fmt).options(**(options or {})).load(path).select("value")
