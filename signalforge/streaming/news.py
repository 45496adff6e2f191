"""The feed-to-post job as a stream: each story is published once across polls and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalforge.operators import news
from signalforge.sources.topics import publish_posts
from signalforge.streaming.batch_sink import forward_batch, read_sink, write_batch
from signalforge.streaming.ledger import published, refresh_index

POST_COLUMNS = ["uuid", "ticker", "post_id", "timestamp", "source", "text", "author"]


def feed_batch_to_posts(batch: DataFrame, watchlist: DataFrame, bars: DataFrame, seen: DataFrame | None,
                        source: str = news.DEFAULT_POST_SOURCE, history: DataFrame | None = None) -> DataFrame:
    """Posts for the stories of one batch of feed rows that no earlier batch published, with the trend
    at poll time and the JSON message ``value`` to publish."""
    first = news.first_listings(news.filter_identified(news.filter_watchlist(batch, watchlist)))
    if seen is not None:
        first = first.join(seen.select("uuid"), "uuid", "left_anti")
    posts = news.compose_post(news.market_context(first, bars, history=history), source)
    value = F.to_json(F.struct("post_id", "timestamp", "source", "text", "author"), {"ignoreNullFields": "false"})
    return posts.withColumn("value", value)


def start_feed_to_posts(
    items: DataFrame, watchlist: DataFrame, bars: DataFrame, sink_dir: str, checkpoint_dir: str,
    source: str = news.DEFAULT_POST_SOURCE, trigger: dict | None = None, publish: dict | None = None,
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Stream arriving feed snapshots to post messages, one per story id for ever.

    The post folder doubles as the ledger of published ids: batch N publishes only ids absent from
    batches before N, and writes its own ``batch_id=N`` folder, so a batch replayed after a failure
    rewrites the same messages and a restart from the checkpoint never publishes an id twice. The
    ledger is not held in streaming state, so it can grow without bounding the query's memory, and an
    index beside it (:mod:`signalforge.streaming.ledger`) leads each batch to the few ids that it must compare.

    With ``publish`` (keyword arguments of :func:`signalforge.sources.topics.publish_posts`) each batch's
    messages also go to the topic once they are in the ledger. With ``history``, a stored trend history, no batch
    works out trends from all ``bars`` again.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        listed = news.filter_identified(news.filter_watchlist(batch, watchlist)).select("uuid").distinct()
        seen = published(spark, sink_dir, batch_id, listed)
        write_batch(feed_batch_to_posts(batch, watchlist, bars, seen, source, history), batch_id, sink_dir)
        refresh_index(spark, sink_dir, batch_id)
        if publish:
            forward_batch(spark, batch_id, sink_dir, lambda posts: publish_posts(posts, **publish))

    return (
        items.writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_published_posts(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_sink(spark, sink_dir).select(*POST_COLUMNS)


def first_arrivals(items: DataFrame, watchlist: DataFrame, horizon: str = "7 days") -> DataFrame:
    """A lighter stream of new stories: watched, identified feed rows deduplicated by id with state
    bounded by ``horizon`` (``dropDuplicatesWithinWatermark`` on ``poll_ts``).

    Each id is emitted with the first row that arrives for it, and its state is dropped once the
    watermark passes ``horizon`` beyond that row, so a story listed again after longer than
    ``horizon`` is emitted again. Use it where memory must stay bounded and a story stays in the feed
    for less than ``horizon``; :func:`start_feed_to_posts` keeps the exactly-once guarantee for ever.
    """
    watched = news.filter_identified(news.filter_watchlist(items, watchlist))
    return watched.withWatermark("poll_ts", horizon).dropDuplicatesWithinWatermark(["uuid"])
