"""Feed snapshots to one post per story: watchlist filter, identification, first-listing-wins
deduplication, trend context and the post fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalforge.functions.time import epoch_seconds
from signalforge.operators.prices import attach_trend_as_of, look_up_trend

NEWS_COLUMNS = ["ticker", "poll_ts", "item_pos", "uuid", "title", "providerPublishTime", "publisher"]
DEDUP_COLUMNS = ["uuid", "ticker", "pos", "poll_ts", "item_pos", "title", "providerPublishTime", "publisher"]
DEFAULT_POST_SOURCE = "market_wire"
DEFAULT_AUTHOR = "Financial Reporter"
CONTEXT_SEPARATOR = " | Current Market Context: "


def filter_watchlist(items: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Rows of watched tickers (exact match) with the ticker's polling position ``pos``.

    An inner equi-join; the planner broadcasts the watchlist only when its measured size is under the
    broadcast threshold, and shuffles both sides otherwise.
    """
    return items.join(watchlist.select("ticker", "pos"), "ticker", "inner")


def is_identified(uuid: Column) -> Column:
    return uuid.isNotNull() & (uuid != F.lit(""))


def filter_identified(items: DataFrame) -> DataFrame:
    """Drop rows with a null or empty story id (an id of spaces counts as present)."""
    return items.where(is_identified(F.col("uuid")))


def first_listings(watched: DataFrame) -> DataFrame:
    """One row per story id: the listing with the smallest (poll_ts, pos, item_pos).

    ``min_by`` in a grouped aggregate is combined on the map side, so a story listed in thousands of
    polls is reduced before the shuffle.
    """
    cols = [c for c in DEDUP_COLUMNS if c != "uuid"]
    return (
        watched.groupBy("uuid")
        .agg(F.min_by(F.struct(*cols), F.struct("poll_ts", "pos", "item_pos")).alias("_w"))
        .select("uuid", *[F.col(f"_w.{c}").alias(c) for c in cols])
    )


def dedup_news(items: DataFrame, watchlist: DataFrame) -> DataFrame:
    return first_listings(filter_identified(filter_watchlist(items, watchlist)))


def unseen_stories(items: DataFrame, watchlist: DataFrame, cutoff: Column) -> DataFrame:
    """Stories first listed at or after ``cutoff``, so no earlier poll held them; the feed is read once."""
    return dedup_news(items, watchlist).where(F.col("poll_ts") >= cutoff)


def cross_listed(items: DataFrame) -> DataFrame:
    """Stories listed under two or more distinct tickers, with the sorted tickers and first poll time."""
    return (
        filter_identified(items)
        .groupBy("uuid")
        .agg(F.array_sort(F.collect_set("ticker")).alias("tickers"), F.min("poll_ts").alias("first_poll_ts"))
        .withColumn("n_tickers", F.size("tickers").cast("bigint"))
        .where(F.col("n_tickers") >= 2)
        .select("uuid", "n_tickers", "tickers", "first_poll_ts")
    )


def market_context(stories: DataFrame, bars: DataFrame, bucket_seconds: int = 3600, history: DataFrame | None = None) -> DataFrame:
    """Each story with its ticker's trend as known at poll time (never a later close). With ``history``, a stored
    :func:`signalforge.operators.prices.trend_history`, trends are looked up and ``bars`` are not read."""
    if history is not None:
        return look_up_trend(stories, history, "poll_ts", bucket_seconds)
    return attach_trend_as_of(stories, bars, "poll_ts", bucket_seconds)


def compose_post(stories: DataFrame, source: str = DEFAULT_POST_SOURCE) -> DataFrame:
    """Post fields of a story with its trend: short id, publish time (poll time when missing), the
    context text ``$TICK - title | Current Market Context: trend`` and the publisher."""
    text = F.concat(
        F.lit("$"), F.col("ticker"), F.lit(" - "), F.coalesce(F.col("title"), F.lit("")),
        F.lit(CONTEXT_SEPARATOR), F.col("trend"),
    )
    return stories.select(
        "uuid",
        "ticker",
        F.substring("uuid", 1, 8).alias("post_id"),
        F.coalesce(F.col("providerPublishTime"), epoch_seconds("poll_ts")).alias("timestamp"),
        F.lit(source).alias("source"),
        text.alias("text"),
        F.coalesce(F.col("publisher"), F.lit(DEFAULT_AUTHOR)).alias("author"),
    )


def feed_report(items: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Rows read, rows without a story id, and duplicate listings (identified, watched rows that are
    not a story's first listing), as (metric, n)."""
    watched = filter_watchlist(items, watchlist)
    counts = items.agg(F.count(F.lit(1)).alias("read"), F.count(F.when(~is_identified(F.col("uuid")), 1)).alias("unidentified"))
    ident = filter_identified(watched).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("uuid").alias("_stories")
    ).select((F.col("_rows") - F.col("_stories")).alias("duplicate"))
    a = counts.selectExpr("stack(2, 'read', `read`, 'unidentified', `unidentified`) AS (metric, n)")
    b = ident.selectExpr("stack(1, 'duplicate', duplicate) AS (metric, n)")
    return a.unionByName(b).select("metric", F.col("n").cast("bigint"))


def listing_latency(stories: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per publisher: stories with a publish time, and the delay in whole seconds from publishing to
    the story's first listing (minimum, approximate median and 90th percentile, maximum), to size
    polling intervals. Stories without a publish time are left out; a null publisher is its own group."""
    delay = epoch_seconds("poll_ts") - F.col("providerPublishTime")
    q = F.percentile_approx(delay, [0.5, 0.9], accuracy)
    return (
        stories.where(F.col("providerPublishTime").isNotNull())
        .groupBy("publisher")
        .agg(F.count(F.lit(1)).alias("n_stories"), F.min(delay).alias("min_delay_seconds"), q.alias("_q"),
             F.max(delay).alias("max_delay_seconds"))
        .select("publisher", "n_stories", "min_delay_seconds", F.col("_q")[0].alias("p50_delay_seconds"),
                F.col("_q")[1].alias("p90_delay_seconds"), "max_delay_seconds")
    )
