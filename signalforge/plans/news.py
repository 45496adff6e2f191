"""Jobs over the landed news feed and price bars."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalforge.operators import news, prices
from signalforge.plans.sql_fragments import KEPT_BARS_CTE
from signalforge.sources import topics
from signalforge.sources.sinks import append_table, new_run, write_table
from signalforge.session import materialize, work_dir
from signalforge.sources.storage import table_exists
from signalforge.sources.tables import read_table

DEFAULT_CUTOFF = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _cutoff(cutoff: dt.datetime):
    """A timestamp literal for a cutoff given in UTC (naive values are read as UTC)."""
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    micros = int(cutoff.timestamp()) * 1_000_000 + cutoff.microsecond
    return F.timestamp_micros(F.lit(micros))


def _items(spark, tables_dir):
    return read_table(spark, tables_dir, "news_items")


def _watchlist(spark, tables_dir):
    return read_table(spark, tables_dir, "watchlist")


def watchlist_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows of watched tickers, with the ticker's polling position."""
    return news.filter_watchlist(_items(spark, tables_dir), _watchlist(spark, tables_dir)).select(*news.NEWS_COLUMNS, "pos")


WATCHLIST_NEWS_SQL = """
SELECT n.ticker, n.poll_ts, n.item_pos, n.uuid, n.title, n.providerPublishTime, n.publisher, w.pos
FROM news_items n JOIN watchlist w ON n.ticker = w.ticker"""


def identified_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that carry a story id."""
    return news.filter_identified(_items(spark, tables_dir))


IDENTIFIED_NEWS_SQL = "SELECT * FROM news_items WHERE uuid IS NOT NULL AND uuid <> ''"


def dedup_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per story across all polls and tickers; the first listing wins."""
    return news.dedup_news(_items(spark, tables_dir), _watchlist(spark, tables_dir))


_FIRST_LISTING = """
SELECT uuid, ticker, pos, poll_ts, item_pos, title, providerPublishTime, publisher FROM (
  SELECT n.*, w.pos, row_number() OVER (PARTITION BY n.uuid ORDER BY n.poll_ts, w.pos, n.item_pos) AS rn
  FROM news_items n JOIN watchlist w ON n.ticker = w.ticker
  WHERE n.uuid IS NOT NULL AND n.uuid <> '' {extra}
) WHERE rn = 1"""

DEDUP_NEWS_SQL = _FIRST_LISTING.format(extra="")


def unseen_stories(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Stories in the polls at or after ``cutoff`` that no earlier poll listed."""
    return news.unseen_stories(_items(spark, tables_dir), _watchlist(spark, tables_dir), _cutoff(cutoff))


UNSEEN_STORIES_SQL = f"""WITH first AS ({DEDUP_NEWS_SQL})
SELECT * FROM first WHERE poll_ts >= TIMESTAMPTZ '2025-03-01 00:00:00+00'"""


def seen_story_ledger_merge(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF, ledger_dir: str | None = None
) -> DataFrame:
    """Maintain a ledger of seen story ids: start it from the polls before ``cutoff``, then merge the
    batch at or after ``cutoff`` insert-only. With ``ledger_dir`` the ledger is a Parquet table there:
    it is created when missing, and the merge appends only ids it does not hold, so rerunning a merged
    batch is a no-op. Without ``ledger_dir`` the ledger lives in a new folder under the session's
    checkpoint folder. Returns the final ledger."""
    items, wl = _items(spark, tables_dir), _watchlist(spark, tables_dir)
    cut = _cutoff(cutoff)
    watched = news.filter_identified(news.filter_watchlist(items, wl))
    initial = news.first_listings(watched.where(F.col("poll_ts") < cut))
    batch = news.first_listings(watched.where(F.col("poll_ts") >= cut))
    cols = [F.col("uuid"), F.col("ticker"), F.col("poll_ts").alias("first_poll_ts")]
    ledger_dir = ledger_dir or work_dir(spark, "seen_story_ledger")
    path = os.path.join(ledger_dir, "seen_story_ledger")
    if not table_exists(spark, path):
        write_table(initial.select(*cols, F.lit("initial").alias("inserted")), path)
    merge_into_ledger(spark, batch.select(*cols), path)
    return spark.read.parquet(path)


def merge_into_ledger(spark: SparkSession, batch: DataFrame, path: str) -> int:
    """Insert-only merge by ``uuid``: append the batch rows whose id the ledger does not hold yet.
    The new rows are materialised before appending, so the anti-join never reads its own output."""
    ledger = spark.read.parquet(path)
    new_rows = batch.join(ledger.select("uuid"), "uuid", "left_anti").withColumn("inserted", F.lit("merged"))
    staged = materialize(new_rows)
    n = staged.count()
    if n:
        append_table(staged, path)
    return n


SEEN_STORY_LEDGER_MERGE_SQL = f"""WITH first AS ({DEDUP_NEWS_SQL})
SELECT uuid, ticker, poll_ts AS first_poll_ts,
       CASE WHEN poll_ts < TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 'initial' ELSE 'merged' END AS inserted
FROM first"""


def daily_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent change of each daily close from the ticker's previous available close."""
    return prices.daily_price_change(read_table(spark, tables_dir, "price_bars")).select(
        "ticker", "bar_date", "bar_ts", "close", "prev_close", "change_pct"
    )


DAILY_PRICE_CHANGE_SQL = f"WITH {KEPT_BARS_CTE} SELECT ticker, bar_date, bar_ts, close, prev_close, change_pct FROM chg2"


def price_trend_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily bar labelled with the trend phrase used in post text."""
    changed = prices.daily_price_change(read_table(spark, tables_dir, "price_bars"))
    return changed.select("ticker", "bar_date", "change_pct", prices.trend_phrase(F.col("change_pct")).alias("trend"))


_TREND_SQL = """CASE WHEN {c} IS NULL THEN 'Trend unavailable'
     WHEN {c} >= 0 THEN 'Up ' || printf('%.2f', abs({c})) || '% today'
     ELSE 'Down ' || printf('%.2f', abs({c})) || '% today' END"""

PRICE_TREND_LABELS_SQL = f"""WITH {KEPT_BARS_CTE}
SELECT ticker, bar_date, change_pct, {_TREND_SQL.format(c='change_pct')} AS trend FROM chg2"""


def news_market_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deduplicated story with its ticker's trend as known when the story was polled."""
    stories = materialize(news.dedup_news(_items(spark, tables_dir), _watchlist(spark, tables_dir)))
    ctx = news.market_context(stories, read_table(spark, tables_dir, "price_bars"))
    return ctx.select("uuid", "ticker", "poll_ts", "current_bar_date", "trend")


_CONTEXT_SQL = f"""
first AS ({DEDUP_NEWS_SQL}),
versions AS (
  SELECT f.uuid, b.bar_date, b.bar_ts, b.close FROM first f JOIN price_bars b ON b.ticker = f.ticker AND b.bar_ts <= f.poll_ts
),
latest_version AS (
  SELECT uuid, bar_date, close FROM (
    SELECT *, row_number() OVER (PARTITION BY uuid, bar_date
                                 ORDER BY bar_ts DESC, close IS NOT NULL DESC, isnan(close) DESC, close DESC) AS rn
    FROM versions) WHERE rn = 1
),
per_date AS (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY bar_date DESC) AS k FROM latest_version
),
ctx AS (
  SELECT f.uuid, f.ticker, f.poll_ts, f.title, f.providerPublishTime, f.publisher, c.bar_date AS current_bar_date,
         CASE WHEN c.close IS NULL OR p.close IS NULL OR isnan(c.close) OR isnan(p.close) OR p.close = 0 THEN NULL
              ELSE (c.close - p.close) / p.close * 100 END AS chg, p.bar_date AS prev_date
  FROM first f LEFT JOIN per_date c ON c.uuid = f.uuid AND c.k = 1 LEFT JOIN per_date p ON p.uuid = f.uuid AND p.k = 2
)"""

NEWS_MARKET_CONTEXT_SQL = f"""WITH {_CONTEXT_SQL}
SELECT uuid, ticker, poll_ts, current_bar_date, {_TREND_SQL.format(c='chg')} AS trend FROM ctx"""


def trend_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """From when to when each price trend of a ticker was the known one, for live jobs to look trends up. The table
    replaces that of the last run under ``output_dir`` (default: a new folder under the checkpoint folder)."""
    with new_run(spark, output_dir or work_dir(spark, "trend_history")) as run:
        return write_table(prices.trend_history(read_table(spark, tables_dir, "price_bars")), f"{run}/trend_history")


TREND_HISTORY_SQL = f"""WITH moment AS (SELECT DISTINCT ticker, bar_ts AS t FROM price_bars),
version AS (
  SELECT m.ticker, t, b.bar_date, b.close FROM moment m JOIN price_bars b ON b.ticker = m.ticker AND b.bar_ts <= t
  QUALIFY row_number() OVER (PARTITION BY m.ticker, t, b.bar_date
                             ORDER BY b.bar_ts DESC, b.close IS NOT NULL DESC, isnan(b.close) DESC, b.close DESC) = 1
),
two AS (
  SELECT *, lead(close) OVER w AS prev, lead(bar_date) OVER w AS prev_date FROM version
  WINDOW w AS (PARTITION BY ticker, t ORDER BY bar_date DESC) QUALIFY row_number() OVER w = 1
),
changed AS (
  SELECT ticker, t, bar_date, CASE WHEN close IS NULL OR prev IS NULL OR isnan(close) OR isnan(prev) OR prev = 0 THEN NULL
                                   ELSE (close - prev) / prev * 100 END AS chg FROM two
),
named AS (SELECT ticker, t, bar_date, {_TREND_SQL.format(c='chg')} AS trend FROM changed),
begun AS (
  SELECT * FROM named WINDOW w AS (PARTITION BY ticker ORDER BY t)
  QUALIFY lag(bar_date) OVER w IS DISTINCT FROM bar_date OR lag(trend) OVER w IS DISTINCT FROM trend
)
SELECT ticker, t AS valid_from, lead(t) OVER (PARTITION BY ticker ORDER BY t) AS valid_to, bar_date AS current_bar_date, trend FROM begun"""


def news_feed_to_posts(
    spark: SparkSession, tables_dir: str, source: str = news.DEFAULT_POST_SOURCE, publish: dict | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """One post message per story, with the ticker's trend at poll time, published as unkeyed JSON.

    ``publish`` holds keyword arguments of :func:`signalforge.sources.topics.publish_posts`, for example
    ``{"fmt": "kafka", "options": {...}}``; by default the messages go as text lines to ``post_messages``. That
    folder, the posts and the counts of :func:`feed_to_posts_report` replace those of the last run under
    ``output_dir`` (default: a new folder under the checkpoint folder).
    """
    stories = materialize(news.dedup_news(_items(spark, tables_dir), _watchlist(spark, tables_dir)))
    composed = news.compose_post(news.market_context(stories, read_table(spark, tables_dir, "price_bars")), source)
    with new_run(spark, output_dir or work_dir(spark, "news_feed_to_posts")) as run:
        posts = write_table(composed, f"{run}/posts")
        topics.publish_posts(posts, **(publish or {"fmt": "text", "path": f"{run}/post_messages"}))
        write_table(feed_to_posts_report(spark, tables_dir), f"{run}/feed_to_posts_report")
    return posts


def feed_to_posts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows read, rows without a story id, and duplicate listings of the feed-to-post job."""
    return news.feed_report(_items(spark, tables_dir), _watchlist(spark, tables_dir))


NEWS_FEED_TO_POSTS_SQL = f"""WITH {_CONTEXT_SQL}
SELECT uuid, ticker, substr(uuid, 1, 8) AS post_id,
       coalesce(providerPublishTime, epoch_us(poll_ts) // 1000000) AS "timestamp", 'market_wire' AS source,
       '$' || ticker || ' - ' || coalesce(title, '') || ' | Current Market Context: ' || {_TREND_SQL.format(c='chg')} AS text,
       coalesce(publisher, 'Financial Reporter') AS author
FROM ctx"""


def cross_listed_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories listed under more than one ticker, which the first-wins rule gives to one of them."""
    return news.cross_listed(_items(spark, tables_dir))


CROSS_LISTED_STORIES_SQL = """
SELECT uuid, count(DISTINCT ticker) AS n_tickers, list_sort(list_distinct(list(ticker))) AS tickers, min(poll_ts) AS first_poll_ts
FROM news_items WHERE uuid IS NOT NULL AND uuid <> '' GROUP BY uuid HAVING count(DISTINCT ticker) >= 2"""


def price_bar_quarantine(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Price bars that cannot give a trend or are superseded, with the reason, written to their own
    table under ``output_dir`` (default: a new folder under the session's checkpoint folder)."""
    bad = prices.quarantine_bars(read_table(spark, tables_dir, "price_bars"))
    output_dir = output_dir or work_dir(spark, "price_bar_quarantine")
    return write_table(bad, os.path.join(output_dir, "price_bar_quarantine"))


PRICE_BAR_QUARANTINE_SQL = """
WITH g AS (
  SELECT ticker, bar_date, bar_ts, open, high, low, close, volume, count(*) AS n FROM price_bars GROUP BY ALL
),
r AS (
  SELECT *, CASE WHEN close IS NULL THEN 'null_close' WHEN isnan(close) THEN 'nan_close' WHEN close = 0 THEN 'zero_close'
                 WHEN bar_ts < max(bar_ts) OVER (PARTITION BY ticker, bar_date) THEN 'superseded'
                 WHEN n > 1 THEN 'copy' END AS reason FROM g
)
SELECT ticker, bar_date, bar_ts, close, reason FROM r, range(CASE WHEN reason = 'copy' THEN n - 1 ELSE n END)
WHERE reason IS NOT NULL"""


def news_listing_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publisher, the delay from publishing a story to its first listing in a poll."""
    return news.listing_latency(news.dedup_news(_items(spark, tables_dir), _watchlist(spark, tables_dir)))
