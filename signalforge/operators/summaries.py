"""Hourly summaries of signals that add up: quantiles of scores and distinct authors of any span of hours.

A summary holds a count, a KLL sketch of the scores and an HLL sketch of the authors. Summaries of many hours merge
into one with the same error bounds, so a month costs the merging of its hours and not a read of its signals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalforge.functions.time import epoch_seconds_to_ts, utc_date, utc_hour_start
from signalforge.operators.posts import MESSAGE_KEY, cashtag_posts
from signalforge.operators.signals import latest_deliveries, score_tagged_posts

#: Sizes of the sketches: scores are off by 0.35 % of the ranks in 99 of 100 cases, numbers of authors by 1.6 % on average.
SCORE_SKETCH_SIZE, AUTHOR_SKETCH_BITS = 800, 12


def hourly_summaries(messages: DataFrame, replies: DataFrame, since: dt.datetime | None = None) -> DataFrame:
    """One summary for each ticker and hour: ``llm_ticker``, ``hour_start``, ``n_signals``, ``scores`` and ``authors``.

    Good signals count, except those of posts dated after their own delivery. With ``since``, only hours are
    summarised whose posts were delivered or answered from then on, each of them from all of its posts. Every such
    hour also has a row without a ticker, so it can be seen to be replaced even if no good signal is left in it.
    """
    tagged = cashtag_posts(messages, keep=MESSAGE_KEY + ["kafka_ts"]).withColumn("hour_start", utc_hour_start(epoch_seconds_to_ts("timestamp")))
    tagged = tagged.where(F.col("hour_start").isNotNull())
    if since is not None:
        answered = replies.where(F.col("requested_ts") >= since).select(*MESSAGE_KEY, F.lit(True).alias("answered")).distinct()
        changed = tagged.join(answered, MESSAGE_KEY, "left").where(F.col("answered") | (F.col("kafka_ts") >= since))
        tagged = tagged.join(changed.select("hour_start").distinct(), "hour_start", "left_semi")
    posts = latest_deliveries(tagged).withColumn("posted_by", F.col("author"))
    stored = score_tagged_posts(posts, replies, carry=["kafka_ts", "posted_by"])
    good = (F.col("status") == "ok") & (F.col("signal_ts") <= F.col("kafka_ts"))
    # The sketch leaves out empty texts, but an empty author is one, so each name gets a character in front.
    return stored.groupBy(F.when(good, F.col("llm_ticker")).alias("llm_ticker"), utc_hour_start("signal_ts").alias("hour_start")).agg(
        F.count(F.when(good, 1)).alias("n_signals"),
        F.kll_sketch_agg_double(F.when(good, F.col("sentiment_score")), F.lit(SCORE_SKETCH_SIZE)).alias("scores"),
        F.hll_sketch_agg(F.when(good, F.concat(F.lit("="), "posted_by")), F.lit(AUTHOR_SKETCH_BITS)).alias("authors"),
    )


def current_summaries(written: DataFrame) -> DataFrame:
    """The summaries that count among those of many runs (told apart by ``batch_id``): each hour's latest."""
    newest = written.groupBy("hour_start").agg(F.max("batch_id").alias("batch_id"))
    return written.join(newest, ["hour_start", "batch_id"]).where(F.col("llm_ticker").isNotNull()).drop("batch_id")


MERGED = {"n_signals": F.sum, "scores": F.kll_merge_agg_double, "authors": F.hll_union_agg}


def _measures() -> list[Column]:
    quantiles = [F.kll_sketch_get_quantile_double("scores", F.lit(q)).alias(f"p{round(100 * q)}_sentiment") for q in (0.5, 0.9)]
    return [F.col("n_signals"), *quantiles, F.hll_sketch_estimate("authors").alias("approx_authors")]


def sentiment_between(summaries: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per ticker the signals, approximate quantiles and distinct authors of the whole hours from ``start`` to before ``end``."""
    span = summaries.where((F.col("hour_start") >= start) & (F.col("hour_start") < end))
    return span.groupBy("llm_ticker").agg(*[merge(c).alias(c) for c, merge in MERGED.items()]).select("llm_ticker", *_measures())


def rolling_sentiment(summaries: DataFrame, days: int = 30) -> DataFrame:
    """The same measures for each ticker and each day with signals, over the ``days`` dates that end with it.

    Hours are merged into days first, so a ticker's window holds one small row for each date.
    """
    daily = summaries.groupBy("llm_ticker", utc_date("hour_start").alias("day")).agg(*[merge(c).alias(c) for c, merge in MERGED.items()])
    span = Window.partitionBy("llm_ticker").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    merged = daily.select("llm_ticker", "day", *[merge(c).over(span).alias(c) for c, merge in MERGED.items()])
    return merged.select("llm_ticker", "day", *_measures())
