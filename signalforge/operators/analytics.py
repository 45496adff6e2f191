"""Dashboard measures over stored signals, and reports over the post topic and the scoring calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalforge.functions.time import epoch_seconds_to_ts, utc_date, utc_hour_start
from signalforge.operators.posts import distinct_post_key
from signalforge.operators.windows import preceding_rows_stats, trailing_range_stats

# Tie-break order of signals that share an event time.
SIGNAL_ORDER = ["signal_ts", "post_id", "signal_pos", "kafka_partition", "kafka_offset"]


def _summary_aggs():
    return [
        F.count(F.lit(1)).alias("n_signals"),
        F.round(F.avg("sentiment_score"), 6).alias("mean_sentiment"),
        F.min("sentiment_score").alias("min_sentiment"),
        F.max("sentiment_score").alias("max_sentiment"),
        F.max_by("sentiment_score", F.struct(*SIGNAL_ORDER)).alias("latest_sentiment"),
    ]


def ticker_sentiment(good: DataFrame, by_day: bool = False) -> DataFrame:
    """Count, mean (6 places), min, max and latest score per ticker, optionally per UTC day.

    One hash aggregate with map-side partial aggregation, so a heavily discussed ticker is combined
    in every task before the shuffle.
    """
    keys = [F.col("llm_ticker")] + ([utc_date("signal_ts").alias("day")] if by_day else [])
    return good.groupBy(*keys).agg(*_summary_aggs())


def moving_sentiment(good: DataFrame, seconds: int = 86_400, bucket_seconds: int = 3600) -> DataFrame:
    """Trailing mean score per ticker over [t - seconds, t] at every good signal."""
    rows = good.select("kafka_partition", "kafka_offset", "signal_pos", "llm_ticker", "signal_ts", "sentiment_score")
    stats = trailing_range_stats(rows, "llm_ticker", "signal_ts", "sentiment_score", seconds, bucket_seconds)
    return stats.select(
        "kafka_partition", "kafka_offset", "signal_pos", "llm_ticker", "signal_ts", "sentiment_score",
        "n_window", F.round(F.col("sum_window") / F.col("n_window"), 6).alias("moving_mean"),
    )


def sentiment_spikes(good: DataFrame, n: int = 10, threshold: float = 0.5, bucket_seconds: int = 3600) -> DataFrame:
    """Signals whose score differs from the mean of the ticker's previous ``n`` signals by more than
    ``threshold``; at least three previous signals are required. Means and differences use 6 places."""
    rows = good.select(*SIGNAL_ORDER, "llm_ticker", "sentiment_score")
    stats = preceding_rows_stats(rows, "llm_ticker", "signal_ts", SIGNAL_ORDER, "sentiment_score", n, bucket_seconds)
    prior_mean = F.round(F.col("sum_prior") / F.col("n_prior"), 6)
    return (
        stats.where(F.col("n_prior") >= 3)
        .withColumn("prior_mean", prior_mean)
        .withColumn("diff", F.round(F.col("sentiment_score") - F.col("prior_mean"), 6))
        .where(F.abs(F.col("diff")) > F.lit(threshold))
        .select(
            "kafka_partition", "kafka_offset", "signal_pos", "llm_ticker", "signal_ts", "sentiment_score",
            "n_prior", "prior_mean", "diff",
        )
    )


def sentiment_quantiles(good: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per ticker and day (rank error about n / accuracy)."""
    q = F.percentile_approx("sentiment_score", [0.5, 0.9], accuracy)
    return (
        good.groupBy("llm_ticker", utc_date("signal_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_signals"), q.alias("_q"))
        .select("llm_ticker", "day", "n_signals", F.col("_q")[0].alias("p50_sentiment"), F.col("_q")[1].alias("p90_sentiment"))
    )


def mention_volume(tagged: DataFrame, seconds_bucket: str = "hour") -> DataFrame:
    """Distinct tagged posts and distinct authors per extracted ticker and UTC hour (or day)."""
    ts = epoch_seconds_to_ts("timestamp")
    bucket = utc_hour_start(ts).alias("hour_start") if seconds_bucket == "hour" else utc_date(ts).alias("day")
    return (
        tagged.where(ts.isNotNull())
        .groupBy("extracted_ticker", bucket)
        .agg(F.count_distinct(distinct_post_key()).alias("n_posts"), F.count_distinct("author").alias("n_authors"))
    )


def top_mentioned(tagged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tickers with most distinct tagged posts per UTC day; ties by ticker (code point order).

    The ranking window runs over one row per (day, ticker), so its partitions are bounded by the
    ticker universe, not by post volume.
    """
    daily = (
        tagged.where(F.col("timestamp").isNotNull())
        .groupBy(utc_date(epoch_seconds_to_ts("timestamp")).alias("day"), "extracted_ticker")
        .agg(F.count_distinct(distinct_post_key()).alias("n_posts"))
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("n_posts").desc(), F.col("extracted_ticker")))
    return daily.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("day", "rank", "extracted_ticker", "n_posts")


def approx_distinct_authors(tagged: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per ticker and UTC day, with exact post counts."""
    return (
        tagged.where(F.col("timestamp").isNotNull() & F.col("author").isNotNull())
        .groupBy("extracted_ticker", utc_date(epoch_seconds_to_ts("timestamp")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_posts"), F.approx_count_distinct("author", rsd).alias("approx_authors"))
    )


def late_messages(decoded: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC broker day: messages, posts later than the allowance, and the largest delay in seconds.

    The delay is exact integer arithmetic: whole broker seconds minus the post's epoch seconds.
    """
    broker_seconds = F.floor(F.unix_micros("kafka_ts") / F.lit(1_000_000)).cast("bigint")
    delay = F.try_subtract(broker_seconds, F.col("timestamp"))
    return decoded.groupBy(utc_date("kafka_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(delay > late_after_seconds, 1)).alias("n_late"),
        F.max(delay).alias("max_delay_seconds"),
    )


def replayed_payloads(messages: DataFrame) -> DataFrame:
    """Payloads delivered more than once (byte-equal), with the first delivery and the delivery span."""
    first = F.min_by(F.struct("kafka_partition", "kafka_offset", "kafka_ts"), F.struct("kafka_ts", "kafka_partition", "kafka_offset"))
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("n_deliveries"), first.alias("_f"), F.max("kafka_ts").alias("last_kafka_ts"))
        .where(F.col("n_deliveries") >= 2)
        .select(
            F.col("_f.kafka_partition").alias("first_partition"), F.col("_f.kafka_offset").alias("first_offset"),
            "n_deliveries", F.col("_f.kafka_ts").alias("first_kafka_ts"), "last_kafka_ts",
        )
    )


def reply_retries(replies: DataFrame) -> DataFrame:
    """Per scored message: attempts, final attempt, how the final attempt ended, and total latency."""
    last = F.max_by(F.struct("http_status", F.col("completion").isNotNull().alias("has_text")), F.struct("attempt", "reply_id"))
    return (
        replies.groupBy("kafka_partition", "kafka_offset")
        .agg(
            F.count(F.lit(1)).alias("n_attempts"), F.max("attempt").alias("final_attempt"), last.alias("_l"),
            F.sum("latency_ms").cast("bigint").alias("total_latency_ms"),
        )
        .select(
            "kafka_partition", "kafka_offset", "n_attempts", "final_attempt",
            F.when((F.col("_l.http_status") == 200) & F.col("_l.has_text"), "ok")
            .when(F.col("_l.http_status").isNull(), "timeout")
            .otherwise("http_error")
            .alias("final_status"),
            "total_latency_ms",
        )
    )


def backend_failures(replies: DataFrame) -> DataFrame:
    """Per UTC hour of request: requests, timeouts (no status), errors (non-200) and mean latency."""
    return replies.groupBy(utc_hour_start("requested_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("http_status").isNull(), 1)).alias("n_timeouts"),
        F.count(F.when(F.col("http_status") != 200, 1)).alias("n_errors"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    )


def watchlist_coverage(watchlist: DataFrame, tagged: DataFrame, good: DataFrame) -> DataFrame:
    """Per watched ticker: tagged posts naming it first, and good signals it received (zeros kept).

    Both sides are aggregated to one row per ticker before joining to the watchlist.
    """
    n_tagged = tagged.groupBy(F.col("extracted_ticker").alias("ticker")).agg(F.count(F.lit(1)).alias("n_tagged"))
    n_ok = good.groupBy(F.col("llm_ticker").alias("ticker")).agg(F.count(F.lit(1)).alias("n_ok_signals"))
    return (
        watchlist.select("ticker", "pos")
        .join(n_tagged, "ticker", "left")
        .join(n_ok, "ticker", "left")
        .select("ticker", "pos", F.coalesce("n_tagged", F.lit(0)).alias("n_tagged"), F.coalesce("n_ok_signals", F.lit(0)).alias("n_ok_signals"))
    )


def ticker_agreement(stored: DataFrame) -> DataFrame:
    """How often the model's first ticker equals the regex cashtag, per extracted ticker."""
    first_ok = stored.where((F.col("signal_pos") == 0) & (F.col("status") == "ok"))
    return (
        first_ok.groupBy("extracted_ticker")
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("llm_ticker") == F.col("extracted_ticker"), 1)).alias("n_agree"))
        .withColumn("agree_rate", (F.col("n_agree") / F.col("n")).cast("double"))
    )


def sentiment_by_source(good: DataFrame) -> DataFrame:
    """Per ticker, post source and UTC day: count and mean score (6 places) of good signals, to compare
    how wire stories, forums and short posts judge the same ticker."""
    return good.groupBy("llm_ticker", "source", utc_date("signal_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_signals"), F.round(F.avg("sentiment_score"), 6).alias("mean_sentiment")
    )


def author_concentration(tagged: DataFrame) -> DataFrame:
    """Per UTC day: distinct tagged posts, distinct authors, and the author with most posts (ties by
    author, code point order) with that author's share, to spot a few accounts flooding a day.

    Two aggregates over one read of the posts: per (day, author), then per day with ``min_by`` (combined on the
    map side), so a prolific author never gathers in one task. The author is part of a post, so the authors' posts
    add up to the day's.
    """
    dated = tagged.where(F.col("timestamp").isNotNull()).withColumn("day", utc_date(epoch_seconds_to_ts("timestamp")))
    per_author = dated.groupBy("day", "author").agg(F.count_distinct(distinct_post_key()).alias("n"))
    # min_by skips rows whose order is null, so posts without an author never win.
    order = F.when(F.col("author").isNotNull(), F.struct((-F.col("n")).alias("k"), F.col("author")))
    per_day = per_author.groupBy("day").agg(
        F.sum("n").alias("n_posts"), F.count("author").alias("n_authors"), F.min_by(F.struct("author", "n"), order).alias("_t")
    )
    return per_day.select(
        "day", "n_posts", "n_authors", F.col("_t.author").alias("top_author"), F.col("_t.n").alias("top_author_posts"),
        (F.col("_t.n") / F.col("n_posts")).alias("top_author_share"),
    )


def co_mentions(good: DataFrame) -> DataFrame:
    """Every two tickers with good signals in the same post: shared posts, the mean difference of their scores
    (6 places) and how often one is positive and the other negative. A ticker's first signal in a post counts.

    A post's tickers come from one model answer, so the lists that are paired up stay short."""
    judged = good.groupBy("kafka_partition", "kafka_offset", "llm_ticker").agg(F.min_by("sentiment_score", "signal_pos").alias("score"))
    posts = judged.groupBy("kafka_partition", "kafka_offset").agg(F.array_sort(F.collect_list(F.struct("llm_ticker", "score"))).alias("all"))
    first = posts.select("all", F.posexplode("all").alias("i", "a"))
    pairs = first.select("a", F.explode(F.slice("all", F.col("i") + 2, F.size("all"))).alias("b"))
    return pairs.groupBy(F.col("a.llm_ticker").alias("ticker_a"), F.col("b.llm_ticker").alias("ticker_b")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.round(F.avg(F.col("a.score") - F.col("b.score")), 6).alias("mean_gap"),
        F.count(F.when(F.signum("a.score") * F.signum("b.score") < 0, 1)).alias("n_opposed"),
    )


def judgement_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per ticker how ``new`` signals of the same posts differ from ``old`` ones: posts judged by each and by both, the
    mean change of the score (6 places) and the posts whose score changed its sign.

    Only good signals count, and of a ticker named twice in an answer the first one."""
    def judged(stored: DataFrame, name: str) -> DataFrame:
        return stored.where(F.col("status") == "ok").groupBy("kafka_partition", "kafka_offset", "llm_ticker").agg(F.min_by("sentiment_score", "signal_pos").alias(name))

    both = judged(old, "old").join(judged(new, "new"), ["kafka_partition", "kafka_offset", "llm_ticker"], "full")
    change = F.col("new") - F.col("old")
    return both.groupBy("llm_ticker").agg(
        F.count("old").alias("n_old"), F.count("new").alias("n_new"), F.count(change).alias("n_both"),
        F.round(F.avg(change), 6).alias("mean_change"),
        F.count(F.when(F.signum("old") * F.signum("new") < 0, 1)).alias("n_flipped"),
    )
