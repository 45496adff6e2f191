"""Jobs over recorded model replies and stored signals, and the dashboard measures built on them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from signalforge.operators import analytics, completions, posts, prices, signals, summaries
from signalforge.plans.sql_fragments import KEPT_BARS_CTE, parsed_replies_cte, stored_signals_cte
from signalforge.sources.sinks import new_run, write_table
from signalforge.session import materialize, work_dir
from signalforge.sources.storage import existing, remove
from signalforge.sources.tables import read_table
from signalforge.sources.topics import publish_posts
from signalforge.streaming.batch_sink import append_batch, compact, read_sink


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "post_messages"), read_table(spark, tables_dir, "model_replies")


def parse_completions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recorded reply split into reasoning and body, with the body checked strictly as JSON."""
    replies = read_table(spark, tables_dir, "model_replies")
    return completions.parse_completions(replies).select("reply_id", *completions.PARSE_COLUMNS)


PARSE_COMPLETIONS_SQL = f"""WITH {parsed_replies_cte('model_replies')}
SELECT reply_id, status, reasoning, body,
       CASE WHEN status = 'parsed' THEN len(sigs)::INTEGER END AS n_signals,
       CASE WHEN status = 'format_error' THEN 'LLM Format Error. Raw output: ' || body END AS error
FROM parsed"""


def explode_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed signal row per company in each recorded reply, with defaults and a status."""
    replies = read_table(spark, tables_dir, "model_replies")
    return completions.explode_signals(completions.parse_completions(replies), ["reply_id"])


EXPLODE_SIGNALS_SQL = f"""WITH {parsed_replies_cte('model_replies')}
SELECT reply_id, signal_pos::INTEGER AS signal_pos, ticker, sentiment, sig_reasoning AS reasoning, sig_status AS status
FROM exploded"""


def signal_backfill(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stored signals rebuilt in batch from landed messages and recorded replies. The table and the counts
    of :func:`signal_status_report` replace those of the last run under ``output_dir`` (default: a new
    folder under the checkpoint folder)."""
    messages, replies = _tables(spark, tables_dir)
    with new_run(spark, output_dir or work_dir(spark, "signal_backfill")) as run:
        stored = write_table(signals.signal_backfill(messages, replies), f"{run}/stored_signals")
        write_table(signals.status_counts(messages, stored), f"{run}/signal_status_report")
    return stored


SIGNAL_BACKFILL_SQL = f"""WITH {stored_signals_cte(False)}
SELECT * FROM stored"""


def stored_signal_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every delivery's signals into the stored-signal table by post key and signal position, so
    replayed deliveries replace rather than duplicate rows. The table is an append-only log under
    ``table_dir`` (default: a new folder under the checkpoint folder) read through its upsert view, and
    :func:`signal_store_compaction` keeps it small. Returns the view after the merge."""
    log = os.path.join(table_dir or work_dir(spark, "stored_signals"), "signal_log")
    append_batch(signals.signal_log_rows(*_tables(spark, tables_dir)), log)
    return signals.upsert_view(read_sink(spark, log))


STORED_SIGNAL_UPSERT_SQL = f"""WITH {stored_signals_cte(True)}
SELECT * FROM stored"""


def signal_store_compaction(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Rewrite the table of :func:`stored_signal_upsert` so that only live signals remain, and report per delivery day
    how many rows went.

    An existing table under ``table_dir`` is compacted as it is. Without one, the deliveries of ``tables_dir`` are
    appended to a new table first, and what they took is freed afterwards. Folders of earlier runs are listed in the
    table ``replaced`` instead, for their owner to remove once no older reader needs them. Readers see the same live
    signals all the time, also if the run is cut short, and signals that arrive meanwhile are kept."""
    folder = table_dir or work_dir(spark, "stored_signals")
    log = os.path.join(folder, "signal_log")
    own = [] if existing(spark, log) else [append_batch(signals.signal_log_rows(*_tables(spark, tables_dir)), log)]
    done = compact(spark, log, signals.live_log_rows, ["post_key", "signal_pos"])
    with new_run(spark, os.path.join(folder, "compactions")) as run:
        report = write_table(signals.removed_per_day(done.before, done.after), f"{run}/report")
        others = [(f,) for f in done.replaced if not f.endswith(tuple(own))]
        write_table(spark.createDataFrame(others, "folder string"), f"{run}/replaced")
    remove(spark, own)
    return report


SIGNAL_STORE_COMPACTION_SQL = f"""WITH {stored_signals_cte(False)},
live AS ({STORED_SIGNAL_UPSERT_SQL})
SELECT CAST(m.kafka_ts AS DATE) AS day, count(*) AS n_before, count(l.kafka_offset) AS n_after, count(*) - count(l.kafka_offset) AS n_removed
FROM stored s JOIN (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts FROM post_messages) m USING (kafka_partition, kafka_offset)
LEFT JOIN live l USING (kafka_partition, kafka_offset, signal_pos)
GROUP BY ALL"""


def signal_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the signal job read, dropped and stored, by outcome."""
    return signals.signal_status_report(*_tables(spark, tables_dir))


SIGNAL_STATUS_REPORT_SQL = f"""WITH {stored_signals_cte(False)},
m AS (
  SELECT count(*) AS messages,
         count(*) FILTER (WHERE post_id IS NULL AND "timestamp" IS NULL AND source IS NULL AND text IS NULL AND author IS NULL) AS undecodable,
         (SELECT count(*) FROM tagged) AS tagged
  FROM decoded
)
SELECT 'messages' AS metric, messages AS n FROM m
UNION ALL SELECT 'undecodable', undecodable FROM m
UNION ALL SELECT 'no_cashtag', messages - undecodable - tagged FROM m
UNION ALL SELECT 'tagged', tagged FROM m
UNION ALL SELECT s, (SELECT count(*) FROM stored WHERE status = s)
  FROM (VALUES ('ok'), ('incomplete'), ('format_error'), ('backend_error')) t(s)"""


def _good(spark: SparkSession, tables_dir: str, reused: bool = False) -> DataFrame:
    """Good signals of the upserted table; ``reused`` materialises them once for jobs that read them
    several times, without texts."""
    good = signals.good_signals(signals.upserted_signals(*_tables(spark, tables_dir)))
    return materialize(good.select(*analytics.SIGNAL_ORDER, "llm_ticker", "sentiment_score")) if reused else good


def ticker_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: good signals, mean, min, max and latest score, as on the live dashboard."""
    return analytics.ticker_sentiment(_good(spark, tables_dir))


_SUMMARY_COLS = """count(*) AS n_signals, round(avg(sentiment_score), 6) AS mean_sentiment,
       min(sentiment_score) AS min_sentiment, max(sentiment_score) AS max_sentiment,
       arg_max(sentiment_score, (signal_ts, post_id, signal_pos, kafka_partition, kafka_offset)) AS latest_sentiment"""

TICKER_SENTIMENT_SUMMARY_SQL = f"""WITH {stored_signals_cte(True)}
SELECT llm_ticker, {_SUMMARY_COLS} FROM good GROUP BY llm_ticker"""


def ticker_daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and UTC day: count, mean, min, max and latest score of good signals."""
    return analytics.ticker_sentiment(_good(spark, tables_dir), by_day=True)


TICKER_DAILY_SENTIMENT_SQL = f"""WITH {stored_signals_cte(True)}
SELECT llm_ticker, CAST(signal_ts AS DATE) AS day, {_SUMMARY_COLS} FROM good GROUP BY ALL"""


def moving_sentiment_24h(spark: SparkSession, tables_dir: str, seconds: int = 86_400) -> DataFrame:
    """Trailing 24-hour mean score per ticker at every good signal."""
    return analytics.moving_sentiment(_good(spark, tables_dir, reused=True), seconds)


MOVING_SENTIMENT_24H_SQL = f"""WITH {stored_signals_cte(True)}
SELECT kafka_partition, kafka_offset, signal_pos, llm_ticker, signal_ts, sentiment_score,
       count(*) OVER w AS n_window, round(avg(sentiment_score) OVER w, 6) AS moving_mean
FROM good
WINDOW w AS (PARTITION BY llm_ticker ORDER BY signal_ts RANGE BETWEEN INTERVAL 86400 SECONDS PRECEDING AND CURRENT ROW)"""


def sentiment_spike_alerts(spark: SparkSession, tables_dir: str, n: int = 10, threshold: float = 0.5) -> DataFrame:
    """Good signals whose score departs from the ticker's recent mean by more than the threshold."""
    return analytics.sentiment_spikes(_good(spark, tables_dir, reused=True), n, threshold)


SENTIMENT_SPIKE_ALERTS_SQL = f"""WITH {stored_signals_cte(True)},
w AS (
  SELECT kafka_partition, kafka_offset, signal_pos, llm_ticker, signal_ts, sentiment_score,
         (count(*) OVER p)::INTEGER AS n_prior, round(avg(sentiment_score) OVER p, 6) AS prior_mean
  FROM good
  WINDOW p AS (PARTITION BY llm_ticker ORDER BY signal_ts, post_id, signal_pos, kafka_partition, kafka_offset
               ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT *, round(sentiment_score - prior_mean, 6) AS diff FROM w
WHERE n_prior >= 3 AND abs(round(sentiment_score - prior_mean, 6)) > 0.5"""


def approx_sentiment_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of good scores per ticker and day."""
    return analytics.sentiment_quantiles(_good(spark, tables_dir))


def rolling_month_sentiment(spark: SparkSession, tables_dir: str, store_dir: str | None = None, days: int = 30, since: dt.datetime | None = None) -> DataFrame:
    """Per ticker and day, approximate quantiles of scores and distinct authors of the last ``days`` dates.

    They come from summaries per ticker and hour, which the job keeps under ``store_dir`` (default: a new folder under
    the checkpoint folder) and which answer any other span too (:func:`sentiment_between`). Later runs pass as
    ``since`` the time of the run before, and add only hours that changed from then on."""
    store = os.path.join(store_dir or work_dir(spark, "sentiment_summaries"), "hourly_summaries")
    append_batch(summaries.hourly_summaries(*_tables(spark, tables_dir), since), store)
    return summaries.rolling_sentiment(summaries.current_summaries(read_sink(spark, store)), days)


def sentiment_between(spark: SparkSession, store_dir: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The measures of :func:`rolling_month_sentiment` for any span of whole hours, from its stored summaries alone."""
    store = os.path.join(store_dir, "hourly_summaries")
    return summaries.sentiment_between(summaries.current_summaries(read_sink(spark, store)), start, end)


def reply_retry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scored message: attempts taken and how the last attempt ended."""
    return analytics.reply_retries(read_table(spark, tables_dir, "model_replies"))


REPLY_RETRY_SUMMARY_SQL = """
SELECT kafka_partition, kafka_offset, count(*) AS n_attempts, max(attempt) AS final_attempt,
  CASE WHEN arg_max(http_status, (attempt, reply_id)) = 200 AND arg_max(completion IS NOT NULL, (attempt, reply_id)) THEN 'ok'
       WHEN arg_max(http_status IS NULL, (attempt, reply_id)) THEN 'timeout' ELSE 'http_error' END AS final_status,
  sum(latency_ms)::BIGINT AS total_latency_ms
FROM model_replies GROUP BY kafka_partition, kafka_offset"""


def backend_failure_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly requests, timeouts and server errors of the scoring model, with mean latency."""
    return analytics.backend_failures(read_table(spark, tables_dir, "model_replies"))


BACKEND_FAILURE_HOURLY_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, requested_ts::TIMESTAMP) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (WHERE http_status IS NULL) AS n_timeouts,
       count(*) FILTER (WHERE http_status <> 200) AS n_errors, avg(latency_ms) AS mean_latency_ms
FROM model_replies GROUP BY ALL"""


def watchlist_signal_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watched ticker: tagged posts naming it first and good signals it received."""
    messages, replies = _tables(spark, tables_dir)
    tagged = materialize(posts.cashtag_posts(messages, keep=posts.MESSAGE_KEY + ["kafka_ts"]))
    good = signals.good_signals(signals.upserted_signals(messages, replies, tagged=tagged))
    return analytics.watchlist_coverage(read_table(spark, tables_dir, "watchlist"), tagged, good)


WATCHLIST_SIGNAL_COVERAGE_SQL = f"""WITH {stored_signals_cte(True)}
SELECT w.ticker, w.pos,
       (SELECT count(*) FROM tagged t WHERE t.extracted_ticker = w.ticker) AS n_tagged,
       (SELECT count(*) FROM good g WHERE g.llm_ticker = w.ticker) AS n_ok_signals
FROM watchlist w"""


def ticker_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the model's first ticker agrees with the regex cashtag, per extracted ticker."""
    return analytics.ticker_agreement(signals.signal_backfill(*_tables(spark, tables_dir)))


TICKER_AGREEMENT_SQL = f"""WITH {stored_signals_cte(False)}
SELECT extracted_ticker, count(*) AS n, count(*) FILTER (WHERE llm_ticker = extracted_ticker) AS n_agree,
       (count(*) FILTER (WHERE llm_ticker = extracted_ticker))::DOUBLE / count(*) AS agree_rate
FROM stored WHERE signal_pos = 0 AND status = 'ok' GROUP BY extracted_ticker"""


def sentiment_dashboard_refresh(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Refresh the dashboard in one run: the upserted signals are written first; the daily summary, trailing
    means and spike alerts are all derived from that one table, so the replies are parsed once and every
    measure sees the same rows. The tables replace those of the last run under ``output_dir`` (default: a new
    folder under the checkpoint folder). Returns the daily summary."""
    with new_run(spark, output_dir or work_dir(spark, "sentiment_dashboard")) as run:
        good = write_table(_good(spark, tables_dir), f"{run}/good_signals")
        write_table(analytics.moving_sentiment(good), f"{run}/moving_sentiment_24h")
        write_table(analytics.sentiment_spikes(good), f"{run}/sentiment_spike_alerts")
        return write_table(analytics.ticker_sentiment(good, by_day=True), f"{run}/ticker_daily_sentiment")


SENTIMENT_DASHBOARD_REFRESH_SQL = TICKER_DAILY_SENTIMENT_SQL


def ticker_sentiment_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, post source and UTC day: count and mean score of good signals."""
    return analytics.sentiment_by_source(_good(spark, tables_dir))


TICKER_SENTIMENT_BY_SOURCE_SQL = f"""WITH {stored_signals_cte(True)}
SELECT llm_ticker, source, CAST(signal_ts AS DATE) AS day, count(*) AS n_signals,
       round(avg(sentiment_score), 6) AS mean_sentiment
FROM good GROUP BY ALL"""


def co_mentioned_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two tickers judged in the same post: how often, and how differently they are judged."""
    return analytics.co_mentions(_good(spark, tables_dir))


CO_MENTIONED_TICKERS_SQL = f"""WITH {stored_signals_cte(True)},
judged AS (
  SELECT kafka_partition, kafka_offset, llm_ticker, arg_min(sentiment_score, signal_pos) AS s FROM good GROUP BY ALL
)
SELECT a.llm_ticker AS ticker_a, b.llm_ticker AS ticker_b, count(*) AS n_posts, round(avg(a.s - b.s), 6) AS mean_gap,
       count(*) FILTER (WHERE (a.s > 0 AND b.s < 0) OR (a.s < 0 AND b.s > 0)) AS n_opposed
FROM judged a JOIN judged b USING (kafka_partition, kafka_offset)
WHERE a.llm_ticker < b.llm_ticker GROUP BY ALL"""


def sentiment_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a ticker's daily sentiment had the direction of its next price move, and what following it earned."""
    daily = analytics.ticker_sentiment(_good(spark, tables_dir), by_day=True)
    return prices.backtest(daily, read_table(spark, tables_dir, "price_bars"))


SENTIMENT_BACKTEST_SQL = f"""WITH {stored_signals_cte(True)}, {KEPT_BARS_CTE},
days AS (
  SELECT llm_ticker, CAST(signal_ts AS DATE) AS day, round(avg(sentiment_score), 6) AS mean FROM good GROUP BY ALL
),
bars AS (
  SELECT ticker, bar_date, close, lead(close) OVER (PARTITION BY ticker ORDER BY bar_date) AS exit_close
  FROM kept WHERE isfinite(close) AND close > 0
),
entries AS (
  SELECT llm_ticker, mean, close, exit_close, row_number() OVER (PARTITION BY llm_ticker, day ORDER BY bar_date) AS rn
  FROM days JOIN bars ON ticker = llm_ticker AND bar_date > day WHERE mean <> 0
),
moves AS (
  SELECT llm_ticker, mean, (exit_close - close) / close * 100 AS move FROM entries WHERE rn = 1 AND exit_close <> close
)
SELECT llm_ticker, count(*) AS n_days, count(*) FILTER (WHERE mean * move > 0) AS n_hits,
       count(*) FILTER (WHERE mean * move > 0) / count(*) AS hit_rate, round(avg(sign(mean) * move), 6) AS mean_gain_pct
FROM moves GROUP BY llm_ticker"""


def failed_post_requeue(spark: SparkSession, tables_dir: str, publish: dict | None = None) -> DataFrame:
    """Send posts without a readable answer back to the post topic, so that a new answer replaces the failure.

    ``publish`` holds keyword arguments of :func:`signalforge.sources.topics.publish_posts`; by default the
    messages go as text lines to a new folder under the checkpoint folder."""
    run = work_dir(spark, "failed_post_requeue")
    failed = write_table(signals.failed_posts(*_tables(spark, tables_dir)), f"{run}/failed_posts")
    publish_posts(failed, **(publish or {"fmt": "text", "path": f"{run}/post_messages"}))
    return failed


FAILED_POST_REQUEUE_SQL = f"""WITH {stored_signals_cte(True)}
SELECT kafka_partition, kafka_offset, status AS reason, q.post_id, q."timestamp", q.source, q.text, q.author
FROM parsed JOIN _posts q USING (kafka_partition, kafka_offset)
WHERE status IN ('backend_error', 'format_error')"""
