"""Live signal jobs: scoring the post topic, windowed sentiment and spike alerts."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalforge.functions.templates import DEFAULT_SCORING_INSTRUCTION
from signalforge.functions.time import epoch_seconds_to_ts
from signalforge.operators.completions import explode_signals, latest_reply, parse_completions
from signalforge.operators.models import completion_udf
from signalforge.operators.posts import MESSAGE_KEY, cashtag_posts, render_scoring_prompts
from signalforge.operators.signals import good_signals, post_key
from signalforge.operators.windows import preceding_rows_stats
from signalforge.session import materialize, shuffle_partitions
from signalforge.sources.sinks import append_rows
from signalforge.streaming.batch_sink import batch_ids_before, forward_batch, read_latest, read_sink, write_batch

SIGNAL_SINK_COLUMNS = [
    "post_key", "signal_pos", "post_id", "source", "text", "extracted_ticker", "llm_ticker", "sentiment_score",
    "llm_reasoning", "signal_ts", "status", "kafka_ts", "kafka_partition", "kafka_offset",
]


SERVING_MAX_TOKENS = 300


def score_stream(messages: DataFrame, factory, instruction: str = DEFAULT_SCORING_INSTRUCTION, timeout: float = 10.0,
                 max_tokens: int = SERVING_MAX_TOKENS, recorded: DataFrame | None = None) -> DataFrame:
    """Decode and filter posts, call the model once per tagged delivery (``fn(prompt, max_tokens=...)``),
    and explode typed signals.

    Works on a streaming or a batch frame of topic records. Untagged posts never reach the model;
    a failed, slow or non-text call becomes a backend failure row. With ``recorded``, a table of model replies, each
    message gets its last recorded reply instead of a call, to run a past stream again as it was.
    """
    tagged = cashtag_posts(messages, keep=MESSAGE_KEY + ["kafka_ts"]).withColumn("post_key", post_key())
    if recorded is None:
        call = completion_udf(factory, timeout, max_tokens=max_tokens)(F.col("prompt"))
        scored = render_scoring_prompts(tagged, instruction).withColumn("_call", call).select(
            *tagged.columns, "_call.completion", "_call.http_status"
        )
    else:
        scored = tagged.join(latest_reply(recorded).drop("attempt", "reply_id"), MESSAGE_KEY, "left")
    rows = explode_signals(parse_completions(scored), tagged.columns)
    return rows.select(
        "post_key", "signal_pos", "post_id", "source", "text", "extracted_ticker",
        F.col("ticker").alias("llm_ticker"), F.col("sentiment").alias("sentiment_score"),
        F.col("reasoning").alias("llm_reasoning"), epoch_seconds_to_ts("timestamp").alias("signal_ts"),
        "status", "kafka_ts", "kafka_partition", "kafka_offset",
    )


def start_signal_stream(
    messages: DataFrame, factory, sink_dir: str, checkpoint_dir: str, instruction: str = DEFAULT_SCORING_INSTRUCTION,
    timeout: float = 10.0, trigger: dict | None = None, index: dict | None = None, recorded: DataFrame | None = None,
    then: Callable[[SparkSession, int], None] | None = None,
) -> StreamingQuery:
    """The live job: score the topic stream and upsert signals by (post key, signal position).

    Each micro-batch is written once to its own folder (model calls happen in that single write);
    the reader resolves replays, so a replayed payload rewrites the same keys. The checkpoint holds the
    source offsets, so a restart resumes without losing or repeating batches. Each batch's row counts
    by status are published as the observed metric ``signal_status`` in the query's progress.

    With ``index`` (keyword arguments of :func:`signalforge.sources.sinks.append_rows`) every batch's signals,
    failures included, also go to a search index or another Spark sink, with ``signal_id`` as the id to write by:
    ``{"fmt": "es", "options": {"es.resource": "signals", "es.mapping.id": "signal_id"}}``.
    ``then(spark, batch_id)`` runs after each batch is stored.
    """
    scored = score_stream(messages, factory, instruction, timeout, recorded=recorded).observe(
        "signal_status",
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in ("ok", "incomplete", "format_error", "backend_error")],
    )
    signal_id = F.concat_ws(":", "post_key", "signal_pos").alias("signal_id")

    def step(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, sink_dir)
        if index:
            forward_batch(batch.sparkSession, batch_id, sink_dir, lambda rows: append_rows(rows.select(signal_id, "*"), **index))
        if then:
            then(batch.sparkSession, batch_id)

    writer = scored.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_signal_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current stored signals: one row per (post key, signal position), the latest delivery winning."""
    latest = read_latest(spark, sink_dir, ["post_key", "signal_pos"], ["kafka_ts", "kafka_partition", "kafka_offset"])
    return latest.select(*[c for c in SIGNAL_SINK_COLUMNS if c not in ("kafka_ts", "kafka_partition", "kafka_offset")])


def not_ahead(good: DataFrame) -> DataFrame:
    """Signals dated at most a day ahead of the clock; the rest come from posts whose time is in milliseconds."""
    return good.where(F.col("signal_ts") <= F.current_timestamp() + F.expr("INTERVAL 1 DAY"))


def windowed_sentiment(good: DataFrame, size: str = "1 hour", slide: str | None = None, lateness: str = "7 days") -> DataFrame:
    """Per-ticker count and mean score (6 places) in epoch-aligned event-time windows, with a
    watermark on ``signal_ts``; state of a window is dropped once the watermark passes its end.

    Future-dated signals are left out (:func:`not_ahead`): one would move the watermark far ahead and silence
    every other window."""
    win = F.window("signal_ts", size, slide) if slide else F.window("signal_ts", size)
    return (
        not_ahead(good)
        .withWatermark("signal_ts", lateness)
        .groupBy(win.alias("w"), "llm_ticker")
        .agg(F.count(F.lit(1)).alias("n_signals"), F.round(F.avg("sentiment_score"), 6).alias("mean_sentiment"))
        .select("llm_ticker", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_signals", "mean_sentiment")
    )


def start_windowed_sentiment(
    good: DataFrame, sink_dir: str, checkpoint_dir: str, size: str = "1 hour", slide: str | None = None,
    lateness: str = "7 days", trigger: dict | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Run :func:`windowed_sentiment` in update mode: every batch writes the windows it changed, so the
    sink is current after each batch (append mode would hold back windows until the watermark passes).
    Window state lives in the checkpoint and survives restarts.

    Every batch opens and saves each of the ``state_partitions``, changed or not, so a few for each core of the
    cluster do (by default as many as the session's shuffles have). A checkpoint keeps the number it began with."""
    agg = windowed_sentiment(good, size, slide, lateness)
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_batch(df, bid, sink_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
    )
    with shuffle_partitions(good.sparkSession, state_partitions):
        return writer.start()


def read_window_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_latest(spark, sink_dir, ["llm_ticker", "window_start"])


ALERT_COLUMNS = [
    "kafka_partition", "kafka_offset", "signal_pos", "llm_ticker", "signal_ts", "sentiment_score", "n_prior", "prior_mean", "diff",
]
_ORDER = ["signal_ts", "post_id", "signal_pos", "kafka_partition", "kafka_offset"]
_TAIL_COLUMNS = ["llm_ticker", *_ORDER, "sentiment_score"]


def _last_rows(rows: DataFrame, n: int, bucket_seconds: int = 3600) -> DataFrame:
    """The last ``n`` rows per ticker in signal order, found per (ticker, hour) first so a busy ticker
    is ranked in pieces: only the per-hour tails (at most ``n`` rows each) meet in the final ranking."""
    hour = F.floor(F.unix_micros("signal_ts") / F.lit(bucket_seconds * 1_000_000))
    desc = [F.col(c).desc() for c in _ORDER]
    per_hour = rows.withColumn("_h", hour).withColumn(
        "_r", F.row_number().over(Window.partitionBy("llm_ticker", "_h").orderBy(*desc))
    ).where(F.col("_r") <= n)
    return per_hour.withColumn("_r", F.row_number().over(Window.partitionBy("llm_ticker").orderBy(*desc))).where(
        F.col("_r") <= n
    ).select(*_TAIL_COLUMNS)


def _rows_to_keep(rows: DataFrame, n: int, lateness: str) -> DataFrame:
    """What later batches may need: all rows of the last ``lateness`` and, per ticker, the ``n`` before those."""
    start = rows.agg((F.max("signal_ts") - F.expr(f"INTERVAL {lateness}")).alias("t")).select(F.unix_micros("t")).first()[0]
    if start is None:
        return rows.select(*_TAIL_COLUMNS)
    recent = F.unix_micros("signal_ts") >= start
    return rows.where(recent).select(*_TAIL_COLUMNS).unionByName(_last_rows(rows.where(~recent), n))


def spike_alerts_batch(batch: DataFrame, tails: DataFrame | None, n: int = 10, threshold: float = 0.5,
                       lateness: str = "7 days") -> tuple[DataFrame, DataFrame]:
    """(alerts, new tails) for one micro-batch of good signals, given the tails left by earlier batches.

    The batch's rows and the earlier tails are ordered together by signal order, and each batch row is checked
    against the up-to-``n`` signals before it with the same bucketed computation as
    :func:`signalforge.operators.analytics.sentiment_spikes`. All of it runs on the JVM. The tails hold the
    signals of the last ``lateness`` without their texts, so a signal that late is still compared with those
    before it in event time, and ``n`` older ones per ticker.
    """
    rows = batch.select(*_TAIL_COLUMNS).withColumn("_new", F.lit(True))
    if tails is not None:
        rows = rows.unionByName(tails.select(*_TAIL_COLUMNS).withColumn("_new", F.lit(False)))
    rows = materialize(rows)
    stats = preceding_rows_stats(rows, "llm_ticker", "signal_ts", _ORDER, "sentiment_score", n)
    prior_mean = F.round(F.col("sum_prior") / F.col("n_prior"), 6)
    alerts = (
        stats.where(F.col("_new") & (F.col("n_prior") >= 3))
        .withColumn("prior_mean", prior_mean)
        .withColumn("diff", F.round(F.col("sentiment_score") - F.col("prior_mean"), 6))
        .where(F.abs(F.col("diff")) > F.lit(threshold))
        .select(*ALERT_COLUMNS)
    )
    return alerts, _rows_to_keep(rows, n, lateness)


def start_spike_alerts(good: DataFrame, sink_dir: str, checkpoint_dir: str, n: int = 10, threshold: float = 0.5,
                       trigger: dict | None = None, lateness: str = "7 days") -> StreamingQuery:
    """Raise spike alerts as signals arrive. Alerts go to ``sink_dir/alerts`` and the tails to
    ``sink_dir/tails``, both per batch id, so a replayed batch finds the tails of the batch before it
    and writes nothing twice; a restart resumes from the checkpointed offsets."""
    alerts_dir, tails_dir = os.path.join(sink_dir, "alerts"), os.path.join(sink_dir, "tails")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = batch_ids_before(spark, tails_dir, batch_id)
        tails = None
        if earlier is not None:
            last = earlier.agg(F.max("batch_id")).first()[0]
            tails = earlier.where(F.col("batch_id") == last).drop("batch_id") if last is not None else None
        alerts, new_tails = spike_alerts_batch(batch, tails, n, threshold, lateness)
        write_batch(alerts, batch_id, alerts_dir)
        write_batch(new_tails, batch_id, tails_dir)

    return (
        not_ahead(good).select(*_TAIL_COLUMNS).writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_alerts(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_sink(spark, os.path.join(sink_dir, "alerts")).select(*ALERT_COLUMNS)


def _stored_now(rows: DataFrame) -> DataFrame:
    """Of all scored deliveries, the signals of each post's latest one, in whatever batches they came."""
    delivery = ["kafka_ts", "kafka_partition", "kafka_offset"]
    latest = rows.groupBy("post_key").agg(F.max(F.struct(*delivery)).alias("_d")).select("post_key", "_d.*")
    return rows.join(latest, ["post_key", *delivery]).dropDuplicates(["post_key", *delivery, "signal_pos"])


def ticker_states(good: DataFrame, n: int = 10, threshold: float = 0.5, seconds: int = 86_400) -> DataFrame:
    """Per ticker: its latest signal, count and mean score of the ``seconds`` up to it, and whether it departs by more
    than ``threshold`` from the mean of the up to ``n`` signals before it (at least three)."""
    tails = _last_rows(good, n + 1).groupBy("llm_ticker").agg(
        F.array_sort(F.collect_list(F.struct(*_ORDER, "sentiment_score"))).alias("tail")
    )
    last, n_prior = F.element_at("tail", -1), F.size("tail") - 1
    total = F.aggregate(F.slice("tail", 1, n_prior), F.lit(0.0), lambda acc, x: acc + x["sentiment_score"])
    gap = F.round(last["sentiment_score"] - F.round(F.try_divide(total, n_prior), 6), 6)
    latest = tails.select(
        "llm_ticker", last["signal_ts"].alias("latest_ts"), last["sentiment_score"].alias("latest_sentiment"),
        ((n_prior >= 3) & (F.abs(gap) > threshold)).alias("alert"),
    )
    # Joined by ticker and hour, so that the signals of a busy ticker don't meet in one task.
    hour, last_hour = (F.floor(F.unix_micros(c) / F.lit(3_600_000_000)) for c in ("signal_ts", "latest_ts"))
    hours = latest.withColumn("_h", F.explode(F.sequence(last_hour - (seconds // 3600 + 1), last_hour)))
    age = F.unix_micros("latest_ts") - F.unix_micros("signal_ts")
    recent = good.select("llm_ticker", "signal_ts", "sentiment_score", hour.alias("_h")).join(hours, ["llm_ticker", "_h"]).where(age <= seconds * 1_000_000)
    return recent.groupBy("llm_ticker", "latest_ts", "latest_sentiment", "alert").agg(
        F.count(F.lit(1)).alias("n_24h"), F.round(F.avg("sentiment_score"), 6).alias("mean_24h")
    ).select(*DASHBOARD_COLUMNS)


DASHBOARD_COLUMNS = ["llm_ticker", "latest_ts", "latest_sentiment", "n_24h", "mean_24h", "alert"]


def start_live_dashboard(messages: DataFrame, factory, sink_dir: str, checkpoint_dir: str, **scoring) -> StreamingQuery:
    """Score the topic and keep every ticker's latest sentiment, 24-hour mean and alert state current.

    ``scoring`` goes to :func:`start_signal_stream`, which stores the signals under ``sink_dir/signals``. Each batch
    then refreshes the tickers it touched, also those of earlier deliveries that it replaces. A late post counts at its
    own time, however late, so a refresh reads times and scores of all stored signals, without texts: let a
    trigger gather minutes of posts. Posts dated after their arrival are left out.
    """
    signals_dir, states_dir = f"{sink_dir}/signals", f"{sink_dir}/tickers"

    def refresh(spark: SparkSession, batch_id: int) -> None:
        rows = read_sink(spark, signals_dir)
        arrived = rows.where(F.col("batch_id") == batch_id).select("post_key").distinct()
        touched = materialize(rows.join(arrived, "post_key", "left_semi").select("llm_ticker").distinct())
        # The tickers are sent to the signals: a shuffle by ticker would bring all signals of a busy one to one task.
        good = good_signals(_stored_now(rows)).where(F.col("signal_ts") <= F.col("kafka_ts")).join(F.broadcast(touched), "llm_ticker", "left_semi")
        # A ticker whose last good signal was replaced gets a row of nulls, which the reader leaves out.
        write_batch(touched.join(ticker_states(good), "llm_ticker", "left"), batch_id, states_dir)

    return start_signal_stream(messages, factory, signals_dir, checkpoint_dir, then=refresh, **scoring)


def read_live_dashboard(spark: SparkSession, sink_dir: str) -> DataFrame:
    """One row per ticker with a good signal, as of the last batch."""
    return read_latest(spark, f"{sink_dir}/tickers", ["llm_ticker"]).where(F.col("latest_ts").isNotNull()).select(*DASHBOARD_COLUMNS)
