"""Stored signals: posts joined to their model reply, exploded into typed rows, deduplicated by post."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalforge.functions.time import epoch_seconds_to_ts, utc_date
from signalforge.operators.completions import explode_signals, latest_reply, parse_completions
from signalforge.operators.posts import MESSAGE_KEY, POST_FIELDS, cashtag_posts, decode_posts

STORED_COLUMNS = [
    "kafka_partition", "kafka_offset", "signal_pos", "post_id", "source", "text", "extracted_ticker",
    "llm_ticker", "sentiment_score", "llm_reasoning", "signal_ts", "status",
]


def latest_deliveries(tagged: DataFrame) -> DataFrame:
    """Keep one delivery per post (five decoded fields, nulls equal): the latest by
    (kafka_ts, kafka_partition, kafka_offset), as an upsert in arrival order would leave it.

    A grouped ``max_by`` combines on the map side, so a post replayed many times stays cheap.
    """
    order = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    return (
        tagged.groupBy(*POST_FIELDS)
        .agg(F.max_by(F.struct("kafka_partition", "kafka_offset", "kafka_ts", "extracted_ticker"), order).alias("_w"))
        .select("_w.kafka_partition", "_w.kafka_offset", "_w.kafka_ts", *POST_FIELDS, "_w.extracted_ticker")
    )


def score_tagged_posts(tagged: DataFrame, replies: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Join tagged posts to their latest reply and explode it into stored-signal rows.

    A post without a reply row counts as a backend failure. The join is on the message key; Spark
    broadcasts the reply side only when adaptive execution measures it under the broadcast threshold.
    """
    joined = tagged.join(latest_reply(replies), MESSAGE_KEY, "left")
    parsed = parse_completions(joined)
    carry = carry or []
    keep = MESSAGE_KEY + POST_FIELDS + ["extracted_ticker"] + carry
    rows = explode_signals(parsed, keep)
    return rows.select(
        *carry,
        "kafka_partition",
        "kafka_offset",
        "signal_pos",
        "post_id",
        "source",
        "text",
        "extracted_ticker",
        F.col("ticker").alias("llm_ticker"),
        F.col("sentiment").alias("sentiment_score"),
        F.col("reasoning").alias("llm_reasoning"),
        epoch_seconds_to_ts("timestamp").alias("signal_ts"),
        "status",
    )


def signal_backfill(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Stored signals rebuilt from landed messages and recorded replies; replays keep their own rows."""
    return score_tagged_posts(cashtag_posts(messages), replies)


def upserted_signals(messages: DataFrame, replies: DataFrame, tagged: DataFrame | None = None) -> DataFrame:
    """Stored signals as left by upserting every delivery by post key: only the latest delivery's rows.
    ``tagged`` may pass already decoded tagged posts (with ``kafka_ts``) to avoid decoding again."""
    if tagged is None:
        tagged = cashtag_posts(messages, keep=MESSAGE_KEY + ["kafka_ts"])
    return score_tagged_posts(latest_deliveries(tagged), replies)


def good_signals(stored: DataFrame) -> DataFrame:
    """Signals that count on dashboards: status 'ok' and a known event time."""
    return stored.where((F.col("status") == "ok") & F.col("signal_ts").isNotNull())


STATUS_METRICS = ["messages", "undecodable", "no_cashtag", "tagged", "ok", "incomplete", "format_error", "backend_error"]


def signal_status_report(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Counts of what the signal job read, dropped and stored, one row per metric (zeros included)."""
    return status_counts(messages, signal_backfill(messages, replies))


def status_counts(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """:func:`signal_status_report` where the stored signals of ``messages`` are at hand.

    Two global aggregates with partial aggregation, one over the messages and one over the stored rows;
    no texts are kept between them.
    """
    decoded = decode_posts(messages)
    all_null = F.col("post_id").isNull() & F.col("timestamp").isNull() & F.col("source").isNull() & F.col(
        "text"
    ).isNull() & F.col("author").isNull()
    tagged = F.regexp_extract(F.coalesce(F.col("text"), F.lit("")), r"\$([A-Z]{1,5})", 0) != ""
    msg_counts = decoded.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(all_null, 1)).alias("undecodable"),
        F.count(F.when(~all_null & ~tagged, 1)).alias("no_cashtag"),
        F.count(F.when(~all_null & tagged, 1)).alias("tagged"),
    )
    row_counts = stored.agg(
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in STATUS_METRICS[4:]]
    )
    return _stack_metrics(msg_counts, STATUS_METRICS[:4]).unionByName(_stack_metrics(row_counts, STATUS_METRICS[4:]))


def _stack_metrics(one_row: DataFrame, metrics: list[str]) -> DataFrame:
    """Turn a one-row frame of named counts into (metric, n) rows, in the given order."""
    stack = ", ".join(f"'{m}', `{m}`" for m in metrics)
    return one_row.selectExpr(f"stack({len(metrics)}, {stack}) AS (metric, n)").select(
        "metric", F.col("n").cast("bigint")
    )


def post_key() -> Column:
    """Opaque deterministic key of a post: SHA-256 of its five decoded fields as JSON (nulls kept)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in POST_FIELDS]), {"ignoreNullFields": "false"}), 256)


LOG_COLUMNS = ["post_key", "kafka_ts", "reply_attempt", "reply_id"] + STORED_COLUMNS


def signal_log_rows(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Stored-signal rows of every tagged delivery for the log, with its post key, its broker time and the
    reply they come from (-1 where no reply is recorded yet)."""
    tagged = cashtag_posts(messages, keep=MESSAGE_KEY + ["kafka_ts"]).withColumn("post_key", post_key())
    scored = score_tagged_posts(tagged, replies, carry=["post_key", "kafka_ts", "attempt", "reply_id"])
    return scored.withColumnRenamed("attempt", "reply_attempt").fillna(-1, ["reply_attempt", "reply_id"]).select(*LOG_COLUMNS)


def live_log_rows(log: DataFrame) -> DataFrame:
    """The rows of the log that an upsert by post key leaves: per post, only those of the delivery with the latest
    (kafka_ts, kafka_partition, kafka_offset), and of these the rows of its latest reply. Appending the same
    deliveries again, or in other batches, does not change them.

    The winner per post is an aggregate (combined on the map side) joined back on the delivery key,
    which is unique per delivery, so replayed posts cannot skew the join.
    """
    reply = ["kafka_partition", "kafka_offset", "reply_attempt", "reply_id"]
    winners = log.groupBy("post_key").agg(F.max(F.struct("kafka_ts", *reply)).alias("_w")).select(
        "post_key", *[f"_w.{c}" for c in reply]
    )
    # The delivery key determines the post key, so deduplicating on all columns of the join is the same as
    # on the delivery and signal position, and reuses the join's partitioning instead of a new shuffle.
    return log.join(winners, ["post_key", *reply]).dropDuplicates(["post_key", *reply, "signal_pos"])


def upsert_view(log: DataFrame) -> DataFrame:
    """The stored signals as a reader sees them: :func:`live_log_rows` without the columns of the log."""
    return live_log_rows(log).select(*STORED_COLUMNS)


def removed_per_day(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per UTC day on which signals were delivered: log rows before and after a compaction, and those removed."""
    day = utc_date("kafka_ts").alias("day")
    counts = before.groupBy(day).agg(F.count("*").alias("n_before")).join(after.groupBy(day).agg(F.count("*").alias("n_after")), "day", "left").fillna(0, ["n_after"])
    return counts.withColumn("n_removed", F.col("n_before") - F.col("n_after"))


FAILED = ["backend_error", "format_error"]


def failed_posts(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Posts whose latest delivery has no readable answer, with the reason and the post's own fields.

    Sent to the topic again, such a post decodes to the same fields, so its new answer replaces the failure."""
    tagged = cashtag_posts(messages, keep=MESSAGE_KEY + ["kafka_ts"])
    answered = parse_completions(latest_deliveries(tagged).join(latest_reply(replies), MESSAGE_KEY, "left"))
    return answered.where(F.col("status").isin(FAILED)).select(*MESSAGE_KEY, F.col("status").alias("reason"), *POST_FIELDS)
