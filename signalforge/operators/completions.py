"""Splitting model completions into reasoning and a strictly parsed JSON answer, and exploding signals.

A completion should be a ``<think>...</think>`` block followed by a JSON array of
``{"ticker", "sentiment", "reasoning"}`` objects. Anything else is kept as a row with a status, so
failed calls and broken answers stay visible and never move a mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalforge.functions import json as J
from signalforge.functions.text import py_strip

# First shortest reasoning block across lines, and every closed block.
THINK_BLOCK = r"(?s)<think>(.*?)</think>"
NO_REASONING = "No reasoning generated."
FORMAT_ERROR_PREFIX = "LLM Format Error. Raw output: "

# Defaults stored for failed calls, unreadable answers and missing fields.
BACKEND_FAILURE = ("ERROR", 0.0, "API Failure")
MISSING_TICKER = "UNKNOWN"
MISSING_REASONING = "No reasoning provided."

PARSE_COLUMNS = ["status", "reasoning", "body", "n_signals", "error"]


def split_reasoning(completion: Column) -> tuple[Column, Column]:
    """(reasoning, body): the first block's stripped content, and the text with all closed blocks removed.

    The first shortest ``<think>...</think>`` match starts at the first ``<think>`` (if that one has no
    closing tag after it, no later one has) and ends at the first ``</think>`` after it, so plain
    string search finds it. When no ``<think>`` follows that block, removing every closed block leaves
    the text before and after it; only otherwise does the regular expression run.
    """
    open_at = F.instr(completion, "<think>")
    close_at = F.when(open_at > 0, F.call_function("locate", F.lit("</think>"), completion, open_at + 7)).otherwise(F.lit(0))
    found = close_at > 0
    inner = F.substring(completion, open_at + 7, close_at - open_at - 7)
    reasoning = F.when(found, py_strip(inner)).otherwise(F.lit(NO_REASONING))
    after = close_at + 8
    single = F.concat(F.substring(completion, F.lit(1), open_at - 1), F.substring(completion, after, F.lit(2**31 - 1)))
    body = py_strip(
        F.when(~found, completion)
        .when(F.call_function("locate", F.lit("<think>"), completion, after) == 0, single)
        .otherwise(F.regexp_replace(completion, THINK_BLOCK, ""))
    )
    return reasoning, body


def signal_objects(v: Column) -> Column:
    """From a strict JSON value: the array of signal objects when the value is one object (a
    one-element array) or an array whose elements are all objects; null otherwise."""
    arr = J.as_variant_array(v)
    return F.when(arr.isNotNull(), F.when(J.all_objects(arr), arr)).when(J.is_object(v), F.array(v))


def parse_completions(df: DataFrame, completion: str = "completion", http_status: str = "http_status") -> DataFrame:
    """Add status ('parsed', 'format_error', 'backend_error'), reasoning, body, n_signals, error and the
    internal ``_signals`` array. Only an HTTP 200 with a completion is read; other columns stay null."""
    called = (F.col(http_status) == 200) & F.col(completion).isNotNull()
    reasoning, body = split_reasoning(F.col(completion))
    staged = df.withColumn("_called", F.coalesce(called, F.lit(False))).withColumn(
        "body", F.when(F.col("_called"), body)
    ).withColumn("reasoning", F.when(F.col("_called"), reasoning))
    keep = staged.columns
    staged = J.with_strict_json(staged, F.col("body"), "_v", keep)
    staged = J.compute_once(staged, signal_objects(F.col("_v")), "_signals", keep)
    status = (
        F.when(~F.col("_called"), "backend_error").when(F.col("_signals").isNotNull(), "parsed").otherwise("format_error")
    )
    return (
        staged.withColumn("status", status)
        .withColumn("n_signals", F.when(F.col("status") == "parsed", F.size("_signals")))
        .withColumn(
            "error",
            F.when(F.col("status") == "format_error", F.concat(F.lit(FORMAT_ERROR_PREFIX), F.col("body"))),
        )
        .drop("_called")
    )


def explode_signals(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per signal object of a parsed completion, or one default row for a failed call, a format
    error or an empty answer. ``status`` is 'ok', 'incomplete', 'format_error' or 'backend_error'.

    The object fields are read in one projection and the defaults applied in the next, which keeps
    each generated method small enough for the JIT compiler.
    """
    elems = F.when(
        (F.col("status") == "parsed") & (F.col("n_signals") > 0), F.col("_signals")
    ).otherwise(F.array(F.lit(None).cast("variant")))
    exploded = parsed.select(*keep, "status", F.posexplode(elems).alias("signal_pos", "_elem"))
    elem = F.col("_elem")
    fields = exploded.select(
        *keep, "status", "signal_pos",
        J.string_field(elem, "ticker").alias("_t"),
        J.numeric_field(elem, "sentiment").alias("_s"),
        J.string_field(elem, "reasoning").alias("_r"),
    )
    st, t, s, r = F.col("status"), F.col("_t"), F.col("_s"), F.col("_r")
    err_t, err_s, err_r = BACKEND_FAILURE
    good = t.isNotNull() & s.isNotNull() & s.between(-1.0, 1.0)

    def row(ticker, sentiment, reasoning, status):
        return F.struct(ticker.alias("ticker"), sentiment.alias("sentiment"), reasoning.alias("reasoning"), status.alias("status"))

    value = (
        F.when(st == "backend_error", row(F.lit(err_t), F.lit(err_s), F.lit(err_r), st))
        .when(
            st == "parsed",
            row(F.coalesce(t, F.lit(MISSING_TICKER)), F.coalesce(s, F.lit(0.0)), F.coalesce(r, F.lit(MISSING_REASONING)),
                F.when(F.coalesce(good, F.lit(False)), F.lit("ok")).otherwise(F.lit("incomplete"))),
        )
        .otherwise(row(F.lit(MISSING_TICKER), F.lit(0.0), F.lit(MISSING_REASONING), st))
    )
    out = J.compute_once(fields, value, "_o", keep + ["signal_pos"])
    return out.select(
        *keep, F.col("signal_pos").cast("int").alias("signal_pos"),
        "_o.ticker", "_o.sentiment", "_o.reasoning", "_o.status",
    )


def latest_reply(replies: DataFrame) -> DataFrame:
    """Per scored message, the reply of the greatest attempt, then the greatest reply_id.

    An aggregate with ``max_by`` (partial aggregation on the map side) rather than a window, so a
    message retried many times never lands whole in one task.
    """
    return replies.groupBy("kafka_partition", "kafka_offset").agg(
        F.max_by(
            F.struct("http_status", "completion", "attempt", "reply_id"), F.struct("attempt", "reply_id")
        ).alias("_r")
    ).select("kafka_partition", "kafka_offset", "_r.http_status", "_r.completion", "_r.attempt", "_r.reply_id")
