"""Decoding raw topic records into posts, cashtag filtering and quarantine of unusable records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalforge.functions import json as J
from signalforge.functions.templates import DEFAULT_SCORING_INSTRUCTION, chat_prompt, user_only_prompt
from signalforge.functions.text import first_cashtag, has_visible_text, py_strip

POST_FIELDS = ["post_id", "timestamp", "source", "text", "author"]
MESSAGE_KEY = ["kafka_partition", "kafka_offset"]


def with_payload_object(messages: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` plus ``_obj``: the payload as a JSON object variant, parsed once per row; null when the
    payload is null, not UTF-8, not strict JSON or not an object."""
    parsed = J.with_strict_json(messages, F.try_validate_utf8(F.col("value").cast("string")), "_v", keep)
    return parsed.select(*keep, F.when(J.is_object(F.col("_v")), F.col("_v")).alias("_obj"))


def decode_posts(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per message with the five post fields; malformed payloads give five nulls, never an error.

    String fields take JSON strings only; ``timestamp`` takes a JSON integer only, so ``"1736"`` or a
    missing key nulls that field and the row survives. Millisecond values are kept as given.
    """
    keep = MESSAGE_KEY if keep is None else keep
    fields = F.try_variant_get(F.col("_obj"), "$", f"struct<{', '.join(f'{c}:variant' for c in POST_FIELDS)}>")
    typed = [
        J.string_if_string(F.col("_f.post_id")).alias("post_id"),
        J.integer_if_integer(F.col("_f.timestamp")).alias("timestamp"),
        J.string_if_string(F.col("_f.source")).alias("source"),
        J.string_if_string(F.col("_f.text")).alias("text"),
        J.string_if_string(F.col("_f.author")).alias("author"),
    ]
    # One generator per step keeps each generated method small enough for the JIT compiler.
    split = J.compute_once(with_payload_object(messages, keep), fields, "_f", keep)
    return split.select(*keep, *typed)


def filter_cashtags(posts: DataFrame) -> DataFrame:
    """Keep posts whose text has a cashtag; ``extracted_ticker`` is the first one's symbol (found once
    per row, not again inside the filter)."""
    tagged = J.compute_once(posts, first_cashtag("text"), "extracted_ticker", posts.columns)
    return tagged.where(F.col("extracted_ticker").isNotNull())


def cashtag_posts(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return filter_cashtags(decode_posts(messages, keep))


def drop_blank_texts(posts: DataFrame, text: str = "text") -> DataFrame:
    """Skip rows whose text is null or only Python white space, before any model call."""
    return posts.where(has_visible_text(text))


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Topic records that cannot become posts, with the first failing reason and the raw payload."""
    keep = ["kafka_partition", "kafka_offset", "kafka_ts", "value"]
    text = F.try_variant_get(F.col("_obj"), "$", "struct<text:variant>")["text"]
    staged = J.compute_once(with_payload_object(messages, keep), F.struct(F.col("_obj").isNull().alias("bad"), text.alias("text")), "_p", keep)
    value, raw_text = F.col("value"), F.col("_p.text")
    text_str = J.string_if_string(raw_text)
    reason = (
        F.when(value.isNull() | (F.octet_length(value) == 0), "empty")
        .when(F.col("_p.bad"), "bad_json")
        .when(text_str.isNull(), "no_text")
        .when(py_strip(text_str) == "", "blank_text")
    )
    return (
        staged.select(*keep, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .select("kafka_partition", "kafka_offset", "kafka_ts", "reason", F.make_valid_utf8(F.col("value").cast("string")).alias("raw"))
    )


def render_scoring_prompts(
    posts: DataFrame, instruction: str = DEFAULT_SCORING_INSTRUCTION, template: str = "chat"
) -> DataFrame:
    """Wrap each post's text in the prompt the scoring model expects, ending at an open assistant turn:
    ``template="chat"`` has the system turn with ``instruction`` and an ``Input: `` prefix;
    ``"user_only"`` is the packaged-model template with the text alone in the user turn."""
    if template == "user_only":
        return posts.withColumn("prompt", user_only_prompt("text"))
    return posts.withColumn("prompt", chat_prompt(instruction, "text"))


def distinct_post_key() -> Column:
    """The five decoded fields as one struct: deliveries with equal fields (nulls equal) are one post."""
    return F.struct(*[F.col(c) for c in POST_FIELDS])
