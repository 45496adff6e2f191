"""Distillation: the corpus batch, teacher requests, splitting and vetting teacher replies, and
rendering accepted replies as chat training examples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalforge.functions.templates import DEFAULT_SCORING_INSTRUCTION, DEFAULT_TEACHER_INSTRUCTION, INPUT_PREFIX, chat_example
from signalforge.functions.text import has_visible_text, py_strip
from signalforge.functions import json as J
from signalforge.operators.completions import signal_objects, split_reasoning
from signalforge.operators.training import stack_metrics

TEACHER_TEMPERATURE = 0.2
THINK_OPEN = "<think>"
AUGMENTED_MARKER = "[Augmented Text]"


def training_texts(corpus: DataFrame) -> DataFrame:
    return corpus.where((F.col("split") == "train") & F.col("text").isNotNull())


def head_sample(corpus: DataFrame, n: int = 500) -> DataFrame:
    """The first ``n`` training-split rows by ``text_id`` (a head, not a random sample). Spark plans
    ``orderBy().limit()`` as a per-partition top-n merged once, without a global sort."""
    return corpus.where(F.col("split") == "train").orderBy("text_id").limit(n)


def split_train_valid(corpus: DataFrame, valid_fraction: float = 1 / 6) -> DataFrame:
    """Assign training texts to 'train' or 'valid' by a hash of the exact text, so copies share a side,
    the choice is the same on every run and partitioning, and about ``valid_fraction`` of distinct
    texts are 'valid'."""
    slots = 1_000_000
    slot = F.pmod(F.xxhash64("text"), F.lit(slots))
    return corpus.where((F.col("split") == "train") & has_visible_text("text")).select(
        "text_id", F.when(slot < F.lit(int(round(valid_fraction * slots))), "valid").otherwise("train").alias("new_split")
    )


def teacher_requests(corpus: DataFrame, instruction: str = DEFAULT_TEACHER_INSTRUCTION) -> DataFrame:
    """System and user messages for the teacher, per training text (text inserted verbatim)."""
    messages = F.array(
        F.struct(F.lit("system").alias("role"), F.lit(instruction).alias("content")),
        F.struct(F.lit("user").alias("role"), F.concat(F.lit(INPUT_PREFIX), F.col("text")).alias("content")),
    )
    return training_texts(corpus).select("text_id", messages.alias("messages"), F.lit(TEACHER_TEMPERATURE).alias("temperature"))


def split_teacher_replies(replies: DataFrame) -> DataFrame:
    """Separate each reply into the student's input and the answer. The stripped reply is split on
    ``<think>``: the first piece without ``[Augmented Text]`` markers, stripped, is the input; the
    answer is ``<think>`` plus the second piece only. Replies without ``<think>`` are not accepted."""
    pieces = F.split(py_strip(F.col("reply")), THINK_OPEN, -1)
    accepted = F.size(pieces) >= 2
    return replies.where(F.col("reply").isNotNull()).select(
        "*",
        accepted.alias("accepted"),
        F.when(accepted, py_strip(F.replace(F.get(pieces, 0), F.lit(AUGMENTED_MARKER), F.lit("")))).alias("input_text"),
        F.when(accepted, F.concat(F.lit(THINK_OPEN), F.get(pieces, 1))).alias("answer"),
    )


def vet_teacher_replies(replies: DataFrame) -> DataFrame:
    """Every reply with ``reason``: 'failed' (no reply), 'no_think', 'bad_json' (the answer is not an
    object or array of objects once reasoning blocks are removed), or null when usable."""
    split = split_teacher_replies(replies)
    _, body = split_reasoning(F.col("answer"))
    parsed = J.with_strict_json(split, body, "_v", split.columns)
    checked = parsed.withColumn(
        "reason", F.when(~F.col("accepted"), "no_think").when(signal_objects(F.col("_v")).isNull(), "bad_json")
    ).drop("_v")
    failed = replies.where(F.col("reply").isNull()).select(
        *replies.columns, F.lit(None).cast("boolean").alias("accepted"), F.lit(None).cast("string").alias("input_text"),
        F.lit(None).cast("string").alias("answer"), F.lit("failed").alias("reason"),
    )
    return checked.unionByName(failed)


def distill_examples(
    corpus: DataFrame, vetted: DataFrame, instruction: str = DEFAULT_SCORING_INSTRUCTION
) -> DataFrame:
    """One rendered chat example per training text with a usable reply: the usable reply with the
    smallest (requested_ts, reply_id) wins; texts without one are left out."""
    usable = vetted.where(F.col("reason").isNull())
    first = usable.groupBy("text_id").agg(
        F.min_by(F.struct("reply_id", "input_text", "answer"), F.struct("requested_ts", "reply_id")).alias("_r")
    ).select("text_id", "_r.reply_id", "_r.input_text", "_r.answer")
    texts = training_texts(corpus).select("text_id")
    return texts.join(first, "text_id").select(
        "text_id", "reply_id", "input_text", "answer", chat_example(instruction, "input_text", "answer").alias("text")
    )


DISTILLATION_METRICS = ["texts", "replies", "failed", "no_think", "bad_json", "written", "unused", "unlabelled"]


def distillation_report(corpus: DataFrame, vetted: DataFrame, written: DataFrame) -> DataFrame:
    """Texts and replies read, rejected by reason, written, usable but unused, and texts left unlabelled."""
    texts = training_texts(corpus).agg(F.count(F.lit(1)).alias("texts"))
    reasons = vetted.agg(
        F.count(F.lit(1)).alias("replies"),
        F.count(F.when(F.col("reason") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("reason") == "no_think", 1)).alias("no_think"),
        F.count(F.when(F.col("reason") == "bad_json", 1)).alias("bad_json"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("_usable"),
    )
    n_written = written.agg(F.count(F.lit(1)).alias("written"))
    parts = (
        stack_metrics(texts, ["texts"])
        .unionByName(stack_metrics(reasons, ["replies", "failed", "no_think", "bad_json", "_usable"]))
        .unionByName(stack_metrics(n_written, ["written"]))
    )

    def total(metric: str):
        return F.sum(F.when(F.col("metric") == metric, F.col("n")).otherwise(F.lit(0)))

    derived = parts.agg(
        (total("_usable") - total("written")).alias("unused"), (total("texts") - total("written")).alias("unlabelled")
    )
    return parts.where(F.col("metric") != "_usable").unionByName(stack_metrics(derived, ["unused", "unlabelled"]))
