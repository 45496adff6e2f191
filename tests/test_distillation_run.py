"""A labelling run that dies, hangs and is started again; the texts and the teacher are made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from signalforge.operators import models as calls
from signalforge.sources.tables import SCHEMAS
from tests import fakes


@pytest.fixture
def tables(spark, scratch):
    texts = [(k, "train", f"text {k}" + " hang" * (k == 7), k % 3) for k in range(20)] + [(30, "train", None, 1), (31, "validation", "no", 1)]
    spark.createDataFrame(texts, SCHEMAS["corpus_texts"]).write.parquet(f"{scratch}/corpus_texts.parquet")
    when = dt.datetime(2025, 1, 6)
    replies = [(1, 0, when, "m", 0.2, "first <think>a</think>[]", None), (2, 0, when, "m", 0.2, "second <think>a</think>[]", None), (3, 1, when, "m", 0.2, None, "down")]
    spark.createDataFrame(replies, SCHEMAS["teacher_replies"]).write.parquet(f"{scratch}/teacher_replies.parquet")
    return scratch


def asked(folder):
    return sorted(int(line.split()[3]) for line in fakes.calls_in(folder))


@pytest.mark.parametrize("tasks", [1, 4])
def test_all_workers_share_one_rate(spark, scratch, tasks):
    requests = spark.range(16).select(F.col("id").alias("text_id"), F.array(F.struct(F.lit("user").alias("role"), F.concat(F.lit("ask me "), "id").alias("content"))).alias("messages"))
    calls.ask_teacher(requests, fakes.hanging_teacher(scratch), 0.2, 20.0, tasks, 5.0, concurrency=4).select("text_id", "_r.reply").collect()
    times = sorted(float(line.split()[0]) for line in fakes.calls_in(scratch))
    assert len(times) == 16
    for start in times:  # at most one call a task above the rate in any half second
        assert sum(start <= t < start + 0.5 for t in times) <= 10 + tasks
