"""The stored-signal upsert: merging twice or in broker-time batches leaves the same table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from signalforge.operators import signals
from signalforge.plans import signals as plans
from signalforge.sources import storage
from signalforge.sources.sinks import append_table, current_run
from signalforge.sources.tables import SCHEMAS
from signalforge.streaming import batch_sink
from tests.conftest import data_dir
from tests.oracle import spark_rows


def _rows(df):
    return sorted(spark_rows(df), key=repr)


def test_upsert_laws(spark, scratch):
    folder = data_dir("sf0.01")
    messages = spark.read.parquet(f"{folder}/post_messages.parquet")
    replies = spark.read.parquet(f"{folder}/model_replies.parquet")
    expected = _rows(signals.upserted_signals(messages, replies))

    once = f"{scratch}/once"
    signals.signal_log_rows(messages, replies).write.parquet(once)
    assert _rows(signals.upsert_view(spark.read.parquet(once))) == expected

    twice = f"{scratch}/twice"
    for _ in range(2):
        signals.signal_log_rows(messages, replies).write.mode("append").parquet(twice)
    assert _rows(signals.upsert_view(spark.read.parquet(twice))) == expected

    split = f"{scratch}/split"
    ordered = messages.withColumn("_u", F.unix_micros("kafka_ts"))
    mid = ordered.approxQuantile("_u", [0.5], 0.0)[0]
    for part in (ordered.where(F.col("_u") <= mid), ordered.where(F.col("_u") > mid)):
        signals.signal_log_rows(part.drop("_u"), replies).write.mode("append").parquet(split)
    assert _rows(signals.upsert_view(spark.read.parquet(split))) == expected


def test_a_newer_reply_replaces_the_signals_of_the_older_one(spark, scratch):
    # Messages and replies are made up for the test.
    message = [(0, 1, dt.datetime(2025, 1, 6), "t", bytearray(b'{"post_id": "a", "timestamp": 1, "source": "s", "text": "$AB up", "author": "w"}'))]
    messages = spark.createDataFrame(message, SCHEMAS["post_messages"])
    one = '{"ticker": "%s", "sentiment": 0.5, "reasoning": "r"}'
    answers = [(1, 1, f"[{one % 'OLD'}, {one % 'GONE'}]"), (2, 2, one % "NEW")]
    for reply_id, attempt, text in answers:
        replies = spark.createDataFrame([(reply_id, 0, 1, attempt, None, 200, 5, text)], SCHEMAS["model_replies"])
        append_table(signals.signal_log_rows(messages, replies), f"{scratch}/log")
    current = signals.upsert_view(spark.read.parquet(f"{scratch}/log")).collect()
    assert [(r.signal_pos, r.llm_ticker) for r in current] == [(0, "NEW")]
    failed = signals.failed_posts(messages, spark.createDataFrame([(3, 0, 1, 1, None, 500, 5, None)], SCHEMAS["model_replies"]))
    assert [(r.reason, r.text, r.author) for r in failed.collect()] == [("backend_error", "$AB up", "w")]


def test_compaction_keeps_live_signals_whatever_happens_meanwhile(spark, scratch):
    folder, log = data_dir("sf0.001"), f"{scratch}/signal_log"
    expected = _rows(plans.stored_signal_upsert(spark, folder, scratch))
    plans.stored_signal_upsert(spark, folder, scratch)  # every delivery a second time
    total = batch_sink.read_sink(spark, log).count()

    def cut_short(rows):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        batch_sink.compact(spark, log, cut_short, ["post_key"])
    assert batch_sink.read_sink(spark, log).count() == total

    late = batch_sink.read_sink(spark, log).limit(1).withColumn("post_key", F.lit("late")).drop("batch_id").collect()

    def meanwhile(rows):
        batch_sink.append_batch(spark.createDataFrame(late, rows.drop("batch_id").schema), log)
        return signals.live_log_rows(rows)

    done = batch_sink.compact(spark, log, meanwhile, ["post_key", "signal_pos"])
    assert done.after.count() == len(expected) < done.before.count() == total
    assert batch_sink.read_sink(spark, log).count() == len(expected) + 1
    storage.remove(spark, done.replaced)  # written by this test
    assert _rows(signals.upsert_view(batch_sink.read_sink(spark, log).where("post_key != 'late'"))) == expected

    again = plans.signal_store_compaction(spark, folder, scratch).agg(F.sum("n_removed"), F.sum("n_after")).first()
    assert tuple(again) == (0, len(expected) + 1)
    replaced = spark.read.parquet(f"{current_run(spark, f'{scratch}/compactions')}/replaced")
    assert replaced.count() == 2 and all(storage.existing(spark, r.folder) for r in replaced.collect())
