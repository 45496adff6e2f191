"""Streams over made-up records: windows equal the batch answer, and the scoring and feed streams
write each key once across a restart from the checkpoint."""

import datetime as dt
import json
import os
import re
import time

import pytest
from pyspark.sql import functions as F

from signalforge.sources.tables import SCHEMAS
from signalforge.streaming import batch_sink
from signalforge.streaming import news as news_stream
from signalforge.streaming import signals as sig_stream
from tests import fakes

T0 = dt.datetime(2025, 2, 3, 9, 0)


def _stage(spark, rows, schema, folder, index):
    """Write one arrival as its own Parquet folder with a later modification time than the last."""
    path = os.path.join(folder, f"part_{index:03d}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    stamp = time.time() - 1000 + index
    for root, _, files in os.walk(path):
        for f in files:
            os.utime(os.path.join(root, f), (stamp, stamp))


def _stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_windows_equal_batch(spark, scratch):
    schema = "llm_ticker string, signal_ts timestamp, sentiment_score double"
    rows = [("A" if i % 3 else "B", T0 + dt.timedelta(minutes=7 * i), ((i * 37) % 21 - 10) / 10) for i in range(120)]
    src = os.path.join(scratch, "src")
    for k in range(3):
        _stage(spark, rows[k * 40 : (k + 1) * 40], schema, src, k)
    df = spark.createDataFrame(rows, schema)
    for slide in (None, "15 minutes"):
        sink, chk = os.path.join(scratch, f"sink{slide}"), os.path.join(scratch, f"chk{slide}")
        sig_stream.start_windowed_sentiment(_stream(spark, df.schema, src), sink, chk, slide=slide).awaitTermination()
        got = sorted(tuple(r) for r in sig_stream.read_window_sink(spark, sink).collect())
        want = sorted(tuple(r) for r in sig_stream.windowed_sentiment(df, slide=slide).collect())
        assert got == want and len(got) > 10


def _message(i, offset, payload, minutes):
    return (i % 2, offset, T0 + dt.timedelta(minutes=minutes), "posts", json.dumps(payload).encode())


def test_window_state_has_the_partitions_asked_for(spark, scratch):
    schema = "llm_ticker string, signal_ts timestamp, sentiment_score double"
    src, sink, chk = (os.path.join(scratch, name) for name in ("src", "sink", "chk"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for k in range(2):
        _stage(spark, [("A", T0 + dt.timedelta(minutes=20 * k), 0.5 * k)], schema, src, k)
        sig_stream.start_windowed_sentiment(_stream(spark, schema, src), sink, chk, state_partitions=3).awaitTermination()
    assert sorted(p for p in os.listdir(f"{chk}/state/0") if p.isdigit()) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert [(r.n_signals, r.mean_sentiment) for r in sig_stream.read_window_sink(spark, sink).collect()] == [(2, 0.25)]


def test_signals_of_a_busy_ticker_are_joined_by_hour(spark):
    schema = "llm_ticker string, signal_ts timestamp, post_id string, signal_pos int, kafka_partition int, kafka_offset long, sentiment_score double"
    minutes = [0, 1, 24 * 60 - 30, 24 * 60 + 1]
    good = spark.createDataFrame([("A", T0 + dt.timedelta(minutes=m), str(m), 0, 0, m, m / 10_000) for m in minutes], schema)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        states = sig_stream.ticker_states(good)
        plan = states._jdf.queryExecution().executedPlan().toString()
        row = states.first()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert (row.n_24h, row.mean_24h) == (3, round((1 + 1410 + 1441) / 30_000, 6))
    assert re.findall(r"SortMergeJoin \[llm_ticker#\d+, _h#", plan) and not re.findall(r"SortMergeJoin \[llm_ticker#\d+\]", plan)


def test_signal_stream_restart_and_replays(spark, scratch):
    calls = os.path.join(scratch, "calls")
    os.makedirs(calls)
    posts = [{"post_id": f"p{i}", "timestamp": 1738573200 + i, "source": "chirp", "text": f"${'AB' if i % 2 else 'CD'} note {i}", "author": "a"} for i in range(12)]
    posts[3]["text"] = "no tag here"
    first = [_message(i, i, p, i) for i, p in enumerate(posts[:8])]
    second = [_message(i, 100 + i, p, 30 + i) for i, p in enumerate(posts[8:])] + [_message(1, 200, posts[1], 60)]  # a replay
    src, sink, chk = (os.path.join(scratch, d) for d in ("src", "sink", "chk"))
    factory = fakes.counting_scorer(calls)
    observed = 0
    for k, batch in enumerate([first, second]):
        _stage(spark, batch, SCHEMAS["post_messages"], src, k)
        stream = _stream(spark, SCHEMAS["post_messages"], src)
        query = sig_stream.start_signal_stream(stream, factory, sink, chk, index={"fmt": "parquet", "path": os.path.join(scratch, "index")})
        query.awaitTermination()
        observed += query.lastProgress["observedMetrics"]["signal_status"]["rows"]
    assert observed == 12  # every scored row was counted in the batch metrics
    out = sig_stream.read_signal_sink(spark, sink)
    assert spark.read.parquet(os.path.join(scratch, "index")).select("signal_id").distinct().count() == 11
    assert out.count() == 11 == out.select("post_key", "signal_pos").distinct().count()
    assert len(fakes.calls_in(calls)) == 12  # 11 tagged deliveries plus the replay, none for the untagged post
    assert {r.status for r in out.collect()} == {"ok"}
    # the same chain run in batch over every delivery, keeping the latest delivery per key
    batch = sig_stream.score_stream(spark.createDataFrame(first + second, SCHEMAS["post_messages"]), factory)
    latest = batch.groupBy("post_key", "signal_pos").agg(
        F.max_by(F.struct(*out.columns), F.struct("kafka_ts", "kafka_partition", "kafka_offset")).alias("r")).select("r.*")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, latest.collect()))


def test_feed_stream_emits_each_story_once(spark, scratch):
    wl = spark.createDataFrame([("AB", 0)], "ticker string, pos int")
    bars = spark.createDataFrame([("AB", dt.date(2025, 2, 2), T0 - dt.timedelta(hours=12), 10.0), ("AB", dt.date(2025, 2, 3), T0 + dt.timedelta(hours=1), 11.0)],
                                 "ticker string, bar_date date, bar_ts timestamp, close double")
    def item(uuid, minutes, pos):
        return ("AB", T0 + dt.timedelta(minutes=minutes), pos, uuid, f"title {uuid}", None, "wire")
    polls = [[item("u1", 0, 0), item("u2", 0, 1), item("", 0, 2)], [item("u1", 120, 0), item("u3", 120, 1)], [item("u3", 240, 0), item("u2", 240, 1)]]
    src, sink, chk = (os.path.join(scratch, d) for d in ("src", "sink", "chk"))
    for k, poll in enumerate(polls):
        _stage(spark, poll, SCHEMAS["news_items"], src, k)
        news_stream.start_feed_to_posts(
            _stream(spark, SCHEMAS["news_items"], src), wl, bars, sink, chk, publish={"fmt": "text", "path": os.path.join(scratch, "topic")}
        ).awaitTermination()
    out = {r.uuid: r for r in news_stream.read_published_posts(spark, sink).collect()}
    assert sorted(out) == ["u1", "u2", "u3"]
    assert out["u1"].text.endswith("Trend unavailable") and out["u3"].text.endswith("Up 10.00% today")
    values = spark.read.parquet(sink).select("value").collect()
    assert sorted(values) == sorted(spark.read.text(os.path.join(scratch, "topic")).collect())
    assert len(values) == 3 and json.loads(values[0].value).keys() == {"post_id", "timestamp", "source", "text", "author"}


def test_first_arrivals_emit_each_story_once_within_horizon(spark, scratch):
    wl = spark.createDataFrame([("AB", 0)], "ticker string, pos int")
    rows = [("AB", T0 + dt.timedelta(minutes=m), p, u, "t", None, None) for m, p, u in [(0, 0, "u1"), (0, 1, "u2"), (60, 0, "u1"), (120, 0, "u3"), (120, 1, "u1")]]
    src = os.path.join(scratch, "src")
    for k in range(3):
        _stage(spark, [r for r in rows if r[1] == T0 + dt.timedelta(minutes=60 * k)], SCHEMAS["news_items"], src, k)
    q = news_stream.first_arrivals(_stream(spark, SCHEMAS["news_items"], src), wl).writeStream.format("parquet").option(
        "path", os.path.join(scratch, "out")).option("checkpointLocation", os.path.join(scratch, "chk")).trigger(availableNow=True).start()
    q.awaitTermination()
    got = sorted(r.uuid for r in spark.read.parquet(os.path.join(scratch, "out")).collect())
    assert got == ["u1", "u2", "u3"]


def test_replayed_batch_writes_nothing(spark, scratch):
    df = spark.createDataFrame([("k", 1)], "key string, v int")
    sink = os.path.join(scratch, "sink")
    batch_sink.write_batch(df, 0, sink)
    batch_sink.write_batch(df.withColumn("v", df.v + 1), 0, sink)  # a replay of batch 0 after a failure
    batch_sink.write_batch(df.withColumn("v", df.v + 5), 1, sink)
    assert [tuple(r) for r in batch_sink.read_sink(spark, sink).orderBy("batch_id").collect()] == [("k", 1, 0), ("k", 6, 1)]
    assert [tuple(r) for r in batch_sink.read_latest(spark, sink, ["key"]).collect()] == [("k", 6)]


def test_spike_stream_in_event_order_equals_batch(spark, scratch):
    from signalforge.operators import analytics

    rows = []
    for i in range(300):
        ticker = "HOT" if i % 3 else ("A" if i % 2 else "B")
        score = 0.9 if i % 17 == 0 else (-0.9 if i % 23 == 0 else 0.1 * ((i % 5) - 2))
        rows.append((i % 4, i, 0, f"p{i:04d}", ticker, T0 + dt.timedelta(minutes=13 * (i // 2)), score))
    schema = "kafka_partition int, kafka_offset long, signal_pos int, post_id string, llm_ticker string, signal_ts timestamp, sentiment_score double"
    src = os.path.join(scratch, "src")
    for k in range(4):
        _stage(spark, rows[k * 75 : (k + 1) * 75], schema, src, k)
    df = spark.createDataFrame(rows, schema)
    sig_stream.start_spike_alerts(_stream(spark, df.schema, src), os.path.join(scratch, "sink"), os.path.join(scratch, "chk")).awaitTermination()
    got = sorted(tuple(r) for r in sig_stream.read_alerts(spark, os.path.join(scratch, "sink")).collect())
    want = sorted(tuple(r) for r in analytics.sentiment_spikes(df).collect())
    assert got == want and len(want) > 5


def test_late_signal_is_compared_with_those_before_it(spark, scratch):
    schema = "kafka_partition int, kafka_offset long, signal_pos int, post_id string, llm_ticker string, signal_ts timestamp, sentiment_score double"
    rows = [(0, i, 0, f"p{i:03d}", "A", T0 + dt.timedelta(hours=i), 0.1 if i < 20 else -0.9) for i in range(60)]
    late = (0, 99, 0, "late", "A", T0 + dt.timedelta(hours=15, minutes=30), 0.9)  # after 16 signals of 0.1, though 44 later ones came first
    src, sink = os.path.join(scratch, "src"), os.path.join(scratch, "sink")
    for k, part in enumerate([rows[:30], rows[30:], [late]]):
        _stage(spark, part, schema, src, k)
    stream = _stream(spark, spark.createDataFrame(rows, schema).schema, src)
    sig_stream.start_spike_alerts(stream, sink, os.path.join(scratch, "chk")).awaitTermination()
    found = sig_stream.read_alerts(spark, sink).where("kafka_offset = 99").collect()
    assert [(r.n_prior, r.prior_mean, r["diff"]) for r in found] == [(10, 0.1, 0.8)]


def test_a_batch_is_forwarded_once_and_again_only_after_a_failure(spark, scratch):
    from signalforge.sources.sinks import append_rows

    rows, sent = spark.createDataFrame([("k", 1)], "key string, v int"), f"file:{scratch}/index"
    batch_sink.write_batch(rows, 0, f"file:{scratch}/sink")

    def fail(_):
        raise ConnectionError

    with pytest.raises(ConnectionError):
        batch_sink.forward_batch(spark, 0, f"file:{scratch}/sink", fail)
    for _ in range(2):
        batch_sink.forward_batch(spark, 0, f"file:{scratch}/sink", lambda df: append_rows(df, "json", sent))
    assert [tuple(r) for r in spark.read.json(sent).collect()] == [("k", 1)]
    assert batch_sink.read_sink(spark, f"file:{scratch}/sink").count() == 1


def test_late_rows_within_allowance_still_count(spark, scratch):
    schema = "llm_ticker string, signal_ts timestamp, sentiment_score double"
    rows = [("A", T0 + dt.timedelta(minutes=11 * i), ((i * 7) % 9 - 4) / 4) for i in range(90)]
    src = os.path.join(scratch, "src")
    for k, part in enumerate([rows[60:], rows[30:60], rows[:30]]):  # newest first: later files carry older events
        _stage(spark, part, schema, src, k)
    df = spark.createDataFrame(rows, schema)
    sink, chk = os.path.join(scratch, "sink"), os.path.join(scratch, "chk")
    sig_stream.start_windowed_sentiment(_stream(spark, df.schema, src), sink, chk).awaitTermination()
    got = sorted(tuple(r) for r in sig_stream.read_window_sink(spark, sink).collect())
    assert got == sorted(tuple(r) for r in sig_stream.windowed_sentiment(df).collect())


def test_live_dashboard_follows_late_and_replaced_posts(spark, scratch):
    """Made-up posts: (message, post, ticker, hours after T0, score; None for a post delivered again without an answer)."""
    first = [(0, "a", "AB", 0, 0.9), (1, "c", "AB", 2, 0.1), (2, "d", "CD", 2, 0.3)]
    second = [(3, "b", "AB", 1, -0.5), (4, "c", "AB", 2, None), (5, "d", "CD", 2, None), (6, "e", "AB", -30, 0.8), (7, "f", "AB", -29, 0.7)]

    def message(offset, post, ticker, hours, _):
        time_of_post = int(T0.timestamp()) + hours * 3600
        return _message(0, offset, {"post_id": post, "timestamp": time_of_post, "source": "chirp", "text": f"${ticker} {post}", "author": "x"}, 600 + offset)

    replies = spark.createDataFrame(
        [(o, 0, o, 1, T0, 200, 5, json.dumps([{"ticker": t, "sentiment": s}])) for o, _, t, _, s in first + second if s is not None],
        SCHEMAS["model_replies"],
    )
    source, sink, seen = os.path.join(scratch, "topic"), os.path.join(scratch, "sink"), []
    for i, rows in enumerate([first, second]):
        _stage(spark, [message(*r) for r in rows], SCHEMAS["post_messages"], source, i)
        stream = _stream(spark, SCHEMAS["post_messages"], source)
        index = {"fmt": "json", "path": os.path.join(scratch, "index")}
        sig_stream.start_live_dashboard(stream, None, sink, os.path.join(scratch, "chk"), recorded=replies, index=index).awaitTermination()
        rows = sig_stream.read_live_dashboard(spark, sink).withColumn("latest_ts", F.unix_seconds("latest_ts") - int(T0.timestamp()))
        seen.append(sorted(tuple(r) for r in rows.collect()))
    assert seen[0] == [("AB", 7200, 0.1, 2, 0.5, False), ("CD", 7200, 0.3, 1, 0.3, False)]
    assert seen[1] == [("AB", 3600, -0.5, 2, 0.2, True)]
    assert spark.read.json(os.path.join(scratch, "index")).count() == len(first + second)
