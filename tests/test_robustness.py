"""Odd timestamps, crafted JSON, hung model calls and sinks named by a URI. All rows are made up."""

import time

import pytest
from pyspark.sql import functions as F

from signalforge.functions import json as J
from signalforge.functions.time import epoch_seconds_to_ts, floor_ts, utc_date
from signalforge.operators.analytics import mention_volume
from signalforge.operators.completions import parse_completions
from signalforge.operators.models import completion_udf, score_remote
from signalforge.operators.windows import trailing_range_stats
from signalforge.streaming.batch_sink import batch_ids_before, read_sink, write_batch


def test_extreme_timestamps_become_null(spark):
    rows = spark.createDataFrame([(-(2**63),), (-9223372036854,), (1736000000000000,), (1736000000,)], "s long")
    ts = epoch_seconds_to_ts("s")
    found = rows.select(F.unix_micros(floor_ts(ts, 3600)), utc_date(ts).cast("string")).collect()
    assert [r[0] for r in found] == [None, None, None, 1735999200000000]


def test_posts_without_a_usable_time_have_no_hour(spark):
    post = ("p", -(2**63), "s", "$AB", "a", "AB")
    posts = spark.createDataFrame([post, ("p", 1736000000, *post[2:])], "post_id string, timestamp long, source string, text string, author string, extracted_ticker string")
    assert [r.n_posts for r in mention_volume(posts).collect()] == [1]


@pytest.mark.parametrize("text, number", [('"0.8"', 0.8), ('" -1e-1 "', -0.1), ("0.5", 0.5), ('"0.8d"', None), ('"0.8f"', None), ('"NaN"', None), ('"Infinity"', None)])
def test_only_numbers_count_as_scores(spark, text, number):
    row = spark.createDataFrame([(f'{{"s": {text}}}',)], "t string").select(J.numeric_field(J.strict_json("t"), "s"))
    assert row.first()[0] == number


def test_text_cannot_end_the_strict_wrapper(spark):
    texts = ['{"a":1},"<eoj>"] junk', '{"a":1},"x"]', '{"a":1} {"b":2}', '{"a":1}']
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(J.strict_json("t").isNotNull()).collect()
    assert [r[0] for r in found] == [False, False, False, True]


def _hangs_on_two():
    return lambda prompt: time.sleep(60) if prompt == "2" else f"answer {prompt}"


def test_a_hung_call_costs_only_its_own_row(spark):
    asked = spark.range(5).select(F.col("id").cast("string").alias("p")).coalesce(1)
    began = time.monotonic()
    found = {r.p: r.c for r in asked.select("p", completion_udf(_hangs_on_two, timeout=1.0)(F.col("p")).alias("c")).collect()}
    assert time.monotonic() - began < 30
    assert [p for p, c in found.items() if c.completion is None] == ["2"] and "timeout" in found["2"].error


def _reports_an_error():
    return lambda text: '{"ticker": "UNKNOWN", "sentiment": 0.0, "error": "no JSON in the answer"}'


def test_an_error_reported_by_the_endpoint_is_a_format_error(spark):
    scored = parse_completions(score_remote(spark.createDataFrame([("$AB up",)], "text string"), _reports_an_error))
    assert [r.status for r in scored.select("status").collect()] == ["format_error"]


def test_sink_named_by_a_uri_remembers_committed_batches_only(spark, scratch):
    sink = f"file://{scratch}/sink"
    assert batch_ids_before(spark, sink, 0) is None
    spark.range(9).write.parquet(f"{sink}/batch_id=0/attempt=lost")
    (spark._jvm.java.io.File(f"{scratch}/sink/batch_id=0/attempt=lost/_SUCCESS")).delete()
    assert batch_ids_before(spark, sink, 1) is None
    for _ in range(2):
        write_batch(spark.range(3), 0, sink)
    write_batch(spark.range(2), 1, sink)
    assert read_sink(spark, sink).count() == 5
    assert batch_ids_before(spark, sink, 1).count() == 3


def test_trailing_stats_equal_a_direct_sum(spark):
    times = [0, 0, 5, 3600, 3601, 7200, 90000, 86405]
    rows = spark.createDataFrame([("T", t, float(k)) for k, t in enumerate(times)], "k string, s long, v double").withColumn("ts", F.timestamp_seconds("s"))
    found = trailing_range_stats(rows, "k", "ts", "v", 86400).select("s", "v", "n_window", "sum_window").collect()
    for r in found:
        inside = [float(k) for k, t in enumerate(times) if r.s - 86400 <= t <= r.s]
        assert (r.n_window, r.sum_window) == (len(inside), sum(inside))
