"""Stored hourly summaries against exact quantiles and author counts of the signals themselves."""

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from signalforge.operators import posts, signals, summaries
from signalforge.plans import signals as jobs
from signalforge.sources.tables import read_table
from tests.conftest import data_dir

EPOCH = dt.date(1970, 1, 1)


def exact_signals(spark, folder):
    """(ticker, epoch hour, score, author) of every good signal whose post isn't dated after its delivery."""
    messages, replies = read_table(spark, folder, "post_messages"), read_table(spark, folder, "model_replies")
    good = signals.good_signals(signals.upserted_signals(messages, replies))
    authors = posts.decode_posts(messages, keep=posts.MESSAGE_KEY + ["kafka_ts"]).select(*posts.MESSAGE_KEY, "kafka_ts", "author")
    timely = good.join(authors, posts.MESSAGE_KEY).where("signal_ts <= kafka_ts")
    return timely.select("llm_ticker", F.floor(F.unix_micros("signal_ts") / 3_600_000_000), "sentiment_score", "author").collect()


def check(rows, exact):
    """Every row is within the bounds of what ``exact`` holds for its key."""
    assert rows.keys() == exact.keys()
    for key, (n, p50, p90, authors) in rows.items():
        scores, names = sorted(s for s, _ in exact[key]), {a for _, a in exact[key] if a is not None}
        assert n == len(scores)
        for q, value in [(0.5, p50), (0.9, p90)]:
            k, slack = math.ceil(q * n), max(1, 0.01 * n)
            assert any(scores[r - 1] == value for r in range(max(1, math.ceil(k - slack)), min(n, math.floor(k + slack)) + 1))
        assert abs(authors - len(names)) <= 0.15 * len(names)


def test_rolling_and_free_spans_are_within_their_bounds(spark, scratch):
    folder = data_dir("sf0.01")
    found = jobs.rolling_month_sentiment(spark, folder, store_dir=scratch)
    rows = {(r.llm_ticker, (r.day - EPOCH).days): tuple(r)[2:] for r in found.collect()}
    signal_rows, by_day = exact_signals(spark, folder), defaultdict(list)
    for ticker, hour, score, author in signal_rows:
        by_day[ticker, hour // 24].append((score, author))
    check(rows, {(t, d): [s for k in range(d - 29, d + 1) for s in by_day.get((t, k), ())] for t, d in by_day})

    hours = sorted(h for _, h, _, _ in signal_rows)
    first, last = hours[len(hours) // 4], hours[len(hours) // 2]
    span = [dt.datetime.fromtimestamp(3600 * h, dt.timezone.utc) for h in (first, last)]
    exact = defaultdict(list)
    for ticker, hour, score, author in signal_rows:
        if first <= hour < last:
            exact[ticker].append((score, author))
    check({r.llm_ticker: tuple(r)[1:] for r in jobs.sentiment_between(spark, scratch, *span).collect()}, exact)


def test_later_runs_replace_only_changed_hours(spark):
    # Made up for the test: three posts in three hours; the second gets a better answer later.
    day = dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc)
    post = '{{"post_id": "{0}", "timestamp": {1}, "source": "s", "text": "$AB up", "author": "{2}"}}'
    messages = spark.createDataFrame(
        [(0, k, day + dt.timedelta(hours=k, minutes=5), bytearray(post.format(k, int(day.timestamp()) + 3600 * k, "x" * k), "utf-8")) for k in range(3)],
        "kafka_partition int, kafka_offset long, kafka_ts timestamp, value binary",
    )
    later = day + dt.timedelta(days=1)

    def answer(reply, k, attempt, ticker, at):
        return reply, 0, k, attempt, at, 200, f'<think>x</think>[{{"ticker": "{ticker}", "sentiment": 0.5, "reasoning": "r"}}]'

    schema = "reply_id long, kafka_partition int, kafka_offset long, attempt int, requested_ts timestamp, http_status int, completion string"
    old = [answer(k, k, 1, "AB", day) for k in range(3)]
    first = summaries.hourly_summaries(messages, spark.createDataFrame(old, schema))
    new = summaries.hourly_summaries(messages, spark.createDataFrame([*old, answer(9, 1, 2, "CD", later)], schema), since=later)
    assert {r.hour_start.astimezone(dt.timezone.utc).hour for r in new.collect()} == {1}
    stored = summaries.current_summaries(first.withColumn("batch_id", F.lit(1)).unionByName(new.withColumn("batch_id", F.lit(2))))
    assert sorted(map(tuple, summaries.rolling_sentiment(stored).drop("day").collect())) == [("AB", 2, 0.5, 0.5, 2), ("CD", 1, 0.5, 0.5, 1)]
