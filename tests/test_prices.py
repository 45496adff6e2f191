"""Price changes, trend phrases and the trend known at a time, against a brute-force lookup."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from signalforge.operators import prices


@pytest.mark.parametrize(
    "change,phrase",
    [(1.5, "Up 1.50% today"), (0.0, "Up 0.00% today"), (-3.0, "Down 3.00% today"), (-0.001, "Down 0.00% today"),
     (0.125, "Up 0.12% today"), (2.675, "Up 2.67% today"), (1234.5, "Up 1234.50% today"), (None, "Trend unavailable")],
)
def test_trend_phrase(spark, change, phrase):
    df = spark.createDataFrame([(change,)], "c double")
    assert df.select(prices.trend_phrase(F.col("c"))).first()[0] == phrase


def test_python_formatting_on_many_values(spark):
    rng = random.Random(1)
    vals = [rng.uniform(-500, 500) for _ in range(3000)] + [k / 1000 for k in range(-3000, 3000, 5)]
    df = spark.createDataFrame([(v,) for v in vals], "c double")
    got = [r[0] for r in df.select(prices.trend_phrase(F.col("c"))).collect()]
    want = [f"Up {v:.2f}% today" if v >= 0 else f"Down {abs(v):.2f}% today" for v in vals]
    assert got == want


def test_change_rules(spark):
    rows = [("A", dt.date(2025, 1, d), dt.datetime(2025, 1, d, 21), c) for d, c in [(6, 100.0), (7, 101.5), (8, 0.0), (9, 5.0), (10, float("nan")), (13, 7.0)]]
    df = spark.createDataFrame(rows, "ticker string, bar_date date, bar_ts timestamp, close double")
    got = [(r.bar_date.day, r.change_pct) for r in prices.daily_price_change(df).orderBy("bar_date").collect()]
    assert got[0] == (6, None) and abs(got[1][1] - 1.5) < 1e-12
    assert got[2][1] == -100.0 and got[3][1] is None and got[4][1] is None and got[5][1] is None


def _brute_trend(bars, ticker, t):
    known = [b for b in bars if b[0] == ticker and b[2] <= t]
    per_date = {}
    for b in sorted(known, key=lambda b: (b[2], not (b[3] is None), float("inf") if b[3] is not None and math.isnan(b[3]) else (b[3] if b[3] is not None else -1e300))):
        per_date[b[1]] = b[3]
    dates = sorted(per_date, reverse=True)
    if len(dates) < 2:
        return (dates[0] if dates else None), "Trend unavailable"
    cur, prev = per_date[dates[0]], per_date[dates[1]]
    if cur is None or prev is None or math.isnan(cur) or math.isnan(prev) or prev == 0:
        return dates[0], "Trend unavailable"
    c = (cur - prev) / prev * 100
    return dates[0], (f"Up {c:.2f}% today" if c >= 0 else f"Down {abs(c):.2f}% today")


def test_trend_as_of_matches_brute_force(spark):
    rng = random.Random(11)
    bars = []
    for ticker in ["A", "B"]:
        for d in range(1, 25):
            if rng.random() < 0.2:
                continue
            day = dt.date(2025, 1, d)
            t = dt.datetime(2025, 1, d, 21)
            bars.append((ticker, day, t, rng.choice([rng.uniform(50, 150), 0.0, None, float("nan")]) if rng.random() < 0.15 else rng.uniform(50, 150)))
            if rng.random() < 0.3:  # a revision, sometimes days later
                bars.append((ticker, day, t + dt.timedelta(hours=rng.choice([1, 13, 50])), rng.uniform(50, 150)))
    bars.append(("A", dt.date(2025, 1, 3), dt.datetime(2025, 1, 3, 21), 99.0))
    stories = [(i, rng.choice(["A", "B", "C"]), dt.datetime(2025, 1, 1) + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 26))) for i in range(400)]
    stories += [(1000 + i, b[0], b[2]) for i, b in enumerate(bars[:20])]  # polled exactly when a bar landed
    bdf = spark.createDataFrame(bars, "ticker string, bar_date date, bar_ts timestamp, close double")
    sdf = spark.createDataFrame(stories, "uuid long, ticker string, poll_ts timestamp")
    got = {r.uuid: (r.current_bar_date, r.trend) for r in prices.attach_trend_as_of(sdf, bdf).collect()}
    assert len(got) == len(stories)
    for uuid, ticker, t in stories:
        assert got[uuid] == _brute_trend(bars, ticker, t), (uuid, ticker, t)


def test_quarantine_reasons(spark):
    d, t = dt.date(2025, 1, 6), dt.datetime(2025, 1, 6, 21)
    rows = [("A", d, t, 1.0), ("A", d, t, 1.0), ("A", d, t, 1.0), ("A", d, t + dt.timedelta(hours=1), 2.0), ("B", d, t, None), ("B", d, t, None),
            ("C", d, t, float("nan")), ("D", d, t, 0.0), ("E", d, t, 3.0), ("E", d, t, 3.0)]
    df = spark.createDataFrame(rows, "ticker string, bar_date date, bar_ts timestamp, close double")
    got = sorted((r.ticker, r.reason) for r in prices.quarantine_bars(df).collect())
    assert got == [("A", "superseded")] * 3 + [("B", "null_close")] * 2 + [("C", "nan_close"), ("D", "zero_close"), ("E", "copy")]


def test_a_revision_begins_a_period_only_if_it_changes_the_trend(spark):
    # (day, hour known, close); the third row revises day 1 without effect, the fifth revises day 2
    rows = [("AB", 1, 21, 100.0), ("AB", 2, 45, 110.0), ("AB", 1, 46, 100.0), ("AB", 1, 46, 100.0), ("AB", 2, 50, 90.0), ("CD", 1, 21, None)]
    bars = spark.createDataFrame(
        [(t, dt.date(2025, 1, d), dt.datetime(2025, 1, 1) + dt.timedelta(hours=h), c) for t, d, h, c in rows], "ticker string, bar_date date, bar_ts timestamp, close double"
    )
    history = prices.trend_history(bars).orderBy("ticker", "valid_from").collect()
    hours = [(r.ticker, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.current_bar_date.day, r.trend) for r in history]
    assert hours == [
        ("AB", 21, 21, 1, "Trend unavailable"), ("AB", 21, 2, 2, "Up 10.00% today"), ("AB", 2, None, 2, "Down 10.00% today"), ("CD", 21, None, 1, "Trend unavailable"),
    ]
