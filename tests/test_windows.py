"""The bucketed per-key windows equal plain per-key windows, with a hot key, ties and gaps."""

import datetime as dt
import random

import pytest

from signalforge.operators import windows
from signalforge.operators.windows import preceding_rows_stats, trailing_range_stats

BASE = dt.datetime(2025, 1, 1)


def _rows(n=1500, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "HOT" if rng.random() < 0.34 else rng.choice(["A", "B", "C", "D"])
        # whole-second times over ten days, many ties, some long gaps
        sec = rng.choice([rng.randrange(0, 864_000), rng.randrange(0, 50) * 3600, 86_400 * rng.randrange(0, 10)])
        rows.append((i, key, BASE + dt.timedelta(seconds=sec), round(rng.uniform(-1, 1), 3)))
    return rows


def test_trailing_range_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k string, ts timestamp, v double")
    got = {r.id: (r.n_window, r.sum_window) for r in trailing_range_stats(df, "k", "ts", "v", 86_400).collect()}
    for i, k, ts, _ in rows:
        win = [v for _, k2, ts2, v in rows if k2 == k and ts - dt.timedelta(seconds=86_400) <= ts2 <= ts]
        assert got[i][0] == len(win)
        assert abs(got[i][1] - sum(win)) < 1e-9


def test_preceding_rows_match_brute_force(spark):
    rows = _rows(1200, seed=5)
    df = spark.createDataFrame(rows, "id long, k string, ts timestamp, v double")
    got = {r.id: (r.n_prior, r.sum_prior) for r in preceding_rows_stats(df, "k", "ts", ["ts", "id"], "v", 10).collect()}
    by_key = {}
    for row in sorted(rows, key=lambda r: (r[2], r[0])):
        by_key.setdefault(row[1], []).append(row)
    for seq in by_key.values():
        for j, (i, _, _, _) in enumerate(seq):
            prior = seq[max(0, j - 10) : j]
            assert got[i][0] == len(prior)
            assert abs((got[i][1] or 0.0) - sum(p[3] for p in prior)) < 1e-9


@pytest.mark.parametrize("rows_per_run", [7, 10_000])
def test_preceding_rows_over_many_runs_and_without_a_key(spark, monkeypatch, rows_per_run):
    monkeypatch.setattr(windows, "ROWS_PER_RUN", rows_per_run)
    rows = [(i, None if i % 2 else "A", BASE + dt.timedelta(minutes=25 * i), float(i)) for i in range(80)]
    df = spark.createDataFrame(rows, "id long, k string, ts timestamp, v double")
    got = {r.id: (r.n_prior, r.sum_prior) for r in preceding_rows_stats(df, "k", "ts", ["ts", "id"], "v", 5).collect()}
    assert len(got) == len(rows)
    for i in range(80):
        prior = [float(j) for j in range(i - 2, -1, -2)][:5]
        assert got[i] == (len(prior), sum(prior) if prior else None)


def test_few_rows_are_needed_twice_for_the_preceding_ones(spark):
    rows = [(i, BASE + dt.timedelta(hours=i // 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, ts timestamp").selectExpr("*", "'A' AS k", "1.0D AS v")
    dealt = windows._in_runs(df, "k", "ts", ["ts", "id"], 10, 3600)
    assert 3000 <= dealt.count() < 3100
