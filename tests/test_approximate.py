"""The approximate measures stay within their stated error bounds against exact answers."""

import math

from signalforge.plans import signals
from signalforge.operators import signals as sig
from tests.conftest import data_dir


def test_quantiles_within_rank_bound(spark):
    folder = data_dir("sf0.01")
    from pyspark.sql import functions as F

    quantiles = signals.approx_sentiment_quantiles_daily(spark, folder).withColumn("day", F.unix_date("day"))
    approx = {(r.llm_ticker, r.day): r for r in quantiles.collect()}
    messages = spark.read.parquet(f"{folder}/post_messages.parquet")
    replies = spark.read.parquet(f"{folder}/model_replies.parquet")
    from signalforge.functions.time import utc_date

    good = sig.good_signals(sig.upserted_signals(messages, replies)).select(
        "llm_ticker", F.unix_date(utc_date("signal_ts")).alias("day"), "sentiment_score")
    groups = {}
    for r in good.collect():
        groups.setdefault((r.llm_ticker, r.day), []).append(r.sentiment_score)
    assert set(groups) == set(approx)
    for key, scores in groups.items():
        scores.sort()
        n = len(scores)
        assert approx[key].n_signals == n
        for q, got in ((0.5, approx[key].p50_sentiment), (0.9, approx[key].p90_sentiment)):
            k = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(scores) if v == got]
            assert any(abs(r - k) <= slack for r in ranks), (key, q, got)
