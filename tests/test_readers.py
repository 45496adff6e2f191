"""Readers push their filters into the Parquet scan and give streams the declared schema."""

import datetime as dt

from signalforge.sources import tables
from tests.conftest import data_dir


def test_price_bars_since_reaches_the_scan(spark):
    bars = tables.read_price_bars(spark, data_dir("sf0.01"), since=dt.date(2025, 3, 1))
    plan = bars._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(bar_date,2025-03-01)" in plan
    assert bars.where("bar_date < DATE '2025-03-01'").count() == 0 and bars.count() > 0


def test_corpus_split_reaches_the_scan(spark):
    corpus = tables.read_corpus(spark, data_dir("sf0.01"), "validation")
    assert "EqualTo(split,validation)" in corpus._jdf.queryExecution().executedPlan().toString()
    assert {r.split for r in corpus.select("split").distinct().collect()} == {"validation"}


def test_landed_table_as_stream(spark):
    stream = tables.stream_table(spark, data_dir("sf0.01"), "news_items", max_files_per_trigger=1)
    assert stream.isStreaming and stream.schema == tables.SCHEMAS["news_items"]
