"""The flagship daily summary returns rows with its stable schema at the smallest scale."""

from signalforge.plans import signals
from tests.conftest import data_dir


def test_daily_summary_schema_and_rows(spark):
    df = signals.ticker_daily_sentiment(spark, data_dir("sf0.001"))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("llm_ticker", "string"), ("day", "date"), ("n_signals", "bigint"), ("mean_sentiment", "double"),
        ("min_sentiment", "double"), ("max_sentiment", "double"), ("latest_sentiment", "double"),
    ]
    rows = df.where("day < DATE '9999-01-01'").collect()
    assert rows and all(r.min_sentiment <= r.mean_sentiment + 1e-6 and r.mean_sentiment <= r.max_sentiment + 1e-6 for r in rows)
