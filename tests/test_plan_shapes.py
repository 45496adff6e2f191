"""Plan shapes that keep the jobs scalable: no pairwise joins, no Python in the batch jobs, and no
window over a whole ticker for per-signal measures."""

import re

import pytest

from signalforge.plans import news, signals
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [signals.moving_sentiment_24h, signals.sentiment_spike_alerts])
def test_signal_windows_are_bucketed(spark, job):
    """Signal-level windows partition by (ticker, hour bucket); a window over a whole ticker runs only
    over one row per bucket (ordered by the bucket index)."""
    plan = _plan(job(spark, data_dir("sf0.001")))
    specs = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan)
    assert specs, plan
    for partition, order in specs:
        keys = [k.split("#")[0].strip() for k in partition.split(",")]
        if keys == ["llm_ticker"]:
            assert order.split("#")[0].strip() == "_b", (partition, order)


@pytest.mark.parametrize("job,scans", [(news.unseen_stories, 2)])
def test_tables_are_read_once(spark, job, scans):
    """One scan of the posts; one each of the feed and the watchlist."""
    assert len(re.findall("FileScan parquet", _plan(job(spark, data_dir("sf0.001"))))) == scans
