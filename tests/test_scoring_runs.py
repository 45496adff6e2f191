"""Runs that score whole tables with a model: what a rerun repeats, and what a new model version changes."""

import os

from signalforge.operators import analytics
from tests.fakes import calls_in, counting_scorer


def test_changes_between_two_models(spark):
    schema = "kafka_partition int, kafka_offset long, signal_pos int, llm_ticker string, sentiment_score double, status string"
    old = [(0, 1, 0, "AB", 0.5, "ok"), (0, 1, 1, "AB", -1.0, "ok"), (0, 2, 0, "AB", 1.0, "ok"), (0, 3, 0, "AB", 0.0, "ok"), (0, 3, 1, "CD", 9.0, "incomplete")]
    new = [(0, 1, 0, "AB", -0.5, "ok"), (0, 3, 0, "AB", 1.0, "ok"), (0, 3, 1, "CD", 0.25, "ok"), (0, 4, 0, "ERROR", 0.0, "backend_error")]
    changes = analytics.judgement_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema))
    assert sorted(map(tuple, changes.collect())) == [("AB", 3, 2, 2, 0.0, 1), ("CD", 0, 1, 0, None, 0)]
