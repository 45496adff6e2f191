"""Jobs that write: the tables they leave behind, reruns, and the laws of their reports."""

import json

from signalforge.plans import signals, training
from signalforge.sources.sinks import current_run
from tests.conftest import data_dir
from tests.oracle import spark_rows


def _same(a, b):
    return sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_dashboard_refresh_writes_the_three_measures(spark, scratch):
    folder = data_dir("sf0.01")
    daily = signals.sentiment_dashboard_refresh(spark, folder, output_dir=scratch)
    assert _same(daily, signals.ticker_daily_sentiment(spark, folder))
    run = current_run(spark, scratch)
    assert _same(spark.read.parquet(f"{run}/moving_sentiment_24h"), signals.moving_sentiment_24h(spark, folder))
    assert _same(spark.read.parquet(f"{run}/sentiment_spike_alerts"), signals.sentiment_spike_alerts(spark, folder))


def test_distillation_rerun_appends_nothing_and_report_laws_hold(spark, scratch):
    folder = data_dir("sf0.01")
    first = training.corpus_distillation(spark, folder, output_dir=scratch).count()
    again = training.corpus_distillation(spark, folder, output_dir=scratch)
    assert again.count() == first == again.select("text_id").distinct().count()
    import glob

    reports = sorted(glob.glob(f"{scratch}/runs/*/distillation_report"))
    assert len(reports) == 2
    rep = dict(spark.read.parquet(reports[0]).collect())
    assert rep["written"] + rep["unlabelled"] == rep["texts"]
    assert rep["failed"] + rep["no_think"] + rep["bad_json"] + rep["written"] + rep["unused"] == rep["replies"]


def test_blocks_written_as_json_lines(spark, scratch):
    folder = data_dir("sf0.01")
    training.training_blocks_build(spark, folder, output_dir=scratch, max_tokens=500)
    before = current_run(spark, scratch)
    blocks = training.training_blocks_build(spark, folder, output_dir=scratch)
    run = current_run(spark, scratch)
    assert run > before  # a second run takes the place of the first
    lines = spark.read.text(f"{run}/training_blocks_jsonl").collect()
    assert len(lines) == blocks.count() and all(set(json.loads(r.value)) == {"text"} for r in lines)
    rep = spark.read.parquet(f"{run}/packing_report")
    train_rows = spark.read.parquet(f"{folder}/chat_examples.parquet").where("file = 'train.jsonl'").count()
    assert rep.groupBy().sum("n_examples").first()[0] == train_rows


def test_mining_writes_hard_negatives_and_report(spark, scratch):
    folder = data_dir("sf0.01")
    mined = training.hard_negative_mining_run(spark, folder, output_dir=scratch)
    run = current_run(spark, scratch)
    rep = dict(spark.read.parquet(f"{run}/mining_report").collect())
    assert rep["examples"] == rep["no_output"] + rep["unreadable_truth"] + rep["graded"]
    assert rep["graded"] == rep["failed"] + rep["passed"]
    assert mined.count() == rep["failed"] == spark.read.json(f"{run}/hard_negatives").count()
    nxt = training.next_training_set(spark, folder, output_dir=f"{scratch}/next")
    assert nxt.count() == spark.read.parquet(f"{folder}/chat_examples.parquet").count()
    assert nxt.where("origin = 'hard_negative'").count() == rep["failed"]
