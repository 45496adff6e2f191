"""Model jobs call each row once, turn failures and timeouts into rows, and respect the call spacing."""

import json
import os

from pyspark.sql import functions as F

from signalforge.operators import models
from tests import fakes


def test_one_call_per_row_and_failures_become_rows(spark, scratch):
    log = os.path.join(scratch, "calls")
    os.makedirs(log)
    prompts = [f"<|im_start|>user\nInput: $T{i % 7} post {i}<|im_end|>\n" for i in range(40)]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(prompts)], "id long, prompt string").repartition(4)
    factory = fakes.counting_scorer(log, stall_on="post 3", fail_on="post 5")
    out = models.generate_completions(df.where(F.col("id") < 30), factory, "prompt", timeout=1.0)
    out.write.parquet(os.path.join(scratch, "out"))
    rows = {r.id: r for r in spark.read.parquet(os.path.join(scratch, "out")).collect()}
    assert len(rows) == 30
    assert sorted(fakes.calls_in(log)) == sorted(f"$T{i % 7} post {i}" for i in range(30))
    assert rows[3].completion is None and rows[3].error.startswith("timeout")
    assert rows[5].completion is None and "made-up failure" in rows[5].error
    assert rows[0].completion.startswith("<think>") and rows[0].error is None


def test_teacher_calls_are_spaced_and_failures_recorded(spark, scratch):
    log = os.path.join(scratch, "calls")
    os.makedirs(log)
    msgs = [([("system", "s"), ("user", f"Input: {'fail' if i == 2 else 'ok'} {i}")],) for i in range(8)]
    df = spark.createDataFrame(msgs, "messages array<struct<role:string,content:string>>").coalesce(1)
    out = df.select(models.teacher_udf(fakes.spaced_teacher(log), 0.2, min_interval=0.05)(F.col("messages")).alias("r")).select("r.*")
    rows = out.collect()
    assert sum(r.reply is None for r in rows) == 1 and all(r.reply is None or r.reply.startswith("[Augmented Text]") for r in rows)
    times = sorted(float(t) for t in fakes.calls_in(log))
    assert all(b - a >= 0.045 for a, b in zip(times, times[1:]))


def test_remote_scores_parse_like_completions(spark):
    from signalforge.operators import completions

    df = spark.createDataFrame([(1, "$AB up $CD"), (2, "market down")], "id long, text string")
    scored = models.score_remote(df, fakes.endpoint, "text")
    rows = completions.explode_signals(completions.parse_completions(scored), ["id"]).orderBy("id", "signal_pos").collect()
    assert [(r.id, r.ticker, r.sentiment, r.status) for r in rows] == [
        (1, "AB", -0.25, "ok"), (1, "CD", -0.25, "ok"), (2, "ERROR", 0.0, "backend_error"),
    ]


def test_a_hung_or_failing_prompt_costs_only_its_own_text(spark, scratch):
    log = os.path.join(scratch, "calls")
    os.makedirs(log)
    df = spark.createDataFrame([(i, f"p{i}") for i in range(40)], "id long, prompt string").coalesce(1)
    call = models.batch_completion_udf(fakes.batch_scorer(log), timeout=0.5, batch_size=8)
    df.select("id", call(F.col("prompt")).alias("r")).select("id", "r.*").write.parquet(os.path.join(scratch, "out"))
    rows = {r.id: r for r in spark.read.parquet(os.path.join(scratch, "out")).collect()}
    assert {i for i, r in rows.items() if r.completion is None} == {3, 12, 21}
    assert rows[3].error.startswith("timeout") and "made-up crash" in rows[12].error and rows[21].error == "ValueError: made-up refusal"
    sent = [p for line in fakes.calls_in(log) for p in line.split()]
    assert all(sent.count(f"p{i}") == 1 for i in range(16, 40))


def test_calls_share_a_thread_and_a_hung_one_is_replaced(spark):
    def factory():
        import threading

        def model(prompt):
            if prompt == "p7":
                threading.Event().wait()
            return threading.current_thread().name

        return model

    df = spark.createDataFrame([(i, None if i == 3 else f"p{i}") for i in range(20)], "id long, prompt string").coalesce(1)
    rows = {r.id: r for r in models.generate_completions(df, factory, "prompt", timeout=0.5).collect()}
    assert rows[3].error == "no prompt" and rows[7].error.startswith("timeout")
    threads = [rows[i].completion for i in range(20) if i not in (3, 7)]
    assert len(set(threads[:6])) == 1 and len(set(threads[6:])) == 1 and threads[5] != threads[6]
