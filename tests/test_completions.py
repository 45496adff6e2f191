"""Splitting and strictly parsing model completions, and exploding signals with defaults."""

from signalforge.operators import completions


def _parse(spark, items):
    df = spark.createDataFrame([(i, s, c) for i, (s, c) in enumerate(items)], "reply_id long, http_status int, completion string")
    return {r.reply_id: r for r in completions.parse_completions(df).collect()}


def _explode(spark, items):
    df = spark.createDataFrame([(i, s, c) for i, (s, c) in enumerate(items)], "reply_id long, http_status int, completion string")
    rows = completions.explode_signals(completions.parse_completions(df), ["reply_id"]).collect()
    out = {}
    for r in rows:
        out.setdefault(r.reply_id, []).append((r.signal_pos, r.ticker, r.sentiment, r.reasoning, r.status))
    return {k: sorted(v) for k, v in out.items()}


def test_reasoning_and_body(spark):
    got = _parse(spark, [
        (200, "<think>a</think><think>b</think>[]"),
        (200, "<think></think>[]"),
        (200, "[]"),
        (200, "<think>a"),
        (200, "  <think>\n x \n</think>\n {\"ticker\": \"A\", \"sentiment\": 1} \n"),
    ])
    assert (got[0].reasoning, got[0].body, got[0].status, got[0].n_signals) == ("a", "[]", "parsed", 0)
    assert (got[1].reasoning, got[2].reasoning) == ("", "No reasoning generated.")
    assert (got[3].reasoning, got[3].status, got[3].error) == ("No reasoning generated.", "format_error", "LLM Format Error. Raw output: <think>a")
    assert (got[4].reasoning, got[4].status, got[4].n_signals) == ("x", "parsed", 1)


def test_strict_json(spark):
    bodies = ["{'a': 1}", "[{\"a\": 1},]", "[{\"a\": 1}] done", "", "```json\n[]\n```", "3", "null", "[1,2]", "[{}, null]", "[{\"a\": NaN}]"]
    got = _parse(spark, [(200, b) for b in bodies])
    assert all(r.status == "format_error" and r.n_signals is None for r in got.values())


def test_non_success_is_backend_error(spark):
    got = _parse(spark, [(500, "[]"), (None, None), (200, None)])
    for r in got.values():
        assert (r.status, r.reasoning, r.body, r.n_signals, r.error) == ("backend_error", None, None, None, None)


def test_signal_defaults_and_status(spark):
    got = _explode(spark, [
        (200, '[{"ticker": "A", "sentiment": "0.8"}]'),
        (200, "[]"),
        (200, "[{}]"),
        (None, None),
        (200, "broken"),
        (200, '[{"ticker": "A", "sentiment": 1.5, "reasoning": "r"}, {"ticker": 5, "sentiment": -1}]'),
        (200, '{"ticker": "B", "sentiment": -1, "reasoning": "flat"}'),
    ])
    assert got[0] == [(0, "A", 0.8, "No reasoning provided.", "ok")]
    assert got[1] == [(0, "UNKNOWN", 0.0, "No reasoning provided.", "incomplete")]
    assert got[2] == [(0, "UNKNOWN", 0.0, "No reasoning provided.", "incomplete")]
    assert got[3] == [(0, "ERROR", 0.0, "API Failure", "backend_error")]
    assert got[4] == [(0, "UNKNOWN", 0.0, "No reasoning provided.", "format_error")]
    assert got[5] == [(0, "A", 1.5, "r", "incomplete"), (1, "UNKNOWN", -1.0, "No reasoning provided.", "incomplete")]
    assert got[6] == [(0, "B", -1.0, "flat", "ok")]
