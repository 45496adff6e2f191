"""Grading boundaries, example splitting, checkpoint choice, teacher replies and the train/valid split.
The examples and answers below are made up for the test."""

import datetime as dt

from signalforge.operators import distill, training

CHAT = "<|im_start|>system\nS<|im_end|>\n<|im_start|>user\nInput: $A x<|im_end|>\n<|im_start|>assistant\n{}<|im_end|>\n"
HEADER = "<|start_header_id|>user<|end_header_id|>\n\n$A x<|eot_id|><|start_header_id|>assistant<|end_header_id|>\n\n{}<|eot_id|>"


def _graded(spark, example, responses):
    ex = spark.createDataFrame([(1, "valid.jsonl", 0, example)], "example_id long, file string, line_no long, text string")
    truth = training.split_examples(ex)
    outs = spark.createDataFrame([(i, 1, r) for i, r in enumerate(responses)], "output_id long, example_id long, response string")
    return [r.failed for r in training.grade(outs.join(truth, "example_id")).orderBy("output_id").collect()]


def test_header_grading_boundaries(spark):
    example = HEADER.format('{"ticker": "A", "sentiment": 0.5}')
    preds = ['{"ticker": "Z", "sentiment": 0.0}', '{"sentiment": -0.1}', "not json", "{}", '[{"ticker": "A", "sentiment": 0.5}]', '{"sentiment": "0.5"}']
    assert _graded(spark, example, preds) == [False, True, True, True, True, True]


def test_chat_grading_per_ticker(spark):
    example = CHAT.format('<think>\nr\n</think>\n[{"ticker": "A", "sentiment": 0.5}, {"ticker": "B", "sentiment": -0.5}]')
    preds = [
        '[{"ticker": "B", "sentiment": -0.9}, {"ticker": "A", "sentiment": 0.1}]',
        '<think>x</think>[{"ticker": "A", "sentiment": 0.5}]',
        '[{"ticker": "A", "sentiment": 0.5}, {"ticker": "A", "sentiment": -1}, {"ticker": "B", "sentiment": 0}]',
        '{"ticker": "A", "sentiment": 0.5}',
        '[{"ticker": "A", "sentiment": 0.5}, {"ticker": "B", "sentiment": -1.0}]',
        '[{"ticker": "A", "sentiment": 0.5}, {"ticker": "B", "sentiment": -1.01}]',
    ]
    assert _graded(spark, example, preds) == [False, True, False, True, False, True]


def test_unreadable_truth_is_not_graded(spark):
    assert _graded(spark, CHAT.format('[{"ticker": "A"}]'), ['[{"ticker": "A", "sentiment": 0}]']) == [None]


def test_split_examples_templates(spark):
    rows = [(1, "f", 0, HEADER.format('{"ticker": "A", "sentiment": 0.3}')), (2, "f", 1, CHAT.format('[{"ticker": "A", "sentiment": 1}]')), (3, "f", 2, "plain")]
    ex = spark.createDataFrame(rows, "example_id long, file string, line_no long, text string")
    got = {r.example_id: r for r in training.split_examples(ex).collect()}
    assert got[1].template == "header" and got[1].prompt.endswith("<|end_header_id|>\n\n") and got[1].answer == '{"ticker": "A", "sentiment": 0.3}'
    assert got[2].template == "chat" and got[2].true_tickers == ["A"] and got[2].true_sentiments == [1.0]
    assert got[3].template is None and got[3].truth_readable is False


def test_checkpoint_selection_example(spark):
    losses = [(1, 2.094, 3.722), (200, 0.730, 1.243), (400, 0.378, 1.545), (600, 0.222, 1.837), (800, 0.124, 2.053), (1000, 0.087, 2.122)]
    log = spark.createDataFrame([("r", i, t, v, _logged(i)) for i, t, v in losses], "run_id string, iteration int, train_loss double, val_loss double, logged_ts timestamp")
    best = training.best_checkpoints(log).first()
    assert (best.best_iteration, best.best_val_loss, best.n_evaluations) == (200, 1.243, 6)


def _logged(i):
    return dt.datetime(2025, 1, 1) + dt.timedelta(minutes=i)


def test_teacher_reply_split_example(spark):
    replies = spark.createDataFrame(
        [(1, 1, "[Augmented Text] x <think>a</think>[] <think>b"), (2, 2, "no reasoning"), (3, 3, None)],
        "reply_id long, text_id long, reply string",
    )
    got = {r.reply_id: (r.accepted, r.input_text, r.answer) for r in distill.split_teacher_replies(replies).collect()}
    assert got == {1: (True, "x", "<think>a</think>[] "), 2: (False, None, None)}


def test_split_keeps_copies_together_and_is_stable(spark):
    rows = [(i, "train", f"text {i % 700}", 0) for i in range(3000)] + [(5000, "train", "  ", 0), (5001, "train", None, 0)]
    corpus = spark.createDataFrame(rows, "text_id long, split string, text string, label int")
    a = {r.text_id: r.new_split for r in distill.split_train_valid(corpus).collect()}
    b = {r.text_id: r.new_split for r in distill.split_train_valid(corpus.repartition(5)).collect()}
    assert a == b and 5000 not in a and 5001 not in a
    by_text = {}
    for i, s in a.items():
        by_text.setdefault(i % 700, set()).add(s)
    assert all(len(s) == 1 for s in by_text.values())
    share = sum(1 for s in by_text.values() if s == {"valid"}) / 700
    assert abs(share - 1 / 6) < 0.05


def test_head_sample_is_a_head(spark):
    corpus = spark.createDataFrame([(i, "train" if i % 3 else "validation", str(i), 0) for i in range(50, 0, -1)], "text_id long, split string, text string, label int")
    got = [r.text_id for r in distill.head_sample(corpus, 5).collect()]
    assert sorted(got) == [1, 2, 4, 5, 7]
