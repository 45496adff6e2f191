"""Token counts from a merge table against a plain rewriting loop, and packing by them."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from signalforge.functions.merges import merge_tokenizer
from signalforge.plans import training
from tests.conftest import data_dir

# Made up for the test; the last row repeats a pair under a later id.
MERGES = [(0, b" ", b"a"), (1, b"a", b"a"), (2, b"aa", b"b"), (3, b"b", b"a"), (4, b"\xc3", b"\xa9"), (5, b" a", b"b"), (6, b"b", b"b"), (7, b" ", b"a")]


def plain_count(text, merges):
    rank = {}
    for i, a, b in sorted(merges):
        rank.setdefault((a, b), i)
    total = 0
    for piece in re.split("(?=[ \t\n\r])", text):
        parts = [bytes([b]) for b in piece.encode()]
        while True:
            known = [(rank[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in rank]
            if not known:
                break
            i = min(known)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        total += len(parts)
    return total


def test_counts_match_a_plain_loop(spark):
    count = merge_tokenizer(spark.createDataFrame(MERGES, "merge_id long, left_bytes binary, right_bytes binary"))()

    @settings(max_examples=500, deadline=None)
    @given(st.text(alphabet="aab \n\té€", max_size=40))
    def same(text):
        assert count(text) == plain_count(text, MERGES)

    same()
    assert count("") == 0


def test_blocks_hold_every_example_in_order(spark):
    folder = data_dir("sf0.001")
    merges = [tuple(r) for r in spark.read.parquet(f"{folder}/token_merges.parquet").select("merge_id", "left_bytes", "right_bytes").collect()]
    examples = spark.read.parquet(f"{folder}/chat_examples.parquet").where("file = 'train.jsonl'").orderBy("line_no", "example_id").collect()
    blocks = training.packing_with_tokenizer(spark, folder).orderBy("shard", "block_id").collect()
    assert "".join(b.text for b in blocks) == "".join(e.text + "\n" for e in examples)
    assert sum(b.n_tokens for b in blocks) == sum(plain_count(e.text, merges) for e in examples)
    assert all(b.fill_ratio == b.n_tokens / 2048 and b.oversized == (b.fill_ratio > 1) for b in blocks)
