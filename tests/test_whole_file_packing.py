"""Packing of a whole file against a plain loop over its lines."""

import random

import numpy as np
import pytest

from signalforge.operators import packing
from signalforge.plans.training import whole_file_packing
from signalforge.sources.sinks import current_run
from tests.conftest import data_dir
from tests.test_packing import next_fit

SCHEMA = "line_no long, example_id long, text string, n_tokens long, shard string"


def packed(spark, counts, limit, partitions=3):
    rows = [(k // 2, k, " ".join(["w"] * n), -1, "clash") for k, n in enumerate(counts)]
    random.Random(1).shuffle(rows)
    return packing.pack_in_order(spark.createDataFrame(rows, SCHEMA).repartition(partitions), max_tokens=limit).orderBy("block_id").collect()


@pytest.mark.parametrize("lines,at_once", [(5000, 500), (4, 3), (1, 2)])
def test_equals_a_plain_loop_however_it_is_cut(spark, monkeypatch, lines, at_once):
    monkeypatch.setattr(packing, "SHARD_LINES", lines)
    monkeypatch.setattr(packing, "TABLES_AT_ONCE", at_once)
    rng = random.Random(lines)
    counts = [rng.choice([0, 0, 1, 2, 3, 5, 9, 10, 11, 25]) for _ in range(60)]
    blocks = packed(spark, counts, 10)
    expected = next_fit(counts, 10)
    assert [(b.block_id, b.n_examples, b.n_tokens, b.oversized) for b in blocks] == [
        (k, len(b), sum(counts[i] for i in b), sum(counts[i] for i in b) > 10) for k, b in enumerate(expected)
    ]
    assert [b.text for b in blocks] == ["".join(" ".join(["w"] * counts[i]) + "\n" for i in b) for b in expected]


def test_a_table_tells_how_any_open_block_goes_on():
    counts, limit = [3, 0, 8, 10, 12, 1], 10
    used, begun = packing.shard_table(np.array(counts), limit)
    for entered in range(limit + 2):
        now, blocks = entered, 0
        for n in counts:
            now, blocks = (n, blocks + 1) if now + n > limit or now > limit else (now + n, blocks)
            now = min(now, limit + 1)
        assert (used[entered], begun[entered]) == (now, blocks)


def test_repeated_rows_are_kept_and_no_rows_give_no_blocks(spark):
    row = (1, 1, "a b", None, None)
    (block,) = packing.pack_in_order(spark.createDataFrame([row, row, (1, 1, "c", None, None)], SCHEMA)).collect()
    assert (block.n_examples, block.n_tokens, block.text) == (3, 5, "c\na b\na b\n")
    assert packed(spark, [], 10) == []


def test_blocks_are_written_in_order_and_counted(spark, scratch):
    blocks = whole_file_packing(spark, data_dir("sf0.001"), scratch).orderBy("block_id").collect()
    run = current_run(spark, scratch)
    assert [r.text for r in spark.read.json(f"{run}/blocks_jsonl").collect()] == [b.text for b in blocks]
    assert spark.read.parquet(f"{run}/report").first() == (sum(b.n_examples for b in blocks), len(blocks))
