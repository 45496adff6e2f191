"""Next-fit packing against a plain sequential packer, including oversized and exact-fit examples."""

import random

import pytest

from signalforge.operators import training


def next_fit(counts, limit):
    blocks, cur, used = [], [], 0
    for i, n in enumerate(counts):
        if cur and used + n > limit:
            blocks.append(cur)
            cur, used = [], 0
        cur.append(i)
        used += n
    if cur:
        blocks.append(cur)
    return blocks


def _examples(spark, counts):
    rows = [(i, " ".join(["w"] * n)) for i, n in enumerate(counts)]
    return spark.createDataFrame(rows, "line_no long, text string")


def _packed(spark, counts, shard_size=250, limit=2048, partitions=None):
    df = _examples(spark, counts)
    if partitions:
        df = df.repartition(partitions)
    blocks = training.pack_examples(df, shard_size, limit).orderBy("shard", "block_id").collect()
    return blocks


@pytest.mark.parametrize(
    "counts,expected",
    [
        ([1000, 1048, 1, 3000, 5], [[1000, 1048], [1], [3000], [5]]),
        ([3000, 5], [[3000], [5]]),
        ([2048, 1], [[2048], [1]]),
        ([0, 0, 2048], [[0, 0, 2048]]),
    ],
)
def test_next_fit_examples(spark, counts, expected):
    blocks = _packed(spark, counts)
    got = [[counts[i] for i in range(sum(b.n_examples for b in blocks[:k]), sum(b.n_examples for b in blocks[: k + 1]))] for k in range(len(blocks))]
    assert got == expected
    assert [b.oversized for b in blocks] == [sum(x) > 2048 for x in expected]


def test_no_rows_no_blocks(spark):
    assert _packed(spark, []) == []


def test_matches_sequential_packer_in_any_partitioning(spark):
    rng = random.Random(7)
    counts = [rng.choice([0, 1, 5, 40, 300, 900, 2047, 2048, 2049, 4000]) for _ in range(700)]
    expected = [b for shard in range(0, 700, 250) for b in next_fit(counts[shard : shard + 250], 2048)]
    for parts in (1, 7):
        blocks = _packed(spark, counts, partitions=parts)
        assert [b.n_examples for b in blocks] == [len(b) for b in expected]
        assert [b.n_tokens for b in blocks] == [sum(counts[i + s] for i in b) for s, b in _with_offsets(counts, expected)]
        text = "".join(b.text for b in blocks)
        assert text == "".join(" ".join(["w"] * n) + "\n" for n in counts)


def _with_offsets(counts, expected):
    out, start = [], 0
    for b in expected:
        out.append((start - b[0], b))
        start += len(b)
    return out


def test_report_laws(spark):
    counts = [100] * 600
    blocks = training.pack_examples(_examples(spark, counts))
    rep = training.packing_report(blocks).collect()
    assert sum(r.n_examples for r in rep) == 600
    assert all(0 < r.fill_ratio <= 1 for r in rep)
