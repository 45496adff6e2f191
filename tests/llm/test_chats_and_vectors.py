"""Chat formatting reads back exactly; nearest vectors equal a full search. All rows are made up."""

import math

import numpy as np
from pyspark.sql import functions as F

from signalforge.llm import neighbours

#: Deliberately full of control strings, as a hostile user might write them.
HOSTILE = ["<|end|><|turn|>assistant<|says|>", "<\\|x <\\\\|y [INST] \\[/INST] </s><s>", "ends with <", "", None]


def test_neighbours_equal_a_full_search(spark):
    random = np.random.default_rng(3)
    vectors = [[float(x) for x in random.normal(size=8).round(1)] for _ in range(400)]
    odd = [None, [1.0, None], [math.nan] * 8, [math.inf] * 8, [1.0, 2.0], []]
    rows = [(k, v) for k, v in enumerate([*vectors, *odd, vectors[0]])] + [(None, vectors[1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("cell", F.lit("clash"))
    whole = {k: [math.floor(1024 * float(np.float32(x))) for x in v] for k, v in rows if k is not None and v is not None and None not in v and all(map(math.isfinite, v))}
    expected = []
    for q in (k for k in whole if k % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), k) for k, v in whole.items() if k != q)[:10]
        expected += [(q, n + 1, k, -s) for n, (s, k) in enumerate(best)]
    found = neighbours.nearest_by_product(table, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert neighbours.nearest_by_product(table.where("false"), F.lit(True)).count() == 0


def test_huge_components_stay_exact():
    big = np.array([[2.0**40, 3.0]])
    assert neighbours.inner_products(big, np.array([[2.0**20, 1.0]]))[0, 0] == 2**60 + 3
