"""Work folders live under the session's checkpoint folder, one new folder per run."""

import os

from signalforge.session import checkpoint_root, materialize, work_dir


def test_work_dirs_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(os.path.join(root, "signalforge", "job"))
    assert not os.path.exists(a)


def test_materialize_cuts_lineage(spark):
    df = spark.range(10).selectExpr("id * 2 AS x")
    cut = materialize(df)
    assert sorted(r.x for r in cut.collect()) == list(range(0, 20, 2))
    assert "Range" not in cut._jdf.queryExecution().optimizedPlan().toString()
