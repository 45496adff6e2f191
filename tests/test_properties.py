"""Properties: rendering then splitting examples round-trips, and packing keeps every example once."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from signalforge.functions.templates import chat_example, chat_prompt
from signalforge.operators import training

# Marker-free text: no '<' or '|' so no template marker can appear inside it.
TEXT = st.text(alphabet=st.characters(blacklist_characters="<|", blacklist_categories=("Cs",)), max_size=60)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=30))
def test_render_then_split_round_trips(spark, pairs):
    df = spark.createDataFrame([(i, "f", i, t, a) for i, (t, a) in enumerate(pairs)], "example_id long, file string, line_no long, t string, a string")
    rendered = df.withColumn("text", chat_example("I", F.col("t"), F.col("a")))
    out = training.split_examples(rendered).select("t", "a", "template", "answer", (F.col("prompt") == chat_prompt("I", F.col("t"))).alias("same"))
    for r in out.collect():
        assert r.template == "chat" and r.answer == r.a + "\n" and r.same  # only the end marker is removed


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=3000), max_size=600), st.integers(min_value=1, max_value=300))
def test_packing_keeps_each_example_once_in_order(spark, counts, shard_size):
    df = spark.createDataFrame([(i, " ".join(["x"] * n)) for i, n in enumerate(counts)], "line_no long, text string")
    counted = training.count_tokens(df)
    packed = training.assign_blocks(counted, shard_size).orderBy("line_no").collect()
    assert [r.line_no for r in packed] == list(range(len(counts)))
    blocks = {}
    for r in packed:
        blocks.setdefault((r.shard, r.block_id), []).append(r.n_tokens)
        assert r.shard == r.line_no // shard_size
    for members in blocks.values():
        assert sum(members) <= 2048 or len(members) == 1
    keys = sorted(blocks)
    for (s1, b1), (s2, b2) in zip(keys, keys[1:]):
        assert (s1 == s2 and b2 == b1 + 1) or (s2 > s1 and b2 == 0)


PIECES = st.lists(st.sampled_from(["<think>", "</think>", "a", " ", "\n", "[]", "<", "think>", "</", "　", "{}"]), max_size=12).map("".join)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(PIECES, min_size=1, max_size=60))
def test_split_reasoning_matches_python_re(spark, texts):
    import re

    from signalforge.operators.completions import split_reasoning

    df = spark.createDataFrame([(t,) for t in texts], "c string")
    reasoning, body = split_reasoning(F.col("c"))
    got = [(r[0], r[1]) for r in df.select(reasoning, body).collect()]
    want = []
    for t in texts:
        m = re.search(r"<think>(.*?)</think>", t, re.DOTALL)
        want.append((m.group(1).strip() if m else "No reasoning generated.", re.sub(r"<think>.*?</think>", "", t, flags=re.DOTALL).strip()))
    assert got == want
