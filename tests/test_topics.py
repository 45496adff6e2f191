"""Post messages as published to the topic, and reading landed topic records as a stream."""

import json
import os

from signalforge.sources import tables, topics


def test_post_message_payload_keeps_nulls_and_non_ascii(spark):
    posts = spark.createDataFrame([("abcd1234", 1736000000, "market_wire", "$AB - café | ctx", None)], "post_id string, timestamp long, source string, text string, author string")
    value = topics.post_message_value(posts).first().value
    assert json.loads(value) == {"post_id": "abcd1234", "timestamp": 1736000000, "source": "market_wire", "text": "$AB - café | ctx", "author": None}


def test_publish_to_folder_and_read_back_as_stream(spark, scratch):
    posts = spark.createDataFrame([("p1", 1, "s", "$AB up", "a"), ("p2", 2, "s", "no tag", "b")], "post_id string, timestamp long, source string, text string, author string")
    topics.publish_posts(posts, fmt="text", path=os.path.join(scratch, "topic"))
    lines = sorted(json.loads(r.value)["post_id"] for r in spark.read.text(os.path.join(scratch, "topic")).collect())
    assert lines == ["p1", "p2"]
    landed = os.path.join(scratch, "landed")
    spark.createDataFrame([(0, 1, None, "t", b'{"text": "$AB"}')], tables.SCHEMAS["post_messages"]).write.parquet(landed)
    stream = topics.read_post_stream(spark, fmt="parquet", path=landed)
    assert stream.isStreaming and stream.columns == ["kafka_partition", "kafka_offset", "kafka_ts", "topic", "value"]


def test_strict_json_records_reader(spark, scratch):
    path = os.path.join(scratch, "examples.jsonl")
    with open(path, "w") as fh:
        fh.write('{"example_id": 1, "file": "train.jsonl", "line_no": 0, "text": "x"}\n')
    rows = tables.read_json_records(spark, path, "chat_examples", strict=True).collect()
    assert [(r.example_id, r.text) for r in rows] == [(1, "x")]
