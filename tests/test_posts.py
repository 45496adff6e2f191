"""Decoding, cashtags, blank texts and quarantine on hand-made topic records (made up for the test)."""

import datetime as dt

from pyspark.sql import Row

from signalforge.operators import posts
from signalforge.sources.tables import SCHEMAS


def _messages(spark, payloads):
    ts = dt.datetime(2025, 1, 6, 12, 0, 0)
    rows = [
        Row(kafka_partition=0, kafka_offset=i, kafka_ts=ts, topic="t", value=None if p is None else (p if isinstance(p, bytes) else p.encode("utf-8")))
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, SCHEMAS["post_messages"])


def _decoded(spark, payloads):
    return {r.kafka_offset: r for r in posts.decode_posts(_messages(spark, payloads)).collect()}


def test_malformed_payloads_decode_to_nulls(spark):
    rows = _decoded(spark, ["{bad", "", None, "[1,2]", "{'text': 'x'}", '{"text": "$A"} trailing', '{"text": "$A",}', b"\xff\xfe{}"])
    for r in rows.values():
        assert (r.post_id, r.timestamp, r.source, r.text, r.author) == (None, None, None, None, None)


def test_wrong_field_types_null_only_that_field(spark):
    rows = _decoded(spark, ['{"timestamp": "17", "text": "$A"}', '{"timestamp": 1736000000000, "text": 5, "author": "a"}'])
    assert rows[0].timestamp is None and rows[0].text == "$A"
    assert rows[1].timestamp == 1736000000000 and rows[1].text is None and rows[1].author == "a"


def test_escaped_and_raw_non_ascii_decode_alike(spark):
    rows = _decoded(spark, ['{"text": "caf\\u00e9 \\ud83d\\ude80"}', '{"text": "café 🚀"}'])
    assert rows[0].text == rows[1].text == "café 🚀"


def test_first_cashtag_rule(spark):
    texts = ["$GOOGLE up", "$BRK.B", "US$AB", "$Apple", "$A $B", "$aapl", "$5 lunch", None]
    payloads = ['{"text": %s}' % ("null" if t is None else '"%s"' % t) for t in texts]
    tagged = {r.kafka_offset: r.extracted_ticker for r in posts.cashtag_posts(_messages(spark, payloads)).collect()}
    assert tagged == {0: "GOOGL", 1: "BRK", 2: "AB", 3: "A", 4: "A"}


def test_blank_texts_use_python_whitespace(spark):
    payloads = ['{"text": " \\t\\n\\u00a0\\u3000"}', '{"text": ""}', '{"text": "\\u200b"}', '{"text": "x"}', "{}"]
    kept = {r.kafka_offset for r in posts.drop_blank_texts(posts.decode_posts(_messages(spark, payloads))).collect()}
    assert kept == {2, 3}  # a zero-width space is not white space in Python


def test_quarantine_reasons(spark):
    payloads = [None, b"", "{bad", "[1]", "{}", '{"text": null}', '{"text": "  "}', '{"text": "ok"}', b"\xff{"]
    got = {r.kafka_offset: (r.reason, r.raw) for r in posts.quarantine_messages(_messages(spark, payloads)).collect()}
    assert {k: v[0] for k, v in got.items()} == {
        0: "empty", 1: "empty", 2: "bad_json", 3: "bad_json", 4: "no_text", 5: "no_text", 6: "blank_text", 8: "bad_json",
    }
    assert got[0][1] is None and got[2][1] == "{bad" and got[8][1] == "�{"
