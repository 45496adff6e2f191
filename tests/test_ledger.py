"""The index of published ids finds all of them, and reads only the buckets that may hold a batch's ids."""

import pytest
from pyspark.sql import functions as F

from signalforge.sources.storage import existing
from signalforge.streaming import ledger
from signalforge.streaming.batch_sink import write_batch


def published(spark, sink, batch, ids):
    asked = spark.createDataFrame([(i,) for i in ids], "uuid string")
    found = ledger.published(spark, sink, batch, asked)
    return None if found is None else (found, {r.uuid for r in found.join(asked, "uuid", "left_semi").collect()})


def test_every_published_id_is_found_at_any_time(spark, scratch):
    sink = f"{scratch}/posts"
    assert published(spark, sink, 0, ["a"]) is None
    for batch in range(5):
        rows = [(f"{batch}-{k}", "text") for k in range(300)] + [(None, "no id")]
        write_batch(spark.createDataFrame(rows, "uuid string, text string"), batch, sink)
        ledger.refresh_index(spark, sink, batch, every=2)
        asked = [f"{b}-{k}" for b in range(6) for k in range(0, 300, 37)]
        assert published(spark, sink, batch + 1, asked)[1] == {i for i in asked if int(i[0]) <= batch}
    assert len(existing(spark, f"{sink}/index/run-*/_COMPLETE")) == 2


def test_only_buckets_that_may_hold_an_id_are_read(spark, scratch):
    ids = spark.range(20_000).select(F.concat(F.lit("story-"), "id").alias("uuid"))
    write_batch(ids, 0, scratch)
    ledger.refresh_index(spark, scratch, 0, every=1)
    index = f"{scratch}/index"
    few, found = published(spark, scratch, 1, ["story-7", "story-19999", "new-1", "new-2", None])
    assert found == {"story-7", "story-19999"}
    assert len(existing(spark, f"{index}/run-*/ids/bucket=*")) > 1
    assert few.count() < ids.count()


@pytest.mark.parametrize("bit", [0, 7, 8, 32_767])
def test_filter_bits_are_read_where_they_were_set(spark, monkeypatch, scratch, bit):
    monkeypatch.setattr(ledger, "_place", lambda key, rows: F.when(key == "here", bit).otherwise((bit + 1) % 32_768).cast("long"))
    write_batch(spark.createDataFrame([("here",)], "uuid string"), 0, scratch)
    ledger.refresh_index(spark, scratch, 0, every=1)
    assert published(spark, scratch, 1, ["here"])[0].count() == 1
    assert published(spark, scratch, 1, ["elsewhere"])[0].count() == 0
