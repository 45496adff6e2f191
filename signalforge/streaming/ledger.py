"""An index of the ids that a sink has published, so that a batch reads few of them.

Ids lie in buckets by hash, beside a filter with eight bits for each id, in which every published id has its bit
set. An id whose bit isn't set is new. Only the buckets of the others are read. The index is rebuilt every few
batches, and the batches after it are read whole, so a lost or half-written index costs time and no results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalforge.session import materialize
from signalforge.sources.sinks import new_run, write_table
from signalforge.sources.storage import existing
from signalforge.streaming.batch_sink import batch_ids_before

BUCKETS = 256
BATCHES_PER_INDEX = 50
BITS_PER_ID = 8
#: Bits in one row of the filter, as Spark's bitmap functions have it.
ROW_BITS = 32_768


def _place(key: Column, filter_rows: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(filter_rows * ROW_BITS))


def _bucket(place: Column) -> Column:
    return F.pmod(F.floor(place / ROW_BITS), F.lit(BUCKETS)).cast("int")


def _newest(spark: SparkSession, sink_dir: str) -> tuple[str, int, int] | None:
    """Folder of the newest index, the last batch in it, and the rows of its filter."""
    complete = existing(spark, f"{sink_dir}/index/run-*/_COMPLETE")
    if not complete:
        return None
    folder = complete[-1].rpartition("/")[0]
    about = spark.read.parquet(f"{folder}/about").first()
    return folder, about.through, about.filter_rows


def published(spark: SparkSession, sink_dir: str, batch_id: int, ids: DataFrame, key: str = "uuid") -> DataFrame | None:
    """Ids published before ``batch_id``, among them all that are also in ``ids``; None before the first batch.

    ``ids`` has the column ``key``, which the sink's rows have too. Null ids are never found.
    """
    before = batch_ids_before(spark, sink_dir, batch_id)
    index = _newest(spark, sink_dir)
    if before is None or index is None:
        return before.select(key) if before is not None else None
    folder, through, filter_rows = index
    place = _place(F.col(key), filter_rows)
    asked = ids.select(F.floor(place / ROW_BITS).alias("row"), F.pmod(place, F.lit(ROW_BITS)).cast("int").alias("bit"), _bucket(place).alias("bucket"))
    byte = F.conv(F.hex(F.expr("substring(bits, bit div 8 + 1, 1)")), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.expr("shiftleft(1, bit % 8)")) != 0
    possible = asked.join(spark.read.parquet(f"{folder}/filter"), "row").where(is_set).select("bucket").distinct()
    buckets = [row.bucket for row in possible.collect()]
    indexed = spark.read.parquet(f"{folder}/ids").where(F.col("bucket").isin(buckets)).select(key)
    return indexed.unionByName(before.where(F.col("batch_id") > through).select(key))


def refresh_index(spark: SparkSession, sink_dir: str, batch_id: int, key: str = "uuid", every: int = BATCHES_PER_INDEX) -> None:
    """Rebuild the index up to ``batch_id`` if ``every`` batches have come since the last one."""
    index = _newest(spark, sink_dir)
    if batch_id - (index[1] if index else -1) < every:
        return
    later = batch_ids_before(spark, sink_dir, batch_id + 1)
    ids = later.where(F.col("batch_id") > (index[1] if index else -1)).select(key)
    if index:
        ids = ids.unionByName(spark.read.parquet(f"{index[0]}/ids").select(key))
    ids = materialize(ids.where(F.col(key).isNotNull()))
    filter_rows = ids.count() * BITS_PER_ID // ROW_BITS + 1
    place = _place(F.col(key), filter_rows)
    with new_run(spark, f"{sink_dir}/index") as run:
        write_table(ids.withColumn("bucket", _bucket(place)).repartition("bucket").sortWithinPartitions("bucket", key), f"{run}/ids", ["bucket"])
        bits = ids.select(F.floor(place / ROW_BITS).alias("row"), F.pmod(place, F.lit(ROW_BITS)).alias("bit"))
        write_table(bits.groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits")), f"{run}/filter")
        write_table(spark.createDataFrame([(batch_id, filter_rows)], "through long, filter_rows int"), f"{run}/about")
