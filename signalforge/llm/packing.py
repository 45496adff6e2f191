"""Packing documents into fixed-length training sequences by best fit under conflicts."""

from __future__ import annotations

import re
from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from signalforge.llm.copies import copy_groups, text_code
from signalforge.sources.tables import read_table

CAPACITY = 2048
ROWS_PER_SHARD = 4096
CHARACTERS_PER_SHARD = 32 << 20
TOKEN = re.compile(r"\S+")


def cut(text: str | None, capacity: int) -> list[dict]:
    """Pieces of a text of at most ``capacity`` white-space tokens; joined together they give the text again."""
    if not text:
        return []
    count = len(text.split())
    if count <= capacity:
        return [{"start": 0, "end": len(text), "tokens": count}]
    starts = [0, *(m.start() for k, m in enumerate(TOKEN.finditer(text)) if k and k % capacity == 0), len(text)]
    return [{"start": a, "end": b, "tokens": min(capacity, count - k * capacity)} for k, (a, b) in enumerate(zip(starts, starts[1:]))]


def pieces(text: Column, capacity: int) -> Column:
    """Array of ``start``, ``end`` (characters) and ``tokens`` for the pieces of a text column."""

    @pandas_udf("array<struct<start: long, end: long, tokens: long>>")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([cut(t, capacity) for t in texts], dtype=object)

    return compute(text)


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """Bin of each piece. Pieces come largest first, each into the fullest bin with room that it may join.

    Open bins are ordered by the room left. From the first with enough room, the search goes on to the next
    larger until neither the bin's bitmap of sources nor that of duplicate clusters has the piece's bit.
    Number 0 stands for an unknown source or cluster, which conflicts with nothing.
    """
    bins: list[int] = [0] * len(sizes)
    open_bins: list[tuple[int, int]] = []
    from_sources: list[int] = []
    from_clusters: list[int] = []
    for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        source, cluster = 1 << sources[k] & ~1, 1 << clusters[k] & ~1
        at = bisect_left(open_bins, (sizes[k], -1))
        while at < len(open_bins) and (from_sources[open_bins[at][1]] & source or from_clusters[open_bins[at][1]] & cluster):
            at += 1
        if at < len(open_bins):
            room, bin_ = open_bins.pop(at)
        else:
            room, bin_ = capacity, len(from_sources)
            from_sources.append(0)
            from_clusters.append(0)
        from_sources[bin_] |= source
        from_clusters[bin_] |= cluster
        if room > sizes[k]:
            insort(open_bins, (room - sizes[k], bin_))
        bins[k] = bin_
    return bins


def pack(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", cluster: Column | None = None, capacity: int = CAPACITY, with_text: bool = True) -> DataFrame:
    """One row for each piece of each text: ``shard``, ``bin``, ``key``, ``piece``, ``start``, ``tokens`` and ``text``.

    (``shard``, ``bin``) names the sequence that the piece went into. A sequence holds at most ``capacity``
    tokens, never two pieces of one duplicate cluster and never two of one source. ``cluster`` tells which rows
    are copies of each other; by default rows that share most of their wording. Null
    sources and clusters conflict with nothing; null, empty and blank texts give no piece. Rows are dealt to
    shards of bounded size by hash, so a source or cluster with a third of all rows spreads over all shards.
    """
    size = docs.agg(F.count("*").alias("rows"), F.sum(F.length(text)).alias("characters")).first()
    shards = 1 + max(size.rows // ROWS_PER_SHARD, (size.characters or 0) // CHARACTERS_PER_SHARD)
    copies = text_code(F.col(text)) if cluster is None else cluster
    parts = docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"), copies.alias("cluster"), F.col(text).alias("whole"), F.posexplode(pieces(F.col(text), capacity)).alias("piece", "part")
    ).select(
        "key", "source", "cluster", "piece", "part.start", "part.tokens",
        F.expr("if(piece = 0 and part.end = length(whole), whole, substring(whole, cast(part.start + 1 as int), cast(part.end - part.start as int)))" if with_text else "cast(null as string)").alias("text"),
    ).where("tokens > 0")
    if cluster is None:
        groups = copy_groups(docs, text).withColumnRenamed("code", "cluster")
        parts = parts.join(groups, "cluster", "left").withColumn("cluster", F.coalesce("root", "cluster")).drop("root")
    dealt = parts.withColumn("shard", F.pmod(F.xxhash64("key", "piece", "cluster"), F.lit(shards)))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["tokens", "key", "piece"], ascending=[False, True, True])
        numbers = [(pd.factorize(rows[c])[0] + 1).tolist() for c in ("source", "cluster")]
        return rows.assign(bin=best_fit(rows["tokens"].tolist(), *numbers, capacity)).drop(columns=["source", "cluster"])

    kind = f"key {dict(docs.dtypes)[key]}, piece int, start long, tokens long, text string, shard long, bin long"
    packed = dealt.groupBy("shard").applyInPandas(fill, kind)
    return packed.select("shard", "bin", F.col("key").alias(key), "piece", "start", "tokens", *["text"] * with_text)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document goes when they are packed into sequences of 2,048 tokens."""
    return pack(read_table(spark, tables_dir, "documents"), with_text=False)


def sequences(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Packed training sequences: ``tokens``, ``doc_ids`` and ``texts`` of the pieces, longest piece first."""
    parts = F.array_sort(F.collect_list(F.struct((-F.col("tokens")).alias("order"), "doc_id", "piece", "text")))
    packed = pack(docs, capacity=capacity).groupBy("shard", "bin").agg(F.sum("tokens").alias("tokens"), parts.alias("parts"))
    return packed.select("shard", "bin", "tokens", F.col("parts.doc_id").alias("doc_ids"), F.col("parts.text").alias("texts"))
