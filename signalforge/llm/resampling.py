"""Choosing quality text by importance resampling with hashed n-gram models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from signalforge.llm.common import bounded_sample, text_bytes
from signalforge.session import materialize
from signalforge.sources.tables import read_table

BUCKETS = 10_000
TARGET_ROWS = 20_000
SHARE_KEPT = 0.5
BINS = 4096
#: What is left once the histogram can't tell the last rows apart any better; a sort of these is cheap.
LAST_ROWS = 10_000


def ngram_counts(text: bytes) -> np.ndarray:
    """How many single words and pairs of neighbouring words of a text fall into each hash bucket."""
    words = np.fromiter((hash_word(w) for w in text.lower().split()), np.uint64)
    pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ words[1:]
    return np.bincount((np.concatenate([words, pairs]) % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)


def hash_word(word: bytes) -> int:
    """64-bit hash that, unlike Python's own, is the same in every process."""
    return xxhash.xxh64_intdigest(word)


def bucket_counts(docs: DataFrame, text: str) -> np.ndarray:
    """N-gram counts of all texts, summed in each task first, so ``BUCKETS`` rows reach the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for rows in batches:
            for t in rows["text"]:
                total += ngram_counts(t)
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": filled, "n": total[filled]})

    counted = docs.select(text_bytes(F.col(text)).alias("text")).mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS)
    for bucket, n in counted.collect():
        total[bucket] = n
    return total


def log_importance(text: Column, target: np.ndarray, raw: np.ndarray) -> Column:
    """Log likelihood ratio of a text between the target and the raw model; 0 for a text without words."""
    ratio = np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))

    @pandas_udf("double")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([float(ngram_counts(t) @ ratio) for t in texts], dtype="float64")

    return compute(text_bytes(text))


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise drawn from the hash of a key, so a rerun task draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def top_share(rows: DataFrame, priority: str, key: str, take: int) -> Column:
    """Condition that holds for the ``take`` rows of highest priority, ties going to the smaller key.

    A histogram narrows down where the last taken row lies until few rows are left there, so no task ever
    sorts or holds all rows. ``rows`` must be written data, since it is read a few times.
    """
    low, high = rows.agg(F.min(priority), F.max(priority)).first()
    if low is None or take <= 0:
        return F.lit(False)
    value, left = F.col(priority), take
    while high > low:
        width = (high - low) / BINS
        step = F.least(F.floor((value - low) / width), F.lit(BINS - 1))
        bins = rows.where(value.between(low, high)).groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min(priority).alias("low"), F.max(priority).alias("high")).orderBy(F.desc("step"))
        for _, n, low_, high_ in bins.collect():
            if n >= left:
                break
            left -= n
        low, high = low_, high_
        if n <= LAST_ROWS:
            break
    last = rows.where(value.between(low, high)).orderBy(F.desc(priority), F.col(key)).limit(left).select(priority, key).tail(1)
    if not last:
        return F.lit(False)
    return (value > last[0][0]) | ((value == last[0][0]) & (F.col(key).isNull() if last[0][1] is None else F.col(key).isNull() | (F.col(key) <= last[0][1])))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", share: float = SHARE_KEPT, seed: int = 0) -> DataFrame:
    """Every row's ``key``, ``log_importance``, ``priority`` and whether it is ``selected``.

    Generative models of hashed single words and word pairs are counted over all of ``target`` and all of
    ``docs``. Their log ratio, plus Gumbel noise, is a row's priority, and the top ``share`` of rows are a sample
    without replacement in proportion to importance. Null and empty texts have a ratio of 1, so its log is 0.
    """
    wanted, raw = bucket_counts(target, text), bucket_counts(docs, text)
    scored = materialize(docs.select(F.col(key).alias("key"), log_importance(F.col(text), wanted, raw).alias("log_importance")).withColumn("priority", F.col("log_importance") + gumbel(F.col("key"), seed)))
    selected = top_share(scored, "priority", "key", round(share * scored.count()))
    return scored.select(F.col("key").alias(key), "log_importance", "priority", selected.alias("selected"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their importance for quality text, half of them selected in proportion to it."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    good = bounded_sample(labels.where("quality = 1").select("doc_id"), "doc_id", TARGET_ROWS)
    return resample(docs, docs.join(F.broadcast(good), "doc_id", "left_semi"))
