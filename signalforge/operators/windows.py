"""Per-key ordered windows that stay balanced when one key holds a large share of the rows.

A plain ``Window.partitionBy(ticker)`` sends every row of a ticker to one task; a heavily discussed
ticker then becomes one huge sort. These helpers partition by (key, time bucket) or by runs of a key's rows
instead and bring in the earlier rows that each window needs, so the largest task holds one bucket or run of
one key plus a bounded amount of context.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalforge.functions.time import MICROS_PER_SECOND

#: Consecutive rows of a key that one window of :func:`preceding_rows_stats` goes over.
ROWS_PER_RUN = 10_000


def _bucket(ts_col: str, bucket_seconds: int):
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(bucket_seconds * MICROS_PER_SECOND)).cast("bigint")


def trailing_range_stats(
    rows: DataFrame, key: str, ts: str, value: str, seconds: int, bucket_seconds: int = 3600
) -> DataFrame:
    """Add ``n_window`` and ``sum_window``: count and sum of ``value`` over rows of the same key whose
    ``ts`` lies in [t - seconds, t] (all rows at exactly t included).

    The window of a row in bucket b covers part of bucket b (rows up to t), the whole buckets
    b-k+1 .. b-1 (k = seconds / bucket_seconds), and part of bucket b-k (rows at or after t - seconds).
    Whole buckets come from a small per-(key, bucket) aggregate; the partial bucket b-k is brought into
    bucket b by shifting its rows forward by ``seconds``, so both partial parts are running sums inside
    one (key, bucket) partition.
    """
    if seconds % bucket_seconds:
        raise ValueError("seconds must be a multiple of bucket_seconds")
    k = seconds // bucket_seconds
    span = seconds * MICROS_PER_SECOND
    own = rows.withColumn("_b", _bucket(ts, bucket_seconds)).withColumn("_us", F.unix_micros(F.col(ts))).withColumn(
        "_side", F.lit(0)
    )
    shifted = own.select(
        F.col(key), (F.col("_b") + F.lit(k)).alias("_b"), (F.col("_us") + F.lit(span)).alias("_us"),
        F.col(value), F.lit(1).alias("_side"),
    )
    w = Window.partitionBy(key, "_b").orderBy("_us")
    upto = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Rows from now on, as a running sum over descending time; a frame open towards the end is summed anew for each row.
    from_now = Window.partitionBy(key, "_b").orderBy(F.desc("_us")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    is_own, is_shift = F.col("_side") == 0, F.col("_side") == 1
    partial = (
        own.unionByName(shifted, allowMissingColumns=True)
        .withColumn("_n_own", F.count(F.when(is_own, 1)).over(upto))
        .withColumn("_s_own", F.sum(F.when(is_own, F.col(value))).over(upto))
        .withColumn("_n_old", F.count(F.when(is_shift, 1)).over(from_now))
        .withColumn("_s_old", F.sum(F.when(is_shift, F.col(value))).over(from_now))
        .where(is_own)
    )
    per_bucket = rows.groupBy(F.col(key), _bucket(ts, bucket_seconds).alias("_b")).agg(
        F.count(F.lit(1)).alias("_bn"), F.sum(value).alias("_bs")
    )
    if k > 1:
        wb = Window.partitionBy(key).orderBy("_b").rangeBetween(-(k - 1), -1)
        whole = per_bucket.select(
            key, "_b", F.sum("_bn").over(wb).alias("_n_mid"), F.sum("_bs").over(wb).alias("_s_mid")
        )
    else:
        whole = per_bucket.select(key, "_b", F.lit(None).cast("bigint").alias("_n_mid"), F.lit(None).cast("double").alias("_s_mid"))
    out = partial.join(whole, [key, "_b"], "left")
    n = F.col("_n_own") + F.coalesce(F.col("_n_old"), F.lit(0)) + F.coalesce(F.col("_n_mid"), F.lit(0))
    s = F.coalesce(F.col("_s_own"), F.lit(0.0)) + F.coalesce(F.col("_s_old"), F.lit(0.0)) + F.coalesce(
        F.col("_s_mid"), F.lit(0.0)
    )
    return out.withColumn("n_window", n.cast("bigint")).withColumn("sum_window", s).drop(
        "_b", "_us", "_side", "_n_own", "_s_own", "_n_old", "_s_old", "_n_mid", "_s_mid"
    )


def _in_runs(rows: DataFrame, key: str, ts: str, order: list[str], n: int, bucket_seconds: int) -> DataFrame:
    """``rows`` with ``_at``, a row's number within its key in ``order``, and ``_run``, the run of consecutive numbers it goes to.

    A row is ranked inside its (key, time bucket), and the sizes of earlier buckets are added. The last ``n`` rows of a
    run come a second time, as context of the next one.
    """
    # One column for both, as rows without a key belong together too, and a join by the plain key would lose them.
    dealt = rows.withColumn("_g", F.struct(F.col(key).alias("key"), _bucket(ts, bucket_seconds).alias("bucket")))
    earlier = Window.partitionBy("_g.key").orderBy("_g.bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_g", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy("_g").orderBy(*order))
    numbered = dealt.withColumn("_rank", rank).join(starts, "_g").withColumn("_at", F.col("_start") + F.col("_rank") - 1)
    length = max(ROWS_PER_RUN, n)
    run = F.floor(F.col("_at") / length)
    runs = F.when(F.col("_at") % length >= length - n, F.array(run, run + 1)).otherwise(F.array(run))
    return numbered.select(*rows.columns, "_at", run.alias("_own"), F.explode(runs).alias("_run"))


def preceding_rows_stats(
    rows: DataFrame, key: str, ts: str, order: list[str], value: str, n: int, bucket_seconds: int = 3600
) -> DataFrame:
    """Add ``n_prior`` and ``sum_prior``: count and sum of ``value`` over the up-to-``n`` rows of the same
    key immediately before each row in ``order`` (whose first column is the time ``ts``).

    Each key's rows are numbered and cut into runs of ``ROWS_PER_RUN``, and a row-frame window goes over each run. So
    a busy key is spread over many tasks, and of thousands of rows only ``n`` are needed twice, however they lie in time.
    """
    if order[0] != ts:
        raise ValueError("the ordering must start with the time column")
    w = Window.partitionBy(key, "_run").orderBy("_at").rowsBetween(-n, -1)
    return (
        _in_runs(rows, key, ts, order, n, bucket_seconds)
        .withColumn("n_prior", F.count(F.lit(1)).over(w).cast("int"))
        .withColumn("sum_prior", F.sum(value).over(w))
        .where(F.col("_run") == F.col("_own"))
        .drop("_at", "_own", "_run")
    )
