"""Daily price changes, trend phrases, and the trend known at a given time (as-of lookup)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalforge.functions.time import MICROS_PER_SECOND

TREND_UNAVAILABLE = "Trend unavailable"


def latest_bar_per_day(bars: DataFrame) -> DataFrame:
    """One bar per (ticker, bar_date): the latest ``bar_ts``; on a tie the greater close (NaN greatest,
    null smallest)."""
    order = F.struct("bar_ts", F.col("close").isNotNull(), "close")
    best = F.max_by(F.struct("bar_ts", "close"), order).alias("_b")
    return bars.groupBy("ticker", "bar_date").agg(best).select("ticker", "bar_date", "_b.bar_ts", "_b.close")


def change_pct(close: Column, prev_close: Column) -> Column:
    """(close - prev) / prev * 100 in that order; null when either is null or NaN or prev is 0."""
    usable = close.isNotNull() & prev_close.isNotNull() & ~F.isnan(close) & ~F.isnan(prev_close) & (prev_close != 0)
    return F.when(usable, (close - prev_close) / prev_close * F.lit(100.0))


def daily_price_change(bars: DataFrame) -> DataFrame:
    """Percent change of each kept daily close from the ticker's previous kept close.

    The window runs per ticker over one row per trading day, so its partitions are bounded by the
    calendar, not by data volume.
    """
    kept = latest_bar_per_day(bars)
    prev = F.lag("close").over(Window.partitionBy("ticker").orderBy("bar_date"))
    return kept.withColumn("prev_close", prev).withColumn("change_pct", change_pct(F.col("close"), F.col("prev_close")))


def trend_phrase(change: Column) -> Column:
    """'Up X% today' / 'Down X% today' with X = |change| to two decimals (ties to even on the exact
    binary value, no thousands separator); 'Trend unavailable' for null. The sign is tested before
    rounding, so 'Down 0.00% today' can occur."""
    x = F.regexp_replace(F.format_number(F.abs(change), 2), ",", "")
    return (
        F.when(change.isNull(), F.lit(TREND_UNAVAILABLE))
        .when(change >= 0, F.concat(F.lit("Up "), x, F.lit("% today")))
        .otherwise(F.concat(F.lit("Down "), x, F.lit("% today")))
    )


def trend_states(bars: DataFrame) -> DataFrame:
    """The (current, previous) closes known after each bar arrival, per ticker.

    Bars arrive as versions ``(bar_date, bar_ts, close)``; a revised bar repeats a date with a later
    ``bar_ts``. After the arrivals up to time t, the current bar is the latest version of the greatest
    date seen and the previous bar the latest version of the second greatest. Running windows compute
    this state at every arrival (rows per ticker are bounded by the calendar and revisions):

    * ``cur_date``: running max of ``bar_date``;
    * a date becomes a previous-date candidate when it is superseded as the max or arrives below it;
      ``prev_date`` is the running max of candidates;
    * closes follow the latest version of those dates (``last`` with nulls skipped).

    One row per (ticker, bar_ts) is returned: the state after all arrivals at that instant.
    """
    w = Window.partitionBy("ticker").orderBy("bar_ts", "bar_date", "close")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    d = F.col("bar_date")
    versions = bars.select("ticker", "bar_date", "bar_ts", "close").dropDuplicates()
    s = (
        versions.withColumn("_max_before", F.max(d).over(before))
        .withColumn("cur_date", F.max(d).over(upto))
        .withColumn("_cand", F.when(d > F.col("_max_before"), F.col("_max_before")).when(d < F.col("_max_before"), d))
        .withColumn("prev_date", F.max("_cand").over(upto))
        .withColumn("_cur", F.last(F.when(d == F.col("cur_date"), F.struct("close")), ignorenulls=True).over(upto))
        .withColumn("_cur_before", F.lag("_cur").over(w))
        .withColumn(
            "_prev_cand",
            F.when(d > F.col("_max_before"), F.col("_cur_before")).when(
                (d < F.col("_max_before")) & (d == F.col("prev_date")), F.struct("close")
            ),
        )
        .withColumn("_prev", F.last("_prev_cand", ignorenulls=True).over(upto))
        .withColumn("_next_ts", F.lead("bar_ts").over(w))
    )
    return s.where(F.col("_next_ts").isNull() | (F.col("_next_ts") != F.col("bar_ts"))).select(
        "ticker",
        F.col("bar_ts").alias("state_ts"),
        "cur_date",
        F.col("_cur.close").alias("cur_close"),
        "prev_date",
        F.col("_prev.close").alias("prev_close"),
    )


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * MICROS_PER_SECOND)).cast("bigint")


def trend_history(bars: DataFrame) -> DataFrame:
    """From when to when each trend of a ticker was the known one: ``ticker``, ``valid_from``, ``valid_to``,
    ``current_bar_date`` and ``trend``.

    A period begins when an arriving bar changes the date or the trend, and ends when the next one begins; the last has
    no end. A revision that leaves both as they were begins none. Rows of a ticker are bounded by the calendar.
    """
    change = change_pct(F.col("cur_close"), F.col("prev_close"))
    known = trend_states(bars).select(
        "ticker", F.col("state_ts").alias("valid_from"), F.col("cur_date").alias("current_bar_date"),
        trend_phrase(F.when(F.col("prev_date").isNotNull(), change)).alias("trend"),
    )
    in_time = Window.partitionBy("ticker").orderBy("valid_from")
    now, before = F.struct("current_bar_date", "trend"), F.lag(F.struct("current_bar_date", "trend")).over(in_time)
    periods = known.withColumn("_new", before.isNull() | (before != now)).where("_new")
    return periods.select("ticker", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "current_bar_date", "trend")


def attach_trend_as_of(
    rows: DataFrame, bars: DataFrame, time_col: str = "poll_ts", bucket_seconds: int = 3600
) -> DataFrame:
    """Add ``current_bar_date`` and ``trend`` as known at ``time_col`` (bars with ``bar_ts <= time``
    count, so a bar at exactly that time is used). Rows of tickers without bars are kept."""
    return look_up_trend(rows, trend_history(bars), time_col, bucket_seconds)


def look_up_trend(rows: DataFrame, history: DataFrame, time_col: str = "poll_ts", bucket_seconds: int = 3600) -> DataFrame:
    """:func:`attach_trend_as_of` from a :func:`trend_history`, which may be a stored table.

    An as-of join without pairs: the periods are bucketed by (ticker, hour) of their start. A row's period is the
    last that began in its own bucket at or before its time, else the one carried in from the ticker's
    last earlier bucket. The carried-in period is found on small tables (distinct row buckets and
    one last period per bucket), and the in-bucket lookup is a window over one (ticker, hour),
    so a busy ticker is spread over its hours.
    """
    states = history.select(
        "ticker", F.col("valid_from").alias("_t"), _bucket(F.col("valid_from"), bucket_seconds).alias("_bk"),
        F.struct("valid_from", "current_bar_date", "trend").alias("_st"),
    )
    staged = rows.withColumn("_bk", _bucket(F.col(time_col), bucket_seconds))

    # State carried into each (ticker, bucket) that holds rows: the last state of an earlier bucket.
    end_states = states.groupBy("ticker", "_bk").agg(F.max("_st").alias("_st"))
    keys = staged.select("ticker", "_bk").distinct().withColumn("_kind", F.lit(0))
    ordered = keys.unionByName(end_states.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
    carried = (
        ordered.withColumn(
            "_carry",
            F.last("_st", ignorenulls=True).over(
                Window.partitionBy("ticker").orderBy("_bk", "_kind").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .where(F.col("_kind") == 0)
        .select("ticker", "_bk", "_carry")
    )

    # Latest in-bucket state at or before each row's time (states sort before rows on a tie).
    in_bucket = states.withColumn("_kind", F.lit(0))
    mixed = staged.withColumn("_t", F.col(time_col)).withColumn("_kind", F.lit(1)).unionByName(
        in_bucket, allowMissingColumns=True
    )
    wb = Window.partitionBy("ticker", "_bk").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    located = mixed.withColumn("_here", F.last("_st", ignorenulls=True).over(wb)).where(F.col("_kind") == 1)

    st = F.coalesce(F.col("_here"), F.col("_carry"))
    return (
        located.join(carried, ["ticker", "_bk"], "left")
        .withColumn("current_bar_date", st["current_bar_date"])
        .withColumn("trend", F.coalesce(st["trend"], F.lit(TREND_UNAVAILABLE)))
        .drop("_bk", "_t", "_kind", "_st", "_here", "_carry")
    )


QUARANTINE_REASONS = ["null_close", "nan_close", "zero_close", "superseded", "copy"]


def quarantine_bars(bars: DataFrame) -> DataFrame:
    """Bars that cannot give a trend or are superseded, with the first failing reason.

    Identical rows are counted with one aggregate (combined on the map side, so a large group of
    copies stays cheap); copies beyond the first are emitted again from the count.
    """
    cols = bars.columns
    grouped = bars.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    latest = F.max("bar_ts").over(Window.partitionBy("ticker", "bar_date"))
    close = F.col("close")
    reason = (
        F.when(close.isNull(), "null_close")
        .when(F.isnan(close), "nan_close")
        .when(close == 0, "zero_close")
        .when(F.col("bar_ts") < F.col("_latest"), "superseded")
        .when(F.col("_n") > 1, "copy")
    )
    flagged = grouped.withColumn("_latest", latest).withColumn("reason", reason).where(F.col("reason").isNotNull())
    repeat = F.when(F.col("reason") == "copy", F.col("_n") - 1).otherwise(F.col("_n"))
    return flagged.withColumn("_i", F.explode(F.sequence(F.lit(1), repeat))).select(
        "ticker", "bar_date", "bar_ts", "close", "reason"
    )


def backtest(daily: DataFrame, bars: DataFrame) -> DataFrame:
    """Daily sentiment (``llm_ticker``, ``day``, ``mean_sentiment``) tested against the next price move.

    The first usable close after the day is the entry and the one after it the exit, so no price from before
    the signals is used. Days without both, with equal closes or with neutral sentiment are left out. Days and
    bars of a ticker are read once, from the last date back, remembering the nearest later bar; a ticker has at
    most one of each per date.
    """
    usable = latest_bar_per_day(bars).where((F.col("close") > 0) & (F.col("close") < float("inf")))
    following = F.lead("close").over(Window.partitionBy("ticker").orderBy("bar_date"))
    trades = usable.select("ticker", F.col("bar_date").alias("date"), F.struct("close", following.alias("exit")).alias("trade"))
    days = daily.where("mean_sentiment != 0").select(F.col("llm_ticker").alias("ticker"), F.col("day").alias("date"), "mean_sentiment")
    back = Window.partitionBy("ticker").orderBy(F.desc("date"), F.col("trade").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    entered = days.unionByName(trades, allowMissingColumns=True).withColumn("trade", F.last("trade", ignorenulls=True).over(back))
    move = (F.col("trade.exit") - F.col("trade.close")) / F.col("trade.close") * 100
    gains = entered.where("mean_sentiment IS NOT NULL AND trade.exit != trade.close").select(
        F.col("ticker").alias("llm_ticker"), (F.signum("mean_sentiment") * move).alias("gain")
    )
    hits = F.count(F.when(F.col("gain") > 0, 1))
    return gains.groupBy("llm_ticker").agg(
        F.count(F.lit(1)).alias("n_days"), hits.alias("n_hits"), (hits / F.count(F.lit(1))).alias("hit_rate"),
        F.round(F.avg("gain"), 6).alias("mean_gain_pct"),
    )
