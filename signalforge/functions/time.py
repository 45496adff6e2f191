"""UTC time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
# A year less than the epoch seconds whose microseconds fit a 64-bit timestamp, so that rounding to hours,
# days and windows stays in range too.
_MAX_EPOCH_SECONDS = 9_223_372_036_854 - 366 * 86_400


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_seconds_to_ts(seconds: Column | str) -> Column:
    """Epoch seconds (UTC) to a timestamp; null when null or beyond the timestamp range.

    ``timestamp_seconds`` avoids the local-time string round trip that shifts the repeated
    daylight-saving hour by 3,600 s.
    """
    s = _c(seconds)
    return F.when(s.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.timestamp_seconds(s))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    return F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))


def floor_ts(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` containing ``ts``."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(_c(ts)) / F.lit(step)).cast("bigint") * F.lit(step))


def utc_hour_start(ts: Column | str) -> Column:
    return floor_ts(ts, 3600)
