"""Windowed velocity counting.

Each user's transactions are counted per tumbling event-time window: half-open
``[start, start + duration)`` buckets aligned to the epoch, or overlapping ones if a slide
is given, which also catch bursts across a tumbling window's edge. On a streaming
frame the count carries a watermark, so state for closed windows is dropped and, in
append mode, each window is emitted once when final; batch frames ignore the watermark.

The count is one grouped aggregation on ``(window, user_id)``. Spark computes partial
counts before the shuffle, so a heavy user costs one partial row per task and window,
and the shuffle carries at most one row per (task, user, window).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import schema as S

_MONTH_UNITS = re.compile(r"\b(month|months|mon|mons|year|years|yr|yrs|y)\b", re.IGNORECASE)


def check_duration(duration: str) -> str:
    """Refuse calendar durations: windows must have a fixed length."""
    if _MONTH_UNITS.search(duration):
        raise ValueError(f"window duration must be fixed-length, not {duration!r}")
    return duration


def windowed_count(
    df: DataFrame,
    duration: str = S.DEFAULT_VELOCITY_WINDOW,
    delay: str = S.DEFAULT_WATERMARK_DELAY,
    time_column: str = "timestamp",
    user_column: str = "user_id",
    slide: str | None = None,
) -> DataFrame:
    """Rows per user and window: ``user_id, window_start, window_end, transaction_count``.

    Windows are tumbling, or start at every ``slide``. Rows with a null event time fall in
    no window; a null user forms one group. On a streaming frame a watermark of ``delay``
    bounds the state.
    """
    check_duration(duration)
    if df.isStreaming:
        df = df.withWatermark(time_column, delay)
    return (
        df.groupBy(F.window(F.col(time_column), duration, slide).alias("window"), F.col(user_column).alias("user_id"))
        .agg(F.count(F.lit(1)).alias("transaction_count"))
        .select(
            "user_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "transaction_count",
        )
    )


def velocity_rule(
    df: DataFrame,
    threshold: int = S.DEFAULT_VELOCITY_THRESHOLD,
    duration: str = S.DEFAULT_VELOCITY_WINDOW,
    delay: str = S.DEFAULT_WATERMARK_DELAY,
    slide: str | None = None,
) -> DataFrame:
    """Windows holding strictly more than ``threshold`` rows of one user: the velocity_alerts table."""
    counts = windowed_count(df, duration=duration, delay=delay, slide=slide)
    return counts.where(F.col("transaction_count") > F.lit(int(threshold))).select(*S.VELOCITY_COLUMNS)


def micros(duration: str) -> Column:
    """Microseconds of a fixed-length duration such as ``5 minutes``."""
    return F.expr(f"unix_micros(TIMESTAMP'1970-01-01 00:00:00 UTC' + INTERVAL {check_duration(duration)})")


def with_busy_window(
    df: DataFrame,
    threshold: int = S.DEFAULT_VELOCITY_THRESHOLD,
    duration: str = S.DEFAULT_VELOCITY_WINDOW,
    count: str = "window_count",
    start: str = "busy_window",
) -> DataFrame:
    """Add the row's velocity window (start, and rows in it) where that exceeds ``threshold``, else nulls.

    Windows are counted with partial sums and joined back to the rows, so a burst of one
    user is never gathered in one task.
    """
    busy = velocity_rule(df.select("user_id", "timestamp"), threshold, duration)
    busy = busy.select(F.col("user_id").alias("_busy_user"), F.col("window_start").alias(start), F.col("transaction_count").alias(count))
    at = F.unix_micros("timestamp")
    same = F.col("user_id").eqNullSafe(F.col("_busy_user")) & (at - F.pmod(at, micros(duration)) == F.unix_micros(start))
    return df.join(busy, same, "left").drop("_busy_user")


def mended_windows(exact: DataFrame, streamed: DataFrame) -> DataFrame:
    """The exact velocity windows with ``streamed_count``, what a stream had counted for each.

    The stream's count is null where it withheld or missed the window.
    """
    told = streamed.select(
        F.col("user_id").alias("_user"), F.col("window_start").alias("_start"), F.col("transaction_count").alias("streamed_count")
    )
    same = F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("window_start") == F.col("_start"))
    return exact.join(told, same, "left").select(*S.VELOCITY_COLUMNS, "streamed_count")


def late_arrivals(decoded: DataFrame, delay: str = S.DEFAULT_WATERMARK_DELAY) -> DataFrame:
    """Valid messages that reached the topic more than ``delay`` after their event time.

    These are the rows a streaming velocity count may drop once the watermark has passed
    their window; the per-row outputs still see them. Needs the broker ``arrived_at`` time
    next to the decoded fields. Rows without an event time are not late: they fall in no
    window at all.
    """
    lag = F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("timestamp"))
    limit = micros(delay)
    return (
        decoded.where(F.col("transaction_id").isNotNull() & F.col("timestamp").isNotNull())
        .withColumn("_lag", lag)
        .where(F.col("_lag") > limit)
        .select(
            "transaction_id",
            "user_id",
            F.col("timestamp").alias("event_time"),
            "arrived_at",
            (F.col("_lag") / F.lit(1_000_000.0)).alias("lag_seconds"),
        )
    )


# Expected result, as DuckDB SQL: per-user counts in 5-minute epoch-aligned buckets over card_txns.
WINDOWED_COUNT_SQL = """
SELECT user_id,
       to_timestamp((epoch_us("timestamp") // 300000000) * 300) AS window_start,
       to_timestamp((epoch_us("timestamp") // 300000000) * 300 + 300) AS window_end,
       count(*) AS transaction_count
FROM card_txns
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""

VELOCITY_RULE_SQL = """
SELECT user_id,
       count(*) AS transaction_count,
       to_timestamp((epoch_us("timestamp") // 300000000) * 300) AS window_start,
       to_timestamp((epoch_us("timestamp") // 300000000) * 300 + 300) AS window_end
FROM card_txns
WHERE "timestamp" IS NOT NULL
GROUP BY user_id, epoch_us("timestamp") // 300000000
HAVING count(*) > 5
"""

# Expected result, as DuckDB SQL: windows of 5 minutes starting every minute with more than 5 rows.
SLIDING_VELOCITY_SQL = """
SELECT user_id, count(*) AS transaction_count,
       to_timestamp((epoch_us("timestamp") // 60000000 - back) * 60) AS window_start,
       to_timestamp((epoch_us("timestamp") // 60000000 - back) * 60 + 300) AS window_end
FROM card_txns, range(5) AS r(back)
WHERE "timestamp" IS NOT NULL
GROUP BY user_id, epoch_us("timestamp") // 60000000 - back
HAVING count(*) > 5
"""
