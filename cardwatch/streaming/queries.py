"""Streaming monitoring queries over a subscribed topic.

Every function takes a stream of Kafka-shaped records and returns the stream one output
needs; starting, checkpointing and sinks are in :mod:`cardwatch.plans.monitor`. Per-row
outputs (scored rows, dead letters, per-row alerts) are stateless and ignore lateness.
Velocity counts are a stateful windowed aggregation with a watermark: a window is
emitted once, in append mode, when the watermark (latest event time among valid rows
minus the delay) passes its end, and rows of windows already closed are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch import schema as S
from cardwatch.operators import alerts as A
from cardwatch.operators import records as REC
from cardwatch.operators import rules as R
from cardwatch.operators import velocity as V

# The decoded fields velocity needs: the id (to route) and the user and event time.
VELOCITY_FIELDS = ("transaction_id", "user_id", "timestamp")
# The decoded fields the per-row alerts need.
ROW_ALERT_FIELDS = ("transaction_id", "user_id", "amount", "country", "user_avg_amount")


def scored_stream(
    records: DataFrame,
    threshold: float = S.DEFAULT_AMOUNT_THRESHOLD,
    countries: Sequence[str] | None = None,
    multiplier: float = S.DEFAULT_SPIKE_MULTIPLIER,
) -> DataFrame:
    """Decoded valid messages with all rule columns: the rows of the transactions table."""
    valid = REC.valid_records(REC.decode_transactions(records))
    return R.score_transactions(valid, threshold, countries, multiplier)


def dead_letter_stream(records: DataFrame) -> DataFrame:
    """Unkeyed dead-letter records (``key, value``) for messages without a transaction id."""
    rejected = REC.rejected_messages(records)
    return REC.dead_letter_envelope(rejected).select(F.lit(None).cast("string").alias("key"), "value")


def windowed_count_stream(
    records: DataFrame,
    duration: str = S.DEFAULT_VELOCITY_WINDOW,
    delay: str = S.DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Per-user window counts of valid messages under a watermark of ``delay``."""
    valid = REC.valid_records(REC.decode_transactions(records, fields=VELOCITY_FIELDS))
    return V.windowed_count(valid.select("user_id", "timestamp"), duration=duration, delay=delay)


def velocity_stream(
    records: DataFrame,
    threshold: int = S.DEFAULT_VELOCITY_THRESHOLD,
    duration: str = S.DEFAULT_VELOCITY_WINDOW,
    delay: str = S.DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Windows with more than ``threshold`` valid messages of one user, each emitted once when final."""
    valid = REC.valid_records(REC.decode_transactions(records, fields=VELOCITY_FIELDS))
    return V.velocity_rule(valid.select("user_id", "timestamp"), threshold=threshold, duration=duration, delay=delay)


def alerts_stream(
    records: DataFrame,
    threshold: float = S.DEFAULT_AMOUNT_THRESHOLD,
    countries: Sequence[str] | None = None,
    multiplier: float = S.DEFAULT_SPIKE_MULTIPLIER,
    velocity_threshold: int = S.DEFAULT_VELOCITY_THRESHOLD,
    duration: str = S.DEFAULT_VELOCITY_WINDOW,
    delay: str = S.DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Per-row alerts of every valid message plus one alert per emitted velocity window."""
    valid = REC.valid_records(REC.decode_transactions(records, fields=ROW_ALERT_FIELDS))
    rules = R.default_rules(threshold, countries, multiplier)
    scored = R.apply_rules(valid, rules)
    velocity = velocity_stream(records, velocity_threshold, duration, delay)
    return A.unified_alerts(scored, velocity, rules)


def drain(*queries: StreamingQuery) -> None:
    """Wait until bounded (``availableNow``) queries finish; a failure stops the others and is raised."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
