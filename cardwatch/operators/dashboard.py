"""Hourly figures of the monitored topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators import records as REC
from cardwatch.operators import rules as R
from cardwatch.operators import velocity as V
from cardwatch.staging import Stages

FIELDS = ("transaction_id", "user_id", "amount", "country", "timestamp", "user_avg_amount")


def _hour(time: Column) -> Column:
    """The UTC hour of a timestamp, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)


def _reached(counts: DataFrame, value: str, need: Column) -> DataFrame:
    """Per hour the smallest ``value`` up to which ``need`` rows lie, and how many lie below it."""
    order = Window.partitionBy("hour").orderBy(value)
    upto = counts.withColumn("upto", F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    found = upto.where((F.col("upto") >= need) & (F.col("upto") - F.col("n") < need))
    return found.withColumn("below", F.col("upto") - F.col("n")).drop("n", "upto")


def delay_percentile(delays: DataFrame, share: float) -> DataFrame:
    """(hour, us): the smallest delay that at least ``share`` of the hour's rows (hour, us) don't exceed.

    Delays are counted by the second first. Only those of the one second in which the
    percentile lies are then counted exactly, so no task sorts all delays of an hour.
    """
    second = F.floor(F.col("us") / 1_000_000)
    coarse = delays.groupBy("hour", second.alias("second")).agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy("hour"))
    coarse = coarse.withColumn("need", F.ceil(F.round(total * share, 6)))
    at = _reached(coarse, "second", F.col("need"))
    inside = delays.withColumn("second", second).join(at, ["hour", "second"])
    fine = inside.groupBy("hour", "us").agg(F.count("*").alias("n"), F.first(F.col("need") - F.col("below")).alias("need"))
    return _reached(fine, "us", F.col("need")).select("hour", "us")


def hourly_figures(messages: DataFrame, stages: Stages, share: float = 0.95) -> DataFrame:
    """One row per UTC hour with messages or velocity windows.

    Messages count in the hour the broker took them: all, rejected ones, distinct users and
    alerts per rule. ``delay_p95`` is the delay after the event time, in seconds, that 95 %
    don't exceed. Velocity windows count in the hour they start. The topic is decoded once.
    """
    named = messages.withColumnRenamed("timestamp", "arrived_at")
    decoded = REC.decode_transactions(named, keep=["arrived_at"], fields=FIELDS).drop("raw_value")
    decoded = stages.keep("decoded", decoded.withColumn("hour", _hour(F.col("arrived_at"))))
    valid = F.col("transaction_id").isNotNull()
    flags = {rule.rule_name: rule.predicate() & valid for rule in R.default_rules()}
    # Per user first, which leaves distinct users to be counted as rows.
    by_user = decoded.groupBy("hour", F.when(valid, F.col("user_id")).alias("user")).agg(
        F.count("*").alias("messages"), F.count_if(~valid).alias("rejected"), *(F.count_if(f).alias(n) for n, f in flags.items())
    )
    traffic = by_user.groupBy("hour").agg(
        F.sum("messages").alias("messages"), F.sum("rejected").alias("rejected"), F.count("user").alias("users"),
        *(F.sum(n).alias(n) for n in flags),
    )
    late = decoded.where(valid & F.col("timestamp").isNotNull())
    delays = delay_percentile(late.select("hour", (F.unix_micros("arrived_at") - F.unix_micros("timestamp")).alias("us")), share)
    windows = V.velocity_rule(decoded.where(valid).select("user_id", "timestamp"))
    windows = windows.groupBy(_hour(F.col("window_start")).alias("hour")).agg(F.count("*").alias("velocity_fraud"))
    counts = ["messages", "rejected", "users", *flags, "velocity_fraud"]
    joined = traffic.join(windows, "hour", "full").join(delays, "hour", "left")
    filled = {c: F.coalesce(c, F.lit(0)) for c in counts}
    return joined.withColumns(filled).select("hour", *counts[:3], (F.col("us") / 1e6).alias("delay_p95"), *counts[3:])


def heavy_senders(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """(hour, user_id, messages, share): users who send at least ``share`` of an hour's valid messages.

    A sketch of bounded size first names every user who may send so many; only these are then
    counted exactly. Neither step holds a row for each of an hour's users.
    """
    named = messages.withColumnRenamed("timestamp", "arrived_at")
    valid = REC.valid_records(REC.decode_transactions(named, keep=["arrived_at"], fields=("transaction_id", "user_id")))
    rows = valid.select(_hour(F.col("arrived_at")).alias("hour"), "user_id")
    # With 10 / share users tracked, an estimate is off by less than a seventh of the share.
    most, tracked = int(2 / share), int(10 / share)
    hours = rows.groupBy("hour").agg(F.count("*").alias("total"), F.expr(f"approx_top_k(user_id, {most}, {tracked})").alias("likely"))
    likely = hours.select("hour", "total", F.inline("likely")).select("hour", "total", F.col("item").alias("user_id"))
    # No more than 2 / share users an hour, so Spark broadcasts them unless there are very many hours.
    counted = rows.join(likely, ["hour", "user_id"]).groupBy("hour", "user_id", "total").agg(F.count("*").alias("messages"))
    found = counted.withColumn("share", F.col("messages") / F.col("total")).where(F.col("share") >= share)
    return found.select("hour", "user_id", "messages", "share")


# Expected result over a table ``scored`` of decoded messages, as DuckDB SQL.
HOURLY_FIGURES_SQL = """
WITH m AS (
  SELECT date_trunc('hour', arrived_at) AS hour, count(*) AS messages, count(*) FILTER (transaction_id IS NULL) AS rejected,
         count(DISTINCT user_id) FILTER (transaction_id IS NOT NULL) AS users,
         quantile_disc((epoch_us(arrived_at) - epoch_us("timestamp")) / 1e6, 0.95)
           FILTER (transaction_id IS NOT NULL AND "timestamp" IS NOT NULL) AS delay_p95,
         count(*) FILTER (transaction_id IS NOT NULL AND amount > 1000) AS high_amount,
         count(*) FILTER (transaction_id IS NOT NULL AND country IN ('NG', 'RU', 'KP', 'IR')) AS geo_anomaly,
         count(*) FILTER (transaction_id IS NOT NULL AND amount > user_avg_amount * 3) AS amount_spike
  FROM scored GROUP BY 1
), w AS (
  SELECT user_id, epoch_us("timestamp") // 300000000 AS slot FROM scored
  WHERE transaction_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL HAVING count(*) > 5
), v AS (SELECT to_timestamp(slot * 300 // 3600 * 3600) AS hour, count(*) AS velocity_fraud FROM w GROUP BY 1)
SELECT hour, coalesce(messages, 0) AS messages, coalesce(rejected, 0) AS rejected, coalesce(users, 0) AS users, delay_p95,
       coalesce(high_amount, 0) AS high_amount, coalesce(geo_anomaly, 0) AS geo_anomaly,
       coalesce(amount_spike, 0) AS amount_spike, coalesce(velocity_fraud, 0) AS velocity_fraud
FROM m FULL JOIN v USING (hour)
"""

HEAVY_SENDERS_SQL = """
SELECT hour, user_id, count(*) AS messages, count(*) / total AS share
FROM (SELECT date_trunc('hour', arrived_at) AS hour, user_id, count(*) OVER (PARTITION BY date_trunc('hour', arrived_at)) AS total
      FROM scored WHERE transaction_id IS NOT NULL)
WHERE user_id IS NOT NULL GROUP BY hour, user_id, total HAVING count(*) >= 0.01 * total
"""
