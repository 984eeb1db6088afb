"""Alert normalisation: every rule's findings in one alert schema.

Per-row alerts (high amount, geo anomaly, amount spike) are produced in a single pass
over the scored rows: each row expands to the alerts of its true flags through
``inline(array_compact(array(when(flag, alert), ...)))``, so the source is scanned once
instead of once per rule. Velocity windows become alerts with the window bounds and no
transaction id. The unified table is the positional union of both, nothing merged.

``alert_id`` is a random UUID by default; ``triggered_at`` is the processing time. A
repeatable digest and a fixed clock can be passed instead.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.functions.ids import alert_digest, random_alert_id
from cardwatch.operators.rules import Rule, default_rules


def _clock(clock: _dt.datetime | None) -> Column:
    if clock is None:
        return F.current_timestamp()
    return F.lit(clock).cast("timestamp")


def _alert_id(repeatable: bool, rule_name: Column, txn: Column, user: Column, start: Column) -> Column:
    if repeatable:
        return alert_digest(rule_name, txn, user, start)
    return random_alert_id()


def row_alerts(
    scored: DataFrame,
    rules: Sequence[Rule] | None = None,
    repeatable_ids: bool = False,
    clock: _dt.datetime | None = None,
) -> DataFrame:
    """One alert per true flag of each scored row, for the given rules, in one pass."""
    rules = list(default_rules() if rules is None else rules)
    if not rules:
        raise ValueError("at least one rule is needed")
    null_ts = F.lit(None).cast("timestamp")
    candidates = [
        F.when(
            F.col(rule.flag_column),
            F.struct(F.lit(rule.rule_name).alias("rule_name"), F.lit(rule.severity).alias("severity")),
        )
        for rule in rules
    ]
    fired = scored.select(
        "transaction_id",
        "user_id",
        F.inline(F.array_compact(F.array(*candidates))),
    )
    return fired.select(
        _alert_id(repeatable_ids, F.col("rule_name"), F.col("transaction_id"), F.col("user_id"), null_ts).alias(
            "alert_id"
        ),
        "transaction_id",
        "user_id",
        "rule_name",
        "severity",
        _clock(clock).alias("triggered_at"),
        null_ts.alias("window_start"),
        null_ts.alias("window_end"),
    )


def rule_alerts(scored: DataFrame, rule: Rule, repeatable_ids: bool = False, clock=None) -> DataFrame:
    """The alerts of one per-row rule."""
    return row_alerts(scored, [rule], repeatable_ids, clock)


def velocity_alerts(velocity: DataFrame, repeatable_ids: bool = False, clock: _dt.datetime | None = None) -> DataFrame:
    """One alert per velocity window: null transaction id, window bounds kept, count dropped."""
    null_txn = F.lit(None).cast("string")
    rule = F.lit(S.VELOCITY_RULE)
    return velocity.select(
        _alert_id(repeatable_ids, rule, null_txn, F.col("user_id"), F.col("window_start")).alias("alert_id"),
        null_txn.alias("transaction_id"),
        "user_id",
        rule.alias("rule_name"),
        F.lit(S.SEVERITY_HIGH).alias("severity"),
        _clock(clock).alias("triggered_at"),
        "window_start",
        "window_end",
    )


def missing_velocity_alerts(velocity: DataFrame, alerts: DataFrame) -> DataFrame:
    """Alerts for the velocity windows that have none yet in the alert table."""
    told = alerts.where(F.col("rule_name") == S.VELOCITY_RULE)
    told = told.select(F.col("user_id").alias("_user"), F.col("window_start").alias("_start"))
    same = F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("window_start") == F.col("_start"))
    return velocity_alerts(velocity.join(told, same, "left_anti"))


def unified_alerts(
    scored: DataFrame,
    velocity: DataFrame,
    rules: Sequence[Rule] | None = None,
    repeatable_ids: bool = False,
    clock: _dt.datetime | None = None,
) -> DataFrame:
    """Per-row alerts and velocity alerts in one table; every alert kept."""
    return row_alerts(scored, rules, repeatable_ids, clock).unionByName(
        velocity_alerts(velocity, repeatable_ids, clock)
    )


def multi_rule_transactions(scored: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Scored rows with two or more true per-row flags, with the fired rule names in rule order."""
    rules = list(default_rules() if rules is None else rules)
    names = F.array_compact(F.array(*[F.when(F.col(r.flag_column), F.lit(r.rule_name)) for r in rules]))
    return (
        scored.select("transaction_id", "user_id", names.alias("rules"))
        .withColumn("n_rules", F.size("rules").cast("int"))
        .where(F.col("n_rules") >= 2)
    )


def alert_rule_counts(alerts: DataFrame) -> DataFrame:
    """Per rule: severity, alert rows, distinct users and distinct transactions (nulls not counted)."""
    return alerts.groupBy("rule_name").agg(
        F.first("severity").alias("severity"),
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("transaction_id").alias("transactions"),
    )


# Expected result, as DuckDB SQL: fired per-row rules of card_txns rows with two or more.
MULTI_RULE_TRANSACTIONS_SQL = """
WITH s AS (
  SELECT transaction_id, user_id,
         list_filter([
           CASE WHEN coalesce(amount > 1000.0, false) THEN 'high_amount' END,
           CASE WHEN coalesce(country IN ('NG', 'RU', 'KP', 'IR'), false) THEN 'geo_anomaly' END,
           CASE WHEN coalesce(amount > user_avg_amount * 3.0, false) THEN 'amount_spike' END
         ], lambda x: x IS NOT NULL) AS rules
  FROM card_txns
)
SELECT transaction_id, user_id, rules, CAST(len(rules) AS INTEGER) AS n_rules
FROM s WHERE len(rules) >= 2
"""

# Expected result, as DuckDB SQL: alert totals per rule over card_txns at default parameters.
ALERT_RULE_COUNTS_SQL = """
WITH a AS (
  SELECT transaction_id, user_id, 'high_amount' AS rule_name, 'HIGH' AS severity
  FROM card_txns WHERE coalesce(amount > 1000.0, false)
  UNION ALL
  SELECT transaction_id, user_id, 'geo_anomaly', 'MEDIUM'
  FROM card_txns WHERE coalesce(country IN ('NG', 'RU', 'KP', 'IR'), false)
  UNION ALL
  SELECT transaction_id, user_id, 'amount_spike', 'HIGH'
  FROM card_txns WHERE coalesce(amount > user_avg_amount * 3.0, false)
  UNION ALL
  SELECT NULL, user_id, 'velocity_fraud', 'HIGH'
  FROM card_txns WHERE "timestamp" IS NOT NULL
  GROUP BY user_id, epoch_us("timestamp") // 300000000
  HAVING count(*) > 5
)
SELECT rule_name, any_value(severity) AS severity, count(*) AS alerts,
       count(DISTINCT user_id) AS users, count(DISTINCT transaction_id) AS transactions
FROM a GROUP BY rule_name
"""
