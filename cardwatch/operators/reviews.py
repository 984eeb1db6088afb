"""Reviews of what the rules find: how settings fare against labels, cases, and merchants.

All of them start from stored transactions, score every row with the per-row rules and look
up whether the row lies in a velocity window of its user. Totals are partial aggregations.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.operators import rules as R
from cardwatch.operators import velocity as V

RULE_NAMES = (S.HIGH_AMOUNT_RULE, S.GEO_RULE, S.SPIKE_RULE, S.VELOCITY_RULE)


@dataclass(frozen=True)
class Settings:
    """One candidate configuration of the four rules."""

    amount_threshold: float = S.DEFAULT_AMOUNT_THRESHOLD
    risk_countries: Sequence[str] = S.DEFAULT_RISK_COUNTRIES
    spike_multiplier: float = S.DEFAULT_SPIKE_MULTIPLIER
    velocity_threshold: int = S.DEFAULT_VELOCITY_THRESHOLD

    def row_flags(self) -> dict[str, Column]:
        rules = R.default_rules(self.amount_threshold, self.risk_countries, self.spike_multiplier)
        return {rule.rule_name: rule.predicate() for rule in rules}


CURRENT_AND_STRICT = {
    "current": Settings(),
    "strict": Settings(amount_threshold=500.0, spike_multiplier=2.0, velocity_threshold=3),
}


def evaluate_rule_settings(
    txns: DataFrame,
    settings: Mapping[str, Settings] = CURRENT_AND_STRICT,
    duration: str = S.DEFAULT_VELOCITY_WINDOW,
) -> DataFrame:
    """Per setting and rule, and for any rule: rows flagged, fraud caught and missed, false alarms.

    Rows without a fraud label count only as flagged. ``precision`` and ``recall`` are null
    where they have nothing to divide by. All settings are evaluated in one pass.
    """
    lowest = min(s.velocity_threshold for s in settings.values())
    cols = txns.select("user_id", "timestamp", "amount", "country", "user_avg_amount", "is_fraud")
    rows = V.with_busy_window(cols, lowest, duration)
    totals, cells = [], []
    for name, setting in settings.items():
        flags = setting.row_flags()
        flags[S.VELOCITY_RULE] = F.coalesce(F.col("window_count") > setting.velocity_threshold, F.lit(False))
        anything = F.greatest(*flags.values())
        for rule, flag in {**flags, "any": anything}.items():
            at = f"_{len(cells)}"
            totals.append(F.struct(
                F.count_if(flag).alias("flagged"),
                F.count_if(flag & F.col("is_fraud")).alias("caught"),
                F.count_if(flag & ~F.col("is_fraud")).alias("false_alarms"),
                F.count_if(~flag & F.col("is_fraud")).alias("missed"),
            ).alias(at))
            cells.append(F.struct(F.lit(name).alias("setting"), F.lit(rule).alias("rule_name"), F.col(at).alias("n")))
    found = rows.agg(*totals).select(F.inline(F.array(*cells))).select("setting", "rule_name", "n.*")
    return found.withColumns({
        "precision": F.try_divide("caught", F.col("caught") + F.col("false_alarms")),
        "recall": F.try_divide("caught", F.col("caught") + F.col("missed")),
    })


def _with_rule_flags(txns: DataFrame) -> DataFrame:
    """Add one flag per rule, named as the rule, and the start of the row's velocity window."""
    return V.with_busy_window(txns).withColumns(
        {**Settings().row_flags(), S.VELOCITY_RULE: F.col("busy_window").isNotNull()}
    )


def _joined_spans(spans: DataFrame, gap: Column, *keys: str) -> DataFrame:
    """Merge spans of equal keys that start at most ``gap`` after the ones before end."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    opens = F.col("first") - F.lag("last").over(order) > gap
    spans = spans.withColumn("_opens", F.coalesce(opens, F.lit(True)).cast("int"))
    merged = spans.withColumn("_case", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return merged.groupBy(*keys, "_case").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("transactions").alias("transactions"),
        *(F.bool_or(rule).alias(rule) for rule in RULE_NAMES),
    ).drop("_case")


def fraud_cases(txns: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Cases: a user's alerted transactions, each at most ``gap`` after the one before.

    Rows without a user or an event time join no case. Rows are merged per instant, then
    per user and day, then per user: the last step meets at most a day's worth of gaps per
    day, however many rows a user has.
    """
    flagged = _with_rule_flags(txns.select("user_id", "timestamp", "amount", "country", "user_avg_amount"))
    alerted = flagged.where(F.greatest(*RULE_NAMES) & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    instants = alerted.groupBy("user_id", F.unix_micros("timestamp").alias("first")).agg(
        F.count("*").alias("transactions"), *(F.bool_or(rule).alias(rule) for rule in RULE_NAMES)
    )
    day = F.floor(F.col("first") / 86_400_000_000)
    by_day = _joined_spans(instants.withColumns({"last": F.col("first"), "day": day}), V.micros(gap), "user_id", "day")
    cases = _joined_spans(by_day, V.micros(gap), "user_id")
    others = F.greatest(*(F.col(rule) for rule in RULE_NAMES if rule != S.GEO_RULE))
    return cases.select(
        "user_id",
        F.timestamp_micros("first").alias("case_start"),
        F.timestamp_micros("last").alias("case_end"),
        "transactions",
        F.array_compact(F.array(*(F.when(F.col(rule), F.lit(rule)) for rule in RULE_NAMES))).alias("rules"),
        F.when(others, S.SEVERITY_HIGH).otherwise(S.SEVERITY_MEDIUM).alias("severity"),
    )


def merchant_alert_summary(
    txns: DataFrame, since: _dt.datetime | None = None, until: _dt.datetime | None = None
) -> DataFrame:
    """Per merchant and category with alerts: its transactions, alerts by rule, and users alerted.

    A velocity alert counts once for every merchant and category its user visited in the
    window. ``since`` (included) and ``until`` (excluded) should lie on window boundaries.
    """
    if since is not None:
        txns = txns.where(F.col("timestamp") >= F.lit(since))
    if until is not None:
        txns = txns.where(F.col("timestamp") < F.lit(until))
    place = ["merchant_id", "merchant_category"]
    rows = _with_rule_flags(txns.select(*place, "user_id", "timestamp", "amount", "country", "user_avg_amount"))
    visits = rows.groupBy(*place, "user_id", "busy_window").agg(
        F.count("*").alias("transactions"),
        *(F.count_if(F.col(rule)).alias(rule) for rule in RULE_NAMES[:3]),
        F.max(F.col(S.VELOCITY_RULE).cast("long")).alias(S.VELOCITY_RULE),
    )
    alerts = sum((F.col(rule) for rule in RULE_NAMES[1:]), F.col(RULE_NAMES[0]))
    summary = visits.withColumn("alerts", alerts).groupBy(*place).agg(
        *(F.sum(c).alias(c) for c in ("transactions", "alerts", *RULE_NAMES)),
        F.count_distinct(F.when(F.col("alerts") > 0, F.col("user_id"))).alias("users"),
    )
    return summary.where("alerts > 0")


# DuckDB SQL of stored transactions with the four flags, for the expected results below.
_FLAGGED_SQL = """
WITH counted AS (
  SELECT *, CASE WHEN "timestamp" IS NOT NULL THEN epoch_us("timestamp") // 300000000 END AS w,
         CASE WHEN "timestamp" IS NOT NULL
              THEN count(*) OVER (PARTITION BY user_id, epoch_us("timestamp") // 300000000) ELSE 0 END AS n
  FROM card_txns
), flagged AS (
  SELECT *, coalesce(amount > {amount}, false) AS a, coalesce(country IN ('NG', 'RU', 'KP', 'IR'), false) AS g,
         coalesce(amount > user_avg_amount * {multiplier}, false) AS s, n > {velocity} AS v
  FROM counted
)
"""

_EVALUATED_SQL = """
SELECT '{setting}' AS setting, rule_name, count(*) FILTER (f) AS flagged, count(*) FILTER (f AND is_fraud) AS caught,
       count(*) FILTER (f AND NOT is_fraud) AS false_alarms, count(*) FILTER (NOT f AND is_fraud) AS missed,
       caught / nullif(caught + false_alarms, 0) AS precision, caught / nullif(caught + missed, 0) AS recall
FROM (SELECT is_fraud, unnest(['high_amount', 'geo_anomaly', 'amount_spike', 'velocity_fraud', 'any']) AS rule_name,
             unnest([a, g, s, v, a OR g OR s OR v]) AS f FROM flagged)
GROUP BY rule_name
"""

RULE_SETTINGS_SQL = " UNION ALL ".join(
    "SELECT * FROM (" + (_FLAGGED_SQL + _EVALUATED_SQL).format(setting=name, amount=a, multiplier=m, velocity=v) + ")"
    for name, a, m, v in [("current", 1000.0, 3.0, 5), ("strict", 500.0, 2.0, 3)]
)

FRAUD_CASES_SQL = _FLAGGED_SQL.format(amount=1000.0, multiplier=3.0, velocity=5) + """
, alerted AS (
  SELECT *, epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER (PARTITION BY user_id ORDER BY "timestamp") AS since
  FROM flagged WHERE (a OR g OR s OR v) AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
), numbered AS (
  SELECT *, sum(CASE WHEN since <= 1800000000 THEN 0 ELSE 1 END)
              OVER (PARTITION BY user_id ORDER BY "timestamp", since DESC NULLS FIRST ROWS UNBOUNDED PRECEDING) AS c
  FROM alerted
)
SELECT user_id, min("timestamp") AS case_start, max("timestamp") AS case_end, count(*) AS transactions,
       list_filter([CASE WHEN bool_or(a) THEN 'high_amount' END, CASE WHEN bool_or(g) THEN 'geo_anomaly' END,
                    CASE WHEN bool_or(s) THEN 'amount_spike' END, CASE WHEN bool_or(v) THEN 'velocity_fraud' END],
                   lambda x: x IS NOT NULL) AS rules,
       CASE WHEN bool_or(a OR s OR v) THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM numbered GROUP BY user_id, c
"""

MERCHANT_ALERTS_SQL = _FLAGGED_SQL.format(amount=1000.0, multiplier=3.0, velocity=5) + """
SELECT merchant_id, merchant_category, count(*) AS transactions,
       count(*) FILTER (a) AS high_amount, count(*) FILTER (g) AS geo_anomaly, count(*) FILTER (s) AS amount_spike,
       count(DISTINCT (coalesce('u' || user_id, '-'), w)) FILTER (v) AS velocity_fraud,
       high_amount + geo_anomaly + amount_spike + velocity_fraud AS alerts,
       count(DISTINCT user_id) FILTER (a OR g OR s OR v) AS users
FROM flagged GROUP BY merchant_id, merchant_category
HAVING bool_or(a OR g OR s OR v)
"""
