"""Per-row fraud rules.

A rule adds a never-null boolean flag and a reason column (the reason text when flagged,
null otherwise) and keeps every input row and column. Rules need only the columns they
read, work on batch and streaming frames alike, and add no shuffle: scoring is one
projection over the input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.functions.predicates import exceeds, null_safe_in


@dataclass(frozen=True)
class Rule:
    """A per-row rule as a value: what it computes and how its alerts are labelled."""

    flag_column: str
    reason_column: str
    reason: str
    rule_name: str
    severity: str
    predicate: Callable[[], Column]

    def columns(self) -> dict[str, Column]:
        flag = self.predicate()
        return {
            self.flag_column: flag,
            self.reason_column: F.when(flag, F.lit(self.reason)),
        }


def high_amount(threshold: float = S.DEFAULT_AMOUNT_THRESHOLD) -> Rule:
    """``amount > threshold``; NaN amounts are flagged, nulls are not."""
    return Rule(
        "fraud_flag",
        "fraud_reason",
        S.HIGH_AMOUNT_REASON,
        S.HIGH_AMOUNT_RULE,
        S.SEVERITY_HIGH,
        lambda: exceeds(F.col("amount"), F.lit(float(threshold))),
    )


def geo_risk(countries: Sequence[str] | None = None) -> Rule:
    """Country equal, character for character, to a listed code; ``None`` means the default list."""
    codes = list(S.DEFAULT_RISK_COUNTRIES if countries is None else countries)
    return Rule(
        "geo_flag",
        "geo_reason",
        S.GEO_REASON,
        S.GEO_RULE,
        S.SEVERITY_MEDIUM,
        lambda: null_safe_in(F.col("country"), codes),
    )


def amount_spike(multiplier: float = S.DEFAULT_SPIKE_MULTIPLIER) -> Rule:
    """``amount > user_avg_amount * multiplier`` with the product in doubles, as written."""
    return Rule(
        "amount_spike_flag",
        "amount_spike_reason",
        S.SPIKE_REASON,
        S.SPIKE_RULE,
        S.SEVERITY_HIGH,
        lambda: exceeds(F.col("amount"), F.col("user_avg_amount") * F.lit(float(multiplier))),
    )


def default_rules(
    threshold: float = S.DEFAULT_AMOUNT_THRESHOLD,
    countries: Sequence[str] | None = None,
    multiplier: float = S.DEFAULT_SPIKE_MULTIPLIER,
) -> list[Rule]:
    """The three per-row rules in scoring order."""
    return [high_amount(threshold), geo_risk(countries), amount_spike(multiplier)]


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the flag and reason columns of every rule in one projection."""
    cols: dict[str, Column] = {}
    for rule in rules:
        cols.update(rule.columns())
    return df.withColumns(cols)


def high_amount_rule(df: DataFrame, threshold: float = S.DEFAULT_AMOUNT_THRESHOLD) -> DataFrame:
    return apply_rules(df, [high_amount(threshold)])


def geo_risk_rule(df: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    return apply_rules(df, [geo_risk(countries)])


def amount_spike_rule(df: DataFrame, multiplier: float = S.DEFAULT_SPIKE_MULTIPLIER) -> DataFrame:
    return apply_rules(df, [amount_spike(multiplier)])


def score_transactions(
    df: DataFrame,
    threshold: float = S.DEFAULT_AMOUNT_THRESHOLD,
    countries: Sequence[str] | None = None,
    multiplier: float = S.DEFAULT_SPIKE_MULTIPLIER,
) -> DataFrame:
    """All three rules, independently, on every row: the scored ``transactions`` table."""
    return apply_rules(df, default_rules(threshold, countries, multiplier))


# Expected result for the scored table over ``card_txns`` at default parameters, as DuckDB SQL.
SCORED_TRANSACTIONS_SQL = """
SELECT transaction_id, user_id, amount, currency, merchant_id, merchant_category, country,
       city, "timestamp", is_fraud, fraud_type, user_avg_amount,
       coalesce(amount > 1000.0, false) AS fraud_flag,
       CASE WHEN coalesce(amount > 1000.0, false) THEN 'high_amount' END AS fraud_reason,
       coalesce(country IN ('NG', 'RU', 'KP', 'IR'), false) AS geo_flag,
       CASE WHEN coalesce(country IN ('NG', 'RU', 'KP', 'IR'), false) THEN 'high_risk_country' END AS geo_reason,
       coalesce(amount > user_avg_amount * 3.0, false) AS amount_spike_flag,
       CASE WHEN coalesce(amount > user_avg_amount * 3.0, false) THEN 'amount_spike_3x_average' END AS amount_spike_reason
FROM card_txns
"""

HIGH_AMOUNT_SQL = """
SELECT transaction_id, user_id, amount, currency, merchant_id, merchant_category, country,
       city, "timestamp", is_fraud, fraud_type, user_avg_amount,
       coalesce(amount > 1000.0, false) AS fraud_flag,
       CASE WHEN coalesce(amount > 1000.0, false) THEN 'high_amount' END AS fraud_reason
FROM card_txns
"""

GEO_RISK_SQL = """
SELECT transaction_id, user_id, amount, currency, merchant_id, merchant_category, country,
       city, "timestamp", is_fraud, fraud_type, user_avg_amount,
       coalesce(country IN ('NG', 'RU', 'KP', 'IR'), false) AS geo_flag,
       CASE WHEN coalesce(country IN ('NG', 'RU', 'KP', 'IR'), false) THEN 'high_risk_country' END AS geo_reason
FROM card_txns
"""

AMOUNT_SPIKE_SQL = """
SELECT transaction_id, user_id, amount, currency, merchant_id, merchant_category, country,
       city, "timestamp", is_fraud, fraud_type, user_avg_amount,
       coalesce(amount > user_avg_amount * 3.0, false) AS amount_spike_flag,
       CASE WHEN coalesce(amount > user_avg_amount * 3.0, false) THEN 'amount_spike_3x_average' END AS amount_spike_reason
FROM card_txns
"""
