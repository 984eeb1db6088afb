"""Per-row rules: exact boundaries, nulls and NaN."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import rules as R
from cardwatch.schema import RULE_COLUMNS, TRANSACTION_COLUMNS

NAN = float("nan")
SMALL = "transaction_id string, user_id string, amount double, country string"
SPIKE = SMALL + ", user_avg_amount double"


def _one(df, flag, reason):
    row = df.select(flag, reason).collect()
    assert len(row) == 1
    return row[0][0], row[0][1]


@pytest.mark.parametrize(
    "amount,expected",
    [(1000.01, True), (NAN, True), (1000.0, False), (-2000.0, False), (None, False)],
)
def test_high_amount_boundaries(spark, amount, expected):
    df = spark.createDataFrame([("T", "U", amount, "IN")], SMALL)
    flag, reason = _one(R.high_amount_rule(df), "fraud_flag", "fraud_reason")
    assert flag is expected
    assert reason == ("high_amount" if expected else None)


def test_high_amount_threshold_parameter(spark):
    df = spark.createDataFrame([("T", "U", 60.0, "IN"), ("T", "U", 40.0, "IN")], SMALL)
    assert [r[0] for r in R.high_amount_rule(df, threshold=50).select("fraud_flag").collect()] == [True, False]


@pytest.mark.parametrize(
    "country,expected",
    [("NG", True), ("RU", True), ("KP", True), ("IR", True), ("ng", False), ("NG ", False), ("Ng", False), (None, False)],
)
def test_geo_boundaries(spark, country, expected):
    df = spark.createDataFrame([("T", "U", 1.0, country)], SMALL)
    assert _one(R.geo_risk_rule(df), "geo_flag", "geo_reason")[0] is expected


def test_geo_empty_list_flags_nothing(spark):
    df = spark.createDataFrame([("T", "U", 1.0, "NG")], SMALL)
    assert _one(R.geo_risk_rule(df, countries=[]), "geo_flag", "geo_reason") == (False, None)


def test_geo_custom_list(spark):
    df = spark.createDataFrame([("T", "U", 1.0, "FR"), ("T", "U", 1.0, "NG")], SMALL)
    got = [r[0] for r in R.geo_risk_rule(df, countries=["FR"]).select("geo_flag").collect()]
    assert got == [True, False]


@pytest.mark.parametrize(
    "amount,baseline,expected",
    [
        (300.01, 100.0, True),
        (1.0, 0.0, True),
        (0.9, 0.3, True),
        (NAN, 100.0, True),
        (300.0, 100.0, False),
        (900.0, None, False),
        (None, 100.0, False),
        (5.0, NAN, False),
        (NAN, NAN, False),
        (-1.0, 0.0, False),
    ],
)
def test_spike_boundaries(spark, amount, baseline, expected):
    df = spark.createDataFrame([("T", "U", amount, "IN", baseline)], SPIKE)
    flag, reason = _one(R.amount_spike_rule(df), "amount_spike_flag", "amount_spike_reason")
    assert flag is expected
    assert reason == ("amount_spike_3x_average" if expected else None)


def test_spike_reason_text_ignores_multiplier(spark):
    df = spark.createDataFrame([("T", "U", 250.0, "IN", 100.0)], SPIKE)
    assert _one(R.amount_spike_rule(df, multiplier=2.0), "amount_spike_flag", "amount_spike_reason") == (
        True,
        "amount_spike_3x_average",
    )


def test_score_keeps_every_row_and_column(spark):
    ts = dt.datetime(2024, 1, 1, 10, 0)
    rows = [
        ("A", "U1", 1500.0, "USD", "M", "c", "NG", "x", ts, False, None, 100.0),
        ("A", "U1", 1500.0, "USD", "M", "c", "NG", "x", ts, False, None, 100.0),
        (None, None, None, None, None, None, None, None, None, None, None, None),
    ]
    schema = ", ".join(
        f"{c} {t}"
        for c, t in zip(
            TRANSACTION_COLUMNS,
            ["string", "string", "double", "string", "string", "string", "string", "string", "timestamp",
             "boolean", "string", "double"],
        )
    )
    scored = R.score_transactions(spark.createDataFrame(rows, schema))
    assert scored.columns == TRANSACTION_COLUMNS + RULE_COLUMNS
    got = scored.select(*RULE_COLUMNS).collect()
    assert [tuple(r) for r in got] == [
        (True, "high_amount", True, "high_risk_country", True, "amount_spike_3x_average"),
        (True, "high_amount", True, "high_risk_country", True, "amount_spike_3x_average"),
        (False, None, False, None, False, None),
    ]
    for c in ("fraud_flag", "geo_flag", "amount_spike_flag"):
        assert not scored.schema[c].nullable or scored.where(F.col(c).isNull()).count() == 0


def test_scoring_adds_no_shuffle(spark):
    df = spark.createDataFrame([("T", "U", 1.0, "IN", 1.0)], SPIKE)
    plan = R.score_transactions(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan
