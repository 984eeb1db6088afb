"""Decoding, routing, dead-letter envelopes, encoding and the producer contract."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardwatch import jobs
from cardwatch.operators import records as REC
from cardwatch.schema import DECODED_COLUMNS, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA

from conftest import assert_same_rows, tables_dir

UTC = dt.timezone.utc


def _decode_texts(spark, texts):
    df = spark.createDataFrame([(None if t is None else t.encode("utf-8"),) for t in texts], "value binary")
    return REC.decode_transactions(df).collect()


# Made-up message values covering each routing case.
ROUTING = [
    ("not json", "dlq"),
    ("", "dlq"),
    (None, "dlq"),
    ('{"transaction_id":"a","amount":5', "dlq"),
    ('[{"transaction_id":"a"}]', "dlq"),
    ("{}", "dlq"),
    ("null", "dlq"),
    ('{"amount":5}', "dlq"),
    ('{"transaction_id":null}', "dlq"),
    ('{"TRANSACTION_ID":"a"}', "dlq"),
    ('{"transaction_id":""}', "valid"),
    ('{"transaction_id":42}', "valid"),
    ('{"transaction_id":"a","amount":"abc","country":"NG"}', "valid"),
    ('{"transaction_id":"a","amount":"12.5"}', "valid"),
    ('{"transaction_id":"a","amount":NaN}', "valid"),
    ('{"transaction_id":"a","timestamp":"junk"}', "valid"),
    ('{"transaction_id":"a","extra":1}', "valid"),
    ("{'transaction_id':'a'}", "valid"),
    ('{"transaction_id":"a"} tail', "valid"),
]


def test_routing_cases(spark):
    rows = _decode_texts(spark, [t for t, _ in ROUTING])
    for (text, route), row in zip(ROUTING, rows):
        got = "dlq" if row.transaction_id is None else "valid"
        assert got == route, text
        assert row.raw_value == text


def test_field_conversions(spark):
    rows = _decode_texts(
        spark,
        [
            '{"transaction_id":42}',
            '{"transaction_id":"a","amount":"abc","country":"NG"}',
            '{"transaction_id":"a","amount":"12.5"}',
            '{"transaction_id":"a","amount":NaN}',
            '{"transaction_id":"a","amount":"NaN"}',
            '{"transaction_id":"a","amount":12}',
            '{"transaction_id":"a","is_fraud":"true"}',
            '{"transaction_id":"a","country":" ng","city":"Ku\\u0308hnfeld"}',
        ],
    )
    assert rows[0].transaction_id == "42"
    assert rows[1].amount is None and rows[1].country == "NG"
    assert rows[2].amount is None
    assert math.isnan(rows[3].amount)
    assert rows[4].amount is None
    assert rows[5].amount == 12.0
    assert rows[6].is_fraud is None
    assert rows[7].country == " ng" and rows[7].city == "Kühnfeld"


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-01 10:00:00", dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)),
        ("2024-01-01 10:00:00.123456", dt.datetime(2024, 1, 1, 10, 0, 0, 123456, tzinfo=UTC)),
        ("2024-01-01T10:00:00+05:30", dt.datetime(2024, 1, 1, 4, 30, tzinfo=UTC)),
        (1704103200, dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)),
        ("junk", None),
        ("yesterday", None),
        ("2025-13-40 25:61:00", None),
        ("", None),
    ],
)
def test_timestamp_forms(spark, text, expected):
    value = json.dumps({"transaction_id": "a", "timestamp": text})
    df = spark.createDataFrame([(value.encode(),)], "value binary")
    got = REC.decode_transactions(df).select(F.unix_micros("timestamp").alias("us")).collect()[0].us
    want = None if expected is None else int(expected.timestamp() * 1_000_000)
    assert got == want


def test_invalid_utf8_becomes_replacement_character(spark):
    # A made-up message with a deliberately invalid byte.
    df = spark.createDataFrame([(b'{"transaction_id":"a\xff"}',)], "value binary")
    row = REC.decode_transactions(df).collect()[0]
    assert row.transaction_id == "a�"
    assert row.raw_value == '{"transaction_id":"a�"}'


def test_decode_parses_once(spark):
    df = spark.read.parquet(f"{tables_dir('sf0.001')}/tx_messages.parquet")
    plan = REC.valid_records(REC.decode_transactions(df))._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("from_json" in line for line in filters)
    # One parse of every message; further ones only where a search found an odd value.
    always = [line.split("CASE WHEN RLIKE")[0].count("from_json(") for line in plan.split("Project [")]
    assert sum(always) == 1


def test_ordinary_messages_skip_the_search_by_field(spark):
    anywhere, in_fields = REC._odd_values(TRANSACTION_SCHEMA.fieldNames())
    messages = spark.read.parquet(f"{tables_dir('sf0.001')}/tx_messages.parquet").select(REC.message_text(F.col("value")).alias("text"))
    assert messages.where(F.col("text").rlike(anywhere)).count() < 0.05 * messages.count()
    odd = ['"city":{"a":1}', '"city" : true', "'country':\t[1]", '"amount": "-Infinity"', '"timestamp":" T10:15"', '"is_fraud":true,"city":false']
    texts = spark.createDataFrame([(t,) for t in odd], "text string")
    assert texts.where(F.col("text").rlike(in_fields)).count() == len(odd)
    assert texts.where(F.col("text").rlike(anywhere)).count() == len(odd)


# A strict, independent decoder of the decoding rules for values that are plain JSON objects.
_PLAIN_TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
_OFFSET_TS = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?([+-]\d{2}:\d{2}|Z)$")


def _expected_fields(obj):
    out = {}
    for field in TRANSACTION_SCHEMA.fields:
        v = obj.get(field.name)
        kind = field.dataType.typeName()
        if v is None:
            out[field.name] = None
        elif kind == "string":
            out[field.name] = v if isinstance(v, str) else (str(v) if isinstance(v, int) and not isinstance(v, bool) else "?")
        elif kind == "double":
            out[field.name] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        elif kind == "boolean":
            out[field.name] = v if isinstance(v, bool) else None
        else:
            if isinstance(v, int) and not isinstance(v, bool):
                out[field.name] = v * 1_000_000
            elif isinstance(v, str) and _PLAIN_TS.match(v):
                try:
                    t = dt.datetime.fromisoformat(v).replace(tzinfo=UTC)
                    out[field.name] = int(t.timestamp()) * 1_000_000 + t.microsecond
                except ValueError:
                    out[field.name] = None
            elif isinstance(v, str) and _OFFSET_TS.match(v):
                t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
                out[field.name] = int(t.timestamp()) * 1_000_000 + t.microsecond
            else:
                out[field.name] = None
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_independent_decoder(spark, scale):
    msgs = spark.read.parquet(f"{tables_dir(scale)}/tx_messages.parquet")
    decoded = REC.decode_transactions(msgs, keep=["partition", "offset", "value"]).withColumn(
        "timestamp", F.unix_micros("timestamp")
    )
    checked = 0
    for row in decoded.collect():
        raw = None if row.value is None else bytes(row.value).decode("utf-8", "replace")
        assert row.raw_value == raw
        if raw is None:
            assert row.transaction_id is None
            continue
        try:
            obj = json.loads(raw)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            assert row.transaction_id is None
            continue
        want = _expected_fields(obj)
        for name in TRANSACTION_COLUMNS:
            w, g = want[name], getattr(row, name)
            if w == "?":
                continue
            if isinstance(w, float) and math.isnan(w):
                assert isinstance(g, float) and math.isnan(g), (name, raw)
            else:
                assert g == w, (name, raw, g, w)
        checked += 1
    assert checked > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_valid_and_rejected_split_the_input(spark, scale):
    folder = tables_dir(scale)
    total = spark.read.parquet(f"{folder}/tx_messages.parquet").count()
    valid = jobs.valid_records(spark, folder)
    rejected = jobs.rejected_records(spark, folder)
    assert valid.columns == DECODED_COLUMNS == rejected.columns
    assert valid.count() + rejected.count() == total
    assert valid.where(F.col("transaction_id").isNull()).count() == 0
    assert rejected.where(F.col("transaction_id").isNotNull()).count() == 0
    assert rejected.count() > 0


def test_dead_letter_envelope(spark):
    start = dt.datetime.now(UTC) - dt.timedelta(seconds=1)
    rows = jobs.dead_letter_envelope(spark, tables_dir("odd")).collect()
    end = dt.datetime.now(UTC) + dt.timedelta(seconds=1)
    raws = [r.raw_value for r in jobs.rejected_records(spark, tables_dir("odd")).collect()]
    assert len(rows) == len(raws) > 0
    seen_null = False
    from collections import Counter

    got_raw = Counter()
    for r in rows:
        obj = json.loads(r.value)
        keys = list(obj)
        if "raw_message" not in obj:
            seen_null = True
            assert keys == ["failed_at", "reason"]
        else:
            assert keys == ["raw_message", "failed_at", "reason"]
        got_raw[obj.get("raw_message")] += 1
        assert obj["reason"] == "parse_failed"
        assert re.match(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$", obj["failed_at"])
        t = dt.datetime.fromisoformat(obj["failed_at"].replace("Z", "+00:00"))
        assert start <= t <= end
    assert seen_null
    assert got_raw == Counter(raws)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_encode_decode_round_trip(spark, scale):
    txns = spark.read.parquet(f"{tables_dir(scale)}/card_txns.parquet")
    encoded = REC.encode_transactions(txns, passthrough=TRANSACTION_COLUMNS)
    for r in encoded.limit(50).collect():
        obj_text = r.value
        assert obj_text.startswith("{") and obj_text.endswith("}")
        assert r.key == (r.user_id or None)
    decoded = REC.decode_transactions(encoded.select("value"))
    from conftest import comparable_spark_rows

    assert comparable_spark_rows(decoded.select(*TRANSACTION_COLUMNS)) == comparable_spark_rows(txns)


def test_encode_writes_explicit_nulls_and_bare_nan(spark):
    df = spark.createDataFrame(
        [(None, "", float("nan"), None, None, None, None, None, None, None, None, float("inf"))],
        TRANSACTION_SCHEMA,
    )
    row = REC.encode_transactions(df).collect()[0]
    assert row.key is None
    assert row.value.startswith('{"amount":NaN,"user_avg_amount":Infinity,')
    assert '"transaction_id":null' in row.value and '"user_id":""' in row.value
    assert '"fraud_type":null' in row.value


_text = st.one_of(st.none(), st.text(max_size=12))
_double = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
_time = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2200, 1, 1)).map(
        lambda t: t.replace(tzinfo=UTC)
    ),
)
_row = st.tuples(_text, _text, _double, _text, _text, _text, _text, _text, _time, st.one_of(st.none(), st.booleans()), _text, _double)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(_row, min_size=1, max_size=40))
def test_round_trip_property(spark, rows):
    from conftest import comparable_spark_rows

    df = spark.createDataFrame(rows, TRANSACTION_SCHEMA)
    back = REC.decode_transactions(REC.encode_transactions(df).select("value")).select(*TRANSACTION_COLUMNS)
    assert comparable_spark_rows(back) == comparable_spark_rows(df)


def test_conform_defaults_and_violations(spark):
    ts = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        ("t", "u", 1.0, "USD", "m", "c", "IN", "x", ts, None, None, None),
        (None, "", float("nan"), "USD", "m", "c", None, "x", None, True, "f", 5.0),
    ]
    out = REC.conform_transactions(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect()
    assert out[0].accepted and out[0].violations == [] and out[0].is_fraud is False and out[0].user_avg_amount == 0.0
    assert not out[1].accepted and out[1].violations == ["transaction_id", "country", "timestamp"]
    assert out[1].user_id == "" and math.isnan(out[1].amount) and out[1].fraud_type == "f"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_conform_matches_expected_sql(spark, scale):
    folder = tables_dir(scale)
    assert assert_same_rows(jobs.conform_transactions(spark, folder), REC.CONFORMED_TRANSACTIONS_SQL, folder) > 0


# Made-up message texts: JSON-like fragments, junk and mixed quoting.
_fragments = st.sampled_from(
    ['{"transaction_id":"a"}', '{"transaction_id":null}', "{}", "[", "]", '"', "'", "null", "x", ",", ":",
     '{"amount":1}', "{'transaction_id':'b'}", " ", "\\u0000", "é", '{"transaction_id":7}']
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.one_of(st.none(), st.lists(_fragments, max_size=4).map("".join)), min_size=1, max_size=30))
def test_valid_and_rejected_partition_any_input(spark, texts):
    df = spark.createDataFrame([(None if t is None else t.encode(),) for t in texts], "value binary")
    decoded = REC.decode_transactions(df)
    valid = REC.valid_records(decoded).count()
    rejected = REC.rejected_records(decoded).count()
    routed = REC.rejected_messages(df).count()
    assert valid + rejected == len(texts)
    assert routed == rejected


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(_row, min_size=1, max_size=30))
def test_conform_property(spark, rows):
    from cardwatch.schema import REQUIRED_FIELDS

    out = REC.conform_transactions(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect()
    for given_row, got in zip(rows, out):
        values = dict(zip(TRANSACTION_COLUMNS, given_row))
        missing = [f for f in REQUIRED_FIELDS if values[f] is None]
        assert got.violations == missing
        assert got.accepted == (not missing)
        assert got.is_fraud == (False if values["is_fraud"] is None else values["is_fraud"])
        avg = values["user_avg_amount"]
        assert (got.user_avg_amount == 0.0) if avg is None else (got.user_avg_amount == avg or math.isnan(avg))
        assert got.fraud_type == values["fraud_type"] and got.currency == values["currency"]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.text(max_size=40), min_size=1, max_size=30))
def test_envelope_keeps_any_raw_text(spark, texts):
    # Made-up message texts, including quotes, backslashes and control characters.
    df = spark.createDataFrame([(t,) for t in texts], "raw_value string")
    rows = REC.dead_letter_envelope(df).collect()
    assert [json.loads(r.value)["raw_message"] for r in rows] == texts
