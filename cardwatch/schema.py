"""Data contract of the monitoring engine: record schemas, column names and rule literals.

Every operator reads and writes these names, so they are declared once here. The
transaction schema is fixed and declared, never inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The card transaction as carried on the message topic, in consumer column order.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("is_fraud", T.BooleanType()),
        T.StructField("fraud_type", T.StringType()),
        T.StructField("user_avg_amount", T.DoubleType()),
    ]
)
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

# The record shape of a landed or subscribed message topic.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

RAW_VALUE = "raw_value"
DECODED_COLUMNS = TRANSACTION_COLUMNS + [RAW_VALUE]

# Flag and reason columns added by the three per-row rules, in output order.
RULE_COLUMNS = [
    "fraud_flag",
    "fraud_reason",
    "geo_flag",
    "geo_reason",
    "amount_spike_flag",
    "amount_spike_reason",
]

VELOCITY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("transaction_count", T.LongType(), False),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
    ]
)
VELOCITY_COLUMNS = [f.name for f in VELOCITY_SCHEMA.fields]

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("triggered_at", T.TimestampType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
    ]
)
ALERT_COLUMNS = [f.name for f in ALERT_SCHEMA.fields]

# Rule defaults and literals of the monitoring contract.
DEFAULT_AMOUNT_THRESHOLD = 1000.0
# Risk-country codes flagged by the geo rule, matched exactly.
DEFAULT_RISK_COUNTRIES = ("NG", "RU", "KP", "IR")
DEFAULT_SPIKE_MULTIPLIER = 3.0
DEFAULT_VELOCITY_THRESHOLD = 5
DEFAULT_VELOCITY_WINDOW = "5 minutes"
DEFAULT_WATERMARK_DELAY = "10 minutes"

# Reason texts written into the scored table.
HIGH_AMOUNT_REASON = "high_amount"
GEO_REASON = "high_risk_country"
SPIKE_REASON = "amount_spike_3x_average"

# Rule names and severities written into the alert table.
HIGH_AMOUNT_RULE = "high_amount"
GEO_RULE = "geo_anomaly"
SPIKE_RULE = "amount_spike"
VELOCITY_RULE = "velocity_fraud"
SEVERITY_HIGH = "HIGH"
SEVERITY_MEDIUM = "MEDIUM"

DLQ_REASON = "parse_failed"
DEFAULT_TOPIC = "transactions"
DEFAULT_DLQ_TOPIC = "transactions_dlq"

# Producer contract: fields that must be present.
REQUIRED_FIELDS = (
    "transaction_id",
    "user_id",
    "amount",
    "currency",
    "merchant_id",
    "merchant_category",
    "country",
    "city",
    "timestamp",
)

# Producer contract: values given to missing optional fields.
PRODUCER_DEFAULTS = {"user_avg_amount": 0.0, "is_fraud": False}

# Values drawn by the synthetic generator.
MERCHANT_CATEGORIES = (
    "grocery",
    "electronics",
    "restaurant",
    "gas_station",
    "online_retail",
    "pharmacy",
)
# Home countries of synthetic users; none of them is a risk country.
SYNTHETIC_HOME_COUNTRIES = ("IN", "US", "GB", "SG")
