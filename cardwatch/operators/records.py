"""Message records: decoding, routing, dead-letter envelopes, encoding and the producer contract.

Decoding is permissive and never fails a row: a value that is not one JSON object gives
null fields, a field of the wrong type gives null, and the raw text is kept next to the
parsed fields. Routing tests only the transaction id, so valid and rejected rows split
the input exactly. Encoding is the inverse: decoding an encoded value returns the row.
All of it is built-in JSON and string expressions, evaluated in one projection.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import schema as S

# Parsing options: event times without an offset are read as UTC. Without a format of our own,
# times have any form that Spark casts, from a bare year to microseconds with a zone.
DECODE_OPTIONS = {"mode": "PERMISSIVE", "timeZone": "UTC"}
# Writing options: explicit nulls, microsecond UTC times without a zone suffix.
ENCODE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
ENVELOPE_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "timeZone": "UTC"}

_SPECIAL_DOUBLES = "NaN|Infinity|-Infinity"
_TEXTS = [n for n in S.TRANSACTION_COLUMNS if isinstance(S.TRANSACTION_SCHEMA[n].dataType, T.StringType)]
_DOUBLES = [n for n in S.TRANSACTION_COLUMNS if isinstance(S.TRANSACTION_SCHEMA[n].dataType, T.DoubleType)]
_TIMES = [n for n in S.TRANSACTION_COLUMNS if isinstance(S.TRANSACTION_SCHEMA[n].dataType, T.TimestampType)]
_FLAGS = [n for n in S.TRANSACTION_COLUMNS if isinstance(S.TRANSACTION_SCHEMA[n].dataType, T.BooleanType)]
_TIME_ONLY = r"\s*T?\d+:"


def _named(names: Sequence[str], value: str) -> str:
    """Pattern of a field of one of these names whose value begins like that."""
    return rf"""["'](?:{"|".join(names)})["']\s*:\s*(?:{value})"""


def _parsed(text: Column, names: Sequence[str], kind: str | None = None) -> Column:
    """The fields as their own types, or all as ``kind``; a field of another type is null."""
    fields = [T.StructField(n, T._parse_datatype_string(kind)) if kind else S.TRANSACTION_SCHEMA[n] for n in names]
    return F.from_json(text, T.StructType(fields), DECODE_OPTIONS)


def _strictly(text: Column, parsed: Column, names: Sequence[str]) -> Column:
    """The parsed fields without those that the parser converts although their type is wrong.

    It turns booleans, objects and arrays into text, quoted ``"NaN"`` into a number, and a
    time without a date into one of today.
    """
    texts = [n for n in names if n in _TEXTS]
    others = [_parsed(text, texts, kind) for kind in ("boolean", "map<string,string>", "array<string>")] if texts else []
    outer = F.regexp_replace(F.substring(F.ltrim(text, F.lit(" \t\r\n")), 2, 2**31 - 1), r"\{[^{}]*\}", "")  # nested fields aside

    def checked(name: str) -> Column:
        value = parsed.getField(name)
        if name in _TEXTS:
            wrong = F.coalesce(*(F.when(o.getField(name).isNotNull(), True) for o in others))
        elif name in _DOUBLES:
            wrong = (F.isnan(value) | (F.abs(value) == float("inf"))) & outer.rlike(_named([name], "[\"']"))
        elif name in _TIMES:
            wrong = _parsed(text, [name], "string").getField(name).rlike(f"^{_TIME_ONLY}")
        else:
            return value
        return F.when(~F.coalesce(wrong, F.lit(False)), value)

    return F.struct(*(checked(n).alias(n) for n in names))


def _odd_values(names: Sequence[str]) -> tuple[str, str]:
    """Patterns of values whose types need a closer look: after any colon, and in these fields.

    The first fits wherever the second does. It begins with a colon, of which a message has
    few, so it rules out nearly all messages in a fraction of the second one's time.
    """
    odd = {
        r"[\[{]|true|false": [n for n in names if n in _TEXTS],
        r"""["'][+-]?(?:NaN|Inf|INF)""": [n for n in names if n in _DOUBLES],
        rf"""["']{_TIME_ONLY}""": [n for n in names if n in _TIMES],
    }
    odd = {value: among for value, among in odd.items() if among}
    flags = "".join(rf"""(?<!["']{name}["']:)""" for name in _FLAGS)
    return rf":{flags}\s*(?:{'|'.join(odd)})", "|".join(_named(among, value) for value, among in odd.items())


def _checked(text: Column, parsed: Column, names: Sequence[str]) -> Column:
    """The parsed fields; two searches find the few messages whose types need a closer look."""
    anywhere, in_fields = _odd_values(names)
    looked_at = F.when(text.rlike(in_fields), _strictly(text, parsed, names)).otherwise(parsed)
    return F.when(text.rlike(anywhere), looked_at).otherwise(parsed)


def parse_transaction(text: Column, fields: Sequence[str] | None = None) -> Column:
    """Struct of transaction fields parsed from JSON text, permissively.

    ``fields`` parses a subset of the schema; each field decodes exactly as in the full
    parse (a field's value never depends on the others), and fewer fields cost less.
    """
    names = list(S.TRANSACTION_COLUMNS if fields is None else fields)
    return _checked(text, _parsed(text, names), names)


def lacks_transaction_id(text: Column) -> Column:
    """True when a message would be rejected: a one-field parse finds no transaction id."""
    return parse_transaction(text, ["transaction_id"]).getField("transaction_id").isNull()


def message_text(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD.

    Valid text (nearly all of it) is only checked, not copied.
    """
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.make_valid_utf8(text))


def decode_transactions(
    messages: DataFrame,
    value_column: str = "value",
    keep: Sequence[str] = (),
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """The decoded fields (all 12 by default) plus ``raw_value`` and any ``keep`` columns.

    The parsed struct is expanded through a one-element ``inline``. Filters on decoded
    fields, such as the valid/rejected split, then stay above the parse instead of being
    pushed below it with a second copy of ``from_json``: each message is parsed once.
    """
    names = list(S.TRANSACTION_COLUMNS if fields is None else fields)
    with_text = messages.select(message_text(F.col(value_column)).alias(S.RAW_VALUE), *keep)
    parsed = with_text.select(_parsed(F.col(S.RAW_VALUE), names).alias("_t"), S.RAW_VALUE, *keep)
    parsed = parsed.withColumn("_t", _checked(F.col(S.RAW_VALUE), F.col("_t"), names))
    row = F.struct(
        *[F.col("_t").getField(c).alias(c) for c in names],
        F.col(S.RAW_VALUE),
        *[F.col(c) for c in keep],
    )
    return parsed.select(F.inline(F.array(row)))


def rejected_messages(messages: DataFrame, value_column: str = "value") -> DataFrame:
    """``raw_value`` of messages without a transaction id, routed by a one-field parse.

    As in :func:`decode_transactions`, the route is expanded through a one-element
    ``inline`` so the filter stays where the parse is, after any repartitioning of the
    input, instead of being pushed below it.
    """
    text = messages.select(message_text(F.col(value_column)).alias(S.RAW_VALUE))
    routed = text.select(S.RAW_VALUE, lacks_transaction_id(F.col(S.RAW_VALUE)).alias("_rejected"))
    fenced = routed.select(F.inline(F.array(F.struct(S.RAW_VALUE, "_rejected"))))
    return fenced.where(F.col("_rejected")).select(S.RAW_VALUE)


def decode_values(df: DataFrame, text_column: str, into: str = "decoded") -> DataFrame:
    """Add the parsed struct of a text column, keeping every input column."""
    return df.withColumn(into, parse_transaction(F.col(text_column)))


def valid_records(decoded: DataFrame) -> DataFrame:
    """Decoded rows that carry a transaction id; an empty id counts."""
    return decoded.where(F.col("transaction_id").isNotNull())


def rejected_records(decoded: DataFrame) -> DataFrame:
    """The complement of :func:`valid_records`: rows whose transaction id is null."""
    return decoded.where(F.col("transaction_id").isNull())


def dead_letter_envelope(rejected: DataFrame, clock: _dt.datetime | None = None) -> DataFrame:
    """JSON ``{raw_message, failed_at, reason}`` per rejected row, as column ``value``.

    ``raw_message`` is left out when the raw text is null; ``failed_at`` is the processing
    time in ISO 8601 with milliseconds and zone.
    """
    failed_at = F.current_timestamp() if clock is None else F.lit(clock).cast("timestamp")
    envelope = F.struct(
        F.col(S.RAW_VALUE).alias("raw_message"),
        failed_at.alias("failed_at"),
        F.lit(S.DLQ_REASON).alias("reason"),
    )
    return rejected.select(F.to_json(envelope, ENVELOPE_OPTIONS).alias("value"))


def _non_finite(column: str) -> Column:
    value = F.col(column)
    return F.isnan(value) | (F.abs(value) == F.lit(float("inf")))


def transaction_json() -> Column:
    """JSON text of the 12 fields with explicit nulls; NaN and infinities as bare tokens.

    The two doubles lead the object so the token rewrite is anchored at its start and can
    never touch string content; it runs only on rows with a non-finite amount or baseline.
    """
    order = _DOUBLES + [c for c in S.TRANSACTION_COLUMNS if c not in _DOUBLES]
    text = F.to_json(F.struct(*[F.col(c) for c in order]), ENCODE_OPTIONS)
    fixed = F.regexp_replace(text, rf'^\{{"amount":"({_SPECIAL_DOUBLES})"', r'{"amount":$1')
    fixed = F.regexp_replace(fixed, rf'^(\{{"amount":[^,]*,"user_avg_amount":)"({_SPECIAL_DOUBLES})"', r"$1$2")
    needs_fix = F.coalesce(_non_finite("amount") | _non_finite("user_avg_amount"), F.lit(False))
    return F.when(needs_fix, fixed).otherwise(text)


def encode_transactions(df: DataFrame, passthrough: Sequence[str] = ()) -> DataFrame:
    """Topic records ``key, value``: key is the user id (null when null or empty), value its JSON."""
    return df.select(
        *passthrough,
        F.nullif(F.col("user_id"), F.lit("")).alias("key"),
        transaction_json().alias("value"),
    )


def conform_transactions(df: DataFrame) -> DataFrame:
    """Apply the producer defaults and list missing required fields.

    A null ``user_avg_amount`` becomes 0.0 and a null ``is_fraud`` false; ``violations``
    names the null required fields in column order; ``accepted`` means none.
    """
    violations = F.array_compact(
        F.array(*[F.when(F.col(name).isNull(), F.lit(name)) for name in S.REQUIRED_FIELDS])
    )
    defaulted = [
        F.coalesce(F.col(c), F.lit(S.PRODUCER_DEFAULTS[c])).alias(c) if c in S.PRODUCER_DEFAULTS else F.col(c)
        for c in S.TRANSACTION_COLUMNS
    ]
    return df.select(
        *defaulted,
        violations.alias("violations"),
    ).select(*S.TRANSACTION_COLUMNS, (F.size("violations") == 0).alias("accepted"), "violations")


def split_conformed(conformed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (12 columns) and rejected rows with their violations."""
    accepted = conformed.where(F.col("accepted")).select(*S.TRANSACTION_COLUMNS)
    rejected = conformed.where(~F.col("accepted"))
    return accepted, rejected


# Expected result, as DuckDB SQL: the producer contract over card_txns.
CONFORMED_TRANSACTIONS_SQL = """
WITH c AS (
  SELECT transaction_id, user_id, amount, currency, merchant_id, merchant_category, country,
         city, "timestamp", coalesce(is_fraud, false) AS is_fraud, fraud_type,
         coalesce(user_avg_amount, 0.0) AS user_avg_amount,
         list_filter([
           CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
           CASE WHEN user_id IS NULL THEN 'user_id' END,
           CASE WHEN amount IS NULL THEN 'amount' END,
           CASE WHEN currency IS NULL THEN 'currency' END,
           CASE WHEN merchant_id IS NULL THEN 'merchant_id' END,
           CASE WHEN merchant_category IS NULL THEN 'merchant_category' END,
           CASE WHEN country IS NULL THEN 'country' END,
           CASE WHEN city IS NULL THEN 'city' END,
           CASE WHEN "timestamp" IS NULL THEN 'timestamp' END
         ], lambda x: x IS NOT NULL) AS violations
  FROM card_txns
)
SELECT transaction_id, user_id, amount, currency, merchant_id, merchant_category, country,
       city, "timestamp", is_fraud, fraud_type, user_avg_amount,
       len(violations) = 0 AS accepted, violations
FROM c
"""
