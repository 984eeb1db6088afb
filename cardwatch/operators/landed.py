"""Second looks at a landed topic: rejected messages worth saving, and repeated ones.

Some messages are rejected only for their packaging: field names in another case, or
several transactions in one array. :func:`recover_rejected` reads those. Producers also
retry, and topics are landed again; :func:`transactions_once` keeps each transaction once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.operators import records as REC
from cardwatch.operators import rules as R

ARRIVAL = ("arrived_at", "partition", "offset")


def _array_objects(text: Column) -> Column:
    """The objects directly inside a JSON array, as texts; null for any other text."""
    items = F.from_json(text, "array<string>")
    kinds = F.transform(F.from_json(text, "array<variant>"), F.schema_of_variant)
    # Objects with a repeated name have no variant, so their first character decides.
    objects = F.filter(items, lambda item, i: F.coalesce(F.get(kinds, i).startswith("OBJECT"), item.startswith("{")))
    # Splitting puts quotes around NaN and infinities; they go where the message had none.
    special = "(NaN|-?Infinity)"
    bare = F.transform(objects, lambda item: F.regexp_replace(item, f':"{special}"', ":$1"))
    return F.when(text.rlike(f"""["']{special}["']"""), objects).otherwise(bare)


def _exact_names(text: Column) -> Column:
    """A JSON object whose transaction fields are spelled as declared, unless one already is."""
    names = F.map_keys(F.from_json(text, "map<string,string>"))

    def spell(done: Column, name: Column) -> Column:
        spelled = F.concat(F.lit("""(["'])(?i:"""), name, F.lit(r")\1(\s*:)"))
        found = F.regexp_replace(done, spelled, F.concat(F.lit("$1"), name, F.lit("$1$2")))
        return F.when(F.coalesce(F.array_contains(names, name), F.lit(True)), done).otherwise(found)

    return F.aggregate(F.array(*map(F.lit, S.TRANSACTION_COLUMNS)), text, spell)


def recover_rejected(envelopes: DataFrame) -> DataFrame:
    """``raw_message`` of each dead-letter envelope and ``found``, the transactions read from it.

    Names match in any case, an exactly spelled one first, and each object of a top-level
    array is a transaction. ``found`` is empty where nothing has a transaction id.
    """
    raw = envelopes.select(F.from_json("value", "raw_message string")["raw_message"].alias("raw_message"))
    text = F.col("raw_message")
    texts = F.when(text.rlike(r"^\s*\["), _array_objects(text)).otherwise(F.array(text))
    found = F.transform(texts, lambda item: REC.parse_transaction(_exact_names(item)))
    found = F.filter(found, lambda t: t["transaction_id"].isNotNull())
    return raw.withColumn("found", F.coalesce(found, F.array()))


def _arrivals(messages: DataFrame, fields=None) -> DataFrame:
    named = messages.withColumnRenamed("timestamp", "arrived_at")
    return REC.valid_records(REC.decode_transactions(named, keep=ARRIVAL, fields=fields))


def transactions_once(messages: DataFrame) -> DataFrame:
    """One scored row per transaction: its first message by broker time, partition and offset.

    ``messages`` counts its messages and ``conflicting`` tells whether their texts differ.
    An empty transaction id identifies nothing, so such messages are one only if equal.
    """
    alone = F.when(F.col("transaction_id") == "", F.col(S.RAW_VALUE))
    once = _arrivals(messages).groupBy(F.col("transaction_id").alias("_id"), alone.alias("_text")).agg(
        F.min(F.struct(*ARRIVAL, *S.DECODED_COLUMNS)).alias("first"),
        F.count("*").alias("messages"),
        (F.min(S.RAW_VALUE) != F.max(S.RAW_VALUE)).alias("conflicting"),
    )
    return R.score_transactions(once.select("first.*", "messages", "conflicting"))


def later_messages(messages: DataFrame, once: DataFrame) -> DataFrame:
    """The messages of conflicting transactions that :func:`transactions_once` didn't keep."""
    kept = once.where("conflicting").select("transaction_id", F.struct(*ARRIVAL).alias("kept"))
    arrived = _arrivals(messages, fields=["transaction_id"])
    return arrived.join(kept, "transaction_id").where(F.struct(*ARRIVAL) > F.col("kept")).drop("kept")
