"""Rejected messages read again, transactions kept once, and velocity alerts mended."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from cardwatch import jobs
from cardwatch import schema as S
from cardwatch.operators import alerts as A
from cardwatch.operators import landed as LD
from cardwatch.operators import velocity as V

from conftest import comparable_spark_rows, tables_dir


def _found(spark, *texts):
    # The messages are made up for the test.
    envelopes = spark.createDataFrame([(json.dumps({"raw_message": t}),) for t in texts], "value string")
    return {r.raw_message: [(t.transaction_id, t.user_id, t.amount) for t in r.found] for r in LD.recover_rejected(envelopes).collect()}


def test_rejected_messages_are_read_whatever_their_packaging(spark):
    want = {
        '{"Transaction_ID":"T1","USER_ID":"a","amount":2.5}': [("T1", "a", 2.5)],
        '{"TRANSACTION_ID":"T2","User_Id":"b","user_id":"exact"}': [("T2", "exact", None)],
        '[{"transaction_id":"T3","amount":1},{"Transaction_id":"T4","AMOUNT":"1"}]': [("T3", None, 1.0), ("T4", None, None)],
        '["{\\"transaction_id\\":\\"text\\"}",[{"transaction_id":"deep"}],7,null]': [],
        '[{"transaction_id":null},{"transaction_id":"T5","transaction_id":"T5"}]': [("T5", None, None)],
        '[{"transaction_id":"cut"},{"tr': [],
        '{"Transaction_ID":"cut","am': [],
        '{"TRANSACTION_ID":{"x":1}}': [],
        "": [],
    }
    assert _found(spark, *want) == want


def test_a_bare_nan_in_an_array_stays_a_number(spark):
    (found,) = _found(spark, '[{"transaction_id":"T","amount":NaN}]').values()
    assert found[0][2] != found[0][2]


def test_every_dead_letter_is_recovered_or_parked(spark):
    for scale in ("sf0.001", "odd"):
        letters = jobs.dead_letter_envelope(spark, tables_dir(scale))
        read = LD.recover_rejected(letters)
        assert read.count() == letters.count()
        assert jobs.recover_dead_letters(spark, tables_dir(scale)).count() == read.agg(F.sum(F.size("found"))).first()[0]


def _messages(spark, rows):
    data = [(v.encode(), p, o, s) for v, p, o, s in rows]
    df = spark.createDataFrame(data, "value binary, partition int, offset long, seconds long")
    return df.withColumn("timestamp", F.timestamp_seconds("seconds")).drop("seconds")


def test_the_first_message_of_a_transaction_is_kept(spark):
    first, second = '{"transaction_id":"T","amount":1}', '{"transaction_id":"T","amount":2000}'
    nameless = '{"transaction_id":"","amount":1}', '{"transaction_id":"","amount":2}'
    rows = [(second, 0, 1, 9), (first, 1, 7, 5), (first, 1, 7, 5), (nameless[0], 0, 2, 1), (nameless[1], 0, 3, 1), (nameless[1], 0, 4, 1)]
    messages = _messages(spark, rows)
    once = LD.transactions_once(messages)
    got = sorted((r.raw_value, r.messages, r.conflicting, r.fraud_flag) for r in once.collect())
    assert got == [(nameless[0], 1, False, False), (nameless[1], 2, False, False), (first, 3, True, False)]
    assert [(r.raw_value, r.offset) for r in LD.later_messages(messages, once).collect()] == [(second, 1)]


def test_kept_transactions_account_for_every_message(spark):
    for scale in ("sf0.001", "odd"):
        once = jobs.transactions_once(spark, tables_dir(scale))
        assert once.columns == [*S.DECODED_COLUMNS, *S.RULE_COLUMNS, "messages", "conflicting"]
        scored = jobs.score_messages(spark, tables_dir(scale))
        assert once.agg(F.sum("messages")).first()[0] == scored.count()
        named = once.where("transaction_id != ''")
        assert named.count() == scored.where("transaction_id != ''").select("transaction_id").distinct().count()


def test_mended_velocity_equals_the_bounded_count(spark):
    for scale in ("sf0.01", "odd"):
        mended = jobs.reconcile_velocity_alerts(spark, tables_dir(scale))
        exact = jobs.velocity_from_messages(spark, tables_dir(scale))
        assert comparable_spark_rows(mended.drop("streamed_count")) == comparable_spark_rows(exact)
        assert mended.where("streamed_count > transaction_count").count() == 0


def test_alerts_are_added_once_for_windows_without_one(spark):
    windows = spark.sql(
        "SELECT user_id, 6L AS transaction_count, TIMESTAMP'2024-01-01 00:00:00' AS window_start, "
        "TIMESTAMP'2024-01-01 00:05:00' AS window_end FROM VALUES ('a'), (NULL), ('b') AS t(user_id)"
    )
    told = A.velocity_alerts(windows.where("user_id = 'a'"))
    added = A.missing_velocity_alerts(windows, told)
    assert {r.user_id for r in added.collect()} == {"b", None}
    assert A.missing_velocity_alerts(windows, told.union(added)).count() == 0
    mended = V.mended_windows(windows, windows.where("user_id IS NULL"))
    assert {(r.user_id, r.streamed_count) for r in mended.collect()} == {("a", None), ("b", None), (None, 6)}
