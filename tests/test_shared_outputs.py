"""Outputs that already hold rows, replays after a crash, and exact decoding."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.operators import records as REC
from cardwatch.plans import monitor as M
from cardwatch.sources import tables as TB
from cardwatch.sources import topic as TP
from cardwatch.streaming import baselines as BL
from cardwatch.streaming import queries as Q

from conftest import comparable_spark_rows, tables_dir

BOUNDED = {"availableNow": True}


def test_streams_and_batches_share_a_table(spark, scratch):
    source = f"{tables_dir('sf0.001')}/card_txns.parquet"
    rows = spark.read.parquet(source)
    n = rows.count()
    TB.append_batch(rows.limit(100), f"{scratch}/table")

    def stream(checkpoint):
        read = spark.readStream.schema(S.TRANSACTION_SCHEMA).parquet(TP.stream_path(source))
        Q.drain(TB.append_stream(read, f"{scratch}/table", checkpoint, trigger=BOUNDED))
        return TB.read_table(spark, f"{scratch}/table").count()

    assert stream(f"{scratch}/a") == 100 + n
    assert stream(f"{scratch}/a") == 100 + n
    assert stream(f"{scratch}/b") == 100 + 2 * n
    TB.append_batch(rows.limit(50), f"{scratch}/table")
    assert TB.read_table(spark, f"{scratch}/table").count() == 150 + 2 * n


def _outputs(root):
    dead = TP.Topic(name="dlq", format="files", path=f"{root}/dlq")
    return M.Outputs(transactions=f"{root}/t", velocity_alerts=f"{root}/v", unified_alerts=f"{root}/u", dead_letters=dead)


def test_two_monitor_runs_equal_one(spark, scratch):
    messages = spark.read.parquet(f"{tables_dir('sf0.001')}/tx_messages.parquet")
    user = F.get_json_object(F.col("value").cast("string"), "$.user_id")
    half = F.pmod(F.xxhash64(user), F.lit(2)) == 0  # no user is in both halves
    once, twice = _outputs(f"{scratch}/once"), _outputs(f"{scratch}/twice")
    whole = M.run_batch(spark, messages, once).collect()
    M.run_batch(spark, messages.where(half), twice)
    assert M.run_batch(spark, messages.where(~half), twice).collect() == whole
    for name in ("velocity_alerts", "unified_alerts"):
        got, want = (TB.read_table(spark, getattr(o, name)) for o in (twice, once))
        kept = [c for c in want.columns if c not in ("alert_id", "triggered_at")]  # new in each run
        assert comparable_spark_rows(got.select(*kept)) == comparable_spark_rows(want.select(*kept))


def test_baselines_survive_a_half_written_batch(spark, scratch):
    source = TP.Topic(format="files", path=f"{tables_dir('sf0.001')}/tx_messages.parquet")

    def run(changes, checkpoint):
        valid = REC.valid_records(REC.decode_transactions(TP.read_stream(spark, source, "earliest", checkpoint)))
        Q.drain(BL.start_user_baseline(valid, changes, checkpoint, trigger=BOUNDED))
        return comparable_spark_rows(BL.current_baselines(spark, changes))

    os.makedirs(f"{scratch}/broken/batch_id=0/_temporary/0")
    whole = run(f"{scratch}/whole", f"{scratch}/a")
    assert run(f"{scratch}/broken", f"{scratch}/b") == whole
    for name in ("0", ".0.crc"):  # written, but not committed
        os.remove(f"{scratch}/b/commits/{name}")
    assert run(f"{scratch}/broken", f"{scratch}/b") == whole


def test_latest_reads_files_moved_in_later_with_an_old_time(spark, scratch):
    records = spark.read.parquet(f"{tables_dir('sf0.001')}/tx_messages.parquet")
    records.limit(5).coalesce(1).write.parquet(f"{scratch}/topic")
    records.limit(7).coalesce(1).write.parquet(f"{scratch}/earlier")
    topic = TP.Topic(format="files", path=f"{scratch}/topic")

    def run():
        new = TP.read_stream(spark, topic, "latest", f"{scratch}/cp")
        Q.drain(TB.append_stream(new, f"{scratch}/out", f"{scratch}/cp", trigger=BOUNDED))
        return TB.read_table(spark, f"{scratch}/out", schema=S.TOPIC_SCHEMA).count()

    assert run() == 0
    for name in os.listdir(f"{scratch}/earlier"):
        if name.endswith(".parquet"):
            shutil.copy(f"{scratch}/earlier/{name}", f"{scratch}/topic/{name}")
            os.utime(f"{scratch}/topic/{name}", (0, 0))
    assert run() == 7


@pytest.mark.parametrize(
    "value, field, want",
    [
        ('{"timestamp":"10:15:00"}', "timestamp", None),
        ('{"timestamp":"T10:15"}', "timestamp", None),
        ("{'timestamp':'7:5'}", "timestamp", None),
        ('{"timestamp":"2024"}', "timestamp", dt.datetime(2024, 1, 1)),
        ('{"timestamp":"2024-3"}', "timestamp", dt.datetime(2024, 3, 1)),
        ('{"timestamp":"2024-01-02"}', "timestamp", dt.datetime(2024, 1, 2)),
        ('{"timestamp":"2024-01-02 3:4"}', "timestamp", dt.datetime(2024, 1, 2, 3, 4)),
        ('{"timestamp":"2024-01-02 03:04:05+02:00"}', "timestamp", dt.datetime(2024, 1, 2, 1, 4, 5)),
        ('{"timestamp":"2024-01-02 03:04:05 Europe/Berlin"}', "timestamp", dt.datetime(2024, 1, 2, 2, 4, 5)),
        (' \n{"amount":"NaN"}', "amount", None),
        (' {"amount":NaN}', "amount", "NaN"),
        ("{'transaction_id':'a','city':true}", "city", None),
        ("{'transaction_id':'a','city':{'x':1}}", "city", None),
        ("{'transaction_id':'a','city':'true'}", "city", "true"),
        ('{"timestamp":"2024-01-01 10:00:00.5"}', "timestamp", dt.datetime(2024, 1, 1, 10, 0, 0, 500000)),
        ('{"timestamp":"2024-01-01T10:00:00+05:30"}', "timestamp", dt.datetime(2024, 1, 1, 4, 30)),
        ('{"timestamp":1704103200}', "timestamp", dt.datetime(2024, 1, 1, 10)),
        ('{"transaction_id":true}', "transaction_id", None),
        ('{"transaction_id":{"x":1}}', "transaction_id", None),
        ('{"transaction_id":[1]}', "transaction_id", None),
        ('{"transaction_id":12}', "transaction_id", "12"),
        ('{"transaction_id":"true","city":[1]}', "transaction_id", "true"),
        ('{"amount":"NaN"}', "amount", None),
    ],
)
def test_odd_values_decode_exactly(spark, value, field, want):
    decoded = REC.decode_transactions(spark.createDataFrame([(value.encode(),)], "value binary"))
    got = decoded.select(F.col(field).cast("string") if field != "timestamp" else F.date_format(field, "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    assert got == (want.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(want, dt.datetime) else want)


def test_a_nested_amount_does_not_hide_nan(spark):
    messages = spark.createDataFrame([(b'{"amount":NaN,"extra":{"amount":"12"}}',)], "value binary")
    assert REC.decode_transactions(messages).where(F.isnan("amount")).count() == 1
