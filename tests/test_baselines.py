"""Streaming baselines against their batch definitions."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F
from cardwatch.operators import records as REC
from cardwatch.streaming import baselines as BL
from cardwatch.streaming import queries as Q
from cardwatch.sources import tables as TB
from cardwatch.sources import topic as TP

from conftest import comparable_spark_rows, same_rows, tables_dir

BOUNDED = {"availableNow": True}


def _valid(spark, folder):
    return REC.valid_records(REC.decode_transactions(spark.read.parquet(f"{folder}/tx_messages.parquet")))


@pytest.mark.parametrize("snapshot_every", [50, 1])
def test_stream_history_carries_state_across_batches(spark, scratch, snapshot_every):
    topic = TP.Topic(format="files", path=f"{scratch}/topic")
    t0 = dt.datetime(2025, 6, 2, 10, 0)

    def land(step, rows):
        # Made-up transaction messages for this test.
        values = [
            (f'{{"transaction_id":"{tid}","user_id":"u","amount":{amt},"timestamp":"{(t0 + dt.timedelta(minutes=m)).isoformat(sep=" ")}"}}'.encode(),)
            for tid, amt, m in rows
        ]
        spark.createDataFrame(values, "value binary").select(
            F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
            F.lit(step).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        ).coalesce(1).write.mode("append").parquet(topic.path)

    cp, out = f"{scratch}/cp", f"{scratch}/out"

    def run():
        valid = REC.valid_records(REC.decode_transactions(TP.read_stream(spark, topic, "earliest", cp)))
        Q.drain(BL.start_history_spikes(valid, out, f"{scratch}/baselines", cp, trigger=BOUNDED, snapshot_every=snapshot_every))

    land(0, [("a", 10.0, 0), ("b", 20.0, 1)])
    run()
    land(1, [("c", 100.0, 2), ("d", "NaN", 3), ("e", "null", 4)])
    run()
    rows = {r.transaction_id: r for r in TB.read_table(spark, out).collect()}
    assert rows["a"].history_avg_amount is None and rows["a"].history_spike_flag is False
    assert rows["b"].history_avg_amount == 10.0
    assert rows["c"].history_avg_amount == 15.0 and rows["c"].history_spike_flag is True
    assert math.isnan(rows["d"].amount) and rows["d"].history_spike_flag is True
    assert rows["e"].amount is None and rows["e"].history_spike_flag is False
    assert rows["e"].history_avg_amount == 130.0 / 3

    # A crash after the outputs were written, but before the commit, replays the batch.
    for name in ("1", ".1.crc"):
        os.remove(f"{cp}/commits/{name}")
    run()
    assert {r.transaction_id: r.history_avg_amount for r in TB.read_table(spark, out).collect()} == {
        k: r.history_avg_amount for k, r in rows.items()
    }
    (user,) = BL.current_baselines(spark, f"{scratch}/baselines").collect()
    assert (user.txn_count, user.avg_amount) == (3, 130.0 / 3)


def test_snapshots_change_no_history(spark, scratch):
    topic = TP.Topic(format="files", path=f"{scratch}/topic")
    msgs = spark.read.parquet(f"{tables_dir('sf0.001')}/tx_messages.parquet")
    for k in range(8):
        msgs.where(F.col("partition") == k).coalesce(1).write.mode("append").parquet(topic.path)
    found = []
    for every in (50, 3):
        area = f"{scratch}/{every}"
        records = TP.read_stream(spark, topic, "earliest", f"{area}/cp", max_files_per_trigger=1)
        valid = REC.valid_records(REC.decode_transactions(records))
        Q.drain(BL.start_history_spikes(valid, f"{area}/out", f"{area}/baselines", f"{area}/cp", trigger=BOUNDED, snapshot_every=every))
        found.append(comparable_spark_rows(TB.read_table(spark, f"{area}/out").drop("batch_id")))
    assert sorted(os.listdir(f"{scratch}/3/baselines.snapshots")) == ["3", "6"]
    assert same_rows(*found) == ([], [])
