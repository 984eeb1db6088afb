"""Streaming: late data under the watermark, restarts from checkpoints, start offsets, sinks."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from cardwatch import jobs
from cardwatch import schema as S
from cardwatch.operators import records as REC
from cardwatch.operators import velocity as V
from cardwatch.plans import monitor as M
from cardwatch.sources import tables as TB
from cardwatch.sources import topic as TP
from cardwatch.streaming import queries as Q

from conftest import tables_dir

UTC = dt.timezone.utc
BOUNDED = {"availableNow": True}


def _message(tid, user, when, amount=100.0):
    """A made-up transaction message for these tests."""
    return json.dumps(
        {
            "transaction_id": tid,
            "user_id": user,
            "amount": amount,
            "user_avg_amount": 100.0,
            "currency": "USD",
            "country": "IN",
            "timestamp": when.strftime("%Y-%m-%d %H:%M:%S"),
        }
    )


def _land(spark, folder, step, values):
    """Write one file of topic records into a file-backed topic folder."""
    rows = [(v.encode(), i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "value binary, offset long")
    records = df.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit("transactions").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("offset") + F.lit(step * 1000),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    records.coalesce(1).write.mode("append").parquet(folder)


def _t(h, m, s=0):
    return dt.datetime(2024, 1, 1, h, m, s)


LATE_STEPS = [
    [(f"a{i}", "a", _t(10, 0, i)) for i in range(6)],
    [("x1", "x", _t(10, 14, 59))],
    [("a6", "a", _t(10, 1))],
    [("x2", "x", _t(10, 15))],
    [("a7", "a", _t(10, 2))],
    [("a8", "a", _t(10, 3))],
    [(f"z{i}", "z", _t(10, 20, i)) for i in range(6)],
]


def _run_steps(spark, scratch, build, sink_kind="table"):
    topic = TP.Topic(format="files", path=f"{scratch}/topic")
    checkpoint = f"{scratch}/checkpoint"
    for step, rows in enumerate(LATE_STEPS):
        _land(spark, topic.path, step, [_message(*r) for r in rows])
        records = TP.read_stream(spark, topic, start="earliest", checkpoint=checkpoint)
        Q.drain(TB.append_stream(build(records), f"{scratch}/out", checkpoint, trigger=BOUNDED))
    return TB.read_table(spark, f"{scratch}/out")


def test_late_rows_count_until_the_window_closes(spark, scratch):
    out = _run_steps(spark, scratch, Q.windowed_count_stream).collect()
    assert [(r.user_id, r.window_start, r.transaction_count) for r in out] == [("a", _t(10, 0), 7)]


def test_streaming_velocity_emits_final_windows_once(spark, scratch):
    out = _run_steps(spark, scratch, Q.velocity_stream).collect()
    assert [(r.user_id, r.transaction_count, r.window_start, r.window_end) for r in out] == [
        ("a", 7, _t(10, 0), _t(10, 5))
    ]


def test_stateless_branch_keeps_late_rows(spark, scratch):
    out = _run_steps(spark, scratch, Q.scored_stream)
    assert out.count() == sum(len(s) for s in LATE_STEPS) == 17


def test_watermark_has_no_effect_in_batch(spark):
    rows = [r for step in LATE_STEPS for r in step]
    df = spark.createDataFrame([(t, u, 1.0, "IN", w) for t, u, w in rows], "transaction_id string, user_id string, amount double, country string, timestamp timestamp")
    got = {(r.user_id, r.transaction_count) for r in V.velocity_rule(df).collect()}
    assert got == {("a", 9), ("z", 6)}


def test_restart_resumes_without_loss_or_duplicates(spark, scratch):
    topic = TP.Topic(format="files", path=f"{scratch}/topic")
    checkpoint = f"{scratch}/checkpoint"
    values = [_message(f"t{i}", f"u{i % 3}", _t(10, i % 60)) for i in range(60)]
    for step in range(6):
        _land(spark, topic.path, step, values[step * 10 : (step + 1) * 10])

    def start(trigger):
        records = TP.read_stream(spark, topic, start="earliest", checkpoint=checkpoint, max_files_per_trigger=1)
        return TB.append_stream(Q.scored_stream(records), f"{scratch}/out", checkpoint, trigger=trigger)

    first = start({"processingTime": "0 seconds"})
    deadline = time.time() + 60
    while (first.lastProgress is None or first.lastProgress["batchId"] < 1) and time.time() < deadline:
        time.sleep(0.2)
    first.stop()
    partial = TB.read_table(spark, f"{scratch}/out").count()
    assert 0 < partial < 60
    for step in range(6, 8):
        _land(spark, topic.path, step, [_message(f"n{step}", "u9", _t(11, step))])
    Q.drain(start(BOUNDED))
    ids = [r.transaction_id for r in TB.read_table(spark, f"{scratch}/out").collect()]
    assert sorted(ids) == sorted([f"t{i}" for i in range(60)] + ["n6", "n7"])


def test_latest_start_skips_existing_records(spark, scratch):
    topic = TP.Topic(format="files", path=f"{scratch}/topic")
    checkpoint = f"{scratch}/checkpoint"
    _land(spark, topic.path, 0, [_message("old", "u", _t(10, 0))])

    def run():
        records = TP.read_stream(spark, topic, start="latest", checkpoint=checkpoint)
        Q.drain(TB.append_stream(records, f"{scratch}/out", checkpoint, trigger=BOUNDED))
        return [json.loads(bytes(r.value))["transaction_id"] for r in TB.read_table(spark, f"{scratch}/out").collect()]

    assert run() == []
    time.sleep(1.1)
    _land(spark, topic.path, 1, [_message("new", "u", _t(10, 1))])
    assert run() == ["new"]


def test_a_changed_window_needs_a_new_checkpoint(spark, scratch):
    topic = TP.Topic(format="files", path=f"{scratch}/topic")
    _land(spark, topic.path, 0, [_message(f"t{i}", "u", _t(10, 0)) for i in range(7)])
    outputs = M.Outputs(f"{scratch}/t", f"{scratch}/v", f"{scratch}/u", TP.Topic(format="files", path=f"{scratch}/dlq"))
    checkpoints = M.Checkpoints(*(f"{scratch}/c{i}" for i in range(4)))

    def run(window):
        return M.run_stream_bounded(spark, topic, outputs, checkpoints, M.Parameters(velocity_window=window))

    run("5 minutes")
    run("5 minutes")
    with pytest.raises(ValueError, match="new checkpoint"):
        run("10 minutes")


def test_each_velocity_alert_has_its_window(spark, scratch):
    topic = TP.Topic(format="files", path=f"{scratch}/topic")
    outputs = M.Outputs(f"{scratch}/t", f"{scratch}/v", f"{scratch}/u", TP.Topic(format="files", path=f"{scratch}/dlq"))
    checkpoints = M.Checkpoints(*(f"{scratch}/c{i}" for i in range(4)))
    # The second batch closes the first one's window; the third holds late rows and a burst of its own.
    bursts = [[("a", 10, 0)] * 7, [("b", 11, 0)] * 7, [("a", 10, 1)] * 9 + [("c", 12, 0)] * 6, [("d", 14, 0)]]
    for step, burst in enumerate(bursts):
        _land(spark, topic.path, step, [_message(f"t{step}-{i}", u, _t(h, m)) for i, (u, h, m) in enumerate(burst)])
        M.run_stream_bounded(spark, topic, outputs, checkpoints)
    windows = TB.read_table(spark, outputs.velocity_alerts).select("user_id", "window_start").collect()
    alerts = TB.read_table(spark, outputs.unified_alerts).where("rule_name = 'velocity_fraud'")
    assert sorted(r.user_id for r in windows) == ["a", "b", "c"]
    assert sorted(map(tuple, alerts.select("user_id", "window_start").collect())) == sorted(map(tuple, windows))


def test_shared_checkpoints_are_refused(spark, scratch):
    with pytest.raises(ValueError):
        M.Checkpoints("a/cp", "b/cp", "a/cp", "c/cp").validate()
    with pytest.raises(ValueError):
        M.Checkpoints("a/cp", "a/cp/inner", "b", "c").validate()
    M.Checkpoints("a/cp1", "a/cp2", "b", "c").validate()


def test_monitor_stream_matches_batch(spark):
    folder = tables_dir("sf0.001")
    batch = {r.output: r.row_count for r in jobs.fraud_monitor_batch(spark, folder).collect()}
    stream = {r.output: r.row_count for r in jobs.fraud_monitor_stream(spark, folder).collect()}
    valid = jobs.valid_records(spark, folder)
    assert batch["transactions"] == stream["transactions"] == valid.count()
    assert batch["transactions_dlq"] == stream["transactions_dlq"] == jobs.rejected_records(spark, folder).count()
    assert batch["velocity_alerts"] == V.velocity_rule(valid).count()
    assert stream["velocity_alerts"] <= batch["velocity_alerts"]
    flags = jobs.score_messages(spark, folder).select(
        (F.col("fraud_flag").cast("int") + F.col("geo_flag").cast("int") + F.col("amount_spike_flag").cast("int")).alias("n")
    )
    per_row = flags.agg(F.sum("n")).collect()[0][0]
    assert batch["unified_alerts"] == per_row + batch["velocity_alerts"]
    assert stream["unified_alerts"] == per_row + stream["velocity_alerts"]


def test_one_field_route_agrees_with_full_decode(spark):
    msgs = spark.read.parquet(f"{tables_dir('odd')}/tx_messages.parquet")
    from collections import Counter

    routed = [r.raw_value for r in REC.rejected_messages(msgs).collect()]
    full = [r.raw_value for r in REC.rejected_records(REC.decode_transactions(msgs)).collect()]
    assert Counter(routed) == Counter(full)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_field_subset_decodes_like_the_full_parse(spark, scale):
    from conftest import comparable_spark_rows

    msgs = spark.read.parquet(f"{tables_dir(scale)}/tx_messages.parquet")
    names = ["transaction_id", "user_id", "timestamp", "amount"]
    part = REC.decode_transactions(msgs, fields=names).select(*names)
    full = REC.decode_transactions(msgs).select(*names)
    assert comparable_spark_rows(part) == comparable_spark_rows(full)


def test_schema_evolution_reads_widened_table(spark):
    table = jobs.schema_evolution(spark, tables_dir("sf0.001"))
    assert table.columns == S.TRANSACTION_COLUMNS
    total = spark.read.parquet(f"{tables_dir('sf0.001')}/card_txns.parquet").count()
    assert table.count() == 2 * total
    nulls = table.where(F.col("is_fraud").isNull() & F.col("fraud_type").isNull() & F.col("user_avg_amount").isNull())
    assert nulls.count() >= total


def test_partitioned_sink_prunes_by_date(spark):
    table = jobs.partitioned_table_sink(spark, tables_dir("sf0.001"))
    day = dt.date(2025, 6, 3)
    picked = table.where(F.col("event_date") == F.lit(day))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    rows = picked.collect()
    assert rows and all(r.timestamp.astimezone(UTC).date() == day for r in rows)
    assert table.where(F.col("timestamp").isNull()).count() == table.where(F.col("event_date").isNull()).count()


def test_keyed_publish_keeps_users_on_one_partition(spark):
    folder = tables_dir("sf0.001")
    published = jobs.keyed_publish(spark, folder)
    per_key = published.where(F.col("key").isNotNull()).groupBy("key").agg(F.countDistinct("partition").alias("n"))
    assert per_key.where("n > 1").count() == 0
    encoded = REC.encode_transactions(spark.read.parquet(f"{folder}/card_txns.parquet"))
    from collections import Counter

    assert Counter(map(tuple, published.select("key", "value").collect())) == Counter(map(tuple, encoded.collect()))


def test_dead_letter_sink_publishes_every_envelope_unkeyed(spark):
    folder = tables_dir("odd")
    records = jobs.dead_letter_sink(spark, folder).collect()
    rejected = jobs.rejected_records(spark, folder).collect()
    assert len(records) == len(rejected) > 0
    assert all(r.key is None and r.topic == "transactions_dlq" for r in records)
    from collections import Counter

    assert Counter(json.loads(r.value).get("raw_message") for r in records) == Counter(r.raw_value for r in rejected)


def test_stream_source_lands_every_record_once(spark):
    folder = tables_dir("sf0.001")
    got = jobs.stream_source(spark, folder)
    want = spark.read.parquet(f"{folder}/tx_messages.parquet")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_table_sink_keeps_every_row(spark):
    folder = tables_dir("odd")
    got = jobs.table_sink(spark, folder)
    want = spark.read.parquet(f"{folder}/card_txns.parquet")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("chain", [False, True])
def test_stream_layouts_agree(spark, scratch, chain):
    folder = tables_dir("sf0.01")
    outputs = M.Outputs(
        transactions=f"{scratch}/t",
        velocity_alerts=f"{scratch}/v",
        unified_alerts=f"{scratch}/u",
        dead_letters=TP.Topic(name="dlq", format="files", path=f"{scratch}/dlq"),
    )
    checkpoints = M.Checkpoints(f"{scratch}/c1", f"{scratch}/c2", f"{scratch}/c3", f"{scratch}/c4")
    topic = TP.Topic(format="files", path=f"{folder}/tx_messages.parquet")
    got = {r.output: r.row_count for r in M.run_stream_bounded(spark, topic, outputs, checkpoints, chain=chain).collect()}
    batch = {r.output: r.row_count for r in jobs.fraud_monitor_batch(spark, folder).collect()}
    assert got["transactions"] == batch["transactions"]
    assert got["transactions_dlq"] == batch["transactions_dlq"]
    assert got["velocity_alerts"] <= batch["velocity_alerts"]
    per_row = batch["unified_alerts"] - batch["velocity_alerts"]
    assert got["unified_alerts"] == per_row + got["velocity_alerts"]
    windows = TB.read_table(spark, outputs.velocity_alerts)
    latest = TB.read_table(spark, outputs.transactions).agg(F.max("timestamp")).collect()[0][0]
    assert windows.where(F.col("window_end") > F.lit(latest - dt.timedelta(minutes=10))).count() == 0


def test_kafka_transport_is_requested_with_its_options(spark):
    topic = TP.Topic(name="transactions", format="kafka", options={"kafka.bootstrap.servers": "broker:9092"})
    with pytest.raises(Exception) as failure:
        TP.read_stream(spark, topic, start="latest")
    assert "kafka" in str(failure.value).lower()
    records = spark.createDataFrame([("k", "v")], "key string, value string")
    with pytest.raises(Exception) as failure:
        TP.publish(records, topic)
    assert "kafka" in str(failure.value).lower()


def test_streaming_sink_partitions_by_event_date(spark, scratch):
    folder = tables_dir("odd")
    path = f"{folder}/card_txns.parquet"
    stream = spark.readStream.schema(S.TRANSACTION_SCHEMA).parquet(TP.stream_path(path))
    Q.drain(TB.stream_by_event_date(stream, f"{scratch}/table", f"{scratch}/cp", trigger=BOUNDED))
    table = TB.read_by_event_date(spark, f"{scratch}/table", S.TRANSACTION_SCHEMA)
    want = TB.with_event_date(spark.read.parquet(path))
    assert table.count() == want.count()
    assert table.exceptAll(want).count() == 0 and want.exceptAll(table).count() == 0


def test_old_record_files_are_still_read(spark, scratch):
    topic = TP.Topic(format="files", path=f"{scratch}/topic")
    checkpoint = f"{scratch}/checkpoint"
    _land(spark, topic.path, 0, [_message("new", "u", _t(10, 0))])

    def run():
        records = TP.read_stream(spark, topic, start="earliest", checkpoint=checkpoint)
        Q.drain(TB.append_stream(records, f"{scratch}/out", checkpoint, trigger=BOUNDED))

    run()
    _land(spark, f"{scratch}/late", 1, [_message("old", "u", _t(10, 1))])
    import glob
    import shutil

    for f in glob.glob(f"{scratch}/late/*.parquet"):
        target = f"{topic.path}/old-{os.path.basename(f)}"
        shutil.copy(f, target)
        os.utime(target, (0, 0))  # a landed file with a very old modification time
    run()
    got = sorted(json.loads(bytes(r.value))["transaction_id"] for r in TB.read_table(spark, f"{scratch}/out").collect())
    assert got == ["new", "old"]


def test_keyed_publish_from_a_stream(spark, scratch):
    folder = tables_dir("odd")
    path = f"{folder}/card_txns.parquet"
    stream = spark.readStream.schema(S.TRANSACTION_SCHEMA).parquet(TP.stream_path(path))
    topic = TP.Topic(format="files", path=f"{scratch}/topic")
    Q.drain(TP.publish_stream(REC.encode_transactions(stream), topic, f"{scratch}/cp", trigger=BOUNDED))
    published = TP.read_back(spark, topic)
    per_key = published.where(F.col("key").isNotNull()).groupBy("key").agg(F.countDistinct("partition").alias("n"))
    assert per_key.where("n > 1").count() == 0
    encoded = REC.encode_transactions(spark.read.parquet(path))
    from collections import Counter

    assert Counter(map(tuple, published.select("key", "value").collect())) == Counter(map(tuple, encoded.collect()))


def test_monitor_resumes_all_outputs_from_checkpoints(spark, scratch):
    folder = tables_dir("sf0.001")
    msgs = spark.read.parquet(f"{folder}/tx_messages.parquet")
    topic = TP.Topic(format="files", path=f"{scratch}/topic")
    outputs = M.Outputs(
        transactions=f"{scratch}/t",
        velocity_alerts=f"{scratch}/v",
        unified_alerts=f"{scratch}/u",
        dead_letters=TP.Topic(name="dlq", format="files", path=f"{scratch}/dlq"),
    )
    checkpoints = M.Checkpoints(f"{scratch}/c1", f"{scratch}/c2", f"{scratch}/c3", f"{scratch}/c4")
    msgs.where("partition % 2 = 0").write.parquet(topic.path)
    M.run_stream_bounded(spark, topic, outputs, checkpoints)
    msgs.where("partition % 2 = 1").write.mode("append").parquet(topic.path)
    counts = {r.output: r.row_count for r in M.run_stream_bounded(spark, topic, outputs, checkpoints).collect()}
    decoded = REC.decode_transactions(msgs)
    assert counts["transactions"] == REC.valid_records(decoded).count()
    assert counts["transactions_dlq"] == REC.rejected_records(decoded).count()
    ids = TB.read_table(spark, outputs.transactions).groupBy("raw_value").count()
    want = REC.valid_records(decoded).groupBy("raw_value").count()
    assert ids.exceptAll(want).count() == 0 and want.exceptAll(ids).count() == 0
    windows = TB.read_table(spark, outputs.velocity_alerts)
    assert windows.groupBy("user_id", "window_start").count().where("count > 1").count() == 0
