"""The command line runs the monitoring job, bounded and as a bounded stream."""

from __future__ import annotations

from cardwatch.__main__ import main
from cardwatch.sources.tables import read_table

from conftest import tables_dir


def test_batch_and_stream_commands(spark, scratch, capsys):
    messages = f"{tables_dir('sf0.001')}/tx_messages.parquet"
    assert main(["batch", "--messages", messages, "--out", f"{scratch}/batch"], spark) == 0
    batch = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert main(
        [
            "stream",
            "--out", f"{scratch}/stream",
            "--checkpoints", f"{scratch}/checkpoints",
            "--topic-path", messages,
            "--start", "earliest",
            "--available-now",
            "--chain",
        ],
        spark,
    ) == 0
    stream = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(batch) == set(stream) == {"transactions", "transactions_dlq", "velocity_alerts", "unified_alerts"}
    assert batch["transactions"] == stream["transactions"] and batch["transactions_dlq"] == stream["transactions_dlq"]


def test_rule_settings_reach_the_rules(spark, scratch):
    messages = f"{tables_dir('sf0.001')}/tx_messages.parquet"
    settings = ["--risk-countries", "IN,US", "--velocity-threshold", "0", "--velocity-window", "1 minute"]
    assert main(["batch", "--messages", messages, "--out", f"{scratch}/out", *settings], spark) == 0
    table = lambda name: read_table(spark, f"{scratch}/out/{name}")
    risky = table("transactions").where("country in ('IN', 'US')").count()
    assert table("unified_alerts").where("rule_name = 'geo_anomaly'").count() == risky > 0
    assert table("velocity_alerts").where("window_end - window_start <> interval 1 minute").count() == 0
    timed = table("transactions").where("timestamp is not null").count()
    assert table("velocity_alerts").selectExpr("sum(transaction_count)").first()[0] == timed


def test_stream_needs_a_source(spark, scratch):
    assert main(["stream", "--out", f"{scratch}/o", "--checkpoints", f"{scratch}/c"], spark) == 2
