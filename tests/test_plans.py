"""Physical-plan properties that keep the jobs cheap at scale."""

from __future__ import annotations

import re

from cardwatch import jobs

from conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[set[str]]:
    return [set(re.findall(r"(\w+):", m)) for m in re.findall(r"ReadSchema: struct<([^>]*)>", plan)]


def test_velocity_reads_two_columns_and_aggregates_partially(spark):
    plan = _plan(jobs.velocity_rule(spark, tables_dir("sf0.001")))
    assert _read_schemas(plan) == [{"user_id", "timestamp"}]
    assert "partial_count" in plan
    assert "IsNotNull(timestamp)" in plan


def test_unified_alerts_prune_columns_per_branch(spark):
    plan = _plan(jobs.unified_alerts(spark, tables_dir("sf0.001")))
    schemas = _read_schemas(plan)
    assert {"user_id", "timestamp"} in schemas
    assert {"transaction_id", "user_id", "amount", "country", "user_avg_amount"} in schemas
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_baseline_aggregates_before_the_shuffle(spark):
    plan = _plan(jobs.user_amount_baseline(spark, tables_dir("sf0.001")))
    assert _read_schemas(plan) == [{"user_id", "amount"}]
    first_exchange = plan.index("Exchange")
    assert "partial_count" in plan[first_exchange:]


def test_decoding_reads_only_the_value(spark):
    plan = _plan(jobs.score_messages(spark, tables_dir("sf0.001")))
    schemas = _read_schemas(plan)
    assert all(s <= {"value", "partition", "offset"} for s in schemas)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_scoring_and_alerts_stay_in_the_jvm(spark):
    for job in (jobs.score_transactions, jobs.unified_alerts, jobs.history_spike_rule, jobs.home_country_mismatch):
        plan = _plan(job(spark, tables_dir("sf0.001")))
        assert "Python" not in plan, job.__name__
