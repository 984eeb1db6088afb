"""Alert outcomes, retries, hourly figures and fraud scores against plain recomputations."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from cardwatch import jobs
from cardwatch.operators import dashboard as DB
from cardwatch.operators import records as REC
from cardwatch.operators import scoring as SC
from cardwatch.session import read_table

from conftest import comparable_spark_rows, same_rows, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_alert_is_answered_or_waits(spark, scale):
    folder = tables_dir(scale)
    messages = read_table(spark, folder, "tx_messages").withColumnRenamed("timestamp", "arrived_at")
    scored = jobs.R.score_transactions(REC.valid_records(REC.decode_transactions(messages, keep=["arrived_at"]))).collect()
    reports = read_table(spark, folder, "fraud_reports").collect()
    by_id = defaultdict(list)
    for r in reports:
        if r.transaction_id:
            by_id[r.transaction_id].append(r)
    week, ten = dt.timedelta(days=7), dt.timedelta(minutes=10)
    final = min(messages.agg(F.max("arrived_at")).first()[0], max(r.reported_at for r in reports)) - ten
    want = Counter()
    for m in scored:
        for flag, rule in (("fraud_flag", "high_amount"), ("geo_flag", "geo_anomaly"), ("amount_spike_flag", "amount_spike")):
            if m[flag]:
                alert = (m.transaction_id, m.user_id, rule, m.arrived_at)
                found = [r for r in by_id[m.transaction_id] if m.arrived_at <= r.reported_at <= m.arrived_at + week]
                want.update((*alert, r.report_id, r.outcome, r.reported_at) for r in found)
                if not found and m.arrived_at + week < final:
                    want[(*alert, None, None, None)] += 1
    assert Counter(map(tuple, jobs.alert_outcomes_stream(spark, folder).collect())) == want


def test_retries_are_left_out(spark):
    folder = tables_dir("sf0.01")
    messages = read_table(spark, folder, "tx_messages")
    values = REC.valid_records(REC.decode_transactions(messages)).select("raw_value").collect()
    found = Counter(r.raw_value for r in jobs.stream_transactions_once(spark, folder).select("raw_value").collect())
    assert found.keys() == {r.raw_value for r in values} and set(found.values()) == {1} and len(found) < len(values)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hourly_figures(spark, scale, scratch):
    folder = tables_dir(scale)
    messages = read_table(spark, folder, "tx_messages").withColumnRenamed("timestamp", "arrived_at")
    REC.decode_transactions(messages, keep=["arrived_at"]).write.parquet(f"{scratch}/scored")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW scored AS SELECT * FROM '{scratch}/scored/*.parquet'")
    found = jobs.monitoring_dashboard(spark, folder)
    columns = ", ".join("epoch_us(hour)" if c == "hour" else c for c in found.columns)
    want = Counter(con.sql(f"SELECT {columns} FROM ({DB.HOURLY_FIGURES_SQL})").fetchall())
    assert same_rows(comparable_spark_rows(found), want) == ([], [])
    want = Counter(con.sql(f"SELECT epoch_us(hour), user_id, messages, share FROM ({DB.HEAVY_SENDERS_SQL})").fetchall())
    assert same_rows(comparable_spark_rows(jobs.heavy_senders(spark, folder)), want) == ([], [])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sessions_end_where_the_user_pauses(spark, scale):
    folder = tables_dir(scale)
    times, five, ten = defaultdict(list), dt.timedelta(minutes=5), dt.timedelta(minutes=10)
    for r in jobs.valid_records(spark, folder).select("user_id", "timestamp").collect():
        if r.user_id is not None and r.timestamp is not None:
            times[r.user_id].append(r.timestamp)
    final, want = max(t for ts in times.values() for t in ts) - ten, Counter()
    for user, ts in times.items():
        ts.sort()
        cuts = [0, *(k for k in range(1, len(ts)) if ts[k] - ts[k - 1] >= five), len(ts)]
        want.update((user, ts[a], ts[b - 1], b - a) for a, b in zip(cuts, cuts[1:]) if ts[b - 1] + five <= final)
    assert Counter(tuple(r)[:4] for r in jobs.user_sessions_stream(spark, folder).collect()) == want


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_few_amounts_exceed_their_limit(spark, scale):
    by_category = defaultdict(list)
    for r in jobs.amount_quantile_rule(spark, tables_dir(scale)).collect():
        known = r.amount is not None and r.amount == r.amount and r.merchant_category is not None
        assert r.quantile_flag == (known and r.amount > r.amount_limit)
        if known:
            by_category[r.merchant_category].append((r.amount > r.amount_limit, r.amount >= r.amount_limit))
    for rows in by_category.values():
        above, least = map(sum, zip(*rows))
        assert above <= 0.0012 * len(rows) and least >= 0.0008 * len(rows)


def ranked_right(scores: list[tuple[float, bool]]) -> float:
    """Share of pairs of a fraudulent and another row in which the fraudulent one scores higher."""
    counts = defaultdict(lambda: [0, 0])
    for score, fraud in scores:
        counts[score][fraud] += 1
    below = pairs = 0.0
    for score in sorted(counts):
        other, fraud = counts[score]
        pairs += fraud * (below + other / 2)
        below += other
    return pairs / below / sum(fraud for _, fraud in scores)


def test_scores_rank_later_fraud_first(spark):
    folder = tables_dir("sf0.1")
    fraud = {r[0] for r in read_table(spark, folder, "fraud_reports").where("outcome = 'fraud' and transaction_id != ''").select("transaction_id").collect()}
    flagged = jobs.score_transactions(spark, folder).where("timestamp >= '2025-06-12'")
    flags = sum(F.col(c).cast("int") for c in ("fraud_flag", "geo_flag", "amount_spike_flag"))
    by_flags = [(r[1], r[0] in fraud) for r in flagged.select("transaction_id", flags).collect()]
    scores = [(r.fraud_score, r.transaction_id in fraud) for r in jobs.fraud_score_model(spark, folder).collect()]
    assert len(scores) == len(by_flags) and all(0 <= s <= 1 for s, _ in scores)
    assert ranked_right(scores) > max(0.75, ranked_right(by_flags)), (ranked_right(scores), ranked_right(by_flags))


def test_later_reports_change_no_score(spark):
    folder = tables_dir("odd")
    txns, reports, profiles = (read_table(spark, folder, t) for t in ("card_txns", "fraud_reports", "user_profiles"))
    early = SC.fraud_scores(txns, reports.where("reported_at < '2025-06-12'"), profiles)
    assert comparable_spark_rows(early) == comparable_spark_rows(SC.fraud_scores(txns, reports, profiles))
    assert SC.fraud_scores(txns, reports.limit(0), profiles).count() == txns.where("timestamp >= '2025-06-12'").count()
