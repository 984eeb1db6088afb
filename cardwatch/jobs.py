"""Ready-to-run jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the ``<name>.parquet`` tables
(``card_txns``, ``tx_messages``, ``user_profiles``, ``fraud_reports``, ``country_cities``) and returns the
result DataFrame at default parameters. Jobs that write tables or run streaming queries
do so below the session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.operators import alerts as A
from cardwatch.operators import dashboard as DB
from cardwatch.operators import earlier as E
from cardwatch.operators import landed as LD
from cardwatch.operators import profiles as P
from cardwatch.operators import quantiles as QU
from cardwatch.operators import records as REC
from cardwatch.operators import reports as RP
from cardwatch.operators import reviews as RV
from cardwatch.operators import rules as R
from cardwatch.operators import scoring as SC
from cardwatch.operators import synth as SY
from cardwatch.operators import velocity as V
from cardwatch.plans import monitor as M
from cardwatch.session import cores, read_table, scan_partitions, spread, work_area
from cardwatch.sources import tables as TB
from cardwatch.sources import topic as TP
from cardwatch.staging import Stages
from cardwatch.streaming import baselines as BL
from cardwatch.streaming import outcomes as OC
from cardwatch.streaming import queries as Q


def _card_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_txns")


def _scored_card_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.score_transactions(_card_txns(spark, tables_dir))


# Per-row rules over stored transactions.


def high_amount_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored transactions with the high-amount flag and reason (amount > 1000)."""
    return R.high_amount_rule(_card_txns(spark, tables_dir))


def geo_risk_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored transactions with the risk-country flag and reason (NG, RU, KP, IR)."""
    return R.geo_risk_rule(_card_txns(spark, tables_dir))


def amount_spike_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored transactions with the spike flag and reason (amount > 3 x the sender's baseline)."""
    return R.amount_spike_rule(_card_txns(spark, tables_dir))


def score_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored transactions with all three per-row flags and reasons."""
    return _scored_card_txns(spark, tables_dir)


# Alerts over stored transactions.


def high_amount_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One HIGH alert per high-amount transaction."""
    return A.rule_alerts(_scored_card_txns(spark, tables_dir), R.high_amount())


def geo_anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One MEDIUM alert per transaction from a risk country."""
    return A.rule_alerts(_scored_card_txns(spark, tables_dir), R.geo_risk())


def amount_spike_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One HIGH alert per amount-spike transaction."""
    return A.rule_alerts(_scored_card_txns(spark, tables_dir), R.amount_spike())


def velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One HIGH alert per user window with more than five transactions."""
    return A.velocity_alerts(V.velocity_rule(_card_txns(spark, tables_dir)))


def unified_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of all four rules in one table."""
    txns = _card_txns(spark, tables_dir)
    return A.unified_alerts(R.score_transactions(txns), V.velocity_rule(txns))


def multi_rule_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that tripped two or three per-row rules, with the rules named."""
    return A.multi_rule_transactions(_scored_card_txns(spark, tables_dir))


def alert_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: severity, alerts, distinct users and distinct transactions."""
    return A.alert_rule_counts(unified_alerts(spark, tables_dir))


# Velocity over stored transactions.


def windowed_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's transactions per 5-minute tumbling window."""
    return V.windowed_count(_card_txns(spark, tables_dir))


def velocity_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User windows with more than five transactions: the velocity_alerts table."""
    return V.velocity_rule(_card_txns(spark, tables_dir))


# Landed messages: decoding and routing.


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed topic, spread over the cores when it is stored unsplittable."""
    return spread(read_table(spark, tables_dir, "tx_messages"), ["partition", "offset"])


def decode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed message decoded against the transaction schema, raw text kept."""
    return REC.decode_transactions(_messages(spark, tables_dir))


def valid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages that carry a transaction id."""
    return REC.valid_records(decode_transactions(spark, tables_dir))


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages without a transaction id: the dead-letter branch."""
    return REC.rejected_records(decode_transactions(spark, tables_dir))


def dead_letter_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-letter JSON envelopes (raw message, failure time, reason) of rejected messages."""
    return REC.dead_letter_envelope(REC.rejected_messages(_messages(spark, tables_dir)))


def score_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contents of the scored transactions table: valid messages with all rule columns."""
    return R.score_transactions(valid_records(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landed messages that arrived more than the watermark delay after their event time."""
    messages = _messages(spark, tables_dir).withColumnRenamed("timestamp", "arrived_at")
    decoded = REC.decode_transactions(messages, keep=["arrived_at"], fields=Q.VELOCITY_FIELDS)
    return V.late_arrivals(decoded)


def velocity_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Velocity windows straight from the landed topic, over valid messages only."""
    decoded = REC.decode_transactions(_messages(spark, tables_dir), fields=Q.VELOCITY_FIELDS)
    return V.velocity_rule(REC.valid_records(decoded).select("user_id", "timestamp"))


# Producer side: contract checks and encoding.


def encode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored transactions as topic records: user id key, JSON value with explicit nulls."""
    return REC.encode_transactions(_card_txns(spark, tables_dir))


def conform_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored transactions checked against the producer contract, with defaults applied."""
    return REC.conform_transactions(_card_txns(spark, tables_dir))


# Context the system holds: profiles and its own baselines.


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_profiles")


def home_country_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions made outside the user's home country from the profile table."""
    return P.home_country_mismatch(_card_txns(spark, tables_dir), _profiles(spark, tables_dir))


def profile_spike_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount spike against the profile table's average instead of the sender's claim."""
    return P.profile_spike_rule(_card_txns(spark, tables_dir), _profiles(spark, tables_dir))


def user_amount_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's count and mean of usable amounts."""
    return P.user_amount_baseline(_card_txns(spark, tables_dir))


def history_spike_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount spike against the mean of the user's strictly earlier transactions."""
    return P.history_spike_rule(_card_txns(spark, tables_dir))


# Sinks and topics. Each run writes below a fresh folder of the shared checkpoint area.

BOUNDED = {"availableNow": True}


def _landed_topic(tables_dir: str) -> TP.Topic:
    return TP.Topic(format="files", path=f"{tables_dir.rstrip('/')}/tx_messages.parquet")


def _decode_partitions(spark: SparkSession, tables_dir: str) -> int | None:
    """Tasks per micro-batch for decoding the landed topic: the cores, if its scan is narrower."""
    slots = cores(spark)
    scanned = scan_partitions(read_table(spark, tables_dir, "tx_messages"))
    if slots is None or scanned is None:
        return None
    return slots if scanned < slots else None


def _landed_stream(spark: SparkSession, tables_dir: str, checkpoint: str) -> DataFrame:
    return TP.read_stream(
        spark,
        _landed_topic(tables_dir),
        start="earliest",
        checkpoint=checkpoint,
        min_partitions=_decode_partitions(spark, tables_dir),
    )


def _card_txns_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{tables_dir.rstrip('/')}/card_txns.parquet"
    reader = spark.readStream.schema(S.TRANSACTION_SCHEMA).option("maxFileAge", TP.FILE_TOPIC_MAX_AGE)
    return reader.parquet(TP.stream_path(path))


def stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribe to the landed topic from the earliest record and land every record once."""
    area = work_area(spark, "stream_source")
    records = TP.read_stream(spark, _landed_topic(tables_dir), start="earliest", checkpoint=f"{area}/checkpoint")
    query = TB.append_stream(records, f"{area}/records", f"{area}/checkpoint", trigger=BOUNDED)
    Q.drain(query)
    return TB.read_table(spark, f"{area}/records").select(*S.TOPIC_SCHEMA.fieldNames())


def table_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append stored transactions, read as a stream, to a table with its own checkpoint."""
    area = work_area(spark, "table_sink")
    query = TB.append_stream(_card_txns_stream(spark, tables_dir), f"{area}/table", f"{area}/checkpoint", trigger=BOUNDED)
    Q.drain(query)
    return TB.read_table(spark, f"{area}/table").select(*S.TRANSACTION_COLUMNS)


def schema_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append nine columns, then all twelve: the table widens and older rows read null."""
    area = work_area(spark, "schema_evolution")
    txns = _card_txns(spark, tables_dir)
    return TB.widen_by_appends(
        spark,
        [txns.select(*S.TRANSACTION_COLUMNS[:9]), txns.select(*S.TRANSACTION_COLUMNS)],
        f"{area}/table",
        columns=S.TRANSACTION_COLUMNS,
    )


def partitioned_table_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write stored transactions partitioned by UTC event date and read them back."""
    area = work_area(spark, "partitioned_table_sink")
    TB.write_by_event_date(_card_txns(spark, tables_dir), f"{area}/table")
    return TB.read_by_event_date(spark, f"{area}/table", S.TRANSACTION_SCHEMA)


# Expected results for the table sinks over card_txns, as DuckDB SQL.
TABLE_SINK_SQL = "SELECT * FROM card_txns"

SCHEMA_EVOLUTION_SQL = """
SELECT transaction_id, user_id, amount, currency, merchant_id, merchant_category, country, city,
       "timestamp", CAST(NULL AS BOOLEAN) AS is_fraud, CAST(NULL AS VARCHAR) AS fraud_type,
       CAST(NULL AS DOUBLE) AS user_avg_amount
FROM card_txns
UNION ALL
SELECT * FROM card_txns
"""

PARTITIONED_TABLE_SINK_SQL = """
SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date FROM card_txns
"""


def dead_letter_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish dead-letter envelopes of the landed topic, as a stream, to a dead-letter topic."""
    area = work_area(spark, "dead_letter_sink")
    dlq = TP.Topic(name=S.DEFAULT_DLQ_TOPIC, format="files", path=f"{area}/topic")
    records = _landed_stream(spark, tables_dir, f"{area}/checkpoint")
    query = TP.publish_stream(Q.dead_letter_stream(records), dlq, f"{area}/checkpoint", trigger=BOUNDED)
    Q.drain(query)
    return TP.read_back(spark, dlq).select("key", "value", "topic")


def keyed_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish encoded stored transactions keyed by user and read the topic back."""
    area = work_area(spark, "keyed_publish")
    topic = TP.Topic(format="files", path=f"{area}/topic")
    TP.publish(REC.encode_transactions(_card_txns(spark, tables_dir)), topic)
    return TP.read_back(spark, topic).select("key", "value", "partition")


def publish_card_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine rows that break the producer contract and publish the rest keyed by user."""
    area = work_area(spark, "publish_card_transactions")
    topic = TP.Topic(format="files", path=f"{area}/topic")
    accepted, rejected = REC.split_conformed(REC.conform_transactions(_card_txns(spark, tables_dir)))
    TB.append_batch(rejected, f"{area}/quarantine")
    TP.publish(REC.encode_transactions(accepted), topic)
    return TP.read_back(spark, topic).select("key", "value")


# The monitoring job, bounded and streaming.


def _monitor_layout(area: str) -> tuple[M.Outputs, M.Checkpoints]:
    outputs = M.Outputs(
        transactions=f"{area}/tables/transactions",
        velocity_alerts=f"{area}/tables/velocity_alerts",
        unified_alerts=f"{area}/tables/unified_alerts",
        dead_letters=TP.Topic(name=S.DEFAULT_DLQ_TOPIC, format="files", path=f"{area}/topics/transactions_dlq"),
    )
    checkpoints = M.Checkpoints(
        transactions=f"{area}/checkpoints/transactions",
        velocity_alerts=f"{area}/checkpoints/velocity_alerts",
        dead_letters=f"{area}/checkpoints/dlq",
        unified_alerts=f"{area}/checkpoints/unified_alerts",
    )
    return outputs, checkpoints


def fraud_monitor_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitoring job as one bounded run over the landed topic; row count per output."""
    outputs, _ = _monitor_layout(work_area(spark, "fraud_monitor_batch"))
    return M.run_batch(spark, _messages(spark, tables_dir), outputs)


def fraud_monitor_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four monitoring queries over the landed topic read as a stream; row count per output."""
    outputs, checkpoints = _monitor_layout(work_area(spark, "fraud_monitor_stream"))
    return M.run_stream_bounded(
        spark,
        _landed_topic(tables_dir),
        outputs,
        checkpoints,
        min_partitions=_decode_partitions(spark, tables_dir),
        chain=True,
    )


def _run_one(spark: SparkSession, tables_dir: str, name: str, build, sink: str = "table") -> str:
    area = work_area(spark, name)
    records = _landed_stream(spark, tables_dir, f"{area}/checkpoint")
    Q.drain(TB.append_stream(build(records), f"{area}/{sink}", f"{area}/checkpoint", trigger=BOUNDED))
    return f"{area}/{sink}"


def stream_scored_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored transactions table as appended by a streaming query over the topic."""
    path = _run_one(spark, tables_dir, "stream_scored_transactions", Q.scored_stream)
    return TB.read_table(spark, path).select(*S.DECODED_COLUMNS, *S.RULE_COLUMNS)


def stream_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-letter records published by a streaming query over the topic."""
    area = work_area(spark, "stream_dead_letters")
    dlq = TP.Topic(name=S.DEFAULT_DLQ_TOPIC, format="files", path=f"{area}/topic")
    records = _landed_stream(spark, tables_dir, f"{area}/checkpoint")
    Q.drain(TP.publish_stream(Q.dead_letter_stream(records), dlq, f"{area}/checkpoint", trigger=BOUNDED))
    return TP.read_back(spark, dlq).select("key", "value")


def stream_home_country_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The home-country check on the landed topic read as a stream, joined to the profiles."""
    profiles = _profiles(spark, tables_dir)
    path = _run_one(
        spark, tables_dir, "stream_home_country_mismatch", lambda records: Q.home_country_stream(records, profiles)
    )
    return TB.read_table(spark, path).select(
        "transaction_id", "user_id", "country", "home_country", "home_mismatch_flag"
    )


def stream_unified_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unified alert table as appended by one streaming query over the topic."""
    path = _run_one(spark, tables_dir, "stream_unified_alerts", Q.alerts_stream)
    return TB.read_table(spark, path).select(*S.ALERT_COLUMNS)


def late_data_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user window counts of a watermarked stream: only closed windows, late rows dropped."""
    path = _run_one(spark, tables_dir, "late_data_watermark", Q.windowed_count_stream)
    return TB.read_table(spark, path).select("user_id", "window_start", "window_end", "transaction_count")


def streaming_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Velocity windows appended once each, when final, by a streaming query."""
    path = _run_one(spark, tables_dir, "streaming_velocity", Q.velocity_stream)
    return TB.read_table(spark, path).select(*S.VELOCITY_COLUMNS)


# Baselines kept as streaming state.


def stream_user_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user count and mean kept as streaming state over the landed topic; final baselines."""
    area = work_area(spark, "stream_user_baseline")
    records = _landed_stream(spark, tables_dir, f"{area}/checkpoint")
    valid = REC.valid_records(REC.decode_transactions(records, fields=BL.BASELINE_FIELDS))
    Q.drain(BL.start_user_baseline(valid, f"{area}/changes", f"{area}/checkpoint", trigger=BOUNDED))
    return BL.current_baselines(spark, f"{area}/changes")


def stream_history_spike_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each arriving valid message scored against the running mean kept of its user."""
    area = work_area(spark, "stream_history_spike_rule")
    records = _landed_stream(spark, tables_dir, f"{area}/checkpoint")
    valid = REC.valid_records(REC.decode_transactions(records, fields=BL.HISTORY_FIELDS))
    Q.drain(BL.start_history_spikes(valid, f"{area}/table", f"{area}/baselines", f"{area}/checkpoint", trigger=BOUNDED))
    return TB.read_table(spark, f"{area}/table").select(
        "transaction_id", "user_id", "timestamp", "amount", "history_avg_amount", "history_spike_flag"
    )


# Reviews of the rules and their alerts over stored transactions.


def velocity_by_card_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """More than five transactions of a user in any 5 minutes, by windows starting every minute."""
    return V.velocity_rule(_card_txns(spark, tables_dir), slide="1 minute")


def evaluate_rule_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the current and stricter rule settings flag, and how much labelled fraud they catch."""
    return RV.evaluate_rule_settings(_card_txns(spark, tables_dir))


def fraud_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerted transactions of a user at most 30 minutes apart, as one case each."""
    return RV.fraud_cases(_card_txns(spark, tables_dir))


def merchant_alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of all rules per merchant and category."""
    return RV.merchant_alert_summary(_card_txns(spark, tables_dir))


# Histories and bank reports: what a user did before, and what came out later.


def _fraud_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fraud_reports")


def last_normal_before_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flagged transaction beside the user's last unflagged one before it."""
    return E.last_normal_before_alert(_card_txns(spark, tables_dir))


def card_testing_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges above 1000 that follow three or more small ones within an hour."""
    return E.card_testing_sequences(_card_txns(spark, tables_dir))


def transaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of history features, one row per transaction."""
    found = E.transaction_features(_card_txns(spark, tables_dir))
    return TB.append_run(found, f"{work_area(spark, 'transaction_features')}/transaction_features")


def compromised_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants scored by how many of their visitors are defrauded afterwards."""
    return RP.compromised_merchants(_card_txns(spark, tables_dir), _fraud_reports(spark, tables_dir))


def fraud_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts tied together by the devices of reported fraud."""
    return RP.fraud_rings(_card_txns(spark, tables_dir), _fraud_reports(spark, tables_dir), Stages(spark, "fraud_rings"))


def fraud_score_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions from 12 June 2025 on, scored by what earlier fraud reports taught."""
    profiles = _profiles(spark, tables_dir)
    return SC.fraud_scores(_card_txns(spark, tables_dir), _fraud_reports(spark, tables_dir), profiles)


def monitoring_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the hourly table that the monitoring dashboard reads."""
    found = DB.hourly_figures(_messages(spark, tables_dir), Stages(spark, "hourly_figures"))
    return TB.append_run(found, f"{work_area(spark, 'monitoring_dashboard')}/hourly_figures")


def alert_outcomes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of the landed topic matched with the bank reports of the week after, both as streams."""
    reader = spark.readStream.schema(_fraud_reports(spark, tables_dir).schema).option("maxFileAge", TP.FILE_TOPIC_MAX_AGE)
    reports = reader.parquet(TP.stream_path(f"{tables_dir.rstrip('/')}/fraud_reports.parquet"))
    path = _run_one(spark, tables_dir, "alert_outcomes_stream", lambda records: OC.answered_alerts(records, reports))
    return TB.read_table(spark, path).select(
        "transaction_id", "user_id", "rule_name", "alerted_at", "report_id", "outcome", "reported_at"
    )


def stream_transactions_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored transactions table as a stream appends it when producers' retries are left out."""
    path = _run_one(spark, tables_dir, "stream_transactions_once", OC.first_arrivals)
    return TB.read_table(spark, path).select(*S.DECODED_COLUMNS, *S.RULE_COLUMNS, "arrived_at")


def amount_quantile_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions above the 99.9th percentile of their category, by sketches written per day."""
    txns = _card_txns(spark, tables_dir)
    sketches = Stages(spark, "amount_quantile_rule").keep("daily_sketches", QU.daily_amount_sketches(txns))
    return QU.amount_quantile_rule(txns, QU.amount_limits(sketches))


def decayed_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with the user's activity before them, fading by half every ten minutes."""
    return E.decayed_velocity(_card_txns(spark, tables_dir))


def heavy_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who send a hundredth or more of an hour's messages."""
    return DB.heavy_senders(_messages(spark, tables_dir))


def user_sessions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of each user's messages, appended once each by a streaming query."""
    path = _run_one(spark, tables_dir, "user_sessions_stream", Q.sessions_stream)
    return TB.read_table(spark, path).select("user_id", "first_at", "last_at", "messages", "total_amount")


# Upkeep: mending tables after the streams have run.


def refresh_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the profile table anew with averages and home countries from stored transactions."""
    merged = P.refreshed_profiles(_card_txns(spark, tables_dir), _profiles(spark, tables_dir))
    return TB.append_run(merged, f"{work_area(spark, 'refresh_user_profiles')}/user_profiles")


def transactions_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scored row per landed transaction; later messages that contradict it are set aside."""
    area = work_area(spark, "transactions_once")
    messages = _messages(spark, tables_dir)
    once = TB.append_run(LD.transactions_once(messages), f"{area}/transactions")
    TB.append_batch(LD.later_messages(messages, once), f"{area}/set_aside")
    return once.select(*S.DECODED_COLUMNS, *S.RULE_COLUMNS, "messages", "conflicting")


def recover_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the transactions found in dead letters, park the other letters, and return the former."""
    area = work_area(spark, "recover_dead_letters")
    read = TB.append_run(LD.recover_rejected(dead_letter_envelope(spark, tables_dir)), f"{area}/read")
    recovered = read.select(F.inline("found"), "raw_message")
    TP.publish(REC.encode_transactions(recovered), TP.Topic(format="files", path=f"{area}/topic"))
    TB.append_batch(read.where(F.size("found") == 0).select("raw_message"), f"{area}/parked")
    return recovered


def reconcile_velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count velocity as a stream, then mend its windows and add the alerts it missed."""
    area = work_area(spark, "reconcile_velocity_alerts")
    streamed = streaming_velocity(spark, tables_dir)
    TB.append_batch(A.velocity_alerts(streamed), f"{area}/unified_alerts")
    mended = V.mended_windows(velocity_from_messages(spark, tables_dir), streamed)
    mended = TB.append_run(mended, f"{area}/velocity_alerts")
    alerts = TB.read_table(spark, f"{area}/unified_alerts", schema=S.ALERT_SCHEMA)
    TB.append_batch(A.missing_velocity_alerts(mended, alerts), f"{area}/unified_alerts")
    return mended


# Load-test data shaped like the stored tables: as many rows, over the same time span.

LOAD_USERS = 100
LOAD_SEED = 42


def _load_shape(spark: SparkSession, tables_dir: str, table: str, time_column: str):
    stats = read_table(spark, tables_dir, table).agg(
        F.count(F.lit(1)).alias("n"), F.min(time_column).alias("lo"), F.max(time_column).alias("hi")
    ).collect()[0]
    lo, hi = stats["lo"], stats["hi"]
    if lo is None or hi is None or hi <= lo:
        return stats["n"], {}
    return stats["n"], {"start": lo, "end": hi}


def synthetic_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many synthetic user profiles as the profile table holds rows."""
    n = read_table(spark, tables_dir, "user_profiles").count()
    return SY.synthetic_profiles(spark, n, LOAD_SEED).drop("profile_index")


def synthetic_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many synthetic transactions as the stored table holds, from 100 synthetic users."""
    n, span = _load_shape(spark, tables_dir, "card_txns", "timestamp")
    profiles = SY.synthetic_profiles(spark, LOAD_USERS, LOAD_SEED)
    return SY.synthetic_transactions(
        spark, profiles, read_table(spark, tables_dir, "country_cities"), n, LOAD_SEED, **span
    )


def generate_load_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic users and transactions, as many as the landed topic holds, published keyed by user."""
    area = work_area(spark, "generate_load_transactions")
    n, span = _load_shape(spark, tables_dir, "tx_messages", "timestamp")
    profiles = SY.synthetic_profiles(spark, LOAD_USERS, LOAD_SEED)
    txns = SY.synthetic_transactions(
        spark, profiles, read_table(spark, tables_dir, "country_cities"), n, LOAD_SEED, **span
    )
    topic = TP.Topic(format="files", path=f"{area}/topic")
    TP.publish(REC.encode_transactions(txns), topic)
    return TP.read_back(spark, topic).select("key", "value")
