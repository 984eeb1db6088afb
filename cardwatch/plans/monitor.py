"""The monitoring job: decode, divert bad messages, score, count velocity, write four outputs.

Two ways to run it over the same operators:

* :func:`run_batch` processes a bounded landed topic in one run. The expensive JSON
  decode of every message happens once, for the scored ``transactions`` table; the
  dead-letter branch routes with a one-field parse; velocity windows and alerts are then
  computed from the written table, reading only the columns they need. Independent
  outputs are written by concurrent jobs.
* :func:`start_stream` starts four streaming queries, one checkpoint each, so each output
  recovers on its own after a failure or restart. By default every query subscribes to
  the topic itself. With ``chain=True`` only the scored-transactions and dead-letter
  queries read the topic; velocity streams from the scored table, and alerts from the
  scored and the velocity table. Windows are then counted once, and each velocity alert
  has its row in the velocity table.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardwatch import schema as S
from cardwatch.operators import alerts as A
from cardwatch.operators import records as REC
from cardwatch.operators import rules as R
from cardwatch.operators import velocity as V
from cardwatch.sources import tables as TB
from cardwatch.sources import topic as TP
from cardwatch.streaming import queries as Q

OUTPUT_NAMES = ("transactions", "transactions_dlq", "velocity_alerts", "unified_alerts")


@dataclass(frozen=True)
class Parameters:
    """Rule parameters of the monitoring job, with the monitoring defaults."""

    amount_threshold: float = S.DEFAULT_AMOUNT_THRESHOLD
    risk_countries: Sequence[str] | None = None
    spike_multiplier: float = S.DEFAULT_SPIKE_MULTIPLIER
    velocity_threshold: int = S.DEFAULT_VELOCITY_THRESHOLD
    velocity_window: str = S.DEFAULT_VELOCITY_WINDOW
    watermark_delay: str = S.DEFAULT_WATERMARK_DELAY

    def rules(self) -> list[R.Rule]:
        return R.default_rules(self.amount_threshold, self.risk_countries, self.spike_multiplier)

    def window_settings(self) -> dict[str, str]:
        """What the state of the velocity windows depends on."""
        return {"window": self.velocity_window, "grouping": "user_id"}


@dataclass(frozen=True)
class Outputs:
    """Where the four outputs go: three tables and the dead-letter topic."""

    transactions: str
    velocity_alerts: str
    unified_alerts: str
    dead_letters: TP.Topic
    format: str = "parquet"


@dataclass(frozen=True)
class Checkpoints:
    """One checkpoint per streaming output; they must all differ."""

    transactions: str
    velocity_alerts: str
    dead_letters: str
    unified_alerts: str

    def validate(self) -> None:
        paths = [p.rstrip("/") for p in (self.transactions, self.velocity_alerts, self.dead_letters, self.unified_alerts)]
        for i, a in enumerate(paths):
            for b in paths[i + 1 :]:
                if a == b or a.startswith(b + "/") or b.startswith(a + "/"):
                    raise ValueError(f"streaming outputs may not share a checkpoint: {a!r} and {b!r}")


def _concurrently(*steps) -> list:
    """Results of independent Spark jobs run from separate threads; re-raises the first failure."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        return [future.result() for future in [pool.submit(step) for step in steps]]


def run_batch(
    spark: SparkSession,
    messages: DataFrame,
    outputs: Outputs,
    params: Parameters = Parameters(),
) -> DataFrame:
    """Run the whole job once over bounded records; return each output's row count after the run.

    The scored table and the dead letters are written concurrently, both from the messages.
    Velocity windows are then counted once, from the scored rows that this run wrote, and
    the alerts come from both. Rows of earlier runs stay and raise nothing again.

    Outputs are appended. Lost executors are recovered by Spark within the run; a run
    whose driver failed part-way is repeated on fresh output paths.
    """
    rules = params.rules()

    def scored() -> DataFrame:
        decoded = REC.decode_transactions(messages)
        return TB.append_run(R.apply_rules(REC.valid_records(decoded), rules), outputs.transactions, outputs.format)

    def dead_letters() -> None:
        envelopes = REC.dead_letter_envelope(REC.rejected_messages(messages))
        TP.publish(envelopes.select(F.lit(None).cast("string").alias("key"), "value"), outputs.dead_letters)

    table, _ = _concurrently(scored, dead_letters)
    velocity = V.velocity_rule(
        table.select("user_id", "timestamp"),
        threshold=params.velocity_threshold,
        duration=params.velocity_window,
    )
    velocity = TB.append_run(velocity, outputs.velocity_alerts, outputs.format)
    flags = ["transaction_id", "user_id"] + [r.flag_column for r in rules]
    TB.append_batch(A.unified_alerts(table.select(*flags), velocity, rules), outputs.unified_alerts, outputs.format)
    return output_counts(spark, outputs)


def output_counts(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """``output, row_count`` for the four outputs as they stand."""
    parts = [
        TB.read_table(spark, outputs.transactions, outputs.format, SCORED_SCHEMA),
        TP.read_batch(spark, outputs.dead_letters),
        TB.read_table(spark, outputs.velocity_alerts, outputs.format, S.VELOCITY_SCHEMA),
        TB.read_table(spark, outputs.unified_alerts, outputs.format, S.ALERT_SCHEMA),
    ]
    counts = None
    for name, part in zip(OUTPUT_NAMES, parts):
        row = part.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("output"), "row_count")
        counts = row if counts is None else counts.unionByName(row)
    return counts


SCORED_SCHEMA = T.StructType(
    list(S.TRANSACTION_SCHEMA.fields)
    + [T.StructField(S.RAW_VALUE, T.StringType())]
    + [
        T.StructField(name, T.BooleanType() if name.endswith("_flag") else T.StringType())
        for name in S.RULE_COLUMNS
    ]
)


def _appended(spark: SparkSession, table: str, checkpoint: str, format: str, schema: T.StructType) -> DataFrame:
    """What the query with this checkpoint appends to a table, read as a stream of its commits."""
    if format != "parquet":
        return spark.readStream.format(format).load(table)
    part = TB.stream_part(table, checkpoint)
    return spark.readStream.schema(schema).option("maxFileAge", TP.FILE_TOPIC_MAX_AGE).parquet(part)


def start_stream(
    spark: SparkSession,
    source: TP.Topic,
    outputs: Outputs,
    checkpoints: Checkpoints,
    params: Parameters = Parameters(),
    start: str = "latest",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
    chain: bool = False,
) -> dict[str, StreamingQuery]:
    """Start the four monitoring queries, each with its own checkpoint.

    With ``chain=True`` only the scored-transactions and dead-letter queries are started
    here; the velocity and alert queries read the scored table and are started with
    :func:`start_downstream` (live: right away, they pick up rows as the table commits;
    bounded runs: after the upstream queries have drained).
    """
    checkpoints.validate()

    def records(checkpoint: str) -> DataFrame:
        return TP.read_stream(spark, source, start, checkpoint, max_files_per_trigger, min_partitions)

    p = params
    queries = {
        "transactions": TB.append_stream(
            Q.scored_stream(records(checkpoints.transactions), p.amount_threshold, p.risk_countries, p.spike_multiplier),
            outputs.transactions,
            checkpoints.transactions,
            outputs.format,
            trigger=trigger,
        ),
        "transactions_dlq": TP.publish_stream(
            Q.dead_letter_stream(records(checkpoints.dead_letters)),
            outputs.dead_letters,
            checkpoints.dead_letters,
            trigger=trigger,
        ),
    }
    if chain:
        return queries
    queries["velocity_alerts"] = TB.append_stream(
        Q.velocity_stream(records(checkpoints.velocity_alerts), p.velocity_threshold, p.velocity_window, p.watermark_delay),
        outputs.velocity_alerts,
        checkpoints.velocity_alerts,
        outputs.format,
        trigger=trigger,
        settings=p.window_settings(),
    )
    queries["unified_alerts"] = TB.append_stream(
        Q.alerts_stream(
            records(checkpoints.unified_alerts),
            p.amount_threshold,
            p.risk_countries,
            p.spike_multiplier,
            p.velocity_threshold,
            p.velocity_window,
            p.watermark_delay,
        ),
        outputs.unified_alerts,
        checkpoints.unified_alerts,
        outputs.format,
        trigger=trigger,
        settings=p.window_settings(),
    )
    return queries


def start_downstream(
    spark: SparkSession,
    outputs: Outputs,
    checkpoints: Checkpoints,
    params: Parameters = Parameters(),
    trigger: dict | None = None,
) -> dict[str, StreamingQuery]:
    """Velocity and alert queries streaming from the written tables (the chained layout).

    Only the velocity query keeps windows. A bounded one is drained before the alerts start,
    so they see every window it wrote.
    """
    checkpoints.validate()
    rules = params.rules()

    def scored() -> DataFrame:
        return _appended(spark, outputs.transactions, checkpoints.transactions, outputs.format, SCORED_SCHEMA)

    windows = V.velocity_rule(
        scored().select("user_id", "timestamp"),
        threshold=params.velocity_threshold,
        duration=params.velocity_window,
        delay=params.watermark_delay,
    )
    velocity = TB.append_stream(
        windows,
        outputs.velocity_alerts,
        checkpoints.velocity_alerts,
        outputs.format,
        trigger=trigger,
        settings=params.window_settings(),
    )
    if trigger and trigger.get("availableNow"):
        Q.drain(velocity)
    alerts = A.unified_alerts(
        scored().select("transaction_id", "user_id", *[r.flag_column for r in rules]),
        _appended(spark, outputs.velocity_alerts, checkpoints.velocity_alerts, outputs.format, S.VELOCITY_SCHEMA),
        rules,
    )
    unified = TB.append_stream(
        alerts, outputs.unified_alerts, checkpoints.unified_alerts, outputs.format, trigger=trigger
    )
    return {"velocity_alerts": velocity, "unified_alerts": unified}


def run_stream_bounded(
    spark: SparkSession,
    source: TP.Topic,
    outputs: Outputs,
    checkpoints: Checkpoints,
    params: Parameters = Parameters(),
    start: str = "earliest",
    min_partitions: int | None = None,
    chain: bool = True,
) -> DataFrame:
    """Process what the topic holds with the streaming queries and stop; row count per output.

    Chained, the topic queries drain first and the table-fed queries then drain in turn;
    restarting on the same checkpoints continues where each query stopped.
    """
    bounded = {"availableNow": True}
    first = start_stream(
        spark, source, outputs, checkpoints, params, start, bounded, min_partitions=min_partitions, chain=chain
    )
    Q.drain(*first.values())
    if chain:
        Q.drain(*start_downstream(spark, outputs, checkpoints, params, bounded).values())
    return output_counts(spark, outputs)


def await_any(spark: SparkSession) -> None:
    """Block until any monitoring query stops, as a long-running service does."""
    spark.streams.awaitAnyTermination()
