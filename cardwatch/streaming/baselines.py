"""Per-user amount baselines kept as streaming state.

* :func:`start_user_baseline` keeps each user's count and mean of usable amounts as a
  streaming aggregation (state in the checkpoint). Every micro-batch appends the users it
  changed, tagged with the batch id, to a change table; the current baseline is the
  latest change per user (:func:`current_baselines`). Each batch goes to its own folder,
  which a replayed batch writes anew with the same rows, so replays neither lose nor
  duplicate changes. :func:`compact_baselines` folds the changes into a snapshot so
  reads stay cheap on long-running streams.
* :func:`start_history_spikes` scores each arriving transaction against the mean of the
  same user's earlier transactions. Every micro-batch is scored by the operator for stored
  transactions, on top of the baselines that earlier batches left in such a change table,
  so a user with a large part of a batch is spread over tasks. Within a micro-batch event
  time decides what is earlier, and rows sharing a timestamp do not see each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch import schema as S
from cardwatch.operators.profiles import history_spike_rule, usable_amount, user_amount_baseline

BASELINE_COLUMNS = ["user_id", "txn_count", "avg_amount"]
# Decoded fields each state query needs (the id routes the message).
BASELINE_FIELDS = ("transaction_id", "user_id", "amount")
HISTORY_FIELDS = ("transaction_id", "user_id", "timestamp", "amount")


def baseline_updates(valid: DataFrame) -> DataFrame:
    """Streaming per-user count and mean of usable amounts (null users left out)."""
    amount = usable_amount(F.col("amount"))
    return (
        valid.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(amount).alias("txn_count"), F.avg(amount).alias("avg_amount"))
    )


def start_user_baseline(
    valid: DataFrame, changes_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep per-user baselines as state; append each batch's changed users to ``changes_path``."""

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_path}/batch_id={batch_id}")

    writer = (
        baseline_updates(valid)
        .writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _latest(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy("user_id").agg(F.max_by(F.struct("txn_count", "avg_amount"), F.col("batch_id")).alias("b"))
    return latest.select("user_id", "b.txn_count", "b.avg_amount")


def current_baselines(
    spark: SparkSession, changes_path: str, snapshot_path: str | None = None, before: int | None = None
) -> DataFrame:
    """The latest baseline of every user from the change table, or the one ``before`` a batch.

    With a snapshot from :func:`compact_baselines`, only change batches newer than the
    snapshot are read (the batch folders are pruned) and folded onto it.
    """
    changes = spark.read.parquet(changes_path)
    if before is not None:
        changes = changes.where(F.col("batch_id") < before)
    if snapshot_path is None:
        return _latest(changes)
    snapshots = spark.read.parquet(snapshot_path)
    if before is not None:
        snapshots = snapshots.where(F.col("as_of_batch") < before)
    as_of = snapshots.agg(F.max("as_of_batch")).collect()[0][0]
    if as_of is None:
        return _latest(changes)
    snapshot = snapshots.where(F.col("as_of_batch") == F.lit(as_of))
    folded = snapshot.select("user_id", "txn_count", "avg_amount", F.col("as_of_batch").alias("batch_id"))
    newer = changes.where(F.col("batch_id") > F.lit(as_of))
    return _latest(folded.unionByName(newer.select("user_id", "txn_count", "avg_amount", "batch_id")))


def compact_baselines(spark: SparkSession, changes_path: str, snapshot_path: str) -> int:
    """Fold the change table into a snapshot of current baselines; returns the batch it is as of.

    Each snapshot goes to its own ``as_of_batch=N`` folder, written once; readers use the
    newest. Nothing is deleted, so older change folders stay available for audit.
    """
    as_of = spark.read.parquet(changes_path).agg(F.max("batch_id")).collect()[0][0]
    has_snapshot = _has_rows(spark, snapshot_path)
    if has_snapshot and spark.read.parquet(snapshot_path).agg(F.max("as_of_batch")).collect()[0][0] == as_of:
        return int(as_of)
    current = current_baselines(spark, changes_path, snapshot_path if has_snapshot else None)
    current.write.mode("overwrite").parquet(f"{snapshot_path}/as_of_batch={as_of}")
    return int(as_of)


def _has_rows(spark: SparkSession, path: str) -> bool:
    try:
        return bool(spark.read.parquet(path).limit(1).count())
    except Exception:
        return False


def _added(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """Baselines of the users in ``new``, with what was known of them before."""
    held = earlier.toDF("_user", "_count", "_avg")
    joined = new.join(held, F.col("user_id") == F.col("_user"), "left")

    def total(count: str, avg: str):
        return F.coalesce(F.col(count) * F.col(avg), F.lit(0.0))

    count = F.col("txn_count") + F.coalesce("_count", F.lit(0))
    mean = F.try_divide(total("txn_count", "avg_amount") + total("_count", "_avg"), count)
    return joined.select("user_id", count.alias("txn_count"), mean.alias("avg_amount"))


def _held_before(spark: SparkSession, baselines_path: str, batch_id: int, since: int) -> DataFrame:
    """Baselines that batches before ``batch_id`` left: the snapshot at ``since`` and the changes after it.

    Only these folders are listed and read, however long the stream has been running.
    """
    parts = []
    if since > 0:
        try:
            snapshot = spark.read.parquet(f"{baselines_path}.snapshots/{since}")
            parts.append(snapshot.withColumn("batch_id", F.lit(since - 1)))
        except AnalysisException:  # the stream began before there were snapshots
            since = 0
    changed = [f"{baselines_path}/batch_id={k}" for k in range(max(since, 0), batch_id)]
    if changed:
        parts.append(spark.read.option("basePath", baselines_path).parquet(*changed))
    return _latest(reduce(DataFrame.unionByName, parts))


def start_history_spikes(
    valid: DataFrame,
    path: str,
    baselines_path: str,
    checkpoint: str,
    multiplier: float = S.DEFAULT_SPIKE_MULTIPLIER,
    trigger: dict | None = None,
    snapshot_every: int = 50,
) -> StreamingQuery:
    """Append each micro-batch to ``path``, scored against its users' earlier transactions.

    Rows have ``transaction_id, user_id, timestamp, amount, history_avg_amount,
    history_spike_flag``. A replayed batch sees the baselines it saw before and writes its
    rows and baselines anew. Every ``snapshot_every`` batches the baselines so far are folded
    into a snapshot beside ``baselines_path``, so a batch reads that and few changes.
    """

    def score(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = user_amount_baseline(batch.where(F.col("timestamp").isNotNull()))
        earlier = None
        if batch_id > 0:
            spark, since = batch.sparkSession, batch_id // snapshot_every * snapshot_every
            if since == batch_id:
                folded = _held_before(spark, baselines_path, batch_id, since - snapshot_every)
                folded.write.mode("overwrite").parquet(f"{baselines_path}.snapshots/{since}")
            earlier = _held_before(spark, baselines_path, batch_id, since)
            new = _added(earlier, new)
        scored = history_spike_rule(batch, multiplier, earlier=earlier)
        scored.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        new.write.mode("overwrite").parquet(f"{baselines_path}/batch_id={batch_id}")
        batch.unpersist()

    rows = valid.select("transaction_id", "user_id", "timestamp", "amount")
    writer = rows.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
