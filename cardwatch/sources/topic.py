"""Message topics: subscribe as a stream and publish keyed records.

A topic is addressed by a :class:`Topic`. With ``format="kafka"`` the Kafka connector is
used with the options below; with ``format="files"`` a folder of Parquet record files in
the Kafka record shape (``key, value, topic, partition, offset, timestamp,
timestampType``) stands in for the topic, which is how landed topics are stored and how
this package runs where no broker is reachable. The same operators consume both.

Subscribing starts at the latest offset by default and does not fail when records were
removed before they were read; a restarted query resumes from its checkpoint whatever
the start option says. Publishing keys each record by user so that one user's records
share a partition, waits for all replicas and retries failed sends three times.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch import schema as S

# Age limit of record files in a file-backed topic (effectively none).
FILE_TOPIC_MAX_AGE = "36500d"

# Producer settings of the monitoring contract: acknowledgement from all replicas, 3 retries.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3"}


@dataclass(frozen=True)
class Topic:
    """Where a topic lives: its name, transport and transport options."""

    name: str = S.DEFAULT_TOPIC
    format: str = "kafka"
    path: str | None = None
    options: dict = field(default_factory=dict)
    partitions: int = 8

    def __post_init__(self):
        if self.format not in ("kafka", "files"):
            raise ValueError(f"unknown topic format {self.format!r}")
        if self.format == "files" and not self.path:
            raise ValueError("a file-backed topic needs a path")


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder as is; a single file as a one-match glob."""
    if path.endswith(".parquet"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def _files_at_start(spark: SparkSession, topic: Topic, checkpoint: str) -> DataFrame:
    """Record files that existed when a query first started, kept next to its checkpoint.

    The list ends with an empty name, so one that was cut short is told apart and redone.
    """
    marker = checkpoint.rstrip("/") + ".start"
    try:
        listed = spark.read.schema("seen string").parquet(marker)
        if listed.where("seen = ''").count():
            return listed
    except AnalysisException:
        pass
    end = spark.createDataFrame([("",)], "seen string")
    try:
        files = spark.read.schema(S.TOPIC_SCHEMA).parquet(stream_path(topic.path))
        end = files.select(F.col("_metadata.file_path").alias("seen")).distinct().union(end)
    except AnalysisException:
        pass  # no topic folder yet
    end.coalesce(1).write.mode("overwrite").parquet(marker)
    return spark.read.schema("seen string").parquet(marker)


def read_stream(
    spark: SparkSession,
    topic: Topic,
    start: str = "latest",
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to a topic as a stream of Kafka-shaped records.

    ``start`` is 'latest' (records added after the query first started) or 'earliest'.
    For a file-backed topic, 'latest' needs the query's ``checkpoint`` path to remember
    which files there were when the query first started. ``min_partitions`` splits each micro-batch over at
    least that many tasks (Kafka's ``minPartitions``; a hash spread for record files).
    """
    if start not in ("latest", "earliest"):
        raise ValueError("start must be 'latest' or 'earliest'")
    if topic.format == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("subscribe", topic.name)
            .option("startingOffsets", start)
            .option("failOnDataLoss", "false")
        )
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return reader.options(**topic.options).load()
    # No record file is too old to read: the default age limit would skip landed files
    # that carry old modification times.
    reader = (
        spark.readStream.schema(S.TOPIC_SCHEMA)
        .option("ignoreMissingFiles", "true")
        .option("maxFileAge", FILE_TOPIC_MAX_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.options(**topic.options).parquet(stream_path(topic.path))
    if start == "latest":
        if checkpoint is None:
            raise ValueError("start='latest' on a file-backed topic needs the query's checkpoint path")
        seen = _files_at_start(spark, topic, checkpoint)
        records = records.select("*", F.col("_metadata.file_path").alias("seen")).join(seen, "seen", "left_anti")
    records = records.select(*S.TOPIC_SCHEMA.fieldNames())
    if min_partitions:
        records = records.repartition(min_partitions, "partition", "offset")
    return records


def read_batch(spark: SparkSession, topic: Topic) -> DataFrame:
    """Everything currently in a topic, as a bounded frame of Kafka-shaped records."""
    if topic.format == "kafka":
        return (
            spark.read.format("kafka")
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .options(**topic.options)
            .load()
        )
    return spark.read.schema(S.TOPIC_SCHEMA).parquet(stream_path(topic.path))


def partition_for(key: Column, value: Column, partitions: int) -> Column:
    """Topic partition of a record: equal non-null keys share one; unkeyed records spread by value."""
    spread = F.when(key.isNotNull(), F.hash(key)).otherwise(F.hash(value))
    return F.pmod(spread, F.lit(partitions)).cast("int")


def to_records(df: DataFrame, topic: Topic) -> DataFrame:
    """Kafka-shaped records from ``key`` and ``value`` columns (strings or bytes).

    Records are numbered within each write.
    """
    key = F.col("key").cast("binary")
    value = F.col("value").cast("binary")
    return df.select(
        key.alias("key"),
        value.alias("value"),
        F.lit(topic.name).alias("topic"),
        partition_for(key, value, topic.partitions).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish(df: DataFrame, topic: Topic) -> None:
    """Publish a bounded frame of ``key, value`` records to the topic (appended)."""
    if topic.format == "kafka":
        (
            df.select("key", "value")
            .write.format("kafka")
            .option("topic", topic.name)
            .options(**PRODUCER_OPTIONS)
            .options(**topic.options)
            .save()
        )
        return
    records = to_records(df, topic).hint("rebalance", "partition")
    records.write.mode("append").partitionBy("partition").parquet(topic.path)


def publish_stream(
    df: DataFrame,
    topic: Topic,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Publish a stream of ``key, value`` records with its own checkpoint (at-least-once)."""
    if topic.format == "kafka":
        writer = (
            df.select("key", "value")
            .writeStream.format("kafka")
            .option("topic", topic.name)
            .options(**PRODUCER_OPTIONS)
            .options(**topic.options)
        )
    else:
        writer = df.select("key", "value").writeStream.foreachBatch(lambda batch, _: publish(batch, topic))
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def read_back(spark: SparkSession, topic: Topic) -> DataFrame:
    """Published records as text: ``key, value, topic, partition``."""
    return read_batch(spark, topic).select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
    )
