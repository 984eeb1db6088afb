"""Result tables: appending streams and batches, widening schemas, partitioning by date.

Tables are addressed by path and format. Delta tables get ``mergeSchema`` on write; for
Parquet the widened schema is reconciled on read (``mergeSchema``), so both let an
append with added columns widen a table while older rows read those columns as null.
A streaming append keeps its own checkpoint and is exactly-once per query: in a Parquet
table each stream has a part of its own, with its own commit log, so streams and bounded
appends never hide each other's rows. Read such tables with :func:`read_table`.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardwatch.functions.time import utc_date
from cardwatch.session import work_area


PARTS = "_parts"


def stream_part(path: str, checkpoint: str) -> str:
    """The part of a Parquet table that the stream with this checkpoint appends to."""
    writer = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]
    return f"{path.rstrip('/')}/{PARTS}/stream-{writer}"


def _hold_settings(spark: SparkSession, checkpoint: str, settings: dict[str, str]) -> None:
    """Keep settings next to a checkpoint at the first start; raise ValueError if they change."""
    path = checkpoint.rstrip("/") + ".settings"
    try:
        held = {r["name"]: r["value"] for r in spark.read.schema("name string, value string").parquet(path).collect()}
    except AnalysisException:
        held = {}
    if not held:
        spark.createDataFrame([*settings.items()], "name string, value string").coalesce(1).write.mode("overwrite").parquet(path)
    elif held != settings:
        raise ValueError(f"checkpoint {checkpoint!r} was started with {held}, not {settings}; use a new checkpoint")


def append_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    format: str = "parquet",
    mode: str = "append",
    partition_by: Sequence[str] = (),
    trigger: dict | None = None,
    query_name: str | None = None,
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming append of ``df`` to the table at ``path`` with its own checkpoint.

    ``settings`` are those that shape the query's state, such as a window length. A restart
    with others is refused, since old and new state would mix in one table.
    """
    if mode != "append":
        raise ValueError("result tables are append-only")
    if settings:
        _hold_settings(df.sparkSession, checkpoint, settings)
    writer = df.writeStream.format(format).outputMode(mode).option("checkpointLocation", checkpoint)
    if format == "delta":
        writer = writer.option("mergeSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(stream_part(path, checkpoint) if format == "parquet" else path)


def append_batch(df: DataFrame, path: str, format: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Append a bounded frame to the table at ``path``; added columns widen the table."""
    writer = df.write.format(format).mode("append")
    if format == "delta":
        writer = writer.option("mergeSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_run(df: DataFrame, path: str, format: str = "parquet") -> DataFrame:
    """Append a bounded frame and return just the rows appended, as written."""
    spark = df.sparkSession
    part = f"{path.rstrip('/')}/{PARTS}/run-{uuid.uuid4().hex}" if format == "parquet" else work_area(spark, "appended")
    df.write.parquet(part)
    written = spark.read.schema(df.schema).parquet(part)
    if format != "parquet":
        append_batch(written, path, format)
    return written


def _parts(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """Parts of a table written by bounded runs, and by streams."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{PARTS}")
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(folder):
        return [], []
    names = sorted(f.getPath().getName() for f in files.listStatus(folder))
    full = [f"{path.rstrip('/')}/{PARTS}/{n}" for n in names]
    return [f for f, n in zip(full, names) if n.startswith("run-")], [f for f, n in zip(full, names) if n.startswith("stream-")]


def read_table(spark: SparkSession, path: str, format: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Read a result table with its widened schema, whoever appended to it.

    With a ``schema``, a Parquet table that holds no rows yet reads as empty.
    """
    if format != "parquet":
        return spark.read.format(format).load(path)
    runs, streams = _parts(spark, path)
    table = None
    for paths in [[path], runs, *[[s] for s in streams]]:
        if not paths:
            continue
        try:
            reader = spark.read.schema(schema) if schema is not None else spark.read.option("mergeSchema", "true")
            part = reader.parquet(*paths)
        except AnalysisException as error:
            if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
                raise
            continue  # nothing written there yet
        table = part if table is None else table.unionByName(part, allowMissingColumns=True)
    if table is None and schema is not None:
        return spark.createDataFrame([], schema)
    if table is None:
        raise FileNotFoundError(f"no table at {path}")
    return table


def widen_by_appends(
    spark: SparkSession, batches: Sequence[DataFrame], path: str, format: str = "parquet", columns: Sequence[str] | None = None
) -> DataFrame:
    """Append each frame in turn and read the table back with the widened schema.

    ``columns`` fixes the read-back column order; missing values read as null.
    """
    for batch in batches:
        append_batch(batch, path, format)
    table = read_table(spark, path, format)
    if columns is not None:
        table = table.select(*[F.col(c) if c in table.columns else F.lit(None).alias(c) for c in columns])
    return table


def with_event_date(df: DataFrame, time_column: str = "timestamp", date_column: str = "event_date") -> DataFrame:
    """Add the UTC calendar date of the event time; a null time gives a null date."""
    return df.withColumn(date_column, utc_date(F.col(time_column)))


def write_by_event_date(
    df: DataFrame, path: str, format: str = "parquet", time_column: str = "timestamp", date_column: str = "event_date"
) -> None:
    """Append rows to a table partitioned by event date, one folder per date."""
    dated = with_event_date(df, time_column, date_column)
    # One writer per date, or a few where a date is large, so files stay few.
    append_batch(dated.hint("rebalance", date_column), path, format, partition_by=[date_column])


def stream_by_event_date(
    df: DataFrame, path: str, checkpoint: str, format: str = "parquet", time_column: str = "timestamp", **kwargs
) -> StreamingQuery:
    """Streaming variant of :func:`write_by_event_date`."""
    return append_stream(
        with_event_date(df, time_column), path, checkpoint, format, partition_by=["event_date"], **kwargs
    )


def read_by_event_date(spark: SparkSession, path: str, data_schema: T.StructType, format: str = "parquet") -> DataFrame:
    """Read a date-partitioned table with ``event_date`` typed as a date; date filters prune folders."""
    schema = T.StructType(list(data_schema.fields) + [T.StructField("event_date", T.DateType())])
    return read_table(spark, path, format, schema)
