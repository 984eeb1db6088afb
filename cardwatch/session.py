"""Table loading and the shared work area for written tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _context(spark: SparkSession):
    """The SparkContext where the session has one (not with Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a local master that names none, as in tests, a fresh folder is made and set as
    the session's checkpoint folder so later calls agree.
    """
    sc = _context(spark)
    if sc is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        return root.rstrip("/")
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardwatch-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def cores(spark: SparkSession) -> int | None:
    """Task slots of the cluster, where the session can tell."""
    sc = _context(spark)
    return None if sc is None else sc.defaultParallelism


def work_area(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def scan_partitions(df: DataFrame) -> int | None:
    """Number of partitions a bounded frame is read in (planning only, no job), if known."""
    try:
        return df.rdd.getNumPartitions()
    except Exception:
        return None


def spread(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Hash-spread a bounded frame over the cluster's cores when its scan cannot be split.

    A table stored as one unsplittable file is read by a single task; CPU-heavy work on
    it (JSON decoding) then runs on one core. Frames that already arrive in at least as
    many partitions as there are cores are returned unchanged, so large inputs are never
    shuffled for this. ``keys`` should spread rows evenly (e.g. topic partition and offset).
    """
    target = partitions or cores(df.sparkSession)
    current = scan_partitions(df)
    if target is None or current is None or current >= target:
        return df
    return df.repartition(target, *[F.col(k) for k in keys])
