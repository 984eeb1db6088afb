"""Exact k-means of integer vectors, by tables of squared differences.

Vectors are rounded down to integers, so few values occur in a dimension. Each round
tabulates, per dimension, the squared difference of every occurring value to every centroid.
A distance is then a sum of table entries, exact in 64 bits, and the result doesn't depend
on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.staging import Stages

#: Integers from here on take no part: sums of their squares might not fit 64 bits.
LARGEST = 1 << 27


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Distance of each row of ``vectors`` to each row of ``centroids``, both of 64-bit integers."""
    total = np.zeros((len(vectors), len(centroids)), np.int64)
    for column, centres in zip(vectors.T, centroids.T):
        codes, values = pd.factorize(column)
        total += ((values[:, None] - centres) ** 2)[codes]
    return total


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, ...]:
    """The integer vectors of a batch, their clusters (of equally near ones the first) and distances."""
    vectors = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(len(batch), -1)
    distances = squared_distances(vectors, centroids)
    cluster = distances.argmin(axis=1)
    return vectors, cluster, distances[np.arange(len(batch)), cluster]


def _moved(kept: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the means of the vectors nearest to them, rounded down; empty ones stay."""
    width = centroids.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((len(centroids), width + 1), np.int64)
        for batch in batches:
            vectors, cluster, _ = _nearest(batch, centroids)
            for c in np.unique(cluster):
                inside = vectors[cluster == c]
                held[c] += [*inside.sum(axis=0), len(inside)]
        cluster, place = np.nonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cluster, place, held[cluster, place])], ["cluster", "place", "total"])

    parts = kept.mapInArrow(sums, "cluster long, place long, total long")
    totals = np.zeros((len(centroids), width + 1), np.int64)
    # One row a cluster and dimension reaches the driver, whatever the number of vectors.
    for r in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
        totals[r["cluster"], r["place"]] = r["total"]
    counts = totals[:, -1:]
    return np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)


def cluster_vectors(
    vectors: DataFrame,
    stages: Stages,
    clusters: int = 16,
    rounds: int = 3,
    width: int = 64,
    scale: int = 64,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid) of every vector that takes part.

    A component ``x`` counts as ``floor(scale * x)``. Vectors that are null, not of ``width``
    components, or hold a null, NaN, infinite or, once scaled, 28-bit component take no part.
    The first centroids are the vectors with the smallest SHA-256 of ``seed:id``. ``rounds``
    times each vector joins its nearest centroid, of equally near ones the first, and each
    centroid moves to the mean of its vectors, rounded down; then vectors join once more.

    ``distance`` is squared. ``cluster_inertia`` and ``inertia`` sum it over the cluster and
    over all, or are null where a long can't hold the sum. Each row counts for itself,
    repeated rows and null ids too, though null ids start a cluster last. With fewer vectors
    than ``clusters`` each starts one, and an empty table gives an empty result.
    """
    scaled = F.transform(F.col(vector_col).cast("array<double>"), lambda x: x * scale)
    usable = F.forall("scaled", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    found = vectors.select(F.col(id_col).alias("id"), scaled.alias("scaled")).where((F.size("scaled") == width) & usable)
    kept = stages.keep("kept", found.select("id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("vector")))

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = kept.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, width)
    for _ in range(rounds if first else 0):
        centroids = _moved(kept, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = _nearest(batch, centroids)
            columns = [batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    id_type = kept.schema["id"].dataType.simpleString()
    placed = stages.keep("placed", kept.mapInArrow(assigned, f"id {id_type}, cluster int, distance long"))
    sums = {r["cluster"]: r["held"] for r in placed.groupBy("cluster").agg(F.try_sum("distance").alias("held")).collect()}
    total = None if None in sums.values() or sum(sums.values()) >= 1 << 63 else sum(sums.values())
    rows = [(c, held, total, centroids[c].tolist()) for c, held in sums.items()]
    about = kept.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(about), "cluster").select("id", *placed.columns[1:], *about.columns[1:])
