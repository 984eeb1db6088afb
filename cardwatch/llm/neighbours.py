"""Exact nearest neighbours by inner product, as a join of matrix blocks.

Vectors are packed into blocks. Every tile, a block of queries against a block of
candidates, is first multiplied in 8-bit integers. The rounding error of such a product is
bounded, so only pairs that may still reach a query's best are computed again from the
original vectors, and the best of all tiles are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import cores


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows as 8-bit integers, their scales, their norms, and the norms of what was lost."""
    scale = np.abs(x).max(axis=1, keepdims=True) / 127
    small = np.rint(x / scale).astype(np.int8)
    lost = x - small * scale
    return small, scale[:, 0], np.linalg.norm(x, axis=1), np.linalg.norm(lost, axis=1)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of 8-bit matrices; 32-bit floats hold sums of 1,000 terms exactly."""
    out = np.zeros((len(a), len(b)))
    for k in range(0, a.shape[1], 1000):
        out += a[:, k : k + 1000].astype(np.float32) @ b[:, k : k + 1000].astype(np.float32).T
    return out


def nearest_in_tile(query_ids, queries, ids, vectors, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best (score, id) of a tile for each query, other than the query itself."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # Of equal vectors only the k + 1 smallest ids can be among a query's best.
    _, same = np.unique(vectors, axis=0, return_inverse=True)
    by_value = np.argsort(same.ravel(), kind="stable")
    ranked = same.ravel()[by_value]
    first = np.searchsorted(ranked, ranked, "left")
    keep = np.sort(by_value[np.arange(len(ids)) - first <= k])
    ids, vectors = ids[keep], vectors[keep]

    small_q, scale_q, norm_q, lost_q = _quantised(queries)
    small, scale, norm, lost = _quantised(vectors)
    near = _product(small_q, small) * scale_q[:, None] * scale
    # |qc - q'c'| <= |q - q'| |c| + |q'| |c - c'|, and a little for the rounding of floats
    error = lost_q[:, None] * norm + (norm_q + lost_q)[:, None] * lost + 1e-9 * norm_q[:, None] * norm
    own = query_ids[:, None] == ids
    least = np.where(own, -np.inf, near - error)
    best = np.partition(least, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
    row, column = np.nonzero((near + error >= best[:, None]) & ~own)
    exact = (queries[row] * vectors[column]).sum(axis=1)
    return best_of(query_ids[row], ids[column], exact, k)


def best_of(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best rows of each query, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query_ids))
    ranked = query_ids[order]
    top = order[np.arange(len(order)) - np.searchsorted(ranked, ranked, "left") < k]
    return query_ids[top], ids[top], scores[top]


def _blocks(vectors: DataFrame, count: int) -> DataFrame:
    """Vectors dealt to blocks: (block, ids, values), the values one after the other."""

    def packed(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(group["vector"].to_numpy()).astype("<f8")
        return pd.DataFrame({"block": [key[0]], "ids": [group["id"].to_numpy("int64")], "values": [values.tobytes()]})

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "id"), F.lit(count)).cast("int"))
    return dealt.groupBy("block").applyInPandas(packed, "block int, ids array<long>, values binary")


def nearest_neighbours(
    vectors: DataFrame,
    is_query: str,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 2048,
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows with the largest inner product.

    ``is_query`` is an SQL condition on ``id``; every row is a candidate for all queries but
    itself. Scores are double precision over the original vectors, ties go to the smaller
    id, and a query with fewer candidates gets them all. Vectors that are null, empty, all
    zero, or hold a null, NaN or infinite component take no part, neither do null ids.
    Vectors of different lengths are searched apart. Repeated rows of one id count once,
    with the largest vector. Queries are few against all rows by intent: work grows with
    their product, in tiles of ``block_rows`` squared that spread over the cluster.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.when(finite, vector).alias("vector"))
        .where(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0))
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    found = None
    for (length,) in good.select(F.size("vector")).distinct().collect():
        part = _search(good.where(F.size("vector") == length), is_query, k, length, block_rows)
        found = part if found is None else found.union(part)
    if found is None:
        return good.selectExpr("id as query_id", "1 as rank", "id", "0D as score").limit(0)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score"
    )


def _search(vectors: DataFrame, is_query: str, k: int, length: int, block_rows: int) -> DataFrame:
    queries = vectors.where(is_query)
    many, few = (math.ceil(x.count() / block_rows) or 1 for x in (vectors, queries))
    # A task takes a stripe of candidate blocks and keeps the best so far, so what tasks
    # hand on grows with the queries, not with the tiles.
    stripes = min(many, cores(vectors.sparkSession) or many)
    stripe = F.pmod("block", F.lit(stripes)).alias("stripe")
    candidates = _blocks(vectors, many).select(stripe, "ids", "values")
    wanted = _blocks(queries, few).select(
        F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"),
        F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("values").alias("queries"),
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, held = None, None
        for batch in batches:
            for tile in batch.itertuples():
                left, right = (np.frombuffer(x, "<f8").reshape(-1, length) for x in (tile.queries, tile.values))
                found = nearest_in_tile(np.asarray(tile.query_ids), left, np.asarray(tile.ids), right, k)
                if now == (tile.stripe, tile.query_block):
                    held = best_of(*map(np.concatenate, zip(held, found)), k)
                    continue
                if held:
                    yield pd.DataFrame(dict(zip(("query_id", "id", "score"), held)))
                now, held = (tile.stripe, tile.query_block), found
        if held:
            yield pd.DataFrame(dict(zip(("query_id", "id", "score"), held)))

    tiles = wanted.join(candidates, "stripe").sortWithinPartitions("stripe", "query_block")
    return tiles.mapInPandas(run, "query_id long, id long, score double")
