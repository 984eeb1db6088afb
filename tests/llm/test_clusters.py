"""Centroid clustering against plain Python, over made-up rows and odd ones."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from cardwatch.llm import clusters, queries
from cardwatch.staging import Stages
from cardwatch.session import read_table
from conftest import tables_dir

ROWS = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows, k, rounds, width, scale=64, seed=1):
    """(id, cluster, distance), inertia and centroids, one vector at a time."""
    kept = [
        (i, [math.floor(scale * x) for x in v]) for i, v in rows
        if v is not None and len(v) == width and all(x is not None and math.isfinite(x) and abs(scale * x) < 1 << 27 for x in v)
    ]
    centroids = [v for _, v in sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assigned():
        away = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in kept]
        return [(i, d.index(min(d)), min(d)) for (i, _), d in zip(kept, away)]

    for _ in range(rounds):
        held = assigned()
        for c in range(len(centroids)):
            inside = [v for (_, v), (_, at, _) in zip(kept, held) if at == c]
            if inside:
                centroids[c] = [sum(x) // len(inside) for x in zip(*inside)]
    return assigned(), centroids


def order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r))


@pytest.mark.parametrize("k, rounds", [(5, 3), (1, 2), (60, 1), (3, 0)])
def test_same_as_one_vector_at_a_time(spark, k, rounds):
    draw = random.Random(k)
    rows = [(i, [draw.choice([-0.5, 0.0, 0.01, 0.3]) for _ in range(4)]) for i in range(40)]
    rows += [rows[3], rows[3], (None, [0.3, 0.3, 0.3, 0.3]), (50, None), (51, []), (52, [0.1]), (53, [0.1, None, 0.1, 0.1])]
    rows += [(54, [math.nan] * 4), (55, [math.inf, 0.0, 0.0, 0.0]), (56, [1e300, 0.0, 0.0, 0.0]), (57, [2e6, -2e6, 0.0, 1.0])]
    table = spark.createDataFrame([(*r, "clash") for r in rows], ROWS).repartition(5)
    got = clusters.cluster_vectors(table, Stages(spark, "test"), k, rounds, width=4).collect()
    held, centroids = plain_clusters(rows, k, rounds, 4)
    assert order((r.id, r.cluster, r.distance) for r in got) == order(held)
    for r in got:
        assert r.centroid == centroids[r.cluster]
        assert r.cluster_inertia == sum(d for _, c, d in held if c == r.cluster)
        assert r.inertia == sum(d for _, _, d in held)


def test_no_usable_vector(spark):
    table = spark.createDataFrame([(1, None, ""), (2, [1.0], "")], ROWS)
    for rows in (table, table.limit(0)):
        assert clusters.cluster_vectors(rows, Stages(spark, "test")).collect() == []


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_embeddings_of_a_folder(spark, scale):
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, tables_dir(scale), "embeddings").collect()]
    held, centroids = plain_clusters(rows, 16, 3, 64)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    found = queries.cluster_embeddings(spark, tables_dir(scale))
    assert [f"{n} {t}" for n, t in found.dtypes] == [
        "vec_id bigint", "cluster int", "distance bigint", "cluster_inertia bigint", "inertia bigint", "centroid_sha256 string",
    ]
    inertia = [sum(d for _, at, d in held if at == c) for c in range(16)]
    want = [(i, c, d, inertia[c], sum(inertia), digests[c]) for i, c, d in held]
    assert order(map(tuple, found.collect())) == order(want)
