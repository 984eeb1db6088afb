"""Connected components of a large graph whose hubs may touch a third of all nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.staging import Stages


def components(links: DataFrame, stages: Stages) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being the smallest node it reaches.

    Alternates two steps until nothing changes: each node hands its larger neighbours to
    its smallest one, then its smaller neighbours too. Distances shrink at every step, so a
    long chain takes few rounds. Minima are aggregated before the shuffle and written, so
    the joins that follow can split a hub's links.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    edges = stages.keep("edges0", edges.where("node != root").distinct())
    before, turn = None, 0
    while True:
        turn += 1
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("low"))
        least = stages.keep(f"large{turn}", least.select("node", F.least("node", "low").alias("low")))
        edges = (
            both.where("other > node").join(least, "node")
            .select(F.col("other").alias("node"), F.col("low").alias("root")).distinct()
        )
        edges = stages.keep(f"links{turn}", edges)
        least = stages.keep(f"small{turn}", edges.groupBy("node").agg(F.min("root").alias("low")))
        joined = edges.join(least, "node")
        edges = (
            joined.where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
            .union(least.select("node", "low")).distinct()
        )
        edges = stages.keep(f"edges{turn}", edges)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
