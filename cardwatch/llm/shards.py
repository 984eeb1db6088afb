"""Shards of nearly equal size, cut from a sorted order by sampled splitters.

A size-weighted sample of keys gives quantile boundaries. They part the records into many
small ranges, which are ordered and summed in parallel; ranges that come out overfull are
sampled and parted again. Prefix sums over the ranges then place every record in the total
order, and shards are equal stretches of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.staging import Stages

def _unit() -> Column:
    return F.struct("key", "part")


def _splitters(units: DataFrame, wanted: int, seed: int, draws: int = 40) -> list:
    """About ``wanted`` quantile boundaries of the units, each weighted by its size."""
    total = units.agg(F.sum("size")).first()[0] or 0
    if wanted < 2 or not total:
        return []
    gap = total / (wanted * draws)
    draw = F.pmod(F.xxhash64(F.lit(seed), "key", "part", "id"), F.lit(1 << 30)) / float(1 << 30)
    sample = units.where(draw * gap < F.col("size"))
    # A unit larger than the gap stands for its whole size, any other for one gap.
    weight = F.greatest(F.col("size").cast("double"), F.lit(gap))
    order = Window.orderBy("key", "part")
    sums = sample.select(_unit().alias("unit"), "key", "part", weight.alias("weight")).select(
        "unit", F.floor(F.sum("weight").over(order) / F.lit(gap * draws)).alias("quantile")
    )
    rows = sums.groupBy("quantile").agg(F.min("unit").alias("unit")).where("quantile > 0").collect()
    return sorted({(r["unit"]["key"], r["unit"]["part"]) for r in rows})


def _range_of(splitters: list) -> Column:
    """How many of the splitters lie at or below a unit."""
    if not splitters:
        return F.lit(0)
    listed = ", ".join(f"struct({key}L, {part}L)" for key, part in splitters)
    return F.size(F.filter(F.expr(f"array({listed})"), lambda s: s <= F.struct("key", "part")))


def _ranges(units: DataFrame, wanted: int, most: float) -> list:
    """Splitters whose ranges hold at most ``most`` bytes each, unless one unit alone does."""
    splitters, turn = _splitters(units, wanted, 0), 0
    while True:
        turn += 1
        held = units.withColumn("range", _range_of(splitters))
        full = held.groupBy("range").agg(
            F.sum("size").alias("size"), F.min(_unit()).alias("low"), F.max(_unit()).alias("high")
        )
        full = full.where((F.col("size") > most) & (F.col("low") != F.col("high"))).collect()
        more = set()
        for r in full:
            inside = held.where(F.col("range") == r["range"]).drop("range")
            more |= {*_splitters(inside, 2 * int(-(-r["size"] // most)), turn)}
            more.add((r["high"]["key"], r["high"]["part"]))
        if not more - {*splitters}:
            return splitters
        splitters = sorted({*splitters, *more})


def assign_shards(
    docs: DataFrame,
    stages: Stages,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    overhead: int = 8,
    whole_groups: float = 0.02,
    ranges_per_shard: int = 8,
) -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row; shards hold nearly equal bytes.

    ``size`` is the text's UTF-8 length plus ``overhead``; a null text has none. Rows are
    ordered by a hash of the text, then id, so equal texts lie side by side. A group of
    them goes to one shard as long as it fills no more than ``whole_groups`` of a shard;
    larger groups are parted. Shard sizes differ by no more than that and one document.
    ``slot`` counts the rows of a shard from 0 without gaps. Repeated rows each get a slot.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text_col).alias("key"),
    )
    rows = stages.keep("rows", rows)
    total = rows.agg(F.sum("size")).first()[0] or 0
    limit = max(1, int(total * whole_groups / shards))
    # No more than shards / whole_groups groups can exceed the limit.
    large = rows.groupBy("key").agg(F.sum("size").alias("held")).where(F.col("held") > limit)
    parts = F.ceil(F.coalesce(F.col("held"), F.lit(1)) / F.lit(limit))
    units = rows.join(F.broadcast(large), "key", "left").withColumn(
        "part", F.pmod(F.xxhash64("id"), parts).cast("long")
    )
    units = stages.keep("units", units.drop("held"))
    ranges = shards * ranges_per_shard
    splitters = _ranges(units, ranges, 3 * total / ranges) if total else []
    held = units.withColumn("range", _range_of(splitters))

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.groupBy("range").agg(F.sum("size").alias("bytes")).select(
        "range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start")
    )
    order = Window.partitionBy("range").orderBy("key", "part", "id")
    unit = Window.partitionBy("range", "key", "part").orderBy("id")
    placed = (
        held.withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("at", F.first(F.col("end") - F.col("size") / 2).over(unit))
        .join(F.broadcast(starts), "range")
        .withColumn("shard", F.floor((F.col("start") + F.col("at")) * F.lit(shards) / F.lit(max(total, 1))).cast("int"))
        .select("id", "size", "text_crc32", "key", "part", "range", "shard")
    )
    placed = stages.keep("placed", placed)
    stretches = placed.groupBy("shard", "range").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select("shard", "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first"))
    inside = Window.partitionBy("shard", "range").orderBy("key", "part", "id")
    return (
        placed.withColumn("rank", F.row_number().over(inside))
        .join(F.broadcast(stretches), ["shard", "range"])
        .select("id", "size", "text_crc32", "shard", (F.col("first") + F.col("rank") - 1).alias("slot"))
    )
