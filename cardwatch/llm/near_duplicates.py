"""Near duplicates: classes of documents whose word shingles overlap.

Every text is sketched by min-hashing. Each distinct shingle sends a Poisson process of
arrivals into the components of the sketch, all at the same rate; a component keeps the
shingle that arrived first, and a shingle stops once it can't be first anywhere. Two
sketches agree in a component with the probability Jaccard similarity of their texts.
Documents that share a band of the sketch meet in a bucket, where each is checked exactly
against the bucket's hubs, and linked documents form classes. Where a large bucket still
holds several classes, their members are compared in blocks, so no link in a bucket is lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardwatch.llm.workers import release_memory
from cardwatch.operators.components import components
from cardwatch.staging import Stages

_WORD = re.compile(r"\w+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of a text, sorted, and how often each occurs.

    Shorter texts are one shingle. A text without words is one shingle of its own
    characters; a null or empty text has none.
    """
    found = _WORD.findall((text or "").lower())
    if not found:
        found = [f"\0{text}"] if text else []
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    width = min(words, len(hashes))
    windows = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        windows = _mixed(windows + _STEP) + hashes[k : k + len(windows)]
    return np.unique(_mixed(windows), return_counts=True)


def _upper_halves(sorted_hashes: np.ndarray) -> np.ndarray:
    """The distinct upper 32 bits of sorted 64-bit hashes."""
    upper = (sorted_hashes >> np.uint64(32)).astype("<u4")
    return upper[np.diff(upper, prepend=~upper[:1]) != 0].view("<i4")


def sketches(sets: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """One row of ``size`` shingles per set; sets must not be empty.

    How often a shingle occurs doesn't count, as links are defined by distinct shingles.
    """
    owner = np.repeat(np.arange(len(sets)), [len(h) for h, _ in sets])
    h = np.concatenate([h for h, _ in sets])
    first = np.full(len(sets) * size, np.inf)
    winner = np.zeros(len(sets) * size, np.uint64)
    time, turn = np.zeros(len(h)), 0
    while len(h):
        turn += 1
        draw = _mixed(h + np.uint64(turn * int(_STEP) % 2**64))
        time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
        slot = owner * size + (_mixed(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        winner[slot[won]] = h[won]
        if turn < 8 or turn % 4 == 0:
            alive = time < first.reshape(-1, size).max(axis=1)[owner]
            owner, h, time = owner[alive], h[alive], time[alive]
    return winner.reshape(-1, size)


def _sketched(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """id, 64-bit digest of the shingle set, sorted 32-bit shingles, and a hash per band."""
    schema = f"id {docs.schema['id'].dataType.simpleString()}, digest long, shingles array<int>, bands array<long>"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                sets = [shingles(t, words) for t in part["text"].tolist()]
                part = part.iloc[[k for k, (h, _) in enumerate(sets) if len(h)]]
                sets = [s for s in sets if len(s[0])]
                if not sets:
                    continue
                table = sketches(sets, bands * rows).reshape(len(sets), bands, rows)
                keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(sets), bands))
                for k in range(rows):
                    keys = _mixed(keys + _STEP) + table[:, :, k]
                yield pd.DataFrame({
                    "id": part["id"].to_numpy(),
                    "digest": [xxhash.xxh64_intdigest(h.tobytes()) - 2**63 for h, _ in sets],
                    "shingles": [_upper_halves(h) for h, _ in sets],
                    "bands": list(_mixed(keys).view(np.int64)),
                })
        batch = part = sets = None
        release_memory()

    return docs.mapInPandas(run, schema)


def _shared(bands: DataFrame, stages: Stages) -> DataFrame:
    """Members of the buckets that hold two nodes or more; ``weight`` counts whom a node meets."""
    sizes = bands.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    shared = bands.join(stages.keep("sizes", sizes), "bucket")
    return stages.keep("shared", shared.withColumn("weight", F.sum("members").over(Window.partitionBy("node"))))


def _candidates(shared: DataFrame, stages: Stages, similarity: float, hubs: int) -> DataFrame:
    """Pairs (a, b) of nodes that share a bucket, one of them being a hub of it."""
    order = Window.partitionBy("bucket").orderBy(F.desc("weight"), "node")
    top = shared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= hubs)
    top = stages.keep("hubs", top.select("bucket", F.col("node").alias("hub"), F.col("n").alias("hub_n")))
    return (
        shared.join(top, "bucket")
        .where(F.col("node") != F.col("hub"))
        .where(F.least("n", "hub_n") >= similarity * F.greatest("n", "hub_n"))
        .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
        .distinct()
    )


def _overlaps(left: list[np.ndarray], right: list[np.ndarray], columns: int = 16_384) -> np.ndarray:
    """How many items each set on the left shares with each on the right."""
    sides = [(np.repeat(np.arange(len(sets)), [*map(len, sets)]), np.concatenate(sets)) for sets in (left, right)]
    common = np.intersect1d(sides[0][1], sides[1][1])
    both = np.zeros((len(left), len(right)))
    for at in range(0, len(common), columns):
        part, tables = common[at : at + columns], []
        for sets, (owner, items) in zip((left, right), sides):
            place = np.minimum(np.searchsorted(part, items), len(part) - 1)
            hit = part[place] == items
            table = np.zeros((len(sets), len(part)), np.float32)
            table[owner[hit], place[hit]] = 1
            tables.append(table)
        both += tables[0] @ tables[1].T
    return both


def _blocks(members: DataFrame, cells: int = 1024) -> DataFrame:
    """Cut the members of buckets that hold several classes into blocks, by class and size.

    A block has about 500 nodes or 500,000 shingles. Loads are summed by class and size, then
    by ``cells`` groups of classes, so that no task meets all members of a large bucket.
    """
    unit = ["bucket", "class", "level"]
    loads = members.groupBy(*unit).agg(F.sum(F.col("n") + 1000).alias("load"))
    mixed = loads.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    loads = loads.join(mixed.select("bucket"), "bucket").withColumn("cell", F.pmod(F.xxhash64("class"), F.lit(cells)))

    def before(load: str, order: WindowSpec) -> Column:
        return F.coalesce(F.sum(load).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    cell = loads.groupBy("bucket", "cell").agg(F.sum("load").alias("cell_load"))
    cell = cell.select("bucket", "cell", before("cell_load", Window.partitionBy("bucket").orderBy("cell")).alias("cell_start"))
    start = before("load", Window.partitionBy("bucket", "cell").orderBy("class", "level"))
    starts = loads.withColumn("start", start).join(cell, ["bucket", "cell"])
    place = F.col("cell_start") + F.col("start") + F.pmod(F.xxhash64("node"), F.col("load"))
    return members.join(starts, unit).select("bucket", "node", "n", "class", F.floor(place / 500_000).alias("block"))


def _class_links(shared: DataFrame, sets: DataFrame, roots: DataFrame, stages: Stages, similarity: float, hubs: int) -> DataFrame:
    """Pairs (a, b) of classes that a link within a bucket of more than ``hubs`` + 1 nodes joins.

    The members of a bucket are cut into blocks. Each pair of blocks is a task's work of its
    own; those of one class only, or too different in size, are left out.
    """
    large = shared.where(F.col("members") > hubs + 1).join(roots.toDF("node", "class"), "node", "left")
    level = F.floor(F.log("n") * 4).alias("level")
    large = stages.keep("large", large.select("bucket", "node", "n", F.coalesce("class", "node").alias("class"), level))
    large = stages.keep("blocks", _blocks(large))
    blocks = large.groupBy("bucket", "block").agg(
        F.min("class").alias("low"), F.max("class").alias("high"), F.min("n").alias("least"), F.max("n").alias("most")
    )
    a, b = blocks.alias("a"), blocks.alias("b")
    several = F.least("a.low", "b.low") < F.greatest("a.high", "b.high")
    met = (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.block") <= F.col("b.block")) & several
    alike = (F.col("a.most") >= similarity * F.col("b.least")) & (F.col("b.most") >= similarity * F.col("a.least"))
    sides = F.array(*(F.struct(F.col(f"{x}.block").alias("block"), F.lit(x).alias("side")) for x in "ab"))
    tiles = a.join(b, met & alike).select("a.bucket", F.col("a.block").alias("i"), F.col("b.block").alias("j"), F.inline(sides))
    node = sets.schema["node"].dataType.simpleString()

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        left, right = (tile[tile["side"] == x] for x in "ab")
        both = _overlaps(left["shingles"].tolist(), right["shingles"].tolist())
        total = left["n"].to_numpy()[:, None] + right["n"].to_numpy()[None, :]
        i, j = np.nonzero(both >= similarity * (total - both))
        links = pd.DataFrame({"a": left["class"].to_numpy()[i], "b": right["class"].to_numpy()[j]})
        return links[links["a"] != links["b"]].drop_duplicates()

    members = tiles.join(large, ["bucket", "block"]).join(sets, "node")
    members = members.select("bucket", "i", "j", "side", "class", "n", "shingles")
    return members.groupBy("bucket", "i", "j").applyInPandas(compare, f"a {node}, b {node}").distinct()


def near_duplicates(
    docs: DataFrame,
    stages: Stages,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    similarity: float = 0.8,
    bands: int = 26,
    rows: int = 5,
    hubs: int = 8,
) -> DataFrame:
    """(id, class_id) for every row; ``class_id`` is the smallest id of the row's class.

    Two documents are linked if the Jaccard similarity of their sets of ``words``-word
    shingles (lower case, punctuation aside) is at least ``similarity``; classes are the
    connected components. Documents with equal sets are one node, however many they are.
    A pair at the threshold shares one of the ``bands`` with a probability of 0.99997. In a
    bucket each node is checked against its ``hubs``, the members that meet most others
    elsewhere: all pairs of a small bucket, and the centre of a large group of variants.
    What the hubs of a large bucket leave apart is then compared class by class.
    Null and empty texts are in a class of their own, and so are rows with a null id.
    """
    rows_in = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = stages.keep("sketches", _sketched(rows_in.where("id is not null"), words, bands, rows))
    nodes = stages.keep("nodes", sketched.groupBy("digest").agg(F.min("id").alias("node")))
    single = sketched.join(nodes.select(F.col("node").alias("id"), "digest"), ["id", "digest"])
    single = single.select(F.col("id").alias("node"), "shingles", "bands", F.size("shingles").alias("n"))
    buckets = stages.keep("buckets", single.select("node", "n", F.explode("bands").alias("bucket")))
    shared = _shared(buckets, stages)
    pairs = stages.keep("pairs", _candidates(shared, stages, similarity, hubs))
    sets = sketched.select("id", "shingles")
    links = (
        pairs.join(sets.toDF("a", "of_a"), "a")
        .join(sets.toDF("b", "of_b"), "b")
        .withColumn("both", F.size(F.array_intersect("of_a", "of_b")))
        .where(F.col("both") >= similarity * (F.size("of_a") + F.size("of_b") - F.col("both")))
        .select("a", "b")
    )
    roots = components(stages.keep("links", links), stages)
    joined = _class_links(shared, sets.withColumnRenamed("id", "node"), roots, stages, similarity, hubs)
    merged = components(stages.keep("class_links", joined), Stages(stages.spark, "merged-classes"))
    node_class = nodes.join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("class"))
    node_class = node_class.join(merged.toDF("class", "merged"), "class", "left")
    node_class = stages.keep("classes", node_class.select("digest", F.coalesce("merged", "class").alias("class_id")))
    classes = sketched.select("id", "digest").join(node_class, "digest").select("id", "class_id")
    rest = rows_in.where("id is null or text is null or text = ''")
    return classes.union(rest.select("id", F.col("id").alias("class_id")))
