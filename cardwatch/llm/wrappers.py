"""Main text of web pages by wrapper induction.

Pages of one host come from a few templates. Their tag trees are aligned by simple tree
matching, the largest set of equal nodes in equal order. A node whose text is the same on
all pages belongs to the template, and so does each text that a node has on nearly all pages
of the host, such as the items of a menu; other text is content. Marks of the frame around an article (menus, notices, comments) always belong to the template.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.html import read_page
from cardwatch.staging import Stages
from cardwatch.llm.urls import host_and_path

#: Elements that hold the article where a page has them.
ARTICLE = ("article", "main")

#: A text that a node has on this share of a host's pages belongs to the template.
NEARLY_ALL = 0.9


class Tree:
    """A labelled, ordered tree that other trees are merged into; node 0 is its root."""

    def __init__(self, shape: str = ""):
        self.labels, self.parents, self.children = ["#"], [0], [[]]
        for slot in shape.split():
            parent, label = slot.split(":", 1)
            self.add(int(parent) + 1, label)

    def add(self, parent: int, label: str, place: int | None = None) -> int:
        node = len(self.labels)
        self.labels.append(label)
        self.parents.append(parent)
        self.children.append([])
        siblings = self.children[parent]
        siblings.insert(len(siblings) if place is None else place, node)
        return node

    def match(self, other: Tree) -> dict[int, int]:
        """Simple tree matching below the two roots: {node of ``other``: node here}."""
        pairs = [(0, 0)]
        for a, b in pairs:  # grows while it is read, parents first
            pairs += [(x, y) for x in self.children[a] for y in other.children[b] if self.labels[x] == other.labels[y]]
        below: dict[tuple[int, int], int] = {}

        def table(a: int, b: int) -> list[list[int]]:
            """Most nodes that can be matched below ``a`` and ``b`` with their first children alone."""
            right = other.children[b]
            rows = [[0] * (len(right) + 1)]
            for x in self.children[a]:
                row = [0]
                for k, y in enumerate(right):
                    both = rows[-1][k] + 1 + below[x, y] if (x, y) in below else 0
                    row.append(max(rows[-1][k + 1], row[k], both))
                rows.append(row)
            return rows

        for pair in reversed(pairs):
            below[pair] = table(*pair)[-1][-1]
        found, todo = {}, [(0, 0)]
        while todo:
            a, b = todo.pop()
            rows = table(a, b)
            i, k = len(self.children[a]), len(other.children[b])
            while i and k:
                if rows[i][k] == rows[i - 1][k]:
                    i -= 1
                elif rows[i][k] == rows[i][k - 1]:
                    k -= 1
                else:
                    i, k = i - 1, k - 1
                    x, y = self.children[a][i], other.children[b][k]
                    found[y] = x
                    todo.append((x, y))
        return found

    def merge(self, other: Tree) -> list[int]:
        """Align ``other``, add what has no match, and return the node here for each of its."""
        matched = {0: 0} | self.match(other)
        taken = {*matched.values()}
        for node in range(1, len(other.labels)):
            if node in matched:
                continue
            parent = matched[other.parents[node]]
            siblings = other.children[other.parents[node]]
            before = [matched[s] for s in siblings[: siblings.index(node)] if s in matched]
            alike = [n for n in self.children[parent] if self.labels[n] == other.labels[node] and n not in taken]
            place = self.children[parent].index(before[-1]) + 1 if before else 0
            matched[node] = alike[0] if alike else self.add(parent, other.labels[node], place)
            taken.add(matched[node])
        return [matched[n] for n in range(len(other.labels))]

    def within(self, is_one: Callable[[str], bool]) -> list[bool]:
        """For each node, whether it or a node above it has such a label."""
        found = [False]
        for label, parent in zip(self.labels[1:], self.parents[1:]):
            found.append(found[parent] or is_one(label))
        return found


def content_slots(texts: pd.DataFrame, least_pages: int = 5) -> dict[str, tuple[list[int], list[dict]]]:
    """For each shape of one host, the slots that hold content, and texts in them that don't.

    ``texts`` has a row per shape and slot: its number of different pages, the lowest and
    highest hash of the slot's text, the different pages of the whole host, on how many of
    them the slot's texts occur in sum, and the same for each text that is ``common`` on the
    host. A text belongs to the template only where all of ``least_pages`` or more pages
    agree, or nearly all pages of the host have it, and there is other text beside it.
    """
    wrapper = Tree()
    nodes = {}
    for shape in texts.groupby("shape")["pages"].max().sort_values(ascending=False, kind="stable").index:
        nodes[shape] = wrapper.merge(Tree(shape))
    texts = texts.assign(node=[nodes[s][slot + 1] for s, slot in zip(texts["shape"], texts["slot"])])
    of_node = texts.groupby("node").agg({"pages": "sum", "low": "min", "high": "max"})
    varies = {n for n, low, high in zip(of_node.index, of_node["low"], of_node["high"]) if low != high}
    constant = {n for n, pages in of_node["pages"].items() if pages >= least_pages and n not in varies}
    found_on: dict[tuple[int, int], int] = defaultdict(int)
    for node, common in zip(texts["node"], texts["common"]):
        for text in common if common is not None else ():
            found_on[node, text["hash"]] += text["pages"]
    host_pages = texts["host_pages"].max()
    repeated = {key for key, n in found_on.items() if host_pages >= least_pages and n >= NEARLY_ALL * host_pages}
    others = texts.groupby("node")["occurrences"].sum().to_dict()
    for key in repeated:
        others[key[0]] -= found_on[key]
    varies_beside = {n for n in varies if others[n] > 0}
    content = {}
    for shape, slots in texts.groupby("shape"):
        page = Tree(shape)
        framed, in_article = page.within(lambda label: label.endswith("!")), page.within(ARTICLE.__contains__)
        whole = any(in_article)
        open_slots = {
            slot: node
            for slot, node in zip(slots["slot"].tolist(), slots["node"].tolist())
            if not framed[slot + 1] and (not whole or in_article[slot + 1])
        }
        some_vary = not varies_beside.isdisjoint(open_slots.values())
        kept = {s: node for s, node in open_slots.items() if node not in constant or not some_vary}
        template = [{"slot": s, "hash": text} for s, node in kept.items() for n, text in repeated if some_vary and n == node]
        content[shape] = [*kept], template
    return content


def extract_main_text(
    pages: DataFrame, stages: Stages, url_col: str = "url", html_col: str = "html", into: str = "text"
) -> DataFrame:
    """``pages`` without the column ``html_col``, with the main text of each page in ``into``.

    Blocks of text follow in page order, one a line. A page without content, and one whose
    HTML is null or empty, has an empty text. Pages with a null URL, or one without a host,
    share a wrapper. Pages may be of any length and depth. Repeated rows are kept, and an input column named ``into`` is replaced.
    Pages are parsed once; wrappers come from counts over all pages of a host, which are
    summed before they meet, so one host may hold any share of the pages.
    """

    @F.pandas_udf("shape string, blocks array<struct<slot:int,text:string>>")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [read_page(page) for page in batch.tolist()]
            yield pd.DataFrame({
                "shape": [shape for shape, _ in found],
                "blocks": [[{"slot": s, "text": t} for s, t in blocks] for _, blocks in found],
            })

    host, _ = host_and_path(F.col(url_col))
    kept = [c for c in pages.columns if c not in (html_col, into)]
    parsed = pages.select(*kept, host.alias("__host"), read(html_col).alias("__page"))
    parsed = stages.keep("pages", parsed.select(*kept, "__host", "__page.shape", "__page.blocks").toDF(*kept, "__host", "__shape", "__blocks"))
    text = F.xxhash64("text")
    slot = ["host", "shape", "slot"]
    blocks = parsed.select(
        F.col("__host").alias("host"), F.col("__shape").alias("shape"), F.xxhash64("__blocks").alias("page"), F.inline("__blocks")
    )
    slots = blocks.groupBy(*slot).agg(F.approx_count_distinct("page").alias("pages"), F.min(text).alias("low"), F.max(text).alias("high"))
    hosts = blocks.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("host_pages"))
    # Shapes are long, so counts go by their hashes.
    short = ["host", F.xxhash64("shape").alias("of_shape"), "slot"]
    counts = blocks.select(*short, text.alias("hash"), "page").distinct().groupBy("host", "of_shape", "slot", "hash").agg(F.count("*").alias("pages"))
    counts = stages.keep("counts", counts)
    hosts = stages.keep("hosts", hosts)
    common = counts.groupBy("host", "hash").agg(F.sum("pages").alias("n")).join(hosts, "host")
    common = common.where(F.col("n") >= NEARLY_ALL * F.col("host_pages")).select("host", "hash", F.lit(True).alias("is_common"))
    item = F.when(F.col("is_common"), F.struct("hash", "pages"))
    counts = counts.join(common, ["host", "hash"], "left").groupBy("host", "of_shape", "slot")
    counts = counts.agg(F.sum("pages").alias("occurrences"), F.collect_list(item).alias("common"))
    slots = slots.withColumn("of_shape", F.xxhash64("shape")).join(counts, ["host", "of_shape", "slot"]).join(hosts, "host").drop("of_shape")

    def induce(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        found = content_slots(group)
        content, template = zip(*found.values())
        return pd.DataFrame({"__host": key[0], "__shape": [*found], "__content": content, "__template": template})

    schema = "__host string, __shape string, __content array<int>, __template array<struct<slot:int,hash:long>>"
    content = slots.groupBy("host").applyInPandas(induce, schema)
    content = stages.keep("wrappers", content)

    def is_content(b: Column) -> Column:
        repeated = F.exists("__template", lambda t: (t["slot"] == b["slot"]) & (t["hash"] == F.xxhash64(b["text"])))
        return F.array_contains("__content", b["slot"]) & ~repeated

    chosen = F.filter("__blocks", is_content)
    return parsed.join(content, ["__host", "__shape"], "left").select(
        *kept, F.coalesce(F.array_join(F.transform(chosen, lambda b: b["text"]), "\n"), F.lit("")).alias(into)
    )
