"""Benchmark decontamination: documents that hold most of a benchmark item.

Documents and items are compared by greedy string tiling. The longest common run of words
that no tile covers yet becomes a tile, again and again, so an item is found even when its
sentences are reordered or parted by other text. The share of the item that tiles cover
decides. Runs are found by rolling (Karp-Rabin) hashes. Only pairs that share a seed of
``min_tile`` words are tiled at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"\w+")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

LEAKS = "id {id}, item_id {item}, coverage double, tiles int, longest int"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class RollingHash:
    """Hashes of all windows of any one length over a sequence of word numbers."""

    def __init__(self, ids: np.ndarray):
        n = len(ids)
        self.down = _powers(_INVERSE, n + 1)
        terms = (ids.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        self.size = n

    def windows(self, length: int) -> np.ndarray:
        last = max(0, self.size - length + 1)
        return (self.sums[length : length + last] - self.sums[:last]) * self.down[:last]


def _common(doc: RollingHash, item: RollingHash, free_doc, free_item, length: int):
    """Windows of ``length`` free words that both have: their hashes and their starts."""
    found = []
    for text, free in ((doc, free_doc), (item, free_item)):
        starts = np.flatnonzero(free[length:] - free[:-length] == length) if text.size >= length else np.zeros(0, int)
        found.append((text.windows(length)[starts] if len(starts) else np.zeros(0, np.uint64), starts))
    (doc_hash, doc_at), (item_hash, item_at) = found
    hit = np.isin(doc_hash, item_hash)
    return doc_hash[hit], doc_at[hit], item_hash, item_at


def tile(doc: np.ndarray, item: np.ndarray, min_tile: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word sequences: (start in doc, start in item, words)."""
    hashes = RollingHash(doc), RollingHash(item)
    used_doc, used_item = np.zeros(len(doc), bool), np.zeros(len(item), bool)
    tiles, longest = [], min(len(doc), len(item))
    while longest >= min_tile:
        free = [np.concatenate([[0], np.cumsum(~u)]) for u in (used_doc, used_item)]
        low, high = min_tile - 1, longest  # a common run of some length holds all shorter ones
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(_common(*hashes, *free, middle)[0]) else (low, middle - 1)
        if low < min_tile:
            break
        longest = low
        doc_hash, doc_at, item_hash, item_at = _common(*hashes, *free, longest)
        places: dict[int, list[int]] = {}
        for h, j in zip(item_hash.tolist()[::-1], item_at.tolist()[::-1]):
            places.setdefault(h, []).append(j)
        marked = False
        for h, i in zip(doc_hash.tolist(), doc_at.tolist()):
            if used_doc[i : i + longest].any():
                continue
            at = places.get(h, [])
            while at and used_item[at[-1] : at[-1] + longest].any():
                at.pop()
            if at and (doc[i : i + longest] == item[at[-1] : at[-1] + longest]).all():
                j = at.pop()
                used_doc[i : i + longest] = used_item[j : j + longest] = marked = True
                tiles.append((i, j, longest))
        if not marked:
            longest -= 1
    return tiles


class _Items:
    """One block of benchmark items with the hashed seeds of each."""

    def __init__(self, items: list[tuple], min_tile: int):
        self.words: dict[str, int] = {}
        self.ids, self.texts, seeds, owners, places = [], [], [], [], []
        for item_id, text in items:
            found = _WORD.findall((text or "").lower())
            if len(found) < min_tile:
                continue
            ids = np.array([self.words.setdefault(w, len(self.words)) for w in found], np.int64)
            hashes = RollingHash(ids).windows(min_tile)
            seeds.append(hashes)
            owners.append(np.full(len(hashes), len(self.ids)))
            places.append(np.arange(len(hashes)))
            self.ids.append(item_id)
            self.texts.append(ids)
        self.seeds = np.concatenate(seeds) if seeds else np.zeros(0, np.uint64)
        order = np.argsort(self.seeds, kind="stable")
        self.seeds = self.seeds[order]
        self.owners = np.concatenate(owners)[order] if owners else order
        self.places = np.concatenate(places)[order] if places else order
        self.distinct = np.unique(self.seeds)
        self.min_tile = min_tile

    def matches(self, text: str | None, coverage: float) -> Iterator[tuple]:
        found = _WORD.findall((text or "").lower())
        ids = np.fromiter(map(self.words.get, found, repeat(-1)), np.int64, len(found))
        if len(ids) < self.min_tile or not len(self.seeds):
            return
        known = np.concatenate([[0], np.cumsum(ids >= 0)])
        starts = np.flatnonzero(known[self.min_tile :] - known[: -self.min_tile] == self.min_tile)
        if not len(starts):
            return
        seeds = RollingHash(ids).windows(self.min_tile)[starts]
        place = np.minimum(np.searchsorted(self.distinct, seeds), len(self.distinct) - 1)
        shared = np.unique(seeds[self.distinct[place] == seeds])
        if not len(shared):
            return
        first, last = np.searchsorted(self.seeds, shared, "left"), np.searchsorted(self.seeds, shared, "right")
        rows = np.concatenate([np.arange(a, b) for a, b in zip(first, last)])
        for k in np.unique(self.owners[rows]).tolist():
            item = self.texts[k]
            reach = np.zeros(len(item) + 1, np.int64)  # no tile reaches beyond the shared seeds
            at = self.places[rows[self.owners[rows] == k]]
            np.add.at(reach, at, 1)
            np.add.at(reach, at + self.min_tile, -1)
            if (np.cumsum(reach)[:-1] > 0).mean() < coverage:
                continue
            tiles = tile(ids, item, self.min_tile)
            share = sum(n for _, _, n in tiles) / len(item)
            if share >= coverage:
                yield self.ids[k], share, len(tiles), max(n for _, _, n in tiles)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_tile: int = 5,
    coverage: float = 0.6,
    block_chars: int = 20_000_000,
) -> DataFrame:
    """One row per document and benchmark item whose words tiles cover by ``coverage`` or more.

    Columns: id, item_id, coverage, tiles, longest (words of the longest tile). Words are
    compared in lower case without punctuation. Items of fewer than ``min_tile`` words can't
    be told from chance and match nothing; null texts and rows with a null id match nothing.
    Repeated rows, on either side, are reported each. The benchmark is sent to the tasks in blocks of about
    ``block_chars`` characters, however large it is; the documents are read once per block
    and never shuffled.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars) or 1
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    schema = LEAKS.format(id=rows.schema["id"].dataType.simpleString(), item=items.schema["item"].dataType.simpleString())
    found = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        part = rows.mapInPandas(_scan([(r["item"], r["text"]) for r in block], min_tile, coverage), schema)
        found = part if found is None else found.union(part)
    return found


def _scan(items: list[tuple], min_tile: int, coverage: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = _Items(items, min_tile)
        for batch in batches:
            pairs = zip(batch["id"].tolist(), batch["text"].tolist())
            found = [(doc, *match) for doc, text in pairs for match in block.matches(text, coverage)]
            yield pd.DataFrame(found, columns=["id", "item_id", "coverage", "tiles", "longest"])

    return run
