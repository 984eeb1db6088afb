"""Spelling variants: words of a corpus that are one letter away from a far more frequent one.

A single slip lies in one half of a word and leaves the other half as it was. Words are
therefore grouped by their halves, and each group is searched through an FM index of its
words: the one half is matched exactly, then the match is extended over the other half with
one letter more, less or changed. The second half is searched the same way on words and
index read backwards, so every match grows from an end of the word.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.staging import Stages

LETTER = r"[A-Za-zÀ-ÿ]"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)


def _sorted_rotations(text: np.ndarray) -> np.ndarray:
    """Starts of all rotations of ``text`` in order, found by doubling the length compared."""
    _, rank = np.unique(text, return_inverse=True)
    length = 1
    while True:
        key = rank * len(text) + np.roll(rank, -length)
        order = np.argsort(key, kind="stable")
        steps = np.diff(key[order], prepend=key[order[0]]) != 0
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(steps)
        length *= 2
        if rank[order[-1]] == len(text) - 1 or length >= 2 * len(text):
            return order


class WordIndex:
    """An FM index of distinct words. A match is an interval of sorted suffixes, and grows by one letter a step."""

    def __init__(self, words: list[str]):
        # Read backwards, so that a word's next letter lies before what has been matched.
        text = _codes("\0" + "\0".join(words))[::-1]
        order = _sorted_rotations(text)
        self.size, self.words = len(text), np.array(words, object)
        # Sorted pairs of a letter and the rank of the suffix after it: a pair's place among
        # them is the rank of the suffix that begins with the letter.
        self.pairs = np.sort(text[order - 1] * self.size + np.arange(self.size))
        self.letters = np.unique(text)[1:]
        ends = np.flatnonzero(text[::-1] == 0)
        self.ended = np.searchsorted(ends, self.size - 1 - order[: len(words)]) - 1

    def extended(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the matches that go on with ``letter``."""
        return np.searchsorted(self.pairs, letter * self.size + low), np.searchsorted(self.pairs, letter * self.size + high)

    def one_slip(self, asked: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of asked words, and the indexed words that differ by one letter after the first ``exact`` ones."""
        text = _codes("\0".join(asked) + "\0")
        start = np.concatenate([[0], np.flatnonzero(text == 0)[:-1] + 1])
        right = (np.arange(len(asked)), np.zeros(len(asked), np.int64), np.full(len(asked), len(self.words)))
        wrong = tuple(np.zeros(0, np.int64) for _ in range(4))
        found, at = [], 0
        while len(right[0]) or len(wrong[0]):
            # Matches with a slip: word, place of its next letter, interval.
            word, place, low, high = wrong
            letter = text[start[word] + place]
            low, high = self.extended(low, high, letter)
            found.append((word[(low < high) & (letter == 0)], low[(low < high) & (letter == 0)]))
            on = (low < high) & (letter > 0)
            grown = [tuple(x[on] for x in (word, place + 1, low, high))]

            word, low, high = right
            letter = text[start[word] + at]
            slip = at >= exact[word]
            w, c, lo, hi = word[slip], letter[slip], low[slip], high[slip]
            # Of a run of equal letters only the last is left out, and only a letter unlike the next is put in.
            less = (c > 0) & (text[np.minimum(start[w] + at + 1, len(text) - 1)] != c)
            grown.append((w[less], np.full(less.sum(), at + 1), lo[less], hi[less]))
            other_low, other_high = self.extended(lo[:, None], hi[:, None], self.letters)
            row, column = np.nonzero((other_low < other_high) & (self.letters != c[:, None]))
            lo, hi = other_low[row, column], other_high[row, column]
            grown.append((w[row], np.full(len(row), at), lo, hi))
            changed = c[row] > 0
            grown.append((w[row][changed], np.full(changed.sum(), at + 1), lo[changed], hi[changed]))
            wrong = tuple(map(np.concatenate, zip(*grown)))

            low, high = self.extended(low, high, letter)
            on = (low < high) & (letter > 0)
            right = (word[on], low[on], high[on])
            at += 1
        word, row = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        return word, self.words[self.ended[row]]


def runs_of_letters(docs: DataFrame, least: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word) for every run of at least ``least`` letters, with A-Z lower-cased; null texts have none."""
    found = F.regexp_extract_all(text_col, F.lit(rf"{LETTER}{{{least},}}"), F.lit(0))
    word, plain = F.col("word"), F.octet_length("word") == F.char_length("word")
    lower = F.when(plain, F.lower(word)).otherwise(F.translate(word, _UPPER, _UPPER.lower()))
    return docs.select(F.col(id_col).alias("id"), F.explode(found).alias("word")).withColumn("word", lower)


def _search(group: pa.Table) -> pa.Table:
    """Near words among one group's rows (backwards, word, n, exact, asks)."""
    rows = group.to_pydict()
    turn = slice(None, None, -1 if rows["backwards"][0] else 1)
    counts = dict(zip(rows["word"], rows["n"]))
    asked = {w: exact for w, exact, asks in zip(rows["word"], rows["exact"], rows["asks"]) if asks}
    found = [], []
    if asked:
        asking = [*asked]
        which, found = WordIndex([*counts]).one_slip(asking, np.array([*asked.values()]))
        found = [asking[w][turn] for w in which], [*found]
    word, near = found
    columns = {"word": word, "near": [w[turn] for w in near], "near_n": [counts[w] for w in near]}
    return pa.table({k: pa.array(v, t) for (k, v), t in zip(columns.items(), (pa.string(), pa.string(), pa.int64()))})


def near_words(counted: DataFrame, group_rows: int = 20_000) -> DataFrame:
    """(word, near, near_n): pairs of words with one letter more, less or changed, both ways round.

    ``counted`` has each ``word`` once, with its ``n``. A word asks in the group of its own
    half, and is listed under each half that a word one letter longer or shorter may ask for.
    Halves that more than ``group_rows`` words share are parted: lists in one direction,
    asking words in the other, so no task holds more.
    """

    def half(length: Column, backwards: int) -> Column:
        return F.floor((length + backwards) / 2).cast("int")

    length = F.char_length("word")
    sides = [
        counted.select(
            F.lit(bool(side)).alias("backwards"), (F.reverse("word") if side else F.col("word")).alias("word"), "n",
            half(length, side).alias("own"),
            F.explode(F.array_distinct(F.array(*[half(length + d, side) for d in (-1, 0, 1)]))).alias("exact"),
        )
        for side in (0, 1)
    ]
    rows = sides[0].union(sides[1]).select(
        "backwards", "word", "n", "exact", (F.col("own") == F.col("exact")).alias("asks"),
        F.xxhash64("backwards", F.expr("substring(word, 1, exact)")).alias("half"),
    )
    groups = max(1, math.ceil(2 * counted.count() / group_rows))
    shared = rows.groupBy("half").count().where(F.col("count") > group_rows)
    shared = shared.select("half", F.ceil(F.col("count") / group_rows).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    own, every = F.pmod(F.xxhash64("word"), parts).cast("int"), F.sequence(F.lit(0), parts - 1)
    rows = rows.join(F.broadcast(shared), "half", "left")
    listed = rows.select("*", own.alias("list"), F.explode(every).alias("asking")).withColumn("asks", F.lit(False))
    asking = rows.where("asks").select("*", F.explode(every).alias("list"), own.alias("asking"))
    dealt = listed.unionByName(asking).withColumn("group", F.pmod(F.xxhash64("half", "list", "asking"), F.lit(groups)))
    dealt = dealt.select("backwards", "group", "word", "n", "exact", "asks")
    return dealt.groupBy("backwards", "group").applyInArrow(_search, "word string, near string, near_n long").distinct()


def group_variants(
    words: DataFrame, stages: Stages, least_length: int = 6, least_count: int = 5, times: int = 5
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each distinct ``word`` that is long and frequent enough.

    ``words`` has one row per occurrence. Two words are near if one letter is put in, left
    out or changed. A word's ``form`` is its most frequent near word (of equally frequent
    ones the first in code-point order), if that is at least ``times`` as frequent, else
    null. ``root`` is the end of the chain of forms, or the word itself. ``n_near`` counts
    near words. Null words are left out; no words give an empty result.
    """
    counted = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = stages.keep("counted", counted.where(F.col("n") >= least_count))
    best = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    frequent = -F.col("best.less") >= times * F.col("n")
    formed = counted.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    formed = stages.keep("formed", formed)

    # Counts grow with every step of a chain, so it has few, and each turn doubles the steps taken.
    links = formed.where("form is not null").select("word", F.col("form").alias("root"))
    most = formed.agg(F.max("n")).first()[0] or 1
    longest = max(1, math.ceil(math.log(most / least_count, times))) if times > 1 and most > least_count else 1
    for turn in range(math.ceil(math.log2(longest))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        links = stages.keep(f"links-{turn}", links.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")))
    return formed.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
