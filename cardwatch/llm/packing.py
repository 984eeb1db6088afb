"""Packing of tokenised documents into training windows of one length.

Whole windows are cut from long documents. What is left over is dealt to windows by
multiway differencing: partial partitions merge so that the fullest window of one meets
the emptiest of the other, which leaves windows of nearly equal size. If the fullest
still exceeds the capacity, the deal is made again with one more window.
"""

from __future__ import annotations

import functools
import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.workers import release_memory

PIECES = (
    "id {id}, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, ids array<int>"
)
COLUMNS = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]

#: A sign that is one token and rare in texts.
MARK = "~"


def deal(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items to ``windows`` sets of nearly equal size; returns the items of each set."""
    heap = []
    for k, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[-1] = size
        heap.append((-size, k, sums, [()] * (windows - 1) + [(k,)]))
    heapq.heapify(heap)
    made = len(sizes)
    while len(heap) > 1:
        _, _, a, of_a = heapq.heappop(heap)
        _, _, b, of_b = heapq.heappop(heap)
        sums = a + b[::-1]
        order = np.argsort(sums, kind="stable")
        sets = [(of_a[i], of_b[windows - 1 - i]) if of_a[i] and of_b[windows - 1 - i] else of_a[i] or of_b[windows - 1 - i] for i in order]
        sums = sums[order]
        heapq.heappush(heap, (int(sums[0] - sums[-1]), made, sums, sets))
        made += 1
    return [_flat(x) for x in heap[0][3]] if heap else []


def _flat(nested: tuple) -> list[int]:
    """Items of nested pairs, without recursion."""
    items, todo = [], [nested]
    while todo:
        x = todo.pop()
        if isinstance(x, tuple):
            todo.extend(x)
        else:
            items.append(x)
    return sorted(items)


def windows_of(sizes: list[int], capacity: int) -> list[list[int]]:
    """Fewest windows, from the least possible count up, into which ``deal`` fits the items."""
    count = -(-sum(sizes) // capacity)
    while True:
        dealt = deal(sizes, count)
        if all(sum(sizes[i] for i in window) <= capacity for window in dealt):
            return dealt
        count += 1


class Encoder:
    """Token ids of whole texts, where the tokenizer meets a frequent word only once.

    For tokenizers that drop white space, so that the ids of a text are those of its words in
    order. Known words are held in two generations: when the recent one is full it becomes
    the older one, whose words are forgotten unless texts still use them.
    """

    def __init__(self, tokenizer_file: str, remembered: int = 250_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        mark = self._encode([MARK])[0]
        apart = np.concatenate(self._encode(["a", "b", MARK]))
        if len(mark) != 1 or not np.array_equal(self._encode([f" a\nb {MARK} "])[0], apart):
            raise ValueError("the tokenizer doesn't drop white space")
        self.mark = mark[0]
        self.remembered = remembered
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4") for x in found]

    def _learn(self, words: list[str]) -> None:
        """Encode many words as one text with a mark between them, which costs less than one by one."""
        alone = [w for w in words if MARK in w]
        self.recent.update((w, ids.tobytes()) for w, ids in zip(alone, self._encode(alone)))
        words = [w for w in words if MARK not in w] if alone else words
        # What the tokenizer returns takes far more memory than the ids, so it gets few texts at a time.
        for first in range(0, len(words), 10_000):
            groups = [words[at : at + 500] for at in range(first, min(first + 10_000, len(words)), 500)]
            for group, ids in zip(groups, self._encode([f" {MARK} ".join(g) for g in groups])):
                raw, marks = ids.tobytes(), (4 * np.flatnonzero(ids == self.mark)).tolist()
                self.recent.update((w, raw[a:b]) for w, a, b in zip(group, [0, *(m + 4 for m in marks)], [*marks, len(raw)]))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        if len(self.recent) > self.remembered:
            self.recent, self.older = {}, self.recent
        recent, older = self.recent, self.older
        missing = [w for w in words if w not in recent]
        fresh = [w for w in missing if w not in older]
        recent.update((w, older[w]) for w in missing if w in older)
        self._learn(fresh)
        return [recent[w] for w in words]

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; a null text has none."""
        split = pc.utf8_split_whitespace(texts)
        last_words = np.cumsum(pc.fill_null(pc.list_value_length(split), 0).to_numpy()) - 1
        words = split.flatten().dictionary_encode()
        del split
        raw, codes = self._encode_words(words.dictionary.to_pylist()), words.indices.to_numpy()
        held = np.frombuffer(b"".join(raw), "<u4")
        size = np.fromiter(map(len, raw), np.int32, len(raw)) // 4
        del raw
        sizes = size[codes]
        ends = np.cumsum(sizes, dtype=np.int32)
        # Word by word, the places of its ids among all that are held.
        place = np.repeat(np.cumsum(size, dtype=np.int32)[codes] - ends, sizes)
        place += np.arange(len(place), dtype=np.int32)
        found = np.split(held[place], np.append(ends, 0)[last_words])[: len(texts)]
        # Arrow parts words at these four characters, tokenizers don't.
        whole = pc.fill_null(pc.match_substring_regex(texts, "[\x1c-\x1f]"), False)
        for k in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            found[k] = self._encode([texts[k].as_py()])[0]
        return found


def _parts(texts: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """Stretches (first, count) of rows with about ``most`` bytes of text each."""
    filled = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)) // most
    edges = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(texts)]
    return ((a, b - a) for a, b in zip(edges, edges[1:]))


@functools.cache
def encoder(tokenizer_file: str, remembered: int) -> Encoder:
    """The encoder of a Python worker, which keeps the words it knows from task to task."""
    return Encoder(tokenizer_file, remembered)


class _Packer:
    """Places the documents of one partition; ``rows`` holds the pieces that have a place."""

    def __init__(self, capacity: int, largest_piece: int, pool_windows: int, with_ids: bool, sequence: int):
        self.capacity, self.largest_piece = capacity, largest_piece
        self.pool_tokens, self.with_ids, self.sequence = pool_windows * capacity, with_ids, sequence
        self.pool: list[tuple] = []
        self.pooled = 0
        self.rows: list[tuple] = []

    def add(self, doc, ids: np.ndarray) -> None:
        total = len(ids)
        rest = total % self.capacity
        whole = total - rest
        for start in range(0, whole, self.capacity):
            self._place([(doc, start, ids[start : start + self.capacity], total)])
        parts = -(-rest // self.largest_piece)
        edges = [whole + rest * k // parts for k in range(parts + 1)] if parts else []
        self.pool += [(doc, a, ids[a:b], total) for a, b in zip(edges, edges[1:])]
        self.pooled += rest
        if self.pooled >= self.pool_tokens:
            self.empty_pool()

    def empty_pool(self) -> None:
        if self.pool:
            for window in windows_of([len(ids) for _, _, ids, _ in self.pool], self.capacity):
                self._place([self.pool[i] for i in window])
        self.pool, self.pooled = [], 0

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            kept = ids.view("<i4") if self.with_ids else None
            self.rows.append((doc, start, len(ids), zlib.crc32(ids), total, self.sequence, offset, kept))
            offset += len(ids)
        self.sequence += bool(pieces)

    def taken(self, id_type: pa.DataType) -> pa.RecordBatch:
        columns = [*zip(*self.rows)]
        self.rows = []
        types = [id_type, *[pa.int64()] * 6, pa.list_(pa.int32())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], COLUMNS)


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
    largest_piece: int = 512,
    pool_windows: int = 64,
    with_ids: bool = True,
    remembered: int = 500_000,
) -> DataFrame:
    """One row per piece of a document, with the window (``sequence_id``) it lies in.

    Each text is encoded whole, then closed by ``end_id``; a null or empty text has that id
    alone. Each row of ``docs`` is a document of its own, repeated rows too, and each of its
    ids lies in exactly one piece. The rest of a document after its full windows is cut into
    pieces of at most ``largest_piece`` ids, so that windows fill evenly, and dealt in pools
    of about ``pool_windows`` windows. Pools never cross a partition, so nothing is shuffled
    and memory is bounded; at most one pool a partition is small. ``ids`` holds the piece's
    token ids, or null without ``with_ids``. A Python worker remembers the ids of up to twice
    ``remembered`` words; fewer take less memory and more time.
    """
    schema = PIECES.format(id=docs.schema[id_col].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file, remembered)
        packer = _Packer(capacity, largest_piece, pool_windows, with_ids, TaskContext.get().partitionId() << 40)
        id_type = pa.null()
        for batch in batches:
            id_type = batch.schema.field(0).type
            for first, count in _parts(batch.column(1), 32 * remembered):
                part = batch.slice(first, count)
                for doc, ids in zip(part.column(0).to_pylist(), encode(part.column(1))):
                    packer.add(doc, np.append(ids, np.uint32(end_id)).astype("<u4"))
                if len(packer.rows) >= 5000:
                    yield packer.taken(id_type)
        packer.empty_pool()
        if packer.rows:
            yield packer.taken(id_type)
        batch = part = packer = None
        release_memory()

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
