"""What Python workers still hold when work has ended."""

from __future__ import annotations

import tracemalloc

from cardwatch.llm import near_duplicates


def test_shingling_holds_no_words_afterwards():
    text = " ".join(f"word{k}" for k in range(200_000))  # made-up words that all differ
    near_duplicates.shingles("a text that loads what shingling needs")
    tracemalloc.start()
    try:
        hashes, _ = near_duplicates.shingles(text)
        held = tracemalloc.get_traced_memory()[0] - hashes.nbytes
    finally:
        tracemalloc.stop()
    assert len(hashes) == 199_996
    assert held < 5_000_000
