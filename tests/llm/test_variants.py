"""Spelling variants against a search of all pairs, over made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cardwatch.llm import variants
from cardwatch.staging import Stages


def one_slip(a: str, b: str) -> bool:
    """Whether ``b`` is ``a`` with one letter put in, left out or changed."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def plain_variants(words, least_length=6, least_count=5, times=5):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= least_length and c >= least_count}
    near = {w: [v for v in n if one_slip(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= times * n[w] else None for w, v in form.items()}
    rows = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n[w], len(near[w]), form[w] and n[form[w]]))
    return sorted(rows)


def made_up_words(seed: int) -> list[str]:
    """Few letters and many repeats, so that runs of equal letters and chains of forms occur."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abà", k=draw.randint(5, 8))) for _ in range(150)]
    chain = ["colours"] * 700 + ["colour"] * 130 + ["colouf"] * 25 + ["coiouf"] * 5
    return [w for w in words for _ in range(draw.choice([4, 5, 6, 30, 160]))] + chain + ["aaaaaa"] * 9 + ["aaaaaaa"] * 9 + ["z" * 3000] * 6 + ["z" * 3001] * 40


@pytest.mark.parametrize("seed", range(3))
def test_index_finds_every_slip_after_the_exact_part(seed):
    words = sorted({w for w in made_up_words(seed) if len(w) < 20})
    index = variants.WordIndex(words)
    for share in (0, 3):
        which, near = index.one_slip(words, variants.np.full(len(words), share))
        found = Counter((words[w], v) for w, v in zip(which, near))
        all_near = {(a, b) for a in words for b in words if one_slip(a, b)}
        assert set(found.values()) <= {1} and found.keys() <= all_near
        assert {(a, b) for a, b in all_near if a[:share] == b[:share] and one_slip(a[share:], b[share:])} <= found.keys()
        if not share:
            assert found.keys() == all_near


@pytest.mark.parametrize("group_rows", [20_000, 7])
def test_pairs_whatever_the_size_of_groups(spark, group_rows):
    n = Counter(w for w in made_up_words(9) if len(w) >= 6)
    found = variants.near_words(spark.createDataFrame([*n.items()], "word string, n long"), group_rows).collect()
    assert sorted(map(tuple, found)) == sorted((a, b, n[b]) for a in n for b in n if one_slip(a, b))


def test_forms_and_roots(spark):
    words = made_up_words(4)
    table = spark.createDataFrame([(w, i) for i, w in enumerate([*words, None, ""])], "word string, n long")
    found = variants.group_variants(table, Stages(spark, "test")).collect()
    assert sorted(map(tuple, found)) == plain_variants(words)
    assert ("coiouf", "colouf", "colours", 5, 1, 25) in map(tuple, found)
    assert variants.group_variants(table.limit(0), Stages(spark, "test")).collect() == []


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Straße ÀBCDEF, short x1abcdefg2 ABCDEFg'"), (2, None), (3, ""), (3, "Ünicode-Ünicode")], "doc_id long, text string")
    found = variants.runs_of_letters(docs.selectExpr("*", "'clash' as word")).collect()
    assert sorted(map(tuple, found)) == [(1, "abcdefg"), (1, "abcdefg"), (1, "straße"), (1, "Àbcdef"), (3, "Ünicode"), (3, "Ünicode")]
