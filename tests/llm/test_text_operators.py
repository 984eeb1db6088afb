"""Operators on whole texts against plain Python versions, over made-up rows and odd ones."""

from __future__ import annotations

import os
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import language, leaks, lines, near_duplicates, packing, personal, queries, shards
from cardwatch.session import read_table
from cardwatch.staging import Stages
from conftest import tables_dir

A = "the quick brown fox jumps over the lazy dog while seven small birds sing in the old tree near our house"
B = "a completely different sentence about rivers mountains and the weather of late spring in northern valleys"
ODD = [None, "", " ", "\n\n", "!!!", "x", "Ünïcode text \x00 é", A, A, B * 300]


def _docs(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, positions string").repartition(3)


@pytest.fixture()
def stages(spark):
    return Stages(spark, "tests")


def test_repeated_lines_match_a_plain_version(spark, stages):
    texts = [*ODD, "Same line here\nonly one", " SAME LINE HERE\t\nkept\nkept", "short\nshort", "kept twice here\nkept twice here", None]
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    found = lines.drop_repeated_lines(_docs(spark, texts), stages, counts=("n", "gone"))
    assert found.columns == ["doc_id", "text", "positions", "n", "gone"]
    for r in found.collect():
        all_lines = (texts[r.doc_id] or "").split("\n")
        kept = [x for x in all_lines if len(key(x)) < 10 or min(holders[key(x)]) == r.doc_id]
        assert (r.text or "") == "\n".join(kept) and (r.text is None) == (texts[r.doc_id] is None)
        assert (r.n, r.gone) == (len(all_lines), len(all_lines) - len(kept))


def test_rows_that_share_an_id_lose_their_own_lines_only(spark, stages):
    rows = [(1, "a line in both\nx"), (2, "y\na line in both"), (2, "a line in both\nz"), (None, "a line in both")]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), stages)
    assert sorted(map(str, found.collect())) == sorted(
        map(str, spark.createDataFrame([(1, "a line in both\nx"), (2, "y"), (2, "z"), (None, "a line in both")], found.schema).collect())
    )


@pytest.mark.parametrize("hubs", [8, 1])
def test_near_duplicates_match_all_pairs(spark, stages, hubs):
    words = [f"{w}{i}" for i in range(3) for w in A.split()]
    edited = [" ".join(words[:k] + ["changed"] + words[k + 1 :]) for k in range(0, 60, 7)]
    # A long chain: neighbours are alike, its ends are not, so no one hub meets all.
    edited += [" ".join(f"w{i}" for i in range(k, k + 80)) for k in range(0, 160, 5)]
    texts = [*ODD, *edited, " ".join(words), B, B.upper() + "!", B + " with a wholly new and much longer ending than before here"]
    sets = [set(near_duplicates.shingles(t)[0].tolist()) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and len(a & b) >= 0.8 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = near_duplicates.near_duplicates(_docs(spark, texts), stages, hubs=hubs).collect()
    assert {r.id: r.class_id for r in found} == dict(enumerate(root)) and len(found) == len(texts)


def test_overlaps_count_shared_items():
    rng = np.random.default_rng(4)
    left, right = ([np.unique(rng.integers(-50, 50, n)).astype(np.int32) for n in sizes] for sizes in ((1, 30, 60), (5, 80)))
    want = [[len(set(a.tolist()) & set(b.tolist())) for b in right] for a in left]
    assert near_duplicates._overlaps(left, right, columns=7).tolist() == want


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 300).astype(np.uint64)
    once = np.ones(200, np.int64)
    a, b = near_duplicates.sketches([(items[:200], once), (items[50:250], once)], 2000)
    assert abs((a == b).mean() - 150 / 250) < 0.05


def test_near_duplicates_may_differ_in_a_repeated_notice(spark, stages):
    texts = []
    for k in range(30):
        text, notice = (" ".join(f"{x}{k}x{i}" for i in range(n)) for x, n in (("w", 104), ("n", 20)))
        texts += [text, " ".join([text, *[notice] * 20])]
    found = near_duplicates.near_duplicates(_docs(spark, texts), stages).collect()
    assert {r.id: r.class_id for r in found} == {i: i - i % 2 for i in range(60)}


def test_tiles_find_reordered_passages(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = _docs(spark, [f"{A} seven eight nine ten eleven twelve {B} ONE, two three four five six.", A, item[:30], None, "", item])
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id int, text string")
    found = sorted(map(tuple, leaks.find_leaks(docs, benchmark).collect()))
    assert found == [(0, 7, 1.0, 2, 6), (5, 7, 1.0, 1, 12)]
    blocks = leaks.find_leaks(docs, benchmark, block_chars=20)
    assert sorted(map(tuple, blocks.collect())) == found


def test_tiles_take_the_longest_match_first():
    doc, item = np.array([1, 2, 3, 9, 1, 2, 3, 4, 5]), np.array([1, 2, 3, 4, 5, 1, 2, 3])
    assert leaks.tile(doc, item, 3) == [(4, 0, 5), (0, 5, 3)]


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "it's 5's ,'s ''s rock'n'roll <|endoftext|> 1234 a\x1cb", "~ a~b ~~ \u0130. e\u0301\u3000\x85x ~", A * 40]
    pieces = packing.pack(_docs(spark, texts), file, capacity=256, largest_piece=64).collect()
    whole = Tokenizer.from_file(file)
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.id == i), key=lambda p: p.start)
        assert [x for p in own for x in p.ids] == whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) for p in own)
    windows = defaultdict(list)
    for p in pieces:
        windows[p.sequence_id].append((p.offset, p.length))
    for window in windows.values():
        ends = [0, *np.cumsum([n for _, n in sorted(window)])]
        assert [o for o, _ in sorted(window)] == ends[:-1] and ends[-1] <= 256


def test_dealt_windows_are_nearly_equal():
    sizes = np.random.default_rng(2).integers(1, 500, 400).tolist()
    dealt = packing.deal(sizes, 50)
    sums = [sum(sizes[i] for i in window) for window in dealt]
    assert sorted(i for w in dealt for i in w) == list(range(400)) and max(sums) - min(sums) < 60


def test_shards_are_even_and_slots_have_no_gaps(spark, stages):
    texts = [*ODD, *[A] * 300, *[f"{A} {i}" * (i % 7 + 1) for i in range(400)]]
    found = shards.assign_shards(_docs(spark, texts), stages, 5).collect()
    assert sorted(r.id for r in found) == list(range(len(texts)))
    assert all(r.size == len((texts[r.id] or "").encode()) + 8 for r in found)
    held = defaultdict(list)
    for r in found:
        held[r.shard].append(r)
    sizes = [sum(r.size for r in rows) for rows in held.values()]
    assert len(held) == 5 and max(sizes) - min(sizes) <= 2 * max(r.size for r in found)
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in held.values())


def test_languages_and_spans(spark):
    german = "der schnelle braune fuchs springt über den faulen hund während sieben kleine vögel singen"
    russian = "быстрая лиса прыгает через ленивую собаку и птицы поют"
    rows = [(i, t, lang) for i, (t, lang) in enumerate([(A, "en"), (B, "en"), (german, "de"), (russian, "ru"), (A, None), (None, "en")])]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [A, german.upper(), russian, None, "", "12 34 !?", f"{A} {german} {german}"]
    found = {r.doc_id: r.language for r in language.identify(_docs(spark, texts), model).collect()}
    assert [found[i].lang for i in range(7)] == ["en", "de", "ru", "und", "und", "und", "de"]
    assert [s.lang for s in found[6].spans] == ["en", "de"] and all(0 <= x.score <= 1 for x in found.values())
    none = language.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.language.lang for r in language.identify(_docs(spark, texts), none).collect()} == {"und"}


def test_a_stray_word_never_breaks_a_very_long_text(spark):
    rows = [(1, "the house and the old tree", "en"), (2, "la casa y el perro grande", "es")]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    text = "the old house " * 66_666 + "the la casa the" + " and the tree" * 20_000
    found = language.identify(_docs(spark, [text]), model).first().language
    assert [tuple(s) for s in found.spans] == [("en", 260_002)] and found.score == 1.0


def test_held_out_documents_are_told_apart(spark):
    folder = tables_dir("sf0.1")
    labels = {r.doc_id: r.lang for r in read_table(spark, folder, "documents").select("doc_id", "lang").collect()}
    right = defaultdict(list)
    for r in queries.predict_languages(spark, folder).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        if r.held_out and labels[r.doc_id] and r.lang_pred != "und":
            right[labels[r.doc_id]].append(r.lang_pred == labels[r.doc_id])
    accuracy = {lang: sum(hits) / len(hits) for lang, hits in right.items()}
    assert len(accuracy) >= 4 and min(accuracy.values()) > 0.97, accuracy


def test_label_words_is_the_best_path():
    from itertools import product

    rng = np.random.default_rng(3)
    scores, lengths, penalty = rng.normal(0, 2, (9, 3)), np.array([5, 3, 1]), 1.5
    got, at = language.label_words(scores, np.arange(len(scores)), lengths, penalty), 0
    for n in lengths:
        part = scores[at : at + n]
        worth = lambda p: sum(part[i, k] for i, k in enumerate(p)) - penalty * sum(a != b for a, b in zip(p, p[1:]))
        assert tuple(got[at : at + n]) == max(product(range(3), repeat=int(n)), key=worth)
        at += n


def test_personal_data_follows_the_rules(spark, stages):
    # Invented addresses and numbers; 4111... is the usual test card number.
    texts = [
        *ODD, "a@b.c_d@e.f mail x.y@z.org.", "10.0.0.255 1.2.3.256 0010.2.3.4.5", "4111 1111 1111 1111 and 4111 1111 1111 1112",
        "call +1 (212) 555-0100 or +12", "1" * 5000, "é +49 30 123456 é a@b.de",
    ]
    rules = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0
        return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    found = personal.find_personal_data(_docs(spark, texts), personal.fit(_docs(spark, texts), stages)).collect()
    for r in found:
        want = [(k, m.start(), m.end()) for k, p in rules.items() for m in re.finditer(p, texts[r.doc_id] or "") if valid(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in r.personal if not s.added] == want


def test_the_model_adds_what_the_rules_miss(spark, stages):
    # Invented people, numbers and addresses.
    rng = np.random.default_rng(5)
    number = lambda *sizes: " ".join("".join(map(str, rng.integers(1, 10, n))) for n in sizes)
    texts = []
    for k in range(600):
        texts += [
            f"Please call +{number(2, 3, 7)} or write to anna{k}@mail{k % 9}.example.org soon.",
            f"Met on 2024-{rng.integers(1, 13):02}-{rng.integers(1, 29):02} about order no. {number(3, 3, 5)} and item {number(10)}.",
        ]
    model = personal.fit(_docs(spark, texts), stages, least=10)
    assert {"phone", "email"} <= model.thresholds.keys()
    new = {
        "Please call 030 557 1234567 now": [("phone", "030 557 1234567")],
        "or write to otto [at] post [dot] example [dot] org today": [("email", "otto [at] post [dot] example [dot] org")],
        "Met on 2023-11-05 about order no. 123 456 78912 with 12 people": [],
        "Please call +49 30 1234567, a@b.org": [],
    }
    rows = personal.find_personal_data(_docs(spark, [*new]), model).collect()
    assert {r.text: [(s.kind, r.text[s.start : s.end]) for s in r.personal if s.added] for r in rows} == new
    assert [len(r.personal) for r in sorted(rows, key=lambda r: r.doc_id)] == [1, 1, 0, 2]


def test_every_text_teaches_what_is_personal(spark, stages):
    # Invented numbers, in few of many texts.
    texts = [f"Please call +49 {300 + k} {5551000 + k} soon." for k in range(200)]
    texts += [f"Met on 2024-{k % 12 + 1:02}-{k % 28 + 1:02} about order no. {300 + k} 555 {10000 + k}." for k in range(200)]
    docs = _docs(spark, texts).select("text").union(spark.range(45_000).selectExpr("concat('nothing ', id)"))
    assert "phone" in personal.fit(docs, stages, least=35).thresholds


def test_one_text_may_hold_very_many_addresses(spark):
    text = " ".join(f"u{k}@a.org" if k % 2 else f"u{k} [at] a.org" for k in range(100_000))
    model = personal.SpanModel([(1.0, 1.0)], {"email": 0.5})
    began = time.monotonic()
    spans = personal.find_personal_data(_docs(spark, [text]), model).first().personal
    assert time.monotonic() - began < 60
    assert [(s.start, s.end, not s.added) for s in spans] == [(m.start(), m.end(), "@" in m[0]) for m in re.finditer(r"u\d+( \[at\] |@)a.org", text)]


def test_added_spans_overlap_nothing(spark):
    rng = np.random.default_rng(6)
    span = "array<struct<order:int,start:int,end:int,kind:string,added:boolean>>"
    rows = []
    for _ in range(60):
        rule, at = [], 0
        for _ in range(rng.integers(0, 90)):
            at += int(rng.integers(0, 9))
            rule.append((0, at, at + 3, "r", False))
            at += 3
        rows.append(([*rule, *((1, int(a), int(a + n), "m", True) for a, n in zip(rng.integers(0, 600, 40), rng.integers(1, 6, 40)))],))
    found = spark.createDataFrame(rows, f"spans {span}").select("spans", personal._apart(F.col("spans")).alias("kept")).collect()
    meets = lambda a, b: a.start < b.end and b.start < a.end
    rank = lambda s: (s.start, -s.end, s.order)
    for r in found:
        want = [s for s in r.spans if not s.added or not any(meets(s, o) and (not o.added or rank(o) < rank(s)) for o in r.spans if o is not s)]
        assert sorted({*map(tuple, r.kept)}) == sorted({*map(tuple, want)})


@pytest.mark.parametrize("run", [
    lambda d, s: lines.drop_repeated_lines(d, s), lambda d, s: near_duplicates.near_duplicates(d, s),
    lambda d, s: shards.assign_shards(d, s, 4), lambda d, s: personal.find_personal_data(d, personal.fit(d, s)),
    lambda d, s: packing.pack(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
])
def test_empty_tables_give_empty_results(spark, stages, run):
    assert run(_docs(spark, ["x"]).limit(0), stages).count() == 0
