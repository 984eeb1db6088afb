"""Language identification of whole texts, with spans for texts that mix languages.

Every word gets a score per language from letter trigrams. The script of a word narrows
the languages that may claim it. A Viterbi pass with a penalty for switching labels each
word, so a stray foreign word doesn't break a span but a foreign paragraph does.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.workers import release_memory

UNDETERMINED = "und"

RESULT = "lang string, score double, spans array<struct<lang:string,words:int>>"

#: First code points of script blocks and their names; a block ends where the next begins.
SCRIPT_STARTS = (
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0900, "devanagari"),
    (0x0980, "indic"),
    (0x0E00, "thai"),
    (0x0E80, "other"),
    (0x10A0, "georgian"),
    (0x1100, "hangul"),
    (0x1200, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "other"),
    (0x3040, "kana"),
    (0x3100, "han"),
    (0xAC00, "hangul"),
    (0xD7B0, "other"),
    (0xF900, "han"),
    (0xFB00, "other"),
)
_STARTS = [start for start, _ in SCRIPT_STARTS]

_WORD = re.compile(r"[^\W\d_]+")

#: Words that one Viterbi pass holds at a time, unless a single text has more.
PASS_WORDS = 800_000

#: Distinct words whose scores a task remembers.
CACHE_WORDS = 200_000


def script_of(word: str) -> str:
    """The script of a word's first letter."""
    return SCRIPT_STARTS[bisect_right(_STARTS, ord(word[0])) - 1][1]


def _trigrams(word: str) -> list[str]:
    padded = f"^{word}$"
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


@dataclass
class LanguageModel:
    """Trigram log-probabilities per language and the scripts each language uses."""

    languages: list[str]
    grams: dict[str, int]
    log_p: np.ndarray  # one row per trigram, the last for unseen ones
    scripts: dict[str, np.ndarray]  # script -> which languages use it
    switch_penalty: float = 12.0

    def score(self, word: str) -> np.ndarray:
        """Log-likelihood of one lower-case word in each language."""
        unseen = len(self.log_p) - 1
        score = self.log_p[[self.grams.get(g, unseen) for g in _trigrams(word)]].sum(axis=0)
        users = self.scripts.get(script_of(word))
        return score if users is None else np.where(users, score, score - 50.0)


def fit(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_per_language: int = 500,
) -> LanguageModel:
    """Learn a model from labelled texts.

    About ``sample_per_language`` whole texts of each language are used, chosen by a hash of
    the id. Spark counts their trigrams and first letters, of which a language has few.
    Rows with a null text or label are ignored. With no usable row, the model knows no
    language and every text is undetermined.
    """
    rows = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], {}, np.zeros((1, 0), np.float32), {})
    chosen = F.lit(False)
    draw = F.pmod(F.xxhash64(F.lit("language sample"), "id"), F.lit(1_000_000))
    for lang, n in sizes.items():
        share = min(1.0, sample_per_language / n)
        chosen = chosen | ((F.col("lang") == lang) & (draw < math.ceil(share * 1_000_000)))
    words = (
        rows.where(chosen)
        .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
        .where("word != ''")
        .groupBy("lang", "word")
        .agg(F.count("*").alias("n"))
    )
    padded = F.concat(F.lit("^"), "word", F.lit("$"))
    grams = F.transform(F.sequence(F.lit(1), F.char_length("word")), lambda at: F.substring(padded, at, F.lit(3)))
    counts = [
        words.select("lang", part.alias("part"), "n").groupBy("lang", "part").agg(F.sum("n").alias("n")).orderBy("part", "lang").collect()
        for part in (F.explode(grams), F.substring("word", 1, 1))
    ]
    return _model(sorted(sizes), *counts)


def _model(languages: list[str], trigrams, first_letters) -> LanguageModel:
    """The model of counts (language, trigram, n) and (language, first letter of a word, n)."""
    column = {lang: k for k, lang in enumerate(languages)}
    grams: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    scripts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for lang, gram, n in trigrams:
        grams[gram][column[lang]] += n
    for lang, letter, n in first_letters:
        scripts[script_of(letter)][column[lang]] += n
    table = np.vstack([*grams.values(), np.zeros(len(languages))]) + 0.1
    words = sum(scripts.values(), np.zeros(len(languages)))
    return LanguageModel(
        languages,
        {g: k for k, g in enumerate(grams)},
        np.log(table / table.sum(axis=0)).astype(np.float32),
        {s: n > 0.01 * words for s, n in scripts.items() if (n > 0.01 * words).any()},
    )


def label_words(scores: np.ndarray, words: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Best language per word for several texts at once.

    ``words`` holds the words of all texts one after the other, as rows of ``scores``, and
    ``lengths`` the words of each text, longest first. All texts advance together, word by word.
    """
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    running = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    switched = np.zeros((len(words), scores.shape[1]), bool)
    origin = np.zeros(len(words), np.int16)
    best = np.zeros((len(lengths), scores.shape[1]), np.float64)
    for t, n in enumerate(running):
        at, before = starts[:n] + t, best[:n]
        if t:
            origin[at] = top = before.argmax(axis=1)
            jump = before[np.arange(n), top][:, None] - penalty
            switched[at] = jump > before
            before = np.maximum(before, jump)
        best[:n] = before + scores[words[at]]
    labels = np.zeros(len(words), np.int16)
    now = best.argmax(axis=1).astype(np.int16)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = starts[:n] + t
        labels[at] = now[:n]
        now[:n] = np.where(switched[at, now[:n]], origin[at], now[:n])
    return labels


class _Labeller:
    def __init__(self, model: LanguageModel):
        self.model = model
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((1024, len(model.languages)), np.float32)

    def _row(self, word: str) -> int:
        row = self.rows[word] = len(self.rows)
        if row == len(self.scores):
            self.scores = np.vstack([self.scores, np.zeros_like(self.scores)])
        self.scores[row] = self.model.score(word)
        return row

    def __call__(self, texts: list[str | None]) -> list[tuple]:
        if len(self.rows) > CACHE_WORDS:
            self.rows.clear()
        rows: dict[int, np.ndarray] = {}
        for k, text in enumerate(texts):
            words = _WORD.findall((text or "").lower())
            if words and self.model.languages and any(c.isalpha() for w in words for c in w):
                known = self.rows
                rows[k] = np.array([known[w] if w in known else self._row(w) for w in words], np.int32)
        order = sorted(rows, key=lambda k: (-len(rows[k]), k))
        labels: dict[int, np.ndarray] = {}
        while order:
            take, total = 0, 0
            while take < len(order) and (not take or total + len(rows[order[take]]) <= PASS_WORDS):
                total += len(rows[order[take]])
                take += 1
            now, order = order[:take], order[take:]
            lengths = np.array([len(rows[k]) for k in now])
            done = label_words(self.scores, np.concatenate([rows[k] for k in now]), lengths, self.model.switch_penalty)
            labels.update(zip(now, np.split(done, np.cumsum(lengths)[:-1])))
        return [self._result(labels.get(k)) for k in range(len(texts))]

    def _result(self, labels: np.ndarray | None) -> tuple:
        if labels is None:
            return UNDETERMINED, 0.0, []
        names = self.model.languages
        totals = np.bincount(labels, minlength=len(names))
        top = int(totals.argmax())
        edges = np.concatenate([[0], np.flatnonzero(np.diff(labels)) + 1, [len(labels)]])
        spans = [{"lang": names[labels[a]], "words": int(b - a)} for a, b in zip(edges, edges[1:])]
        return names[top], float(totals[top] / len(labels)), spans


def identify(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", into: str = "language"
) -> DataFrame:
    """Add a column ``into`` with the language, its share of the words, and the spans.

    A text that is null or holds no letter is ``und`` with score 0 and no spans. Between
    languages with equally many words the alphabetically first wins. Every row gets its
    own result, repeated rows too; a column already named ``into`` is replaced.
    """

    @F.pandas_udf(RESULT)
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = _Labeller(model)
        for texts in batches:
            rows = [r for at in range(0, len(texts), 1000) for r in labeller(texts.iloc[at : at + 1000].tolist())]
            yield pd.DataFrame(rows, columns=["lang", "score", "spans"])
        texts = rows = labeller = None
        release_memory()

    # Spark repeats a deterministic function for each later filter on its result.
    return docs.withColumn(into, label.asNondeterministic()(F.col(text_col)))
