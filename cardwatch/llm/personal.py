"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict rules find data in standard form. Looser generators then propose spans in the rest of
the text, such as phone numbers without a country code or addresses with ``[at]``. Boosted
trees score each proposal by its format and context. They learn from what the rules find, in
a form that hides the marks the rules go by, and from spans that can't be personal, such as
dates. A threshold calibrated on held-out spans selects the proposals that are added. All of
it runs as column expressions on each row.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.staging import Stages

KINDS = ("email", "ip", "card", "phone")

#: Standard forms. Possessive quantifiers and look-behinds keep very long texts linear; a
#: look-ahead in front of a look-behind skips most characters at once.
RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Signs and words that stand for a dot or an at sign where one is hidden from machines.
_DOT, _AT = r"\x20?(?:[(\[]\x20?(?:dot|\.)\x20?[)\]])\x20?", r"\x20?(?:[(\[]\x20?(?:at|@)\x20?[)\]])\x20?"

#: Looser forms: hidden dots and at signs, other separators, numbers without country code.
GENERATORS = {
    "email": rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}+(?:@|{_AT})[A-Za-z0-9-]{{1,63}}+(?:(?:\.|{_DOT})[A-Za-z0-9-]{{1,63}}+){{1,8}}+",
    "ip": rf"(?=[0-9])(?<![0-9.])[0-9]{{1,3}}(?:(?:\.|{_DOT})[0-9]{{1,3}}){{3}}(?![0-9])",
    "card": r"(?=[0-9])(?<![0-9A-Za-z])[0-9](?:[\x20./_-]?[0-9]){12,18}(?![0-9A-Za-z])",
    "phone": r"(?=[(0-9])(?<![0-9A-Za-z])\(?[0-9]{1,4}\)?(?:[\x20./-]{0,2}\(?[0-9]{2,8}\)?){1,5}(?![0-9A-Za-z])",
}

#: What a text must hold for a slow pattern to match at all.
_NEEDED = {RULES["email"]: "@", GENERATORS["email"]: r"@|[(\[]\x20?at"}

_CUES = r"(?i)\b(?:tel|phone|call|fax|mobil|cell|card|visa|credit|mail|contact|write|ip|host|server|address)"
#: What a number right after these counts or names is not a person.
_OTHER = r"(?i)(?:\b(?:no|nr|id|isbn|order|invoice|item|page|pages|version|v|year|since|code|ref)\b[\x20.:#]*|[$€£#=/])$"
_DATE = r"^\(?(?:(?:19|20)[0-9]{2}\D+[0-9]{1,2}\D+[0-9]{1,2}|[0-9]{1,2}\D+[0-9]{1,2}\D+(?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}\D+(?:19|20)[0-9]{2})\b"

_SPAN = "struct<start:int,end:int,value:string,before:string>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, merge: Callable[[Column, Column], Column], first: int, block: int = 64) -> Column:
    """For each value the earlier ones merged, in blocks, so that work grows little faster than the array."""
    merged = lambda xs: F.aggregate(xs, F.lit(first), lambda a, b: merge(a, b))

    def over(blocks: Column) -> Column:
        def inside(totals: Column) -> Column:
            return F.flatten(F.transform(blocks, lambda xs, k: _let(
                merged(F.slice(totals, 1, k)),
                lambda before: F.transform(xs, lambda _, i: merge(before, merged(F.slice(xs, 1, i)))),
            )))

        return _let(F.transform(blocks, merged), inside)

    starts = F.sequence(F.lit(0), F.floor(F.size(values) / block).cast("int"))
    return _let(F.transform(starts, lambda k: F.slice(values, k * block + 1, block)), over)


def _matches(text: Column, pattern: str) -> Column:
    """Whether a text holds a match of a pattern."""
    found = F.regexp_like(text, F.lit(pattern))
    return F.regexp_like(text, F.lit(_NEEDED[pattern])) & found if pattern in _NEEDED else found


def _parted(text: Column, pattern: str) -> Column:
    """Matches of a pattern, and the text before each: arrays ``hits`` and ``gaps``."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.struct(F.split(text, pattern, -1).alias("gaps"), hits.alias("hits"))


def _occurrences(text: Column, pattern: str) -> Column:
    """Matches of a pattern with their code-point bounds and the 24 characters before them."""

    def bounds(x: Column) -> Column:
        gaps = F.slice(x["gaps"], 1, F.size(x["hits"]))
        lengths = F.zip_with(gaps, x["hits"], lambda gap, hit: F.char_length(gap) + F.char_length(hit))
        before = _let(lengths, lambda n: _running(n, lambda a, b: a + b, 0))

        def span(row: Column) -> Column:
            start = row["before"] + F.char_length(row["gap"])
            end = start + F.char_length(row["hit"])
            return F.struct(start.alias("start"), end.alias("end"), row["hit"].alias("value"), F.right(row["gap"], F.lit(24)).alias("before"))

        return F.transform(F.arrays_zip(gaps.alias("gap"), x["hits"].alias("hit"), before.alias("before")), span)

    found = _let(_parted(text, pattern), bounds)
    return F.when(_matches(text, pattern), found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the card checksum."""

    def worth(k: Column) -> Column:
        digit = F.substring(F.reverse(digits), k, F.lit(1)).cast("int")
        return F.when(k % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    places = F.transform(F.sequence(F.lit(1), F.char_length(digits)), worth)
    return F.aggregate(places, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "")
        return F.forall(F.split(value, r"\."), lambda p: (F.char_length(part(p)) <= 3) & (F.right(part(p), F.lit(3)).cast("int") <= 255))
    count = F.char_length(_digits(value))
    if kind == "phone":
        return count.between(9, 15)
    return F.when(count.between(13, 19), _let(_digits(value), luhn)).otherwise(False)


def rule_spans(text: Column, kind: str) -> Column:
    """Spans of one kind that match the rule, leftmost first, and pass its checks."""
    return F.filter(_occurrences(text, RULES[kind]), lambda s: _valid(kind, s["value"]))


def _without_rule_spans(text: Column) -> Column:
    """The text with a line feed for each character that the rules find personal, so that places stay."""

    def without(kind: str, text: Column) -> Column:
        def blanked(x: Column) -> Column:
            blanks = F.transform(x["hits"], lambda hit: F.when(_valid(kind, hit), F.repeat(F.lit("\n"), F.char_length(hit))).otherwise(hit))
            return F.array_join(F.zip_with(x["gaps"], F.concat(blanks, F.array(F.lit(""))), lambda gap, blank: F.concat(gap, blank)), "")

        return F.when(_matches(text, RULES[kind]), _let(_parted(text, RULES[kind]), blanked)).otherwise(text)

    for kind in KINDS:
        text = _let(text, functools.partial(without, kind))
    return text


FEATURES = ("kind", "digits", "length", "groups", "longest", "letters", "cue", "other")


def _plain(kind: str, value: Column) -> Column:
    """The value in one form, whether a rule found it or a generator: no plus sign, brackets or hidden dots."""
    if kind in ("email", "ip"):
        return F.regexp_replace(F.regexp_replace(value, _DOT, "."), _AT, "@")
    return F.trim(F.regexp_replace(value, "[^0-9]+", " "))


def _features(kind: str, span: Column) -> Column:
    def of(value: Column) -> Column:
        groups = F.filter(F.split(value, "[^0-9]+"), lambda g: g != "")
        values = {
            "kind": F.lit(KINDS.index(kind)),
            "digits": F.char_length(_digits(value)),
            "length": F.char_length(value),
            "groups": F.size(groups),
            "longest": F.coalesce(F.array_max(F.transform(groups, F.char_length)), F.lit(0)),
            "letters": F.char_length(F.regexp_replace(value, "[^A-Za-z]", "")),
            "cue": F.regexp_like(span["before"], F.lit(_CUES)),
            "other": F.regexp_like(span["before"], F.lit(_OTHER)),
        }
        return F.struct(*[values[name].cast("double").alias(name) for name in FEATURES])

    return _let(_plain(kind, span["value"]), of)


def _impersonal(kind: str, span: Column) -> Column:
    """Whether a proposal can't be personal data: its checks fail, or it is a date or named otherwise."""
    failed = ~_valid(kind, _plain(kind, span["value"]))
    return failed | F.regexp_like(span["before"], F.lit(_OTHER)) | F.regexp_like(span["value"], F.lit(_DATE))


def examples(text: Column, free: Column, kind: str) -> Column:
    """(label, features) of what the rule found, 1, and of proposals that can't be personal, 0.

    ``free`` is the text without what the rules found.
    """
    def described(label: float) -> Callable[[Column], Column]:
        return lambda s: F.struct(F.lit(label).alias("label"), _features(kind, s).alias("x"))

    other = F.filter(_occurrences(free, GENERATORS[kind]), lambda s: _impersonal(kind, s))
    return F.concat(F.transform(rule_spans(text, kind), described(1.0)), F.transform(other, described(0.0)))


@dataclass
class SpanModel:
    """Boosted trees as nested (feature, threshold, left, right), leaves being numbers."""

    trees: list[tuple[float, object]] = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, x: Column) -> Column:
        """Probability that a proposal is personal data."""

        def branch(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            name, threshold, left, right = node
            return F.when(x[name] <= threshold, branch(left)).otherwise(branch(right))

        total = sum((F.lit(w) * branch(t) for w, t in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * total))


def _nested(node) -> object:
    if node.numDescendants() == 0:
        return float(node.prediction())
    split = node.split()
    return (FEATURES[split.featureIndex()], float(split.threshold()), _nested(node.leftChild()), _nested(node.rightChild()))


def fit(
    docs: DataFrame,
    stages: Stages,
    text_col: str = "text",
    precision: float = 0.95,
    least: int = 20,
) -> SpanModel:
    """Fit trees to the spans in all texts.

    Spans that the rules find are personal. Proposals that fail a rule's checks, are dates or
    follow words such as ``order no.`` aren't. All others are left out, as nobody knows.
    Spans with equal features are counted and learnt as one row with that weight, so the
    trees see few rows however large the corpus is. Three quarters of the texts, by a hash,
    teach the trees and the others calibrate them: for each kind the threshold is the lowest
    at which ``precision`` of the held-out spans were personal, with ``least`` or more spans
    above it. A kind without such a threshold, or a corpus of one class, adds nothing.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    text = F.col(text_col)
    every = _let(_without_rule_spans(text), lambda free: F.concat(*(examples(text, free, kind) for kind in KINDS)))
    held_out = F.pmod(F.xxhash64(text), F.lit(4)) == 0
    spans = docs.where(text.isNotNull()).select(held_out.alias("held_out"), F.explode(every).alias("p"))
    alike = spans.select("p.x.*", "p.label", "held_out").groupBy(*FEATURES, "label", "held_out")
    rows = stages.keep("examples", alike.agg(F.count("*").cast("double").alias("n")))
    learning = rows.where("not held_out")
    if learning.agg(F.count_distinct("label")).first()[0] < 2:
        return SpanModel()
    vectors = VectorAssembler(inputCols=[*FEATURES], outputCol="features").transform(learning.coalesce(4))
    trees = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=1, maxBins=256, weightCol="n").fit(vectors)
    model = SpanModel([(w, _nested(t._call_java("rootNode"))) for w, t in zip(trees.treeWeights, trees.trees)])
    x = F.struct(*FEATURES)
    scored = rows.where("held_out").groupBy("kind", F.round(_let(x, model.score), 2).alias("score"))
    for kind, steps in _by_kind(scored.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("right")).collect()).items():
        n = right = 0
        for score, more, hits in sorted(steps, reverse=True):
            n, right = n + more, right + hits
            if n >= least and right >= precision * n:
                model.thresholds[kind] = score - 0.005
    return model


def _by_kind(rows) -> dict[str, list[tuple]]:
    return {k: [(r["score"], r["n"], r["right"]) for r in rows if KINDS[int(r["kind"])] == k] for k in KINDS}


def _apart(spans: Column) -> Column:
    """Spans without added ones that overlap one of the rules', or an added one that starts earlier."""
    by_start = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("less"), s["order"].alias("order"), s.alias("span")))

    def kept(ranked: Column) -> Column:
        ends = _running(F.transform(ranked, lambda r: r["span"]["end"]), F.greatest, 0)
        far = 2**31 - 1
        rule_starts = F.transform(F.reverse(ranked), lambda r: F.when(r["span"]["added"], far).otherwise(r["start"]))
        nexts = F.reverse(_let(rule_starts, lambda starts: _running(starts, F.least, far)))
        rows = F.arrays_zip(ranked.alias("ranked"), ends.alias("ended"), nexts.alias("next"))
        span = lambda r: r["ranked"]["span"]
        free = lambda r: ~span(r)["added"] | (r["ended"] <= span(r)["start"]) & (r["next"] >= span(r)["end"])
        return F.transform(F.filter(rows, free), span)

    return _let(F.array_sort(by_start), kept)


def find_personal_data(docs: DataFrame, model: SpanModel, text_col: str = "text", into: str = "personal") -> DataFrame:
    """``docs`` with an array ``into`` of spans: kind, start, end (code points) and added.

    Spans are ordered by kind as in ``KINDS``, then start. Those that the rules find are
    always there; ``added`` marks what the model selected, which never overlaps them. Of
    overlapping additions the one that starts first, then the longest, stays. Null and empty
    texts have no spans, and a text may hold any number of them. Every row is searched, repeated rows too, and an input column named
    ``into`` is replaced.
    """
    text = F.col(text_col)

    def listed(kind: str, spans: Column, added: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(
            F.lit(KINDS.index(kind)).alias("order"), s["start"].alias("start"), s["end"].alias("end"),
            F.lit(kind).alias("kind"), F.lit(added).alias("added"),
        ))

    def selected(free: Column, kind: str, threshold: float) -> Column:
        likely = lambda s: ~_impersonal(kind, s) & (_let(_features(kind, s), model.score) >= threshold)
        return listed(kind, F.filter(_occurrences(free, GENERATORS[kind]), likely), True)

    base = F.concat(*[listed(kind, rule_spans(text, kind), False) for kind in KINDS])
    spans = base
    if model.thresholds:
        more = _let(_without_rule_spans(text), lambda free: F.concat(*(selected(free, *t) for t in model.thresholds.items())))
        both = F.struct(base.alias("base"), more.alias("more"))
        spans = _let(both, lambda x: F.when(F.size(x["more"]) == 0, x["base"]).otherwise(_apart(F.concat(x["base"], x["more"]))))
    spans = F.when(text.isNotNull(), F.array_sort(spans))
    kept = F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["added"].alias("added")))
    return docs.withColumn(into, F.coalesce(kept, F.array().cast("array<struct<kind:string,start:int,end:int,added:boolean>>")))
