"""URL filtering by rules on a host and the beginning of a path.

A URL is expanded into the expressions that could name it in a rule list, host suffixes
with path prefixes. Expressions meet rules on a short hash, so little is shuffled, and the
full digest confirms each match. The longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    after = r"://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, after, 1), _UPPER, _UPPER.lower()), F.regexp_extract(url, after, 2)


def _keys(frame: DataFrame) -> DataFrame:
    """The expression's digest and, for the join, its first 32 bits."""
    digest = F.sha2(F.concat("rule_host", F.lit("\0"), "rule_path"), 256)
    return frame.withColumn("digest", digest).withColumn("prefix", F.substring("digest", 1, 8))


def judge_urls(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict.

    ``rules`` has the columns host, path and verdict. A rule fits its host and all
    subdomains if the URL's path starts with the rule's path. Of several, the longest
    (host and path together, then host) wins; of equal rules, the alphabetically last
    verdict, so ``block`` beats ``allow``. Where none fits, ``rule`` is null and the verdict
    is ``otherwise``. Every row is judged, repeated ones alike; input columns with the
    names of the new ones are replaced.
    """
    listed = rules.select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")
    ).where("rule_host is not null and rule_path is not null")
    shape = F.struct(F.size(F.split("rule_host", r"\.")).alias("labels"), F.char_length("rule_path").alias("chars"))
    # Few however long the list is: no more than a URL has labels times characters.
    shapes = [(r[0]["labels"], r[0]["chars"]) for r in listed.select(shape).distinct().collect()]
    host, path = host_and_path(F.col(url_col))
    judged = pages.withColumns({"host": host, "path": path})
    if not shapes:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})

    could = [
        F.when(
            (F.size(F.split("host", r"\.")) >= labels) & (F.char_length("path") >= chars),
            F.struct(
                F.substring_index("host", ".", -labels).alias("rule_host"),
                F.substring("path", 1, chars).alias("rule_path"),
            ),
        )
        for labels, chars in shapes
    ]
    # Many URLs share their expressions, so each distinct set of them is judged once.
    judged = judged.withColumn("__could", F.array_compact(F.array(*could)))
    sets = judged.select("__could").distinct()
    strength = F.struct(
        F.char_length(F.concat("rule_host", "rule_path")).alias("length"),
        F.char_length("rule_host").alias("host_length"),
        F.col("rule_verdict").alias("verdict"),
        F.concat("rule_host", "rule_path").alias("rule"),
    )
    best = (
        _keys(sets.select("__could", F.inline("__could")))
        .join(_keys(listed).drop("rule_host", "rule_path").withColumnRenamed("digest", "rule_digest"), "prefix")
        .where("digest = rule_digest")
        .groupBy("__could")
        .agg(F.max(strength).alias("__best"))
    )
    return (
        judged.join(best, "__could", "left")
        .withColumns({"rule": F.col("__best.rule"), "verdict": F.coalesce("__best.verdict", F.lit(otherwise))})
        .drop("__could", "__best")
    )
