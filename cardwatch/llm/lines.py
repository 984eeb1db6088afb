"""Removal of lines that repeat across documents.

Navigation, licence and notice lines appear in many documents. Each line is reduced to a
key, keys are counted over distinct documents, and a key found in enough of them stays
only in the document with the smallest id. Only hashes and positions are shuffled; the
texts move once, to be put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.staging import Stages

WHITE_SPACE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _folded(text: Column) -> Column:
    """A-Z in lower case, all else as it is."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def repeated_lines(
    docs: DataFrame,
    stages: Stages,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 10,
    min_documents: int = 2,
) -> DataFrame:
    """Positions of the lines to drop: id, text_hash and a sorted array ``positions``.

    ``text_hash`` tells apart rows that share an id but not a text.
    """
    key = F.btrim(F.col("line"), F.lit(WHITE_SPACE))
    lines = (
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text_col).alias("text_hash"),
            F.posexplode(F.split(_folded(F.col(text_col)), "\n")).alias("position", "line"),
        )
        .where(F.col("id").isNotNull() & (F.char_length(key) >= min_chars))
        .select("id", "text_hash", "position", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))
    )
    lines = stages.keep("lines", lines)
    found = lines.groupBy("h1", "h2")
    if min_documents == 2:
        repeated = found.agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    else:
        repeated = (
            lines.select("h1", "h2", "id").distinct().groupBy("h1", "h2")
            .agg(F.min("id").alias("first"), F.count("*").alias("documents"))
            .where(F.col("documents") >= min_documents)
        )
    repeated = stages.keep("repeated", repeated.select("h1", "h2", "first"))
    return (
        lines.join(repeated, ["h1", "h2"])
        .where("id > first")
        .groupBy("id", "text_hash")
        .agg(F.sort_array(F.collect_set("position")).alias("positions"))
    )


def _without(lines: Column, positions: Column) -> Column:
    """Lines at other than the sorted ``positions``: the runs between them, joined."""
    bound = F.array(F.struct(lines.alias("lines"), positions.alias("at")))

    def runs(x: Column) -> Column:
        starts = F.concat(F.array(F.lit(-1)), x["at"])
        ends = F.concat(x["at"], F.array(F.size(x["lines"])))
        gaps = F.arrays_zip(starts.alias("a"), ends.alias("b"))
        return F.flatten(F.transform(gaps, lambda g: F.slice(x["lines"], g["a"] + 2, g["b"] - g["a"] - 1)))

    return F.transform(bound, runs)[0]


def drop_repeated_lines(
    docs: DataFrame,
    stages: Stages,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 10,
    min_documents: int = 2,
    counts: tuple[str, str] | None = None,
) -> DataFrame:
    """``docs`` with each text rid of the lines that ``min_documents`` documents share.

    A line's key is the line without white space at its ends and with A-Z lower-cased.
    Keys shorter than ``min_chars`` code points never count. The document with the
    smallest id keeps its lines, all others lose them; a key that repeats within one
    document only is left alone. Null texts stay null, rows with a null id stay as they
    are, and rows that share an id count as one document. ``counts`` names two columns to
    add: lines before dropping, and lines dropped. All other columns are kept.
    """
    drops = repeated_lines(docs, stages, id_col, text_col, min_chars, min_documents).select(
        F.struct("id", "text_hash").alias("__row"), F.col("positions").alias("__positions")
    )
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    joined = docs.withColumn("__row", row).join(drops, "__row", "left").drop("__row")
    text, dropped = F.col(text_col), F.col("__positions")
    if counts:
        newlines = F.char_length(text) - F.char_length(F.translate(text, "\n", ""))
        joined = joined.withColumns({
            counts[0]: F.coalesce(newlines + 1, F.lit(1)).cast("long"),
            counts[1]: F.coalesce(F.size(dropped), F.lit(0)).cast("long"),
        })
    left = F.array_join(_without(F.split(text, "\n"), dropped), "\n")
    return joined.withColumn(text_col, F.when(dropped.isNull(), text).otherwise(left)).drop("__positions")
