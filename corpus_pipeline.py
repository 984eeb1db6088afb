"""From raw documents to packed training windows, in five stages.

``STAGES`` lists them in order. Each takes the session, the documents that the stage before
kept, and the folder of input tables. ``run`` writes each stage's result as Parquet and
gives it to the next, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import language, leaks, lines, near_duplicates, packing
from cardwatch.llm.queries import tokenizer_file
from cardwatch.session import read_table
from cardwatch.staging import Stages


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name the language of documents without a label, and drop those that have none.

    A text that is null or holds no letter has no language. The labelled documents teach
    what the others are; without any, ``lang`` stays null and every text with a letter stays.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    found = language.identify(docs, model, into="__language").where(F.size("__language.spans") > 0)
    return found.withColumn("lang", F.coalesce("lang", "__language.lang")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each repeated line to the first document that has it."""
    kept = lines.drop_repeated_lines(docs, Stages(spark, "lines"))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near duplicates: one with the smallest id of the class.

    Rows are numbered, as ids may repeat, even with different texts. Texts that are null or
    empty, such as those that lost all their lines, are one class.
    """
    stages = Stages(spark, "near-duplicates")
    rows = stages.keep("rows", docs.withColumn("__row", F.monotonically_increasing_id()))
    empty = F.coalesce("text", F.lit("")) == ""
    classes = near_duplicates.near_duplicates(rows.where(~empty), stages, id_col="__row").toDF("__row", "class")
    classes = classes.union(rows.where(empty).select("__row", F.lit(-1).cast("long")))
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "__row")
    first = classes.join(rows.select("__row", "doc_id"), "__row").groupBy("class").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.__row"), "__row", "left_semi").select(*docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    found = leaks.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    leaked = Stages(spark, "leaks").keep("leaked", found.select(F.col("id").alias("doc_id")).distinct())
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in windows of 2,048. Workers still hold memory of earlier stages, so they remember few words."""
    return packing.pack(docs, tokenizer_file(), remembered=50_000).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs, stages = read_table(spark, sf_dir, "documents"), Stages(spark, "corpus")
    for name, stage in STAGES:
        docs = stages.keep(name, stage(spark, docs, sf_dir))
    return docs
