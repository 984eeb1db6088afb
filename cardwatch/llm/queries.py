"""Ready-made jobs over a folder of Parquet tables: documents, pages, benchmark, embeddings.

Each takes the session and the folder, runs its operator over the whole table with the
settings used in production, and returns one result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import (
    clusters, language, leaks, lines, near_duplicates, neighbours, packing, personal, shards, urls, warc, wrappers,
)
from cardwatch.session import read_table
from cardwatch.staging import Stages

#: Hosts and paths whose pages may or may not enter the corpus.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

SHARDS = 24


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the URL rules allow or block, and by which rule."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    judged = urls.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, for shards of nearly equal bytes."""
    placed = shards.assign_shards(read_table(spark, tables_dir, "documents"), Stages(spark, "shards"), SHARDS)
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    texts = wrappers.extract_main_text(pages, Stages(spark, "page-texts"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document had and lost, and a digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = lines.drop_repeated_lines(docs, Stages(spark, "lines"), counts=("n_lines", "n_dropped"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the share of the item they hold."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return leaks.find_leaks(docs, benchmark).withColumnRenamed("id", "doc_id")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training windows of 2,048 tokens."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file(), with_ids=False)
    return pieces.drop("ids").withColumnRenamed("id", "doc_id")


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates.near_duplicates(docs, Stages(spark, "near-duplicates")).withColumnRenamed("id", "doc_id")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    found = neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), "id % 20 = 0", 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit(docs.where(~held_out))
    found = language.identify(docs.drop("lang"), model)
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score")
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data, with counts of what the strict rules find."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal.find_personal_data(docs, personal.fit(docs, Stages(spark, "personal")))
    strict = F.filter("personal", lambda s: ~s["added"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal.KINDS), F.sha2(joined(strict), 256).alias("base_sha256"), joined(F.col("personal")).alias("spans"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What an archive of all pages says of each record when it is read back."""
    archive = warc.write_archive(read_table(spark, tables_dir, "pages"), Stages(spark, "archive"))
    return warc.read_archive(archive).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "intact",
    )


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every usable vector, with a digest of the cluster's centroid."""
    found = clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings"), Stages(spark, "clusters"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256")
    )
