"""Synthetic load data: repeatable whatever the partitioning, with the promised spread."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from cardwatch import jobs
from cardwatch import schema as S
from cardwatch.operators import records as REC
from cardwatch.operators import synth as SY

from conftest import comparable_spark_rows, tables_dir


@pytest.fixture(scope="module")
def cities(spark):
    return spark.read.parquet(f"{tables_dir('sf0.001')}/country_cities.parquet")


def test_same_seed_same_rows_whatever_the_partitioning(spark, cities):
    a = SY.synthetic_transactions(spark, SY.synthetic_profiles(spark, 50, 7, num_partitions=1), cities, 3000, 7, num_partitions=1)
    b = SY.synthetic_transactions(spark, SY.synthetic_profiles(spark, 50, 7, num_partitions=5), cities, 3000, 7, num_partitions=7)
    assert comparable_spark_rows(a) == comparable_spark_rows(b)
    c = SY.synthetic_transactions(spark, SY.synthetic_profiles(spark, 50, 8), cities, 3000, 8)
    assert comparable_spark_rows(a) != comparable_spark_rows(c)


def test_distribution_within_tolerance(spark, cities):
    users = 20
    profiles = SY.synthetic_profiles(spark, users, 3)
    txns = SY.synthetic_transactions(spark, profiles, cities, 100_000, 3).cache()
    n = txns.count()
    assert n == 100_000
    assert txns.select("transaction_id").distinct().count() == n
    assert txns.columns == S.TRANSACTION_COLUMNS
    for column, k in (("user_id", users), ("merchant_category", 6)):
        shares = [r["count"] / n for r in txns.groupBy(column).count().collect()]
        assert len(shares) == k and all(abs(s - 1 / k) <= 0.01 for s in shares)
    digits = txns.select(F.substring("merchant_id", 5, 4).cast("int").alias("m"))
    assert digits.agg(F.min("m"), F.max("m")).collect()[0] == (1000, 9999)
    per_user = txns.groupBy("user_id").agg(F.avg("amount").alias("mean"), F.first("user_avg_amount").alias("avg"))
    assert all(abs(r["mean"] - r["avg"]) <= 0.05 * r["avg"] for r in per_user.collect())
    assert txns.where(F.col("amount") < 1.0).count() == 0
    assert txns.where(F.round("amount", 2) != F.col("amount")).count() == 0
    homes = {r.user_id: r.home_country for r in profiles.collect()}
    city_map = {}
    for r in cities.collect():
        city_map.setdefault(r.country, set()).add(r.city)
    for r in txns.groupBy("user_id", "country", "city").count().collect():
        assert r.country == homes[r.user_id] and r.city in city_map[r.country]
    for country in set(homes.values()):
        rows = txns.where(F.col("country") == country).groupBy("city").count().collect()
        total = sum(r["count"] for r in rows)
        assert all(abs(r["count"] / total - 1 / len(city_map[country])) <= 0.02 for r in rows)
    assert txns.where(F.col("is_fraud") | F.col("fraud_type").isNotNull() | (F.col("currency") != "USD")).count() == 0
    txns.unpersist()


def test_profiles(spark):
    p = SY.synthetic_profiles(spark, 1000, 1).collect()
    assert [r.user_id for r in p[:2]] == ["USR_0000", "USR_0001"]
    assert all(20 <= r.avg_amount <= 500 and r.home_country in S.SYNTHETIC_HOME_COUNTRIES for r in p)


def test_generated_messages_decode_to_their_users(spark):
    folder = tables_dir("sf0.001")
    published = jobs.generate_load_transactions(spark, folder)
    decoded = REC.decode_transactions(published.select(F.col("value").cast("binary").alias("value")), keep=[])
    rows = published.collect()
    assert len(rows) == spark.read.parquet(f"{folder}/tx_messages.parquet").count()
    users = {f"USR_{i:04d}" for i in range(jobs.LOAD_USERS)}
    for r in rows:
        obj = json.loads(r.value)
        assert obj["user_id"] == r.key and r.key in users
        assert re.match(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[0-9a-f]{4}-[0-9a-f]{12}$", obj["transaction_id"])
    assert decoded.where(F.col("transaction_id").isNull()).count() == 0


def test_synthetic_profiles_job_follows_the_profile_table(spark):
    folder = tables_dir("sf0.01")
    profiles = jobs.synthetic_profiles(spark, folder)
    assert profiles.columns == ["user_id", "home_country", "avg_amount"]
    assert profiles.count() == spark.read.parquet(f"{folder}/user_profiles.parquet").count()
    assert profiles.select("user_id").distinct().count() == profiles.count()
