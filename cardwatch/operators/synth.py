"""Synthetic users and transactions for load tests, of any size.

Every random draw is a hash of ``(seed, field, row id)``, so the same seed gives the same
rows whatever the number of partitions or executors: ``spark.range`` spreads the ids over
the cluster and each row computes its own draws. Users are drawn uniformly; amounts are
normal around the user's average with a 30% spread, rounded to cents and at least 1.0;
cities come from the country/city table, held per country as a lookup that is broadcast
when its row count allows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schema as S

TWO_POW_53 = float(2**53)
# Largest profile count joined to generated transactions by broadcast.
MAX_BROADCAST_PROFILES = 2_000_000
# Largest country/city table (rows) whose per-country city lists are broadcast.
MAX_BROADCAST_CITY_ROWS = 1_000_000


def uniform(seed: int, field: str, row_id: Column) -> Column:
    """A uniform draw in [0, 1) from 53 bits of ``xxhash64(seed, field, id)``."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(field), row_id)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(TWO_POW_53)


def pick(values: Column, u: Column) -> Column:
    """A uniform element of an array column, given a uniform draw (never null here)."""
    return F.element_at(values, (F.floor(u * F.size(values)) + F.lit(1)).cast("int"))


def synthetic_profiles(
    spark: SparkSession,
    users: int = 100,
    seed: int = 0,
    countries: Sequence[str] = S.SYNTHETIC_HOME_COUNTRIES,
    num_partitions: int | None = None,
) -> DataFrame:
    """``users`` profiles ``USR_0000`` upward: uniform home country, average uniform on [20, 500]."""
    ids = spark.range(0, users, numPartitions=num_partitions) if num_partitions else spark.range(0, users)
    rid = F.col("id")
    return ids.select(
        rid.alias("profile_index"),
        F.format_string("USR_%04d", rid).alias("user_id"),
        pick(F.array(*[F.lit(c) for c in countries]), uniform(seed, "home", rid)).alias("home_country"),
        F.round(F.lit(20.0) + uniform(seed, "avg", rid) * F.lit(480.0), 2).alias("avg_amount"),
    )


def _uuid_text(seed: int, row_id: Column) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("txn"), row_id.cast("string")))
    return F.concat_ws(
        "-",
        h.substr(1, 8),
        h.substr(9, 4),
        F.concat(F.lit("4"), h.substr(14, 3)),
        h.substr(17, 4),
        h.substr(21, 12),
    )


def synthetic_transactions(
    spark: SparkSession,
    profiles: DataFrame,
    country_cities: DataFrame,
    n: int,
    seed: int = 0,
    start: _dt.datetime = _dt.datetime(2025, 6, 2, tzinfo=_dt.timezone.utc),
    end: _dt.datetime = _dt.datetime(2025, 6, 16, tzinfo=_dt.timezone.utc),
    num_partitions: int | None = None,
) -> DataFrame:
    """``n`` transactions of the given profiles (``profile_index, user_id, home_country, avg_amount``)."""
    users = profiles.count()
    if users == 0:
        raise ValueError("at least one profile is needed")
    start_us = int(start.timestamp() * 1_000_000)
    span_us = int(end.timestamp() * 1_000_000) - start_us
    ids = spark.range(0, n, numPartitions=num_partitions) if num_partitions else spark.range(0, n)
    rid = F.col("id")
    u1 = F.lit(1.0) - uniform(seed, "amount1", rid)
    u2 = uniform(seed, "amount2", rid)
    normal = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(6.283185307179586) * u2)
    draws = ids.select(
        rid,
        F.floor(uniform(seed, "user", rid) * F.lit(users)).alias("profile_index"),
        _uuid_text(seed, rid).alias("transaction_id"),
        normal.alias("z"),
        F.format_string("MER_%d", F.lit(1000) + F.floor(uniform(seed, "merchant", rid) * F.lit(9000))).alias(
            "merchant_id"
        ),
        pick(F.array(*[F.lit(c) for c in S.MERCHANT_CATEGORIES]), uniform(seed, "category", rid)).alias(
            "merchant_category"
        ),
        uniform(seed, "city", rid).alias("u_city"),
        F.timestamp_micros(F.lit(start_us) + F.floor(uniform(seed, "time", rid) * F.lit(span_us))).alias("timestamp"),
    )
    prof = profiles.select("profile_index", "user_id", "home_country", "avg_amount")
    if users <= MAX_BROADCAST_PROFILES:
        prof = F.broadcast(prof)
    cities = country_cities.groupBy(F.col("country").alias("home_country")).agg(
        F.array_sort(F.collect_list("city")).alias("cities")
    )
    # One row per country; broadcast when the table's row count bounds it.
    if country_cities.count() <= MAX_BROADCAST_CITY_ROWS:
        cities = F.broadcast(cities)
    joined = draws.join(prof, "profile_index").join(cities, "home_country", "left")
    avg = F.col("avg_amount")
    amount = F.greatest(F.lit(1.0), F.round(avg + F.col("z") * F.lit(0.3) * avg, 2))
    return joined.select(
        "transaction_id",
        "user_id",
        amount.alias("amount"),
        F.lit("USD").alias("currency"),
        "merchant_id",
        "merchant_category",
        F.col("home_country").alias("country"),
        pick(F.col("cities"), F.col("u_city")).alias("city"),
        "timestamp",
        F.lit(False).alias("is_fraud"),
        F.lit(None).cast("string").alias("fraud_type"),
        avg.alias("user_avg_amount"),
    )
