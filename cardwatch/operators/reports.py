"""What banks' fraud reports say of merchants and of accounts that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.components import components
from cardwatch.staging import Stages


def reported_fraud(reports: DataFrame) -> DataFrame:
    """Reports that call a transaction fraud and name it."""
    return reports.where((F.col("outcome") == "fraud") & (F.col("transaction_id") != ""))


def compromised_merchants(txns: DataFrame, reports: DataFrame, least_victims: int = 5, least_score: float = 4.0) -> DataFrame:
    """Merchants whose visitors are defrauded afterwards more often than equally active users.

    A victim is a user with a reported row; only the rows before the first such one count.
    Users are compared within bands of activity (1, 2-3, 4-7 rows and so on): ``expected``
    is how many victims the merchant would have if its visitors were drawn from their bands
    at random, and ``score`` is the distance from it in standard deviations.
    """
    fraud = reported_fraud(reports).select("transaction_id", F.lit(True).alias("fraud")).distinct()
    rows = txns.select("transaction_id", "user_id", "merchant_id", "timestamp")
    rows = rows.where("user_id is not null and timestamp is not null")
    first = rows.join(fraud, "transaction_id", "left_semi").groupBy("user_id").agg(F.min("timestamp").alias("first_fraud"))
    # One row per user, merchant and instant at most: copies merge before anything is joined.
    visits = rows.groupBy("user_id", "merchant_id", "timestamp").agg(F.count("*").alias("rows"))
    counted = visits.join(first, "user_id", "left").where("first_fraud is null or timestamp < first_fraud")
    counted = counted.groupBy("user_id", "merchant_id").agg(
        F.sum("rows").alias("rows"), F.first("first_fraud").isNotNull().cast("long").alias("victim")
    )
    band = F.char_length(F.bin(F.sum("rows"))).alias("band")
    users = counted.groupBy("user_id").agg(band, F.max("victim").alias("victim"))
    bands = users.groupBy("band").agg(F.count("*").cast("double").alias("N"), F.sum("victim").cast("double").alias("F"))
    # No more bands than a count has binary digits.
    visitors = counted.where("merchant_id is not null").select("merchant_id", "user_id").join(users, "user_id")
    seen = visitors.groupBy("merchant_id", "band").agg(F.count("*").alias("v"), F.sum("victim").alias("victims"))
    v, n, f = F.col("v"), F.col("N"), F.col("F")
    spread = F.when(n > 1, v * f * (n - v) * (n - f) / (n * n * (n - 1))).otherwise(0.0)
    found = seen.join(F.broadcast(bands), "band").groupBy("merchant_id").agg(
        F.sum("v").alias("visitors"), F.sum("victims").alias("victims"),
        F.sum(v * f / n).alias("expected"), F.sqrt(F.sum(spread)).alias("spread"),
    )
    score = F.when(F.col("spread") > 0, (F.col("victims") - F.col("expected")) / F.col("spread")).otherwise(0.0)
    return found.withColumn("score", score).select(
        "merchant_id", "visitors", "victims", "expected", F.round("score", 3).alias("score"),
        ((F.col("victims") >= least_victims) & (F.col("score") > least_score)).alias("suspicious"),
    )


def fraud_rings(txns: DataFrame, reports: DataFrame, stages: Stages) -> DataFrame:
    """Users whom devices of reported fraud tie together, directly or through others.

    One row per user of a ring of two or more. ``ring_id`` is the ring's first user, and
    ``ring_devices`` counts all devices tied to its users. Only user-device ties are made,
    never pairs of users, so a device on many accounts costs no more than its accounts.
    """
    ties = reported_fraud(reports).where("device_id != ''").select("transaction_id", "device_id").distinct()
    used = txns.where("user_id != '' and transaction_id != ''").select("transaction_id", "user_id").distinct()
    # The mark tells users from devices and sorts users first, so the smallest node is a user.
    links = used.join(ties, "transaction_id").select(
        F.concat(F.lit("+"), "user_id").alias("a"), F.concat(F.lit("-"), "device_id").alias("b")
    )
    found = components(links, stages)
    nodes = found.union(found.select("root", "root")).distinct().toDF("node", "root")
    is_user = F.startswith("node", F.lit("+"))
    rings = nodes.groupBy("root").agg(F.count_if(is_user).alias("ring_users"), F.count_if(~is_user).alias("ring_devices"))
    name = F.substring("node", F.lit(2), F.char_length("node")).alias("user_id")
    return nodes.where(is_user).join(rings.where("ring_users > 1"), "root").select(
        name, F.expr("substring(root, 2)").alias("ring_id"), "ring_users", "ring_devices"
    )


# Expected results, as DuckDB SQL.
COMPROMISED_MERCHANTS_SQL = """
WITH t AS (
  SELECT *, transaction_id <> '' AND transaction_id IN (SELECT transaction_id FROM fraud_reports WHERE outcome = 'fraud' AND transaction_id IS NOT NULL) AS fraud
  FROM card_txns WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
), first AS (SELECT user_id, min("timestamp") AS since FROM t WHERE fraud GROUP BY 1
), counted AS (SELECT t.*, since IS NOT NULL AS victim FROM t LEFT JOIN first USING (user_id) WHERE since IS NULL OR "timestamp" < since
), users AS (SELECT user_id, len(bin(count(*))) AS band, bool_or(victim) AS victim FROM counted GROUP BY 1
), bands AS (SELECT band, count(*)::DOUBLE AS n, count(*) FILTER (victim)::DOUBLE AS f FROM users GROUP BY 1
), seen AS (
  SELECT merchant_id, band, count(*) AS v, count(*) FILTER (victim) AS k
  FROM (SELECT DISTINCT merchant_id, user_id FROM counted WHERE merchant_id IS NOT NULL) JOIN users USING (user_id) GROUP BY 1, 2
), sums AS (
  SELECT merchant_id, sum(v)::BIGINT AS visitors, sum(k)::BIGINT AS victims, sum(v * f / n) AS expected,
         sqrt(sum(CASE WHEN n > 1 THEN v * f * (n - v) * (n - f) / (n * n * (n - 1)) ELSE 0 END)) AS spread
  FROM seen JOIN bands USING (band) GROUP BY 1
), scored AS (SELECT *, CASE WHEN spread > 0 THEN (victims - expected) / spread ELSE 0 END AS s FROM sums)
SELECT merchant_id, visitors, victims, expected, round(s, 3) AS score, victims >= 5 AND s > 4 AS suspicious FROM scored
"""

FRAUD_RINGS_SQL = """
WITH RECURSIVE ties AS (
  SELECT DISTINCT user_id, device_id FROM card_txns JOIN fraud_reports USING (transaction_id)
  WHERE outcome = 'fraud' AND transaction_id <> '' AND device_id <> '' AND user_id <> ''
), pairs AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM ties a JOIN ties b USING (device_id)
), reached AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reached r JOIN pairs p ON r.b = p.a
), rings AS (SELECT a AS user_id, min(b) AS ring_id, count(*) AS ring_users FROM reached GROUP BY a HAVING count(*) > 1)
SELECT user_id, ring_id, ring_users, (
  SELECT count(DISTINCT device_id) FROM ties JOIN reached ON ties.user_id = reached.b WHERE reached.a = rings.user_id
) AS ring_devices FROM rings
"""
