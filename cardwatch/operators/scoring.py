"""A fraud score learnt from banks' reports, as weights of evidence.

Each transaction shows a few traits: how its amount compares with the user's usual one, its
category, its hour, whether it was made at home, and how busy the user just was. A trait
weighs as much as fraud was more or less common among earlier transactions that shared it.
Counting traits is one partial aggregation, and the weights are few.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.profiles import distinct_profiles
from cardwatch.operators.reports import reported_fraud
from cardwatch.operators.velocity import micros


def _text(column: str) -> Column:
    return F.lower(F.trim(column))


def _magnitude(value: Column) -> Column:
    """Powers of the square root of two, up to 2^8; null for what isn't a positive number."""
    return F.when((value > 0) & ~F.isnan(value), F.round(F.log2(F.least(value, F.lit(256.0))) * 2))


def _traits() -> dict[str, Column]:
    return {
        "ratio": _magnitude(F.try_divide("amount", "avg_amount")),
        "amount": _magnitude(F.col("amount") / 100),
        "category": _text("merchant_category"),
        "hour": F.floor(F.unix_seconds("timestamp") % 86_400 / 3600),
        "home": _text("country") == _text("home_country"),
        "busy": F.least("busy", F.lit(10)),
    }


def _with_traits(txns: DataFrame, profiles: DataFrame) -> DataFrame:
    """Transactions with one text column per trait; what is unknown is a trait too."""
    held = distinct_profiles(profiles).groupBy(F.col("user_id").alias("_user")).agg(
        F.max("home_country").alias("home_country"), F.max("avg_amount").alias("avg_amount")
    )
    # Rows of the user in the ten minutes that the row lies in and in the ones before, by partial sums.
    length = micros("10 minutes")
    slot = F.floor(F.unix_micros("timestamp") / length)
    counts = txns.where("user_id is not null").groupBy(F.col("user_id").alias("_busy_user"), slot.alias("_slot")).count()
    counts = counts.select("_busy_user", F.explode(F.array(F.col("_slot"), F.col("_slot") + 1)).alias("_slot"), "count")
    counts = counts.groupBy("_busy_user", "_slot").agg(F.sum("count").alias("busy"))
    rows = txns.join(held, F.col("user_id") == F.col("_user"), "left")
    rows = rows.join(counts, (F.col("user_id") == F.col("_busy_user")) & (slot == F.col("_slot")), "left")
    return rows.withColumns({f"_{name}": F.coalesce(trait.cast("string"), F.lit("unknown")) for name, trait in _traits().items()})


def fraud_scores(
    txns: DataFrame,
    reports: DataFrame,
    profiles: DataFrame,
    cutoff: _dt.datetime = _dt.datetime(2025, 6, 12, tzinfo=_dt.timezone.utc),
    smoothing: float = 50.0,
    least_share: float = 0.0001,
) -> DataFrame:
    """(transaction_id, user_id, timestamp, fraud_score) of every transaction from ``cutoff`` on.

    The score lies between 0 and 1 and is higher for likelier fraud. It is learnt from
    transactions before the cutoff and reports that came in before it; the sender's own
    fraud labels are not used. Traits seen in less than ``least_share`` of those weigh
    nothing, which bounds the table of weights; others are drawn towards the average as if
    ``smoothing`` average transactions more had shared them. Rows without a time are left out.
    """
    cols = ["transaction_id", "user_id", "timestamp", "amount", "merchant_category", "country"]
    traits = [*_traits()]
    rows = _with_traits(txns.select(*cols).where("timestamp is not null"), profiles)
    known = reported_fraud(reports.where(F.col("reported_at") < F.lit(cutoff))).select("transaction_id").distinct()
    known = known.select(F.col("transaction_id").alias("_reported"))
    past = rows.where(F.col("timestamp") < F.lit(cutoff)).join(known, F.col("transaction_id") == F.col("_reported"), "left")
    shown = F.array(*(F.struct(F.lit(name).alias("trait"), F.col(f"_{name}").alias("value")) for name in traits))
    counts = past.select(F.inline(shown), F.col("_reported").isNotNull().cast("long").alias("fraud")).groupBy("trait", "value").agg(
        F.count("*").alias("n"), F.sum("fraud").alias("fraud")
    )
    total = counts.where(F.col("trait") == "home").agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("fraud"), F.lit(0))).first()
    rate = (total[1] + 1) / (total[0] + 2)
    weight = F.log((F.col("fraud") + smoothing * rate) / (F.col("n") + smoothing) / rate)
    weights = counts.where(F.col("n") >= least_share * total[0]).select("trait", "value", weight.alias("weight"))

    later, evidence = rows.where(F.col("timestamp") >= F.lit(cutoff)), F.log(F.lit(rate / (1 - rate)))
    for name in traits:
        of_trait = weights.where(F.col("trait") == name).select(F.col("value").alias(f"_{name}"), F.col("weight").alias(f"_w_{name}"))
        later = later.join(F.broadcast(of_trait), f"_{name}", "left")
        evidence = evidence + F.coalesce(f"_w_{name}", F.lit(0.0))
    return later.select("transaction_id", "user_id", "timestamp", (1 / (1 + F.exp(-evidence))).alias("fraud_score"))
