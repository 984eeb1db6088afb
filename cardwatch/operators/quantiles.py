"""Unusually large amounts for a merchant category, from sketches that are kept per day.

A day's amounts of a category are summed up once in a quantile sketch. Sketches merge, so the
limits of any period come from its days' sketches, without reading transactions again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.profiles import usable_amount

#: Sketch size at which a quantile's rank is within 0.02 % of the right one (with 99 %
#: confidence). Up to so many amounts are kept as they are.
ITEMS = 32_768


def daily_amount_sketches(txns: DataFrame, items: int = ITEMS) -> DataFrame:
    """(event_date, merchant_category, sketch) of usable amounts; rows without a category or time are left out."""
    amount = usable_amount(F.col("amount"))
    rows = txns.where(F.col("merchant_category").isNotNull() & F.col("timestamp").isNotNull() & amount.isNotNull())
    date = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86_400).cast("int"))
    return rows.groupBy(date.alias("event_date"), "merchant_category").agg(
        F.kll_sketch_agg_double(amount, F.lit(items)).alias("sketch")
    )


def amount_limits(sketches: DataFrame, quantile: float = 0.999, items: int = ITEMS) -> DataFrame:
    """(merchant_category, amount_limit): the amount that ``quantile`` of a category's don't exceed."""
    merged = sketches.groupBy("merchant_category").agg(F.kll_merge_agg_double("sketch", F.lit(items)).alias("sketch"))
    return merged.select("merchant_category", F.kll_sketch_get_quantile_double("sketch", F.lit(quantile)).alias("amount_limit"))


def amount_quantile_rule(txns: DataFrame, limits: DataFrame) -> DataFrame:
    """Transactions with their category's limit and whether the amount exceeds it; never null."""
    found = txns.select("transaction_id", "user_id", "merchant_category", "amount").join(limits, "merchant_category", "left")
    flag = F.coalesce(usable_amount(F.col("amount")) > F.col("amount_limit"), F.lit(False))
    return found.select("transaction_id", "user_id", "merchant_category", "amount", "amount_limit", flag.alias("quantile_flag"))
