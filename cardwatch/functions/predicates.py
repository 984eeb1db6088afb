"""Null-safe rule predicates.

A rule flag is never null: a comparison with a null operand is false. Comparisons are
strict and in doubles, where Spark orders NaN above every number and equal to itself,
so a NaN amount exceeds any threshold while a NaN bound is never exceeded.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def exceeds(value: Column, bound: Column) -> Column:
    """``value > bound`` strictly, false when either side is null."""
    return F.coalesce(value > bound, F.lit(False))


def null_safe_in(value: Column, codes: Iterable[str]) -> Column:
    """Exact, case-sensitive membership; false for a null value or an empty list."""
    codes = list(codes)
    if not codes:
        return F.lit(False)
    return F.coalesce(value.isin(codes), F.lit(False))
