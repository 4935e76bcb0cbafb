"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, ties to even, on the binary value.

    This is how numpy rounds (scale, ``rint``, unscale); Spark's ``bround``
    rounds the decimal form instead and can differ on values like 0.545.
    """
    scale = float(10 ** places)
    return F.rint(col.cast("double") * F.lit(scale)) / F.lit(scale)


def half_even_quotient(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded to an integer, ties to even.

    Exact for non-negative integer inputs: the tie test is done on the
    remainder, not on a floating-point quotient.
    """
    q = F.floor(numerator / denominator).cast("long")
    r = numerator - q * denominator
    up = (F.lit(2) * r > denominator) | ((F.lit(2) * r == denominator) & (q % 2 == 1))
    return F.when(up, q + 1).otherwise(q)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``; null when the denominator is null or 0."""
    return F.when(denominator.isNull() | (denominator == 0), F.lit(None).cast("double")) \
        .otherwise(numerator.cast("double") / denominator.cast("double"))
