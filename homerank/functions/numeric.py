"""Numeric helpers with the rounding and coercion rules of the scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2_half_even(x: Column) -> Column:
    """Round to two decimals as ``rint(100·x)/100``: ties go to the even
    neighbour of the exact binary value (0.625 → 0.62, 1.015 → 1.01).

    Spark's ``round`` rounds half up and ``bround`` rounds the decimal
    representation, so neither matches; ``rint`` works on the double itself.
    """
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def coerce_whole(x: Column) -> Column:
    """Drop the fractional part toward zero; null, NaN and ±Infinity give 0."""
    return F.coalesce(x.try_cast("int"), F.lit(0))


def divide_or_infinity(num: Column, den: Column) -> Column:
    """``num / den`` where a zero denominator gives +Infinity, never an error.

    Under ANSI mode a plain ``/`` by zero raises; ``try_divide`` would give
    null, which the rankings treat as "unranked" — also wrong here.
    """
    return F.when(den == 0, F.lit(float("inf"))).otherwise(num.cast("double") / den)


def round2_exact(x: Column) -> Column:
    """Round to two decimals by the exact binary value of ``x``, ties to even
    — the rule of Python's ``round(x, 2)``.

    ``p = 100·x`` is rounded once by the multiplication.  The rounding can only
    matter when ``p`` lands exactly on a half-integer, so the exact error of
    the product is recovered with Dekker's two-product (a Veltkamp split of
    ``x``; 100 needs no split) and decides the direction.

    The formula reads ``x`` several times, so ``x`` should be a column: the
    optimizer then computes it once, in a projection of its own.
    """
    hundred = F.lit(100.0)
    p = x * hundred
    c = F.lit(134217729.0) * x  # 2**27 + 1
    hi = c - (c - x)
    lo = x - hi
    err = (hi * hundred - p) + lo * hundred
    fl = F.floor(p).cast("double")
    on_half = (p - fl) == F.lit(0.5)
    n = (F.when(on_half & (err > 0), fl + F.lit(1.0))
         .when(on_half & (err < 0), fl)
         .otherwise(F.rint(p)))
    return n / hundred
