"""Keyed reductions: first or latest row per key.

Both are aggregates (``min_by`` over a struct of the whole row), so partial
aggregation collapses each key inside every map task before the shuffle: a
key that holds a third of all rows — listings without a key all share key 0
— still sends one row per task, never one huge group to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` (a total order
    on the row's source position, so the result is deterministic)."""
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    picked = (df.groupBy(*keys)
              .agg(F.min_by(row, F.struct(*order)).alias("_row")))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def latest_by_key(df: DataFrame, keys: list[str], precedence: list[Column]) -> DataFrame:
    """One row per key: the row with the largest ``precedence``."""
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    picked = df.groupBy(*keys).agg(F.max_by(row, F.struct(*precedence)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)
