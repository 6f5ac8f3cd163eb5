"""Top rows per group with ties kept, without one task per hot group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homerank.operators.joins import broadcast_if_small


def top_per_group(df: DataFrame, group: str, value: str, k: int) -> DataFrame:
    """Rows whose ``rank`` — 1 + the number of rows of the same group with a
    strictly greater ``value`` — is at most ``k`` (null values excluded).

    Ranks are computed on the distinct (group, value) pairs with their row
    counts, which an aggregate with map-side combining produces; a hot group
    shrinks to its distinct values (totals rounded to cents in 0-80 have at
    most 8,001) before the window.  The few qualifying (group, value) pairs
    are then joined back.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(group, value).agg(F.count(F.lit(1)).alias("_n")))
    above = (Window.partitionBy(group).orderBy(F.col(value).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    ranked = counts.withColumn("rank", (F.lit(1) + F.coalesce(F.sum("_n").over(above), F.lit(0))).cast("int"))
    cut = ranked.where(F.col("rank") <= k).select(group, value, "rank")
    return df.join(broadcast_if_small(cut), [group, value], "inner")
