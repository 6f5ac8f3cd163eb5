"""Order rows over all partitions, without one task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homerank.session import stage


def in_order(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` sorted by ``keys`` (nulls first) and written out, with ``at``, a
    number that rises in this order."""
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return stage(ordered.withColumn("at", F.monotonically_increasing_id()), "ordered")


def part() -> Column:
    """The partition of a row of :func:`in_order`: the upper bits of ``at``."""
    return F.shiftright("at", 33)


def numbered(rows: DataFrame, group: str, keys: list[str]) -> DataFrame:
    """``rows`` with ``index``, the row's place in its group by ``keys`` from 0,
    and ``size``, the group's number of rows.  ``group`` is never null."""
    placed = in_order(rows, [group, *keys]).withColumn("part", part())
    runs = placed.groupBy(group, "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    # A group has one run per partition at most.
    whole = Window.partitionBy(group)
    earlier = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    runs = stage(runs.select(group, "part", "first", earlier.alias("earlier"), F.sum("n").over(whole).alias("size")), "runs")
    return (placed.join(runs, [group, "part"]).withColumn("index", F.col("at") - F.col("first") + F.col("earlier"))
            .select(*rows.columns, "index", "size"))
