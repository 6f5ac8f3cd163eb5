"""Scores 0-10 relative to the other rows of a group, by dense rank.

Within a group each factor's non-null values get a dense rank, 1 = best;
with ``M`` the highest rank a row scores ``10·(M − rank)/(M − 1)``, rounded
as ``rint(100·x)/100``.  A group of one row, or with ``M ≤ 1``, scores 10
throughout; otherwise a null value scores null.

Two plans compute the same result, and ``"auto"`` (default) uses the second for
ordinary groups and the first for groups of more than ``HOT_GROUP_ROWS`` rows:

``"distinct"`` ranks the *distinct* (group, value) pairs, not the
rows.  The pairs come from an aggregate with map-side combining, so a hot
group — one zip code can hold a third of all listings — collapses to its
distinct values before any shuffle; ranking them is a window per (group,
factor) over a table bounded by the value domain, and the scores are joined
back on (group, value), where adaptive skew-join splitting handles a value
shared by very many rows.  The small score table is broadcast when a row
count check allows it, so the listing rows themselves never shuffle.

``"window"`` ranks the rows directly with windows over one hash exchange on
the group key: cheapest for small or evenly spread groups, but a single hot
group becomes a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homerank.functions.numeric import round2_half_even
from homerank.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from homerank.session import stage


@dataclass(frozen=True)
class Factor:
    """One ranked column: ``column`` scored into ``output``."""

    column: str
    output: str
    higher_is_better: bool


def _score(n_rows: Column, max_rank: Column, rank: Column, value: Column) -> Column:
    ten = F.lit(10.0)
    scaled = ten * (max_rank - rank).cast("double") / (max_rank - 1).cast("double")
    return (F.when((n_rows <= 1) | (max_rank <= 1), ten)
            .when(value.isNull(), F.lit(None).cast("double"))
            .otherwise(round2_half_even(scaled)))


def _directed(value: Column, higher_is_better: bool) -> Column:
    """Sort key where ascending order puts the best value first."""
    v = value.cast("double")
    return -v if higher_is_better else v


def relative_scores_window(df: DataFrame, groups: list[str], factors: list[Factor]) -> DataFrame:
    group = Window.partitionBy(*groups)
    out = df.withColumn("_n", F.count(F.lit(1)).over(group))
    for f in factors:
        key = _directed(F.col(f.column), f.higher_is_better)
        ordered = Window.partitionBy(*groups).orderBy(key.asc_nulls_last())
        rank = F.when(F.col(f.column).isNotNull(), F.dense_rank().over(ordered))
        out = out.withColumn("_r", rank).withColumn("_m", F.max("_r").over(group))
        out = out.withColumn(f.output, _score(F.col("_n"), F.coalesce(F.col("_m"), F.lit(0)),
                                              F.col("_r"), F.col(f.column)))
    return out.drop("_n", "_r", "_m")


# A (group, factor) with more distinct values than this is ranked by a
# range-partitioned sort instead of a single window partition.
MAX_WINDOW_VALUES = 2_000_000


def dense_ranks(distinct: DataFrame, keys: list[str], value: str,
                max_window_values: int = MAX_WINDOW_VALUES) -> DataFrame:
    """``_r``: dense rank of ``value`` (ascending) within ``keys``, on a table
    with one row per (keys, value) and no null values.

    Most groups are ranked with a window per group.  Groups with more than
    ``max_window_values`` values are ranked exactly without gathering them in
    one task: the rows are range-partitioned on (keys, value), numbered
    within each (partition, group) run, and each run's numbers are offset by
    the sizes of the same group's runs in earlier partitions — a small table
    of one row per (partition, big group).
    """
    sizes = distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nv"))
    big = sizes.where(F.col("_nv") > max_window_values).select(*keys)
    ordered = Window.partitionBy(*keys).orderBy(value)
    if big.limit(1).count() == 0:
        return distinct.withColumn("_r", F.row_number().over(ordered))
    big_keys = broadcast_if_small(big)
    small_part = (distinct.join(big_keys, keys, "left_anti")
                  .withColumn("_r", F.row_number().over(ordered)))
    parts = distinct.sparkSession.sparkContext.defaultParallelism * 4
    spread_rows = (distinct.join(big_keys, keys, "left_semi")
                   .repartitionByRange(parts, *keys, value)
                   .withColumn("_pid", F.spark_partition_id()))
    local = spread_rows.withColumn(
        "_lr", F.row_number().over(Window.partitionBy("_pid", *keys).orderBy(value)))
    runs = local.groupBy("_pid", *keys).agg(F.max("_lr").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # At most (range partitions × big groups) rows, both bounded above.
    big_part = (local.join(F.broadcast(offsets), ["_pid", *keys])
                .withColumn("_r", F.col("_off") + F.col("_lr"))
                .drop("_pid", "_lr", "_off"))
    return small_part.unionByName(big_part)


def value_counts(df: DataFrame, groups: list[str], factors: list[Factor]) -> DataFrame:
    """One row per (group, factor index ``f``, directed value ``k``) with its
    number of rows; ``k`` is null for the null value of a factor."""
    items = F.array(*[
        F.struct(F.lit(i).alias("f"), _directed(F.col(f.column), f.higher_is_better).alias("k"))
        for i, f in enumerate(factors)
    ])
    return (df.select(*groups, F.inline(items))
            .groupBy(*groups, "f", "k")
            .agg(F.count(F.lit(1)).alias("_rows")))


def scores_of_counts(counts: DataFrame, groups: list[str], max_window_values: int = MAX_WINDOW_VALUES) -> DataFrame:
    """The rows of ``value_counts`` with the ``score`` of each value."""
    keys = [*groups, "f"]
    stats = counts.groupBy(*keys).agg(F.sum("_rows").alias("_n"), F.count("k").alias("_m"))
    ranked = dense_ranks(counts.where(F.col("k").isNotNull()), keys, "k", max_window_values)
    nulls = counts.where(F.col("k").isNull()).withColumn("_r", F.lit(None).cast("int"))
    st = stats.select(*[F.col(k).alias(f"_s{j}") for j, k in enumerate(keys)], "_n", "_m")
    cond = [F.col(k).eqNullSafe(F.col(f"_s{j}")) for j, k in enumerate(keys)]
    return (ranked.unionByName(nulls)
            .join(st, cond, "inner")
            .select(*keys, "k", "_rows", _score(F.col("_n"), F.col("_m"), F.col("_r"), F.col("k")).alias("score")))


def score_table(df: DataFrame, groups: list[str], factors: list[Factor],
                max_window_values: int = MAX_WINDOW_VALUES) -> DataFrame:
    """One row per (group, factor index ``f``, directed value ``k``) with its
    score; ``k`` is null for the null value of a factor."""
    return scores_of_counts(value_counts(df, groups, factors), groups, max_window_values).drop("_rows")


def relative_scores_distinct(df: DataFrame, groups: list[str], factors: list[Factor],
                             max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Distinct-value plan.  The score table is written once (so its size
    can be checked without computing it twice); ``df`` is read twice and
    should itself be a materialized table."""
    scores = stage(score_table(df, groups, factors), "relative-scores")
    # Each factor's part is checked by itself: few have very many values.
    sizes = {r.f: r["count"] for r in scores.groupBy("f").count().collect()}
    out = df
    for i, f in enumerate(factors):
        side = scores.where(F.col("f") == i).select(
            *[F.col(g).alias(f"_g{j}") for j, g in enumerate(groups)],
            F.col("k").alias("_k"), F.col("score").alias(f.output))
        if sizes.get(i, 0) <= max_broadcast_rows:
            side = F.broadcast(side)
        key = _directed(F.col(f.column), f.higher_is_better)
        cond = [F.col(g).eqNullSafe(F.col(f"_g{j}")) for j, g in enumerate(groups)]
        cond.append(key.eqNullSafe(F.col("_k")))
        out = out.join(side, cond, "left").drop(*[f"_g{j}" for j in range(len(groups))], "_k")
    return out


# Groups of more rows are ranked by their distinct values.
HOT_GROUP_ROWS = 1_000_000


def relative_scores_split(df: DataFrame, groups: list[str], factors: list[Factor],
                          hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Ordinary groups by windows over one exchange, hot ones by distinct values."""
    # There is at most one hot group per ``hot_rows`` rows.
    hot = stage(df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows)
                .select(*[F.col(g).alias(f"_h{j}") for j, g in enumerate(groups)]), "hot-groups")
    if hot.isEmpty():
        return relative_scores_window(df, groups, factors)
    same = [F.col(g).eqNullSafe(F.col(f"_h{j}")) for j, g in enumerate(groups)]
    side = broadcast_if_small(hot)
    return relative_scores_window(df.join(side, same, "left_anti"), groups, factors).unionByName(
        relative_scores_distinct(df.join(side, same, "left_semi"), groups, factors))


def relative_scores(df: DataFrame, groups: list[str], factors: list[Factor],
                    method: str = "auto") -> DataFrame:
    """Add one score column per factor, relative to the rows of each group."""
    if method == "auto":
        return relative_scores_split(df, groups, factors)
    if method == "window":
        return relative_scores_window(df, groups, factors)
    if method == "distinct":
        return relative_scores_distinct(df, groups, factors)
    raise ValueError(f"unknown method {method!r}")
