"""Nearest rows by place and further measures, for tables of any size.

Rows are points in space: their place on the globe in km and each measure on a scale
of its own.  The difference of two rows is their great-circle distance plus the
differences of the scaled measures, so within a radius all coordinates differ by no
more than it.  Cells of many sizes cover this space.  A row is searched in cells of
the smallest size at which its own one is well filled, so that crowded and empty
regions cost about the same.  Where too few rows lie within the radius, the next size
follows.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homerank.functions.geo import EARTH_RADIUS_KM, haversine_km
from homerank.session import stage

#: Search radii in km, 31 m to 128 km; cells are twice as wide.
RADII = [2.0 ** i for i in range(-5, 8)]
#: A cell is well filled with so many rows for each wanted one.
FILLED = 8
#: Rows that have too few others within the largest radius meet the whole table in blocks of this size.
BLOCK = 10_000


def coordinates(lat: str, lon: str, scales: dict[str, float] | None = None) -> list[Column]:
    """Place of a row in space (km from the centre of the globe) and its scaled measures."""
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(lon))
    place = [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]
    return [c * EARTH_RADIUS_KM for c in place] + [F.col(name) / scale for name, scale in (scales or {}).items()]


def own_cell(axes: list[Column], radius: Column) -> Column:
    return F.xxhash64(radius, *[F.floor(axis / (2 * radius)) for axis in axes])


def with_cells_in_reach(rows: DataFrame, axes: list[Column], radius: Column) -> DataFrame:
    """``rows``, each once per ``cell`` that its surroundings touch: two along each axis."""
    reach = radius * 1.000001
    cells = rows.withColumns({f"_axis_{i}": F.array_distinct(F.array(
        F.floor((axis - reach) / (2 * radius)), F.floor((axis + reach) / (2 * radius)))) for i, axis in enumerate(axes)})
    for i in range(len(axes)):
        cells = cells.withColumn(f"_axis_{i}", F.explode(f"_axis_{i}"))
    names = [f"_axis_{i}" for i in range(len(axes))]
    return cells.withColumn("cell", F.xxhash64(radius, *names)).drop(*names)


def nearest_rows(targets: DataFrame, rows: DataFrame, k: int, lat: str, lon: str, scales: dict[str, float],
                 value: str) -> DataFrame:
    """For each of ``targets`` (id, lat, lon and the measures named in ``scales``) the
    ``k`` most similar ``rows`` (the same columns and ``value``) with another id, or all
    if there are fewer: id and ``nearest``, an array of (difference, id, value) in this
    order.  Targets without any other row are left out.

    A difference in a measure counts divided by its scale.  Ties go to smaller ids.
    No column is null.
    """
    names = [lat, lon, *scales]
    # Of rows in one spot no more than these can be among the nearest of any other.
    spot = Window.partitionBy(*names).orderBy("id")
    few = (rows.select("id", *names, value).withColumn("_rank", F.row_number().over(spot))
           .where(F.col("_rank") <= k + 1).drop("_rank"))
    points = stage(few.select(F.col("id").alias("other"), *[F.col(c).alias(f"other_{c}") for c in names],
                              F.col(value).alias("value")), "points")
    point_axes = coordinates(f"other_{lat}", f"other_{lon}", {f"other_{c}": s for c, s in scales.items()})
    apart = [F.abs(F.col(c) - F.col(f"other_{c}")) / scale for c, scale in scales.items()]
    distance = haversine_km(F.col(lat), F.col(lon), F.col(f"other_{lat}"), F.col(f"other_{lon}"))

    def nearest(pairs: DataFrame, within: Column) -> DataFrame:
        close = pairs.where((F.col("id") != F.col("other")) & (reduce(add, apart, F.lit(0.0)) <= within))
        close = close.withColumn("difference", reduce(add, apart, distance)).where(F.col("difference") <= within)
        best = F.row_number().over(Window.partitionBy("id").orderBy("difference", "other"))
        found = F.struct("difference", F.col("other").alias("id"), "value")
        return (close.withColumn("_rank", best).where(F.col("_rank") <= k)
                .groupBy("id").agg(F.array_sort(F.collect_list(found)).alias("nearest")))

    def cells(radii: list[float]) -> DataFrame:
        every = points.withColumn("radius", F.explode(F.array(*map(F.lit, radii))))
        return every.withColumn("cell", own_cell(point_axes, F.col("radius")))

    axes, radius = coordinates(lat, lon, scales), F.col("radius")
    filled = cells(RADII).groupBy("cell").count().where(F.col("count") >= FILLED * k).select("cell")
    start = (targets.select("id", *names).withColumn("radius", F.explode(F.array(*map(F.lit, RADII))))
             .withColumn("cell", own_cell(axes, radius)).join(filled, "cell").groupBy("id").agg(F.min("radius").alias("radius")))
    waiting = stage(targets.select("id", *names).join(start, "id", "left").fillna({"radius": RADII[-1]}), "targets")
    results = []
    while radii := sorted(row.radius for row in waiting.select("radius").distinct().collect() if row.radius <= RADII[-1]):
        pairs = with_cells_in_reach(waiting, axes, radius).join(cells(radii).drop("radius"), "cell")
        results.append(stage(nearest(pairs, radius).where(F.size("nearest") == k), "nearest"))
        waiting = stage(waiting.join(results[-1], "id", "left_anti").withColumn("radius", 2 * radius), "targets")
    blocks = max(1, -(-points.count() // BLOCK))
    rest = (waiting.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
            .join(points.withColumn("block", F.pmod(F.xxhash64("other"), F.lit(blocks)).cast("int")), "block"))
    return reduce(DataFrame.unionByName, results, nearest(rest, F.lit(float("inf"))))
