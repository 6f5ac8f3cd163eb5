"""Distances from rows to a table of points.

A small point table (transit stops: tens of rows) is attached to every row as
one array value through an uncorrelated scalar subquery — Spark evaluates it
once and ships the result with the plan, like a broadcast — so per-row work is
array functions on that value: no join, no shuffle, and the row partitioning
is kept.

A larger point table is matched on grid cells (:func:`points_in_reach`), an
equi-join that finds every point within a given distance.  What needs points
farther away goes through the table in blocks of bounded size.  Both plans give
the same results, so the number of points never changes an answer.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from homerank.functions.geo import EARTH_RADIUS_KM, haversine_km
from homerank.operators.joins import broadcast_if_small, count_upto
from homerank.session import stage

# Largest point table attached to every row as an array.
MAX_ATTACHED_POINTS = 10_000
# Up to this many points the per-point expressions are written out one by
# one (plain generated code); beyond it they run as array lambdas, which are
# many times slower.
MAX_UNROLLED_POINTS = 32
# Points of a larger table that meet a row as one array.
POINTS_PER_BLOCK = 1_000


class TooManyPoints(ValueError):
    """The point table exceeds the bound for attaching it to every row."""


class AttachedPoints:
    """A bounded point table as one array value attached to every row.

    ``column`` is an uncorrelated scalar subquery (evaluated once); attach it
    with ``df.withColumn(name, points.column)`` and pass ``F.col(name)`` to
    the functions below, since a subquery may not sit inside an array lambda.
    ``count`` is the checked number of points.
    """

    def __init__(self, points: DataFrame, id_col: str, name_col: str, lat_col: str, lon_col: str,
                 max_points: int = MAX_ATTACHED_POINTS, extra: dict[str, Column] | None = None):
        n = count_upto(points, max_points)
        if n is None:
            raise TooManyPoints(f"more than {max_points} points")
        self.count = n
        fields = [F.col(id_col).alias("id"), F.col(name_col).alias("name"),
                  F.col(lat_col).cast("double").alias("lat"), F.col(lon_col).cast("double").alias("lon")]
        fields += [c.alias(k) for k, c in (extra or {}).items()]
        self._points = points.select(*fields)
        packed = self._points.select(F.array_sort(F.collect_list(F.struct("*"))).alias("points"))
        self.column = packed.scalar()

    def few(self) -> list[Row] | None:
        """The points themselves when there are at most MAX_UNROLLED_POINTS."""
        return self._points.collect() if self.count <= MAX_UNROLLED_POINTS else None

    def each(self, arr: Column, fn):
        """Apply ``fn(point)`` to every point: written out per point when
        there are few, else as an array lambda.  Returns a list of Columns
        (unrolled) or one array Column."""
        if self.count <= MAX_UNROLLED_POINTS:
            return [fn(F.get(arr, i)) for i in range(self.count)]
        return F.transform(arr, fn)


def attached_points(points: DataFrame, id_col: str, name_col: str, lat_col: str, lon_col: str,
                    max_points: int = MAX_ATTACHED_POINTS) -> AttachedPoints:
    return AttachedPoints(points, id_col, name_col, lat_col, lon_col, max_points)


def _as_array(per_point) -> Column:
    return F.array(*per_point) if isinstance(per_point, list) else per_point


def distances(lat: Column, lon: Column, pts: AttachedPoints, arr: Column) -> Column:
    """ARRAY<STRUCT<id, name, distance_km>> from (lat, lon) to every point."""
    return _as_array(pts.each(arr, lambda p: F.struct(
        p["id"].alias("id"), p["name"].alias("name"),
        haversine_km(lat, lon, p["lat"], p["lon"]).alias("distance_km"))))


def nearest(lat: Column, lon: Column, pts: AttachedPoints, arr: Column) -> Column:
    """STRUCT<distance_km, id, name> of the closest point; ties → smaller id."""
    return F.array_min(_as_array(pts.each(arr, lambda p: F.struct(
        haversine_km(lat, lon, p["lat"], p["lon"]).alias("distance_km"),
        p["id"].alias("id"), p["name"].alias("name")))))


def linear_decay(distance_km: Column, max_km: float) -> Column:
    """10 at distance 0, falling linearly to 0 at ``max_km`` and beyond.
    A NaN distance scores 0."""
    score = F.lit(10.0) * (F.lit(1.0) - distance_km / F.lit(max_km))
    return F.when(F.isnan(distance_km) | (distance_km >= max_km), F.lit(0.0)).otherwise(score)


def _haversine_sql(lat: str, lon: str, p_lat: str, p_lon: str) -> str:
    """SQL text of :func:`haversine_km` with the same operation order."""
    phi1, lam1 = f"radians({lat})", f"radians({lon})"
    phi2, lam2 = f"radians({p_lat})", f"radians({p_lon})"
    a = (f"(pow(sin(({phi2} - {phi1}) / 2), 2) + "
         f"cos({phi1}) * cos({phi2}) * pow(sin(({lam2} - {lam1}) / 2), 2))")
    return f"(2.0D * asin(sqrt({a})) * {EARTH_RADIUS_KM!r}D)"


def _double_sql(value: float | None) -> str:
    return f"double('{value!r}')" if value is not None else "double(NULL)"


def best_decayed_score(lat: str, lon: str, pts: AttachedPoints, arr: str, max_km: float,
                       weight: str | None = None) -> Column:
    """Largest linear-decay score over all points, starting from 0.

    ``lat``, ``lon`` and ``arr`` name columns (``arr`` holds the attached
    points); ``weight`` optionally names a point field that scales each
    point's score.  Few points are written into the expression as numbers, as
    SQL text built in one call, and each distance is read once, so that the
    generated code stays short; many points run as an array lambda.
    """
    few = pts.few()
    if few is not None:
        terms = []
        for p in few:
            distance = _haversine_sql(lat, lon, _double_sql(p.lat), _double_sql(p.lon))
            # Beyond max_km the line is below 0, and a NaN distance scores 0.
            term = f"nanvl(10.0D * (1.0D - {distance} / {max_km!r}D), 0.0D)"
            terms.append(f"{_double_sql(p[weight])} * greatest(0.0D, {term})" if weight else term)
        return F.expr(f"greatest(0.0D{''.join(', ' + t for t in terms)})") if terms else F.lit(0.0)

    def one(p):
        s = linear_decay(haversine_km(F.col(lat), F.col(lon), p["lat"], p["lon"]), max_km)
        return s if weight is None else p[weight] * s
    return F.aggregate(F.transform(F.col(arr), one), F.lit(0.0), lambda acc, s: F.greatest(acc, s))


def _band_cells(band: Column, height: float) -> Column:
    """How many cells a band of latitude has: each at least as wide as high,
    measured at the edge nearest to a pole."""
    edge = F.greatest(F.abs(band * height - 90), F.abs((band + 1) * height - 90))
    return F.greatest(F.lit(1), F.floor(F.cos(F.radians(F.least(edge, F.lit(90.0)))) * (360 / height))).cast("long")


def points_in_reach(rows: DataFrame, lat: str, lon: str, points: DataFrame, max_km: float) -> DataFrame:
    """``rows`` with every point (a struct column ``point`` with lat and lon) of
    ``points`` within ``max_km``, and some that are farther.

    Bands of latitude are ``max_km`` high and cut into cells that close around
    the globe.  Each point is copied to all cells of its own and the two
    neighbouring bands that it can reach, and rows are equi-joined on their own
    cell.
    """
    height = max_km / (math.pi * EARTH_RADIUS_KM / 180.0) * 1.001
    band = F.floor((F.col("point.lat") + 90) / height)
    near = (points.select(F.struct("*").alias("point"))
            .withColumn("_band", F.explode(F.sequence(band - 1, band + 1))))
    cells = _band_cells(F.col("_band"), height)
    edge = F.greatest(F.abs(F.col("point.lat")), F.abs(F.col("_band") * height - 90),
                      F.abs((F.col("_band") + 1) * height - 90))
    # Farther apart in longitude than this, nothing in the band is within reach.
    reach = F.lit(math.sin(max_km * 1.001 / (2 * EARTH_RADIUS_KM))) / F.greatest(
        F.cos(F.radians(F.least(edge, F.lit(90.0)))), F.lit(1e-12))
    width = 2 * F.degrees(F.asin(F.least(reach, F.lit(1.0))))
    first = F.floor((F.col("point.lon") - width + 180) * cells / 360)
    last = F.least(F.floor((F.col("point.lon") + width + 180) * cells / 360), first + cells - 1)
    spread = (near.select("point", "_band", cells.alias("_cells"), F.explode(F.sequence(first, last)).alias("_at"))
              .select("point", "_band", F.pmod("_at", "_cells").alias("_cell")))
    own = rows.withColumn("_band", F.floor((F.col(lat) + 90) / height))
    own = own.withColumn("_cells", _band_cells(F.col("_band"), height))
    own = own.withColumn("_cell", F.pmod(F.floor((F.col(lon) + 180) * F.col("_cells") / 360), F.col("_cells")))
    return own.join(spread, ["_band", "_cell"]).drop("_band", "_cell", "_cells")


def _to_point(lat: str, lon: str) -> Column:
    return haversine_km(F.col(lat), F.col(lon), F.col("point.lat"), F.col("point.lon"))


def decayed_score_grid(rows: DataFrame, row_key: list[str], lat: str, lon: str,
                       points: DataFrame, max_km: float, out: str, weight: str | None = None) -> DataFrame:
    """Exact best linear-decay score for a point table (lat, lon) of any size.
    ``weight`` names a point column that scales each point's score.  Rows with
    no point nearby score 0."""
    term = linear_decay(_to_point(lat, lon), max_km)
    if weight:
        term = F.col(f"point.{weight}") * term
    best = (points_in_reach(rows.select(*row_key, lat, lon), lat, lon, points, max_km)
            .groupBy(*row_key).agg(F.greatest(F.max(term), F.lit(0.0)).alias(out)))
    return (rows.join(best, row_key, "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(0.0))))


def _with_blocks(rows: DataFrame, points: DataFrame) -> DataFrame:
    """Each row once per block of points; ``points`` becomes an array column."""
    number = -(-points.count() // POINTS_PER_BLOCK)
    blocks = (points.groupBy(F.pmod(F.xxhash64("id"), F.lit(number)).alias("_block"))
              .agg(F.collect_list(F.struct("*")).alias("points")))
    return (rows.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long"))))
            .join(broadcast_if_small(blocks, 1_000), "_block").drop("_block"))


def all_distances(rows: DataFrame, lat: str, lon: str, points: DataFrame,
                  max_attached: int = MAX_ATTACHED_POINTS) -> DataFrame:
    """``rows`` with each point of ``points`` (id, name, lat, lon): columns id,
    name and distance_km."""
    try:
        attached = attached_points(points, "id", "name", "lat", "lon", max_attached)
    except TooManyPoints:
        far = _with_blocks(rows, points).select(*rows.columns, F.explode("points").alias("point"))
        return far.select(*rows.columns, "point.id", "point.name", _to_point(lat, lon).alias("distance_km"))
    each = distances(F.col(lat), F.col(lon), attached, F.col("_points"))
    return rows.withColumn("_points", attached.column).select(*rows.columns, F.inline(each))


def with_nearest(rows: DataFrame, row_key: list[str], lat: str, lon: str, points: DataFrame,
                 reach_km: float, max_attached: int = MAX_ATTACHED_POINTS) -> DataFrame:
    """``rows`` with ``nearest``, a struct (distance_km, id, name) of the closest
    point; ties go to the smaller id; null without points.

    With a large point table most rows find their point on the grid, within
    ``reach_km``; only the others meet the whole table, block by block.
    """
    try:
        attached = attached_points(points, "id", "name", "lat", "lon", max_attached)
    except TooManyPoints:
        found = F.struct(_to_point(lat, lon).alias("distance_km"), F.col("point.id").alias("id"),
                         F.col("point.name").alias("name"))
        narrow = rows.select(*row_key, lat, lon)
        close = (points_in_reach(narrow, lat, lon, points, reach_km).select(*row_key, found.alias("nearest"))
                 .where(F.col("nearest.distance_km") <= reach_km)
                 .groupBy(*row_key).agg(F.min("nearest").alias("nearest")))
        close = stage(close, "nearest-points")
        least = F.array_min(F.transform("points", lambda p: F.struct(
            haversine_km(F.col(lat), F.col(lon), p["lat"], p["lon"]).alias("distance_km"),
            p["id"].alias("id"), p["name"].alias("name"))))
        far = (_with_blocks(narrow.join(close, row_key, "left_anti"), points)
               .groupBy(*row_key).agg(F.min(least).alias("nearest")))
        return rows.join(close.unionByName(far), row_key, "left")
    return rows.withColumn("_points", attached.column).withColumn(
        "nearest", nearest(F.col(lat), F.col(lon), attached, F.col("_points"))).drop("_points")
