"""Scoring: clean, join and score extracted listings.

Each listing gets eight factor scores on a 0-10 scale: two absolute (energy
label and distance to the nearest transit stop) and six relative to the
other listings of the same group (by default the same crawl and zip code):
lot size, house size, price per m², build year, basement size and days on
the market.  Their sum, rounded to two decimals, is the total score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homerank import schemas
from homerank.functions import numeric, text
from homerank.operators import nearest_point
from homerank.operators.joins import broadcast_if_small
from homerank.operators.relative_score import Factor, relative_scores

# Points per normalised energy label.
ENERGY_POINTS = {"A": 10.0, "B": 8.0, "C": 6.0, "D": 4.0, "E": 2.0, "F": 0.0, "UNKNOWN": 3.0}
# Labels the source writes for the best class; they score as A.
LABELS_SCORED_AS_A = ["G", "H", "I", "J", "K", "L"]
ENERGY_CLASSES = ["A", "B", "C", "D", "E", "F"]
UNKNOWN = "UNKNOWN"

# Distance at which the transit score reaches zero.
MAX_STATION_KM = 25.0

COERCED = ["built", "rooms", "m2", "lot_size", "basement_size"]

RELATIVE_FACTORS = [
    Factor("lot_size", "score_lot_size", True),
    Factor("m2", "score_house_size", True),
    Factor("price_per_m2", "score_price_efficiency", False),
    Factor("built", "score_build_year", True),
    Factor("basement_size", "score_basement", True),
    Factor("days_on_market", "score_days_market", False),
]

SCORE_GROUPS = ["crawl_id", "zip_code"]


def normalize_energy_class(c: Column) -> Column:
    """Free-text label → A-F or UNKNOWN.  Null, '' and '-' are UNKNOWN; the
    text is trimmed and upper-cased; G-L count as A; anything else UNKNOWN."""
    t = F.upper(text.strip_space(c))
    return (F.when(c.isNull() | (c == "") | (c == "-"), F.lit(UNKNOWN))
            .when(t.isin(*LABELS_SCORED_AS_A), F.lit("A"))
            .when(t.isin(*ENERGY_CLASSES), t)
            .otherwise(F.lit(UNKNOWN)))


def energy_points(normalized: Column) -> Column:
    mapping = F.create_map(*[x for k, v in ENERGY_POINTS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(mapping[normalized], F.lit(ENERGY_POINTS[UNKNOWN]))


def full_address() -> Column:
    """Street, house number of any length and town."""
    return F.concat("address_text", F.lit(" "), "house_digits", F.lit(" "), "city")


def postal_towns(postal_areas: DataFrame, transliterate: bool = False) -> DataFrame:
    """(zip text, town) pairs of the postal dimension, size-checked for broadcast."""
    city = text.transliterate_danish(F.col("city")) if transliterate else F.col("city")
    return broadcast_if_small(postal_areas.select(
        F.col("zip_code").cast("string").alias("_pz"), city.alias("_pc"), F.lit(True).alias("_pm")))


def with_city_match(df: DataFrame, postal_areas: DataFrame, transliterate: bool = False) -> DataFrame:
    """``is_in_zip_code_city``: the listing's city equals its zip's town exactly.

    By default the town is compared as the dimension writes it, so towns with
    æ ø å never match a transliterated listing city; ``transliterate=True``
    applies the listing's transliteration to the town first.
    """
    towns = postal_towns(postal_areas, transliterate)
    cond = (F.col("zip_code") == F.col("_pz")) & (F.col("city") == F.col("_pc"))
    return (df.join(towns, cond, "left")
            .withColumn("is_in_zip_code_city", F.coalesce(F.col("_pm"), F.lit(False)))
            .drop("_pz", "_pc", "_pm"))


def located(lat: Column, lon: Column) -> Column:
    return lat.isNotNull() & lon.isNotNull() & (lat != 0) & (lon != 0)


def rounded_station_score(best: Column, lat: Column, lon: Column) -> Column:
    """The best per-stop score rounded like Python's ``round(x, 2)``; 0 for
    a zero or missing coordinate.  ``best`` should be a column reference:
    the exact rounding reads it several times."""
    return F.when(located(lat, lon), numeric.round2_exact(best)).otherwise(F.lit(0.0))


def stop_points(transit_stops: DataFrame) -> DataFrame:
    """Transit stops as points: id, name, lat, lon."""
    return transit_stops.select(F.col("stop_id").alias("id"), "name", F.col("lat").cast("double").alias("lat"),
                                F.col("lon").cast("double").alias("lon"))


def attached_stops(transit_stops: DataFrame,
                   max_attached: int = nearest_point.MAX_ATTACHED_POINTS) -> nearest_point.AttachedPoints:
    return nearest_point.attached_points(transit_stops, "stop_id", "name", "lat", "lon", max_attached)


ROW_KEY = ["page_id", "pos"]


def with_station_score(df: DataFrame, transit_stops: DataFrame,
                       max_attached: int = nearest_point.MAX_ATTACHED_POINTS) -> DataFrame:
    """``score_train_distance`` per row.  A bounded stop table is attached
    to every row; a stop table beyond the bound is matched on grid cells
    (rows keyed by their source page and position)."""
    lat, lon = F.col("latitude"), F.col("longitude")
    try:
        stops = attached_stops(transit_stops, max_attached)
    except nearest_point.TooManyPoints:
        best = nearest_point.decayed_score_grid(
            df.where(located(lat, lon)).select(*ROW_KEY, "latitude", "longitude"), ROW_KEY,
            "latitude", "longitude", stop_points(transit_stops), MAX_STATION_KM, "_best")
        return (df.join(best.select(*ROW_KEY, "_best"), ROW_KEY, "left")
                .withColumn("score_train_distance",
                            F.when(located(lat, lon), numeric.round2_exact(F.coalesce(F.col("_best"), F.lit(0.0))))
                            .otherwise(F.lit(0.0)))
                .drop("_best"))
    best = nearest_point.best_decayed_score("latitude", "longitude", stops, "_stops", MAX_STATION_KM)
    return (df.withColumn("_stops", stops.column)
            .withColumn("_best", best)
            .withColumn("score_train_distance", rounded_station_score(F.col("_best"), lat, lon))
            .drop("_stops", "_best"))


def prepare(extracted: DataFrame, postal_areas: DataFrame, transit_stops: DataFrame) -> DataFrame:
    """Row-level cleaning and the two absolute scores.

    Adds full_address, is_in_zip_code_city, the five coerced whole numbers,
    the normalised energy class (raw label kept as raw_energy_class),
    price_per_m2, score_energy and score_train_distance.
    """
    df = with_city_match(extracted, postal_areas)
    coerced = {c: numeric.coerce_whole(F.col(c)) for c in COERCED}
    df = df.withColumns({
        "full_address": full_address(),
        "raw_energy_class": F.col("energy_class"),
        **coerced,
    })
    norm = normalize_energy_class(F.col("raw_energy_class"))
    df = df.withColumns({
        "energy_class": norm,
        "price_per_m2": numeric.divide_or_infinity(F.col("price"), F.col("m2")),
        "score_energy": energy_points(norm),
    })
    return with_station_score(df, transit_stops)


def total_score(cols: list[str] | None = None) -> Column:
    """Sum of the eight factors in table order, rounded to two decimals;
    null when any factor is null."""
    cols = cols or schemas.SCORE_COLUMNS
    acc = F.col(cols[0])
    for c in cols[1:]:
        acc = acc + F.col(c)
    return numeric.round2_half_even(acc)


def score(extracted: DataFrame, postal_areas: DataFrame, transit_stops: DataFrame,
          groups: list[str] | None = None, method: str = "auto") -> DataFrame:
    """Prepared rows plus the six relative scores and the total."""
    prepared = prepare(extracted, postal_areas, transit_stops)
    scored = relative_scores(prepared, groups or SCORE_GROUPS, RELATIVE_FACTORS, method)
    return scored.withColumn("total_score", total_score())


SCORED_COLUMNS = schemas.names(schemas.SCORED)


# --------------------------------------------------------------------------
# Legacy scoring: fixed bins and capped ramps with a weighted total.
# --------------------------------------------------------------------------

# (threshold, points) steps, tested in order; the last value is the default.
V1_HOUSE_STEPS = [(200, 10.0), (150, 8.0), (120, 6.0), (100, 4.0), (80, 2.0)]
V1_PRICE_STEPS = [(25000, 10.0), (35000, 8.0), (45000, 6.0), (55000, 4.0), (70000, 2.0)]
V1_YEAR_STEPS = [(2010, 10.0), (2000, 8.0), (1990, 6.0), (1980, 4.0), (1960, 2.0)]
V1_DAYS_STEPS = [(7, 10.0), (30, 8.0), (90, 6.0), (180, 4.0), (365, 2.0)]
V1_FLOOR = 1.0
# Weights of the legacy total: energy, transit, lot, house, price, year,
# basement, days.
V1_WEIGHTS = [1.5, 1.5, 1.0, 1.0, 1.0, 0.8, 0.5, 0.3]


def _at_least(x: Column, steps: list[tuple[int, float]]) -> Column:
    out = None
    for bound, pts in steps:
        out = F.when(x >= bound, F.lit(pts)) if out is None else out.when(x >= bound, F.lit(pts))
    return out.otherwise(F.lit(V1_FLOOR))


def _at_most(x: Column, steps: list[tuple[int, float]]) -> Column:
    out = None
    for bound, pts in steps:
        out = F.when(x <= bound, F.lit(pts)) if out is None else out.when(x <= bound, F.lit(pts))
    return out.otherwise(F.lit(V1_FLOOR))


def legacy_scores(prepared: DataFrame) -> DataFrame:
    """v1_* factors and v1_total on prepared rows (coerced values)."""
    lot = F.col("lot_size").cast("double")
    base = F.col("basement_size").cast("double")
    days = F.col("days_on_market")
    df = prepared.withColumns({
        "v1_lot": (F.when(lot <= 500, lot / 100.0)
                   .when(lot <= 1500, F.lit(5.0) + (lot - 500.0) / 200.0)
                   .otherwise(F.lit(10.0))),
        "v1_house": _at_least(F.col("m2"), V1_HOUSE_STEPS),
        "v1_price": _at_most(F.col("price_per_m2"), V1_PRICE_STEPS),
        "v1_year": _at_least(F.col("built"), V1_YEAR_STEPS),
        "v1_basement": (F.when(base <= 50, F.lit(2.0) * base / 50.0)
                        .when(base <= 100, F.lit(2.0) + F.lit(3.0) * (base - 50.0) / 50.0)
                        .otherwise(F.lit(5.0))),
        "v1_days": F.when(days.isNotNull(), _at_most(days, V1_DAYS_STEPS)),
    })
    parts = ["score_energy", "score_train_distance", "v1_lot", "v1_house", "v1_price",
             "v1_year", "v1_basement", "v1_days"]
    total = None
    for w, c in zip(V1_WEIGHTS, parts):
        term = F.lit(w) * F.col(c) if w != 1.0 else F.col(c)
        total = term if total is None else total + term
    return df.withColumn("v1_total", numeric.round2_half_even(total))
