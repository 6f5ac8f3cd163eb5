"""Recognise houses that are listed again under another key.

Two listings are the same house when they share zip code and house number, their
street names differ by two letters at most and they stand close together.  Where a
place is unknown, the names have to be equal.  Chains of such links are one house.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homerank.functions.geo import haversine_km
from homerank.functions.text import WHITE_SPACE_CLASS
from homerank.operators.components import connected_components
from homerank.operators.near_rows import coordinates, own_cell, with_cells_in_reach
from homerank.session import stage

NEAR_KM = 0.1
MOST_EDITS = 2

ADDRESS = ["zip_code", "number", "name"]


def with_address_key(listings: DataFrame) -> DataFrame:
    """``listings`` with a number, as name and number of the street without case and spaces."""
    street = F.regexp_replace(F.lower("street"), WHITE_SPACE_CLASS, "")
    name = F.regexp_extract(street, "^([^0-9]*)", 1)
    rows = listings.select("ouId", "zip_code", "latitude", "longitude", name.alias("name"),
                           F.regexp_extract(street, "(?s)^[^0-9]*([0-9].*)", 1).alias("number"))
    return rows.where("number <> ''")


def same_house_links(listings: DataFrame) -> DataFrame:
    """Edges (a, b) between listings (ouId, zip_code, street, latitude, longitude) whose
    components are the houses.  Listings with one address and place are compared once."""
    keyed = with_address_key(listings)
    placed = (F.col("latitude") != 0) & (F.col("longitude") != 0)
    spot = [*ADDRESS, "latitude", "longitude"]
    spots = stage(keyed.groupBy(*spot).agg(F.min("ouId").alias("a")).withColumn("placed", placed), "house-spots")
    members = keyed.join(spots, spot).select(F.col("ouId").alias("b"), "a")

    # One listing without a place links all that share its address.
    unplaced = spots.groupBy(*ADDRESS).agg(F.min("a").alias("b"), F.every("placed").alias("all_placed")).where("NOT all_placed")
    by_name = spots.join(unplaced, ADDRESS).select("b", "a")

    radius = F.lit(NEAR_KM)
    axes = coordinates("latitude", "longitude")
    here = with_cells_in_reach(spots.where("placed"), axes, radius)
    there = spots.where("placed").select(
        "zip_code", "number", own_cell(axes, radius).alias("cell"), F.col("a").alias("b"),
        *[F.col(c).alias(f"other_{c}") for c in ("name", "latitude", "longitude")])
    near = haversine_km(F.col("latitude"), F.col("longitude"), F.col("other_latitude"), F.col("other_longitude")) <= NEAR_KM
    alike = F.levenshtein("name", "other_name", MOST_EDITS) >= 0  # -1 beyond the bound
    close = here.join(there, ["zip_code", "number", "cell"]).where((F.col("a") < F.col("b")) & near & alike).select("b", "a")
    return reduce(DataFrame.union, [by_name, close], members)


def relisted_houses(listings: DataFrame, seen: DataFrame) -> DataFrame:
    """One row per listing: its house, how many listings this has, and whether any of
    them is in ``seen``."""
    houses = connected_components(same_house_links(listings)).withColumnRenamed("node", "ouId")
    rows = stage(listings.select("ouId").join(houses, "ouId", "left").join(
        seen.select("ouId", F.lit(True).alias("marked")), "ouId", "left").select(
        "ouId", F.coalesce("component", "ouId").alias("house_id"), F.coalesce("marked", F.lit(False)).alias("marked")), "houses")
    totals = rows.groupBy("house_id").agg(F.count("*").alias("listings"), F.bool_or("marked").alias("seen"))
    return rows.join(totals, "house_id").select("ouId", "house_id", "listings", "seen")
