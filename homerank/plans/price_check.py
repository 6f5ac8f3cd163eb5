"""What a listing should cost by its most similar ones, wherever these stand in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homerank.functions.numeric import coerce_whole
from homerank.operators.near_rows import nearest_rows

#: So much of a measure makes two listings as different as one km between them.
SCALES = {"m2": 10.0, "built": 10.0}


def comparable(listings: DataFrame) -> DataFrame:
    """id, place, whole m2 and building year, and price per m2 of the listings that
    have all of them."""
    rows = listings.select(F.col("ouId").alias("id"), "latitude", "longitude", "price",
                           *[coerce_whole(F.col(c)).alias(c) for c in SCALES])
    placed = ((F.col("latitude") != 0) & (F.col("longitude") != 0)
              & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    sized = (F.col("price") > 0) & (F.col("price") < float("inf")) & (F.col("m2") > 0) & (F.col("built") > 0)
    return rows.where(placed & sized).withColumn("unit_price", F.col("price") / F.col("m2"))


def middle(values: Column) -> Column:
    """Median of a short array, the mean of the middle two for an even number."""
    ranked, n = F.array_sort(values), F.size(values)
    return (F.get(ranked, F.floor((n - 1) / 2).cast("int")) + F.get(ranked, F.floor(n / 2).cast("int"))) / 2


def price_check(offered: DataFrame, known: DataFrame, k: int = 10) -> DataFrame:
    """One row per listing on offer: its ``k`` most similar ones among all ``known``
    listings, the price that these suggest, and how many percent it asks more."""
    targets = comparable(offered)
    found = nearest_rows(targets, comparable(known), k, "latitude", "longitude", SCALES, "unit_price")
    expected = (targets.select("id", "m2").join(found, "id").select(
        F.col("id").alias("ouId"), F.transform("nearest", lambda x: x["id"]).alias("comparables"),
        (F.col("m2") * middle(F.transform("nearest", lambda x: x["value"]))).alias("expected_price")))
    gap = 100 * (F.col("price") - F.col("expected_price")) / F.col("expected_price")
    return offered.select("ouId", "price").join(expected, "ouId", "left").select(
        "ouId", "price", F.coalesce("comparables", F.array().cast("array<bigint>")).alias("comparables"),
        "expected_price", gap.alias("gap_pct"))
