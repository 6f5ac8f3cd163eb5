"""Change history of listings: one row per version of a listing's fields.

The stored table keeps, beside each version's fields, the crawls that found the
listing in that state.  So crawls can be merged in any order and more than once:
the sightings of stored and new crawls together always give the same versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homerank import schemas
from homerank.operators.joins import broadcast_if_small
from homerank.operators.keyed import first_by_key
from homerank.plans.listings import extraction_order
from homerank.plans.score import full_address

#: Fields whose change starts a version; the others change with every crawl.
COMPARED = [c for c in schemas.names(schemas.LISTING) if c not in ("ouId", "days_on_market", "loaded_at_utc")]

VERSIONS = T.StructType(
    [T.StructField("ouId", T.LongType()), T.StructField("version", T.IntegerType()),
     T.StructField("crawl_id", T.LongType()), T.StructField("valid_from", T.TimestampNTZType()),
     T.StructField("valid_to", T.TimestampNTZType())]
    + [schemas.LISTING[c] for c in COMPARED]
    + [T.StructField("house_digits", T.StringType()), T.StructField("sightings", T.ArrayType(T.StructType(
        [T.StructField("started_at", T.TimestampNTZType()), T.StructField("crawl_id", T.LongType())])))])


def sightings(extracted: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """One row per listing and known crawl: ouId, started_at, crawl_id and the
    compared fields as a struct."""
    once = first_by_key(extracted.select("crawl_id", "ouId", "fetched_at", "page_id", "pos", "house_digits", F.struct(*COMPARED).alias("state")),
                        ["crawl_id", "ouId"], extraction_order())
    runs = broadcast_if_small(crawl_runs.select("crawl_id", "started_at"))
    return once.join(runs, "crawl_id").select("ouId", "started_at", "crawl_id", "house_digits", "state")


def merge_versions(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The stored versions with the sightings ``new`` merged in.  A crawl that
    is loaded again replaces what it said before."""
    crawls = broadcast_if_small(new.select("crawl_id").distinct())
    before = (stored.select("ouId", "house_digits", F.struct(*COMPARED).alias("state"), F.inline("sightings"))
              .join(crawls, "crawl_id", "left_anti").select("ouId", "started_at", "crawl_id", "house_digits", "state"))
    # A listing has one row per crawl at most, so its window stays small.
    by_time = Window.partitionBy("ouId").orderBy("started_at", "crawl_id")
    crawl = F.struct("started_at", "crawl_id")
    rows = before.unionByName(new).withColumn("changed", ~F.col("state").eqNullSafe(F.lag("state").over(by_time)))
    rows = rows.withColumn("version", F.sum(F.col("changed").cast("int")).over(by_time).cast("int"))
    versions = rows.groupBy("ouId", "version").agg(
        F.min(crawl).alias("first"), F.min_by("state", crawl).alias("state"),
        F.min_by("house_digits", crawl).alias("house_digits"), F.array_sort(F.collect_list(crawl)).alias("sightings"))
    after = F.lead("first.started_at").over(Window.partitionBy("ouId").orderBy("version"))
    return versions.select(
        "ouId", "version", F.col("first.crawl_id").alias("crawl_id"), F.col("first.started_at").alias("valid_from"),
        after.alias("valid_to"), "state.*", "house_digits", "sightings")


def at_marking(seen: DataFrame, versions: DataFrame) -> DataFrame:
    """Each seen mark (ouId, seen_at) with the listing's version at that time, its
    address and price then, and its price now.  A listing has few versions, so that
    all of them meet its mark."""
    then = F.when(F.col("valid_from") <= F.col("seen_at"), F.col("version"))
    found = (seen.join(versions.withColumn("full_address", full_address()), "ouId", "left").groupBy("ouId", "seen_at").agg(
        F.max(then).alias("version"), F.max_by("full_address", then).alias("full_address"),
        F.max_by("price", then).alias("price_then"), F.max_by("price", "version").alias("price_now")))
    change = 100 * (F.col("price_now") - F.col("price_then")) / F.col("price_then")
    return found.withColumn("change_pct", change)
