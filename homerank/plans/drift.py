"""How far the values of each field moved from one crawl to the next.

Each crawl leaves one small sketch per field, which is stored; crawls are compared by
their sketches, however many listings they had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homerank.operators.joins import broadcast_if_small
from homerank.operators.keyed import first_by_key
from homerank.plans.listings import extraction_order

FIELDS = ["price", "rooms", "m2", "built", "m2_price", "days_on_market", "latitude", "longitude", "lot_size",
          "price_change_percent", "basement_size"]
#: A sketch of this size is off by about 0.13 % of all values.
SKETCH_SIZE = 4096
#: Distributions are compared at this many places, which adds 0.2 %.
PLACES = 500


def value_sketches(extracted: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Per finished crawl and field: number of values (``listings``) and their sketch."""
    once = first_by_key(extracted.select("crawl_id", "ouId", "fetched_at", "page_id", "pos", *FIELDS),
                        ["crawl_id", "ouId"], extraction_order())
    runs = broadcast_if_small(crawl_runs.where("status = 'finished'").select("crawl_id", "started_at"))
    values = {name: F.col(name).cast("double") for name in FIELDS}
    finite = {name: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), x) for name, x in values.items()}
    wide = once.join(runs, "crawl_id").groupBy("crawl_id", "started_at").agg(*[
        F.struct(F.lit(name).alias("field"), F.count(x).alias("listings"), F.kll_sketch_agg_double(x, SKETCH_SIZE).alias("sketch"))
        .alias(name) for name, x in finite.items()])
    return wide.select("crawl_id", "started_at", F.inline(F.array(*FIELDS)))


def value_drift(sketches: DataFrame) -> DataFrame:
    """Per crawl and field, the largest difference between the shares of values up to
    any number in this crawl and in the one before (``shift``)."""
    in_time = Window.partitionBy("field").orderBy("started_at", "crawl_id")  # a row per crawl
    ranks = F.array(*[F.lit((i + 0.5) / PLACES) for i in range(PLACES)])
    # Each value in these places stands for an equal part of its crawl.
    values = F.kll_sketch_get_quantile_double(F.when(F.col("listings") > 0, F.col("sketch")), ranks)
    rows = sketches.select("crawl_id", "field", "listings", "started_at", values.alias("now")).withColumn(
        "before", F.lag("now").over(in_time))
    steps = F.concat(F.transform("now", lambda x: F.struct(x.alias("value"), F.lit(1).alias("part"))),
                     F.transform("before", lambda x: F.struct(x.alias("value"), F.lit(-1).alias("part"))))
    steps = (rows.select("crawl_id", "field", F.inline(steps))  # no rows without one of them
             .groupBy("crawl_id", "field", "value").agg(F.sum("part").alias("part")))
    apart = F.abs(F.sum("part").over(Window.partitionBy("crawl_id", "field").orderBy("value")))
    shifts = (steps.withColumn("apart", apart).groupBy("crawl_id", "field")
              .agg((F.max("apart") / PLACES).alias("shift")))
    return rows.join(shifts, ["crawl_id", "field"], "left").select("crawl_id", "field", "listings", "shift")
