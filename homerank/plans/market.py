"""Weekly market report with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homerank.operators.joins import broadcast_if_small
from homerank.operators.keyed import first_by_key
from homerank.plans.listings import extraction_order

PLACE = ["zip_code", "property_type_id"]


def weekly_report(extracted: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Per week, zip code and property type: listings, new and gone ones, price cuts
    and the median price.  A null zip code or type stands for all of them.

    In each week a listing counts once, as its last finished crawl there shows it.
    """
    finished = crawl_runs.where("status = 'finished'").select("crawl_id", F.struct("started_at", "crawl_id").alias("crawl"))
    last = finished.agg(F.max("crawl")).scalar()
    once = first_by_key(extracted.select("crawl_id", "ouId", "fetched_at", "page_id", "pos", "price", *PLACE),
                        ["crawl_id", "ouId"], extraction_order())
    weekly = (once.join(broadcast_if_small(finished), "crawl_id")
              .groupBy("ouId", F.date_trunc("week", "crawl.started_at").cast("date").alias("week"))
              .agg(F.max("crawl").alias("crawl"), F.max_by(F.struct("price", *PLACE), "crawl").alias("row")))
    own = Window.partitionBy("ouId").orderBy("week")  # a row per week
    marked = weekly.withColumn("last", last).select(
        "week", "row.*", F.lag("week").over(own).isNull().alias("is_new"),
        (F.lead("week").over(own).isNull() & (F.col("crawl") < F.col("last"))).alias("is_gone"),
        (F.col("row.price") < F.lag("row.price").over(own)).alias("is_cut"))
    return marked.groupingSets([["week", *PLACE], ["week", PLACE[0]], ["week", PLACE[1]], ["week"]], "week", *PLACE).agg(
        F.count("*").alias("listings"), F.count_if("is_new").alias("new_listings"), F.count_if("is_gone").alias("gone"),
        F.count_if("is_cut").alias("price_cuts"), F.median("price").alias("median_price"))
