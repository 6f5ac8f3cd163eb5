"""Price index per area from repeated prices of the same listings.

Each listing is only compared with itself, so a changing mix of houses does not move
the index.  All pairs of consecutive prices come down to sums per pair of crawls; a
zip code's levels solve the least-squares equations that these sums make up.  There
are a few hundred crawls, however many listings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homerank.operators.joins import broadcast_if_small
from homerank.operators.keyed import first_by_key
from homerank.plans.listings import extraction_order
from homerank.session import stage


def levels(rows: pd.DataFrame) -> pd.DataFrame:
    """Level of each crawl of one zip code against its first one, NaN for crawls that
    no chain of pairs connects with it.

    ``rows`` sum up the pairs of two crawls (``before``, ``crawl_id``): their number and
    the logarithms of their price ratios.  Each crawl also has a row with itself and
    its ``place`` in time.
    """
    crawls = rows[rows.before == rows.crawl_id].sort_values("place").crawl_id.to_numpy()
    places = pd.Series(range(len(crawls)), crawls)
    i, j = places[rows.before].to_numpy(), places[rows.crawl_id].to_numpy()
    number, total = rows.pairs.to_numpy(float) * (i != j), rows.total.to_numpy(float)
    equations, right = np.zeros((len(crawls), len(crawls))), np.zeros(len(crawls))
    for a, b, sign in ((i, i, 1), (j, j, 1), (i, j, -1), (j, i, -1)):
        np.add.at(equations, (a, b), sign * number)
    np.add.at(right, j, total)
    np.add.at(right, i, -total)

    connected, reached = np.zeros(len(crawls), bool), np.arange(len(crawls)) == 0
    while (reached != connected).any():
        connected, reached = reached, reached | (equations[reached] < 0).any(axis=0)
    level, rest = np.where(connected, 0.0, np.nan), np.flatnonzero(connected)[1:]
    if len(rest):
        level[rest] = np.linalg.solve(equations[np.ix_(rest, rest)], right[rest])
    return pd.DataFrame({"zip_code": rows.zip_code.iloc[0], "crawl_id": crawls, "level": level})


def zip_price_index(extracted: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """One row per zip code and crawl with priced listings: ``pairs`` that end there and
    ``price_index``, 100 for the zip's first crawl."""
    once = first_by_key(extracted.select("crawl_id", "ouId", "fetched_at", "page_id", "pos", "zip_code", "price"),
                        ["crawl_id", "ouId"], extraction_order())
    runs = broadcast_if_small(crawl_runs.select("crawl_id", F.struct("started_at", "crawl_id").alias("place")))
    priced = once.where((F.col("ouId") != 0) & (F.col("price") > 0)).join(runs, "crawl_id")
    # A listing has one row per crawl at most.
    own = Window.partitionBy("zip_code", "ouId").orderBy("place")
    ratio = F.ln(F.col("price") / F.lag("price").over(own))
    steps = priced.select("zip_code", "crawl_id", "place", F.lag("crawl_id").over(own).alias("before"), ratio.alias("ratio"))
    # Without a pair, a listing still says that its zip code has this crawl.
    sums = stage(steps.groupBy("zip_code", "crawl_id", F.coalesce("before", "crawl_id").alias("before"))
                 .agg(F.count("ratio").alias("pairs"), F.coalesce(F.sum("ratio"), F.lit(0.0)).alias("total"),
                      F.first("place").alias("place")), "price-pairs")
    crawls = sums.groupBy("zip_code", "crawl_id").agg(F.sum("pairs").alias("pairs"), F.first("place").alias("place"))
    itself = crawls.select("zip_code", "crawl_id", F.col("crawl_id").alias("before"), F.lit(0).cast("long").alias("pairs"),
                           F.lit(0.0).alias("total"), F.dense_rank().over(Window.partitionBy("zip_code").orderBy("place")).alias("place"))
    between = sums.where("before <> crawl_id").withColumn("place", F.lit(0))
    found = between.unionByName(itself).groupBy("zip_code").applyInPandas(levels, "zip_code string, crawl_id long, level double")
    return crawls.join(found, ["zip_code", "crawl_id"]).select(
        "zip_code", "crawl_id", "place.started_at", "pairs",
        F.when(~F.isnan("level"), 100 * F.exp("level")).alias("price_index"))
