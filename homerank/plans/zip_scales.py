"""Scales of each zip code: the score that every value of a factor has there now.

A relative score depends only on which values a zip code's listings have.  So it is
enough to keep how many listings have each value.  Merging new rows takes the old
values of their listings out of these counts and puts the new ones in; other listings
are neither read in full nor scored again, however large their zip code is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homerank.functions.numeric import coerce_whole, divide_or_infinity
from homerank.operators.joins import broadcast_if_small
from homerank.operators.relative_score import scores_of_counts, value_counts
from homerank.plans.refresh import latest_per_key
from homerank.plans.score import RELATIVE_FACTORS
from homerank.session import stage
from homerank.sources.change_log import ChangeLog

#: Listing fields that the factors are made of.
FIELDS = ["ouId", "zip_code", "price", "m2", "built", "lot_size", "basement_size", "days_on_market"]
GROUP = ["zip_code"]


def measures(extracted: DataFrame) -> DataFrame:
    """Each row's place in the extraction order, its zip code and its six ranked values."""
    whole = extracted.withColumns({c: coerce_whole(F.col(c)) for c in ("m2", "built", "lot_size", "basement_size")})
    return (whole.withColumn("price_per_m2", divide_or_infinity(F.col("price"), F.col("m2")))
            .select("ouId", "crawl_id", "fetched_at", "page_id", "pos", *GROUP, *[f.column for f in RELATIVE_FACTORS]))


def summed(log: DataFrame) -> DataFrame:
    """Changes of the same value's count as one row; values that nobody has are gone."""
    return log.groupBy(*GROUP, "f", "k").agg(F.sum("_rows").alias("_rows"), F.max("batch").alias("batch")).where("_rows <> 0")


class ZipScales:
    """The counts, and each listing's present values, as tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, rows: DataFrame, crawl_runs: DataFrame):
        """``rows`` gives the schema of what will be merged (see ``measures``)."""
        self.crawl_runs = crawl_runs
        self.values = ChangeLog(spark, f"{root}/values", rows.schema, lambda log: latest_per_key(log, crawl_runs))
        self.counts = ChangeLog(spark, f"{root}/counts", value_counts(rows, GROUP, RELATIVE_FACTORS).schema, summed)

    def merge(self, rows: DataFrame, batch: int) -> None:
        """Merge ``rows`` of any crawls, in any order; later crawls count."""
        new = stage(latest_per_key(rows, self.crawl_runs), "new-values")
        known = stage(self.values.read().join(broadcast_if_small(new.select("ouId")), "ouId", "left_semi"), "old-values")
        now = stage(latest_per_key(known.unionByName(new), self.crawl_runs), "present-values")
        gone = value_counts(known, GROUP, RELATIVE_FACTORS).withColumn("_rows", -F.col("_rows"))
        change = value_counts(now, GROUP, RELATIVE_FACTORS).unionByName(gone)
        # The values come last: until they are written, a stopped merge finds the old ones again.
        self.counts.merge(summed(change.withColumn("batch", F.lit(batch))), batch)
        self.values.merge(now, batch)
        self.counts.fold()
        self.values.fold()

    def scores(self) -> DataFrame:
        """zip_code, factor, value, listings (that have it) and score."""
        names = F.array(*[F.lit(f.column) for f in RELATIVE_FACTORS])
        higher = F.array(*[F.lit(f.higher_is_better) for f in RELATIVE_FACTORS])
        value = F.when(higher[F.col("f")], F.lit(0.0) - F.col("k")).otherwise(F.col("k"))
        return scores_of_counts(stage(self.counts.read(), "value-counts"), GROUP).select(
            *GROUP, names[F.col("f")].alias("factor"), value.alias("value"), F.col("_rows").alias("listings"), "score")
