"""Pages fetched per hour and how late they arrive, as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: So long after its end an hour is final, and pages that land later count nowhere.
WAIT = "24 hours"


def hourly_delays(pages: DataFrame) -> DataFrame:
    """Per clock hour of ``fetched_at``: pages, mean and largest delay in seconds.

    On a stream an hour comes out once, when a page fetched ``WAIT`` after its end has
    been read.  Pages land in the order in which the stream reads them, so that those
    it no longer takes are the ones that land too late.
    """
    fetched, landed = F.col("fetched"), F.col("landed_at").cast("timestamp")
    rows = pages.select("page_id", F.col("fetched_at").cast("timestamp").alias("fetched"), landed.alias("landed"))
    end = F.date_trunc("hour", fetched) + F.expr("INTERVAL 1 HOUR")
    in_time = rows.withWatermark("fetched", WAIT).where(F.col("landed") < end + F.expr(f"INTERVAL {WAIT}"))
    delay = (F.unix_micros("landed") - F.unix_micros(fetched)) / 1e6
    return (in_time.dropDuplicates(["page_id", "fetched"]).groupBy(F.window("fetched", "1 hour").alias("hour"))
            .agg(F.count("*").alias("pages"), F.avg(delay).alias("mean_delay"), F.max(delay).alias("max_delay"))
            .select(F.col("hour.start").cast("timestamp_ntz").alias("hour"), "pages", "mean_delay", "max_delay"))


def report(pages: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Add the hours that became final to the table at ``path`` and return it."""
    hours = hourly_delays(pages)
    (hours.writeStream.format("parquet").outputMode("append").option("path", path)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return pages.sparkSession.read.schema(hours.schema).parquet(path)
