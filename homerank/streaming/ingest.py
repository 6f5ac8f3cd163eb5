"""Streaming ingest: upsert listings as pages land, keep relative scores current.

Landed pages are read as a file stream with an explicit schema.  Each
micro-batch (``foreachBatch``) does, in order:

1. Type the batch's listing elements and stage them under a folder named by
   the batch id, divided by crawl.
2. Re-apply the page-walk rule to every walk the batch touched, over all
   staged elements of those walks — a late page can make later pages of its
   walk usable.  Only the folders of their crawls are read.
3. Merge the kept rows of those walks into the raw table.  Precedence is the
   crawl's start time, then crawl id, then extraction order, never arrival, so
   late pages cannot undo newer data; rows that are there twice change nothing.
4. Re-score every zip code in which a changed listing is or was: the relative
   scores are recomputed over all raw rows of that zip, and merged into the
   scored table, where the latest batch counts for each listing.

Both tables are change logs: a batch writes folders of its own and never touches
committed ones, so nothing is lost wherever a stream stops.  Its progress is in its
checkpoint folder; a batch that was being written when it stopped is replayed.
Parts that it had committed are left as they are, the others are written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homerank import schemas
from homerank.operators.joins import broadcast_if_small
from homerank.operators.keyed import latest_by_key
from homerank.plans import extract, score
from homerank.session import stage
from homerank.sources.change_log import ChangeLog
from homerank.sources.store import SUCCESS
from homerank.sources.tables import Tables


class IngestStopped(RuntimeError):
    """Raised inside a micro-batch to stop the stream on purpose."""


def land_pages(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` as a landing folder of two files or more.  There are as many as
    the scan has parts, so that no task handles more pages when there are more in all."""
    pages.repartition(max(2, pages.rdd.getNumPartitions()), "page_id").write.parquet(folder)


def typed_elements(pages: DataFrame) -> DataFrame:
    """Typed element rows of pages with complete walk keys (no walk rule)."""
    return extract.page_elements(pages).drop("element")


class IncrementalIngest:
    """One streaming ingest with its tables and checkpoint under ``root``."""

    def __init__(self, tables: Tables, root: str, max_files_per_trigger: int | None = None):
        self.tables = tables
        self.spark = tables.spark
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        self.max_files_per_trigger = max_files_per_trigger
        self.raw_log = ChangeLog(self.spark, f"{self.root}/raw", _raw_schema(), latest_raw)
        self.scored_log = ChangeLog(self.spark, f"{self.root}/scored", _scored_schema(), latest_scored)

    # -- tables -------------------------------------------------------------

    def raw(self) -> DataFrame:
        return self.raw_log.read()

    def scored(self) -> DataFrame:
        return self.scored_log.read()

    def _staged(self, typed: DataFrame, epoch_id: int) -> DataFrame:
        """The staged elements of all walks that the batch has pages of."""
        root = f"{self.root}/staged"
        jvm = self.spark.sparkContext._jvm
        done = jvm.org.apache.hadoop.fs.Path(f"{root}/batch={epoch_id}/{SUCCESS}")
        if not done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
            # Few files for each crawl, however the batch was cut into tasks.
            (typed.hint("rebalance", "crawl_id").write.mode("overwrite")
             .partitionBy("crawl_id").parquet(f"{root}/batch={epoch_id}"))
        staged = self.spark.read.schema(T.StructType(typed.schema.fields + [T.StructField("batch", T.LongType())])).parquet(root)
        walks = stage(staged.where(F.col("batch") == epoch_id).select(*extract.WALK_COLUMNS).distinct(), "ingest-walks")
        crawls = [r.crawl_id for r in walks.select("crawl_id").distinct().collect()]
        return (staged.where(F.col("crawl_id").isin(crawls)).drop("batch")
                .join(broadcast_if_small(walks), extract.WALK_COLUMNS, "left_semi").select(*typed.columns))

    # -- one micro-batch ----------------------------------------------------

    def process_batch(self, batch: DataFrame, epoch_id: int, stop: bool = False) -> None:
        """Ingest one micro-batch; ``stop`` makes it fail while it writes its raw rows."""
        kept = extract.apply_walk_rule(self._staged(typed_elements(batch), epoch_id)).where(F.col("used") & F.col("kept"))
        runs = broadcast_if_small(self.tables.crawl_runs.select(
            "crawl_id", F.col("started_at").alias("loaded_at_utc")))
        kinds = broadcast_if_small(self.tables.property_kinds.select(
            F.col("kind_id").alias("property_type"), F.lower("name").alias("property_type_name")))
        rows = (kept.join(runs, "crawl_id", "inner").join(kinds, "property_type", "left")
                .withColumn("property_type_id", F.col("property_type")))
        if stop:
            rows = rows.withColumn("pos", F.when(F.col("pos") > 0, F.raise_error(F.lit("stopped"))).otherwise(F.col("pos")))
        self.raw_log.merge(rows, epoch_id)
        if stop:
            raise IngestStopped(f"stopped in batch {epoch_id}")

        log = self.raw_log.logged()
        changed = self.raw_log.changes(epoch_id).select("ouId").distinct()
        zips = broadcast_if_small(stage(log.join(changed, "ouId", "left_semi").select("zip_code").distinct(), "ingest-zips"))
        # Only listings that have ever been in these zips are reduced to their latest rows.
        here = log.join(zips, "zip_code", "left_semi").select("ouId").distinct()
        to_score = latest_raw(log.join(here, "ouId", "left_semi")).join(zips, "zip_code", "left_semi")
        self.scored_log.merge(score.score(to_score, self.tables.postal_areas, self.tables.transit_stops, groups=["zip_code"]),
                              epoch_id)
        self.raw_log.fold()
        self.scored_log.fold()

    # -- driving the stream -------------------------------------------------

    def stream(self, path: str):
        """Landed pages as a stream.  ``path`` is a landing folder, or a
        single landed file (then its folder is watched for that name)."""
        reader = self.spark.readStream.schema(schemas.LISTING_PAGES)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(p) and fs.getFileStatus(p).isFile():
            reader = reader.option("pathGlobFilter", p.getName())
            path = p.getParent().toString()
        return reader.parquet(path)

    def run_available(self, path: str, max_batches: int | None = None) -> bool:
        """Process everything landed so far (``availableNow``).

        With ``max_batches`` the stream is stopped abruptly inside the next
        micro-batch, while its raw rows are being written: that batch is not committed to the checkpoint and is replayed on restart.
        Returns True when the stream ran to the end.
        """
        done = {"n": 0}

        def handle(batch: DataFrame, epoch_id: int) -> None:
            self.process_batch(batch, epoch_id, stop=max_batches is not None and done["n"] >= max_batches)
            done["n"] += 1

        query = (self.stream(path).writeStream
                 .foreachBatch(handle)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True)
                 .start())
        try:
            query.awaitTermination()
        except Exception:
            if max_batches is None:
                raise
            return False
        return True


def latest_raw(log: DataFrame) -> DataFrame:
    """Of each listing the row of its latest crawl, first in extraction order."""
    return latest_by_key(log, ["ouId"], [
        F.col("loaded_at_utc"), F.col("crawl_id"), -F.unix_micros(F.col("fetched_at").cast("timestamp")),
        -F.col("page_id"), -F.col("pos")])


def latest_scored(log: DataFrame) -> DataFrame:
    """Of each listing the row that was scored last."""
    return latest_by_key(log, ["ouId"], [F.col("batch")])


def _raw_schema():
    return T.StructType(schemas.LISTING.fields + [
        T.StructField("crawl_id", T.LongType()), T.StructField("page_id", T.LongType()),
        T.StructField("pos", T.IntegerType()), T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("crawl_zip_code", T.StringType()), T.StructField("house_digits", T.StringType())])


def _scored_schema():
    return T.StructType(schemas.SCORED.fields + [T.StructField("crawl_id", T.LongType())])
