"""Batch refresh: publish the raw and scored snapshots of one crawl.

A refresh extracts the chosen crawl (its pages only — the crawl filter
reaches the Parquet scan), stages the extracted element rows once as a
written table (which also cuts the lineage), quarantines the rejects, and —
only when at least one listing was kept — publishes the raw snapshot (one
row per listing key) and then the scored snapshot.  Every table is published
atomically through :class:`~homerank.sources.store.SnapshotStore`: until a
new version is complete, readers see the previous one in full, and a rerun
after a stop publishes exactly what an uninterrupted run would.  The seen
list is never touched.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from homerank import schemas
from homerank.operators.joins import broadcast_if_small
from homerank.operators.keyed import first_by_key, latest_by_key
from homerank.plans import extract, score
from homerank.plans.listings import EXTRACTION_ORDER, extraction_order, pages_of
from homerank.session import stage
from homerank.sources.store import SnapshotStore
from homerank.sources.tables import Tables

RAW_TABLE = "listings"
SCORED_TABLE = "listings_scored"
SEEN_TABLE = "seen_houses"
REJECTS_TABLE = "listing_rejects"

FINISHED = "finished"
NOTHING_KEPT = "no listing kept; snapshots left as they were"

# Stages after which a refresh can be stopped on purpose (for restart tests).
STAGES = ("extracted", "raw_published", "scored_written")


class RefreshStopped(RuntimeError):
    """Raised when a refresh is stopped at a named stage."""


@dataclass
class RefreshResult:
    ok: bool
    crawl_id: int | None
    kept: int = 0
    rejected: int = 0
    message: str = ""
    top5: list = field(default_factory=list)


def finished_crawls(crawl_runs: DataFrame) -> DataFrame:
    """Finished crawls in refresh order: started_at, then crawl_id."""
    return (crawl_runs.where(F.col("status") == FINISHED)
            .select("crawl_id", "started_at")
            .orderBy("started_at", "crawl_id"))


def snapshot_crawl(crawl_runs: DataFrame) -> int | None:
    """The latest finished crawl (ties: larger crawl_id), or None."""
    row = (crawl_runs.where(F.col("status") == FINISHED)
           .orderBy(F.col("started_at").desc(), F.col("crawl_id").desc())
           .select("crawl_id").first())
    return None if row is None else int(row["crawl_id"])


def previous_finished_crawl(crawl_runs: DataFrame, crawl_id: int) -> int | None:
    """The finished crawl just before ``crawl_id`` in refresh order."""
    runs = crawl_runs.where(F.col("status") == FINISHED)
    me = runs.where(F.col("crawl_id") == crawl_id).select("started_at").first()
    if me is None:
        return None
    started = me["started_at"]
    row = (runs.where((F.col("started_at") < F.lit(started))
                      | ((F.col("started_at") == F.lit(started)) & (F.col("crawl_id") < crawl_id)))
           .orderBy(F.col("started_at").desc(), F.col("crawl_id").desc())
           .select("crawl_id").first())
    return None if row is None else int(row["crawl_id"])


def snapshot_rows(scored_rows: DataFrame) -> DataFrame:
    """One row per listing key: the first in extraction order."""
    return first_by_key(scored_rows, ["ouId"], extraction_order())


def top_rows(scored_rows: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best totals, ties by extraction order, ranked 1..n.

    Null totals sort last and are dropped after the limit: the result is
    the same as filtering first, and the total's expression is not copied
    into a pushed-down filter."""
    ranked = (scored_rows
              .orderBy(F.col("total_score").desc_nulls_last(), *extraction_order())
              .limit(n)
              .where(F.col("total_score").isNotNull()))
    w = Window.orderBy(F.col("total_score").desc(), *extraction_order())
    return ranked.withColumn("rank", F.row_number().over(w).cast("int"))


class Refresher:
    """Runs refreshes of single crawls against one snapshot store."""

    def __init__(self, tables: Tables, store: SnapshotStore):
        self.tables = tables
        self.store = store
        self.spark = tables.spark

    def _stage_elements(self, crawl_id: int) -> DataFrame:
        """Extract the crawl's element rows (staged once as a table by the
        walk rule, so the jobs below read them without recomputing)."""
        return extract.walked_elements(pages_of(self.tables, [crawl_id]))

    def refresh(self, crawl_id: int | None = None, stop_after: str | None = None) -> RefreshResult:
        """Refresh the snapshots from ``crawl_id`` (default: latest finished)."""
        if crawl_id is None:
            crawl_id = snapshot_crawl(self.tables.crawl_runs)
        if crawl_id is None:
            return RefreshResult(False, None, message="no finished crawl")
        staged = self._stage_elements(crawl_id)
        # Both kinds of rows are counted while the rejects are written, without a further job.
        counts = Observation("elements")
        observed = staged.observe(counts, F.count_if(F.col("used") & F.col("kept")).alias("kept"),
                                  F.count_if(F.col("walked") & ~F.col("kept")).alias("rejected"))
        self.store.publish(REJECTS_TABLE, extract.rejects_of(observed), schemas.REJECTS)
        n_kept, rejected = counts.get["kept"], counts.get["rejected"]
        if n_kept == 0:
            return RefreshResult(False, crawl_id, 0, rejected, NOTHING_KEPT)
        kept = extract.kept_of(staged, self.tables.crawl_runs, self.tables.property_kinds)
        if stop_after == "extracted":
            raise RefreshStopped(stop_after)

        raw = first_by_key(kept, ["ouId"], extraction_order())
        self.store.publish(RAW_TABLE, raw, schemas.LISTING)
        if stop_after == "raw_published":
            raise RefreshStopped(stop_after)

        # Scored once and staged: the snapshot and the top-five report both
        # read the staged rows.
        scored_rows = stage(score.score(kept, self.tables.postal_areas, self.tables.transit_stops)
                            .select(*schemas.names(schemas.SCORED), *EXTRACTION_ORDER), "scored-rows")
        snapshot = snapshot_rows(scored_rows)
        if stop_after == "scored_written":
            # Write the rows as a commit would, but stop before the version
            # becomes visible: the folder never gets its commit marker.
            version = self.store._next_version(SCORED_TABLE)
            path = f"{self.store.root}/{SCORED_TABLE}/{version}/_temporary/0"
            snapshot.select(*schemas.names(schemas.SCORED)).write.parquet(path)
            raise RefreshStopped(stop_after)
        self.store.publish(SCORED_TABLE, snapshot, schemas.SCORED)
        top5 = [r.asDict() for r in top_rows(scored_rows).select(
            "rank", "ouId", "full_address", "total_score", "price").collect()]
        return RefreshResult(True, crawl_id, n_kept, rejected, "published", top5)

    def scored_snapshot(self) -> DataFrame:
        return self.store.read(SCORED_TABLE, schemas.SCORED)

    def raw_snapshot(self) -> DataFrame:
        return self.store.read(RAW_TABLE, schemas.LISTING)

    def clear(self) -> None:
        """Empty the raw and scored snapshots; other tables stay."""
        for table, schema in ((RAW_TABLE, schemas.LISTING), (SCORED_TABLE, schemas.SCORED)):
            self.store.publish(table, self.spark.createDataFrame([], schema), schema)

    def scheduled(self) -> list[RefreshResult]:
        """One refresh per finished crawl in started_at order; a failed one
        leaves the previous snapshots published.

        The crawls are extracted and scored together, each by itself as in
        ``refresh``, and every one gets its own version of the tables.  So the
        number of jobs does not grow with the number of crawls."""
        order = [int(r["crawl_id"]) for r in finished_crawls(self.tables.crawl_runs).collect()]
        if not order:
            return []
        turns = F.broadcast(self.spark.createDataFrame(
            list({crawl: turn for turn, crawl in enumerate(order)}.items()), "crawl_id long, turn int"))
        staged = extract.apply_walk_rule(extract.page_elements(pages_of(self.tables, order)), ("crawl_id", "page_id"))
        counts = {r["crawl_id"]: r for r in staged.groupBy("crawl_id").agg(
            F.count_if(F.col("used") & F.col("kept")).alias("kept"),
            F.count_if(F.col("walked") & ~F.col("kept")).alias("rejected")).collect()}
        n_kept, rejected = ({c: counts[c][name] if c in counts else 0 for c in order} for name in ("kept", "rejected"))
        rejects = extract.rejects_of(staged)
        self.store.publish_each(REJECTS_TABLE, rejects.join(turns, "crawl_id"), "turn", schemas.REJECTS)
        if not rejected[order[-1]]:
            self.store.publish(REJECTS_TABLE, self.spark.createDataFrame([], schemas.REJECTS), schemas.REJECTS)

        top5: dict[int, list] = {}
        if any(n_kept.values()):
            kept = extract.kept_of(staged, self.tables.crawl_runs, self.tables.property_kinds)
            raw = first_by_key(kept, ["crawl_id", "ouId"], extraction_order())
            self.store.publish_each(RAW_TABLE, raw.join(turns, "crawl_id"), "turn", schemas.LISTING)
            scored_rows = stage(score.score(kept, self.tables.postal_areas, self.tables.transit_stops)
                                .select("crawl_id", *schemas.names(schemas.SCORED), *EXTRACTION_ORDER), "scored-rows")
            snapshots = first_by_key(scored_rows, ["crawl_id", "ouId"], extraction_order())
            self.store.publish_each(SCORED_TABLE, snapshots.join(turns, "crawl_id"), "turn", schemas.SCORED)
            best = Window.partitionBy("crawl_id").orderBy(F.col("total_score").desc(), *extraction_order())
            top = (scored_rows.where(F.col("total_score").isNotNull())
                   .select("crawl_id", F.row_number().over(best).alias("rank"), "ouId", "full_address", "total_score", "price")
                   .where(F.col("rank") <= 5).orderBy("crawl_id", "rank"))
            for row in top.collect():
                fields = row.asDict()
                top5.setdefault(fields.pop("crawl_id"), []).append(fields)
        return [RefreshResult(True, c, n_kept[c], rejected[c], "published", top5.get(c, [])) if n_kept[c] else
                RefreshResult(False, c, 0, rejected[c], NOTHING_KEPT) for c in order]


def latest_per_key(rows: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Keyed merge of many crawls at once: per ouId the row of the latest
    crawl (started_at, then crawl_id) and within it the first in extraction
    order.  Crawls absent from ``crawl_runs`` are skipped.

    Equivalent to applying the crawls one after another as keyed upserts,
    but done as a single aggregate with map-side combining.
    """
    runs = crawl_runs.select("crawl_id", "started_at")
    joined = rows.join(broadcast_if_small(runs), "crawl_id", "inner")
    precedence = [F.col("started_at"), F.col("crawl_id"),
                  -F.unix_micros(F.col("fetched_at").cast("timestamp")), -F.col("page_id"), -F.col("pos")]
    return latest_by_key(joined, ["ouId"], precedence).drop("started_at")
