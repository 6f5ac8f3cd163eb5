"""Runnable queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the landed tables as ``<name>.parquet``.  Jobs that
publish tables (refresh, upserts, seen list, exports) write under a new
folder inside the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they published, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homerank import schemas
from homerank.functions.numeric import coerce_whole, divide_or_infinity
from homerank.operators import nearest_point
from homerank.operators.joins import broadcast_if_small
from homerank.plans import (drift, extract, houses, listings, market, price_index, score,
                            seen, source_format, versions, zip_scales)
from homerank.plans import price_check as prices
from homerank.plans import refresh as R
from homerank.session import checkpoint_root, configure, scratch_path, stage
from homerank.sources.change_log import ChangeLog
from homerank.sources.store import SnapshotStore
from homerank.sources.tables import Tables
from homerank.streaming import delays
from homerank.streaming.ingest import IncrementalIngest, land_pages
from homerank.plans.ranking import top_per_group

SOURCE = ["crawl_id", "page_id", "pos", "ouId"]
PLACE = ["ouId", "latitude", "longitude"]


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    configure(spark)
    checkpoint_root(spark)
    return Tables(spark, data_dir)


def _store(spark: SparkSession, name: str) -> SnapshotStore:
    return SnapshotStore(spark, scratch_path(spark, name))


# --------------------------------------------------------------------------
# Extraction
# --------------------------------------------------------------------------

def page_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed page's crawl, zip code, property type and page number
    (from its URL) and whether it carries a state document."""
    t = _tables(spark, data_dir)
    return extract.page_keys(t.listing_pages)


def page_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's embedded state document with the quote encoding undone."""
    return extract.page_state(_tables(spark, data_dir).listing_pages)


def listing_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listing element of every decodable page."""
    return extract.listing_elements(listings.pages_of(_tables(spark, data_dir)))


def address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street name, house number and town of each listing element."""
    return extract.address_parts(listings.pages_of(_tables(spark, data_dir)))


def listing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed field values of each listing element, with a bad-value flag."""
    return extract.listing_values(listings.pages_of(_tables(spark, data_dir)))


def image_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain image URL list of each listing element."""
    return extract.listing_image_urls(listings.pages_of(_tables(spark, data_dir)))


def usable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages a sequential walk of each zip and property type would use."""
    return extract.usable_pages(listings.pages_of(_tables(spark, data_dir)))


def listing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected elements of walked pages with their reason, written to a
    quarantine table."""
    t = _tables(spark, data_dir)
    store = _store(spark, "rejects")
    walked = listings.walked(t, fields=["element"])
    store.publish(R.REJECTS_TABLE, extract.rejects_of(walked), schemas.REJECTS)
    return store.read(R.REJECTS_TABLE, schemas.REJECTS)


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole extraction job: typed, validated listing rows of used pages
    (rejects quarantined), written as the listings table."""
    t = _tables(spark, data_dir)
    store = _store(spark, "extract")
    walked = listings.walked(t)
    store.publish(R.REJECTS_TABLE, extract.rejects_of(walked), schemas.REJECTS)
    kept = extract.kept_of(walked, t.crawl_runs, t.property_kinds)
    store.publish("extracted_listings", kept, schemas.EXTRACTED)
    return store.read("extracted_listings", schemas.EXTRACTED)


def listing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Further source fields (source id, agent, dates, down payment)."""
    rows = listings.extracted(_tables(spark, data_dir), with_details=True, fields=["ouId"])
    return rows.select(*SOURCE, *extract.DETAIL_FIELDS)


# --------------------------------------------------------------------------
# Row-level scoring steps
# --------------------------------------------------------------------------

def full_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display address of each extracted listing."""
    rows = listings.extracted(_tables(spark, data_dir), fields=["ouId", "address_text", "house_digits", "city"])
    return rows.select(*SOURCE, score.full_address().alias("full_address"))


def zip_city_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each listing's city equals its zip's town, compared exactly."""
    t = _tables(spark, data_dir)
    rows = score.with_city_match(listings.extracted(t, fields=["ouId", "zip_code", "city"]), t.postal_areas)
    return rows.select(*SOURCE, "zip_code", "city", "is_in_zip_code_city")


def zip_city_match_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip-to-town match with the town transliterated like listing cities."""
    t = _tables(spark, data_dir)
    rows = score.with_city_match(listings.extracted(t, fields=["ouId", "zip_code", "city"]), t.postal_areas, transliterate=True)
    return rows.select(*SOURCE, "is_in_zip_code_city")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five size and year measures as whole numbers."""
    rows = listings.extracted(_tables(spark, data_dir), fields=["ouId", *score.COERCED])
    return rows.select(*SOURCE, *[coerce_whole(F.col(c)).alias(c) for c in score.COERCED])


def energy_class_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text energy label normalised to A-F or UNKNOWN."""
    rows = listings.extracted(_tables(spark, data_dir), fields=["ouId", "energy_class"])
    return rows.select(*SOURCE, F.col("energy_class").alias("raw_energy_class"),
                       score.normalize_energy_class(F.col("energy_class")).alias("energy_class"))


def energy_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy label scored on the fixed 0-10 scale."""
    rows = listings.extracted(_tables(spark, data_dir), fields=["ouId", "energy_class"])
    norm = score.normalize_energy_class(F.col("energy_class"))
    return rows.select(*SOURCE, norm.alias("energy_class"), score.energy_points(norm).alias("score_energy"))


def _located(rows: DataFrame) -> DataFrame:
    return rows.where((F.col("latitude") != 0) & (F.col("longitude") != 0))


def station_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance from every located listing to every stop."""
    t = _tables(spark, data_dir)
    rows = _located(listings.extracted(t, fields=PLACE)).select(*SOURCE, "latitude", "longitude")
    d = nearest_point.all_distances(rows, "latitude", "longitude", score.stop_points(t.transit_stops))
    return d.select(*SOURCE, F.col("id").alias("stop_id"), "distance_km")


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest stop to each located listing and its distance."""
    t = _tables(spark, data_dir)
    rows = _located(listings.extracted(t, fields=PLACE)).select(*SOURCE, "latitude", "longitude")
    near = nearest_point.with_nearest(rows, score.ROW_KEY, "latitude", "longitude",
                                      score.stop_points(t.transit_stops), score.MAX_STATION_KM)
    return near.select(*SOURCE, F.col("nearest.id").alias("stop_id"), F.col("nearest.name").alias("stop_name"),
                       F.col("nearest.distance_km").alias("distance_km"))


def station_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transit score 0-10, decaying linearly to zero at 25 km."""
    t = _tables(spark, data_dir)
    rows = score.with_station_score(listings.extracted(t, fields=PLACE), t.transit_stops)
    return rows.select(*SOURCE, "score_train_distance")


def price_per_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per whole square metre; +Infinity for a size of 0."""
    rows = listings.extracted(_tables(spark, data_dir), fields=["ouId", "price", "m2"])
    return rows.select(*SOURCE, divide_or_infinity(F.col("price"), coerce_whole(F.col("m2")))
                       .alias("price_per_m2"))


# --------------------------------------------------------------------------
# Relative and total scores
# --------------------------------------------------------------------------

RELATIVE_OUTPUTS = [f.output for f in score.RELATIVE_FACTORS]


def zip_relative_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six factors scored 0-10 against the listings of the same crawl and zip."""
    rows = listings.scored(_tables(spark, data_dir))
    return rows.select(*SOURCE, "zip_code", *RELATIVE_OUTPUTS)


def zip_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score that each value of a factor has in each zip code now, from counts
    into which the crawls are merged a part at a time."""
    t = _tables(spark, data_dir)
    rows = stage(zip_scales.measures(listings.extracted(t, fields=zip_scales.FIELDS)), "measures")
    scales = zip_scales.ZipScales(spark, scratch_path(spark, "zip-scales"), rows, t.crawl_runs)
    for part in range(3):
        scales.merge(rows.where(F.pmod("crawl_id", F.lit(3)) == part), part)
    return scales.scores()


def total_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sum of the eight factor scores, rounded to two decimals."""
    return listings.scored(_tables(spark, data_dir)).select(*SOURCE, "total_score")


def score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole scoring job: every crawl scored as its own batch, written as
    the scored table."""
    rows = listings.scored(_tables(spark, data_dir))
    cols = ["crawl_id", "page_id", "pos", "ouId"] + [
        c for c in schemas.names(schemas.SCORED) if c != "ouId"]
    store = _store(spark, "scored")
    path = store.publish("scored_listings", rows.select(*cols))
    return spark.read.parquet(path).select(*cols)


def score_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy scoring with fixed bins, capped ramps and a weighted total."""
    rows = score.legacy_scores(listings.prepared(_tables(spark, data_dir)))
    return rows.select(*SOURCE, "v1_lot", "v1_house", "v1_price", "v1_year", "v1_basement",
                       "v1_days", "v1_total")


# --------------------------------------------------------------------------
# Refresh and snapshots
# --------------------------------------------------------------------------

def _refreshed(spark: SparkSession, data_dir: str) -> tuple[Tables, R.Refresher, R.RefreshResult]:
    t = _tables(spark, data_dir)
    refresher = R.Refresher(t, _store(spark, "refresh"))
    return t, refresher, refresher.refresh()


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and score the latest finished crawl and publish the raw and
    scored snapshots; returns the published scored snapshot."""
    _, refresher, _ = _refreshed(spark, data_dir)
    return refresher.scored_snapshot()


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every finished crawl in time order; returns what stays
    published at the end."""
    t = _tables(spark, data_dir)
    refresher = R.Refresher(t, _store(spark, "scheduled"))
    refresher.scheduled()
    return refresher.scored_snapshot()


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """A refresh stopped during its scored write, then run again; returns
    the published scored snapshot."""
    t = _tables(spark, data_dir)
    refresher = R.Refresher(t, _store(spark, "restart"))
    try:
        refresher.refresh(stop_after="scored_written")
    except R.RefreshStopped:
        pass
    refresher.refresh()
    return refresher.scored_snapshot()


def _snapshot(spark: SparkSession, data_dir: str) -> tuple[Tables, DataFrame]:
    t, refresher, _ = _refreshed(spark, data_dir)
    return t, refresher.scored_snapshot()


def _seen_table(t: Tables) -> DataFrame:
    return seen.seen_from_marks(seen.parse_seen_ids(t.seen_marks))


def top5_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refresh's closing report: the five best-scored rows of the
    snapshot crawl (before the per-key reduction)."""
    t = _tables(spark, data_dir)
    crawl = R.snapshot_crawl(t.crawl_runs)
    if crawl is None:
        return spark.createDataFrame([], "rank int, ouId bigint, full_address string, "
                                         "total_score double, price double")
    rows = listings.scored(t, [crawl])
    return R.top_rows(rows).select("rank", "ouId", "full_address", "total_score", "price")


def zip_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted zip codes present in the scored snapshot."""
    _, snap = _snapshot(spark, data_dir)
    return snap.select("zip_code").distinct().orderBy("zip_code")


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the published data was last loaded."""
    _, refresher, _ = _refreshed(spark, data_dir)
    return refresher.raw_snapshot().agg(F.max("loaded_at_utc").alias("last_update"))


def search_view_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored snapshot in the search screen's 22-column shape."""
    _, snap = _snapshot(spark, data_dir)
    return snap.select(
        "full_address", "price", "m2", "m2_price", "rooms", F.col("built").cast("string").alias("built"),
        "zip_code", "days_on_market", "is_in_zip_code_city", "total_score", "ouId", "energy_class",
        "lot_size", "basement_size", *schemas.SCORE_COLUMNS)


def scored_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored snapshot's image lists as text in list notation, written
    as an export."""
    _, snap = _snapshot(spark, data_dir)
    quoted = F.transform("image_urls", lambda u: F.concat(F.lit("'"), u, F.lit("'")))
    out = snap.select("ouId", F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
                      .alias("image_urls_text"))
    store = _store(spark, "export")
    path = store.publish("scored_export", out)
    return spark.read.parquet(path)


def top_listings_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-scored listings per zip, ties kept."""
    _, snap = _snapshot(spark, data_dir)
    return top_per_group(snap, "zip_code", "total_score", 3).select(
        "zip_code", "ouId", "total_score", F.col("rank").alias("zip_rank"))


def _merged_by_parts(spark: SparkSession, rows: DataFrame, crawl_runs: DataFrame,
                     columns: list[str], parts: int = 2) -> DataFrame:
    """Merge the crawls into one stored table by listing key, a part of them at
    a time: each merge writes only the listings of its own crawls."""
    order = ["fetched_at", "page_id", "pos"]
    rows = stage(rows.select(*columns, *[c for c in order if c not in columns]), "upsert-rows")
    table = ChangeLog(spark, scratch_path(spark, "upsert"), rows.schema, lambda log: R.latest_per_key(log, crawl_runs))
    for part in range(parts):
        table.merge(R.latest_per_key(rows.where(F.pmod("crawl_id", F.lit(parts)) == part), crawl_runs), part)
        table.fold()
    return table.read()


def upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawl merged into one raw listings table by key, later crawls
    replacing earlier rows."""
    t = _tables(spark, data_dir)
    cols = schemas.names(schemas.LISTING) + ["crawl_id", "page_id", "pos"]
    return _merged_by_parts(spark, listings.extracted(t), t.crawl_runs, cols).select(*cols)


def upsert_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawl's scored rows merged into one scored table by key."""
    t = _tables(spark, data_dir)
    cols = schemas.names(schemas.SCORED) + ["crawl_id"]
    return _merged_by_parts(spark, listings.scored(t), t.crawl_runs, cols).select(*cols)


def listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each listing's fields, merged into the stored history a
    part of the crawls at a time."""
    return _versions(spark, _tables(spark, data_dir)).drop("house_digits", "sightings")


def _versions(spark: SparkSession, t: Tables) -> DataFrame:
    store = _store(spark, "versions")
    new = stage(versions.sightings(listings.extracted(t), t.crawl_runs), "sightings")
    for part in range(2):
        stored = store.read("listing_versions", versions.VERSIONS)
        merged = versions.merge_versions(stored, new.where(F.pmod("crawl_id", F.lit(2)) == part))
        store.publish("listing_versions", merged, versions.VERSIONS)
    return store.read("listing_versions", versions.VERSIONS)


def seen_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address and price of each house when it was marked as seen, and its price now."""
    t = _tables(spark, data_dir)
    return versions.at_marking(_seen_table(t), _versions(spark, t)).select(
        "ouId", "seen_at", "version", "full_address", "price_then", "price_now", "change_pct")


def zip_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price level of each zip code by crawl, from listings priced more than once."""
    t = _tables(spark, data_dir)
    return price_index.zip_price_index(listings.extracted(t, fields=["ouId", "zip_code", "price"]), t.crawl_runs)


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings on offer, new, gone and cut in price each week, with subtotals."""
    t = _tables(spark, data_dir)
    return market.weekly_report(listings.extracted(t, fields=["ouId", "zip_code", "price"]), t.crawl_runs)


def value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the distribution of each numeric field moved from crawl to crawl; the
    crawls' sketches are written as a table."""
    t = _tables(spark, data_dir)
    store = _store(spark, "sketches")
    path = store.publish("value_sketches", drift.value_sketches(listings.extracted(t, fields=["ouId", *drift.FIELDS]), t.crawl_runs))
    return drift.value_drift(spark.read.parquet(path))


def listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source field of each listing, read from a published table that holds
    the source objects as they are."""
    t = _tables(spark, data_dir)
    store = _store(spark, "fields")
    path = store.publish("listing_objects", _latest(t, ["ouId"], extra=["e"]).select("ouId", F.col("e").alias("source")))
    return source_format.source_fields(spark.read.parquet(path))


def source_format_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing fields and their JSON types per crawl, and what changed."""
    t = _tables(spark, data_dir)
    return source_format.format_changes(listings.pages_of(t), t.crawl_runs)


# --------------------------------------------------------------------------
# Seen list and search
# --------------------------------------------------------------------------

def parse_seen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing keys typed into seen marks, up to the first invalid entry."""
    return seen.parse_seen_ids(_tables(spark, data_dir).seen_marks)


def mark_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seen table: every parsed key with the time it was first marked."""
    t = _tables(spark, data_dir)
    store = _store(spark, "seen")
    stored = store.read(R.SEEN_TABLE, schemas.SEEN)
    store.publish(R.SEEN_TABLE, seen.merge_seen(stored, _seen_table(t)), schemas.SEEN)
    return store.read(R.SEEN_TABLE, schemas.SEEN)


def clear_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the snapshots by a refresh, then empty them and keep the seen list; row counts."""
    t, refresher, _ = _refreshed(spark, data_dir)
    store = refresher.store
    store.publish(R.SEEN_TABLE, _seen_table(t), schemas.SEEN)
    refresher.clear()
    counts = [store.read(name, schema).agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
              for name, schema in ((R.RAW_TABLE, schemas.LISTING), (R.SCORED_TABLE, schemas.SCORED), (R.SEEN_TABLE, schemas.SEEN))]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def listings_with_seen_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot listing flagged seen or not."""
    t, snap = _snapshot(spark, data_dir)
    return seen.with_seen_flag(snap, _seen_table(t)).select("ouId", "is_seen")


def unseen_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot listings not yet marked as seen."""
    t, snap = _snapshot(spark, data_dir)
    return snap.join(_seen_table(t).select("ouId"), "ouId", "left_anti").select(
        "ouId", "full_address", "total_score")


def seen_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seen list with each listing's address where it is still listed."""
    t, snap = _snapshot(spark, data_dir)
    return (_seen_table(t).join(snap.select("ouId", "full_address"), "ouId", "left")
            .select("ouId", "full_address", "seen_at"))


def _latest(t: Tables, fields: list[str], extra: list[str] | None = None) -> DataFrame:
    """The rows of ``upsert_listings`` with only some fields, in one pass."""
    walked = listings.walked(t, fields=[*fields, *(extra or [])])
    return R.latest_per_key(extract.kept_of(walked, t.crawl_runs, t.property_kinds, extra), t.crawl_runs)


def price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar listings of each one on offer, and the price they suggest."""
    t = _tables(spark, data_dir)
    rows = listings.extracted(t, fields=["ouId", "price", "latitude", "longitude", "m2", "built"])
    offered = R.snapshot_rows(rows.where(F.col("crawl_id") == F.lit(R.snapshot_crawl(t.crawl_runs)).cast("long")))
    return prices.price_check(stage(offered, "offered-listings"), stage(R.latest_per_key(rows, t.crawl_runs), "known-listings"))


def relisted_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings of the same house under other keys, and whether the user has seen it."""
    t = _tables(spark, data_dir)
    known = _latest(t, ["ouId", "zip_code", "latitude", "longitude"], extra=["_street"])
    known = stage(known.where("ouId <> 0").withColumnRenamed("_street", "street"), "known-listings")
    return houses.relisted_houses(known, _seen_table(t))


# --------------------------------------------------------------------------
# Streaming
# --------------------------------------------------------------------------

def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming ingest of the landed pages; returns the final scored table."""
    t = _tables(spark, data_dir)
    ingest = IncrementalIngest(t, scratch_path(spark, "ingest"))
    ingest.run_available(t.path("listing_pages"))
    return ingest.scored()


def page_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages fetched per hour and their delay, each hour reported once it is final."""
    t = _tables(spark, data_dir)
    root = scratch_path(spark, "page-delays")
    pages = IncrementalIngest(t, root).stream(t.path("listing_pages"))
    return delays.report(pages, f"{root}/hours", f"{root}/checkpoint")


def incremental_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming ingest stopped while its second micro-batch is being written,
    and resumed from its checkpoint after more pages have landed; returns the final
    scored table."""
    t = _tables(spark, data_dir)
    landing, root = scratch_path(spark, "landing"), scratch_path(spark, "ingest-restart")
    late = F.pmod("page_id", F.lit(3)) == 0
    land_pages(t.listing_pages.where(~late), landing)
    IncrementalIngest(t, root, max_files_per_trigger=1).run_available(landing, max_batches=1)
    t.listing_pages.where(late).write.mode("append").parquet(landing)
    resumed = IncrementalIngest(t, root)
    resumed.run_available(landing)
    return resumed.scored()
