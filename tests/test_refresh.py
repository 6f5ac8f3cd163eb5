"""Refresh, restart, schedule and keyed upserts."""

from __future__ import annotations

import pytest
from conftest import data_dir, rows
from pages import html_page, listing, page_row, pages_df
from homerank import schemas
from homerank.plans import refresh as R
from homerank.session import scratch_path
from homerank.sources.store import SnapshotStore
from homerank.sources.tables import Tables


def as_map(rs, key="ouId"):
    return {r[key]: r for r in rs}


def test_failed_refresh_keeps_previous_snapshots(spark):
    # Made-up crawl whose only page holds a listing without a price.
    pages = pages_df(spark, [page_row(1, 5, "6000", 1, html_page([listing(1, price=0)]))])
    folder = scratch_path(spark, "tables")
    pages.write.parquet(f"{folder}/listing_pages.parquet")
    for name in ("crawl_runs", "property_kinds", "postal_areas", "transit_stops"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    t = Tables(spark, folder)
    store = SnapshotStore(spark, scratch_path(spark, "store"))
    before = spark.createDataFrame([], schemas.SCORED)
    store.publish(R.SCORED_TABLE, before, schemas.SCORED)
    first = store.current_path(R.SCORED_TABLE)
    result = R.Refresher(t, store).refresh(crawl_id=5)
    assert not result.ok and (result.kept, result.rejected) == (0, 1)
    nothing = R.Refresher(t, store).refresh(crawl_id=-1)     # no page at all
    assert not nothing.ok and (nothing.kept, nothing.rejected) == (0, 0)
    assert store.current_path(R.SCORED_TABLE) == first


def test_scheduled_refreshes_equal_single_ones(spark):
    tables = Tables(spark, data_dir("sf0.001"))
    one, all_ = (R.Refresher(tables, SnapshotStore(spark, scratch_path(spark, name))) for name in ("single", "scheduled"))
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("scheduled", "all crawls")
    results = all_.scheduled()
    spark.sparkContext.setJobGroup("other", "single crawls")
    crawls = [r.crawl_id for r in R.finished_crawls(tables.crawl_runs).collect()]
    assert len(jobs.getJobIdsForGroup("scheduled")) < 100
    assert [r.crawl_id for r in results] == crawls
    assert len(all_.store.versions(R.SCORED_TABLE)) == sum(r.ok for r in results)
    assert results[-1] == one.refresh(crawls[-1])
    assert results[0] == one.refresh(crawls[0])
    first = spark.read.parquet(f"{all_.store.root}/{R.SCORED_TABLE}/{all_.store.versions(R.SCORED_TABLE)[0]}")
    assert as_map(rows(first)) == as_map(rows(one.scored_snapshot()))


def test_clearing_empties_full_tables(spark):
    t = Tables(spark, data_dir("sf0.001"))
    refresher = R.Refresher(t, SnapshotStore(spark, scratch_path(spark, "store")))
    refresher.refresh()
    assert refresher.raw_snapshot().count() > 0 and refresher.scored_snapshot().count() > 0
    refresher.clear()
    assert refresher.raw_snapshot().count() == refresher.scored_snapshot().count() == 0
    assert refresher.refresh().ok and refresher.scored_snapshot().count() > 0
