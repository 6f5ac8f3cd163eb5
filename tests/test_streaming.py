"""Incremental ingest: several landed files, late pages and restarts."""

from __future__ import annotations

import pytest
from conftest import data_dir, rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from homerank import schemas
from homerank.plans import listings, refresh, score
from homerank.session import scratch_path
from homerank.operators.keyed import latest_by_key
from homerank.sources.change_log import ChangeLog
from homerank.sources.tables import Tables
from homerank.streaming.ingest import IncrementalIngest, land_pages


def land_in_files(spark, source_dir: str, parts: int) -> str:
    """Copy the landed pages into several files, late-landing pages last."""
    pages = spark.read.schema(schemas.LISTING_PAGES).parquet(f"{source_dir}/listing_pages.parquet")
    landing = scratch_path(spark, "landing")
    ranked = pages.withColumn("_part", F.ntile(parts).over(Window.orderBy("landed_at", "page_id")))
    for i in range(1, parts + 1):
        (ranked.where(F.col("_part") == i).drop("_part").coalesce(1)
         .write.parquet(f"{landing}/part-{i:03d}"))
    return landing


def expected(spark, tables: Tables):
    raw = refresh.latest_per_key(listings.extracted(tables), tables.crawl_runs)
    scored = score.score(listings.materialize(raw), tables.postal_areas, tables.transit_stops,
                         groups=["zip_code"])
    return raw, scored


def glob_path(landing: str) -> str:
    return f"{landing}/part-*"


@pytest.fixture(scope="module")
def setup(spark):
    d = data_dir("sf0.001")
    tables = Tables(spark, d)
    landing = land_in_files(spark, d, 4)
    raw, scored = expected(spark, tables)
    return tables, landing, {r["ouId"]: r for r in rows(raw)}, {r["ouId"]: r for r in rows(scored)}


def check(ingest, raw_exp, scored_exp):
    raw = {r["ouId"]: r for r in rows(ingest.raw())}
    assert raw.keys() == raw_exp.keys()
    assert all((raw[k]["crawl_id"], raw[k]["page_id"], raw[k]["pos"]) ==
               (raw_exp[k]["crawl_id"], raw_exp[k]["page_id"], raw_exp[k]["pos"]) for k in raw_exp)
    got = {r["ouId"]: r for r in rows(ingest.scored())}
    assert got.keys() == scored_exp.keys()
    for k, e in scored_exp.items():
        for c in schemas.SCORE_COLUMNS + ["total_score"]:
            assert got[k][c] == e[c], (k, c)


def test_ingest_in_several_batches_equals_batch(spark, setup):
    tables, landing, raw_exp, scored_exp = setup
    ingest = IncrementalIngest(tables, scratch_path(spark, "ingest"), max_files_per_trigger=1)
    assert ingest.run_available(glob_path(landing))
    check(ingest, raw_exp, scored_exp)


def test_ingest_resumes_after_stop(spark, setup):
    tables, landing, raw_exp, scored_exp = setup
    root = scratch_path(spark, "ingest-restart")
    first = IncrementalIngest(tables, root, max_files_per_trigger=1)
    assert not first.run_available(glob_path(landing), max_batches=2)
    second = IncrementalIngest(tables, root, max_files_per_trigger=1)
    assert second.run_available(glob_path(landing))
    check(second, raw_exp, scored_exp)


def test_replayed_batch_changes_nothing(spark, setup):
    tables, landing, raw_exp, scored_exp = setup
    ingest = IncrementalIngest(tables, scratch_path(spark, "ingest-replay"), max_files_per_trigger=1)
    assert ingest.run_available(glob_path(landing))
    batch = spark.read.schema(schemas.LISTING_PAGES).parquet(f"{landing}/part-002")
    ingest.process_batch(batch, 1)
    check(ingest, raw_exp, scored_exp)


def test_a_merge_writes_only_its_own_rows(spark):
    schema = "k int, v string"
    table = ChangeLog(spark, scratch_path(spark, "log"), spark.createDataFrame([], schema).schema,
                      lambda log: latest_by_key(log, ["k"], [F.col("batch")]))
    assert table.read().count() == 0
    table.merge(spark.range(2000).selectExpr("int(id) as k", "sha2(string(id), 256) as v"), 0)
    expected = {r.k: r.v for r in table.read().collect()}
    for batch in range(1, 9):
        new = {batch: f"new {batch}", 5000 + batch: "added", 1999: f"again {batch}"}
        expected |= new
        table.merge(spark.createDataFrame(list(new.items()), schema), batch)
        assert table.changes(batch).count() == 3
        folded = table.fold()
        assert folded == (batch == 3)        # four changes and no base; later ones weigh less than it
        assert {r.k: r.v for r in table.read().collect()} == expected
    table.merge(spark.createDataFrame([(1999, "a replay changes nothing")], schema), 8)
    assert {r.k: r.v for r in table.read().collect()} == expected
    assert table.logged().count() == 2003 + 5 * 3


def test_landed_files_grow_in_number_with_the_pages(spark):
    for parts, files in ((1, 2), (6, 6)):
        folder = scratch_path(spark, "landing")
        land_pages(spark.range(0, 600, 1, parts).withColumnRenamed("id", "page_id"), folder)
        landed = spark.read.parquet(folder)
        assert landed.count() == 600
        assert len(landed.inputFiles()) == files
