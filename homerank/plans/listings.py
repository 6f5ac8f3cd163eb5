"""Shared building blocks of the jobs: extracted and scored listing rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homerank.plans import extract, score
from homerank.session import stage
from homerank.sources.tables import Tables

# Extraction order of a listing inside its crawl: the page's fetch time, then
# the page id, then the position on the page.
EXTRACTION_ORDER = ["fetched_at", "page_id", "pos"]


def extraction_order() -> list[Column]:
    return [F.col(c) for c in EXTRACTION_ORDER]


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    A small landed table can arrive as one or two Parquet row groups, which
    would parse on one core; a large one already has many splits and is
    returned unchanged, so this never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def pages_of(tables: Tables, crawl_ids: list[int] | None = None) -> DataFrame:
    """Landed pages, optionally only those of some crawls (pushed to the scan)."""
    pages = tables.listing_pages
    if crawl_ids is not None:
        pages = pages.where(F.col("crawl_id").isin(list(crawl_ids)))
    return spread(pages)


def walked(tables: Tables, crawl_ids: list[int] | None = None, with_details: bool = False,
           fields: list[str] | None = None) -> DataFrame:
    return extract.walked_elements(pages_of(tables, crawl_ids), with_details, fields)


def extracted(tables: Tables, crawl_ids: list[int] | None = None,
              with_details: bool = False, fields: list[str] | None = None) -> DataFrame:
    """extract_listings rows (all repeats) plus fetched_at and crawl_zip_code.
    Jobs that read few listing fields name them in ``fields``; no others are
    typed or written."""
    w = walked(tables, crawl_ids, with_details, fields)
    extra = extract.DETAIL_FIELDS if with_details else None
    return extract.kept_of(w, tables.crawl_runs, tables.property_kinds, extra)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a table in the shared checkpoint folder and read
    it back, so that several jobs reading it do not recompute it (and a lost
    executor does not send the recovery back to the raw pages)."""
    return stage(df, "rows")


def prepared(tables: Tables, crawl_ids: list[int] | None = None) -> DataFrame:
    """Extracted rows with the row-level cleaning and the absolute scores."""
    return score.prepare(extracted(tables, crawl_ids), tables.postal_areas, tables.transit_stops)


def scored(tables: Tables, crawl_ids: list[int] | None = None,
           groups: list[str] | None = None) -> DataFrame:
    """score_listings rows: every extracted row, scored within its crawl.
    Scoring reads the extracted rows twice (the relative-score table and the
    rows it is joined back to); both reads start from the element table the
    walk rule wrote, so extraction is not repeated."""
    return score.score(extracted(tables, crawl_ids), tables.postal_areas,
                       tables.transit_stops, groups)
