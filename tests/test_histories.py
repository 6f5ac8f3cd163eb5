"""Listing versions, saved-search notifications and the source-format watch."""

from __future__ import annotations

import pytest
from pages import html_page, listing, page_row, pages_df
from homerank.plans import source_format, versions
from homerank.schemas import SEARCH_PROFILES

FOLDERS = ["sf0.001", "odd"]


def in_time(model):
    """Crawls in order of their start."""
    return [r["crawl_id"] for r in sorted(model.crawl_runs, key=lambda r: (r["started_at"], r["crawl_id"]))]


JSON_TYPES = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}


def test_repeated_names_and_other_elements(spark):
    # Made-up pages: a field named twice, then gone; an element that is no object.
    twice = '{"search-service-perform": {"results": [{"a": 1, "a": "x", "B": null}, 7, {}]}}'
    pages = pages_df(spark, [page_row(1, 1, "6000", 1, html_page(raw_state=twice)),
                             page_row(2, 2, "6000", 1, html_page([{"a": [1]}])),
                             page_row(3, 9, "6000", 1, html_page([listing(1)]))])
    runs = spark.sql("select * from values (1L, timestamp_ntz'2026-01-02 00:00:00'), (2L, timestamp_ntz'2026-01-03 00:00:00') t(crawl_id, started_at)")
    got = {tuple(r) for r in source_format.format_changes(pages, runs).collect()}
    assert got == {(1, "a", "string", 2, 1, None), (1, "B", "null", 2, 1, None), (2, "a", "array", 1, 1, "appeared"),
                   (2, "a", "string", 1, 0, "vanished"), (2, "B", "null", 1, 0, "vanished")}


def test_versions_do_not_depend_on_the_order_of_loading(spark):
    def state(price):
        return "named_struct(" + ", ".join(f"'{c}', cast({price if c == 'price' else 'null'} as {versions.VERSIONS[c].dataType.simpleString()})"
                                           for c in versions.COMPARED) + ") as state"

    def seen(crawl, price):
        return spark.range(1).selectExpr("7L as ouId", f"timestamp_ntz'2026-01-0{crawl} 00:00:00' as started_at",
                                         f"{crawl}L as crawl_id", "'1' as house_digits", state(price))

    loads, results = [seen(1, 5), seen(2, 6), seen(3, 5), seen(4, 5)], []
    for order in ([0, 1, 2, 3], [3, 0, 2, 1], [2, 0, 0, 1, 3, 2]):
        table = spark.createDataFrame([], versions.VERSIONS)
        for i in order:
            table = versions.merge_versions(table, loads[i])
        results.append(sorted((r.version, r.crawl_id, r.price) for r in table.collect()))
    assert results == [[(1, 1, 5.0), (2, 2, 6.0), (3, 3, 5.0)]] * 3
