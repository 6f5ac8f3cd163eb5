"""Indexes, reports and watches over many crawls, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict
from statistics import median

import numpy as np
import pytest
from conftest import rows
from pages import html_page, listing, page_row, pages_df
from homerank import schemas
from homerank.plans import extract, price_index
from homerank.streaming import delays

FOLDERS = ["sf0.001", "odd"]


def plain_index(prices: dict) -> dict:
    """Index of one zip: ``prices`` has (place, price) lists by listing."""
    places = sorted({place for own in prices.values() for place, _ in own})
    pairs = [(a, b, math.log(y / x)) for own in prices.values() for (a, x), (b, y) in zip(sorted(own), sorted(own)[1:])]
    known = {places[0]}
    for _ in places:
        known |= {p for a, b, _ in pairs if {a, b} & known for p in (a, b)}
    column = {place: i for i, place in enumerate(places[1:]) if place in known}
    matrix, right = np.zeros((len(pairs), len(places))), np.array([r for *_, r in pairs])
    for row, (a, b, _) in zip(matrix, pairs):
        for place, sign in ((a, -1), (b, 1)):
            if place in column:
                row[column[place]] += sign
    usable = [i for i, (a, _, _) in enumerate(pairs) if a in known]
    level = np.linalg.lstsq(matrix[usable], right[usable], rcond=None)[0] if usable else []
    return {place: (sum(b == place for _, b, _ in pairs), 100 * math.exp(level[column[place]]) if place in column
                    else 100.0 if place == places[0] else None) for place in places}


def test_index_finds_a_planted_trend(spark):
    """Made-up listings that come and go while all prices move alike; crawl 6 stands alone."""
    trend, own = [1.0, 1.1, 0.9, 1.2, 1.25], np.random.default_rng(0)
    prices = [(crawl + 1, ou, base * trend[crawl]) for ou, base in enumerate(own.uniform(1e6, 9e6, 40), 1)
              for crawl in range(5) if own.random() < 0.6]
    table = spark.createDataFrame([(c, ou, dt.datetime(2026, 1, c), 0, 0, "6000", float(p)) for c, ou, p in [*prices, (6, 99, 5.0)]],
                                  "crawl_id long, ouId long, fetched_at timestamp_ntz, page_id long, pos int, zip_code string, price double")
    runs = spark.createDataFrame([(c, dt.datetime(2026, 1, c)) for c in range(1, 7)], "crawl_id long, started_at timestamp_ntz")
    got = {r.crawl_id: r.price_index for r in price_index.zip_price_index(table, runs).collect()}
    assert got == {**{c + 1: pytest.approx(100 * t) for c, t in enumerate(trend)}, 6: None}


def plain_delays(pages) -> dict:
    hours = defaultdict(dict)
    for p in pages:
        hour = p["fetched_at"].replace(minute=0, second=0, microsecond=0)
        if p["landed_at"] < hour + dt.timedelta(hours=25):
            hours[hour][p["page_id"]] = (p["landed_at"] - p["fetched_at"]).total_seconds()
    last = max(p["fetched_at"] for p in pages) - dt.timedelta(hours=25)
    return {h: (len(d), pytest.approx(sum(d.values()) / len(d)), max(d.values())) for h, d in hours.items() if h <= last}


def test_hours_come_out_once_as_pages_land(spark, tmp_path):
    """Made-up pages that land in three files: in time, just in time, too late and twice."""
    def page(number, fetched, landed):
        day = dt.datetime(2026, 3, 1)
        return (number, 1, "", 200, day + dt.timedelta(hours=fetched), day + dt.timedelta(hours=landed), None)

    files = [[page(1, 6.5, 6.6), page(2, 6.9, 7.5), page(2, 6.9, 7.5)], [page(3, 6.1, 30.99), page(4, 8.0, 31.0), page(2, 6.9, 7.5)],
             [page(5, 6.2, 31.0), page(6, 31.0, 31.1), page(7, 33.2, 33.3)]]
    found = []
    for i, pages in enumerate(files):
        pages_df(spark, pages).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        stream = spark.readStream.schema(schemas.LISTING_PAGES).parquet(f"{tmp_path}/landing")
        found.append(rows(delays.report(stream, f"{tmp_path}/hours", f"{tmp_path}/checkpoint")))
    assert found[0] == found[1] == []
    assert {r["hour"]: tuple(r.values())[1:] for r in found[2]} == plain_delays(
        [dict(zip(schemas.names(schemas.LISTING_PAGES), p)) for pages in files for p in pages])
    assert {r["hour"].hour: r["pages"] for r in found[2]} == {6: 3, 8: 1}


def test_long_house_numbers_and_whole_zip_codes(spark):
    """Made-up listings with a house number beyond 32 bits and a zip code in exponent form."""
    state = json.dumps({"search-service-perform": {"results": [listing(1, street="Vej 0123456789012"), listing(2, zip_code="ZIP")]}})
    pages = pages_df(spark, [page_row(1, 1, "6000", 1, html_page(raw_state=state.replace('"ZIP"', "8e3")))])
    kept = {r["ouId"]: r for r in rows(extract.page_elements(pages))}
    assert (kept[1]["house_number"], kept[1]["house_digits"], kept[2]["zip_code"]) == (None, "123456789012", "8000")
