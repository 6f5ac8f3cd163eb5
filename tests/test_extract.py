"""Extraction: pages built by the test, and the whole tables against the
plain-Python model."""

from __future__ import annotations

import json
import re

import pytest
from conftest import data_dir, rows
from pages import MISSING, html_page, listing, page_row, pages_df
from pyspark.sql import functions as F
from homerank import queries as q
from homerank.plans import extract as X


@pytest.fixture(scope="module")
def odd_pages(spark):
    good = [listing(1), listing(2, street="Å 3, Egå", city="X", zipCode="6000")]
    rejected = [
        listing(10, price=None),                                  # explicit null price
        listing(11, price="Ring for pris"),                       # not numeric
        listing(12, street=MISSING),                              # no street
        listing(13, isForeclosure="nej"),                         # non-empty string
        listing(14, images=None),                                 # null images
        listing(15, price=0),
        listing(16, zipCode=MISSING),
    ]
    quirky = [
        listing(20, zipCode=None, images=[{"url": "u1"}, {"id": 2}, "bare", {"url": ""}]),
        listing("21", lotSize=MISSING, basementSize=MISSING, images=MISSING),
        listing(22, ouId=MISSING, energyClass=None, squaremeterPrice=None),
    ]
    all_rejected = [listing(30, price=0)]
    return pages_df(spark, [
        page_row(1, 100, "6000", 1, html_page(good + rejected)),
        page_row(1, 100, "6000", 1, html_page(good + rejected)),   # the same page landed twice
        page_row(2, 100, "6000", 2, html_page(quirky), minute=1),
        page_row(3, 100, "6000", 3, html_page(all_rejected), minute=2),
        page_row(4, 100, "6000", 4, html_page([listing(40)]), minute=3),   # after a page with nothing kept
        page_row(5, 100, "7000", 1, html_page(with_state=False)),
        page_row(6, 100, "7000", 2, html_page([listing(60)]), minute=1),   # after a page without state
        page_row(7, 100, "8000", 1, html_page(raw_state='{"search-service-perform": {"results": [')),
        page_row(8, 100, "9000", 2, html_page([listing(80)]), extra="&sort=price"),   # page 1 missing
        page_row(9, 100, "9100", 1, html_page([]), ),
        page_row(10, 100, "9200", 1, html_page(raw_state='{"other": 1}')),
    ])


def test_page_keys_and_state(spark, odd_pages):
    keys = {r["page_id"]: r for r in rows(X.page_keys(odd_pages))}
    assert len(keys) == 10
    assert keys[8]["zip_code"] == "9000" and keys[8]["page_no"] == 2 and keys[8]["property_type"] == 1
    assert keys[5]["has_state"] is False and keys[1]["has_state"] is True
    states = {r["page_id"]: r["state"] for r in rows(X.page_state(odd_pages))}
    assert states[5] is None
    assert json.loads(states[1])["search-service-perform"]["results"][0]["ouId"] == 1
    assert states[7].startswith('{"search-service-perform"')


def test_elements_decode_only_good_documents(spark, odd_pages):
    el = rows(X.listing_elements(odd_pages))
    pages = {r["page_id"] for r in el}
    assert pages == {1, 2, 3, 4, 6, 8}
    ou = {(r["page_id"], r["pos"]): r["ou_id"] for r in el}
    assert ou[(2, 1)] == 21 and ou[(2, 2)] is None


def test_values_defaults_and_rejects(spark, odd_pages):
    vals = {(r["page_id"], r["pos"]): r for r in rows(X.listing_values(odd_pages))}
    assert vals[(1, 2)]["bad_value"] and vals[(1, 2)]["price"] is None      # null price
    assert vals[(1, 3)]["bad_value"]                                         # text price
    assert vals[(1, 6)]["bad_value"]                                         # null images
    assert vals[(2, 0)]["zip_code"] == "None"
    assert vals[(2, 1)]["lot_size"] == 0.0 and vals[(2, 1)]["ou_id"] == 21
    assert vals[(2, 2)]["ou_id"] == 0 and vals[(2, 2)]["energy_class"] is None
    assert vals[(2, 2)]["m2_price"] is None and vals[(1, 0)]["m2_price"] == 0
    assert vals[(1, 5)]["is_foreclosure"] is True
    urls = {(r["page_id"], r["pos"]): r["image_urls"] for r in rows(X.listing_image_urls(odd_pages))}
    assert urls[(2, 0)] == ["u1"] and urls[(2, 1)] == [] and (1, 6) not in urls


def test_walk_rule_and_rejects(spark, odd_pages):
    walked = X.walked_elements(odd_pages)
    used = {r["page_id"] for r in rows(X.usable_pages(odd_pages))}
    assert used == {1, 2}
    rejects = {(r["page_id"], r["pos"]): r["reason"] for r in rows(X.rejects_of(walked))}
    assert rejects[(1, 2)] == "bad_value"
    assert rejects[(1, 4)] == "missing_street_or_city"
    assert rejects[(1, 5)] == "foreclosure"
    assert rejects[(1, 7)] == "missing_zip_or_price"
    assert rejects[(1, 8)] == "missing_zip_or_price"
    assert rejects[(3, 0)] == "missing_zip_or_price"       # page 3 is walked, not used
    assert not any(p in (4, 6, 8) for p, _ in rejects)      # pages that are not walked
    kept = rows(walked.where("used and kept"))
    addr = {r["ouId"]: (r["address_text"], r["house_number"], r["city"]) for r in kept}
    assert addr[2] == ("Aa", 3, "Egaa")
    assert len(kept) == 5    # copies of page 1 count once


def test_state_after_letters_outside_the_basic_plane(spark):
    from homerank.plans import extract
    html = "\U0001F600" * 100 + '<script id="app-state" type="x">{&q;a&q;: 1}</script></body>'
    df = spark.createDataFrame([(html,), ("<p>none</p>",), (None,)], "html string")
    found = df.select(extract.state_text(df.html).alias("s"), extract.has_state(df.html).alias("h")).collect()
    assert [tuple(r) for r in found] == [('{"a": 1}', True), (None, False), (None, False)]


def test_space_around_the_state_document(spark):
    state = '{"search-service-perform":{"results":[{"images":["a",{"url":"u"},{"url":5},null]}]}}'.replace('"', "&q;")
    html = f'<script id="app-state">\u00a0\n {state}\u2003\n</script>'
    url = "https://x.test/r?zipCodes=1000&propertyType=1&page=1"
    pages = spark.createDataFrame([(1, 1, url, html)], "page_id long, crawl_id long, url string, html string")
    pages = pages.withColumn("fetched_at", F.lit("2026-03-01 08:00:00").cast("timestamp_ntz"))
    elements = X.page_elements(pages)
    assert [r["image_urls"] for r in rows(elements)] == [["u"]]
    # Trimming the end of a whole page's text takes longer than cutting it out.
    assert not re.search(r"\btrim\(substring_index", elements._jdf.queryExecution().optimizedPlan().toString())


def test_only_numbers_and_flags_count(spark):
    from homerank.functions import json_values as J
    values = ['"12d"', "true", '" 12 "', "1.5", '"-3e2"', '"x"', "1", '""']
    df = spark.createDataFrame([(v,) for v in values], "v string").selectExpr("parse_json(v) AS v")
    found = df.select(J.as_double(df.v).alias("n"), J.truthy(df.v).alias("t")).collect()
    assert [r.n for r in found] == [None, None, 12.0, 1.5, -300.0, None, 1.0, None]
    assert [r.t for r in found] == [True, True, True, False, True, True, False, False]


def test_typing_code_is_short_enough_to_be_compiled(spark, capsys):
    """The JVM never compiles methods of more than 8,000 bytes."""
    pages = pages_df(spark, [page_row(1, 100, "6000", 1, html_page([listing(1)]))])
    X.page_elements(pages).explain(mode="codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


@pytest.mark.parametrize("query, kept", [(q.listing_rejects, {"element"})])
def test_rejects_write_no_listing_fields(spark, monkeypatch, query, kept):
    written = set()
    stage = X.stage
    monkeypatch.setattr(X, "stage", lambda df, name: written.update(df.columns) or stage(df, name))
    query(spark, data_dir("sf0.001"))
    assert "reason" in written
    assert written & {*X.LISTING_FIELDS, "element"} == kept
