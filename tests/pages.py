"""Builders of landed result pages for tests (all content made up)."""

from __future__ import annotations

import datetime as dt
import json

from homerank import schemas

BASE = "https://www.homesearch.example.test/resultat"


def html_page(results=None, raw_state: str | None = None, with_state: bool = True) -> str:
    """A result page; the state JSON has every quote written as &q;."""
    head = ('<html><head><script type="text/javascript">window.cfg={"tpl":"<p></p>"};</script>'
            '</head><body>')
    if not with_state:
        return head + "<p>none</p></body></html>"
    if raw_state is None:
        raw_state = json.dumps({"search-service-perform": {"meta": {"total": 1}, "results": results or []}})
    state = raw_state.replace('"', "&q;")
    return head + f'<script id="app-state" type="application/json">{state}</script></body></html>'


def page_row(page_id, crawl_id, zip_code, page_no, html, property_type=1, minute=0, extra=""):
    url = f"{BASE}?zipCodes={zip_code}&propertyType={property_type}&page={page_no}{extra}"
    at = dt.datetime(2026, 3, 1, 6, 0) + dt.timedelta(minutes=minute)
    return (page_id, crawl_id, url, 200, at, at, html)


def listing(ou, price=1_000_000, street="Testvej 1", city="Testby", zip_code=6000, **kw):
    d = {"ouId": ou, "street": street, "city": city, "zipCode": zip_code, "price": price,
         "rooms": 5, "size": 150, "buildYear": 1990, "latitude": 56.1, "longitude": 9.9,
         "energyClass": "C", "lotSize": 500, "basementSize": 20, "isForeclosure": False,
         "images": [{"id": 1, "url": f"https://img.example.test/{ou}.jpg"}]}
    d.update(kw)
    return {k: v for k, v in d.items() if v is not MISSING}


MISSING = object()


def pages_df(spark, rows):
    return spark.createDataFrame(rows, schemas.LISTING_PAGES)
