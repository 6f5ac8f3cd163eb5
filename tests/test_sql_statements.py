"""Queries whose result SQL can state, compared with DuckDB on the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest
from conftest import data_dir, rows

from homerank import queries as q
from homerank.plans.sql import STATEMENTS, statement

TABLES = ["listing_pages", "crawl_runs", "seen_marks", "search_profiles", "postal_areas",
          "transit_stops", "property_kinds"]


def duck(folder: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(folder)}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def normalize(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", sorted(STATEMENTS))
def test_query_matches_sql(spark, folder, query):
    got = rows(getattr(q, query)(spark, data_dir(folder)))
    exp = duck(folder, statement(query))
    assert got, query
    cols = list(got[0].keys())
    def as_set(rs):
        return sorted((tuple(normalize(r[c]) for c in cols) for r in rs), key=repr)

    assert as_set(got) == as_set(exp)
