"""Search with default settings and saved profiles, and the seen list."""

from __future__ import annotations

import pytest
from homerank.plans import seen


def test_parse_seen_ids_stops_at_first_invalid(spark):
    import datetime as dt
    at = dt.datetime(2026, 3, 1)
    marks = spark.createDataFrame([
        (1, at, " 5, 6 ,, 7,"),
        (2, at, "8, 123x, 9"),
        (3, at, "-5,+4,12 34,1"),
        (4, at, None),
        (5, at, "   "),
        (1, at, " 5, 6 ,, 7,"),
        (6, at, "99999999999999999999, 1"),
    ], "mark_id bigint, marked_at timestamp_ntz, id_text string")
    got = sorted((r["mark_id"], r["ord"], r["ouId"]) for r in seen.parse_seen_ids(marks).collect())
    assert got == [(1, 1, 5), (1, 2, 6), (1, 3, 7), (2, 1, 8), (3, 1, -5), (3, 2, 4)]


def test_seen_merge_is_order_independent(spark):
    import datetime as dt
    a = spark.createDataFrame([(1, dt.datetime(2026, 3, 2)), (2, dt.datetime(2026, 3, 5))], "ouId bigint, seen_at timestamp_ntz")
    b = spark.createDataFrame([(1, dt.datetime(2026, 3, 1)), (3, dt.datetime(2026, 3, 3))], "ouId bigint, seen_at timestamp_ntz")
    empty = spark.createDataFrame([], "ouId bigint, seen_at timestamp_ntz")
    ab = {r["ouId"]: r["seen_at"] for r in seen.merge_seen(seen.merge_seen(empty, a), b).collect()}
    ba = {r["ouId"]: r["seen_at"] for r in seen.merge_seen(seen.merge_seen(empty, b), a).collect()}
    assert ab == ba and ab[1] == dt.datetime(2026, 3, 1)
