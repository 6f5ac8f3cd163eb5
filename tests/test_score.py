"""Relative, absolute and total scores."""

from __future__ import annotations

import math

import pytest
from conftest import data_dir, rows
from homerank import queries as q
from homerank.operators.relative_score import Factor, relative_scores
from homerank.plans import score as S

FACTOR = [Factor("v", "s", True)]
LOWER = [Factor("v", "s", False)]


def scored(spark, groups_values, factors, method):
    data = [(g, i, None if v is None else float(v)) for g, vals in groups_values.items()
            for i, v in enumerate(vals)]
    df = spark.createDataFrame(data, "g string, i int, v double")
    out = relative_scores(df, ["g"], factors, method)
    return {(r["g"], r["i"]): r["s"] for r in out.collect()}


@pytest.mark.parametrize("method", ["distinct", "window"])
def test_relative_score_rules(spark, method):
    groups = {
        "up": [100, 200, 300],
        "ties": [100, 100, 300],
        "one": [42],
        "same": [5, 5],
        "nulls": [1, None, 3],
        "allnull": [None, None],
        "inf": [math.inf, 10, 20],
        "seventeen": list(range(17)),
    }
    got = scored(spark, groups, FACTOR, method)
    assert [got[("up", i)] for i in range(3)] == [0.0, 5.0, 10.0]
    assert [got[("ties", i)] for i in range(3)] == [0.0, 0.0, 10.0]
    assert got[("one", 0)] == 10.0
    assert got[("same", 0)] == got[("same", 1)] == 10.0
    assert got[("nulls", 1)] is None and got[("nulls", 2)] == 10.0
    assert got[("allnull", 0)] == 10.0
    assert got[("inf", 0)] == 10.0
    assert got[("seventeen", 1)] == 0.62      # 10/16 = 0.625, half to even
    low = scored(spark, {"asc": [7, 30, 90], "inf": [math.inf, 10, 20]}, LOWER, method)
    assert [low[("asc", i)] for i in range(3)] == [10.0, 5.0, 0.0]
    assert low[("inf", 0)] == 0.0


def test_plans_agree_and_laws(spark):
    import random
    rng = random.Random(3)
    groups = {f"g{k}": [rng.choice([None, *range(20)]) for _ in range(rng.randint(1, 40))] for k in range(30)}
    a = scored(spark, groups, FACTOR, "distinct")
    b = scored(spark, groups, FACTOR, "window")
    assert a == b
    scaled = scored(spark, {g: [None if v is None else v * 3.5 for v in vals] for g, vals in groups.items()},
                    FACTOR, "distinct")
    assert scaled == a
    for g, vals in groups.items():
        ss = [a[(g, i)] for i in range(len(vals)) if a[(g, i)] is not None]
        assert all(0.0 <= s <= 10.0 for s in ss)
        if len({v for v in vals if v is not None}) > 1 and len(vals) > 1:
            assert 10.0 in ss and 0.0 in ss


def test_grid_plan_matches_attached_plan(spark):
    import random
    rng = random.Random(11)
    stops = spark.createDataFrame(
        [(i, f"s{i}", 55.5 + rng.random(), 9.0 + rng.random() * 2, "rail") for i in range(40)],
        "stop_id int, name string, lat double, lon double, kind string")
    pts = [(1, i, 55.3 + rng.random() * 1.5, 8.8 + rng.random() * 2.5) for i in range(300)]
    df = spark.createDataFrame(pts, "page_id bigint, pos int, latitude double, longitude double")
    attached = {r["pos"]: r["score_train_distance"] for r in S.with_station_score(df, stops).collect()}
    grid = S.with_station_score(df, stops, max_attached=10)
    got = {r["pos"]: r["score_train_distance"] for r in grid.collect()}
    assert got == attached


def test_grid_plan_covers_the_whole_globe(spark):
    import random
    rng = random.Random(12)
    places = [(-89.9, 10.0), (89.95, -170.0), (12.0, 179.95), (-33.0, -179.9), (70.0, 25.0)]
    near = [(max(-90.0, min(90.0, a + rng.uniform(-.2, .2))), (b + rng.uniform(-.3, .3) + 180) % 360 - 180) for a, b in places for _ in range(40)]
    stops = spark.createDataFrame([(i, "s", a, b, "rail") for i, (a, b) in enumerate(near[::4])],
                                  "stop_id int, name string, lat double, lon double, kind string")
    df = spark.createDataFrame([(1, i, a, b) for i, (a, b) in enumerate(near)],
                               "page_id bigint, pos int, latitude double, longitude double")
    both = [{r["pos"]: r["score_train_distance"] for r in S.with_station_score(df, stops, max_attached=n).collect()}
            for n in (10, 1000)]
    assert both[0] == both[1] and min(both[0].values()) < max(both[0].values())


def test_zip_city_match_normalized_is_weaker(spark):
    d = data_dir("sf0.01")
    exact = {(r["page_id"], r["pos"]): r["is_in_zip_code_city"] for r in rows(q.zip_city_match(spark, d))}
    norm = {(r["page_id"], r["pos"]): r["is_in_zip_code_city"] for r in rows(q.zip_city_match_normalized(spark, d))}
    assert exact.keys() == norm.keys()
    assert all(norm[k] for k, v in exact.items() if v)
    assert sum(norm.values()) > sum(exact.values())


def steps(x, bounds, default=1.0):
    return next((points for inside, points in bounds if inside(x)), default)


def test_split_ranking_of_big_groups_is_exact(spark):
    import random
    from homerank.operators.relative_score import dense_ranks
    rng = random.Random(5)
    data = [("hot", rng.randint(0, 5000)) for _ in range(4000)] + [
        (f"g{i % 7}", rng.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(data, "g string, v int").distinct()
    split = {(r["g"], r["v"]): r["_r"] for r in dense_ranks(df, ["g"], "v", max_window_values=100).collect()}
    whole = {(r["g"], r["v"]): r["_r"] for r in dense_ranks(df, ["g"], "v").collect()}
    assert split == whole
    hot = sorted(v for g, v in whole if g == "hot")
    assert [whole[("hot", v)] for v in hot] == list(range(1, len(hot) + 1))


def test_hot_groups_score_like_others(spark):
    import random
    from homerank.operators.relative_score import relative_scores_split, relative_scores_window
    rng = random.Random(14)
    data = [(i, rng.choice(["hot", "hot", "hot", "a", "b", None]), rng.choice([None, *range(9)])) for i in range(300)]
    df = spark.createDataFrame(data, "i int, g string, v int")
    factors = [Factor("v", "s", True)]
    both = [{r["i"]: r["s"] for r in d.collect()} for d in (
        relative_scores_split(df, ["g"], factors, hot_rows=100), relative_scores_window(df, ["g"], factors))]
    assert both[0] == both[1] and len(both[0]) == 300
