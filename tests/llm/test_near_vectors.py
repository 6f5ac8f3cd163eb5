"""Links between vectors against comparing all of them."""

from __future__ import annotations

import numpy as np
import pytest

from homerank.llm import near_vectors

SCHEMA = "vec_id long, embedding array<{}>, label int, tile string, node string"


def odd_vectors() -> list:
    """Made-up vectors: clusters around the threshold, copies, and unusable ones."""
    own = np.random.default_rng(4)
    rows = []
    for centre in own.normal(size=(12, 24)):
        noise = own.uniform(0.02, 0.25, 25)[:, None] * own.normal(size=(25, 24))
        rows += [(x.astype(np.float32).tolist(), int(own.integers(0, 3))) for x in centre + noise]
    rows += [rows[5]] * 20 + [([2 * x for x in rows[5][0]], rows[5][1]), (rows[5][0], None)]
    rows += [(None, 1), ([], 1), ([0.0] * 24, 1), ([1.0] * 23 + [None], 1), ([float("nan")] * 24, 1),
             ([float("inf")] + [0.0] * 23, 1), ([1.0, 2.0], 1), ([1.0, 2.0], 1), ([1e-30] * 24, 1), ([1e30] * 24, 1)]
    order = own.permutation(len(rows))
    return [(int(i), *rows[j], "x", "y") for i, j in enumerate(order)]


def plain_links(rows: list, threshold: float) -> dict:
    usable = [(i, np.array(v, float), label) for i, v, label, *_ in rows
              if v and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    linked: dict[int, set] = {row[0]: set() for row in rows}
    for i, v, label in usable:
        for j, w, other in usable:
            if i < j and label == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= threshold:
                linked[i].add(j)
                linked[j].add(i)
    result = {}
    for i in linked:
        reached, todo = {i}, [i]
        while todo:
            new = linked[todo.pop()] - reached
            reached |= new
            todo += new
        result[i] = (len(linked[i]), min(reached), min(reached) == i)
    return result


@pytest.mark.parametrize(("kind", "tile"), [("float", 16), ("double", 2048)])
def test_links(spark, kind, tile):
    rows = odd_vectors()
    found = near_vectors.link_vectors(spark.createDataFrame(rows, SCHEMA.format(kind)).repartition(3), 0.98, tile).collect()
    wanted = plain_links(rows, 0.98)
    assert {row[0]: tuple(row[1:]) for row in found} == wanted and len(found) == len(rows)
    assert len({component for _, component, _ in wanted.values()}) > 20 and max(n for n, *_ in wanted.values()) > 20
    assert near_vectors.link_vectors(spark.createDataFrame([], SCHEMA.format(kind))).collect() == []


def test_bounds_hold():
    """No pair at the threshold is missed, also with many components."""
    own = np.random.default_rng(1)
    for size in (3, 64, 3000):
        units = own.normal(size=(80, size)) ** 3
        units = np.concatenate([units, units + own.normal(size=units.shape) * 0.2])
        units /= np.linalg.norm(units, axis=1)[:, None]
        cosines = units @ units.T
        codes = near_vectors.encode(units)
        for threshold in (0.5, 0.9, 0.99):
            found = set(zip(*map(np.ndarray.tolist, near_vectors.may_link(codes, codes, threshold))))
            assert set(map(tuple, np.argwhere(cosines >= threshold).tolist())) <= found
            assert len(found) < (cosines >= threshold - 0.1).sum() + 1
