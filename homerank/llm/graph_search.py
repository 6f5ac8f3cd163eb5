"""Approximate nearest neighbours over navigable graphs.

Vectors are dealt into shards of bounded size.  A shard's graph is directed:
greedy searches from an entry point propose neighbours for each vector, and
pruning keeps an edge only if no kept neighbour is much closer to its end, so
edges lead in different directions.  Queries go in blocks to every shard, where
a beam search walks the graph, and the nearest of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homerank.session import stage

NONE = -1


@dataclass
class Graph:
    vectors: np.ndarray
    neighbours: np.ndarray  # one row per vector, padded with NONE
    entries: np.ndarray


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of each row of ``a`` to its own rows of ``b``."""
    return ((b - a[:, None, :]) ** 2).sum(axis=2)


def beam_search(graph: Graph, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest vectors that a walk from the best entry point
    meets, for all queries side by side: their numbers and squared distances."""
    n = len(queries)
    every = np.arange(n)
    start = graph.vectors[graph.entries]
    far = (queries ** 2).sum(1)[:, None] - 2 * queries @ start.T + (start ** 2).sum(1)
    first = graph.entries[np.argsort(far, axis=1, kind="stable")[:, :4]]
    beam = np.full((n, width), NONE)
    near = np.full((n, width), np.inf, np.float32)
    beam[:, :first.shape[1]] = first[:, :width]
    near[:, :first.shape[1]] = squared(queries, graph.vectors[first])[:, :width]
    done = np.zeros((n, width), bool)
    while True:
        waiting = np.where(done, np.inf, near)
        at = waiting.argmin(axis=1)
        active = np.flatnonzero(np.isfinite(waiting[every, at]))
        if not len(active):
            return beam, near
        done[active, at[active]] = True
        new = graph.neighbours[beam[active, at[active]]]
        distance = squared(queries[active], graph.vectors[new])
        known = (new == NONE) | (new[:, :, None] == beam[active][:, None, :]).any(axis=2)
        distance[known] = np.inf
        all_near = np.concatenate([near[active], distance], axis=1)
        order = np.argsort(all_near, axis=1, kind="stable")[:, :width]
        near[active] = np.take_along_axis(all_near, order, 1)
        beam[active] = np.take_along_axis(np.concatenate([beam[active], new], axis=1), order, 1)
        done[active] = np.take_along_axis(
            np.concatenate([done[active], np.zeros(new.shape, bool)], axis=1), order, 1)
        beam[active] = np.where(np.isfinite(near[active]), beam[active], NONE)


def once(rows: np.ndarray) -> np.ndarray:
    """The rows sorted, with NONE in place of repeated numbers."""
    rows = np.sort(rows, axis=1)
    rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = NONE
    return rows


def prune(vectors: np.ndarray, own: np.ndarray, proposed: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Keep up to ``degree`` of the proposed neighbours of each vector: always
    the nearest left, and then drop those that ``relax`` times are closer to it."""
    out = np.full((len(own), degree), NONE)
    for start in range(0, len(own), 512):  # bounds the matrices of distances
        part = slice(start, start + 512)
        ends = vectors[proposed[part]]
        distance = squared(vectors[own[part]], ends)
        distance[(proposed[part] == NONE) | (proposed[part] == own[part, None])] = np.inf
        norms = (ends ** 2).sum(axis=2)
        between = norms[:, :, None] + norms[:, None, :] - 2 * ends @ ends.transpose(0, 2, 1)
        between *= relax ** 2
        every = np.arange(len(ends))
        for i in range(degree):
            best = distance.argmin(axis=1)
            has = np.isfinite(distance[every, best])
            if not has.any():
                break
            out[start + every[has], i] = proposed[part][has, best[has]]
            distance[between[every, best] <= distance] = np.inf
            distance[every, best] = np.inf
    return out


def build_graph(vectors: np.ndarray, degree: int = 24, width: int = 56, relax: float = 1.2, seed: int = 7) -> Graph:
    """Vectors are added in random order, in batches that grow with the graph; a row has room for
    twice ``degree`` edges and is pruned when it is full."""
    random = np.random.default_rng(seed)
    n = len(vectors)
    graph = Graph(vectors, np.full((n, 2 * degree), NONE), np.sort(random.permutation(n)[:max(1, int(n ** 0.5) * 2)]))
    graph.neighbours[:, :4] = once(random.integers(0, n, (n, 4)))
    order = random.permutation(n)
    start = 0
    while start < n:
        own = order[start:start + min(512, max(16, start // 4))]
        start += len(own)
        found, _ = beam_search(graph, vectors[own], width)
        proposed = np.concatenate([found, own[random.integers(0, len(own), (len(own), 8))], graph.neighbours[own]], axis=1)
        chosen = prune(vectors, own, proposed, degree, relax)
        graph.neighbours[own] = NONE
        graph.neighbours[own, :degree] = chosen
        add_back(graph, own, chosen, degree, relax)
    return graph


def add_back(graph: Graph, own: np.ndarray, chosen: np.ndarray, degree: int, relax: float) -> None:
    """The way back: each new neighbour gets an edge to the vector, too."""
    sources, targets = np.repeat(own, chosen.shape[1]), chosen.ravel()
    order = np.argsort(targets, kind="stable")
    order = order[targets[order] != NONE]
    sources, targets = sources[order], targets[order]
    ends, firsts, counts = np.unique(targets, return_index=True, return_counts=True)
    place = np.arange(len(targets)) - np.repeat(firsts, counts)
    back = np.full((len(ends), 2 * degree), NONE)
    fits = place < 2 * degree
    back[np.repeat(np.arange(len(ends)), counts)[fits], place[fits]] = sources[fits]
    rows = once(np.concatenate([graph.neighbours[ends], back], axis=1))
    full = (rows != NONE).sum(axis=1) > 2 * degree
    kept = np.take_along_axis(rows, np.argsort(rows == NONE, axis=1, kind="stable"), 1)[:, :2 * degree]
    graph.neighbours[ends] = kept
    graph.neighbours[ends[full]] = NONE
    graph.neighbours[ends[full], :degree] = prune(graph.vectors, ends[full], rows[full], degree, relax)


def usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 16_384,
                    query_rows: int = 2_048, width: int = 192) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of the ``k``
    nearest found for each row of ``queries``, its own row left out; both
    tables have vec_id and embedding, other columns are ignored.

    Equal vectors are one place in the graph, which remembers its smallest
    ids, so copies cost nothing and ties go to the smaller vec_id.  Vectors
    that are null, zero or not finite take no part, nor do they get rows as
    queries; vectors are compared with those of the same length only.
    """
    named = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")))
    asked = queries.select("vec_id", "embedding").where(usable(F.col("embedding")))
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    places = stage(named.withColumn("copy", F.row_number().over(by_vector)).where(F.col("copy") <= k + 1)
                   .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    shards = -(-places.count() // shard_rows)
    blocks = max(1, -(-asked.count() // query_rows))

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        found = np.stack(shard.embedding).astype(np.float32)
        graph = build_graph(found)
        return pd.DataFrame({
            "dimension": [found.shape[1]], "vectors": [found.tobytes()], "entries": [graph.entries.astype(np.int64).tobytes()],
            "neighbours": [graph.neighbours.astype(np.int32).tobytes()], "ids": [[list(x) for x in shard.ids]]})

    graphs = stage(
        places.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(max(1, shards))))
        .groupBy("shard", F.size("embedding").alias("size")).applyInPandas(
            build, "dimension int, vectors binary, entries binary, neighbours binary, ids array<array<long>>"), "graphs")
    asked_blocks = (asked.groupBy(F.size("embedding").alias("dimension"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
                    .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries")))
    numbers = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    def search(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in source:
            for i in range(part.num_rows):
                yield search_block(part.slice(i, 1).to_pylist()[0], k, width)

    found = (graphs.withColumn("block", numbers).join(asked_blocks, ["dimension", "block"])
             .repartition("block", "entries")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_block(row: dict, k: int, width: int) -> pa.RecordBatch:
    """The nearest ids of one shard for a block of queries."""
    vectors = np.frombuffer(row["vectors"], np.float32).reshape(-1, row["dimension"])
    graph = Graph(vectors, np.frombuffer(row["neighbours"], np.int32).reshape(len(vectors), -1),
                  np.frombuffer(row["entries"], np.int64))
    ids = [q["vec_id"] for q in row["queries"]]
    asked = np.array([q["embedding"] for q in row["queries"]], np.float64)
    beam, _ = beam_search(graph, asked.astype(np.float32), width)
    exact = np.sqrt(squared(asked, vectors[beam].astype(np.float64)))
    exact[beam == NONE] = np.inf
    out = []
    for query, places, distances in zip(ids, beam, exact):
        near = []
        # Each place has an id at least, one of which may be the query's own; ties all count.
        far = np.partition(distances, k)[k] if k < len(distances) else np.inf
        for at in np.flatnonzero((distances <= far) & np.isfinite(distances)):
            near += [(float(distances[at]), i) for i in row["ids"][places[at]] if i != query]
        out += [(query, i, distance) for distance, i in sorted(near)[:k]]
    columns = list(zip(*out)) or [[], [], []]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])
