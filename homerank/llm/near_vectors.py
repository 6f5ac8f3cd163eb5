"""Link vectors that nearly point the same way, label by label.

Every two vectors of a label are compared, a tile of them with a tile at a time.
Tiles hold each vector in one byte a component and how far that may be off.  The
products of such codes, with their error bounds, show which pairs may reach the
threshold; only these are computed again in double precision, for which only the
tiles with such pairs are read.  A tile pair gives the number of links of each vector
and a few edges that connect what it linked, never all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homerank.operators.components import connected_components
from homerank.session import stage

#: Vectors of one tile, on average.
TILE = 2048
#: Rows of a tile that are multiplied at once, which bounds the products in memory.
ROWS = 512
#: Components whose products of bytes add up exactly in single precision.
EXACT = 1024
#: What rounding in single precision may add to the error of a cosine.
ROUNDING = 1e-5

GROUP = ["label", "length"]
CODES = "codes binary, scales binary, errors binary"
TILES = f"label long, length long, tile long, ids binary, copies binary, {CODES}, units binary"


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes from -127 to 127, their scale, and the length of what they miss."""
    scales = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scales[:, None])
    errors = np.linalg.norm(units - codes * scales[:, None], axis=1)
    return codes.astype(np.int8), scales, errors * (1 + 1e-9) + 1e-12


def make_tiles(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode the vectors of each tile."""
    for batch in source:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            members = row["members"].flatten()
            vectors = members.field("embedding").flatten().to_numpy(zero_copy_only=False)
            vectors = vectors.astype(float).reshape(len(members), -1)
            vectors /= np.abs(vectors).max(axis=1)[:, None]  # squares neither overflow nor vanish
            units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
            parts = [members.field(name).to_numpy().astype(np.int64) for name in ("vec_id", "copies")]
            yield pa.RecordBatch.from_arrays(
                [row[name] for name in (*GROUP, "tile")] + [pa.array([x.tobytes()]) for x in (*parts, *encode(units), units)],
                [field.split()[0] for field in TILES.split(", ")])


def may_link(left: tuple, right: tuple, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs whose cosine may reach the threshold."""
    (codes, scales, errors), (others, other_scales, other_errors) = left, right
    rows, columns = [], []
    for start in range(0, len(codes), ROWS):
        at = slice(start, start + ROWS)
        products = sum(codes[at, i:i + EXACT].astype(np.float32) @ others[:, i:i + EXACT].astype(np.float32).T
                       for i in range(0, codes.shape[1], EXACT))
        cosines = products * scales[at, None].astype(np.float32) * other_scales.astype(np.float32)
        # The miss of one vector meets the whole other one, the other miss what is left of the first.
        slack = (errors[at, None] + other_errors + errors[at, None] * other_errors).astype(np.float32)
        row, column = np.nonzero(cosines >= threshold - ROUNDING - slack)
        rows.append(row + start)
        columns.append(column)
    return np.concatenate(rows), np.concatenate(columns)


def connect(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each node to the least one that the links (a, b) connect it with."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.split(places, 2)
    least = np.arange(len(nodes))
    while True:
        before = least.copy()
        np.minimum.at(least, left, before[right])
        np.minimum.at(least, right, before[left])
        least = least[least]
        if (least == before).all():
            break
    return nodes[least != np.arange(len(nodes))], nodes[least[least != np.arange(len(nodes))]]


def candidates(source: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Tile pairs with their pairs of places, where there are any."""
    for batch in source:
        for row in batch.to_pylist():
            sides = []
            for end in ("", "_2"):
                scales, errors = (np.frombuffer(row[name + end]) for name in ("scales", "errors"))
                sides.append((np.frombuffer(row["codes" + end], np.int8).reshape(len(scales), -1), scales, errors))
            left, right = may_link(*sides, threshold)
            if row["tile"] == row["tile_2"]:
                left, right = left[left < right], right[left < right]
            if len(left):
                yield pa.RecordBatch.from_pylist([
                    {name: row[name] for name in (*GROUP, "tile", "tile_2")}
                    | {"left": left.astype(np.int32).tobytes(), "right": right.astype(np.int32).tobytes()}])


def links(source: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Links in double precision: for each vector its number of them (``other`` is
    null), and edges that connect what is linked (``links`` is null)."""
    for batch in source:
        for row in batch.to_pylist():
            left, right = (np.frombuffer(row[name], np.int32) for name in ("left", "right"))
            (ids, copies, units), (other_ids, other_copies, other_units) = [
                (np.frombuffer(row["ids" + end], np.int64), np.frombuffer(row["copies" + end], np.int64),
                 np.frombuffer(row["units" + end]).reshape(-1, row["length"])) for end in ("", "_2")]
            linked = np.concatenate([
                np.einsum("ij,ij->i", units[left[i:i + 65536]], other_units[right[i:i + 65536]]) >= threshold
                for i in range(0, len(left), 65536)])
            left, right = left[linked], right[linked]
            if len(left):
                nodes, ends = connect(ids[left], other_ids[right])
                numbers = [np.bincount(left, other_copies[right], len(ids)), np.bincount(right, copies[left], len(other_ids))]
                found = np.concatenate(numbers).astype(np.int64)
                has, every = found > 0, np.concatenate([ids, other_ids])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([every[has], nodes])), pa.array([None] * int(has.sum()) + ends.tolist(), pa.int64()),
                     pa.array(found[has].tolist() + [None] * len(nodes), pa.int64())], ["vec_id", "other", "links"])


def tile_pairs(pairs: DataFrame, tiles: DataFrame, columns: list[str]) -> DataFrame:
    """``pairs`` with the columns of both tiles, those of the second with ``_2``."""
    first = tiles.select(*GROUP, "tile", *columns)
    second = tiles.select(*GROUP, F.col("tile").alias("tile_2"), *[F.col(c).alias(f"{c}_2") for c in columns])
    return pairs.join(first, [*GROUP, "tile"]).join(second, [*GROUP, "tile_2"])


def link_vectors(vectors: DataFrame, threshold: float = 0.98, tile: int = TILE) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, ``n_links``
    (vectors of the same label with a cosine of ``threshold`` or more),
    ``component_id`` (the least vec_id that links lead to) and ``kept``, true for
    the row that has this id.

    Vectors without a label or an id, null or zero vectors and those with null or
    non-finite components link with nothing, nor do vectors of unequal length.  Equal
    vectors are compared once.  Other columns are ignored.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    distinct = stage(rows.where(usable).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")

    sized = distinct.withColumn("length", F.size("embedding").cast("long")).withColumn("label", F.col("label").cast("long"))
    numbers = sized.groupBy(*GROUP).agg(F.ceil(F.count("*") / tile).alias("tiles"))
    tiles = (sized.join(numbers, GROUP).withColumn("tile", F.pmod(F.xxhash64("vec_id"), "tiles"))
             .groupBy(*GROUP, "tile").agg(F.collect_list(F.struct("vec_id", "copies", "embedding")).alias("members")))
    tiles = stage(tiles.mapInArrow(make_tiles, TILES), "vector-tiles")

    keys = tiles.select(*GROUP, "tile")
    pairs = keys.join(keys.withColumnRenamed("tile", "tile_2"), GROUP).where("tile <= tile_2")
    # A task multiplies few tiles, however small they are in bytes.
    spread = pairs.repartition(*GROUP, "tile", "tile_2")
    found = stage(tile_pairs(spread, tiles, ["codes", "scales", "errors"]).mapInArrow(
        lambda source: candidates(source, threshold),
        "label long, length long, tile long, tile_2 long, left binary, right binary"), "vector-candidates")
    linked = stage(tile_pairs(found, tiles, ["ids", "copies", "units"]).mapInArrow(
        lambda source: links(source, threshold), "vec_id long, other long, links long"), "vector-links")

    components = connected_components(linked.where("other IS NOT NULL").select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    counts = linked.groupBy("vec_id").agg(F.sum("links").alias("links"))
    result = (distinct.select(F.col("vec_id").alias("node"), "copies").join(counts.withColumnRenamed("vec_id", "node"), "node", "left")
              .join(components, "node", "left")
              .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    # Copies take the result of the vector that was compared.
    copies = distinct.where("copies > 1").select("label", "embedding", F.col("vec_id").alias("same"))
    named = (rows.join(copies, ["label", "embedding"], "left")
             .select("vec_id", F.when(F.col("vec_id").isNotNull(), F.coalesce("same", "vec_id")).alias("node")))
    return named.join(result, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))

