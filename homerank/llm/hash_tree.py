"""A hash tree over a dataset: one root digest, and for each row the path that
proves that it belongs to the dataset.

Each source has a tree of its own, and the roots of these trees are the leaves
of the tree above them.  A level is one table of all trees' nodes: nodes find
their siblings by equi-joins with computed places, and the first of each run of
siblings becomes their parent.  So no task holds a whole tree, whatever its size.

Digests are SHA-256.  A node hashes the lower-case hexadecimal digests of its
children, a leaf its row's values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homerank.llm.ordering import numbered
from homerank.session import stage

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left: binary, right: binary>>"


def hexed(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def combined(*digests: Column) -> Column:
    """Digest of digests."""
    return F.unhex(F.sha2(hexed(F.concat(*digests)), 256))


def leaf(*values: Column) -> Column:
    """Digest of a row's values: each with its length in bytes, null as ``-``."""
    texts = [value.cast("string") for value in values]
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's ``digest`` and its ``path``."""
    return F.aggregate(path, digest, lambda own, step: combined(step["left"], own, step["right"]))


def siblings(path: Column) -> Column:
    """All digests of a path, from the leaf to the root and from left to right."""
    return F.array_join(F.transform(path, lambda step: hexed(F.concat(step["left"], step["right"]))), "")


def with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with the digests of the siblings before (``left``) and after them (``right``)."""
    found, slot = nodes, F.col("index") % arity
    left, right = [F.lit(b"")], [F.lit(b"")]
    for shift in range(1, arity):
        place = F.col("index").bitwiseXOR(1) if arity == 2 else F.col("index") - slot + (slot + shift) % arity
        others = nodes.select("tree", F.col("index").alias("place"), F.col("digest").alias(f"sibling_{shift}"))
        found = found.withColumn("place", place).join(others, ["tree", "place"], "left").drop("place")
        own = F.coalesce(F.col(f"sibling_{shift}"), F.lit(b""))
        # Places wrap around, so that these come before the node.
        left.append(F.when(slot + shift >= arity, own).otherwise(F.lit(b"")))
        right.append(F.when(slot + shift < arity, own).otherwise(F.lit(b"")))
    return found.select(*nodes.columns, F.concat(*left).alias("left"), F.concat(*right).alias("right"))


def grow(leaves: DataFrame, arity: int) -> tuple[DataFrame, DataFrame]:
    """Trees over ``leaves`` (tree, index, size, digest and others): the leaves
    with their ``path``, and each tree's root (tree, digest)."""
    levels, nodes = [], leaves
    while True:
        levels.append(stage(with_siblings(nodes, arity), "tree-level"))
        open_nodes = levels[-1].where("size > 1")
        if open_nodes.isEmpty():
            break
        nodes = open_nodes.where(F.col("index") % arity == 0).select(
            "tree", F.floor(F.col("index") / arity).alias("index"), F.ceil(F.col("size") / arity).alias("size"),
            combined(F.col("digest"), F.col("right")).alias("digest"))
    roots = reduce(DataFrame.union, [level.where("size = 1").select("tree", "digest") for level in levels])
    none = F.array().cast(PATH)
    path = levels[-1].withColumn("path", none)
    for level in reversed(levels[:-1]):
        above = path.select("tree", F.col("index").alias("parent"), F.col("path").alias("rest"))
        own = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(none)
        path = (level.withColumn("parent", F.when(F.col("size") > 1, F.floor(F.col("index") / arity)))
                .join(above, ["tree", "parent"], "left")
                .withColumn("path", F.concat(own, F.coalesce("rest", none))))
    return path.select(*leaves.columns, "path"), roots


def manifest(docs: DataFrame, arity: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: doc_id, the ``keep`` columns, ``leaf``, ``subroot``
    (of its source), ``root`` (of everything) and ``path``; digests are binary.

    Leaves stand in order of doc_id, sources in order of their UTF-8 bytes, null
    first.  Equal doc_ids are ordered by their digests, so that the order of the
    input never matters.  An empty table has an empty manifest.  Other columns
    than those of ``COLUMNS`` count for nothing.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    kept = [F.col(name).alias(f"keep_{i}") for i, name in enumerate(keep)]
    leaves = docs.select(source.alias("tree"), "doc_id", leaf(*map(F.col, COLUMNS)).alias("digest"), *kept)
    rows, roots = grow(numbered(leaves, "tree", ["doc_id", "digest"]), arity)
    tops = roots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    sources, root = grow(numbered(tops, "tree", ["source"]), arity)
    sources = sources.select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("rest"))
    return rows.join(sources, "tree").withColumn("root", root.select("digest").scalar()).select(
        "doc_id", *[F.col(f"keep_{i}").alias(name) for i, name in enumerate(keep)],
        F.col("digest").alias("leaf"), "subroot", "root", F.concat("path", "rest").alias("path"))
