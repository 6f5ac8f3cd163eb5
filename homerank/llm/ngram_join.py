"""Join documents whose sets of word n-grams are similar by Jaccard.

Candidates come from prefixes of token combinations.  All n-grams have one
global order, rare ones first.  If two sets are similar enough, few n-grams of
one are missing in the other, so the first ones of both must agree somewhere:

* a rare n-gram is indexed alone;
* a frequent one says little.  Frequent n-grams are dealt into classes and
  indexed in pairs of one class, and the prefix is extended by one n-gram per
  class, because a class needs two survivors for a common pair.

Common phrases bring together many sets that have little else in common.  So sets
with a common entry are first compared by sketches, which never rule out a similar
pair.  What may still be similar forms clusters, and inside a cluster every pair is
compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homerank.operators.components import connected_components
from homerank.llm.words import WordHashes, batches, texts, window_hashes
from homerank.operators.joins import broadcast_if_small
from homerank.session import stage

#: This share of all n-grams, the ones of lowest hash, comes first in the
#: global order and is counted; sets rarely need more for their prefix.
COUNTED = 0.25
COUNTED_BELOW = np.uint64(int(COUNTED * 2**64))
#: n-grams in more sets are frequent.
FREQUENT = 32
#: Smaller sets index frequent n-grams alone as well.
SMALL = 5
BLOCK = 768
#: Odd factors that make one number of two.
PAIR = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def shingles(text: bytes, hashes: WordHashes, size: int) -> np.ndarray:
    """The set of a text's n-grams as sorted hashes.  Fewer words than ``size``
    count as one n-gram; no words give an empty set."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(hashes.of(words), min(size, len(words))))


def missing(n: int, percent: int) -> int:
    """How many members of a set of n a similar set may lack."""
    return n - -(-n * percent // 100)


def levels(n: int, percent: int) -> range:
    """Size classes (powers of two) of all sets that may be similar to one of n."""
    low, high = -(-n * percent // 100), n * 100 // percent
    return range(low.bit_length(), high.bit_length() + 1)


def classes(level: int, percent: int) -> int:
    """Number of classes for frequent n-grams: about four of a prefix in each."""
    return max(1, missing(1 << level, percent) // 4)


def needed(n: int, percent: int) -> int:
    """n-grams that hold every prefix of a set of n, whatever their frequency."""
    return missing(n, percent) + 1 + max(classes(level, percent) for level in levels(n, percent))


def index_entries(n: int, counted: int, shared: list[tuple[int, int]], percent: int) -> set[int]:
    """Index entries of a set of n, of whose ``counted`` first n-grams only the
    ``shared`` ones, (number of sets, n-gram), are in other sets."""
    rare_first = sorted(x for x in shared if x[1] < COUNTED_BELOW)
    enough = missing(n, percent) + 1
    alone = counted - len(rare_first)
    entries: set[int] = set()
    short = False
    for level in levels(n, percent):
        have, members = alone, defaultdict(list)
        number = classes(level, percent)
        for sets, token in rare_first:
            if have >= enough:
                break
            if sets <= FREQUENT or level <= SMALL:
                entries.add(token)
                have += 1
                continue
            group = members[token % number]
            for other in group:
                entries.add((token * PAIR[0] + other * PAIR[1] + level) % 2**64)
            have += len(group) > 0
            group.append(token)
        short |= have < enough
    if short:  # the rest of the order follows by hash and is indexed alone
        entries.update(token for _, token in shared if token >= COUNTED_BELOW)
    return entries


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.asarray(x, np.uint64).view(np.int64))


def sketch(members: np.ndarray) -> bytes:
    """A row of bits, a power of two and more than there are members.  Each member
    turns one over, so two rows differ in no more bits than the sets in members."""
    width = max(64, 1 << len(members).bit_length())
    turned = np.bincount((members % np.uint64(width)).astype(np.int64), minlength=width) % 2
    return np.packbits(turned.astype(bool)).tobytes()


def folded(sketches: list[bytes], width: int) -> np.ndarray:
    """Sketches of one length as rows of 64-bit numbers, shortened to ``width`` bytes."""
    rows = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
    while rows.shape[1] * 8 > width:
        half = rows.shape[1] // 2
        rows = rows[:, :half] ^ rows[:, half:]
    return rows


def maybe_linked(left: tuple[list[int], list[bytes]], right: tuple[list[int], list[bytes]], percent: int) -> np.ndarray:
    """Which sets of ``left`` and ``right``, given by sizes and sketches, may be
    similar: false only if they differ in too many members."""
    (n, wide), (m, broad) = ((np.array(sizes), np.array([*map(len, sketches)])) for sizes, sketches in (left, right))
    found = np.zeros((len(n), len(m)), bool)
    for one in np.unique(wide):
        for other in np.unique(broad):
            i, j = np.flatnonzero(wide == one), np.flatnonzero(broad == other)
            if n[i].max() * 100 < m[j].min() * percent or m[j].max() * 100 < n[i].min() * percent:
                continue
            x, y = (folded([side[1][k] for k in at], min(one, other)) for side, at in ((left, i), (right, j)))
            differ = np.abs(n[i][:, None] - m[j][None, :])
            bits = np.zeros_like(differ)
            for word in range(x.shape[1]):
                bits += np.bitwise_count(x[:, word][:, None] ^ y[:, word][None, :])
            found[np.ix_(i, j)] = (100 + percent) * np.maximum(differ, bits) <= (100 - percent) * (n[i][:, None] + m[j][None, :])
    return found


def least_reachable(a: np.ndarray, b: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the documents ``a`` of the rows and ``b`` of the columns, the smallest
    one that the links ``found`` lead to."""
    most = np.iinfo(np.int64).max
    while True:
        right = np.minimum(b, np.where(found, a[:, None], most).min(axis=0, initial=most))
        left = np.minimum(a, np.where(found, right[None, :], most).min(axis=1, initial=most))
        if (left == a).all() and (right == b).all():
            return left, right
        a, b = left, right


def document_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n (members), counted (members that come first), a hash and a sketch of each set."""

    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in batches(source):
            sets = [shingles(text, hashes, size) for text in texts(part["text"])]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([int(np.searchsorted(s, COUNTED_BELOW)) for s in sets], pa.int64()),
                 signed([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets]), pa.array(map(sketch, sets), pa.binary())],
                ["doc_id", "n", "counted", "key", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, n long, counted long, key long, sketch binary")


def first_members(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(token, key) for the n-grams of each set that its prefix may need.  A
    task gives each set once, so copies hardly add rows."""

    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for part in batches(source):
            tokens, keys, counts = [np.empty(0, np.uint64)], [], []
            for text in texts(part["text"]):
                found = shingles(text, hashes, size)
                key = xxhash.xxh3_64_intdigest(found.tobytes())
                if len(found) and key not in seen:
                    if len(seen) > 500_000:
                        seen.clear()
                    seen.add(key)
                    first = found[:max(int(np.searchsorted(found, COUNTED_BELOW)), needed(len(found), percent))]
                    tokens.append(first)
                    keys.append(key)
                    counts.append(len(first))
            yield pa.RecordBatch.from_arrays(
                [signed(np.concatenate(tokens)), signed(np.repeat(np.array(keys, np.uint64), counts))], ["token", "key"])

    return docs.select("text").mapInArrow(read, "token long, key long")


def in_blocks(members: DataFrame, keys: list[str]) -> DataFrame:
    """Each document of a group once for every pair (i, j) of the group's ``blocks``
    that its own block is in, and on which side."""
    own = members.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    return (own.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .select("doc_id", *keys, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                    (F.col("block") > F.col("other")).cast("int").alias("side")))


def candidates(docs: DataFrame, sets: DataFrame, distinct: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of sets, by their first document, that connect all sets
    which have a common index entry and may be similar."""
    # Counting within the sorted rows of a token reads and shuffles the n-grams only once.
    same_token = Window.partitionBy("token")
    shared = (first_members(docs, size, percent)
              .select("token", "key", F.count("*").over(same_token).alias("sets"),
                      F.min("key").over(same_token).alias("low"), F.max("key").over(same_token).alias("high"))
              .where("low < high"))
    found = shared.groupBy("key").agg(F.collect_set(F.struct("sets", "token")).alias("shared")).join(distinct, "key")

    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches(source):
            entries, ids = [], []
            for n, counted, doc_id, members in zip(*(part[c].to_pylist() for c in ("n", "counted", "doc_id", "shared"))):
                own = index_entries(n, counted, [(m["sets"], m["token"] % 2**64) for m in members], percent)
                entries += own
                ids += [doc_id] * len(own)
            yield pa.RecordBatch.from_arrays([signed(np.array(entries, np.uint64)), pa.array(ids, pa.int64())], ["entry", "doc_id"])

    entries = stage(found.select("n", "counted", "doc_id", "shared").mapInArrow(read, "entry long, doc_id long"), "index")
    # Near copies share many entries: of those with the same documents one is enough.
    same = ["size", "low", "high", "x", "y"]
    groups = (entries.groupBy("entry").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
        F.bit_xor(F.xxhash64("doc_id")).alias("x"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("y"))
        .where("low < high").groupBy(*same).agg(F.min("entry").alias("entry"))
        .select("entry", F.ceil(F.col("size") / BLOCK).alias("blocks")))
    members = in_blocks(entries.join(groups, "entry"), ["entry"])
    order = ["entry", "i", "j"]

    def compare(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part in source for row in zip(*(column.to_pylist() for column in part.columns)))
        a, b = [], []
        for _, group in groupby(rows, itemgetter(0, 1, 2)):
            sides = [[], []]
            for row in group:
                sides[row[3]].append(row[4:])
            left, right = ([*zip(*(side or other))] for side, other in (sides, sides[::-1]))
            ids = [np.array(side[0]) for side in (left, right)]
            for own, least in zip(ids, least_reachable(*ids, maybe_linked(left[1:], right[1:], percent))):
                a += own[own != least].tolist()
                b += least[own != least].tolist()
            if len(a) > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
                a, b = [], []
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return (members.join(sets.select("doc_id", "n", "sketch"), "doc_id")
            .select(*order, "side", "doc_id", "n", "sketch")
            .repartition(*order).sortWithinPartitions(*order).mapInArrow(compare, "a long, b long").distinct())


def linked(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``left`` and ``right`` are similar, exactly."""
    sizes = np.array([len(x) for x in left + right])
    every = np.concatenate(left + right)
    _, columns, counts = np.unique(every, return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    common = counts[columns] > 1
    numbers = np.cumsum(counts > 1) - 1
    rows, columns = rows[common], numbers[columns[common]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    both = np.zeros((len(left), len(right)))
    width = 4096
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        part = slice(*np.searchsorted(columns, [start, start + width]))
        has = np.zeros((len(sizes), width), np.float32)
        has[rows[part], columns[part] - start] = 1
        both += has[:len(left)] @ has[len(left):].T
    union = sizes[:len(left), None] + sizes[None, len(left):] - both
    return 100 * both >= percent * union


def compare_block(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links among the sets of one block, or between two: each document with
    its number of links and the smallest document that links lead to."""
    sides = [block[block.side == side] for side in (0, 1)]
    left = sides[0]
    right = sides[1] if len(sides[1]) else left
    members = [[np.frombuffer(x, np.uint64) for x in side.members] for side in (left, right)]
    found = linked(*members, percent)
    a, b = left.doc_id.to_numpy(), right.doc_id.to_numpy()
    found &= a[:, None] != b[None, :]
    least = least_reachable(a, b, found)
    sides = [(a, least[0], found.sum(axis=1)), (b, least[1], found.sum(axis=0))][:1 + (right is not left)]
    return pd.concat([pd.DataFrame({"a": own, "b": to, "links": links})[links > 0] for own, to, links in sides])


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and n_links for each row of ``docs``
    (doc_id, text; other columns are ignored).

    Two documents are linked when the Jaccard similarity of their sets of
    ``size``-word n-grams is at least ``percent``; A-Z count as a-z.  The
    component is the smallest doc_id that links lead to.  ``n_links`` counts
    linked sets that differ from the document's own; equal sets are linked
    without being counted.  Texts without words, null ones too, are linked with
    nothing.  Rows that repeat a doc_id are one document.
    """
    sets = stage(document_sets(docs, size), "sets")
    distinct = stage(sets.where("n > 0").groupBy("key", "n").agg(
        F.min("doc_id").alias("doc_id"), F.first("counted").alias("counted")), "distinct-sets")
    clusters = stage(connected_components(candidates(docs, sets, distinct, size, percent)), "clusters")
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = clusters.join(blocks, "component").withColumnRenamed("node", "doc_id")

    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in batches(source):
            found = [shingles(text, hashes, size).tobytes() for text in texts(part["text"])]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["component"], part["blocks"], pa.array(found, pa.binary())],
                ["doc_id", "component", "blocks", "members"])

    loaded = (docs.select("doc_id", "text").join(broadcast_if_small(members, 1_000_000), "doc_id")
              .select("doc_id", "component", "blocks", "text")
              .mapInArrow(read, "doc_id long, component long, blocks long, members binary"))
    compared = stage(in_blocks(loaded, ["component", "members"]).groupBy("component", "i", "j").applyInPandas(
        lambda block: compare_block(block, percent), "a long, b long, links long"), "links")
    links = compared.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("n_links"))
    components = connected_components(compared.select("a", "b"))
    result = (distinct.select("key", "n", F.col("doc_id").alias("first"))
              .join(links, "first", "left")
              .join(components.withColumnRenamed("node", "first"), "first", "left"))
    return (sets.drop("sketch").join(result, ["key", "n"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component", "first", "doc_id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the one of smallest doc_id, of each group of
    similar ones."""
    gone = similar_documents(docs, size, percent).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(broadcast_if_small(stage(gone, "similar"), 1_000_000), "doc_id", "left_anti").select(docs.columns)
