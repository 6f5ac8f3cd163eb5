"""Remove passages that repeat: runs of words that also stand earlier.

Seeds are winnowed anchors: of the short word runs in every window, the one of
lowest hash.  Equal windows choose equal anchors, so documents are joined on
their anchors first, which are few.  Where an anchor is shared, the match is
extended both ways to every window around it.  Windows that also match form
runs, and these are the maximal repeats of at least one window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homerank.llm.words import WordHashes, batches, texts, window_hashes
from homerank.session import stage

ANCHOR_WORDS = 8


def anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """The anchor of each window of ``window`` words, by the window's start."""
    size = min(ANCHOR_WORDS, window)
    seeds = window_hashes(hashes, size)
    n = len(hashes) - window + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    least = seeds[:n].copy()
    for i in range(1, window - size + 1):
        np.minimum(least, seeds[i:i + n], out=least)
    return least


def rows(keys: list[np.ndarray], ids: list[int], names: list[str]) -> pa.RecordBatch:
    """A row for each key of each document."""
    counts = [len(k) for k in keys]
    flat = np.concatenate([np.empty(0, np.uint64), *keys]).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(flat), pa.array(np.repeat(np.array(ids, np.int64), counts))], names)


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, windows): hashes of the document's windows that a document with
    a smaller doc_id has too."""

    def seed(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in batches(source):
            found = [np.unique(anchors(hashes.of(text.split()), window)) for text in texts(part["text"])]
            yield rows(found, part["doc_id"].to_pylist(), ["anchor", "doc_id"])

    def extend(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in batches(source):
            found = []
            for text, shared in zip(texts(part["text"]), part["anchors"].to_pylist()):
                words = hashes.of(text.split())
                at = np.isin(anchors(words, window), np.array(shared, np.int64).view(np.uint64))
                found.append(np.unique(window_hashes(words, window)[at]))
            yield rows(found, part["doc_id"].to_pylist(), ["window", "doc_id"])

    # Each comparison sorts its rows by what they share, so they are made and shuffled once.
    anchor, same = Window.partitionBy("anchor"), Window.partitionBy("window")
    per_doc = (docs.mapInArrow(seed, "anchor long, doc_id long")
               .select("*", F.min("doc_id").over(anchor).alias("low"), F.max("doc_id").over(anchor).alias("high"))
               .where("low < high").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")))
    # Written out, so that the shuffled texts can go before they are shuffled again.
    matches = stage(docs.join(per_doc, "doc_id").select("doc_id", "text", "anchors")
                    .mapInArrow(extend, "window long, doc_id long"), "windows")
    return (matches.withColumn("low", F.min("doc_id").over(same)).where("doc_id > low")
            .groupBy("doc_id").agg(F.collect_list("window").alias("windows")))


def covered(words: list[bytes], hashes: WordHashes, earlier: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a window that also starts earlier."""
    out = np.zeros(len(words) + 1, np.int64)
    found = window_hashes(hashes.of(words), window)
    if len(found):
        again = np.ones(len(found), bool)
        again[np.unique(found, return_index=True)[1]] = False
        starts = np.flatnonzero(again | np.isin(found, earlier))
        np.add.at(out, starts, 1)
        np.add.at(out, starts + window, -1)
    return np.cumsum(out)[:-1] > 0


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed and the kept text for each document of
    ``docs`` (doc_id, text; other columns are ignored).

    A word goes when ``window`` consecutive words around it also start earlier:
    in a document with a smaller doc_id, or before in the same one.  Words are
    compared as they are and joined by single spaces.  Null texts have no
    words; documents shorter than the window stay whole.  doc_ids are unique.
    """
    docs = docs.select("doc_id", "text")

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in batches(source):
            counts, removed, kept = [], [], []
            for text, windows in zip(texts(part["text"]), part["windows"].to_pylist()):
                words = text.split()
                gone = covered(words, hashes, np.array(windows or [], np.int64).view(np.uint64), window)
                counts.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if removed[-1] else words))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return (docs.join(repeated_windows(docs, window), "doc_id", "left").select("doc_id", "text", "windows")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))
