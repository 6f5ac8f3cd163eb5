"""Pack tokenised documents into sequences of a fixed length.

Every Spark partition packs its own documents, so nothing is shuffled and a
lost task repeats only its own work.  A partition is packed in blocks of a
bounded number of tokens:

1. Documents longer than a sequence fill whole sequences; the rest of each
   joins the short documents.
2. Shallow combinations of lengths that fill a sequence exactly are listed:
   some documents of one length and one document of what is missing.
3. Non-negative least squares finds how often to repeat each combination so
   that together they use up the histogram of lengths; the counts are rounded.
4. What is left is packed greedily, longest first.  When nothing fits a gap, a
   document is cut there, and its rest waits for another sequence.

At the end of a partition the last documents form sequences whose lengths are
powers of two, which need no padding.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from homerank.llm.word_tokens import WordTokens
from homerank.llm.words import batches, texts

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def combinations(width: int, most: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(length, copies, rest): ``copies`` documents of ``length`` and one of
    ``rest`` fill ``width``; a rest of 0 is no document."""
    found = [(a, k, width - k * a) for k in range(1, most + 1) for a in range(1, width // k + 1)
             if k > 1 or a * 2 >= width]
    return tuple(np.array(x) for x in zip(*found))


def repeat_counts(histogram: np.ndarray, plans: tuple[np.ndarray, np.ndarray, np.ndarray],
                  steps: int = 200) -> np.ndarray:
    """Non-negative counts x of the plans that minimise ``|A x - histogram|``,
    where column j of A holds the lengths that plan j uses, by accelerated
    projected gradient.  Using more documents than there are costs the same as
    leaving some out; the caller rounds down and the greedy step does the rest."""
    length, copies, rest = plans
    size = len(histogram)
    has_rest = (rest > 0).astype(float)

    def used(x):
        return (np.bincount(length, x * copies, size) + np.bincount(rest, x * has_rest, size))

    # Row sums times column sums bound the largest eigenvalue of A'A.
    rate = 1 / (used(np.ones(len(length))).max() * (copies.max() + 1))
    x = ahead = np.zeros(len(length))
    t = 1.0
    for _ in range(steps):
        error = used(ahead) - histogram
        new = np.maximum(0, ahead - rate * (copies * error[length] + has_rest * error[rest]))
        t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        ahead = new + (before - 1) / t * (new - x)
        x = new
    return x


@dataclass
class Packer:
    """Collects (key, start, length) pieces and gives packed sequences: lists
    of pieces whose lengths add up to ``width``, or to a power of two."""

    width: int = 4096
    block: int = 8_000_000
    slack: int = 0
    waiting: dict[int, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))
    tokens: int = 0

    def __post_init__(self) -> None:
        self.plans = combinations(self.width)

    def add(self, key: int, length: int) -> Iterator[list[tuple[int, int, int]]]:
        """Take a document; gives the sequences that it fills alone."""
        start = 0
        while length - start >= self.width:
            yield [(key, start, self.width)]
            start += self.width
        if start < length:
            self.waiting[length - start].append((key, start))
            self.tokens += length - start

    def full(self) -> bool:
        return self.tokens >= self.block

    def pack(self, last: bool = False) -> Iterator[list[tuple[int, int, int]]]:
        """Sequences from the documents that wait.  Less than one sequence's
        tokens stay for the next block, unless this is the ``last``."""
        yield from self._planned()
        yield from self._greedy()
        if last and self.tokens:
            left = [(key, start, size) for size, found in self.waiting.items() for key, start in found]
            yield from self._powers(left)
            self.waiting.clear()
            self.tokens = 0

    def _take(self, size: int) -> tuple[int, int, int]:
        found = self.waiting[size]
        key, start = found.pop()
        if not found:
            del self.waiting[size]
        self.tokens -= size
        return key, start, size

    def _planned(self) -> Iterator[list[tuple[int, int, int]]]:
        if self.tokens < 2 * self.width:
            return
        histogram = np.zeros(self.width + 1)
        for size, found in self.waiting.items():
            histogram[size] = len(found)
        counts = np.floor(repeat_counts(histogram, self.plans) + 0.5).astype(int)
        for j in np.flatnonzero(counts):
            size, copies, rest = (int(x[j]) for x in self.plans)
            for _ in range(counts[j]):
                need = copies + (rest == size)
                if len(self.waiting.get(size, ())) < need or rest and not self.waiting.get(rest):
                    break
                yield [self._take(size) for _ in range(copies)] + ([self._take(rest)] if rest else [])

    def _greedy(self) -> Iterator[list[tuple[int, int, int]]]:
        sizes = sorted(self.waiting)

        def take(i: int) -> tuple[int, int, int]:
            piece = self._take(sizes[i])
            if piece[2] not in self.waiting:
                sizes.pop(i)
            return piece

        while self.tokens >= self.width:
            room, row = self.width, []
            while room > self.slack:
                i = bisect.bisect_right(sizes, room) - 1
                if i >= 0:
                    row.append(take(i))
                    room -= row[-1][2]
                    continue
                key, start, size = take(len(sizes) - 1)  # cut the longest
                row.append((key, start, room))
                size -= room
                if size not in self.waiting:
                    bisect.insort(sizes, size)
                self.waiting[size].append((key, start + room))
                self.tokens += size
                room = 0
            yield row

    @staticmethod
    def _powers(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
        """The last pieces in sequences as long as the powers of two in their sum."""
        total = sum(size for _, _, size in pieces)
        pieces = pieces[::-1]
        for bit in reversed(range(total.bit_length())):
            room, row = total & 1 << bit, []
            while room:
                key, start, size = pieces.pop()
                row.append((key, start, min(size, room)))
                if size > room:
                    pieces.append((key, start + room, size - room))
                room -= row[-1][2]
            if row:
                yield row


def pack_documents(docs: DataFrame, tokenizer: str, width: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text; other columns are ignored).

    ``tokenizer`` is the path of a word-end BPE file, readable on every
    executor; ``end_id`` ends each document, also an empty or null one.  One row per piece:
    its ids (little-endian unsigned 32-bit), ``start`` in its document of
    ``doc_tokens`` ids, and ``offset`` in its sequence.  Repeated rows are
    packed as often as they occur; an empty table gives no rows.
    """

    def pack(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordTokens(tokenizer), Packer(width)
        sequence = TaskContext.get().partitionId() << 33
        kept: dict[int, tuple[int | None, np.ndarray]] = {}
        number = 0

        def rows(sequences) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            out, size = [], 0
            for pieces in sequences:
                offset = 0
                for key, start, length in pieces:
                    doc_id, ids = kept[key]
                    out.append((doc_id, start, length, ids[start:start + length].astype("<u4").tobytes(),
                                len(ids), sequence, offset))
                    offset += length
                sequence += 1
                size += offset
                if size > 1 << 20:
                    yield batch(out)
                    out, size = [], 0
            if out:
                yield batch(out)

        # Encoding needs many times the memory of the texts, so it takes few at once.
        for part in batches(source, 4 << 20):
            done = []
            for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(texts(part["text"]))):
                kept[number] = doc_id, np.append(ids, end_id).astype(np.uint16 if ids.max(initial=end_id) < 1 << 16 else np.uint32)
                done += packer.add(number, len(ids) + 1)
                number += 1
            yield from rows(done)
            if packer.full():
                yield from rows(packer.pack())
            waits = {key for found in packer.waiting.values() for key, _ in found}
            kept = {key: value for key, value in kept.items() if key in waits}
        yield from rows(packer.pack(last=True))

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)
