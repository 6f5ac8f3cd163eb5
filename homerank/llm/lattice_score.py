"""Score documents by the probability of their text under a subword model.

The pieces of an existing vocabulary are a unigram model: a text's probability
is the sum over all ways to cut it into pieces.  Pieces never span words, so
the sum is a product over words, and each distinct word of the corpus is
computed once, by the forward recursion in log space.  The vocabulary's own
scores are the first weights; expected counts over the training documents'
words improve them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homerank.llm.words import WordHashes, batches, texts
from homerank.session import stage

SPACE = "▁"
MULTIPLIER = np.uint64(0x100000001B3)
#: Words that are more than this share of all are looked up in the task.
COMMON_WORDS = 1 << 20
CELLS = 1 << 19


class PieceLattice:
    """All segmentations of words into ``pieces`` (bytes), any single byte included."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        # Beginnings of pieces are in the table, too: where letters match none,
        # no longer piece can match either.
        numbers = dict.fromkeys((p[:k] for p in pieces for k in range(1, len(p))), -1)
        numbers |= {p: i for i, p in enumerate(pieces)}
        codes = np.array([self.code(p) for p in numbers], np.uint64)
        order = np.argsort(codes)
        self.codes, self.numbers = codes[order], np.array(list(numbers.values()))[order]
        self.scores = np.where(self.numbers >= 0, scores[self.numbers], -np.inf)
        self.longest = max(map(len, pieces))

    @staticmethod
    def code(piece: bytes) -> int:
        value = 0
        for byte in piece:
            value = (value * int(MULTIPLIER) + byte + 1) % 2**64
        return value

    def forward(self, letters: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Log probabilities of all beginnings of words of one length (a row
        each), and the arcs: start, end, rows and places of their pieces."""
        count, length = letters.shape
        total = np.full((length + 1, count), -np.inf)
        total[0] = 0
        arcs = []
        values = letters.astype(np.uint64) + np.uint64(1)
        for start in range(length):
            rows, code = np.arange(count), np.zeros(count, np.uint64)
            for end in range(start + 1, min(length, start + self.longest) + 1):
                code = code * MULTIPLIER + values[rows, end - 1]
                at = np.searchsorted(self.codes, code)
                at[at == len(self.codes)] = 0
                same = self.codes[at] == code
                rows, code, at = rows[same], code[same], at[same]
                if not len(rows):
                    break
                piece = self.numbers[at] >= 0
                own, at = rows[piece], at[piece]
                total[end, own] = np.logaddexp(total[end, own], total[start, own] + self.scores[at])
                arcs.append((start, end, own, at))
        return total, arcs

    def expected(self, total: np.ndarray, arcs: list[tuple], counts: np.ndarray, out: np.ndarray) -> None:
        """Add how often each piece is used, over all segmentations, to ``out``."""
        rest = np.full(total.shape, -np.inf)
        rest[-1] = 0
        for start, end, rows, at in sorted(arcs, key=lambda arc: (-arc[0], -arc[1])):
            after = self.scores[at] + rest[end, rows]
            rest[start, rows] = np.logaddexp(rest[start, rows], after)
            share = np.exp(total[start, rows] + after - total[-1, rows])
            out += np.bincount(self.numbers[at], share * counts[rows], len(out))


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of words of one length, and their letters as a matrix."""
    lengths = np.array([len(w) for w in words])
    order = np.argsort(lengths, kind="stable")
    start = 0
    while start < len(order):
        length = lengths[order[start]]
        end = min(np.searchsorted(lengths[order], length, side="right"), start + max(1, CELLS // int(length)))
        rows = order[start:end]
        yield rows, np.frombuffer(b"".join([words[i] for i in rows]), np.uint8).reshape(len(rows), -1)
        start = end


def vocabulary(path: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces of a SentencePiece file, a space for its word mark, with first
    log weights.  Its scores are ranks, and frequency falls about as 1 / rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, ranks = [], []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            pieces.append(bytes([int(piece[1:-1], 16)]))
            ranks.append(model.get_piece_size())
        elif not model.is_control(i) and not model.is_unknown(i) and len(piece.encode()) > 1:
            pieces.append(piece.replace(SPACE, " ").encode())
            ranks.append(min(model.get_piece_size(), 1 - model.get_score(i)))
    unique = {p: r for p, r in sorted(zip(pieces, ranks), key=lambda x: -x[1])}
    weights = 1 / (10 + np.array(list(unique.values()), float))
    return list(unique), np.log(weights / weights.sum())


def word_counts(docs: DataFrame) -> DataFrame:
    """Each word of ``docs`` (text, train) with its count in training texts."""

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        train, other = Counter(), set()

        def rows() -> pa.RecordBatch:
            words = [*train, *other.difference(train)]
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array([train[w] for w in words], pa.int64())], ["word", "count"])

        for part in batches(source):
            for text, learn in zip(texts(part["text"]), part["train"].to_pylist()):
                (train if learn else other).update(text.lower().split())
                if len(train) + len(other) > 400_000:
                    yield rows()
                    train.clear()
                    other.clear()
        yield rows()

    return (docs.select("text", "train").mapInArrow(count, "word binary, count long")
            .groupBy("word").agg(F.sum("count").alias("count")))


def score_documents(docs: DataFrame, train: Column, pieces: str, rounds: int = 2) -> DataFrame:
    """Log10 probabilities of each text of ``docs`` (doc_id, text; other columns
    only for ``train``, which tells the documents to learn from).

    ``pieces`` is the path of a SentencePiece file.  Per document: n_tokens
    (words and one end), n_known (those in training texts), train_tokens,
    base_score (single words with add-one smoothing) and score (the subword
    model).  A-Z count as a-z.  Null and empty texts consist of their end.
    Rows that repeat a doc_id are added up.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"))
    words = stage(word_counts(docs), "words")
    ends = docs.where("train").count()
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.when(F.col("count") > 0, 1))).first()
    total, distinct = total + ends, distinct + (ends > 0)

    names, scores = vocabulary(pieces)
    end_score = 0.0
    for _ in range(rounds):
        used = expected_counts(words, names, scores) + 0.01
        everything = used.sum() + ends + 1
        scores, end_score = np.log(used / everything), float(np.log((ends + 1) / everything))
    table = stage(word_scores(words, names, scores), "word-scores")

    # At most COMMON_WORDS words can have this count.
    common = table.where(F.col("count") >= max(1, total / COMMON_WORDS)).toArrow().sort_by("hash")
    known = spark.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("hash", "count", "score")))
    base = np.log10(total + distinct + 1)
    end = (int(ends > 0), float(np.log10(ends + 1) - base), end_score / np.log(10))

    def look_up(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums for each document and one for each word to join."""
        hashes = WordHashes()
        codes, counts, values = known.value
        logs = np.log10(counts + 1) - base
        for part in batches(source):
            out = []
            for doc_id, text in zip(part["doc_id"].to_pylist(), texts(part["text"])):
                found = hashes.of(text.lower().split())
                own, times = np.unique(found.view(np.int64), return_counts=True)
                at = np.searchsorted(codes, own)
                at[at == len(codes)] = 0
                here = codes[at] == own if len(codes) else np.zeros(len(own), bool)
                at, near = at[here], times[here]
                rare = own[~here]
                ids = np.full(len(rare) + 1, doc_id)
                sums = [len(found) + 1, near.sum() + end[0], near @ logs[at] + end[1], near @ values[at] + end[2]]
                # The document's own row has a key that spreads it and counts no word.
                out.append((ids, np.append(rare, np.int64(doc_id or 0)), np.append(times[~here], 0),
                            *(np.append(np.zeros(len(rare)), x) for x in sums)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                 ["doc_id", "hash", "times", "tokens", "known", "base", "score"])

    found = docs.select("doc_id", "text").mapInArrow(
        look_up, "doc_id long, hash long, times long, tokens double, known double, base double, score double")
    rare = table.where(F.col("count") < max(1, total / COMMON_WORDS)).select(
        "hash", F.col("count").alias("c"), F.col("score").alias("s"))
    times, c = F.col("times"), F.coalesce("c", F.lit(0))
    return (found.join(rare, "hash", "left").groupBy("doc_id").agg(
        F.sum("tokens").cast("long").alias("n_tokens"),
        F.sum(F.col("known") + F.when(c > 0, times).otherwise(0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        F.sum(F.col("base") + times * (F.log10(c + 1) - F.lit(float(base)))).alias("base_score"),
        F.sum(F.col("score") + times * F.coalesce("s", F.lit(0.0))).alias("score")))


def expected_counts(words: DataFrame, names: list[bytes], scores: np.ndarray) -> np.ndarray:
    """How often each piece is used in training texts, over all segmentations."""
    lattice = PieceLattice(names, scores)

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros(len(names))
        for part in source:
            counts = part["count"].to_numpy()
            for rows, letters in by_length([b" " + w for w in part["word"].to_pylist()]):
                lattice.expected(*lattice.forward(letters), counts[rows], used)
        at = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(used[at])], ["piece", "used"])

    out = np.zeros(len(names))
    for row in (words.where("count > 0").mapInArrow(count, "piece long, used double")
                .groupBy("piece").agg(F.sum("used").alias("used")).collect()):
        out[row.piece] = row.used
    return out


def word_scores(words: DataFrame, names: list[bytes], scores: np.ndarray) -> DataFrame:
    """Hash, training count and log10 probability of each word."""
    lattice = PieceLattice(names, scores)

    def score(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes(0)
        for part in source:
            own = part["word"].to_pylist()
            out = np.zeros(len(own))
            for rows, letters in by_length([b" " + w for w in own]):
                out[rows] = lattice.forward(letters)[0][-1] / np.log(10)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.of(own).view(np.int64)), part["count"], pa.array(out)], ["hash", "count", "score"])

    return words.mapInArrow(score, "hash long, count long, score double")
