"""Encode texts with a SentencePiece BPE vocabulary, with merge-dropout, and decode them.

Candidate merges wait by score.  With dropout, a keyed hash of the candidate
(seed, document, word's position, place and pair) decides whether it is left
out, so each occurrence of a word varies by itself, one text gets different
pieces under different seeds, the same ones whenever it is encoded again, and
always decodes to itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from homerank.llm.merges import PairMerger
from homerank.llm.words import batches, mixed, texts

MARK = "▁"
#: Candidate merges that are looked at together.
TOGETHER = 1 << 20


class PieceEncoder:
    def __init__(self, path: str, dropout: float = 0.0, seed: int = 0):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(self.size)]
        numbers = {p: i for i, p in enumerate(pieces)
                   if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        ranks = {s: r for r, s in enumerate(sorted({model.get_score(i) for i in numbers.values()}, reverse=True))}
        self.merger = PairMerger(np.array(
            [(numbers[p[:k]], numbers[p[k:]], ranks[model.get_score(i)], i)
             for p, i in numbers.items() for k in range(1, len(p)) if p[:k] in numbers and p[k:] in numbers]))
        #: Letters that are no piece keep numbers above all pieces until they become bytes.
        self.letters = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
        for piece, i in numbers.items():
            if len(piece) == 1 and piece != MARK:
                self.letters[ord(piece)] = i
        self.letters[ord(" ")] = numbers[MARK]
        self.first_byte = model.piece_to_id("<0x00>")
        self.bytes = [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace(MARK, " ").encode() if p in numbers else b""
                      for i, p in enumerate(pieces)]
        self.below = np.uint64(min(2**64 - 1, int(dropout * 2**64)))
        self.seed = seed

    def encode(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """Ids of each text; ``keys`` (the documents' numbers) vary the dropout."""
        lengths = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
        joined = "".join([f" {t}" for t in texts if t])
        if not joined:
            return [np.empty(0, np.int32)] * len(texts)
        data = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        space = data == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        ends = np.cumsum(lengths)
        begins[(ends - lengths)[lengths > 0]] = True
        offsets = np.append(np.flatnonzero(begins), len(data))
        words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                      [None, pa.py_buffer(offsets * 4), pa.py_buffer(data)]).dictionary_encode()
        which = words.indices.to_numpy().astype(np.int64)
        per_text = np.diff(np.searchsorted(offsets[:-1], np.concatenate([[0], ends])))
        candidates: list[tuple[np.ndarray, ...]] = []

        def note(word, start, pair):
            candidates.append(tuple(x[pair >= 0] for x in (word, start, pair)))
            return np.zeros(len(pair), bool)

        ids, places = self._merge(words.dictionary, np.arange(len(words.dictionary)), note if self.below else None)
        if candidates:
            documents = mixed(np.array(keys, np.int64).view(np.uint64) + mixed(np.array([self.seed % 2**64], np.uint64)))
            position = np.arange(len(which)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
            own = mixed(np.repeat(documents, per_text) + position.astype(np.uint64))
            # Where no candidate is left out, a word has its usual pieces.
            varied = self._varied(which, own, *map(np.concatenate, zip(*candidates)))
            own = own[varied]
            more, ends = self._merge(words.dictionary, which[varied],
                                     lambda word, start, pair: self._left_out(own[word], start, pair))
            which[varied] = len(words.dictionary) + np.arange(len(varied))
            ids, places = np.concatenate([ids, more]), np.concatenate([places, places[-1] + ends[1:]])
        counts = np.diff(places)[which]
        after = np.cumsum(counts)
        out = ids[np.repeat(places[:-1][which] - after + counts, counts) + np.arange(counts.sum())]
        return np.split(out, np.concatenate([[0], after])[np.cumsum(per_text)][:-1])

    def _left_out(self, keys: np.ndarray, start: np.ndarray, pair: np.ndarray) -> np.ndarray:
        return mixed(keys ^ (start.astype(np.uint64) << np.uint64(32)) ^ pair.astype(np.uint64)) < self.below

    def _varied(self, which: np.ndarray, keys: np.ndarray, word: np.ndarray, start: np.ndarray,
                pair: np.ndarray) -> np.ndarray:
        """The occurrences (of words ``which``) that leave out a candidate of their word."""
        order = np.argsort(word, kind="stable")
        start, pair = start[order], pair[order]
        firsts = np.searchsorted(word[order], np.arange(which.max() + 2))
        counts = np.diff(firsts)[which]
        ends, found, begin = np.cumsum(counts), np.zeros(len(which), bool), 0
        while begin < len(which):
            done = ends[begin] - counts[begin]
            end = max(begin + 1, int(np.searchsorted(ends, done + TOGETHER, side="right")))
            n = counts[begin:end]
            at = np.repeat(firsts[which[begin:end]] - (ends[begin:end] - n - done), n) + np.arange(n.sum())
            occurrence = np.repeat(np.arange(begin, end), n)
            found[occurrence[self._left_out(keys[occurrence], start[at], pair[at])]] = True
            begin = end
        return np.flatnonzero(found)

    def _merge(self, words: pa.LargeBinaryArray, rows: np.ndarray, skip: Callable | None) -> tuple[np.ndarray, np.ndarray]:
        own = words.take(pa.array(rows)).to_pylist()
        symbols = self.letters[np.frombuffer(b"".join(own), np.uint32)]
        offsets = np.concatenate([[0], np.cumsum([len(w) // 4 for w in own], dtype=np.int64)])
        ids, places = self.merger.merge(symbols, offsets, skip)
        odd = np.flatnonzero(ids >= self.size)
        if len(odd):  # letters without a piece are written as their bytes
            spelled = [chr(i - self.size).encode() for i in ids[odd].tolist()]
            counts = np.ones(len(ids), np.int64)
            counts[odd] = [len(s) for s in spelled]
            new = np.concatenate([[0], np.cumsum(counts)])
            ids = np.repeat(ids, counts)
            at = np.repeat(new[odd], counts[odd]) + np.concatenate([np.arange(len(s)) for s in spelled])
            ids[at] = np.frombuffer(b"".join(spelled), np.uint8).astype(np.int32) + self.first_byte
            places = new[places]
        return ids, places

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode()[1:]


def encode_documents(docs: DataFrame, path: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """doc_id and ids (array of int) for each row of ``docs`` (doc_id, text;
    other columns are ignored).  ``path`` is a SentencePiece file, readable on
    every executor.  Without dropout the ids are those of the library.  Null
    and empty texts have no ids; a literal word mark (U+2581) is kept as bytes."""

    def encode(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(path, dropout, seed)
        for part in batches(source):
            ids = encoder.encode([t.decode() for t in texts(part["text"])], [i or 0 for i in part["doc_id"].to_pylist()])
            yield encoded_batch(part["doc_id"], ids)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with the text of its ``ids``; no or null ids give an empty text."""

    def decode(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(path)
        for part in batches(source):
            yield part.append_column("text", pa.array([encoder.decode(ids or []) for ids in part["ids"].to_pylist()], pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def encode_and_check(docs: DataFrame, path: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """The encoded documents with ``restored``: whether decoding gives the text."""

    def check(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(path, dropout, seed)
        for part in batches(source):
            own = [t.decode() for t in texts(part["text"])]
            ids = encoder.encode(own, [i or 0 for i in part["doc_id"].to_pylist()])
            restored = [encoder.decode(i.tolist()) == text for i, text in zip(ids, own)]
            yield encoded_batch(part["doc_id"], ids).append_column("restored", pa.array(restored, pa.bool_()))

    return docs.select("doc_id", "text").mapInArrow(check, "doc_id long, ids array<int>, restored boolean")


def encoded_batch(doc_ids: pa.Array, ids: list[np.ndarray]) -> pa.RecordBatch:
    offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
    flat = np.concatenate([np.empty(0, np.int32), *ids])
    return pa.RecordBatch.from_arrays(
        [doc_ids.cast(pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(flat, pa.int32()))], ["doc_id", "ids"])
