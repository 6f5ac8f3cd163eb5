"""Token ids of a word-end BPE vocabulary for whole documents.

The vocabulary file is one of the ``tokenizers`` library: NFC, lower case,
white space dropped, words cut into letters, single digits and signs, then
pair merges with an end-of-word mark.  The library merges word by word; here
the texts of a batch are cut with a few array operations, and each distinct
piece of the batch is merged once.  Texts with letters outside ASCII and the
accented Latin-1 ones go to the library itself.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from homerank.llm.merges import PairMerger

SPACE, LETTER, DIGIT, SIGN, HARD = range(5)
#: After an apostrophe that no other sign precedes, these end a word part.
ENDINGS = [b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"]


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies:
    printable bytes stand for themselves, the others follow from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


def byte_kinds() -> np.ndarray:
    """Kind of each byte; 0xC3 and what follows it are letters, see ``_cut``."""
    kinds = np.full(256, HARD, np.uint8)
    for b in range(128):
        c = chr(b)
        kinds[b] = (SPACE if c in " \t\n\v\f\r" else LETTER if c.isalpha() else DIGIT if c.isdigit() else SIGN)
    kinds[0xC3] = LETTER
    return kinds


class WordTokens:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merger = PairMerger(np.array(
            [(vocab[a], vocab[b], rank, vocab[a + b]) for rank, (a, b) in enumerate(merges)]))
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + end] for c in letters], np.int32)
        self.kinds = byte_kinds()
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32
        self.library = Tokenizer.from_file(path)
        #: Names that stand for one id wherever a text has them.
        self.special = [token["content"].encode() for token in spec["added_tokens"]]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each UTF-8 text."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)  # white space ends each text
        kinds, data, hard = self._kinds(data)
        ends = np.cumsum(lengths)
        named = [i for i, text in enumerate(texts) if any(name in text for name in self.special)]
        odd = np.union1d(np.searchsorted(ends, hard, side="right"), named).astype(int)
        if len(odd):
            for i in odd:
                kinds[ends[i] - lengths[i]:ends[i]] = SPACE
        ids, places = self._pieces(data, kinds, ends)
        out = np.split(ids, places[:-1])
        if len(odd):
            again = self.library.encode_batch([texts[i].decode() for i in odd], add_special_tokens=False)
            for i, found in zip(odd, again):
                out[i] = np.array(found.ids, np.int32)
        return out

    def _kinds(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Kind of each byte, lower-case bytes, and where texts are too hard."""
        kinds, data = self.kinds[data], self.lower[data]
        first = np.flatnonzero(data == 0xC3)  # U+00C0 to U+00FF
        second = data[first + 1]
        kinds[first + 1] = LETTER
        signs = first[(second == 0x97) | (second == 0xB7)]
        kinds[signs] = kinds[signs + 1] = SIGN
        upper = first[(second < 0x9F) & (second != 0x97)] + 1
        data[upper] += 32
        return kinds, data, np.flatnonzero(kinds == HARD)

    def _pieces(self, data, kinds, ends) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids end."""
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(ends), np.int64)
        begins = np.empty(len(data), bool)
        begins[0] = True
        np.not_equal(kinds[1:], kinds[:-1], out=begins[1:])
        begins |= kinds == DIGIT
        self._contractions(data, kinds, begins)
        kept = kinds != SPACE
        before = np.cumsum(begins & kept, dtype=np.int32)[ends - 1]
        letters = data[kept]
        offsets = np.append(np.flatnonzero(begins[kept]), len(letters)).astype(np.int32)
        pieces = pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
        ).dictionary_encode()
        new, which = pieces.dictionary, pieces.indices.to_numpy(zero_copy_only=False)
        ids, places = self._merged(new)
        # Copy each piece's ids to where it stands.
        counts = np.diff(places)[which]
        after = np.cumsum(counts)
        at = np.repeat(places[:-1][which] - after + counts, counts) + np.arange(counts.sum())
        return ids[at], np.concatenate([[0], after])[before]

    @staticmethod
    def _contractions(data, kinds, begins) -> None:
        """``'s`` and the like are pieces of their own."""
        at = np.flatnonzero((data == ord("'")) & begins)
        at = at[kinds[at + 1] == LETTER]
        for ending in ENDINGS:
            fits = at
            for k, letter in enumerate(ending, 1):
                fits = fits[data[fits + k] == letter]
            begins[fits + 1] = False
            begins[fits + len(ending) + 1] = True

    def _merged(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        if not len(pieces):
            return np.empty(0, np.int32), np.zeros(1, np.int64)
        _, offsets, letters = pieces.buffers()
        offsets = np.frombuffer(offsets, np.int32)[pieces.offset:][:len(pieces) + 1].astype(np.int64)
        letters = np.frombuffer(letters, np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        symbols = self.inner[letters]
        symbols[offsets[1:] - 1] = self.last[letters[offsets[1:] - 1]]
        return self.merger.merge(symbols, offsets)
