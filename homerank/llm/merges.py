"""Pair merging (BPE) of many words at once with numpy.

``tokenizers`` and ``sentencepiece`` merge one word after the other.  Running
text has millions of different words, so here the words of a batch are the
rows of a matrix and each step merges the best pair of every row.  The result
is the same: always the pair of lowest rank, the leftmost of equals.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np

NONE = np.int32(2**31 - 1)
#: Longer words are merged one by one from a heap, whose work grows less with length.
LONG_WORD = 160
MATRIX_CELLS = 1 << 20


class PairMerger:
    """``pairs``: (left id, right id, rank, merged id) for every pair that merges."""

    def __init__(self, pairs: np.ndarray):
        codes = pairs[:, 0].astype(np.int64) << 32 | pairs[:, 1]
        order = np.argsort(codes, kind="stable")
        self.codes = codes[order]
        self.ranks = pairs[order, 2].astype(np.int32)
        self.merged = pairs[order, 3].astype(np.int32)
        # Where to look first: the codes of one left id are neighbours.
        self.size = int(pairs[:, :2].max()) + 1
        slots = 1 << (int(len(codes)).bit_length() + 3)
        self.shift = np.uint64(64 - (slots.bit_length() - 1))
        self.table = np.full(slots, -1, np.int32)
        self._fill()

    def _slot(self, codes: np.ndarray) -> np.ndarray:
        return (codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def _fill(self) -> None:
        """Codes whose slot is taken go to the sorted list of ``others``."""
        slots = self._slot(self.codes).astype(np.int64)
        self.table[slots[::-1]] = np.arange(len(self.codes), dtype=np.int32)[::-1]
        lost = self.table[slots] != np.arange(len(self.codes))
        self.others = np.flatnonzero(lost).astype(np.int32)
        self.other_codes = self.codes[self.others]
        self.crowded = np.zeros(len(self.table), bool)
        self.crowded[slots[lost]] = True

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair, -1 for pairs that don't merge."""
        codes = left.astype(np.int64) << 32 | right
        slots = self._slot(codes)
        at = self.table[slots]
        hit = self.codes[at] == codes
        found = np.where(hit & (at >= 0), at, -1)
        again = np.flatnonzero(~hit & self.crowded[slots])
        if len(again) and len(self.others):
            i = np.searchsorted(self.other_codes, codes[again]).clip(0, len(self.others) - 1)
            found[again] = np.where(self.other_codes[i] == codes[again], self.others[i], -1)
        return found

    def merge(self, symbols: np.ndarray, offsets: np.ndarray,
              skip: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray] | None = None,
              ) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all words after their merges, and the words' new offsets.
        Word i has ``symbols[offsets[i]:offsets[i + 1]]``.  ``skip(word index,
        start, pair index)`` tells which candidate merges are left out."""
        lengths = np.diff(offsets)
        left = np.zeros(len(symbols), bool)  # the symbols that remain
        out = np.empty(len(symbols), np.int32)
        order = np.argsort(lengths, kind="stable")
        sizes, firsts = np.unique(lengths[order], return_index=True)
        for size, first, end in zip(sizes.tolist(), firsts, [*firsts[1:], len(order)]):
            if not size:
                continue
            step = max(1, MATRIX_CELLS // size)
            for start in range(first, end, step):
                rows = order[start:min(end, start + step)]
                if size > LONG_WORD:
                    for i in rows:
                        self._put(out, left, offsets[[i]], self._merge_long(
                            symbols[offsets[i]:offsets[i + 1]], i, skip)[None, :])
                else:  # rows of one length, so that a matrix has no padding
                    self._merge_rows(symbols[offsets[rows][:, None] + np.arange(size)].astype(np.int32),
                                     rows, offsets, out, left, skip)
        return out[left], np.concatenate([[0], np.cumsum(left)])[offsets]

    @staticmethod
    def _put(out, left, starts, symbols) -> None:
        at = starts[:, None] + np.arange(symbols.shape[1])
        out[at] = symbols
        left[at] = True

    def _ranks(self, rows, starts, left, right, skip) -> np.ndarray:
        """Rank of each candidate pair, NONE where nothing merges."""
        found = self.find(left, right)
        ranks = np.where(found >= 0, self.ranks[found], NONE)
        if skip is not None:
            ranks[(found >= 0) & skip(rows, starts, found)] = NONE
        return ranks

    def _merge_rows(self, symbols, rows, offsets, out, left, skip) -> None:
        n = symbols.shape[1]
        if n < 2:
            self._put(out, left, offsets[rows], symbols)
            return
        starts = np.broadcast_to(np.arange(n, dtype=np.int32), symbols.shape).copy()
        ranks = self._ranks(np.repeat(rows, n - 1), starts[:, :-1].ravel(), symbols[:, :-1].ravel(),
                            symbols[:, 1:].ravel(), skip).reshape(len(rows), n - 1)
        while True:
            every = np.arange(len(rows))
            best = ranks.argmin(axis=1)
            active = ranks[every, best] != NONE
            if not active.all():
                self._put(out, left, offsets[rows[~active]], symbols[~active])
                if not active.any():
                    return
                rows, best = rows[active], best[active]
                symbols, starts, ranks = symbols[active], starts[active], ranks[active]
                every = every[:len(rows)]
            width = symbols.shape[1]
            symbols[every, best] = self.merged[self.find(symbols[every, best], symbols[every, best + 1])]
            keep = np.ones(symbols.shape, bool)
            keep[every, best + 1] = False
            symbols = symbols[keep].reshape(-1, width - 1)
            if width == 2:
                self._put(out, left, offsets[rows], symbols)
                return
            starts = starts[keep].reshape(-1, width - 1)
            keep = np.ones(ranks.shape, bool)
            keep[every, best] = False
            ranks = ranks[keep].reshape(-1, width - 2)
            for has, at in ((best > 0, best - 1), (best < width - 2, best)):
                has = np.flatnonzero(has)
                at = at[has]
                ranks[has, at] = self._ranks(rows[has], starts[has, at], symbols[has, at],
                                             symbols[has, at + 1], skip)

    def _merge_long(self, word: np.ndarray, row: int, skip) -> np.ndarray:
        """The same from an agenda: candidates wait in a heap by (rank, start)."""
        symbols = word.astype(np.int32)
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        live = [True] * n
        agenda: list[tuple[int, int, int, int]] = []

        def propose(starts: list[int]) -> None:
            at = np.array(starts, np.int64)
            left, right = symbols[at], symbols[[after[i] for i in starts]]
            ranks = self._ranks(np.full(len(at), row), at.astype(np.int32), left, right, skip)
            for i, a, b, r in zip(starts, left.tolist(), right.tolist(), ranks.tolist()):
                if r != NONE:
                    heapq.heappush(agenda, (r, i, a, b))

        if n > 1:
            propose(list(range(n - 1)))
        while agenda:
            _, i, a, b = heapq.heappop(agenda)
            j = after[i]
            if not live[i] or j >= n or symbols[i] != a or symbols[j] != b:
                continue
            symbols[i] = self.merged[self.find(symbols[i:i + 1], symbols[j:j + 1])[0]]
            live[j] = False
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            near = [x for x in (before[i], i) if x >= 0 and after[x] < n]
            if near:
                propose(near)
        return symbols[np.array(live, bool)]
