"""Prediction by partial matching over bytes, with a trie of contexts learned from a corpus.

A byte is predicted from the longest preceding context that the trie holds. If
that context never saw the byte, the model escapes to the next shorter context,
leaving out the bytes that the longer one already ruled out, down to a uniform
choice among bytes never seen. The trie doesn't change while scoring, so each
node's share after exclusion is worked out once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

ORDER = 5
PAD = 10
_BLOCK = 1 << 19


class HashIndex:
    """Positions of unique 64-bit keys, by open addressing."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(4 * len(keys)).bit_length())
        self.slots = np.full(1 << self.bits, -1, np.int32)
        self.keys = np.zeros(1 << self.bits, np.uint64)
        waiting = np.arange(len(keys))
        slot = self._slot(keys)
        while len(waiting):
            free = self.slots[slot] < 0
            _, first = np.unique(np.where(free, slot, -1), return_index=True)
            first = first[free[first]]
            self.slots[slot[first]], self.keys[slot[first]] = waiting[first], keys[waiting[first]]
            rest = np.ones(len(waiting), bool)
            rest[first] = False
            waiting, slot = waiting[rest], (slot[rest] + 1) & (len(self.slots) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, -1 if absent."""
        slot = self._slot(keys)
        found = self.slots[slot]
        at = np.flatnonzero((self.keys[slot] != keys) & (found >= 0))
        slot = slot[at]
        while len(at):
            slot = (slot + 1) & (len(self.slots) - 1)
            found[at] = self.slots[slot]
            more = (self.keys[slot] != keys[at]) & (self.slots[slot] >= 0)
            at, slot = at[more], slot[more]
        return found


def context_codes(data: np.ndarray, order: int = ORDER) -> np.ndarray:
    """For each byte from position ``order`` on, its context and itself as one integer."""
    codes = np.zeros(len(data) - order, np.uint64)
    for k in range(order + 1):
        codes = (codes << np.uint64(8)) | data[k:len(data) - order + k]
    return codes


def low_bytes(codes: np.ndarray, n: int) -> np.ndarray:
    return codes & np.uint64((1 << 8 * n) - 1)


class ByteModel:
    """Log10 probabilities of bytes after their contexts."""

    def __init__(self, counts: Callable[[int], tuple[np.ndarray, np.ndarray]], order: int = ORDER):
        """``counts(k)`` gives codes and counts of k context bytes and the byte after them.

        Whatever counts(k) holds, counts(k - 1) must hold without its first byte.
        """
        self.order, self.symbols, self.share, self.contexts = order, [], [], []
        self.total, self.escape, self.rest, self.rest_escape = [], [], [], []
        shorter = None
        for k in range(order + 1):
            codes, n = counts(k)
            at = np.argsort(codes)
            codes, n = codes[at].astype(np.uint64), n[at].astype(float)
            context, first, own = np.unique(codes >> np.uint64(8), return_index=True, return_inverse=True)
            add = (lambda x: np.add.reduceat(x, first)) if len(codes) else (lambda x: np.zeros(0))
            seen, kinds = add(n), add(np.ones(len(n)))
            index = HashIndex(codes)
            if shorter:
                ruled_out = add(shorter["n"][shorter["index"].find(low_bytes(codes, k))])
                below = shorter["contexts"].find(low_bytes(context, k - 1))
                rest_kinds = shorter["kinds"][below] - kinds
                rest = shorter["seen"][below] - ruled_out
            else:
                rest_kinds, rest = np.ones(len(context)), 256 - kinds
            with np.errstate(divide="ignore"):
                self.symbols.append(index)
                self.share.append(np.log10(n - 0.5))
                self.total.append(np.log10(seen))
                self.escape.append(np.log10(kinds / 2))
                self.rest.append(np.where(rest_kinds > 0, np.log10(np.maximum(rest, 1)), 0))
                self.rest_escape.append(np.where(rest_kinds > 0, np.log10(np.maximum(rest_kinds, 1) / 2), 0))
            shorter = {"n": n, "index": index, "contexts": HashIndex(context), "seen": seen, "kinds": kinds}
            self.contexts.append(shorter["contexts"])
        self.best = self.share[order] - self.total[order][own]

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each code after the others."""
        at = self.symbols[self.order].find(codes)
        out = np.zeros(len(codes))
        hit = at >= 0
        out[hit] = self.best[at[hit]]
        open_ = np.flatnonzero(~hit)
        above = np.full(len(open_), -1)
        for k in range(self.order, -1, -1):
            code = low_bytes(codes[open_], k + 1)
            context = self.contexts[k].find(code >> np.uint64(8))
            symbol = np.where(context >= 0, self.symbols[k].find(code), -1)
            fresh, lower = (context >= 0) & (above < 0), above >= 0
            size, escape = np.zeros(len(open_)), np.zeros(len(open_))
            size[fresh], escape[fresh] = self.total[k][context[fresh]], self.escape[k][context[fresh]]
            if k < self.order:
                size[lower], escape[lower] = self.rest[k + 1][above[lower]], self.rest_escape[k + 1][above[lower]]
            seen = symbol >= 0
            out[open_[seen]] += self.share[k][symbol[seen]] - size[seen]
            out[open_[~seen]] += (escape - size)[~seen]
            open_, above = open_[~seen], context[~seen]
        out[open_] -= np.where(above >= 0, self.rest[0][above] if len(self.rest[0]) else 0, np.log10(256))
        return out

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log10 probability of each part ``data[offsets[i]:offsets[i + 1]]``, whose first ``order`` bytes are padding."""
        total = np.zeros(len(offsets) - 1)
        for k in range(self.order, len(data), _BLOCK):
            end = min(k + _BLOCK, len(data))
            place = np.arange(k, end)
            owner = np.searchsorted(offsets, place, side="right") - 1
            real = place - offsets[owner] >= self.order
            value = self.log10(context_codes(data[k - self.order:end], self.order)[real])
            total += np.bincount(owner[real], value, len(total))
        return total
