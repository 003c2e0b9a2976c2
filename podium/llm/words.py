"""Words and word shingles of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than space and ``\\t \\n \\v \\f \\r`` in
the UTF-8 text, so no other white space splits words. Words are represented by
64-bit hashes that are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SHINGLE = 5

WORD = np.ones(256, dtype=bool)
WORD[[9, 10, 11, 12, 13, 32]] = False
LETTERS = np.zeros(256, dtype=bool)
LETTERS[ord("A"):ord("Z") + 1] = LETTERS[ord("a"):ord("z") + 1] = LETTERS[128:] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BLOCK = 1 << 17


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, at least n of them."""
    if len(_tables[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _tables[i] = np.cumprod(steps, dtype=np.uint64)
    return _tables


@dataclass
class Words:
    """Words of consecutive texts.

    Text i is ``data[offsets[i]:offsets[i + 1]]`` with one newline after it; its
    words are ``bounds[i]:bounds[i + 1]`` of the byte spans and hashes.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def split_words(texts: list[str | None], lower: bool = True, inside: np.ndarray = WORD) -> Words:
    """Split texts into words; a missing text has none.

    ``lower`` folds A-Z only; ``inside`` says for each byte whether it can be part of a word.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    joined = b"\n".join(parts) + b"\n"
    data = np.frombuffer(joined.translate(LOWER) if lower else joined, np.uint8)
    inside = inside[data]
    flips = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        flips = np.concatenate(([0], flips))
    start, end = flips[::2], flips[1::2]
    offsets = np.concatenate(([0], np.cumsum([len(p) + 1 for p in parts])))
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), hash_spans(data, start, end))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; the spans are in order and don't overlap."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        origin = start[i]
        j = max(i + 1, int(np.searchsorted(end, origin + _BLOCK, side="right")))
        n = int(end[j - 1] - origin)
        power, inverse = _powers(max(n + 1, _BLOCK + 1))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODE[data[origin:origin + n]] * power[:n], out=sums[1:])
        at = start[i:j] - origin
        out[i:j] = (sums[end[i:j] - origin] - sums[at]) * inverse[at]
        i = j
    return mix(out)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += hashes[k:k + n] * _PLACE[k]
    return mix(total)


def shingle_set(hashes: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct shingles of one text; a shorter text is a single shingle, no words are none."""
    if 0 < len(hashes) < size:
        return windows(hashes, len(hashes))
    found = np.sort(windows(hashes, size))
    return found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found


def batches(parts: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices small enough for the arrays of their words to fit in memory."""
    for part in parts:
        for i in range(0, part.num_rows, rows):
            yield part.slice(i, rows)
