"""Benchmark items that documents hold, also with words changed, added or missing.

A random walk over the words of a text (the CGK embedding) turns a few edits into
a few differing positions: at every step one word is written out, and a random
bit that depends on the step and the word says whether to move on. Equal words at
a few sampled steps make one bucket of a locality-sensitive hash; several walks
and samples together reach the wanted recall. Each meeting of a document's
item-sized window and an item is confirmed by the exact edit distance between the
item and the text from there on, which may end some words before or after the window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.words import LETTERS, batches, mix, split_words, windows

MIN_WORDS = 8
MAX_EDITS = 0.15
WALKS = 8
SAMPLES = 6
STEPS_PER_KEY = 4
BLOCK_CHARS = 16_000_000
WALK_CELLS = 4_000_000

_NAMED = LETTERS.copy()
_NAMED[ord("0"):ord("9") + 1] = True


@dataclass(frozen=True)
class Items:
    """Benchmark items as word hashes, their word pairs, in all and by length of item, and the buckets: sorted keys and the items they hold."""

    ids: list[int]
    words: list[np.ndarray]
    pairs: np.ndarray
    pairs_of: dict[int, np.ndarray]
    keys: np.ndarray
    owners: np.ndarray
    max_edits: float


def walk_keys(words: np.ndarray, start: np.ndarray, end: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Bucket keys of the windows ``words[start:end]``, one row per window and one column per walk and sample.

    ``size`` is the length of the items that a window is compared with; only
    windows and items of one size can share a key.
    """
    rng = np.random.default_rng(5)
    keys = np.empty((len(start), WALKS * SAMPLES), np.uint64)
    steps = 2 * int(size.max(initial=1))
    rows = np.arange(len(start))
    for walk in range(WALKS):
        sampled = rng.random((SAMPLES, STEPS_PER_KEY))
        coin = mix(np.arange(steps, dtype=np.uint64) + np.uint64(walk << 32)) | np.uint64(1)
        path, at = np.zeros((steps, len(start)), np.uint64), start.copy()
        for step in range(steps):
            word = words[np.minimum(at, len(words) - 1)]
            word[at >= end] = 0
            path[step] = word
            at += (word * coin[step] >> np.uint64(63)).view(np.int64)
        for k in range(SAMPLES):
            column = walk * SAMPLES + k
            key = size.astype(np.uint64) * np.uint64(WALKS * SAMPLES) + np.uint64(column)
            for part in sampled[k]:
                key = mix(key) ^ path[(part * 2 * size).astype(np.int64), rows]
            keys[:, column] = mix(key)
    return keys


def _edits_by_length(a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray | None:
    """Edits between ``a`` and the first 0, 1, 2, ... words of ``b``, or None if all are over ``most``."""
    place = np.arange(len(b) + 1)
    row = place.copy()
    for i, word in enumerate(a, 1):
        new = np.minimum(row[1:] + 1, row[:-1] + (b != word))
        new = np.concatenate(([i], new))
        row = np.minimum.accumulate(new - place) + place
        if row.min() > most:
            return None
    return row


def edit_distance(a: np.ndarray, b: np.ndarray, most: int) -> int:
    """Edits between two word sequences, or ``most`` + 1 if there are more."""
    row = _edits_by_length(a, b, most) if abs(len(a) - len(b)) <= most else None
    return most + 1 if row is None else int(min(row[-1], most + 1))


def closest_start(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int]:
    """Fewest edits between ``item`` and a start of ``text``, and the length of that start; ``most`` + 1 edits if there are more.

    Of equally close starts the one nearest to the item's length is taken.
    """
    row = _edits_by_length(item, text, most)
    if row is None:
        return most + 1, 0
    length = min(range(len(row)), key=lambda n: (row[n], abs(n - len(item))))
    return int(row[length]), length


def prepare_items(rows: pd.DataFrame, max_edits: float = MAX_EDITS) -> Items:
    """Hash the items (item_id, text); equal texts stay separate items."""
    w = split_words(rows["text"].tolist(), inside=_NAMED)
    parts = [w.hashes[a:b] for a, b in zip(w.bounds[:-1], w.bounds[1:])]
    size = np.diff(w.bounds)
    keys = walk_keys(w.hashes, w.bounds[:-1], w.bounds[1:], size)
    order = np.argsort(keys.ravel(), kind="stable")
    pairs = {int(n): np.unique(np.concatenate([windows(x, 2) for x in parts if len(x) == n])) for n in np.unique(size)}
    return Items(rows["item_id"].tolist(), parts, np.unique(np.concatenate(list(pairs.values()))), pairs, keys.ravel()[order], order // keys.shape[1], max_edits)


def _candidates(hashes: np.ndarray, bounds: np.ndarray, items: Items) -> set[tuple[int, int, int]]:
    """Windows (start, end) and items that share a bucket.

    An edit changes at most two pairs of successive words, so a window within the
    allowed edits of an item has all but twice as many pairs in common with it.
    Windows with fewer pairs from items of their size are left out beforehand.
    """
    found: set[tuple[int, int, int]] = set()
    stop = np.repeat(bounds[1:], np.diff(bounds))
    pairs = windows(hashes, 2)
    known = items.pairs[np.minimum(np.searchsorted(items.pairs, pairs), len(items.pairs) - 1)] == pairs
    hits = np.flatnonzero(known)
    starts, sizes = [], []
    for size, own in items.pairs_of.items():
        allowed = int(size * items.max_edits)
        at = hits[np.isin(pairs[hits], own)]
        reach = np.minimum(2 * allowed + 1, np.diff(at, prepend=-1))
        start = np.arange(reach.sum()) - np.repeat(np.cumsum(reach) - 1 - at, reach)
        last = np.minimum(start + size, stop[start]) - 1
        start = start[np.searchsorted(at, last) - np.searchsorted(at, start) >= size - 1 - 2 * allowed]
        starts.append(start), sizes.append(np.full(len(start), size))
    starts, sizes = np.concatenate(starts), np.concatenate(sizes)
    rows = max(1, WALK_CELLS // (2 * max(items.pairs_of)))
    for k in range(0, len(starts), rows):
        start, size = starts[k:k + rows], sizes[k:k + rows]
        end = np.minimum(start + size, stop[start])
        mine = walk_keys(hashes, start, end, size)
        low, high = np.searchsorted(items.keys, mine), np.searchsorted(items.keys, mine, side="right")
        for i, j in zip(*np.nonzero(high > low)):
            found.update((int(start[i]), int(end[i]), int(x)) for x in items.owners[low[i, j]:high[i, j]])
    return found


_RESULT = "doc_id long, item_id long, first_word int, end_word int, edits int"


def _search(parts: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    items: Items = shared.value
    for part in batches(parts, 1024):
        w = split_words(part.column("text").to_pylist(), inside=_NAMED)
        ids = part.column("doc_id").to_pylist()
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        found = sorted(_candidates(w.hashes, w.bounds, items)) if len(w.hashes) else []
        for start, end, item in sorted(found, key=lambda c: not np.array_equal(items.words[c[2]], w.hashes[c[0]:c[1]])):
            doc = int(np.searchsorted(w.bounds, start, side="right")) - 1
            most = int(len(items.words[item]) * items.max_edits)
            if best.get((doc, item), (1,))[0] == 0:
                continue
            stop = min(start + len(items.words[item]) + most, int(w.bounds[doc + 1]))
            edits, length = closest_start(items.words[item], w.hashes[start:stop], most)
            if edits <= most:
                first = int(start - w.bounds[doc])
                best[doc, item] = min(best.get((doc, item), (most + 1, 0, 0)), (edits, first, first + length))
        rows = [(ids[doc], items.ids[item], first, end, edits) for (doc, item), (edits, first, end) in sorted(best.items())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()))],
            names=[c.split()[0] for c in _RESULT.split(", ")])


def find_contamination(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents (doc_id, text) that hold an item of ``benchmark`` (item_id, text), with up to ``max_edits`` edits per word of it.

    Returns one row per document and item: doc_id, item_id, first_word and
    end_word of the best match (words from 0, end excluded) and its edits. Words
    are runs of letters and digits with A-Z lower-cased, so punctuation, capitals
    and line breaks don't matter.

    Items of under ``min_words`` words are too short to tell and are not searched,
    nor are null texts. Repeated rows are searched one by one. A large benchmark
    is searched in blocks of about BLOCK_CHARS characters, each small enough to
    be sent to every task.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null").select("item_id", "text").distinct().where(
        F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+")) >= min_words)
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_CHARS + 1
    found = spark.createDataFrame([], _RESULT)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toPandas()
        if len(rows):
            shared = spark.sparkContext.broadcast(prepare_items(rows, max_edits))
            found = found.union(docs.select("doc_id", "text").mapInArrow(partial(_search, shared=shared), _RESULT))
    return found
