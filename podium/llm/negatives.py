"""Hard negatives for contrastive training, through an inverted multi-index.

Vectors are cut into two halves, each with a codebook of its own, and a cell holds
the vectors with the same pair of nearest codewords. No vector of a cell can score
more than the sum of two bounds: for each half, the product with the codeword plus
the length of the half times the codeword's radius. For every anchor, the cells are
visited in order of that sum, by a heap over the two sorted lists of bounds. A search
asks for the best rows within a window of scores; the window is certified as soon as
it is full and no further cell can reach its lowest row. So results are exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.words import batches
from podium.session import ensure_checkpoint_dir

POSITIVES = 5
NEGATIVES = 5
SCALE = 256
#: About how many vectors the codebooks are trained on, chosen by a hash of their ids.
SAMPLE = 20_000
#: Rows that a cell should hold on average; larger cells are cut into blocks of about BLOCK rows.
CELL = 4096
BLOCK = 8192
MOST_CODEWORDS = 64
#: Rows that a first visit of the best cells should see, to learn which scores are worth looking for.
FIRST_ROWS = 4096
#: Largest size of a component after scaling; it keeps products exact.
LARGEST = 1 << 24
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62


def _matrix(packed: list[bytes] | bytes, rows: int) -> np.ndarray:
    return np.frombuffer(packed if isinstance(packed, bytes) else b"".join(packed), np.float32).reshape(rows, -1)


def _quantise(parts: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for part in parts:
        packed = []
        for x in part.column("vector").to_pylist():
            row = np.zeros(width, np.float32)
            row[:len(x)] = np.clip(np.floor(SCALE * np.array(x, np.float64)), -LARGEST, LARGEST)
            packed.append(row.tobytes())
        yield pa.RecordBatch.from_arrays([part.column("vec_id"), part.column("label"), pa.array(packed, pa.binary())], names=["vec_id", "label", "vector"])


def codebook(rows: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """At most ``size`` codewords by k-means, started from rows spread over the sample."""
    words = np.unique(rows[np.linspace(0, len(rows) - 1, min(size, len(rows))).astype(int)], axis=0)
    for _ in range(rounds):
        near = _nearest(rows, words)
        words = np.stack([rows[near == k].mean(axis=0) if (near == k).any() else words[k] for k in range(len(words))])
    return words


def _nearest(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmin((words ** 2).sum(axis=1) - 2 * rows @ words.T, axis=1)


def _assign(parts: Iterator[pa.RecordBatch], books: Broadcast) -> Iterator[pa.RecordBatch]:
    """The codeword of both halves of each vector, and the distance to it."""
    for part in parts:
        rows, codes, far = _matrix(part.column("vector").to_pylist(), part.num_rows), [], []
        for half, book in zip(_halves(rows), books.value):
            near = _nearest(half, book)
            codes.append(pa.array(near.astype(np.int32)))
            far.append(pa.array(np.linalg.norm(half - book[near], axis=1)))
        yield pa.RecordBatch.from_arrays([*part.columns, *codes, *far], names=[*part.schema.names, "a", "b", "far_a", "far_b"])


def _halves(rows: np.ndarray) -> list[np.ndarray]:
    return [h.astype(np.float64) for h in np.split(rows, [(rows.shape[1] + 1) // 2], axis=1)]


def best_cells(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Cells (bound, i, j) by falling a[i] + b[j], without forming all sums: the multi-sequence heap."""
    by_a, by_b = np.argsort(-a, kind="stable"), np.argsort(-b, kind="stable")
    a, b = a[by_a], b[by_b]
    heap = [(-(a[0] + b[0]), 0, 0)]
    while heap:
        bound, i, j = heappop(heap)
        yield -bound, int(by_a[i]), int(by_b[j])
        if j + 1 < len(b):
            heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))


@dataclass(frozen=True)
class Index:
    """Codebooks and radii of both halves, and for each cell its rows, its first block and its number of blocks."""

    books: list[np.ndarray]
    radii: list[np.ndarray]
    cells: dict[tuple[int, int], tuple[int, int, int]]

    def blocks_to_visit(self, halves: list[np.ndarray], least: int, first: bool) -> list[int]:
        """Blocks of the best cells for a first visit, or all others with a row that can score ``least`` or more."""
        # Half a point and the factor cover rounding, as scores are whole numbers.
        bounds = [book @ h + np.linalg.norm(h) * radius * (1 + 1e-9) + 0.5 for h, book, radius in zip(halves, self.books, self.radii)]
        found, seen = [], 0
        for bound, a, b in best_cells(*bounds):
            early = seen < FIRST_ROWS
            if bound < least or first and not early:
                break
            rows, start, blocks = self.cells.get((a, b), (0, 0, 0))
            seen += rows
            if first == early:
                found += range(start, start + blocks)
        return found


_VISITS = "block long, ids binary, labels binary, vectors binary, windows binary"


def _visit(parts: Iterator[pa.RecordBatch], index: Broadcast, first: bool) -> Iterator[pa.RecordBatch]:
    """For each block the queries that must see it: ids, labels, vectors, and windows as rows of (query, name, lowest, highest)."""
    for part in batches(parts, 4096):
        rows = _matrix(part.column("vector").to_pylist(), part.num_rows)
        ids, labels = (part.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("vec_id", "label"))
        windows = [[(w["name"], w["low"], w["high"]) for w in row] for row in part.column("windows").to_pylist()]
        visitors = defaultdict(list)
        for i, halves in enumerate(zip(*_halves(rows))):
            for block in index.value.blocks_to_visit(halves, min(low for _, low, _ in windows[i]), first):
                visitors[block].append(i)
        for block, at in visitors.items():
            wanted = np.array([(k, *w) for k, i in enumerate(at) for w in windows[i]], np.int64)
            yield pa.RecordBatch.from_pylist([{"block": block, "ids": ids[at].tobytes(), "labels": labels[at].tobytes(),
                                               "vectors": rows[at].tobytes(), "windows": wanted.tobytes()}],
                                             pa.schema([("block", pa.int64()), *((c, pa.binary()) for c in ("ids", "labels", "vectors", "windows"))]))


def _pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches(parts, 8):
        for block, rows in zip(part.column("block"), part.column("rows")):
            ids, labels, vectors = rows.values.flatten()
            yield pa.RecordBatch.from_arrays([
                pa.array([block.as_py()], pa.int64()), *(pa.array([c.to_numpy().astype(np.int64).tobytes()], pa.binary()) for c in (ids, labels)),
                pa.array([b"".join(vectors.to_pylist())], pa.binary())], names=["block", "row_ids", "row_labels", "row_vectors"])


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of whole-numbered vectors."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float64 if largest < 1 << 53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


_FOUND = "vec_id long, name long, found long, score long"


def _match(parts: Iterator[pa.RecordBatch], same_label: bool, most: int) -> Iterator[pa.RecordBatch]:
    """The best ``most`` rows of a block within each window of each query."""
    for part in parts:
        for row in part.to_pylist():
            ids, labels, row_ids, row_labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "row_ids", "row_labels"))
            queries, rows = _matrix(row["vectors"], len(ids)), _matrix(row["row_vectors"], len(row_ids))
            windows, out = np.frombuffer(row["windows"], np.int64).reshape(-1, 4), []
            for k in range(0, len(ids), 256):
                here = windows[(windows[:, 0] >= k) & (windows[:, 0] < k + 256)]
                score = scores(queries[k:k + 256], rows)
                fits = ((labels[k:k + 256, None] == row_labels) == same_label) & (ids[k:k + 256, None] != row_ids)
                best = np.where(fits, score, 2 * _LOWEST).max(axis=1, initial=2 * _LOWEST)
                for query, name, low, high in here[best[here[:, 0] - k] >= here[:, 2]]:
                    own = score[query - k]
                    at = np.flatnonzero(fits[query - k] & (own >= low) & (own <= high))
                    if len(at) > most:
                        at = at[own[at] >= np.partition(own[at], -most)[-most]]
                    at = at[np.lexsort((row_ids[at], -own[at]))[:most]]
                    out += [(ids[query], name, row_ids[i], own[i]) for i in at]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 4)], names=["vec_id", "name", "found", "score"])


class NegativeMiner:
    """An index over labelled vectors that finds the best rows of each query within windows of scores."""

    def __init__(self, rows: DataFrame, sample: int = SAMPLE):
        """``rows`` has vec_id, label and vector, packed."""
        spark = rows.sparkSession
        n = rows.count()
        taken = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(n, sample))) < sample).select("vector").toPandas()["vector"]
        if not len(taken):
            taken = rows.select("vector").limit(1).toPandas()["vector"]
        size = max(2, min(MOST_CODEWORDS, round((n / CELL) ** 0.5)))
        books = [codebook(h, size) for h in _halves(_matrix([bytes(x) for x in taken], len(taken)))]
        shared = spark.sparkContext.broadcast(books)
        assigned = rows.mapInArrow(lambda parts: _assign(parts, shared), "vec_id long, label int, vector binary, a int, b int, far_a double, far_b double").checkpoint()
        # At most one row for each pair of codewords.
        found = assigned.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("far_a").alias("far_a"), F.max("far_b").alias("far_b")).collect()
        radii = [np.array([max((r[f"far_{side}"] for r in found if r[side] == k), default=0.0) for k in range(len(book))])
                 for side, book in zip("ab", books)]
        cells, start = {}, 0
        for r in found:
            blocks = -(-r.n // BLOCK)
            cells[r.a, r.b] = (r.n, start, blocks)
            start += blocks
        self.index = spark.sparkContext.broadcast(Index(books, radii, cells))
        places = spark.createDataFrame([(*cell, start, blocks) for cell, (_, start, blocks) in cells.items()], "a int, b int, start long, blocks long")
        self.blocks = (assigned.join(F.broadcast(places), ["a", "b"])
                       .groupBy((F.col("start") + F.pmod(F.xxhash64("vec_id"), "blocks")).alias("block"))
                       .agg(F.collect_list(F.struct("vec_id", "label", "vector")).alias("rows"))
                       .mapInArrow(_pack, "block long, row_ids binary, row_labels binary, row_vectors binary").checkpoint())

    def search(self, queries: DataFrame, same_label: bool, most: int) -> DataFrame:
        """The best ``most`` rows within each window of each query: vec_id, name (of the window), found, score, rank.

        ``queries`` has vec_id, label, vector and windows, an array of (name, low, high).
        """
        early = self._round(queries, same_label, most, first=True).checkpoint()
        full = early.where(F.col("rank") == most).groupBy("vec_id").agg(F.map_from_entries(F.collect_list(F.struct("name", "score"))).alias("full"))
        raised = queries.join(full, "vec_id", "left").withColumn("windows", F.expr(
            "transform(windows, w -> struct(w.name as name, greatest(w.low, full[w.name]) as low, w.high as high))")).drop("full")
        return _ranked(early.drop("rank").union(self._round(raised, same_label, most, first=False).drop("rank")), most).checkpoint()

    def _round(self, queries: DataFrame, same_label: bool, most: int, first: bool) -> DataFrame:
        index = self.index
        visits = queries.select("vec_id", "label", "vector", "windows").mapInArrow(lambda parts: _visit(parts, index, first), _VISITS)
        return _ranked(visits.join(self.blocks, "block").mapInArrow(lambda parts: _match(parts, same_label, most), _FOUND), most)


def _ranked(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("vec_id", "name").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_negatives(rows: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = 80,
                   high: int = 100) -> DataFrame:
    """Rows of another label that score almost as high for an anchor as its positives do.

    ``rows`` has vec_id, label and embedding; other columns are not read. Components
    are scaled by 256 and rounded down; a score is the product of two such vectors.
    ``anchors`` says which rows are anchors. Their positives are the ``positives``
    best other rows of the same label. For each of them the result has the best
    ``negatives`` rows of other labels that score ``low`` to ``high`` percent of what
    it scores: anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score. Of equal scores the smaller vec_id comes first.

    Rows with a null id, label, vector or component, or one that isn't finite, take no
    part. A shorter vector is filled up with zeros, and components beyond 65,536 count
    as that. Rows that repeat a vec_id count once, the one with the greatest label and
    vector. Anchors without positives or negatives give no rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    usable = F.expr("vec_id is not null and label is not null and embedding is not null"
                    " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    single = (rows.where(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max(F.struct(F.col("label").cast("int").alias("label"), "embedding")).alias("r"))
              .select("vec_id", "r.label", F.col("r.embedding").alias("vector")).checkpoint())
    width = single.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return single.sparkSession.createDataFrame([], _RESULT)
    packed = single.mapInArrow(lambda parts: _quantise(parts, width), "vec_id long, label int, vector binary").checkpoint()
    miner = NegativeMiner(packed)
    queries = packed.where(anchors)
    everything = F.array(F.struct(F.lit(0).cast("long").alias("name"), F.lit(_LOWEST).alias("low"), F.lit(_HIGHEST).alias("high")))
    near = miner.search(queries.withColumn("windows", everything), True, positives)
    # Whole-numbered division that rounds down, and up by way of the negative number.
    windows = near.groupBy("vec_id").agg(F.collect_list(F.expr(
        f"struct(found as name, -((-{low} * score - pmod(-{low} * score, 100)) div 100) as low, ({high} * score - pmod({high} * score, 100)) div 100 as high)"
    )).alias("windows"))
    hard = miner.search(queries.join(windows, "vec_id"), False, negatives)
    chosen = near.select("vec_id", F.col("found").alias("name"), F.col("score").alias("positive_score"))
    return hard.join(chosen, ["vec_id", "name"]).select(
        F.col("vec_id").alias("anchor_id"), F.col("name").alias("positive_id"), "rank", F.col("found").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
