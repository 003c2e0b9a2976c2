"""Near-duplicate documents through a forest of sorted MinHash signatures.

Every distinct shingle set gets one MinHash signature per tree of the forest.
Within a tree the sets are sorted by signature, so the sets that share the
longest signature prefix with one another stand next to each other: in a crowded
region neighbours agree on many hashes, in a sparse one on few, and no fixed
bucket depth has to be chosen. Neighbours are candidates. Those whose signatures
agree far too seldom are dropped; the others are confirmed on the full shingle
sets.

In a region with more sets than a row has neighbours, most of them are never next to
each other. There each set is also compared with the most central ones, which joins
the variants of a text to it. What is still in another group then is compared by
signature with all others, and on the full sets with the most similar one, until no
two groups join any more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.components import components
from podium.llm.words import batches, mix, shingle_set, split_words
from podium.session import ensure_checkpoint_dir

TREES = 20
DEPTH = 6
NEIGHBOURS = 3
MIN_PREFIX = 1
#: Central sets of each crowded run that all others of the run are compared with.
LEADERS = 4
#: Percent of a set's runs that must be crowded for it to have partners it hasn't met. Similar sets share the
#: first hash in three of four trees; in less than 30 percent of 20 trees only one pair in 200,000 does.
CROWDED_PERCENT = 30
#: Runs of a set, the largest first, in which partners from other groups are sought: a similar set is in none of five in one of 1000 cases.
SEARCHED_RUNS = 5
BLOCK = 4096
#: Standard errors that a pair's estimated similarity may lie below the wanted one.
MARGIN = 5.0


def _seeds(trees: int, depth: int) -> np.ndarray:
    return np.random.default_rng(23).integers(1, 1 << 63, trees * depth, dtype=np.uint64) | np.uint64(1)


def _describe(parts: Iterator[pa.RecordBatch], trees: int, depth: int) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint and signature of each text's shingle set."""
    seeds = _seeds(trees, depth)
    for part in batches(parts):
        words = split_words(part.column("text").to_pylist())
        n, f, g, signatures, briefs = [], [], [], [], []
        for i in range(part.num_rows):
            found = shingle_set(words.hashes[words.bounds[i]:words.bounds[i + 1]])
            n.append(len(found))
            f.append(int(found.sum(dtype=np.uint64)))
            g.append(int(mix(found).sum(dtype=np.uint64)))
            low = np.full(len(seeds), np.iinfo(np.uint32).max, np.uint32)
            for k in range(0, len(found), 4096):
                hashed = (found[k:k + 4096, None] * seeds) >> np.uint64(32)
                low = np.minimum(low, hashed.min(axis=0).astype(np.uint32))
            signatures.append(low.astype(">u4").tobytes() if len(found) else None)
            briefs.append(low.astype(np.uint8).tobytes() if len(found) else None)
        yield pa.RecordBatch.from_arrays([
            part.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()),
            pa.array(np.array(f, np.uint64).view(np.int64)), pa.array(np.array(g, np.uint64).view(np.int64)),
            pa.array(signatures, pa.binary()), pa.array(briefs, pa.binary())],
            names=["doc_id", "n_shingles", "f", "g", "signature", "brief"])


def _neighbours(parts: Iterator[pa.RecordBatch], width: int, prefix: int) -> Iterator[pa.RecordBatch]:
    """Pairs of ids at most ``width`` rows apart in a sorted tree that share ``prefix`` hashes.

    ``edge`` marks the first and last rows of a partition, whose neighbours may
    stand in the next one; they come out as pairs of an id with itself.
    """
    names = ["u", "v", "tree", "place"]
    kept: list[tuple] = []
    first: list[tuple] = []
    for part in parts:
        rows = list(zip(*(part.column(c).to_pylist() for c in ("tree", "place", "id"))))
        first += rows[:width - len(first)] if len(first) < width else []
        found = _pairs(kept + rows, width, prefix, len(kept))
        kept = (kept + rows)[-width:]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*found) if found else [[]] * 2, (pa.int64(), pa.int64()))]
            + [pa.nulls(len(found), pa.int32()), pa.nulls(len(found), pa.binary())], names=names)
    edge = list(dict.fromkeys(first + kept))
    yield pa.RecordBatch.from_arrays([
        pa.array([r[2] for r in edge], pa.int64()), pa.array([r[2] for r in edge], pa.int64()),
        pa.array([r[0] for r in edge], pa.int32()),
        pa.array([r[1] for r in edge], pa.binary())], names=names)


def _pairs(rows: list[tuple], width: int, prefix: int, start: int = 0) -> list[tuple[int, int]]:
    found = []
    for i in range(max(start, 1), len(rows)):
        tree, place, node = rows[i]
        for other_tree, other, mate in rows[max(0, i - width):i]:
            if tree == other_tree and place[:4 * prefix] == other[:4 * prefix] and node != mate:
                found.append((max(node, mate), min(node, mate)))
    return found


def forest_candidates(signatures: DataFrame, trees: int = TREES, depth: int = DEPTH, width: int = NEIGHBOURS,
                      prefix: int = MIN_PREFIX) -> DataFrame:
    """Candidate pairs (u > v): neighbours in any sorted order of (id, signature).

    The orders are range-partitioned by tree and signature, so equal signatures
    spread over partitions; neighbours across a partition border are paired from
    the few border rows.
    """
    per = 4 * depth
    rows = signatures.select("id", F.posexplode(F.array(*[
        F.expr(f"substring(signature, {1 + k * per}, {per})") for k in range(trees)])).alias("tree", "place"))
    ordered = rows.repartitionByRange("tree", "place", "id").sortWithinPartitions("tree", "place", "id")
    found = ordered.mapInArrow(partial(_neighbours, width=width, prefix=prefix),
                               "u long, v long, tree int, place binary").checkpoint()
    border = found.where("tree is not null").select("tree", "place", F.col("u").alias("id"))
    across = border.repartition("tree").sortWithinPartitions("tree", "place", "id").mapInArrow(
        partial(_neighbours, width=width, prefix=prefix), "u long, v long, tree int, place binary")
    return found.union(across).where("tree is null").select("u", "v").distinct()


def crowded_sets(sets: DataFrame, trees: int, depth: int, width: int) -> DataFrame:
    """The runs of equal first hashes of every set that has too many neighbours in many trees, the largest first: id, brief, place, tree, run."""
    first = F.array(*[F.expr(f"substring(signature, {1 + 4 * depth * k}, 4)") for k in range(trees)])
    runs = sets.select("id", F.posexplode(first).alias("tree", "run"))
    sizes = runs.groupBy("tree", "run").agg(F.count("*").alias("n"))
    crowded = runs.join(sizes.where(F.col("n") > width + 1), ["tree", "run"]).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("n", "tree", "run")), asc=False).alias("runs")).where(100 * F.size("runs") >= CROWDED_PERCENT * trees)
    return sets.select("id", "brief").join(crowded, "id").select("id", "brief", F.posexplode("runs").alias("place", "r")).select(
        "id", "brief", "place", "r.tree", "r.run").checkpoint()


def leader_candidates(crowd: DataFrame) -> DataFrame:
    """Pairs (u > v) of each crowded set with the most central ones of its runs.

    A set is central if many others share its hashes, as with a text that all the others are variants of.
    """
    hashes = crowd.where("place = 0").select("id", F.posexplode(F.transform(F.sequence(F.lit(1), F.length("brief")), lambda i: F.substring("brief", i, F.lit(1)))).alias("at", "hash"))
    shared = hashes.join(hashes.groupBy("at", "hash").agg(F.count("*").alias("n")), ["at", "hash"])
    runs = crowd.select("id", "tree", "run").join(shared.groupBy("id").agg(F.sum("n").alias("centre")), "id")
    order = Window.partitionBy("tree", "run").orderBy(F.desc("centre"), "id")
    leaders = runs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= LEADERS).select("tree", "run", F.col("id").alias("leader"))
    return runs.join(leaders, ["tree", "run"]).where("id <> leader").select(
        F.greatest("id", "leader").alias("u"), F.least("id", "leader").alias("v")).distinct()


def unseen_candidates(crowd: DataFrame, roots: DataFrame, least: float) -> DataFrame:
    """Pairs (u > v, votes) of crowded sets with the most similar one of another component, if it can be similar enough.

    In every run, the sets outside its largest component are compared with all
    others, in blocks, by their signatures.
    """
    placed = crowd.where(F.col("place") < SEARCHED_RUNS).join(roots, crowd.id == roots.node, "left").select("id", "brief", "tree", "run", F.coalesce("root", "id").alias("root"))
    sizes = placed.groupBy("tree", "run", "root").agg(F.count("*").alias("n")).groupBy("tree", "run").agg(
        F.max_by("root", "n").alias("largest"), F.sum("n").alias("n"), F.count("*").alias("groups")).where("groups > 1").drop("groups")
    rows = placed.join(sizes, ["tree", "run"])

    def blocks(rows: DataFrame, side: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK))
        return rows.groupBy("tree", "run", block.alias(f"block_{side}")).agg(F.collect_list(F.struct("id", "root", "brief")).alias(side))

    pairs = blocks(rows.where("root <> largest"), "a").join(blocks(rows, "b"), ["tree", "run"]).select("a", "b")
    return pairs.mapInArrow(partial(_alike, least=least), "u long, v long, votes double").distinct()


def _alike(parts: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for part in batches(parts, 1):
        (ids_a, roots_a, a), (ids_b, roots_b, b) = (
            (ids.to_numpy(), roots.to_numpy(), np.frombuffer(b"".join(briefs.to_pylist()), np.uint8).reshape(len(ids), -1))
            for ids, roots, briefs in (part.column(side).flatten().flatten() for side in "ab"))
        votes = [np.where(roots_b != root, np.count_nonzero(row == b, axis=1), 0) for row, root in zip(a, roots_a)]
        best, most = np.array([v.argmax() for v in votes], int), np.array([v.max() for v in votes]) / a.shape[1]
        u, v = ids_a, ids_b[best]
        yield pa.RecordBatch.from_arrays([pa.array(np.maximum(u, v)), pa.array(np.minimum(u, v)), pa.array(most)],
                                         names=["u", "v", "votes"]).filter(pa.array(most >= least))


def least_share(percent: int, hashes: int) -> float:
    """The share of equal hashes below which a pair can't be similar enough."""
    wanted = percent / 100
    return wanted - MARGIN * (wanted * (1 - wanted) / hashes) ** 0.5


def _likely(parts: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree in at least ``least`` of their hashes, with that share."""
    for part in batches(parts, 4096):
        a, b = (np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint8).reshape(part.num_rows, -1) for c in ("brief_u", "brief_v"))
        share = (a == b).mean(axis=1)
        yield pa.RecordBatch.from_arrays([part.column("u"), part.column("v"), pa.array(share)], names=["u", "v", "votes"]).filter(
            pa.array(share >= least))


def likely_pairs(candidates: DataFrame, sets: DataFrame, percent: int, hashes: int) -> DataFrame:
    """Candidates (u, v) that can be similar enough, as (u, v, votes).

    ``sets`` has (id, brief), one byte of each of the ``hashes`` MinHash values.
    """
    least = least_share(percent, hashes)
    for side in ("u", "v"):
        candidates = candidates.join(sets.select(F.col("id").alias(side), F.col("brief").alias(f"brief_{side}")), side)
    return candidates.mapInArrow(partial(_likely, least=least), "u long, v long, votes double")


def _confirm(parts: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for part in batches(parts):
        a = split_words(part.column("text_u").to_pylist())
        b = split_words(part.column("text_v").to_pylist())
        linked = []
        for i in range(part.num_rows):
            x = shingle_set(a.hashes[a.bounds[i]:a.bounds[i + 1]])
            y = shingle_set(b.hashes[b.bounds[i]:b.bounds[i + 1]])
            both = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * both >= percent * (len(x) + len(y) - both))
        yield pa.RecordBatch.from_arrays([part.column("u"), part.column("v")], names=["u", "v"]).filter(
            pa.array(linked, pa.bool_()))


def near_duplicates(docs: DataFrame, percent: int = 75, trees: int = TREES, depth: int = DEPTH,
                    width: int = NEIGHBOURS) -> DataFrame:
    """Group documents whose word-shingle sets overlap by at least ``percent`` of their union.

    Returns one row per row of ``docs`` (doc_id, text; other columns are not
    read): doc_id, n_shingles, component_id (smallest doc_id reachable over such
    links, itself included) and kept (doc_id = component_id).

    A text that is null or has no word has no shingle, is linked with nothing and
    is kept. Rows that repeat a doc_id share one component and verdict. A row
    without doc_id is never a representative: it joins the group of equal texts
    if one of them has an id, else it is kept with a null component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = source.mapInArrow(partial(_describe, trees=trees, depth=depth),
                                  "doc_id long, n_shingles long, f long, g long, signature binary, brief binary").checkpoint()
    same = ["n_shingles", "f", "g"]
    sets = (described.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
            .agg(F.min("doc_id").alias("id"), F.min("signature").alias("signature"), F.min("brief").alias("brief")).checkpoint())
    crowd = crowded_sets(sets, trees, depth, width)
    candidates = forest_candidates(sets.select("id", "signature"), trees, depth, width).union(leader_candidates(crowd)).distinct()
    candidates = likely_pairs(candidates, sets, percent, trees * depth)
    confirm = partial(_confirm, percent=percent)
    roots = confirmed_components(candidates, source, confirm)
    joined = not crowd.isEmpty()
    while joined:
        unseen = unseen_candidates(crowd, roots, least_share(percent, trees * depth))
        more = confirmed_components(unseen, source, confirm)
        joined = not more.isEmpty()
        roots = components(roots.union(more).toDF("u", "v")) if joined else roots
    groups = (sets.join(roots, sets.id == roots.node, "left")
              .select(*same, F.coalesce("root", "id").alias("component")))
    return (described.drop("signature", "brief").join(groups, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id <=> component_id")))


def confirmed_components(candidates: DataFrame, texts: DataFrame, confirm: Callable) -> DataFrame:
    """Components of the candidate pairs (u, v, votes) that ``confirm`` accepts, as (node, root).

    First only the most promising partner of every node is compared. That joins
    most of a large group of copies, and pairs within one component need no
    further comparison; all pairs between different components are then compared.
    """
    candidates = candidates.checkpoint()
    named = candidates.select("u").union(candidates.select("v")).distinct()
    texts = texts.join(named, texts.doc_id == named.u, "left_semi").groupBy("doc_id").agg(F.max("text").alias("text")).checkpoint()
    best = candidates.groupBy("u").agg(F.max_by("v", F.struct("votes", -F.col("v"))).alias("v"))
    links = _compare(best, texts, confirm).checkpoint()
    roots = components(links)
    left = candidates.join(best.withColumn("seen", F.lit(True)), ["u", "v"], "left").where("seen is null")
    for side in ("u", "v"):
        left = left.join(roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")), side, "left")
    left = left.where("coalesce(root_u, u) <> coalesce(root_v, v)").select("u", "v")
    more = _compare(left, texts, confirm)
    return components(roots.select(F.col("node").alias("u"), F.col("root").alias("v")).union(more))


def _compare(pairs: DataFrame, texts: DataFrame, confirm: Callable) -> DataFrame:
    for side in ("u", "v"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.mapInArrow(confirm, "u long, v long")
