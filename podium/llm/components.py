"""Connected components over links that may form long chains or huge stars."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Links that one task can join in memory, at 16 bytes each.
TASK_LINKS = 2_000_000


def _contract(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the links of a partition by links to the smallest id they connect, TASK_LINKS at a time."""
    held, size = [], 0
    for part in parts:
        held.append(part[["u", "v"]].to_numpy())
        size += len(part)
        if size >= TASK_LINKS:
            yield _roots(np.concatenate(held))
            held, size = [], 0
    if held:
        yield _roots(np.concatenate(held))


def _roots(links: np.ndarray) -> pd.DataFrame:
    ids, at = np.unique(links.ravel(), return_inverse=True)
    a, b = at.reshape(-1, 2).T
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(ids))
    return pd.DataFrame({"u": ids[moved], "v": ids[root[moved]]})


def components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """Smallest id reachable from every linked id: (node, root), without nodes that are their own root.

    ``links`` has two long columns (u, v). Each round links every node's larger
    neighbours, then its smaller ones, to the smallest neighbour, so a chain
    shrinks by a constant factor a round. Minima are partially aggregated before
    the shuffle, and a node with very many links is an ordinary skewed join. Up to
    ``task_links`` links are joined by one task instead, with the same result.
    """
    edges = links.where("u <> v").select("u", "v").mapInPandas(_contract, "u long, v long").distinct().checkpoint()
    if edges.count() <= task_links:
        return edges.coalesce(1).mapInPandas(_contract, "u long, v long").toDF("node", "root").checkpoint()
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct().checkpoint()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        new = small.select("e.u", "e.v").where("u <> v").distinct().checkpoint()
        if new.count() == edges.count() and new.exceptAll(edges).isEmpty():
            return new.select(F.col("u").alias("node"), F.col("v").alias("root"))
        edges = new
