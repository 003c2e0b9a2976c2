"""Mixing documents to target weights over a tree of domains, languages and sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.session import ensure_checkpoint_dir

LEVELS = ("domain", "lang", "source")
MISSING = "none"
BUCKETS = 4096

Weights = Mapping[tuple[str, ...], float]


def _weight(path: list[str], weights: Weights) -> Column:
    """Weight of the node at ``path``; a node that isn't listed has weight 1."""
    cases = F.lit(1.0)
    for names, weight in weights.items():
        if len(names) == len(path):
            same = F.lit(True)
            for column, name in zip(path, names):
                same = same & (F.col(column) == name)
            cases = F.when(same, float(weight)).otherwise(cases)
    return cases


def budgets(leaves: DataFrame, levels: list[str], weights: Weights, total: float, max_epochs: int) -> DataFrame:
    """Tokens to take from every leaf: ``leaves`` (levels, tokens) with a column ``budget``.

    A node can give at most ``max_epochs`` times its tokens. Going down from the
    root, children share their parent's budget by weight; what a child can't give
    goes to its siblings by weight. A parent never gets more than its children
    can give together, so only what siblings can't cover moves further up.
    """
    nodes = leaves.groupBy(*levels).agg((F.sum("tokens") * max_epochs).cast("double").alias("room"))
    shares = None
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], levels[:depth - 1]
        level = nodes.groupBy(*path).agg(F.sum("room").alias("room")).withColumn("weight", _weight(path, weights))
        level = level.join(shares, parent) if parent else level.withColumn("given", F.lit(float(total)))
        siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        scarce_first = siblings.orderBy(F.expr("room / nullif(weight, 0)").asc_nulls_last(), F.col(path[-1]))
        earlier = F.coalesce(F.sum("room").over(scarce_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        later = F.sum("weight").over(scarce_first.rowsBetween(0, Window.unboundedFollowing))
        level = level.withColumn("full", (F.col("weight") > 0) & (F.col("room") * later <= F.col("weight") * (F.col("given") - earlier)))
        left = F.col("given") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(siblings)
        open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
        share = F.when(F.col("full"), F.col("room")).when(open_weight > 0, F.col("weight") * left / open_weight).otherwise(0.0)
        shares = level.select(*path, F.greatest(share, F.lit(0.0)).alias("given"))
    return leaves.join(shares.withColumnRenamed("given", "budget"), levels)


def mix_sources(docs: DataFrame, domain: Column, weights: Weights, total_tokens: int | None = None, max_epochs: int = 4,
                seed: int = 0) -> DataFrame:
    """Choose how often each document of ``docs`` (doc_id, text, lang, source) is used.

    ``domain`` is computed from the columns of ``docs``. ``weights`` maps paths
    such as ("prose",), ("prose", "en") and ("prose", "en", "src1") to weights
    among siblings. ``total_tokens`` (words) defaults to those of ``docs``.

    Returns doc_id, domain, lang, source, n_tokens and copies, for documents used
    at least once. A leaf gives whole epochs while its budget lasts; the rest
    comes from the start of the next epoch, whose order depends only on the seed,
    the epoch and the ids, up to the first document that doesn't fit.

    Missing domains, languages and sources form leaves named ``none``. Null or
    empty texts have no tokens and are left out, as are rows without doc_id; rows
    that repeat a doc_id count once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    levels = list(LEVELS)
    rows = (docs.where("doc_id is not null").select(
        "doc_id", domain.cast("string").alias("domain"), "lang", "source",
        F.regexp_count("text", F.lit(r"[^ \t-\r]+")).cast("long").alias("n_tokens"))
        .na.fill(MISSING, levels).where("n_tokens > 0")
        .groupBy("doc_id").agg(F.max(F.struct(*levels, "n_tokens")).alias("d")).select("doc_id", "d.*").checkpoint())
    leaves = rows.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens"))
    if total_tokens is None:
        total_tokens = rows.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    plan = budgets(leaves, levels, weights, total_tokens, max_epochs).select(
        *levels, F.floor((F.col("budget") + 0.5) / F.col("tokens")).alias("epochs"),
        (F.col("budget") + 0.5 - F.floor((F.col("budget") + 0.5) / F.col("tokens")) * F.col("tokens")).alias("rest"))
    placed = rows.join(plan, levels).withColumn("place", F.xxhash64(F.lit(seed), "epochs", "doc_id")).withColumn(
        "bucket", F.pmod(F.shiftright("place", 52), F.lit(BUCKETS)))
    sizes = placed.groupBy(*levels, "bucket").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.partitionBy(*levels).orderBy("bucket")) - F.col("size")
    known = placed.join(sizes.select(*levels, "bucket", "size", before.alias("before")), [*levels, "bucket"])
    cut = (F.col("before") <= F.col("rest")) & (F.col("before") + F.col("size") > F.col("rest"))
    within = F.sum("n_tokens").over(Window.partitionBy(*levels, "bucket").orderBy("place", "doc_id"))
    result = ["doc_id", *levels, "n_tokens"]
    whole = known.where(~cut).select(*result, (F.col("epochs") + (F.col("before") + F.col("size") <= F.col("rest")).cast("long")).alias("copies"))
    part = known.where(cut).select(*result, (F.col("epochs") + (F.col("before") + within <= F.col("rest")).cast("long")).alias("copies"))
    return whole.union(part).where("copies > 0")
