"""Order-aware operators: first row per key, dense numbering and small rankings.

Sheet order carries meaning (which duplicate survives, which id an entry
gets), so these operators reproduce "first by (source_file, row_no)" and
"number 1..n in that order" without sending all rows through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.session import ensure_checkpoint_dir

# Width of a numbering bucket, in row positions of one file. One bucket is
# numbered by one task, so this bounds the rows a single task sorts.
BUCKET_ROWS = 1 << 20


def first_per_key(df: DataFrame, keys, order=("source_file", "row_no"), keep=None) -> DataFrame:
    """Keep, for each key, the row that comes first in ``order``.

    Runs as ``min(struct(order..., payload...))`` per key: an aggregate with a
    map-side partial step, so a key holding a third of all rows is reduced on
    every mapper before the shuffle instead of landing whole in one task.
    Ties in ``order`` must be verbatim copies (true for (source_file, row_no)).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = list(order)
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys and c not in order]
    payload = order + keep
    agg = df.groupBy(*keys).agg(F.min(F.struct(*payload)).alias("_first"))
    return agg.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in payload])


def row_bucket(row_no="row_no", width: int = BUCKET_ROWS) -> Column:
    """Bucket of a row position: consecutive ranges of ``width`` positions."""
    col = F.col(row_no) if isinstance(row_no, str) else row_no
    return F.floor(col / F.lit(width)).cast("long")


def dense_number(df: DataFrame, order, buckets, out: str = "n", start: int = 1, groups=()) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order``, like a global row_number.

    A global ``row_number()`` sorts every row in one task. Here rows are split
    into buckets that are consecutive ranges of the order (``buckets`` must be
    non-decreasing along ``order``, e.g. (source_file, row_no div width)).
    Each bucket is numbered by its own task; the per-bucket maxima (one row
    per bucket) get running offsets, which are joined back. The locally
    numbered rows are checkpointed once to the shared checkpoint folder, so
    both uses read them instead of recomputing the input. Order keys must be
    unique per row. With ``groups``, a list of columns, each of their values is
    numbered on its own.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    bucket_names = list(groups)
    cols = []
    for i, b in enumerate(buckets):
        name = b if isinstance(b, str) else f"_b{i}"
        bucket_names.append(name)
        if not isinstance(b, str):
            cols.append(b.alias(name))
    withb = df.select("*", *cols) if cols else df
    within = Window.partitionBy(*bucket_names).orderBy(*order)
    ensure_checkpoint_dir(df.sparkSession)
    local = withb.withColumn("_rn", F.row_number().over(within)).checkpoint(eager=True)
    counts = local.groupBy(*bucket_names).agg(F.max("_rn").alias("_cnt"))
    # One row per bucket: a single ordered pass over this small table is cheap.
    running = Window.partitionBy(*groups).orderBy(*bucket_names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*bucket_names, F.coalesce(F.sum("_cnt").over(running), F.lit(0)).alias("_off"))
    numbered = local.join(offsets, bucket_names).withColumn(
        out, (F.col("_rn") + F.col("_off") + F.lit(start - 1)).cast("long"))
    return numbered.drop("_rn", "_off", *[n for n in bucket_names if n.startswith("_b")])


def rank_groups(df: DataFrame, order, out: str = "rank", partition=None) -> DataFrame:
    """SQL RANK over a table with one row per group (e.g. one per country).

    Used only on aggregated tables whose size is the number of groups, not the
    number of fact rows.
    """
    w = Window.orderBy(*order) if not partition else Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(out, F.rank().over(w).cast("long"))


def top_with_ties(df: DataFrame, score_cols, k: int, out: str = "rank") -> DataFrame:
    """Rows whose rank by ``score_cols`` (all descending) is at most ``k``.

    rank = 1 + number of rows with a strictly better score tuple. Distinct
    score tuples are counted first (an aggregate with partial combine); the
    ranking then runs over that small table and at most ``k`` winning tuples
    are joined back, so no task ever sorts all rows.
    """
    score_cols = list(score_cols)
    tuples = df.groupBy(*score_cols).agg(F.count(F.lit(1)).alias("_n"))
    better = Window.orderBy(*[F.col(c).desc() for c in score_cols]).rowsBetween(Window.unboundedPreceding, -1)
    ranked = tuples.select(
        *score_cols, (F.coalesce(F.sum("_n").over(better), F.lit(0)) + 1).cast("long").alias(out)
    ).where(F.col(out) <= k)
    # At most k tuples survive, so broadcasting them is bounded by k.
    return df.join(F.broadcast(ranked), score_cols)
