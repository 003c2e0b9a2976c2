"""Generic constraint checks as data jobs.

Parquet tables enforce no NOT NULL, CHECK, key or foreign-key constraint, so
each constraint is a job that returns its violating rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.cells import is_missing


def check_not_null(df: DataFrame, columns, id_cols=("source_file", "row_no")) -> DataFrame:
    """One row per (row, column) whose cell is missing."""
    flags = F.array_compact(F.array(*[F.when(is_missing(c), F.lit(c)) for c in columns]))
    return df.select(*id_cols, F.explode(flags).alias("column_name"))


def check_domain(df: DataFrame, column: str, values, id_cols=("source_file", "row_no")) -> DataFrame:
    """Present cells outside the allowed values (exact match)."""
    c = F.col(column)
    return df.where(~is_missing(c) & ~c.isin(list(values))).select(
        *id_cols, F.lit(column).alias("column_name"), c.alias("value"))


def check_range(df: DataFrame, column: str, value: Column, lo: int, hi: int,
                id_cols=("source_file", "row_no")) -> DataFrame:
    """Parsed values outside the inclusive bounds; unparsed (NULL) values pass."""
    return df.select(*id_cols, F.lit(column).alias("column_name"), value.alias("value")).where(
        F.col("value").isNotNull() & ~F.col("value").between(lo, hi))


def later_duplicates(df: DataFrame, keys, order=("source_file", "row_no")) -> DataFrame:
    """Rows after the first of their key, each with the key's first row position.

    The first position per key is an aggregate (partial-combined, so a hot key
    is reduced map-side), joined back on the key.
    """
    keys = list(keys)
    order = list(order)
    first = df.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_first"))
    j = df.join(first, keys)
    is_first = F.struct(*[F.col(c) for c in order]) == F.col("_first")
    return j.where(~is_first).select(
        *keys, *order, *[F.col(f"_first.{c}").alias(f"first_{c}") for c in order])


def orphans(child: DataFrame, child_cols, parent: DataFrame, parent_cols) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    child_cols, parent_cols = list(child_cols), list(parent_cols)
    p = parent.select(*[F.col(pc).alias(cc) for pc, cc in zip(parent_cols, child_cols)])
    present = reduce(lambda a, b: a & b, [F.col(cc).isNotNull() for cc in child_cols])
    return child.where(present).join(p, child_cols, "left_anti")


def check_foreign_keys(tables: dict, fks) -> DataFrame:
    """Orphan counts for every foreign key, zero counts included."""
    parts = []
    for fk in fks:
        child = tables[fk.child]
        if fk.child_filter:
            child = child.where(F.col("medal") == fk.child_filter)
        n = orphans(child, fk.child_cols, tables[fk.parent], fk.parent_cols).agg(
            F.count(F.lit(1)).alias("n_orphans"))
        parts.append(n.select(F.lit(fk.name).alias("fk"), "n_orphans"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(frames: dict) -> DataFrame:
    """Row count and non-empty flag of each named frame (one global count each)."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("name"), "n_rows")
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("non_empty", F.col("n_rows") > 0)
