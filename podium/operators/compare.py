"""Comparing two versions of a table key by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_keys(old: DataFrame, new: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The keys whose rows differ: keys, change (removed, added or changed) and changed_columns.

    ``keys`` must be unique in both tables. Values are compared exactly, and NULL
    equals NULL. The names of differing columns come in the order of ``columns``.
    """
    before, after = (df.select(*keys, F.struct(*columns).alias(name)) for df, name in ((old, "before"), (new, "after")))
    differ = F.array_compact(F.array(*[F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in columns]))
    change = F.when(F.col("after").isNull(), "removed").when(F.col("before").isNull(), "added").otherwise("changed")
    both = before.join(after, keys, "full").select(*keys, change.alias("change"), differ.alias("differ"))
    none = F.array().cast("array<string>")
    return both.select(*keys, "change", F.when(F.col("change") == "changed", F.col("differ")).otherwise(none).alias("changed_columns")).where(
        (F.col("change") != "changed") | (F.size("changed_columns") > 0))
