"""Known same-person and different-person pairs of athlete ids, from the log of identity reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.cells import parse_int
from podium.operators.graph import connected_components


def reviewed_pairs(reviews: DataFrame) -> DataFrame:
    """One row per decided pair: athlete_id_a < athlete_id_b, label and n_reviews.

    The latest review of a pair decides. A pair found different whose ids are
    joined by a chain of pairs found the same contradicts those reviews and is
    labelled ``conflict``.
    """
    ids = reviews.select(parse_int("id_a").alias("a"), parse_int("id_b").alias("b"), "reviewed_at", "review_id", "decision")
    pairs = ids.where(F.col("a") != F.col("b")).groupBy(
        F.least("a", "b").alias("athlete_id_a"), F.greatest("a", "b").alias("athlete_id_b")).agg(
        F.max_by("decision", F.struct("reviewed_at", "review_id")).alias("label"), F.count(F.lit(1)).alias("n_reviews"))
    decided = pairs.where(F.col("label").isin("same", "different"))
    persons = connected_components(decided.where(F.col("label") == "same").select(
        F.col("athlete_id_a").alias("src"), F.col("athlete_id_b").alias("dst")))
    for side in ("a", "b"):
        decided = decided.join(persons.select(F.col("node").alias(f"athlete_id_{side}"), F.col("label").alias(f"person_{side}")),
                               f"athlete_id_{side}", "left")
    conflict = (F.col("label") == "different") & (F.col("person_a") == F.col("person_b"))
    return decided.select("athlete_id_a", "athlete_id_b", F.when(conflict, "conflict").otherwise(F.col("label")).alias("label"), "n_reviews")
