"""One id for each person who was loaded under several athlete ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.cells import participant_kind
from podium.functions.names import name_key
from podium.model import DEFAULT_BOUNDS, Bounds
from podium.operators.graph import connected_components
from podium.plans.load import load_workbooks
from podium.plans.reviews import reviewed_pairs
from podium.plans.tables import TableSet
from podium.sources import store
from podium.sources.sheets import Sheets


def merged_ids(athletes: DataFrame, reviewed: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """The id that every duplicate athlete id becomes: old_id, athlete_id (kept ids have no row).

    Ids are linked by equal names and birth date, or by a review that found one
    person. A group with a pair that a review found different, or that reviews
    contradict each other about, is left alone. The smallest loaded id of a group
    is kept, or its smallest id if none is loaded.
    """
    person = [name_key("last_name").alias("last_key"), name_key("first_name").alias("first_key"), "birth_date"]
    keyed = athletes.select("athlete_id", *person)
    keys = ["last_key", "first_key", "birth_date"]
    # Each id is linked to the smallest of its look-alikes, never to all of them.
    first = keyed.groupBy(*keys).agg(F.min("athlete_id").alias("dst"), F.count(F.lit(1)).alias("n")).where("n > 1")
    alike = keyed.join(first, keys).where(F.col("athlete_id") != F.col("dst")).select(F.col("athlete_id").alias("src"), "dst")
    pairs = reviewed.where((participant_kind("athlete_id_a", bounds) == "athlete") & (participant_kind("athlete_id_b", bounds) == "athlete"))
    same = pairs.where(F.col("label") == "same").select(F.col("athlete_id_a").alias("src"), F.col("athlete_id_b").alias("dst"))
    groups = connected_components(alike.union(same)).select(F.col("node").alias("old_id"), F.col("label").alias("person"))

    apart = pairs.where(F.col("label") != "same").select("athlete_id_a", "athlete_id_b")
    for side in ("a", "b"):
        apart = apart.join(groups.select(F.col("old_id").alias(f"athlete_id_{side}"), F.col("person").alias(f"person_{side}")), f"athlete_id_{side}")
    disputed = apart.where("person_a = person_b").select(F.col("person_a").alias("person")).distinct()
    groups = groups.join(disputed, "person", "left_anti")
    loaded = groups.join(athletes.select(F.col("athlete_id").alias("old_id"), F.col("athlete_id").alias("loaded_id")), "old_id", "left")
    kept = loaded.groupBy("person").agg(F.coalesce(F.min("loaded_id"), F.min("old_id")).alias("athlete_id"))
    return groups.join(kept, "person").where("old_id <> athlete_id").select("old_id", "athlete_id")


def _renamed(table: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``table`` with the kept id wherever ``column`` names a merged one."""
    joined = table.join(ids.select(F.col("old_id"), F.col("athlete_id").alias("new_id")), F.col(column) == F.col("old_id"), "left")
    return joined.select(*[F.coalesce("new_id", c).alias(c) if c == column else c for c in table.columns])


def apply_merge(tables: TableSet, ids: DataFrame) -> dict[str, DataFrame]:
    """The nine tables with merged ids (``merged_ids``) replaced everywhere.

    Memberships that become equal are one. Registrations of one person for one
    event become the one with the lowest number, which takes over their medals.
    """
    moved = _renamed(tables.registrations, "participant_id", ids)
    registrations = moved.groupBy("event_id", "participant_id", "kind").agg(F.min("registration_id").alias("registration_id")).select(
        *tables.registrations.columns)
    # Only a merged person can hold two registrations for one event, so few numbers change.
    persons = ids.select("athlete_id").union(ids.select("old_id")).distinct()
    touched = _renamed(tables.registrations.join(persons, F.col("participant_id") == F.col("athlete_id"), "left_semi"), "participant_id", ids)
    first = registrations.select("event_id", "participant_id", F.col("registration_id").alias("first_id"))
    replaced = touched.join(first, ["event_id", "participant_id"]).where("registration_id <> first_id").select("registration_id", "first_id")
    medals = tables.medals.join(replaced, "registration_id", "left").select(
        "event_id", "medal", F.coalesce("first_id", "registration_id").alias("registration_id"))
    return {**tables.tables(),
            "athletes": tables.athletes.join(ids, F.col("old_id") == tables.athletes["athlete_id"], "left_anti"),
            "memberships": _renamed(tables.memberships, "athlete_id", ids).distinct(),
            "registrations": registrations,
            "individual_registrations": registrations.where(F.col("kind") == "athlete").select(
                "registration_id", "event_id", F.col("participant_id").alias("athlete_id")),
            "medals": medals}


def merge_identities(spark: SparkSession, sheets: Sheets, reviews: DataFrame, out_root: str) -> DataFrame:
    """Publish a load in which every person has one id; one row per merged person with what the person holds now.

    The tables are written as one snapshot, so no reader sees a merged id in one
    table and the kept one in another. Returns athlete_id, merged_ids, n_teams,
    n_registrations and n_medals.
    """
    loaded = load_workbooks(spark, sheets, out_root).tables
    ids = merged_ids(loaded.athletes, reviewed_pairs(reviews)).checkpoint()
    stored = store.read_snapshot(spark, store.publish(spark, apply_merge(loaded, ids), f"{out_root.rstrip('/')}/merged"))
    persons = ids.groupBy("athlete_id").agg(F.array_sort(F.collect_list("old_id")).alias("merged_ids"))
    entries = stored["individual_registrations"].join(persons, "athlete_id", "left_semi")
    holdings = {
        "n_teams": stored["memberships"].join(persons, "athlete_id", "left_semi"),
        "n_registrations": entries,
        "n_medals": stored["medals"].join(entries.select("registration_id", "athlete_id"), "registration_id"),
    }
    report = persons
    for name, rows in holdings.items():
        report = report.join(rows.groupBy("athlete_id").agg(F.count(F.lit(1)).alias(name)), "athlete_id", "left")
    return report.na.fill(0, list(holdings))
