"""Start lists: who takes part in every event, numbered by country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.ordering import dense_number, row_bucket


def starters(tables) -> DataFrame:
    """Loaded athletes and teams: participant_id, kind, country and names (a team's by athlete id)."""
    name = F.concat("first_name", F.lit(" "), "last_name").alias("name")
    people = tables.athletes.select("athlete_id", "country", name)
    members = tables.memberships.join(people.select("athlete_id", "name"), "athlete_id").groupBy("team_id").agg(
        F.array_sort(F.collect_list(F.struct("athlete_id", "name")))["name"].alias("names"))
    teams = tables.teams.join(members, "team_id", "left").select(
        F.col("team_id").alias("participant_id"), F.lit("team").alias("kind"), "country",
        F.coalesce("names", F.array().cast("array<string>")).alias("names"))
    return people.select(F.col("athlete_id").alias("participant_id"), F.lit("athlete").alias("kind"), "country",
                         F.array("name").alias("names")).union(teams)


def start_lists(tables) -> DataFrame:
    """One numbered row per registration of a loaded participant for a loaded event.

    Numbers run from 1 within each event, by country and then participant. An event
    is numbered in parts, so that a very large one doesn't end up in one task.
    """
    entries = tables.registrations.join(tables.sport_events.select("event_id"), "event_id", "left_semi")
    # Names are added last, so that numbering moves ids and countries only.
    who = starters(tables)
    placed = entries.join(who.select("participant_id", "kind", "country"), ["participant_id", "kind"])
    numbered = dense_number(placed, order=["country", "participant_id"], buckets=["country", row_bucket("participant_id")],
                            out="start_no", groups=["event_id"])
    return numbered.join(who.select("participant_id", "kind", "names"), ["participant_id", "kind"]).select(
        "event_id", "start_no", "registration_id", "participant_id", "kind", "country", "names")
