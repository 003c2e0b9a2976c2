"""Entries whose eligibility changed after they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.cells import participant_kind
from podium.model import DEFAULT_BOUNDS, Bounds
from podium.plans.history import delivery_steps, first_row_versions
from podium.plans.rules import broken_rules, first_broken
from podium.plans.tables import mentions, parsed_athlete_rows, parsed_event_rows, valid_athlete_row, valid_event_row
from podium.sources.sheets import Sheets


def _timeline(versions: DataFrame, key: str, name: str) -> DataFrame:
    """All versions of a key in one array, ordered by the step since which each holds. A key has at most one for each workbook."""
    return versions.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("since", *[c for c in versions.columns if c not in (key, "since", "until")]))).alias(name))


def _at(name: str, step: str | None) -> F.Column:
    """The version that holds at a step, or the last one; NULL before the first."""
    held = f"filter({name}, v -> v.since <= {step})" if step else name
    return F.expr(f"try_element_at({held}, -1)")


def rule_recheck(workbooks: DataFrame, sheets: Sheets, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Registrations whose verdict differs between the step at which they arrived and now.

    Workbooks arrive one by one. A later one can take over the first row of an event
    or an athlete, or add members to a team. Each of these has a short timeline of
    versions, and a registration is judged at two points of it, so nothing is
    loaded again for any step. Registrations whose event and participant never
    changed after them aren't judged at all.
    """
    steps = delivery_steps(workbooks).checkpoint()
    arrived = (mentions(sheets.entry, sheets.result).join(steps, "source_file")
               .groupBy("participant_id", "event_id").agg(F.min("step").alias("step"))
               .withColumn("kind", participant_kind("participant_id", bounds)).where("kind <> 'unknown'"))

    event_row = F.struct("form", F.col("category").alias("event_category"), F.col("team_size").alias("declared"))
    events = first_row_versions(parsed_event_rows(sheets.event).where(valid_event_row()).withColumn("row", event_row), ["event_id"], "row", steps)
    rows = parsed_athlete_rows(sheets.athlete)
    athletes = first_row_versions(rows.where(valid_athlete_row(bounds)), ["athlete_id"], "category", steps)
    joined = (rows.where("athlete_id is not null and team_id is not null").join(steps, "source_file")
              .groupBy("team_id", "athlete_id").agg(F.min("step").alias("since"))
              .groupBy("team_id", "since").agg(F.count("*").alias("n")))
    so_far = Window.partitionBy("team_id").orderBy("since")
    sizes = joined.select("team_id", "since", F.sum("n").over(so_far).alias("n_members"))
    # Athletes and teams have separate ids, so one table serves both.
    people = (_timeline(athletes.select("athlete_id", "since", F.col("category").alias("athlete_category"), F.lit(None).cast("long").alias("n_members")),
                        "athlete_id", "person").withColumnRenamed("athlete_id", "participant_id").withColumn("kind", F.lit("athlete"))
              .unionByName(_timeline(sizes.select("team_id", "since", F.lit(None).cast("string").alias("athlete_category"), "n_members"),
                                     "team_id", "person").withColumnRenamed("team_id", "participant_id").withColumn("kind", F.lit("team"))))
    changed = F.expr("coalesce(event[size(event) - 1].since > step, false) or coalesce(person[size(person) - 1].since > step, false)")
    pairs = (arrived.join(_timeline(events, "event_id", "event"), "event_id")
             .join(people, ["participant_id", "kind"], "left").where(changed))

    for name, step in (("rule_then", "step"), ("rule_now", None)):
        judged = pairs.withColumn("e", _at("event", step)).withColumn("p", _at("person", step))
        columns = [c for c in pairs.columns if c != "kind"]
        pairs = judged.select(*columns, "kind", "e.row.*", "p.athlete_category", "p.n_members").select(
            *columns, "kind", first_broken(broken_rules()).alias(name))
    return pairs.where(~F.col("rule_then").eqNullSafe(F.col("rule_now"))).join(steps, "step").select(
        "participant_id", "event_id", "source_file", "rule_then", "rule_now")
