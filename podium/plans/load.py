"""Full load: sheets to a published, checked snapshot of the nine tables."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from podium.model import DEFAULT_AS_OF, DEFAULT_BOUNDS, PUBLISHED_TABLES, Bounds
from podium.plans import analytics as A
from podium.plans.quality import rejected_rows
from podium.plans.rules import apply_policy, registration_gate, rule_flags
from podium.plans.tables import Load, TableSet
from podium.session import ensure_checkpoint_dir
from podium.sources import store
from podium.sources.sheets import Sheets

VIEW_NAMES = ("athlete_ages", "team_sizes", "gold_team_avg_age", "medal_table")


def prepared_load(spark: SparkSession, sheets: Sheets, bounds: Bounds = DEFAULT_BOUNDS) -> Load:
    """A Load whose registrations are checkpointed once.

    Registrations feed the subtype tables, the medals and every rule; a
    reliable checkpoint in the shared checkpoint folder computes them once,
    cuts the lineage and survives the loss of an executor.
    """
    ensure_checkpoint_dir(spark)
    load = Load(sheets, bounds)
    load.__dict__["all_registrations"] = load.all_registrations.checkpoint(eager=True)
    return load


@dataclass
class Published:
    snapshot: str
    tables: TableSet
    violations: DataFrame
    views: tuple[str, ...]


def expose_views(tables: TableSet, as_of: _dt.date = DEFAULT_AS_OF, prefix: str = "") -> tuple[str, ...]:
    """Register the four analytical views over published tables; their names, each with ``prefix``."""
    frames = (A.athlete_ages(tables.athletes, as_of), A.team_sizes(tables.teams, tables.memberships),
              A.gold_team_avg_age(tables, as_of), A.medal_table(A.medal_counts(A.medal_countries(tables))))
    names = tuple(prefix + name for name in VIEW_NAMES)
    for name, frame in zip(names, frames):
        frame.createOrReplaceTempView(name)
    return names


def reopen(spark: SparkSession, snapshot: str, prefix: str = "", as_of: _dt.date = DEFAULT_AS_OF) -> Published:
    """Open a published load from storage, with its views; an incomplete snapshot is refused."""
    stored = store.read_snapshot(spark, snapshot)
    tables = TableSet({name: stored[name] for name in PUBLISHED_TABLES})
    return Published(snapshot, tables, stored["violations"], expose_views(tables, as_of, prefix))


def load_workbooks(spark: SparkSession, sheets: Sheets, out_root: str, policy: str = "flag",
                   bounds: Bounds = DEFAULT_BOUNDS, as_of: _dt.date = DEFAULT_AS_OF) -> Published:
    """Normalise, check and publish one snapshot; expose the views over it.

    The snapshot holds the nine tables plus ``violations`` (the gate's rows),
    ``rejected_rows`` (every rejected sheet row with its reasons) and, under
    the quarantine policy, ``removed_registrations``. The gate is evaluated
    before any table is written; abort raises with nothing written.
    """
    load = prepared_load(spark, sheets, bounds)
    gate = registration_gate(rule_flags(load)).checkpoint(eager=True)
    tables = apply_policy(load, gate, policy)
    extra = {"violations": gate, "rejected_rows": rejected_rows(sheets, bounds)}
    if policy == "quarantine":
        extra["removed_registrations"] = gate
    return reopen(spark, store.publish(spark, {**tables, **extra}, out_root), as_of=as_of)
