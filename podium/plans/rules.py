"""Eligibility rules on registrations, evaluated as one set-based job.

Individual registrations are checked by individual_form then category; team
registrations by team_form, pair_size then team_size. Rather than one join
chain per rule, every registration is joined once to its event and once to
a participant lookup (athlete category or team size), and all five flags are
computed side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.model import CATEGORY_MIXED, FORM_INDIVIDUAL, FORM_PAIR, FORM_TEAM
from podium.plans.tables import Load

RULE_ORDER = ("individual_form", "category", "team_form", "pair_size", "team_size")
POLICIES = ("flag", "quarantine", "abort")


def team_member_counts(memberships: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Membership rows per team id, orphans included."""
    return memberships.groupBy(*scope, "team_id").agg(F.count(F.lit(1)).alias("n_members"))


def rule_flags(load: Load, scope: tuple[str, ...] = ()) -> DataFrame:
    """Every athlete or team registration with one boolean per rule.

    ``scope`` names columns of all tables within which ids are valid, e.g. the
    file of tables that hold several competitions.

    A missing event passes every rule and a missing athlete passes the
    category rule; a team absent from memberships has size 0.
    """
    regs = load.registrations.where(F.col("kind").isin("athlete", "team")).select(
        *scope, "registration_id", "event_id", "participant_id", "kind")
    events = load.sport_events.select(
        *scope, "event_id", "form", F.col("category").alias("event_category"), F.col("team_size").alias("declared"))
    lookup = load.athletes.select(
        *scope, F.col("athlete_id").alias("participant_id"), F.lit("athlete").alias("kind"),
        F.col("category").alias("athlete_category"), F.lit(None).cast("long").alias("n_members"),
    ).unionByName(
        team_member_counts(load.memberships, scope).select(
            *scope, F.col("team_id").alias("participant_id"), F.lit("team").alias("kind"),
            F.lit(None).cast("string").alias("athlete_category"), "n_members")
    )
    j = regs.join(events, [*scope, "event_id"]).join(lookup, [*scope, "participant_id", "kind"], "left")
    return j.select(
        *scope, "registration_id", "event_id", "participant_id", "kind",
        F.coalesce("n_members", F.lit(0)).cast("long").alias("n_members"), "declared",
        *[broken.alias(rule) for rule, broken in broken_rules().items()])


def broken_rules() -> dict:
    """Whether a registration breaks each rule, from its kind, the event's form, event_category and declared size,
    and the participant's athlete_category or n_members."""
    size = F.coalesce(F.col("n_members"), F.lit(0))
    is_ind = F.col("kind") == "athlete"
    is_team = F.col("kind") == "team"
    return {
        "individual_form": is_ind & (F.col("form") != FORM_INDIVIDUAL),
        "category": (is_ind & F.col("athlete_category").isNotNull() & (F.col("event_category") != CATEGORY_MIXED)
                     & (F.col("event_category") != F.col("athlete_category"))),
        "team_form": is_team & (F.col("form") == FORM_INDIVIDUAL),
        "pair_size": is_team & (F.col("form") == FORM_PAIR) & (size != 2),
        "team_size": is_team & (F.col("form") == FORM_TEAM) & F.col("declared").isNotNull() & (size != F.col("declared")),
    }


def first_broken(rules: dict):
    """The name of the first rule whose condition holds, in the order in which the gate checks them."""
    return F.coalesce(*[F.when(rules[rule], F.lit(rule)) for rule in RULE_ORDER])


def rule_violations(flags: DataFrame, rule: str) -> DataFrame:
    """Registrations failing one rule, with the rule's extra columns."""
    out = flags.where(F.col(rule)).select(
        "registration_id", "event_id", "participant_id", F.lit(rule).alias("rule"),
        "n_members", "declared")
    if rule == "pair_size":
        return out.drop("declared")
    if rule == "team_size":
        return out
    return out.drop("n_members", "declared")


def form_violations(load: Load, rule: str) -> DataFrame:
    """Registrations failing one of the two rules that need only the event's form."""
    kind, form = F.col("kind"), F.col("form")
    wrong = {"individual_form": (kind == "athlete", form != FORM_INDIVIDUAL), "team_form": (kind == "team", form == FORM_INDIVIDUAL)}
    who, what = wrong[rule]
    return load.registrations.where(who).join(load.sport_events.where(what).select("event_id"), "event_id", "left_semi").select(
        "registration_id", "event_id", "participant_id", F.lit(rule).alias("rule"))


def schedule_conflicts(load: Load) -> DataFrame:
    """Athlete and date with at least two dated events: athlete_id, event_date, n_events, event_ids.

    A team's registration counts for all its members; an event reached in several ways counts once.
    Nothing here depends on the numbers of the registrations, so none are given.
    """
    regs = load.entered
    own = regs.where(F.col("kind") == "athlete").select("event_id", F.col("participant_id").alias("athlete_id"))
    teams = regs.where(F.col("kind") == "team").select("event_id", F.col("participant_id").alias("team_id"))
    through_team = teams.join(load.memberships, "team_id").select("event_id", "athlete_id")
    dated = load.sport_events.where(F.col("event_date").isNotNull()).select("event_id", "event_date")
    events = own.unionByName(through_team).join(dated, "event_id")
    return events.groupBy("athlete_id", "event_date").agg(F.array_sort(F.collect_set("event_id")).alias("event_ids")).where(
        F.size("event_ids") > 1).select("athlete_id", "event_date", F.size("event_ids").cast("long").alias("n_events"), "event_ids")


def registration_gate(flags: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """The first failing rule of each registration that fails any."""
    return flags.select(*scope, "registration_id", "event_id", "participant_id",
                        first_broken({rule: F.col(rule) for rule in RULE_ORDER}).alias("rule")).where(F.col("rule").isNotNull())


class GateAborted(RuntimeError):
    """Raised by the abort policy when any registration fails a rule."""


def apply_policy(load: Load, gate: DataFrame, policy: str = "abort") -> dict:
    """The nine tables after the violation policy.

    flag keeps everything; quarantine removes the failing registrations from
    registrations, their subtype tables and medals without renumbering; abort
    raises before anything is written when the gate has any row.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy!r}")
    tables = load.tables()
    if policy == "flag":
        return tables
    if policy == "abort":
        # An action, so the check happens before any table is written.
        if not gate.isEmpty():
            raise GateAborted("registrations break eligibility rules; nothing published")
        return tables
    removed = gate.select("registration_id")
    for name in ("registrations", "individual_registrations", "team_registrations", "medals"):
        tables[name] = tables[name].join(removed, "registration_id", "left_anti")
    return tables


def violations_by_country(load: Load, gate: DataFrame) -> DataFrame:
    from podium.plans.analytics import participant_countries

    c = gate.join(participant_countries(load), "participant_id", "left")
    return c.groupBy("country", "rule").agg(F.count(F.lit(1)).alias("n_registrations"))
