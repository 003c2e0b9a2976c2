"""Analytical views over the loaded tables: ages, team sizes and medal tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.cells import age_days, age_years, participant_kind
from podium.model import DEFAULT_AS_OF, DEFAULT_DISCIPLINE, FORM_PAIR, FORM_TEAM
from podium.operators.ordering import rank_groups, top_with_ties
from podium.plans.tables import Load, medal_winners

def medal_counts_agg():
    """Fresh count expressions (gold, silver, bronze, total) for one aggregate."""
    return [
        F.count_if(F.col("medal") == "gold").alias("gold"),
        F.count_if(F.col("medal") == "silver").alias("silver"),
        F.count_if(F.col("medal") == "bronze").alias("bronze"),
        F.count(F.lit(1)).alias("total"),
    ]


def athlete_ages(athletes: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each athlete with age = elapsed days / 365.25, truncated."""
    return athletes.withColumn("age", age_years("birth_date", as_of))


def team_sizes(teams: DataFrame, memberships: DataFrame) -> DataFrame:
    """Members per team, 0 for a team without members."""
    counts = memberships.groupBy("team_id").agg(F.count(F.lit(1)).alias("n_members"))
    return teams.select("team_id").join(counts, "team_id", "left").select(
        "team_id", F.coalesce("n_members", F.lit(0)).cast("long").alias("n_members"))


def gold_team_avg_age(load: Load, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Mean of the distinct member ages of each gold-winning team, to 2 decimals.

    Ages are days / 365.25, so the mean of distinct ages is the mean of
    distinct day counts divided once; rounding half away from zero is done in
    exact integer arithmetic: round(100 * S / (n * 365.25)) = round(400 S / 1461 n).
    """
    gold_teams = (
        awarded_medals(load).where((F.col("medal") == "gold") & (F.col("kind") == "team"))
        .select(F.col("participant_id").alias("team_id")).distinct()
    )
    members = (
        load.memberships.join(gold_teams, "team_id", "left_semi")
        .join(load.athletes.select("athlete_id", "birth_date"), "athlete_id")
        .select("team_id", age_days("birth_date", as_of).alias("days"))
        .distinct()
    )
    per_team = members.groupBy("team_id").agg(
        F.sum("days").cast("long").alias("s"), F.count(F.lit(1)).cast("long").alias("n"))
    # floor((2|400 S| + 1461 n) / (2 * 1461 n)) is |x| rounded half up.
    mag = F.expr("div(abs(s) * 800 + n * 1461, 2 * n * 1461)")
    hundredths = F.when(F.col("s") < 0, -mag).otherwise(mag)
    return per_team.select("team_id", (hundredths / F.lit(100.0)).alias("avg_age"))


def participant_countries(load: Load) -> DataFrame:
    """Country of each loaded team and athlete, keyed by participant id.

    Team ids (below the routing bound) and athlete ids never overlap, so one
    lookup table serves both kinds.
    """
    return load.teams.select(F.col("team_id").alias("participant_id"), "country").unionByName(
        load.athletes.select(F.col("athlete_id").alias("participant_id"), "country"))


def medal_countries(load: Load) -> DataFrame:
    """Each medal with its team's country, else its athlete's, else NULL."""
    m = load.medals_resolved
    countries = participant_countries(load)
    return (
        m.join(countries, "participant_id", "left")
        .select("medal", "event_id", "registration_id",
                F.when(F.col("kind").isin("team", "athlete"), F.col("country")).alias("country"))
    )


def awarded_medals(load) -> DataFrame:
    """(event_id, medal, participant_id, kind) of every awarded medal.

    Tables built from sheets take the winning result cells directly: every
    medallist is registered and a registration's kind follows from the
    participant id, so registrations need not be numbered, and the entry
    sheet, the largest input, is not read. Stored tables use their medals.
    """
    if isinstance(load, Load):
        return medal_winners(load.sheets.result).select(
            "event_id", "medal", "participant_id", participant_kind("participant_id", load.bounds).alias("kind"))
    return load.medals_resolved.select("event_id", "medal", "participant_id", "kind")


def medal_winner_countries(load) -> DataFrame:
    """(medal, event_id, country) of every awarded medal, for counting by country:
    the medals and countries of :func:`medal_countries` without registration ids."""
    return awarded_medals(load).join(participant_countries(load), "participant_id", "left").select(
        "medal", "event_id", F.when(F.col("kind").isin("team", "athlete"), F.col("country")).alias("country"))


def medal_counts(medal_countries_df: DataFrame) -> DataFrame:
    return medal_countries_df.groupBy("country").agg(*medal_counts_agg())


def medal_order():
    """Gold, silver, bronze, total descending, then country ascending with NULL first."""
    return [F.col("gold").desc(), F.col("silver").desc(), F.col("bronze").desc(),
            F.col("total").desc(), F.col("country").asc_nulls_first()]


def medal_table(medal_counts_df: DataFrame) -> DataFrame:
    """Rank the country groups; the country is the group key, so ranks never tie."""
    return rank_groups(medal_counts_df, medal_order()).select(
        "country", "gold", "silver", "bronze", "total", "rank")


def events_by_discipline(sport_events_df: DataFrame, discipline: str = DEFAULT_DISCIPLINE) -> DataFrame:
    return (
        sport_events_df.where(F.col("discipline") == F.lit(discipline))
        .select("event_name", "form").distinct()
        .orderBy("event_name", "form")
    )


def athlete_medal_tally(load: Load) -> DataFrame:
    """Medals per athlete through individual registrations, by colour."""
    won = awarded_medals(load).where(F.col("kind") == "athlete").withColumnRenamed("participant_id", "athlete_id")
    tally = won.groupBy("athlete_id").agg(*medal_counts_agg())
    return tally.join(load.athletes.select("athlete_id", "country"), "athlete_id", "left").select(
        "athlete_id", "country", "gold", "silver", "bronze", "total")


def top_medallists(load: Load, k: int = 10) -> DataFrame:
    tally = athlete_medal_tally(load).select("athlete_id", "gold", "silver", "bronze")
    return top_with_ties(tally, ["gold", "silver", "bronze"], k).select(
        "athlete_id", "gold", "silver", "bronze", "rank")


def team_medal_tally(load: Load) -> DataFrame:
    won = awarded_medals(load).where(F.col("kind") == "team").withColumnRenamed("participant_id", "team_id")
    tally = won.groupBy("team_id").agg(*medal_counts_agg())
    sizes = load.memberships.groupBy("team_id").agg(F.count(F.lit(1)).alias("n_members"))
    return (
        tally.join(load.teams, "team_id", "left")
        .join(sizes, "team_id", "left")
        .select("team_id", "country", F.coalesce("n_members", F.lit(0)).cast("long").alias("n_members"),
                "gold", "silver", "bronze", "total")
    )


def country_participation(load: Load, medal_countries_df: DataFrame | None = None) -> DataFrame:
    """Per country: athletes, teams, registrations and medals."""
    mc = medal_countries_df if medal_countries_df is not None else medal_countries(load)
    a = load.athletes.groupBy("country").agg(F.count(F.lit(1)).alias("n_athletes"))
    t = load.teams.groupBy("country").agg(F.count(F.lit(1)).alias("n_teams"))
    regs = load.registrations.where(F.col("kind").isin("team", "athlete")).select("participant_id", "kind")
    countries = participant_countries(load)
    # Registrations are counted per participant first, so a participant with
    # many entries adds one row to the join instead of many.
    per_participant = regs.groupBy("participant_id").agg(F.count(F.lit(1)).alias("n"))
    r = per_participant.join(countries, "participant_id").groupBy("country").agg(
        F.sum("n").cast("long").alias("n_registrations"))
    m = mc.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("n_medals"))
    keys = a.select("country").unionByName(t.select("country")).distinct()
    out = keys.join(a, "country", "left").join(t, "country", "left").join(r, "country", "left").join(m, "country", "left")
    return out.select(
        "country",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_athletes", "n_teams", "n_registrations", "n_medals")],
    )


def discipline_medal_table(load: Load) -> DataFrame:
    """Medals by (discipline, country), per discipline and overall, via ROLLUP."""
    mc = medal_winner_countries(load)
    withd = mc.join(load.sport_events.select("event_id", "discipline"), "event_id", "left")
    rolled = withd.rollup("discipline", "country").agg(
        *medal_counts_agg(), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "discipline_country").when(F.col("_gid") == 1, "discipline").otherwise("all")
    return rolled.select(level.alias("level"), "discipline", "country", "gold", "silver", "bronze", "total")


def medal_table_by_category(load: Load) -> DataFrame:
    mc = medal_winner_countries(load).join(load.sport_events.select("event_id", "category"), "event_id")
    counts = mc.groupBy("category", "country").agg(*medal_counts_agg())
    return rank_groups(counts, medal_order(), partition=["category"]).select(
        "category", "country", "gold", "silver", "bronze", "total", "rank")


def event_entry_counts(load: Load) -> DataFrame:
    regs = load.registrations.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_registrations"),
        F.count_if(F.col("kind") == "athlete").alias("n_individual"),
        F.count_if(F.col("kind") == "team").alias("n_team"),
    )
    med = load.medals.groupBy("event_id").agg(F.count(F.lit(1)).alias("n_medals"))
    out = load.sport_events.select("event_id", "discipline", "form").join(regs, "event_id", "left").join(
        med, "event_id", "left")
    return out.select("event_id", "discipline", "form",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("n_registrations", "n_individual", "n_team", "n_medals")])


def daily_event_schedule(sport_events_df: DataFrame) -> DataFrame:
    return sport_events_df.groupBy("event_date", "discipline").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("form").isin(FORM_TEAM, FORM_PAIR)).alias("n_team_events"),
    )


def age_distribution(athletes: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return athlete_ages(athletes, as_of).groupBy("category", "age").agg(F.count(F.lit(1)).alias("n_athletes"))


def team_country_mismatch(load: Load) -> DataFrame:
    members = load.memberships.join(load.athletes.select("athlete_id", F.col("country").alias("a_country")),
                                    "athlete_id")
    joined = members.join(load.teams, "team_id")
    agg = joined.groupBy("team_id", "country").agg(
        F.count(F.lit(1)).alias("n_members_loaded"),
        F.count_if(F.col("a_country") != F.col("country")).alias("n_other_country"),
    )
    return agg.where(F.col("n_other_country") > 0)


def approx_age_quantiles(athletes: DataFrame, as_of: _dt.date = DEFAULT_AS_OF, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile age per country (Greenwald-Khanna sketch)."""
    ages = athlete_ages(athletes, as_of)
    return ages.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_athletes"),
        F.percentile_approx("age", [0.5, 0.9], accuracy).alias("_q"),
    ).select("country", "n_athletes", F.col("_q")[0].cast("long").alias("median_age"),
             F.col("_q")[1].cast("long").alias("p90_age"))
