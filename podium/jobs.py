"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds one Parquet table per raw input (athlete_sheet,
event_sheet, entry_sheet, result_sheet, workbooks, key_actions). Every job
reads only the tables it needs and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.cells import clean, parse_int
from podium.functions.cells import participant_kind as kind_of
from podium.model import DEFAULT_AS_OF, DEFAULT_DISCIPLINE, FOREIGN_KEYS, SHEET_COLUMNS, SHEET_TABLES
from podium.operators import integrity as I
from podium.plans import analytics as A
from podium.plans import deliveries as D
from podium.plans import identity as ID
from podium.plans import influence as IN
from podium.plans import files as FL
from podium.plans import history as H
from podium.plans import incremental as INC
from podium.plans import keyapply as KA
from podium.plans import keylog as K
from podium.plans import load as L
from podium.plans import merging as M
from podium.plans import quality as Q
from podium.plans import recheck as RC
from podium.plans import repair as RP
from podium.plans import rules as R
from podium.plans import spellings as SP
from podium.plans import startlists as ST
from podium.plans import tables as TB
from podium.plans import withdrawal as W
from podium.plans.reviews import reviewed_pairs
from podium.session import ensure_checkpoint_dir, scratch_path
from podium.sources import store
from podium.sources.sheets import Sheets, read_identity_reviews, read_key_actions, read_workbook_files, read_workbooks
from podium.sources.workbook import parse_workbooks


def _load(spark: SparkSession, data_dir: str) -> TB.Load:
    return TB.Load(Sheets.read(spark, data_dir))


# ------------------------------------------------------------- tables


def disciplines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).disciplines


def teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).teams


def athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).athletes


def memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).memberships


def sport_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).sport_events


def participant_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    sheet = Sheets.read(spark, data_dir).entry
    texts = sheet.select(clean("numIn").alias("participant_text")).where(
        F.col("participant_text").isNotNull()).distinct()
    pid = parse_int("participant_text")
    return texts.select("participant_text", pid.alias("participant_id"),
                        kind_of(pid).alias("kind"))


def registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).entry_registrations


def registration_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).backfill


def registration_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).subtypes


def results_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).results_long


def medals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).medals


# ------------------------------------------------------------- analytics


def athlete_ages(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return A.athlete_ages(_load(spark, data_dir).athletes, as_of)


def team_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    load = _load(spark, data_dir)
    return A.team_sizes(load.teams, load.memberships)


def gold_team_avg_age(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return A.gold_team_avg_age(_load(spark, data_dir), as_of)


def medal_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.medal_countries(_load(spark, data_dir))


def medal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.medal_counts(A.medal_winner_countries(_load(spark, data_dir)))


def medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.medal_table(A.medal_counts(A.medal_winner_countries(_load(spark, data_dir))))


def medal_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline result: raw sheets to the ranked country medal table."""
    return medal_table(spark, data_dir)


def medal_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country medal table after each delivered workbook, in order of delivery."""
    return H.medal_table_history(read_workbooks(spark, data_dir), Sheets.read(spark, data_dir))


def events_by_discipline(spark: SparkSession, data_dir: str, discipline: str = DEFAULT_DISCIPLINE) -> DataFrame:
    return A.events_by_discipline(_load(spark, data_dir).sport_events, discipline)


def athlete_medal_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.athlete_medal_tally(_load(spark, data_dir))


def top_medallists(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_medallists(_load(spark, data_dir), 10)


def team_medal_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.team_medal_tally(_load(spark, data_dir))


def country_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.country_participation(_load(spark, data_dir))


def discipline_medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.discipline_medal_table(_load(spark, data_dir))


def medal_table_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.medal_table_by_category(_load(spark, data_dir))


def event_entry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.event_entry_counts(_load(spark, data_dir))


def daily_event_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_event_schedule(_load(spark, data_dir).sport_events)


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.age_distribution(_load(spark, data_dir).athletes, DEFAULT_AS_OF)


def team_country_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.team_country_mismatch(_load(spark, data_dir))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_age_quantiles(_load(spark, data_dir).athletes, DEFAULT_AS_OF)


# ------------------------------------------------------------- quality and checks


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.normalize_nulls(Sheets.read(spark, data_dir).athlete, "athlete_sheet")


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.cast_event_columns(Sheets.read(spark, data_dir).event)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_not_null(Sheets.read(spark, data_dir).athlete)


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_domain(Sheets.read(spark, data_dir))


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_range(Sheets.read(spark, data_dir).athlete)


def check_event_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_event_size(Sheets.read(spark, data_dir).event)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_unique(Sheets.read(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan counts per foreign key; registrations are computed once for all eleven checks."""
    return I.check_foreign_keys(L.prepared_load(spark, Sheets.read(spark, data_dir)).tables(), FOREIGN_KEYS)


def quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts of rejected rows by sheet and reason; the rejected rows are written first.

    The quarantine (every rejected row with all its reasons) is written to
    ``out_dir`` (default: a new folder under the checkpoint folder) and the
    counts are read back from it.
    """
    out_dir = out_dir or scratch_path(spark, "quarantine")
    Q.rejected_rows(Sheets.read(spark, data_dir)).write.mode("errorifexists").parquet(out_dir)
    return Q.reason_counts(spark.read.parquet(out_dir))


def rejected_row_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected sheet row with all its reasons, to send back to whoever wrote the workbook."""
    return Q.rejected_rows(Sheets.read(spark, data_dir))


def repair_rejected_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected rows after repairing cells that are only written differently; the repaired rows are written to ``out_dir``."""
    return RP.repair_rejected_rows(Sheets.read(spark, data_dir), out_dir or scratch_path(spark, "repaired"))


def staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.staging_load(Sheets.read(spark, data_dir))


def conform_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.conform_sheets(read_workbooks(spark, data_dir), Sheets.read(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.column_profile(Sheets.read(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.approx_column_profile(Sheets.read(spark, data_dir))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    load = _load(spark, data_dir)
    return Q.reconcile_counts(load.sheets, load.sport_events, load.athletes)


def conflicting_athlete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.conflicting_rows(Sheets.read(spark, data_dir).athlete, "numSp",
                              ["nomSp", "prenomSp", "pays", "categorieSp", "dateNaisSp"]) \
        .withColumnRenamed("id", "athlete_id")


def conflicting_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.conflicting_rows(Sheets.read(spark, data_dir).event, "numEp",
                              ["nomEp", "formeEp", "nomDi", "categorieEp", "nbSportifsEp", "dateEp"]) \
        .withColumnRenamed("id", "event_id")


# ------------------------------------------------------------- rules


def _flags(spark: SparkSession, data_dir: str):
    load = _load(spark, data_dir)
    return load, R.rule_flags(load)


def rule_individual_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.form_violations(_load(spark, data_dir), "individual_form")


def rule_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rule_violations(_flags(spark, data_dir)[1], "category")


def rule_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.form_violations(_load(spark, data_dir), "team_form")


def rule_pair_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rule_violations(_flags(spark, data_dir)[1], "pair_size")


def rule_team_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rule_violations(_flags(spark, data_dir)[1], "team_size")


def registration_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.registration_gate(_flags(spark, data_dir)[1])


def violations_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    load, flags = _flags(spark, data_dir)
    return R.violations_by_country(load, R.registration_gate(flags))


def rule_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations whose eligibility verdict on arrival no longer holds after later deliveries."""
    ensure_checkpoint_dir(spark)
    return RC.rule_recheck(read_workbooks(spark, data_dir), Sheets.read(spark, data_dir))


def athlete_schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes due in several events on one day, through their own entries or their teams'."""
    return R.schedule_conflicts(_load(spark, data_dir))


def athlete_identity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of athlete ids that reviews found to be the same person or different ones."""
    ensure_checkpoint_dir(spark)
    return reviewed_pairs(read_identity_reviews(spark, data_dir))


# ------------------------------------------------------------- load and publish


def load_workbooks(spark: SparkSession, data_dir: str, out_root: str | None = None, policy: str = "flag") -> DataFrame:
    """Full load; one row per published table with its row count.

    ``policy`` says what happens to registrations that break an eligibility
    rule: flag keeps and reports them, quarantine leaves them out, abort raises
    and publishes nothing.
    """
    out_root = out_root or scratch_path(spark, "published")
    pub = L.load_workbooks(spark, Sheets.read(spark, data_dir), out_root, policy=policy)
    return I.row_counts(pub.tables.tables()).select(F.col("name").alias("table_name"), "n_rows")


def quarantine_load(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Load under the quarantine policy; the published medals."""
    out_root = out_root or scratch_path(spark, "published")
    pub = L.load_workbooks(spark, Sheets.read(spark, data_dir), out_root, policy="quarantine")
    return pub.tables.medals.select("event_id", "medal", "registration_id")


def start_lists(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Numbered participants of every event, without entries that break an eligibility rule."""
    out_root = out_root or scratch_path(spark, "published")
    return ST.start_lists(L.load_workbooks(spark, Sheets.read(spark, data_dir), out_root, policy="quarantine").tables)


def merge_identities(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish a load in which every person has one athlete id; the persons merged and what they hold now."""
    return M.merge_identities(spark, Sheets.read(spark, data_dir), read_identity_reviews(spark, data_dir),
                              out_root or scratch_path(spark, "published"))


def withdraw_workbook(spark: SparkSession, data_dir: str, source_file: str = "incoming/wb000000001.xlsx", out_root: str | None = None) -> DataFrame:
    """Publish the load again without one workbook; every row that disappears, changes or appears because of that."""
    return W.withdraw_workbook(spark, Sheets.read(spark, data_dir), source_file, out_root or scratch_path(spark, "published"))


def value_spellings(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The preferred spelling of every country and discipline; a load that uses only those is published, with its medal table."""
    return SP.publish_preferred(spark, Sheets.read(spark, data_dir), out_root or scratch_path(spark, "published"))


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the four sheets of all workbook files, as text: sheet_table, source_file, row_no, column_name, value."""
    rows = parse_workbooks(read_workbook_files(spark, data_dir), {sheet: SHEET_COLUMNS[table] for sheet, table in SHEET_TABLES.items()})
    names = F.create_map(*[F.lit(x) for sheet, table in SHEET_TABLES.items() for x in (sheet, table)])
    columns = F.create_map(*[x for sheet, table in SHEET_TABLES.items() for x in (F.lit(sheet), F.lit(SHEET_COLUMNS[table]))])
    return rows.where("row_no is not null").select(
        names[F.col("sheet")].alias("sheet_table"), "source_file", "row_no", F.inline(F.arrays_zip(columns[F.col("sheet")].alias("column_name"),
                                                                                                  F.col("cells").alias("value"))))


def load_workbook_files(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Load every workbook file whole or not at all; what became of each."""
    return FL.load_workbook_files(read_workbook_files(spark, data_dir), out_root or scratch_path(spark, "published"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    load = _load(spark, data_dir)
    m = load.medals
    frames = {
        "gold": m.where(F.col("medal") == "gold"),
        "silver": m.where(F.col("medal") == "silver"),
        "bronze": m.where(F.col("medal") == "bronze"),
        "athlete_ages": A.athlete_ages(load.athletes, DEFAULT_AS_OF),
        "team_sizes": A.team_sizes(load.teams, load.memberships),
        "gold_team_avg_age": A.gold_team_avg_age(load, DEFAULT_AS_OF),
        "medal_table": A.medal_table(A.medal_counts(A.medal_countries(load))),
    }
    return I.row_counts(frames)


# ------------------------------------------------------------- key-change log


def latest_key_action(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.latest_key_action(read_key_actions(spark, data_dir))


def resolve_key_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return K.resolve_key_renames(read_key_actions(spark, data_dir))


def delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.delete_restrict(read_key_actions(spark, data_dir), _load(spark, data_dir))


def delete_cascade(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply unblocked athlete and team deletes; write the reduced tables; the memberships left."""
    out_root = out_root or scratch_path(spark, "published")
    changed = K.delete_cascade(read_key_actions(spark, data_dir), _load(spark, data_dir))
    snap = store.publish(spark, changed, out_root)
    return store.read_snapshot(spark, snap)["memberships"].select("athlete_id", "team_id")


def update_cascade(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply event id renames to every referring table, written together; the registrations after."""
    out_root = out_root or scratch_path(spark, "published")
    changed = K.update_cascade(read_key_actions(spark, data_dir), _load(spark, data_dir))
    snap = store.publish(spark, changed, out_root)
    return store.read_snapshot(spark, snap)["registrations"].select(
        "registration_id", "event_id", "participant_id", "kind")


# ------------------------------------------------------------- deliveries and participants


def lost_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.lost_medals(_load(spark, data_dir))


def unknown_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.unknown_participants(_load(spark, data_dir))


def participant_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.participant_load(_load(spark, data_dir))


def approx_event_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.approx_event_participants(Sheets.read(spark, data_dir).entry)


def daily_new_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.daily_new_registrations(Sheets.read(spark, data_dir).entry, read_workbooks(spark, data_dir))


def workbook_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many medals would be lost or change hands or country without each workbook."""
    ensure_checkpoint_dir(spark)
    return IN.workbook_influence(read_workbooks(spark, data_dir), Sheets.read(spark, data_dir))


def participants_between(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """About how many participants the workbooks delivered between any two days enter; the daily summaries are written to ``out_dir``."""
    ensure_checkpoint_dir(spark)
    out_dir = out_dir or scratch_path(spark, "daily-participants")
    D.daily_participants(Sheets.read(spark, data_dir).entry, read_workbooks(spark, data_dir)).write.mode("errorifexists").parquet(out_dir)
    return D.participants_between(spark.read.parquet(out_dir))


def late_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.late_workbooks(read_workbooks(spark, data_dir))


def duplicate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.duplicate_workbooks(read_workbooks(spark, data_dir), Sheets.read(spark, data_dir))


def duplicate_person_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.duplicate_person_candidates(_load(spark, data_dir).athletes)


def athlete_identity_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athlete ids that the learned identity model links to another id, with their person.

    The model is learned from the athlete sheet itself (see
    ``podium.plans.identity``); the keyed sheet rows are checkpointed once
    because learning and linking both read them.
    """
    ensure_checkpoint_dir(spark)
    rows = ID.identity_rows(Sheets.read(spark, data_dir).athlete).checkpoint(eager=True)
    return ID.link(rows, ID.learn(rows))


def athlete_identity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model behind ``athlete_identity_match``: per field and agreement level,
    how often true matches and random pairs agree, the resulting weight, and the cut."""
    ensure_checkpoint_dir(spark)
    rows = ID.identity_rows(Sheets.read(spark, data_dir).athlete).checkpoint(eager=True)
    return ID.learn(rows).table(spark)


def athlete_identity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well ``athlete_identity_match`` agrees with the reviewed pairs, which it never reads."""
    return ID.link_quality(athlete_identity_match(spark, data_dir), athlete_identity_labels(spark, data_dir), athletes(spark, data_dir))


# ------------------------------------------------------------- incremental loads


def insert_or_ignore(spark: SparkSession, data_dir: str, cutoff: str = "2026-07-01",
                     skipped_dir: str | None = None) -> DataFrame:
    """Append the athletes of late workbooks to the athletes stored from earlier ones.

    Stored: athletes built from workbooks received before ``cutoff``; batch:
    the athlete rows of every other workbook. ``cutoff`` is a day in UTC.
    Returns the resulting table with ``origin`` (stored or batch). The skipped
    batch rows, each with the constraint it broke, are written to
    ``skipped_dir`` (default: a new folder under the checkpoint folder).
    """
    wb = read_workbooks(spark, data_dir)
    early = wb.where(F.col("received_at") < F.lit(f"{cutoff}T00:00:00Z").cast("timestamp")).select("source_file")
    sheet = Sheets.read(spark, data_dir).athlete
    stored = TB.athletes(sheet.join(early, "source_file", "left_semi"))
    cols = ["athlete_id", "last_name", "first_name", "country", "category", "birth_date"]
    batch = TB.parsed_athlete_rows(sheet.join(early, "source_file", "left_anti"))
    accepted, skipped = INC.insert_or_ignore(stored, batch, ["athlete_id"], TB.athlete_checks())
    skipped.write.mode("errorifexists").parquet(skipped_dir or scratch_path(spark, "skipped"))
    return stored.select(*cols, F.lit("stored").alias("origin")).unionByName(
        accepted.select(*cols, F.lit("batch").alias("origin")))


def incremental_load(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load every workbook in delivery order into an incremental store; the final registrations."""
    ensure_checkpoint_dir(spark)
    root = store_root or scratch_path(spark, "incremental")
    tables = INC.IncrementalStore(spark, root).run(read_workbooks(spark, data_dir), Sheets.read(spark, data_dir))
    return INC.registrations_with_kind(tables)


def apply_key_actions(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Replay the key-change log on the loaded tables, publish the result; each request's status."""
    ensure_checkpoint_dir(spark)
    out_root = out_root or scratch_path(spark, "published")
    tables = _load(spark, data_dir)
    outcome = KA.replay(read_key_actions(spark, data_dir), tables).checkpoint(eager=True)
    changed = KA.apply_key_mapping(tables, outcome)
    store.publish(spark, changed, out_root)
    return outcome.where(F.col("row_type") == "action").select("action_id", "status")
