"""Loading competitions straight from their workbook files, each file as one transaction.

Ids are valid within their file only, so every key and join includes the file,
and all files are normalised and checked together in the same set-based steps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.cells import clean, participant_kind
from podium.model import DEFAULT_BOUNDS, REQUIRED_SHEETS, SHEET_COLUMNS, SHEET_TABLES, Bounds
from podium.operators.ordering import first_per_key, rank_groups
from podium.plans import tables as TB
from podium.plans.analytics import medal_counts_agg, medal_order
from podium.plans.rules import registration_gate, rule_flags
from podium.session import ensure_checkpoint_dir
from podium.sources import store
from podium.sources.sheets import Sheets
from podium.sources.workbook import parse_workbooks

FILE = "source_file"


def tables_by_file(sheets: Sheets, bounds: Bounds = DEFAULT_BOUNDS) -> dict[str, DataFrame]:
    """The nine tables with the file of each row; registrations are numbered within their file."""
    def first(rows: DataFrame, *keys: str, keep: list[str]) -> DataFrame:
        return first_per_key(rows, [FILE, *keys], order=["row_no"], keep=keep).drop("row_no")

    rows = TB.parsed_athlete_rows(sheets.athlete)
    events = TB.parsed_event_rows(sheets.event).where(TB.valid_event_row())
    order = ["phase", "row_no", "medal_ord"]
    pairs = first_per_key(TB.mentions(sheets.entry, sheets.result), [FILE, "participant_id", "event_id"], order=order)
    # A file holds at most as many rows as a spreadsheet can, so one task can number them.
    number = F.row_number().over(Window.partitionBy(FILE).orderBy(*order)).cast("long")
    registrations = pairs.select(FILE, number.alias("registration_id"), "event_id", "participant_id",
                                 participant_kind("participant_id", bounds).alias("kind")).checkpoint()
    winners = first(TB.medal_cells(sheets.result), "event_id", "medal", keep=["participant_id"])
    subtype = {kind: registrations.where(F.col("kind") == kind).select(
        FILE, "registration_id", "event_id", F.col("participant_id").alias(f"{kind}_id")) for kind in ("athlete", "team")}
    return {
        "disciplines": sheets.event.select(FILE, clean("nomDi").alias("discipline")).where("discipline is not null").distinct(),
        "teams": first(rows.where("team_id is not null"), "team_id", keep=["country"]).where(
            F.col("country").isNotNull() & F.col("team_id").between(bounds.team_lo, bounds.team_hi)),
        "athletes": first(rows.where(TB.valid_athlete_row(bounds)), "athlete_id",
                          keep=["last_name", "first_name", "country", "category", "birth_date"]),
        "memberships": rows.select(FILE, "athlete_id", "team_id").dropna().distinct(),
        "sport_events": first(events, "event_id", keep=TB.EVENT_COLUMNS),
        "registrations": registrations,
        "individual_registrations": subtype["athlete"],
        "team_registrations": subtype["team"],
        "medals": winners.join(registrations, [FILE, "participant_id", "event_id"]).select(FILE, "event_id", "medal", "registration_id"),
    }


def _top_countries(tables: dict[str, DataFrame]) -> DataFrame:
    """The first country of each file's medal table."""
    countries = tables["teams"].select(FILE, F.col("team_id").alias("participant_id"), "country").union(
        tables["athletes"].select(FILE, "athlete_id", "country"))
    won = tables["medals"].join(tables["registrations"].select(FILE, "registration_id", "participant_id"), [FILE, "registration_id"])
    counts = won.join(countries, [FILE, "participant_id"], "left").groupBy(FILE, "country").agg(*medal_counts_agg())
    return rank_groups(counts, medal_order(), partition=[FILE]).where("rank = 1").select(FILE, F.col("country").alias("top_country"))


def load_workbook_files(files: DataFrame, out_root: str, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Load each workbook of ``files`` (source_file, content) whole or not at all; one row per file says how it went.

    ``status`` is unreadable (no complete workbook), incomplete (a required sheet
    is absent), aborted (a registration breaks an eligibility rule) or published.
    The nine tables of the published files become visible together, as one
    snapshot under ``out_root``.
    """
    spark = files.sparkSession
    ensure_checkpoint_dir(spark)
    parsed = parse_workbooks(files, {sheet: SHEET_COLUMNS[table] for sheet, table in SHEET_TABLES.items()}).checkpoint()
    found = parsed.where("row_no is null").groupBy(FILE).agg(
        F.max(F.col("sheet").isNull()).alias("broken"), F.collect_set("sheet").alias("sheets"))
    absent = reduce(lambda a, b: a | b, [~F.array_contains("sheets", s) for s in REQUIRED_SHEETS])
    state = files.select(FILE).join(found, FILE, "left").select(
        FILE, F.when(F.col("broken"), "unreadable").when(F.coalesce(absent, F.lit(True)), "incomplete").alias("problem"))
    whole = parsed.where("row_no is not null").join(state.where("problem is null"), FILE, "left_semi")
    sheets = Sheets(*[
        whole.where(F.col("sheet") == sheet).select(FILE, "row_no", *[F.col("cells")[i].alias(c) for i, c in enumerate(SHEET_COLUMNS[table])])
        for sheet, table in SHEET_TABLES.items()])
    tables = tables_by_file(sheets, bounds)
    gate = registration_gate(rule_flags(TB.TableSet(tables), scope=(FILE,)), scope=(FILE,))

    counted = {"n_violations": gate, "n_athletes": tables["athletes"], "n_events": tables["sport_events"],
               "n_registrations": tables["registrations"], "n_medals": tables["medals"]}
    rows = reduce(DataFrame.union, [df.select(FILE, F.lit(name).alias("counted")) for name, df in counted.items()])
    counts = rows.groupBy(FILE).agg(*[F.count_if(F.col("counted") == name).alias(name) for name in counted])
    loadable = F.col("problem").isNull()
    numbers = [F.when(loadable, F.coalesce(name, F.lit(0))).cast("long").alias(name) for name in counted]
    outcome = state.join(counts, FILE, "left").join(_top_countries(tables), FILE, "left").select(
        FILE, F.coalesce("problem", F.when(F.col("n_violations") > 0, "aborted").otherwise("published")).alias("status"),
        *numbers, "top_country").checkpoint()
    published = outcome.where("status = 'published'").select(FILE)
    store.publish(spark, {name: df.join(published, FILE, "left_semi") for name, df in tables.items()}, out_root)
    return outcome
