"""Data model: sheet layouts, id bounds, value lists and table specs.

All bounds are parameters of the jobs; the values here are the defaults.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import types as T

# Sheet names inside a workbook and the table each one is read into.
ATHLETE_SHEET = "LesSportifsEQ"
EVENT_SHEET = "LesEpreuves"
ENTRY_SHEET = "LesInscriptions"
RESULT_SHEET = "LesResultats"

SHEET_TABLES = {
    ATHLETE_SHEET: "athlete_sheet",
    EVENT_SHEET: "event_sheet",
    ENTRY_SHEET: "entry_sheet",
    RESULT_SHEET: "result_sheet",
}
REQUIRED_SHEETS = (ATHLETE_SHEET, EVENT_SHEET)

# Cell columns of each sheet, in sheet order.
SHEET_COLUMNS = {
    "athlete_sheet": ["numSp", "nomSp", "prenomSp", "pays", "categorieSp", "dateNaisSp", "numEq"],
    "event_sheet": ["numEp", "nomEp", "formeEp", "nomDi", "categorieEp", "nbSportifsEp", "dateEp"],
    "entry_sheet": ["numIn", "numEp"],
    "result_sheet": ["numEp", "gold", "silver", "bronze"],
}

ROW_ID = ["source_file", "row_no"]


def sheet_schema(table: str) -> T.StructType:
    """Declared all-string schema of a raw sheet table, plus its row position."""
    fields = [T.StructField("source_file", T.StringType()), T.StructField("row_no", T.LongType())]
    fields += [T.StructField(c, T.StringType()) for c in SHEET_COLUMNS[table]]
    return T.StructType(fields)


WORKBOOKS_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("sheets", T.ArrayType(T.StringType())),
])

KEY_ACTIONS_SCHEMA = T.StructType([
    T.StructField("action_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("old_key", T.StringType()),
    T.StructField("new_key", T.StringType()),
    T.StructField("note", T.StringType()),
])

# Cell texts read as missing values: the spreadsheet reader's NA spellings.
# The text "null" is also missing in any letter case (handled separately).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan",
)

# Allowed values, matched exactly (case, accents and spaces count).
EVENT_FORMS = ("individuelle", "par equipe", "par couple")
EVENT_CATEGORIES = ("feminin", "masculin", "mixte")
ATHLETE_CATEGORIES = ("feminin", "masculin")
MEDALS = ("gold", "silver", "bronze")

FORM_INDIVIDUAL = "individuelle"
FORM_TEAM = "par equipe"
FORM_PAIR = "par couple"
CATEGORY_MIXED = "mixte"

DEFAULT_AS_OF = _dt.date(2026, 1, 1)
DEFAULT_DISCIPLINE = "Ski alpin"

# Registration rules, in the order the gate checks them.
RULES_INDIVIDUAL = ("individual_form", "category")
RULES_TEAM = ("team_form", "pair_size", "team_size")


@dataclass(frozen=True)
class Bounds:
    """Id bounds: table bounds (what a table accepts) and routing bounds.

    Routing sends a participant id below ``team_below`` to the team tables and
    one in ``athlete_lo..athlete_hi`` to the athlete tables; anything else is of
    unknown kind. Table bounds are narrower, so some registrations dangle.
    """

    team_lo: int = 1
    team_hi: int = 100_000_000
    athlete_lo: int = 1_000_000_000
    athlete_hi: int = 1_500_000_000
    team_below: int = 1_000_000_000
    route_athlete_lo: int = 1_000_000_000
    route_athlete_hi: int = 2_000_000_000


DEFAULT_BOUNDS = Bounds()

# The nine published tables, in parent-before-child order.
PUBLISHED_TABLES = (
    "disciplines", "teams", "athletes", "memberships", "sport_events",
    "registrations", "individual_registrations", "team_registrations", "medals",
)


@dataclass(frozen=True)
class ForeignKey:
    name: str
    child: str
    child_cols: tuple
    parent: str
    parent_cols: tuple
    on_delete: str
    child_filter: str | None = None


# The schema's foreign keys; all cascade on update.
FOREIGN_KEYS = (
    ForeignKey("sport_events.discipline", "sport_events", ("discipline",), "disciplines", ("discipline",), "restrict"),
    ForeignKey("memberships.athlete_id", "memberships", ("athlete_id",), "athletes", ("athlete_id",), "cascade"),
    ForeignKey("memberships.team_id", "memberships", ("team_id",), "teams", ("team_id",), "cascade"),
    ForeignKey("registrations.event_id", "registrations", ("event_id",), "sport_events", ("event_id",), "restrict"),
    ForeignKey("individual_registrations.registration", "individual_registrations",
               ("registration_id", "event_id"), "registrations", ("registration_id", "event_id"), "cascade"),
    ForeignKey("individual_registrations.athlete_id", "individual_registrations", ("athlete_id",),
               "athletes", ("athlete_id",), "restrict"),
    ForeignKey("team_registrations.registration", "team_registrations",
               ("registration_id", "event_id"), "registrations", ("registration_id", "event_id"), "cascade"),
    ForeignKey("team_registrations.team_id", "team_registrations", ("team_id",), "teams", ("team_id",), "restrict"),
    ForeignKey("medals.gold", "medals", ("registration_id", "event_id"), "registrations",
               ("registration_id", "event_id"), "cascade", "gold"),
    ForeignKey("medals.silver", "medals", ("registration_id", "event_id"), "registrations",
               ("registration_id", "event_id"), "cascade", "silver"),
    ForeignKey("medals.bronze", "medals", ("registration_id", "event_id"), "registrations",
               ("registration_id", "event_id"), "cascade", "bronze"),
)
