"""Normalisation: from raw sheets to the nine competition tables.

Each function is lazy; :class:`Load` wires them together so a query builds
only the tables it needs and Catalyst sees one plan.
"""

from __future__ import annotations

from functools import cached_property, reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.cells import clean, parse_date, parse_int, participant_kind
from podium.model import (
    ATHLETE_CATEGORIES, DEFAULT_BOUNDS, EVENT_CATEGORIES, EVENT_FORMS, MEDALS, Bounds,
)
from podium.operators.ordering import BUCKET_ROWS, dense_number, first_per_key, row_bucket
from podium.session import scratch_path
from podium.sources.sheets import Sheets

# ---------------------------------------------------------------- parsing


def parsed_athlete_rows(sheet: DataFrame) -> DataFrame:
    """Athlete sheet with missing cells as NULL and ids and dates parsed."""
    return sheet.select(
        "source_file", "row_no",
        parse_int("numSp").alias("athlete_id"),
        clean("nomSp").alias("last_name"),
        clean("prenomSp").alias("first_name"),
        clean("pays").alias("country"),
        clean("categorieSp").alias("category"),
        clean("dateNaisSp").alias("birth_text"),
        parse_date("dateNaisSp").alias("birth_date"),
        parse_int("numEq").alias("team_id"),
    )


def parsed_event_rows(sheet: DataFrame) -> DataFrame:
    """Event sheet with missing cells as NULL and id, size and date parsed."""
    return sheet.select(
        "source_file", "row_no",
        parse_int("numEp").alias("event_id"),
        clean("nomEp").alias("event_name"),
        clean("formeEp").alias("form"),
        clean("nomDi").alias("discipline"),
        clean("categorieEp").alias("category"),
        clean("nbSportifsEp").alias("size_text"),
        parse_int("nbSportifsEp").alias("team_size"),
        clean("dateEp").alias("date_text"),
        parse_date("dateEp").alias("event_date"),
    )


def athlete_checks(bounds: Bounds = DEFAULT_BOUNDS) -> dict:
    """The constraints of the athletes table by name; a condition that is NULL is broken."""
    required = ("athlete_id", "last_name", "first_name", "country", "category", "birth_date")
    return {f"{c}_required": F.col(c).isNotNull() for c in required} | {
        "athlete_id_range": F.col("athlete_id").between(bounds.athlete_lo, bounds.athlete_hi),
        "category_domain": F.col("category").isin(list(ATHLETE_CATEGORIES)),
    }


def valid_athlete_row(bounds: Bounds = DEFAULT_BOUNDS):
    return reduce(and_, athlete_checks(bounds).values())


def valid_event_row():
    """Event row checks; the size check is the effective one (NULL or positive)."""
    return (
        F.col("event_id").isNotNull()
        & F.col("event_name").isNotNull()
        & F.col("form").isin(list(EVENT_FORMS))
        & F.col("discipline").isNotNull()
        & F.col("category").isin(list(EVENT_CATEGORIES))
        & (F.col("size_text").isNull() | (F.col("team_size") > 0))
        & (F.col("date_text").isNull() | F.col("event_date").isNotNull())
    )


def entry_rows(sheet: DataFrame) -> DataFrame:
    """Entry rows whose participant and event cells both parse as integers."""
    return sheet.select(
        "source_file", "row_no",
        parse_int("numIn").alias("participant_id"),
        parse_int("numEp").alias("event_id"),
    ).where(F.col("participant_id").isNotNull() & F.col("event_id").isNotNull())


def medal_cells(sheet: DataFrame) -> DataFrame:
    """One row per usable medal cell: (source_file, row_no, medal, medal_ord, event_id, participant_id)."""
    cells = F.array(*[
        F.struct(F.lit(m).alias("medal"), F.lit(i).alias("medal_ord"), F.col(m).alias("cell"))
        for i, m in enumerate(MEDALS)
    ])
    return (
        sheet.select("source_file", "row_no", parse_int("numEp").alias("event_id"),
                     F.inline(cells))
        .select("source_file", "row_no", "medal", "medal_ord", "event_id",
                parse_int("cell").alias("participant_id"))
        .where(F.col("event_id").isNotNull() & F.col("participant_id").isNotNull())
    )


# ---------------------------------------------------------------- tables


def disciplines(event_sheet: DataFrame) -> DataFrame:
    return event_sheet.select(clean("nomDi").alias("discipline")).where(F.col("discipline").isNotNull()).distinct()


def teams(athlete_sheet: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """A team takes the country of its first sheet row; checks run after that choice."""
    rows = parsed_athlete_rows(athlete_sheet).where(F.col("team_id").isNotNull())
    first = first_per_key(rows, ["team_id"], keep=["country"])
    return first.where(
        F.col("country").isNotNull() & F.col("team_id").between(bounds.team_lo, bounds.team_hi)
    ).select("team_id", "country")


def athletes(athlete_sheet: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """First valid row per athlete id; checks run before the choice."""
    rows = parsed_athlete_rows(athlete_sheet).where(valid_athlete_row(bounds))
    cols = ["last_name", "first_name", "country", "category", "birth_date"]
    return first_per_key(rows, ["athlete_id"], keep=cols).select("athlete_id", *cols)


def memberships(athlete_sheet: DataFrame) -> DataFrame:
    """Distinct parsed (athlete, team) pairs, whatever else the row holds."""
    return (
        parsed_athlete_rows(athlete_sheet)
        .select("athlete_id", "team_id")
        .where(F.col("athlete_id").isNotNull() & F.col("team_id").isNotNull())
        .distinct()
    )


EVENT_COLUMNS = ["event_name", "form", "discipline", "category", "event_date", "team_size"]


def sport_events(event_sheet: DataFrame) -> DataFrame:
    """First valid row per event id; date and declared size may be NULL."""
    rows = parsed_event_rows(event_sheet).where(valid_event_row())
    return first_per_key(rows, ["event_id"], keep=EVENT_COLUMNS).select("event_id", *EVENT_COLUMNS)


def results_long(result_sheet: DataFrame) -> DataFrame:
    """One row per usable medal cell with ``seq``, its 1..n position in results order."""
    # A verbatim repeat of a sheet row shares its (source_file, row_no): one cell each.
    cells = medal_cells(result_sheet).dropDuplicates(["source_file", "row_no", "medal"])
    numbered = dense_number(
        cells, order=["source_file", "row_no", "medal_ord"],
        buckets=["source_file", row_bucket()], out="seq",
    )
    return numbered.select("source_file", "row_no", "medal", "event_id", "participant_id", "seq")


def mentions(entry_sheet: DataFrame, result_sheet: DataFrame) -> DataFrame:
    """Every (participant, event) pair of the entries (phase 0) and of the medal cells (phase 1), with its place."""
    entries = entry_rows(entry_sheet).select(
        "participant_id", "event_id", F.lit(0).alias("phase"), "source_file", "row_no", F.lit(0).alias("medal_ord"))
    medallists = medal_cells(result_sheet).select(
        "participant_id", "event_id", F.lit(1).alias("phase"), "source_file", "row_no", "medal_ord")
    return entries.unionByName(medallists)


def sheet_starts(entry_sheet: DataFrame, result_sheet: DataFrame) -> DataFrame:
    """Where the rows of each workbook start if all entry sheets, then all result sheets, stood one below the other.

    Columns: phase, source_file, low (the first row_no) and start (its place, which is
    negative for entries; the first result row has place 0).
    """
    spark = entry_sheet.sparkSession
    rows = entry_sheet.select(F.lit(0).alias("phase"), "source_file", "row_no").unionByName(
        result_sheet.select(F.lit(1).alias("phase"), "source_file", "row_no"))
    spans = rows.groupBy("phase", "source_file").agg(F.min("row_no").alias("low"), (F.max("row_no") - F.min("row_no") + 1).alias("size"))
    # One row per workbook and sheet: a single ordered pass over this small table is cheap.
    order = Window.partitionBy("phase").orderBy("source_file")
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    entries = F.sum("size").over(Window.partitionBy("phase"))
    starts = spans.select("phase", "source_file", "low", (before - F.when(F.col("phase") == 0, entries).otherwise(0)).alias("start"))
    # Read back from files, whose size tells Spark whether the sheets have to move for a join.
    folder = scratch_path(spark, "sheet-starts")
    starts.write.parquet(folder)
    return spark.read.schema("phase int, source_file string, low long, start long").parquet(folder)


def all_registrations(entry_sheet: DataFrame, result_sheet: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Entry registrations numbered 1..n by first appearance, then backfilled medallists.

    Entry rows and medal cells are unioned and reduced once per
    (participant, event) pair to their first occurrence, entries before
    results. A pair seen only in results is a backfill and is numbered after
    every entry pair, in results order. One aggregate and one numbering pass
    give both tables. Output: registration_id, event_id, participant_id, kind,
    backfilled.

    Places are single numbers, so neither the aggregate nor the numbering has
    to move and sort the names of the workbooks.
    """
    starts = sheet_starts(entry_sheet, result_sheet)
    place = (F.col("start") + F.col("row_no") - F.col("low")) * len(MEDALS) + F.col("medal_ord")
    # The sign tells the phases apart: entries have negative places, medal cells don't.
    pairs = mentions(entry_sheet, result_sheet).join(starts, ["phase", "source_file"]).groupBy("participant_id", "event_id").agg(
        F.min(place).alias("place"))
    numbered = dense_number(pairs, order=["place"], buckets=[row_bucket("place", BUCKET_ROWS >> 4)], out="registration_id").withColumn(
        "phase", (F.col("place") >= 0).cast("int"))
    return numbered.select(
        "registration_id", "event_id", "participant_id",
        participant_kind("participant_id", bounds).alias("kind"),
        (F.col("phase") == 1).alias("backfilled"),
    )


def subtype_of(kind_col="kind"):
    k = F.col(kind_col)
    return F.when(k == "athlete", "individual").when(k == "team", "team").otherwise("unknown")


def medal_winners(result_sheet: DataFrame) -> DataFrame:
    """The first usable result cell per (event, colour): event_id, medal, participant_id."""
    return first_per_key(medal_cells(result_sheet), ["event_id", "medal"], keep=["participant_id"]).select(
        "event_id", "medal", "participant_id")


def resolved_medals(result_sheet: DataFrame, registrations: DataFrame) -> DataFrame:
    """The first result cell per (event, colour) wins; it resolves to the pair's registration.

    Output: event_id, medal, registration_id, participant_id, kind.
    """
    winners = medal_winners(result_sheet)
    return winners.join(registrations.select("participant_id", "event_id", "registration_id", "kind"),
                        ["participant_id", "event_id"]).select(
        "event_id", "medal", "registration_id", "participant_id", "kind")


def medals(result_sheet: DataFrame, registrations: DataFrame) -> DataFrame:
    return resolved_medals(result_sheet, registrations).select("event_id", "medal", "registration_id")


class Load:
    """All normalised tables of one set of sheets, built lazily on demand."""

    def __init__(self, sheets: Sheets, bounds: Bounds = DEFAULT_BOUNDS):
        self.sheets = sheets
        self.bounds = bounds

    @cached_property
    def disciplines(self) -> DataFrame:
        return disciplines(self.sheets.event)

    @cached_property
    def teams(self) -> DataFrame:
        return teams(self.sheets.athlete, self.bounds)

    @cached_property
    def athletes(self) -> DataFrame:
        return athletes(self.sheets.athlete, self.bounds)

    @cached_property
    def memberships(self) -> DataFrame:
        return memberships(self.sheets.athlete)

    @cached_property
    def sport_events(self) -> DataFrame:
        return sport_events(self.sheets.event)

    @cached_property
    def results_long(self) -> DataFrame:
        return results_long(self.sheets.result)

    @cached_property
    def all_registrations(self) -> DataFrame:
        """Entry and backfilled registrations with kind and a backfilled flag."""
        return all_registrations(self.sheets.entry, self.sheets.result, self.bounds)

    @property
    def registrations(self) -> DataFrame:
        """The published registrations table: entries and backfills."""
        return self.all_registrations.select("registration_id", "event_id", "participant_id", "kind")

    @property
    def entered(self) -> DataFrame:
        """Event, participant and kind of every registration, without numbers; a pair may come several times."""
        return mentions(self.sheets.entry, self.sheets.result).select(
            "event_id", "participant_id", participant_kind("participant_id", self.bounds).alias("kind"))

    @property
    def entry_registrations(self) -> DataFrame:
        return self.all_registrations.where(~F.col("backfilled")).select(
            "registration_id", "event_id", "participant_id", "kind")

    @property
    def backfill(self) -> DataFrame:
        return self.all_registrations.where(F.col("backfilled")).select(
            "registration_id", "event_id", "participant_id", "kind")

    @property
    def subtypes(self) -> DataFrame:
        return self.all_registrations.select(
            "registration_id", "event_id", "participant_id", subtype_of().alias("subtype"))

    @property
    def individual_registrations(self) -> DataFrame:
        return self.all_registrations.where(F.col("kind") == "athlete").select(
            "registration_id", "event_id", F.col("participant_id").alias("athlete_id"))

    @property
    def team_registrations(self) -> DataFrame:
        return self.all_registrations.where(F.col("kind") == "team").select(
            "registration_id", "event_id", F.col("participant_id").alias("team_id"))

    @cached_property
    def medals_resolved(self) -> DataFrame:
        """Medals with the participant and kind of their registration."""
        return resolved_medals(self.sheets.result, self.all_registrations)

    @property
    def medals(self) -> DataFrame:
        return self.medals_resolved.select("event_id", "medal", "registration_id")

    def tables(self) -> dict:
        """The nine published tables by name."""
        return {
            "disciplines": self.disciplines,
            "teams": self.teams,
            "athletes": self.athletes,
            "memberships": self.memberships,
            "sport_events": self.sport_events,
            "registrations": self.registrations,
            "individual_registrations": self.individual_registrations,
            "team_registrations": self.team_registrations,
            "medals": self.medals,
        }


class TableSet:
    """The nine published tables held as given DataFrames (e.g. read from a snapshot).

    Offers the same attributes as :class:`Load`, so analytics and rules run
    unchanged over stored tables.
    """

    def __init__(self, tables: dict):
        self._t = dict(tables)
        for name, df in self._t.items():
            setattr(self, name, df)

    @property
    def medals_resolved(self) -> DataFrame:
        return self.medals.join(self.registrations.select("registration_id", "event_id", "participant_id", "kind"),
                                ["registration_id", "event_id"])

    def tables(self) -> dict:
        return dict(self._t)
