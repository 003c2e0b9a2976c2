"""Repairing rejected sheet rows whose cells are only written differently."""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.model import ATHLETE_CATEGORIES, DEFAULT_BOUNDS, EVENT_CATEGORIES, EVENT_FORMS, SHEET_COLUMNS, SHEET_TABLES, Bounds
from podium.plans.quality import reasons_of, sheet_checks
from podium.sources.sheets import Sheets

_WHOLE = r"^ *(-?[0-9]+)\.0+ *\z"
_DAY_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def whole_number(cell: Column) -> Column:
    """``12.0`` as ``12``; any other text as it is."""
    return F.when(cell.rlike(_WHOLE), F.regexp_extract(cell, _WHOLE, 1)).otherwise(cell)


def iso_date(cell: Column) -> Column:
    """``DD/MM/YYYY`` as ``YYYY-MM-DD`` if there is such a day; any other text as it is."""
    return F.coalesce(F.when(cell.rlike(_DAY_FIRST), F.try_to_date(cell, "dd/MM/yyyy")).cast("string"), cell)


def any_spelling(value: str) -> str:
    """Pattern for ``value`` in any case, with or without accents, outer spaces and repeated inner spaces."""
    latin = [(chr(i), unicodedata.normalize("NFD", chr(i))) for i in (*range(0x41, 0x250), *range(0x1E00, 0x1F00))]
    letters = {x: "".join(c for c, parts in latin if parts[0].lower() == x and all(map(unicodedata.combining, parts[1:])))
               for x in set(value) - {" "}}
    return "^ *" + "".join(" +" if x == " " else rf"[{letters[x]}]\p{{Mn}}*" for x in value) + r" *\z"


def allowed_value(cell: Column, allowed: tuple[str, ...]) -> Column:
    """The allowed value that the cell spells; any other text as it is."""
    return reduce(lambda other, value: F.when(cell.rlike(any_spelling(value)), F.lit(value)).otherwise(other), allowed, cell)


def repaired_cells(table: str) -> list[Column]:
    """The columns of a sheet with every cell in its loadable spelling."""
    domains = {("event_sheet", "formeEp"): EVENT_FORMS, ("event_sheet", "categorieEp"): EVENT_CATEGORIES,
               ("athlete_sheet", "categorieSp"): ATHLETE_CATEGORIES}
    numbers = {"numSp", "numEq", "numEp", "nbSportifsEp", "numIn", "gold", "silver", "bronze"}
    out = []
    for name in SHEET_COLUMNS[table]:
        cell = F.col(name)
        if name in numbers:
            cell = whole_number(cell)
        elif (table, name) in domains:
            cell = allowed_value(cell, domains[table, name])
        elif name.startswith("date"):
            cell = iso_date(cell)
        out.append(cell.alias(name))
    return out


def repair_rejected_rows(sheets: Sheets, out_dir: str, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Every rejected row with what still keeps it out: sheet, source_file, row_no, repaired, reasons.

    The repaired rows are written to ``out_dir`` as sheet tables of their own,
    which :meth:`Sheets.read` reads back for loading.
    """
    reports = []
    for sheet, rows, checks in sheet_checks(sheets, bounds):
        table = SHEET_TABLES[sheet]
        judged = rows.where(F.size(reasons_of(checks)) > 0).select("source_file", "row_no", *repaired_cells(table)).withColumn(
            "reasons", reasons_of(checks))
        judged.where(F.size("reasons") == 0).drop("reasons").write.parquet(f"{out_dir}/{table}.parquet")
        reports.append(judged.select(F.lit(sheet).alias("sheet"), "source_file", "row_no",
                                     (F.size("reasons") == 0).alias("repaired"), "reasons"))
    return reduce(DataFrame.unionByName, reports)
