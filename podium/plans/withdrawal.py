"""Taking a faulty workbook back out of a published load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.compare import changed_keys
from podium.plans.load import load_workbooks, reopen
from podium.plans.tables import EVENT_COLUMNS, TableSet
from podium.sources import store
from podium.sources.sheets import Sheets

#: Tables that a withdrawal compares, with the column that identifies a row and those that describe it.
COMPARED = {
    "athletes": ("athlete_id", ["last_name", "first_name", "country", "category", "birth_date"]),
    "teams": ("team_id", ["country"]),
    "sport_events": ("event_id", EVENT_COLUMNS),
}


def compare_loads(old: TableSet, new: TableSet) -> DataFrame:
    """Rows that disappear, appear or change between two loads: table_name, row_key, change, changed_columns.

    Registrations are numbered anew by every load, so medals are compared by who holds them.
    """
    parts = [changed_keys(getattr(old, name), getattr(new, name), [key], columns).select(
        F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"), "change", "changed_columns")
        for name, (key, columns) in COMPARED.items()]
    medals = changed_keys(old.medals_resolved, new.medals_resolved, ["event_id", "medal"], ["participant_id"])
    parts.append(medals.select(F.lit("medals").alias("table_name"), F.concat_ws("/", "event_id", "medal").alias("row_key"),
                               "change", "changed_columns"))
    return reduce(DataFrame.unionByName, parts)


def withdraw_workbook(spark: SparkSession, sheets: Sheets, source_file: str, out_root: str) -> DataFrame:
    """Publish a load with and without one workbook, and report what the workbook made of the tables.

    Both loads are reopened from storage before they are compared, each with its own
    views. Afterwards only the load without the workbook is left: its views take
    the plain names, and the other load is dropped.
    """
    published = [load_workbooks(spark, sheets.where(rows), out_root).snapshot
                 for rows in (F.lit(True), F.col("source_file") != source_file)]
    old, new = reopen(spark, published[0], "withdrawn_"), reopen(spark, published[1])
    report = compare_loads(old.tables, new.tables).checkpoint(eager=True)
    store.drop_views(spark, old.views)
    store.drop_snapshot(spark, old.snapshot)
    return report
