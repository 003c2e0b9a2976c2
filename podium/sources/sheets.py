"""Reading raw sheet tables with declared all-string schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.model import (
    ATHLETE_SHEET,
    ENTRY_SHEET,
    EVENT_SHEET,
    KEY_ACTIONS_SCHEMA,
    REQUIRED_SHEETS,
    RESULT_SHEET,
    SHEET_COLUMNS,
    SHEET_TABLES,
    WORKBOOKS_SCHEMA,
    sheet_schema,
)
from podium.sources.workbook import read_sheet, sheet_names


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; a declared schema skips inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(os.path.join(data_dir, f"{name}.parquet"))


@dataclass(frozen=True)
class Sheets:
    """The four raw sheets of a set of workbooks, every cell a string."""

    athlete: DataFrame
    event: DataFrame
    entry: DataFrame
    result: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Sheets":
        return cls(
            athlete=read_table(spark, data_dir, "athlete_sheet", sheet_schema("athlete_sheet")),
            event=read_table(spark, data_dir, "event_sheet", sheet_schema("event_sheet")),
            entry=read_table(spark, data_dir, "entry_sheet", sheet_schema("entry_sheet")),
            result=read_table(spark, data_dir, "result_sheet", sheet_schema("result_sheet")),
        )

    @classmethod
    def from_workbooks(cls, spark: SparkSession, folder: str) -> "Sheets":
        """The sheets of all XLSX workbooks in a folder.

        An absent optional sheet or column is empty; a workbook without a required
        sheet is an error that names it.
        """
        absent = (sheet_names(spark, folder).where(~F.forall(F.lit(list(REQUIRED_SHEETS)), lambda s: F.array_contains("sheets", s)))
                  .select("source_file").orderBy("source_file").limit(5).collect())
        if absent:
            raise ValueError("workbooks without a required sheet: " + ", ".join(r.source_file for r in absent))
        return cls(*[read_sheet(spark, folder, sheet, SHEET_COLUMNS[SHEET_TABLES[sheet]])
                     for sheet in (ATHLETE_SHEET, EVENT_SHEET, ENTRY_SHEET, RESULT_SHEET)])

    def by_table(self) -> dict:
        return {
            "athlete_sheet": self.athlete,
            "event_sheet": self.event,
            "entry_sheet": self.entry,
            "result_sheet": self.result,
        }

    def where(self, condition) -> "Sheets":
        """The same sheets restricted by one row condition (e.g. a set of files)."""
        return replace(
            self,
            athlete=self.athlete.where(condition),
            event=self.event.where(condition),
            entry=self.entry.where(condition),
            result=self.result.where(condition),
        )


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbooks", WORKBOOKS_SCHEMA)


def read_key_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "key_actions", KEY_ACTIONS_SCHEMA)


def read_identity_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "identity_reviews")


def read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbook_files")
