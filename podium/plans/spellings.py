"""One spelling for each country and discipline."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.cells import clean
from podium.functions.names import letters_key
from podium.plans.analytics import medal_counts, medal_countries, medal_table
from podium.plans.load import load_workbooks
from podium.session import ensure_checkpoint_dir
from podium.sources import store
from podium.sources.sheets import Sheets

#: The sheet columns whose names are brought together.
COLUMNS = {"pays": "athlete", "nomDi": "event"}


def value_spellings(sheets: Sheets) -> DataFrame:
    """Every distinct value with the preferred spelling of its name: column_name, value, n_rows, preferred.

    Values spell the same name if they are equal without case, accents and anything
    but letters and digits. The most frequent one is preferred, of equally frequent
    ones the smallest. A value without letters and digits is a name of its own.
    """
    parts = [getattr(sheets, sheet).select(F.lit(column).alias("column_name"), clean(column).alias("value")) for column, sheet in COLUMNS.items()]
    values = parts[0].union(parts[1]).where("value is not null").groupBy("column_name", "value").agg(F.count("*").alias("n_rows"))
    # No key has an equals sign, so a value without letters and digits shares its name with no other.
    key = letters_key("value")
    named = values.withColumn("name", F.when(key == "", F.concat(F.lit("="), "value")).otherwise(key)).checkpoint()
    best = named.groupBy("column_name", "name").agg(F.min(F.struct((-F.col("n_rows")).alias("order"), "value")).alias("best"))
    return named.join(best, ["column_name", "name"]).select("column_name", "value", "n_rows", F.col("best.value").alias("preferred"))


def with_preferred(sheets: Sheets, spellings: DataFrame) -> Sheets:
    """The sheets with every listed value replaced by its preferred spelling."""
    changed = {}
    for column, sheet in COLUMNS.items():
        rows = getattr(sheets, sheet)
        other = spellings.where((F.col("column_name") == column) & (F.col("value") != F.col("preferred"))).select(F.col("value").alias(column), "preferred")
        changed[sheet] = rows.join(other, column, "left").withColumn(column, F.coalesce("preferred", column)).select(*rows.columns)
    return replace(sheets, **changed)


def publish_preferred(spark: SparkSession, sheets: Sheets, out_root: str) -> DataFrame:
    """Publish a load that uses preferred spellings only, then a snapshot with its medal table; the spellings."""
    ensure_checkpoint_dir(spark)
    spellings = value_spellings(sheets).checkpoint()
    tables = load_workbooks(spark, with_preferred(sheets, spellings), out_root).tables
    store.publish(spark, {"medal_table": medal_table(medal_counts(medal_countries(tables)))}, f"{out_root}/reports")
    return spellings
