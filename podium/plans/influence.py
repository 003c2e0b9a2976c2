"""What the medals would be without each workbook."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.model import DEFAULT_BOUNDS, MEDALS, Bounds
from podium.operators.ordering import first_per_key
from podium.plans.tables import medal_cells, parsed_athlete_rows, valid_athlete_row
from podium.sources.sheets import Sheets


def with_substitute(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The first row of each key and what replaces it without its file: keys, source_file, value and other (NULL if no other file has the key).

    Each file is reduced to its first row per key beforehand.
    """
    per_file = first_per_key(rows, [*keys, "source_file"], order=["row_no"], keep=[value])
    in_order = Window.partitionBy(*keys).orderBy("source_file")
    return (per_file.select(*keys, "source_file", value, F.lead(value).over(in_order).alias("other"), F.row_number().over(in_order).alias("place"))
            .where("place = 1").drop("place"))


def workbook_influence(workbooks: DataFrame, sheets: Sheets, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """For each workbook the medals that are lost or change hands or country without it, and the countries whose counts change.

    A medal depends on two files at most for each of its holders: the one that
    awards it and the one that gives the holder a country. Only for those is the
    outcome without the file worked out, from the next row in line, so no load is
    repeated.
    """
    medals = with_substitute(medal_cells(sheets.result), ["event_id", "medal"], "participant_id").select(
        "event_id", "medal", F.col("source_file").alias("awarded_by"), F.col("participant_id").alias("holder"), F.col("other").alias("next_holder"))
    rows = parsed_athlete_rows(sheets.athlete)
    # The country of a team is that of its first row, even if missing; the checks on athletes come before the choice.
    teams = rows.where(F.col("team_id").between(bounds.team_lo, bounds.team_hi)).withColumn("participant_id", F.col("team_id"))
    athletes = rows.where(valid_athlete_row(bounds)).withColumn("participant_id", F.col("athlete_id"))
    medallists = medal_cells(sheets.result).select("participant_id").distinct()
    listed = teams.unionByName(athletes).join(medallists, "participant_id", "left_semi")
    countries = with_substitute(listed, ["participant_id"], "country").checkpoint()

    for holder in ("holder", "next_holder"):
        medals = medals.join(countries.select(F.col("participant_id").alias(holder), F.struct("source_file", "country", "other").alias(f"{holder}_from")),
                             holder, "left")
    without = medals.withColumn("source_file", F.explode(F.array_distinct(F.array_compact(F.array("awarded_by", "holder_from.source_file")))))

    def country_of(holder: str) -> F.Column:
        given = F.col(f"{holder}_from")
        return F.when(given["source_file"] == F.col("source_file"), given["other"]).otherwise(given["country"])

    replaced = F.col("awarded_by") == F.col("source_file")
    outcome = without.select(
        "source_file", "medal", "holder", F.col("holder_from.country").alias("country"),
        F.when(replaced, F.col("next_holder")).otherwise(F.col("holder")).alias("new_holder"),
        F.when(replaced, country_of("next_holder")).otherwise(country_of("holder")).alias("new_country")).checkpoint()
    moved = ~F.col("country").eqNullSafe(F.col("new_country"))
    counts = outcome.groupBy("source_file").agg(
        F.count_if(F.col("new_holder").isNull()).alias("n_lost"), F.count_if(F.col("new_holder") != F.col("holder")).alias("n_new_holder"),
        F.count_if((F.col("new_holder") == F.col("holder")) & moved).alias("n_new_country"))
    changes = outcome.select("source_file", "medal", "country", F.lit(-1).alias("n")).union(
        outcome.where("new_holder is not null").select("source_file", "medal", "new_country", F.lit(1)))
    sums = changes.groupBy("source_file", "country").agg(*[F.sum(F.when(F.col("medal") == m, F.col("n")).otherwise(0)).alias(m) for m in MEDALS])
    differ = reduce(lambda a, b: a | b, [F.col(m) != 0 for m in MEDALS])
    n_countries = sums.where(differ).groupBy("source_file").agg(F.count("*").alias("n_countries"))
    found = workbooks.select("source_file").join(counts, "source_file", "left").join(n_countries, "source_file", "left")
    return found.select("source_file", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_lost", "n_new_holder", "n_new_country", "n_countries")])
