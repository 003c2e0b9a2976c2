"""The country medal table after every delivered workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.cells import utc_date
from podium.model import DEFAULT_BOUNDS, MEDALS, Bounds
from podium.operators.ordering import dense_number, first_per_key, rank_groups
from podium.plans.analytics import medal_order
from podium.plans.tables import medal_cells, parsed_athlete_rows, valid_athlete_row
from podium.sources.sheets import Sheets


def delivery_steps(workbooks: DataFrame) -> DataFrame:
    """Workbooks numbered 1..n in order of delivery: source_file, step."""
    return dense_number(workbooks.select("source_file", "received_at"), order=["received_at", "source_file"],
                        buckets=[utc_date("received_at")], out="step").select("source_file", "step")


def first_row_versions(rows: DataFrame, keys: list[str], value: str, steps: DataFrame) -> DataFrame:
    """Which row is the first of its key, and from when: keys, value, since and until (a step, excluded; NULL is never).

    A later delivery takes over only if its file comes before all delivered so
    far. Each file is reduced to its first row per key beforehand, so a key has
    at most one row per workbook.
    """
    per_file = first_per_key(rows, [*keys, "source_file"], order=["row_no"], keep=[value]).join(steps, "source_file")
    in_time = Window.partitionBy(*keys).orderBy("step")
    earlier = F.min("source_file").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    firsts = per_file.withColumn("_earlier", earlier).where(F.col("_earlier").isNull() | (F.col("source_file") < F.col("_earlier")))
    return firsts.select(*keys, value, F.col("step").alias("since"), F.lead("step").over(in_time).alias("until"))


def medal_table_history(workbooks: DataFrame, sheets: Sheets, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """The medal table at each step, with each country's rank at the step before.

    Nothing is recomputed per step: medals and countries become versions with a
    first and a last step, their changes are summed up over time, and only the
    finished counts are repeated for the steps at which they hold.
    """
    steps = delivery_steps(workbooks)
    medals = first_row_versions(medal_cells(sheets.result), ["event_id", "medal"], "participant_id", steps)
    rows = parsed_athlete_rows(sheets.athlete)
    teams = rows.where(F.col("team_id").between(bounds.team_lo, bounds.team_hi)).withColumn("participant_id", F.col("team_id"))
    athletes = rows.where(valid_athlete_row(bounds)).withColumn("participant_id", F.col("athlete_id"))
    medallists = medal_cells(sheets.result).select("participant_id").distinct()
    listed = teams.unionByName(athletes).join(medallists, "participant_id", "left_semi")
    countries = first_row_versions(listed, ["participant_id"], "country", steps)

    # Every medal counts for no country, except while its winner has one.
    m, c = medals.alias("m"), countries.alias("c")
    both = m.join(c, "participant_id").select(
        "medal", "country", F.greatest("m.since", "c.since").alias("since"), F.least("m.until", "c.until").alias("until")).where(
        F.col("until").isNull() | (F.col("since") < F.col("until")))
    none = F.lit(None).cast("string").alias("country")
    held = (medals.select("medal", none, "since", "until", F.lit(1).alias("n"))
            .union(both.select("medal", none, "since", "until", F.lit(-1)))
            .union(both.select("medal", "country", "since", "until", F.lit(1))))
    changes = held.select("medal", "country", F.inline(F.array(
        F.struct(F.col("since").alias("step"), F.col("n").alias("n_change")),
        F.struct(F.col("until").alias("step"), (-F.col("n")).alias("n_change"))))).where("step is not null")
    per_step = changes.groupBy("country", "step").agg(
        *[F.sum(F.when(F.col("medal") == x, F.col("n_change")).otherwise(0)).alias(x) for x in MEDALS])
    in_time = Window.partitionBy("country").orderBy("step")
    counts = per_step.select("country", "step", F.coalesce(F.lead("step").over(in_time) - 1, F.lit(workbooks.count())).alias("last"),
                             *[F.sum(x).over(in_time).alias(x) for x in MEDALS])
    tables = counts.withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze")).where("total > 0").withColumn(
        "step", F.explode(F.sequence("step", "last")))
    ranked = rank_groups(tables, medal_order(), partition=["step"])
    previous = F.when(F.lag("step").over(in_time) == F.col("step") - 1, F.lag("rank").over(in_time))
    return ranked.withColumn("previous_rank", previous).join(steps, "step").select(
        "step", "source_file", "country", *MEDALS, "total", "rank", "previous_rank")
