"""Jobs over the workbook delivery log and per-participant activity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.cells import participant_kind, utc_date
from podium.functions.names import name_key
from podium.model import SHEET_COLUMNS
from podium.operators.ordering import dense_number
from podium.plans.tables import Load, entry_rows
from podium.sources.sheets import Sheets

#: Size of a summary as a power of two; its counts are off by less than one percent as a rule.
SUMMARY_BITS = 14


def lost_medals(load: Load) -> DataFrame:
    """Medal cells dropped because an earlier row already gave that event's colour."""
    rl = load.results_long
    first = rl.groupBy("event_id", "medal").agg(F.min("seq").alias("_first_seq"))
    lost = rl.join(first, ["event_id", "medal"]).where(F.col("seq") > F.col("_first_seq"))
    kept = load.medals.select("event_id", "medal", F.col("registration_id").alias("kept_registration_id"))
    return lost.join(kept, ["event_id", "medal"], "left").select(
        "source_file", "row_no", "medal", "event_id", "participant_id", "kept_registration_id")


def unknown_participants(load: Load) -> DataFrame:
    """Registrations of unknown kind, or of an athlete or team that was not loaded."""
    known = load.athletes.select(F.col("athlete_id").alias("participant_id"), F.lit("athlete").alias("kind")) \
        .unionByName(load.teams.select(F.col("team_id").alias("participant_id"), F.lit("team").alias("kind"))) \
        .withColumn("_known", F.lit(True))
    j = load.all_registrations.join(known, ["participant_id", "kind"], "left")
    reason = (F.when(F.col("kind") == "unknown", "unknown_kind")
              .when(F.col("_known").isNull() & (F.col("kind") == "athlete"), "no_athlete")
              .when(F.col("_known").isNull() & (F.col("kind") == "team"), "no_team"))
    return j.select("registration_id", "event_id", "participant_id", "kind", reason.alias("reason"),
                    "backfilled").where(F.col("reason").isNotNull())


def participant_load(load: Load) -> DataFrame:
    """Per participant: valid entry rows, registrations and medals."""
    rows = entry_rows(load.sheets.entry).groupBy("participant_id").agg(F.count(F.lit(1)).alias("n_entry_rows"))
    regs = load.registrations.groupBy("participant_id").agg(F.count(F.lit(1)).alias("n_events"))
    med = load.medals.join(load.registrations.select("registration_id", "participant_id"), "registration_id") \
        .groupBy("participant_id").agg(F.count(F.lit(1)).alias("n_medals"))
    return regs.join(rows, "participant_id", "left").join(med, "participant_id", "left").select(
        "participant_id", participant_kind("participant_id", load.bounds).alias("kind"),
        F.coalesce("n_entry_rows", F.lit(0)).cast("long").alias("n_entry_rows"),
        F.col("n_events").cast("long").alias("n_events"),
        F.coalesce("n_medals", F.lit(0)).cast("long").alias("n_medals"))


def approx_event_participants(entry_sheet: DataFrame, bits: int = SUMMARY_BITS) -> DataFrame:
    """Estimated distinct participants per event from HyperLogLog sketches of at most ``2 ** bits`` counters.

    Sketches merge map-side, so the mass event costs one small sketch per
    partition rather than a shuffle of its participants. A sketch grows with its
    event, so many small events need little memory.
    """
    return entry_rows(entry_sheet).groupBy("event_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("participant_id", F.lit(bits))).cast("double").alias("n_participants_est"))


def daily_new_registrations(entry_sheet: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Valid entry rows and first-seen (participant, event) pairs per delivery day (UTC)."""
    days = workbooks.select("source_file", utc_date("received_at").alias("day"))
    rows = entry_rows(entry_sheet).join(days, "source_file")
    per_day = rows.groupBy("day").agg(F.count(F.lit(1)).alias("n_entry_rows"))
    first_day = rows.groupBy("participant_id", "event_id").agg(F.min("day").alias("day"))
    new_pairs = first_day.groupBy("day").agg(F.count(F.lit(1)).alias("n_new_pairs"))
    return per_day.join(new_pairs, "day", "left").select(
        "day", "n_entry_rows", F.coalesce("n_new_pairs", F.lit(0)).cast("long").alias("n_new_pairs"))




def daily_participants(entry_sheet: DataFrame, workbooks: DataFrame) -> DataFrame:
    """A summary (HyperLogLog sketch) of the participants in the valid entry rows of each delivery day: day, participants."""
    days = workbooks.select("source_file", utc_date("received_at").alias("day"))
    return entry_rows(entry_sheet).join(days, "source_file").groupBy("day").agg(
        F.hll_sketch_agg("participant_id", F.lit(SUMMARY_BITS)).alias("participants"))


def participants_between(daily: DataFrame) -> DataFrame:
    """An estimate of the distinct participants for each pair of days: first_day, last_day, n_participants_est.

    Summaries are merged for spans of 1, 2, 4, ... days with entries. Any range is
    covered by two such spans, which may overlap, as merging counts nobody twice. So
    a range takes one merge, however long it is.
    """
    # One row for each day.
    numbered = daily.withColumn("i", F.row_number().over(Window.orderBy("day"))).checkpoint()
    n_days, width = numbered.count(), 1
    level = numbered.select("i", F.lit(1).alias("width"), "participants")
    spans = level
    while 2 * width <= n_days:
        later = level.select((F.col("i") - width).alias("i"), F.col("participants").alias("later"))
        level = level.join(later, "i").select("i", F.lit(2 * width).alias("width"), F.hll_union("participants", "later").alias("participants")).checkpoint()
        spans, width = spans.union(level), 2 * width
    ranges = numbered.select(F.col("day").alias("first_day"), "i", F.explode(F.sequence("i", F.lit(n_days))).alias("j")).withColumn(
        "width", F.expr("int(shiftleft(1, int(floor(log2(j - i + 1)))))"))
    start = spans.select("i", "width", F.col("participants").alias("a"))
    end = spans.select((F.col("i") + F.col("width") - 1).alias("j"), "width", F.col("participants").alias("b"))
    last = numbered.select(F.col("i").alias("j"), F.col("day").alias("last_day"))
    return ranges.join(start, ["i", "width"]).join(end, ["j", "width"]).join(last, "j").select(
        "first_day", "last_day", F.hll_sketch_estimate(F.hll_union("a", "b")).cast("double").alias("n_participants_est"))


def late_workbooks(workbooks: DataFrame) -> DataFrame:
    """Workbooks overtaken by later-named files delivered earlier.

    overtaken_by(w) counts files v with source_file > w's and received_at <
    w's: a two-dimensional dominance count. Both orders are turned into ranks,
    and each rank interval is cut into dyadic blocks (powers of two): the files below w in time are the union of at most log2(n) aligned time
    blocks, and the files after w in name order the union of at most log2(n)
    aligned name blocks. Every file is listed once per pair of levels in the
    block pair that holds it, so the count is an equi-join on block ids plus a
    sum, about n * log2(n)^2 rows, with no pairwise comparison of files.
    """
    w = workbooks.select("source_file", "received_at").where("source_file is not null and received_at is not null")
    n = w.count()
    levels = max(1, int(n).bit_length())
    # 0-based ranks: equal times share their lowest one, since they do not count.
    named = dense_number(w.repartitionByRange("source_file"), order=["source_file"],
                         buckets=[F.spark_partition_id()], out="s", start=0)
    timed = dense_number(named.repartitionByRange("received_at", "source_file"), order=["received_at", "source_file"],
                         buckets=[F.spark_partition_id()], out="t", start=0)
    times = timed.groupBy("received_at").agg(F.min("t").alias("t"))
    ranked = timed.drop("t").join(times, "received_at").select("source_file", "received_at", "t", "s")
    lv = F.sequence(F.lit(0), F.lit(levels))
    # Each file sits in one block per level of each order.
    members = ranked.select(
        F.explode(lv).alias("lt"), "t", "s").select(
        "lt", F.explode(lv).alias("ls"), "t", "s").select(
        "lt", "ls", F.expr("shiftright(t, lt)").alias("bt"), F.expr("shiftright(s, ls)").alias("bs"))
    blocks = members.groupBy("lt", "ls", "bt", "bs").agg(F.count(F.lit(1)).alias("cnt"))
    # Queries: time prefix [0, t) and name suffix (s, max]. A prefix [0, t) is
    # the union of blocks (lt, (t >> lt) - 1) for each bit lt set in t.
    # A suffix (s, ...) is the union of blocks (ls, (s >> ls) + 1) for each
    # level where bit ls of s is 0 (the right sibling of s's ancestor).
    q = ranked.select("source_file", "received_at", "t", "s", F.explode(lv).alias("lt")).where(
        F.expr("shiftright(t, lt) & 1") == 1
    ).select("source_file", "received_at", "t", "s", "lt", F.expr("shiftright(t, lt) - 1").alias("bt"))
    q = q.select("*", F.explode(lv).alias("ls")).where(
        F.expr("shiftright(s, ls) & 1") == 0
    ).select("source_file", "received_at", "lt", "ls", "bt", F.expr("shiftright(s, ls) + 1").alias("bs"))
    counted = q.join(blocks, ["lt", "ls", "bt", "bs"]).groupBy("source_file", "received_at").agg(
        F.sum("cnt").cast("long").alias("overtaken_by"))
    return counted.where(F.col("overtaken_by") > 0)


def duplicate_workbooks(workbooks: DataFrame, sheets: Sheets) -> DataFrame:
    """Workbooks whose four sheets hold exactly the same rows as an earlier-named file.

    Each workbook's content gets an order-independent fingerprint (count and
    sums of two row hashes over its distinct rows); files sharing a
    fingerprint are candidates, and each candidate is then compared row by row
    with the group's first file, so a hash collision cannot create a match.
    Only hashes are shuffled for all workbooks, cells only for those compared.
    """
    rows = []
    for table, df in sheets.by_table().items():
        cells = SHEET_COLUMNS[table]
        rows.append(df.select(
            "source_file", F.lit(table).alias("sheet"), "row_no",
            F.to_json(F.struct(*[F.col(c) for c in cells])).alias("cells")))
    content = reduce(lambda a, b: a.unionByName(b), rows)
    h1 = F.xxhash64("sheet", "row_no", "cells")
    h2 = F.hash("cells", "row_no", "sheet").cast("long")
    fp = content.select("source_file", h1.alias("h1"), h2.alias("h2")).distinct().groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("h1").cast("decimal(38,0)")).alias("s1"),
        F.sum(F.col("h2").cast("decimal(38,0)")).alias("s2"))
    rep = fp.groupBy("n", "s1", "s2").agg(F.min("source_file").alias("duplicate_of"),
                                          F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    cand = fp.join(rep, ["n", "s1", "s2"]).where(F.col("source_file") != F.col("duplicate_of")).select(
        "source_file", "duplicate_of", "n")
    # Exact check: every row of the candidate is a row of its representative.
    a = content.join(cand, "source_file").distinct()
    b = content.withColumnRenamed("source_file", "duplicate_of").join(cand, "duplicate_of", "left_semi").distinct()
    matched = a.join(b, ["duplicate_of", "sheet", "row_no", "cells"]).groupBy("source_file", "duplicate_of", "n").agg(
        F.count(F.lit(1)).alias("m"))
    return matched.where(F.col("m") == F.col("n")).select("source_file", "duplicate_of")


def duplicate_person_candidates(athletes: DataFrame) -> DataFrame:
    """Pairs of athletes with equal name keys and birth date (athlete_id_a < athlete_id_b)."""
    keyed = athletes.select("athlete_id", "birth_date", name_key("last_name").alias("lk"),
                            name_key("first_name").alias("fk"))
    a = keyed.select(F.col("athlete_id").alias("athlete_id_a"), "lk", "fk", "birth_date")
    b = keyed.select(F.col("athlete_id").alias("athlete_id_b"), "lk", "fk", "birth_date")
    return a.join(b, ["lk", "fk", "birth_date"]).where(F.col("athlete_id_a") < F.col("athlete_id_b")).select(
        "athlete_id_a", "athlete_id_b", "birth_date")
