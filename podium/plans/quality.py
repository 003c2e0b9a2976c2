"""Sheet-level quality jobs: null tokens, parsing, checks, rejects and profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.cells import clean, date_invalid, int_invalid, is_missing, parse_date, parse_int
from podium.model import (
    ATHLETE_CATEGORIES, ATHLETE_SHEET, DEFAULT_BOUNDS, ENTRY_SHEET, EVENT_CATEGORIES, EVENT_FORMS,
    EVENT_SHEET, FORM_INDIVIDUAL, FORM_PAIR, FORM_TEAM, RESULT_SHEET, SHEET_COLUMNS, SHEET_TABLES, Bounds,
)
from podium.operators import integrity as I
from podium.operators.ordering import first_per_key
from podium.sources.sheets import Sheets


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def normalize_nulls(sheet: DataFrame, table: str) -> DataFrame:
    """Missing-value tokens become NULL; all other text is left exactly as it is."""
    return sheet.select("source_file", "row_no", *[clean(c).alias(c) for c in SHEET_COLUMNS[table]])


def cast_event_columns(event_sheet: DataFrame) -> DataFrame:
    """Parsed id, size and date of each event row, with the present cells that do not parse."""
    cid, csize, cdate = clean("numEp"), clean("nbSportifsEp"), clean("dateEp")
    bad = F.array_compact(F.array(
        F.when(int_invalid(cid), F.lit("numEp")),
        F.when(int_invalid(csize), F.lit("nbSportifsEp")),
        F.when(date_invalid(cdate), F.lit("dateEp")),
    ))
    return event_sheet.select(
        "source_file", "row_no", parse_int(cid).alias("event_id"), parse_int(csize).alias("team_size"),
        parse_date(cdate).alias("event_date"), bad.alias("bad_columns"))


def check_not_null(athlete_sheet: DataFrame) -> DataFrame:
    required = ["numSp", "nomSp", "prenomSp", "pays", "categorieSp", "dateNaisSp"]
    return I.check_not_null(athlete_sheet, required)


def check_domain(sheets: Sheets) -> DataFrame:
    parts = [
        I.check_domain(sheets.event, "formeEp", EVENT_FORMS).withColumn("sheet_table", F.lit("event_sheet")),
        I.check_domain(sheets.event, "categorieEp", EVENT_CATEGORIES).withColumn("sheet_table", F.lit("event_sheet")),
        I.check_domain(sheets.athlete, "categorieSp", ATHLETE_CATEGORIES).withColumn(
            "sheet_table", F.lit("athlete_sheet")),
    ]
    return _union(parts).select("sheet_table", "source_file", "row_no", "column_name", "value")


def check_range(athlete_sheet: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    return I.check_range(athlete_sheet, "numSp", parse_int("numSp"), bounds.athlete_lo, bounds.athlete_hi) \
        .unionByName(I.check_range(athlete_sheet, "numEq", parse_int("numEq"), bounds.team_lo, bounds.team_hi))


def check_event_size(event_sheet: DataFrame) -> DataFrame:
    """Declared size against form, under the effective and the strict rule."""
    size_text = clean("nbSportifsEp")
    rows = event_sheet.select(
        "source_file", "row_no", parse_int("numEp").alias("event_id"),
        F.col("formeEp").alias("form"), size_text.alias("size_text"),
        parse_int(size_text).alias("team_size"),
    ).where(F.col("size_text").isNull() | F.col("team_size").isNotNull())
    size, form = F.col("team_size"), F.col("form")
    passes_default = size.isNull() | (size > 0)
    passes_strict = (
        ((form == FORM_INDIVIDUAL) & size.isNull())
        | ((form == FORM_TEAM) & (size.isNull() | (size > 0)))
        | ((form == FORM_PAIR) & (size == 2))
    )
    return rows.select(
        "source_file", "row_no", "event_id", "form", "team_size",
        (~passes_default).alias("fails_default"),
        (~F.coalesce(passes_strict, F.lit(False))).alias("fails_strict"),
    ).where(F.col("fails_default") | F.col("fails_strict"))


def check_unique(sheets: Sheets) -> DataFrame:
    ev = sheets.event.select("source_file", "row_no", parse_int("numEp").alias("k1")).where(
        F.col("k1").isNotNull())
    at = sheets.athlete.select("source_file", "row_no", parse_int("numSp").alias("k1"),
                               parse_int("numEq").alias("k2")).where(
        F.col("k1").isNotNull() & F.col("k2").isNotNull())
    cols = ["sheet_table", "source_file", "row_no", "first_source_file", "first_row_no"]
    return I.later_duplicates(ev, ["k1"]).withColumn("sheet_table", F.lit("event_sheet")).select(*cols) \
        .unionByName(I.later_duplicates(at, ["k1", "k2"]).withColumn(
            "sheet_table", F.lit("athlete_sheet")).select(*cols))


# ------------------------------------------------------------ reject reasons


def reasons_of(pairs):
    """The names of all checks that a row fails, in order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]))


def athlete_reasons(bounds: Bounds = DEFAULT_BOUNDS):
    sid = clean("numSp")
    pid = parse_int(sid)
    cat = clean("categorieSp")
    return [
        ("missing_key", sid.isNull()),
        ("bad_integer", int_invalid(sid)),
        ("out_of_range", pid.isNotNull() & ~pid.between(bounds.athlete_lo, bounds.athlete_hi)),
        ("missing_value", reduce(lambda a, b: a | b, [is_missing(c) for c in
                                                     ("nomSp", "prenomSp", "pays", "categorieSp", "dateNaisSp")])),
        ("bad_domain", cat.isNotNull() & ~cat.isin(list(ATHLETE_CATEGORIES))),
        ("bad_date", date_invalid(clean("dateNaisSp"))),
    ]


def event_reasons():
    eid, size = clean("numEp"), clean("nbSportifsEp")
    form, cat = clean("formeEp"), clean("categorieEp")
    return [
        ("missing_key", eid.isNull()),
        ("bad_integer", int_invalid(eid) | int_invalid(size)),
        ("missing_value", reduce(lambda a, b: a | b, [is_missing(c) for c in
                                                     ("nomEp", "formeEp", "nomDi", "categorieEp")])),
        ("bad_domain", (form.isNotNull() & ~form.isin(list(EVENT_FORMS)))
         | (cat.isNotNull() & ~cat.isin(list(EVENT_CATEGORIES)))),
        ("bad_size", parse_int(size) <= 0),
        ("bad_date", date_invalid(clean("dateEp"))),
    ]


def entry_reasons():
    p, e = clean("numIn"), clean("numEp")
    return [
        ("missing_key", p.isNull() | e.isNull()),
        ("bad_integer", int_invalid(p) | int_invalid(e)),
    ]


def result_reasons():
    e = clean("numEp")
    return [
        ("missing_key", e.isNull()),
        ("bad_integer", int_invalid(e) | int_invalid(clean("gold")) | int_invalid(clean("silver"))
         | int_invalid(clean("bronze"))),
    ]


def sheet_checks(sheets: Sheets, bounds: Bounds = DEFAULT_BOUNDS) -> list:
    """Name, rows and reasons for rejection of each sheet."""
    return [
        (ATHLETE_SHEET, sheets.athlete, athlete_reasons(bounds)),
        (EVENT_SHEET, sheets.event, event_reasons()),
        (ENTRY_SHEET, sheets.entry, entry_reasons()),
        (RESULT_SHEET, sheets.result, result_reasons()),
    ]


def rejected_rows(sheets: Sheets, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Every rejected sheet row with all its reasons: sheet, source_file, row_no, reasons."""
    parts = [df.select(F.lit(name).alias("sheet"), "source_file", "row_no", reasons_of(r).alias("reasons"))
             for name, df, r in sheet_checks(sheets, bounds)]
    return _union(parts).where(F.size("reasons") > 0)


def reason_counts(rejected: DataFrame) -> DataFrame:
    return rejected.select("sheet", F.explode("reasons").alias("reason")).groupBy("sheet", "reason").agg(
        F.count(F.lit(1)).alias("n_rows"))


def staging_load(sheets: Sheets, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Row-by-row legacy load, as a set: the first failing reason, else loaded or duplicate."""
    ath_order = ["missing_key", "bad_integer", "out_of_range", "missing_value", "bad_domain", "bad_date"]
    ev_order = ["missing_key", "bad_integer", "missing_value", "bad_domain", "bad_size", "bad_date"]

    def first_reason(pairs, order):
        d = dict(pairs)
        out = F.lit(None).cast("string")
        for name in reversed(order):
            out = F.when(d[name], F.lit(name)).otherwise(out)
        return out

    parts = []
    for sheet_name, df, pairs, order, key in (
        (ATHLETE_SHEET, sheets.athlete, athlete_reasons(bounds), ath_order, "numSp"),
        (EVENT_SHEET, sheets.event, event_reasons(), ev_order, "numEp"),
    ):
        rows = df.select("source_file", "row_no", parse_int(clean(key)).alias("k"),
                         first_reason(pairs, order).alias("reason"))
        ok = rows.where(F.col("reason").isNull())
        winners = first_per_key(ok, ["k"], keep=[]).select("k", F.struct("source_file", "row_no").alias("_w"))
        j = rows.join(winners, "k", "left")
        loaded = F.col("reason").isNull() & (F.struct("source_file", "row_no") == F.col("_w"))
        reason = F.when(F.col("reason").isNotNull(), F.col("reason")).when(~loaded, F.lit("duplicate_key"))
        parts.append(j.select(
            F.lit(sheet_name).alias("sheet"), "source_file", "row_no",
            F.when(reason.isNull(), "loaded").otherwise("refused").alias("status"), reason.alias("reason")))
    return _union(parts)


# ------------------------------------------------------------ profiles


def _long_cells(sheets: Sheets) -> DataFrame:
    """(sheet_table, column_name, cell) for every cell of every sheet."""
    parts = []
    for table, df in sheets.by_table().items():
        cols = SHEET_COLUMNS[table]
        parts.append(df.select(
            F.lit(table).alias("sheet_table"),
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell")) for c in cols]))))
    return _union(parts)


def column_profile(sheets: Sheets) -> DataFrame:
    cells = _long_cells(sheets).select("sheet_table", "column_name", clean("cell").alias("v"))
    return cells.groupBy("sheet_table", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("v").isNull()).alias("n_missing"),
        F.count_distinct("v").alias("n_distinct"),
        F.max(F.char_length("v")).cast("long").alias("max_chars"),
    )


def approx_column_profile(sheets: Sheets, rsd: float = 0.01) -> DataFrame:
    """As column_profile, with distinct counts from HyperLogLog++ sketches."""
    cells = _long_cells(sheets).select("sheet_table", "column_name", clean("cell").alias("v"))
    return cells.groupBy("sheet_table", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("v").isNull()).alias("n_missing"),
        F.approx_count_distinct("v", rsd).cast("double").alias("n_distinct_est"),
    )


def reconcile_counts(sheets: Sheets, sport_events: DataFrame, athletes: DataFrame) -> DataFrame:
    """Distinct source keys (all missing cells as one value) against loaded rows."""
    def expected(df, col, entity):
        k = clean(col)
        return df.select(k.alias("k")).groupBy(F.lit(entity).alias("entity")).agg(
            (F.count_distinct("k") + F.max(F.col("k").isNull().cast("int"))).cast("long").alias("expected"))

    def actual(df, entity):
        return df.groupBy(F.lit(entity).alias("entity")).agg(F.count(F.lit(1)).alias("actual"))

    parts = []
    for entity, sheet, col, table in (("events", sheets.event, "numEp", sport_events),
                                      ("athletes", sheets.athlete, "numSp", athletes)):
        e = expected(sheet, col, entity)
        a = actual(table, entity)
        parts.append(e.join(a, "entity", "full").select(
            "entity", F.coalesce("expected", F.lit(0)).alias("expected"),
            F.coalesce("actual", F.lit(0)).alias("actual")))
    return _union(parts).withColumn("ok", F.col("expected") == F.col("actual"))


def conflicting_rows(sheet: DataFrame, key_col: str, compare) -> DataFrame:
    """Ids whose rows disagree in the compared cells, with the columns that differ.

    Rows are reduced to distinct (id, tuple) first, so an id repeated many
    times adds one row per variant to the final per-id aggregate.
    """
    cells = [clean(c).alias(c) for c in compare]
    rows = sheet.select(parse_int(clean(key_col)).alias("id"), *cells).where(F.col("id").isNotNull())
    variants = rows.groupBy("id", *compare).agg(F.count(F.lit(1)).alias("_n"))
    # Values differ if the smallest is not the largest, or if only some are missing.
    per_col = [
        ((F.min(c) != F.max(c)) | (F.count(c).between(1, F.count(F.lit(1)) - 1))).alias(f"_d{i}")
        for i, c in enumerate(compare)
    ]
    agg = variants.groupBy("id").agg(
        F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_variants"), *per_col)
    differing = F.array_compact(F.array(*[F.when(F.col(f"_d{i}"), F.lit(c)) for i, c in enumerate(compare)]))
    return agg.where(F.col("n_variants") > 1).select(
        "id", "n_rows", "n_variants", differing.alias("differing"))


def conform_sheets(workbooks: DataFrame, sheets: Sheets) -> DataFrame:
    """Per workbook and sheet name: whether the sheet is present and how many rows it gave."""
    names = F.array(*[F.lit(n) for n in SHEET_TABLES])
    grid = workbooks.select("source_file", "sheets", F.explode(names).alias("sheet"))
    counts = _union([
        df.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("sheet", F.lit(name))
        for name, df in ((ATHLETE_SHEET, sheets.athlete), (EVENT_SHEET, sheets.event),
                         (ENTRY_SHEET, sheets.entry), (RESULT_SHEET, sheets.result))
    ])
    return grid.join(counts, ["source_file", "sheet"], "left").select(
        "source_file", "sheet", F.coalesce(F.array_contains("sheets", F.col("sheet")), F.lit(False)).alias("present"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
