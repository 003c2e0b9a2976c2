"""Steps whose cost must follow their input, on rows built here."""

import datetime as dt
import os

from podium.model import DEFAULT_BOUNDS, sheet_schema
from podium.operators.ordering import dense_number
from podium.plans.deliveries import approx_event_participants
from podium.plans.quality import conflicting_rows
from podium.plans.rules import schedule_conflicts
from podium.plans.tables import Load, all_registrations
from podium.session import scratch_path
from podium.sources.sheets import Sheets
from podium.streaming.jobs import sheet_stream, stream_entry_counts

#: Athlete ids start here.
BASE = DEFAULT_BOUNDS.athlete_lo


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _entries(spark, rows):
    return spark.createDataFrame([("a.xlsx", i, p, e) for i, (p, e) in enumerate(rows, 1)], sheet_schema("entry_sheet"))


def test_entry_counts_add_up_over_batches_and_restarts(spark):
    folder, log, checkpoint = (scratch_path(spark, name) for name in ("entries", "counts", "checkpoint"))
    _entries(spark, [("1", "7"), ("1", "7"), ("2", "7"), (None, "7")]).coalesce(1).write.parquet(folder)
    stream = sheet_stream(spark, folder, "entry_sheet")
    stream_entry_counts(stream, log, checkpoint)
    _entries(spark, [("1", "7"), ("3", "7"), ("1", "8")]).coalesce(1).write.mode("append").parquet(folder)
    found = stream_entry_counts(stream, log, checkpoint)
    assert sorted(map(tuple, found.collect())) == [(7, 5, 3), (8, 1, 1)]
    # All that a batch keeps is its own rows of the log.
    assert not os.path.exists(os.path.join(checkpoint.removeprefix("file:"), "state"))


def test_estimates_of_small_events_need_no_full_sketch(spark):
    rows = [(str(p), "1") for p in range(5000)] + [(str(p % 7), "2") for p in range(50)]
    found = approx_event_participants(_entries(spark, rows))
    got = {r.event_id: r.n_participants_est for r in found.collect()}
    assert abs(got[1] - 5000) <= 250 and got[2] == 7
    assert "hll_sketch_agg" in _plan(found)


def test_conflicts_are_found_without_copies_of_the_rows(spark):
    rows = [("1", "x", None), ("1", "x", "b"), ("2", "x", None), ("2", "x", None), ("3", "x", "b"), ("3", "X", "b"), ("3", None, "b")]
    found = conflicting_rows(spark.createDataFrame(rows, "id string, u string, v string").withColumnRenamed("id", "key"), "key", ["u", "v"])
    assert sorted(map(tuple, found.collect())) == [(1, 2, 2, ["v"]), (3, 3, 3, ["u"])]
    assert "Expand" not in _plan(found)


def test_registrations_are_numbered_without_the_names_of_workbooks(spark, monkeypatch):
    """Names that sort unlike their length, gaps in row_no, a medallist without an entry, and repeated pairs."""
    entries = [("b.xlsx", 5, "1001", "7"), ("b.xlsx", 900, "1002", "7"), ("a10.xlsx", 3, "1002", "7"), ("a10.xlsx", 70, "1", "8"), ("a9.xlsx", 1, "1", "7")]
    results = [("a9.xlsx", 4, "7", "1003", "1002", "1004"), ("a10.xlsx", 9, "8", "1005", "1", None)]
    numbered = []
    monkeypatch.setattr("podium.plans.tables.dense_number", lambda df, *a, **k: numbered.append(df) or dense_number(df, *a, **k))
    found = all_registrations(spark.createDataFrame(entries, sheet_schema("entry_sheet")), spark.createDataFrame(results, sheet_schema("result_sheet")))
    got = sorted((r.registration_id, r.participant_id, r.event_id, r.backfilled) for r in found.collect())
    assert got == [(1, 1002, 7, False), (2, 1, 8, False), (3, 1, 7, False), (4, 1001, 7, False),
                   (5, 1005, 8, True), (6, 1003, 7, True), (7, 1004, 7, True)]
    assert "source_file" not in numbered[0].columns and "SortAggregate" not in _plan(numbered[0])


def test_schedule_conflicts_need_no_numbers(spark, monkeypatch):
    """An own entry, one through a team, a medal without an entry, and a repeated entry."""
    athletes = [("a.xlsx", i, {"numSp": str(a), "numEq": "5"}) for i, a in enumerate((BASE + 1, BASE + 2), 1)]
    events = [("a.xlsx", i, {"numEp": str(e), "nomEp": "e", "formeEp": "individuelle", "nomDi": "d", "categorieEp": "mixte", "dateEp": day})
              for i, (e, day) in enumerate(((7, "2026-02-01"), (8, "2026-02-01"), (9, "2026-02-02")), 1)]
    entries = [("a.xlsx", i, {"numIn": p, "numEp": e}) for i, (p, e) in enumerate(((str(BASE + 1), "7"), (str(BASE + 1), "7"), ("5", "8"), (str(BASE + 2), "9")), 1)]
    results = [("a.xlsx", 1, {"numEp": "7", "gold": str(BASE + 2)})]
    sheets = [spark.createDataFrame([{"source_file": f, "row_no": n, **cells} for f, n, cells in rows], sheet_schema(name))
              for name, rows in (("athlete_sheet", athletes), ("event_sheet", events), ("entry_sheet", entries), ("result_sheet", results))]
    monkeypatch.setattr("podium.plans.tables.dense_number", None)
    found = schedule_conflicts(Load(Sheets(*sheets))).collect()
    assert sorted(map(tuple, found)) == [(a, dt.date(2026, 2, 1), 2, [7, 8]) for a in (BASE + 1, BASE + 2)]
