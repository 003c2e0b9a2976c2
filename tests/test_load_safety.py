"""Loads that are stopped, aborted or run under another time zone."""

import os

import pytest

from podium import jobs
from podium.plans.incremental import IncrementalStore, insert_or_ignore
from podium.plans.rules import GateAborted
from podium.plans.tables import Load, athlete_checks
from podium.sources.sheets import Sheets, read_workbooks


def _rows(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


def test_restart_between_two_markers(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    workbooks, sheets = read_workbooks(spark, folder), Sheets.read(spark, folder)
    order = [r.source_file for r in workbooks.orderBy("received_at", "source_file").collect()]
    stopped = IncrementalStore(spark, str(tmp_path / "stopped"))
    attempt = stopped.stage(order, sheets, 0)
    stopped.commit(order[:2], 0, attempt)  # the run ends before the third marker
    resumed = IncrementalStore(spark, str(tmp_path / "stopped")).run(workbooks, sheets)
    whole = IncrementalStore(spark, str(tmp_path / "whole")).run(workbooks, sheets)
    for name, table in whole.tables().items():
        assert _rows(resumed.tables()[name]) == _rows(table), name


def test_abort_publishes_nothing(spark, data_root, tmp_path):
    with pytest.raises(GateAborted):
        jobs.load_workbooks(spark, os.path.join(data_root, "sf0.001"), str(tmp_path), policy="abort")
    assert os.listdir(tmp_path) == []


def test_skipped_rows_name_their_constraint(spark):
    columns = ("source_file string, row_no long, athlete_id long, last_name string, first_name string, country string, "
               "category string, birth_date date")
    row = lambda n, i, category="feminin", name="A": ("f", n, i, name, "B", "C", category, __import__("datetime").date(2000, 1, 1))
    first = 1_000_000_000
    stored = spark.createDataFrame([row(1, first)], columns)
    batch = spark.createDataFrame([row(1, None), row(2, first + 1, None), row(3, first), row(4, first + 2), row(5, first + 2), row(6, 7),
                                   row(7, first + 3, "mixte")], columns)
    accepted, skipped = insert_or_ignore(stored, batch, ["athlete_id"], athlete_checks())
    assert [(r.row_no, r.athlete_id) for r in accepted.collect()] == [(4, first + 2)]
    assert {r.row_no: r.broken for r in skipped.collect()} == {
        1: "athlete_id_required", 2: "category_required", 3: "key_stored", 5: "key_in_batch", 6: "athlete_id_range", 7: "category_domain"}


def test_days_are_utc_in_any_session(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for name in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append((_rows(jobs.daily_new_registrations(spark, folder)), _rows(jobs.insert_or_ignore(spark, folder))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1]


def test_medals_from_workbook_files(spark, data_root, tmp_path):
    files = spark.read.parquet(os.path.join(data_root, "sf0.001", "workbook_files.parquet")).collect()
    complete = []
    for i, r in enumerate(files):
        one = tmp_path / f"one{i}"
        one.mkdir()
        (one / "book.xlsx").write_bytes(bytes(r.content))
        if i < 6:
            try:
                Sheets.from_workbooks(spark, str(one))
                complete.append(bytes(r.content))
            except Exception as e:  # a cut-off file, or one without a required sheet
                assert "required sheet" in str(e) or "zip" in str(e).lower()
    folder = tmp_path / "complete"
    folder.mkdir()
    for i, content in enumerate(complete):
        (folder / f"{i}.xlsx").write_bytes(content)
    load = Load(Sheets.from_workbooks(spark, str(folder)))
    assert complete and load.athletes.count() > 0 and load.medals.count() > 0
