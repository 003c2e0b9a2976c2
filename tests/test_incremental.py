"""Incremental loading: appending all pending workbooks in one pass gives the
same stored tables as appending them one at a time, table by table."""

import os

import pytest

from podium.model import PUBLISHED_TABLES
from podium.plans.incremental import IncrementalStore
from podium.sources.sheets import Sheets, read_workbooks


def _rows(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_batch_equals_one_at_a_time(spark, data_root, tmp_path, name):
    folder = os.path.join(data_root, name)
    workbooks, sheets = read_workbooks(spark, folder), Sheets.read(spark, folder)
    at_once = IncrementalStore(spark, str(tmp_path / "at_once")).run(workbooks, sheets)
    one_by_one = IncrementalStore(spark, str(tmp_path / "one_by_one")).run(workbooks, sheets, batch=1)
    for table in PUBLISHED_TABLES:
        assert _rows(getattr(at_once, table)) == _rows(getattr(one_by_one, table)), table


def test_unfinished_attempt_stays_invisible(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    workbooks, sheets = read_workbooks(spark, folder), Sheets.read(spark, folder)
    order = [r.source_file for r in workbooks.orderBy("received_at", "source_file").collect()]
    st = IncrementalStore(spark, str(tmp_path / "store"))
    st.commit(order[:1], 0, st.stage(order[:1], sheets, 0))
    before = {t: _rows(getattr(st.tables(), t)) for t in PUBLISHED_TABLES}
    st.stage(order[1:2], sheets, 1)  # staged, never committed
    assert st.committed() == order[:1]
    assert {t: _rows(getattr(st.tables(), t)) for t in PUBLISHED_TABLES} == before
    finished = IncrementalStore(spark, str(tmp_path / "store")).run(workbooks, sheets)
    fresh = IncrementalStore(spark, str(tmp_path / "fresh")).run(workbooks, sheets)
    for table in PUBLISHED_TABLES:
        assert _rows(getattr(finished, table)) == _rows(getattr(fresh, table)), table
