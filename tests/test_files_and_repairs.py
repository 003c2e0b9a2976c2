"""Loads from workbook files, repaired rows and the quality of identity links."""

import io
import os
import zipfile

import pytest

from podium import jobs
from podium.plans.identity import link_quality
from podium.plans.load import prepared_load
from podium.plans.repair import repair_rejected_rows
from podium.plans.analytics import medal_countries, medal_counts, medal_table
from podium.plans.rules import registration_gate, rule_flags
from podium.sources.sheets import Sheets
from podium.sources.workbook import parse_workbooks


def test_files_that_are_no_workbooks(spark, tmp_path):
    from podium.plans.files import load_workbook_files

    files = spark.createDataFrame([("a", bytearray(b"PK")), ("b", None)], "source_file string, content binary")
    assert {tuple(r) for r in load_workbook_files(files, str(tmp_path)).collect()} == {
        (name, "unreadable", None, None, None, None, None, None) for name in "ab"}


def made_up_workbook(rows: str) -> bytes:
    """A made-up XLSX workbook whose only sheet, LesInscriptions, has the given rows."""
    main, rel = "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="LesInscriptions" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="a" Target="s.xml"/></Relationships>',
        "xl/s.xml": f'<worksheet xmlns="{main}"><sheetData>{rows}</sheetData></worksheet>'}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()


def test_cells_without_references_and_damaged_values(spark):
    head = '<row><c t="str"><v>numIn</v></c><c t="str"><v>numEp</v></c></row>'
    books = {
        "plain": head + '<row><c><v>7</v></c><c><v>1</v></c></row><row r="5"><c r="B5"><v>2</v></c></row><row><c/><c><v>3</v></c></row>',
        "number": head + "<row><c><v>seven</v></c></row>", "string": head + '<row><c t="s"><v>9</v></c></row>',
        "reference": head + '<row><c r="?"><v>1</v></c></row>'}
    files = spark.createDataFrame([(k, bytearray(made_up_workbook(v))) for k, v in books.items()], "source_file string, content binary")
    got = parse_workbooks(files, {"LesInscriptions": ["numIn", "numEp"]}).collect()
    assert [(r.row_no, r.cells) for r in got if r.source_file == "plain" and r.row_no] == [(1, ["7", "1"]), (4, [None, "2"]), (5, [None, "3"])]
    assert {r.source_file for r in got if r.sheet is None} == {"number", "string", "reference"}


def test_scan_lists_every_cell(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    cells = jobs.workbook_scan(spark, folder)
    assert cells.groupBy("sheet_table").count().count() == 4
    assert cells.where("column_name = 'numIn' and value is not null").count() > 0


def _sheets(spark, athletes=(), events=(), entries=(), results=()):
    names = {"athlete": ("numSp nomSp prenomSp pays categorieSp dateNaisSp numEq", athletes),
             "event": ("numEp nomEp formeEp nomDi categorieEp nbSportifsEp dateEp", events),
             "entry": ("numIn numEp", entries), "result": ("numEp gold silver bronze", results)}
    return Sheets(**{k: spark.createDataFrame([("f", i, *r) for i, r in enumerate(rows, 1)],
                                              "source_file string, row_no long, " + ", ".join(f"{c} string" for c in columns.split()))
                     for k, (columns, rows) in names.items()})


def test_repairs_change_spelling_only(spark, tmp_path):
    sheets = _sheets(
        spark,
        athletes=[("1000000001.0", "A", "B", "C", " Féminin", "03/02/2001", None),  # made-up rows
                  ("1000000002", "A", "B", "C", "feminin", "30/02/2001", None),
                  ("7.0", "A", "B", "C", "feminin", "2001-01-01", None)],
        events=[("1", "E", "Par  équipe", "D", "MIXTE ", "4.0", "2026-01-01"), ("2", "E", "relais", "D", "mixte", None, None),
                ("3", "E", "individuelle", None, "Mixte", "0.0", None)],
        entries=[("12.0 ", "3"), ("12.5", "3"), ("12", None)])
    got = {(r.sheet, r.row_no): (r.repaired, r.reasons) for r in repair_rejected_rows(sheets, str(tmp_path)).collect()}
    assert got == {
        ("LesSportifsEQ", 1): (True, []), ("LesSportifsEQ", 2): (False, ["bad_date"]), ("LesSportifsEQ", 3): (False, ["out_of_range"]),
        ("LesEpreuves", 1): (True, []), ("LesEpreuves", 2): (False, ["bad_domain"]),
        ("LesEpreuves", 3): (False, ["missing_value", "bad_size"]),
        ("LesInscriptions", 1): (True, []), ("LesInscriptions", 2): (False, ["bad_integer"]), ("LesInscriptions", 3): (False, ["missing_key"])}
    ready = Sheets.read(spark, str(tmp_path))
    assert [tuple(r) for r in ready.athlete.collect()] == [("f", 1, "1000000001", "A", "B", "C", "feminin", "2001-02-03", None)]
    assert [tuple(r) for r in ready.event.collect()] == [("f", 1, "1", "E", "par equipe", "D", "mixte", "4", "2026-01-01")]
    assert [tuple(r) for r in ready.entry.collect()] == [("f", 1, "12", "3")]


def test_link_quality_counts_loaded_pairs(spark):
    persons = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 3)], "athlete_id long, person_id long")
    labels = spark.createDataFrame([(1, 2, "same"), (1, 5, "same"), (3, 4, "different"), (1, 3, "different"), (1, 4, "conflict"), (1, 9, "same")],
                                   "athlete_id_a long, athlete_id_b long, label string")
    athletes = spark.createDataFrame([(i,) for i in range(1, 6)], "athlete_id long")
    assert tuple(link_quality(persons, labels, athletes).first()) == (2, 2, 1, 1, 0.5, 0.5)
    assert tuple(link_quality(persons, labels.limit(0), athletes).first()) == (0, 0, 0, 0, None, None)
