"""Reading named sheets from a folder of XLSX workbooks, in parallel.

Spark has no spreadsheet source. Workbooks are read with the ``binaryFile``
source (one row per file) and parsed inside ``mapInPandas`` with the
standard library's zip and XML readers: each task parses whole workbooks
(a zipped workbook cannot be split) and emits their rows as strings, with
the file name and the 1-based data row position. The first sheet row holds
the column names. Cells come back as text the way a spreadsheet reader
with string dtype returns them: shared and inline strings as stored,
integral numbers without a decimal part, date-formatted serials as
``YYYY-MM-DD HH:MM:SS``; an empty cell is NULL.
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import zipfile
import zlib
from itertools import batched
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)([0-9]+)")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
# Built-in number formats that display dates (ECMA-376 part 1, 18.8.30).
_DATE_FORMATS = set(range(14, 23)) | set(range(45, 48))
_EPOCH = _dt.datetime(1899, 12, 30)


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n


def _text(el) -> str:
    """Concatenated text of a string item (plain or rich runs), OOXML escapes decoded."""
    parts = [t.text or "" for t in el.iter(f"{{{_NS['m']}}}t")]
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), "".join(parts))


def _date_styles(z: zipfile.ZipFile) -> set:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for f in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = f.get("formatCode", "").lower()
        custom[int(f.get("numFmtId"))] = "yy" in code or "dd" in code
    out = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMATS or custom.get(fid, False):
            out.add(i)
    return out


def _number_text(v: str, is_date: bool, epoch: _dt.datetime = _EPOCH) -> str:
    x = float(v)
    if is_date:
        return (epoch + _dt.timedelta(days=x)).strftime("%Y-%m-%d %H:%M:%S")
    if x.is_integer() and "e" not in v.lower():
        return str(int(x))
    return v


def sheet_paths(z: zipfile.ZipFile) -> dict:
    """Sheet name -> part path inside the workbook."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iterfind("p:Relationship", _NS)}
    out = {}
    for s in wb.iterfind("m:sheets/m:sheet", _NS):
        target = targets[s.get(f"{{{_NS['r']}}}id")]
        out[s.get("name")] = target.lstrip("/") if target.startswith("/") else "xl/" + target
    return out


def read_sheet_rows(content: bytes, sheet: str, columns: list[str]):
    """(row_no, cells...) tuples of one sheet of one workbook; nothing when the sheet is absent."""
    z = zipfile.ZipFile(io.BytesIO(content))
    paths = sheet_paths(z)
    if sheet not in paths:
        return
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iterfind("m:si", _NS)]
    dates = _date_styles(z)
    settings = ET.fromstring(z.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
    epoch = _dt.datetime(1904, 1, 1) if from_1904 else _EPOCH
    header = None
    header_row = r = 0
    for _, row in ET.iterparse(z.open(paths[sheet])):
        if row.tag != f"{{{_NS['m']}}}row":
            continue
        cells, col = {}, 0
        for c in row.iterfind("m:c", _NS):
            # References are optional: a cell without one follows the cell before it, and so does a row.
            col = _col_index(_REF.match(c.get("r")).group(1)) if c.get("r") else col + 1
            t = c.get("t")
            if t == "inlineStr":
                is_ = c.find("m:is", _NS)
                val = _text(is_) if is_ is not None else None
            else:
                v = c.find("m:v", _NS)
                if v is None or v.text is None:
                    val = None
                elif t == "s":
                    val = shared[int(v.text)]
                elif t in ("str", "e"):
                    val = v.text
                elif t == "b":
                    val = "True" if v.text == "1" else "False"
                else:
                    val = _number_text(v.text, int(c.get("s", "0")) in dates, epoch)
            if val == "":
                val = None
            cells[col] = val
        r = int(row.get("r") or r + 1)
        if header is None:
            header = {name: col for col, name in cells.items() if name is not None}
            header_row = r
        else:
            yield (r - header_row, *[cells.get(header.get(name)) for name in columns])
        row.clear()


def _files(spark: SparkSession, folder: str, pattern: str) -> tuple[DataFrame, str]:
    """Path and content of every workbook, and what comes before the file names in the paths."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    return files, re.sub(r"^[a-z]+:", "", folder).rstrip("/") + "/"


def sheet_names(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """The sheets that every workbook in ``folder`` has: source_file, sheets."""
    files, prefix = _files(spark, folder, pattern)

    def parse(batches):
        for pdf in batches:
            yield pd.DataFrame({
                "source_file": [path.split(prefix, 1)[-1] for path in pdf["path"]],
                "sheets": [list(sheet_paths(zipfile.ZipFile(io.BytesIO(c)))) for c in pdf["content"]]})

    return files.mapInPandas(parse, "source_file string, sheets array<string>")


def read_sheet(spark: SparkSession, folder: str, sheet: str, columns: list[str],
               pattern: str = "*.xlsx") -> DataFrame:
    """One sheet of every workbook in ``folder``: source_file, row_no and the named columns as strings."""
    schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("row_no", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in columns])
    files, prefix = _files(spark, folder, pattern)

    def parse(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                name = path.split(prefix, 1)[-1]
                rows = [(name, *r) for r in read_sheet_rows(bytes(content), sheet, columns)]
                if rows:
                    yield pd.DataFrame(rows, columns=schema.fieldNames())

    return files.mapInPandas(parse, schema)


_PARSED = "source_file string, sheet string, row_no long, cells array<string>"


def parse_workbooks(files: DataFrame, sheets: dict[str, list[str]]) -> DataFrame:
    """Rows of the named sheets of workbooks held in a table (source_file, content): source_file, sheet, row_no, cells.

    ``sheets`` maps names to columns; cells come in that order. Each workbook adds
    one row without row_no for every such sheet it has. If it is no complete
    workbook, it adds one without sheet, and its other rows may be incomplete.
    """
    def parse(batches):
        names = [c.split()[0] for c in _PARSED.split(", ")]
        for pdf in batches:
            for name, content in zip(pdf["source_file"], pdf["content"]):
                content = bytes(content or b"")
                try:
                    book = zipfile.ZipFile(io.BytesIO(content))
                    for sheet in [s for s in sheets if s in sheet_paths(book)]:
                        for rows in batched(read_sheet_rows(content, sheet, sheets[sheet]), 1 << 14):
                            yield pd.DataFrame([(name, sheet, r[0], list(r[1:])) for r in rows], columns=names)
                        yield pd.DataFrame([(name, sheet, None, None)], columns=names)
                except (zipfile.BadZipFile, zlib.error, EOFError, ET.ParseError, KeyError, ValueError, TypeError, IndexError, AttributeError, OverflowError, NotImplementedError, RuntimeError):
                    # Any part of a workbook may be damaged; one such file must not stop the others.
                    yield pd.DataFrame([(name, None, None, None)], columns=names)

    return files.select("source_file", "content").mapInPandas(parse, _PARSED)
