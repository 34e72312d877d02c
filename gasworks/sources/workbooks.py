"""Decode archived rig workbooks (.xlsx) into sheet rows.

A workbook cannot be split, so each payload is decoded inside one Spark
task by ``mapInPandas``; the files spread over tasks. Decoding reads the
zip container's sheet XML with the standard library (shared and inline
strings, sparse cells, cached values, dates by their format). Every payload gives either its
rows or one error row, and all cleaning happens afterwards in Spark.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

SHEET_NAME = "NAM Weekly"
HEADER_ROW = 11
# Required header names of the weekly sheet and the column each becomes.
COLUMNS = {
    "Country": "country", "County": "county", "Basin": "basin", "GOM": "gom", "DrillFor": "drill_for",
    "Location": "location", "State/Province": "state_province", "Trajectory": "trajectory", "Year": "year",
    "Month": "month", "US_PublishDate": "publish_date", "Rig Count Value": "rig_count",
}
OUTPUT_SCHEMA = ("workbook_id bigint, row_num int, " + ", ".join(f"{c} string" for c in COLUMNS.values())
                 + ", error string")
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL = re.compile(r"^([A-Z]+)(\d+)$")
DATE_FORMATS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}  # built-in number formats that show a date
_NOT_FORMAT = re.compile(r'"[^"]*"|\\.|_.|\*.|\[[^\]]*\]')  # literal text, padding, colours and conditions


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_path(zf: zipfile.ZipFile, name: str) -> str:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}
    sheets = {s.get("name"): s.get(_REL) for s in book.iterfind("m:sheets/m:sheet", _NS)}
    if name not in sheets:
        raise ValueError(f"sheet {name!r} missing; found {sorted(sheets)}")
    target = targets[sheets[name]].lstrip("/")
    return target if target.startswith("xl/") else f"xl/{target}"


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.iterfind("m:si", _NS)]


def _date_styles(zf: zipfile.ZipFile) -> set[str]:
    """The cell styles that show a number as a date."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ElementTree.fromstring(zf.read("xl/styles.xml"))
    dates = {str(i) for i in DATE_FORMATS} | {x.get("numFmtId") for x in root.iterfind("m:numFmts/m:numFmt", _NS) if re.search(
        "[yd]", _NOT_FORMAT.sub("", x.get("formatCode", "")), re.IGNORECASE)}
    return {str(i) for i, x in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)) if x.get("numFmtId") in dates}


def _first_day(zf: zipfile.ZipFile) -> dt.datetime:
    """The day that the workbook counts as 0."""
    book = ElementTree.fromstring(zf.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    since_1904 = book is not None and book.get("date1904") in ("1", "true")
    return dt.datetime(1904, 1, 1) if since_1904 else dt.datetime(1899, 12, 30)


def _date_text(serial: str, first: dt.datetime) -> str:
    """A date cell's number as ``yyyy-MM-dd HH:mm:ss``; one that is no date stays as it is."""
    try:
        return f"{first + dt.timedelta(seconds=round(float(serial) * 86400)):%Y-%m-%d %H:%M:%S}"
    except (ValueError, OverflowError):
        return serial


def _cell_text(cell, shared: list[str], dates: set[str], first: dt.datetime) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    v = cell.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    return _date_text(v.text, first) if kind in (None, "n") and cell.get("s") in dates else v.text


def decode_workbook(payload: bytes) -> tuple[list[tuple[int, dict[str, str | None]]], str | None]:
    """Rows after the header (row number, column -> text), or an error message."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(payload))
        path = _sheet_path(zf, SHEET_NAME)
        shared, dates, first = _shared_strings(zf), _date_styles(zf), _first_day(zf)
        root = ElementTree.fromstring(zf.read(path))
    except (zipfile.BadZipFile, KeyError, ValueError, ElementTree.ParseError) as exc:
        return [], f"{type(exc).__name__}: {exc}"
    header: list[str | None] | None = None
    rows = []
    for row in root.iterfind("m:sheetData/m:row", _NS):
        num = int(row.get("r"))
        cells: dict[int, str | None] = {}
        for cell in row.iterfind("m:c", _NS):
            m = _CELL.match(cell.get("r", ""))
            if m:
                cells[_col_index(m.group(1))] = _cell_text(cell, shared, dates, first)
        if num == HEADER_ROW:
            width = max(cells) + 1 if cells else 0
            header = [cells.get(i) for i in range(width)]
            while header and header[-1] is None:
                header.pop()
            missing = sorted(set(COLUMNS) - {h for h in header if h})
            if missing:
                return [], f"missing columns {missing}"
        elif header is not None and num > HEADER_ROW:
            values = {h: cells.get(i) for i, h in enumerate(header) if h in COLUMNS}
            if any(v not in (None, "") for v in values.values()):
                rows.append((num, {COLUMNS[h]: v for h, v in values.items()}))
    if header is None:
        return [], "header row not found"
    return rows, None


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for wid, payload in zip(batch["download_id"], batch["content"]):
            rows, error = decode_workbook(bytes(payload))
            if error is not None:
                out.append({"workbook_id": wid, "row_num": None, "error": error})
            for num, values in rows:
                out.append({"workbook_id": wid, "row_num": num, **values, "error": None})
        frame = pd.DataFrame(out, columns=["workbook_id", "row_num", *COLUMNS.values(), "error"], dtype=object)
        yield frame


def read_workbooks(downloads: DataFrame) -> DataFrame:
    """Sheet rows of every workbook payload, with one error row per unreadable payload.

    Spark bounds the bytes of a batch
    (``spark.sql.execution.arrow.maxBytesPerBatch``), so a Python worker holds
    few workbooks at once. The decoder module uses only the standard library
    and pandas, so it is shipped to the Python workers by value.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return downloads.select("download_id", "content").mapInPandas(_decode_batches, OUTPUT_SCHEMA)
