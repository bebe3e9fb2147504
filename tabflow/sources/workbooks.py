"""Reading uploaded spreadsheet workbooks (Office Open XML, ``.xlsx``).

Spark has no spreadsheet source, so each workbook (one binary row) is
decoded inside an executor task with ``zipfile`` and ``xml.etree``: the
first sheet in workbook order is located through the workbook's
relationships, shared and inline strings (formatted runs joined) are
resolved, and cells are placed by the column letters of their reference.
Row 1 is the header; every later row holding a value becomes one record,
or a quarantined row when its ID is absent or not a whole number.  A
workbook cannot be split, so the work scales with the number of files,
which are spread over tasks by file name.
"""

from __future__ import annotations

import io
import math
import posixpath
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.schemas import MEASUREMENTS

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

ID_HEADER = "ID"
TEXT_FIELDS = ["Sex", "Source", "Diagnosis"]
RECORD_COLUMNS = ["record_id", "Sex", "Source", *MEASUREMENTS, "Diagnosis"]
DECODED_SCHEMA = (
    "file_name string, row_no bigint, status string, reason string, record_id bigint, Sex string, "
    "Source string, " + ", ".join(f"{m} double" for m in MEASUREMENTS) + ", Diagnosis string"
)
ROW_COLUMNS = ["file_name", "row_no", *RECORD_COLUMNS]
QUARANTINE_COLUMNS = ["file_name", "row_no", "reason"]


def _q(tag: str, ns: str = MAIN_NS) -> str:
    return f"{{{ns}}}{tag}"


def _column_index(ref: str) -> int | None:
    """Zero-based column of a cell reference such as ``AB12``."""
    n = 0
    seen = False
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - ord("A") + 1)
            seen = True
        elif "a" <= ch <= "z":
            n = n * 26 + (ord(ch) - ord("a") + 1)
            seen = True
        else:
            break
    return n - 1 if seen else None


def _rich_text(node: ET.Element) -> str:
    """Text of a string item: its own ``t`` or its runs' ``t`` joined (no phonetic runs)."""
    parts = []
    for child in node:
        if child.tag == _q("t"):
            parts.append(child.text or "")
        elif child.tag == _q("r"):
            for t in child.iter(_q("t")):
                parts.append(t.text or "")
    return "".join(parts)


def _resolve(base_dir: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join(base_dir, target))


def _workbook_parts(z: zipfile.ZipFile) -> tuple[str | None, str | None]:
    """Part names of the first worksheet and of the shared strings."""
    workbook = "xl/workbook.xml"
    rels_path = "xl/_rels/workbook.xml.rels"
    names = set(z.namelist())
    if workbook not in names:
        return None, None
    rels = {}
    shared = None
    if rels_path in names:
        for rel in ET.fromstring(z.read(rels_path)).iter(_q("Relationship", PKG_REL_NS)):
            target = _resolve("xl", rel.get("Target", ""))
            rels[rel.get("Id")] = target
            if rel.get("Type", "").endswith("/sharedStrings"):
                shared = target
    first = None
    sheets = ET.fromstring(z.read(workbook)).find(_q("sheets"))
    if sheets is not None:
        for sheet in sheets.findall(_q("sheet")):
            first = rels.get(sheet.get(_q("id", REL_NS)))
            break
    if shared is None and "xl/sharedStrings.xml" in names:
        shared = "xl/sharedStrings.xml"
    return first, shared


def _cell_value(cell: ET.Element, shared: list[str]):
    """``("num", float)``, ``("text", str)`` or ``None`` for a cell without a value."""
    kind = cell.get("t", "n")
    v = cell.find(_q("v"))
    if kind == "inlineStr":
        node = cell.find(_q("is"))
        return ("text", _rich_text(node)) if node is not None else None
    if v is None or v.text is None:
        return None
    raw = v.text
    if kind == "s":
        try:
            return ("text", shared[int(raw)])
        except (ValueError, IndexError):
            return ("text", raw)
    if kind in ("str", "e"):
        return ("text", raw)
    if kind == "b":
        return ("num", 1.0 if raw.strip() in ("1", "true") else 0.0)
    try:
        return ("num", float(raw))
    except ValueError:
        return ("text", raw)


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, tuple]]]:
    """``(row number, {column index: value})`` for every row of the first sheet.

    A cell without a value is None.  A workbook without a first sheet is an error.
    """
    z = zipfile.ZipFile(io.BytesIO(content))
    sheet, shared_part = _workbook_parts(z)
    if sheet is None or sheet not in set(z.namelist()):
        raise KeyError("first sheet")
    shared = []
    if shared_part and shared_part in set(z.namelist()):
        shared = [_rich_text(si) for si in ET.fromstring(z.read(shared_part)).iter(_q("si"))]
    previous_row = 0
    with z.open(sheet) as handle:
        for _, elem in ET.iterparse(handle, events=("end",)):
            if elem.tag != _q("row"):
                continue
            r = elem.get("r")
            row_no = int(r) if r and r.isdigit() else previous_row + 1
            previous_row = row_no
            cells: dict[int, tuple] = {}
            col = -1
            for cell in elem.findall(_q("c")):
                ref = cell.get("r")
                idx = _column_index(ref) if ref else None
                col = idx if idx is not None else col + 1
                cells[col] = _cell_value(cell, shared)
            elem.clear()
            yield row_no, cells


def _whole_number(value) -> int | None:
    if value is None:
        return None
    kind, v = value
    if kind == "num":
        return _in_range(int(v)) if math.isfinite(v) and float(v).is_integer() else None
    text = v.strip()
    if text and (text.isascii() and (text.isdigit() or (text[0] == "-" and text[1:].isdigit()))):
        return _in_range(int(text)) if len(text) < 21 else None
    return None


def _in_range(number: int) -> int | None:
    """``number`` if 64 bits hold it, else None."""
    return number if -(1 << 63) <= number < 1 << 63 else None


def decode_workbook(file_name: str, content: bytes) -> list[dict]:
    """Records and quarantined rows of one workbook, as dictionaries."""
    out = []
    header: dict[int, str] = {}
    for row_no, cells in sheet_rows(content):
        if row_no == 1:
            header = {i: (v[1] if v[0] == "text" else repr(v[1])) for i, v in cells.items() if v is not None}
            continue
        if not cells:
            continue
        by_name = {header[i]: v for i, v in cells.items() if i in header}
        record = {"file_name": file_name, "row_no": row_no, "status": "valid", "reason": None}
        record_id = _whole_number(by_name.get(ID_HEADER))
        if record_id is None:
            record.update(status="quarantined",
                          reason="missing ID" if by_name.get(ID_HEADER) is None else "ID is not a whole number")
        record["record_id"] = record_id
        for name in TEXT_FIELDS:
            v = by_name.get(name)
            record[name] = None if v is None else (v[1] if v[0] == "text" else _number_text(v[1]))
        for name in MEASUREMENTS:
            v = by_name.get(name)
            record[name] = v[1] if v is not None and v[0] == "num" else None
        out.append(record)
    return out


def _number_text(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else repr(x)


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split(" ")[0] for c in DECODED_SCHEMA.split(", ")]
    files = ((name, content) for batch in batches for name, content in zip(batch["file_name"], batch["content"]))
    for file_name, content in files:
        try:
            rows = decode_workbook(file_name, bytes(content))
        except Exception as err:  # damaged bytes can fail anywhere in unpacking, parsing or decoding
            rows = [{"file_name": file_name, "row_no": 0, "status": "quarantined",
                     "reason": f"unreadable workbook: {type(err).__name__}"}]
        frame = pd.DataFrame(rows, columns=columns)
        for text in ("file_name", "status", "reason", *TEXT_FIELDS):
            frame[text] = frame[text].astype(object).where(frame[text].notna(), None)
        frame["row_no"] = frame["row_no"].astype("Int64")
        frame["record_id"] = frame["record_id"].astype("Int64")
        for m in MEASUREMENTS:
            frame[m] = frame[m].astype("float64")
        yield frame


def decode_workbooks(workbooks: DataFrame) -> DataFrame:
    """Decode ``(file_name, content)`` rows into records and quarantined rows.

    Files are spread over tasks by file name first; each task decodes its
    files one by one, so memory holds one workbook at a time.  The decoder
    is shipped with the task (pickled by value), so executors need only
    the standard library, pandas and PyArrow.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return (workbooks.select("file_name", "content")
                     .repartition(F.col("file_name"))
                     .mapInPandas(_decode_batches, DECODED_SCHEMA))


def record_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == "valid").select(*ROW_COLUMNS)


def quarantined_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == "quarantined").select(*QUARANTINE_COLUMNS)
