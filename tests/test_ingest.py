"""Ingest of uploaded impression text and patient workbooks."""

from __future__ import annotations

import io
import os
import random
import re
import zipfile

import duckdb
import pytest
from pyspark.sql import functions as F

from tabflow.schemas import IMPRESSION_COLUMNS, MEASUREMENTS
from tabflow.sources.impression_text import QUARANTINED, SKIPPED, VALID, parse_impression_lines
from tabflow.sources.workbooks import _whole_number, decode_workbooks
from tests.conftest import data_root

NAMES = [n for n, _ in IMPRESSION_COLUMNS]
TYPES = {n: t.typeName() for n, t in IMPRESSION_COLUMNS}


def brute_force_parse(lines):
    """Plain-Python reading of the line rules, used as the expected result."""
    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, {})[n] = line
    out = {}
    for f, rows in by_file.items():
        header = rows.get(1)
        if header is not None:
            header = header[1:] if header.startswith("\ufeff") else header
            header = header[:-1] if header.endswith("\r") else header
        ok = header is not None and sorted(header.split(" ")) == sorted(NAMES)
        for n, line in rows.items():
            if n == 1:
                out[(f, n)] = SKIPPED if ok else QUARANTINED
                continue
            if not ok:
                out[(f, n)] = QUARANTINED
                continue
            body = line[:-1] if line.endswith("\r") else line
            if body.strip(" \t\n\x0b\f\r") == "" or body == header or body == rows[1].rstrip("\r"):
                out[(f, n)] = SKIPPED
                continue
            fields = body.split(" ")
            pos = {name: header.split(" ").index(name) for name in NAMES}
            good = len(fields) == len(NAMES)
            if good:
                for name in NAMES:
                    v = fields[pos[name]]
                    if TYPES[name] == "long":
                        good &= bool(re.fullmatch(r"-?[0-9]+", v)) and -2**63 <= int(v) < 2**63
                    elif TYPES[name] == "double":
                        good &= bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v))
                    else:
                        good &= v != ""
            out[(f, n)] = VALID if good else QUARANTINED
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lines_match_brute_force(spark, folder):
    path = os.path.join(data_root(), folder, "raw_log_lines.parquet")
    lines = duckdb.connect().execute(f"SELECT file_name, line_no, line FROM read_parquet('{path}')").fetchall()
    expected = brute_force_parse(lines)
    parsed = parse_impression_lines(spark.read.parquet(path))
    got = {(r.file_name, r.line_no): r.status for r in parsed.select("file_name", "line_no", "status").collect()}
    assert got == expected
    assert parsed.count() == len(lines)


def test_line_rules_on_made_up_lines(spark):
    # Made-up file content for the test: header with a byte-order mark, a
    # reordered header in a second file, and dirty data lines.
    good = ["1", "2", "c1;c2", "p1", "3", "4", "5", "6", "7", "8", "9", "1", "1003", "2002", "3005",
            "1795568399", "c1:p1", "10", "11", "0.5", "5001", "0.9", "0.8", "0.7"]
    header = " ".join(NAMES)
    rows = [
        ("a.txt", 1, "\ufeff" + header + "\r"),
        ("a.txt", 2, " ".join(good)),
        ("a.txt", 3, " ".join(good) + "\r"),
        ("a.txt", 4, " ".join(good) + " "),
        ("a.txt", 5, "   "),
        ("a.txt", 6, header),
        ("a.txt", 7, " ".join(good[:-1] + ["1e3"])),
        ("a.txt", 8, " ".join(["\uff11"] + good[1:])),
        ("a.txt", 9, " ".join(["99999999999999999999"] + good[1:])),
        ("a.txt", 10, " ".join(good[:2] + [""] + good[3:])),
        ("a.txt", 11, " ".join(good) + "\r\r"),
        ("a.txt", 12, " ".join(good) + "\n"),
        ("a.txt", 13, " ".join(["1\n"] + good[1:])),
        ("b.txt", 1, " ".join(reversed(NAMES))),
        ("b.txt", 2, " ".join(reversed(good))),
        ("c.txt", 1, "instance_id item_id"),
        ("c.txt", 2, " ".join(good)),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    parsed = {(r.file_name, r.line_no): r for r in parse_impression_lines(lines).collect()}
    status = {k: v.status for k, v in parsed.items()}
    assert status == {
        ("a.txt", 11): QUARANTINED, ("a.txt", 12): QUARANTINED, ("a.txt", 13): QUARANTINED,
        ("a.txt", 1): SKIPPED, ("a.txt", 2): VALID, ("a.txt", 3): VALID, ("a.txt", 4): QUARANTINED,
        ("a.txt", 5): SKIPPED, ("a.txt", 6): SKIPPED, ("a.txt", 7): QUARANTINED, ("a.txt", 8): QUARANTINED,
        ("a.txt", 9): QUARANTINED, ("a.txt", 10): QUARANTINED, ("b.txt", 1): SKIPPED, ("b.txt", 2): VALID,
        ("c.txt", 1): QUARANTINED, ("c.txt", 2): QUARANTINED,
    }
    row = parsed[("b.txt", 2)]
    assert row.instance_id == 1 and row.shop_score_description == 0.7 and row.item_category_list == "c1;c2"
    assert parsed[("a.txt", 3)].shop_score_description == 0.7


def _sheet_xml(rows):
    out = []
    for r, cells in rows:
        out.append(f'<row r="{r}">{"".join(cells)}</row>' if cells is not None else f'<row r="{r}"/>')
    return ('<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/'
            'spreadsheetml/2006/main"><sheetData>' + "".join(out) + "</sheetData></worksheet>")


def _col(i):
    s = ""
    i += 1
    while i:
        i, rem = divmod(i - 1, 26)
        s = chr(65 + rem) + s
    return s


def made_up_workbook() -> bytes:
    """A small made-up workbook: the first sheet is stored as data.xml and
    listed second in the relationships, text is inline with formatted runs,
    cells are missing, a measurement holds text and a row lacks its ID."""
    header = ["ID", "Sex", "Source", *MEASUREMENTS, "Diagnosis"]

    def inline(ref, text, runs=False):
        if runs:
            half = len(text) // 2
            body = f"<r><t>{text[:half]}</t></r><r><rPr/><t xml:space=\"preserve\">{text[half:]}</t></r>"
        else:
            body = f'<t xml:space="preserve">{text}</t>'
        return f'<c r="{ref}" t="inlineStr"><is>{body}</is></c>'

    rows = [(1, [inline(f"{_col(i)}1", h) for i, h in enumerate(header)])]
    r2 = [f'<c r="A2"><v>101</v></c>', inline("B2", " female"), inline("C2", "Outpatient", runs=True),
          '<c r="D2"><v>40.5</v></c>', inline("E2", "37,2"), f'<c r="S2" t="s"><v>0</v></c>']
    r3 = [inline("B3", "male"), '<c r="D3"><v>3</v></c>']
    r4 = ['<c r="A4"><v>102.5</v></c>', '<c r="D4"><v>1</v></c>']
    r5 = ['<c r="A5"><v>103</v></c>', '<c r="R5"><v>4.1</v></c>']
    rows += [(2, r2), (3, r3), (4, r4), (5, r5), (6, None), (7, [])]
    files = {
        "[Content_Types].xml": "<Types/>",
        "xl/workbook.xml": ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                            '<sheets><sheet name="Records" sheetId="1" r:id="rId7"/>'
                            '<sheet name="Notes" sheetId="2" r:id="rId1"/></sheets></workbook>'),
        "xl/_rels/workbook.xml.rels": (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="x/worksheet" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId7" Type="x/worksheet" Target="/xl/worksheets/data.xml"/>'
            '<Relationship Id="rId3" Type="x/sharedStrings" Target="strings.xml"/></Relationships>'),
        "xl/strings.xml": ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                           '<si><r><t>Gastr</t></r><r><t>itis</t></r></si></sst>'),
        "xl/worksheets/data.xml": _sheet_xml(rows),
        "xl/worksheets/sheet1.xml": _sheet_xml([(1, [inline("A1", "ID")]), (2, ['<c r="A2"><v>999</v></c>'])]),
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in files.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_workbook_decoding(spark):
    books = spark.createDataFrame([("w.xlsx", bytearray(made_up_workbook()))], "file_name string, content binary")
    rows = {r.row_no: r for r in decode_workbooks(books).collect()}
    assert set(rows) == {2, 3, 4, 5}
    r2 = rows[2]
    assert (r2.status, r2.record_id, r2.Sex, r2.Source, r2.age_years, r2.body_temp_c, r2.Diagnosis) == \
        ("valid", 101, " female", "Outpatient", 40.5, None, "Gastritis")
    assert rows[3].status == "quarantined" and rows[3].reason == "missing ID"
    assert rows[4].status == "quarantined" and rows[4].reason == "ID is not a whole number"
    assert rows[5].status == "valid" and rows[5].potassium == 4.1 and rows[5].Sex is None


def test_record_ids_must_fit_64_bits():
    assert _whole_number(("num", 1e300)) is None and _whole_number(("text", "9" * 19)) is None
    assert _whole_number(("num", 12.0)) == 12 and _whole_number(("text", "-7")) == -7


def test_one_broken_workbook_costs_only_its_own_rows(spark):
    # Made-up uploads: a good workbook, one without sheets, and one that is no workbook at all.
    empty = io.BytesIO()
    zipfile.ZipFile(empty, "w").close()
    books = [("a.xlsx", bytearray(made_up_workbook())), ("b.xlsx", bytearray(empty.getvalue())), ("c.xlsx", bytearray(b"text"))]
    rows = decode_workbooks(spark.createDataFrame(books, "file_name string, content binary")).collect()
    assert sorted((r.file_name, r.row_no) for r in rows) == [*[("a.xlsx", n) for n in (2, 3, 4, 5)], ("b.xlsx", 0), ("c.xlsx", 0)]
    assert all(r.status == "quarantined" for r in rows if r.row_no == 0)


def test_damaged_workbooks_cost_only_their_own_rows(spark):
    """Made-up damage: one byte changed anywhere in the file, and a part marked as encrypted."""
    sound, rng = made_up_workbook(), random.Random(4)
    books = [("sound.xlsx", bytearray(sound))]
    for i in range(60):
        broken = bytearray(sound)
        broken[rng.randrange(len(sound))] ^= 1 << rng.randrange(8)
        books.append((f"broken{i}.xlsx", broken))
    encrypted = bytearray(sound)
    at = -1
    while (at := encrypted.find(b"PK\x01\x02", at + 1)) >= 0:
        encrypted[at + 8] |= 1
    books.append(("encrypted.xlsx", encrypted))
    decoded = decode_workbooks(spark.createDataFrame(books, "file_name string, content binary")).cache()
    alone = decode_workbooks(spark.createDataFrame(books[:1], "file_name string, content binary"))
    assert decoded.where("file_name = 'sound.xlsx'").count() == alone.count() > 0
    assert [r.reason for r in decoded.where("file_name = 'encrypted.xlsx'").collect()] == ["unreadable workbook: RuntimeError"]
    assert decoded.where("reason LIKE 'unreadable%'").count() > 1


def test_workbooks_from_table(spark):
    path = os.path.join(data_root(), "sf0.01", "patient_workbooks.parquet")
    decoded = decode_workbooks(spark.read.parquet(path))
    assert decoded.where(F.col("status") == "valid").count() > 0
    assert decoded.where(F.col("record_id").isNull() & (F.col("status") == "valid")).count() == 0
