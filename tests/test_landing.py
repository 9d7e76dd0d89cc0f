"""Landing-file loading against a plain-Python reading of the same files, and edge cases."""

import csv
import html
import datetime as dt
import io
import re
import zipfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerlake.plans import jobs

HEADERS = {
    "source_index": ["index"], "invoice_no": ["InvoiceNo", "Invoice"], "stock_code": ["StockCode"],
    "description": ["Description"], "quantity": ["Quantity"], "invoice_date": ["InvoiceDate"],
    "unit_price": ["UnitPrice", "Price"], "customer_id": ["CustomerID", "Customer ID"],
    "country": ["Country"],
}
TYPES = {"source_index": int, "quantity": int, "unit_price": float, "customer_id": float}


def _bind(path, header, rows):
    out = []
    for no, fields in enumerate(rows, start=1):
        rec = {"path": path, "record_no": no}
        for name, names in HEADERS.items():
            idx = next((header.index(h) for h in names if h in header), None)
            v = fields[idx] if idx is not None and idx < len(fields) else None
            v = None if v in ("", "NA") else v
            if v is not None and name in TYPES:
                v = TYPES[name](float(v)) if TYPES[name] is int else float(v)
            rec[name] = v
        out.append(rec)
    return out


def _csv_rows(data: bytes, force_latin=False):
    try:
        text = data.decode("latin-1") if force_latin else data.decode("utf-8")
    except UnicodeDecodeError:
        text = data.decode("latin-1")
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    return rows[0], rows[1:]


def _xlsx_rows(data: bytes):
    z = zipfile.ZipFile(io.BytesIO(data))
    sst = re.findall(r"<si>(.*?)</si>", z.read("xl/sharedStrings.xml").decode(), re.S)
    strings = [html.unescape("".join(re.findall(r"<t[^>]*>(.*?)</t>", s, re.S))) for s in sst]
    sheet = z.read("xl/worksheets/sheet1.xml").decode()
    rows = []
    for row in re.findall(r"<row[^>]*>(.*?)</row>", sheet, re.S):
        cells = {}
        for attrs, body in re.findall(r"<c ([^>]*)>(.*?)</c>", row, re.S):
            ref = re.search(r'r="([A-Z]+)', attrs).group(1)
            col = 0
            for ch in ref:
                col = col * 26 + ord(ch) - 64
            v = re.search(r"<v>(.*?)</v>", body)
            if 't="s"' in attrs:
                val = strings[int(v.group(1))]
            elif 'inlineStr' in attrs:
                val = html.unescape("".join(re.findall(r"<t[^>]*>(.*?)</t>", body)))
            elif 's="1"' in attrs:
                secs = round(float(v.group(1)) * 86400)
                val = (dt.datetime(1899, 12, 30) + dt.timedelta(seconds=secs)).strftime("%Y-%m-%d %H:%M:%S")
            else:
                val = v.group(1) if v else None
            cells[col - 1] = val
        rows.append([cells.get(i) for i in range(max(cells) + 1)])
    return rows[0], rows[1:]


def brute_force(folder, select):
    files = pq.read_table(f"{folder}/landing_files.parquet").to_pylist()
    out = []
    for f in files:
        p, data = f["path"], f["content"]
        kind = select(p, data)
        if kind is None:
            continue
        header, rows = _xlsx_rows(data) if kind == "xlsx" else _csv_rows(data, kind == "latin")
        out.extend(_bind(p, header, rows))
    return out


def _direct(p, folders=("/landing/ecommerce_data/", "/landing/online_retail/")):
    return any(p.startswith(f) and "/" not in p[len(f):] for f in folders)


def _valid_utf8(data):
    try:
        data.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


SELECTORS = {
    "scan_csv": lambda p, d: "utf8" if _direct(p) and p.endswith(".csv") and _valid_utf8(d) else None,
    "scan_csv_encoding_fallback":
        lambda p, d: "latin" if _direct(p) and p.endswith(".csv") and not _valid_utf8(d) else None,
    "scan_workbooks": lambda p, d: "xlsx" if _direct(p) and p.endswith(".xlsx") and d[:4] == b"PK\x03\x04" else None,
    "ingest_bronze_ecommerce": lambda p, d: None if not _direct(p, ("/landing/ecommerce_data/",)) else (
        "xlsx" if p.endswith(".xlsx") and d[:4] == b"PK\x03\x04" else
        "latin" if p.endswith(".xlsx") else "utf8" if p.endswith(".csv") else None),
    "ingest_bronze_retail": lambda p, d: None if not _direct(p, ("/landing/online_retail/",)) else (
        "xlsx" if p.endswith(".xlsx") and d[:4] == b"PK\x03\x04" else
        "latin" if p.endswith(".xlsx") else "utf8" if p.endswith(".csv") else None),
}


def _key(r):
    return (r["path"], r["record_no"])


@pytest.mark.parametrize("name", list(SELECTORS))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_records_match_plain_python(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    expected = sorted(brute_force(folder, SELECTORS[name]), key=_key)
    got = sorted((r.asDict() for r in getattr(jobs, name)(spark, folder).collect()), key=_key)
    assert len(got) == len(expected) > 0
    for g, e in zip(got, expected):
        assert g == e


def _workbook(rows, date_col):
    """A minimal workbook: shared strings, a missing cell, and a date-formatted serial."""
    strings, cells_xml = [], []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{chr(65 + c)}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                style = ' s="1"' if c == date_col and r > 1 else ""
                cells.append(f'<c r="{ref}"{style}><v>{v}</v></c>')
        cells_xml.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/'
                   'officeDocument/2006/relationships"><sheets><sheet name="a" sheetId="1" r:id="rId1"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/'
                   'package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '</Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/>'
                   '<xf numFmtId="22"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in strings)
                   + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(cells_xml)}'
                   "</sheetData></worksheet>")
    return buf.getvalue()


@pytest.fixture
def store(spark, tmp_path):
    def write(df, name):
        df.write.parquet(f"{tmp_path}/stored/{name}")
        return spark.read.parquet(f"{tmp_path}/stored/{name}")
    return write
