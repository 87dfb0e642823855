"""Write the routed report as one workbook per store, encoded on the executors.

Each store's rows, already numbered in report order, are cut into files of at
most 1,048,575 data rows (a sheet's row limit less the header).  A file's rows
reach one task in order and are encoded as they arrive, so a task holds a batch
of them at a time; a large store simply gets more files.

Text is written as inline strings, never as formulas; dates are date cells
with a month-first format; characters XML cannot carry are written with the
spreadsheet escape ``_xHHHH_``.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import tempfile
import zipfile
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstatus.schemas import REPORT_COLUMNS, REPORT_HEADERS
from feedstatus.session import materialize, new_version, ship_code
from feedstatus.sinks.files import put_file, remove_file, safe_name

SHEET_ROW_LIMIT = 1_048_576
MAX_DATA_ROWS = SHEET_ROW_LIMIT - 1
REPORT_SHEET = "Item_Add_Update"
_EXCEL_EPOCH = dt.date(1899, 12, 30)
# Characters that XML cannot carry, and the carriage return, which XML readers turn into a line feed.
_BAD_XML = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]")
_ESCAPE_LIKE = re.compile("_x[0-9A-Fa-f]{4}_")

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '<Override PartName="/xl/styles.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)
_BOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/>'
    '<Relationship Id="rId2" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" '
    'Target="styles.xml"/></Relationships>'
)
# Style 1 is a date cell shown month first (mm-dd-yyyy).
_STYLES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
    '<numFmts count="1"><numFmt numFmtId="164" formatCode="mm-dd-yyyy"/></numFmts>'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="1"><fill><patternFill patternType="none"/></fill></fills>'
    '<borders count="1"><border/></borders>'
    '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
    '<cellXfs count="2"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
    '<xf numFmtId="164" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/></cellXfs>'
    "</styleSheet>"
)


def _col_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _xml_text(value: str) -> str:
    value = _ESCAPE_LIKE.sub(lambda m: "_x005F" + m.group(0), value)
    value = _BAD_XML.sub(lambda m: f"_x{ord(m.group(0)):04X}_", value)
    return escape(value)


def _cell(ref: str, value) -> str:
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return ""
    if isinstance(value, (dt.date, pd.Timestamp)) and not isinstance(value, str):
        d = value.date() if isinstance(value, (dt.datetime, pd.Timestamp)) else value
        return f'<c r="{ref}" s="1"><v>{(d - _EXCEL_EPOCH).days}</v></c>'
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return f'<c r="{ref}"><v>{repr(float(value)) if isinstance(value, float) else value}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_xml_text(str(value))}</t></is></c>'


def _sheet_chunks(parts: Iterable[pd.DataFrame], headers: list[str], batch: int = 5000):
    """The sheet XML in pieces of ``batch`` rows, so a full sheet is never one string."""
    letters = [_col_letters(i) for i in range(len(headers))]
    yield ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
           '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>')
    yield '<row r="1">' + "".join(_cell(f"{c}1", h) for c, h in zip(letters, headers)) + "</row>"
    piece = []
    rows = chain.from_iterable(part.itertuples(index=False, name=None) for part in parts)
    for n, values in enumerate(rows, start=2):
        piece.append(f'<row r="{n}">' + "".join(_cell(f"{c}{n}", v) for c, v in zip(letters, values)) + "</row>")
        if len(piece) >= batch:
            yield "".join(piece)
            piece = []
    yield "".join(piece) + "</sheetData></worksheet>"


def write_workbook(out: BinaryIO, parts: Iterable[pd.DataFrame], headers: list[str], sheet: str) -> None:
    """Write a one-sheet workbook to ``out``: a header row, then the rows of all ``parts`` in order (columns as given).

    The sheet is streamed into its compressed zip entry piece by piece.
    """
    book = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        f'<sheets><sheet name="{escape(sheet)}" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", _BOOK_RELS)
        z.writestr("xl/styles.xml", _STYLES)
        with z.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as sheet_part:
            for piece in _sheet_chunks(parts, headers):
                sheet_part.write(piece.encode("utf-8"))


def encode_workbook(rows: pd.DataFrame, headers: list[str], sheet: str) -> bytes:
    """The bytes of a one-sheet workbook of ``rows`` (see :func:`write_workbook`)."""
    buf = io.BytesIO()
    write_workbook(buf, [rows], headers, sheet)
    return buf.getvalue()


MANIFEST_SCHEMA = T.StructType([
    T.StructField("store_name", T.StringType()),
    T.StructField("file_seq", T.IntegerType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("path", T.StringType()),
])


def workbook_file_name(store_name: str, status_date: dt.date, file_seq: int) -> str:
    """``<store>_<yyyy-MM-dd>.xlsx`` for the first file, ``..._<n>.xlsx`` for later ones."""
    base = f"{store_name}_{status_date.isoformat()}"
    return f"{base}.xlsx" if file_seq == 1 else f"{base}_{file_seq}.xlsx"


def export_store_workbooks(
    numbered: DataFrame,
    out_dir: str,
    status_date: dt.date,
    sheet: str = REPORT_SHEET,
    max_rows: int = MAX_DATA_ROWS,
) -> DataFrame:
    """Write one workbook per store (split every ``max_rows``) and return the manifest.

    ``numbered`` holds routed report rows with ``store_name`` and a per-store
    ``row_num`` in report order.  A file's path is
    ``<out_dir>/<store, escaped>/<file name, escaped>``, so rewriting a run
    replaces its files.  Stores without rows get no file.
    """
    ship_code(numbered.sparkSession)
    cols = ["store_name", "row_num", *REPORT_COLUMNS]
    grouped = numbered.select(*cols).withColumn(
        "file_seq", (F.floor((F.col("row_num") - 1) / max_rows) + 1).cast("int")
    )

    file_key = ["store_name", "file_seq"]

    def write_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = (part for batch in batches for part in batch.groupby(file_key, sort=False, dropna=False))
        for (store, seq), file_parts in groupby(parts, key=itemgetter(0)):
            name = workbook_file_name(store, status_date, int(seq))
            path = f"{out_dir.rstrip('/')}/{safe_name(store)}/{safe_name(name)}"
            row_count = 0

            def rows() -> Iterator[pd.DataFrame]:
                nonlocal row_count
                for _, part in file_parts:
                    row_count += len(part)
                    yield part[REPORT_COLUMNS].astype(object).where(part[REPORT_COLUMNS].notna(), None)

            with tempfile.TemporaryFile() as book:
                write_workbook(book, rows(), REPORT_HEADERS, sheet)
                put_file(path, book)
            yield pd.DataFrame([{"store_name": store, "file_seq": int(seq), "row_count": row_count,
                                 "file_name": name, "path": path}])

    # All rows of a file lie in one task, one file after the other.
    placed = grouped.repartition(*file_key).sortWithinPartitions(*file_key, "row_num")
    return placed.mapInPandas(write_files, MANIFEST_SCHEMA)


class WorkbookFolder:
    """A new folder under ``parent`` that always holds exactly the workbooks written last.

    Every run gets a folder of its own, so readers of an earlier run's manifest still find its files, and a store that has no rows
    any more has no file in the new one.
    """

    def __init__(self, parent: str):
        self.path = new_version(parent)
        self.manifest: DataFrame | None = None

    def write(self, numbered: DataFrame, status_date: dt.date) -> DataFrame:
        """Write the workbooks of ``numbered`` (see :func:`export_store_workbooks`) and return their manifest.

        Files that an earlier ``write`` of this object made and this one does not are removed, by tasks.
        """
        written = materialize(export_store_workbooks(numbered, self.path, status_date), "workbook_manifest")
        if self.manifest is not None:
            def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                for batch in batches:
                    for path in batch["path"]:
                        remove_file(path)
                    yield batch

            self.manifest.join(written, "path", "left_anti").select("path").mapInPandas(remove, "path string").count()
        self.manifest = written
        return written
