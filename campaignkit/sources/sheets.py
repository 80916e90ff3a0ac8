"""Uploaded spreadsheet files (CSV in several encodings, or .xlsx) read as rows of cell text.

Spark's CSV reader needs files on storage and one known encoding, and Spark has no Excel
reader; uploads arrive as a table of raw bytes in mixed encodings. So each file is decoded
once inside ``mapInArrow``: the encoding is chosen by strict trial decoding, CSV text goes
through Python's ``csv`` module, and workbooks are read with ``zipfile`` and ``xml.etree``.
The result is one row per record with its cells as ``array<string>``; header matching and
column mapping then happen in Spark. A file is the unit of work: one task decodes it whole,
and a sheet holds at most 1,048,576 rows. Large CSV files on storage are read by ``sources.large_csv``.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
import zlib
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame

# Encodings tried in order for CSV files; the first that decodes the whole file wins, and a
# file none of them decodes is read as UTF-8 with U+FFFD for invalid bytes.
CSV_ENCODINGS = ("utf-8", "gbk", "gb18030")
LOSSY = "utf-8-lossy"
BOM = b"\xef\xbb\xbf"

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

RECORD_SCHEMA = "path string, format string, encoding string, line bigint, cells array<string>"
ROWS_PER_BATCH = 10_000


def file_format(path: str) -> str | None:
    low = path.lower()
    if low.endswith((".xlsx", ".xlsm")):  # the latter may also hold macros, which are ignored
        return "xlsx"
    if low.endswith(".csv"):
        return "csv"
    return None


def decode_text(content: bytes) -> tuple[str, str]:
    """``(text, encoding)``: a byte-order mark means UTF-8 and is dropped."""
    if content.startswith(BOM):
        return content[len(BOM):].decode("utf-8", errors="replace"), "utf-8"
    for enc in CSV_ENCODINGS:
        try:
            return content.decode(enc), enc
        except UnicodeDecodeError:
            continue
    return content.decode("utf-8", errors="replace"), LOSSY


def csv_records(text: str):
    """``(line, cells)`` per CSV record, 1-based; empty cells are None, text is not trimmed."""
    csv.field_size_limit(2**31 - 1)  # an unclosed quote makes one cell of all that follows
    for i, rec in enumerate(csv.reader(io.StringIO(text, newline="")), start=1):
        yield i, [c if c != "" else None for c in rec]


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref.upper())
    n = 0
    for ch in letters.group(0) if letters else "":
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(v: str) -> str:
    """A numeric cell as text: whole numbers as their digits, others as stored."""
    try:
        d = Decimal(v)
    except InvalidOperation:
        return v
    if d.is_finite() and d == d.to_integral_value():
        return str(int(d))
    return v


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_NS}t"))


def workbook_records(content: bytes):
    """``(sheet row number, cells)`` of the first sheet's non-empty rows."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    names = set(zf.namelist())
    sheet_path = "xl/worksheets/sheet1.xml"
    if "xl/workbook.xml" in names:
        wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        first = wb.find(f"{_NS}sheets/{_NS}sheet")
        rid = first.get(f"{_REL_NS}id") if first is not None else None
        if rid and "xl/_rels/workbook.xml.rels" in names:
            rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
            for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
                if rel.get("Id") == rid:
                    target = rel.get("Target").lstrip("/")
                    sheet_path = target if target.startswith("xl/") else "xl/" + target
    shared: list[str] = []
    if "xl/sharedStrings.xml" in names:
        sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in sst.iter(f"{_NS}si")]
    sheet = ElementTree.fromstring(zf.read(sheet_path))
    next_row = 1
    for row in sheet.iter(f"{_NS}row"):
        r = int(row.get("r")) if row.get("r") else next_row
        next_row = r + 1
        cells: dict[int, str | None] = {}
        next_col = 0
        for c in row.iter(f"{_NS}c"):
            col = _column_index(c.get("r")) if c.get("r") else next_col
            next_col = col + 1
            t = c.get("t")
            v = c.find(f"{_NS}v")
            if t == "inlineStr":
                is_node = c.find(f"{_NS}is")
                value = _text_of(is_node) if is_node is not None else None
            elif t == "s":
                value = shared[int(v.text)] if v is not None and v.text is not None else None
            elif t in ("str", "e"):
                value = v.text if v is not None else None
            elif t == "b":
                value = ("TRUE" if v.text == "1" else "FALSE") if v is not None else None
            else:
                value = _number_text(v.text) if v is not None and v.text is not None else None
            if value == "":
                value = None
            cells[col] = value
        present = [k for k, val in cells.items() if val is not None]
        if not present:
            continue
        yield r, [cells.get(i) for i in range(max(present) + 1)]


def file_records(path: str, content: bytes | None):
    """``(format, encoding, line, cells)`` for every record of one uploaded file.

    Line 0 is a marker row (cells null) so that every file appears, even an empty one. A file that
    can't be read has another marker, line -1, and no records.
    """
    fmt = file_format(path)
    if content is None or fmt is None:
        yield fmt, None, 0, None
        yield fmt, None, -1, None
        return
    if fmt == "csv":
        text, enc = decode_text(content)
        yield fmt, enc, 0, None
        for line, cells in csv_records(text):
            yield fmt, enc, line, cells
    else:
        yield fmt, None, 0, None
        try:
            records = list(workbook_records(content))
        except (zipfile.BadZipFile, zlib.error, KeyError, IndexError, AttributeError, ElementTree.ParseError, ValueError):
            yield fmt, None, -1, None
            return
        for line, cells in records:
            yield fmt, None, line, cells


def read_sheet_records(sheet_files: DataFrame) -> DataFrame:
    """One row per record of every uploaded file: path, format, encoding, line, cells.

    Only ``path`` and ``content`` go to the Python workers.
    """
    import pyarrow as pa

    schema = pa.schema([
        ("path", pa.string()), ("format", pa.string()), ("encoding", pa.string()),
        ("line", pa.int64()), ("cells", pa.list_(pa.string())),
    ])

    def run(batches):
        for batch in batches:
            paths = batch.column(0).to_pylist()
            contents = batch.column(1).to_pylist()
            rows: dict[str, list] = {f.name: [] for f in schema}
            for path, content in zip(paths, contents):
                for fmt, enc, line, cells in file_records(path, content):
                    rows["path"].append(path)
                    rows["format"].append(fmt)
                    rows["encoding"].append(enc)
                    rows["line"].append(line)
                    rows["cells"].append(cells)
                    if len(rows["path"]) >= ROWS_PER_BATCH:
                        yield pa.RecordBatch.from_pydict(rows, schema=schema)
                        rows = {f.name: [] for f in schema}
            if rows["path"]:
                yield pa.RecordBatch.from_pydict(rows, schema=schema)

    return sheet_files.select("path", "content").mapInArrow(run, RECORD_SCHEMA)


def decoded_records(sheet_files: DataFrame) -> DataFrame:
    """``read_sheet_records`` decoded once and checkpointed, for jobs that read it in several branches."""
    from campaignkit.session import checkpoint_root

    checkpoint_root(sheet_files.sparkSession)
    return read_sheet_records(sheet_files).checkpoint(eager=True)


def read_upload_folder(spark, path: str, pattern: str = "*", keep: Column | None = None) -> DataFrame:
    """Uploaded files under ``path`` (recursively, names matching ``pattern``) as
    ``path, modified_at, content`` — the same shape as a landed table of uploads, ready for
    ``read_sheet_records``. Spark's ``binaryFile`` source lists and reads the files in parallel.
    ``keep`` may choose files by their ``path``, ``length`` and ``modificationTime``.
    """
    from pyspark.sql import functions as F

    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(path)
    )
    if keep is not None:
        files = files.where(keep)
    return files.select(
        "path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "content"
    )
