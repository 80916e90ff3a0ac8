"""Uploaded CSV files of any size, each read by several tasks.

Spark's text reader splits a file into blocks of lines. A line break inside quotes doesn't end a
record, so a block can't tell by itself where its first record begins. Every block is therefore
summarised for both cases, begun outside or inside quotes; the summaries of a file, taken in order,
say which case holds and how many records come before. Records that lie across blocks are put
together at the end. The records, their numbers and the encoding are those of ``sources.sheets``,
which decodes a file in one piece.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.session import checkpoint_root
from campaignkit.sources.sheets import CSV_ENCODINGS, LOSSY, RECORD_SCHEMA, csv_records, read_sheet_records, read_upload_folder

# CSV files from this size on are read in blocks; smaller ones are decoded by one task each.
LARGE_BYTES = 256 * 1024 * 1024
# Up to this many blocks their beginnings are sent to all tasks; beyond, lines are shuffled to them.
MAX_BROADCAST_BLOCKS = 100_000
PIECES_PER_BATCH = 10_000
_AFTER = "a line after it"

_SUMMARY = (
    "path string, block bigint, bytes bigint, size bigint, encodings array<string>, "
    "open_outside boolean, records_outside bigint, open_inside boolean, records_inside bigint"
)
_PIECE = "path string, encoding string, line bigint, block bigint, whole boolean, text binary"


def _lines(raw: bytes) -> list[bytes]:
    """A stored line as the lines that the CSV rules see: a lone carriage return ends one, too."""
    if b"\r" not in raw[:-1]:
        return [raw + b"\n"]
    return [piece.encode("latin-1") for piece in io.StringIO(raw.decode("latin-1") + "\n", newline="")]


def open_after(line: bytes, inside: bool) -> bool:
    """Whether a quoted cell is still open behind ``line``, which begins ``inside`` one or not.

    Quotes, commas and line ends are no part of other characters in any of the encodings.
    """
    if b'"' not in line:
        return inside
    text = line.decode("latin-1")
    return list(csv.reader([f'"{text}' if inside else text, _AFTER]))[-1] != [_AFTER]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """The lines of each block in turn; all columns but the last, ``value``, are the same within one."""
    csv.field_size_limit(2**31 - 1)
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
    for key, found in groupby(rows, key=lambda r: r[:-1]):
        yield key, (line for row in found for line in _lines(row[-1]))


def _decodes(line: bytes, encoding: str) -> bool:
    try:
        line.decode(encoding)
    except UnicodeDecodeError:
        return False
    return True


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (path, block, size), lines in _blocks(batches):
        total, fitting, is_open, begun = 0, list(CSV_ENCODINGS), [False, True], [0, 0]
        for line in lines:
            total += len(line)
            if not line.isascii():
                fitting = [e for e in fitting if _decodes(line, e)]
            for case in (0, 1):
                begun[case] += not is_open[case]
                is_open[case] = open_after(line, is_open[case])
        row = (path, block, total, size, fitting, is_open[0], begun[0], is_open[1], begun[1])
        yield pa.RecordBatch.from_pylist([dict(zip(_SUMMARY_NAMES, row, strict=True))], schema=_SUMMARY_ARROW)


_SUMMARY_NAMES = [c.split()[0] for c in _SUMMARY.split(", ")]
_SUMMARY_ARROW = pa.schema(zip(
    _SUMMARY_NAMES,
    [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.bool_(), pa.int64(), pa.bool_(), pa.int64()],
    strict=True,
))
_PIECE_ARROW = pa.schema([
    ("path", pa.string()), ("encoding", pa.string()), ("line", pa.int64()), ("block", pa.int64()), ("whole", pa.bool_()), ("text", pa.binary()),
])


def _beginnings(blocks: pd.DataFrame) -> pd.DataFrame:
    """For each block of one file: the file's encoding, records begun before, and whether the last one is open."""
    blocks = blocks.sort_values("block")
    fitting = [e for e in CSV_ENCODINGS if all(e in found for found in blocks["encodings"])]
    # The text reader leaves out a byte-order mark, which then is missing from the file's size.
    marked = blocks["bytes"].sum() < blocks["size"].iloc[0]
    encoding = "utf-8" if marked else (fitting or [LOSSY])[0]
    rows, inside, before = [], False, 0
    for b in blocks.itertuples():
        rows.append((b.path, b.block, encoding, before, inside))
        before += b.records_inside if inside else b.records_outside
        inside = b.open_inside if inside else b.open_outside
    return pd.DataFrame(rows, columns=["path", "block", "encoding", "before", "inside"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of records; ``whole`` is false for what may go on in another block."""
    out = []
    for (path, block, encoding, number, inside), lines in _blocks(batches):
        text, whole = [], not inside
        for line in lines:
            if not inside:
                if text:
                    out.append((path, encoding, number, block, whole, b"".join(text)))
                    whole = True
                text, number = [], number + 1
            text.append(line)
            inside = open_after(line, inside)
            if len(out) >= PIECES_PER_BATCH:
                yield _piece_batch(out)
                out = []
        out.append((path, encoding, number, block, whole and not inside, b"".join(text)))
    if out:
        yield _piece_batch(out)


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECE_ARROW, strict=True)], schema=_PIECE_ARROW)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        path, encoding, line, texts = batch.columns
        cells = []
        for name, text in zip(encoding.to_pylist(), texts.to_pylist(), strict=True):
            decoded = text.decode("utf-8" if name == LOSSY else name, errors="replace")
            cells.append(next(csv_records(decoded))[1])
        columns = [path, pa.array(["csv"] * len(cells), pa.string()), encoding, line, pa.array(cells, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, names=["path", "format", "encoding", "line", "cells"])


def read_large_csv(spark: SparkSession, folder: str, least_bytes: int = LARGE_BYTES) -> DataFrame:
    """Records of the CSV files under ``folder`` with at least ``least_bytes``, as ``read_sheet_records`` gives them.

    Their lines are written to the shared checkpoint folder once. A record is held in memory whole,
    so a quote that is never closed makes one cell of all that follows it.
    """
    checkpoint_root(spark)
    stored = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.[cC][sS][vV]").option("lineSep", "\n").text(folder)
    # Here Spark writes paths as parts of a URL; a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = stored.where(F.col("_metadata.file_size") >= least_bytes).select(
        path.alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("size"), F.col("value").cast("binary").alias("value"),
        F.monotonically_increasing_id().alias("place"),
    ).checkpoint(eager=True)
    summaries = lines.select("path", "block", "size", "value").mapInArrow(_summaries, _SUMMARY)
    starts = summaries.groupBy("path").applyInPandas(_beginnings, "path string, block bigint, encoding string, before bigint, inside boolean")
    starts = starts.checkpoint(eager=True)
    few = starts.count() <= MAX_BROADCAST_BLOCKS
    placed = lines.join(F.broadcast(starts) if few else starts, ["path", "block"])
    if not few:
        placed = placed.repartition("path", "block").sortWithinPartitions("path", "block", "place")
    pieces = placed.select("path", "block", "encoding", "before", "inside", "value").mapInArrow(_pieces, _PIECE).checkpoint(eager=True)

    parts = F.array_sort(F.collect_list(F.struct("block", "text")))
    joined = F.aggregate(parts, F.lit(b""), lambda text, part: F.concat(text, part["text"]))
    across = pieces.where("not whole").groupBy("path", "encoding", "line").agg(joined.alias("text"))
    texts = pieces.where("whole").select("path", "encoding", "line", "text").unionByName(across)
    markers = starts.select("path", F.lit("csv").alias("format"), "encoding").distinct()
    markers = markers.select("*", F.lit(0).cast("bigint").alias("line"), F.lit(None).cast("array<string>").alias("cells"))
    return texts.mapInArrow(_cells, RECORD_SCHEMA).unionByName(markers)


def read_sheet_folder(spark: SparkSession, folder: str, least_bytes: int = LARGE_BYTES) -> DataFrame:
    """Records of all uploaded files under ``folder``: large CSV files in blocks, all others one by one.

    Spark lists no files without content, so these are left out.
    """
    is_large = F.lower("path").endswith(".csv") & (F.col("length") >= least_bytes)
    one_by_one = read_upload_folder(spark, folder, keep=~is_large)
    return read_sheet_records(one_by_one).unionByName(read_large_csv(spark, folder, least_bytes))
