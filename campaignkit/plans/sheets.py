"""Uploaded forms: classify each file, check its headers, and ingest its rows by header name.

Files arrive under ``landing/<campaign>/<kind>_….csv|.xlsx`` where the kind is
``submissions``, ``accounts`` or ``roster``. Records come from ``sources.sheets``; the first
record of a file is its header. Repeated header names get ``_1``, ``_2``… suffixes in order,
which is how the submission form's second set of metric columns is told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.session import work_path
from campaignkit.sources.sheets import decoded_records, read_sheet_records
from campaignkit.sources.snapshots import committed_versions, version_path, write_next
from campaignkit.sources.tables import read_table

# Submission form: header -> column, in form order (13 headers; metrics appear twice).
SUBMISSION_HEADERS = [
    ("提交者（自动）", "submitter"),
    ("提交时间（自动）", "submission_time"),
    ("小红书名称（必填）", "nickname"),
    ("粉丝量（必填）", "fans"),
    ("视频链接（必填）", "note_url"),
    ("点赞", "like_number"),
    ("收藏", "collect"),
    ("评论", "comment"),
    ("抖音名称（必填）", "douyin_name"),
    ("抖音链接", "douyin_url"),
    ("点赞_1", "like_number_1"),
    ("收藏_1", "collect_1"),
    ("评论_1", "comment_1"),
]
# Payee registration form: header -> column, in form order.
ACCOUNT_HEADERS = [
    ("小红书ID（必填）", "red_id"),
    ("云账户绑定姓名（必填）", "cloud_name"),
    ("云账户绑定电话（必填）", "cloud_phone"),
    ("云账户绑定银行卡号（必填）", "cloud_bank_number"),
    ("云账户绑定身份证号码（必填）", "cloud_id_number"),
    ("小红书账号（有几个账号就需要填几份登记链接）（必填）", "nickname"),
    ("提交时间（自动）", "submitted_at"),
]
# Roster nickname headers accepted, first present wins; the agency header is optional.
ROSTER_NICKNAME_HEADERS = [
    "小红书账号（有几个账号就需要填几份登记链接）（必填）",
    "nickname",
    "小红书账号",
    "小红书名称",
    "账号昵称",
    "昵称",
    "账号名称",
]
ROSTER_AGENCY_HEADER = "机构"

SUBMISSION_OUTPUT = ["submitter", "submission_time", "nickname", "fans", "note_url", "like_number",
                     "collect", "comment", "douyin_name", "douyin_url", "like_number_1", "collect_1",
                     "comment_1"]
ACCOUNT_OUTPUT = ["red_id", "cloud_name", "cloud_phone", "cloud_bank_number", "cloud_id_number",
                  "nickname", "submitted_at"]


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def dedup_header(cells: Column) -> Column:
    """Header names with repeats suffixed ``_1``, ``_2``… in order of appearance."""
    def name(x, i):
        seen = F.size(F.filter(F.slice(cells, 1, i), lambda y: y == x))
        return F.when(seen == 0, x).otherwise(F.concat(x, F.lit("_"), seen.cast("string")))

    return F.transform(cells, lambda x, i: F.when(i == 0, x).otherwise(name(x, i)))


def file_kind(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*?)_[^/]*$", 1)


def _missing(kind: Column, header: Column) -> Column:
    h = F.coalesce(header, F.array().cast("array<string>"))

    def absent(names: list[str]) -> Column:
        return F.filter(_strings(names), lambda x: ~F.array_contains(h, x))

    roster_ok = F.exists(_strings(ROSTER_NICKNAME_HEADERS), lambda x: F.array_contains(h, x))
    return (
        F.when(kind == "submissions", absent([hd for hd, _ in SUBMISSION_HEADERS]))
        .when(kind == "accounts", absent([hd for hd, _ in ACCOUNT_HEADERS]))
        .when(kind == "roster", F.when(roster_ok, F.array().cast("array<string>")).otherwise(F.array(F.lit("nickname"))))
        .otherwise(F.array().cast("array<string>"))
    )


def _is_blank(cells: Column) -> Column:
    return ~F.exists(cells, lambda c: c.isNotNull() & (c != ""))


def classified(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(files, rows)``: one row per file with header and checks, and the data rows."""
    markers = records.where(F.col("line") == 0).select("path", "format", "encoding")
    body = records.where(F.col("line") > 0)
    first = body.groupBy("path").agg(F.min_by(F.struct("line", "cells"), F.col("line")).alias("_h"))
    headers = first.select(
        "path", F.col("_h.line").alias("header_line"), dedup_header(F.col("_h.cells")).alias("header")
    )
    rows = body.join(headers.select("path", "header_line"), "path", "inner").where(
        (F.col("line") > F.col("header_line")) & ~_is_blank(F.col("cells"))
    ).select("path", (F.col("line") - F.col("header_line")).alias("row_no"), "cells")
    counts = rows.groupBy("path").agg(F.count(F.lit(1)).alias("data_rows"))
    kind = file_kind(F.col("path"))
    files = (
        markers.join(headers, "path", "left")
        .join(counts, "path", "left")
        .select(
            "path", "format", "encoding", kind.alias("kind"),
            F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
            _missing(kind, F.col("header")).alias("missing"),
            "header",
        )
    )
    return files, rows


def sheet_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded file with its format, encoding, kind, data rows and missing headers."""
    files, _ = classified(decoded_records(read_table(spark, root, "sheet_files")))
    return files.drop("header")


def scan_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """The first sheet of every uploaded workbook as rows of cell text, header row included."""
    files = read_table(spark, root, "sheet_files").where(F.lower(F.col("path")).endswith(".xlsx"))
    records = read_sheet_records(files)
    return records.where(F.col("line") > 0).select("path", F.col("line").alias("row_no"), "cells")


def _cell(header: Column, name: str) -> Column:
    idx = F.array_position(header, F.lit(name)).cast("int")
    return F.when(idx > 0, F.try_element_at(F.col("cells"), idx))


def ingest(records: DataFrame, kind: str) -> DataFrame:
    """Data rows of the usable files of one kind, columns mapped from header names."""
    files, rows = classified(records)
    usable = files.where((F.col("kind") == kind) & (F.size("missing") == 0)).select("path", "header")
    joined = rows.join(usable, "path", "inner")
    h = F.col("header")
    if kind == "submissions":
        cols = [_cell(h, hd).alias(c) for hd, c in SUBMISSION_HEADERS]
        return joined.select("path", "row_no", *cols).select("path", "row_no", *SUBMISSION_OUTPUT)
    if kind == "accounts":
        cols = [_cell(h, hd).alias(c) for hd, c in ACCOUNT_HEADERS]
        return joined.select("path", "row_no", *cols).select("path", "row_no", *ACCOUNT_OUTPUT)
    first_present = F.filter(_strings(ROSTER_NICKNAME_HEADERS), lambda x: F.array_contains(h, x))[0]
    nick = F.try_element_at(F.col("cells"), F.array_position(h, first_present).cast("int"))
    return joined.select("path", "row_no", nick.alias("nickname"), _cell(h, ROSTER_AGENCY_HEADER).alias("agency"))


def files_with_missing_headers(records: DataFrame, kind: str) -> DataFrame:
    """Files of one kind that cannot be ingested, with every missing header named."""
    files, _ = classified(records)
    return files.where((F.col("kind") == kind) & (F.size("missing") > 0)).select("path", "missing")


def file_problems(records: DataFrame) -> DataFrame:
    """``path, kind, problem, missing`` of every file that gives no rows: unreadable, or without some headers."""
    files, _ = classified(records)
    unreadable = records.where(F.col("line") == -1).select("path", F.lit("unreadable").alias("problem"))
    checked = files.join(unreadable, "path", "left").select(
        "path", "kind", F.coalesce("problem", F.when(F.size("missing") > 0, "missing headers")).alias("problem"), "missing"
    )
    return checked.where("problem is not null")


def append_once(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Append the rows of files that the lasting ``table`` doesn't hold yet; returns all its rows.

    A run adds one numbered part; running again on the same files adds nothing.
    """
    parts = [version_path(table, v) for v in committed_versions(spark, table)]
    if parts:
        known = spark.read.parquet(*parts).select("path").distinct()
        rows = rows.join(known, "path", "left_anti")
    if not parts or not rows.isEmpty():
        parts.append(version_path(table, write_next(spark, table, rows)))
    return spark.read.parquet(*parts)


def submission_sheet_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every submission form uploaded so far, appended to one lasting table under English column names."""
    rows = ingest(decoded_records(read_table(spark, root, "sheet_files")), "submissions")
    return append_once(spark, rows, work_path(spark, "submission_sheets", root))


def account_sheet_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every payee registration file uploaded so far, appended to one lasting account table."""
    rows = ingest(decoded_records(read_table(spark, root, "sheet_files")), "accounts")
    return append_once(spark, rows, work_path(spark, "account_sheets", root))


def roster_sheet_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded agency roster as one roster table."""
    return ingest(decoded_records(read_table(spark, root, "sheet_files")), "roster")


def conform_columns(df: DataFrame, mapping: list[tuple[str, str]], what: str = "sheet") -> DataFrame:
    """Select and rename display headers to column names; fail naming every missing header."""
    missing = [h for h, _ in mapping if h not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing headers: {', '.join(missing)}")
    return df.select(*[F.col(f"`{h}`").alias(c) for h, c in mapping])


def resolve_column(df: DataFrame, candidates: list[str], name: str) -> DataFrame | None:
    """Project the first candidate header that exists, as text under ``name``; None if none does."""
    for c in candidates:
        if c in df.columns:
            return df.select(F.col(f"`{c}`").cast("string").alias(name))
    return None
