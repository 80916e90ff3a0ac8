"""Uploaded link lists: one row per usable link, in list order, repeats kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.functions.text import WS_SQL, first_url
from campaignkit.sources.tables import read_table


def scan_links(link_lines: DataFrame) -> DataFrame:
    """``list_name, line_no, url``: the first http(s) link of each line that has one."""
    return (
        link_lines.select("list_name", "line_no", first_url("line").alias("url"))
        .where(F.col("url").isNotNull())
    )


def scan_url_list(spark: SparkSession, root: str) -> DataFrame:
    """The usable links of every uploaded list."""
    return scan_links(read_table(spark, root, "link_lines").select("list_name", "line_no", "line"))


# ---- reference SQL (DuckDB, over the landed tables as views) -------------------------------

SCAN_URL_LIST_SQL = f"""
SELECT list_name, line_no, regexp_extract(line, '(https?://[^' || {WS_SQL} || ']*)', 1) AS url
FROM link_lines WHERE regexp_matches(line, 'https?://')"""
