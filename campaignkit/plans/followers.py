"""Follower-count audit of the submission form.

Creators type their follower counts by hand ("1.2万", "3.4w", "12,000", "86000"...). The audit
reads each entry into units of 10,000 with warning codes, so a person can review the odd
ones before payouts are graded on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.functions.followers import follower_sql, issue_text, simple_wan, simple_wan_sql, with_follower_wan
from campaignkit.sources.tables import read_table


def audit_followers(df: DataFrame, raw_col: str = "fans", id_col: str = "row_id") -> DataFrame:
    """``id, raw, wan, issues`` for every row of ``df``."""
    return with_follower_wan(df, raw_col, "_p").select(
        F.col(id_col).alias(id_col),
        F.col(raw_col).alias("raw"),
        F.col("_p.wan").alias("wan"),
        F.col("_p.issues").alias("issues"),
    )


def follower_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each submission's follower text as wan with warning codes."""
    return audit_followers(read_table(spark, root, "submissions").select("row_id", "fans"))


def follower_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: follower entries read, entries with a warning, entries not recognised."""
    sub = read_table(spark, root, "submissions").select("campaign", "fans")
    parsed = with_follower_wan(sub, "fans", "p")
    return parsed.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.size("p.issues") > 0).alias("warned"),
        F.count_if(F.col("p.wan").isNull()).alias("unrecognised"),
    )


def followers_to_wan(spark: SparkSession, root: str) -> DataFrame:
    """The simpler converter applied to every submission's follower text."""
    sub = read_table(spark, root, "submissions").select("row_id", "fans")
    return sub.select("row_id", simple_wan("fans").alias("wan"))


def audit_sheet(audit: DataFrame) -> DataFrame:
    """The audit in its review layout: position, raw text, wan and the joined messages."""
    return audit.select(
        F.col("row_id").alias("序号"),
        F.col("raw").alias("原始值"),
        F.col("wan").alias("统一为万(数值)"),
        issue_text(F.col("issues"), F.col("raw")).alias("备注"),
    )


# ---- reference SQL (DuckDB, over the landed tables as views) -------------------------------

FOLLOWER_AUDIT_SQL = f"""
SELECT row_id, raw, f_wan AS wan, f_issues AS issues
FROM (SELECT row_id, fans AS raw, {follower_sql('fans', 'f_')} FROM submissions)"""

FOLLOWER_QUALITY_SUMMARY_SQL = f"""
SELECT campaign, count(*) AS rows, count(*) FILTER (WHERE len(f_issues) > 0) AS warned,
       count(*) FILTER (WHERE f_wan IS NULL) AS unrecognised
FROM (SELECT campaign, {follower_sql('fans', 'f_')} FROM submissions) GROUP BY campaign"""

FOLLOWERS_TO_WAN_SQL = f"SELECT row_id, {simple_wan_sql('fans')} AS wan FROM submissions"
