"""Spend and KPI reports: the daily cost ledger and like-bucket progress per campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.operators.ranking import sort_rank
from campaignkit.sources.tables import read_table

# Ledger types: engagement, creator fee (when the account total is known), promotion fee.
ENGAGEMENT = "点评藏"
CREATOR_FEE = "达人费用"
PROMOTION_FEE = "加热费用"

# Like buckets: (metric, lower bound inclusive, upper bound exclusive or None).
LIKE_BUCKETS = [("wan_zan", 10000, None), ("qian_zan", 1000, 10000), ("bai_zan", 100, 1000)]
# Campaign KPI targets per metric; "total" counts every published post.
KPI_TARGETS = [("wan_zan", 8), ("qian_zan", 20), ("bai_zan", 80), ("total", 400)]


def ledger_rows(sheet: DataFrame) -> DataFrame:
    """Wide daily cost rows to a long ledger in one pass: 0 to 2 rows per input row.

    Non-null likes give an engagement row; non-null cost gives a creator-fee row when the
    account total is set and a promotion-fee row when it is null. Repeats stay.
    """
    fee_type = F.when(F.col("total_cost").isNotNull(), F.lit(CREATOR_FEE)).otherwise(F.lit(PROMOTION_FEE))
    entries = F.array(
        F.struct(
            F.when(F.col("likes").isNotNull(), F.lit(ENGAGEMENT)).alias("type"),
            F.col("likes").cast("double").alias("value"),
        ),
        F.struct(
            F.when(F.col("cost").isNotNull(), fee_type).alias("type"),
            F.col("cost").cast("double").alias("value"),
        ),
    )
    return (
        sheet.select("date", "name", F.inline(entries))
        .where(F.col("type").isNotNull())
        .select("date", "name", "type", "value")
    )


def ledger_order() -> list:
    """Date, name, type ascending; strings in binary order; nulls last."""
    return [F.col(c).asc_nulls_last() for c in ("date", "name", "type")]


def cost_ledger_report(spark: SparkSession, root: str) -> DataFrame:
    """The long ledger with each row's 1-based position in (date, name, type) order."""
    ledger = ledger_rows(read_table(spark, root, "cost_sheet").select("date", "name", "likes", "cost", "total_cost"))
    return sort_rank(ledger, ledger_order(), ["date", "name", "type"], "sort_rank")


def ledger_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ledger rows and totals per account name and ledger type."""
    ledger = ledger_rows(read_table(spark, root, "cost_sheet").select("date", "name", "likes", "cost", "total_cost"))
    return ledger.groupBy(F.trunc("date", "month").alias("month"), "name", "type").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("value").alias("total")
    )


def count_like_buckets(posts: DataFrame, by: list[str]) -> DataFrame:
    """Posts per like bucket and in total, in one aggregate. Null likes count only in the total."""
    counts = []
    for metric, low, high in LIKE_BUCKETS:
        cond = F.col("likes") >= low
        if high is not None:
            cond = cond & (F.col("likes") < high)
        counts.append(F.count_if(cond).alias(metric))
    return posts.groupBy(*by).agg(*counts, F.count(F.lit(1)).alias("total"))


def like_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign, published posts with ten-thousand, thousand and hundred likes, and all posts."""
    return count_like_buckets(read_table(spark, root, "posts").select("campaign", "likes"), ["campaign"])


def kpi_progress(buckets: DataFrame, by: list[str]) -> DataFrame:
    """Bucket counts against the KPI targets: four rows per group."""
    rows = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.lit(t).cast("bigint").alias("target"), F.col(m).alias("actual"))
            for m, t in KPI_TARGETS
        ]
    )
    return (
        buckets.select(*by, F.inline(rows))
        .withColumn("met", F.col("actual") >= F.col("target"))
    )


def kpi_progress_report(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: actual post counts per like bucket against the KPI targets."""
    return kpi_progress(like_buckets(spark, root), ["campaign"])


def kpi_text(progress: DataFrame) -> DataFrame:
    """One printable line per campaign and metric, e.g. ``wan_zan: 3/8 (not met)``."""
    return progress.select(
        "campaign",
        "metric",
        F.format_string(
            "%s: %d/%d (%s)", F.col("metric"), F.col("actual"), F.col("target"),
            F.when(F.col("met"), F.lit("met")).otherwise(F.lit("not met")),
        ).alias("text"),
    )


# ---- reference SQL (DuckDB, over the landed tables as views) -------------------------------

_LEDGER_ROWS_SQL = f"""
SELECT date, name, '{ENGAGEMENT}' AS type, CAST(likes AS DOUBLE) AS value FROM cost_sheet WHERE likes IS NOT NULL
UNION ALL
SELECT date, name, CASE WHEN total_cost IS NOT NULL THEN '{CREATOR_FEE}' ELSE '{PROMOTION_FEE}' END, cost
FROM cost_sheet WHERE cost IS NOT NULL"""

COST_LEDGER_REPORT_SQL = f"""
SELECT date, name, type, value,
       rank() OVER (ORDER BY date ASC NULLS LAST, name COLLATE "c" ASC NULLS LAST, type COLLATE "c" ASC NULLS LAST) AS sort_rank
FROM ({_LEDGER_ROWS_SQL})"""

LEDGER_TOTALS_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, name, type, count(*) AS rows, sum(value) AS total
FROM ({_LEDGER_ROWS_SQL}) GROUP BY ALL"""

LIKE_BUCKETS_SQL = """
SELECT campaign, count(*) FILTER (WHERE likes >= 10000) AS wan_zan,
       count(*) FILTER (WHERE likes >= 1000 AND likes < 10000) AS qian_zan,
       count(*) FILTER (WHERE likes >= 100 AND likes < 1000) AS bai_zan, count(*) AS total
FROM posts GROUP BY campaign"""

KPI_PROGRESS_REPORT_SQL = f"""
SELECT campaign, metric, target, actual, actual >= target AS met FROM (
  SELECT campaign, 'wan_zan' AS metric, 8 AS target, wan_zan AS actual FROM ({LIKE_BUCKETS_SQL})
  UNION ALL SELECT campaign, 'qian_zan', 20, qian_zan FROM ({LIKE_BUCKETS_SQL})
  UNION ALL SELECT campaign, 'bai_zan', 80, bai_zan FROM ({LIKE_BUCKETS_SQL})
  UNION ALL SELECT campaign, 'total', 400, total FROM ({LIKE_BUCKETS_SQL}))"""
