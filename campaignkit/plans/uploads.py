"""The payout run from raw uploads: every form, registration and roster file that has landed.

Rows of usable files are appended to lasting tables, each file once, and the posts are priced
from those tables. Optional files may be missing: without registrations nobody has a payee, and
as long as no roster has ever landed everybody counts as an agency member. Files that can't be used
are listed, and every campaign gets its payout sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.operators.ranking import with_source_order
from campaignkit.plans.exports import PAYOUT_LABELS
from campaignkit.plans.payout import ACCOUNT_COLUMNS, SUBMISSION_COLUMNS, build_payout
from campaignkit.plans.sheets import append_once, classified, file_problems, ingest
from campaignkit.session import work_path
from campaignkit.sources.sheets import decoded_records
from campaignkit.sources.sinks import write_workbooks
from campaignkit.sources.snapshots import write_next
from campaignkit.sources.tables import read_table

PAYEE_COLUMNS = ["cloud_name", "cloud_phone", "cloud_bank_number", "cloud_id_number"]


def export_payouts(payouts: DataFrame, folder: str) -> DataFrame:
    """One payout sheet per campaign, in the order of its forms; returns campaign, file, rows."""
    return write_workbooks(payouts, "campaign", folder, PAYOUT_LABELS, ["path", "row_no"], prefix="payout")


def payout_from_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Payouts of every uploaded form row; a form's campaign is the folder that holds it.

    The job's folder also gets the payout ``sheets`` and the ``problems`` of this run's files.
    """
    folder = work_path(spark, "payout_from_uploads", root)
    records = decoded_records(read_table(spark, root, "sheet_files"))
    forms, accounts, roster = (
        append_once(spark, ingest(records, kind), f"{folder}/{kind}") for kind in ("submissions", "accounts", "roster")
    )
    write_next(spark, f"{folder}/problems", file_problems(records))
    # A roster may have no rows, so the files themselves are remembered: one that has left the uploads still counts.
    files, _ = classified(records)
    usable = files.where((F.col("kind") == "roster") & (F.size("missing") == 0)).select("path")
    has_roster = not append_once(spark, usable, f"{folder}/roster_files").isEmpty()

    placed = with_source_order(forms, [("path", True), ("row_no", True)], "row_id")
    campaign = F.regexp_extract("path", r"([^/]*)/[^/]*$", 1)
    # As hexadecimal text the folder name passes through trimming unchanged.
    posts = placed.withColumn("campaign", F.hex(campaign)).select(*SUBMISSION_COLUMNS)
    priced = build_payout(posts, accounts.select(*ACCOUNT_COLUMNS), roster if has_roster else None)
    source = placed.select("row_id", "path", "row_no", campaign.alias("folder"))
    payouts = priced.join(source, "row_id").select(
        "path", "row_no", F.col("folder").alias("campaign"), "nickname", "fans", "note_url", "like_number", "row_number", "is_mcn",
        "base_reward", "amount_of_reward", "remark", *PAYEE_COLUMNS,
    ).checkpoint(eager=True)
    export_payouts(payouts, f"{folder}/sheets")
    return payouts
