"""Payee registrations and the agency roster, reduced to one current row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignkit.functions.text import remove_whitespace, utrim
from campaignkit.functions.times import parse_form_time

ACCOUNT_FIELDS = ["nickname", "cloud_name", "cloud_phone", "cloud_bank_number", "cloud_id_number"]


def latest_accounts(accounts: DataFrame) -> DataFrame:
    """The newest registration of each raw ``red_id`` (compared untrimmed).

    Registrations whose time does not parse are left out. Ties on time go to the greatest
    cleaned (nickname, cloud_name, cloud_phone, cloud_bank_number, cloud_id_number). Strings
    are trimmed and the bank number loses all white space; ``red_id`` stays as given. This is
    one aggregate with a map-side partial step, so a much-repeated id never lands whole on
    one task.
    """
    cleaned = accounts.select(
        "red_id",
        utrim("nickname").alias("nickname"),
        utrim("cloud_name").alias("cloud_name"),
        utrim("cloud_phone").alias("cloud_phone"),
        remove_whitespace("cloud_bank_number").alias("cloud_bank_number"),
        utrim("cloud_id_number").alias("cloud_id_number"),
        parse_form_time("submitted_at").alias("submitted_at"),
    ).where(F.col("submitted_at").isNotNull() & F.col("red_id").isNotNull())
    best = cleaned.groupBy("red_id").agg(
        F.max(F.struct("submitted_at", *ACCOUNT_FIELDS)).alias("_best")
    )
    return best.select("red_id", *[f"_best.{c}" for c in ACCOUNT_FIELDS], "_best.submitted_at")


def agency_members(roster: DataFrame, agency: str | None = None) -> DataFrame:
    """One row per trimmed member nickname, optionally of one agency, with ``is_institution = 1``."""
    r = roster.select(utrim("nickname").alias("nickname"), F.col("agency"))
    r = r.where(F.col("nickname").isNotNull() & (F.col("nickname") != ""))
    if agency is not None:
        r = r.where(F.col("agency") == F.lit(agency))
    return r.select("nickname").distinct().withColumn("is_institution", F.lit(1))


def upsert_accounts(spark, table_path: str, accounts: DataFrame) -> DataFrame:
    """Merge the newest registrations into the lasting account table at ``table_path``.

    Per ``red_id`` the newer ``submitted_at`` wins (ties to the greater cleaned fields), so
    running twice on the same input leaves the table as it was.
    """
    from campaignkit.sources.snapshots import read_current, upsert

    fresh = latest_accounts(accounts).select("red_id", "submitted_at", *ACCOUNT_FIELDS)
    upsert(spark, table_path, fresh, ["red_id"], ["submitted_at", *ACCOUNT_FIELDS])
    return read_current(spark, table_path).select("red_id", *ACCOUNT_FIELDS, "submitted_at")
