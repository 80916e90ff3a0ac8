"""How known creators' followers, clicks, business notes and prices changed over time.

A reading is what one response said about a creator. Readings are kept in a lasting table, one
per creator and fetch time, and versions are derived from it: responses that land late take
their place between older readings, and reading a response again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignkit.plans.creators import creator_candidates
from campaignkit.session import work_path
from campaignkit.sources.growing import GrowingTable
from campaignkit.sources.tables import read_table

TRACKED = ["fansNum", "clickMidNum", "businessNoteCount", "picturePrice", "videoPrice"]
# Which of several readings with one fetch time counts: lookups first, then the later place.
PREFERENCE = ["is_lookup", "request_id", "page_num", "pos"]
READINGS = (
    "userId string, last_seen timestamp_ntz, is_lookup boolean, request_id string, page_num int, pos int, "
    "fansNum bigint, clickMidNum bigint, businessNoteCount bigint, picturePrice double, videoPrice double"
)


def creator_readings(responses: DataFrame) -> DataFrame:
    """``userId, last_seen``, the tracked values and the :data:`PREFERENCE` columns of every creator record."""
    found = creator_candidates(responses, ["userId", *TRACKED])
    return found.select("userId", "last_seen", (F.col("source") == "lookup").alias("is_lookup"), *PREFERENCE[1:], *TRACKED)


def creator_versions(readings: DataFrame) -> DataFrame:
    """Runs of equal tracked values per creator, with the period each held.

    ``readings`` has one row per ``userId`` and ``last_seen``. A null keeps the creator's last
    known value; the newest version has no ``valid_to``.
    """
    in_time = Window.partitionBy("userId").orderBy("last_seen")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = readings.select("userId", "last_seen", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in TRACKED])
    values = F.struct(*TRACKED)
    first = F.row_number().over(in_time) == 1
    begins = (first | ~values.eqNullSafe(F.lag(values).over(in_time))).cast("int")
    numbered = filled.withColumn("_begins", begins).withColumn("version", F.sum("_begins").over(so_far).cast("int"))
    versions = numbered.groupBy("userId", "version", *TRACKED).agg(
        F.min("last_seen").alias("valid_from"), F.count(F.lit(1)).alias("readings")
    )
    following = F.lead("valid_from").over(Window.partitionBy("userId").orderBy("version"))
    return versions.select("userId", "version", "valid_from", following.alias("valid_to"), "readings", *TRACKED)


def update_creator_history(spark: SparkSession, table: str, responses: DataFrame) -> DataFrame:
    """Merge the readings in ``responses`` into the lasting table and return all versions."""
    readings = GrowingTable(table, READINGS, ("userId",), ("last_seen",))
    readings.upsert(spark, creator_readings(responses), PREFERENCE)
    return creator_versions(readings.read(spark))


def creator_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each known creator's followers, clicks, business notes and prices."""
    table = work_path(spark, "creator_history", root)
    return update_creator_history(spark, table, read_table(spark, root, "responses"))
