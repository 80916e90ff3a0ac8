"""Creator payouts: what each creator is owed for each submitted post.

The payout sheet joins three hand-kept sheets: the submission form (one row per post), the
payee registrations and the agency roster. Per campaign and creator only the post with the
most likes earns the base fee, graded by follower count on one of two rate cards; every post
can earn a viral bonus by likes. The plan is one lazy DataFrame:

* submissions are filtered on the raw URL, trimmed and cleaned column by column;
* ranks come from a range-partitioned numbering, so a creator with a huge share of the rows
  does not pin one task (``operators.ranking``);
* registrations shrink to one row per account id by a partial aggregate before the join;
* payees and agency members are merged into one table first, so posts are joined on nickname
  once: a second join would reuse the first one's partitioning, and Spark couldn't split the
  partition of a nickname that holds a large share of the posts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.functions.followers import follower_sql as _follower_sql
from campaignkit.functions.followers import with_follower_wan
from campaignkit.functions.text import WS_SQL as _WS
from campaignkit.functions.text import clean_count, explore_note_id, utrim
from campaignkit.functions.text import clean_count_sql as _count_sql
from campaignkit.functions.text import explore_note_id_sql as _note_id_sql
from campaignkit.functions.text import trim_sql as _trim
from campaignkit.functions.times import form_time_sql as _time_sql
from campaignkit.functions.times import parseable_form_time
from campaignkit.operators.accounts import agency_members, latest_accounts
from campaignkit.operators.ranking import group_row_number
from campaignkit.sources.tables import read_table

# Base fee by followers in wan: (threshold, reward), inclusive thresholds.
INTERNAL_RATES = [(5, 200), (1, 100), (0.5, 50), (0.1, 30), (0, 20)]
EXTERNAL_RATES = [(5, 100), (1, 50), (0.5, 30), (0.1, 20), (0, 10)]
# Viral bonus by likes, earned by every post.
BONUS_RATES = [(10000, 300), (1000, 50)]
# Remark on every post that is not the creator's top post in the campaign.
NOT_TOP_REMARK = "稿费只结算最高点赞的一条"


@dataclass(frozen=True)
class PriceRules:
    """Base fees of the two rate cards and the bonus, as (threshold, reward) in any order."""

    internal: Sequence[tuple[float, int]] = tuple(INTERNAL_RATES)
    external: Sequence[tuple[float, int]] = tuple(EXTERNAL_RATES)
    bonus: Sequence[tuple[float, int]] = tuple(BONUS_RATES)


CURRENT_RULES = PriceRules()
PRICE_MODES = ("both", "internal", "external")

SUBMISSION_COLUMNS = [
    "row_id", "campaign", "submitter", "submission_time", "nickname", "fans", "note_url",
    "like_number", "collect", "comment", "douyin_name", "douyin_url",
    "like_number_1", "collect_1", "comment_1",
]
ACCOUNT_COLUMNS = [
    "red_id", "nickname", "cloud_name", "cloud_phone", "cloud_bank_number",
    "cloud_id_number", "submitted_at",
]
ROSTER_COLUMNS = ["nickname", "agency"]

PAYOUT_COLUMNS = [
    "row_id", "campaign", "submitter", "submission_time", "nickname", "fans", "note_url",
    "like_number", "collect", "comment", "row_number", "is_mcn", "base_reward",
    "amount_of_reward", "remark", "douyin_name", "douyin_url", "like_number_1", "collect_1",
    "comment_1", "cloud_name", "cloud_phone", "cloud_bank_number", "cloud_id_number",
]


def require_columns(df: DataFrame, needed: list[str], what: str) -> DataFrame:
    """Fail with every missing column named, before any work is planned on ``df``."""
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing columns: {', '.join(missing)}")
    return df


def tier_reward(value: Column, tiers: Sequence[tuple[float, int]], guard: Column | None = None) -> Column:
    """Reward of the highest threshold ``value`` reaches (tiers in any order); 0 otherwise."""
    out = None
    for threshold, reward in sorted(tiers, key=lambda t: float(t[0]), reverse=True):
        cond = value >= F.lit(threshold)
        if guard is not None:
            cond = cond & guard
        out = F.when(cond, F.lit(reward)) if out is None else out.when(cond, F.lit(reward))
    return out.otherwise(F.lit(0)).cast("int")


def kept_submissions(submissions: DataFrame) -> DataFrame:
    """Rows with a non-empty raw URL, every string trimmed (a blank URL survives as '')."""
    sub = require_columns(submissions, SUBMISSION_COLUMNS, "submissions")
    sub = sub.where(F.col("note_url").isNotNull() & (F.col("note_url") != ""))
    strings = {f.name for f in sub.schema.fields if f.dataType.simpleString() == "string"}
    return sub.select(*[utrim(c).alias(c) if c in strings else F.col(c) for c in SUBMISSION_COLUMNS])


def ranked_posts(kept: DataFrame, count: Callable[[str], Column] = clean_count) -> DataFrame:
    """Cleaned counts and the rank of each post within (campaign, nickname) by likes."""
    cleaned = with_follower_wan(kept, "fans", "_fans").select(
        *[c for c in SUBMISSION_COLUMNS if c not in ("fans", "like_number", "collect", "comment")],
        F.col("_fans.wan").alias("fans"),
        count("like_number").alias("like_number"),
        count("collect").alias("collect"),
        count("comment").alias("comment"),
    )
    return group_row_number(
        cleaned, ["campaign", "nickname"], [("like_number", False), ("row_id", True)], "row_number", id_col="row_id"
    )


def matched_posts(ranked: DataFrame, accounts: DataFrame, roster: DataFrame | None) -> DataFrame:
    """Attach each post's payee accounts, with their ``red_id``, and the agency flag ``is_mcn``."""
    payees = latest_accounts(require_columns(accounts, ACCOUNT_COLUMNS, "accounts"))
    return with_creators(ranked, payees, None if roster is None else agency_members(roster))


def with_creators(ranked: DataFrame, payees: DataFrame, members: DataFrame | None) -> DataFrame:
    """Attach ``payees`` (one row per account id) and whether ``members`` holds the nickname, as ``is_mcn``."""
    payees = payees.select("red_id", "nickname", "cloud_name", "cloud_phone", "cloud_bank_number", "cloud_id_number")
    if members is None:
        # Without a usable roster everyone is treated as an agency member.
        return ranked.join(payees, "nickname", "left").withColumn("is_mcn", F.lit(1))
    flags = members.select("nickname", F.lit(1).alias("_member"))
    known = payees.where(F.col("nickname").isNotNull()).join(flags, "nickname", "full")
    posts = ranked.join(known, "nickname", "left")
    return posts.withColumn("is_mcn", F.coalesce(F.col("_member"), F.lit(0)).cast("int")).drop("_member")


def base_reward(price_mode: str = "both", rules: PriceRules = CURRENT_RULES) -> Column:
    """The base fee of a matched post: only the creator's top post in the campaign earns one."""
    if price_mode not in PRICE_MODES:
        raise ValueError(f"price_mode must be one of {PRICE_MODES}, not {price_mode!r}")
    top = F.col("row_number") == 1
    internal = tier_reward(F.col("fans"), rules.internal, top)
    external = tier_reward(F.col("fans"), rules.external, top)
    if price_mode == "both":
        return F.when(F.col("is_mcn") == 1, internal).otherwise(external)
    return internal if price_mode == "internal" else external


def price_posts(matched: DataFrame, price_mode: str = "both", rules: PriceRules = CURRENT_RULES) -> DataFrame:
    """The payout sheet of ranked posts with their payees and agency flag."""
    return matched.select(
        *PAYOUT_COLUMNS[:10],
        "row_number",
        F.col("is_mcn").cast("int").alias("is_mcn"),
        base_reward(price_mode, rules).alias("base_reward"),
        tier_reward(F.col("like_number"), rules.bonus).alias("amount_of_reward"),
        F.when(F.col("row_number") != 1, F.lit(NOT_TOP_REMARK)).otherwise(F.lit("")).alias("remark"),
        *PAYOUT_COLUMNS[15:],
    )


def build_payout(
    submissions: DataFrame,
    accounts: DataFrame,
    roster: DataFrame | None,
    price_mode: str = "both",
    rules: PriceRules = CURRENT_RULES,
    count: Callable[[str], Column] = clean_count,
) -> DataFrame:
    """The 24-column payout sheet from the three input sheets (unordered).

    ``count`` reads likes, saves and comments; ``functions.text.count_with_unit`` takes '1.2万'
    for 12,000, which the default reads as 0.
    """
    ranked = ranked_posts(kept_submissions(submissions), count)
    return price_posts(matched_posts(ranked, accounts, roster), price_mode, rules)


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, root, "submissions"),
        read_table(spark, root, "accounts"),
        read_table(spark, root, "roster"),
    )


def payout_report(
    spark: SparkSession, root: str, price_mode: str = "both", count: Callable[[str], Column] = clean_count
) -> DataFrame:
    """Per-post payouts for every campaign, with payee account and agency flag."""
    return build_payout(*_inputs(spark, root), price_mode=price_mode, count=count)


def payout_report_internal(spark: SparkSession, root: str) -> DataFrame:
    """The payout sheet with every creator priced on the internal rate card."""
    return payout_report(spark, root, "internal")


def payout_report_external(spark: SparkSession, root: str) -> DataFrame:
    """The payout sheet with every creator priced on the external rate card."""
    return payout_report(spark, root, "external")


def clean_counts(spark: SparkSession, root: str) -> DataFrame:
    """Typed-in likes, saves and comments as the integers the payout sheet uses."""
    sub = read_table(spark, root, "submissions")
    return sub.select(
        "row_id",
        clean_count("like_number").alias("like_number"),
        clean_count("collect").alias("collect"),
        clean_count("comment").alias("comment"),
    )


def rank_posts(spark: SparkSession, root: str) -> DataFrame:
    """Each creator's posts within a campaign ranked by likes, ties to the earlier row."""
    sub = read_table(spark, root, "submissions").select("row_id", "campaign", "nickname", "like_number", "note_url")
    sub = sub.where(F.col("note_url").isNotNull() & (F.col("note_url") != ""))
    posts = sub.select(
        "row_id", "campaign", utrim("nickname").alias("nickname"),
        clean_count("like_number").alias("likes"),
    )
    return group_row_number(
        posts, ["campaign", "nickname"], [("likes", False), ("row_id", True)], "post_rank", id_col="row_id"
    )


def agency_members_report(spark: SparkSession, root: str, agency: str | None = None) -> DataFrame:
    """The clean agency roster: one row per member nickname."""
    return agency_members(read_table(spark, root, "roster"), agency)


def account_registry(spark: SparkSession, root: str) -> DataFrame:
    """The current payee account of each account id: the newest registration wins."""
    return latest_accounts(read_table(spark, root, "accounts"))


def _count_distinct_with_null(col: Column) -> Column:
    """Distinct values, null counted as one more value when present."""
    return F.count_distinct(col) + F.max(F.when(col.isNull(), 1).otherwise(0))


def payout_match_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: nicknames submitted, nicknames registered, nicknames matched to a payee."""
    submissions, accounts, _ = _inputs(spark, root)
    current = latest_accounts(accounts)
    registered = current.agg(_count_distinct_with_null(F.col("nickname")).alias("n")).first()["n"]
    payees = current.where(F.col("cloud_name").isNotNull()).select("nickname", F.lit(1).alias("_payee")).distinct()
    # One row per campaign and nickname is all that the counts need.
    names = kept_submissions(submissions).select("campaign", "nickname").distinct()
    return names.join(payees, "nickname", "left").groupBy("campaign").agg(
        F.count(F.lit(1)).alias("submitted"),
        F.lit(registered).cast("bigint").alias("registered"),
        F.count("_payee").alias("matched"),
    )


def payout_by_payee(spark: SparkSession, root: str) -> DataFrame:
    """Total owed per payee account and campaign, with post counts."""
    payout = payout_report(spark, root)
    return (
        payout.where(F.col("cloud_bank_number").isNotNull())
        .groupBy("campaign", "cloud_bank_number", "cloud_name")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.sum("base_reward").cast("bigint").alias("base_total"),
            F.sum("amount_of_reward").cast("bigint").alias("bonus_total"),
        )
        .withColumn("total", F.col("base_total") + F.col("bonus_total"))
    )


def campaign_payout_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: payout rows, rows earning anything, creators, base fees and bonuses."""
    payout = payout_report(spark, root)
    return payout.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if((F.col("base_reward") + F.col("amount_of_reward")) > 0).alias("paid_posts"),
        _count_distinct_with_null(F.col("nickname")).alias("creators"),
        F.sum("base_reward").cast("bigint").alias("base_total"),
        F.sum("amount_of_reward").cast("bigint").alias("bonus_total"),
    )


def unregistered_nicknames(spark: SparkSession, root: str) -> DataFrame:
    """Creators who submitted posts to a campaign but have no payee registration."""
    sub = read_table(spark, root, "submissions").select("row_id", "campaign", "nickname", "note_url")
    sub = sub.where(F.col("note_url").isNotNull() & (F.col("note_url") != ""))
    per_creator = (
        sub.select("row_id", "campaign", utrim("nickname").alias("nickname"))
        .where(F.col("nickname").isNotNull() & (F.col("nickname") != ""))
        .groupBy("campaign", "nickname")
        .agg(F.count(F.lit(1)).alias("posts"), F.min("row_id").alias("first_row_id"))
    )
    registered = latest_accounts(read_table(spark, root, "accounts")).select("nickname").distinct()
    return per_creator.join(registered, "nickname", "left_anti").select(
        "campaign", "nickname", "posts", "first_row_id"
    )


def shared_nickname_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Nicknames registered under more than one account id, whose payouts would be duplicated."""
    current = latest_accounts(read_table(spark, root, "accounts")).where(
        F.col("nickname").isNotNull() & (F.col("nickname") != "")
    )
    return (
        current.groupBy("nickname")
        .agg(F.count(F.lit(1)).alias("accounts"), F.array_sort(F.collect_list("red_id")).alias("red_ids"))
        .where(F.col("accounts") >= 2)
    )


def duplicate_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Posts submitted more than once in a campaign, possibly under different nicknames."""
    sub = read_table(spark, root, "submissions").select("row_id", "campaign", "nickname", "note_url")
    keyed = sub.select(
        "row_id", "campaign", utrim("nickname").alias("nickname"), explore_note_id("note_url").alias("note_id")
    ).where(F.col("note_id").isNotNull())
    return (
        keyed.groupBy("campaign", "note_id")
        .agg(
            F.count(F.lit(1)).alias("submissions"),
            F.array_sort(F.collect_set("nickname")).alias("nicknames"),
            F.array_sort(F.collect_list("row_id")).alias("row_ids"),
        )
        .where(F.col("submissions") >= 2)
    )


def submission_checks(spark: SparkSession, root: str) -> DataFrame:
    """Each form row with the problems that would drop it, zero its counts or leave it unpaid."""
    sub = read_table(spark, root, "submissions").select(
        "row_id", "nickname", "fans", "note_url", "like_number", "submission_time"
    )
    registered = (
        latest_accounts(read_table(spark, root, "accounts"))
        .select("nickname")
        .where(F.col("nickname").isNotNull())
        .distinct()
        .withColumn("_registered", F.lit(True))
    )
    nick = utrim("nickname")
    typed_likes = utrim("like_number")
    likes = F.regexp_replace(typed_likes, ",", "")
    checked = with_follower_wan(sub, "fans", "_fans").withColumn("_nick", nick).join(
        registered.withColumnRenamed("nickname", "_nick"), "_nick", "left"
    )
    url = F.col("note_url")
    problems = F.array_compact(
        F.array(
            F.when(url.isNull() | (url == ""), F.lit("no_url")),
            F.when((url != "") & (utrim(url) == ""), F.lit("blank_url")),
            F.when(F.col("_nick").isNull() | (F.col("_nick") == ""), F.lit("no_nickname")),
            F.when(F.col("_fans.wan").isNull(), F.lit("fans_unrecognised")),
            F.when((typed_likes != "") & ~likes.rlike(r"^-?[0-9]+$"), F.lit("likes_unreadable")),
            F.when(~parseable_form_time("submission_time"), F.lit("bad_time")),
            F.when(F.col("_registered").isNull(), F.lit("no_account")),
        )
    )
    return checked.select("row_id", problems.alias("problems")).withColumn(
        "ok", F.size("problems") == 0
    )


def approx_distinct_creators(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct creators per campaign (HyperLogLog++, about 1% error)."""
    sub = read_table(spark, root, "submissions").select("campaign", utrim("nickname").alias("nickname"))
    return sub.groupBy("campaign").agg(
        F.approx_count_distinct(
            F.when(F.col("nickname") != "", F.col("nickname")), rsd=0.01
        ).cast("double").alias("creators")
    )


def approx_like_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of claimed likes per campaign."""
    sub = read_table(spark, root, "submissions").select("campaign", "note_url", "like_number")
    sub = sub.where(F.col("note_url").isNotNull() & (F.col("note_url") != ""))
    q = F.percentile_approx(clean_count("like_number"), [0.5, 0.9, 0.99], 10000)
    return sub.groupBy("campaign").agg(q.alias("_q")).select(
        "campaign",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def payee_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Account ids sharing a phone, bank card or ID number, grouped into one real payee."""
    from campaignkit.operators.clusters import identity_clusters

    accounts = read_table(spark, root, "accounts").select(
        "red_id", "cloud_phone", "cloud_bank_number", "cloud_id_number"
    )
    return identity_clusters(accounts)


# ---- reference SQL (DuckDB, over the landed tables as views) -------------------------------

_REGISTRY_CTE = f"""
registrations AS (
  SELECT red_id, {_trim('nickname')} AS nickname, {_trim('cloud_name')} AS cloud_name,
         {_trim('cloud_phone')} AS cloud_phone,
         regexp_replace(cloud_bank_number, '[' || {_WS} || ']', '', 'g') AS cloud_bank_number,
         {_trim('cloud_id_number')} AS cloud_id_number, {_time_sql('submitted_at')} AS submitted_at
  FROM accounts WHERE red_id IS NOT NULL
),
registry AS (
  SELECT red_id, nickname, cloud_name, cloud_phone, cloud_bank_number, cloud_id_number, submitted_at
  FROM registrations WHERE submitted_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY red_id ORDER BY submitted_at DESC, nickname DESC NULLS LAST,
    cloud_name DESC NULLS LAST, cloud_phone DESC NULLS LAST, cloud_bank_number DESC NULLS LAST,
    cloud_id_number DESC NULLS LAST) = 1
)"""

ACCOUNT_REGISTRY_SQL = f"WITH {_REGISTRY_CTE} SELECT * FROM registry"

AGENCY_MEMBERS_SQL = f"""
SELECT DISTINCT {_trim('nickname')} AS nickname, 1 AS is_institution FROM roster
WHERE {_trim('nickname')} IS NOT NULL AND {_trim('nickname')} <> ''"""

CLEAN_COUNTS_SQL = f"""
SELECT row_id, {_count_sql('like_number')} AS like_number, {_count_sql('collect')} AS collect,
       {_count_sql('comment')} AS comment FROM submissions"""

RANK_POSTS_SQL = f"""
SELECT row_id, campaign, nickname, likes,
       row_number() OVER (PARTITION BY campaign, nickname ORDER BY likes DESC, row_id) AS post_rank
FROM (SELECT row_id, campaign, {_trim('nickname')} AS nickname, {_count_sql('like_number')} AS likes
      FROM submissions WHERE note_url IS NOT NULL AND note_url <> '')"""


def _payout_sql(mode: str) -> str:
    strings = ["campaign", "submitter", "submission_time", "nickname", "note_url", "douyin_name",
               "douyin_url", "like_number_1", "collect_1", "comment_1"]
    internal = " ".join(f"WHEN f_wan >= {t} THEN {r}" for t, r in INTERNAL_RATES)
    external = " ".join(f"WHEN f_wan >= {t} THEN {r}" for t, r in EXTERNAL_RATES)
    bonus = " ".join(f"WHEN like_number >= {t} THEN {r}" for t, r in BONUS_RATES)
    base = {
        "internal": f"CASE {internal} ELSE 0 END",
        "external": f"CASE {external} ELSE 0 END",
        "both": f"CASE WHEN is_mcn = 1 THEN (CASE {internal} ELSE 0 END) ELSE (CASE {external} ELSE 0 END) END",
    }[mode]
    return f"""
WITH {_REGISTRY_CTE},
kept AS (
  SELECT row_id, {', '.join(f"{_trim(c)} AS {c}" for c in strings)}, fans,
         {_count_sql('like_number')} AS like_number, {_count_sql('collect')} AS collect,
         {_count_sql('comment')} AS comment
  FROM submissions WHERE note_url IS NOT NULL AND note_url <> ''
),
cleaned AS (SELECT *, {_follower_sql('fans', 'f_')} FROM kept),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY campaign, nickname ORDER BY like_number DESC, row_id) AS INT) AS row_number
  FROM cleaned
),
members AS (
  SELECT DISTINCT {_trim('nickname')} AS nickname FROM roster
  WHERE {_trim('nickname')} IS NOT NULL AND {_trim('nickname')} <> ''
),
flagged AS (
  SELECT r.*, CASE WHEN m.nickname IS NULL THEN 0 ELSE 1 END AS is_mcn
  FROM ranked r LEFT JOIN members m ON r.nickname = m.nickname
)
SELECT p.row_id, p.campaign, p.submitter, p.submission_time, p.nickname, p.f_wan AS fans, p.note_url,
       p.like_number, p.collect, p.comment, p.row_number, CAST(p.is_mcn AS INT) AS is_mcn,
       CAST(CASE WHEN p.row_number = 1 THEN {base} ELSE 0 END AS INT) AS base_reward,
       CAST(CASE {bonus} ELSE 0 END AS INT) AS amount_of_reward,
       CASE WHEN p.row_number <> 1 THEN '{NOT_TOP_REMARK}' ELSE '' END AS remark,
       p.douyin_name, p.douyin_url, p.like_number_1, p.collect_1, p.comment_1,
       a.cloud_name, a.cloud_phone, a.cloud_bank_number, a.cloud_id_number
FROM flagged p LEFT JOIN registry a ON p.nickname = a.nickname"""


PAYOUT_REPORT_SQL = _payout_sql("both")
PAYOUT_REPORT_INTERNAL_SQL = _payout_sql("internal")
PAYOUT_REPORT_EXTERNAL_SQL = _payout_sql("external")

PAYOUT_BY_PAYEE_SQL = f"""
SELECT campaign, cloud_bank_number, cloud_name, count(*) AS posts,
       CAST(sum(base_reward) AS BIGINT) AS base_total, CAST(sum(amount_of_reward) AS BIGINT) AS bonus_total,
       CAST(sum(base_reward) + sum(amount_of_reward) AS BIGINT) AS total
FROM ({PAYOUT_REPORT_SQL}) WHERE cloud_bank_number IS NOT NULL
GROUP BY campaign, cloud_bank_number, cloud_name"""

CAMPAIGN_PAYOUT_TOTALS_SQL = f"""
SELECT campaign, count(*) AS posts, count(*) FILTER (WHERE base_reward + amount_of_reward > 0) AS paid_posts,
       count(DISTINCT nickname) + max(CASE WHEN nickname IS NULL THEN 1 ELSE 0 END) AS creators,
       CAST(sum(base_reward) AS BIGINT) AS base_total, CAST(sum(amount_of_reward) AS BIGINT) AS bonus_total
FROM ({PAYOUT_REPORT_SQL}) GROUP BY campaign"""

PAYOUT_MATCH_STATS_SQL = f"""
WITH {_REGISTRY_CTE},
registered AS (SELECT count(DISTINCT nickname) + max(CASE WHEN nickname IS NULL THEN 1 ELSE 0 END) AS n FROM registry),
submitted AS (
  SELECT campaign, count(DISTINCT nickname) + max(CASE WHEN nickname IS NULL THEN 1 ELSE 0 END) AS submitted
  FROM (SELECT {_trim('campaign')} AS campaign, {_trim('nickname')} AS nickname FROM submissions
        WHERE note_url IS NOT NULL AND note_url <> '') GROUP BY campaign
),
matched AS (
  SELECT campaign, count(DISTINCT CASE WHEN cloud_name IS NOT NULL THEN nickname END) AS matched
  FROM ({PAYOUT_REPORT_SQL}) GROUP BY campaign
)
SELECT s.campaign, s.submitted, (SELECT n FROM registered) AS registered, m.matched
FROM submitted s JOIN matched m ON s.campaign = m.campaign"""

UNREGISTERED_NICKNAMES_SQL = f"""
WITH {_REGISTRY_CTE},
subs AS (SELECT row_id, campaign, {_trim('nickname')} AS nickname FROM submissions
         WHERE note_url IS NOT NULL AND note_url <> '')
SELECT campaign, nickname, count(*) AS posts, min(row_id) AS first_row_id FROM subs
WHERE nickname IS NOT NULL AND nickname <> ''
  AND nickname NOT IN (SELECT nickname FROM registry WHERE nickname IS NOT NULL)
GROUP BY campaign, nickname"""

SHARED_NICKNAME_ACCOUNTS_SQL = f"""
WITH {_REGISTRY_CTE}
SELECT nickname, count(*) AS accounts, list_sort(list(red_id)) AS red_ids FROM registry
WHERE nickname IS NOT NULL AND nickname <> '' GROUP BY nickname HAVING count(*) >= 2"""

DUPLICATE_SUBMISSIONS_SQL = f"""
SELECT campaign, note_id, count(*) AS submissions,
       list_sort(list(DISTINCT nickname) FILTER (WHERE nickname IS NOT NULL)) AS nicknames,
       list_sort(list(row_id)) AS row_ids
FROM (SELECT row_id, campaign, {_trim('nickname')} AS nickname, {_note_id_sql('note_url')} AS note_id FROM submissions)
WHERE note_id IS NOT NULL GROUP BY campaign, note_id HAVING count(*) >= 2"""

SUBMISSION_CHECKS_SQL = f"""
WITH {_REGISTRY_CTE},
names AS (SELECT DISTINCT nickname FROM registry WHERE nickname IS NOT NULL),
s AS (SELECT row_id, note_url, {_trim('nickname')} AS nick, {_trim('like_number')} AS likes_t,
             submission_time, {_follower_sql('fans', 'f_')} FROM submissions)
SELECT row_id, problems, len(problems) = 0 AS ok FROM (
  SELECT row_id, list_filter([
    CASE WHEN note_url IS NULL OR note_url = '' THEN 'no_url' END,
    CASE WHEN note_url <> '' AND {_trim('note_url')} = '' THEN 'blank_url' END,
    CASE WHEN nick IS NULL OR nick = '' THEN 'no_nickname' END,
    CASE WHEN f_wan IS NULL THEN 'fans_unrecognised' END,
    CASE WHEN likes_t <> '' AND NOT regexp_full_match(replace(likes_t, ',', ''), '-?[0-9]+') THEN 'likes_unreadable' END,
    CASE WHEN ({_time_sql('submission_time')}) IS NULL THEN 'bad_time' END,
    CASE WHEN nick IS NULL OR nick NOT IN (SELECT nickname FROM names) THEN 'no_account' END
  ], lambda x: x IS NOT NULL) AS problems FROM s)"""


def late_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Form rows whose submission day is earlier than the latest day of an earlier row.

    Sheets are filled in order, so a day that goes backwards marks a row typed in late or
    copied from elsewhere; reviewers check those before paying. Days are compared because
    some entries carry a date only. Rows whose time does not parse are left out. The running maximum per campaign in sheet order comes from
    ``running_max_before``, which keeps a very large campaign spread over many tasks.
    """
    from campaignkit.functions.times import parse_form_time
    from campaignkit.operators.ranking import running_max_before

    sub = read_table(spark, root, "submissions").select("row_id", "campaign", "nickname", "submission_time")
    timed = sub.select(
        "row_id", "campaign", "nickname", F.to_date(parse_form_time("submission_time")).alias("submitted")
    ).where(F.col("submitted").isNotNull())
    marked = running_max_before(timed, ["campaign"], "row_id", "submitted", "latest_before")
    return marked.where(F.col("submitted") < F.col("latest_before")).select(
        "row_id", "campaign", utrim("nickname").alias("nickname"), "submitted", "latest_before"
    )


LATE_SUBMISSIONS_SQL = f"""
SELECT row_id, campaign, nickname, submitted, latest_before FROM (
  SELECT row_id, campaign, {_trim('nickname')} AS nickname, submitted,
         max(submitted) OVER (PARTITION BY campaign ORDER BY row_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM (SELECT row_id, campaign, nickname, CAST({_time_sql('submission_time')} AS DATE) AS submitted FROM submissions)
  WHERE submitted IS NOT NULL
) WHERE submitted < latest_before"""
