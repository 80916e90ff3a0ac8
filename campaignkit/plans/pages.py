"""Stored web pages: note metrics, authors, profile feeds and each creator's recent posts.

Snapshots are parsed once (``operators.html``), for the reports over link lists once ever: their
facts are kept in a lasting table. The facts are then joined the way a reviewer would read the site: a note link to its latest usable snapshot, a note to its
author's profile page, a profile to the notes in its feed.

A page's identity is its *page key*: the URL without query string and trailing slashes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignkit.functions.followers import with_follower_wan
from campaignkit.functions.text import clean_count, contains_any, explore_note_id, page_key, profile_user_id, url_tail, utrim
from campaignkit.operators.html import FACT_FIELDS, parse_pages
from campaignkit.operators.responses import is_json_object
from campaignkit.plans.links import scan_links
from campaignkit.session import checkpoint_root, work_path
from campaignkit.sources.growing import GrowingTable
from campaignkit.sources.tables import read_table

# Titles the note report shows for pages without usable content.
TITLE_TIMEOUT = "访问超时"
TITLE_FAILED = "处理失败"
TITLE_UNREACHABLE = "无法访问或解析"
TITLE_UNTITLED = "无标题"
NOT_AVAILABLE = "N/A"
UNREACHABLE_NICKNAME = "无法访问"
FOLLOWER_LABEL = "粉丝"

# Parts of a URL that tell profile pages and note pages.
PROFILE_PART, NOTE_PART = "/user/profile/", "/explore/"
# Link templates for profiles and notes on the site.
PROFILE_URL = "https://www.example.com/user/profile/"
NOTE_URL = "https://www.example.com/explore/"

STATE_PREFIX = r"^window\.__INITIAL_STATE__="
# Replaces each bare `undefined` outside JSON strings: walks strings and other text from the
# previous match (\G) with possessive quantifiers, so it runs in linear time.
BARE_UNDEFINED = r'\G((?:[^"u]++|"(?:[^"\\]++|\\.)*+"|u(?!ndefined))*+)undefined'

PROFILE_STATE_SCHEMA = (
    "struct<user: struct<userPageData: struct<basicInfo: struct<nickname: string, redId: string>, "
    "interactions: array<struct<type: string, name: string, count: string>>>, "
    "notes: array<array<struct<id: string, xsecToken: string>>>>>"
)
NOTE_STATE_SCHEMA = "struct<note: struct<noteDetailMap: map<string, struct<note: struct<time: bigint>>>>>"

# Defaults of the creator activity walk.
ACTIVITY_START = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
ACTIVITY_KEYWORDS = ["好物", "推荐"]
RECENT_LIMIT = 4


# ---- page facts -----------------------------------------------------------------------------


def repair_state(script: Column) -> Column:
    """Script text to the page-state JSON: prefix removed, bare ``undefined`` read as null, null if invalid."""
    body = F.regexp_replace(F.trim(script), STATE_PREFIX, "")
    fixed = F.regexp_replace(body, BARE_UNDEFINED, "$1null")
    return F.when(is_json_object(fixed), fixed)


def page_table(snapshots: DataFrame, materialize: bool = False) -> DataFrame:
    """Every distinct snapshot with its page key, its facts (ok pages only) and its repaired state.

    Jobs that read the table in several branches pass ``materialize``: the parse then runs
    once and its result is checkpointed to the shared checkpoint folder, instead of every
    branch parsing every page again. Landed repeats of a fetch are copies; they are dropped
    once parsed, so that only facts are shuffled and never a page.
    """
    snaps = snapshots.select("url", "fetched_at", "fetch_status", "html")
    parseable = (F.col("fetch_status") == "ok") & F.col("html").isNotNull()
    parsed = parse_pages(
        snaps.withColumn("html", F.when(parseable, F.col("html"))), ["url", "fetched_at", "fetch_status"]
    ).dropDuplicates(["url", "fetched_at"])
    table = parsed.withColumn("page_key", page_key("url")).withColumn("state", repair_state(F.col("state_script")))
    if materialize:
        checkpoint_root(snapshots.sparkSession)
        table = table.drop("state_script").checkpoint(eager=True)
    return table


def ok_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("fetch_status") == "ok")


# ---- per-page queries -----------------------------------------------------------------------

META_COLUMNS = ["title", "keywords", "description", "likes", "saves", "comments"]


def page_meta(pages: DataFrame) -> DataFrame:
    return ok_pages(pages).select(
        "url", "fetched_at", *META_COLUMNS, F.col("has_title").alias("has_title_tag")
    )


def note_page_meta(spark: SparkSession, root: str) -> DataFrame:
    """Title, keywords, description and counts from the meta tags of each stored page."""
    pages = page_table(_ok_snapshots(spark, root))
    return page_meta(pages)


def _ok_snapshots(spark: SparkSession, root: str, kind: str = "/") -> DataFrame:
    """Fetched pages whose URL contains ``kind``; the others are never parsed."""
    snaps = read_table(spark, root, "snapshots")
    return snaps.where((F.col("fetch_status") == "ok") & F.col("html").isNotNull() & F.col("url").contains(kind))


def page_status(pages: DataFrame) -> DataFrame:
    """Status, shown title and counts of every snapshot, as the note report labels them."""
    s = F.col("fetch_status")
    zero = F.lit("0")
    count_cols = [("likes", "has_likes"), ("saves", "has_saves"), ("comments", "has_comments")]
    missing_at = F.when(~F.col("has_likes"), 0).when(~F.col("has_saves"), 1).when(~F.col("has_comments"), 2)
    readable = (s == "ok") & F.col("has_title")
    status = (
        F.when(s == "timeout", F.lit("timeout"))
        .when(s != "ok", F.lit("failed"))
        .when(~F.col("has_title"), F.lit("unreachable"))
        .when(missing_at.isNotNull(), F.lit("failed"))
        .when(F.col("title").isNull(), F.lit("untitled"))
        .otherwise(F.lit("ok"))
    )
    title = (
        F.when(s == "timeout", F.lit(TITLE_TIMEOUT))
        .when(s != "ok", F.lit(TITLE_FAILED))
        .when(~F.col("has_title"), F.lit(TITLE_UNREACHABLE))
        .when(missing_at.isNotNull(), F.lit(TITLE_FAILED))
        .otherwise(F.coalesce(F.col("title"), F.lit(TITLE_UNTITLED)))
    )
    counts = []
    for i, (c, _) in enumerate(count_cols):
        before_gap = missing_at.isNull() | (missing_at > i)
        counts.append(F.when(readable & before_gap, F.coalesce(F.col(c), zero)).otherwise(zero).alias(c))
    return pages.select("url", "fetched_at", "page_key", status.alias("status"), title.alias("title"), *counts)


def note_page_status(spark: SparkSession, root: str) -> DataFrame:
    """Each stored page labelled ok, untitled, unreachable, timed out or failed."""
    return page_status(page_table(read_table(spark, root, "snapshots"))).drop("page_key")


def page_state(spark: SparkSession, root: str) -> DataFrame:
    """The embedded page-state JSON of each stored page."""
    return ok_pages(page_table(_ok_snapshots(spark, root))).select("url", "fetched_at", "state")


def author_links(pages: DataFrame) -> DataFrame:
    uid = profile_user_id(F.col("author_href"))
    return ok_pages(pages).select(
        "url", "fetched_at", "author_href", uid.alias("author_user_id"),
        F.when(uid.isNotNull(), F.concat(F.lit(PROFILE_URL), uid)).alias("profile_url"),
    )


def note_authors(spark: SparkSession, root: str) -> DataFrame:
    """Author link of each stored page, with the author's profile id and URL."""
    return author_links(page_table(_ok_snapshots(spark, root)))


def _is_profile(url: Column) -> Column:
    return url.contains(PROFILE_PART)


def pinned(pages: DataFrame) -> DataFrame:
    rows = ok_pages(pages).where(_is_profile(F.col("url"))).select(
        "url", "fetched_at", F.explode("pinned_hrefs").alias("href")
    )
    return rows.select("url", "fetched_at", url_tail(F.col("href")).alias("note_id")).distinct()


def pinned_notes(spark: SparkSession, root: str) -> DataFrame:
    """Note ids each stored profile page shows as pinned."""
    return pinned(page_table(_ok_snapshots(spark, root, PROFILE_PART)))


def feeds(pages: DataFrame) -> DataFrame:
    """``user.notes[0]`` of every profile page as ordered rows, flagged when pinned."""
    prof = ok_pages(pages).where(_is_profile(F.col("url")))
    st = F.from_json(F.col("state"), PROFILE_STATE_SCHEMA)
    rows = prof.select(
        "url", "fetched_at", url_tail(F.col("url")).alias("user_id"),
        F.posexplode(F.try_element_at(st["user"]["notes"], F.lit(1))).alias("pos", "n"),
    )
    rows = rows.select(
        "url", "fetched_at", "pos", "user_id",
        F.col("n.id").alias("note_id"), F.col("n.xsecToken").alias("xsec_token"),
    ).withColumn(
        "note_url", F.concat(F.lit(NOTE_URL), F.col("note_id"), F.lit("?xsec_token="), F.col("xsec_token"))
    )
    pins = pinned(pages).withColumn("pinned", F.lit(True))
    return rows.join(pins, ["url", "fetched_at", "note_id"], "left").select(
        "url", "fetched_at", F.col("pos").cast("int").alias("pos"), "user_id", "note_id", "xsec_token",
        "note_url", F.coalesce(F.col("pinned"), F.lit(False)).alias("pinned"),
    )


def profile_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The ordered feed of each stored profile page."""
    return feeds(page_table(_ok_snapshots(spark, root, PROFILE_PART), materialize=True))


def profiles(pages: DataFrame) -> DataFrame:
    """Name, public id and follower texts from each profile page's state."""
    prof = ok_pages(pages).where(_is_profile(F.col("url")))
    st = F.from_json(F.col("state"), PROFILE_STATE_SCHEMA)
    data = st["user"]["userPageData"]
    inter = F.coalesce(data["interactions"], F.array().cast("array<struct<type: string, name: string, count: string>>"))
    first_fans = F.try_element_at(F.filter(inter, lambda x: x["type"] == "fans"), F.lit(1))["count"]
    last_named = F.try_element_at(F.filter(inter, lambda x: x["name"] == FOLLOWER_LABEL), F.lit(-1))["count"]
    has_state = F.col("state").isNotNull()
    return prof.select(
        "url", "fetched_at", url_tail(F.col("url")).alias("user_id"),
        data["basicInfo"]["nickname"].alias("nickname"),
        data["basicInfo"]["redId"].alias("red_id"),
        F.when(has_state, F.coalesce(first_fans, F.lit("0"))).alias("fans_first"),
        F.when(has_state, F.coalesce(last_named, F.lit(NOT_AVAILABLE))).alias("fans_last"),
        "page_key",
    )


def profile_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Profile name, public id and follower text of each stored profile page."""
    return profiles(page_table(_ok_snapshots(spark, root, PROFILE_PART))).drop("page_key")


def publish_times(pages: DataFrame) -> DataFrame:
    notes = ok_pages(pages).where(F.col("url").contains("/explore/"))
    st = F.from_json(F.col("state"), NOTE_STATE_SCHEMA)
    nid = url_tail(F.col("url"))
    ms = F.try_element_at(st["note"]["noteDetailMap"], nid)["note"]["time"]
    return notes.select(
        "url", "fetched_at", nid.alias("note_id"), ms.alias("time_ms"),
        F.timestamp_millis(ms).alias("published_at"),
    )


def note_publish_times(spark: SparkSession, root: str) -> DataFrame:
    """Publication time of each stored note page, from its embedded state."""
    return publish_times(page_table(_ok_snapshots(spark, root, NOTE_PART)))


# ---- link-driven reports ------------------------------------------------------------------


def page_for_key(pages: DataFrame) -> DataFrame:
    """The snapshot a link resolves to, per page key: the latest ok one, unless a timeout or
    error came later than every ok one (then the latest of those)."""
    best = pages.groupBy("page_key").agg(
        F.max(F.struct("fetched_at", (F.col("fetch_status") == "ok").alias("_ok"), "url")).alias("_b")
    )
    return best.select("page_key", F.col("_b.url").alias("url"), F.col("_b.fetched_at").alias("fetched_at"))


def latest_ok_for_key(pages: DataFrame) -> DataFrame:
    best = ok_pages(pages).groupBy("page_key").agg(F.max(F.struct("fetched_at", "url")).alias("_b"))
    return best.select("page_key", F.col("_b.url").alias("url"), F.col("_b.fetched_at").alias("fetched_at"))


# Chosen fetches that are sent to every task; above it Spark shuffles the join.
MAX_BROADCAST_FETCHES = 1_000_000


def usable_fetches(snapshots: DataFrame, wanted: DataFrame, identity: Column) -> DataFrame:
    """``url, fetched_at`` of the ``wanted`` pages' (column ``page``) snapshots that a report can resolve to.

    ``identity`` is what ``wanted`` names a snapshot's page by. Only the latest fetch and the
    latest usable one of a page can count, which its URL, time and status tell: no page needs
    to be parsed, or even read, to choose them.
    """
    checkpoint_root(snapshots.sparkSession)
    fetch = F.struct("fetched_at", (F.col("fetch_status") == "ok").alias("ok"), "url")
    latest = (
        snapshots.select("url", "fetched_at", "fetch_status", identity.alias("page"))
        .join(wanted.distinct(), "page", "left_semi")
        .groupBy("page")
        .agg(F.array(F.max(fetch), F.max(F.when(F.col("fetch_status") == "ok", fetch))).alias("fetches"))
    )
    chosen = latest.select(F.explode(F.array_compact("fetches")).alias("f")).select("f.url", "f.fetched_at").distinct()
    return chosen.checkpoint(eager=True)


def page_facts_table(spark: SparkSession, root: str) -> GrowingTable:
    """The lasting table of all pages that any report over ``root`` has parsed."""
    facts = [f for f in FACT_FIELDS if not f.startswith("state_script ")]
    schema = ", ".join(["url string, fetched_at timestamp_ntz, fetch_status string", *facts, "page_key string, state string"])
    return GrowingTable(work_path(spark, "page_facts", root), schema, ("url",), ("fetched_at",), bucket_rows=100_000)


def parsed_once(facts: GrowingTable, snapshots: DataFrame, chosen: DataFrame) -> DataFrame:
    """The page table of the ``chosen`` fetches; only those that ``facts`` doesn't hold yet are read and parsed.

    A fetch is known by its URL and time. One report at a time may add to ``facts``.
    """
    spark, fetch = snapshots.sparkSession, ["url", "fetched_at"]
    new = chosen.join(facts.read(spark, of=chosen).select(*fetch), fetch, "left_anti").checkpoint(eager=True)
    if count := new.count():
        few = F.broadcast(new) if count <= MAX_BROADCAST_FETCHES else new
        parsed = page_table(snapshots.join(few, fetch, "left_semi"))
        facts.rewrite(spark, new, lambda held: held.unionByName(parsed.select(*held.columns)))
    return facts.read(spark, of=chosen).join(chosen, fetch, "left_semi")


def _note_id(url: Column) -> Column:
    key = page_key(url)
    return F.when(key.rlike("/explore/[^/]+$"), url_tail(key))


def note_metrics(links: DataFrame, pages: DataFrame, with_authors: bool) -> DataFrame:
    """One metrics row per note link; links without a snapshot report unreachable."""
    lines = links.where(F.col("url").contains("/explore/")).withColumn("page_key", page_key("url"))
    status = page_status(pages).drop("page_key")
    chosen = page_for_key(pages).join(status, ["url", "fetched_at"], "inner").select(
        "page_key", F.col("url").alias("_page_url"), F.col("fetched_at").alias("_page_at"),
        "status", "title", "likes", "saves", "comments",
    )
    rows = lines.join(chosen, "page_key", "left")
    zero = F.lit("0")
    out = rows.select(
        "list_name", "line_no", "url", "_page_url", "_page_at",
        F.coalesce("status", F.lit("unreachable")).alias("status"),
        F.coalesce("title", F.lit(TITLE_UNREACHABLE)).alias("title"),
        F.coalesce("likes", zero).alias("likes"),
        F.coalesce("saves", zero).alias("saves"),
        F.coalesce("comments", zero).alias("comments"),
    )
    na = F.lit(NOT_AVAILABLE)
    if not with_authors:
        return out.select(
            "list_name", "line_no", "url", "status", "title", "likes", "saves", "comments",
            na.alias("author_name"), na.alias("author_id"), na.alias("author_followers"),
        )
    authors = author_links(pages).select(
        F.col("url").alias("_page_url"), F.col("fetched_at").alias("_page_at"), "author_user_id", "profile_url"
    )
    prof_pages = latest_ok_for_key(pages.where(_is_profile(F.col("url"))))
    prof = profiles(pages).join(prof_pages.select("url", "fetched_at"), ["url", "fetched_at"], "inner").select(
        F.col("page_key").alias("profile_url"),
        F.col("nickname").alias("_name"), F.col("red_id").alias("_rid"), F.col("fans_last").alias("_fans"),
    )
    joined = out.join(authors, ["_page_url", "_page_at"], "left").join(prof, "profile_url", "left")
    usable = F.col("status").isin("ok", "untitled")

    def shown(c: Column) -> Column:
        return F.when(usable, F.coalesce(c, na)).otherwise(na)

    return joined.select(
        "list_name", "line_no", "url", "status", "title", "likes", "saves", "comments",
        shown(F.col("_name")).alias("author_name"),
        shown(F.col("_rid")).alias("author_id"),
        shown(F.col("_fans")).alias("author_followers"),
        shown(F.col("profile_url")).alias("profile_url"),
        shown(F.col("author_user_id")).alias("author_user_id"),
    )


def note_metrics_report(spark: SparkSession, root: str) -> DataFrame:
    """One metrics row per note link in the uploaded lists, authors switched off."""
    links = scan_links(read_table(spark, root, "link_lines"))
    return note_metrics(links, _listed_pages(spark, root, links, NOTE_PART), with_authors=False)


def _pages_of(spark: SparkSession, root: str, wanted: DataFrame, identity: Column) -> DataFrame:
    """The parsed pages that a report over ``wanted`` can resolve to."""
    snapshots = read_table(spark, root, "snapshots")
    return parsed_once(page_facts_table(spark, root), snapshots, usable_fetches(snapshots, wanted, identity))


def _listed_pages(spark: SparkSession, root: str, links: DataFrame, kind: str) -> DataFrame:
    listed = links.where(F.col("url").contains(kind)).select(page_key("url").alias("page"))
    return _pages_of(spark, root, listed, page_key("url"))


def note_metrics_with_authors(spark: SparkSession, root: str) -> DataFrame:
    """The note metrics report with each note's author from the author's stored profile page."""
    links = scan_links(read_table(spark, root, "link_lines"))
    notes = _listed_pages(spark, root, links, NOTE_PART)
    authors = author_links(notes).where(F.col("profile_url").isNotNull()).select(F.col("profile_url").alias("page"))
    profile_pages = _pages_of(spark, root, authors, page_key("url"))
    return note_metrics(links, notes.unionByName(profile_pages).dropDuplicates(["url", "fetched_at"]), with_authors=True)


# ---- creator activity ---------------------------------------------------------------------


def feed_walk(
    links: DataFrame, pages: DataFrame, start: dt.datetime, limit: int = RECENT_LIMIT
) -> tuple[DataFrame, DataFrame]:
    """The take-while walk over each listed profile's feed.

    Unpinned notes are read in feed order. A note is reachable when its latest ok snapshot has
    an ``og:title``. The walk stops at the reachable note that is the ``limit + 1``-th
    reachable one or older than ``start`` (a missing time counts as older). Returns the rows
    up to and including the stop with ``kept`` (before the stop), and the profile link lines.
    The window runs per profile page, whose feed is bounded by what one page holds.
    """
    prof_lines = links.where(_is_profile(F.col("url"))).withColumn("page_key", page_key("url"))
    resolved = page_for_key(pages.where(_is_profile(F.col("url"))))
    ok_resolved = resolved.join(
        ok_pages(pages).where(F.col("state").isNotNull()).select("url", "fetched_at"), ["url", "fetched_at"], "inner"
    )
    feed = feeds(pages).where(~F.col("pinned"))
    note_pages = (
        ok_pages(pages)
        .where(F.col("page_key").rlike("/explore/[^/]+$"))
        .withColumn("note_id", url_tail(F.col("page_key")))
    )
    latest_note = note_pages.groupBy("note_id").agg(F.max(F.struct("fetched_at", "url")).alias("_b")).select(
        "note_id", F.col("_b.url").alias("_note_url_key"), F.col("_b.fetched_at").alias("_note_at")
    )
    facts = note_pages.select(
        F.col("url").alias("_note_url_key"), F.col("fetched_at").alias("_note_at"),
        F.col("has_title").alias("reachable"), *[F.col(c).alias(f"_m_{c}") for c in META_COLUMNS],
    )
    times = publish_times(pages).select(
        F.col("url").alias("_note_url_key"), F.col("fetched_at").alias("_note_at"), "time_ms"
    )
    notes = latest_note.join(facts, ["_note_url_key", "_note_at"], "inner").join(
        times, ["_note_url_key", "_note_at"], "left"
    ).drop("_note_url_key", "_note_at")
    walked = ok_resolved.join(feed, ["url", "fetched_at"], "inner").join(notes, "note_id", "left")
    walked = walked.withColumn("reachable", F.coalesce(F.col("reachable"), F.lit(False)))
    w = Window.partitionBy("url", "fetched_at").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    start_ms = int(start.timestamp() * 1000)
    seen = F.sum(F.col("reachable").cast("int")).over(w)
    stops = F.col("reachable") & ((seen > limit) | F.col("time_ms").isNull() | (F.col("time_ms") < start_ms))
    walked = walked.withColumn("_stops", stops)
    first_stop = F.min(F.when(F.col("_stops"), F.col("pos"))).over(Window.partitionBy("url", "fetched_at"))
    walked = walked.withColumn("_stop", first_stop)
    walked = walked.where(F.col("_stop").isNull() | (F.col("pos") <= F.col("_stop")))
    walked = walked.withColumn("kept", F.col("_stop").isNull() | (F.col("pos") < F.col("_stop")))
    return walked, prof_lines


def _walk(spark: SparkSession, root: str, start: dt.datetime):
    links = scan_links(read_table(spark, root, "link_lines"))
    listed = _listed_pages(spark, root, links, PROFILE_PART)
    notes = feeds(listed).select(F.col("note_id").alias("page"))
    note_pages = _pages_of(spark, root, notes, _note_id(F.col("url")))
    pages = listed.unionByName(note_pages).dropDuplicates(["url", "fetched_at"])
    walked, prof_lines = feed_walk(links, pages, start)
    return pages, walked, prof_lines


def _one_walk_per_creator(walked: DataFrame, prof_lines: DataFrame) -> DataFrame:
    """Steps of the listed profiles, with ``user_id``. Of several addresses of one profile, such
    as http and https, the page fetched last counts."""
    keys = prof_lines.select("page_key").distinct()
    steps = walked.join(keys, "page_key", "inner").withColumn("user_id", url_tail(F.col("page_key")))
    last = steps.groupBy("user_id").agg(F.max(F.struct("fetched_at", "url")).alias("_b"))
    last = last.select("user_id", F.col("_b.url").alias("url"), F.col("_b.fetched_at").alias("fetched_at"))
    return steps.join(last, ["user_id", "url", "fetched_at"], "left_semi")


def recent_notes(spark: SparkSession, root: str, start: dt.datetime = ACTIVITY_START) -> DataFrame:
    """Per listed profile, the unpinned notes the walk passes and the note that stops it."""
    _, walked, prof_lines = _walk(spark, root, start)
    return _one_walk_per_creator(walked, prof_lines).select("user_id", "pos", "note_id", "reachable", "kept")


def creator_activity_report(
    spark: SparkSession,
    root: str,
    start: dt.datetime = ACTIVITY_START,
    keywords: list[str] | None = None,
) -> DataFrame:
    """Each listed creator's recent unpinned posts since ``start``, with metrics and a keyword flag."""
    words = ACTIVITY_KEYWORDS if keywords is None else keywords
    pages, walked, prof_lines = _walk(spark, root, start)
    resolved = page_for_key(pages.where(_is_profile(F.col("url"))))
    prof = profiles(pages).select("url", "fetched_at", F.col("nickname").alias("_nick"), F.col("fans_first").alias("_fans"))
    kept = walked.where("kept").join(prof, ["url", "fetched_at"], "left")
    lines = prof_lines.join(resolved.select("page_key", F.col("url").alias("_purl"), F.col("fetched_at").alias("_pat")), "page_key", "inner")
    rows = lines.join(
        kept.withColumnRenamed("url", "_purl").withColumnRenamed("fetched_at", "_pat"), ["_purl", "_pat"], "inner"
    )
    r = F.col("reachable")
    empty = F.lit("")
    zero = F.lit("0")
    return rows.select(
        "list_name", "line_no", "pos",
        F.when(r, F.col("_nick")).otherwise(F.lit(UNREACHABLE_NICKNAME)).alias("nickname"),
        F.col("url").alias("profile_url"),
        F.when(r, F.col("_fans")).otherwise(empty).alias("followers"),
        F.when(r, F.col("_m_title")).otherwise(empty).alias("title"),
        F.when(r, F.col("_m_keywords")).otherwise(empty).alias("keywords"),
        F.when(r, F.col("_m_description")).otherwise(empty).alias("description"),
        "note_url",
        F.when(r, F.col("_m_likes")).otherwise(zero).alias("likes"),
        F.when(r, F.col("_m_saves")).otherwise(zero).alias("saves"),
        F.when(r, F.col("_m_comments")).otherwise(zero).alias("comments"),
        F.when(r, contains_any(F.col("_m_description"), words)).otherwise(F.lit(False)).alias("has_keyword"),
    )


def inactive_creators(spark: SparkSession, root: str, start: dt.datetime = ACTIVITY_START) -> DataFrame:
    """Listed creators whose first reachable unpinned note is older than ``start``."""
    pages, walked, prof_lines = _walk(spark, root, start)
    first = (
        _one_walk_per_creator(walked, prof_lines)
        .where("reachable")
        .groupBy("url", "fetched_at", "page_key")
        .agg(F.min_by(F.struct("note_id", "time_ms"), F.col("pos")).alias("_f"))
    )
    start_ms = int(start.timestamp() * 1000)
    old = first.where(F.col("_f.time_ms").isNull() | (F.col("_f.time_ms") < start_ms))
    prof = profiles(pages).select("url", "fetched_at", "nickname")
    return old.join(prof, ["url", "fetched_at"], "left").select(
        url_tail(F.col("page_key")).alias("user_id"), "nickname",
        F.col("_f.note_id").alias("first_note_id"),
        F.timestamp_millis(F.col("_f.time_ms")).alias("first_note_time"),
    )


# ---- submissions against pages --------------------------------------------------------------


def observed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Likes, saves and comments on the latest usable stored page of each note.

    A count that isn't made of ASCII digits only is null.
    """
    counts = ["likes", "saves", "comments"]
    pages = page_table(_ok_snapshots(spark, root, NOTE_PART))
    status = page_status(pages).where(F.col("status").isin("ok", "untitled"))
    status = status.where(F.col("page_key").rlike("/explore/[^/]+$")).withColumn("note_id", url_tail(F.col("page_key")))
    latest = status.groupBy("note_id").agg(F.max(F.struct("fetched_at", "url", *counts)).alias("_b"))
    shown = [F.col(f"_b.{c}") for c in counts]
    return latest.select("note_id", *[F.when(t.rlike("^[0-9]+$"), t.try_cast("bigint")).alias(c) for c, t in zip(counts, shown, strict=True)])


def submitted_vs_observed_likes(spark: SparkSession, root: str) -> DataFrame:
    """Likes typed into each submission against likes on the latest usable stored note page."""
    sub = read_table(spark, root, "submissions").select("row_id", "note_url", "like_number")
    sub = sub.select("row_id", explore_note_id("note_url").alias("note_id"), clean_count("like_number").alias("claimed"))
    sub = sub.where(F.col("note_id").isNotNull())
    seen = observed_counts(spark, root).select("note_id", F.col("likes").alias("_observed"))
    observed = F.col("_observed")
    return sub.join(seen, "note_id", "inner").select(
        "row_id", "note_id", "claimed", observed.alias("observed"),
        (F.col("claimed") > observed).alias("over_claimed"),
    )


def submitted_vs_profile_followers(spark: SparkSession, root: str) -> DataFrame:
    """Each submission's claimed followers against the follower count on the creator's profile page."""
    prof = profiles(page_table(_ok_snapshots(spark, root, PROFILE_PART))).withColumn("nickname", utrim("nickname"))
    latest = prof.where(F.col("nickname").isNotNull()).groupBy("nickname").agg(
        F.max(F.struct("fetched_at", "url", "fans_first")).alias("_b")
    ).select("nickname", F.col("_b.fans_first").alias("fans_first"))
    latest = with_follower_wan(latest, "fans_first", "_obs")
    sub = read_table(spark, root, "submissions").select("row_id", utrim("nickname").alias("nickname"), "fans")
    sub = with_follower_wan(sub, "fans", "_claim")
    return sub.join(latest, "nickname", "inner").select(
        "row_id", "nickname", F.col("_claim.wan").alias("claimed_wan"), F.col("_obs.wan").alias("observed_wan")
    )


# ---- pages still to fetch -------------------------------------------------------------------


def page_fetch_queue(spark: SparkSession, root: str) -> DataFrame:
    """Note and profile pages that the reports need but no stored snapshot holds.

    Wanted are listed links, submitted notes, authors of stored notes and notes of stored feeds.
    A page is held when some snapshot of it has a readable state; ``attempts`` and
    ``last_attempt`` say how often it was tried in vain.
    """
    pages = page_table(_ok_snapshots(spark, root), materialize=True)
    submitted = read_table(spark, root, "submissions").select(explore_note_id("note_url").alias("id")).distinct()
    sources = {
        "list": scan_links(read_table(spark, root, "link_lines")).select("url"),
        "submission": submitted.where(F.col("id").isNotNull()).select(F.concat(F.lit(NOTE_URL), "id").alias("url")),
        "author": author_links(pages).select(F.col("profile_url").alias("url")),
        "feed": feeds(pages).where(~F.col("pinned")).select(F.col("note_url").alias("url")),
    }
    wanted = None
    for name, urls in sources.items():
        keys = urls.where(F.col("url").isNotNull()).select(page_key("url").alias("page_key"), F.lit(name).alias("source"))
        wanted = keys if wanted is None else wanted.unionByName(keys)
    wanted = wanted.groupBy("page_key").agg(F.array_sort(F.collect_set("source")).alias("sources"))
    held = ok_pages(pages).where(F.col("state").isNotNull()).select("page_key").distinct()
    tries = read_table(spark, root, "snapshots").select("url", "fetched_at").distinct().groupBy(page_key("url").alias("page_key")).agg(
        F.count(F.lit(1)).alias("attempts"), F.max("fetched_at").alias("last_attempt")
    )
    return wanted.join(held, "page_key", "left_anti").join(tries, "page_key", "left").select(
        "page_key", "sources", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_attempt"
    )
