"""Queries without reference SQL, checked against plain-Python versions over sf0.01."""

import json
import re

import pytest

from campaignkit.operators.html import page_facts
from campaignkit.plans import  pages

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _snapshots(spark, root):
    rows = spark.read.parquet(f"{root}/snapshots.parquet").collect()
    return {(r.url, r.fetched_at): r for r in rows}


def _key(url):
    return re.sub(r"/+$", "", url.split("?", 1)[0])


def test_submitted_vs_observed_likes(spark, sf01):
    snaps = _snapshots(spark, sf01)
    latest = {}
    for (url, at), r in snaps.items():
        if r.fetch_status != "ok" or r.html is None:
            continue
        key = _key(url)
        m = re.search(r"/explore/([^/]+)$", key)
        if not m:
            continue
        f = page_facts(r.html)
        if not f["has_title"] or not (f["has_likes"] and f["has_saves"] and f["has_comments"]):
            continue  # only pages whose status is ok or untitled
        cand = (at, url, f["likes"] if f["likes"] is not None else "0")
        if m.group(1) not in latest or cand > latest[m.group(1)]:
            latest[m.group(1)] = cand
    want = {}
    for s in spark.read.parquet(f"{sf01}/submissions.parquet").collect():
        m = re.search(r"/explore/([0-9a-f]{24})", s.note_url or "")
        if not m or m.group(1) not in latest:
            continue
        kept = re.sub(r"[^0-9.\-]", "", s.like_number or "")
        claimed = int(kept) if re.fullmatch(r"-?[0-9]+", kept) and -(2**63) <= int(kept) < 2**63 else 0
        likes = latest[m.group(1)][2]
        observed = int(likes) if re.fullmatch(r"[0-9]+", likes) else None
        want[s.row_id] = (m.group(1), claimed, observed, None if observed is None else claimed > observed)
    got = {r.row_id: (r.note_id, r.claimed, r.observed, r.over_claimed) for r in pages.submitted_vs_observed_likes(spark, sf01).collect()}
    assert got == want and want


def test_submitted_vs_profile_followers_rows(spark, sf01):
    summaries = pages.profile_summaries(spark, sf01).collect()
    latest = {}
    for p in summaries:
        if p.nickname is None:
            continue
        nick = p.nickname.strip(WS)
        cand = (p.fetched_at, p.url, p.fans_first)
        if nick not in latest or cand > latest[nick]:
            latest[nick] = cand
    subs = spark.read.parquet(f"{sf01}/submissions.parquet").collect()
    want = {s.row_id for s in subs if s.nickname is not None and s.nickname.strip(WS) in latest}
    got = pages.submitted_vs_profile_followers(spark, sf01).collect()
    assert {r.row_id for r in got} == want and want
    assert all(r.nickname in latest for r in got)
