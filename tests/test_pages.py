"""Page queries over small hand-built snapshots (made-up pages and ids for the test)."""

import datetime as dt
import json

import pyarrow as pa
import pytest

from campaignkit.operators.html import fact_batches
from campaignkit.plans import pages

HOST = "https://www.example.com"
START = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
NEW_MS = int(dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
OLD_MS = int(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
T0 = dt.datetime(2024, 8, 1)
SNAP = "url string, fetched_at timestamp_ntz, fetch_status string, html string"
LINES = "list_name string, line_no bigint, line string"


def nid(i: int) -> str:
    return f"{i:024x}"


def uid(i: int) -> str:
    return f"{i:024d}"


def note_html(note_id, title="T", time_ms=NEW_MS, desc="好物推荐", metas=None, author=None):
    metas = metas if metas is not None else {
        "og:title": title, "keywords": "k", "description": desc,
        "og:xhs:note_like": "12", "og:xhs:note_collect": "3", "og:xhs:note_comment": "1",
    }
    tags = "".join(
        f'<meta name="{k}">' if v is None else f'<meta name="{k}" content="{v}">' for k, v in metas.items()
    )
    link = f'<a class="name" href="/user/profile/{author}?xsec_token=A&amp;b=1">x</a>' if author else ""
    state = {"note": {"noteDetailMap": {note_id: {"note": {"time": time_ms}}}}}
    return (
        f"<html><head>{tags}</head><body>{link}<script>var a=1</script>"
        f"<script>window.__INITIAL_STATE__={json.dumps(state)}</script></body></html>"
    )


def profile_html(notes, pinned=(), nickname="nick", fans="3341"):
    sections = "".join(
        f'<section class="note-item"><div>{"<div class=top-wrapper>置顶</div>" if n in pinned else ""}'
        f'<a href="/explore/{n}?xsec_token=AB" class="cover"></a></div></section>'
        for n in notes
    )
    state = (
        '{"user":{"userPageData":{"basicInfo":{"nickname":"%s","redId":"r1","desc":"says undefined",'
        '"ip":undefined},"interactions":[{"type":"fans","name":"粉丝","count":"%s"}]},'
        '"notes":[%s,[]]}}' % (nickname, fans, json.dumps([{"id": n, "xsecToken": "AB"} for n in notes]))
    )
    return f"<html><body>{sections}<script>1</script><script>window.__INITIAL_STATE__={state}</script></body></html>"


# Feed layouts: N new, O old, P pinned (new), X unreachable.
FEEDS = {
    1: "NNNNNN",
    2: "PNON",
    3: "ON",
    4: "XO",
    5: "NNNNXNX",
    6: "",
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pages"))
    snaps, lines = [], []
    for p, layout in FEEDS.items():
        notes = [nid(p * 100 + i) for i in range(len(layout))]
        pinned = [n for n, k in zip(notes, layout) if k == "P"]
        snaps.append((f"{HOST}/user/profile/{uid(p)}", T0, "ok", profile_html(notes, pinned, nickname=f"n{p}")))
        lines.append(("profiles.txt", p, f"看看 {HOST}/user/profile/{uid(p)}?xsec_token=Z 复制"))
        for n, k in zip(notes, layout):
            if k == "X":
                snaps.append((f"{HOST}/explore/{n}", T0, "ok", "<html><body>请先登录</body></html>"))
            else:
                snaps.append((f"{HOST}/explore/{n}", T0, "ok", note_html(n, time_ms=OLD_MS if k == "O" else NEW_MS)))
    # Note report cases: entities, missing content, a missing metric tag, timeout after ok.
    snaps += [
        (f"{HOST}/explore/{nid(1)}", T0, "ok", note_html(nid(1), title="A &amp; B", author=uid(1))),
        (f"{HOST}/explore/{nid(2)}", T0, "ok", note_html(nid(2), metas={"og:title": None, "og:xhs:note_like": "5", "og:xhs:note_collect": None, "og:xhs:note_comment": "2"})),
        (f"{HOST}/explore/{nid(3)}", T0, "ok", note_html(nid(3), metas={"og:title": "t", "og:xhs:note_like": "5", "og:xhs:note_comment": "2"})),
        (f"{HOST}/explore/{nid(4)}", T0, "ok", note_html(nid(4))),
        (f"{HOST}/explore/{nid(4)}", T0 + dt.timedelta(days=1), "timeout", None),
        (f"{HOST}/explore/{nid(4)}", T0 + dt.timedelta(days=1), "timeout", None),
    ]
    lines += [
        ("notes.txt", 1, f"{HOST}/explore/{nid(1)}?xsec_token=Q"),
        ("notes.txt", 2, f"{HOST}/explore/{nid(2)}/"),
        ("notes.txt", 3, f"{HOST}/explore/{nid(3)}"),
        ("notes.txt", 4, f"{HOST}/explore/{nid(4)}"),
        ("notes.txt", 5, f"{HOST}/explore/{nid(5)}"),
        ("notes.txt", 6, f"{HOST}/explore/{nid(1)}"),
        ("notes.txt", 7, "   "),
    ]
    spark.createDataFrame(snaps, SNAP).write.parquet(f"{folder}/snapshots.parquet")
    spark.createDataFrame(lines, LINES).write.parquet(f"{folder}/link_lines.parquet")
    return folder


def test_recent_notes_walk(spark, root):
    got = {}
    for r in pages.recent_notes(spark, root, START).collect():
        got.setdefault(r.user_id, []).append((r.pos, r.reachable, r.kept))
    assert sorted(got[uid(1)]) == [(0, True, True), (1, True, True), (2, True, True), (3, True, True), (4, True, False)]
    assert sorted(got[uid(2)]) == [(1, True, True), (2, True, False)]
    assert sorted(got[uid(3)]) == [(0, True, False)]
    assert sorted(got[uid(4)]) == [(0, False, True), (1, True, False)]
    assert [p for p, _, k in sorted(got[uid(5)]) if k] == [0, 1, 2, 3, 4]
    assert uid(6) not in got


def test_inactive_creators(spark, root):
    got = {r.user_id: r for r in pages.inactive_creators(spark, root, START).collect()}
    assert set(got) == {uid(3), uid(4)}
    assert got[uid(3)].first_note_id == nid(300) and got[uid(3)].nickname == "n3"


def test_creator_activity_placeholders(spark, root):
    rows = pages.creator_activity_report(spark, root, START).collect()
    by = {(r.line_no, r.pos): r for r in rows}
    assert by[(4, 0)].nickname == "无法访问" and by[(4, 0)].likes == "0" and by[(4, 0)].has_keyword is False
    assert by[(1, 0)].nickname == "n1" and by[(1, 0)].followers == "3341" and by[(1, 0)].has_keyword is True
    assert len([r for r in rows if r.line_no == 1]) == 4


def test_note_status_and_report(spark, root):
    report = {r.line_no: r for r in pages.note_metrics_report(spark, root).collect() if r.list_name == "notes.txt"}
    assert (report[1].status, report[1].title, report[1].likes) == ("ok", "A & B", "12")
    assert (report[2].status, report[2].title, report[2].saves) == ("untitled", "无标题", "0")
    assert (report[3].status, report[3].title, report[3].likes, report[3].saves, report[3].comments) == ("failed", "处理失败", "5", "0", "0")
    assert (report[4].status, report[4].title) == ("timeout", "访问超时")
    assert (report[5].status, report[5].title, report[5].likes) == ("unreachable", "无法访问或解析", "0")
    assert report[6].status == "ok" and 7 not in report
    assert report[1].author_name == "N/A"


def test_state_and_profiles(spark, root):
    states = {r.url: r.state for r in pages.page_state(spark, root).collect()}
    state = json.loads(states[f"{HOST}/user/profile/{uid(1)}"])
    assert state["user"]["userPageData"]["basicInfo"]["ip"] is None
    assert state["user"]["userPageData"]["basicInfo"]["desc"] == "says undefined"
    prof = {r.user_id: r for r in pages.profile_summaries(spark, root).collect()}
    assert (prof[uid(2)].nickname, prof[uid(2)].fans_first, prof[uid(2)].fans_last) == ("n2", "3341", "3341")
    pins = {(r.url, r.note_id) for r in pages.pinned_notes(spark, root).collect()}
    assert pins == {(f"{HOST}/user/profile/{uid(2)}", nid(200))}
    feed = {(r.user_id, r.pos): r for r in pages.profile_feeds(spark, root).collect()}
    assert feed[(uid(2), 0)].pinned and not feed[(uid(2), 1)].pinned
    assert feed[(uid(2), 1)].note_url == f"{HOST}/explore/{nid(201)}?xsec_token=AB"
    times = {r.note_id: r.time_ms for r in pages.note_publish_times(spark, root).collect()}
    assert times[nid(100)] == NEW_MS


def test_authors(spark, root):
    got = {r.line_no: r for r in pages.note_metrics_with_authors(spark, root).collect() if r.list_name == "notes.txt"}
    assert got[1].author_user_id == uid(1) and got[1].profile_url == f"{HOST}/user/profile/{uid(1)}"
    assert (got[1].author_name, got[1].author_id, got[1].author_followers) == ("n1", "r1", "3341")
    assert got[4].author_name == "N/A" and got[4].profile_url == "N/A"


def test_a_page_is_parsed_only_once(spark, scratch):
    note, later = f"{HOST}/explore/{nid(1)}", f"{HOST}/explore/{nid(2)}"
    lines = [("notes.txt", 1, note), ("notes.txt", 2, later)]
    spark.createDataFrame(lines, LINES).write.parquet(f"{scratch}/link_lines.parquet")
    first = [(note, T0, "ok", note_html(nid(1), "first"))]
    # Pages parsed before are replaced by junk here: a second parse would show.
    then = [(note, T0, "ok", "junk"), (later, T0, "ok", note_html(nid(2), "second"))]
    titles = []
    for snaps in (first, then, then):
        spark.createDataFrame(snaps, SNAP).write.mode("overwrite").parquet(f"{scratch}/snapshots.parquet")
        titles.append([r.title for r in pages.note_metrics_report(spark, scratch).orderBy("line_no").collect()])
    assert titles == [["first", pages.TITLE_UNREACHABLE], ["first", "second"], ["first", "second"]]
    assert pages.page_facts_table(spark, scratch).read(spark).count() == 2


def test_pages_are_parsed_a_few_at_a_time():
    html = [f'<meta name="og:title" content="{i}">' for i in range(1000)]
    parts = list(fact_batches([pa.RecordBatch.from_pydict({"url": [str(i) for i in range(1000)], "html": html})], ["url"]))
    assert max(p.num_rows for p in parts) <= 100
    assert [r for p in parts for r in zip(p["url"].to_pylist(), p["title"].to_pylist())] == [(str(i), str(i)) for i in range(1000)]
