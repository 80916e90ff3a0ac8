"""Odd inputs with results written out by hand: broken files, JSON that isn't one object, clashing keys, hot names."""

import csv
import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from campaignkit.functions.text import count_with_unit
from campaignkit.functions.times import parse_form_time
from campaignkit.operators.components import connected_components
from campaignkit.operators.responses import is_json_object
from campaignkit.plans import pages, payout, sheets, uploads
from campaignkit.session import work_path
from campaignkit.sources.sheets import read_sheet_records
from campaignkit.sources.snapshots import read_current
from tests.reference import rows


def test_only_one_whole_json_object_counts(spark):
    # Deliberately corrupted bodies, made up for this test.
    bodies = {'{"a":1}': True, ' {"a": {"b": [1]}} ': True, '{"a":1,"a":2}': True, "{}": True, '{"a":1} trailing': False, '{"a":1}{"b":2}': False,
              '{"a":1},{"b":2}': False, "{'a':1}": False, "[1]": False, "3": False, "": False, '{"a":': False, None: False}
    df = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", is_json_object(F.col("body")).alias("ok"))
    assert {r.body: r.ok for r in df.collect()} == bodies


def test_form_times(spark):
    times = {"2024-3-5 9:22": "2024-03-05 09:22:00", "2024/03/05T10:22:31": "2024-03-05 10:22:31", "2024/3/5": "2024-03-05 00:00:00", "2024-03-05 10:00:60": None,
             "2024-02-30": None, "2024-03/05": None, "2024-03-05 24:00": None, "2024-03-05 10:22:31.5": None, "": None, None: None}
    df = spark.createDataFrame([(t,) for t in times], "t string").select("t", parse_form_time("t").cast("string").alias("v"))
    assert {r.t: r.v for r in df.collect()} == times


def test_broken_files_leave_the_others_readable(spark):
    files = [("a.csv", b'x,"' + b"y" * 200_000), ("b.xlsx", b"PK no workbook"), ("c.csv", b"h\n1\n"), ("d.txt", b"?"), ("e.csv", None)]
    got = read_sheet_records(spark.createDataFrame(files, "path string, content binary")).where("line > 0").collect()
    assert [(r.path, r.line) for r in sorted(got)] == [("a.csv", 1), ("c.csv", 1), ("c.csv", 2)]


def test_counts_with_units(spark, small):
    counts = {"1.2万": 12000, "1.2w": 12000, "１２，０００": 12000, "3K": 3000, "0.5千": 500, "12.0": 12, "1,000 ": 1000, "-5": -5, "": 0, None: 0, "万": 0, "about 7": 7, "9" * 30: 0}
    df = spark.createDataFrame([(c,) for c in counts], "c string").select("c", count_with_unit("c").alias("n"))
    assert {r.c: r.n for r in df.collect()} == counts
    viral = spark.read.parquet(f"{small}/submissions.parquet").where("row_id = 1").withColumn("like_number", F.lit("1.2万"))
    others = [spark.read.parquet(f"{small}/{t}.parquet") for t in ("accounts", "roster")]
    assert {r.amount_of_reward for r in payout.build_payout(viral, *others).collect()} == {0}
    assert {r.amount_of_reward for r in payout.build_payout(viral, *others, count=count_with_unit).collect()} == {300}


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = list(range(400))
    random.Random(1).shuffle(chain)
    edges = list(zip(chain, chain[1:], strict=False)) + [(1000, 1000 + i) for i in range(1, 300)] + [(5000, 5000), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(1, 400)} | {1000 + i: 1000 for i in range(1, 300)}


ACCOUNTS = [  # made-up registrations: r1 and r2 share a phone, r3 stands alone
    ("r1", "ann", "Ann", "1", "11", "x1", "2024-01-01"), ("r2", "ann", "Ann", "1", "12", "x2", "2024-01-02"), ("r3", "bob", None, "3", None, "x3", "2024-01-01"), ("r4", None, "Eve", None, "44", None, "2024-01-01"),
]
POSTS = [  # campaign, nickname, fans, likes
    ("C", "ann", "6", "1000"), ("C", "ann ", "6", "20"), ("C", "bob", "0.2", "12000"), ("C", None, "9", "1"), ("D", "bob", "junk", None),
]


@pytest.fixture()
def small(spark, scratch):
    subs = [(i, c, "s", "2024-01-01", n, f, f"https://www.example.com/explore/{i:024x}", likes, "1", "1", None, None, None, None, None) for i, (c, n, f, likes) in enumerate(POSTS, 1)]
    spark.createDataFrame(subs, ", ".join(f"{c} {'long' if c == 'row_id' else 'string'}" for c in payout.SUBMISSION_COLUMNS)).write.parquet(f"{scratch}/submissions.parquet")
    spark.createDataFrame(ACCOUNTS, "red_id string, nickname string, cloud_name string, cloud_phone string, cloud_bank_number string, cloud_id_number string, submitted_at string").write.parquet(f"{scratch}/accounts.parquet")
    spark.createDataFrame([(" bob", "m")], "nickname string, agency string").write.parquet(f"{scratch}/roster.parquet")
    return scratch


def test_payouts_by_hand(spark, small):
    got = [(r.row_id, r.row_number, r.is_mcn, r.base_reward, r.amount_of_reward, r.cloud_name) for r in payout.payout_report(spark, small).collect()]
    assert sorted(got, key=str) == [(1, 1, 0, 100, 50, "Ann")] * 2 + [(2, 2, 0, 0, 0, "Ann")] * 2 + [(3, 1, 1, 30, 300, None), (4, 1, 0, 100, 0, None), (5, 1, 1, 0, 0, None)]
    assert rows(payout.payout_match_stats(spark, small).collect()) == rows([("C", 3, 3, 1), ("D", 1, 3, 0)])
    assert rows(payout.campaign_payout_totals(spark, small).collect()) == rows([("C", 6, 4, 3, 330, 400), ("D", 1, 0, 1, 0, 0)])


@pytest.mark.parametrize("report", [payout.payout_report, payout.campaign_payout_totals])
def test_hot_nickname_is_split(spark, data_root, report):
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.shuffle.partitions": "16"}
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        sheet = report(spark, f"{data_root}/sf0.1")
        sheet.collect()
        assert "skew=true" in sheet._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_no_page_is_shuffled_and_profiles_are_filtered_first(spark, sf01):
    plan = pages.pinned_notes(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    before_parse = plan[plan.index("MapInArrow") :]
    assert "Exchange" not in before_parse and "/user/profile/" in before_parse


def _sheet(headers, *values):
    return ("\n".join(",".join(str(c) for c in row) for row in [[h for h, _ in headers], *values]) + "\n").encode()


def test_uploads_are_priced_and_appended_once(spark, scratch):
    # Made-up form rows: submitter, time, nickname, followers, link, likes and further columns.
    def form(name, fans, likes):
        return ["s", "2024-01-01", name, fans, "https://www.example.com/explore/1", likes, 1, 1, "", "", "", "", ""]

    headers = [(h.removesuffix("_1"), c) for h, c in sheets.SUBMISSION_HEADERS]
    files = [
        ("landing/A/submissions_1.csv", _sheet(headers, form("ann", "6", 1000), form("ann", "6", 1000))),
        ("landing/B/submissions_2.csv", _sheet(headers, form("bob", "0.2", 5))),
        ("landing/B/submissions_3.csv", b"wrong,headers\n1,2\n"),
        ("landing/B/accounts_1.csv", _sheet(sheets.ACCOUNT_HEADERS, ["r1", "Ann", "1", "2", "3", "ann", "2024-01-01"])),
        ("landing/B/roster_1.xlsx", b"no workbook"),
    ]
    spark.createDataFrame(files, "path string, content binary").write.parquet(f"{scratch}/sheet_files.parquet")
    want = [("A", 1, 1, 1, 200, 50, "Ann"), ("A", 2, 2, 1, 0, 50, "Ann"), ("B", 1, 1, 1, 30, 0, None)]
    for _ in range(2):
        got = uploads.payout_from_uploads(spark, scratch).collect()
        assert sorted((r.campaign, r.row_no, r.row_number, r.is_mcn, r.base_reward, r.amount_of_reward, r.cloud_name) for r in got) == want


def test_a_roster_that_left_the_uploads_still_counts(spark, scratch):
    # Made-up form row and an agency roster without members.
    headers = [(h.removesuffix("_1"), c) for h, c in sheets.SUBMISSION_HEADERS]
    row = ["s", "2024-01-01", "ann", "6", "https://www.example.com/explore/1", 5, 1, 1, "", "", "", "", ""]
    files = [
        ("landing/A/submissions_1.csv", _sheet(headers, row)),
        ("landing/A/roster_1.csv", f"{sheets.ROSTER_NICKNAME_HEADERS[0]}\n".encode()),
        ("landing/A/accounts_1.xlsx", b"no workbook"),
        ("landing/A/notes_1.txt", b"text"),
        ("landing/A/accounts_2.csv", b"wrong\n"),
    ]
    table = f"{scratch}/sheet_files.parquet"
    for landed in (files, [*files[:1], *files[2:]]):
        spark.createDataFrame(landed, "path string, content binary").write.mode("overwrite").parquet(table)
        paid = uploads.payout_from_uploads(spark, scratch).collect()
        assert [(r.campaign, r.is_mcn, r.base_reward) for r in paid] == [("A", 0, 100)]
    folder = work_path(spark, "payout_from_uploads", scratch)
    problems = {os.path.basename(r.path): r.problem for r in read_current(spark, f"{folder}/problems").collect()}
    assert problems == {"accounts_1.xlsx": "unreadable", "notes_1.txt": "unreadable", "accounts_2.csv": "missing headers"}
    assert [os.path.basename(f) for f in glob.glob(f"{folder.removeprefix('file:')}/sheets/*")] == ["payout_A.xlsx"]


def test_one_walk_per_creator(spark):
    at = [(f"{scheme}://www.example.com/user/profile/u1", day, pos) for scheme, day in (("http", 1), ("https", 2)) for pos in (0, 1)]
    walked = spark.createDataFrame([(u, u, d, p) for u, d, p in at], "page_key string, url string, fetched_at int, pos int")
    steps = pages._one_walk_per_creator(walked, walked.select("page_key")).collect()
    assert sorted((r.user_id, r.url[:5], r.pos) for r in steps) == [("u1", "https", 0), ("u1", "https", 1)]
