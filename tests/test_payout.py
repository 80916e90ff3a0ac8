from collections import Counter

from pyspark.sql import functions as F

from campaignkit.operators.ranking import group_row_number
from campaignkit.plans.payout import build_payout

SUB_SCHEMA = (
    "row_id bigint, campaign string, submitter string, submission_time string, nickname string, "
    "fans string, note_url string, like_number string, collect string, comment string, "
    "douyin_name string, douyin_url string, like_number_1 string, collect_1 string, comment_1 string"
)
ACC_SCHEMA = (
    "red_id string, nickname string, cloud_name string, cloud_phone string, "
    "cloud_bank_number string, cloud_id_number string, submitted_at string"
)


def _sub(row_id, nickname, fans, likes, url, campaign="C1"):
    return (row_id, campaign, "s", "2024-01-01", nickname, fans, url, likes, "1", "1", None, None, None, None, None)


def _inputs(spark):
    subs = [
        _sub(1, "a", "5", "1,000", "u1"),
        _sub(2, "a ", "5", "10000", "u2"),
        _sub(3, "b", "0.5", "999", "u3"),
        _sub(4, "b", "0.5", "999", "u4"),
        _sub(5, "c", None, None, "u5"),
        _sub(6, "d", "0", "5", " "),
        _sub(7, "e", "9", "50000", None),
    ]
    # Made-up payee registrations for the test.
    accounts = [
        ("r1", "a", "Old", "1", "6222 0000", "id1", "2024-01-01 10:00"),
        ("r1", "a", "New", "1", "6222 0001", "id1", "2024/1/2 10:00:00"),
    ]
    return (
        spark.createDataFrame(subs, SUB_SCHEMA),
        spark.createDataFrame(accounts, ACC_SCHEMA),
        spark.createDataFrame([("a", "X")], "nickname string, agency string"),
    )


def _rows(df):
    return {
        r.row_id: (r.row_number, r.is_mcn, r.base_reward, r.amount_of_reward, r.remark != "", r.cloud_name)
        for r in df.collect()
    }


def test_payout_golden_both(spark):
    sub, acc, roster = _inputs(spark)
    got = _rows(build_payout(sub, acc, roster, "both"))
    assert got == {
        1: (2, 1, 0, 50, True, "New"),
        2: (1, 1, 200, 300, False, "New"),
        3: (1, 0, 30, 0, False, None),
        4: (2, 0, 0, 0, True, None),
        5: (1, 0, 0, 0, False, None),
        6: (1, 0, 10, 0, False, None),
    }


def test_payout_modes(spark):
    sub, acc, roster = _inputs(spark)
    internal = _rows(build_payout(sub, acc, roster, "internal"))
    external = _rows(build_payout(sub, acc, roster, "external"))
    no_roster = _rows(build_payout(sub, acc, None, "both"))
    order = [1, 2, 3, 4, 5, 6]
    assert [internal[i][2] for i in order] == [0, 200, 50, 0, 0, 20]
    assert [external[i][2] for i in order] == [0, 100, 30, 0, 0, 10]
    assert [no_roster[i][2] for i in order] == [0, 200, 50, 0, 0, 20]
    assert all(external[i][1] == internal[i][1] for i in order)


def test_payout_columns(spark):
    sub, acc, roster = _inputs(spark)
    df = build_payout(sub, acc, roster)
    assert df.columns[:3] == ["row_id", "campaign", "submitter"]
    assert len(df.columns) == 24
    types = dict(df.dtypes)
    assert types["fans"] == "double" and types["like_number"] == "bigint"
    assert types["row_number"] == "int" and types["base_reward"] == "int"


def test_group_row_number_matches_window_and_partitioning(spark):
    from pyspark.sql import Window

    # A hot key holding most rows, null keys and ties on the order column.
    rows = [(i, "hot" if i % 3 else (None if i % 7 == 0 else f"k{i % 11}"), i % 5) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, k string, v long")
    want = df.withColumn(
        "rn", F.row_number().over(Window.partitionBy("k").orderBy(F.col("v").desc(), "id"))
    )
    want = {r.id: r.rn for r in want.collect()}
    order = [("v", False), ("id", True)]
    # Default budget: every group is numbered by the plain window.
    assert {r.id: r.rn for r in group_row_number(df, ["k"], order, "rn").collect()} == want
    # A tiny budget sends the hot key (and the null group) through the range path.
    for parts in (1, 3, 16):
        for id_col in (None, "id"):
            got = group_row_number(df, ["k"], order, "rn", id_col=id_col, partitions=parts, hot_rows=200)
            assert {r.id: r.rn for r in got.collect()} == want


def test_sort_rank_both_paths(spark):
    from pyspark.sql import Window

    from campaignkit.operators.ranking import sort_rank

    # One key repeated in most rows, as exact copies, plus nulls.
    rows = [(i % 7, None if i % 11 == 0 else f"n{i % 5}") for i in range(500)] + [(3, "hot")] * 600
    df = spark.createDataFrame(rows, "d int, n string")
    order = [F.col("d").asc_nulls_last(), F.col("n").asc_nulls_last()]
    want = Counter((r.d, r.n, r.rk) for r in df.withColumn("rk", F.rank().over(Window.orderBy(*order))).collect())
    for budget in (10_000, 50):
        got = Counter((r.d, r.n, r.rk) for r in sort_rank(df, order, ["d", "n"], "rk", partitions=4, hot_rows=budget).collect())
        assert got == want


def test_running_max_before_both_paths(spark):
    from pyspark.sql import Window

    from campaignkit.operators.ranking import running_max_before

    rows = [(i, "hot" if i % 4 else f"c{i % 3}", (i * 7919) % 101) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, k string, v long")
    w = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = {r.id: r.m for r in df.withColumn("m", F.max("v").over(w)).collect()}
    for budget in (1_000_000, 100):
        got = running_max_before(df, ["k"], "id", "v", "m", partitions=5, hot_rows=budget)
        assert {r.id: r.m for r in got.collect()} == want


def test_agency_members_filter_and_kpi_text(spark):
    from campaignkit.operators.accounts import agency_members
    from campaignkit.plans.reports import count_like_buckets, kpi_progress, kpi_text

    # Made-up roster rows: padding, repeats, null agency, empty nickname.
    roster = spark.createDataFrame(
        [(" a ", "X"), ("a", "X"), ("b", None), ("　", "X"), (None, "X"), ("C", "Y")], "nickname string, agency string"
    )
    assert sorted(r.nickname for r in agency_members(roster).collect()) == ["C", "a", "b"]
    assert sorted(r.nickname for r in agency_members(roster, "X").collect()) == ["a"]
    posts = spark.createDataFrame([("c1", v) for v in [None, 99, 100, 999, 1000, 9999, 10000]], "campaign string, likes long")
    buckets = count_like_buckets(posts, ["campaign"]).first()
    assert (buckets.wan_zan, buckets.qian_zan, buckets.bai_zan, buckets.total) == (1, 2, 2, 7)
    lines = {r.metric: r.text for r in kpi_text(kpi_progress(count_like_buckets(posts, ["campaign"]), ["campaign"])).collect()}
    assert lines["total"] == "total: 7/400 (not met)"
