import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from campaignkit.functions.times import date_to_millis, parse_form_time
from campaignkit.operators.ranking import with_source_order
from campaignkit.plans.sheets import SUBMISSION_HEADERS, conform_columns, resolve_column
from campaignkit.sources.sheets import read_sheet_records, read_upload_folder


def test_source_order_dense_both_paths(spark):
    df = spark.createDataFrame([(f"f{i % 3}", i) for i in range(300)], "path string, row_no long")
    want = {(r.path, r.row_no): i for i, r in enumerate(sorted(df.collect(), key=lambda r: (r.path, r.row_no)))}
    for budget in (10_000, 20):
        got = with_source_order(df, [("path", True), ("row_no", True)], "pos", start=0, partitions=4, hot_rows=budget)
        assert {(r.path, r.row_no): r.pos for r in got.collect()} == want


def test_date_to_millis_and_form_times(spark):
    df = spark.createDataFrame([("20240601",), ("20240230",), ("2024061",), (None,)], "d string")
    got = [r.ms for r in df.select(date_to_millis("d").alias("ms")).collect()]
    assert got == [int(dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc).timestamp() * 1000), None, None, None]
    shanghai = df.select(date_to_millis("d", "Asia/Shanghai").alias("ms")).first().ms
    assert shanghai == got[0] - 8 * 3600 * 1000
    times = spark.createDataFrame(
        [("2024-3-5",), ("2024/03/05 10:22",), ("2024-03-05T10:22:31",), ("2024-03/05",), ("2024-02-30",), (" 2024-01-01 ",)], "t string"
    )
    parsed = [r.p for r in times.select(parse_form_time("t").alias("p")).collect()]
    assert parsed == [
        dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 5, 10, 22), dt.datetime(2024, 3, 5, 10, 22, 31),
        None, None, dt.datetime(2024, 1, 1),
    ]


def test_conform_and_resolve(spark):
    headers = [h for h, _ in SUBMISSION_HEADERS]
    df = spark.createDataFrame([tuple("x" * len(headers))], [f"c{i}" for i in range(len(headers))]).toDF(*headers)
    out = conform_columns(df, SUBMISSION_HEADERS)
    assert out.columns[:3] == ["submitter", "submission_time", "nickname"]
    with pytest.raises(ValueError, match="点赞_1"):
        conform_columns(df.drop("点赞_1"), SUBMISSION_HEADERS)
    roster = spark.createDataFrame([("a", 1)], "`昵称` string, `编号` int")
    assert resolve_column(roster, ["nickname", "昵称"], "nickname").columns == ["nickname"]
    assert resolve_column(roster, ["nickname"], "nickname") is None


def test_upload_folder_round_trip(spark, scratch):
    folder = os.path.join(scratch, "landing", "C1")
    os.makedirs(folder)
    with open(os.path.join(folder, "roster_x.csv"), "wb") as fh:
        fh.write("昵称,机构\r\nm1,A\r\n".encode("gbk"))
    files = read_upload_folder(spark, os.path.join(scratch, "landing"), "*.csv")
    records = read_sheet_records(files).where("line > 0").orderBy("line").collect()
    assert [list(r.cells) for r in records] == [["昵称", "机构"], ["m1", "A"]]
    assert records[0].encoding == "gbk"
