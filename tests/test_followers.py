import pytest
from pyspark.sql import functions as F

from campaignkit.functions.followers import simple_wan, with_follower_wan
from campaignkit.functions.text import clean_count, first_url, page_key, url_tail, utrim

FOLLOWER_CASES = [
    (None, None, ["null_value"]),
    ("  ", None, ["empty"]),
    ("1.2k", None, ["bad_letter"]),
    ("很多", None, ["no_number"]),
    ("1.2万", 1.2, []),
    ("1.2 w", 1.2, []),
    ("1,2W", 1.2, []),
    ("12000", 1.2, []),
    ("0.5", 0.5, []),
    ("100", 0.01, []),
    ("10w+", 10.0, []),
    ("5", 5.0, ["small_integer"]),
    ("-5", 5.0, ["small_integer"]),
    ("3千", 3.0, ["small_integer"]),
    ("99", 99.0, ["small_integer", "very_large"]),
    ("12,000", 12.0, ["very_large"]),
    ("1,234,567", 123.4567, ["very_large"]),
    ("12000.0", 12000.0, ["very_large"]),
    ("123456789", 12345.6789, ["long_digits", "very_large"]),
    ("　１２０００ ", 1.2, []),
    ("0.00025", 0.0003, []),
]


def test_follower_rules(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(FOLLOWER_CASES)], "i int, raw string")
    got = {r.i: (r.wan, list(r.issues)) for r in with_follower_wan(df, "raw", "p").select("i", "p.wan", "p.issues").collect()}
    for i, (raw, wan, issues) in enumerate(FOLLOWER_CASES):
        assert got[i][1] == issues, raw
        if wan is None:
            assert got[i][0] is None, raw
        else:
            assert got[i][0] == pytest.approx(wan), raw


def test_number_cleaners(spark):
    cases = ["1,234", "12,000", "1万", "1.2万", "12.0", "-5", "abc", None, " 554 ", "99999999999999999999"]
    longs = [1234, 12000, 1, 0, 0, -5, 0, 0, 554, 0]
    wans = [1234.0, 1.2, 1.0, 1.2, 12.0, -5.0, 0.0, 0.0, 554.0, 1e16]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, raw string")
    rows = df.select("i", clean_count("raw").alias("n"), simple_wan("raw").alias("w")).orderBy("i").collect()
    assert [r.n for r in rows] == longs
    assert [r.w for r in rows] == pytest.approx(wans)


def test_text_helpers(spark):
    lines = [
        ("看看 https://www.example.com/explore/abc?x=1，好 http://b", "https://www.example.com/explore/abc?x=1，好"),
        ("no link here", None),
        ("\thttps://www.example.com/user/profile/x/ ", "https://www.example.com/user/profile/x/"),
    ]
    df = spark.createDataFrame(lines, "line string, want string")
    for r in df.select(first_url("line").alias("u"), "want").collect():
        assert r.u == r.want
    df = spark.createDataFrame([("https://h/a/b/?q=1",), ("https://h/a/b//",)], "u string")
    assert [r.k for r in df.select(page_key("u").alias("k")).collect()] == ["https://h/a/b", "https://h/a/b"]
    assert [r.t for r in df.select(url_tail("u").alias("t")).collect()] == ["b", "b"]
    df = spark.createDataFrame([("　a \t",), (" a b ",)], "s string")
    assert [r.t for r in df.select(utrim("s").alias("t")).collect()] == ["a", "a b"]
