"""Approximate and learned outputs, checked against exact answers and held-out data."""

import math

from pyspark.sql import functions as F

from campaignkit.functions.text import clean_count, utrim
from campaignkit.plans import payout


def test_approx_distinct_within_five_percent(spark, sf01):
    approx = {r.campaign: r.creators for r in payout.approx_distinct_creators(spark, sf01).collect()}
    sub = spark.read.parquet(f"{sf01}/submissions.parquet").select("campaign", utrim("nickname").alias("n"))
    exact = {
        r.campaign: r.c
        for r in sub.groupBy("campaign").agg(F.count_distinct(F.when(F.col("n") != "", F.col("n"))).alias("c")).collect()
    }
    assert set(approx) == set(exact)
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n


def test_like_quantiles_rank_tolerance(spark, sf01):
    got = {r.campaign: r for r in payout.approx_like_quantiles(spark, sf01).collect()}
    sub = spark.read.parquet(f"{sf01}/submissions.parquet").where("note_url is not null and note_url <> ''")
    likes = {}
    for r in sub.select("campaign", clean_count("like_number").alias("l")).collect():
        likes.setdefault(r.campaign, []).append(r.l)
    for c, values in likes.items():
        values.sort()
        n = len(values)
        for q, v in ((0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 1)
