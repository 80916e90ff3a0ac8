"""Distinct creators from bitmaps and the unbeaten creators, against plain counts on made-up rows."""

import random

from campaignkit.operators.skyline import unbeaten

FORM = "campaign string, submission_time string, nickname string"


def _rows():
    rng = random.Random(5)
    names = [f"n{i}" for i in range(200)] + ["hot"] * 100
    rows = [(f"c{rng.randrange(5)}", f"2024-{rng.randint(1, 12):02d}-0{rng.randint(1, 9)}", rng.choice(names)) for _ in range(1500)]
    return [*rows, ("c1", "2024-01-01", " n1　"), ("c1", "2024/1/1 10:00", "N1"), ("c1", "soon", "lost"), ("c1", "2024-01-01", None), ("c1", "2024-01-01", " ")]


def test_unbeaten_rows_equal_all_pairs(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, 0.0, *range(1, 30)]), rng.randint(0, 30), rng.choice([None, *range(30)])) for i in range(600)]
    rows = [(i, None if p is None else float(p), c, f) for i, p, c, f in rows]
    rated = [r for r in rows if None not in r]

    def beats(a, b):
        return a[1] <= b[1] and a[2] >= b[2] and a[3] >= b[3] and a[1:] != b[1:]

    want = {r[0] for r in rated if not any(beats(o, r) for o in rated)}
    df = spark.createDataFrame(rows, "id long, price double, clicks long, fans long").repartition(7)
    for block_rows in (1000, 5):
        assert {r.id for r in unbeaten(df, ["price"], ["clicks", "fans"], block_rows).collect()} == want
    assert unbeaten(df.where("false"), ["price"], ["clicks", "fans"]).count() == 0
