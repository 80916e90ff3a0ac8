"""Booking plans against every possible plan on small made-up cases, and against a bound on larger ones."""

import itertools
import random

import numpy as np

from campaignkit.plans.booking import plan_bookings, plan_campaigns

CREATORS = "userId string, picturePrice double, clickMidNum long, name string"


def test_small_plans_are_close_to_the_best(spark):
    rng, shares = random.Random(1), []
    for _ in range(100):
        n, m = rng.randint(1, 7), rng.randint(1, 3)
        prices = np.array([rng.randint(0, 12) * 10.0 for _ in range(n)])
        clicks = np.array([rng.randint(1, 500) for _ in range(n)])
        budgets = np.array([rng.choice([100.0, 150.0, 60.0]) for _ in range(m)])

        def kept(plan, prices=prices, budgets=budgets):
            return all(prices[plan == k].sum() <= b for k, b in enumerate(budgets))

        plans = (np.array(p) for p in itertools.product(range(-1, m), repeat=n))
        best = max(clicks[p >= 0].sum() for p in plans if kept(p))
        found = plan_campaigns(prices, clicks, budgets, float(np.median(clicks / np.maximum(prices, 1))))
        assert kept(found)
        shares.append(clicks[found >= 0].sum() / best if best else 1)
    # Half a percent below the best on average; a single small case may be further off.
    assert np.mean(shares) > 0.99 and min(shares) > 0.8


def test_a_plan_over_several_groups_of_campaigns(spark):
    rng = random.Random(2)
    rows = [(f"u{i}", float(rng.randint(1, 300)), rng.randint(0, 4000), None) for i in range(4000)]
    rows += [("free", 0.0, 5, None), ("none", None, 9, None), ("idle", 1.0, None, None), ("below", -1.0, 9, None), ("dear", 901.0, 10**9, None)]
    budgets = [(f"c{i}", float(300 + 5 * i)) for i in range(100)] + [("closed", 0.0), (None, 900.0)]
    plan = plan_bookings(spark.createDataFrame(rows, CREATORS), spark.createDataFrame(budgets, "campaign_id string, budget double")).collect()
    spent = {}
    for r in plan:
        spent[r.campaign_id] = spent.get(r.campaign_id, 0) + r.picturePrice
    assert all(cost <= dict(budgets)[c] for c, cost in spent.items())
    users = [r.userId for r in plan]
    assert len(users) == len(set(users)) and not {"none", "idle", "below", "dear"} & set(users)
    # No plan beats all budgets spent on the best creators, the last one in part.
    money, bound = sum(b for c, b in budgets if c), 0.0
    for _, price, clicks, _ in sorted((r for r in rows if r[1] and r[2] and 0 < r[1] <= 900), key=lambda r: -r[2] / r[1]):
        bound += clicks * min(1, money / price)
        money = max(0, money - price)
    assert sum(r.clickMidNum for r in plan) > 0.95 * bound


def test_nothing_to_plan(spark):
    creators = spark.createDataFrame([("u", 5.0, 5, None)], CREATORS)
    budgets = spark.createDataFrame([("c", 9.0)], "campaign_id string, budget double")
    assert [tuple(r) for r in plan_bookings(creators, budgets).collect()] == [("u", "c", 5.0, 5)]
    assert plan_bookings(creators, budgets.limit(0)).count() == plan_bookings(creators.limit(0), budgets).count() == 0
