"""Which known creators to invite to which campaign, for the most clicks that the budgets buy.

All campaigns compete for the same creators. One sum per level of clicks for the money tells the
market price of a click: the level at which the creators above it use up all budgets. Creators far
below it can't be in a good plan and are left out before anything is assigned.

The rest is dealt to groups of campaigns, each planned by one task. A campaign's creators are
chosen by dynamic programming over its budget, counting for each creator the clicks beyond what the
money would buy elsewhere; the plan is made at several such prices, from the largest and
from the smallest budget on, and the best one is kept.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.plans.creators import creator_registry
from campaignkit.sources.tables import read_table

BUDGET = 500.0
# Campaigns planned together by one task.
GROUP_CAMPAIGNS = 64
# Creators kept per budget: those that this many times all budgets could pay, best first.
RESERVE = 3.0
# Levels of clicks for the money per doubling.
LEVELS = 8
# Steps in which a budget is counted, and creators weighed against each other for one campaign.
STEPS, CHOICE = 1000, 600
# Shares of the market price charged for a creator's fee while planning.
CHARGES = (0.0, 0.5, 0.8, 0.95)
PLAN = "userId string, campaign_id string, picturePrice double, clickMidNum bigint"


def best_choice(prices: np.ndarray, values: np.ndarray, budget: float) -> np.ndarray:
    """Positions of creators that are worth most together within the budget; prices count rounded up."""
    weights = np.ceil(prices / budget * STEPS - 1e-9).astype(int) if budget > 0 else np.where(prices > 0, STEPS + 1, 0)
    worth = np.zeros(STEPS + 1)
    taken = np.zeros((len(prices), STEPS + 1), bool)
    for n, (weight, value) in enumerate(zip(weights.tolist(), values.tolist(), strict=True)):
        if weight <= STEPS and value > 0:
            more = worth[: STEPS + 1 - weight] + value
            taken[n, weight:] = more > worth[weight:]
            worth[weight:] = np.maximum(worth[weight:], more)
    chosen, left = [], STEPS
    for n in range(len(prices) - 1, -1, -1):
        if taken[n, left]:
            chosen.append(n)
            left -= weights[n]
    return np.array(chosen, int)


def plan_campaigns(prices: np.ndarray, clicks: np.ndarray, budgets: np.ndarray, market: float) -> np.ndarray:
    """The campaign of every creator, -1 for none. ``market`` is how many clicks a unit of money buys."""
    order = np.argsort(-clicks / np.maximum(prices, 1e-9), kind="stable")
    best, best_clicks = np.full(len(prices), -1), -1
    largest_first = np.argsort(-budgets, kind="stable")
    for charge, campaigns in product(CHARGES, (largest_first, largest_first[::-1])):
        plan = np.full(len(prices), -1)
        for n in campaigns:
            free = order[(plan[order] < 0) & (prices[order] <= budgets[n])]
            # Where many are cheap, the best are taken as they come; the choice is about the last ones.
            sure = max(0, int(np.searchsorted(np.cumsum(prices[free]), budgets[n])) - CHOICE // 2)
            plan[free[:sure]] = n
            some, rest = free[sure : sure + CHOICE], budgets[n] - prices[free[:sure]].sum()
            plan[some[best_choice(prices[some], clicks[some] - charge * market * prices[some], rest)]] = n
        # What is left of the budgets buys whoever still fits.
        left = np.array([b - prices[plan == n].sum() for n, b in enumerate(budgets)])
        for creator in order[plan[order] < 0]:
            room = np.flatnonzero(left >= prices[creator])
            if len(room):
                n = room[np.argmin(left[room])]
                plan[creator], left[n] = n, left[n] - prices[creator]
        if clicks[plan >= 0].sum() > best_clicks:
            best, best_clicks = plan, clicks[plan >= 0].sum()
    return best


def _market_level(creators: DataFrame, money: float) -> float | None:
    """The level above which creators cost ``money`` together; None when all of them cost less."""
    spent = 0.0
    for r in creators.groupBy("level").agg(F.sum("picturePrice").alias("cost")).orderBy(F.desc("level")).collect():
        spent += r.cost
        if spent >= money:
            return r.level
    return None


def plan_bookings(creators: DataFrame, budgets: DataFrame) -> DataFrame:
    """Creators and the campaign that gets them, from ``budgets (campaign_id, budget)``.

    ``creators`` has ``userId, picturePrice, clickMidNum``; those without a price of at least 0 or
    without clicks are left out. Nobody is in two campaigns, and no campaign costs more than its budget.
    """
    budgets = budgets.where("campaign_id is not null and budget >= 0")
    total = budgets.agg(F.sum("budget").alias("all"), F.max("budget").alias("most"), F.count(F.lit(1)).alias("n")).first()
    if not total.n:
        return creators.sparkSession.createDataFrame([], PLAN)
    level = F.floor(LEVELS * F.log2(F.col("clickMidNum") / F.greatest(F.col("picturePrice"), F.lit(1e-9))))
    able = creators.where((F.col("picturePrice") >= 0) & (F.col("picturePrice") <= total.most) & (F.col("clickMidNum") > 0))
    able = able.select("userId", "picturePrice", "clickMidNum", level.alias("level")).checkpoint(eager=True)
    price, least = _market_level(able, total.all), _market_level(able, RESERVE * total.all)
    market = 0.0 if price is None else 2 ** (price / LEVELS)
    groups = -(-total.n // GROUP_CAMPAIGNS)
    near = able if least is None else able.where(F.col("level") >= least)
    near = near.select("userId", "picturePrice", "clickMidNum", F.pmod(F.xxhash64("userId"), F.lit(groups)).alias("group"))
    open_ = budgets.select("campaign_id", "budget", F.pmod(F.xxhash64("campaign_id"), F.lit(groups)).alias("group"))

    def plan(key, campaigns: pa.Table, candidates: pa.Table) -> pa.Table:
        campaigns, candidates = campaigns.sort_by("campaign_id"), candidates.sort_by("userId")
        prices, clicks = (candidates.column(c).to_numpy() for c in ("picturePrice", "clickMidNum"))
        if not campaigns.num_rows:
            return pa.table({"userId": [], "campaign_id": [], "picturePrice": [], "clickMidNum": []}, schema=out)
        found = plan_campaigns(prices, clicks, campaigns.column("budget").to_numpy(), market)
        rows = np.flatnonzero(found >= 0)
        names = campaigns.column("campaign_id").take(pa.array(found[rows]))
        chosen = candidates.take(pa.array(rows))
        return pa.table([chosen.column("userId"), names, chosen.column("picturePrice"), chosen.column("clickMidNum")], schema=out)

    out = pa.schema([("userId", pa.string()), ("campaign_id", pa.string()), ("picturePrice", pa.float64()), ("clickMidNum", pa.int64())])
    return open_.groupBy("group").cogroup(near.groupBy("group")).applyInArrow(plan, PLAN)


def campaign_creator_plan(spark: SparkSession, root: str, budget: float = BUDGET) -> DataFrame:
    """Whom to invite to which campaign when every campaign may spend ``budget``."""
    budgets = read_table(spark, root, "campaigns").select("campaign_id", F.lit(float(budget)).alias("budget"))
    return plan_bookings(creator_registry(spark, root), budgets)
