"""Mixing documents from many sources to target weights.

Sources form a tree, such as domain, language and source, and every node has a weight among
its siblings. The token budget runs down the tree: a node that can't use its share, because it
holds too few tokens even when repeated, leaves the rest to its siblings in proportion to their
weights, and only what the siblings can't take either goes to the branches above. Each leaf
then takes whole epochs over its documents and the first part of one more, whose order comes
from a seeded hash, so that a run can be repeated and a leaf's choice depends on nothing else.

Everything is built-in expressions. Texts are read twice and never shuffled: the choice in a
leaf is one cut-off on the hash, found by narrowing it down eight bits at a time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignkit.llm.frames import read, saved, small_side

# Bits of the order hash, and how many of them each narrowing step settles.
HASH_BITS = 63
STEP_BITS = 8
STEPS = 3

# The production mixture. Nodes that are not named weigh 1 among their siblings.
WEIGHTS = {"domain": {"long": 2.0, "short": 1.0}, "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 1.0}}


def word_count(text: Column) -> Column:
    """Tokens of a text, counted as runs of characters other than white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    if not weights:
        return F.lit(1.0)
    known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    return F.coalesce(F.try_element_at(known, F.col(level)), F.lit(1.0)).cast("double")


def _share_out(nodes: DataFrame, parents: list[str], name: str) -> DataFrame:
    """Split ``budget`` of every parent among its ``nodes`` by weight, none above its capacity.

    Nodes are ordered by how soon they are full. One is full when the level at which it fills
    up, applied to it and all later ones, stays within the budget.
    """
    siblings = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    order = siblings.orderBy(F.col("capacity") / F.col("weight"), name)
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    full = F.col("capacity") / F.col("weight") * open_weight + before <= F.col("budget")
    ranked = nodes.withColumn("_full", full)
    spent = F.coalesce(F.sum(F.when(F.col("_full"), F.col("capacity"))).over(siblings), F.lit(0.0))
    weight = F.sum(F.when(~F.col("_full"), F.col("weight"))).over(siblings)
    level = (F.col("budget") - spent) / weight
    return ranked.withColumn(
        "budget", F.when(F.col("_full"), F.col("capacity")).otherwise(F.least(F.col("weight") * level, "capacity"))
    ).drop("_full")


def plan_budgets(
    leaves: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]], budget: float, max_epochs: int
) -> DataFrame:
    """Tokens to take from every leaf: ``levels``, ``supply`` and ``budget``.

    ``leaves`` has one row per leaf with its ``supply`` of tokens. Leaves below a node of weight
    zero, and leaves without tokens, get nothing and are not in the result.
    """
    usable = leaves.where("supply > 0").withColumn("capacity", F.col("supply") * float(max_epochs))
    for level in levels:
        usable = usable.where(_weight(level, weights.get(level, {})) > 0)
    funded = None
    for depth, level in enumerate(levels):
        path, parents = levels[: depth + 1], levels[:depth]
        nodes = usable.groupBy(*path).agg(F.sum("capacity").alias("capacity"), F.sum("supply").alias("supply"))
        nodes = nodes.withColumn("weight", _weight(level, weights.get(level, {})))
        nodes = nodes.withColumn("budget", F.lit(float(budget))) if funded is None else nodes.join(funded, parents)
        shared = _share_out(nodes, parents, level)
        funded = shared.select(*path, "budget")
    return shared.select(*levels, "supply", "budget")


def _cut_offs(rows: DataFrame, plan: DataFrame, levels: list[str], order: Column) -> DataFrame:
    """``levels, epochs, cut``: whole epochs of a leaf, and the last order hash in one more.

    Every step sums the tokens of the 256 next slots of the hash within the slot found so far,
    and settles on the one in which the leaf's remaining budget runs out.
    """
    plan = plan.select(
        *levels,
        F.least(F.floor(F.col("budget") / F.col("supply")), F.lit(2**31 - 1)).cast("int").alias("epochs"),
        (F.col("budget") % F.col("supply")).alias("wanted"),
        F.lit(0).cast("long").alias("slot"),
    )
    leaf = Window.partitionBy(*levels)
    for step in range(STEPS):
        held, bits = HASH_BITS - step * STEP_BITS, HASH_BITS - (step + 1) * STEP_BITS
        inside = rows.join(small_side(saved(plan)), levels).withColumn("_order", order)
        slots = (
            inside.where(F.shiftright("_order", held) == F.col("slot") if step else F.lit(True))
            .groupBy(*levels, "epochs", "wanted", F.shiftright("_order", bits).alias("next"))
            .agg(F.sum("tokens").alias("tokens"))
        )
        running = F.sum("tokens").over(leaf.orderBy("next")) - F.col("tokens")
        slots = slots.withColumn("before", running).where("before <= wanted")
        # The last slot that begins within the budget.
        plan = slots.groupBy(*levels, "epochs").agg(
            F.max(F.struct("next", (F.col("wanted") - F.col("before")).alias("wanted"))).alias("_last")
        ).select(*levels, "epochs", "_last.wanted", F.col("_last.next").alias("slot"))
    plan = saved(plan)
    held = HASH_BITS - STEPS * STEP_BITS
    last = (
        rows.join(small_side(plan), levels)
        .withColumn("_order", order)
        .where(F.shiftright("_order", held) == F.col("slot"))
        .groupBy(*levels, "wanted", "_order")
        .agg(F.sum("tokens").alias("tokens"))
    )
    # A document is in when at least half of it lies within the budget.
    middle = F.sum("tokens").over(leaf.orderBy("_order")) - F.col("tokens") / 2
    cut = last.withColumn("_middle", middle).where("_middle <= wanted").groupBy(*levels).agg(F.max("_order").alias("cut"))
    return plan.join(cut, levels, "left").select(
        *levels, "epochs", F.coalesce("cut", F.shiftleft("slot", held) - 1).alias("cut")
    )


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
    budget_share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Documents of the mixture as ``document`` (all columns), the ``levels``, ``tokens`` and ``copies``.

    ``levels`` names the tree's levels from the top, each with the expression that places a
    document (over ``document``, its columns, and ``tokens``); a null place is the node ``""``.
    The mixture has ``budget_share`` of all tokens, as far as sources repeated ``max_epochs``
    times reach. ``copies`` says how many times a document is used; documents of none are left
    out. Rows alike in doc_id and text share their place in the order and are taken together.
    """
    names = list(levels)
    packed = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    placed = docs.select(packed, word_count(F.col("text")).alias("tokens")).select(
        "document", "tokens", F.xxhash64("document.doc_id", "document.text").alias("_id"),
        *[F.coalesce(place.cast("string"), F.lit("")).alias(name) for name, place in levels.items()],
    )
    rows = saved(placed.select("_id", "tokens", *names))
    leaves = saved(rows.groupBy(*names).agg(F.sum("tokens").cast("double").alias("supply")))
    total = leaves.agg(F.sum("supply")).first()[0] or 0.0
    plan = plan_budgets(leaves, names, weights, total * budget_share, max_epochs)
    # Every epoch has an order of its own.
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("epochs"), F.col("_id")), 1)
    cuts = small_side(saved(_cut_offs(rows, plan, names, order)))
    copies = F.col("epochs") + F.when(order <= F.col("cut"), 1).otherwise(0)
    return placed.join(cuts, names).withColumn("copies", copies).where("copies > 0").select("document", *names, "tokens", "copies")


def production_levels() -> dict[str, Column]:
    """Long and short documents, then languages, then sources."""
    return {
        "domain": F.when(F.col("tokens") >= 1000, "long").otherwise("short"),
        "lang": F.col("document.lang"),
        "source": F.col("document.source"),
    }


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The production mixture: all columns of ``docs``, and ``copies``, how often each is used.

    A column of ``docs`` that is called ``copies`` already is replaced.
    """
    mixed = mix_sources(docs, production_levels())
    return mixed.select(*[F.col("document")[c].alias(c) for c in docs.columns if c != "copies"], "copies")


def mixture_report(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, domain, lang, source, tokens, copies`` of every document in the production mixture."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang", "source")
    return mix_sources(docs, production_levels()).select("document.doc_id", "domain", "lang", "source", "tokens", "copies")
