"""Threads of messages formatted as conversations for training.

Messages form reply trees. Every path from a tree's first message to a last reply is one
possible conversation. Self-joins that double their reach enumerate the paths in as many rounds
as the logarithm of the longest, branches are ranked by the scores of their messages, and each
chosen path is written as one text, with the character ranges that the training loss covers.

The template is ``<turn role>``, a line break, the text, ``</turn>`` and a line break. Where a
text itself holds one of the two marks, a backslash is put behind its ``<``, and one more where
there are backslashes already, so that no text can end its turn and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignkit.llm.frames import saved

LEARNED_ROLE = "assistant"
TURN = r"(?s)<turn ([^>]*)>\n(.*?)</turn>\n"


def escaped(text: Column) -> Column:
    """A text without turn marks."""
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<$1\\$2")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", r"<$1$2")


def reply_chain(turns: DataFrame) -> DataFrame:
    """Linear conversations as reply trees: every turn answers the one before it.

    ``turns`` has ``conv_id, turn, role, text``. Turns are ordered by ``turn``, and those that
    share a number by role and text; repeated rows are turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.withColumn("node", F.row_number().over(order)).select(
        F.col("conv_id").alias("tree"), "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"),
    )


def thread_paths(messages: DataFrame) -> DataFrame:
    """``tree, leaf, node, below``: the messages of every path, ``below`` counted up from the last reply.

    ``messages`` has ``tree, node, parent``. A parent that is null or no message of the tree
    makes a first message. Messages whose parents form a circle have no first message, and
    their paths are left out.
    """
    nodes = messages.select("tree", "node")
    parents = nodes.withColumnRenamed("node", "parent")
    links = saved(messages.select("tree", "node", "parent").join(parents, ["tree", "parent"], "left_semi"))
    leaves = nodes.join(links.select("tree", F.col("parent").alias("node")), ["tree", "node"], "left_anti")
    paths = saved(leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("below")))
    # The largest tree bounds the length of a path, so that circles end too.
    longest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    jumps, reach = links, 1
    while reach < longest:
        further = paths.join(jumps, ["tree", "node"]).select("tree", "leaf", F.col("parent").alias("node"), (F.col("below") + reach).alias("below"))
        paths = saved(paths.unionByName(further))
        onward = jumps.select("tree", F.col("node").alias("parent"), F.col("parent").alias("_next"))
        jumps = saved(jumps.join(onward, ["tree", "parent"]).select("tree", "node", F.col("_next").alias("parent")))
        reach *= 2
    firsts = nodes.join(links, ["tree", "node"], "left_anti")
    complete = paths.join(firsts, ["tree", "node"], "left_semi").select("tree", "leaf")
    return paths.join(complete, ["tree", "leaf"], "left_semi")


def format_threads(messages: DataFrame, branches: int = 1, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """``tree, leaf, formatted, learned``: the best ``branches`` paths of every tree as texts.

    ``messages`` has ``tree, node, parent, role, text, score``. A path's score is the mean of
    its messages', null counting as zero; ties go to the smaller leaf. ``learned`` lists the
    ranges of ``formatted``, in code points and end exclusive, that hold texts of
    ``learned_role``. Null roles and texts are empty. Rows without a tree or node are left
    out, and of rows that repeat a node one is used.
    """
    unique = saved(messages.where("tree is not null and node is not null").dropDuplicates(["tree", "node"]))
    paths = thread_paths(unique)
    scored = paths.join(unique.select("tree", "node", "score"), ["tree", "node"])
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    chosen = (
        scored.groupBy("tree", "leaf")
        .agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= branches)
    )
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    pieces = (
        paths.join(chosen.select("tree", "leaf"), ["tree", "leaf"])
        .join(unique.select("tree", "node", "role", "text"), ["tree", "node"])
        .select("tree", "leaf", "below", (role == learned_role).alias("is_learned"),
                F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">\n")).alias("head"), escaped(text).alias("body"))
        .withColumn("piece", F.concat("head", "body", F.lit("</turn>\n")))
    )
    so_far = Window.partitionBy("tree", "leaf").orderBy(F.desc("below"))
    start = F.sum(F.length("piece")).over(so_far) - F.length("piece") + F.length("head")
    placed = pieces.withColumn("start", start).select(
        "tree", "leaf", F.struct((-F.col("below")).alias("at"), "piece", "is_learned", "start", (start + F.length("body")).alias("end")).alias("turn")
    )
    whole = placed.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    ranges = F.transform(F.filter("turns", lambda t: t["is_learned"]), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
    return whole.select("tree", "leaf", F.array_join("turns.piece", "").alias("formatted"), ranges.alias("learned"))


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, read back from its marks."""
    roles = F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1)), F.url_decode)
    bodies = F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(2)), unescaped)
    return F.zip_with(roles, bodies, lambda r, t: F.struct(r.alias("role"), t.alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations and describe what a trainer would read back from each text.

    One row per ``conv_id``: number of turns, digest of all roles and texts, characters under
    the loss and their digest, and the length of the formatted text.
    """
    formatted = saved(format_threads(reply_chain(turns)))
    found = formatted.select(
        F.col("tree").alias("conv_id"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform("learned", lambda r: unescaped(F.substring(F.col("formatted"), (r["start"] + 1).cast("int"), (r["end"] - r["start"]).cast("int")))), ""
        ).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
