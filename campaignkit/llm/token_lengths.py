"""How many tokens a corpus has for every context limit, from one exact histogram of lengths.

Every text is encoded once and only its length is kept. The histogram has one row per length,
far fewer than documents, and its suffix sums answer what a limit cuts off, how many documents
fit, and where each quantile lies, without reading the texts again.
"""

from __future__ import annotations

import base64
import os
import re

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignkit.llm.frames import read, saved, texts, with_results

# How the tokenizers of the rank files split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The splitter fails on longer runs of white space. Such a run is one piece, but for its last
# character when a word follows, and is encoded by itself.
LONGEST_RUN = 100_000
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_RUNS = re.compile(rf"(?<!{SPACE}){SPACE}{{{LONGEST_RUN},}}")
# Lengths summed together before the sums over all lengths are taken.
SLOT = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def count_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    """The number of tokens of a whole text, however long its runs of white space are."""
    count, at = 0, 0
    for run in LONG_RUNS.finditer(text) if len(text) > LONGEST_RUN else ():
        end = run.end() if run.end() == len(text) else run.end() - 1
        count += len(encoding.encode_ordinary(text[at : run.start()]))
        count += len(encoding._encode_single_piece(text[run.start() : end]))
        at = end
    return count + len(encoding.encode_ordinary(text[at:]))


def with_token_counts(docs: DataFrame, ranks: dict[bytes, int], keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``n_tokens``, the encoded length of every whole text; null texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def start():
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})

        def compute(batch: pa.RecordBatch) -> dict[str, list]:
            return {"n_tokens": [count_tokens(encoding, t) for t in texts(batch, "text")]}

        return compute

    return with_results(docs, "n_tokens long", start, keep)


def length_histogram(counted: DataFrame) -> DataFrame:
    """One row per length in ``n_tokens``, with suffix sums over all lengths.

    ``documents`` have exactly that length; ``documents_from`` and ``tokens_from`` count those at
    least as long; ``tokens_within`` is what is left of the corpus when every document is cut at
    that length; ``shorter_share`` is the share of shorter documents. An empty input gives no
    row.
    """
    counts = saved(counted.groupBy("n_tokens").agg(F.count("*").alias("documents")).withColumn("slot", F.floor(F.col("n_tokens") / SLOT)))
    tokens = F.col("n_tokens") * F.col("documents")
    slots = counts.groupBy("slot").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    longer = Window.partitionBy(F.lit(0)).orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0))
    slots = slots.select(
        "slot",
        F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("d_after"),
        F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("t_after"),
        F.sum("d").over(every).alias("d_all"),
        F.sum("t").over(every).alias("t_all"),
    )
    inside = Window.partitionBy("slot").orderBy(F.desc("n_tokens"))
    summed = counts.join(slots, "slot").select(
        "n_tokens",
        "documents",
        (F.sum("documents").over(inside) + F.col("d_after")).alias("documents_from"),
        (F.sum(tokens).over(inside) + F.col("t_after")).alias("tokens_from"),
        "d_all",
        "t_all",
    )
    return summed.select(
        "n_tokens",
        "documents",
        "documents_from",
        "tokens_from",
        (F.col("t_all") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from")).alias("tokens_within"),
        (1 - F.col("documents_from") / F.col("d_all")).alias("shorter_share"),
    )


def tokens_within(histogram: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut at ``limit``, from a :func:`length_histogram`."""
    cut = F.least(F.col("n_tokens"), F.lit(limit))
    return histogram.agg(F.sum(F.col("documents") * cut)).first()[0] or 0


def token_lengths_report(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """The length histogram of all documents.

    ``tokenizer`` is a ``.tiktoken`` rank file that the driver can read; by default
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = read_ranks(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return length_histogram(with_token_counts(read(spark, root, "documents").select("text"), ranks, []))
